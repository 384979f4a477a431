"""Operators over DataFrames: feature preparation, clustering, silhouette,
decomposition, statistics and saved-model scoring."""
