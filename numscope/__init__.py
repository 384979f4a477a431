"""numscope: unsupervised analysis of numeric tables on Spark.

Select and standardise features, group rows with k-means, score groupings by
silhouette, reduce dimensions with PCA, and score new rows from saved models.
All heavy work runs as Spark SQL / MLlib jobs; only model-sized values
(k x d centres, d x d matrices) ever reach the Spark driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
