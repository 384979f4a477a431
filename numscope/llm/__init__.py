"""Preparing text corpora for language-model training: one module per operator,
and ``jobs`` with the functions of (spark, data folder) that run them."""
