"""cinescope: a Spark-native ratings and recommendation engine.

It cleans raw rating and catalogue files, trains and evaluates a non-negative
matrix-factorisation recommender, ranks candidate movies for one user or for
every user, scores rating-topic messages with Structured Streaming, and keeps,
filters and summarises stored predictions.  Every operator is a function from
DataFrames to a DataFrame, so batch and streaming inputs share one code path.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
