"""Card-fraud analytics on Apache Spark: label transactions, train random forests and score at scale."""

__version__ = "0.1.0"
