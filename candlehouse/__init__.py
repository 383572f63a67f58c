"""A Spark market-data warehouse that loads price bars and sentiment scores into a star schema."""

__version__ = "0.1.0"
