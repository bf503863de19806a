"""Change data capture into a star schema on Spark, with reports, repairs and monitoring."""

__version__ = "0.1.0"
