"""Order and customer analytics on Spark: staging, marts, order history, checks and feeds."""

__version__ = "0.1.0"
