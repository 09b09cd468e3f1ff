"""Analysis-ready datasets from the value log of adaptive experiments, built on Spark."""

__version__ = "0.1.0"
