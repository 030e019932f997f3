"""French territorial open data on Spark: from raw public files to analysis-ready tables."""

__version__ = "0.1.0"
