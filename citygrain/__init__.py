"""Housing and urban analytics on Spark, from raw open data to scorecards, maps and live feeds."""

__version__ = "0.1.0"
