"""Market-bar analytics on Spark: build bars, train next-close models, score feeds, run reports."""

__version__ = "0.1.0"
