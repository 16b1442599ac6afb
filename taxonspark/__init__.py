"""taxonspark: plant taxonomy and cultivation data as Spark DataFrame jobs."""

__version__ = "0.1.0"
