"""A dimensional warehouse for a DVD rental business, built from Spark jobs."""

__version__ = "0.1.0"
