"""A Spark warehouse for hand-recorded, point-by-point tennis data."""

__version__ = "0.1.0"
