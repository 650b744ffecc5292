"""A retail sales warehouse on Spark that loads CSV feeds into a validated star schema for reporting."""

__version__ = "0.1.0"
