"""A publisher's star-schema warehouse on Spark, from landing files to gold facts and reports."""

__version__ = "0.1.0"
