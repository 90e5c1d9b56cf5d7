"""Batch and streaming analytics over a feed of page edits, built on PySpark."""

__version__ = "0.1.0"
