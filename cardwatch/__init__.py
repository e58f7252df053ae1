"""A PySpark data warehouse for card transactions, with fraud detection rules."""

__version__ = "0.1.0"
