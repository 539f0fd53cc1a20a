"""Per-creative click models on PySpark, from raw ad logs to serving artifacts."""

__version__ = "0.1.0"
