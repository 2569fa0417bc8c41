"""Security posture analytics for validator networks, built on PySpark."""

__version__ = "0.1.0"
