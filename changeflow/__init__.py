"""Change data capture (CDC) on Spark: from a change log to topics, a lake and a star schema."""

__version__ = "0.1.0"
