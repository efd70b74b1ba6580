"""Sales cleaning, reporting and auditing on Apache Spark."""

__version__ = "0.1.0"
