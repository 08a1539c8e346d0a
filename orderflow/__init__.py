"""Turn a feed of JSON order records into validated, versioned, dashboard-ready Spark tables."""

__version__ = "0.1.0"
