"""Order-fulfilment analytics on Spark: file ingestion, a star schema and service KPIs."""

__version__ = "0.1.0"
