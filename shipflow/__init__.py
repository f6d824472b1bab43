"""Shipment analytics on Spark.

Order-item extracts are cleaned, enriched with recorded weather lookups and
loaded into a star schema; the schema feeds dashboard figures and a
late-delivery model. Everything runs as DataFrame and Spark SQL jobs.
"""

__version__ = "0.1.0"
