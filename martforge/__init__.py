"""Retail demand analytics on Spark.

Stages raw sales, traffic, fuel-price, store and event-calendar tables, builds
the daily feature mart, trains and scores a random-forest baseline with MLlib,
and keeps run logs, reports and delivery-feed ingestion as Spark jobs.
"""

__version__ = "0.1.0"
