"""piste: rental analytics for ski and snowboard shops on Apache Spark.

The library turns the raw tables of a multi-store rental business (stores, staff,
items, price history, customers, bookings, booking lines, ratings and recorded
returns) into the tables the business runs on: accepted lines and their
quarantine, payments, stock on hand, the audit log and data-quality reports,
plus invoices and the management reports built on them.

Every job is a function from DataFrames to DataFrames, so Catalyst plans the
whole query; batch jobs have Structured Streaming twins in ``piste.streaming``.
"""

from piste.sources.tables import Tables, load_tables

__all__ = ["Tables", "load_tables"]
