"""Retail star-schema warehouse on Spark.

Loads orders and returns in bulk with rejects, reads change extracts to their
current state, builds and refreshes a six-table star schema, checks data
quality, masks personal data, keeps monthly partitions and answers a catalog
of sales, profit, shipping and return reports.  Everything is expressed with
DataFrames and Spark SQL so that Catalyst plans the work and it scales out.
"""

__version__ = "0.1.0"
