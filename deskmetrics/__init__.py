"""deskmetrics: help-desk ticket analytics on Spark.

Cleans vendor ticket exports and stored ticket tables into one canonical
schema and computes volumes, trends, resolution times, SLA compliance, team
and technician performance, data-quality reports, table loads and user-table
upkeep as DataFrame jobs that run unchanged from a laptop to a cluster.
"""

__version__ = "0.1.0"
