"""natlens: carrier-grade NAT operations analytics on Spark.

Address mappings, subscriber whitelists, sessions, console users, alarms, the
session-close message feed and the database change log are read as typed
DataFrames; every operator is a DataFrame-to-DataFrame function that Catalyst
plans, and named jobs in :mod:`natlens.plans` read a folder of Parquet tables.
"""

__all__ = ["schemas"]
