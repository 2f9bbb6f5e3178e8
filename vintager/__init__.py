"""vintager: Spark jobs for daily time series that are revised over time.

A forecast for one place and day is pulled again and again; every pull is kept
in an append-only history, and the jobs here derive the current version of each
(location, day), convert it to other units and time zones, join lookups, check
the data, ingest new fetches in batch or as a stream, and audit every run.

Every operator is a plain function of DataFrames (or Columns) that builds a
lazy Spark plan; nothing is collected to the Spark driver except one-row scalars.
"""

__version__ = "0.1.0"
