"""Table-level jobs: each reads the named tables under a data folder.

Every function takes ``(spark, root, **parameters)`` where ``root`` is the
folder holding the input tables as ``<name>.parquet``, and returns a
DataFrame; jobs that write also take the output locations.
"""
