"""Structured Streaming jobs: intake and text scoring as data arrives.

Every job reads a folder of arriving Parquet files with ``readStream``,
handles each micro-batch in ``foreachBatch`` and records progress in a
checkpoint folder.  Stores are only added to: the text job keeps a version of each
file (``metrum.plans.updates``), the other jobs one of each batch they touch
(``common.read_store``), and a version is seen once it is complete.  So a
micro-batch replayed after a failure, or a restart at any point, leaves exactly the
rows of an uninterrupted run.
Older versions can be deleted at any time when no job is running.
"""
