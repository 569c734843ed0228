"""Incremental forms of the staging, gating and loading jobs.

Landed pages arrive as Parquet files in a landing folder (partitioned by
``batch_id``).  A micro-batch is used only to learn which runs received new
pages; those runs are then restaged (and gated and loaded) from everything
landed for them so far, and their rows replace the earlier ones.  Every
micro-batch is therefore idempotent: a restart from the checkpoint that
replays a batch rewrites the same rows, and the final tables equal the batch
jobs over all landed pages.
"""
