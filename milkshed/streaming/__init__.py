"""Structured Streaming jobs over the downloads and revisions that arrive in the input folder.

Each call processes the data that has arrived since the last call with the same ``warehouse_dir``, and returns
the stored result.

Corrections can arrive weeks late and redeliveries later still, so no watermark could safely evict state for
a key. State is therefore kept in Parquet tables instead of Spark's state store. Every write is
atomic and idempotent, so replaying a micro-batch after a restart has no effect.
"""
