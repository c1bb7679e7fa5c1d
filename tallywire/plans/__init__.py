"""Batch jobs.

Each job takes a Spark session and ``inputs`` (a directory of tables or :class:`tallywire.sources.tables.Tables`)
and returns a DataFrame. Output is written under ``out_dir``, which defaults to a new directory
under ``spark.checkpoint.dir``. Reuse the same ``out_dir`` across runs to update the same tables.
Timestamps are ISO strings in UTC. In time ranges, ``start`` is inclusive and ``end`` is exclusive.
"""
