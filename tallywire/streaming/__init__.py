"""Streaming jobs.

These are called like the batch jobs in :mod:`tallywire.plans`. Without an ``interval``, a job processes
all available data, stops and returns its table; with one, such as ``"1 minute"``, it keeps running.
Reusing the ``out_dir`` of an earlier run resumes where that run stopped. Every sink is idempotent
when a micro-batch is replayed, so results do not depend on restarts or batch boundaries.
"""
