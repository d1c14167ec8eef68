"""Continuous versions of the landing, dedup, refresh and reconciliation jobs.

Delivered bar files (and fetch-log rows) arrive in folders and are read with Spark's
file stream source. Every sink is a ``foreachBatch`` whose writes are idempotent per
micro-batch: raw arrivals are stored under ``epoch=<id>`` (a replayed epoch overwrites
its own folder), and derived layers are changed by batch- or key-level anti-joins or
by whole-series replacement. Together with the stream checkpoint, a query stopped at
any point and restarted ends with exactly the rows of the batch job, each once.
"""
