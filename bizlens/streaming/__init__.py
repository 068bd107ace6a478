"""Structured Streaming versions of the incremental reports.

Each job reads a table as a stream of files, keeps its state in a checkpoint
folder, and publishes small complete results (per week, month or arm) with
``foreachBatch``, rewriting them in full each micro-batch, so a replayed batch
after a restart rewrites the same table. Rows are never dropped for arriving late:
the jobs keep exact state instead of using watermarks.
"""
