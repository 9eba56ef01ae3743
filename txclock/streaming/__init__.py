"""Structured Streaming jobs: the batch rules applied continuously.

Stateful jobs run their per-batch work in ``foreachBatch`` and keep their
state as small Parquet tables versioned by batch id below the job's folder:
a batch reads only state written by earlier batch ids and overwrites its own,
so a replayed batch produces the same state, and every output is written
insert-if-absent, so a replay adds nothing.
"""
