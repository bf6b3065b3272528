"""Streaming and incremental versions of the jobs.

* :mod:`~meteoframe.streaming.store`: a versioned store of station-day totals
  that merges new observations exactly once, keyed by micro-batch or by
  delivered batch.
* :mod:`~meteoframe.streaming.observation_stream`: the station map kept current
  while observation files arrive, and daily midpoints emitted as soon as both
  sides of a pair have arrived.
* :mod:`~meteoframe.streaming.daily_stream`: the whole-table daily report kept
  current while daily text files arrive.
* :mod:`~meteoframe.streaming.incremental`: per-station means upserted batch by
  batch as delivered observation files land.

All state and output live under a folder the caller names, by default inside
the session's ``spark.checkpoint.dir`` (shared storage on a cluster).
"""

from meteoframe.streaming.store import DayTotalsStore, work_dir

__all__ = ["DayTotalsStore", "work_dir"]
