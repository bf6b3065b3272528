"""Per-station mean temperatures upserted batch by batch as delivered files land.

Each delivered observation file carries one ``batch_id``.  Batches are merged
into a :class:`~meteoframe.streaming.store.DayTotalsStore` in ascending
``batch_id`` order; a batch that was already applied is skipped, so re-running
a delivery, or resuming after a stop, never counts a row twice.  A high in one
batch pairs with a low of the same station and date in any other batch,
because the store keeps the side totals of every station-day.  The table can be
read as it was after any batch with ``DayTotalsStore.stations_after``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.sources.tables import OBSERVATIONS_TABLE, read_table
from meteoframe.streaming.store import DayTotalsStore, work_dir


def apply_in_order(store: DayTotalsStore, records: DataFrame, batches_per_commit: int = 1000) -> int:
    """Apply the pending batches of ``records`` in ascending order; returns how many there were.

    Up to ``batches_per_commit`` consecutive batches share one commit.  The store keeps the result after
    each of them all the same; the number only decides how much work a stop can lose.
    """
    applied = 0
    ids = store.batch_ids(records)
    while True:
        first = store.pending(ids).orderBy(F.col("batch_id").asc_nulls_first()).limit(batches_per_commit)
        count = store.apply_batches(records, first)
        if not count:
            return applied
        applied += count


def station_means(store: DayTotalsStore) -> DataFrame:
    """The stored table: ``sid, tave, pairs`` over every batch applied so far."""
    return store.stations().select("sid", "tave", "pairs")


def incremental_station_means(
    spark: SparkSession, data_dir: str, store_path: str | None = None, batches_per_commit: int = 1000
) -> DataFrame:
    """Apply every delivered batch of the observation table to a station-mean store.

    The store lives under ``store_path``, by default a new folder inside the
    session's checkpoint folder.  Returns the stored table after the last batch.
    """
    path = store_path or f"{work_dir(spark).rstrip('/')}/incremental_station_means/{uuid.uuid4().hex}"
    store = DayTotalsStore(spark, path)
    records = read_table(spark, data_dir, OBSERVATIONS_TABLE).select("sid", "obs_date", "element", "value", "batch_id")
    apply_in_order(store, records, batches_per_commit)
    return station_means(store)
