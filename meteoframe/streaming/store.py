"""A versioned table of station means that can be read as it was after any delivered batch.

Layout under ``path``:

* ``v=<n>/<attempt>/day_totals/month=<yyyymm>``: the station-day totals that version ``n`` added, by batch;
* ``v=<n>/<attempt>/months``: the folders whose totals add up to each month's as of that version, earlier
  ones among them; one row per folder;
* ``v=<n>/<attempt>/history``: one row per station and batch that changed it, with the station's
  totals after that batch;
* ``v=<n>/<attempt>/stations``: every station's totals after the version's last batch;
* ``commits``: one row per micro-batch and per delivered batch, naming the attempt folder.

One commit can apply many batches: running totals in batch order give the state after each of them.
A commit writes the totals of its own input only; of the earlier ones it looks up the station-days that the input changes.

A commit first writes everything to a new attempt folder and only then appends its rows to
``commits``, so readers only see complete versions.  A commit that dies half-way leaves an attempt
folder that no commit names.  Nothing is overwritten or deleted.  The commit log is only joined and
aggregated by Spark; of it, one row at a time reaches the driver, and of the month folders one short row each.  A store has one writer at a time: a
commit fails if another one came first.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from meteoframe.operators.observations import DAY_KEYS, TOTAL_COLUMNS, measurement_day_totals, merge_day_totals, pair_columns
from meteoframe.sources.observations import observations_from_records
from meteoframe.sources.tables import work_dir

COMMIT_SCHEMA = "version bigint, stream string, epoch bigint, batch_id bigint, location string"
MONTHS_SCHEMA = "month int, folder string"
DAY_TOTALS_SCHEMA = (
    "sid string, date date, high_rows bigint, high_n bigint, high_sum double, "
    "low_rows bigint, low_n bigint, low_sum double"
)
STATION_SUMS = ("pairs", "valid_pairs", "midpoint_sum")
STATION_SCHEMA = "sid string, pairs bigint, valid_pairs bigint, midpoint_sum double"
HISTORY_SCHEMA = "batch_id bigint, " + STATION_SCHEMA

__all__ = ["DayTotalsStore", "work_dir"]


class DayTotalsStore:
    """Station-day and station totals merged version by version under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _commits(self) -> DataFrame:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.path}/commits")
        except Exception as exc:  # the commits folder does not exist before the first commit
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], COMMIT_SCHEMA)
            raise

    def latest(self, before: int | None = None) -> Row | None:
        """``version, location`` of the newest commit (before version ``before``), None if there is none."""
        commits = self._commits()
        if before is not None:
            commits = commits.where(F.col("version") < before)
        return commits.agg(F.max_by(F.struct("version", "location"), "version")).first()[0]

    def month_folders(self, commit: Row | None) -> dict[int, list[str]]:
        """The folders whose station-day totals add up to each month's as of ``commit``, by month as ``yyyymm``."""
        folders: dict[int, list[str]] = {}
        for month, folder in self._read(MONTHS_SCHEMA, [f"{commit.location}/months"]).sort("folder").collect() if commit else []:
            folders.setdefault(month, []).append(folder)
        return folders

    def latest_version(self) -> int:
        """The newest committed version, 0 before the first commit."""
        top = self.latest()
        return 0 if top is None else top.version

    def pending(self, records: DataFrame) -> DataFrame:
        """The rows of ``records`` whose batch has not been applied; rows without a batch id are one batch."""
        applied = self._commits().where(F.col("stream").isNull()).select(F.col("batch_id").alias("applied_id")).distinct()
        return records.join(F.broadcast(applied), F.col("batch_id").eqNullSafe(F.col("applied_id")), "left_anti")

    def batch_ids(self, records: DataFrame) -> DataFrame:
        """The different ``batch_id`` of ``records``, written once so that later steps don't go over the records again."""
        listed = f"{self.path}/pending/{uuid.uuid4().hex}"
        records.select(F.col("batch_id").cast("long")).distinct().write.parquet(listed)
        return self._read("batch_id long", [listed])

    def _read(self, schema: str, paths: list[str]) -> DataFrame:
        # The filter tells Spark that nothing is there, so joins with an empty table fall away.
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema).where(F.lit(False))

    def stations(self) -> DataFrame:
        """``sid, tave, pairs`` after the last applied batch."""
        top = self.latest()
        return _means(self._read(STATION_SCHEMA, [f"{top.location}/stations"] if top else []))

    def stations_after(self, batch_id: int) -> DataFrame:
        """``sid, tave, pairs`` as they were right after ``batch_id`` was applied."""
        commit = self._commits().where(F.col("stream").isNull() & (F.col("batch_id") == batch_id)).first()
        if commit is None:
            raise ValueError(f"batch {batch_id} has not been applied")
        base = self.latest(before=commit.version)
        before = self._read(STATION_SCHEMA, [f"{base.location}/stations"] if base else [])
        history = self._read(HISTORY_SCHEMA, [f"{commit.location}/history"])
        upto = history.where(F.col("batch_id").isNull() | (F.col("batch_id") <= batch_id)).drop("batch_id")
        return _means(_newest(before.unionByName(upto)))

    def _write_version(self, base: Row | None, records: DataFrame) -> str:
        """Write the version after ``base`` with ``records`` merged in to a new attempt folder, and return that."""
        location = f"{self.path}/v={base.version + 1 if base else 1}/{uuid.uuid4().hex}"
        # The input's own totals are written first: the months and station-days it
        # touches are then known without going over the input again.
        new = measurement_day_totals(observations_from_records(records, keep=["batch_id"]), by=["batch_id"])
        _write_months(new, f"{location}/day_totals")
        # Read with the declared schema: an input without highs or lows writes no
        # data files, and its totals then read as an empty table.
        written = self._read(DAY_TOTALS_SCHEMA + ", batch_id bigint, month int", [f"{location}/day_totals"]).drop("month")
        # The touched months are the month folders just written: a file listing, not a job.
        touched = sorted({int(m) for f in written.inputFiles() for m in re.findall(r"/month=(\d+)/", f)})
        by_month = self.month_folders(base)
        earlier = self._read(DAY_TOTALS_SCHEMA, [folder for m in touched for folder in by_month.get(m, [])])
        old = merge_day_totals(earlier.join(written.select(*DAY_KEYS), list(DAY_KEYS), "left_semi"))
        for m in touched:
            by_month.setdefault(m, []).append(f"{location}/day_totals/month={m}")
        folders = [(m, folder) for m in sorted(by_month) for folder in by_month[m]]
        self.spark.createDataFrame(folders, MONTHS_SCHEMA).coalesce(1).write.parquet(f"{location}/months")
        before = self._read(STATION_SCHEMA, [f"{base.location}/stations"] if base else [])
        _history(old, written, before).write.parquet(f"{location}/history")
        history = self._read(HISTORY_SCHEMA, [f"{location}/history"]).drop("batch_id")
        _newest(before.unionByName(history)).write.parquet(f"{location}/stations")
        return location

    def _commit(self, base: Row | None, applied: DataFrame, location: str) -> None:
        """Append one row per row of ``applied`` (``stream, epoch, batch_id``) in a single file."""
        version = base.version if base else 0
        if self.latest_version() != version:
            raise RuntimeError(f"another writer has changed {self.path}; apply the input again")
        rows = applied.select(F.lit(version + 1).cast("long").alias("version"), "stream", "epoch", "batch_id", F.lit(location).alias("location"))
        rows.coalesce(1).write.mode("append").parquet(f"{self.path}/commits")

    def apply_epoch(self, records: DataFrame, epoch: int, stream: str) -> None:
        """Merge one micro-batch of delivered records; a replayed epoch is not merged twice.

        ``stream`` names the streaming query, since micro-batch numbers only identify a batch within
        one query.  Micro-batches run one at a time and in order; one that died before its commit is
        built again when it is replayed.
        """
        if not self._commits().where((F.col("stream") == stream) & (F.col("epoch") == epoch)).isEmpty():
            return
        base = self.latest()
        location = self._write_version(base, records.withColumn("batch_id", F.lit(None).cast("long")))
        self._commit(base, self.spark.createDataFrame([(stream, epoch, None)], "stream string, epoch long, batch_id long"), location)

    def apply_batches(self, records: DataFrame, ids: DataFrame | None = None) -> int:
        """Merge the records of all batches that have not been applied yet, in ascending ``batch_id`` order.

        ``ids`` limits them to the batches that it lists as ``batch_id``. Returns the number of newly applied batches (0 when all were applied).
        """
        ids = self.batch_ids(self.pending(self.batch_ids(records) if ids is None else ids))
        count, first, last, unnamed = ids.agg(F.count(F.lit(1)), F.min("batch_id"), F.max("batch_id"), F.count_if(F.col("batch_id").isNull())).first()
        if count:
            # The range lets the scan leave out most other batches before their rows are parsed.
            near = F.col("batch_id").between(first, last) if first is not None else F.lit(False)
            fresh = records.where(near | F.col("batch_id").isNull() if unnamed else near)
            listed = F.broadcast(ids.select(F.col("batch_id").alias("listed_id")))
            fresh = fresh.join(listed, F.col("batch_id").eqNullSafe(F.col("listed_id")), "left_semi")
            base = self.latest()
            location = self._write_version(base, fresh)
            self._commit(base, ids.select(F.lit(None).cast("string").alias("stream"), F.lit(None).cast("long").alias("epoch"), "batch_id"), location)
        return count


def _write_months(day_totals: DataFrame, folder: str) -> None:
    """Write a folder per month; each month's rows are brought together first, so a long record doesn't give a file per month and task."""
    months = day_totals.withColumn("month", F.year("date") * 100 + F.month("date"))
    months.hint("rebalance", "month").write.partitionBy("month").parquet(folder)


def _means(stations: DataFrame) -> DataFrame:
    mean = F.when(F.col("valid_pairs") > 0, F.col("midpoint_sum") / F.col("valid_pairs"))
    return stations.select("sid", mean.alias("tave"), "pairs")


def _newest(stations: DataFrame) -> DataFrame:
    """Each station's latest totals: every change adds pairs, so the most pairs are the newest."""
    latest = F.max_by(F.struct(*STATION_SUMS), "pairs").alias("latest")
    return stations.groupBy("sid").agg(latest).select("sid", "latest.*")


def _history(old: DataFrame, new: DataFrame, stations: DataFrame) -> DataFrame:
    """Station totals after each batch that changed them.

    ``old`` has the station-day totals so far, ``new`` those of each batch alone, ``stations`` the station
    totals so far.  A late low pairs with earlier highs, so totals are first added up per station-day
    in batch order; what each batch changed there then adds up per station.
    """
    order = [F.col("fresh"), F.col("batch_id").asc_nulls_first()]
    none = F.lit(None).cast("long").alias("batch_id")
    days = old.select("*", none, F.lit(False).alias("fresh")).unionByName(new.withColumn("fresh", F.lit(True)))
    earlier = Window.partitionBy(*DAY_KEYS).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    running = days.select("*", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"earlier_{c}") for c in TOTAL_COLUMNS]).where("fresh")
    before, after = pair_columns(lambda c: F.col(f"earlier_{c}")), pair_columns(lambda c: F.col(f"earlier_{c}") + F.col(c))
    changes = running.select("sid", "batch_id", "fresh", *[(after[c] - before[c]).alias(c) for c in STATION_SUMS]).where("pairs > 0")
    changed = changes.groupBy("sid", "batch_id", "fresh").agg(*[F.sum(c).alias(c) for c in STATION_SUMS])
    by_station = Window.partitionBy("sid").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = stations.select("*", none, F.lit(False).alias("fresh")).unionByName(changed)
    totals = steps.select("batch_id", "sid", "fresh", *[F.sum(c).over(by_station).alias(c) for c in STATION_SUMS])
    return totals.where("fresh").drop("fresh")
