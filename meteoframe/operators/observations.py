"""Operators over typed observations: select, pair, convert and average temperatures.

Highs and lows pair on station and date, and every high pairs with every low, so
m highs and n lows of one station-day give m*n pairs.  The pair table itself is
produced only where it is the result (:func:`pair_measurements`,
:func:`daily_mean_fahrenheit`, :func:`attach_stations`); there the join salts the
station-days whose pair count is large.  Every aggregate over pairs instead
starts from :func:`measurement_day_totals`, one row per station-day with the
row count, non-NULL count and sum of each side, from which pair counts and
midpoint sums follow exactly.  That keeps one busy station, however many rows
it reports, to a few hundred rows per map task before any shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteoframe.functions.temperature import fahrenheit_midpoint
from meteoframe.operators.skew import hot_keys, salted_equi_join
from meteoframe.sources.tables import stored

HIGH = "TMAX"
LOW = "TMIN"
DAY_KEYS = ("sid", "date")


def filter_measurement(obs: DataFrame, mtype: str = HIGH) -> DataFrame:
    """Observations of one measurement type, matched exactly (case and blanks count)."""
    return obs.filter(F.col("mtype") == F.lit(mtype))


def name_measurement(obs: DataFrame, mtype: str = HIGH, name: str | None = None) -> DataFrame:
    """``sid, date, <name>`` for one measurement type; ``name`` defaults to the lower-case type."""
    return filter_measurement(obs, mtype).select("sid", "date", F.col("value").alias(name or mtype.lower()))


def _precedes(cols: Sequence[str], cutoff: Sequence) -> Column:
    """The row sorts before ``cutoff`` in ascending order of ``cols`` with NULLs first."""
    if not cols:
        return F.lit(False)
    first, value = F.col(cols[0]), F.lit(cutoff[0])
    before = F.lit(False) if cutoff[0] is None else first.isNull() | (first < value)
    return before | (first.eqNullSafe(value) & _precedes(cols[1:], cutoff[1:]))


def _cutoffs(rows: DataFrame, group: str | None, cols: Sequence[str], wanted: Column) -> list:
    """Per group the value of ``cols`` where row number ``wanted`` falls, with the rows before it (``_before``)."""
    keys = [group] if group else []
    counts = rows.groupBy(*keys, *cols).agg(F.count(F.lit(1)).alias("_rows"))
    order = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in cols])
    ranked = counts.withColumn("_upto", F.sum("_rows").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    before = F.col("_upto") - F.col("_rows")
    return ranked.withColumn("_before", before).filter((before < wanted) & (F.col("_upto") >= wanted)).collect()


def first_rows(df: DataFrame, n: int, order_by: Sequence[str], group: str | None = None) -> DataFrame:
    """The first ``n`` rows of ``df`` in ascending ``order_by`` order (NULLs first), or of each ``group``.

    Rows that tie on every ordering column are taken as interchangeable.  ``group`` must
    have few values.  Instead of a top-n (where every task sends its own n rows to a single
    task), two count tables find where the n-th row falls: one row per value of the first
    ordering column (for example per station), then one per value of the others within that
    station only.  Rows before the cutoff are then kept by a filter, and the rows at the
    cutoff fill the remainder.  So ``df`` is read three times, however many groups it has.
    """
    if n <= 0:
        return df.filter(F.lit(False))
    lead, *rest = order_by
    in_group = (lambda g: F.col(group).eqNullSafe(F.lit(g))) if group else (lambda g: F.lit(True))
    name = (lambda row: row[group]) if group else (lambda row: None)
    hits = {name(r): r for r in _cutoffs(df, group, [lead], F.lit(n))}
    if not hits:  # every group has fewer rows than n
        return df
    at_lead, wanted = F.lit(False), F.lit(None).cast("bigint")
    for g, hit in hits.items():
        at_lead = at_lead | (in_group(g) & F.col(lead).eqNullSafe(F.lit(hit[lead])))
        wanted = F.when(in_group(g), F.lit(n - hit["_before"])).otherwise(wanted)
    inner = {name(r): r for r in _cutoffs(df.filter(at_lead), group, rest, wanted)} if rest else hits
    keep, known, missing = F.lit(False), F.lit(False), []
    for g, hit in hits.items():
        cutoff = [hit[lead], *[inner[g][c] for c in rest]]
        keep, known = keep | (in_group(g) & _precedes(order_by, cutoff)), known | in_group(g)
        left = n - hit["_before"] - (inner[g]["_before"] if rest else 0)
        missing.append((g, cutoff, left))
    kept = df.filter(keep | ~known)
    for g, cutoff, left in missing:
        if set(df.columns) == {*order_by, *([group] if group else [])}:
            # Rows equal on every column are identical: repeat the cutoff row.
            values = dict(zip(order_by, cutoff)) | ({group: g} if group else {})
            row = F.struct(*[F.lit(values[c]).cast(df.schema[c].dataType).alias(c) for c in df.columns])
            copies = df.sparkSession.range(left).select(row.alias("_r")).select("_r.*")
        else:
            same = in_group(g)
            for c, value in zip(order_by, cutoff):
                same = same & F.col(c).eqNullSafe(F.lit(value))
            copies = df.filter(same).limit(left)
        kept = kept.unionByName(copies)
    return kept


def cap_measurements(named: DataFrame, n: int = 100_000, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a fixed ascending order (NULLs first).

    The order defaults to every column of ``named`` (``sid, date`` and the value),
    so rows that tie are identical and the capped multiset is well defined.  See
    :func:`first_rows` for how the cutoff is found without funnelling rows into
    one task.
    """
    return first_rows(named, n, list(order_by or named.columns))


def _dated(named: DataFrame) -> DataFrame:
    return named.filter(F.col("date").isNotNull())


def pair_measurements(
    obs: DataFrame,
    high: str = HIGH,
    low: str = LOW,
    hot_pairs: int = 2_000_000,
    highs: DataFrame | None = None,
    lows: DataFrame | None = None,
) -> DataFrame:
    """Every high paired with every low of the same station and non-NULL date.

    Output ``sid, date, tmax, tmin``; NULL values pair like any other.  A station-day
    with more than ``hot_pairs`` pairs is spread over about ``pairs / hot_pairs`` tasks
    (see :func:`salted_equi_join`); further columns of ``obs``, such as the delivery time, help to
    spread rows of equal value.  ``highs``/``lows`` may be given pre-selected (for
    example capped) as ``sid, date, tmax`` and ``sid, date, tmin``.
    """
    spread = _delivery_columns(obs) if highs is None and lows is None else []
    h = _dated(highs) if highs is not None else _side(obs, high, "tmax", spread)
    lo = _dated(lows) if lows is not None else _side(obs, low, "tmin", spread)
    hot = hot_station_days(obs, high, low, hot_pairs, highs, lows)
    return salted_equi_join(h, lo, DAY_KEYS, hot, spread).select("sid", "date", "tmax", "tmin")


def _delivery_columns(obs: DataFrame) -> list[str]:
    return [c for c in obs.columns if c not in ("sid", "date", "mtype", "value")]


def _side(obs: DataFrame, mtype: str, name: str, spread: Sequence[str]) -> DataFrame:
    return _dated(filter_measurement(obs, mtype)).select("sid", "date", F.col("value").alias(name), *spread)


def hot_station_days(
    obs: DataFrame,
    high: str = HIGH,
    low: str = LOW,
    hot_pairs: int = 2_000_000,
    highs: DataFrame | None = None,
    lows: DataFrame | None = None,
) -> DataFrame:
    """The station-days with more than ``hot_pairs`` high-low pairs, and how to split them.

    Found from one aggregation over both sides (one scan of the observations) and stored, since the
    pairing uses them twice.  There are at most (number of pairs) / ``hot_pairs`` of them.
    """
    totals = measurement_day_totals(obs, high, low, highs, lows)
    return stored(hot_keys(totals, DAY_KEYS, "high_rows", "low_rows", hot_pairs), "hot-days")


def pair_on_condition(obs: DataFrame, high: str = HIGH, low: str = LOW, hot_pairs: int = 2_000_000) -> DataFrame:
    """The pairing with both sides' keys kept.

    ``high_sid = low_sid AND high_date = low_date``, with NULL dates never matching.
    Output ``high_sid, high_date, tmax, low_sid, low_date, tmin``.
    """
    pairs = pair_measurements(obs, high, low, hot_pairs)
    return pairs.select(
        F.col("sid").alias("high_sid"),
        F.col("date").alias("high_date"),
        "tmax",
        F.col("sid").alias("low_sid"),
        F.col("date").alias("low_date"),
        "tmin",
    )


def daily_mean_fahrenheit(pairs: DataFrame) -> DataFrame:
    """``sid, date, tave`` with the midpoint of each pair in degrees Fahrenheit."""
    return pairs.select("sid", "date", fahrenheit_midpoint("tmax", "tmin").alias("tave"))


def measurement_day_totals(
    obs: DataFrame,
    high: str = HIGH,
    low: str = LOW,
    highs: DataFrame | None = None,
    lows: DataFrame | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """One row per station-day with dated highs or lows, and the totals of each side.

    Columns ``sid, date, high_rows, high_n, high_sum, low_rows, low_n, low_sum``:
    rows counts every row, ``*_n`` the non-NULL values and ``*_sum`` their sum.
    The totals add up across any split of the input, which is what lets streaming
    and incremental jobs merge them batch by batch.  ``by`` names further columns of
    ``obs`` to keep apart, such as the delivery batch.
    """
    if highs is not None or lows is not None:
        parts = _dated(highs.select("sid", "date", F.lit(high).alias("mtype"), F.col("tmax").alias("value"))).unionByName(
            _dated(lows.select("sid", "date", F.lit(low).alias("mtype"), F.col("tmin").alias("value")))
        )
    else:
        parts = obs.filter(F.col("mtype").isin(high, low) & F.col("date").isNotNull())
    is_high = F.col("mtype") == F.lit(high)
    is_low = F.col("mtype") == F.lit(low)
    return parts.groupBy(*DAY_KEYS, *by).agg(
        F.count_if(is_high).alias("high_rows"),
        F.count(F.when(is_high, F.col("value"))).alias("high_n"),
        F.coalesce(F.sum(F.when(is_high, F.col("value"))), F.lit(0.0)).alias("high_sum"),
        F.count_if(is_low).alias("low_rows"),
        F.count(F.when(is_low, F.col("value"))).alias("low_n"),
        F.coalesce(F.sum(F.when(is_low, F.col("value"))), F.lit(0.0)).alias("low_sum"),
    )


TOTAL_COLUMNS = ("high_rows", "high_n", "high_sum", "low_rows", "low_n", "low_sum")


def merge_day_totals(*totals: DataFrame) -> DataFrame:
    """Add up station-day totals coming from several inputs."""
    combined = totals[0]
    for t in totals[1:]:
        combined = combined.unionByName(t)
    return combined.groupBy(*DAY_KEYS).agg(*[F.sum(c).alias(c) for c in TOTAL_COLUMNS])


def pair_columns(total: Callable[[str], Column] = F.col) -> dict[str, Column]:
    """Pair statistics of a station-day; ``total`` gives each of its ``TOTAL_COLUMNS``.

    ``pairs = high_rows * low_rows``; ``valid_pairs = high_n * low_n`` (pairs with a
    non-NULL midpoint); ``midpoint_sum`` is the sum of their midpoints, since
    summing ``(h + l) / 20 * 1.8 + 32`` over all non-NULL pairs gives
    ``(sum_h * n_l + sum_l * n_h) / 20 * 1.8 + 32 * n_h * n_l``.
    """
    h_n, l_n = total("high_n"), total("low_n")
    pair_sum = total("high_sum") * l_n + total("low_sum") * h_n
    return {
        "pairs": total("high_rows") * total("low_rows"),
        "valid_pairs": h_n * l_n,
        "midpoint_sum": pair_sum / F.lit(20.0) * F.lit(1.8) + F.lit(32.0) * h_n * l_n,
    }


def pair_totals(day_totals: DataFrame) -> DataFrame:
    """Per station-day pair statistics from side totals, as in ``pair_columns``."""
    return day_totals.select("sid", "date", "high_rows", "low_rows", *[c.alias(name) for name, c in pair_columns().items()])


def _mean(total: Column, count: Column) -> Column:
    return F.when(count > 0, total / count)


def station_mean_temperature(day_totals: DataFrame) -> DataFrame:
    """``sid, tave``: mean midpoint over every pair of the station, NULL if all are NULL.

    Only stations with at least one pair appear; repeated pairs weigh more.
    """
    pairs = pair_totals(day_totals).filter(F.col("pairs") > 0)
    return pairs.groupBy("sid").agg(
        _mean(F.sum("midpoint_sum"), F.sum("valid_pairs")).alias("tave")
    )


def station_means_with_pairs(day_totals: DataFrame) -> DataFrame:
    """``sid, tave, pairs``: the station mean and the station's number of pairs."""
    pairs = pair_totals(day_totals).filter(F.col("pairs") > 0)
    return pairs.groupBy("sid").agg(
        _mean(F.sum("midpoint_sum"), F.sum("valid_pairs")).alias("tave"),
        F.sum("pairs").alias("pairs"),
    )


def station_monthly_mean_temperature(day_totals: DataFrame) -> DataFrame:
    """``sid, month, tave``: mean midpoint per station and calendar month."""
    pairs = pair_totals(day_totals).filter(F.col("pairs") > 0)
    return pairs.groupBy("sid", F.month("date").alias("month")).agg(
        _mean(F.sum("midpoint_sum"), F.sum("valid_pairs")).alias("tave")
    )


def station_pair_counts(day_totals: DataFrame) -> DataFrame:
    """Per station: dated high and low rows, pairs, and days with at least one pair."""
    t = pair_totals(day_totals)
    return t.groupBy("sid").agg(
        F.sum("high_rows").alias("high_rows"),
        F.sum("low_rows").alias("low_rows"),
        F.sum("pairs").alias("pairs"),
        F.count_if(F.col("pairs") > 0).alias("paired_days"),
    )


def attach_stations(df: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Inner join with the catalogue on ``sid``: adds ``lat, lon, name``.

    Unknown stations drop out and a station listed twice gives two rows.  The
    catalogue is small (one row per station), so Spark's adaptive planner
    broadcasts it when its measured size allows and shuffles otherwise.
    """
    return df.join(catalogue.select("sid", "lat", "lon", "name"), "sid", "inner")


def station_temperature_map(day_totals: DataFrame, catalogue: DataFrame) -> DataFrame:
    """``sid, tave, lat, lon, name``: station means joined to their catalogue rows.

    The mean is taken before the join, so the join sees one row per station.
    """
    return attach_stations(station_mean_temperature(day_totals), catalogue).select(
        "sid", "tave", "lat", "lon", "name"
    )
