"""Stations that report under two ids, recognised by their readings."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoframe.sources.tables import stored

# Stations of one tile; two tiles are compared in one task. Every station is sent once to each tile, so large tiles save
# shuffling. Long records get smaller ones, so that a tile's matrix has about TILE_CELLS cells.
TILE_STATIONS = 4000
LEAST_TILE_STATIONS = 500
TILE_CELLS = 4_000_000
# Stations whose products with the other tile are held at a time.
BLOCK_STATIONS = 500


def stations_under_two_ids(
    highs: DataFrame, min_dates: int = 30, min_equal: float = 0.9, tile_stations: int = TILE_STATIONS
) -> DataFrame:
    """Pairs of ids with a high on at least ``min_dates`` common dates, equal on at least ``min_equal`` of them.

    ``highs`` has one row of ``sid, date, tmax`` per station and date.  Returns ``sid, other_sid, shared_dates,
    equal_dates`` with ``sid`` first in order.

    Every pair has to be compared on all its dates, as two ids may have few dates in common and still be
    one station.  Joining the readings on date and value would give a row for every coincidence, so the
    stations are dealt into tiles of equal size instead, and each two tiles meet once as matrices of stations and dates.
    Only pairs that pass leave a task.  What is shuffled is one row per station for each tile.
    """
    series = highs.groupBy("sid").agg(F.sort_array(F.collect_list(F.struct(F.unix_date("date").alias("day"), "tmax"))).alias("days"))
    series = stored(series.filter(F.size("days") >= min_dates), "series")
    dates = series.select(F.explode("days.day")).distinct().count()
    tile_stations = min(tile_stations, max(LEAST_TILE_STATIONS, TILE_CELLS // max(1, dates)))
    tiles = max(1, math.ceil(series.count() / tile_stations))
    own = F.pmod(F.xxhash64("sid"), F.lit(tiles)).cast("int")
    partners = F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))
    dealt = series.select("sid", F.col("days.day").alias("days"), F.col("days.tmax").alias("highs"), own.alias("own"), partners.alias("partner"))
    met = dealt.select("sid", "days", "highs", "own", F.least("own", "partner").alias("low"), F.greatest("own", "partner").alias("high"))

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        low, high = key
        first, second = rows[rows["own"] == low], rows[rows["own"] == high]
        found = equal_series(_matrix(rows, first), _matrix(rows, second), min_dates, min_equal)
        names, others = first["sid"].to_numpy(), second["sid"].to_numpy()
        pairs = [(*sorted((names[i], others[j]), key=str.encode), shared, equal) for i, j, shared, equal in found if low != high or i < j]
        return pd.DataFrame(pairs, columns=["sid", "other_sid", "shared_dates", "equal_dates"])

    return met.groupBy("low", "high").applyInPandas(compare, "sid string, other_sid string, shared_dates bigint, equal_dates bigint")


def _matrix(rows: pd.DataFrame, chosen: pd.DataFrame) -> np.ndarray:
    """One row per chosen station and one column per date that any station of the task has; NaN where it has no high."""
    columns = np.unique(np.concatenate(rows["days"].to_list()))
    out = np.full((len(chosen), len(columns)), np.nan)
    for place, (days, highs) in enumerate(zip(chosen["days"], chosen["highs"])):
        out[place, np.searchsorted(columns, days)] = highs
    return out


def equal_series(first: np.ndarray, second: np.ndarray, min_dates: int, min_equal: float) -> list[tuple[int, int, int, int]]:
    """Rows of both matrices that agree, with their number of common and of equal values.

    Every value is given a sign that follows from the value and its column. Equal values add one to the product of two
    rows of signs and others take away one at most, so rows that agree have a product of at least ``2 * equal - shared``.
    Hardly any others reach it, and only rows that do are compared value by value.
    """
    signs, other_signs = _signs(first), _signs(second)
    known, other_known = np.abs(signs), np.abs(other_signs)
    at_once = max(1, TILE_CELLS // max(1, first.shape[1]))
    found = []
    for start in range(0, len(first), BLOCK_STATIONS):
        rows = slice(start, start + BLOCK_STATIONS)
        shared = known[rows] @ other_known.T
        # The slack covers the rounding of the products' bound.
        near = (shared >= min_dates) & (signs[rows] @ other_signs.T >= (2 * min_equal - 1) * shared - 0.01)
        ours, theirs = np.nonzero(near)
        for part in range(0, len(ours), at_once):
            i, j = ours[part : part + at_once], theirs[part : part + at_once]
            common, equal = shared[i, j], (first[start + i] == second[j]).sum(axis=1)
            # The slack keeps a share of exactly the minimum, such as 27 of 30, from being lost to rounding.
            agree = equal >= min_equal * common.astype(np.float64) - 1e-6
            found += zip((start + i[agree]).tolist(), j[agree].tolist(), common[agree].astype(int).tolist(), equal[agree].tolist())
    return found


def _signs(values: np.ndarray) -> np.ndarray:
    """1 or -1 for every value, the same for equal values of a column; 0 where there is none."""
    # Adding zero turns -0.0 into 0.0, which it equals.
    bits = (values + 0.0).view(np.uint64) ^ (np.arange(values.shape[1], dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    mixed = (bits ^ (bits >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return np.where(np.isnan(values), 0, np.where(mixed >> np.uint64(63), 1, -1)).astype(np.float32)
