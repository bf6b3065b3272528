"""Jobs that look at neighbouring stations: gaps filled from around, and storms that cross stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoframe.operators.components import linked_groups
from meteoframe.operators.sphere import WHOLE_EARTH_KM, cube, distance_km, neighbours, neighbours_in_rings
from meteoframe.sources.tables import stored

# The rings that neighbours are searched in, from 1.2 km to the whole earth; each is twice as wide as the one before.
RINGS_KM = [WHOLE_EARTH_KM / 2**n for n in range(14, -1, -1)]
# On dates with no more highs than this, a gap is compared with all of them.
FEW_HIGHS = 100


def complete_daily_highs(highs: DataFrame, stations: DataFrame, wanted: int = 5, few: int = FEW_HIGHS) -> DataFrame:
    """A high for every station and date of its period, gaps filled from the nearest stations that reported.

    ``highs`` has one row of ``sid, date, tmax`` per station and date, ``stations`` has ``sid, lat, lon``; stations without
    a position take no part. A gap gets the plain mean of the ``wanted`` nearest highs of that date, or of all if there are
    fewer; of equally distant stations the smaller sid counts first. ``neighbours`` and ``farthest_km`` tell how many were
    used and how far they lie.

    Neighbours are searched in growing rings, which start small where stations are dense, so a gap meets about as many
    neighbours in a large network as in a small one. It is settled once a ring holds enough highs of its date. Distances
    are computed per pair of stations, not per date. Dates with at most ``few`` highs need no rings.
    """
    highs = stored(highs.join(stations, "sid", "left_semi").select("sid", "date", "tmax"), "highs")
    periods = highs.groupBy("sid").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    reporting = stored(stations.join(periods, "sid"), "reporting")
    before = F.lag("date").over(Window.partitionBy("sid").orderBy("date"))
    breaks = highs.select("sid", "date", before.alias("before")).filter(F.datediff("date", "before") > 1)
    missing = breaks.select("sid", F.explode(F.sequence(F.date_add("before", 1), F.date_sub("date", 1))).alias("date"))
    reports = highs.groupBy("date").agg(F.count(F.lit(1)).alias("reports"))
    gaps = stored(missing.join(reports, "date", "left"), "gaps")

    unknown = gaps.filter("reports IS NULL").select("sid", "date", F.lit(None).cast("double").alias("tmax"), F.lit(0).alias("neighbours"), F.lit(None).cast("double").alias("farthest_km"))
    others = highs.select(F.col("sid").alias("other_sid"), "date", F.col("tmax").alias("other_tmax"))
    few = max(few, wanted)
    settled = [unknown, _nearest_mean(_all_of_date(gaps.filter(F.col("reports") <= few), others, reporting, few), wanted)]
    left = gaps.filter(F.col("reports") > few).select("sid", "date")
    start = None
    for wider in range(len(RINGS_KM)):
        if left.isEmpty():
            break
        start = start or stored(first_rings(reporting, 2 * wanted), "rings")
        ring = F.least(F.col("ring") * 2**wider, F.lit(WHOLE_EARTH_KM))
        around = neighbours_in_rings(start.join(left, "sid", "left_semi").withColumn("ring", ring), reporting, RINGS_KM[wider:], keep=("first", "last"))
        # Stations outside their period have no high, so they are not looked up.
        # The gaps are few rows but meet many neighbours, so they are spread over the cluster first.
        spread = left.repartition(int(left.sparkSession.conf.get("spark.sql.shuffle.partitions")), "sid", "date")
        known = spread.join(around, "sid").filter("date BETWEEN first AND last").drop("first", "last").join(others, ["other_sid", "date"])
        found = stored(_nearest_mean(known, wanted).filter(F.col("neighbours") == wanted), "found")
        settled.append(found)
        left = stored(left.join(found, ["sid", "date"], "left_anti"), "gaps")
    own = highs.select("sid", "date", "tmax", F.lit(False).alias("filled"), F.lit(0).alias("neighbours"), F.lit(None).cast("double").alias("farthest_km"))
    for part in settled:
        own = own.unionByName(part.withColumn("filled", F.lit(True)))
    return own


def first_rings(stations: DataFrame, enough: int) -> DataFrame:
    """``sid, lat, lon, ring``: the smallest of ``RINGS_KM`` whose cube around the station holds ``enough`` stations."""
    axes = ["ring", "x", "y", "z"]
    placed = stations.select("sid", "lat", "lon", F.explode(F.array(*[F.lit(km) for km in RINGS_KM])).alias("ring"))
    placed = placed.select("sid", "ring", *cube(F.col("ring")))
    crowded = placed.groupBy(*axes).agg(F.count(F.lit(1)).alias("stations")).filter(F.col("stations") >= enough)
    rings = placed.join(crowded, axes, "left_semi").groupBy("sid").agg(F.min("ring").alias("ring"))
    return stations.join(rings, "sid", "left").select("sid", "lat", "lon", F.coalesce("ring", F.lit(WHOLE_EARTH_KM)).alias("ring"))


def _all_of_date(gaps: DataFrame, others: DataFrame, stations: DataFrame, few: int) -> DataFrame:
    """Each gap with every high of its date and the way there, for dates with at most ``few`` highs."""
    place = stations.select("sid", "lat", "lon")
    other_place = stations.select(F.col("sid").alias("other_sid"), F.col("lat").alias("other_lat"), F.col("lon").alias("other_lon"))
    dates = others.groupBy("date").agg(F.count(F.lit(1)).alias("reports")).filter(F.col("reports") <= few)
    reported = others.join(dates, "date", "left_semi").join(other_place, "other_sid")
    apart = distance_km(F.col("lat"), F.col("lon"), F.col("other_lat"), F.col("other_lon"))
    return gaps.join(place, "sid").join(reported, "date").select("sid", "date", "other_sid", "other_tmax", apart.alias("km"))


def _nearest_mean(known: DataFrame, wanted: int) -> DataFrame:
    """``tmax, neighbours, farthest_km`` per gap from the ``wanted`` nearest of its rows ``sid, date, other_sid, other_tmax, km``."""
    nearest = F.row_number().over(Window.partitionBy("sid", "date").orderBy("km", "other_sid"))
    return (
        known.withColumn("place", nearest)
        .filter(F.col("place") <= wanted)
        .groupBy("sid", "date")
        .agg(F.avg("other_tmax").alias("tmax"), F.count(F.lit(1)).cast("int").alias("neighbours"), F.max("km").alias("farthest_km"))
    )


def rain_storms(reports: DataFrame, stations: DataFrame, km: float = 100.0) -> DataFrame:
    """Storms: reports of heavy rain linked in space and time.

    ``reports`` has one row of ``sid, date, value`` per station and date. Two are linked when their stations lie at most
    ``km`` apart and their dates at most a day. One row per group of linked reports: its period, the smallest sid on the
    first date, the number of stations and reports, and the largest value.

    Successive days at one station are joined to spells first, so the search for groups starts from one node a spell.
    """
    known = reports.join(stations, "sid", "left_semi").select("sid", "date", "value")
    number = F.row_number().over(Window.partitionBy("sid").orderBy("date"))
    start = F.min("date").over(Window.partitionBy("sid", "run"))
    runs = known.withColumn("run", F.date_sub("date", number))
    # A node's text sorts by its first date, then by station.
    spells = stored(runs.select("sid", "date", "value", F.concat(start.cast("string"), F.lit(" "), "sid").alias("node")), "rain")

    raining = stations.join(spells, "sid", "left_semi")
    pairs = neighbours(raining, raining, km).filter("sid <> other_sid").select("sid", "other_sid")
    days = spells.select("sid", F.explode(F.array("date", F.date_add("date", 1))).alias("date"), F.col("node").alias("a"))
    others = spells.select(F.col("sid").alias("other_sid"), "date", F.col("node").alias("b"))
    groups = linked_groups(days.join(pairs, "sid").join(others, ["other_sid", "date"]).select("a", "b"))
    storm = F.coalesce("first", "node")
    return (
        spells.join(groups, "node", "left")
        .groupBy(storm.alias("storm"))
        .agg(
            F.min(F.struct("date", "sid")).alias("start"),
            F.max("date").alias("end_date"),
            F.count_distinct("sid").alias("stations"),
            F.count(F.lit(1)).alias("reports"),
            F.max("value").alias("wettest"),
        )
        .select(F.col("start.date").alias("start_date"), F.col("start.sid").alias("first_sid"), "end_date", "stations", "reports", "wettest")
    )
