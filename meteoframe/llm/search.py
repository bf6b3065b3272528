"""Exact search for the vectors with the highest inner products."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Candidates in one bucket and queries in one block.
BUCKET_ROWS = 4096
BLOCK_ROWS = 1024
# From this local cosine on, single coordinates tell candidates apart better than lengths.
COORDINATE_COSINE = 0.3
# Steps of length per doubling, and the highest step: longer vectors have no exact products.
LEVELS_PER_DOUBLING = 8
TOP_LEVEL = 27 * LEVELS_PER_DOUBLING
_SLACK = 1e-9
_PACKED = "ids binary, vectors binary, lengths binary, width int, longest double"


def quantise(embeddings: DataFrame, steps: int = 256) -> DataFrame:
    """``vec_id`` and ``vector``: each component times ``steps``, rounded down, as doubles.

    Rows whose vector is null or holds a null or non-finite component are left out, as no product is
    defined for them.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * steps).cast("double"))
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return embeddings.where(F.col("embedding").isNotNull() & finite).select("vec_id", whole.alias("vector"))


def top_products(vectors: DataFrame, query_step: int = 50, k: int = 5) -> DataFrame:
    """For each query the ``k`` other vectors with the highest inner products.

    ``vectors`` has ``vec_id`` and ``vector`` with whole numbers as doubles; sums of products stay exact below 2 to the 53rd.
    Queries are the rows whose id is divisible by ``query_step``; rows with a query's own id are never its results. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, ties going to the smaller id. Shorter
    vectors count as padded with zeros. Rows repeated with the same id and vector count once.

    Candidates are sorted by length and packed into buckets. Each query is first compared with the bucket of the
    longest vectors, which gives a score that its results must reach. That score, divided by the query's length, is the
    least length that a result can have. Queries are packed by it into blocks, and a block only meets the buckets that
    hold vectors as long. There the score, divided by both lengths, is the least cosine worth looking at: a high one
    bounds the query's largest coordinates in a candidate; a low one bounds its length. Products are
    computed for what is left.
    """
    distinct = vectors.distinct()
    buckets = distinct.withColumn("size", _length("vector")).repartitionByRange(F.desc("size"), "vec_id")
    buckets = buckets.sortWithinPartitions(F.desc("size"), "vec_id").mapInArrow(_packer(BUCKET_ROWS), _PACKED)
    buckets = buckets.withColumn("part", F.monotonically_increasing_id()).checkpoint()
    # One short row per bucket is enough to number them without gaps, the longest vectors first.
    place = F.row_number().over(Window.orderBy(F.desc("longest"), "part")) - 1
    numbers = buckets.select("part", "longest", place.alias("bucket"))
    buckets = buckets.join(numbers.select("part", "bucket"), "part")

    queries = distinct.where(F.col("vec_id") % query_step == 0).repartition(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)))
    queries = queries.mapInArrow(_packer(BLOCK_ROWS), _PACKED).withColumn("bucket", F.lit(0))
    first = F.broadcast(buckets.orderBy("bucket").limit(1))
    started = _pairs(queries, first).mapInArrow(_starter(k), "vec_id bigint, vector array<double>, floor double, least double")
    started = started.checkpoint().repartitionByRange("least", "vec_id").sortWithinPartitions("least", "vec_id")
    # The least length of a block is that of its first query.
    blocks = started.mapInArrow(_packer(BLOCK_ROWS), f"{_PACKED}, floors binary, least double").checkpoint()
    pairs = _pairs(_meetings(blocks, numbers), buckets)
    found = pairs.mapInArrow(_searcher(k), "query_id bigint, vec_id bigint, score bigint")
    place = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.distinct().withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _meetings(blocks: DataFrame, numbers: DataFrame) -> DataFrame:
    """A row for each block and ``bucket`` with vectors long enough for it.

    Buckets are numbered by falling length, so these are the first ones. How many is looked up by steps of
    length, of which there are at most ``TOP_LEVEL`` + 1.
    """
    counts = dict(numbers.groupBy(_level("longest")).count().collect())
    reach = [sum(n for level, n in counts.items() if level >= least) for least in range(TOP_LEVEL + 1)]
    near = F.get(F.array(*map(F.lit, reach)), _level("least"))
    return blocks.withColumn("near", near).where("near > 0").withColumn("bucket", F.explode(F.sequence(F.lit(0), (F.col("near") - 1).cast("int"))))


def _level(length: str) -> Column:
    return F.least(F.floor(F.log2(F.greatest(length, F.lit(1.0))) * LEVELS_PER_DOUBLING), F.lit(TOP_LEVEL)).cast("int")


def _length(vector: str) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x * x))


def _pairs(queries: DataFrame, buckets: DataFrame) -> DataFrame:
    """Each block of queries next to the bucket that its row names."""
    other = [F.col(c).alias(f"bucket_{c}") for c in ("ids", "vectors", "lengths", "width")]
    return queries.join(buckets.select("bucket", *other), "bucket")


def _packer(most_rows: int):
    """Pack sorted rows into matrices of at most ``most_rows`` rows and some MB, one output row each.

    If the rows have a ``floor`` and a ``least`` length, the packed row has all floors and the smallest length.
    """

    def pack(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(parts).combine_chunks()
        matrix = _matrix(rows["vector"].combine_chunks())
        lengths = np.sqrt((matrix * matrix).sum(axis=1))
        packed = {
            "ids": rows["vec_id"].to_numpy().astype(np.int64).tobytes(), "vectors": matrix.tobytes(), "lengths": lengths.tobytes(),
            "width": matrix.shape[1], "longest": lengths.max(),
        }
        if "floor" in rows.column_names:
            packed |= {"floors": rows["floor"].to_numpy().tobytes(), "least": rows["least"].to_numpy().min()}
        types = {"width": pa.int32(), "longest": pa.float64(), "least": pa.float64()}
        return pa.record_batch([pa.array([v], types.get(c, pa.binary())) for c, v in packed.items()], list(packed))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held, rows = [], 0, most_rows
        for batch in batches:
            start = 0
            if batch.num_rows and not held:
                rows = max(1, min(most_rows, 500_000 // max(1, len(batch.column("vector")[0]))))
            while start < batch.num_rows:
                parts.append(batch.slice(start, rows - held))
                held, start = held + parts[-1].num_rows, start + parts[-1].num_rows
                if held == rows:
                    yield pack(parts)
                    parts, held = [], 0
        if held:
            yield pack(parts)

    return run


def _matrix(lists: pa.ListArray) -> np.ndarray:
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(sizes), max(1, sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _starter(k: int):
    """Search each row's bucket for each of its queries, to learn how good and how long their results must be at least."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            (queries, own, lengths), best = _search(row, np.full(len(row["ids"]) // 8, -np.inf), k)
            floors = np.array([scores.min() if len(scores) == k else -np.inf for _, scores in best])
            least = np.where(floors > 0, floors / np.maximum(lengths, 1e-300) * (1 - _SLACK), 0.0)
            starts = pa.array(np.arange(len(own) + 1) * queries.shape[1], pa.int32())
            vectors = pa.ListArray.from_arrays(starts, pa.array(queries.ravel()))
            yield pa.record_batch([pa.array(own), vectors, pa.array(floors), pa.array(least)], ["vec_id", "vector", "floor", "least"])

    return run


def _searcher(k: int):
    """Search each row's bucket for the results of each of its queries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            (_, own, _), best = _search(row, np.frombuffer(row["floors"]), k)
            columns = [np.repeat(own, [len(i) for i, _ in best]), *(np.concatenate(x).astype(np.int64) for x in zip(*best))]
            yield pa.record_batch([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    return run


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for place in range(batch.num_rows):
            yield from batch.slice(place, 1).to_pylist()


def _search(row: dict, floors: np.ndarray, k: int) -> tuple[tuple[np.ndarray, ...], list[tuple[np.ndarray, np.ndarray]]]:
    """The row's queries, their ids and lengths; and for each the ids and scores of the best in the row's bucket."""
    queries, own, lengths = _unpack(row, "")
    vectors, ids, sizes = _unpack(row, "bucket_")
    width = max(queries.shape[1], vectors.shape[1])
    queries, vectors = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (queries, vectors))
    bucket = Bucket(vectors, ids, sizes)
    return (queries, own, lengths), [bucket.search(*query, k) for query in zip(queries, own, lengths, floors)]


def _unpack(row: dict, prefix: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vectors = np.frombuffer(row[f"{prefix}vectors"]).reshape(-1, row[f"{prefix}width"])
    return vectors, np.frombuffer(row[f"{prefix}ids"], np.int64), np.frombuffer(row[f"{prefix}lengths"])


class Bucket:
    """Candidates of similar length."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, lengths: np.ndarray):
        order = np.argsort(-lengths, kind="stable")
        self.vectors, self.ids, self.lengths = vectors[order], ids[order], lengths[order]
        self.by_coordinate = np.ascontiguousarray((self.vectors / np.maximum(self.lengths, 1e-300)[:, None]).T)

    def search(self, query: np.ndarray, own: int, length: float, floor: float, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the best candidates that reach ``floor``."""
        chosen = self._candidates(query, length, floor)
        chosen = chosen[self.ids[chosen] != own]
        scores = self.vectors[chosen] @ query
        kept = scores >= floor
        ids, scores = self.ids[chosen[kept]], scores[kept]
        order = np.lexsort((ids, -scores))[:k]
        return ids[order], scores[order]

    def _candidates(self, query: np.ndarray, length: float, floor: float) -> np.ndarray:
        everyone = np.arange(len(self.ids))
        if floor <= 0 or not length:
            return everyone
        cosine = floor / (length * self.lengths[0]) - _SLACK if self.lengths[0] else np.inf
        if cosine > 1:
            return everyone[:0]
        if cosine < COORDINATE_COSINE:
            return everyone[: np.searchsorted(-self.lengths, -floor / length * (1 - _SLACK), side="right")]
        # Two unit vectors with this cosine differ in a coordinate by a bounded amount only.
        unit = query / length
        chosen = everyone
        for axis in np.argsort(-np.abs(unit))[:3]:
            spread = np.sqrt(max(0.0, (1 - cosine * cosine) * (1 - unit[axis] ** 2))) + _SLACK
            most = 2.0 if unit[axis] >= cosine else unit[axis] * cosine + spread
            least = -2.0 if unit[axis] <= -cosine else unit[axis] * cosine - spread
            value = self.by_coordinate[axis][chosen]
            chosen = chosen[(value >= least) & (value <= most)]
        return chosen
