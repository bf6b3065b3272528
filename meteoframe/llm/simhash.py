"""Near-duplicate documents by SimHash fingerprints within a few bits of each other."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoframe.llm.batches import map_texts, utf8
from meteoframe.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
# Fingerprints of one grid cell that a single task compares; larger cells are tiled.
TILE_ROWS = 20_000

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_SEED = 42
_EVEN_BITS = 0x5555555555555555


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and the 64-bit SimHash ``fingerprint`` (bigint) of every document's whole text.

    A-Z are lower-cased and words are runs of characters other than white space. Every run of
    ``shingle_words`` words is hashed (XXH64), repeats included; a shorter text is one shingle. A bit is set
    if it is set in more than half of the hashes. A null text or one without words has fingerprint 0.
    """

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = [_fingerprint(text, shingle_words) for text in utf8(batch.column("text"))]
        signed = np.array(values, dtype=np.uint64).view(np.int64)
        return pa.record_batch([batch.column("doc_id"), pa.array(signed)], ["doc_id", "fingerprint"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_texts(documents.select("doc_id", "text"), work, f"doc_id {kind}, fingerprint bigint")


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    total = np.zeros(64, np.int64)
    count = len(words) - width + 1
    for first in range(0, count, 100_000):  # keeps the unpacked bits of a very long text small
        last = min(first + 100_000, count)
        spans = zip(starts[first:last].tolist(), ends[first + width - 1 : last + width - 1].tolist())
        hashes = np.array([digest(joined[a:b], _SEED) for a, b in spans], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        total += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(total * 2 > count, bitorder="little").view("<u8")[0])


def link_near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_distance`` bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (bigint) and ``component_id``, the
    smallest ``doc_id`` that can be reached. Rows without a ``doc_id`` are grouped like any other and
    get their group's smallest id, or null if the group has none.

    Equal fingerprints are first reduced to one row, so copies cost nothing further. The distinct ones
    are mapped to the number of bits set in each of 32 two-bit segments. That embedding's Manhattan distance never
    exceeds the number of differing bits, so near pairs lie in shared cells of a grid over the
    segment counts; pairs in a cell pass the Manhattan bound first and are then compared bit by bit.
    """
    marked = fingerprints(documents, shingle_words).checkpoint()
    classes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    links = near_fingerprints(classes.select("fingerprint"), max_distance)
    found = connected_components(links).withColumnsRenamed({"node": "fingerprint"})
    merged = classes.join(found, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    smallest = merged.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labelled = merged.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(labelled, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_fingerprints(distinct: DataFrame, max_distance: int = MAX_DISTANCE, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Edges ``a``, ``b`` that connect all distinct fingerprints within ``max_distance`` bits.

    The segments are dealt into ``max_distance + 3`` groups. Two fingerprints within the distance
    have equal counts in all segments of at least three groups, so every choice of three groups gives
    one grid, and the pair shares a cell of one of them. Inside a cell only the edges of a spanning
    forest are returned, never all pairs. A cell with over ``tile_rows`` fingerprints is cut into
    tiles, and each pair of tiles is compared on its own.
    """
    masks = _grid_masks(max_distance)
    counts = _segment_counts(F.col("fingerprint"))
    cells = F.array(*[F.struct(F.lit(i).alias("grid"), counts.bitwiseAND(F.lit(m)).alias("cell")) for i, m in enumerate(masks)])
    placed = distinct.select("fingerprint", F.inline(cells))
    crowded = (
        placed.groupBy("grid", "cell").count().where(F.col("count") > tile_rows)
        .select("grid", "cell", F.ceil(F.col("count") / tile_rows).cast("int").alias("tiles"))
    )
    tiles = F.coalesce("tiles", F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), tiles).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), tiles - 1), lambda t: F.struct(F.least(own, t).alias("low"), F.greatest(own, t).alias("high")))
    tiled = placed.join(crowded, ["grid", "cell"], "left").select("fingerprint", "grid", "cell", F.inline(pairs))
    keys = ["grid", "cell", "low", "high"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for prints in _runs(batches, keys):
            a, b = _forest(prints, max_distance)
            if len(a):
                yield pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])

    grouped = tiled.repartition(*keys).sortWithinPartitions(*keys)
    return grouped.mapInArrow(run, "a bigint, b bigint")


def _grid_masks(max_distance: int) -> list[int]:
    """Signed 64-bit masks that keep the segment counts of three groups, for each choice of three."""
    groups = [0] * (max_distance + 3)
    for segment in range(32):
        groups[segment * len(groups) // 32] |= 3 << (2 * segment)
    masks = [a | b | c for a, b, c in combinations(groups, 3)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _segment_counts(value: Column) -> Column:
    """Bits set in each two-bit segment, in unary: 0 is 00, 1 is 01 and 2 is 11.

    In unary the Manhattan distance of two embeddings is the number of bits in which they differ.
    """
    even = F.lit(_EVEN_BITS)
    upper = F.shiftrightunsigned(value, 1)
    some = value.bitwiseOR(upper).bitwiseAND(even)
    both = value.bitwiseAND(upper).bitwiseAND(even)
    return some.bitwiseOR(F.shiftleft(both, 1))


def _unary_counts(prints: np.ndarray) -> np.ndarray:
    even, one = np.uint64(_EVEN_BITS), np.uint64(1)
    return ((prints | prints >> one) & even) | ((prints & prints >> one & even) << one)


def _runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[np.ndarray]:
    """The fingerprints of each run of equal keys with at least two rows, across batches."""
    table = np.empty((0, len(keys)), np.int64)
    prints = np.empty(0, np.uint64)
    for batch in batches:
        new = [batch.column(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in keys]
        table = np.concatenate((table, np.stack(new, axis=1)))
        prints = np.concatenate((prints, batch.column("fingerprint").to_numpy(zero_copy_only=False).view(np.uint64)))
        cuts = np.flatnonzero((table[1:] != table[:-1]).any(axis=1)) + 1
        if not len(cuts):
            continue
        bounds = np.concatenate(([0], cuts))
        for run in np.flatnonzero(np.diff(bounds) > 1):
            yield prints[bounds[run] : bounds[run + 1]]
        table, prints = table[cuts[-1] :], prints[cuts[-1] :]
    if len(prints) > 1:
        yield prints


def _forest(prints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Edges of a spanning forest over the pairs within the distance."""
    counts = _unary_counts(prints)
    waiting = np.arange(len(prints))
    ends: list[np.ndarray] = []
    starts: list[np.ndarray] = []
    while len(waiting):
        frontier, waiting = [int(waiting[0])], waiting[1:]
        while frontier and len(waiting):
            node = frontier.pop()
            places = np.flatnonzero(np.bitwise_count(counts[waiting] ^ counts[node]) <= max_distance)
            places = places[np.bitwise_count(prints[waiting[places]] ^ prints[node]) <= max_distance]
            if len(places):
                near = waiting[places]
                waiting = np.delete(waiting, places)
                frontier += near.tolist()
                ends.append(prints[near])
                starts.append(np.full(len(near), prints[node]))
    if not ends:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate(starts).view(np.int64), np.concatenate(ends).view(np.int64)
