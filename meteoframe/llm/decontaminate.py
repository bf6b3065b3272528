"""Find benchmark passages in documents by winnowed fingerprints."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoframe.llm.batches import map_texts, utf8

WINDOW_WORDS = 10
GRAM_WORDS = 5
# Bits of the filter that keeps fingerprints no benchmark item has out of the shuffle.
FILTER_BITS = 1 << 24

_SPACE = ord(" ")
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else _SPACE
    for b in range(256)
)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SEED_FIELDS = "gram bigint, length int, place bigint, before array<binary>, words array<binary>, after array<binary>"


def find_contamination(documents: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Mark the document words that lie in a run of ``window_words`` words of a benchmark item.

    Words are runs of ASCII letters (lower-cased), digits and non-ASCII characters. An item with fewer words, but not
    none, counts as one window. Returns one row per document: ``doc_id``, ``text_hash`` (xxhash64 of
    the text), ``n_words``, ``n_hit`` (words inside such runs), ``item_ids`` (sorted as strings;
    items without an id are left out) and ``contaminated``. A null or empty text has no words and no hits. Repeated rows keep one
    result row each.

    Both sides hash every five-word gram and keep the smallest hash of each window (winnowing), so a
    shared window always leaves a shared fingerprint at the same place. Fingerprints are joined with
    the benchmark's, each match is extended word by word to both sides, and runs shorter than a
    window are dropped. Items shorter than a window are hashed whole, and documents are
    searched for grams of those lengths.
    """
    gram_words = min(GRAM_WORDS, window_words)
    known = items.select(F.col("item_id").cast("string").alias("doc_id"), "text", F.lit(0).alias("text_hash"))
    item_seeds = _seeds(known, window_words, gram_words, None, None).where("length > 0").checkpoint()
    short = sorted(r.length for r in item_seeds.select("length").distinct().collect() if r.length < window_words + 1)
    allowed = _filter_of(item_seeds)
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    seeds = _seeds(texts, window_words, gram_words, short, allowed)

    item = item_seeds.select(
        "gram", "length", F.col("doc_id").alias("item_id"), *[F.col(c).alias(f"item_{c}") for c in ("before", "words", "after")]
    )
    matched = seeds.join(item, ["gram", "length"], "left")
    left, right = _equal_run("before"), _equal_run("after")
    width = F.size("words")
    real = F.col("words") == F.col("item_words")
    enough = (F.col("length") <= window_words) | (left + width + right >= window_words)
    span = F.when(real & enough, F.struct((F.col("place") - left).alias("start"), (F.col("place") + width + right - 1).alias("end")))
    found = matched.select("doc_id", "text_hash", "n_words", "length", span.alias("span"), F.when(span.isNotNull(), F.col("item_id")).alias("item_id"))
    per_text = found.groupBy("doc_id", "text_hash").agg(
        F.max("n_words").alias("n_words"),
        F.count_if(F.col("length") == 0).alias("copies"),
        F.collect_set("span").alias("spans"),
        F.array_sort(F.collect_set("item_id")).alias("item_ids"),
    )
    places = F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["end"])))
    hit = F.size(F.array_distinct(places)).cast("bigint")
    return per_text.select(
        "doc_id", "text_hash", "n_words", hit.alias("n_hit"), "item_ids", (hit > 0).alias("contaminated"),
        F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"),
    ).drop("copy")


def _equal_run(side: str) -> Column:
    """How many words next to a matched gram are equal on this side, going outwards."""
    same = F.zip_with(side, f"item_{side}", lambda a, b: F.coalesce(a == b, F.lit(False)))
    first_other = F.array_position(same, False)
    return F.when(first_other > 0, first_other - 1).otherwise(F.size(same)).cast("bigint")


def _filter_of(seeds: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with one bit set for each fingerprint's hash."""
    slot = F.pmod("gram", F.lit(FILTER_BITS)) + 1
    parts = (
        seeds.select(slot.alias("slot"))
        .groupBy(F.bitmap_bucket_number("slot").alias("part"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    )
    bitmap = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in parts.collect():
        start = (row.part - 1) * len(row.bits)
        bitmap[start : start + len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    return bitmap


def _seeds(
    texts: DataFrame, window_words: int, gram_words: int, short: list[int] | None, allowed: np.ndarray | None
) -> DataFrame:
    """Fingerprints with their surrounding words, and one row of length 0 per text.

    ``length`` is ``window_words + 1`` for winnowed grams, else the word count of a whole short item. Texts are searched for
    the lengths in ``short``; None means that the texts are items, which give their own length.
    ``allowed`` is the bitmap of fingerprints worth returning.
    """
    kind = texts.schema["doc_id"].dataType.simpleString()
    fields = f"doc_id {kind}, text_hash bigint, n_words bigint, {_SEED_FIELDS}"
    sent = None if allowed is None else texts.sparkSession.sparkContext.broadcast(allowed)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        bitmap = None if sent is None else sent.value
        found = _fingerprint_batch(utf8(batch.column("text")), window_words, gram_words, short, bitmap)
        rows = pa.array(found.pop("row"))
        columns = {
            "doc_id": batch.column("doc_id").take(rows),
            "text_hash": batch.column("text_hash").cast(pa.int64()).take(rows),
        } | found
        return pa.record_batch(list(columns.values()), list(columns))

    return map_texts(texts, work, fields)


def _fingerprint_batch(
    texts: list[bytes], window: int, gram: int, short: list[int] | None, bitmap: np.ndarray | None
) -> dict[str, pa.Array | np.ndarray]:
    joined = b" ".join([*texts, b""]).translate(_FOLD)
    words = joined.split()
    hashes, starts = _word_hashes(np.frombuffer(joined, np.uint8))
    text_ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    row = np.searchsorted(text_ends, starts, side="right")
    counts = np.bincount(row, minlength=len(texts))
    first = np.cumsum(counts) - counts

    places, lengths, grams = [], [], []

    def keep(at: np.ndarray, codes: np.ndarray, length: int) -> None:
        codes = codes.view(np.int64)
        if bitmap is not None:
            slot = codes % FILTER_BITS
            passed = (bitmap[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1
            at, codes = at[passed], codes[passed]
        places.append(at)
        grams.append(codes)
        lengths.append(np.full(len(at), length))

    span = window - gram + 1  # grams in one window
    if len(words) >= window:
        codes = _gram_hashes(hashes, gram)
        windows = np.lib.stride_tricks.sliding_window_view(codes, span)
        inside = np.flatnonzero(row[: len(windows)] == row[window - 1 :])
        chosen = np.unique(inside + windows[inside].argmin(axis=1))
        keep(chosen, codes[chosen], window + 1)
    for length in range(1, window) if short is None else short:
        if length > min(window - 1, len(words)):
            continue
        inside = row[: len(row) - length + 1] == row[length - 1 :]
        if short is None:
            inside &= counts[row[: len(inside)]] == length
        at = np.flatnonzero(inside)
        keep(at, _gram_hashes(hashes, length)[at], length)

    at = np.concatenate([*places, np.empty(0, np.int64)]).astype(np.int64)
    length = np.concatenate([*lengths, np.empty(0, np.int64)]).astype(np.int32)
    code = np.concatenate([*grams, np.empty(0, np.int64)]).astype(np.int64)
    side = window - gram
    before, inner, after = [], [], []
    for a, size, r in zip(at.tolist(), length.tolist(), row[at].tolist()):
        end = a + (gram if size > window else size)
        inner.append(words[a:end])
        lower, upper = int(first[r]), int(first[r] + counts[r])
        before.append(words[max(lower, a - side) : a][::-1] if size > window else [])
        after.append(words[end : min(upper, end + side)] if size > window else [])
    texts_in = np.arange(len(texts))
    blank = [None] * len(texts)
    kind = pa.list_(pa.binary())
    # The row of length 0 has a code of its own, so that these rows spread over all partitions.
    return {
        "row": np.concatenate((texts_in, row[at])),
        "n_words": np.concatenate((counts, counts[row[at]])).astype(np.int64),
        "gram": np.concatenate((_mixed(texts_in.astype(np.uint64) + np.uint64(len(joined))).view(np.int64), code)),
        "length": np.concatenate((np.zeros(len(texts), np.int32), length)),
        "place": np.concatenate((np.zeros(len(texts), np.int64), at - first[row[at]])),
        "before": pa.array(blank + before, kind),
        "words": pa.array(blank + inner, kind),
        "after": pa.array(blank + after, kind),
    }


def _word_hashes(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word in the buffer, and where the words start."""
    inside = np.concatenate(([False], letters != _SPACE, [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    powers = _powers(_BASE, len(letters))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((letters.astype(np.uint64) + np.uint64(1)) * powers, dtype=np.uint64)))
    return _mixed((sums[ends] - sums[starts]) * _powers(_INVERSE, len(letters))[starts]), starts


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(max(count, 1), base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def _gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    count = len(words) - size + 1
    total = np.zeros(count, np.uint64)
    for i in range(size):
        total = total * np.uint64(_BASE) + words[i : i + count]
    return _mixed(total)


def _mixed(codes: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit codes."""
    codes = (codes ^ codes >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    codes = (codes ^ codes >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return codes ^ codes >> np.uint64(31)
