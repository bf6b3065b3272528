"""Keep or drop documents by boosted decision trees over statistics of their texts."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoframe.llm.batches import map_texts, utf8
from meteoframe.llm.sampling import bounded_sample, held_out

# Labelled texts that the trees are fitted on.
TRAINING_TEXTS = 8000
MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
SYMBOLS = b"#*$%&|<>"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# What the trees see, and how the score may move as it grows: up (1), down (-1) or either way (0).
FEATURES = {
    "log_words": 0,
    "word_length": 0,
    "symbols_per_word": -1,
    "repeated_lines_per_word": -1,
    "repeated_share": -1,
    "marks_per_word": -1,
    "capital_share": -1,
    "digits_per_word": 0,
}

_CAPITALS = bytes(range(65, 91))
_LETTERS = _CAPITALS + bytes(range(97, 123))
_CONTINUED = bytes(range(0x80, 0xC0))
_BLANKS = b" \t\n\x0b\x0c\r"


def _number(text: bytes, kinds: bytes) -> int:
    """How many of the text's bytes are among ``kinds``."""
    return len(text) - len(text.translate(None, kinds))


def text_counts(text: bytes) -> tuple[int, ...]:
    """The values of ``COUNTS`` for a UTF-8 text, then marks, capitals, letters and digits of the Latin alphabet."""
    words = text.split()
    seen, repeated = set(), 0
    for line in text.split(b"\n"):
        if line in seen:
            repeated += 1
        elif line.strip():
            seen.add(line)
    basic = (len(words), len(text) - _number(text, _CONTINUED + _BLANKS), _number(text, SYMBOLS), repeated, _repeated_words(words))
    return (*basic, _number(text, b"!?"), _number(text, _CAPITALS), _number(text, _LETTERS), _number(text, b"0123456789"))


def _repeated_words(words: list[bytes]) -> int:
    """Words inside runs of three words that occur at least twice."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter(map(numbers.setdefault, words, count()), np.int64, len(words))
    pairs = np.unique(ids[:-1] * len(words) + ids[1:], return_inverse=True)[1]
    _, place, times = np.unique(pairs[:-1] * len(words) + ids[2:], return_inverse=True, return_counts=True)
    starts = np.flatnonzero(times[place] > 1)
    inside = np.zeros(len(words), bool)
    for step in range(3):
        inside[starts + step] = True
    return int(inside.sum())


def features(counts: np.ndarray) -> np.ndarray:
    """One row of ``FEATURES`` per row of text counts."""
    words, chars, symbols, lines, repeated, marks, capitals, letters, digits = counts.astype(np.float64).T
    some = np.maximum(words, 1)
    shares = [chars / some, symbols / some, lines / some, repeated / some, marks / some, capitals / np.maximum(letters, 1), digits / some]
    return np.stack([np.log1p(words), *shares], axis=1)


@dataclass
class Trees:
    """Complete binary trees as flat arrays: a node's children lie at twice its place plus one and two."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The probability of a good text for each row of features; all rows go through all trees level by level."""
        tree = np.arange(len(self.feature))[:, None]
        node = np.zeros((len(self.feature), len(rows)), np.int64)
        inner = self.feature.shape[1]
        while len(node) and node.min(initial=inner) < inner:
            node = 2 * node + 1 + (rows[np.arange(len(rows)), self.feature[tree, node]] > self.threshold[tree, node])
        return 1 / (1 + np.exp(-np.clip(self.base + self.value[tree, node - inner].sum(axis=0), -30, 30)))


def fit_trees(
    rows: np.ndarray, good: np.ndarray, directions: list[int], rounds: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 32, ridge: float = 1.0
) -> Trees:
    """Boost trees on the logistic loss, so that the score never moves against a feature's direction.

    A split against the direction isn't taken. The middle of a split's two values bounds all leaves below
    it on either side, so deeper splits can't undo the order. If all rows are alike in label, the score is 1 for
    every text, and other rules decide.
    """
    inner = 2**depth - 1
    if not 0 < good.sum() < len(good):
        return Trees(np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)), 30.0)
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1], method="lower")) for c in rows.T]
    binned = np.stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, rows.T)], axis=1)
    base = float(np.log(good.mean() / (1 - good.mean())))
    margin = np.full(len(rows), base)
    feature, threshold, value = np.zeros((rounds, inner), np.int64), np.full((rounds, inner), np.inf), np.zeros((rounds, inner + 1))
    for tree in range(rounds):
        chance = 1 / (1 + np.exp(-margin))
        slope, weight = good - chance, chance * (1 - chance)
        nodes = {0: (np.arange(len(rows)), -np.inf, np.inf)}
        for node in range(inner):
            own, low, high = nodes.pop(node)
            split = _best_split(binned[own], slope[own], weight[own], directions, edges, ridge, low, high)
            right, middle, way = np.zeros(len(own), bool), None, 0
            if split:
                column, cut, middle = split
                feature[tree, node], threshold[tree, node], way = column, edges[column][cut], directions[column]
                right = binned[own, column] > cut
            bounds = {0: ((low, high),) * 2, 1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}[way]
            nodes[2 * node + 1], nodes[2 * node + 2] = (own[~right], *bounds[0]), (own[right], *bounds[1])
        for node, (own, low, high) in nodes.items():
            leaf = np.clip(slope[own].sum() / (weight[own].sum() + ridge), low, high) if len(own) else 0.0
            value[tree, node - inner] = rate * leaf
            margin[own] += rate * leaf
    return Trees(feature, threshold, value, base)


def _best_split(binned, slope, weight, directions, edges, ridge, low, high):
    """Column, bin and middle value of the split with the largest gain, or None if no split helps."""
    best, found = 1e-6, None
    total, mass = slope.sum(), weight.sum()
    for column, direction in enumerate(directions):
        size = len(edges[column])
        left = np.cumsum(np.bincount(binned[:, column], slope, size + 1))[:-1]
        below = np.cumsum(np.bincount(binned[:, column], weight, size + 1))[:-1]
        first = np.clip(left / (below + ridge), low, high)
        second = np.clip((total - left) / (mass - below + ridge), low, high)
        gain = left**2 / (below + ridge) + (total - left) ** 2 / (mass - below + ridge) - total**2 / (mass + ridge)
        gain[direction * (second - first) < 0] = 0
        if size and gain.max() > best:
            cut = int(gain.argmax())
            best, found = gain[cut], (column, cut, (first[cut] + second[cut]) / 2)
    return found


def learn_quality(documents: DataFrame, labels: DataFrame, training_texts: int = TRAINING_TEXTS) -> Trees:
    """Fit the trees on a bounded sample of labelled documents that aren't held out."""
    usable = labels.where(~held_out() & F.col("quality").isin(0, 1)).select("doc_id", "quality").distinct()
    sample = bounded_sample(usable, "quality", "doc_id", training_texts)
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    known = _counted(texts, "quality").orderBy("doc_id", *COUNTS).toPandas()
    counts = known.drop(columns=["doc_id", "quality"]).to_numpy()
    return fit_trees(features(counts), known["quality"].to_numpy(np.float64), list(FEATURES.values()))


_ALL_COUNTS = (*COUNTS, "marks", "capitals", "letters", "digits")


def _counted(documents: DataFrame, *keep: str) -> DataFrame:
    """``doc_id``, the columns to keep and all text counts."""
    carried = ["doc_id", *keep]

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts = np.array([text_counts(t) for t in utf8(batch.column("text"))], np.int64).reshape(-1, len(_ALL_COUNTS))
        return pa.record_batch([*[batch.column(c) for c in carried], *map(pa.array, counts.T)], [*carried, *_ALL_COUNTS])

    kinds = [f"{c} {documents.schema[c].dataType.simpleString()}" for c in carried]
    return map_texts(documents.select(*carried, "text"), work, ", ".join([*kinds, *[f"{c} bigint" for c in _ALL_COUNTS]]))


def judge_quality(documents: DataFrame, model: Trees) -> DataFrame:
    """The statistics of every whole text, whether it fails the base rules, its score and whether it is kept.

    Words are runs of characters other than ASCII white space. ``n_repeat_words`` counts the words inside runs of three words that the
    text holds at least twice. The base rules reject texts of fewer than 50 words or with more than half of the words
    repeated; of the rest, those with a score of 0.5 or more are kept. A null text has no words. Repeated rows are judged
    one by one, and an empty table gives an empty one.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)
    names = ["doc_id", *COUNTS, "score"]

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts = np.array([text_counts(t) for t in utf8(batch.column("text"))], np.int64).reshape(-1, len(_ALL_COUNTS))
        columns = [pa.array(c) for c in counts.T[: len(COUNTS)]]
        return pa.record_batch([batch.column("doc_id"), *columns, pa.array(sent.value.scores(features(counts)))], names)

    kind = documents.schema["doc_id"].dataType.simpleString()
    judged = map_texts(documents.select("doc_id", "text"), work, f"doc_id {kind}, {', '.join(f'{c} bigint' for c in COUNTS)}, score double")
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED_SHARE * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("score") >= 0.5))
