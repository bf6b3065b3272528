"""Toxicity scores from a support vector machine with a gapped string kernel."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoframe.llm.batches import map_texts
from meteoframe.llm.sampling import bounded_sample, held_out

# Labelled texts that the model is fitted on.
TRAINING_TEXTS = 4000
# Letters that a matched subsequence of three letters may span, and what each letter in a gap costs.
MAX_SPAN = 7
DECAY = 0.6
LANDMARKS = 400
# Different words of clean texts that the machine starts from, spread evenly over the alphabet.
CLEAN_WORDS = 3000
# Most words of a passage; a text counts as toxic as its worst passage.
PASSAGE_WORDS = 3
# Longer words are scored by their parts of this many letters.
PART_LETTERS = 24
# Characters that are scored at once.
GROUP_CHARS = 500_000

_SPACE, _OTHER = 63, 0


@lru_cache(maxsize=1)
def _codes() -> np.ndarray:
    """For every code point: 1 to 26 for a to z, 27 to 62 for other letters, 63 for white space, else 0."""
    out = np.zeros(0x110000, np.uint8)
    for point in range(0x110000):
        char = chr(point)
        if char.isspace():
            out[point] = _SPACE
        elif char.isalpha():
            lower = ord(char.lower()[0])
            out[point] = lower - 96 if 97 <= lower <= 122 else 27 + lower % 36
    return out


@dataclass
class Words:
    """The letters of all words of some texts, back to back, with a space before each word."""

    letters: np.ndarray
    starts: np.ndarray
    row: np.ndarray

    def triples(self):
        """Yield codes and kernel weights of the symbol triples from every place on, by their span and gaps."""
        wide = self.letters.astype(np.int32)
        for last in range(2, min(MAX_SPAN, len(wide))):
            outer = (wide[:-last] << 12) | wide[last:]
            yield last, [outer | (wide[middle : middle - last] << 6) for middle in range(1, last)], DECAY ** (last - 2)

    def owners(self) -> np.ndarray:
        """The word that each letter belongs to."""
        return np.repeat(np.arange(len(self.starts), dtype=np.int32), np.diff(np.append(self.starts, len(self.letters))))

    def passages(self, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The highest score of the passages that start at each word, and how many words that one has.

        A passage's score is the sum of the weights that ``table`` gives the triples inside it, across its
        spaces too. Of a long word the highest part counts.
        """
        if not len(self.starts):
            return np.zeros(0), np.zeros(0, np.int64)
        word, count = self.owners(), len(self.starts)
        inside = np.zeros(len(self.letters) + 1)
        across = np.zeros((PASSAGE_WORDS, count))
        for last, codes, weight in self.triples():
            value = weight * sum(table[c] for c in codes)
            apart = word[last:] - word[:-last]
            inside[1 : len(value) + 1] += np.where(apart == 0, value, 0)
            at = np.flatnonzero((apart > 0) & (apart < PASSAGE_WORDS))
            across += np.bincount(apart[at] * count + word[at], value[at], PASSAGE_WORDS * count).reshape(across.shape)
        single = self._words(np.cumsum(inside))
        best, size, score = single.copy(), np.ones(count, np.int64), single.copy()
        for more in range(1, PASSAGE_WORDS):
            score = score[:-1] + single[more:]
            for apart in range(1, more + 1):
                score += across[apart, more - apart : count - apart]
            better = (self.row[more:] == self.row[:-more]) & (score > best[: len(score)])
            best[: len(score)][better], size[: len(score)][better] = score[better], more + 1
            if len(score) < 2:
                break
        return best, size

    def _words(self, total: np.ndarray) -> np.ndarray:
        ends = np.append(self.starts[1:], len(self.letters))
        out = total[ends] - total[self.starts]
        for long in np.flatnonzero(ends - self.starts > PART_LETTERS + 1):
            part = total[self.starts[long] : ends[long] + 1]
            out[long] = (part[PART_LETTERS:] - part[:-PART_LETTERS]).max()
        return out


def split_words(texts: list[str]) -> Words:
    """Words are cut at white space and keep only their letters; lone letters in a row are one word.

    A letter counts twice in a row at most. So signs inside a word, spaces between its letters or
    stretched letters don't hide it.
    """
    codes = _codes()[np.frombuffer("".join([t + "\n" for t in texts]).encode("utf-32-le", "surrogatepass"), np.uint32)]
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    places = np.flatnonzero((codes != _OTHER) & (codes != _SPACE))
    word = np.cumsum(codes == _SPACE)[places]
    letters = codes[places]
    stretched = np.zeros(len(places), bool)
    stretched[2:] = (letters[2:] == letters[1:-1]) & (letters[2:] == letters[:-2]) & (word[2:] == word[:-2])
    places, word, letters = places[~stretched], word[~stretched], letters[~stretched]
    starts = np.flatnonzero(np.diff(word, prepend=-1))
    row = np.searchsorted(ends, places[starts], side="right")
    lone = np.diff(np.append(starts, len(places))) == 1
    joined = np.zeros(len(starts), bool)
    joined[1:] = lone[1:] & lone[:-1] & (row[1:] == row[:-1])
    starts, row = starts[~joined], row[~joined]
    return Words(np.insert(letters, starts, _SPACE), starts + np.arange(len(starts)), row)


def _groups(texts: list[str]) -> Iterator[tuple[int, Words]]:
    """The words of groups of texts of limited size, and the place of each group's first text."""
    start = size = 0
    for end, text in enumerate([*texts, None]):
        if text is None or (size and size + len(text) > GROUP_CHARS):
            yield start, split_words(texts[start:end])
            start, size = end, 0
        size += len(text or "")


def best_scores(texts: list[str], table: np.ndarray) -> np.ndarray:
    """The highest passage score in each text."""
    out = np.full(len(texts), -np.inf)
    for start, words in _groups(texts):
        np.maximum.at(out, words.row + start, words.passages(table)[0])
    return out


def _worst_passages(texts: list[str], table: np.ndarray, count: int) -> list[str]:
    """The ``count`` different passages with the highest scores, at most three of a text, highest first."""
    signs = np.zeros(64, np.uint32)
    codes, first = np.unique(_codes(), return_index=True)
    signs[codes] = first
    signs[_SPACE] = 32
    found: dict[str, float] = {}
    for _, words in _groups(texts):
        scores, sizes = words.passages(table)
        order = np.lexsort((-scores, words.row))
        place = np.arange(len(order)) - np.searchsorted(words.row[order], words.row[order])
        ends = np.append(words.starts, len(words.letters))
        for i in order[place < 3]:
            letters = words.letters[ends[i] : min(ends[i + sizes[i]], ends[i] + 4 * PART_LETTERS)]
            found[signs[letters].tobytes().decode("utf-32-le").strip()] = scores[i]
    return sorted(found, key=lambda p: (-found[p], p))[:count]


@dataclass
class ToxicityModel:
    """The machine's weight for every letter triple, its offset, and the scale of its probabilities."""

    table: np.ndarray
    offset: float
    slope: float
    middle: float

    def margins(self, texts: list[str]) -> np.ndarray:
        """The highest decision value among each text's passages; a text without words has the offset alone."""
        return np.maximum(best_scores(texts, self.table), 0) + self.offset

    def probabilities(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * (self.margins(texts) - self.middle), -30, 30)))


def _plain(word: str) -> str:
    return "".join(c for c in word.lower() if c.isalpha())


def _passages(words: list[str]) -> set[str]:
    return {" ".join(words[i : i + n]) for n in range(1, PASSAGE_WORDS + 1) for i in range(len(words) - n + 1)}


def _telling_passages(texts: list[str], toxic: list[bool]) -> tuple[list[str], list[str]]:
    """Passages that occur in toxic texts far more often than chance allows, and the words of clean texts.

    Copies would make any passage look telling, so of texts that share their smallest word-triple hash
    one is counted. A passage around a shorter telling one is left out.
    """
    seen, bad, good, total = set(), Counter(), Counter(), [0, 0]
    clean: set[str] = set()
    counted: list[list[str]] = []
    for text, label in zip(texts, toxic):
        words = [w for w in map(_plain, re.split(r"\s+", text)) if w]
        triples = map(" ".join, zip(words, words[1:], words[2:]))
        sketch = min(map(xxhash.xxh64_intdigest, triples), default=text)
        if not label:
            clean.update(w for w in words if len(w) > 2)
        if (sketch, label) in seen:
            continue
        seen.add((sketch, label))
        total[label] += 1
        if label:
            bad.update(_passages(words))
        else:
            counted.append(words)
    share = total[1] / max(1, sum(total))
    if not 0 < share < 1:
        return [], sorted(clean)
    kinds = len(bad)
    # Fewer texts than this can't be evidence enough, whatever the clean texts hold.
    needed = np.log(kinds + len(clean)) + 1
    bad = Counter({p: k for p, k in bad.items() if len(p) > 2 and -k * np.log(share) > needed})
    for words in counted:
        good.update(_passages(words) & bad.keys())
    found = {}
    for passage, k in bad.items():
        n = k + good[passage]
        if k > 0.9 * n and k / n > share:
            evidence = k * np.log(k / n / share) + (n - k and (n - k) * np.log((n - k) / n / (1 - share)))
            if evidence > needed:
                found[passage] = evidence
    telling = [p for p in found if not (_passages(p.split()) - {p}) & found.keys()]
    telling.sort(key=lambda p: (-found[p], p))
    return telling, sorted(clean - set(telling))


def _kernel_rows(words: list[str], codes: np.ndarray) -> np.ndarray:
    """Each passage's weights for the given triples: the feature map of the subsequence kernel."""
    found = split_words(words)
    out = np.zeros((len(words), len(codes)), np.float32)
    owner = found.row[found.owners()]
    for last, triples, weight in found.triples():
        same = owner[last:] == owner[:-last]
        for triple in triples:
            place = np.minimum(np.searchsorted(codes, triple), len(codes) - 1)
            hit = same & (codes[place] == triple)
            np.add.at(out, (owner[:-last][hit], place[hit]), weight)
    return out


def _features(words: list[str], codes: np.ndarray, project: np.ndarray) -> np.ndarray:
    """The passages in the space that the landmarks span."""
    return np.concatenate([_kernel_rows(words[i : i + 500], codes) @ project for i in range(0, len(words), 500)])


def fit_toxicity(texts: list[str], toxic: list[bool]) -> ToxicityModel:
    """Fit on labelled texts; three quarters give the words and weights, the rest the probabilities.

    Telling passages of toxic texts are the positive examples, words of clean texts the negative ones.
    Both also serve as landmarks: the kernel between a passage and the landmarks, whitened by the
    kernel among the landmarks (Nystrom), is the space in which the linear machine is trained.
    After each fit the passages of clean texts with the highest scores join the examples. Because the machine is linear in
    the subsequences of its landmarks, it folds into one weight per letter triple.

    If the labels are too few to tell any passage, every text scores the share of toxic labels.
    """
    fitted = [i % 4 != 3 for i in range(len(texts))]
    telling, clean = _telling_passages([t for t, f in zip(texts, fitted) if f], [y for y, f in zip(toxic, fitted) if f])
    table = np.zeros(1 << 18, np.float32)
    if not telling or not clean:
        share = np.clip(np.mean(toxic) if toxic else 0.0, 1e-9, 1 - 1e-9)
        return ToxicityModel(table, float(np.log(share / (1 - share))), 1.0, 0.0)
    # A word cut in two by a space is as telling, unless a piece is an ordinary word.
    ordinary = set(clean)
    cuts = [(w[:i], w[i:]) for w in telling if " " not in w for i in range(2, len(w) - 1)]
    broken = [f"{a} {b}" for a, b in cuts if a not in ordinary and b not in ordinary]
    examples = telling + broken
    step = max(1, len(clean) // CLEAN_WORDS)
    negatives = list(dict.fromkeys(clean[::step]))
    harmless = [t for t, f, y in zip(texts, fitted, toxic) if f and not y]
    offset = 0.0
    for _ in range(5):
        landmarks = examples[: LANDMARKS // 2]
        landmarks = landmarks + negatives[-(LANDMARKS - len(landmarks)) :]
        codes = np.unique(np.concatenate([c for _, triples, _ in split_words(landmarks).triples() for c in triples]))
        marks = _kernel_rows(landmarks, codes)
        values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
        kept = values > 1e-6 * values[-1]
        whiten = vectors[:, kept] / np.sqrt(values[kept])
        project = (marks.T @ whiten).astype(np.float32)
        features = _features(examples + negatives, codes, project)
        weights, offset = _train(features, np.r_[np.ones(len(examples)), -np.ones(len(negatives))])
        table[:] = 0
        table[codes] = project @ weights
        negatives = list(dict.fromkeys(negatives + _worst_passages(harmless, table, 1500)[::-1]))
    model = ToxicityModel(table, offset, 1.0, 0.0)
    rest = [i for i, f in enumerate(fitted) if not f]
    model.slope, model.middle = _scale(model.margins([texts[i] for i in rest]), np.array([toxic[i] for i in rest], bool))
    return model


def _train(features: np.ndarray, labels: np.ndarray, penalty: float = 0.02) -> tuple[np.ndarray, float]:
    """Squared-hinge linear machine by Newton steps over the examples inside the margin."""
    rows = np.c_[features, np.ones(len(features))].astype(np.float64)
    cost = np.where(labels > 0, 0.5 / (labels > 0).sum(), 0.5 / (labels < 0).sum()) * len(labels) / 2
    weights = np.zeros(rows.shape[1])
    ridge = penalty * np.eye(len(weights))
    ridge[-1, -1] = 1e-6
    active = np.ones(len(labels), bool)
    for _ in range(30):
        part = rows[active] * cost[active, None]
        weights = np.linalg.solve(part.T @ rows[active] + ridge, part.T @ labels[active])
        now = labels * (rows @ weights) < 1
        if (now == active).all():
            break
        active = now
    return weights[:-1], float(weights[-1])


def _scale(margins: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and middle of the probabilities: the cut with the fewest errors, centred in its gap."""
    if toxic.all() or not toxic.any():
        return 4.0, 0.0
    order = np.argsort(margins, kind="stable")
    ranked, label = margins[order], toxic[order]
    errors = np.r_[0, np.cumsum(label)] + (~label).sum() - np.r_[0, np.cumsum(~label)]
    best = np.flatnonzero(errors == errors.min())
    edges = np.r_[ranked[0] - 1, ranked, ranked[-1] + 1]
    widest = best[np.argmax(edges[best + 1] - edges[best])]
    return 4.0, float((edges[widest] + edges[widest + 1]) / 2)


def learn_toxicity(documents: DataFrame, labels: DataFrame, training_texts: int = TRAINING_TEXTS) -> ToxicityModel:
    """Fit the model on a bounded sample of labelled documents that aren't held out."""
    usable = labels.where(~held_out() & F.col("toxic").isin(0, 1)).select("doc_id", "toxic").distinct()
    sample = bounded_sample(usable, "toxic", "doc_id", training_texts)
    texts = documents.select("doc_id", "text").where(F.col("text").isNotNull())
    rows = texts.join(F.broadcast(sample), "doc_id").orderBy(F.xxhash64("text"), "doc_id").select("text", "toxic").toArrow()
    return fit_toxicity(rows["text"].to_pylist(), [y == 1 for y in rows["toxic"].to_pylist()])


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every whole text by its most insulting passage of up to ``PASSAGE_WORDS`` words.

    Returns ``doc_id``, ``text_hash`` (xxhash64 of the text), ``score`` (0 to 1) and ``predicted``
    (1 from 0.5 on). Null and empty texts get the score of a text without any telling letters.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = sent.value.probabilities(batch.column("text").fill_null("").to_pylist())
        columns = [batch.column("doc_id"), batch.column("text_hash"), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))]
        return pa.record_batch(columns, ["doc_id", "text_hash", "score", "predicted"])

    rows = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    return map_texts(rows, work, f"doc_id {kind}, text_hash bigint, score double, predicted int")
