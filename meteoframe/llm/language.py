"""Language identification with one character language model per language."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoframe.llm.batches import map_texts
from meteoframe.llm.sampling import bounded_sample, held_out

ORDER = 4
DISCOUNT = 0.75
# Texts that the models are fitted on, over all languages together.
TRAINING_TEXTS = 4000
UNKNOWN = "und"
# Nats per character above a language's mean that are never a reason to reject; texts that mix two
# languages reach about half of it.
LEAST_EXCESS = 1.5
# Texts that a language needs for a limit of its own.
CALIBRATION_TEXTS = 10

_SPACE, _OTHER = 0, 1


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point: the lower-case letter's code point, or a space for anything else."""
    out = np.full(0x110000, 32, np.uint32)
    for point in range(0x110000):
        letter = chr(point)
        if letter.isalpha():
            lower = letter.lower()
            out[point] = ord(lower) if len(lower) == 1 else point
    return out


@dataclass
class LanguageModels:
    """Interpolated Kneser-Ney models of all languages over one set of character runs.

    ``keys[n]`` holds the runs of n + 1 characters as sorted 64-bit hashes (16 bits a character, so
    without collisions), ``logs[n]`` their log-probability in each language. ``contexts[n]`` and
    ``backoff[n]`` give the weight left for shorter runs after each context.
    """

    names: list[str]
    numbers: np.ndarray
    keys: list[np.ndarray]
    logs: list[np.ndarray]
    contexts: list[np.ndarray]
    backoff: list[np.ndarray]
    usual: np.ndarray
    limit: np.ndarray

    def entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Letters and spaces scored per text, and each language's mean nats per character."""
        symbols, row = _symbols(texts, self.numbers)
        sizes = np.bincount(row, minlength=len(texts))
        total = np.zeros((len(texts), len(self.names)))
        if len(symbols):
            scored = self._logs(symbols, row)
            filled = np.flatnonzero(sizes)
            starts = (np.cumsum(sizes) - sizes)[filled]
            total[filled] = -np.add.reduceat(scored, starts, axis=0, dtype=np.float64)
        return sizes, total / np.maximum(sizes, 1)[:, None]

    def _logs(self, symbols: np.ndarray, row: np.ndarray) -> np.ndarray:
        # Most runs occur many times in a chunk of text, so each is looked up once.
        codes, back = np.unique(_runs(symbols, row), return_inverse=True)
        return self._run_logs(codes)[back]

    def _run_logs(self, codes: np.ndarray) -> np.ndarray:
        out = np.zeros((len(codes), len(self.names)), np.float32)
        rest = np.arange(len(codes))
        for n in range(ORDER - 1, -1, -1):
            key = codes[rest] & np.uint64((1 << 16 * (n + 1)) - 1)
            place, found = _find(self.keys[n], key)
            out[rest[found]] += self.logs[n][place[found]]
            rest, key = rest[~found], key[~found]
            if not len(rest):
                break
            if n:
                place, found = _find(self.contexts[n], key >> np.uint64(16))
                out[rest[found]] += self.backoff[n][place[found]]
            else:
                out[rest] += self.backoff[0][0]
        return out


def _symbols(texts: list[str], numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Character numbers with runs of non-letters as one space, and the text each belongs to."""
    points = np.frombuffer("".join([t + "\n" for t in texts]).encode("utf-32-le", "surrogatepass"), np.uint32)
    symbols = numbers[points]
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    row = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
    keep = symbols != _SPACE
    keep[1:] |= keep[:-1]  # one space after each word
    return symbols[keep], row[keep]


def _runs(symbols: np.ndarray, row: np.ndarray) -> np.ndarray:
    """The last ``ORDER`` characters up to each place, packed; spaces stand before a text's start."""
    codes = symbols.astype(np.uint64)
    for back in range(1, ORDER):
        same = row[back:] == row[:-back]
        codes[back:] |= np.where(same, symbols[:-back], _SPACE).astype(np.uint64) << np.uint64(16 * back)
    return codes


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return place, keys[place] == wanted


def _alphabet(texts: list[str]) -> np.ndarray:
    """Numbers for all code points: 0 for non-letters, 1 for letters not seen in the texts."""
    letters = _letters()
    seen = np.zeros(0x110000, bool)
    for text in texts:
        seen[letters[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]] = True
    seen[32] = False
    known = np.flatnonzero(seen)[: (1 << 16) - 2]
    number = np.full(0x110000, _OTHER, np.uint16)
    number[known] = np.arange(len(known)) + 2
    number[32] = _SPACE
    return number[letters]


def fit_models(texts: list[str], languages: list[str]) -> LanguageModels | None:
    """Fit one model per language and calibrate rejection on texts that a model hasn't seen.

    A language with many texts keeps every tenth back for that. One with few learns from all of them;
    for the calibration, two more models of it learn from one half each and score the other.
    Returns None if there is no text with letters to learn from.
    """
    usable = [(t, l) for t, l in zip(texts, languages) if _has_letters(t)]
    names = sorted({l for _, l in usable})
    if not names:
        return None
    numbers = _alphabet(texts)
    learned, unseen = {}, {}
    halves = []
    for name in names:
        own = [t for t, l in usable if l == name]
        unseen[name] = own[9::10]
        learned[name] = [t for i, t in enumerate(own) if i % 10 != 9]
        if len(unseen[name]) < CALIBRATION_TEXTS:
            learned[name] = own
            parts = own if len(own) > 1 else [own[0][: len(own[0]) // 2], own[0][len(own[0]) // 2 :]]
            halves += [(name, parts[::2], parts[1::2]), (name, parts[1::2], parts[::2])]
            unseen[name] = []
    models = _fit(learned, numbers)
    scored = {name: [_own_entropies(models, name, unseen[name])] for name in names}
    for name, half, other in halves:
        if any(map(_has_letters, half)):
            scored[name].append(_own_entropies(_fit({name: half}, numbers), name, other))
    _calibrate(models, {name: np.concatenate(parts, axis=1) for name, parts in scored.items()})
    return models


def _has_letters(text: str) -> bool:
    return any(map(str.isalpha, text))


def _own_entropies(models: LanguageModels, name: str, texts: list[str]) -> np.ndarray:
    """Sizes and cross-entropies, in their own language, of the texts that have letters."""
    sizes, entropies = models.entropies(texts)
    return np.stack((sizes, entropies[:, models.names.index(name)]))[:, sizes > 0]


def _fit(texts: dict[str, list[str]], numbers: np.ndarray) -> LanguageModels:
    """Models of all given languages, without limits yet."""
    names = list(texts)
    size = int(numbers.max()) + 1
    own: list[list] = [[] for _ in range(ORDER)]
    left: list[list] = [[] for _ in range(ORDER)]
    for name in names:
        grams, counts = np.unique(_runs(*_symbols(texts[name], numbers)), return_counts=True)
        for n in range(ORDER - 1, -1, -1):
            context, at = np.unique(grams >> np.uint64(0) if n == 0 else _heads(grams), return_inverse=True)
            if n == 0:
                context, at = np.zeros(1, np.uint64), np.zeros(len(grams), np.int64)
            total = np.bincount(at, counts)
            kinds = np.bincount(at)
            own[n].append((grams, np.maximum(counts - DISCOUNT, 0) / np.maximum(total[at], 1e-9)))
            left[n].append((context, DISCOUNT * kinds / np.maximum(total, 1e-9)))
            # Shorter runs count the different characters before them, not their occurrences.
            if n:
                grams, counts = np.unique(grams & np.uint64((1 << 16 * n) - 1), return_counts=True)
    keys, logs, contexts, backoff = [], [], [], []
    lower = np.full((1, len(names)), 1 / size)
    for n in range(ORDER):
        key = np.unique(np.concatenate([g for g, _ in own[n]]))
        context = np.unique(np.concatenate([c for c, _ in left[n]]))
        part = np.zeros((len(key), len(names)))
        rest = np.ones((len(context), len(names)))
        for column in range(len(names)):
            part[np.searchsorted(key, own[n][column][0]), column] = own[n][column][1]
            rest[np.searchsorted(context, left[n][column][0]), column] = left[n][column][1]
        heads = np.zeros(len(key), np.int64) if n == 0 else np.searchsorted(context, _heads(key))
        tails = np.zeros(len(key), np.int64) if n == 0 else np.searchsorted(keys[-1], key & np.uint64((1 << 16 * n) - 1))
        probability = part + rest[heads] * lower[tails]
        keys.append(key)
        logs.append(np.log(probability).astype(np.float32))
        contexts.append(context)
        backoff.append(np.log(rest / size if n == 0 else rest).astype(np.float32))
        lower = probability
    width = len(names)
    return LanguageModels(names, numbers, keys, logs, contexts, backoff, np.zeros(width), np.full(width, np.inf))


def _heads(grams: np.ndarray) -> np.ndarray:
    return grams >> np.uint64(16)


def _calibrate(models: LanguageModels, scored: dict[str, np.ndarray]) -> None:
    """Set how far above its language's usual cross-entropy a text may lie.

    ``scored`` has the sizes and cross-entropies of unseen texts. The limit is twice the excess that nine
    tenths of a language's texts stay below, and at least ``LEAST_EXCESS``; the usual value is a median. So
    a few mislabelled texts move neither. Languages with too few texts share a limit over the texts of all. Short
    texts vary more, so ``_excess`` allows for their length first.
    """
    known = {name: np.median(entropy) for name, (_, entropy) in scored.items() if len(entropy)}
    if not known:
        return
    excess = {name: _excess(scored[name][1], usual, scored[name][0]) for name, usual in known.items()}
    shared = _limit(np.concatenate(list(excess.values())))
    for column, name in enumerate(models.names):
        models.usual[column] = known.get(name, max(known.values()))
        own = excess.get(name, ())
        models.limit[column] = _limit(own) if len(own) >= CALIBRATION_TEXTS else shared


def _limit(excess: np.ndarray) -> float:
    return max(LEAST_EXCESS, 2 * float(np.quantile(excess, 0.9, method="lower")))


def _excess(entropy: np.ndarray, usual: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return entropy - usual - 4 / np.sqrt(np.maximum(sizes, 1))


def learn_languages(documents: DataFrame, training_texts: int = TRAINING_TEXTS) -> LanguageModels | None:
    """Fit the models on a bounded sample of the documents that have a language and aren't held out."""
    known = documents.where(~held_out() & F.col("lang").isNotNull() & F.col("text").isNotNull())
    rows = bounded_sample(known, "lang", "doc_id", training_texts).select("text", "lang").orderBy(F.xxhash64("text")).toArrow()
    return fit_models(rows["text"].to_pylist(), rows["lang"].to_pylist())


def identify_languages(documents: DataFrame, models: LanguageModels | None) -> DataFrame:
    """Predict the language of every whole text.

    Returns ``doc_id``, ``text_hash`` (xxhash64 of the text), ``lang_pred``, ``score`` and ``rejected``. The language with the lowest mean
    cross-entropy wins, ties going to the first name; the score is its share of the languages' likelihoods, with a text's
    evidence counted for at most 100 characters. A text that is null or has no letter is ``und`` with
    score 0 and is rejected, as is one that its best model finds far stranger than
    known texts of that language. Without models every text is ``und``. Repeated rows are judged one by one.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    sent = documents.sparkSession.sparkContext.broadcast(models)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column("text").fill_null("").to_pylist()
        names, scores, rejected = predict(sent.value, texts)
        columns = [batch.column("doc_id"), batch.column("text_hash"), pa.array(names, pa.string()), pa.array(scores), pa.array(rejected)]
        return pa.record_batch(columns, ["doc_id", "text_hash", "lang_pred", "score", "rejected"])

    rows = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    return map_texts(rows, work, f"doc_id {kind}, text_hash bigint, lang_pred string, score double, rejected boolean")


def predict(models: LanguageModels | None, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Language, score and rejection of each text."""
    if models is None:
        return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
    sizes, entropies = models.entropies(texts)
    best = entropies.argmin(axis=1)
    lowest = entropies[np.arange(len(texts)), best]
    weight = np.minimum(sizes, 100)[:, None]
    scores = 1 / np.exp(-weight * (entropies - lowest[:, None])).sum(axis=1)
    rejected = _excess(lowest, models.usual[best], sizes) > models.limit[best]
    empty = sizes == 0
    names = [UNKNOWN if e else models.names[b] for e, b in zip(empty, best)]
    return names, np.where(empty, 0.0, scores), rejected | empty
