"""Exact token counts of texts and of all their prefixes."""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from meteoframe.llm.batches import map_texts
from meteoframe.llm.vocabulary import SPLIT_PATTERN, default_tokenizer, load_vocabulary

# Entries that a process keeps for pieces of text it has counted before.
KEPT_PIECES = 400_000
STEM_BYTES = 7


class _Remembered(dict):
    """A dict that computes missing values and forgets everything when it is full."""

    def __init__(self, compute):
        super().__init__()
        self.compute = compute

    def __missing__(self, key):
        if len(self) >= KEPT_PIECES:
            self.clear()
        value = self[key] = self.compute(key)
        return value


class PrefixCounter:
    """Counts tokens by dynamic programming over the prefixes of each piece of text.

    The encoding of a prefix is the encoding of a shorter prefix plus one last token, namely the one token
    that stays apart from the token before it. So each prefix needs its last token and its count only.
    """

    def __init__(self, path: str):
        vocabulary = load_vocabulary(path)
        self.tokens, self.ranks, self.halves = vocabulary.tokens, vocabulary.ranks, vocabulary.halves
        # Every end of a token, with the token's id if it is one itself.
        self.endings = {t[i:]: -1 for t in vocabulary.ids for i in range(1, len(t))} | vocabulary.ids
        self.special = re.compile("|".join(map(re.escape, vocabulary.special)) or r"(?!)")
        self.pieces = regex.compile(SPLIT_PATTERN)
        self.parts = _Remembered(self._edge_parts)
        self.apart = _Remembered(self._stays_apart)
        self.stems = _Remembered(self._extend)
        self.totals = _Remembered(lambda piece: self.piece_counts(piece.encode("utf-8", "replace"))[-1])

    def piece_counts(self, piece: bytes) -> list[int]:
        """Token counts of all prefixes of one piece, by bytes, from the empty prefix on."""
        return self._extend(piece)[0]

    def _extend(self, piece: bytes) -> tuple[list[int], list[int]]:
        """Counts and last tokens of all prefixes; pieces with the same stem share its part."""
        counts, last = [0], [-1]
        if len(piece) > STEM_BYTES:
            counts, last = map(list.copy, self.stems[piece[:STEM_BYTES]])
        endings, apart = self.endings, self.apart
        for end in range(len(counts), len(piece) + 1):
            fitting = []
            start = end - 1
            while start >= 0 and (token := endings.get(piece[start:end])) is not None:
                if token >= 0:
                    fitting.append((start, token))
                start -= 1
            for start, token in reversed(fitting):
                if not start or apart[last[start], token]:
                    counts.append(counts[start] + 1)
                    last.append(token)
                    break
        return counts, last

    def _stays_apart(self, pair: tuple[int, int]) -> bool:
        """Whether two neighbouring tokens are encoded as these two tokens.

        They are not if a right part of the first and a left part of the second exist at the same time while
        both are built up, and merge before either is used up in its own token.
        """
        ranks = self.ranks
        for left, made_left, used_left in self.parts[pair[0], 1]:
            for right, made_right, used_right in self.parts[pair[1], 0]:
                rank = ranks.get(left + right)
                if rank is not None:
                    used = min(used_left, used_right)
                    if 3 * rank + 1 < used and max(made_left, made_right) < used:
                        return False
        return True

    def _edge_parts(self, key: tuple[int, int]) -> list[tuple[bytes, float, float]]:
        """The parts at a token's left (0) or right (1) edge, with the times they are made and used.

        A time is three times the merge's rank, plus 0 in the left token, 1 across the border and 2 in
        the right token, as equal merges go from left to right.
        """
        number, side = key
        part, used, parts = self.tokens[number], float("inf"), []
        while True:
            halves = self.halves.get(part)
            made = 3 * self.ranks[part] + 2 * (1 - side) if halves else -1
            parts.append((part, made, used))
            if not halves:
                return parts
            part, used = halves[side], made

    def count(self, text: str) -> int:
        """Tokens of the whole text; special strings count as one."""
        if self.special.search(text):
            parts = self.special.split(text)
            return len(parts) - 1 + sum(map(self.count, parts))
        return sum(map(self.totals.__getitem__, self.pieces.findall(text)))

    def prefix_counts(self, text: str) -> list[int]:
        """Tokens of every prefix of the text, by characters, from the empty prefix on."""
        counts, start = [0], 0
        for found in self.special.finditer(text):
            # Up to its last character a special string is ordinary text.
            base = counts[-1]
            before = self._plain_counts(text[start : found.end() - 1])
            counts += [base + c for c in before[1:]]
            counts.append(base + before[found.start() - start] + 1)
            start = found.end()
        base = counts[-1]
        return counts + [base + c for c in self._plain_counts(text[start:])[1:]]

    def _plain_counts(self, text: str) -> list[int]:
        counts = [0]
        done = 0  # tokens of the pieces before the current one
        blank = 0  # where the white space before the current place starts
        for found in self.pieces.finditer(text):
            piece, start = found[0], found.start()
            if len(piece) > 2 and piece[0] == "'" and piece[1].isalpha():
                # A cut contraction is a sign and a letter.
                counts += [done + 1, done + 1 + self.totals[piece[1]], done + self.totals[piece]]
                blank = found.end()
            else:
                own = self.piece_counts(piece.encode("utf-8", "replace"))
                size = 0
                for place, char in enumerate(piece, start + 1):
                    size += len(char.encode("utf-8", "replace"))
                    if char.isspace():
                        # White space at the end of a prefix is one piece.
                        counts.append(counts[blank] + self.totals[text[blank:place]])
                    else:
                        counts.append(done + own[size])
                        blank = place
            done += self.totals[piece]
        return counts

    def fitting_length(self, text: str, budget: int) -> int:
        """Characters of the longest prefix with at most ``budget`` tokens."""
        return int(np.flatnonzero(np.array(self.prefix_counts(text)) <= budget)[-1])


@lru_cache(maxsize=4)
def load_counter(path: str) -> PrefixCounter:
    """One counter per process and file."""
    return PrefixCounter(path)


def count_tokens(documents: DataFrame, limit: int = 512, tokenizer: str | None = None) -> DataFrame:
    """Count the tokens of every whole text.

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``. A null text counts as
    empty, and repeated rows are counted one by one. ``tokenizer`` is a byte-level tokenizer file, by default the one in the folder TOKENIZER_DIR.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        counter = load_counter(tokenizer or default_tokenizer())
        texts = batch.column("text").fill_null("")
        tokens = np.array([counter.count(t) for t in texts.to_pylist()], np.int64)
        columns = [batch.column("doc_id"), pc.binary_length(texts).cast(pa.int64()), pa.array(tokens), pa.array(tokens > limit)]
        return pa.record_batch(columns, ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return map_texts(documents.select("doc_id", "text"), work, f"doc_id {kind}, n_bytes bigint, n_tokens bigint, over_limit boolean")


def prefix_counts(documents: DataFrame, budget: int, tokenizer: str | None = None) -> DataFrame:
    """Token counts of every prefix, and the longest prefix within a budget.

    Returns ``doc_id``, ``prefix_tokens`` (one count per character, starting with the empty prefix)
    and ``fitting`` (the longest prefix of at most ``budget`` tokens). A null text counts as empty.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        counter = load_counter(tokenizer or default_tokenizer())
        texts = batch.column("text").fill_null("").to_pylist()
        counts = [counter.prefix_counts(t) for t in texts]
        fitting = [t[: int(np.flatnonzero(np.array(c) <= budget)[-1])] for t, c in zip(texts, counts)]
        columns = [batch.column("doc_id"), pa.array(counts, pa.list_(pa.int32())), pa.array(fitting, pa.string())]
        return pa.record_batch(columns, ["doc_id", "prefix_tokens", "fitting"])

    return map_texts(documents.select("doc_id", "text"), work, f"doc_id {kind}, prefix_tokens array<int>, fitting string")
