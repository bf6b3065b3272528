"""Byte-level BPE encoding and decoding of whole texts."""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

from meteoframe.llm.batches import map_texts
from meteoframe.llm.vocabulary import SPLIT_PATTERN, default_tokenizer, load_vocabulary

# Characters that are encoded at once; longer texts are cut into such parts, whose encodings are then joined.
PART_CHARS = 2048
# The same inside a run without any place to split it, where encoding takes longer.
LEAF_CHARS = 256
# Tokens on each side of a join that are encoded again at first.
JOIN_TOKENS = 4


class Codec:
    """Encodes and decodes with the tokens of one tokenizer file."""

    def __init__(self, path: str, leaf_chars: int = LEAF_CHARS, threads: int = 2, part_chars: int = PART_CHARS):
        vocabulary = load_vocabulary(path)
        self.tokens = vocabulary.tokens
        self.leaf_chars, self.threads, self.part_chars = leaf_chars, threads, part_chars
        # The encoder numbers tokens by their merge order; this gives the file's ids back.
        after = len(vocabulary.ranks)
        special = {s: after + i for i, s in enumerate(vocabulary.special)}
        self.file_ids = np.zeros(after + len(special), np.int32)
        for token, rank in vocabulary.ranks.items():
            self.file_ids[rank] = vocabulary.ids[token]
        for text, rank in special.items():
            self.file_ids[rank] = vocabulary.special[text]
        self.by_rank = [self.tokens[i] for i in self.file_ids.tolist()]
        self.encoder = tiktoken.Encoding(
            "byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens=special
        )
        self.special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self.pieces = regex.compile(SPLIT_PATTERN)
        self.blank = re.compile(r"\s{%d}" % leaf_chars)
        # Tokens that may stand on either side of a place where every text is split: a letter or digit, then a blank before another.
        plain = re.compile(rb"[0-9A-Za-z]")
        self.ends_plain = [bool(plain.match(t[-1:])) for t in self.by_rank]
        self.starts_word = [t[:1] == b" " and bool(plain.match(t[1:2])) for t in self.by_rank]

    def encode(self, text: str) -> np.ndarray:
        """The ids that the tokenizer file defines for a text, special strings included."""
        if max(map(len, text.split()), default=0) >= self.leaf_chars or self.blank.search(text):
            ranks = np.array(self._encode_parts(text, self._encode_unsplit), np.int64)
        elif len(text) > self.part_chars:
            ranks = np.array(self._encode_parts(text, self.encode_long), np.int64)
        else:
            ranks = self.encoder.encode_to_numpy(text, allowed_special="all")
        return self.file_ids[ranks]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.tokens.__getitem__, ids.tolist())).decode("utf-8", "replace")

    def _encode_parts(self, text: str, encode: Callable[[str], list[int]]) -> list[int]:
        """Encode what stands between special strings with ``encode``."""
        ranks: list[int] = []
        for i, part in enumerate(self.special.split(text) if self.special else [text]):
            ranks += self.encoder.encode(part, allowed_special="all") if i % 2 else encode(part)
        return ranks

    def _encode_unsplit(self, text: str) -> list[int]:
        """Encode a text that has long runs without a place to split."""
        ranks: list[int] = []
        for piece in self.pieces.findall(text):
            ranks += self.encoder.encode_ordinary(piece) if len(piece) <= self.leaf_chars else self.encode_run(piece)
        return ranks

    def encode_long(self, text: str) -> list[int]:
        """Encode the parts of a long text side by side, then join neighbours until one is left."""
        return self._tree(text, self.part_chars, self._join_texts)

    def encode_run(self, run: str) -> list[int]:
        """The same for a run without a place to split."""
        return self._tree(run, self.leaf_chars, self._join)

    def _tree(self, text: str, size: int, join: Callable[[list[int], list[int]], list[int]]) -> list[int]:
        leaves = [text[i : i + size] for i in range(0, len(text), size)]
        if len(leaves) > 8:
            level = self.encoder.encode_ordinary_batch(leaves, num_threads=self.threads)
        else:
            level = [self.encoder.encode_ordinary(leaf) for leaf in leaves]
        while len(level) > 1:
            joined = [join(a, b) for a, b in zip(level[::2], level[1::2])]
            level = joined + level[len(joined) * 2 :]
        return level[0] if level else []

    def _join_texts(self, left: list[int], right: list[int]) -> list[int]:
        """Join two encodings by encoding a window around the join again, words cut in two included.

        The window grows on either side until it ends where a word starts after a blank. There both sides and the whole
        text are split alike, whatever stands around, so the tokens outside the window stay as they are. A side
        without such a place is encoded again as a whole.
        """
        start = len(left) - 1
        while start > 0 and not (self.starts_word[left[start]] and self.ends_plain[left[start - 1]]):
            start -= 1
        end = 1
        while end < len(right) and not (self.starts_word[right[end]] and self.ends_plain[right[end - 1]]):
            end += 1
        start = max(start, 0)
        window = b"".join(self.by_rank[t] for t in left[start:] + right[:end]).decode()
        return left[:start] + self.encoder.encode_ordinary(window) + right[end:]

    def _join(self, left: list[int], right: list[int]) -> list[int]:
        """Join two encodings by encoding a window around the join again.

        The window grows until its first and last tokens are those that the two sides had there. A
        sequence in which every two neighbours are encoded as themselves is the encoding of the whole,
        so the tokens outside the window then stay as they are.
        """
        width = JOIN_TOKENS
        while True:
            start, end = max(0, len(left) - width), min(len(right), width)
            while start and self._inside_character(left[start]):
                start -= 1
            while end < len(right) and self._inside_character(right[end]):
                end += 1
            window = b"".join(self.by_rank[t] for t in left[start:] + right[:end]).decode()
            middle = self.encoder.encode_ordinary(window)
            if (not start or middle[0] == left[start]) and (end == len(right) or middle[-1] == right[end - 1]):
                return left[:start] + middle + right[end:]
            width *= 2

    def _inside_character(self, rank: int) -> bool:
        return self.by_rank[rank][0] & 0xC0 == 0x80


@lru_cache(maxsize=4)
def load_codec(path: str) -> Codec:
    """One codec per process and file."""
    return Codec(path)


def encode_and_decode(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Encode every whole text and decode the ids again.

    Returns ``doc_id``, ``token_ids`` (array of int) and ``decoded``. A null text counts as empty: no
    ids and an empty string, and repeated rows are encoded one by one. ``tokenizer`` is the path of a byte-level tokenizer file that the
    executors can read, by default the one in the folder TOKENIZER_DIR.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        codec = load_codec(tokenizer or default_tokenizer())
        ids = [codec.encode(text) for text in batch.column("text").fill_null("").to_pylist()]
        offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        values = pa.array(np.concatenate([*ids, np.empty(0, np.int32)]).astype(np.int32))
        columns = [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets), values), pa.array([codec.decode(i) for i in ids], pa.string())]
        return pa.record_batch(columns, ["doc_id", "token_ids", "decoded"])

    return map_texts(documents.select("doc_id", "text"), work, f"doc_id {kind}, token_ids array<int>, decoded string")
