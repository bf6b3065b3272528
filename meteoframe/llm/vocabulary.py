"""Read a byte-level BPE tokenizer file and answer questions about its tokens."""

from __future__ import annotations

import json
import os
from functools import lru_cache

# How such tokenizers cut a text before merging, as their files imply with "use_regex".
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_tokenizer() -> str:
    """The byte-level tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Vocabulary:
    """Tokens of a byte-level BPE file, as bytes.

    ``ids`` gives a token's id, ``tokens`` the bytes of an id, ``ranks`` the place of a token's merge (single bytes
    come first), ``halves`` the two tokens it is merged from and ``special`` the ids of special strings.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        model, before = stored["model"], stored["pre_tokenizer"]
        if model["type"] != "BPE" or before != before | {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}:
            raise ValueError(f"not a byte-level BPE tokenizer with the usual split pattern: {path}")
        letters = _byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.ids = {as_bytes(t): i for t, i in model["vocab"].items() if t not in self.special}
        self.tokens = [b""] * (max([*self.ids.values(), *self.special.values()]) + 1)
        for token, number in [*self.ids.items(), *((s.encode(), i) for s, i in self.special.items())]:
            self.tokens[number] = token
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        halves = [(as_bytes(a), as_bytes(b)) for a, b in pairs]
        merged = [a + b for a, b in halves]
        self.halves = dict(zip(merged, halves))
        self.ranks = {t: rank for rank, t in enumerate([*sorted(t for t in self.ids if len(t) == 1), *merged])}


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the file, reversed.

    Printable Latin-1 bytes stand for themselves; the others follow from code point 256 on.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=4)
def load_vocabulary(path: str) -> Vocabulary:
    """One vocabulary per process and file."""
    return Vocabulary(path)
