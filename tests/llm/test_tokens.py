"""Encoding, decoding and counting against the tokenizer's own library."""

import os
import random

import pytest
from tokenizers import Tokenizer

from meteoframe.llm.bpe import Codec, encode_and_decode
from meteoframe.llm.token_counts import PrefixCounter, count_tokens, prefix_counts
from meteoframe.llm.vocabulary import default_tokenizer
from tests.llm.conftest import ODD_TEXTS


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_tokenizer())


def ids(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def random_texts():
    draw = random.Random(5)
    letters = ["ab", "the ", "aeionst", "ä öüß", "  \n\t x", "!?.' s", "日本語 ", "'re've a", "0123 4"]
    for number in range(150):
        chosen = draw.choice(letters)
        text = "".join(draw.choice(chosen) for _ in range(draw.randrange(1, 60 if number % 2 else 1500)))
        yield text + "<|endoftext|>  're" if number % 5 == 0 else text


@pytest.mark.parametrize("leaf_chars", [7, 64])
def test_joined_runs_equal_the_whole_encoding(library, leaf_chars):
    codec = Codec(default_tokenizer(), leaf_chars=leaf_chars)
    for text in random_texts():
        assert codec.encode(text).tolist() == ids(library, text)


@pytest.mark.parametrize("part_chars", [5, 40, 300])
def test_joined_parts_equal_the_whole_encoding(library, table, part_chars):
    codec = Codec(default_tokenizer(), part_chars=part_chars)
    texts = [r.text or "" for r in table("documents").select("text").collect()]
    for text in [*random_texts(), *texts[:: 8 if part_chars < 300 else 1]]:
        assert codec.encode(text).tolist() == ids(library, text)


def test_ordinary_long_documents_are_joined_from_parts(library, table, monkeypatch):
    joins = []
    codec = Codec(default_tokenizer())
    join = codec._join_texts
    monkeypatch.setattr(codec, "_join_texts", lambda a, b: joins.append(1) or join(a, b))
    for row in table("documents").where("length(text) > 5000").limit(30).collect():
        before = len(joins)
        assert codec.encode(row.text).tolist() == ids(library, row.text) and len(joins) > before


def test_every_prefix_count_is_exact(library):
    counter = PrefixCounter(default_tokenizer())
    for text in random_texts():
        assert counter.count(text) == len(ids(library, text))
        if len(text) < 90:
            assert counter.prefix_counts(text) == [len(ids(library, text[:i])) for i in range(len(text) + 1)]


def test_tables_of_texts(library, documents, table):
    for docs in (documents(ODD_TEXTS), table("documents")):
        texts = {r.doc_id: r.text for r in docs.collect()}
        encoded = encode_and_decode(docs).collect()
        assert {r.doc_id: r.token_ids for r in encoded} == {i: ids(library, t) for i, t in texts.items()}
        assert {r.doc_id: r.decoded for r in encoded} == {i: t or "" for i, t in texts.items()}
        counted = count_tokens(docs, 512).collect()
        wanted = {i: (len((t or "").encode()), len(ids(library, t)), len(ids(library, t)) > 512) for i, t in texts.items()}
        assert {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in counted} == wanted
    assert encode_and_decode(documents([])).count() == count_tokens(documents([])).count() == 0


def test_texts_fit_a_budget(library, documents):
    texts = [t for t in ODD_TEXTS if len(t or "") < 200]
    for row in prefix_counts(documents(texts), 5).collect():
        text = texts[row.doc_id] or ""
        assert text.startswith(row.fitting) and len(ids(library, row.fitting)) <= 5
        assert row.prefix_tokens == [len(ids(library, text[:i])) for i in range(len(text) + 1)]


def test_tokenizer_path_is_a_parameter(documents):
    other = os.path.join(os.path.dirname(default_tokenizer()), "word_bpe_49k.json")
    with pytest.raises(ValueError, match="byte-level"):
        Codec(other)
