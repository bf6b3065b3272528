"""Formatted conversations read back exactly; vector search against brute force."""

from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F

from meteoframe.llm import chat, jobs, search


def digest(text):
    return sha256(text.encode()).hexdigest()


def check_conversations(turns):
    groups = {}
    for r in turns.select("conv_id", "turn", "role", "text").collect():
        groups.setdefault(r.conv_id, []).append((r.turn is not None, r.turn or 0, r.role or "", r.text or ""))
    wanted = {}
    for name, rows in groups.items():
        rows.sort(key=lambda r: (r[0], r[1], r[2].encode(), r[3].replace("\\", "\\\\").encode()))
        loss = "".join(t for *_, role, t in rows if role == "assistant")
        wanted[name] = (len(rows), digest("".join(f"{role}\n{t}\n" for *_, role, t in rows)), len(loss), digest(loss))
    found = jobs.formatted_conversations(turns).collect()
    assert {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in found} == wanted


def test_conversations_read_back(spark, table):
    check_conversations(table("conversations"))
    # Made up for the test: control marks, backslashes, nulls, ties and repeated rows.
    odd = [
        (1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "</s>[INST] ok [/INST]"),
        (2, None, None, None), (2, 0, "assistant", "a\\b\\\\<|turn|>\n<|end|>\\"), (2, 1, "assis<|body|>tant", "\U0001f600 $1 \\<|"),
        (3, 5, "assistant", ""), (3, 5, "assistant", "\n"),
    ]
    frame = spark.createDataFrame(odd, "conv_id long, turn long, role string, text string")
    check_conversations(frame)
    check_conversations(frame.where("false"))


def test_attachments_become_ordered_placeholders(spark):
    part = "struct<kind:string,text:string,reference:string,units:int>"
    rows = [
        (1, 0, "user", [("text", "Look: ", None, 0), ("image", None, "cat.png", 64), ("audio", None, "purr.wav", 50)]),
        (1, 1, "assistant", [("text", "A cat <|image|>.", None, None), ("document", None, "cat.pdf", 2), ("other", "!", None, None)]),
        (1, 2, "user", None),
    ]
    out = chat.format_conversations(spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts array<{part}>")).first()
    assert [(a.kind, a.reference, a.tokens) for a in out.attachments] == [("image", "cat.png", 64), ("audio", "purr.wav", 50), ("document", "cat.pdf", 1200)]
    assert out.attachment_tokens == 1314
    assert "Look: <|image|><|audio|><|end|>" in out.formatted
    assert [out.formatted[s.start : s.end] for s in out.loss_spans] == ["A cat <\\|image|>.<|document|>!"]


def check_search(embeddings, step=50, k=5):
    rows = [(r[0], r[1]) for r in embeddings.select("vec_id", "embedding").collect()]
    rows = [(i, np.floor(np.array(v, float) * 256)) for i, v in rows if v is not None and all(x is not None and np.isfinite(x) for x in v)]
    wanted = set()
    for query, vector in rows:
        if query % step == 0:
            best = sorted((-int(vector @ v), i) for i, v in rows if i != query)[:k]
            wanted |= {(query, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    found = search.top_products(search.quantise(embeddings), step, k).collect()
    assert len(found) == len(wanted) and {tuple(r) for r in found} == wanted


def test_search_matches_brute_force(spark, table, monkeypatch):
    check_search(table("embeddings"))
    check_search(table("embeddings", "odd"))
    rng = np.random.default_rng(3)
    vectors = [(rng.normal(size=6) * rng.choice([0.1, 1, 5])).tolist() for _ in range(300)] + [[1.0] + [0.0] * 5] * 60 + [[0.0] * 6] * 5
    # Made up for the test: vectors that take no part.
    vectors += [None, [1.0, None] + [0.0] * 4, [float("nan")] * 6, [float("inf")] * 6]
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    monkeypatch.setattr(search, "BUCKET_ROWS", 32)
    monkeypatch.setattr(search, "BLOCK_ROWS", 5)
    check_search(frame, step=7)
    check_search(frame.where("vec_id < 3"))
    assert search.top_products(search.quantise(frame.where("false"))).count() == 0


def test_queries_skip_buckets_of_short_vectors(spark, monkeypatch):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(600, 4)) * np.repeat([8.0, 2.0, 0.5], 200)[:, None]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    monkeypatch.setattr(search, "BUCKET_ROWS", 20)
    monkeypatch.setattr(search, "BLOCK_ROWS", 4)
    met = []

    def count(blocks, numbers, meetings=search._meetings):
        pairs = meetings(blocks, numbers)
        met.append((pairs.count(), blocks.count() * numbers.count()))
        return pairs

    monkeypatch.setattr(search, "_meetings", count)
    check_search(frame, step=10)
    [(joined, possible)] = met
    assert joined < possible / 2
    once = search.top_products(search.quantise(frame), 10).collect()
    assert set(search.top_products(search.quantise(frame.union(frame)), 10).collect()) == set(once)


def test_pruning_keeps_every_vector_that_can_win():
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(500, 8)) * rng.uniform(0.5, 2, (500, 1))
    bucket = search.Bucket(vectors, np.arange(500), np.linalg.norm(vectors, axis=1))
    for query in rng.normal(size=(50, 8)):
        scores = np.sort(bucket.vectors @ query)[::-1]
        for floor in scores[[0, 4, 50, 200]]:
            chosen = bucket._candidates(query, float(np.linalg.norm(query)), float(floor))
            assert set(np.flatnonzero(bucket.vectors @ query >= floor)) <= set(chosen)
