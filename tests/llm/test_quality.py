"""Document statistics against plain counts, and the boosted trees' order, accuracy and odd inputs."""

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from meteoframe.llm import quality
from meteoframe.llm.sampling import held_out
from tests.llm.conftest import ODD_TEXTS


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(zip(words, words[1:], words[2:]))
    inside = {i + k for i, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for k in range(3)}
    lines, repeated = [], 0
    for line in text.split("\n"):
        repeated += line in lines and bool(re.search(r"[^\x20\x09-\x0D]", line))
        lines.append(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(inside)


def test_counts_equal_plain_ones(table, documents):
    texts = [r.text for r in table("documents", "sf0.001").select("text").collect()]
    # Made up for the test: repeated words, lines and runs that overlap.
    texts += [t for t in ODD_TEXTS if t and len(t) < 5000] + ["a a a a", "a b c a b c", "x\nx\n x\n\n\n", "one two three", "a\x85b c"]
    model = quality.fit_trees(np.zeros((0, 8)), np.zeros(0), list(quality.FEATURES.values()))
    rows = quality.judge_quality(documents(texts), model).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in rows} == {i: plain_counts(t) for i, t in enumerate(texts)}


def test_quality_of_held_out_documents(table):
    docs, labels = table("documents", "sf0.1"), table("labels", "sf0.1")
    model = quality.learn_quality(docs, labels)
    judged = quality.judge_quality(docs, model).join(labels, "doc_id").where(held_out())
    right, known = judged.agg(F.count_if((F.col("score") >= 0.5) == (F.col("quality") == 1)), F.count("*")).first()
    assert known > 500 and right / known > 0.97
    odd = quality.judge_quality(docs.limit(0), model)
    assert odd.count() == 0


def test_scores_follow_the_directions():
    draw = np.random.default_rng(5)
    rows = draw.random((2000, 3))
    # The third feature matters, but against the direction that it is given, so the trees must do without it.
    good = (rows[:, 0] + rows[:, 1] + 0.3 * draw.random(2000) - 0.5 * rows[:, 2] > 1).astype(float)
    model = quality.fit_trees(rows, good, [1, 0, 1])
    assert ((model.scores(rows) > 0.5) == good).mean() > 0.85
    for column in (0, 2):
        lower, higher = rows.copy(), rows.copy()
        higher[:, column] = np.minimum(1, higher[:, column] + draw.random(2000))
        assert (model.scores(higher) >= model.scores(lower) - 1e-12).all()


def test_odd_texts_and_labels(spark, documents):
    docs = documents(ODD_TEXTS)
    for label in (0, 1, None):
        labels = spark.createDataFrame([(i, label) for i in range(5)], "doc_id long, quality int")
        rows = quality.judge_quality(docs, quality.learn_quality(docs, labels)).collect()
        assert len(rows) == len(ODD_TEXTS) and all(0 <= r.score <= 1 for r in rows)
        assert all(not r.kept for r in rows if r.base_failed) and all(r.base_failed for r in rows if r.n_words < 50)
