"""Manifests against a plain tree built in memory, and proofs of changed rows."""

import hashlib

import pytest
from pyspark.sql import functions as F

from meteoframe.llm.manifest import build_manifest, fold_proof, row_digest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """The top and each node's siblings per level, found by walking the tree."""
    proofs = [[] for _ in nodes]
    level = [(d, [i]) for i, d in enumerate(nodes)]
    while len(level) > 1:
        above = []
        for start in range(0, len(level), 3):
            run = level[start : start + 3]
            for place, (_, covered) in enumerate(run):
                for i in covered:
                    proofs[i].append(("".join(d for d, _ in run[:place]), "".join(d for d, _ in run[place + 1 :])))
            above.append((digest(*[d for d, _ in run]), [i for _, covered in run for i in covered]))
        level = above
    return level[0][0], proofs


@pytest.mark.parametrize("sizes", [[1], [3, 1, 4], [1000, 2, 9, 10, 243, 244], [1] * 300])
def test_manifest_equals_a_plain_tree(spark, sizes):
    groups = [None] + [f"g{i:03d}" for i in range(1, len(sizes))]
    rows = [(i * 7 + 1, g, f"{g} {i}") for g, n in zip(groups, sizes) for i in range(n)]
    table = spark.createDataFrame(rows, "id long, source string, text string").repartition(5)
    leaves = table.select("id", "source", F.sha2("text", 256).alias("leaf"), F.lit("kept").alias("rank"))
    got = {(r.source, r.id): r for r in build_manifest(leaves, "source", ["id"]).collect()}
    trees = [plain_tree([digest(f"{g} {i}") for i in range(n)]) for g, n in zip(groups, sizes)]
    root, upper = plain_tree([top for top, _ in trees])
    assert len(got) == len(rows)
    for tree, (g, n) in enumerate(zip(groups, sizes)):
        for i in range(n):
            row = got[g, i * 7 + 1]
            assert (row.subroot, row.root, row.rank) == (trees[tree][0], root, "kept")
            assert [tuple(s) for s in row.proof] == trees[tree][1][i] + upper[tree]


def test_changed_rows_do_not_fold_to_the_root(spark, documents):
    docs = documents(["a\nb", "ab", None, "", "ab", "ab"], [1, 2, 3, None, 5, 5])
    leaf = row_digest(F.col("doc_id"), F.col("text"))
    listed = build_manifest(docs.withColumn("leaf", leaf), "lang", ["doc_id"])
    changed = row_digest(F.col("doc_id"), F.replace("text", F.lit("\n"), F.lit("")))
    checked = listed.select("doc_id", "root", fold_proof(F.col("leaf"), F.col("proof")).alias("own"), fold_proof(changed, F.col("proof")).alias("other"))
    rows = checked.collect()
    assert len(rows) == 6 and all(r.own == r.root for r in rows)
    assert sorted(r.doc_id for r in rows if r.other != r.root) == [1]
    assert build_manifest(docs.where("false").withColumn("leaf", leaf), "lang", ["doc_id"]).count() == 0


def test_row_digest_writes_lengths(spark):
    got = spark.range(1).select(row_digest(F.lit(12), F.lit("é"), F.lit(None)).alias("d")).first().d
    assert got == digest("2:12", "2:é", "-")
