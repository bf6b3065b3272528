"""SimHash groups, benchmark passages and shards against plain Python versions."""

import re
from zlib import crc32

import numpy as np
import xxhash
from pyspark.sql import functions as F

from meteoframe.llm.components import connected_components
from meteoframe.llm.decontaminate import find_contamination
from meteoframe.llm.shards import balanced_shards
from meteoframe.llm.simhash import link_near_duplicates, near_fingerprints
from tests.llm.conftest import ODD_TEXTS

LOWER = {i: i + 32 for i in range(65, 91)}


def plain_simhash(text):
    words = [w for w in re.split(r"[\x20\x09-\x0d]+", (text or "").translate(LOWER)) if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """Smallest id reachable from each id over steps of at most three bits."""
    ids, values = list(prints), np.array(list(prints.values()), np.uint64)
    group = {}
    for start in sorted(ids):
        if start in group:
            continue
        waiting = [start]
        while waiting:
            one = waiting.pop()
            if one in group:
                continue
            group[one] = start
            near = np.flatnonzero(np.bitwise_count(values ^ np.uint64(prints[one])) <= 3)
            waiting += [ids[i] for i in near if ids[i] not in group]
    return group


def check_groups(docs):
    rows = docs.select("doc_id", "text").collect()
    prints = {r.doc_id: plain_simhash(r.text) for r in rows}
    groups = plain_groups(prints)
    found = link_near_duplicates(docs).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == groups


def test_groups_match_brute_force(documents, table):
    check_groups(documents(ODD_TEXTS))
    check_groups(table("documents"))


def test_groups_of_rows_without_ids(documents):
    found = link_near_duplicates(documents(["a b c d", "a b c d", "other words"], [None, 5, None])).collect()
    assert sorted((r.doc_id or -1, r.component_id) for r in found if r.component_id) == [(-1, 5), (5, 5)]
    assert link_near_duplicates(documents([])).count() == 0


def test_crowded_cells_lose_no_link(spark):
    rng = np.random.default_rng(1)
    base = int(rng.integers(1 << 62))
    values = {base ^ (1 << int(a)) ^ (1 << int(b)) for a, b in rng.integers(0, 63, (400, 2))}
    values |= {int(v) for v in rng.integers(0, 1 << 62, 300)}
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    groups = plain_groups({v: v for v in sorted(values)})
    linked = {v: g for v, g in groups.items() if list(groups.values()).count(g) > 1}
    for tile_rows in (20_000, 30):
        edges = near_fingerprints(frame, tile_rows=tile_rows)
        assert edges.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) > 3).count() == 0
        assert {r.node: r.component for r in connected_components(edges).collect()} == linked


def test_components_of_chains_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100), (7, 200), (300, 301), (301, 300), (300, 301)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in [*range(41), 200]} | {300: 300, 301: 300}


def plain_contamination(text, items, window=10):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    words, hit, names = split(text), set(), set()
    for name, item in items:
        own = split(item)
        size = min(window, len(own))
        known = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in known:
                hit |= set(range(i, i + size))
                names.add(name)
    return len(words), len(hit), sorted(str(n) for n in names if n is not None)


def check_contamination(docs, items):
    known = [tuple(r) for r in items.select("item_id", "text").collect()]
    wanted = sorted((r.doc_id, *plain_contamination(r.text, known)) for r in docs.collect())
    found = find_contamination(docs, items).collect()
    assert sorted((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in found) == wanted
    assert all(r.contaminated == (r.n_hit > 0) for r in found)


def test_contamination_matches_brute_force(documents, table, spark):
    check_contamination(table("documents"), table("benchmark"))
    # Made up for the test: short, empty, null, repeated and overlapping items.
    passage = "w1 W2 w3, w4 w5 w6 w7 w8 w9 w10 w11 w12"
    items = [(1, passage), (1, passage), (2, "again here"), (3, ""), (4, None), (5, "unseen"), (None, "two"), (10, "w3 " + passage), (11, "x " * 12)]
    texts = [*ODD_TEXTS, f"start {passage} end w1 w2", "w2 w3 w4 w5 w6 w7 w8 w9 w10", "w3 w4 w5 w6 w7 w8 w9 w10 w11 w12", "x " * 40]
    check_contamination(documents(texts), spark.createDataFrame(items, "item_id long, text string"))
    check_contamination(documents(texts), spark.createDataFrame([], "item_id long, text string"))
    assert find_contamination(documents([]), table("benchmark")).count() == 0


def test_repeated_rows_keep_a_result_each(documents, table):
    found = find_contamination(documents(["a b", "a b", "a c"], [1, 1, 1]), table("benchmark"))
    assert sorted(r.n_words for r in found.collect()) == [2, 2, 2]


def test_shards_are_contiguous_balanced_and_complete(documents, table):
    for docs in (table("documents"), documents(ODD_TEXTS * 30, [i % 50 for i in range(len(ODD_TEXTS) * 30)])):
        rows = docs.select("doc_id", "text").collect()
        found = balanced_shards(docs, 8).collect()
        size = lambda t: len((t or "").encode()) + 1
        assert sorted((r.doc_id, r.size, r.text_crc32) for r in found) == sorted((r.doc_id, size(r.text), crc32((r.text or "").encode())) for r in rows)
        ranked = sorted(found, key=lambda r: (r.shard, r.slot))
        assert [r.doc_id for r in ranked] == sorted(r.doc_id for r in rows)
        for shard in range(8):
            own = [r for r in ranked if r.shard == shard]
            assert [r.slot for r in own] == list(range(len(own)))
            assert abs(sum(r.size for r in own) - sum(r.size for r in found) / 8) <= max(r.size for r in found)
    assert balanced_shards(documents([])).count() == 0
