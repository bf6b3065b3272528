"""The corpus pipeline from documents to token ids."""

from corpus_pipeline import STAGES, drop_near_copies, run
from tests.llm.conftest import DATA_ROOT, ODD_TEXTS


def test_stages_keep_the_columns_and_only_drop_rows(spark, table):
    docs = table("documents")
    left, dropped = docs, []
    for _, stage in STAGES[:-1]:
        kept = stage(spark, left, str(DATA_ROOT / "sf0.01")).checkpoint()
        assert kept.schema.names == docs.schema.names
        assert kept.exceptAll(left).count() == 0
        dropped.append(left.count() - kept.count())
        left = kept
    assert all(n > 0 for n in dropped[1:])
    assert left.count() > docs.count() / 2
    encoded = run(spark, str(DATA_ROOT / "sf0.01"))
    assert {r.doc_id for r in encoded.select("doc_id").collect()} == {r.doc_id for r in left.select("doc_id").collect()}


def test_stages_take_odd_and_empty_tables(spark, documents):
    folder = str(DATA_ROOT / "odd")
    docs = documents([*ODD_TEXTS, "a b c", "a b c"], [*range(len(ODD_TEXTS)), 77, 77])
    for _, stage in STAGES:
        assert stage(spark, docs, folder).count() <= docs.count()
        assert stage(spark, docs.where("false"), folder).count() == 0
    assert drop_near_copies(spark, docs, folder).where("doc_id = 77").count() == 1
    assert run(spark, folder).count() > 0


def test_columns_with_clashing_names_come_through(spark, documents):
    # Made up for the test: names that the stages use themselves, and one with odd characters.
    names = ["text_hash", "component_id", "predicted", "rejected", "copies", "kept", "mark", "given", "a b.c"]
    docs = documents(["green apples fall from old trees", "", None, "seven ships left the harbour today"] * 2)
    for name in names:
        docs = docs.withColumn(name, docs.doc_id * 10)
    for _, stage in STAGES[:-1]:
        kept = stage(spark, docs, str(DATA_ROOT / "odd"))
        assert kept.columns == docs.columns
        assert all(r["a b.c"] == r["text_hash"] == r.doc_id * 10 for r in kept.collect())


def test_one_document_of_each_group_of_near_copies_stays(documents):
    # Made up for the test: different texts and copies under missing and repeated ids.
    rows = [
        (None, "green apples fall from old trees"), (None, "seven ships left the harbour today"), (None, "seven ships left the harbour today"),
        (None, "a copy of the fifth document"), (5, "a copy of the fifth document"), (7, "rain is expected in the north"),
        (7, "the library opens at nine"), (7, "the library opens at nine"), (8, "the library opens at nine"),
    ]
    kept = drop_near_copies(None, documents([t for _, t in rows], [i for i, _ in rows]), "")
    found = sorted(((r.doc_id, r.text) for r in kept.collect()), key=str)
    assert found == sorted([rows[i] for i in (0, 1, 4, 5, 6)], key=str)
