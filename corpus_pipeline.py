"""Clean a text corpus step by step and encode what is left.

``run(spark, data_dir)`` takes the ``documents`` table of a folder of Parquet tables through ``STAGES``. Every
stage gets all rows that the one before it kept. Its result is written below the session's
checkpoint folder and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.llm import bpe, decontaminate, language, simhash, toxicity
from meteoframe.sources.tables import new_folder, stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters or in none of the corpus's languages."""
    found = language.identify_languages(_carried(docs), language.learn_languages(docs))
    return _restored(found.where("NOT rejected"), docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the toxicity model finds toxic."""
    model = toxicity.learn_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return _restored(toxicity.score_toxicity(_carried(docs), model).where("predicted = 0"), docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep exactly one document of each group of near copies: the one with the smallest id.

    Documents without an id come last, and the text's hash decides between equal ids. Sharing an id,
    or having none, doesn't make two documents copies.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_hash"))
    groups = simhash.link_near_duplicates(docs.select(key.alias("doc_id"), "text"))
    kept = groups.where(F.col("doc_id") == F.col("component_id")).groupBy("doc_id").agg(F.count("*").alias("copies"))
    kept = kept.select("doc_id.doc_id", "doc_id.text_hash", "copies").alias("kept")
    same = F.col("given.doc_id").eqNullSafe(F.col("kept.doc_id")) & (F.xxhash64("given.text") == F.col("kept.text_hash"))
    single = docs.alias("given").join(kept.where("copies = 1"), same, "left_semi")
    repeated = docs.alias("given").join(kept.where("copies > 1"), same, "left_semi")
    return single.unionByName(repeated.dropDuplicates(["doc_id", "text"]))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return _without(docs, decontaminate.find_contamination(docs, items).where("contaminated"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document, ready for packing, and the text they decode to."""
    return bpe.encode_and_decode(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("token encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents`` and return the last one's result."""
    folder = new_folder(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def _carried(docs: DataFrame) -> DataFrame:
    """All columns of a row in place of its id, so an operator that looks at one text at a time hands the whole row on.

    Its verdict then needs no join, and no text is shuffled.
    """
    row = F.struct(*[F.col(f"`{name}`").alias(f"c{place}") for place, name in enumerate(docs.columns)])
    return docs.select(row.alias("doc_id"), "text")


def _restored(judged: DataFrame, columns: list[str]) -> DataFrame:
    return judged.select(*[F.col("doc_id")[f"c{place}"].alias(name) for place, name in enumerate(columns)])


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents that have no row with the same id and text in ``rejected``.

    The rejected rows are written first. Spark then knows their size, and sends them to all tasks if they are few.
    """
    marks = stored(rejected.select("doc_id", "text_hash"), "rejected").alias("mark")
    same = F.col("given.doc_id").eqNullSafe(F.col("mark.doc_id")) & (F.xxhash64("given.text") == F.col("mark.text_hash"))
    return docs.alias("given").join(marks, same, "left_anti")
