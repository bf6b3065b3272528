"""The operators applied to a folder of Parquet tables, one function per job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.llm import (
    bpe, chat, decontaminate, language, main_text, manifest, quality, repair, search, shards, simhash, token_counts, toxicity,
)
from meteoframe.llm.sampling import held_out
from meteoframe.sources.tables import work_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    work_dir(spark)  # the operators write their steps there
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic each document is, learned from the labelled ones that aren't held out."""
    documents = _table(spark, data_dir, "documents")
    model = toxicity.learn_toxicity(documents, _table(spark, data_dir, "labels"))
    scored = toxicity.score_toxicity(documents, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark's items, and how many of their words."""
    found = decontaminate.find_contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def byte_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight contiguous shards of nearly equal size in bytes."""
    dealt = shards.balanced_shards(_table(spark, data_dir, "documents"), 8)
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    return _digests(bpe.encode_and_decode(_table(spark, data_dir, "documents")))


def _digests(encoded: DataFrame) -> DataFrame:
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact token counts, and which documents go over a context of 512 tokens."""
    return token_counts.count_tokens(_table(spark, data_dir, "documents"), 512)


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations with plain text turns, and read turns and loss text back from the result."""
    formatted = chat.format_conversations(turns.withColumn("parts", chat.text_parts(F.col("text"))))
    read = formatted.select(
        "conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"), chat.read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = _table(spark, data_dir, "pages")
    texts = main_text.extract_main_text(pages, main_text.learn_labeller(pages))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    linked = simhash.link_near_duplicates(_table(spark, data_dir, "documents"))
    return linked.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from those that aren't held out."""
    documents = _table(spark, data_dir, "documents")
    found = language.identify_languages(documents, language.learn_languages(documents))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the highest inner products for every fiftieth vector."""
    vectors = search.quantise(_table(spark, data_dir, "embeddings"))
    found = search.top_products(vectors, query_step=50, k=5)
    return found


def received_against_manifest(documents: DataFrame) -> DataFrame:
    """Build a manifest of all documents and check the copy of each text that was received, ``received_text``, by its proof."""
    work_dir(documents.sparkSession)
    columns = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaves = documents.select(
        "doc_id", "source",
        manifest.row_digest(*columns, F.col("text")).alias("leaf"),
        manifest.row_digest(*columns, F.col("received_text")).alias("received_leaf"),
    )
    listed = manifest.build_manifest(leaves, "source", ["doc_id"])
    siblings = F.flatten(F.transform("proof", lambda s: F.array(s["left"], s["right"])))
    folded = listed.withColumn("folded_root", manifest.fold_proof(F.col("received_leaf"), F.col("proof")))
    return folded.select(
        "doc_id", "leaf", "subroot", "root",
        F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def repaired_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation in ``conversations``, also of those without any turn left."""
    repairs = repair.summarise_repairs(repair.repair_conversations(turns))
    known = conversations.select("conv_id").distinct().withColumnRenamed("conv_id", "known_id")
    joined = known.join(repairs, F.col("known_id").eqNullSafe(F.col("conv_id")), "left")
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return joined.select(
        F.col("known_id").alias("conv_id"), *counts,
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every document, and whether it is worth keeping, learned from the labelled ones that aren't held out."""
    documents = _table(spark, data_dir, "documents")
    return quality.judge_quality(documents, quality.learn_quality(documents, _table(spark, data_dir, "labels")))
