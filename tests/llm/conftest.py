import os
from pathlib import Path

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

DATA_ROOT = Path(os.environ["TEST_DATA_DIR"])

# Made up for the tests: nulls, blanks, repeats, long unsplit runs, odd characters and a special string.
ODD_TEXTS = [
    None, "", " \n\t ", "a", "one two", "x" * 30000, "ab " * 20000, "éß日本語\U0001f600  x",
    "<|endoftext|> and <|endo", "Same words here again. " * 3, "Same words here again. " * 3, "'re 's I'll\r\n\r\n  go", "$$$ 123,456 ***",
]


@pytest.fixture()
def documents(spark):
    """Builds a documents table with an extra column; ids default to the places."""

    def build(texts, ids=None, langs=None):
        ids = range(len(texts)) if ids is None else ids
        langs = langs or ["en"] * len(texts)
        fields = [StructField("doc_id", LongType()), StructField("text", StringType()), StructField("lang", StringType()), StructField("score", StringType())]
        rows = [(i, t, g, "taken") for i, t, g in zip(ids, texts, langs)]
        return spark.createDataFrame(rows, StructType(fields))

    return build


@pytest.fixture()
def table(spark):
    """Reads one of the shared test tables."""
    return lambda name, size="sf0.01": spark.read.parquet(str(DATA_ROOT / size / f"{name}.parquet"))
