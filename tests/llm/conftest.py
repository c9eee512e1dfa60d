"""Documents for the operators: a sample of real-shaped texts and made-up odd rows."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

ROOT = Path(os.environ["TEST_DATA_DIR"])
# Made up for the tests: texts that operators tend to trip over.
ODD_TEXTS = [
    None, "", " ", "\n\t", "a", "A b", "all rights reserved", "All  Rights, RESERVED! cc-by CC BY", "GNU General Public License",
    "Permission is hereby granted, free of any charge, to any person obtaining a copy of this software", "word " * 4000, "x" * 9000, "é à ü　ß 日本語\x00 end", "<|endoftext|> a <|endoftext|>",
    "a   b \n c\t d", "same text here", "same text here", "you idiot", "İstanbul ΑΣ  ",
]


@pytest.fixture(scope="session")
def docs(spark):
    """Documents with columns that operators might use themselves, and two rows that are equal."""
    real = spark.read.parquet(str(ROOT / "sf0.001" / "documents.parquet")).select("doc_id", "text")
    odd = spark.createDataFrame([(10_000 + 7 * i, text) for i, text in enumerate(ODD_TEXTS)], "doc_id long, text string")
    both = real.unionByName(odd).repartition(5)
    return both.selectExpr("text", "'x' AS score", "1 AS start", "doc_id", "2 AS row", "NULL AS word", "'y' AS bucket", "3 AS spans").cache()


@pytest.fixture(scope="session")
def texts(docs):
    return {row["doc_id"]: row["text"] or "" for row in docs.collect()}


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")
