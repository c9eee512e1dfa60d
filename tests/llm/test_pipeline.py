"""The whole way from raw documents to packed sequences, on real documents and some made-up ones."""

from __future__ import annotations

import tempfile

from conftest import data_root
from pyspark.sql import functions as F

import corpus_pipeline


def test_pipeline(spark):
    source, folder = data_root() / "sf0.001", tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables = {name: spark.read.parquet(str(source / f"{name}.parquet")) for name in ("documents", "labels", "benchmark")}
    item = tables["benchmark"].dropna().first()["text"]
    # Made up: an insult, a copy of the first document, a benchmark leak, and a row that is clean.
    first = tables["documents"].filter("doc_id = 0").first()["text"]
    texts = {9001: "you idiot, you moron", 9002: first, 9003: f"quoted here {item} and so on", 9004: "a calm day with tea, bread and a long walk by the river"}
    more = spark.createDataFrame([*texts.items()], "doc_id long, text string").select("doc_id", "text", F.lit("en").alias("lang"), F.lit("s").alias("source"), F.length("text").cast("long").alias("n_chars"))
    documents = tables["documents"].unionByName(more).withColumns({"_id": F.lit("mine"), "row": F.lit(1)})
    for name, table in (tables | {"documents": documents}).items():
        table.write.parquet(f"{folder}/{name}.parquet")

    kept = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, folder)
        assert kept.columns == documents.columns, name
        kept = kept.cache()
        assert kept.exceptAll(before).isEmpty(), name
    packed = corpus_pipeline.run(spark, folder)
    ids = {row["doc_id"] for row in packed.collect()}
    assert ids == {row["doc_id"] for row in kept.collect()}
    assert 9004 in ids and not ids & {9001, 9002, 9003}
    assert len(ids) > 0.6 * documents.count()
