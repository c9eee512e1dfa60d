"""The operators on the tables of a folder, each over all rows, with the columns that reports read."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardlens.llm.decontamination import benchmark_passages
from rewardlens.llm.license_scan import license_labels
from rewardlens.llm.lm_scores import score_documents
from rewardlens.llm.minhash import similar_documents
from rewardlens.llm.packing import pack
from rewardlens.llm.simhash import near_duplicates
from rewardlens.llm.token_alignment import token_alignment
from rewardlens.llm.token_counts import token_counts
from rewardlens.llm.token_files import read_token_files, write_token_files
from rewardlens.llm.toxicity import toxicity
from rewardlens.llm.version_sketches import version_fingerprints
from rewardlens.llm.web_archives import read_archives, write_archives


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    """The path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in each document."""
    return license_labels(table(spark, folder, "documents"))


def document_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of each document and an edited version, and how alike they are."""
    return version_fingerprints(table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document."""
    return token_counts(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"))


def document_lm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of each document under a language model of the corpus."""
    return score_documents(table(spark, folder, "documents"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token files, and lists what the files hold."""
    return read_token_files(write_token_files(table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"), 1))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of each piece of each document in a training sequence."""
    return pack(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"), 2)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages as web archives, and lists their records."""
    return read_archives(write_archives(table(spark, folder, "pages")))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for each document."""
    return toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    groups = near_duplicates(table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that contain a benchmark item, with the item."""
    return benchmark_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of documents that each document shares most of its word pairs with."""
    return similar_documents(table(spark, folder, "documents"), size=2)


def aligned_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in each document."""
    return token_alignment(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model"))
