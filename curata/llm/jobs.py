"""The operators over a data folder: each job takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.llm import (bpe, chunk_recipes, cover_tree, hilbert_shards, license_scan, ngram_join, packing, quality_votes,
                        toxicity, warc)
from curata.session import checkpoint_dir
from curata.sources.tables import read_table


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return license_scan.license_table(read_table(spark, data_dir, "documents"))


def find_similar_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents that share 85 % of their 4-word shingles, directly or through others."""
    return ngram_join.join_similar(read_table(spark, data_dir, "documents"), n=4, percent=85)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document."""
    return toxicity.toxicity_table(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    recode = bpe.recoder(bpe.load_definition(spark))
    return read_table(spark, data_dir, "documents").select("doc_id", recode("text").alias("coded")).select(
        "doc_id", (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"), F.sha2("coded.text", 256).alias("decoded_sha256"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to shards of like length, source and language in the shared folder, and list them."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/shards/{uuid.uuid4().hex}"
    return hilbert_shards.shard_table(read_table(spark, data_dir, "documents"), path)


def link_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and classes of near-duplicate vectors."""
    return cover_tree.embedding_table(read_table(spark, data_dir, "embeddings"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives in the shared folder and list the captures read back."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/archives/{uuid.uuid4().hex}"
    return warc.archive_pages(read_table(spark, data_dir, "pages"), path)


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdict of every document, from rules that vote."""
    return quality_votes.quality_table(read_table(spark, data_dir, "documents"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens in training sequences of 2,048."""
    return packing.packing_table(read_table(spark, data_dir, "documents"))


def find_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with exactly the same text, and the one of each group that stays."""
    return chunk_recipes.copies_table(read_table(spark, data_dir, "documents"))
