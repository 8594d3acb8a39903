"""From raw documents to packed training sequences, one stage after the other.

Each stage takes (spark, docs, data_dir) and returns a DataFrame.  All but the last return the
columns of ``docs``; what one stage keeps is written as Parquet and read by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curata.llm.frames import stored
from curata.llm.ngram_join import join_similar
from curata.llm.packing import join_sequences, pack_documents
from curata.llm.quality_votes import judge_quality
from curata.llm.toxicity import fit_toxicity, score_toxicity
from curata.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose toxicity score is below one half; repeated rows fare alike."""
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    return score_toxicity(docs, model, docs.columns).where("score < 0.5").select("document.*")


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that the quality rules, weighed together, find good."""
    return judge_quality(docs, docs.columns).where("kept").select("document.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents that share 80 % of their 5-word shingles, keep the one with the smallest doc_id.

    Of rows that repeat a doc_id and text, one stays.  A row without doc_id goes by the content of its
    columns instead, after all that have one.
    """
    content = F.lit(1 << 62) + F.pmod(F.xxhash64(*docs.columns), F.lit(1 << 62))
    named = docs.select(F.coalesce("doc_id", content).alias("doc_id"), F.struct(*docs.columns).alias("document"), "text")
    first = join_similar(named, n=5, percent=80).where("doc_id = component_id").select("doc_id").distinct()
    repeats = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("doc_id")
    return named.join(first, "doc_id", "left_semi").withColumn("repeat", F.row_number().over(repeats)) \
        .where("repeat = 1").select("document.*")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The tokens of all documents in training sequences of 2,048, one row each."""
    return join_sequences(pack_documents(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_similar),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
