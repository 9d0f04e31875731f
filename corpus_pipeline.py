"""From raw documents to packed training sequences.

Every stage takes (spark, docs, data_dir) and works on all that the stage before
kept.  ``run`` writes each result to the shared folder and reads it back, so a lost
executor repeats a part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aurum.llm.line_dedup import drop_frequent_lines
from aurum.llm.mixing import mix_documents
from aurum.llm.ngram_join import near_duplicate_classes
from aurum.llm.packing import pack_documents, tokenizer_path
from aurum.llm.quality_rules import judge_documents
from aurum.session import saved


def reject_junk(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that pass the quality rules."""
    return judge_documents(docs).where("kept").select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that ten or more of them share, and with a ``row_key`` of their own."""
    texts = drop_frequent_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)
    return texts.withColumn("row_key", F.monotonically_increasing_id())


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of every group of near copies.

    Rows are told apart by ``row_key``, since ids may be null, repeated or used twice.  The
    key must be stored with the rows, as each reading could number them anew; rows without
    one are stored with a key first.  The result no longer has it.
    """
    if "row_key" not in docs.columns:
        docs = saved(docs.withColumn("row_key", F.monotonically_increasing_id()), "keyed-documents")
    classes = near_duplicate_classes(docs.select(F.col("row_key").alias("doc_id"), "text"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    first = (classes.select(F.col("doc_id").alias("row_key"), "component_id").join(docs.select("row_key", "doc_id"), "row_key")
             .groupBy("component_id").agg(F.min_by("row_key", order).alias("row_key")).select("row_key"))
    return docs.join(first, "row_key", "left_semi").select([x for x in docs.columns if x != "row_key"])


def sample_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents drawn so that large sources and languages weigh a little less."""
    return mix_documents(docs).where("kept").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 4096 tokens."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality rules", reject_junk),
    ("line dedup", drop_shared_lines),
    ("near duplicates", keep_one_of_each_group),
    ("source mix", sample_mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; returns what the last one gives."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
