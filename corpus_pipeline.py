"""From crawled documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes the session, the documents
that the step before kept and the folder of input tables, and returns the
documents it keeps; the last returns the packed pieces.  ``run`` applies them
to the ``documents`` table, writing every step's result to
``spark.checkpoint.dir`` so that a lost executor repeats one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tempora.llm.decontaminate import find_items
from tempora.llm.line_dedup import remove_repeated_lines
from tempora.llm.near_duplicates import group_near_duplicates, keep_one_of_each
from tempora.llm.packing import default_tokenizer, pack_documents
from tempora.llm.quality_rules import apply_rules
from tempora.session import cut_lineage


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    return apply_rules(docs).filter("kept").select(docs.columns)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out repeated lines; a document left without any text goes."""
    left = remove_repeated_lines(docs)
    return left.filter(r"n_removed = 0 OR text RLIKE '[^\\x20\\x09-\\x0D]'").select(docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_of_each(docs, group_near_duplicates(docs))


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return find_items(docs, items).filter("NOT contaminated").select(docs.columns)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lay the documents' tokens out in sequences of 2048."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near-duplicate dedup", near_dedup),
    ("benchmark decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
