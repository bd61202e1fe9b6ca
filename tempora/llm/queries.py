"""The corpus operators applied to whole tables with production parameters.

Every function takes a session and the folder holding the tables
``documents``, ``pages``, ``labels``, ``benchmark``, ``embeddings`` and
``conversations`` as Parquet, and
returns one row per input row (or piece) with ids and results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.llm import (
    class_lm,
    conversation_trie,
    decontaminate,
    language,
    line_dedup,
    near_duplicates,
    packing,
    quality_model,
    quality_rules,
    url_rules,
    vector_codes,
    vector_search,
)
from tempora.llm.text import fold
from tempora.llm.url_rules import ALLOW, BLOCK, UrlRule
from tempora.session import cut_lineage

URL_RULES = (
    UrlRule(BLOCK, "net/"),
    UrlRule(ALLOW, "example.net/en/"),
    UrlRule(BLOCK, "example.com/de/"),
    UrlRule(ALLOW, "org/fr/"),
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of the longest fitting rule for every page address."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter is held out of learning."""
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", (F.coalesce(fold(F.col("doc_id"), 4), F.lit(0)) == 2).alias("held_out")
    )
    learned = language.learn_dictionaries(docs.filter(~F.col("held_out")))
    return language.identify_language(docs.drop("lang"), learned).select(
        "doc_id", "held_out", "lang_pred", "score", "accepted"
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and rule verdict of every document."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return quality_rules.apply_rules(docs).drop("text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned quality score of every document; a quarter is held out of learning."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").filter(fold(F.col("doc_id"), 4) != 2)
    model = quality_model.learn_quality(docs, labels)
    held_out = (F.coalesce(fold(F.col("doc_id"), 4), F.lit(0)) == 2).alias("held_out")
    return quality_model.score_quality(docs, model).select("doc_id", held_out, "score", "predicted")


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in every document."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_items(docs, _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "contaminated", "matches")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in 2048-token sequences."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return packing.pack_documents(docs, packing.default_tokenizer()).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with 85 % or more of their three-word shingles in common."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return near_duplicates.group_near_duplicates(docs, width=3, percent=85)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document; a fifth is held out of learning."""
    held_out = F.coalesce(fold(F.col("doc_id"), 5), F.lit(0)) == 1
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model, words = class_lm.learn(docs.filter(~held_out))
    return class_lm.score_texts(docs, model, words).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that nearly repeat an earlier one."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(docs)


def vector_code_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and coding error of every vector, with the error summed over its label."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label")
    coded, books = vector_codes.compress_vectors(vectors, "vec_id", "embedding")
    coded = cut_lineage(coded.drop("embedding"))
    return vector_codes.add_group_error(coded, "label", "label_error").select(
        "vec_id", "code", "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 vectors with the largest inner product for every 50th vector id."""
    found = vector_search.search_vectors(
        _table(spark, data_dir, "embeddings"), "vec_id", "embedding", F.col("vec_id") % 50 == 0
    )
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes of the prefix tree over conversations that take up an earlier one.

    Conversations of a hundred begin with up to five turns of the first of them.
    """
    turns = cut_lineage(conversation_trie.turn_prints(_table(spark, data_dir, "conversations")))
    base = F.col("conv_id") - F.col("conv_id") % 100
    rebuilt = cut_lineage(conversation_trie.rebuild(turns, base, fold(F.col("conv_id"), 6), most=5))
    return conversation_trie.prefix_tree(rebuilt)
