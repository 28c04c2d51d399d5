"""Pipeline that turns raw documents into a filtered, deduplicated, mixed and tokenized corpus.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the
directory of input tables. Each result is written to Parquet and read back to avoid recomputation. All stages except
the last preserve the input columns and update ``n_chars`` whenever ``text`` changes. Every stage returns an empty
DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.importance import filter_by_importance
from starloom.llm.queries import (
    load_bpe_tokenizer,
    read_quality_labels,
    read_table,
    plan_source_mix,
)
from starloom.llm.repeats.suffixes import deduplicate_substrings
from starloom.llm.sketching.near_duplicates import remove_near_duplicates
from starloom.llm.tokens.bpe import round_trip
from starloom.workspace import new_folder_path, temporary_tables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by importance resampling against the quality labels. Rows with no words or id are dropped."""
    return filter_by_importance(docs, read_quality_labels(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the rows with the smallest id in each near-duplicate cluster. Rows with no words or id are kept."""
    return remove_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of at least 100 bytes that occurred earlier. Rows with no remaining text are dropped."""
    return _recompute_n_chars(deduplicate_substrings(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target weight. Rows with no words are dropped."""
    return _recompute_n_chars(plan_source_mix(docs).documents())


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and flag whether it decodes losslessly. Null text counts as empty."""
    encoded = round_trip(docs, load_bpe_tokenizer())
    return encoded.select(
        "doc_id",
        F.array_size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        "lossless",
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Only the final output is retained in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    final_path = new_folder_path(spark, "corpus")
    with temporary_tables(spark):
        output_paths = [
            *(new_folder_path(spark, name) for name, _ in STAGES[:-1]),
            final_path,
        ]
        for (_, apply_stage), output_path in zip(STAGES, output_paths):
            with temporary_tables(spark):
                apply_stage(spark, docs, sf_dir).write.parquet(output_path)
            docs = spark.read.parquet(output_path)
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.char_length("text").cast("long"))
