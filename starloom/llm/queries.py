"""Queries that run each corpus operator with its production settings on a full table in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.importance import resample
from starloom.llm.mixing import MixPlan, assign_cyclic_weights, plan_mix
from starloom.llm.repeats.phrases import remove_repeated_phrases
from starloom.llm.repeats.suffixes import remove_repeated_bytes
from starloom.llm.sketching.near_duplicates import find_near_duplicate_groups
from starloom.llm.tokens.bpe import BytePairTokenizer, round_trip
from starloom.llm.tokens.counting import UnigramVocabulary, count_tokens
from starloom.llm.vectors.near_duplicates import find_near_duplicate_vectors
from starloom.llm.vectors.neighbours import build_index, find_nearest_neighbours

SOURCE_WEIGHTS = (1, 2, 3)
QUERY_ID_STRIDE = 20
N_NEIGHBOURS = 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").select(
        "doc_id", (F.col("quality") == 1).alias("good")
    )


def plan_source_mix(docs: DataFrame) -> MixPlan:
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def load_bpe_tokenizer(folder: str | None = None) -> BytePairTokenizer:
    return BytePairTokenizer.from_file(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def load_unigram_vocabulary(folder: str | None = None) -> UnigramVocabulary:
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return UnigramVocabulary.from_sentencepiece(path)


def quality_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance-resample documents towards those labelled good, sampling the same fraction as is labelled good."""
    return resample(
        read_table(spark, data_dir, "documents"), read_quality_labels(spark, data_dir)
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unigram tokens in each document."""
    return count_tokens(
        read_table(spark, data_dir, "documents"), load_unigram_vocabulary()
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    return plan_source_mix(read_table(spark, data_dir, "documents")).report()


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return hashes of its token ids and decoded text."""
    return round_trip(
        read_table(spark, data_dir, "documents"), load_bpe_tokenizer()
    ).select(
        "doc_id",
        F.array_size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "lossless",
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of at least 100 bytes, and return per-document counts and a hash of the remaining bytes."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.array_size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_phrase_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of at least 20 words, and return per-document counts and a hash of the remaining text."""
    deduplicated = remove_repeated_phrases(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


REPEATED_PHRASE_DEDUP_SQL = r"""
WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS phrase, count(*) OVER ahead AS n_words FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
),
repeats AS (
    SELECT doc_id, place FROM windows WHERE n_words = 20
    QUALIFY row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1
),
covered AS (SELECT doc_id, unnest(range(place, place + 20)) AS place FROM repeats),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM words ANTI JOIN covered USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share 75% of their five-word shingles, and keep the first of each group."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group same-label embeddings with a cosine similarity of at least 0.98, and keep the first of each group."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the top 20 by inner product, querying with each one whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(embeddings),
        embeddings.where(F.col("vec_id") % QUERY_ID_STRIDE == 0),
        N_NEIGHBOURS,
    )
