"""Test that text with no repeats is filtered out before the deduplication joins."""

from __future__ import annotations

from starloom.llm.repeats.phrases import remove_repeated_phrases
from starloom.llm.repeats.suffixes import remove_repeated_bytes
from starloom.llm.sieve import split_by_membership
from starloom.session import session_settings
from starloom.settings import HOT_KEY_ROWS
from tests.comparing import (
    assert_same_rows,
    recorded_plans,
    recorded_shuffles,
    collect_rows,
)
from tests.llm.corpus import as_documents, generate_text

NO_BROADCAST_JOINS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_split_preserves_rows_and_has_no_false_negatives(spark, either_size):
    df = spark.range(-3000, 3000).selectExpr("int(nullif(id div 2, 7)) AS key")
    lookup = spark.range(-1500, 1500, 10).toDF("key")
    candidates, unmatched = split_by_membership(df, lookup, "key", 300)
    assert_same_rows(candidates.union(unmatched), collect_rows(df))
    assert unmatched.join(lookup, "key").isEmpty()


def test_unique_anchors_shuffle_once_and_hot_anchor_avoids_sort_merge_join(spark):
    docs = as_documents(
        spark,
        [
            (n, f"{generate_text(n, 1500, 10**9)} {generate_text(999, 30)}")
            for n in range(60)
        ],
    )
    with session_settings(
        spark, {**NO_BROADCAST_JOINS, HOT_KEY_ROWS.name: "40"}
    ), recorded_plans(spark) as plans:
        remove_repeated_bytes(docs)
    salted_plans = [plan for plan in plans if "_salt" in plan]
    assert salted_plans and not any("SortMergeJoin" in plan for plan in salted_plans)
    with session_settings(spark, NO_BROADCAST_JOINS), recorded_shuffles(
        spark
    ) as shuffles:
        remove_repeated_bytes(docs)
    *_, second_largest, largest = sorted(n_rows for n_rows, _ in shuffles)
    assert second_largest < largest / 3


def test_documents_without_repeats_are_not_shuffled(spark):
    texts = [generate_text(n % 290, 200, 10**9) for n in range(300)]
    with session_settings(spark, NO_BROADCAST_JOINS):
        result = remove_repeated_phrases(as_documents(spark, enumerate(texts)))
        with recorded_shuffles(spark) as shuffles:
            assert_same_rows(
                result.select("doc_id", "n_removed"),
                [(n, 200 * (n >= 290)) for n in range(300)],
            )
    assert sum(n_bytes for _, n_bytes in shuffles) < sum(map(len, texts)) / 3
