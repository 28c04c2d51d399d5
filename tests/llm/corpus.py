"""Helpers for small test corpora. All texts here are synthetic, including the deliberate edge cases."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.session import create_small_df

Document = tuple[int | None, str | None]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "one",
    "  two  spaces  around  ",
    "no-break space and em space and\x1cseparator and\x85next line",
    "ÄÖÜ straße 北京市 🙂🙂 é \x00 nul \U0010ffff",
    "it's I'LL we've 're ''s don't\n'd x'",
    "12,345.67 ½ ²³ ٣",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row size taken shard kept origin content good place component_id bucket weight left rank".split()


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def as_documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    return with_conflicting_columns(
        create_small_df(spark, list(rows), "doc_id long, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("unrelated") for name in CONFLICTING_COLUMNS})


def read_rows(data_dir: str, table: str, columns: Sequence[str]) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{table}.parquet", columns=columns
        ).to_pylist()
    ]


def read_document_rows(data_dir: str) -> list[Document]:
    return read_rows(data_dir, "documents", ["doc_id", "text"])


def reference_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while parents.setdefault(node, node) != node:
            node = parents[node]
        return node

    for edge in edges:
        smaller, larger = sorted(map(find_root, edge))
        parents[larger] = smaller
    return {node: find_root(node) for node in parents}
