from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from starloom.llm.queries import read_table
from starloom.session import create_small_df
from starloom.workspace import stage
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    read_rows,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def collect_stage_outputs(spark, docs, data_dir: str) -> list[list]:
    outputs, input_dtypes = [], docs.dtypes
    for _, apply_stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stage(apply_stage(spark, docs, data_dir)).frame
        outputs.append(docs.collect())
    return outputs


def test_each_stage_consumes_previous_stage_output(spark, shop):
    filtered, deduped, trimmed, mixed, encoded = collect_stage_outputs(
        spark, read_table(spark, shop, "documents"), shop
    )
    filtered_texts, trimmed_texts = (
        {row.doc_id: row.text for row in rows} for rows in (filtered, trimmed)
    )

    labels = read_rows(shop, "labels", ["doc_id", "quality"])
    confusion = Counter(
        (quality, doc_id in filtered_texts) for doc_id, quality in labels
    )
    assert (
        confusion[1, True] > 20 * confusion[1, False]
        and confusion[0, False] > 4 * confusion[0, True]
    )

    assert (
        len({row.text for row in deduped})
        == len(deduped)
        < len(set(filtered_texts.values()))
    )
    assert all(row.text == filtered_texts[row.doc_id] for row in deduped)

    assert trimmed_texts.keys() <= {row.doc_id for row in deduped}
    assert (
        0.8
        < sum(row.n_chars for row in trimmed) / sum(row.n_chars for row in deduped)
        < 1
    )

    epochs_per_doc = Counter(row.doc_id for row in mixed)
    assert (
        epochs_per_doc.keys() < trimmed_texts.keys()
        and 1 < max(epochs_per_doc.values()) <= 3
    )
    assert all(
        trimmed_texts[row.doc_id].startswith(row.text) and row.n_chars == len(row.text)
        for row in [*trimmed, *mixed]
    )

    hf_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    expected = sorted((row.doc_id, hf_tokenizer.encode(row.text).ids) for row in mixed)
    assert (
        sorted((row.doc_id, row.token_ids) for row in encoded if row.lossless)
        == expected
    )
    assert sorted(corpus_pipeline.run(spark, shop).collect()) == sorted(encoded)


def test_stages_handle_edge_case_rows_and_conflicting_columns(spark, tiny_shop):
    rows = [
        (10**6 + i, text, None, None, None)
        for i, text in enumerate([*EDGE_CASE_TEXTS, generate_text(1, 100_000)])
    ]
    rows += [rows[4], (None, "no id", "en", "web", 5), (None, None, None, None, None)]
    docs = with_conflicting_columns(
        create_small_df(
            spark, rows, DOCUMENT_SCHEMA.replace("doc_id long", "doc_id int")
        )
    )
    results = [
        apply_stage(spark, docs, tiny_shop) for _, apply_stage in corpus_pipeline.STAGES
    ]
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    assert [result.count() for result in (*results[:3], results[4])] == [8, 14, 11, 14]
    assert (
        results[3].where(F.col("doc_id") == 10**6 + len(EDGE_CASE_TEXTS)).count() >= 1
    )


def test_stages_handle_empty_input(spark, tiny_shop):
    assert (
        collect_stage_outputs(
            spark, create_small_df(spark, [], DOCUMENT_SCHEMA), tiny_shop
        )
        == [[]] * 5
    )
