"""A small synthetic test dataset with hot keys, nulls, duplicates, ties and edge-case ids."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from starloom.schemas import MODEL_TABLES, REVIEW_FIELDS, TABLE_SCHEMAS

WIDTH = 64

CUSTOMERS = [5, -1, 0, 9, 10, 100, 2**63 - 1, -(2**63), *range(2**40, 2**40 + 150)]

# U+FF5E sorts before the emoji by code point, but after it in UTF-16.
PRODUCTS = [
    "HOT",
    "hot",
    "HOT ",
    " HOT",
    "",
    "007",
    "7",
    'a,"b"',
    "c\\",
    "two\nlines",
    "～",
    "\U0001f3a7",
    "NA",
    "#1",
]
PRODUCTS += [f"P{i}" for i in range(90)]

MALFORMED_BODIES = [
    None,
    "",
    "null",
    "[]",
    '[{"customer_id": [5], "product_id": ["HOT"]}]',
    '{"customer_id": [5], "product_id": ["HOT"]',
    '{"customer_id": [5], "product_id": ["HOT"]} and more',
    '{"customer_id": [5], "product_id": ["HOT"]}, {"seal": 0}]',
    "{'customer_id': [5], 'product_id': ['HOT']}",
    '{"customer_id": [5]}',
    '{"Customer_Id": [5], "product_id": ["HOT"]}',
    '{"customer_id": 5, "product_id": ["HOT"]}',
    '{"customer_id": null, "product_id": ["HOT"]}',
    '{"customer_id": ["5"], "product_id": ["HOT"]}',
    '{"customer_id": [5.0], "product_id": ["HOT"]}',
    '{"customer_id": [true], "product_id": ["HOT"]}',
    '{"customer_id": [9223372036854775808], "product_id": ["HOT"]}',
    '{"customer_id": [5], "product_id": [7]}',
    '{"customer_id": [5], "product_id": [["HOT"]]}',
    '{"customer_id": [5], "product_id": "HOT"}',
    '{"customer_id": [5], "product_id": [{"twice": 1, "twice": 2}]}',
    '{"customer_id": [1e999, 5], "product_id": ["HOT"]}',
    '{"customer_id": [' + "9" * 2000 + '], "product_id": ["HOT"]}',
    '{"customer_id": [05], "product_id": ["HOT"]}',
    '{"customer_id": [5], "product_id": ["raw\ttab"]}',
    '{"customer_id": [5], "product_id": ' + "[" * 5000,
    '{"customer_id": [5, 9], "product_id": ["HOT", "7", "007"]}',
    '{"customer_id": [], "product_id": ["HOT", "7"]}',
]

EDGE_CASE_BODIES = [
    '{"customer_id": [], "product_id": []}',
    '{"customer_id": [5], "product_id": []}',
    '{"customer_id": [], "product_id": ["never asked"]}',
    '{"customer_id": [null], "product_id": [null, null]}',
    '\n{"product_id": ["HOT"],\n "seal": "x", "page": {"customer_id": 1}, "customer_id": [5, 9, 5]} ',
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
    "array<array<float>>": pa.list_(pa.list_(pa.float32())),
}


def generate_tables() -> dict[str, list[dict]]:
    rng = random.Random(1)
    reviews = [{**_random_review(rng), "row_id": 3 * i - 100} for i in range(1500)]
    deliveries = [
        {
            **_random_review(rng),
            "delivery_id": 7 * i - 50,
            "arrived_at": _random_timestamp(rng),
        }
        for i in range(400)
    ]
    bodies = [
        *MALFORMED_BODIES,
        *EDGE_CASE_BODIES,
        *(_random_request_body(rng) for _ in range(60)),
    ]
    requests = [
        {
            "request_id": i,
            "sent_at": _random_timestamp(rng) if i % 9 else None,
            "body": body,
        }
        for i, body in enumerate(bodies)
    ]
    return {
        "reviews": rng.sample(reviews, len(reviews)),
        "review_feed": deliveries
        + rng.choices(deliveries, k=30)
        + [deliveries[3]] * 200,
        "review_lines": _generate_corrupt_lines(rng),
        "scoring_requests": requests + rng.choices(requests, k=30),
        "target_customers": [
            {"customer_id": rng.choice([None, 12345, *CUSTOMERS[:40]])}
            for _ in range(70)
        ]
        + [{"customer_id": CUSTOMERS[0]}],
        **_model("saved", seed=1, skipped_ids=0),
        **_model("later", seed=2, skipped_ids=9),
    }


def write(tables: dict[str, list[dict]], folder: Path) -> str:
    for name, ddl in TABLE_SCHEMAS.items():
        schema = pa.schema(
            (column, _ARROW_TYPES[data_type])
            for column, data_type in map(str.split, ddl.split(", "))
        )
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def _skewed_choice(rng: random.Random, values: list):
    return (
        values[0]
        if rng.random() < 1 / 3
        else values[int(len(values) * rng.random() ** 2)]
    )


def _random_timestamp(rng: random.Random) -> datetime:
    return datetime(2024, 1, 1, 23, 30) + timedelta(days=rng.randrange(12))


def _random_review(rng: random.Random) -> dict:
    review = {
        "marketplace": rng.choice(["US", "US", "DE", "us", "USA", "US\n", ""]),
        "customer_id": _skewed_choice(rng, CUSTOMERS),
        "review_id": _skewed_choice(rng, [f"R{i}" for i in range(1200)]),
        "product_id": _skewed_choice(rng, PRODUCTS),
        "product_parent": rng.randrange(300),
        "product_title": rng.choice(["Lamp", "Lamp, new", "", '12" lamp', None, None]),
        "star_rating": rng.choice([0, 1, 2, 3, 4, 4, 5, 5, 5, 6]),
        "helpful_votes": rng.randrange(3),
        "total_votes": rng.randrange(6),
        "review_body": rng.choice(
            ["Fine.", "NA", " spaces ", "back\\slash", "very " * 400]
        ),
        "review_date": date(2020, 1, 1) + timedelta(days=rng.randrange(20) ** 2),
    }
    return {
        name: None if rng.random() < 0.03 else value for name, value in review.items()
    }


def _random_request_body(rng: random.Random) -> str:
    length = rng.randrange(1, 30)
    customers = [
        _skewed_choice(rng, [*CUSTOMERS, None, 777])
        for _ in range(rng.choice([1, length]))
    ]
    products = [_skewed_choice(rng, [*PRODUCTS, None, "new"]) for _ in range(length)]
    return json.dumps({"customer_id": customers, "product_id": products})


def _generate_corrupt_lines(rng: random.Random) -> list[dict]:
    """Generate synthetic TSV lines, some deliberately corrupted, with file names that need escaping."""
    corrupt_values = [
        "4.0",
        " 4",
        "+4",
        "-0",
        "four",
        "2147483648",
        "9" * 20,
        "2021-02-30",
        "2021-2-3",
        '"3"',
        '""',
        '"open',
    ]
    corrupt_values += [
        '"tab\tinside"',
        '"say ""hi"""',
        '"closed"after"more',
        '"""',
        "a\tb",
        "٤",
    ]

    def generate_line() -> str:
        review = _random_review(rng)
        fields = [
            "" if review.get(name) is None else str(review[name]).replace("\n", " ")
            for name in REVIEW_FIELDS
        ]
        if rng.random() < 0.3:
            fields[rng.randrange(len(fields))] = rng.choice(corrupt_values)
        text = "\t".join(fields)
        return rng.choices(
            [text, text + "\t", "\t".join(fields[:4]), "", "\t\t", " "],
            [90, 2, 2, 2, 2, 2],
        )[0]

    line_counts = {
        "b.tsv.gz": 500,
        "a 100%25+x=1.tsv.gz": 200,
        "B.tsv.gz": 100,
        "header only.tsv.gz": 0,
    }
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, n_lines in line_counts.items()
        for line_no, text in enumerate(
            ["\t".join(REVIEW_FIELDS), *(generate_line() for _ in range(n_lines))],
            start=1,
        )
    ]


def _model(model_name: str, seed: int, skipped_ids: int) -> dict[str, list[dict]]:
    """Generate model tables with index gaps, missing and orphaned embeddings, duplicate vectors and all-zero towers."""
    rng = np.random.default_rng(seed)
    tables: dict[str, list[dict]] = {"dense_layers": []}
    customers = CUSTOMERS[skipped_ids:][:100]
    products = PRODUCTS[skipped_ids:][:80]
    for side, entity, ids in (
        ("user", "customer", customers),
        ("item", "product", products),
    ):
        indexes = [
            position + 2 if position < 20 else 3 * position
            for position in range(len(ids) + 3)
        ]
        vectors = rng.normal(0, 0.5, (len(indexes), WIDTH))
        vectors[10::3], vectors[[2, 12]] = vectors[1], 0
        tables[f"{entity}s"] = [
            {f"{entity}_id": raw_id, f"{side}_idx": idx}
            for raw_id, idx in zip(ids, indexes)
        ]
        tables[f"{side}_embeddings"] = [
            {f"{side}_idx": idx, "vec": vector}
            for idx, vector in zip(indexes, vectors.tolist())
            if idx % 17 != 6
        ]
        weight = rng.normal(0, 1 / 8, (WIDTH, WIDTH))
        bias = -rng.random(WIDTH) / 100
        tables["dense_layers"].append(
            {"side": side, "weight": weight.tolist(), "bias": bias.tolist()}
        )
    return {
        MODEL_TABLES[model_name][component]: rows for component, rows in tables.items()
    }
