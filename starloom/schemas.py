"""Table schemas, and column names for the user and item sides of the rating matrix."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Review fields and their types, in raw file column order.
REVIEW_FIELDS = {
    "marketplace": "string",
    "customer_id": "bigint",
    "review_id": "string",
    "product_id": "string",
    "product_parent": "bigint",
    "product_title": "string",
    "product_category": "string",
    "star_rating": "int",
    "helpful_votes": "int",
    "total_votes": "int",
    "vine": "string",
    "verified_purchase": "string",
    "review_headline": "string",
    "review_body": "string",
    "review_date": "date",
}
REVIEW_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in REVIEW_FIELDS.items()
)

RATING_COLUMNS = ("customer_id", "product_id", "star_rating")

MODEL_PART_SCHEMAS = {
    "customers": "customer_id bigint, user_idx bigint",
    "products": "product_id string, item_idx bigint",
    "user_embeddings": "user_idx bigint, vec array<float>",
    "item_embeddings": "item_idx bigint, vec array<float>",
    "dense_layers": "side string, weight array<array<float>>, bias array<float>",
}

# Table names for each part of the production model ("saved") and of a newer, undeployed model ("later").
MODEL_TABLES = {
    "saved": {
        part: f"saved_{part}" if part in ("customers", "products") else part
        for part in MODEL_PART_SCHEMAS
    },
    "later": {part: f"later_{part}" for part in MODEL_PART_SCHEMAS},
}

TABLE_SCHEMAS = {
    "reviews": f"row_id bigint, {REVIEW_SCHEMA}",
    "review_lines": "file_name string, line_no bigint, line_text string",
    "review_feed": f"delivery_id bigint, arrived_at timestamp_ntz, {REVIEW_SCHEMA}",
    "scoring_requests": "request_id bigint, sent_at timestamp_ntz, body string",
    "target_customers": "customer_id bigint",
    **{
        table_names[part]: schema
        for table_names in MODEL_TABLES.values()
        for part, schema in MODEL_PART_SCHEMAS.items()
    },
}


@dataclass(frozen=True)
class Side:
    """The customer or product side. ``id`` names the raw ID column and ``idx`` the model's dense index column."""

    name: str
    noun: str
    id: str
    id_type: str
    idx: str

    def labels(self) -> tuple[Column, Column]:
        """Return the ``side`` and ``raw_id`` columns that identify customers and products in a combined table."""
        return F.lit(self.name).alias("side"), F.col(self.id).cast("string").alias(
            "raw_id"
        )

    def index(self) -> Column:
        """Return the index column aliased to ``idx``, for a combined customer and product table."""
        return F.col(self.idx).alias("idx")


USER = Side(
    name="user", noun="customer", id="customer_id", id_type="bigint", idx="user_idx"
)
ITEM = Side(
    name="item", noun="product", id="product_id", id_type="string", idx="item_idx"
)
SIDES = (USER, ITEM)
