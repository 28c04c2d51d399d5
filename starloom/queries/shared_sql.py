"""Common table expressions (CTEs) shared by the SQL queries."""

from __future__ import annotations

from starloom.schemas import MODEL_TABLES, REVIEW_FIELDS


def long_tail_filter_sql(
    min_customer_reviews: int, min_product_reviews: int, source: str = "reviews"
) -> str:
    """Build the CTEs ``kept`` (reviews that pass the long-tail filter), ``customer_index`` and ``product_index``."""
    return f"""
kept AS (
    SELECT * FROM (
        SELECT *, count(*) OVER (PARTITION BY customer_id) AS customer_reviews,
                  count(*) OVER (PARTITION BY product_id) AS product_reviews
        FROM {source})
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
      AND customer_reviews >= {min_customer_reviews} AND product_reviews >= {min_product_reviews}),
customer_index AS (
    SELECT customer_id, row_number() OVER (ORDER BY count(*) DESC, customer_id) - 1 AS user_idx
    FROM kept GROUP BY customer_id),
product_index AS (
    SELECT product_id, row_number() OVER (ORDER BY count(*) DESC, product_id) - 1 AS item_idx
    FROM kept GROUP BY product_id)"""


def titles_sql(source: str) -> str:
    """Build the ``titles`` CTE, which selects each product's last non-null title."""
    return f"""
titles AS (
    SELECT product_id, arg_max(product_title, row_id) FILTER (product_title IS NOT NULL) AS product_title
    FROM {source} GROUP BY product_id)"""


def _towers_sql(side: str, entity: str, model: str = "saved", prefix: str = "") -> str:
    tables = MODEL_TABLES[model]
    return f"""
{prefix}{side}_towers AS MATERIALIZED (
    SELECT {entity}_id, {side}_idx, vec,
           list(greatest(list_dot_product(weights::DOUBLE[], vec::DOUBLE[]) + bias::DOUBLE, 0) ORDER BY o) AS tower
    FROM {tables[entity + "s"]} JOIN {tables[side + "_embeddings"]} USING ({side}_idx), (
        SELECT unnest(weight) AS weights, unnest(bias) AS bias, unnest(range(len(bias))) AS o
        FROM {tables["dense_layers"]} WHERE side = '{side}')
    GROUP BY ALL)"""


TOWERS_SQL = f"{_towers_sql('user', 'customer')},{_towers_sql('item', 'product')}"
LATER_TOWERS_SQL = ",".join(
    _towers_sql(*names, "later", "later_")
    for names in [("user", "customer"), ("item", "product")]
)

ALL_SCORES_SQL = f"""{TOWERS_SQL},
all_scores AS (
    SELECT customer_id, user_idx, product_id, list_dot_product(u.tower, i.tower) AS prediction,
           row_number() OVER (PARTITION BY customer_id ORDER BY prediction DESC, product_id) AS rank
    FROM user_towers u, item_towers i)"""


def scored_sql(source: str) -> str:
    """Build the ``scored`` CTE, which adds the saved model's prediction to ``source`` (null for unknown IDs)."""
    return f"""{TOWERS_SQL},
scored AS (
    SELECT s.*, list_dot_product(u.tower, i.tower) AS prediction
    FROM {source} s LEFT JOIN user_towers u USING (customer_id) LEFT JOIN item_towers i USING (product_id))"""


DELIVERIES_SQL = "deliveries AS (SELECT DISTINCT * FROM review_feed)"


def _typed_field_sql(position: int, name: str, data_type: str) -> str:
    raw_field = f"fields[{position}]"
    if data_type == "string":
        return f"nullif({raw_field}, '') AS {name}"
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}" if data_type == "date" else "[+-]?[0-9]+"
    return f"CASE WHEN regexp_full_match({raw_field}, '{pattern}') THEN try_cast({raw_field} AS {data_type}) END AS {name}"


_TYPED_FIELDS_SQL = ", ".join(
    _typed_field_sql(position, *field)
    for position, field in enumerate(REVIEW_FIELDS.items(), start=1)
)

PARSED_LINES_SQL = rf"""
split_lines AS (
    SELECT file_name, line_no, if(line_text = '', [], list_transform(
        regexp_extract_all(chr(9) || line_text, '\t((?:"(?:[^"]|"")*"?)?[^\t]*)', 1),
        lambda f: if(starts_with(f, '"'),
                     replace(regexp_extract(f, '^"((?:[^"]|"")*)"?(.*)$', 1), '""', '"')
                         || regexp_extract(f, '^"((?:[^"]|"")*)"?(.*)$', 2),
                     f))) AS fields
    FROM review_lines WHERE line_no > 1),
typed_lines AS (SELECT file_name, line_no, fields, {_TYPED_FIELDS_SQL} FROM split_lines),
parsed AS (
    SELECT row_number() OVER (ORDER BY file_name, line_no) - 1 AS row_id, * EXCLUDE (line_no, fields)
    FROM typed_lines WHERE len(fields) BETWEEN 1 AND 15)"""

REQUEST_PAIRS_SQL = """
bodies AS (
    SELECT request_id, sent_at, if(json_valid(body), body, NULL)::JSON AS body
    FROM (SELECT DISTINCT * FROM scoring_requests)),
lists AS (
    SELECT request_id, sent_at,
           CASE WHEN json_type(body, '$.customer_id') = 'ARRAY'
                 AND list_has_all(['BIGINT', 'UBIGINT', 'NULL'], json_type(body, '$.customer_id[*]'))
                 AND coalesce(list_max(try_cast(body -> '$.customer_id' AS HUGEINT[])), 0) <= 9223372036854775807
                THEN try_cast(body -> '$.customer_id' AS BIGINT[]) END AS customers,
           CASE WHEN json_type(body, '$.product_id') = 'ARRAY'
                 AND list_has_all(['VARCHAR', 'NULL'], json_type(body, '$.product_id[*]'))
                THEN try_cast(body -> '$.product_id' AS VARCHAR[]) END AS products,
           CASE WHEN len(customers) = 1 THEN len(products)
                WHEN len(products) IN (1, len(customers)) THEN len(customers) END AS n_pairs
    FROM bodies),
pairs AS (
    SELECT request_id, sent_at, pos::INT AS pos,
           customers[if(len(customers) = 1, 1, pos + 1)] AS customer_id,
           products[if(len(products) = 1, 1, pos + 1)] AS product_id
    FROM (SELECT *, unnest(range(n_pairs)) AS pos FROM lists))"""
