"""Approximate top-k product search whose cost is largely independent of catalog size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.randomness import seeded_uniform
from starloom.search.exact import top_matches
from starloom.workspace import SizedTable, checkpoint


def approx_top_matches(
    queries: SizedTable,
    catalog: SizedTable,
    width: int,
    k: int,
    miss_rate: float = 0.03,
    sample_size: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Approximate :func:`top_matches`, allowing about ``miss_rate`` of the results to fall outside the true top ``k``.

    Few products rank highly for any query, so an exact search on a random sample of queries produces a candidate
    shortlist that all queries then search. A product returned for only one sampled query would have been missed
    without that query, so the fraction of such results is a leave-one-out estimate of the miss rate. The sample
    grows until the estimate is at most ``miss_rate`` or the sample includes every query.
    """
    while True:
        sampled_queries = queries.frame.where(
            seeded_uniform(seed, "panel", "query_id") * queries.rows < sample_size
        )
        match_counts = (
            top_matches(sampled_queries, catalog, width, 2 * k)
            .groupBy("product_id")
            .agg(
                F.count("*").alias("n_lists"), F.expr(f"count_if(rank <= {k}) AS n_top")
            )
        )
        shortlist = checkpoint(
            catalog.frame.join(match_counts, "product_id"),
            miss_rate=F.expr("try_divide(sum(if(n_lists = 1, n_top, 0)), sum(n_top))"),
        )
        if sample_size >= queries.rows or (
            shortlist.rows and shortlist.totals["miss_rate"] <= miss_rate
        ):
            return top_matches(
                queries.frame, shortlist.select("product_id", "vector"), width, k
            )
        sample_size *= 4
