"""Mix corpus sources to target weights in fixed-size word blocks, using only built-in DataFrame functions.

1. Each source gets a target size proportional to its weight, capped at a few passes over its text.
2. Blocks are apportioned to sources by the Sainte-Laguë method, and each source's blocks to its shards.
3. Each shard concatenates its documents in a seeded order and cycles through them until its block quota is filled.
   The seed therefore determines the content of the selected blocks, and at most one document per shard is truncated.

Shards hold a bounded number of documents, which avoids skew by spreading a dominant source over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.randomness import seeded_hash
from starloom.llm.apportionment import sainte_lague
from starloom.llm.documents import row_struct
from starloom.llm.words import WORD_PATTERN
from starloom.operators.numbering import with_position
from starloom.workspace import stage


@dataclass(frozen=True)
class MixingConfig:
    """Settings for source mixing.

    ``budget`` is the output size as a fraction of the corpus. ``max_passes`` caps how often a document can be used.
    """

    budget: float = 1.0
    max_passes: int = 3
    block_words: int = 64
    shard_documents: int = 4096
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """A mixing plan: document ``sizes``, ``sources`` with their target sizes, and per-shard block ``quotas``."""

    docs: DataFrame
    sizes: DataFrame
    sources: DataFrame
    quotas: DataFrame
    settings: MixingConfig

    def report(self) -> DataFrame:
        """Return each row's ``size`` and sampled word count (``taken``), with its ``source_size`` and ``target``."""
        return self._with_taken(self.sizes).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "source",
            "shard",
            "shard_blocks",
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus with the input columns: one row per document pass, the last possibly truncated."""
        sampled = self._with_taken(
            self.docs.select("doc_id", "source", _word_count(), row_struct())
        ).where("taken > 0")
        passes = sampled.select(
            "row",
            "size",
            F.explode(F.sequence("taken", F.lit(1), -F.col("size"))).alias("left"),
        )
        text = F.when(F.col("left") >= F.col("size"), F.col("row.text")).otherwise(
            _first_words("row.text", "left")
        )
        return passes.select(F.col("row").withField("text", text).alias("row")).select(
            "row.*"
        )

    def _with_taken(self, sized_docs: DataFrame) -> DataFrame:
        settings = self.settings
        window = Window.partitionBy("source_no", "shard").orderBy(
            seeded_hash(settings.seed, "order", "doc_id"), "size"
        )
        offset = F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col("size")
        sharded_docs = _with_shard(sized_docs, self.sources, settings).withColumn(
            "offset", offset
        )
        quota = F.least(
            F.col("shard_blocks") * settings.block_words,
            F.col("shard_size") * settings.max_passes,
        )
        sampled_words_sql = "size * (quota div shard_size) + least(greatest(quota % shard_size - offset, 0), size)"
        return (
            sharded_docs.join(
                self.quotas.withColumn("quota", quota), ["source_no", "shard"], "left"
            )
            .withColumn("taken", F.expr(sampled_words_sql))
            .fillna(0, ["taken", "shard_blocks"])
        )


def plan_mix(
    docs: DataFrame, weights: DataFrame, settings: MixingConfig = MixingConfig()
) -> MixPlan:
    """Build a mixing plan for ``docs`` (``doc_id``, ``source``, ``text``) from ``weights`` (``source``, ``weight``).

    A source's target is capped at ``max_passes`` times its size, and the excess is redistributed to the others by
    weight. Null is treated as a regular source. A source without a positive weight is not sampled, and multiple
    weights for one source are summed. Null text has size 0. Each row is counted separately, even if its ``doc_id`` is
    null or duplicated. Other columns pass through :meth:`MixPlan.documents` unchanged.
    """
    sizes = stage(docs.select("doc_id", "source", _word_count())).frame
    sources = stage(
        _with_targets(_join_source_weights(sizes, weights, settings), settings)
    ).frame
    return MixPlan(
        docs,
        sizes,
        sources,
        stage(_allocate_shard_quotas(sizes, sources, settings)).frame,
        settings,
    )


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    indexed_sources = with_position(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "place"
    ).frame
    weight = F.get(
        F.array(*map(F.lit, weights)), (F.col("place") % len(weights)).cast("int")
    )
    return indexed_sources.select("source", weight.alias("weight"))


def _word_count() -> Column:
    return (
        F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
        .cast("long")
        .alias("size")
    )


def _first_words(text_col: str, n_words_col: str) -> Column:
    words_with_whitespace = F.regexp_extract_all(
        text_col, F.lit(rf"\G[\x20\x09-\x0D]*+{WORD_PATTERN}"), 0
    )
    return F.array_join(
        F.slice(words_with_whitespace, 1, F.col(n_words_col).cast("int")), ""
    )


def _join_source_weights(
    sizes: DataFrame, weights: DataFrame, settings: MixingConfig
) -> DataFrame:
    sizes_and_weights = sizes.unionByName(
        weights.select("source", "weight"), allowMissingColumns=True
    )
    sources = sizes_and_weights.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.ceil(F.count("size") / settings.shard_documents).alias("n_shards"),
        F.greatest(F.sum(F.col("weight").cast("double")), F.lit(0.0)).alias("weight"),
    )
    return with_position(
        sources.where("n_shards > 0"), [F.asc_nulls_last("source")], "source_no"
    ).frame


def _with_targets(sources: DataFrame, settings: MixingConfig) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit of weight until no more sources reach their cap."""
    weight = F.col("weight")
    max_words = F.col("source_size") * settings.max_passes
    level = 0.0
    while True:
        is_capped = weight * level > max_words
        corpus_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, max_words).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (
                next_level := (settings.budget * corpus_size - capped_size)
                / uncapped_weight
            )
            <= level
        ):
            return sources.withColumn(
                "target", F.least(weight * level, max_words.cast("double"))
            )
        level = next_level


def _allocate_shard_quotas(
    sizes: DataFrame, sources: DataFrame, settings: MixingConfig
) -> DataFrame:
    n_blocks = round(
        round(sources.agg(F.sum("target")).first()[0] or 0) / settings.block_words
    )
    source_quotas = sainte_lague(
        sources.where("target > 0").selectExpr(
            "0 AS house",
            "source_no AS party",
            "target AS votes",
            f"{n_blocks}L AS house_seats",
        )
    )
    shards = (
        _with_shard(sizes.where("size > 0"), sources, settings)
        .groupBy(F.col("source_no").alias("house"), F.col("shard").alias("party"))
        .agg(F.sum("size").alias("votes"))
        .join(
            source_quotas.selectExpr("party AS house", "seats AS house_seats"), "house"
        )
    )
    return sainte_lague(shards).selectExpr(
        "house AS source_no",
        "party AS shard",
        "votes AS shard_size",
        "seats AS shard_blocks",
    )


def _with_shard(
    sized_docs: DataFrame, sources: DataFrame, settings: MixingConfig
) -> DataFrame:
    joined = sized_docs.join(
        sources.withColumnRenamed("source", "name"),
        F.col("source").eqNullSafe(F.col("name")),
    )
    return joined.withColumn(
        "shard", F.pmod(seeded_hash(settings.seed, "shard", "doc_id"), "n_shards")
    )
