"""Mixing the sources of a corpus to target weights.

Temperature mixing gives source i the weight p_i ** exponent, normalised, where p_i is its share of
all tokens: exponent 1 keeps the corpus as it is, exponent 0 gives every source the same weight.
The exponent is found by narrowing a bracket until the weights meet a target entropy or repeat no
source more often than allowed.

The weights are then realised exactly.  A source is dealt into blocks of documents; it is read in
passes over its blocks, each pass in an order of its own, until its budget of tokens is used.
Everything runs as DataFrame operations, and no step gathers a source in one task: sources are
summed from blocks, and only the one block in which a budget ends is cut document by document.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.runtime import workspace_path
from tessera.sources.tables import read_table

MAX_PASSES = 2.0
BLOCK_TOKENS = 100_000

_SECTIONS = 32
_ROUNDS = 5


def word_tokens(text: Column) -> Column:
    """Words of a text and one end mark."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit("[^ \\t-\\r]+")) + 1


def mixing_exponent(shares: DataFrame, budget_share: float | None, target_entropy: float | None,
                    max_passes: float) -> tuple[float, float]:
    """The largest spread of weights that the target allows, and the budget as a share of the corpus.

    ``shares`` has each source's ``share`` of all tokens.  One pass of the search costs one small
    aggregate whatever the number of exponents tried, so each narrows the bracket 32-fold.
    Without a given budget, it is the smallest with which every source is read once at least.
    """
    low, high = 0.0, 1.0
    for _ in range(_ROUNDS):
        tried = [low + (high - low) * i / _SECTIONS for i in range(_SECTIONS + 1)]
        weight, log = F.pow("share", "exponent"), F.log("share")
        rows = {r.exponent: r for r in (
            shares.select("share", F.explode(F.array(*map(F.lit, tried))).alias("exponent"))
            .groupBy("exponent").agg(F.sum(weight).alias("total"), F.sum(weight * log).alias("logs"),
                                     F.max(weight / F.col("share")).alias("most"),
                                     F.min(weight / F.col("share")).alias("least")).collect())}

        def budget(exponent: float) -> float:
            return budget_share or rows[exponent].total / rows[exponent].least

        def allowed(exponent: float) -> bool:
            r = rows[exponent]
            if target_entropy is not None:
                return math.log(r.total) - exponent * r.logs / r.total <= target_entropy
            return budget(exponent) * r.most / r.total <= max_passes * (1 + 1e-9)

        if not rows:
            return 1.0, 1.0
        first = next((i for i, e in enumerate(tried) if allowed(e)), _SECTIONS)
        found = tried[first], budget(tried[first])
        if first == 0:
            return found
        low, high = tried[first - 1], tried[first]
    return found


def mix_sources(documents: DataFrame, source_col: str = "source", text_col: str = "text", id_col: str = "doc_id",
                tokens: Column | None = None, budget: int | None = None, target_entropy: float | None = None,
                max_passes: float = MAX_PASSES, block_tokens: int = BLOCK_TOKENS, seed: int = 0) -> DataFrame:
    """Repeat documents so that each source's tokens follow the mixing weights.

    Returns the columns of ``documents`` with two more (replacing any of the same names): ``pass``,
    counted from 1, and ``position``, the point between 0 and 1 of the whole run at which the
    document's block is due, so that ordering by it interleaves the sources in proportion.

    ``budget`` is the number of tokens to read; by default the smallest with which every document
    is read at least once.  A budget ends within one document of its source's quota.
    ``target_entropy`` (in nats) replaces the limit of ``max_passes``; an unreachable target gives
    the nearest weights.

    A NULL source is a source of its own.  A NULL or empty text is one token, its end mark.  Rows
    that repeat an id, or have none, are documents of their own and stay in the same block.  An
    empty table gives no rows.
    """
    spark = documents.sparkSession
    folder = workspace_path(spark, "mixing")
    columns = [c for c in documents.columns if c not in ("pass", "position")]
    # A number that is never NULL stands for the source.
    source = F.xxhash64(F.col(source_col).isNull(), F.col(source_col))
    rows = documents.select(
        F.struct(*columns).alias("_row"), source.alias("_source"), (tokens if tokens is not None else word_tokens(
            F.col(text_col))).cast("bigint").alias("_tokens"), F.xxhash64(F.col(id_col), F.lit(seed)).alias("_deal"))
    rows.select("_source", "_tokens", "_deal").write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")

    sizes = counts.groupBy("_source").agg(F.sum("_tokens").alias("size"))
    total = sizes.agg(F.sum("size")).first()[0] or 1
    shares = sizes.select("_source", "size", (F.col("size") / total).alias("share"))
    exponent, share = mixing_exponent(shares, budget and budget / total, target_entropy, max_passes)
    norm = shares.agg(F.sum(F.pow("share", F.lit(exponent)))).first()[0] or 1.0
    quota = F.pow("share", F.lit(exponent)) / norm * (budget or share * total)
    sources = shares.select("_source", "size", F.greatest(F.round(quota), F.lit(1)).cast("bigint").alias("quota"),
                            F.ceil(F.col("size") / block_tokens).alias("blocks"))
    sources.write.parquet(f"{folder}/sources")
    sources = spark.read.parquet(f"{folder}/sources")

    block = F.pmod("_deal", "blocks").alias("_block")
    blocks = (counts.join(sources, "_source").groupBy("_source", block, "size", "quota")
              .agg(F.sum("_tokens").alias("tokens")))
    passes = F.sequence(F.lit(1), F.ceil(F.col("quota") / F.col("size")).cast("int"))
    order = Window.partitionBy("_source", "pass").orderBy(F.xxhash64("_source", "pass", "_block", F.lit(seed)), "_block")
    before = F.coalesce(F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    visits = (blocks.withColumn("pass", F.explode(passes))
              .withColumn("before", before + (F.col("pass") - 1) * F.col("size")).where("before < quota")
              .select("_source", "_block", "pass", (F.col("before") / F.col("quota")).alias("position"),
                      (F.col("quota") - F.col("before")).alias("left"),
                      (F.col("before") + F.col("tokens") > F.col("quota")).alias("cut")))
    due = (rows.join(sources.select("_source", "blocks"), "_source").withColumn("_block", block)
           .join(visits, ["_source", "_block"]))
    inside = Window.partitionBy("_source", "_block", "pass").orderBy("_deal", "_tokens")
    ended = (due.where("cut").withColumn("_read", F.sum("_tokens").over(
        inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_tokens"))
        .where("_read < left").drop("_read"))
    return due.where("not cut").union(ended).select("_row.*", "pass", "position")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a training run over all sources: which to read, in which pass and when."""
    return mix_sources(read_table(spark, folder, "documents")).select("doc_id", "source", "pass", "position")
