"""Document quality from the text and from where it was found.

A text classifier gives each document evidence of its own.  The evidence of all documents of a site
also says something about each of them, and more so the more documents there are.  Sites form a
hierarchy, such as host and path: the mean quality of a path is drawn towards that of its host, and
the host's towards the global mean, as if each had seen a number of typical documents before.  That
number is estimated from how much the sites really differ, so sparse sites rely on their parents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.ngrams import fit_ngram_model, fold, score_texts
from tessera.runtime import workspace_path
from tessera.sources.tables import read_table

HELD_OUT = 0

_NEAR_ONE = 1 - 1e-6


def _logit(p: Column) -> Column:
    p = F.greatest(F.lit(1 - _NEAR_ONE), F.least(F.lit(_NEAR_ONE), p))
    return F.log(p / (1 - p))


def prior_strength(sites: DataFrame) -> float:
    """How many documents a prior is worth, by the method of moments.

    ``sites`` has ``n`` documents of mean quality ``mean`` each, and the ``expected`` mean of their
    parent.  If sites differ no more than chance explains, the prior outweighs any site.
    """
    spread = F.col("expected") * (1 - F.col("expected"))
    r = sites.agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("squares"), F.count("*").alias("k"),
                  F.sum(F.col("n") * F.pow(F.col("mean") - F.col("expected"), F.lit(2))).alias("between"),
                  F.avg(spread).alias("spread")).first()
    if not r.k or not r.spread:
        return 1.0
    scale = r.n - r.squares / r.n
    excess = (r.between - (r.k - 1) * r.spread) / scale if scale > 0 else 0.0
    return max(1.0, r.spread / excess - 1) if excess > 0 else float(r.n)


def site_quality(scored: DataFrame, levels: list[str], id_col: str = "doc_id", rate: float = 0.5) -> DataFrame:
    """Combine each document's ``score`` with the posteriors of its sites.

    ``levels`` name the site columns from the widest to the narrowest.  Returns the id, ``score``,
    ``site`` (the narrowest site's posterior without the document itself) and ``quality``, the
    document's posterior: the site takes the place of the prior ``rate`` that scores contain.  Sites are compared with NULL as a value of its own.
    """
    mean = scored.agg(F.avg("score")).first()[0]
    out = scored.select(id_col, "score", *levels).withColumn("site", F.lit(mean))
    parents = None
    for depth in range(1, len(levels) + 1):
        keys = levels[:depth]
        sums = scored.groupBy(*keys).agg(F.count("score").alias("n"), F.sum("score").alias("total"))
        same = lambda a, b, names: [F.col(f"{a}.{k}").eqNullSafe(F.col(f"{b}.{k}")) for k in names]
        if parents is None:
            sites = sums.withColumn("expected", F.lit(mean))
        else:
            sites = sums.alias("s").join(parents.alias("p"), same("s", "p", levels[:depth - 1])).select(
                "s.*", F.col("p.posterior").alias("expected"))
        strength = prior_strength(sites.withColumn("mean", F.col("total") / F.col("n")))
        posterior = (F.col("expected") * strength + F.col("total")) / (strength + F.col("n"))
        parents = sites.withColumn("posterior", posterior)
        # A document must not count as evidence about itself twice.
        others = (F.col("site") * strength + F.col("p.total") - F.col("score")) / (strength + F.col("p.n") - 1)
        out = out.alias("d").join(parents.alias("p"), same("d", "p", keys)).select(
            *[F.col(f"d.{c}") for c in (id_col, "score", *levels)], others.alias("site"))
    odds = _logit(F.col("score")) + _logit(F.col("site")) - _logit(F.lit(rate))
    return out.select(id_col, "score", "site", (1 / (1 + F.exp(-odds))).alias("quality"))


def document_quality(documents: DataFrame, labels: DataFrame, levels: list[str], id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Score every text with a classifier learnt from ``labels.quality`` and add what its sites say.

    One row per input row.  NULL and empty texts are judged by the classifier's prior and their
    site.  Columns other than the id, the text and ``levels`` play no part.
    """
    spark = documents.sparkSession
    model = fit_ngram_model(documents, labels.where(fold(id_col) != HELD_OUT), "quality", id_col, text_col)
    path = workspace_path(spark, "quality")
    names = [f"level{i}" for i in range(len(levels))]
    (score_texts(documents, model, [id_col, *levels], text_col).toDF("id", *names, "score").write.parquet(path))
    return site_quality(spark.read.parquet(path), names, "id", model.rate).withColumnRenamed("id", id_col)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, with its source as host and the language section as path."""
    scored = document_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"),
                              ["source", "lang"])
    return scored.select("doc_id", (fold("doc_id") == HELD_OUT).alias("held_out"), "score", "site", "quality",
                         (F.col("quality") >= 0.5).alias("keep"))
