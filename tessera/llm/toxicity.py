"""Toxic documents, recognised by character n-grams learnt from labelled ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.ngrams import NgramModel, fit_ngram_model, fold, rows_scored_below, score_texts
from tessera.sources.tables import read_table

HELD_OUT = 0


def toxicity_model(documents: DataFrame, labels: DataFrame) -> NgramModel:
    """A model of ``labels.toxic``; one fifth of the ids is held out to measure it."""
    return fit_ngram_model(documents, labels.where(fold("doc_id") != HELD_OUT), "toxic")


def drop_toxic(documents: DataFrame, model: NgramModel, text_col: str = "text") -> DataFrame:
    """The documents that are likelier clean than toxic, with all their columns.

    Every row is judged by its own text, whatever its id; a NULL text is an empty one.
    """
    return rows_scored_below(documents, model, 0.5, text_col)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, and whether its id was held out from learning."""
    documents = read_table(spark, folder, "documents")
    scored = score_texts(documents, toxicity_model(documents, read_table(spark, folder, "labels")), ["doc_id"])
    return scored.select("doc_id", (fold("doc_id") == HELD_OUT).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
