"""From raw documents to a tokenized training corpus.

Toxic documents go first, then all but one of each group of near duplicates, then documents that
hold benchmark text.  What is left is mixed so that small sources count for more, and written as
token files.  Each stage reads what the one before has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm.decontaminate import drop_contaminated
from tessera.llm.mixing import mix_sources
from tessera.llm.simhash import keep_one_of_each_group
from tessera.llm.token_files import read_tokens, write_tokens
from tessera.llm.toxicity import drop_toxic, toxicity_model
from tessera.runtime import workspace_path
from tessera.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model learnt from the labelled ones takes for clean."""
    return drop_toxic(docs, toxicity_model(docs, read_table(spark, sf_dir, "labels")))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each_group(docs)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a notable share of benchmark text."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def weigh_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document once at least, and documents of small sources up to twice."""
    return mix_sources(docs).select(*docs.columns)


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's place in the token files that hold the corpus."""
    return read_tokens(*write_tokens(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("benchmark text", remove_benchmark_text),
    ("source mixture", weigh_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; the result places each one in the token files."""
    folder = workspace_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
