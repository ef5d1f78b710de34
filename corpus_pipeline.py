"""Clean a table of documents for training, one stage after another.

Each stage is a function of ``(spark, docs, folder)`` that returns what it keeps.
``run`` writes every stage's result to the session's shared work folder and reads
it again, so that a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm import decontaminate, jobs, mixing, pii, simhash_dedup, toxicity
from linkrank.session import scratch_dir
from linkrank.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score stays below the limit, learned from the folder's labels."""
    model = toxicity.train(docs, read_table(spark, folder, "labels"))
    return docs.where(toxicity.toxicity(F.col("text"), model) < jobs.TOXIC_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id."""
    return simhash_dedup.representatives(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the folder's benchmark."""
    return decontaminate.without_leaks(docs, read_table(spark, folder, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    return docs.withColumn("text", pii.without_personal_data(F.col("text"), pii.train(docs))).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or thinned to the sources' target weights, numbered in ``copy``."""
    return mixing.mixed(docs, jobs.MIX_WEIGHTS, jobs.MIX_MOST)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned and mixed documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
