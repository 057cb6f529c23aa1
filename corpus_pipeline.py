"""From raw documents to a training mix: five stages, each written before the next one reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.llm import decontamination, line_dedup, mixing, near_dedup, quality_classifier
from linemill.llm.queries import held_out
from linemill.session import work_path
from linemill.sources import fs
from linemill.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier learned from the labels doesn't reject."""
    labels = read_table(spark, sf_dir, "labels").filter(~held_out())
    return quality_classifier.keep_good(docs, quality_classifier.learn_quality(docs, labels))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that an earlier one holds."""
    return line_dedup.with_lines_deduplicated(docs).withColumn("n_chars", F.char_length("text").cast("bigint"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_dedup.first_of_each_group(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no passage of the benchmark."""
    return decontamination.remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents in the proportions and order of the training mix."""
    return mixing.mixed(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("lines", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("benchmark", drop_benchmark_copies),
    ("mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, work: str | None = None) -> DataFrame:
    """All stages over the ``documents`` table of a folder.

    Each stage's result is a Parquet dataset under ``work``, by default a new folder
    under the session's checkpoint directory.  A run that is given the folder of one
    that failed goes on after the last stage that was finished there.
    """
    work = (work or work_path(spark, "corpus")).rstrip("/")
    docs = read_table(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        folder = f"{work}/{number}-{name.replace(' ', '-')}"
        attempts = [f"{folder}/{attempt}" for attempt in fs.list_children(spark, folder, directories=True)]
        done = [path for path in attempts if fs.exists(spark, f"{path}/_SUCCESS")]
        if not done:
            done = [f"{folder}/attempt-{len(attempts) + 1}"]
            stage(spark, docs, sf_dir).write.parquet(done[0])
        docs = spark.read.parquet(done[0])
    return docs
