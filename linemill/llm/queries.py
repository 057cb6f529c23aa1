"""The operators of this package applied to a folder of tables.

Each function takes a session and the folder, and returns identifiers, counts
and digests of the texts an operator makes, one row per document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.llm import decontamination, language_id, line_dedup, lm_scoring, metric_search, mixing, near_dedup
from linemill.llm import periodic_runs, quality_classifier, quality_rules, substring_dedup, token_alignment
from linemill.session import checkpointed
from linemill.sources.tables import read_table


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without passages of 13 words or more that an earlier one holds."""
    cleaned = substring_dedup.remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without lines that an earlier one holds."""
    cleaned = line_dedup.deduplicate_lines(read_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def documents_in_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat passages of which benchmark items, and how many words of them."""
    found = decontamination.benchmark_matches(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"])))
    return found.select(
        "doc_id", "n_words", decontamination.matched_words().alias("n_hit"), items.alias("items")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def documents_by_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document and whether it passes the quality rules."""
    return quality_rules.judge(read_table(spark, tables_dir, "documents"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    sizes = checkpointed(
        read_table(spark, tables_dir, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    )
    taken = mixing.mix(sizes).groupBy("doc_id").agg(F.sum("words").alias("taken"))
    targets = mixing.source_targets(sizes).withColumnRenamed("source", "of")
    return (
        sizes.join(taken, "doc_id", "left")
        .join(targets, F.col("source").eqNullSafe(F.col("of")))
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "source")
    )


def held_out(doc_id: str = "doc_id"):
    """Marks the quarter of all documents that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by profiles learned from three quarters of them."""
    documents = read_table(spark, tables_dir, "documents")
    profiles = checkpointed(language_id.language_profiles(documents.filter(~held_out())))
    return language_id.predict_language(documents, profiles).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to, by its pairs of words."""
    groups = near_dedup.near_duplicate_groups(read_table(spark, tables_dir, "documents"), shingle_words=2)
    return groups.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def document_scores_by_language_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How usual the wording of every document is among the others."""
    return lm_scoring.score_documents(read_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, as learned from labels of three quarters of them."""
    documents = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").filter(~held_out())
    scored = quality_classifier.score_quality(documents, quality_classifier.learn_quality(documents, labels))
    good = (F.col("score") >= quality_classifier.GOOD).cast("int")
    return scored.select("doc_id", held_out().alias("held_out"), "score", good.alias("predicted"))


def repetition_digests(documents: DataFrame) -> DataFrame:
    """The longest run of every document, and digests of all its runs and of the text without them."""
    found = periodic_runs.collapse_runs(documents)
    key = lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    longest = found.withColumn("longest", F.array_max(F.transform("runs", key)))
    length, period = F.col("longest.length"), -F.col("longest.period")
    return longest.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vectors most similar to every twentieth one, by the inner product of components in steps of 1/64."""
    vectors = read_table(spark, tables_dir, "embeddings")
    finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))  # NaN counts as the greatest number
    steps = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")))
    whole = vectors.select("vec_id", F.when(finite, steps).alias("vector"))
    return metric_search.best_matches(whole, F.col("vec_id") % 20 == 0, k=20)


def aligned_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies lie over each other in every document."""
    return token_alignment.align_documents(read_table(spark, tables_dir, "documents"))
