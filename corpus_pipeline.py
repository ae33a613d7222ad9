"""Corpus pipeline from raw documents to token files: filter, deduplicate, decontaminate, mix, encode.

Each stage takes the Spark session, the previous stage's output and the input table directory. All
stages except the last preserve the input schema, and none modifies the document text. See each
stage's operator for how it handles nulls, ties and duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchtrace.llm import reports
from pitchtrace.llm.decontamination import drop_contaminated
from pitchtrace.llm.simhash import without_near_duplicates
from pitchtrace.llm.tables import read_table
from pitchtrace.workspace import stage_and_clean_shuffle


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labels in ``sf_dir``."""
    return docs.filter(
        reports.train_quality_model(spark, sf_dir).probability()
        >= reports.QUALITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of near duplicates."""
    return without_near_duplicates(
        docs, reports.SHINGLE_WORDS, reports.MAX_HAMMING_DISTANCE
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in ``sf_dir``."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), reports.WINDOW_WORDS
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents so each source has its target share of words."""
    return reports.build_production_mix(docs).resampled()


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files to the shared directory and return each document's location and checksum."""
    return reports.export_tokens(docs)


PIPELINE_STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("tokens", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in PIPELINE_STAGES:
        docs = stage_and_clean_shuffle(stage_fn(spark, docs, sf_dir), stage_name)
    return docs
