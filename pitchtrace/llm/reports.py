"""Report jobs that run each operator with production settings on a directory of Parquet tables.

The operators produce texts, spans and files. These jobs summarize them as counts and digests, one
row per document, page or match, so that runs can be compared without exposing the matched content.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchtrace.llm import credentials, personal_data
from pitchtrace.llm.decontamination import find_contamination
from pitchtrace.llm.made_up_people import generate_synthetic_examples
from pitchtrace.llm.mixing import SourceMix, assign_cyclic_weights, mix_sources
from pitchtrace.llm.quality import QualityModel
from pitchtrace.llm.simhash import near_duplicates
from pitchtrace.llm.spans import Pattern
from pitchtrace.llm.substring_dedup import deduplicate_substrings
from pitchtrace.llm.tables import read_table
from pitchtrace.llm.token_files import read_tokens, write_tokens
from pitchtrace.llm.top_k import PivotIndex, quantize_embeddings
from pitchtrace.llm.warc import read_warc, write_warc
from pitchtrace.workspace import generate_output_path

REPEAT_BYTES = 50
WINDOW_WORDS = 10
SOURCE_WEIGHTS = (5, 2, 1)
MIX_VOLUME = 1.5
MAX_EPOCHS = 2
QUERY_INTERVAL = 50
NEIGHBOURS = 5
FOLDS = 4
HELD_OUT_FOLD = 2
QUALITY_THRESHOLD = 0.7
SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the duplicate bytes removed from each document and a digest of the remaining text."""
    num_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return deduplicate_substrings(
        _read_documents(spark, input_dir), REPEAT_BYTES
    ).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's contaminated word count and a digest of matched benchmark item IDs."""
    benchmark = read_table(spark, input_dir, "benchmark")
    return find_contamination(
        _read_documents(spark, input_dir), benchmark, WINDOW_WORDS
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def personal_data_spans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the personal data (PII) spans in each document."""
    documents = _read_documents(spark, input_dir)
    tagged = personal_data.PersonalDataModel.fit(
        generate_synthetic_examples(documents)
    ).tag(documents)
    return _build_span_report(tagged, personal_data.BASE_PATTERNS)


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mix."""
    allocations = build_production_mix(read_table(spark, input_dir, "documents")).shares
    return allocations.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def nearest_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top five neighbors by inner product for every fiftieth embedding."""
    vectors = quantize_embeddings(read_table(spark, input_dir, "embeddings"))
    queries = vectors.filter(F.col("vec_id") % QUERY_INTERVAL == 0)
    return PivotIndex.build(vectors).search(queries, NEIGHBOURS)


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's quality score and whether its label was held out of training."""
    return (
        train_quality_model(spark, input_dir)
        .score(_read_documents(spark, input_dir))
        .select(
            "doc_id",
            _is_held_out().alias("held_out"),
            "score",
            (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
        )
    )


def near_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and near-duplicate cluster."""
    clustered = near_duplicates(
        _read_documents(spark, input_dir), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return clustered.select("doc_id", fingerprint.alias("fingerprint"), "component_id")


def archived_pages(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives and read back the record metadata."""
    output_dir = output_dir or generate_output_path(spark, "warc")
    write_warc(read_table(spark, input_dir, "pages"), output_dir)
    records = read_warc(spark, output_dir, payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def tokenized_documents(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files and return a summary row per written document."""
    return export_tokens(_read_documents(spark, input_dir), output_dir)


def train_quality_model(spark: SparkSession, input_dir: str) -> QualityModel:
    """Train the quality classifier on the labels outside the held-out fold."""
    labels = read_table(spark, input_dir, "labels").select(
        "doc_id", F.col("quality").alias("label")
    )
    return QualityModel.fit(
        _read_documents(spark, input_dir), labels.filter(~_is_held_out())
    )


def build_production_mix(documents: DataFrame) -> SourceMix:
    return mix_sources(
        documents,
        assign_cyclic_weights(documents, SOURCE_WEIGHTS),
        MIX_VOLUME,
        MAX_EPOCHS,
    )


def export_tokens(documents: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write token files and read back each document's offset, token count and checksum."""
    spark = documents.sparkSession
    output_dir = output_dir or generate_output_path(spark, "tokens")
    write_tokens(documents, output_dir)
    tokenized = read_tokens(spark, output_dir)
    return tokenized.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def secret_spans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the spans of secrets and other credential fields in each document."""

    def with_sort_key(span: Column) -> Column:
        kind_rank = F.array_position(F.lit(list(credentials.KINDS)), span["kind"])
        return F.struct(
            span["start"].alias("start"), kind_rank.alias("kind"), span.alias("span")
        )

    tagged = credentials.find_secrets(_read_documents(spark, input_dir))
    sorted_spans = F.sort_array(F.transform("spans", with_sort_key))["span"]
    return _build_span_report(
        tagged.withColumn("spans", sorted_spans), credentials.BASE_PATTERNS
    )


def _read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS
    return fold.eqNullSafe(HELD_OUT_FOLD)


def _build_span_report(
    tagged: DataFrame, base_patterns: Sequence[Pattern]
) -> DataFrame:
    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    base_spans = F.filter("spans", lambda span: span["base"])
    return tagged.select(
        "doc_id",
        *(
            count_base_spans(pattern.kind).alias(f"n_{pattern.kind}")
            for pattern in base_patterns
        ),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
