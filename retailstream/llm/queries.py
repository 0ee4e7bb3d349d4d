"""Queries that apply the corpus operators to full tables with production settings, returning one row per input row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstream.llm.boilerplate import remove_boilerplate
from retailstream.llm.capture_index import CaptureIndex
from retailstream.llm.decontamination import find_contamination
from retailstream.llm.frames import read_table, stored, text_or_empty
from retailstream.llm.mixing import build_cyclic_weights, plan_mixture
from retailstream.llm.near_duplicates import cluster_near_duplicates
from retailstream.llm.quality import score_quality, train_quality_model
from retailstream.llm.repeats import remove_repeats
from retailstream.llm.secret_scan import SECRET_PATTERNS, SecretScanner, find_secrets
from retailstream.llm.warc import read_records, write_archives
from retailstream.llm.web import html_to_text, url_host
from retailstream.storage import resolve_folder

SOURCE_WEIGHTS = (3, 1, 2)
PASSAGE_WORDS = 51


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster id and whether deduplication keeps it."""
    clustered = cluster_near_duplicates(read_table(spark, data_dir, "documents"))
    return clustered.select(
        "doc_id",
        "class_id",
        F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept"),
    )


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's text and remove boilerplate lines repeated across its host."""
    pages = read_table(spark, data_dir, "pages")
    texts = pages.select(
        "page_id",
        url_host(F.col("url")).alias("host"),
        html_to_text(F.col("html")).alias("text"),
    )
    return remove_boilerplate(stored(texts), id_column="page_id", site="host")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mixture 1.5 times the size of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    allocation = plan_mixture(
        docs, build_cyclic_weights(docs, SOURCE_WEIGHTS)
    ).allocation()
    return allocation.select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "source"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's secrets matching known patterns, plus the spans of all its secrets."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    return find_secrets(
        read_table(spark, data_dir, "documents"),
        scanner=SecretScanner(whole_matches=True),
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicate substrings of at least 400 bytes, and hash the remaining bytes.

    Also report whether it shares passages of over 50 words with other documents, regardless of byte length or
    whitespace, and how many words those passages cover.
    """
    n_bytes = F.octet_length(text_or_empty("text")).cast("long")
    n_shared_words = F.aggregate(
        "shared", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return remove_repeats(
        read_table(spark, data_dir, "documents"), passage_words=PASSAGE_WORDS
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        (F.size("shared") > 0).alias("shares_passage"),
        n_shared_words.alias("n_shared_words"),
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, with the matching item ids and the highest similarity."""
    scanned = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return scanned.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.coalesce(F.array_max("leaks.similarity"), F.lit(0.0)).alias("similarity"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias("items"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on the labelled documents and return each document's statistics, score and ``kept`` flag."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(
        docs, train_quality_model(docs, read_table(spark, data_dir, "labels"))
    )
    output_fields = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "score",
    )
    return scored.select("doc_id", *(f"quality.{name}" for name in output_fields))


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive and index all pages, then look up every URL and return metadata for the matching WARC records."""
    pages = read_table(spark, data_dir, "pages")
    folder = resolve_folder(spark, output, "web-archive")
    archive_path = (folder / "warc").path
    index = CaptureIndex.build(
        write_archives(pages, archive_path), (folder / "index").path
    )
    records = read_records(index.of_urls(pages), archive_path, with_payload=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
