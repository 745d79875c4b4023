"""Corpus jobs over a folder of Parquet tables: ``(spark, tables_dir) -> DataFrame``.

Each runs one operator of this package, with its default parameters, over all
rows of its table.  Where results are to be compared between systems, spans
and texts are returned as digests instead of as content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (
    bpe,
    collocations,
    decontamination,
    language_id,
    near_duplicates,
    personal_data,
    prefix_join,
    quality,
    repeated_passages,
    secrets,
    warc,
)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def remainder(key: str, divisor: int) -> Column:
    """CRC-32 of the key as text modulo ``divisor``, to set rows apart; 0 for null."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % divisor, F.lit(0))


def span_columns(spans: str, base: tuple[str, ...]) -> list[Column]:
    """A count for each base kind, a digest of the spans of these kinds, and all spans as text (``kind:start:end``)."""

    def written(chosen: Column) -> Column:
        return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter(spans, lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base]
    digest = F.sha2(written(of(*base)).cast("binary"), 256)
    return [*counts, digest.alias("base_sha256"), written(F.col(spans)).alias("spans")]


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and quality verdict of every document."""
    return quality.quality_verdicts(table(spark, tables_dir, "documents"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds personal data."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = personal_data.with_personal_data(docs).select("doc_id", "personal_data")
    return found.select("doc_id", *span_columns("personal_data", ("email", "ip", "card", "phone")))


def document_benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of benchmark items in documents."""
    return decontamination.benchmark_overlaps(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def document_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return near_duplicates.near_duplicate_groups(table(spark, tables_dir, "documents"))


def document_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text decoded from them."""
    return bpe.round_trip_digests(table(spark, tables_dir, "documents"), bpe.read_ranks())


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from two thirds of the labelled ones."""
    docs = table(spark, tables_dir, "documents").withColumn("held_out", remainder("doc_id", 3) == 1)
    model = language_id.train(docs.where(~F.col("held_out")))
    return language_id.with_language(docs.select("doc_id", "held_out", "text"), model).drop("text")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds credentials."""
    found = secrets.secret_spans(table(spark, tables_dir, "documents"))
    return found.select("doc_id", *span_columns("secrets", ("assign", "access", "hex")))


def page_archive_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The record of every page after a round trip through web archives."""
    chunks = warc.archived(table(spark, tables_dir, "pages"))
    return chunks.where("is_last").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that a document shares with others."""
    return repeated_passages.repeated_passages(table(spark, tables_dir, "documents"))


def document_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The smallest document that links of similar texts lead to, for every document."""
    return prefix_join.linked_texts(table(spark, tables_dir, "documents"))


def language_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of every language whose words belong together most."""
    return collocations.collocations(table(spark, tables_dir, "documents"))
