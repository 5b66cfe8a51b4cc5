"""Predefined full-table queries, one per operator: `query(spark, data_dir) -> DataFrame`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starkeep.llm import (
    embedding_dedup,
    jaccard,
    line_dedup,
    main_text,
    neighbours,
    pii,
    recipe,
    toxicity,
    warc,
)
from starkeep.llm.pii_candidates import PII_KINDS
from starkeep.llm.pii_examples import generate_synthetic_examples
from starkeep.llm.recipe import table
from starkeep.sources.scratch import scratch_path


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity >= 0.9 on three-word shingles."""
    config = jaccard.JaccardJoinConfig(width=3, threshold=0.9)
    return jaccard.cluster_near_duplicates(table(spark, data_dir, "documents"), config)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each chunk's position and checksum."""
    return recipe.packed(table(spark, data_dir, "documents")).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts_df = main_text.extract_main_text(table(spark, data_dir, "pages"))
    return texts_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's junk and toxicity probabilities and a `toxic` flag."""
    texts_df = table(spark, data_dir, "documents").select("doc_id", "text")
    scored_df = toxicity.score_documents(
        texts_df, recipe.train_toxicity_chain(spark, data_dir)
    )
    return scored_df.drop("text").withColumnRenamed("rejected", "toxic")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated runs of 3 lines or 50 words from documents, keeping the first occurrence."""
    texts_df = table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_runs(texts_df)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each vector with `vec_id % 20 == 0`."""
    vectors_df = table(spark, data_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        vectors_df, vectors_df.filter(F.col("vec_id") % 20 == 0)
    )


def vector_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's cluster and link count within its label at cosine similarity >= 0.98."""
    return embedding_dedup.find_near_duplicate_vectors(
        table(spark, data_dir, "embeddings")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus per-kind counts and a digest of its base spans."""

    def serialize_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(span_strings, ",")

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span.kind == kind)).cast("long")

    detector = pii.train_detector(generate_synthetic_examples(spark))
    texts_df = table(spark, data_dir, "documents").select("doc_id", "text")
    base_spans = F.filter("spans", lambda span: span.is_base)
    return pii.detect_pii(texts_df, detector).select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in PII_KINDS),
        F.sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to deduplicated WARC archives in scratch storage and read the records back."""
    archive_dir = scratch_path(spark, "archives")
    warc.write_archives(
        warc.pages_to_captures(table(spark, data_dir, "pages")), archive_dir
    )
    records_df = warc.resolve_revisits(
        warc.read_archives(spark, archive_dir, payloads=False)
    )
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per sampled document occurrence, with its domain, language, source and epoch."""
    sampled_df = recipe.mixed(table(spark, data_dir, "documents"))
    domain = recipe.source_to_domain(F.col("source")).alias("domain")
    return sampled_df.select("doc_id", domain, "lang", "source", "epoch", "n_tokens")
