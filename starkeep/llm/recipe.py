"""Corpus preparation settings shared by the predefined queries and the pipeline.

A corpus directory contains `documents`, `labels`, `pages` and `embeddings` as `<name>.parquet`.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starkeep.llm import mixing, packing, toxicity

# The labels have no finer-grained categories, so only junk feeds into the toxicity prediction.
TOXICITY_CATEGORIES = ("junk", "toxic")

# Unlisted sources default to the "web" domain.
DOMAINS = {
    "books": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7"),
    "science": ("src8", "src9"),
}
MIXTURE = mixing.MixtureConfig(
    weights={
        ("web",): 0.45,
        ("books",): 0.2,
        ("news",): 0.2,
        ("science",): 0.15,
        (mixing.ANY, "en"): 3.0,
    },
    share=1.0,
    max_epochs=2.0,
)
PACKING = packing.PackingConfig(length=2048, end_id=1, power_of_two_tail=True)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_toxicity_chain(
    spark: SparkSession, data_dir: str
) -> toxicity.ClassifierChain:
    """Train a classifier chain on the labelled documents in `data_dir`."""
    labels_df = table(spark, data_dir, "labels").withColumn(
        "junk", F.col("quality").eqNullSafe(0)
    )
    return toxicity.train_chain(
        table(spark, data_dir, "documents"), labels_df, TOXICITY_CATEGORIES
    )


def source_to_domain(source: Column) -> Column:
    domain_cases = (
        F.when(source.isin(*sources), domain) for domain, sources in DOMAINS.items()
    )
    return F.coalesce(*domain_cases, F.lit("web"))


def mixed(docs_df: DataFrame) -> DataFrame:
    """Sample documents according to the `MIXTURE` weights, using word counts as token counts."""
    levels = [source_to_domain(F.col("source")), "lang", "source"]
    return mixing.mix_documents(docs_df, levels, mixing.word_count("text"), MIXTURE)


def packed(docs_df: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack documents using `PACKING`. `tokenizer_dir` defaults to $TOKENIZER_DIR."""
    if not (resolved_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError("set TOKENIZER_DIR to the folder that holds byte_bpe_50k.json")
    return packing.pack_documents(
        docs_df, os.path.join(resolved_dir, "byte_bpe_50k.json"), PACKING
    )
