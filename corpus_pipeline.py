"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, data_dir)`, and all but the last preserve the columns of `docs`.
Each stage's output is written to Parquet and read back by the next to avoid recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkeep.llm import jaccard, line_dedup, recipe, toxicity
from starkeep.llm.tasks import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents rejected by a toxicity classifier chain trained on the labels in `data_dir`.

    Documents with null or empty text are kept.
    """
    return toxicity.drop_rejected(docs, recipe.train_toxicity_chain(spark, data_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove previously seen runs of lines and recompute `n_chars` for modified documents.

    Documents that become blank are dropped. Those that were already null or blank are kept.
    """
    deduped_df = line_dedup.remove_repeated_runs(
        _select_inputs_with_document(docs, "doc_id", "text")
    )
    is_unchanged = F.col("lines_removed") == 0
    n_chars = F.when(is_unchanged, F.col("document.n_chars")).otherwise(
        F.length("text")
    )
    updated_doc = (
        F.col("document").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    retained_df = deduped_df.filter(is_unchanged | F.col("text").rlike(r"\S"))
    return retained_df.select(updated_doc.alias("document")).select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster.

    Documents match at a Jaccard similarity threshold of 0.8 on five-word shingles. Identical rows
    are deduplicated. Rows with a null id or no words never match and are kept.
    """
    return jaccard.drop_near_duplicates(
        docs, jaccard.JaccardJoinConfig(width=5, threshold=0.8)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample to the target mixture weights, emitting each document once per epoch.

    Documents with no words are dropped.
    """
    return recipe.mixed(
        _select_inputs_with_document(docs, "doc_id", "text", "lang", "source")
    ).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all rows, including duplicate and empty ones, and return segments with token ids."""
    return recipe.packed(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in `data_dir`."""
    docs = recipe.table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs


def _select_inputs_with_document(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select an operator's input columns plus the full row as a `document` struct.

    Nesting the row prevents the operator's output from overwriting the original columns.
    """
    return docs.select(*input_cols, F.struct("*").alias("document"))
