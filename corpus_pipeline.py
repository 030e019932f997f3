"""Five-stage pipeline from raw documents to packed training sequences. Each stage reads the previous stage's output.

The first four stages preserve all input columns, including extra ones, and return empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexastat.llm.frames import materialize_step, word_count
from hexastat.llm.jobs import packing_plan
from hexastat.llm.line_dedup import drop_repeated_lines
from hexastat.llm.mixing import build_cyclic_weights, mix_sources
from hexastat.llm.near_dedup import drop_near_duplicates
from hexastat.llm.quality_rules import drop_low_quality
from hexastat.sources.raw import open_raw_tables


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are too short or repetitive, including those with null or empty text."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in an earlier document and recompute `n_chars`. Rows left empty are kept."""
    deduped = drop_repeated_lines(docs, counts=False)
    return (
        deduped.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per group of near-duplicates, choosing the smallest ID. Rows with a null ID are dropped."""
    return drop_near_duplicates(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row 0 to 3 times, keeping its ID, so word counts per source follow cyclic weights of 1, 2, 3."""
    return mix_sources(docs, word_count(F.col("text")), build_cyclic_weights(docs))


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chunks of every row, including duplicates, into 2,048-token sequences. Null text counts as empty."""
    return packing_plan(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("source_mix", source_mix),
    ("best_fit_packing", best_fit_packing),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, writing each output as Parquet to the shared directory."""
    docs = open_raw_tables(spark, sf_dir)["documents"]
    for _, stage in STAGES:
        docs = materialize_step(stage(spark, docs, sf_dir))
    return docs
