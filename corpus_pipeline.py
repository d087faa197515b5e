"""Build a training mix from raw documents: filter, deduplicate, decontaminate and reweight.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage.
All stages except the last preserve the input columns. Null and empty texts pass the filters and are
treated as near duplicates of each other. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.llm import decontamination, line_dedup, mixing, simhash, toxicity
from feedflow.llm.queries import MIXING_EXPONENT, read_input, train_toxicity_tagger
from feedflow.storage.scratch import materialize


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents flagged by a toxicity tagger trained on the labels in ``data_dir``."""
    return toxicity.drop_toxic(docs, train_toxicity_tagger(docs, data_dir))


def drop_common_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines found in ten or more documents and update ``n_chars``. No rows are dropped."""
    # Pack the other columns into a struct so the operator's output columns cannot overwrite them.
    packed = docs.select("doc_id", "text", F.struct("*").alias("row"))
    packed = packed.withColumn("row", F.col("row").withField("text", F.lit("")))
    cleaned = line_dedup.drop_common_lines(packed)
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
        is_modified = F.col("n_dropped") > 0
        row = row.withField(
            "n_chars", F.when(is_modified, text_length).otherwise(F.col("row.n_chars"))
        )
    return cleaned.select(row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate by SimHash (Hamming distance <= 4), keeping the lowest id in each cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, radius=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents where at least 5% of the text overlaps the benchmark in ``data_dir``."""
    windows = decontamination.build_benchmark_windows(
        read_input(spark, data_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, windows)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample and shuffle the documents to match each source's target weight."""
    return mixing.mix_sources(docs, mixing.compute_temperature_weights(MIXING_EXPONENT))


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_common_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline on ``data_dir``, materializing to shared Parquet between stages."""
    docs = read_input(spark, data_dir, "documents")
    for stage_index, (_, stage) in enumerate(STAGES):
        docs = stage(spark, materialize(docs) if stage_index else docs, data_dir)
    return docs
