"""Queries that run the corpus operators on full tables. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.llm import (
    decontamination,
    embedding_dedup,
    exact_dedup,
    kneser_ney,
    licenses,
    line_dedup,
    mixing,
    simhash,
    toxicity,
    url_filter,
    warc,
)
from feedflow.llm.rows import join_group_results
from feedflow.llm.text import utf8
from feedflow.session import prepare
from feedflow.sources.tables import table_path
from feedflow.storage.scratch import materialize, new_scratch_path

URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
# Target weights scale with the square root of each source's size, which upsamples small sources.
MIXING_EXPONENT = 0.5
LANGUAGE_MODEL_ORDER = 2
SYSTEM_LICENSES = "/usr/share/common-licenses"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` using its stored schema."""
    return prepare(spark).read.parquet(table_path(data_dir, name))


def _fold_id(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def train_toxicity_tagger(docs: DataFrame, data_dir: str) -> toxicity.ToxicityTagger:
    """Train a toxicity tagger on the labels in ``data_dir``, holding out one of five folds."""
    labels = read_input(docs.sparkSession, data_dir, "labels")
    return toxicity.train_on_documents(docs, labels.where(_fold_id(5) != 0))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans."""
    docs = read_input(spark, data_dir, "documents")
    return toxicity.score_toxicity(docs, train_toxicity_tagger(docs, data_dir)).select(
        "doc_id",
        (_fold_id(5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.to_json("spans").alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's overlap with the benchmark and the items it matches."""
    windows = decontamination.build_benchmark_windows(
        read_input(spark, data_dir, "benchmark")
    )
    results = decontamination.find_contamination(
        read_input(spark, data_dir, "documents"), windows
    )
    return results.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum ID in its near-duplicate group."""
    groups = simhash.find_near_duplicates(read_input(spark, data_dir, "documents"))
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the verdict and matching rule for each page's URL. Unmatched URLs are allowed."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    verdicts = url_filter.apply_url_rules(read_input(spark, data_dir, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def mixed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample documents to match each source's target weight, in shuffled order."""
    docs = read_input(spark, data_dir, "documents")
    return mixing.mix_sources(docs, mixing.compute_temperature_weights(MIXING_EXPONENT))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license families detected in each document and the matching paragraphs.

    The classifier is trained on the built-in notices and on the full license texts in
    ``spark.feedflow.licenses.dir``, a driver-local directory that defaults to ``SYSTEM_LICENSES``.
    """
    docs = read_input(spark, data_dir, "documents")
    license_dir = spark.conf.get("spark.feedflow.licenses.dir", SYSTEM_LICENSES)
    classifier = licenses.train_license_classifier(
        docs, licenses.read_license_texts(license_dir)
    )
    return licenses.scan_licenses(docs, classifier).select(
        "doc_id",
        F.array_join("families", ",").alias("families"),
        F.size("licenses").cast("bigint").alias("n_findings"),
        F.to_json("licenses").alias("findings"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained with one of seven folds held out."""
    docs = read_input(spark, data_dir, "documents")
    held_out = _fold_id(7) == 2
    model_dir = new_scratch_path(spark, "language-model")
    model = kneser_ney.train_language_model(
        docs.where(~held_out), model_dir, LANGUAGE_MODEL_ORDER
    )
    return kneser_ney.score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more documents and summarize the remaining text."""
    cleaned = line_dedup.drop_common_lines(read_input(spark, data_dir, "documents"))
    text_digest = F.sha2(utf8(F.col("text")), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", text_digest)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates."""
    return exact_dedup.find_exact_duplicates(read_input(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip pages through a WARC archive and resolve each revisit record to its response."""
    pages = read_input(spark, data_dir, "pages")
    archive_dir = new_scratch_path(spark, "archive")
    warc.write_archive(pages, archive_dir)
    records = materialize(
        warc.read_archive(spark, archive_dir).select(
            F.col("page_id").cast(pages.schema["page_id"].dataType),
            F.coalesce("refers_to", "record_id").alias("response"),
            F.octet_length("payload").cast("bigint").alias("bytes"),
            "payload_digest",
            "record_type",
        )
    )
    response_id = F.col("response")
    is_revisit = F.col("record_type") == "revisit"
    responses = records.groupBy(response_id.alias("key")).agg(
        *(
            F.max(F.when(~is_revisit, F.col(name))).alias(name)
            for name in ("page_id", "bytes")
        ),
        F.count("*").alias("records"),
    )
    joined = join_group_results(
        records, response_id, F.col("page_id"), responses, "records", "own"
    )
    return joined.select(
        "page_id",
        F.col("own.bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        F.when(is_revisit, F.col("own.page_id")).alias("refers_to"),
    )


def similar_embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's edge count (cosine similarity >= 0.9) and its group's minimum ID."""
    groups = embedding_dedup.find_near_duplicates(
        read_input(spark, data_dir, "embeddings")
    )
    return groups.select("vec_id", "n_links", "component_id", "kept", "recall")
