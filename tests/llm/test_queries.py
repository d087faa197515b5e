"""Tests for the corpus queries and pipeline on the provided datasets."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections import Counter
from functools import partial

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from feedflow.llm import queries, sql
from feedflow.storage.scratch import materialize
from tests.build import run_in_parallel
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    collect,
    documents,
    sort_rows,
    generate_text,
)
from tests.llm.test_kneser_ney import ReferenceModel
from tests.llm.test_simhash import fingerprint

EXPECTED_SCHEMAS = {
    "toxicity_scores": "doc_id bigint, held_out boolean, score double, predicted int",
    "benchmark_contamination": "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, "
    "items_sha256 string, contaminated boolean",
    "near_duplicate_groups": "doc_id bigint, fingerprint string, component_id bigint",
    "url_verdicts": "page_id bigint, host string, path string, rule string, verdict string",
    "license_findings": "doc_id bigint, families string, n_findings bigint",
    "language_model_scores": "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, "
    "train_tokens bigint, base_score double, score double",
    "common_line_removal": "doc_id bigint, n_lines bigint, n_dropped bigint, kept_sha256 string",
    "exact_duplicate_groups": "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, "
    "text_sha256 string",
    "archived_pages": "page_id bigint, payload_bytes bigint, payload_digest string, "
    "record_type string, refers_to bigint",
}
QUERIES_WITH_SQL = [
    "benchmark_contamination",
    "url_verdicts",
    "common_line_removal",
    "exact_duplicate_groups",
]


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def results(spark, data_dir) -> dict:
    return {
        name: materialize(getattr(queries, name)(spark, data_dir))
        for name in EXPECTED_SCHEMAS
    }


@pytest.mark.parametrize("name", EXPECTED_SCHEMAS)
def test_output_has_expected_schema_and_one_row_per_input_row(
    spark, data_dir, results, name
):
    result_df = results[name]
    assert ", ".join(" ".join(column) for column in result_df.dtypes).startswith(
        EXPECTED_SCHEMAS[name]
    )
    key = result_df.columns[0]
    input_df = queries.read_input(
        spark, data_dir, "pages" if key == "page_id" else "documents"
    )
    assert sorted(result_df.select(key).collect()) == sorted(
        input_df.select(key).collect()
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_results_match_reference_sql(data_dir, results, name):
    connection = duckdb.connect()
    for table in ("documents", "pages", "benchmark"):
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    expected = connection.sql(sql.load_query_sql(name)).fetchall()
    assert sort_rows(map(tuple, results[name].collect())) == sort_rows(expected)


@pytest.fixture(scope="module")
def dirty_results(spark, dirty_dir) -> dict:
    def run_query(name: str) -> list[tuple]:
        return [
            tuple(row) for row in getattr(queries, name)(spark, dirty_dir).collect()
        ]

    return run_in_parallel(
        {name: partial(run_query, name) for name in EXPECTED_SCHEMAS}
    )


@pytest.mark.parametrize("name", EXPECTED_SCHEMAS)
def test_every_dirty_input_row_has_a_result(spark, dirty_dir, dirty_results, name):
    key = EXPECTED_SCHEMAS[name].split()[0]
    input_df = queries.read_input(
        spark, dirty_dir, "pages" if key == "page_id" else "documents"
    )
    if name == "archived_pages":
        input_df = input_df.distinct()
    actual_keys = [row[0] for row in dirty_results[name].result()]
    assert sort_rows(actual_keys) == sort_rows(
        row[0] for row in input_df.select(key).collect()
    )


def test_mixed_corpus_replicates_dirty_rows_in_shuffle_key_order(spark, dirty_dir):
    input_counts = Counter(
        map(tuple, queries.read_input(spark, dirty_dir, "documents").collect())
    )
    mixed_rows = queries.mixed_corpus(spark, dirty_dir).collect()
    keys = [row.shuffle_key for row in mixed_rows]
    assert mixed_rows and keys == sorted(keys)
    copy_counts = Counter((row[:-2], row.copy_no) for row in mixed_rows)
    for (row, copy_no), count in copy_counts.items():
        assert count == input_counts[row]
        assert copy_no == 0 or (row, copy_no - 1) in copy_counts


def test_pipeline_deduplicates_dirty_input_by_text(spark, dirty_dir):
    input_df = queries.read_input(spark, dirty_dir, "documents")
    first_copies = corpus_pipeline.run(spark, dirty_dir).where("copy_no = 0").collect()
    texts = [tuple(ascii_lower(row.text).encode().split()) for row in first_copies]
    assert texts and len(set(texts)) == len(texts)
    input_metadata = set(input_df.select("doc_id", "lang", "source").collect())
    assert {
        (row.doc_id, row.lang, row.source) for row in first_copies
    } <= input_metadata


def test_toxicity_accuracy_and_recall_on_held_out_labels(spark, data_dir, results):
    labels_df = queries.read_input(spark, data_dir, "labels")
    rows = (
        results["toxicity_scores"].where("held_out").join(labels_df, "doc_id").collect()
    )
    assert sum(row.predicted == row.toxic for row in rows) >= 0.95 * len(rows)
    assert sum(row.predicted and row.toxic for row in rows) >= 0.7 * sum(
        row.toxic for row in rows
    )


def test_toxicity_scores_vary_with_few_labels_and_have_no_label_leakage(
    spark, data_root, tmp_path
):
    small_data_dir = f"{data_root}/sf0.001"
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    flipped_label = F.when(is_held_out, 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels_df = queries.read_input(spark, small_data_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{small_data_dir}/documents.parquet")
    scores = sorted(queries.toxicity_scores(spark, small_data_dir).collect())
    assert scores == sorted(queries.toxicity_scores(spark, str(tmp_path)).collect())
    assert len({row.score for row in scores}) > len(scores) / 2


@pytest.fixture(scope="module")
def texts(spark, data_dir) -> dict:
    docs_df = queries.read_input(spark, data_dir, "documents")
    return dict(sorted(docs_df.select("doc_id", "text").collect()))


def test_near_duplicate_groups_match_brute_force(results, texts):
    fingerprints = np.array([fingerprint(text) for text in texts.values()], np.uint64)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 4
    component_ids = np.array(list(texts))
    while (
        (
            next_ids := np.where(adjacency, component_ids, component_ids.max()).min(
                axis=1
            )
        )
        != component_ids
    ).any():
        component_ids = next_ids
    expected = list(zip(texts, map("{:016x}".format, fingerprints), component_ids))
    assert sorted(map(tuple, results["near_duplicate_groups"].collect())) == expected


def test_language_model_scores_match_reference_model(results, texts):
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts}
    training_texts = [text for doc_id, text in texts.items() if not held_out[doc_id]]
    model = ReferenceModel(training_texts, queries.LANGUAGE_MODEL_ORDER)
    for row in results["language_model_scores"].collect():
        assert (row.held_out, row.train_tokens) == (
            held_out[row.doc_id],
            model.words.total(),
        )
        scores = row.n_tokens, row.n_known, row.base_score, row.score
        assert scores == pytest.approx(model.scores(texts[row.doc_id]))


def test_archived_pages_match_reference_payload_deduplication(spark, data_dir, results):
    pages_df = queries.read_input(spark, data_dir, "pages")
    first_id_by_payload = {}
    expected = []
    for page_id, html in sorted(pages_df.select("page_id", "html").collect()):
        payload = (html or "").encode()
        first_id = first_id_by_payload.setdefault(payload, page_id)
        record_fields = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page_id, len(payload), digest, *record_fields))
    assert sorted(map(tuple, results["archived_pages"].collect())) == expected


def test_language_model_outperforms_unigram_baseline_on_held_out_texts(results):
    held_out_df = results["language_model_scores"].where("held_out")
    score, base_score = held_out_df.agg(F.sum("score"), F.sum("base_score")).first()
    assert base_score < score < 0


def test_detects_license_statements_without_false_positives(spark, data_dir, results):
    input_df = queries.read_input(spark, data_dir, "documents")
    docs_df = input_df.join(results["license_findings"], "doc_id")
    has_license_text = F.col("text").rlike(
        "(?i)licensed under|MIT License|rights reserved"
    )
    assert docs_df.where(has_license_text != (F.col("families") != "")).count() == 0
    assert docs_df.where(F.col("families").contains("unknown")).count() == 0


def test_archived_revisits_reference_original_responses(spark, tmp_path):
    rows = [(3, "u", "é"), (1, "u", "é"), (2, None, None), (4, "v", ""), (5, "w", "x")]
    pages_df = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))

    def sha1(html: str) -> str:
        return base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()

    assert sorted(
        map(tuple, queries.archived_pages(spark, str(tmp_path)).collect())
    ) == [
        (1, 2, sha1("é"), "response", None),
        (2, 0, sha1(""), "response", None),
        (3, 2, sha1("é"), "revisit", 1),
        (4, 0, sha1(""), "revisit", 2),
        (5, 1, sha1("x"), "response", None),
    ]


def test_each_stage_removes_its_target_cases_and_keeps_clean_documents(spark, data_dir):
    input_df = queries.read_input(spark, data_dir, "documents")
    passage = queries.read_input(spark, data_dir, "benchmark").first().text
    # Synthetic documents: ten clean ones with a shared line, then one case for each later stage.
    clean_texts = {-n: generate_text(n, 2000) for n in range(1, 11)}
    synthetic_texts = {
        doc_id: f"{text}\nShared footer" for doc_id, text in clean_texts.items()
    } | {
        10**6: f"{clean_texts[-1]} postscript",
        10**6 + 1: f"{generate_text(20, 100)} {passage}",
        10**6
        + 2: f"idiot {generate_text(21, 50)} worthless scum {generate_text(22, 50)} moron",
    }
    rows = [
        (doc_id, text, "en", "src0", len(text))
        for doc_id, text in synthetic_texts.items()
    ]
    docs_df = input_df.union(spark.createDataFrame(rows, input_df.schema))
    remaining_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes
        synthetic_rows = docs_df.where(
            F.col("doc_id").isin(list(synthetic_texts))
        ).collect()
        remaining_ids_by_stage.append(
            {row.doc_id for row in synthetic_rows} - set(clean_texts)
        )
    assert remaining_ids_by_stage == [
        {10**6, 10**6 + 1},
        {10**6, 10**6 + 1},
        {10**6 + 1},
        set(),
    ]
    assert {row.doc_id: row.text for row in synthetic_rows} == clean_texts
    assert all(row.n_chars == len(row.text) for row in synthetic_rows)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_stages_handle_edge_case_rows_and_empty_input(spark, data_dir, rows):
    extra_columns = {
        "source": F.lit(None).cast("string"),
        "score": F.lit(7),
        "n_lines": F.lit(7),
    }
    docs_df = input_df = documents(spark, rows).withColumns(extra_columns)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes
    blank_duplicates = {(901, ""), EDGE_CASE_ROWS[2], (None, None)}
    expected = {(*row, 7, 7) for row in rows if row not in blank_duplicates}
    assert collect(docs_df, "doc_id", "text", "score", "n_lines") == sort_rows(expected)
    mixed_df = corpus_pipeline.mix_sources(spark, docs_df, data_dir)
    assert set(collect(mixed_df, "doc_id", "text", "score", "n_lines")) <= expected


def test_pipeline_returns_mix_of_input_documents(spark, data_root):
    mixed_df = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    input_df = queries.read_input(spark, f"{data_root}/sf0.001", "documents")
    assert mixed_df.columns == [*input_df.columns, "copy_no", "shuffle_key"]
    assert mixed_df.count() > 0
    assert mixed_df.join(input_df, "doc_id", "left_anti").count() == 0
