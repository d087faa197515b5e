"""Compare every exact query with its reference SQL or brute-force implementation."""

from __future__ import annotations

import json
import math
from collections import defaultdict

import pytest

from feedflow.plans import named_queries, sql
from tests.brute_force import REFERENCE_MODELS, drop_nulls
from tests.compare import assert_same_rows, run_query
from tests.runs import EXACT_QUERIES, Run

WALL_CLOCK_QUERIES = ("curate_calendar_feed", "curate_news_feed")


def _check_query(name: str, run: Run, may_be_empty: bool = False) -> None:
    actual, database = run.result(name), run.database
    expected = (
        REFERENCE_MODELS[name](database)
        if name in REFERENCE_MODELS
        else run_query(database, sql.load_query_sql(name))
    )
    if name in WALL_CLOCK_QUERIES:
        processed_times = {row.pop("processed_time") for row in actual}
        assert len(processed_times) == 1 and None not in processed_times
    if name == "backfill_raw_archive":
        run_times = sorted(
            {(row["run_no"], row.pop("processed_time")) for row in actual}
        )
        assert [run_no for run_no, _ in run_times] == [1, 2] and run_times[0][
            1
        ] < run_times[1][1]
    assert (
        expected or may_be_empty
    ), "the data should give the query something to return"
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_reference_on_sample_tables(on_given_tables, name):
    _check_query(name, on_given_tables)


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_reference_on_edge_cases(on_odd_tables, name):
    _check_query(name, on_odd_tables)


@pytest.mark.parametrize("name", named_queries())
def test_query_handles_dirty_data(on_dirty_tables, name):
    if name in EXACT_QUERIES:
        _check_query(name, on_dirty_tables, may_be_empty=True)
    else:
        rows = [tuple(row.values()) for row in on_dirty_tables.result(name)]
        assert rows and len(set(map(repr, rows))) == len(rows)
        assert all(
            math.isfinite(value)
            for row in rows
            for value in row
            if type(value) is float
        )


@pytest.mark.parametrize("name", named_queries())
def test_query_returns_no_rows_on_empty_tables(on_empty_tables, name):
    assert on_empty_tables.result(name) == []


def test_undeclared_feeds_deduplicate_json_object_payloads(on_odd_tables):
    def make_dedup_key(row: dict, document_json: str) -> tuple:
        canonical_json = json.dumps(
            drop_nulls(json.loads(document_json)), sort_keys=True
        )
        return row["api_name"], row["endpoint"], row["hour_path"], canonical_json

    response_ids_by_key = defaultdict(list)
    for row in on_odd_tables.relation("polls"):
        if (row["document"] or "").startswith("{"):
            response_ids_by_key[make_dedup_key(row, row["document"])].append(
                row["response_id"]
            )
    curated_rows = on_odd_tables.result("curate_unknown_feed")
    assert_same_rows(
        [
            (
                make_dedup_key(row, row["document"]),
                row["first_response_id"],
                row["copies"],
            )
            for row in curated_rows
        ],
        [(key, min(ids), len(ids)) for key, ids in response_ids_by_key.items()],
    )
