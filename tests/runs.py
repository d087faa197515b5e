"""Run named queries once against a data directory and share the results across tests."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq

from feedflow.plans import named_queries, sql
from feedflow.schemas import TABLES
from tests.brute_force import REFERENCE_MODELS
from tests.build import make_arrow_table, run_in_parallel
from tests.compare import connect, run_query, collect_rows

EXACT_QUERIES = sorted({*sql.names(), *REFERENCE_MODELS})


def write_tables(data_dir: Path, rows_by_table: dict) -> str:
    """Write all tables as Parquet and return the directory path. Omitted tables are empty."""
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


class Run:
    def __init__(self, spark, data_dir: str, query_names: Iterable[str]):
        def collect_query_rows(name: str) -> list[dict]:
            return collect_rows(named_queries()[name](spark, data_dir))

        self.database = connect(data_dir)
        self._results = run_in_parallel(
            {name: partial(collect_query_rows, name) for name in query_names}
        )

    def result(self, name: str) -> list[dict]:
        """Return the query's rows, or re-raise its exception if it failed."""
        return self._results[name].result()

    def relation(self, name: str) -> list[dict]:
        """Return the rows of a shared SQL relation."""
        return run_query(self.database, sql.relation(name))
