"""Fault injection: crash jobs after data is written but before it is committed."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest import mock

from feedflow.jobs import subscribers
from feedflow.storage import files
from feedflow.storage.shared_files import write_named_files

_CRASH_MESSAGE = "made-up crash before a commit"
_lock = threading.Lock()
_crashed_tables_by_folder: dict[str, set[str]] = {}
_original_create_marker = files.create_marker


def _crash_on_first_commit(table_path: str) -> None:
    with _lock:
        for folder, crashed_tables in _crashed_tables_by_folder.items():
            if table_path.startswith(folder) and table_path not in crashed_tables:
                crashed_tables.add(table_path)
                raise OSError(_CRASH_MESSAGE)


def _create_marker_or_crash(spark, path: str) -> None:
    _crash_on_first_commit(path.partition("/_commits/")[0])
    _original_create_marker(spark, path)


def _write_files_or_crash(parts, folder: str) -> None:
    write_named_files(parts.where("hash(name) % 2 = 0"), folder)
    _crash_on_first_commit(folder)
    write_named_files(parts.where("hash(name) % 2 != 0"), folder)


@contextmanager
def crashes_possible() -> Iterator[None]:
    with (
        mock.patch.object(files, "create_marker", _create_marker_or_crash),
        mock.patch.object(subscribers, "write_named_files", _write_files_or_crash),
    ):
        yield


def crash_once(folder: str, job: Callable[[], object]) -> bool:
    """Run ``job``, failing each table's first commit under ``folder``. Return True on a crash."""
    with _lock:
        _crashed_tables_by_folder.setdefault(folder, set())
    try:
        job()
    except Exception as error:
        if _CRASH_MESSAGE not in str(error):
            raise
        return True
    return False


def run_with_crash_recovery(folder: str, job: Callable[[], object]) -> int:
    """Retry ``job`` until it succeeds, crashing once per table it writes under ``folder``."""
    crash_count = 0
    while crash_once(folder, job):
        crash_count += 1
    with _lock:
        del _crashed_tables_by_folder[folder]
    return crash_count
