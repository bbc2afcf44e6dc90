"""Fault injection helpers that fail a job just before it commits a table change."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

import pytest

from tillbook.sources.files import Folder
from tillbook.sources.warehouse import Warehouse

_original_add_json = Folder.add_json
_unreachable: set[str] = set()


def add_json_unless_unreachable(folder: Folder, name: str, content: Any) -> None:
    """Replace `Folder.add_json` in all tests, raising if the folder is marked unreachable."""
    if folder.path in _unreachable:
        raise OSError("made-up outage")
    _original_add_json(folder, name, content)


@contextmanager
def stopped_before_commit(warehouse: Warehouse, table_name: str) -> Iterator[None]:
    """Expect the block to fail after writing the table's files but before committing them."""
    commits_path = warehouse.path(f"_work/{table_name}/commits")
    _unreachable.add(commits_path)
    try:
        with pytest.raises(Exception, match="made-up outage"):
            yield
    finally:
        _unreachable.remove(commits_path)
