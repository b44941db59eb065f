"""Fault injection for interrupting a job at a specific write."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from clickmart.sources.folders import Folder


@contextmanager
def stopped_at(table: str, tag: str = "", after_marker: bool = False) -> Iterator[None]:
    """Inject and expect a failure once `table`'s data files are written, just before or after the commit marker."""
    original_make_marker = Folder.make_marker

    def make_marker_or_fail(folder: Folder, name: str) -> None:
        is_target = folder.path.endswith(f"/{table}") and tag in name
        if after_marker or not is_target:
            original_make_marker(folder, name)
        if is_target:
            raise InterruptedError("stopped by the test")

    with patch.object(Folder, "make_marker", make_marker_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
