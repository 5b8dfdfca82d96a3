"""Fault injection helpers: fail a job between writing and publishing a table's files, or corrupt existing files."""

from __future__ import annotations

from contextlib import contextmanager
from pathlib import Path

import pytest

from candlewick.sources.filesystem import Folder


@contextmanager
def stopping_at(table_name: str):
    """Inject a failure when a new version of the table is published, and assert that the block raises it."""
    original_publish = Folder.publish_text

    def publish_or_fail(folder, name, text):
        if folder.path.removesuffix("/versions").endswith(f"/{table_name}"):
            raise OSError("stopped by the test")
        original_publish(folder, name, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Folder, "publish_text", publish_or_fail)
        yield


@contextmanager
def unreadable(root: str, table: str, partition: int | str):
    """Temporarily corrupt a partition's files so that any job reading them fails."""
    original_contents = {
        path: path.read_bytes()
        for path in Path(root).glob(f"{table}/data/*/period={partition}/*.parquet")
    }
    assert original_contents
    for path in original_contents:
        path.write_bytes(b"not Parquet")
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)
