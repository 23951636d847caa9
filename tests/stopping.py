"""Simulate a job failure after data files are written but before they are committed."""

from contextlib import contextmanager
from unittest.mock import patch

from rankshelf.sources.table import Table


class Stopped(Exception):
    pass


@contextmanager
def stop_before_commit(table_name: str):
    original_publish = Table._publish

    def publish_or_stop(table, manifest):
        if table.path.endswith(f"/{table_name}") and manifest.version > 0:
            raise Stopped(table_name)
        original_publish(table, manifest)

    with patch.object(Table, "_publish", publish_or_stop):
        yield
