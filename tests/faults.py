"""Fault injection for simulating a node failure at a specific point in a job."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from starcast.storage import files


@contextmanager
def stop_before_commit(folder: str) -> Iterator[None]:
    """Fail the block at its first commit in ``folder``, after the data files have been written."""
    original_write_text = files.write_text

    def fail_on_commit(spark, path, text=""):
        if path.startswith(f"{folder}/_committed/"):
            raise OSError("stopped for the test")
        original_write_text(spark, path, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(files, "write_text", fail_on_commit)
        yield
