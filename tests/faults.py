"""Fault injection helpers that simulate a node failure at a specific point in a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from tillhouse.storage.folders import Folder


class SimulatedCrash(BaseException):
    """An injected crash. Extends BaseException so a job's `except Exception` handlers cannot catch it."""


@contextmanager
def stop_before_commit(
    table: str, error: type[BaseException] = SimulatedCrash
) -> Iterator[None]:
    """Make writes to `table` raise `error` after writing their data files but before committing."""
    original_publish = Folder.publish_text

    def publish_with_fault(folder: Folder, name: str, text: str) -> None:
        if name.startswith(table.replace(".", "/") + "/"):
            raise error("made-up fault")
        original_publish(folder, name, text)

    with patch.object(Folder, "publish_text", publish_with_fault):
        yield
