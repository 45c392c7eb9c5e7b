"""Fault injection helpers that crash a job between writes or make files unreadable."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from quotemill.folders import Folder

MAX_CRASHES = 16


def run_with_injected_crashes(job: Callable[[], object]) -> tuple[object, int]:
    """Retry `job` until it succeeds, injecting a crash just before its first commit to each table.

    Returns the job's result and the number of injected crashes.
    """
    crashed_paths = set()
    original_rename = Folder.rename

    def rename_or_crash(folder: Folder, old: str, new: str) -> None:
        if new.startswith("commit=") and folder.path not in crashed_paths:
            crashed_paths.add(folder.path)
            raise InterruptedError("stopped by the test")
        original_rename(folder, old, new)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "rename", rename_or_crash)
        for n_crashes in range(MAX_CRASHES):
            try:
                return job(), n_crashes
            except Exception as error:
                if "stopped by the test" not in str(error):
                    raise
    raise AssertionError(f"the job did not end after {MAX_CRASHES} stops")


@contextmanager
def unreadable(paths: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt the given files so that any job that reads them fails."""
    original_contents = {path: path.read_bytes() for path in paths}
    assert original_contents
    for path, content in original_contents.items():
        path.write_bytes(b"?" * len(content))
    try:
        yield
    finally:
        for path, content in original_contents.items():
            path.write_bytes(content)
