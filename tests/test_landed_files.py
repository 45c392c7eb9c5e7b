"""Tests for listing and reading landed files on executors. All names and contents are synthetic."""

import threading
import time

from quotemill.sinks.files import map_files
from tests.comparison import tuples


def test_map_files_runs_slow_io_concurrently():
    def simulate_slow_io(n: int) -> tuple[int, int]:
        time.sleep(0.03)
        return n, threading.get_ident()

    numbers, thread_ids = zip(*map_files(simulate_slow_io, range(20)))
    assert list(numbers) == list(range(20)) and len(set(thread_ids)) > 2
