"""Distribute network calls across tasks and run them concurrently, so a slow peer blocks no other.

A *lane* is a sequence of calls to one peer, executed serially by a single task.
"""

import heapq
import time
from collections import deque
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from itertools import count
from queue import Empty, SimpleQueue
from threading import Event, Thread
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Maximum number of pending calls per task.
LOOKAHEAD = 10_000
# Read-ahead also stops once the rows of pending calls reach this many bytes.
LOOKAHEAD_BYTES = 4 << 20
_UNPACK_BATCH_ROWS = 128


class DeferredCall(NamedTuple):
    """Returned instead of a result to schedule `call` after a delay."""

    seconds: float
    call: Callable[[], Any]


def partition_by_lane(
    df: DataFrame, n_tasks: int, lane: Sequence[str], order_col: str
) -> DataFrame:
    """Repartition by lane and interleave lanes round-robin, keeping each sorted by `order_col`.

    This puts the backlog of a long, slow lane last, so it does not fill the `LOOKAHEAD` buffer
    before the short lanes have been read.
    """
    lane_position = F.row_number().over(Window.partitionBy(*lane).orderBy(order_col))
    partitioned = df.repartition(n_tasks, *lane).withColumn("_turn", lane_position)
    return partitioned.sortWithinPartitions("_turn").drop("_turn")


def iter_rows_with_size(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, int]]:
    """Yield each row with its approximate size in bytes, converting one small chunk at a time."""
    for batch in batches:
        for start in range(0, len(batch), _UNPACK_BATCH_ROWS):
            chunk = batch.slice(start, _UNPACK_BATCH_ROWS)
            n_bytes = chunk.nbytes // len(chunk)
            for row in chunk.to_pylist():
                yield row, n_bytes


def run_in_lanes(calls: Iterable[tuple], n_threads: int) -> Iterator:
    """Execute (lane, call) or (lane, call, n_bytes) tuples and yield results as they complete.

    Calls within a lane run serially, in input order. A deferred call blocks neither its lane nor a
    thread while it waits.
    """
    if n_threads < 1:
        raise ValueError("calls need at least one thread")
    calls, tiebreaker = iter(calls), count()
    lane_queues = {}
    deferred = []
    completed = SimpleQueue()
    n_pending = 0
    pending_bytes = 0
    # Use plain queues, because the overhead of a future would exceed the cost of a fast call.
    ready = SimpleQueue()
    threads = []
    shutdown = Event()

    def run_worker() -> None:
        for lane, call in iter(ready.get, None):
            if shutdown.is_set():
                return
            try:
                completed.put((lane, call(), None))
            except BaseException as error:
                completed.put((lane, None, error))

    def submit_next(lane: Hashable) -> None:
        call, _ = lane_queues[lane][0]
        ready.put((lane, call))
        if len(threads) < min(n_threads, len(lane_queues)):
            threads.append(Thread(target=run_worker, daemon=True))
            threads[-1].start()

    def enqueue(lane: Hashable, call: Callable[[], Any], n_bytes: int = 0) -> None:
        lane_queues.setdefault(lane, deque()).append((call, n_bytes))
        if len(lane_queues[lane]) == 1:
            submit_next(lane)

    try:
        while True:
            while (
                n_pending < LOOKAHEAD
                and pending_bytes < LOOKAHEAD_BYTES
                and (entry := next(calls, ()))
            ):
                enqueue(*entry)
                n_pending += 1
                pending_bytes += sum(entry[2:])
            if not n_pending:
                return
            now = time.monotonic()
            while deferred and deferred[0][0] <= now:
                enqueue(*heapq.heappop(deferred)[2:])
            try:
                lane, result, error = completed.get(
                    timeout=deferred[0][0] - now if deferred else None
                )
            except Empty:
                continue
            if error is not None:
                raise error
            _, n_bytes = lane_queues[lane].popleft()
            if lane_queues[lane]:
                submit_next(lane)
            else:
                del lane_queues[lane]
            if isinstance(result, DeferredCall):
                due_at = time.monotonic() + result.seconds
                heapq.heappush(
                    deferred, (due_at, next(tiebreaker), lane, result.call, n_bytes)
                )
            else:
                n_pending -= 1
                pending_bytes -= n_bytes
                yield result
    finally:
        shutdown.set()
        for _ in threads:
            ready.put(None)
        for thread in threads:
            thread.join()
