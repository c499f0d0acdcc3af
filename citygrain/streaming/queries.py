"""Start and await streaming queries."""

import signal
import threading
import time
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from citygrain.sources.warehouse import CHECKPOINTS, Warehouse


def start(
    writer: DataStreamWriter, warehouse: Warehouse, name: str, every_s: float | None
) -> StreamingQuery:
    """Start a query that resumes from its checkpoint in the warehouse.

    The query processes new files every ``every_s`` seconds until stopped. If ``every_s`` is None,
    it processes all available data and terminates.
    """
    writer = writer.option("checkpointLocation", warehouse.path(CHECKPOINTS, name))
    if every_s is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=f"{every_s} seconds").start()


def await_all(
    queries: Iterable[StreamingQuery],
    stop_event: threading.Event | None = None,
    maintenance_fn: Callable[[], object] | None = None,
    maintenance_interval_s: float = 0.0,
) -> None:
    """Wait until all queries terminate, one fails or ``stop_event`` is set, then stop them all.

    If ``queries`` is a generator that starts them, cleanup also runs when one fails to start. While
    they run, the optional ``maintenance_fn`` is called every ``maintenance_interval_s`` seconds.
    """
    started: list[StreamingQuery] = []
    try:
        started.extend(queries)
        running, next_maintenance_at = (
            started,
            time.monotonic() + maintenance_interval_s,
        )
        while running and not (stop_event and stop_event.is_set()):
            running = [query for query in running if not query.awaitTermination(0.25)]
            if maintenance_fn and time.monotonic() >= next_maintenance_at:
                maintenance_fn()
                next_maintenance_at = time.monotonic() + maintenance_interval_s
    finally:
        for query in started:
            query.stop()


@contextmanager
def stop_on_signal() -> Iterator[threading.Event]:
    """Yield an event that is set on SIGINT (Ctrl-C) or SIGTERM. Must be used on the main thread.

    PySpark's own signal handler calls into the JVM, which breaks the call that is awaiting a query.
    """
    stop_event = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield stop_event
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
