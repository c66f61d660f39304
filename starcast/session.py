"""Spark session setup, temporary config overrides and concurrent job submission."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 6

# These settings only affect performance. Results do not depend on them or on the session time zone.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Active config overrides: (session, config key) -> (reference count, original value).
_held: dict[tuple[SparkSession, str], tuple[int, str | None]] = {}
_held_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session configured with ``SESSION_DEFAULTS``. If ``master`` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("starcast").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def holding(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a config until its last caller exits. Other threads see it, so it must only affect performance."""
    with _held_lock:
        ref_count, original_value = _held.get(
            (spark, key), (0, spark.conf.get(key, None))
        )
        spark.conf.set(key, value)
        _held[spark, key] = ref_count + 1, original_value
    try:
        yield
    finally:
        with _held_lock:
            ref_count, original_value = _held.pop((spark, key))
            if ref_count > 1:
                _held[spark, key] = ref_count - 1, original_value
            elif original_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original_value)


def run_in_parallel[T, R](
    spark: SparkSession, func: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Apply ``func`` to each item, submitting the independent Spark jobs concurrently."""
    items = list(items)
    if len(items) < 2:
        return [func(item) for item in items]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Wrapping per item gives every thread its own copy of the caller's job group, tags and context.
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
