"""SparkSession setup for the CLI, temporary config overrides, and concurrent execution of independent steps."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A refresh has more distinct stages than fit in the default codegen cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a call site for every expression doubles the time to build wide query plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Stack of previous values per (session, config key): one entry per active override, with the original value first.
_CONF_OVERRIDES: dict[tuple[SparkSession, str], list[str | None]] = {}
_CONF_OVERRIDES_LOCK = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, the one passed to spark-submit is used."""
    builder = SparkSession.builder.appName("supplymart").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def overridden(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark config value. If threads overlap, the last to exit restores the original."""
    with _CONF_OVERRIDES_LOCK:
        previous_value = spark.conf.get(name, None)
        spark.conf.set(name, value)
        _CONF_OVERRIDES.setdefault((spark, name), []).append(previous_value)
    try:
        yield
    finally:
        with _CONF_OVERRIDES_LOCK:
            previous_value = _CONF_OVERRIDES[spark, name].pop()
            if not _CONF_OVERRIDES[spark, name]:
                del _CONF_OVERRIDES[spark, name]
            if previous_value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, previous_value)


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `func` to a small number of items, one thread per item, so their Spark jobs run concurrently.

    Waits for all calls to finish. If any fail, the first exception in item order is raised.
    """
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
    return [future.result() for future in futures]
