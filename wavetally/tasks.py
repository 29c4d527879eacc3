"""Helpers for running the library's NumPy code inside Spark tasks."""

from __future__ import annotations

import ctypes
import io
import sys
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wavetally.session import Result, new_scratch_path
from wavetally.sources import files

Batches = Iterator[pa.RecordBatch]
Schema = StructType | str

_contexts_with_package: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_cache_clearers: list[Callable[[], None]] = []
_latest_step: uuid.UUID | None = None


def ship_package(spark: SparkSession) -> None:
    """Make the library importable on the executors, including those that join later."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    # If the package was imported from an archive, ``--py-files`` has already distributed it to the executors.
    if sc in _contexts_with_package or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source_file in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    zip_path = f"{new_scratch_path(spark, package_dir.name)}.zip"
    files.write_bytes(spark, zip_path, zip_buffer.getvalue())
    sc.addPyFile(files.qualify_path(spark, zip_path))
    _contexts_with_package.add(sc)


def map_batches(
    df: DataFrame, function: Callable[[Batches], Batches], schema: Schema
) -> DataFrame:
    """Apply ``function`` with ``mapInArrow``, shipping the library to the executors first."""
    ship_package(df.sparkSession)
    step_id = uuid.uuid4()

    def process_partition(batches: Batches) -> Batches:
        enter_step(step_id)
        yield from function(batches)
        _release_free_memory()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    group_keys: list[str],
    function: Callable[[pa.Table], pa.Table],
    schema: Schema,
) -> DataFrame:
    """Apply ``function`` to each group with ``applyInArrow``, shipping the library to the executors first.

    The caller is responsible for limiting group size.
    """
    ship_package(df.sparkSession)
    step_id = uuid.uuid4()

    def process_group(group: pa.Table) -> pa.Table:
        enter_step(step_id)
        return function(group)

    return df.groupBy(*group_keys).applyInArrow(process_group, schema)


def step_cache(function: Callable[..., Result]) -> Callable[..., Result]:
    """Cache a function's most recent result across tasks until the worker starts a different step."""
    cached_function = lru_cache(maxsize=1)(function)
    _cache_clearers.append(cached_function.cache_clear)
    return cached_function


def enter_step(step_id: uuid.UUID) -> None:
    """Set the worker's current step, clearing step caches and releasing unused memory if the step changed."""
    global _latest_step
    if step_id != _latest_step:
        _latest_step = step_id
        for clear_cache in _cache_clearers:
            clear_cache()
        _release_free_memory()


def _release_free_memory() -> None:
    """Return unused Arrow and C heap memory to the operating system.

    Python workers are reused across tasks, so their allocators would otherwise retain one stage's peak
    memory while the next stage allocates more.
    """
    pa.default_memory_pool().release_unused()
    # NumPy and the tokenizers allocate on the C heap, which can only be trimmed with glibc's ``malloc_trim``.
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))
