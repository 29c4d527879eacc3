"""Tests for running Python code inside Spark tasks."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa

from wavetally.tasks import map_batches


def test_map_batches_releases_freed_memory_to_os(spark, monkeypatch):
    def get_rss_mb():
        return (
            int(
                Path("/proc/self/status")
                .read_text()
                .partition("RssAnon:")[2]
                .split()[0]
            )
            / 1024
        )

    def fragment_heap(batches):
        # Retain every 100th block so that fragmentation prevents the heap from shrinking automatically.
        blocks = [b"x" * size for size in [50_000] * 4000]
        retained_blocks.extend(blocks[99::100])
        yield pa.record_batch({"megabytes": [get_rss_mb()]})

    retained_blocks, df = [], spark.range(1)
    monkeypatch.setattr(
        type(df), "mapInArrow", lambda _, func, schema: list(func(iter([])))
    )
    [peak_rss_batch] = map_batches(df, fragment_heap, "megabytes double")
    assert get_rss_mb() < peak_rss_batch["megabytes"][0].as_py() - 150
