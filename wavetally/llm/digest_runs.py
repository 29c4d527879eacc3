"""Duplicate digest detection using a binomial tree merge of sorted runs.

Work is split across *lanes*, logical partitions whose count is a power of two. Each input batch starts as a sorted
run. In each round, lanes whose ids differ only in that round's bits exchange runs, and each lane keeps the digests
that match its id in those bits. Every digest range is thus reduced along a binomial tree with a different root, which
keeps the load balanced across tasks. Duplicate entries are combined at every level, so a text with a billion copies
takes at most one entry per run.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavetally.llm.ragged import RaggedArray, lengths_to_offsets, find_run_starts
from wavetally.session import get_shuffle_partitions
from wavetally.tasks import Batches, map_batches, map_groups

DIGEST_BYTES = 32

# Entries sort as raw bytes: by digest, then by the length and checksum that guard against digest collisions.
_MERGE_UFUNCS = {"rank": np.minimum, "n_rows": np.add, "n_ranks": np.add}
_ENTRY_DTYPE = np.dtype(
    [
        ("digest", "u1", DIGEST_BYTES),
        ("n_bytes", ">i8"),
        ("checksum", ">i8"),
        *((name, "<i8") for name in _MERGE_UFUNCS),
    ]
)
_KEY_DTYPE = np.dtype(
    {
        "names": ["identity"],
        "formats": [f"S{DIGEST_BYTES + 16}"],
        "itemsize": _ENTRY_DTYPE.itemsize,
    }
)
_RUN_SCHEMA = "lane long, run binary"
_GROUP_SCHEMA = (
    "digest binary, n_bytes long, checksum long, rank long, n_rows long, n_ranks long"
)


def find_duplicate_digests(
    df: DataFrame, fan_in: int = 4, entries_per_lane: int = 500_000
) -> DataFrame:
    """Return the entries that occur more than once, with their minimum ``rank`` and their count as ``n_rows``.

    ``df`` must have ``digest``, ``n_bytes``, ``checksum`` and a nullable ``rank``, and is scanned twice. Entries are
    combined only if digest, length and checksum all match. ``fan_in``, a power of two, is the number of lanes that
    exchange runs in one shuffle; 2 gives a plain binomial tree, and larger values do several of its rounds at once.
    """
    if fan_in < 2 or fan_in.bit_count() != 1:
        raise ValueError(f"fan_in must be a power of two, got {fan_in}")
    n_lanes = max(
        2,
        get_shuffle_partitions(df.sparkSession),
        math.ceil(df.count() / entries_per_lane),
    )
    lane_bits = (n_lanes - 1).bit_length()
    round_bits = fan_in.bit_length() - 1
    all_bits = 2**lane_bits - 1
    first_mask, *remaining_masks = [
        (fan_in - 1) << shift & all_bits for shift in range(0, lane_bits, round_bits)
    ]

    with_partition_id = df.withColumn("partition", F.spark_partition_id())
    runs = map_batches(
        with_partition_id,
        partial(_build_leaf_runs, df.rdd.getNumPartitions(), all_bits, first_mask),
        _RUN_SCHEMA,
    )
    for mask in remaining_masks:
        runs = map_groups(
            runs, ["lane"], partial(_merge_and_partition, mask), _RUN_SCHEMA
        )
    groups = map_groups(runs, ["lane"], _merge_at_root, _GROUP_SCHEMA)
    return groups.withColumn("rank", F.when(F.col("n_ranks") > 0, F.col("rank"))).drop(
        "n_ranks"
    )


def merge_runs(runs: Sequence[np.ndarray]) -> np.ndarray:
    """Merge runs into a single sorted run with one entry per (digest, length, checksum) key."""
    entries = np.concatenate(runs, dtype=_ENTRY_DTYPE)
    # NumPy's stable sort is a natural merge sort: it detects presorted runs and only has to merge them.
    entries = entries[np.argsort(entries.view(_KEY_DTYPE)["identity"], kind="stable")]
    starts = find_run_starts(entries.view(_KEY_DTYPE)["identity"])
    merged = entries[starts]
    for name, ufunc in _MERGE_UFUNCS.items():
        merged[name] = ufunc.reduceat(entries[name], starts)
    return merged


def _build_leaf_runs(
    n_partitions: int, all_bits: int, bits: int, batches: Batches
) -> Batches:
    """Build the initial sorted runs. Lanes depend only on partition and entry key, so retries are deterministic."""
    lanes_per_partition = max(1, (all_bits + 1) // max(1, n_partitions))
    for batch in batches:
        entries = np.ones(batch.num_rows, _ENTRY_DTYPE)
        entries["digest"] = RaggedArray.of_binary(batch["digest"]).values.reshape(
            -1, DIGEST_BYTES
        )
        entries["n_bytes"], entries["checksum"] = batch["n_bytes"], batch["checksum"]
        entries["rank"], entries["n_ranks"] = (
            batch["rank"].fill_null(2**63 - 1),
            batch["rank"].is_valid(),
        )
        run = merge_runs([entries])
        lanes = (
            batch["partition"][0].as_py() * lanes_per_partition
            + run["checksum"] % lanes_per_partition
        )
        yield _partition_run(run, lanes & all_bits, bits)


def _partition_run(
    run: np.ndarray, lanes: np.ndarray | int, bits: int
) -> pa.RecordBatch:
    """Partition a run by target lane for one round, preserving the sort order within each part."""
    digest_prefixes = np.ascontiguousarray(run["digest"][:, :8]).view("<i8")[:, 0]
    target_lanes = lanes & ~bits | digest_prefixes & bits
    unique_lanes, sizes = np.unique(target_lanes, return_counts=True)
    parts = RaggedArray(
        run[np.argsort(target_lanes, kind="stable")], lengths_to_offsets(sizes)
    )
    return pa.record_batch({"lane": unique_lanes, "run": parts.to_binary(_ENTRY_DTYPE)})


def _merge_received(received: pa.Table) -> np.ndarray:
    return merge_runs(list(RaggedArray.of_binary(received["run"], _ENTRY_DTYPE)))


def _merge_and_partition(bits: int, received: pa.Table) -> pa.Table:
    return pa.table(
        _partition_run(_merge_received(received), received["lane"][0].as_py(), bits)
    )


def _merge_at_root(received: pa.Table) -> pa.Table:
    run = _merge_received(received)
    run = run[run["n_rows"] > 1]
    digests = RaggedArray(
        run["digest"].ravel(), DIGEST_BYTES * np.arange(len(run) + 1)
    ).to_binary(np.uint8)
    return pa.table(
        {
            "digest": digests,
            **{name: run[name].astype(np.int64) for name in _ENTRY_DTYPE.names[1:]},
        }
    )
