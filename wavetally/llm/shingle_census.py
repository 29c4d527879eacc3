"""Summarise each document's shingle set and count its private shingles, i.e. those that occur in no other set.

Most shingles in a corpus are private. Counting them needs only a four-byte key per shingle and identifies the few
documents that can have a near-duplicate, so that only their full sets need to be shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wavetally.llm.ragged import RaggedArray, lengths_to_offsets, find_run_starts
from wavetally.llm.slicing import iter_batch_slices
from wavetally.llm.words import compute_shingle_sets
from wavetally.session import materialize, get_shuffle_partitions, ensure_parallelism
from wavetally.tasks import Batches, map_batches, map_groups

_TEXT_BYTES_PER_BUCKET = 12 * 1024 * 1024
_SHINGLES_PER_MESSAGE = 2_000_000
# Keys are split into this many partitions and sorted one partition at a time to keep intermediate arrays small.
_KEY_PARTS = 16
# Sentinel owner for a key that is already known to occur in multiple sets.
_MULTIPLE_OWNERS = 0

# Document rows go through the same shuffles as the keys, so that each text is shingled only once. Each row type
# populates its own columns and leaves the rest null.
_DOCUMENT_FIELDS = {
    "doc_id": pa.int64(),
    "text_checksum": pa.int64(),
    "set_digest": pa.binary(),
    "size": pa.int64(),
}
_MESSAGE_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        **_DOCUMENT_FIELDS,
        "owner": pa.int64(),
        "numbers": pa.binary(),
        "owners": pa.binary(),
    }
)
_COUNTS_SCHEMA = pa.schema(
    {**_DOCUMENT_FIELDS, "owner": pa.int64(), "n_private": pa.int64()}
)


def compute_shingle_stats(texts: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
    """Return per-document and per-set statistics for a DataFrame of ``doc_id``, ``text_checksum`` and ``text``.

    The first result has ``doc_id``, ``text_checksum``, ``set_digest`` and ``size`` for each document. The second has
    ``set_digest``, ``size``, ``first`` (the first document's sort key), ``n_docs`` and ``n_private`` for each distinct
    shingle set. ``n_private`` is a lower bound, since hash collisions can only reduce it.
    """
    n_bytes = (
        texts.select(F.sum(F.octet_length("text") + F.lit(64).cast("long"))).first()[0]
        or 0
    )
    n_buckets = max(
        get_shuffle_partitions(texts.sparkSession),
        math.ceil(n_bytes / _TEXT_BYTES_PER_BUCKET),
    )
    messages = map_batches(
        ensure_parallelism(texts),
        partial(_emit_shingles, width, n_buckets),
        from_arrow_schema(_MESSAGE_SCHEMA),
    )
    partial_counts = map_groups(
        messages, ["bucket"], partial(_count_private_keys, n_buckets), messages.schema
    )
    counts = materialize(
        map_groups(
            partial_counts,
            ["bucket"],
            _sum_private_counts,
            from_arrow_schema(_COUNTS_SCHEMA),
        )
    )

    documents = counts.where("set_digest is not null")
    sets = documents.groupBy("owner", "set_digest", "size").agg(
        F.min(document_sort_key()).alias("first"), F.count("*").alias("n_docs")
    )
    # The owner id is derived from half of the set digest. If two sets collide on it, both get a private count of 0.
    private_counts = counts.groupBy("owner").agg(
        F.when(F.min("set_digest") == F.max("set_digest"), F.sum("n_private")).alias(
            "n_private"
        )
    )
    return documents.select(*_DOCUMENT_FIELDS), sets.join(private_counts, "owner").drop(
        "owner"
    ).fillna(0, "n_private")


def document_sort_key() -> Column:
    """Return a key that identifies a document and sorts by id, with nulls last and ties broken by text checksum."""
    return F.struct(
        F.col("doc_id").isNull().alias("lacks_id"), "doc_id", "text_checksum"
    )


def compute_set_digests(sets: RaggedArray) -> pa.Array:
    """Compute a 128-bit digest of each sorted set."""
    return pa.array([xxhash.xxh3_128_digest(members) for members in sets], pa.binary())


def _emit_shingles(width: int, n_buckets: int, batches: Batches) -> Batches:
    buffer: list[tuple[RaggedArray, np.ndarray]] = []
    for batch in iter_batch_slices(batches):
        sets = compute_shingle_sets(batch["text"], width)
        digests = compute_set_digests(sets)
        owners = RaggedArray.of_binary(digests, np.int64).values[::2] | 1
        yield _make_null_filled_batch(
            _MESSAGE_SCHEMA,
            bucket=(
                batch["doc_id"].fill_null(0).to_numpy()
                ^ batch["text_checksum"].to_numpy()
            )
            % n_buckets,
            doc_id=batch["doc_id"],
            text_checksum=batch["text_checksum"],
            set_digest=digests,
            size=sets.lengths,
            owner=owners,
        )
        buffer.append((sets, owners))
        if sum(len(shingles.values) for shingles, _ in buffer) >= _SHINGLES_PER_MESSAGE:
            yield from _build_messages(buffer, n_buckets)
    yield from _build_messages(buffer, n_buckets)


def _build_messages(
    buffer: list[tuple[RaggedArray, np.ndarray]], n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Flush the buffer, deduplicating keys across its documents so that each is emitted once."""
    if not buffer:
        return
    shingles = np.concatenate([sets.values for sets, _ in buffer])
    sizes, owners = map(
        np.concatenate,
        zip(*((sets.lengths, owner_ids) for sets, owner_ids in buffer), strict=True),
    )
    buffer.clear()
    owners = np.repeat(owners, sizes)
    is_first, is_shared = _distinct_key_masks(shingles, owners)
    owners[is_shared] = _MULTIPLE_OWNERS
    # Preserve document order: it produces runs of equal owners, which compress very well.
    owners = owners[is_first]
    shingles = shingles[is_first]
    buckets = (shingles >> 32).astype(np.int32) % n_buckets
    shingles = shingles.astype(np.int32)
    yield _pack_by_bucket(buckets, shingles, owners)


def _pack_by_bucket(
    buckets: np.ndarray, values: np.ndarray, owners: np.ndarray
) -> pa.RecordBatch:
    """Return one row per bucket, with its values and owners packed into the ``numbers`` and ``owners`` columns."""
    sizes = np.bincount(buckets)
    order = np.argsort(buckets.astype(np.min_scalar_type(len(sizes))), kind="stable")
    offsets = lengths_to_offsets(sizes[sizes > 0])
    return _make_null_filled_batch(
        _MESSAGE_SCHEMA,
        bucket=np.flatnonzero(sizes),
        numbers=RaggedArray(values[order], offsets).to_binary(np.int32),
        owners=RaggedArray(owners[order], offsets).to_binary(np.int64),
    )


def _distinct_key_masks(
    keys: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: one occurrence of each distinct key, and the subset of those whose key has multiple owners."""
    is_first, is_shared = np.zeros((2, len(keys)), bool)
    partition_ids = keys.astype(np.uint8) % _KEY_PARTS
    for partition_id in range(_KEY_PARTS):
        order = np.flatnonzero(partition_ids == partition_id)
        order = order[np.argsort(keys[order])]
        sorted_keys = keys[order]
        sorted_owners = owners[order]
        starts = find_run_starts(sorted_keys)
        shared_idx = np.flatnonzero(
            (sorted_keys[1:] == sorted_keys[:-1])
            & (sorted_owners[1:] != sorted_owners[:-1])
        )
        is_first[order[starts]] = True
        is_shared[order[starts[np.searchsorted(starts, shared_idx, "right") - 1]]] = (
            True
        )
    return is_first, is_shared


def _unpack_bucket(received: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Split a bucket into its document rows and the unpacked values and owners of its remaining rows."""
    values = RaggedArray.of_binary(received["numbers"].drop_null(), np.int32).values
    owners = RaggedArray.of_binary(received["owners"].drop_null(), np.int64).values
    return (
        received.filter(received["owner"].is_valid()).cast(_MESSAGE_SCHEMA),
        values,
        owners,
    )


def _count_private_keys(n_buckets: int, received: pa.Table) -> pa.Table:
    """Count private keys per owner in one bucket, and re-bucket the partial counts by owner."""
    documents, keys, owners = _unpack_bucket(received)
    is_first, is_shared = _distinct_key_masks(keys, owners)
    owners = owners[is_first & ~is_shared & (owners != _MULTIPLE_OWNERS)]
    owners, counts = np.unique(owners, return_counts=True)
    return pa.concat_tables(
        [
            documents,
            pa.table(_pack_by_bucket((owners >> 1) % n_buckets, counts, owners)),
        ]
    )


def _sum_private_counts(received: pa.Table) -> pa.Table:
    documents, counts, owners = _unpack_bucket(received)
    owners, inverse = np.unique(owners, return_inverse=True)
    totals = _make_null_filled_batch(
        _COUNTS_SCHEMA,
        owner=owners,
        n_private=np.bincount(inverse, counts).astype(np.int64),
    )
    document_columns = {
        name: documents[name].combine_chunks() for name in (*_DOCUMENT_FIELDS, "owner")
    }
    return pa.Table.from_batches(
        [_make_null_filled_batch(_COUNTS_SCHEMA, **document_columns), totals]
    )


def _make_null_filled_batch(
    schema: pa.Schema, **columns: pa.Array | np.ndarray
) -> pa.RecordBatch:
    n_rows = len(next(iter(columns.values())))
    return pa.record_batch(
        [columns.get(field.name, pa.nulls(n_rows, field.type)) for field in schema],
        schema=schema,
    )
