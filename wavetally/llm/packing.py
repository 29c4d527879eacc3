"""Pack tokenized documents into training sequences using first-fit decreasing bin packing (Johnson, 1974)."""

from __future__ import annotations

import math
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavetally.llm.documents import doc_id, text_or_empty
from wavetally.llm.ragged import RaggedArray, concat_ranges
from wavetally.llm.slicing import iter_batch_slices
from wavetally.llm.tokenizing import ID_TYPE, Tokenizer
from wavetally.session import get_shuffle_partitions, ensure_parallelism
from wavetally.tasks import Batches, map_batches

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    sequence_length: int = 2048,
    docs_per_group: int = 8192,
    seed: int = 0,
) -> DataFrame:
    """Split each document's token ids into pieces and assign each piece to a position in a sequence.

    Returns one row per piece with ``doc_id``, its ``start`` in the document, ``length``, the document's ``doc_tokens``,
    the ``ids`` as little-endian unsigned 32-bit integers, ``sequence_id`` and its ``offset`` in that sequence. Pieces
    within a sequence are contiguous.

    Each document ends with ``end_id`` and is split only if it exceeds ``sequence_length``. Pieces are randomly assigned
    to groups, which are packed independently. Spark sorts each group, so a task only tracks the free space of its bins.
    Larger groups need less padding, while smaller groups give more parallelism.

    A null or empty text produces only ``end_id``. Every row is treated as a document, even if its id is null or
    duplicated. Duplicates are assigned independently so that they don't end up adjacent; only in that case does the
    result depend on the partitioning of ``docs``. Pieces of equal length are placed in random order. Other columns are
    ignored.
    """
    if sequence_length < 1 or docs_per_group < 1:
        raise ValueError("sequence_length and docs_per_group must be positive")
    n_rows, n_distinct_ids = docs.select(
        F.count("*"), F.count_distinct("doc_id")
    ).first()
    n_groups = max(1, math.ceil(n_rows / docs_per_group))
    # Serialize token ids with the narrowest dtype that fits, to reduce shuffle size.
    wire_type = np.min_scalar_type(max(tokenizer.n_ids - 1, end_id)).newbyteorder("<")

    texts = ensure_parallelism(docs.select(doc_id(), text_or_empty()))
    salt = F.spark_partition_id() if n_rows > n_distinct_ids else F.lit(0)
    hashed_texts = texts.withColumn(
        "draw", F.xxhash64(F.lit(seed), "doc_id", "text", salt)
    )
    split_documents = partial(
        _split_documents, tokenizer, end_id, sequence_length, wire_type
    )
    pieces = map_batches(
        hashed_texts, split_documents, f"{_PIECE_SCHEMA}, draw long"
    ).withColumn("draw", F.xxhash64("draw", "start"))
    grouped = (
        pieces.withColumn("group", F.pmod("draw", F.lit(n_groups)).cast("int"))
        .repartitionById(get_shuffle_partitions(docs.sparkSession), "group")
        .sortWithinPartitions("group", F.desc("length"), "draw")
    )
    assign_pieces = partial(
        _assign_pieces_to_sequences, sequence_length, n_groups, wire_type
    )
    return map_batches(
        grouped, assign_pieces, f"{_PIECE_SCHEMA}, sequence_id long, offset long"
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Return one row per sequence: padded ``ids``, unpadded ``n_tokens``, and its pieces' doc ids and offsets."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("n_tokens")
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    return sequences.select(
        "sequence_id",
        F.rpad(
            concatenated_ids, F.lit(sequence_length * ID_TYPE.itemsize), padding
        ).alias("ids"),
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


class FirstFit:
    """First-fit bin packer that finds the first bin with enough free space in logarithmic time.

    The bins are the leaves of a tournament tree, in which each internal node stores the maximum free space below it.
    """

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._n_leaves = 1
        self._room = [0, capacity]

    def place(self, size: int) -> tuple[int, int]:
        """Add an item to the first bin it fits in. Return the bin index and the item's offset within the bin."""
        if not 0 <= size <= self._capacity:
            raise ValueError(
                f"An item of size {size} fits no bin of size {self._capacity}"
            )
        if self._room[1] < size:
            self._double()
        free_space, node = self._room, 1
        while node < self._n_leaves:
            node = 2 * node if free_space[2 * node] >= size else 2 * node + 1
        placement = node - self._n_leaves, self._capacity - free_space[node]
        free_space[node] -= size
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
        return placement

    def _double(self) -> None:
        leaves = self._room[self._n_leaves :] + [self._capacity] * self._n_leaves
        self._n_leaves *= 2
        self._room = [0] * self._n_leaves + leaves
        for node in range(self._n_leaves - 1, 0, -1):
            self._room[node] = max(self._room[2 * node], self._room[2 * node + 1])


def _split_documents(
    tokenizer: Tokenizer,
    end_id: int,
    sequence_length: int,
    wire_type: np.dtype,
    batches: Batches,
) -> Batches:
    hash_counts: Counter[int] = Counter()
    for batch in iter_batch_slices(batches):
        documents = tokenizer.encode(batch["text"]).ending_with(end_id)
        n_pieces = -(-documents.lengths // sequence_length)
        doc_indices = np.repeat(np.arange(len(documents)), n_pieces)
        starts = sequence_length * concat_ranges(np.zeros_like(n_pieces), n_pieces)
        pieces = RaggedArray(
            documents.values,
            np.append(documents.offsets[doc_indices] + starts, len(documents.values)),
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts,
                "length": pieces.lengths,
                "doc_tokens": documents.lengths[doc_indices],
                "ids": pieces.to_binary(wire_type),
                "draw": np.array(
                    [
                        _rehash_duplicate(row_hash, hash_counts)
                        for row_hash in batch["draw"].to_pylist()
                    ],
                    np.int64,
                )[doc_indices],
            }
        )


def _rehash_duplicate(row_hash: int, hash_counts: Counter[int]) -> int:
    """Return a distinct hash for each occurrence of a row. The resulting set of hashes is independent of row order."""
    hash_counts[row_hash] += 1
    return xxhash.xxh3_64_intdigest(f"{row_hash} {hash_counts[row_hash]}") >> 1


def _assign_pieces_to_sequences(
    sequence_length: int, n_groups: int, wire_type: np.dtype, batches: Batches
) -> Batches:
    current_group, packer = None, None
    for batch in iter_batch_slices(batches, "ids"):
        placements = []
        for group, length in zip(
            batch["group"].to_pylist(), batch["length"].to_pylist(), strict=True
        ):
            if group != current_group:
                current_group = group
                packer = FirstFit(sequence_length)
            placements.append(packer.place(length))
        bin_indices, offsets = np.array(placements, np.int64).T
        yield pa.record_batch(
            {
                **{
                    name: batch[name]
                    for name in ("doc_id", "start", "length", "doc_tokens")
                },
                "ids": RaggedArray.of_binary(batch["ids"], wire_type).to_binary(
                    ID_TYPE
                ),
                "sequence_id": bin_indices * n_groups + batch["group"].to_numpy(),
                "offset": offsets,
            }
        )
