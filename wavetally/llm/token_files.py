"""Parallel reads and writes of a tokenized corpus stored as entropy-coded binary files.

A corpus folder contains ``*.rans`` files (see ``token_format``), a Parquet index of block locations,
and ``header.json``, which is written last. Each task attempt writes to a unique file name, and only committed
attempts are added to the index, so failed or speculative tasks can't corrupt the output.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, chain
from typing import Any
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.typing import DTypeLike
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

from wavetally.bounds import broadcast_if_small
from wavetally.llm.documents import doc_id, text_checksum, text_or_empty
from wavetally.llm.ragged import RaggedArray
from wavetally.llm.rans import FrequencyTable
from wavetally.llm.slicing import iter_batch_slices, iter_slice_bounds
from wavetally.llm.token_format import Block
from wavetally.llm.tokenizing import ID_TYPE, Tokenizer
from wavetally.session import materialize, get_shuffle_partitions
from wavetally.sources import files
from wavetally.tasks import Batches, map_batches

_MIN_DOCS_PER_SHARD = 100
_RAW_BLOCK_SCHEMA = "doc_ids array<long>, offsets binary, ids binary, counts binary"
_BLOCK_SCHEMA = StructType(
    [
        StructField(name, StringType() if name == "file" else LongType())
        for name in (
            "shard",
            "file",
            "offset",
            "n_bytes",
            "start",
            "n_tokens",
            "first_id",
            "last_id",
        )
    ]
)


@dataclass(frozen=True)
class TokenFiles:
    """Reader and writer for a folder of token files, which Spark and PyArrow must be able to access on all executors."""

    spark: SparkSession
    folder: str

    def write(
        self,
        docs: DataFrame,
        tokenizer: Tokenizer,
        end_id: int,
        tokens_per_block: int = 2**21,
    ) -> None:
        """Write each document's token ids, followed by ``end_id``, in ascending ``doc_id`` order.

        Texts are sorted and tokenized once, and the raw blocks are checkpointed while the global frequency table is
        computed. Each task then encodes its blocks into one file.
        Raises ``FileExistsError`` if the folder already contains a complete corpus.

        A null or empty text is stored as just ``end_id``. Null ids sort first, and rows with duplicate ids are all
        kept, ordered by text checksum. Empty input produces a corpus with no token files. Other columns are ignored.
        """
        if files.read_json(self.spark, self._header_path):
            raise FileExistsError(f"{self.folder} already holds token files")
        n_shards = min(
            get_shuffle_partitions(self.spark),
            max(1, math.ceil(docs.count() / _MIN_DOCS_PER_SHARD)),
        )
        sort_keys = ["doc_id", "text_checksum"]
        texts = docs.select(doc_id(), text_checksum(), text_or_empty())
        sorted_texts = texts.repartitionByRange(
            n_shards, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        n_ids = max(tokenizer.n_ids, end_id + 1)
        build_blocks = partial(
            _build_raw_blocks, tokenizer, end_id, n_ids, tokens_per_block
        )
        raw_blocks = materialize(
            map_batches(sorted_texts, build_blocks, _RAW_BLOCK_SCHEMA)
        )

        table = FrequencyTable.from_counts(_count_token_frequencies(raw_blocks, n_ids))
        write_shard = partial(
            _write_shard, files.qualify_path(self.spark, self.folder), n_ids, table
        )
        index_name = f"blocks-{uuid.uuid4().hex}"
        map_batches(
            raw_blocks.drop("counts"), write_shard, _BLOCK_SCHEMA
        ).write.parquet(f"{self.folder}/{index_name}")

        tokens_by_shard = dict(
            self._index(index_name).groupBy("shard").sum("n_tokens").collect()
        )
        header = {
            "tokenizer_digest": tokenizer.version_digest,
            "end_id": end_id,
            "index": index_name,
            "shard_starts": [
                0,
                *accumulate(tokens_by_shard.get(shard, 0) for shard in range(n_shards)),
            ],
            "frequencies": table.frequencies.tolist(),
        }
        files.write_json(self.spark, self._header_path, header)

    def blocks(self) -> DataFrame:
        """Return each block's file location, ``doc_id`` range, ``n_tokens`` and global token offset (``start``)."""
        header = self._header()
        shard_starts = header["shard_starts"]
        shards = self.spark.createDataFrame(
            pa.table(
                {"shard": np.arange(len(shard_starts)), "shard_start": shard_starts}
            )
        )
        block_index = self._index(header["index"]).join(
            broadcast_if_small(shards), "shard"
        )
        return block_index.withColumn(
            "start", F.col("start") + F.col("shard_start")
        ).drop("shard_start")

    def read(self, id_range: tuple[int, int] | None = None) -> DataFrame:
        """Read each document's ``doc_id``, global token offset (``start``), ``n_tokens`` and token ``ids``.

        Token ids are little-endian unsigned 32-bit integers. Given an inclusive ``id_range``, only overlapping blocks
        are read, and decoding starts at the nearest checkpoint. Corrupt data raises ``CorruptDataError``.
        """
        header, blocks = self._header(), self.blocks()
        if id_range:
            blocks = blocks.where(
                (F.col("last_id") >= id_range[0]) & (F.col("first_id") <= id_range[1])
            )
        table = FrequencyTable(np.array(header["frequencies"], np.uint64))
        read_blocks = partial(
            _read_blocks, files.qualify_path(self.spark, self.folder), table, id_range
        )
        n_partitions = max(
            len(header["shard_starts"]) - 1, self.spark.sparkContext.defaultParallelism
        )
        partitioned_blocks = blocks.repartitionByRange(
            n_partitions, "start"
        ).sortWithinPartitions("start")
        return map_batches(
            partitioned_blocks,
            read_blocks,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    @property
    def _header_path(self) -> str:
        return f"{self.folder}/header.json"

    def _header(self) -> dict[str, Any]:
        header = files.read_json(self.spark, self._header_path)
        if header is None:
            raise FileNotFoundError(f"{self.folder} holds no finished token files")
        return header

    def _index(self, name: str) -> DataFrame:
        return self.spark.read.schema(_BLOCK_SCHEMA).parquet(f"{self.folder}/{name}")


def _build_raw_blocks(
    tokenizer: Tokenizer,
    end_id: int,
    n_ids: int,
    tokens_per_block: int,
    batches: Batches,
) -> Batches:
    """Yield one row per block of whole documents, holding about ``tokens_per_block`` token ids and their counts."""

    def build_block(doc_ids: pa.Array, tokens: RaggedArray) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
                "offsets": [_compress_array(tokens.offsets)],
                "ids": [
                    _compress_array(tokens.values.astype(np.min_scalar_type(n_ids)))
                ],
                "counts": [
                    _compress_array(np.bincount(tokens.values, minlength=n_ids))
                ],
            }
        )

    doc_ids, tokens = pa.array([], pa.int64()), RaggedArray.of_lists([], ID_TYPE)
    for batch in iter_batch_slices(batches):
        doc_ids = pa.concat_arrays([doc_ids, batch["doc_id"]])
        tokens = RaggedArray.concat(
            [tokens, tokenizer.encode(batch["text"]).ending_with(end_id)]
        )
        *full_block_bounds, (tail_start, tail_stop) = iter_slice_bounds(
            tokens.lengths, tokens_per_block
        )
        for start, stop in full_block_bounds:
            yield build_block(doc_ids[start:stop], tokens.between(start, stop))
        doc_ids, tokens = doc_ids[tail_start:], tokens.between(tail_start, tail_stop)
    if len(doc_ids):
        yield build_block(doc_ids, tokens)


def _compress_array(values: np.ndarray) -> bytes:
    return zstandard.compress(values.tobytes(), level=1)


def _decompress_array(compressed: pa.Scalar, dtype: DTypeLike = np.int64) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(compressed.as_py()), dtype)


def _count_token_frequencies(raw_blocks: DataFrame, n_ids: int) -> np.ndarray:
    """Count the occurrences of each token id. The data collected to the driver is bounded by the vocabulary size."""

    def sum_partition_counts(batches: Batches) -> Batches:
        subtotals = sum(
            (
                _decompress_array(counts)
                for batch in batches
                for counts in batch["counts"]
            ),
            np.zeros(n_ids, np.int64),
        )
        yield pa.record_batch(
            {"id": np.flatnonzero(subtotals), "n": subtotals[subtotals > 0]}
        )

    totals = (
        map_batches(
            raw_blocks.select("counts"), sum_partition_counts, "id long, n long"
        )
        .groupBy("id")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(n_ids, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _write_shard(
    folder: str, n_ids: int, table: FrequencyTable, batches: Batches
) -> Batches:
    rows = chain.from_iterable(zip(*batch.columns, strict=True) for batch in batches)
    first_row = next(rows, None)
    if first_row is None:
        return
    shard = TaskContext.get().partitionId()
    file_name = f"shard-{shard:06d}-{uuid.uuid4().hex}.rans"
    file_system, path = _resolve_filesystem(folder)
    file_system.create_dir(path)
    index_entries, token_offset = [], 0
    with file_system.open_output_stream(f"{path}/{file_name}") as stream:
        for doc_ids, offsets, token_ids in chain([first_row], rows):
            tokens = RaggedArray(
                _decompress_array(token_ids, np.min_scalar_type(n_ids)),
                _decompress_array(offsets),
            )
            block_bytes, id_range = Block.encode(
                doc_ids.values, tokens, table
            ).to_bytes(), pc.min_max(doc_ids.values)
            index_entries.append(
                {
                    "shard": shard,
                    "file": file_name,
                    "offset": stream.tell(),
                    "n_bytes": len(block_bytes),
                }
                | {"start": token_offset, "n_tokens": len(tokens.values)}
                | {
                    "first_id": id_range["min"].as_py(),
                    "last_id": id_range["max"].as_py(),
                }
            )
            stream.write(block_bytes)
            token_offset += len(tokens.values)
    yield pa.RecordBatch.from_pylist(index_entries, to_arrow_schema(_BLOCK_SCHEMA))


def _read_blocks(
    folder: str,
    table: FrequencyTable,
    id_range: tuple[int, int] | None,
    batches: Batches,
) -> Batches:
    file_system, path = _resolve_filesystem(folder)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with file_system.open_input_file(f"{path}/{entry['file']}") as file:
            block = Block.from_bytes(file.read_at(entry["n_bytes"], entry["offset"]))
        doc_ids = block.doc_ids
        start = 0
        stop = len(block.documents)
        if id_range:
            non_null_ids = doc_ids.drop_null().to_numpy()
            start = doc_ids.null_count + int(np.searchsorted(non_null_ids, id_range[0]))
            stop = max(
                start,
                doc_ids.null_count
                + int(np.searchsorted(non_null_ids, id_range[1], "right")),
            )
        tokens = block.decode(table, start, stop)
        yield pa.record_batch(
            {
                "doc_id": doc_ids[start:stop],
                "start": entry["start"] + block.offsets[start:stop],
                "n_tokens": tokens.lengths,
                "ids": tokens.to_binary(ID_TYPE),
            }
        )


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    return FileSystem.from_uri(quote(folder, safe=":/@").replace("s3a://", "s3://", 1))
