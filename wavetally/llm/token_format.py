"""Binary format of a token file: a sequence of independently decodable blocks of whole documents.

All numbers are little-endian. Each block contains, in order:

    header        magic bytes "RANS", format version, and lane, document, checkpoint and word counts
    documents     one record per document: id validity flag, id and token count
    checkpoints   see ``rans.checkpoint_dtype``
    words         the rANS-encoded tokens
    checksum      CRC-32 of all preceding sections

All blocks share one frequency table, which is stored in the folder's ``header.json``.
"""

from __future__ import annotations

import struct
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wavetally.llm import rans
from wavetally.llm.ragged import RaggedArray, lengths_to_offsets

_MAGIC, _VERSION = b"RANS", 1
_HEADER_STRUCT = struct.Struct("<4sHHQQQ")
_CHECKSUM_STRUCT = struct.Struct("<I")
_DOCUMENT_DTYPE = np.dtype([("has_id", "?"), ("doc_id", "<i8"), ("n_tokens", "<u4")])


@dataclass(frozen=True)
class Block:
    """A block's document index and encoded tokens."""

    documents: np.ndarray
    coded: rans.EncodedBlock

    @classmethod
    def encode(
        cls, doc_ids: pa.Array, tokens: RaggedArray, table: rans.FrequencyTable
    ) -> Block:
        """Encode the documents' tokens as a single symbol stream."""
        documents = np.zeros(len(tokens), _DOCUMENT_DTYPE)
        documents["has_id"] = doc_ids.is_valid().to_numpy(zero_copy_only=False)
        documents["doc_id"] = doc_ids.fill_null(0).to_numpy()
        documents["n_tokens"] = tokens.lengths
        return cls(documents, rans.encode(tokens.values, table))

    @property
    def doc_ids(self) -> pa.Array:
        """The document ids, in storage order."""
        return pa.array(self.documents["doc_id"].copy(), mask=~self.documents["has_id"])

    @property
    def offsets(self) -> np.ndarray:
        """The token offset of each document within the block, followed by the total token count."""
        return lengths_to_offsets(self.documents["n_tokens"])

    def decode(
        self, table: rans.FrequencyTable, start: int = 0, stop: int | None = None
    ) -> RaggedArray:
        """Decode the tokens of the documents from index ``start`` (inclusive) to ``stop`` (exclusive)."""
        offsets = self.offsets[start : None if stop is None else stop + 1]
        return RaggedArray(
            rans.decode(self.coded, table, int(offsets[0]), int(offsets[-1])),
            offsets - offsets[0],
        )

    def to_bytes(self) -> bytes:
        """Serialize the block to its on-disk format."""
        sections = self.documents, self.coded.checkpoints, self.coded.words
        header = _HEADER_STRUCT.pack(
            _MAGIC, _VERSION, self.coded.n_lanes, *map(len, sections)
        )
        payload = b"".join([header, *(section.tobytes() for section in sections)])
        return payload + _CHECKSUM_STRUCT.pack(zlib.crc32(payload))

    @classmethod
    def from_bytes(cls, data: bytes) -> Block:
        """Deserialize a block, validating its checksum, magic bytes and format version."""
        if (
            _CHECKSUM_STRUCT.pack(
                zlib.crc32(memoryview(data)[: -_CHECKSUM_STRUCT.size])
            )
            != data[-_CHECKSUM_STRUCT.size :]
        ):
            raise rans.CorruptDataError("A block doesn't match its checksum")
        magic, version, n_lanes, *lengths = _HEADER_STRUCT.unpack_from(data)
        if (magic, version) != (_MAGIC, _VERSION):
            raise rans.CorruptDataError(
                f"Unknown block format {magic!r}, version {version}"
            )
        sections, offset = [], _HEADER_STRUCT.size
        for dtype, length in zip(
            (_DOCUMENT_DTYPE, rans.checkpoint_dtype(n_lanes), rans.WORD_TYPE),
            lengths,
            strict=True,
        ):
            sections.append(np.frombuffer(data, dtype, length, offset).copy())
            offset += sections[-1].nbytes
        documents, checkpoints, words = sections
        return cls(
            documents,
            rans.EncodedBlock(int(documents["n_tokens"].sum()), checkpoints, words),
        )
