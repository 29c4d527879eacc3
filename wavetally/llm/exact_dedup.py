"""Exact deduplication: keep one document per distinct text."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavetally.bounds import broadcast_if_small
from wavetally.llm.digest_runs import find_duplicate_digests
from wavetally.llm.documents import (
    doc_id,
    filter_by_keys,
    apply_dedup_decisions,
    text_or_empty,
)
from wavetally.session import materialize

_IDENTITY = ["digest", "n_bytes", "checksum"]


class DigestCollisionError(RuntimeError):
    """Raised when two different texts have the same SHA-256 digest, length and checksum."""


@dataclass(frozen=True)
class ExactDedup:
    """Finds exact duplicates using a tree merge of sorted runs of text digests; see ``digest_runs``.

    Texts are duplicates if they are identical after the optional ``normalise`` step. ``keep`` selects whether the row
    with the smallest or largest id in each group is kept. With ``compare_texts``, an extra scan compares the members
    of every group byte for byte, and raises ``DigestCollisionError`` rather than dropping a distinct text.

    Null text is treated as empty. A row with a null id is kept only if its group has no non-null id.
    """

    keep: Literal["smallest", "largest"] = "smallest"
    normalise: Callable[[Column], Column] | None = None
    compare_texts: bool = True
    fan_in: int = 4

    def __post_init__(self) -> None:
        if self.keep not in ("smallest", "largest"):
            raise ValueError(f"keep must be 'smallest' or 'largest', got {self.keep!r}")

    def mark(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

        Rows with the same id and text each count towards ``group_size`` and get the same ``kept`` value.
        """
        return self._verdicts(docs).drop("text_checksum")

    def drop(self, docs: DataFrame) -> DataFrame:
        """Return exactly one row per distinct text, preserving all columns."""
        return apply_dedup_decisions(
            docs, self._verdicts(docs), identity_of(self._text())["checksum"]
        )

    def _text(self) -> Column:
        return (
            F.coalesce(self.normalise(text_or_empty()), F.lit(""))
            if self.normalise
            else text_or_empty()
        )

    def _verdicts(self, docs: DataFrame) -> DataFrame:
        texts = docs.select(doc_id(), self._text().alias("text")).withColumns(
            identity_of(F.col("text"))
        )
        digests = materialize(texts.drop("text"))

        rank = self._rank(F.col("doc_id"))
        duplicate_groups = materialize(
            find_duplicate_digests(
                digests.select(*_IDENTITY, rank.alias("rank")), self.fan_in
            )
        )
        if self.compare_texts:
            _check_digest_collisions(texts, duplicate_groups)

        keep_id = F.coalesce(self._rank(F.col("rank")), "doc_id")
        return digests.join(
            broadcast_if_small(duplicate_groups), _IDENTITY, "left"
        ).select(
            "doc_id",
            keep_id.alias("keep_id"),
            F.coalesce("n_rows", F.lit(1)).alias("group_size"),
            keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
            F.col("checksum").alias("text_checksum"),
        )

    def _rank(self, ids: Column) -> Column:
        """Map ids to ranks so that the id to keep has the lowest rank. The mapping is its own inverse."""
        return ids if self.keep == "smallest" else F.bitwise_not(ids)


def identity_of(text: Column) -> dict[str, Column]:
    """Return the dedup key columns: the text's digest, plus its length and checksum as independent collision checks."""
    return {
        "digest": F.unhex(F.sha2(text, 256)),
        "n_bytes": F.octet_length(text).cast("long"),
        "checksum": F.xxhash64(text),
    }


def _check_digest_collisions(texts: DataFrame, duplicate_groups: DataFrame) -> None:
    """Raise if different texts share a dedup key. Only duplicated texts are shuffled, each once per task."""
    duplicates = filter_by_keys(
        texts, F.col("checksum"), duplicate_groups.select("checksum"), listed=True
    )
    distinct_counts = (
        duplicates.select(*_IDENTITY, "text").distinct().groupBy(*_IDENTITY).count()
    )
    collision = (
        distinct_counts.where("count > 1").select(F.min(F.hex("digest"))).first()[0]
    )
    if collision:
        raise DigestCollisionError(
            f"Different texts share the digest {collision.lower()}"
        )
