"""Input schema and shared helpers for operators on document tables.

A document table has an integer ``doc_id`` and a string ``text``. Null text is treated as empty, and invalid UTF-8
bytes are replaced with U+FFFD wherever text is decoded. Ids are expected to be unique, but every operator accepts null
and duplicate ids and documents how it handles them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavetally.bounds import broadcast_if_small
from wavetally.session import materialize


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty(column: str = "text") -> Column:
    """Return the column cast to string, with nulls replaced by empty strings."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).alias(column)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def filter_by_keys(
    docs: DataFrame, key: Column, keys: DataFrame, *, listed: bool
) -> DataFrame:
    """Filter documents on ``key`` with a null-safe semi join (if ``listed``) or anti join against ``keys``.

    ``keys`` must have a single column. If it is small enough to broadcast, the documents are not shuffled. Otherwise
    a shuffle hash join shuffles them once, without sorting.
    """
    key_name = unique_column_name(docs, "key")
    lookup = broadcast_if_small(keys.toDF(key_name), otherwise="shuffle_hash")
    return docs.join(
        lookup, key.eqNullSafe(F.col(key_name)), "left_semi" if listed else "left_anti"
    )


def text_checksum() -> Column:
    """Return a hash of the text, used to distinguish rows with the same id."""
    return F.xxhash64(text_or_empty()).alias("text_checksum")


def apply_dedup_decisions(
    docs: DataFrame, decisions: DataFrame, checksum: Column
) -> DataFrame:
    """Return the documents marked as kept. Among rows with the same id and text, an arbitrary one is kept.

    ``decisions`` must have ``doc_id``, ``kept`` and ``text_checksum`` (the ``checksum``) for every row of ``docs``.
    """
    doc_key = F.struct(doc_id(), checksum)
    decision_key = F.struct("doc_id", "text_checksum")
    dropped_or_duplicate_keys = materialize(
        decisions.groupBy("doc_id", "text_checksum", "kept")
        .count()
        .where("not kept or count > 1")
    )
    unique_docs = filter_by_keys(
        docs, doc_key, dropped_or_duplicate_keys.select(decision_key), listed=False
    )
    duplicate_keys = dropped_or_duplicate_keys.where("kept")
    if duplicate_keys.isEmpty():
        return unique_docs
    key_name = unique_column_name(docs, "key")
    duplicate_docs = filter_by_keys(
        docs, doc_key, duplicate_keys.select(decision_key), listed=True
    )
    return unique_docs.union(
        duplicate_docs.withColumn(key_name, doc_key)
        .dropDuplicates([key_name])
        .drop(key_name)
    )
