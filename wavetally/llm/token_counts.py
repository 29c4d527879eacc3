"""Token counting with a cache keyed by content digest and tokenizer digest."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavetally.bounds import broadcast_if_small
from wavetally.llm.documents import doc_id, filter_by_keys, text_or_empty
from wavetally.llm.slicing import iter_batch_slices
from wavetally.llm.tokenizing import Tokenizer
from wavetally.session import materialize, ensure_parallelism
from wavetally.sources.store import TableStore
from wavetally.tasks import Batches, map_batches

CACHE_TABLE = "token_counts"
_CACHE_SCHEMA = "content_digest binary, n_tokens long, tokenizer_digest string"


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    cache: TableStore,
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``was_cached`` for every input row.

    Texts missing from ``cache`` for this tokenizer version are deduplicated and tokenized, and their counts are
    appended to the cache. Incremental runs therefore tokenize only new content, and scan the texts only once if there
    are no cache misses. ``normalise`` is applied before hashing and counting, so texts with the same normalized form
    share a cache entry.

    Null or empty texts have zero bytes and tokens. Rows with null or duplicate ids are kept. Other columns are ignored.
    """
    text = (
        F.coalesce(normalise(text_or_empty()), F.lit(""))
        if normalise
        else text_or_empty()
    )
    contents = docs.select(doc_id(), text.alias("text")).withColumn(
        "content_digest", F.unhex(F.sha2("text", 256))
    )
    doc_digests = materialize(
        contents.selectExpr(
            "doc_id", "content_digest", "bigint(octet_length(text)) as n_bytes"
        )
    )

    unique_digests = doc_digests.groupBy("content_digest").agg(
        F.min("doc_id").alias("reader_id")
    )
    lookup = materialize(
        unique_digests.join(
            _read_cached_counts(cache, tokenizer), "content_digest", "left"
        )
    )
    counts = lookup.where("n_tokens is not null").select(
        "content_digest", "n_tokens", F.lit(True).alias("was_cached")
    )
    misses = lookup.where("n_tokens is null").select(
        F.col("reader_id").alias("doc_id"), "content_digest"
    )
    if n_misses := misses.count():
        uncached_texts = _fetch_uncached_texts(contents, doc_digests, misses, n_misses)
        computed_counts = map_batches(
            uncached_texts,
            partial(_count_tokens_in_batches, tokenizer),
            "content_digest binary, n_tokens long",
        )
        new_counts = materialize(computed_counts.distinct())
        cache.append(
            CACHE_TABLE,
            new_counts.withColumn("tokenizer_digest", F.lit(tokenizer.version_digest)),
        )
        counts = counts.union(new_counts.withColumn("was_cached", F.lit(False)))
    doc_counts = doc_digests.join(broadcast_if_small(counts), "content_digest")
    return doc_counts.select("doc_id", "n_bytes", "n_tokens", "was_cached")


def _read_cached_counts(cache: TableStore, tokenizer: Tokenizer) -> DataFrame:
    """Read this tokenizer's cached counts, deduplicated by digest because concurrent runs may write duplicates."""
    entries = (
        cache.read(CACHE_TABLE)
        if cache.receipt(CACHE_TABLE)
        else cache.spark.createDataFrame([], _CACHE_SCHEMA)
    )
    current_entries = entries.where(
        F.col("tokenizer_digest") == tokenizer.version_digest
    )
    return current_entries.groupBy("content_digest").agg(
        F.min("n_tokens").alias("n_tokens")
    )


def _fetch_uncached_texts(
    contents: DataFrame, doc_digests: DataFrame, misses: DataFrame, n_misses: int
) -> DataFrame:
    """Select the texts of the cache misses, filtering by the keys to include or to exclude, whichever are fewer."""
    key = F.struct("doc_id", "content_digest")
    if 2 * n_misses <= doc_digests.count():
        return filter_by_keys(
            ensure_parallelism(contents), key, misses.select(key), listed=True
        )
    excluded_keys = doc_digests.select(*misses.columns).subtract(misses)
    return filter_by_keys(
        ensure_parallelism(contents), key, excluded_keys.select(key), listed=False
    )


def _count_tokens_in_batches(tokenizer: Tokenizer, batches: Batches) -> Batches:
    """Count tokens once per digest in each task, since a join can't distinguish rows with the same id and content."""
    seen: set[bytes] = set()
    for batch in iter_batch_slices(batches):
        index_by_digest = {
            digest: i
            for i, digest in enumerate(batch["content_digest"].to_pylist())
            if digest not in seen
        }
        seen.update(index_by_digest)
        if index_by_digest:
            new_rows = batch.take(list(index_by_digest.values()))
            yield pa.record_batch(
                {
                    "content_digest": list(index_by_digest),
                    "n_tokens": tokenizer.encode(new_rows["text"]).lengths,
                }
            )
