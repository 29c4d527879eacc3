"""Exact Jaccard similarity self-join on word shingles, using adaptive prefix filtering (Wang, Li and Feng, 2012).

1. Documents with identical shingle sets are deduplicated into one set. A set whose prefix contains only shingles unique
   to that set cannot match any other, so it is pruned.
2. Each remaining set sorts its shingles by frequency and chooses a prefix length. The longer the prefix, the more of
   its shingles a candidate must share.
3. Candidate pairs are generated and verified by ``block_join``.
4. The resulting links are grouped into connected components.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavetally.bounds import broadcast_if_small
from wavetally.llm.block_join import SET_COLUMNS, BlockJoin, meets_threshold
from wavetally.llm.components import connected_components
from wavetally.llm.documents import (
    doc_id,
    filter_by_keys,
    apply_dedup_decisions,
    text_checksum,
    text_or_empty,
)
from wavetally.llm.ragged import RaggedArray
from wavetally.llm.set_tiles import choose_prefixes
from wavetally.llm.shingle_census import (
    document_sort_key,
    compute_set_digests,
    compute_shingle_stats,
)
from wavetally.llm.slicing import iter_batch_slices
from wavetally.llm.words import compute_shingle_sets
from wavetally.session import materialize, ensure_parallelism
from wavetally.tasks import Batches, map_batches


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Tokenization and shingling follow ``words.compute_shingle_sets``, and shingles are compared by 64-bit hash.
    ``max_matches`` and ``sets_per_block`` affect performance only, never the result.

    A null text, or a text with no words, has an empty set and no links. Rows with null or duplicate ids are treated as
    ordinary documents. A component's id is null only if all of its document ids are null.
    """

    width: int = 5
    threshold: float = 0.75
    max_matches: int = 8
    sets_per_block: int = 512

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.width, self.max_matches, self.sets_per_block) < 1
        ):
            raise ValueError(
                "threshold must be above 0 and at most 1, and the other settings must be positive"
            )

    def components(self, docs: DataFrame, count_links: bool = True) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and, if ``count_links`` is set, ``n_links`` for each row.

        The component id is the smallest ``doc_id`` in the connected component, including the document's own. The cost
        of counting links between distinct near-duplicates is proportional to the number of pairs. Counting uses matrix
        multiplication, distributed over as many tasks as needed.
        """
        result = self._components(docs, count_links).drop(
            "text_checksum", "first_checksum"
        )
        return result if count_links else result.drop("n_links")

    def drop_near_duplicates(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest id in each component, preserving all columns."""
        is_representative = F.expr(
            "doc_id <=> component_id and text_checksum = first_checksum"
        )
        decisions = self._components(docs, count_links=False).withColumn(
            "kept", is_representative
        )
        return apply_dedup_decisions(docs, decisions, text_checksum())

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator()

    def _components(self, docs: DataFrame, count_links: bool) -> DataFrame:
        texts = docs.select(doc_id(), text_checksum(), text_or_empty())
        documents, sets = compute_shingle_stats(texts, self.width)
        is_candidate = meets_threshold(
            self._ratio, F.col("size") - F.col("n_private"), F.col("size")
        )
        sets = materialize(
            sets.withColumn("may_link", is_candidate)
            .where("size > 0 and (may_link or n_docs > 1)")
            .withColumn("set", F.monotonically_increasing_id())
        )
        prefixed_sets = self._with_prefixes(
            self._shingles(texts, sets.where("may_link"))
        )
        join = BlockJoin(self._ratio, self.sets_per_block)
        links = (
            join.all_links(prefixed_sets)
            if count_links
            else join.connecting_links(prefixed_sets)
        )

        clusters = broadcast_if_small(_assign_clusters(sets, links))
        representative = F.coalesce("first", document_sort_key())
        return documents.join(clusters, "set_digest", "left").select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            representative["doc_id"].alias("component_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            "text_checksum",
            representative["text_checksum"].alias("first_checksum"),
        )

    def _shingles(self, texts: DataFrame, sets: DataFrame) -> DataFrame:
        """Return the given sets with their shingles, recomputed from one representative document per set."""

        def compute_shingles(batches: Batches) -> Batches:
            for batch in iter_batch_slices(batches):
                shingles = compute_shingle_sets(batch["text"], self.width)
                yield pa.record_batch(
                    {
                        "set_digest": compute_set_digests(shingles),
                        "shingles": shingles.to_list_column(),
                    }
                )

        representatives = filter_by_keys(
            ensure_parallelism(texts),
            document_sort_key(),
            sets.select("first"),
            listed=True,
        )
        shingled = map_batches(
            representatives.select("text"),
            compute_shingles,
            "set_digest binary, shingles array<long>",
        )
        return (
            shingled.dropDuplicates(["set_digest"])
            .join(sets, "set_digest")
            .select(*SET_COLUMNS, "shingles")
        )

    def _with_prefixes(self, sets: DataFrame) -> DataFrame:
        """Return the sets whose prefix contains a shared shingle, with their shared shingles sorted in global order."""
        postings = materialize(sets).select(
            *SET_COLUMNS, F.explode("shingles").alias("shingle")
        )
        frequencies = (
            postings.groupBy("shingle")
            .agg(F.count("*").alias("frequency"))
            .where("frequency > 1")
        )
        shared_shingles = (
            postings.join(frequencies.hint("rebalance"), "shingle")
            .groupBy(*SET_COLUMNS)
            .agg(F.collect_list(F.struct("frequency", "shingle")).alias("shared"))
            .select(*SET_COLUMNS, "shared.frequency", "shared.shingle")
        )
        schema = "set long, size long, n_docs long, shingles array<long>, matches long, prefix_length long, anchor long"
        return materialize(
            map_batches(shared_shingles, self._order_and_choose, schema).where(
                "prefix_length > 0"
            )
        )

    def _order_and_choose(self, batches: Batches) -> Batches:
        for batch in iter_batch_slices(batches, "shingle"):
            frequencies, shingles = (
                RaggedArray.of_list_column(batch[name])
                for name in ("frequency", "shingle")
            )
            order = np.lexsort((shingles.values, frequencies.values, shingles.owners))
            frequencies, shingles = (
                RaggedArray(array.values[order], array.offsets)
                for array in (frequencies, shingles)
            )
            matches, prefix_lengths = choose_prefixes(
                frequencies, batch["size"].to_numpy(), self._ratio, self.max_matches
            )
            # The anchor is the minimum hash among shingles within 2x of the last prefix shingle's frequency.
            # Near-duplicates usually have the same anchor, and about as many sets share it as there are candidates.
            cutoff_freq = np.repeat(
                frequencies.values[frequencies.offsets[:-1] + prefix_lengths - 1],
                frequencies.lengths,
            )
            eligible = (frequencies.values <= 2 * cutoff_freq) & (
                2 * frequencies.values >= cutoff_freq
            )
            hashes = np.where(eligible, shingles.values, np.iinfo(np.int64).max)
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in SET_COLUMNS},
                    "shingles": shingles.to_list_column(),
                    "matches": matches,
                    "prefix_length": prefix_lengths,
                    "anchor": np.minimum.reduceat(hashes, shingles.offsets[:-1]),
                }
            )


def _assign_clusters(sets: DataFrame, links: DataFrame) -> DataFrame:
    """For each set with duplicates or links, return its component's ``first`` document and ``n_links`` per document."""
    roots = connected_components(links.select("set", "linked_set")).toDF("set", "root")
    link_counts = links.groupBy("set").agg(F.sum("n_links").alias("n_links"))
    members = (
        sets.join(roots, "set", "left")
        .join(link_counts, "set", "left")
        .withColumn("root", F.coalesce("root", "set"))
    )
    representatives = (
        members.groupBy("root").agg(F.min("first").alias("first")).hint("rebalance")
    )
    n_links = (F.coalesce("n_links", F.lit(0)) + F.col("n_docs") - 1).alias("n_links")
    return materialize(
        members.drop("first")
        .join(representatives, "root")
        .select("set_digest", "first", n_links)
    )
