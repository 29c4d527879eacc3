"""Block-based set similarity join with prefix filtering.

Sets that are likely to be similar share a blocking key, ``anchor``, and are grouped into blocks of bounded size. The
inverted index stores blocks instead of sets, so thousands of near-duplicates produce only a few block pairs. A set with
no near-duplicates forms its own block. Blocks that share enough prefix shingles are compared in one task, which applies
the same prefix filter to their sets, verifies the candidates, and emits only per-set link counts and a spanning forest.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavetally.bounds import broadcast_if_small
from wavetally.llm.components import connected_components
from wavetally.llm.set_tiles import SetBlock, label_components, find_similar_pairs
from wavetally.session import materialize
from wavetally.tasks import map_groups

SET_COLUMNS = ("set", "size", "n_docs")

# Each set adds 1 to its block's load, plus 1 per this many shingles.
_SHINGLES_PER_LOAD = 1000
# Salt shingles that appear in the prefixes of more blocks than this, to spread pair generation across tasks.
_BLOCKS_PER_SALT = 64
# Up to this many blocks per anchor, an all-pairs comparison is faster than a separate connected-components pass.
_CROWD_BLOCKS = 16


@dataclass(frozen=True)
class BlockJoin:
    """Similarity self-join over blocks of shingle sets.

    The input has ``SET_COLUMNS``, ordered ``shingles``, ``prefix_length``, the required ``matches`` and ``anchor``.
    The output has one row per tile and linked ``set``, with a ``linked_set`` from the same connected component and
    the set's link count within that tile, ``n_links``.
    """

    threshold: Fraction
    sets_per_block: int

    def all_links(self, sets: DataFrame) -> DataFrame:
        """Run the full join, counting every link exactly once."""
        sets = self._in_blocks(sets)
        return self._compare(sets, self._candidate_blocks(sets))

    def connecting_links(self, sets: DataFrame) -> DataFrame:
        """Find enough links to connect every component. Link counts may be incomplete.

        For a skewed anchor that spans many blocks, the first pass compares its later blocks only with its first block.
        The sets connected this way form a cluster (``clan``), whose blocks are never compared with each other.
        A second pass searches the remaining pairs as usual.
        """
        sets = self._in_blocks(sets)
        skewed_sets = sets.where("is_crowded")
        first_block_pairs = (
            skewed_sets.where("part > 0")
            .groupBy(_block_id(F.lit(0)), "block")
            .sum("load")
        )
        candidates = self._candidate_blocks(sets.where("part = 0 or not is_crowded"))
        first_pass_links = self._compare(sets, candidates.union(first_block_pairs))
        if skewed_sets.isEmpty():
            return first_pass_links

        roots = connected_components(first_pass_links.select("set", "linked_set"))
        members = roots.union(roots.select("root", "root").distinct()).toDF(
            "set", "root"
        )
        skewed_roots = (
            members.join(skewed_sets, "set", "left_semi").select("root").distinct()
        )
        clusters = members.join(skewed_roots.hint("rebalance"), "root", "left_semi")
        regrouped_sets = sets.join(clusters, "set", "left").withColumn(
            "anchor", F.coalesce("root", "anchor")
        )
        sets = self._in_blocks(
            materialize(regrouped_sets), is_connected=F.isnotnull("root")
        )
        return first_pass_links.union(self._compare(sets, self._candidate_blocks(sets)))

    def _in_blocks(
        self, sets: DataFrame, is_connected: Column | None = None
    ) -> DataFrame:
        """Assign sets to blocks by anchor, hash-partitioning oversized anchors across several blocks.

        Each block is its own cluster (``clan``), unless its anchor's sets are known to be connected.
        """
        weighted_sets = sets.withColumn(
            "load", 1 + F.floor(F.size("shingles") / _SHINGLES_PER_LOAD)
        )
        oversized_anchors = materialize(
            self._parts(weighted_sets, "anchor").where("n_parts > 1")
        )
        n_parts = F.coalesce("n_parts", F.lit(1))
        part = F.pmod(F.xxhash64("set"), n_parts)
        cluster_id = _block_id(
            part if is_connected is None else F.when(is_connected, 0).otherwise(part)
        )
        block_columns = {
            "part": part,
            "block": _block_id(part),
            "clan": cluster_id,
            "is_crowded": n_parts > _CROWD_BLOCKS,
        }
        assigned_sets = weighted_sets.join(
            broadcast_if_small(oversized_anchors), "anchor", "left"
        ).withColumns(block_columns)
        return assigned_sets.select(
            *SET_COLUMNS,
            "shingles",
            "matches",
            "prefix_length",
            "anchor",
            "load",
            *block_columns,
        )

    def _parts(self, loads: DataFrame, key: str) -> DataFrame:
        return loads.groupBy(key).agg(
            F.ceil(F.sum("load") / self.sets_per_block).alias("n_parts")
        )

    def _candidate_blocks(self, sets: DataFrame) -> DataFrame:
        """Return candidate block pairs: the higher-load block (``host``), the other (``guest``) and its ``load``."""
        prefix = F.slice("shingles", 1, F.col("prefix_length").cast("int"))
        postings = sets.select("clan", F.explode(prefix).alias("shingle")).distinct()
        posting_counts = postings.groupBy("shingle").count().where("count > 1")
        salt_counts = posting_counts.select(
            "shingle", F.ceil(F.col("count") / _BLOCKS_PER_SALT).alias("n_salts")
        )
        shared_postings = materialize(
            postings.join(salt_counts.hint("rebalance"), "shingle")
        )
        left = shared_postings.selectExpr(
            "shingle", "clan as a", "pmod(clan, n_salts) as salt"
        )
        right = shared_postings.selectExpr(
            "shingle", "clan as b", "explode(sequence(0L, n_salts - 1)) as salt"
        )
        pairs = (
            left.join(right, ["shingle", "salt"])
            .where("a < b")
            .groupBy("a", "b")
            .count()
        )

        stats_struct = F.struct(
            F.sum("load").alias("load"),
            F.col("block"),
            F.min("matches").alias("matches"),
            F.min("size").alias("smallest"),
            F.max("size").alias("largest"),
        )
        block_stats = (
            sets.groupBy("clan", "block")
            .agg(stats_struct)
            .drop("block")
            .hint("rebalance")
        )
        pairs_with_stats = pairs.join(block_stats.toDF("a", "x"), "a").join(
            block_stats.toDF("b", "y"), "b"
        )
        candidates = pairs_with_stats.where(
            (F.col("count") >= F.least("x.matches", "y.matches"))
            & meets_threshold(
                self.threshold,
                F.least("x.largest", "y.largest"),
                F.greatest("x.smallest", "y.smallest"),
            )
        )
        host = F.greatest("x", "y")
        guest = F.least("x", "y")
        block_pairs = candidates.select(host["block"], guest["block"], guest["load"])
        return materialize(block_pairs.toDF("host", "guest", "load"))

    def _compare(self, sets: DataFrame, pairs: DataFrame) -> DataFrame:
        """Compare each block with itself and its ``guest`` blocks, in batches (``party``) of about one block's load."""
        batch_id = F.pmod(F.xxhash64("guest"), "n_parts").alias("party")
        batched_pairs = pairs.join(
            self._parts(pairs, "host").hint("rebalance"), "host"
        ).select("host", batch_id, "guest")
        host_replicas = (
            batched_pairs.where("party > 0").select("host", "party", "host").distinct()
        )
        tile_assignments = materialize(
            batched_pairs.union(host_replicas).toDF("host", "party", "block")
        )
        host_sets = sets.withColumns(
            {"host": F.col("block"), "party": F.lit(0).cast("long")}
        )
        tiles = host_sets.unionByName(
            sets.join(broadcast_if_small(tile_assignments), "block")
        )
        schema = "set long, linked_set long, n_links long"
        return materialize(
            map_groups(tiles, ["host", "party"], self._compare_tile, schema)
        )

    def _compare_tile(self, tile: pa.Table) -> pa.Table:
        is_guest = pc.not_equal(tile["block"], tile["host"]).to_numpy()
        all_sets = SetBlock.of_table(
            tile.take(np.lexsort((tile["set"].to_numpy(), is_guest)))
        )
        n_sets = len(is_guest)
        n_host_sets = len(is_guest) - is_guest.sum()
        host_sets = all_sets.head(n_host_sets)
        # Each pair of sets belongs to exactly one tile, so compare a block with itself only in its first batch.
        pair_mask = np.less.outer(np.arange(n_host_sets), np.arange(n_sets))
        pair_mask[:, :n_host_sets] &= tile["party"][0].as_py() == 0
        left_idx, right_idx = np.nonzero(
            find_similar_pairs(host_sets, all_sets, pair_mask, self.threshold)
        )

        n_links = np.zeros(n_sets, np.int64)
        np.add.at(n_links, left_idx, all_sets.n_docs[right_idx])
        np.add.at(n_links, right_idx, all_sets.n_docs[left_idx])
        roots = label_components(n_sets, left_idx, right_idx)
        is_linked = n_links > 0
        set_ids = all_sets.numbers
        return pa.table(
            {
                "set": set_ids[is_linked],
                "linked_set": set_ids[roots[is_linked]],
                "n_links": n_links[is_linked],
            }
        )


def meets_threshold(threshold: Fraction, part: Column, total: Column) -> Column:
    """Check whether ``part / total`` is at least the threshold, using integer arithmetic to avoid rounding."""
    return part * threshold.denominator >= total * threshold.numerator


def _block_id(part: Column) -> Column:
    return F.xxhash64("anchor", part.cast("long"))
