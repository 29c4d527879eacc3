"""Mix data sources to target weights using Poisson resampling."""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavetally.bounds import broadcast_if_small
from wavetally.session import materialize, get_shuffle_partitions
from wavetally.tasks import Batches, map_batches

# Documents with more copies than this are replicated across multiple tasks.
COPIES_PER_TASK = 1024

# Truncate Poisson tails at this many standard deviations plus this many counts. A 53-bit sample can't reach further.
_TAIL_WIDTH = 12
_RANDOM_BITS = 53
_METADATA_COLUMNS = ("copy", "n_copies", "rate", "target_weight", "shuffle_key")


def compute_source_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Return each ``source`` with its ``size``, ``target_weight`` and the sampling ``rate`` that achieves that weight.

    The mix is ``epochs`` times the size of the corpus, measured by ``size`` (bytes of text by default). ``weights`` are
    relative, and omitted sources get zero weight. If ``weights`` is None, they are proportional to
    ``size ** (1 / temperature)``. Null is treated as a separate source. The weight of a missing or zero-size source is
    redistributed among the others.
    """
    if (
        temperature <= 0
        or epochs < 0
        or not all(0 <= weight < math.inf for weight in (weights or {}).values())
    ):
        raise ValueError(
            "temperature must be positive, and epochs and weights must not be negative"
        )
    size = F.octet_length("text") if size is None else size
    sizes = docs.groupBy(_source_column().alias("source")).agg(
        F.sum(F.greatest(size.cast("long"), F.lit(0))).alias("size")
    )
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("size", 1 / temperature))
    else:
        weights_df = docs.sparkSession.createDataFrame(
            [(name, float(weight)) for name, weight in weights.items()],
            "name string, weight double",
        )
        weighted = sizes.join(
            weights_df, F.col("source").eqNullSafe(F.col("name")), "left"
        ).fillna(0.0, "weight")
    weighted = materialize(
        weighted.withColumn(
            "weight", F.when(F.col("size") > 0, F.col("weight")).otherwise(0.0)
        )
    )

    # Decimal sums are order-independent, so reruns sample from exactly the same distributions.
    total_size, total_weight = weighted.select(
        F.sum("size"), F.sum(F.col("weight").cast("decimal(38, 18)"))
    ).first()
    target_weight = F.col("weight") / float(total_weight or 1)
    rate = (
        target_weight * float(epochs * (total_size or 0)) / F.greatest("size", F.lit(1))
    )
    return weighted.select(
        "source", "size", target_weight.alias("target_weight"), rate.alias("rate")
    )


def mix_sources(
    docs: DataFrame, rates: DataFrame, seed: int = 0, describe: bool = True
) -> DataFrame:
    """Replicate each document a Poisson-distributed number of times at its source's rate, then shuffle globally.

    ``rates`` is the output of ``compute_source_rates``. Returns the input columns plus ``copy`` (zero-based),
    ``n_copies``, ``rate``, ``target_weight`` and ``shuffle_key``, overwriting any existing columns with those names.
    Rows are sorted by ascending ``shuffle_key``, within and across partitions. If ``describe`` is false, only the input
    columns are returned.

    All randomness is derived from hashes of the seed, id and text, so the result is deterministic across retries and
    partitionings. Even at rate 1, a document is dropped with probability 1/e, so use a different seed for each epoch.
    Duplicate rows get identical samples, and null ids and texts are hashed like any other value. Documents whose source
    has no rate are dropped.
    """
    distributions = materialize(
        map_batches(
            rates.select("source", "target_weight", "rate"),
            _add_poisson_distributions,
            "source string, target_weight double, rate double, least long, cumulative array<double>",
        )
    )
    metadata_columns = _METADATA_COLUMNS if describe else ()
    hashed_docs = docs.drop(*metadata_columns).select(
        F.struct("*").alias("document"),
        _source_column().alias("own_source"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
    )
    uniform = F.shiftrightunsigned("draw", 64 - _RANDOM_BITS) / float(2**_RANDOM_BITS)
    n_copies = F.col("least") + F.size(
        F.filter("cumulative", lambda probability: probability <= uniform)
    )
    docs_with_counts = hashed_docs.join(
        broadcast_if_small(distributions),
        F.col("own_source").eqNullSafe(F.col("source")),
    ).select("document", "draw", "rate", "target_weight", n_copies.alias("n_copies"))

    if distributions.where(F.col("rate") > COPIES_PER_TASK).isEmpty():
        copies = _explode_range(docs_with_counts, F.lit(0), F.col("n_copies"))
    else:
        copies = _explode_in_chunks(docs_with_counts)
    shuffled = _sort_by_uniform_key(
        copies.withColumn("shuffle_key", F.xxhash64("draw", "copy"))
    )
    return shuffled.select("document.*", *metadata_columns)


def poisson_distribution(rate: float) -> tuple[int, np.ndarray]:
    """Return the smallest count that can be sampled, and the truncated Poisson CDF starting at that count."""
    if rate <= 0:
        return 0, np.ones(1)
    half_width = _TAIL_WIDTH * (math.sqrt(rate) + 1)
    min_count = max(0, math.floor(rate - half_width))
    max_count = math.ceil(rate + half_width)
    log_mass = np.append(
        0.0, np.cumsum(np.log(rate / np.arange(min_count + 1, max_count + 1)))
    )
    cumulative = np.cumsum(np.exp(log_mass - log_mass.max()))
    return min_count, cumulative / cumulative[-1]


def _source_column() -> Column:
    return F.col("source").cast("string")


def _add_poisson_distributions(batches: Batches) -> Batches:
    for batch in batches:
        distributions = list(map(poisson_distribution, batch["rate"].to_pylist()))
        min_counts = pa.array([min_count for min_count, _ in distributions], pa.int64())
        cdfs = pa.array([cdf for _, cdf in distributions], pa.list_(pa.float64()))
        yield batch.append_column("least", min_counts).append_column("cumulative", cdfs)


def _explode_range(
    df: DataFrame,
    start: Column,
    stop: Column,
    step: int = 1,
    output_column: str = "copy",
) -> DataFrame:
    return df.withColumn(
        output_column,
        F.explode(F.when(stop > start, F.sequence(start, stop - 1, F.lit(step)))),
    )


def _explode_in_chunks(df: DataFrame) -> DataFrame:
    chunks = _explode_range(df, F.lit(0), F.col("n_copies"), COPIES_PER_TASK, "first")
    repartitioned = chunks.repartition(
        get_shuffle_partitions(df.sparkSession), "draw", "first"
    )
    return _explode_range(
        repartitioned,
        F.col("first"),
        F.least("n_copies", F.col("first") + COPIES_PER_TASK),
    )


def _sort_by_uniform_key(copies: DataFrame) -> DataFrame:
    """Sort globally by ``shuffle_key``. Keys are uniform, so equal-width ranges balance without a sampling pass."""
    n_partitions = get_shuffle_partitions(copies.sparkSession)
    partition_id = F.shiftright(
        (F.shiftright("shuffle_key", 32) + 2**31) * n_partitions, 32
    )
    return copies.repartitionById(
        n_partitions, partition_id.cast("int")
    ).sortWithinPartitions("shuffle_key")
