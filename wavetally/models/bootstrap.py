"""Poisson bootstrap confidence intervals for the mean change in unit scores.

Sampling units with replacement would require collecting them in one place. Giving each unit an independent Poisson(1)
weight per resample is equivalent in large samples (Hanley and MacGibbon, 2006) and takes one pass. Weights are
derived from a hash of the unit and the resample, so they are deterministic across reruns and task retries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavetally.functions.waves import next_wave
from wavetally.models.batches import as_matrix
from wavetally.models.profiles import Profiles
from wavetally.schema import UNIT_KEYS
from wavetally.spec import DEFAULT_SPEC, SurveySpec
from wavetally.tasks import map_batches

_UNITS_PER_CHUNK = 512
_DECIMALS = 10


def compute_bootstrap_intervals(
    profiles: Profiles,
    n_resamples: int = 1000,
    confidence: float = 0.95,
    spec: SurveySpec = DEFAULT_SPEC,
) -> DataFrame:
    """Compute the mean unit change and its percentile interval per subtheme and pair of adjacent waves.

    Only units with an observed score in both waves are included. Rows with fewer than two such units are dropped.
    """
    resample = partial(
        _compute_resampled_sums,
        subthemes=np.array(profiles.subthemes, np.int64),
        n_resamples=n_resamples,
    )
    schema = "wave_from int, resample bigint, subtheme_id bigint, n_units double, delta_sum double"
    means = (
        map_batches(_compute_unit_changes(profiles, spec), resample, schema)
        .groupBy("subtheme_id", "wave_from", "resample")
        .agg(
            F.sum("n_units").alias("n_units"),
            F.expr("try_divide(sum(delta_sum), sum(n_units)) AS mean"),
        )
    )
    tail_prob = (1 - confidence) / 2
    intervals = means.groupBy("subtheme_id", "wave_from").agg(
        F.expr("bigint(max(n_units) FILTER (WHERE resample = 0)) AS n_units"),
        F.expr("max(mean) FILTER (WHERE resample = 0) AS mean_delta"),
        F.expr(f"percentile(mean, {tail_prob}) FILTER (WHERE resample > 0) AS ci_low"),
        F.expr(
            f"percentile(mean, {1 - tail_prob}) FILTER (WHERE resample > 0) AS ci_high"
        ),
    )
    rounded_columns = (
        F.round(name, _DECIMALS).alias(name)
        for name in ("mean_delta", "ci_low", "ci_high")
    )
    wave_to = next_wave("wave_from", spec).alias("wave_to")
    return intervals.where("n_units >= 2").select(
        "subtheme_id", "wave_from", wave_to, "n_units", *rounded_columns
    )


def _compute_unit_changes(profiles: Profiles, spec: SurveySpec) -> DataFrame:
    observed = profiles.frame.select(*UNIT_KEYS, "wave", "observed")
    previous = observed.toDF(*UNIT_KEYS, "wave_from", "before").withColumn(
        "wave", next_wave("wave_from", spec)
    )
    return previous.join(observed, [*UNIT_KEYS, "wave"]).select(
        "wave_from",
        F.xxhash64(*UNIT_KEYS).alias("unit"),
        F.zip_with("before", "observed", lambda before, after: after - before).alias(
            "deltas"
        ),
    )


def _compute_resampled_sums(
    batches: Iterator[pa.RecordBatch], subthemes: np.ndarray, n_resamples: int
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's weighted unit counts and delta sums per wave pair, resample and subtheme."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        waves = batch["wave_from"].to_numpy()
        units = batch["unit"].to_numpy()
        deltas = as_matrix(batch["deltas"])
        unit_stats = np.hstack([~np.isnan(deltas), np.nan_to_num(deltas)])
        for wave in np.unique(waves):
            rows = np.flatnonzero(waves == wave)
            for chunk in np.array_split(rows, math.ceil(len(rows) / _UNITS_PER_CHUNK)):
                sums[wave] = (
                    sums.get(wave, 0)
                    + _generate_resample_weights(units[chunk], n_resamples)
                    @ unit_stats[chunk]
                )
    for wave, total in sums.items():
        n_units, delta_sum = np.hsplit(total, 2)
        yield pa.record_batch(
            {
                "wave_from": np.full(n_units.size, wave),
                "resample": np.repeat(np.arange(len(total)), len(subthemes)),
                "subtheme_id": np.tile(subthemes, len(total)),
                "n_units": n_units.ravel(),
                "delta_sum": delta_sum.ravel(),
            }
        )


def _generate_resample_weights(hashes: np.ndarray, n_resamples: int) -> np.ndarray:
    """Return weights with a row per resample and a column per unit hash. Row 0 (all ones) is the original sample."""
    # The increment and the multipliers of the SplitMix64 generator (Steele, Lea and Flood, 2014).
    bits = hashes.view(np.uint64) + np.arange(n_resamples + 1, dtype=np.uint64)[
        :, None
    ] * np.uint64(0x9E3779B97F4A7C15)
    bits = (bits ^ (bits >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)

    poisson_cdf = np.cumsum(
        [math.exp(-1) / math.factorial(count) for count in range(12)]
    )
    poisson_quantiles = np.searchsorted(
        poisson_cdf, (np.arange(2**16) + 0.5) / 2**16
    ).astype(np.float64)
    weights = poisson_quantiles[(bits >> np.uint64(48)).view(np.int64)]
    weights[0] = 1
    return weights
