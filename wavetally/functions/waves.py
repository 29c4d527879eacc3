"""Expressions for wide-format data with one column per wave."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wavetally.spec import SurveySpec


def wave_column_name(name: str, wave: int) -> str:
    """Return the column name for ``name`` in the given wave, such as ``score_2024``."""
    return f"{name}_{wave}".replace("-", "minus")


def next_wave(wave_col: str, spec: SurveySpec) -> Column:
    """Return the wave after the one in ``wave_col``, or null for the latest wave and unknown waves."""
    cases = " ".join(
        f"WHEN {wave_from} THEN {wave_to}" for wave_from, wave_to in spec.wave_pairs
    )
    return F.expr(f"CASE {wave_col} {cases} END")


def mean_per_wave(value_col: str, spec: SurveySpec) -> list[Column]:
    """Return aggregate expressions for the mean of ``value_col`` in each wave, aliased as ``score_<wave>``."""
    return [
        F.expr(
            f"avg(if(wave = {wave}, {value_col}, NULL)) AS {wave_column_name('score', wave)}"
        )
        for wave in spec.waves
    ]


def consecutive_changes(spec: SurveySpec) -> Column:
    """Return a generator expression that unpivots the ``mean_per_wave`` columns to one row per adjacent wave pair.

    ``delta`` is null where either wave has no score, so a change never spans a missing wave.
    """

    def build_change_sql(wave_from: int, wave_to: int) -> str:
        from_col = wave_column_name("score", wave_from)
        to_col = wave_column_name("score", wave_to)
        return (
            f"struct({wave_from} AS wave_from, {wave_to} AS wave_to, "
            f"{from_col} AS score_from, {to_col} AS score_to, {to_col} - {from_col} AS delta)"
        )

    return F.inline(
        F.array(*(F.expr(build_change_sql(*pair)) for pair in spec.wave_pairs))
    )
