"""Configuration specific to a survey programme."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise
from typing import Any


@dataclass(frozen=True)
class SurveySpec:
    """Settings for how a publication is coded and which of its waves are compared.

    Attributes:
        waves: The years to analyse, in ascending order. They need not be evenly spaced.
        missing_code: The sentinel value published in place of a suppressed measure.
        excluded_prefixes: Prefixes of the questions excluded from all cross-wave comparisons.
        alpha: The significance level of the statistical tests.
        compared: The two waves that shift tests compare. Defaults to the first and last.
    """

    waves: tuple[int, ...] = (2019, 2020, 2022, 2024)
    missing_code: int = 9999
    excluded_prefixes: tuple[str, ...] = ("Q73",)
    alpha: float = 0.05
    compared: tuple[int, int] | None = None

    def __post_init__(self) -> None:
        if len(self.waves) < 2 or any(
            earlier >= later for earlier, later in self.wave_pairs
        ):
            raise ValueError(
                f"waves must be two or more years in ascending order, got {self.waves}"
            )
        if not 0 < self.alpha < 1:
            raise ValueError(f"alpha must lie between 0 and 1, got {self.alpha}")
        before, after = self.compared_waves
        if before >= after or not {before, after} <= set(self.waves):
            raise ValueError(
                f"compared must be two of the waves, the earlier first, got {self.compared}"
            )

    @classmethod
    def from_json(cls, settings: Mapping[str, Any]) -> SurveySpec:
        """Build a spec from JSON-decoded ``dataclasses.asdict`` output, converting lists back to tuples."""
        return cls(
            **{
                name: tuple(value) if isinstance(value, list) else value
                for name, value in settings.items()
            }
        )

    @property
    def wave_pairs(self) -> tuple[tuple[int, int], ...]:
        """All pairs of consecutive waves."""
        return tuple(pairwise(self.waves))

    @property
    def latest_pair(self) -> tuple[int, int]:
        """The two most recent waves."""
        return self.wave_pairs[-1]

    @property
    def compared_waves(self) -> tuple[int, int]:
        """The baseline and comparison waves for shift tests and drill-downs."""
        return self.compared or (self.waves[0], self.waves[-1])


DEFAULT_SPEC = SurveySpec()
