"""PySpark analytics for the published results of recurring staff surveys."""

from wavetally.spec import DEFAULT_SPEC, SurveySpec

__all__ = ["DEFAULT_SPEC", "SurveySpec"]
