"""The time-boxed ensemble never answers without a fitted member."""

import pytest

from enginesense.plans.automl import weighted_ensemble


def test_no_time_for_any_candidate(spark, small):
    with pytest.raises(TimeoutError):
        weighted_ensemble(spark, small, budget_s=-1.0)
