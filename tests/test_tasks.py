"""Tables stored as one piece are dealt over several tasks before costly work."""

import pytest

from weft.plans import flight_models


class Seen(Exception):
    """Ends a job at its first fit."""


@pytest.mark.parametrize("job", ["flight_model_comparison_job", "flight_boosted_stacking_job"])
def test_models_are_fitted_in_parts(spark, small, monkeypatch, job):
    def fit(self, rows):
        raise Seen(rows.rdd.getNumPartitions())

    monkeypatch.setattr(flight_models, "TASK_ROWS", 100, raising=False)
    monkeypatch.setattr(flight_models.RandomForestClassifier, "fit", fit)
    with pytest.raises(Seen) as seen:
        getattr(flight_models, job)(spark, small)
    assert seen.value.args[0] > 1
