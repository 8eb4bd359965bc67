import pytest

from tests.conftest import assert_same_rows, duck, rows_of
from weft.plans import flight_models as fm

CASES = [
    ("index_strings", fm.INDEX_STRINGS_SQL),
    ("one_hot", fm.ONE_HOT_SQL),
    ("indexed_feature_table", fm.INDEXED_FEATURE_TABLE_SQL),
    ("roc_auc", fm.ROC_AUC_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_flight_model_query_matches_sql(spark, medium, name, sql):
    assert_same_rows(rows_of(getattr(fm, name)(spark, medium)), duck(sql, medium))


def test_assemble_features_keeps_missing_as_nan(spark, medium):
    import math

    rows = rows_of(fm.assemble_features(spark, medium))
    assert all(len(f) == 15 for _, f in rows)
    assert any(math.isnan(x) for _, f in rows for x in f)


def _balanced(rows):
    c = {(l, p): n for l, p, n in rows}
    r0 = c.get((0.0, 0.0), 0) / max(1, c.get((0.0, 0.0), 0) + c.get((0.0, 1.0), 0))
    r1 = c.get((1.0, 1.0), 0) / max(1, c.get((1.0, 1.0), 0) + c.get((1.0, 0.0), 0))
    return (r0 + r1) / 2


def test_weighted_forest_learns(spark, medium):
    assert _balanced(rows_of(fm.random_forest(spark, medium))) >= 0.55


def test_stacking_counts_cover_test_rows(spark, medium):
    from weft.operators import flights as fl
    from weft.session import read_table

    test_rows = fl.usable_flights(read_table(spark, medium, "flights")).where(fl.is_test()).count()
    rows = rows_of(fm.flight_stacking_job(spark, medium))
    assert sum(r[-1] for r in rows) == test_rows
    sweep = rows_of(fm.flight_tree_sweep_job(spark, medium))
    assert {(r[0], r[1]) for r in sweep} == {(s, d) for s in ("all", "no_weather") for d in (5, 10, 15, 20)}


def _accuracy(rows):
    """Share of correct predictions and of the most frequent label."""
    total = sum(r["count"] for r in rows)
    labels = {}
    for r in rows:
        labels[r.label] = labels.get(r.label, 0) + r["count"]
    return sum(r["count"] for r in rows if r.label == r.prediction) / total, max(labels.values()) / total


@pytest.mark.parametrize("scale", ["medium", "large"])
def test_every_tree_keeps_up_with_the_majority(spark, request, scale):
    folder = request.getfixturevalue(scale)
    rows = fm.flight_tree_sweep_job(spark, folder).collect()
    groups = {(r.feature_set, r.depth) for r in rows}
    assert len(groups) == 8
    for group in groups:
        correct, majority = _accuracy([r for r in rows if (r.feature_set, r.depth) == group])
        assert correct >= majority - 0.02, group
    correct, majority = _accuracy(fm.decision_tree(spark, folder).collect())
    assert correct >= majority - 0.02


@pytest.mark.parametrize("scale", ["medium", "large"])
@pytest.mark.parametrize("job", [fm.flight_stacking_job, fm.flight_boosted_stacking_job])
def test_stacked_models_keep_up_with_the_majority(spark, request, scale, job):
    rows = job(spark, request.getfixturevalue(scale)).collect()
    correct, majority = _accuracy(rows)
    assert correct >= majority - 0.01
    for base in {"rf_pred", "rf1_pred", "rf2_pred", "gbt_pred"} & set(rows[0].asDict()):
        counts = {(label, p): sum(r["count"] for r in rows if (r.label, r[base]) == (label, p)) for label in (0.0, 1.0) for p in (0.0, 1.0)}
        assert _balanced([(*k, n) for k, n in counts.items()]) >= 0.55, base


def test_single_models_count_every_test_row(spark, medium):
    usable = duck("SELECT count(*) FROM flights WHERE CANCELLED = 0 AND DIVERTED = 0 AND year(utc2H) = 2018", medium)[0][0]
    for model in (fm.boosted_trees, fm.elastic_net_logistic, fm.flight_boosted_stacking_job):
        rows = model(spark, medium).collect()
        assert sum(r["count"] for r in rows) == usable
        assert {r.prediction for r in rows} <= {0.0, 1.0}


def test_model_comparison(spark, medium):
    auc = {r.model: r.auc for r in fm.flight_model_comparison_job(spark, medium).collect()}
    assert auc.keys() == {"random_forest", "boosted_trees", "logistic"}
    assert auc["random_forest"] >= 0.6 and auc["boosted_trees"] >= 0.6 and 0 <= auc["logistic"] <= 1
