"""Response-model jobs: cleaning and encoding against reference SQL, model invariants."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.operators.sparse_rows import SparseRows, StandardRows
from quarry.plans import applicants as ap
from quarry.sources.tables import APPLICANTS_SCHEMA, Tables
from tests.conftest import assert_same

ORACLES = [
    ("applicant_target_pairing", ap.applicant_target_pairing_job, ap.APPLICANT_TARGET_PAIRING_SQL),
    ("applicant_complete_cases", ap.applicant_complete_cases_job, ap.APPLICANT_COMPLETE_CASES_SQL),
    ("applicant_valid_rows", ap.applicant_valid_rows_job, ap.APPLICANT_VALID_ROWS_SQL),
    ("categorical_levels", ap.categorical_levels_job, ap.CATEGORICAL_LEVELS_SQL),
    ("applicant_features", ap.applicant_features_job, ap.APPLICANT_FEATURES_SQL),
]


@pytest.mark.parametrize("name,job,sql", ORACLES, ids=[o[0] for o in ORACLES])
def test_matches_reference_sql(spark, duck, folder, name, job, sql):
    assert_same(job(spark, folder), duck, sql)


def test_schema_check_rejects_wrong_types(spark, folder):
    t = Tables(spark, folder)
    bad = t.applicants.withColumn("age", F.col("age").cast("string"))
    with pytest.raises(ValueError):
        ap.pair_targets(bad, t.targets)


def test_quarantine_names_first_failed_rule(spark, folder):
    t = Tables(spark, folder)
    complete = ap.complete_cases(ap.pair_targets(t.applicants, t.targets))
    q = ap.quarantine_rows(complete)
    assert q.count() + ap.valid_rows(complete).count() == complete.count()
    young = q.where(F.col("age") < 21).select("failed_rule").distinct().collect()
    assert [r.failed_rule for r in young] in ([], ["age_at_least_21"])


def test_line_numbers_align_across_splits(spark, tmp_path):
    rows = [(i, i * 10) for i in range(1000)]
    left = spark.createDataFrame(rows, "a int, b int").coalesce(1)
    left.write.option("sep", ";").csv(str(tmp_path / "l"))
    spark.createDataFrame(rows[:998], "a int, b int").repartition(1).write.option("sep", ";").csv(str(tmp_path / "r"))
    small = {"spark.sql.files.maxPartitionBytes": "2048"}
    old = {k: spark.conf.get(k) for k in small}
    for k, v in small.items():
        spark.conf.set(k, v)
    try:
        lx = ap.number_lines(spark.read.schema("a int, b int").option("sep", ";").csv(str(tmp_path / "l")))
        rx = ap.number_lines(spark.read.schema("c int, d int").option("sep", ";").csv(str(tmp_path / "r")))
        assert lx.rdd.getNumPartitions() >= 1
        paired = lx.join(rx, "row_no")
        assert paired.count() == 998
        assert paired.where((F.col("a") != F.col("c")) | (F.col("a") != F.col("row_no"))).count() == 0
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


def trapezoid_auc(points):
    pts = sorted(points)
    return sum((x1 - x0) * (y1 + y0) / 2 for (x0, y0), (x1, y1) in zip(pts, pts[1:]))


def test_model_invariants_on_small_grid(spark, folder):
    clean = ap._clean_from(spark, folder)
    _, encoded = ap.encode(clean)
    encoded = encoded.persist()
    points = [(0.0, 20, 0.1), (0.5, 10, 0.01)]
    fitted = ap.ResponseModel(encoded, points, ap.cross_validate(encoded, points))
    summary = fitted.summary().first()
    assert (summary.elastic_net, summary.max_iter, summary.reg_param) in points
    assert summary.rows_used == clean.count()
    assert summary.cv_auc == max(fitted.cv_model.avgMetrics)
    assert summary.train_auc > 0.5
    roc = ap.roc_points(fitted.scores)
    pts = [(r.fpr, r.tpr) for r in roc.collect()]
    assert pts[0] == (0.0, 0.0) and pts[-1] == (1.0, 1.0)
    assert all(b[0] >= a[0] and b[1] >= a[1] for a, b in zip(pts, pts[1:]))
    assert abs(trapezoid_auc(pts) - summary.train_auc) < 1e-9
    assert fitted.grid_table().count() == len(points)
    probs = fitted.scores.select("probability").collect()
    assert all(0.0 <= r.probability <= 1.0 for r in probs)


def test_running_totals_match_sequential(spark):
    from quarry.operators.cumulative import running_totals
    vals = [(float(v), v % 3) for v in range(500)]
    df = spark.createDataFrame(vals, "t double, w long")
    got = {r.t: r.cum_w for r in running_totals(df, "t", ["w"], rows_in_range=30).collect()}
    acc, want = 0, {}
    for t, w in sorted(vals, reverse=True):
        acc += w
        want[t] = acc
    assert got == want


def test_declared_schema_has_fifty_columns():
    assert len(APPLICANTS_SCHEMA.fields) == 51
    assert len(ap.CATEGORICAL) == 32 and len(ap.NUMERIC) == 18


def test_long_features_equal_pipeline_vectors(spark, folder):
    clean = ap._clean_from(spark, folder)
    _, encoded = ap.encode(clean)
    from_vectors = sorted(map(tuple, ap.applicant_features(encoded).collect()))
    long_form = sorted(map(tuple, ap.applicant_features_long(clean).collect()))
    assert from_vectors == long_form


def test_raw_files_pair_by_line_position(spark, folder, tmp_path):
    t = Tables(spark, folder)
    apps = t.applicants.orderBy("row_no")
    (apps.drop("row_no").coalesce(1).write.option("sep", ";").option("nullValue", "NaN")
     .csv(str(tmp_path / "applicants")))
    t.targets.orderBy("row_no").select("target").coalesce(1).write.option("sep", ";") \
        .option("nullValue", "NaN").csv(str(tmp_path / "targets"))
    small = "spark.sql.files.maxPartitionBytes"
    old = spark.conf.get(small)
    spark.conf.set(small, "4096")
    try:
        paired = ap.pair_files(spark, str(tmp_path / "applicants"), str(tmp_path / "targets"))
        got = sorted(map(tuple, paired.collect()), key=lambda r: r[0])
    finally:
        spark.conf.set(small, old)
    want = sorted(map(tuple, ap.pair_targets(t.applicants, t.targets).collect()), key=lambda r: r[0])
    assert len(got) == len(want)
    assert [r[0] for r in got] == [r[0] for r in want]
    assert [r[-1] for r in got] == [r[-1] for r in want]
    assert [r[1] for r in got] == [r[1] for r in want]


def test_a_blank_line_keeps_its_place(spark, tmp_path):
    """Made-up files: three applicants of equal answers, and no target on the second line."""
    (tmp_path / "a.csv").write_text("\n".join(";".join([str(age)] + ["1"] * 49) for age in (30, 40, 50)))
    (tmp_path / "t.csv").write_text("1\n\n0\n")
    paired = ap.pair_files(spark, str(tmp_path / "a.csv"), str(tmp_path / "t.csv")).collect()
    assert sorted((r.age, r.target) for r in paired) == [(30, 1), (40, None), (50, 0)]


def test_new_applicants_score_like_equal_labelled_ones(spark, folder):
    t = Tables(spark, folder)
    clean = ap.clean_applicants(t.applicants, t.targets)
    encoder, encoded = ap.encode(clean)
    points = [(0.5, 20, 0.05)]
    fitted = ap.ResponseModel(encoded, points, ap.cross_validate(encoded, points), encoder)
    known = {r.row_no: r.probability for r in fitted.scores.collect()}
    again = {r.row_no: r.probability for r in fitted.score(clean).collect()}
    assert known.keys() == again.keys() and all(abs(known[k] - again[k]) < 1e-12 for k in known)
    strange = fitted.score(clean.withColumn("education", F.lit(987654))).collect()
    assert len(strange) == len(known)
    new = {r.row_no for r in ap.unanswered(t.applicants, t.targets).collect()}
    assert not new & known.keys()


def test_a_path_ends_where_sparks_own_fit_does(spark):
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.linalg import Vectors
    draw = np.random.default_rng(11)
    x = draw.normal(0, [1, 3, 0.2], (400, 3))
    y = (x @ [1, -0.5, 2] + draw.normal(0, 1, 400) > 0.3).astype(float)
    rows = spark.createDataFrame([(Vectors.dense(a), float(b)) for a, b in zip(x, y)], ["features", "label"])
    for elastic_net in (0.0, 0.5):
        model = LogisticRegression(elasticNetParam=elastic_net, regParam=0.05, maxIter=200, tol=1e-9).fit(rows)
        _, weights, intercept = list(ap.elastic_net_path(x, y, elastic_net, 0.05, [400]))[-1]
        assert np.allclose(weights, model.coefficients.toArray(), atol=1e-3) and abs(intercept - model.intercept) < 1e-3


def test_cross_validation_uses_all_rows(spark):
    from pyspark.ml.linalg import Vectors
    draw = np.random.default_rng(12)
    x = draw.normal(5, [1, 3], (51_000, 2)).round(2)
    y = (x @ [1, -0.5] + draw.normal(0, 2, len(x)) > 2.5).astype(float)
    rows = spark.createDataFrame([(Vectors.dense(a), float(b), i % 10, i) for i, (a, b) in enumerate(zip(x, y))],
                                 ["features", "label", "fold", "row_no"])
    areas = []
    for fold in range(10):
        test = np.arange(len(x)) % 10 == fold
        _, weights, _ = next(ap.elastic_net_path(x[~test], y[~test], 0.5, 0.1, [5]))
        ranks, positive = pd.Series(x[test] @ weights).round(12).rank().to_numpy(), y[test] == 1
        n = positive.sum()
        areas.append((ranks[positive].sum() - n * (n + 1) / 2) / (n * (~positive).sum()))
    assert abs(ap.cross_validate(rows, [(0.5, 5, 0.1)]).avgMetrics[0] - np.mean(areas)) < 1e-6


def test_sparse_products_equal_dense_ones():
    draw = np.random.default_rng(3)
    dense = draw.normal(size=(40, 30)) * (draw.random((40, 30)) < 0.1)
    rows, slots = np.nonzero(dense)
    sparse = SparseRows(np.searchsorted(rows, np.arange(41)), slots, dense[rows, slots], 30)
    weights, found = draw.normal(size=(30, 19)), draw.normal(size=(40, 19))
    assert np.allclose(sparse @ weights, dense @ weights) and np.allclose(sparse.T @ found, dense.T @ found)


def test_common_slots_are_multiplied_as_a_dense_matrix():
    draw = np.random.default_rng(4)
    slots = np.stack([np.zeros(500, int), 1 + draw.integers(0, 3, 500), 4 + draw.integers(0, 5000, 500)], axis=1)
    rows = SparseRows(np.arange(0, 1501, 3), slots.ravel(), draw.normal(size=1500), 5004)
    held, matrix, *others = rows._parts()
    assert held.tolist() == [0, 1, 2, 3] and matrix.shape == (500, 4) and [len(o) for o in others] == [500] * 3
    dense = np.zeros((500, 5004))
    dense[np.repeat(np.arange(500), 3), rows.slots] = rows.values
    weights, found = draw.normal(size=(5004, 11)), draw.normal(size=(500, 11))
    assert np.allclose(rows @ weights, dense @ weights) and np.allclose(rows.T @ found, dense.T @ found)


def test_a_feature_with_ten_thousand_levels(spark):
    """Made-up rows: one number and one of 10,000 levels each. The best point is refitted as it was compared."""
    from pyspark.ml.linalg import Vectors
    draw = np.random.default_rng(14)
    number, level = draw.normal(50, 2, 3000), draw.integers(0, 10_000, 3000)
    y = (number - 50 + 3 * (level % 2) + draw.normal(0, 1, 3000) > 1.5).astype(float)
    rows = spark.createDataFrame([(Vectors.sparse(10_001, [0, 1 + int(b)], [float(a), 1.0]), float(c), i % 10)
                                  for i, (a, b, c) in enumerate(zip(number, level, y))], ["features", "label", "fold"])
    found = ap.cross_validate(rows, [(0.5, 15, 0.001), (0.5, 5, 10.0)])
    x = np.zeros((3000, 10_001))
    x[:, 0], x[np.arange(3000), 1 + level] = number, 1
    _, weights, intercept = next(ap.elastic_net_path(x, y, 0.5, 0.001, [15]))
    assert found.avgMetrics[0] > max(0.7, found.avgMetrics[1])
    assert np.allclose(found.bestModel.coefficients, weights, atol=1e-6) and abs(found.bestModel.intercept - intercept) < 1e-4


def test_factors_and_the_saved_model_give_the_scores(spark, folder, tmp_path):
    t = Tables(spark, folder)
    clean = ap.clean_applicants(t.applicants, t.targets)
    encoder, encoded = ap.encode(clean)
    points = [(0.1, 10, 0.01)]
    fitted = ap.ResponseModel(encoded, points, ap.cross_validate(encoded, points), encoder)
    known = {r.row_no: r.probability for r in fitted.scores.collect()}
    factors = {r.slot: r for r in fitted.factors(ap.categorical_levels(clean)).collect()}
    slots = ap.applicant_features_long(clean).toPandas()
    assert len(factors) == 1 + encoded.first().features.size and factors[-1].column_name == "intercept"
    slots["z"] = slots["value"] * slots["slot"].map(lambda s: factors[s].coefficient)
    z = slots.groupby("row_no")["z"].sum() + factors[-1].coefficient
    assert all(abs(1 / (1 + np.exp(-z[k])) - p) < 1e-9 for k, p in known.items())
    fitted.save(str(tmp_path / "model"))
    again = {r.row_no: r.probability for r in ap.applicant_scores_job(spark, folder, str(tmp_path / "model")).collect()}
    assert known.keys() == again.keys() and all(abs(known[k] - again[k]) < 1e-12 for k in known)
    assert ap.new_applicant_scores_job(spark, folder, str(tmp_path / "model")).count() == ap.unanswered(t.applicants, t.targets).count()


def test_the_fit_has_equal_shares_for_all_cores(spark, folder, monkeypatch):
    """The tables are one file each, which a single task reads."""
    given = []

    def no_fit(encoded, points):
        given.append(encoded)
        return ap.CrossValidated([0.5] * len(points), ap.LogisticModel(np.zeros(encoded.first().features.size), 0.0))

    monkeypatch.setattr(ap, "cross_validate", no_fit)
    ap.fitted_response_model(spark, folder)
    sizes = given[0].rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    assert len(sizes) == spark.sparkContext.defaultParallelism and max(sizes) < 2 * sum(sizes) / len(sizes)


def test_the_step_is_sought_once_for_each_left_out_fold():
    draw = np.random.default_rng(15)
    x, y, folds = draw.normal(size=(300, 4)), (draw.random(300) < 0.4).astype(float), np.arange(300) % 3
    left_out, reg = np.array([0, 1, 2, -1] * 2), np.repeat([0.01, 0.1], 4)
    kept = [x[folds != f] for f in left_out]
    n, mean, deviation = np.array([len(k) for k in kept]), *(np.stack([of(k) for k in kept], 1) for of in (lambda k: k.mean(0), lambda k: k.std(0, ddof=1)))
    paths = []

    def total(*at):
        paths.append(at[0].shape[1])
        return ap._sums(x, y, folds, *at)

    [(_, weights, _)] = ap.elastic_net_paths(total, n, mean, deviation, left_out, np.full(8, 0.5), reg, [30])
    assert paths == [4] * 21 + [8] * 30
    for i, fold in enumerate(left_out):
        [(_, alone, _)] = ap.elastic_net_path(x[folds != fold], y[folds != fold], 0.5, reg[i], [30])
        assert np.allclose(weights[:, i], alone)


def test_standard_rows_multiply_like_dense_ones():
    draw = np.random.default_rng(16)
    slots = np.stack([np.zeros(500, int), 1 + draw.integers(0, 3, 500), 4 + draw.integers(0, 5000, 500)], axis=1)
    rows = SparseRows(np.arange(0, 1501, 3), slots.ravel(), draw.normal(50, 1, size=1500), 5004)
    dense = np.zeros((500, 5004))
    dense[np.repeat(np.arange(500), 3), rows.slots] = rows.values
    center, scale = dense.mean(axis=0), draw.random(5004)
    standard, dense = StandardRows(rows, center, scale), (dense - center) * scale
    weights, found = draw.normal(size=(5004, 40)), draw.normal(size=(500, 40))
    assert np.allclose(standard @ weights, dense @ weights) and np.allclose(standard.T @ found, dense.T @ found)
    assert standard.held.tolist() == [0, 1, 2, 3] and len(standard.cells) == 1000


def test_a_path_that_has_arrived_takes_no_part_in_later_sums():
    draw = np.random.default_rng(17)
    x, y = draw.normal(size=(200, 3)), np.arange(200) % 2.0
    parts = []

    def total(*at):
        parts.append(at[0].shape[1])
        return ap._sums(x, y, np.zeros(200), *at)

    n, mean, deviation = np.full(2, 200), np.tile(x.mean(axis=0)[:, None], 2), np.tile(x.std(axis=0, ddof=1)[:, None], 2)
    left_out, elastic_net = np.array([-1, -1]), np.array([1.0, 0.1])
    [(_, weights, _)] = ap.elastic_net_paths(total, n, mean, deviation, left_out, elastic_net, np.array([5.0, 0.001]), [400])
    assert parts[21] == 2 and parts[-1] == 1 and len(parts) < 421
    assert not weights[:, 0].any()
    [(_, longer, _)] = ap.elastic_net_paths(total, n, mean, deviation, left_out, elastic_net, np.array([5.0, 0.001]), [4000])
    assert np.allclose(weights, longer, atol=1e-7)


def test_sparse_and_dense_vectors_make_one_block(spark):
    from pyspark.ml.linalg import Vectors
    rows = spark.createDataFrame([(i, v) for i, v in enumerate([Vectors.dense([1.0, 0.0, 3.0]), Vectors.sparse(3, [2], [3.0]),
                                                               Vectors.sparse(3, [], []), Vectors.dense([0.0, 0.0, 3.0])])], ["i", "features"])
    model = ap.LogisticModel(np.array([0.5, 7.0, -1.0]), 0.25)
    found = [r.p for r in rows.select("i", model.probability("features").alias("p")).orderBy("i").collect()]
    assert np.allclose(found, 1 / (1 + np.exp([2.25, 2.75, -0.25, 2.75]))) and found[1] == found[3]


def test_held_out_scores_that_differ_by_rounding_are_ties():
    vectors = pa.array([{"type": 0, "size": 3, "indices": [0, 1], "values": [1.0, 1.0]}, {"type": 0, "size": 3, "indices": [2], "values": [1.0]}],
                       pa.struct([("type", pa.int8()), ("size", pa.int32()), ("indices", pa.list_(pa.int32())), ("values", pa.list_(pa.float64()))]))
    batch = pa.record_batch([vectors, pa.array([1.0, 0.0]), pa.array([0, 0])], ["features", "y", "fold"])
    [found] = ap._held_out_scores([batch], np.array([[0.1], [0.2], [0.3]]), np.array([0]))
    assert 0.1 + 0.2 != 0.3 and found.column(1).to_pylist() == [0.3, 0.3]
