"""Test models against simple baselines on held-out data, and check their behaviour on edge cases."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    get_data_dir,
    run_reference_sql,
    assign_sample_ids,
    create_raw_samples,
    collect_sorted,
    create_session,
)
from wrackline.models import additive, queries, samples
from wrackline.sources.tables import read_table


@pytest.fixture(scope="module")
def folder() -> str:
    return get_data_dir("sf0.01")


def rmse(errors: pd.Series) -> float:
    return math.sqrt((errors**2).mean())


def error_ratio_to_baseline(
    train: pd.DataFrame, test: pd.DataFrame, group_col: str
) -> float:
    """Return the ratio of the model's test RMSE to that of a group-mean baseline."""
    group_means = train.groupby(train[group_col].fillna("(none)")).actual.mean()
    baseline = (
        test[group_col].fillna("(none)").map(group_means).fillna(train.actual.mean())
    )
    return rmse(test.predicted - test.actual) / rmse(baseline - test.actual)


def test_measurement_model_beats_unit_mean_baseline(spark, folder):
    predictions = (
        queries.predict_measurement(spark, folder)
        .toPandas()
        .merge(run_reference_sql(folder, "clean_samples"))
    )
    assert np.allclose(predictions.actual, np.log1p(predictions.measurement))
    assert predictions.is_test.equals(predictions.full_date >= "2021-01-01")
    assert (
        error_ratio_to_baseline(
            predictions[~predictions.is_test], predictions[predictions.is_test], "unit"
        )
        <= 0.9
    )


def test_holdout_samples_do_not_leak_into_training(spark, awkward_folder):
    raw_df = read_table(spark, awkward_folder, "plastic_samples")
    altered_df = raw_df.withColumn(
        "measurement", F.expr("measurement * IF(full_date LIKE '%2022', 1000, 1)")
    )
    before, after = (
        samples.predict_measurement(df).orderBy("sample_id").toPandas()
        for df in (raw_df, altered_df)
    )
    assert not before.actual.equals(after.actual)
    assert np.allclose(before.predicted, after.predicted)


def test_pollution_risk_model_meets_auc_threshold(spark, folder):
    predictions = queries.high_pollution_risk(spark, folder).toPandas()
    test = predictions[predictions.is_test]
    n_positive = test.is_high.sum()
    n_negative = (~test.is_high).sum()
    auc = (test.risk.rank()[test.is_high].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )
    assert predictions.risk.between(0, 1).all()
    assert auc >= 0.75


def test_depth_model_beats_method_mean_baseline(spark, folder):
    predictions = (
        queries.impute_depth_model(spark, folder)
        .toPandas()
        .merge(run_reference_sql(folder, "clean_samples"))
    )
    train = predictions[predictions.row_use == "train"]
    test = predictions[predictions.row_use == "test"]
    assert (predictions.predicted >= 0).all()
    assert error_ratio_to_baseline(train, test, "sampling_method") <= 0.98


def test_richness_model_generalizes_to_held_out_grid_cells(spark, folder):
    predictions = queries.species_richness_model(spark, folder).toPandas()
    train = predictions[predictions.row_use == "train"]
    test = predictions[predictions.row_use == "test"]
    assert ((np.floor(test.latitude) + np.floor(test.longitude)) % 5 == 0).all()
    assert rmse(test.predicted - test.actual) <= 0.6 * rmse(
        train.actual.mean() - test.actual
    )


def test_clusters_are_compact_and_points_belong_to_nearest_centroid(spark, folder):
    clustered = queries.cluster_locations(spark, folder).toPandas()
    points = clustered[["z_pollution", "z_species"]]
    centroids = points.groupby(clustered.cluster_no).mean()
    sq_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [1, 2, 3, 4]
    assert np.allclose(points.groupby(clustered.unit).mean(), 0, atol=1e-5)
    assert (sq_distances.argmin(axis=1) + 1 == clustered.cluster_no).all()
    assert (
        sq_distances[clustered.index, clustered.cluster_no - 1].sum()
        <= 0.38 * ((points - points.mean()) ** 2).to_numpy().sum()
    )


def assert_solves_normal_equations(trend: pd.DataFrame, train: pd.DataFrame) -> None:
    y = np.log1p(train.measurement)
    design = pd.get_dummies(
        train[["year", "sampling_method", "region", "unit"]].astype(str), dtype=float
    )
    design -= design.mean()
    coefs = pd.Series(
        np.linalg.solve(design.T @ design + np.eye(design.shape[1]), design.T @ y),
        design.columns,
    )

    trend = trend.sort_values("year")
    assert list(trend.n_measured) == list(y.groupby(train.year).size())
    assert np.allclose(trend.raw_index, np.exp(y.groupby(train.year).mean() - y.mean()))
    assert np.allclose(
        trend.adjusted_index,
        np.exp(coefs[[f"year_{year}" for year in trend.year]]),
        1e-9,
        0,
    )


def test_adjusted_trend_solves_normal_equations(spark, awkward_folder):
    train = (
        run_reference_sql(awkward_folder, "shown_samples")
        .dropna(subset="year")
        .query("measurement >= 0")
    )
    assert_solves_normal_equations(
        queries.method_adjusted_trend(spark, awkward_folder).toPandas(), train
    )


def test_adjusted_trend_is_exact_with_high_cardinality_factor(spark, folder_with):
    rng, n_rows = np.random.default_rng(1), 6_000
    years = rng.integers(1990, 2020, n_rows)
    factors = {
        "sampling_method": (years + rng.integers(0, 4, n_rows)) // 6,
        "region": np.arange(n_rows) % 1_200,
    }
    train = (
        pd.DataFrame(factors)
        .astype(str)
        .assign(year=years, unit="u", measurement=rng.lognormal(years / 10 - 199))
    )
    rows = (
        train.assign(full_date=[f"1-1-{year}" for year in years])
        .drop(columns="year")
        .to_dict("records")
    )
    trend_df = queries.method_adjusted_trend(
        spark, folder_with(plastic_samples=assign_sample_ids(rows))
    )
    assert_solves_normal_equations(trend_df.toPandas(), train)


def test_models_learn_rare_level_of_high_cardinality_factor(spark):
    df = spark.range(20_008).selectExpr(
        "IF(id < 20000, id % 1000, -1) AS place", "id >= 20000 AS is_high"
    )
    df = df.select(
        "*", F.expr("10D * int(is_high) AS level"), additive.traits({"place": "place"})
    )
    predictions_df = additive.regress(df, "level", F.lit(True), penalty=2.0)
    assert predictions_df.where("is_high").first().predicted == pytest.approx(8, 0.01)

    mean_probs_df = (
        additive.classify(df, "is_high", F.lit(True), penalty=0.1)
        .groupBy("is_high")
        .avg("probability")
    )
    probs = dict(mean_probs_df.collect())
    logits = {is_high: math.log(prob / (1 - prob)) for is_high, prob in probs.items()}
    # At the optimum, each coefficient times the penalty equals the sum of its rows' residuals.
    assert probs[True] > 0.8
    assert 0.1 * (logits[True] - logits[False]) == pytest.approx(
        8 * (1 - probs[True]) + 20 * probs[False], 1e-5
    )


def create_nested_locations(spark, weight: float):
    """Create weighted rows with three nested, and therefore collinear, factors: spot within bay within sea."""
    df = spark.range(0, 6_000, 1, 2).selectExpr(
        "int(sqrt(id * 40)) AS spot", "id % 7 AS gear", "sin(id) + 2 AS y"
    )
    df = df.selectExpr(
        "*",
        "spot DIV 6 AS bay",
        "spot DIV 60 AS sea",
        f"{weight}D * (1 + gear) AS weight",
    )
    return df.select(
        "*", additive.traits({name: name for name in ("sea", "spot", "gear", "bay")})
    )


@pytest.mark.parametrize("weight", [1, 10_000])
def test_solver_iterations_stay_bounded_as_sample_weight_grows(
    spark, monkeypatch, weight
):
    original_solver = additive._conjugate_gradients
    directions = []

    def solver_spy(matvec, *args):
        return original_solver(
            lambda direction: directions.append(direction) or matvec(direction), *args
        )

    monkeypatch.setattr(additive, "_conjugate_gradients", solver_spy)
    additive.fit_ridge(create_nested_locations(spark, weight), "y", penalty=3.0)
    assert 0 < len(directions) <= 10


def test_feature_pairs_are_aggregated_without_row_explosion(spark, monkeypatch):
    factors = {f"one_of_{n}": f"id % {n}" for n in range(2, 12)}
    df = spark.range(0, 20_000, 1, 2).select(
        F.sin("id").alias("y"), additive.traits(factors)
    )
    original_to_arrow = type(df).toArrow
    collected_dfs = []
    monkeypatch.setattr(
        type(df),
        "toArrow",
        lambda sums_df: collected_dfs.append(sums_df) or original_to_arrow(sums_df),
    )
    additive.fit_ridge(df, "y", penalty=3.0)

    def get_max_output_rows(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return get_max_output_rows(node.plan())
        metric = node.metrics().get("numOutputRows")
        children = node.children()
        child_counts = [
            get_max_output_rows(children.apply(i)) for i in range(children.size())
        ]
        return max([metric.get().value() if metric.isDefined() else 0, *child_counts])

    assert [
        get_max_output_rows(sums_df._jdf.queryExecution().executedPlan().executedPlan())
        for sums_df in collected_dfs
    ] == [20_000]


@pytest.mark.parametrize(
    "dense_traits", [16, 2_048], ids=["some traits fit", "all traits fit"]
)
def test_ridge_fit_is_exact_regardless_of_dense_feature_limit(
    spark, monkeypatch, dense_traits
):
    monkeypatch.setattr(additive, "DENSE_TRAITS", dense_traits)
    monkeypatch.setattr(additive, "BLOCK_ROWS", 700)
    df = create_nested_locations(
        create_session(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "400"}),
        1,
    )
    fitted = additive.regress(df, "y", F.lit(True), penalty=3.0).toPandas()

    design = (
        pd.get_dummies(fitted[["sea", "spot", "gear", "bay"]].astype(str))
        .assign(intercept=1)
        .to_numpy(float)
    )
    weighted_design_t = design.T * fitted.weight.to_numpy()
    penalties = np.diag([3.0] * (design.shape[1] - 1) + [0.0])
    coefs = np.linalg.solve(
        weighted_design_t @ design + penalties, weighted_design_t @ fitted.y
    )
    assert np.allclose(fitted.predicted, design @ coefs, 1e-9, 0)


def test_classify_raises_when_fit_does_not_converge(spark, monkeypatch):
    monkeypatch.setattr(additive, "MAX_NEWTON_STEPS", 1)
    df = spark.range(50).select(
        F.expr("id < 9 AS is_high"), additive.traits({"half": "id < 25"})
    )
    with pytest.raises(additive.ConvergenceError):
        additive.classify(df, "is_high", F.lit(True))


@pytest.mark.parametrize(
    ("job", "estimate", "eligible"),
    [
        (
            queries.predict_measurement,
            "predicted",
            "full_date.notna() and measurement >= 0",
        ),
        (queries.impute_depth_model, "predicted", "sample_id.notna()"),
        (
            queries.high_pollution_risk,
            "risk",
            "full_date.notna() and concentration_class_text in ('Very Low', 'Low', 'Medium', 'High', 'Very High')",
        ),
    ],
    ids=["measurement", "depth", "risk"],
)
def test_every_eligible_edge_case_sample_gets_finite_prediction(
    spark, awkward_folder, job, estimate, eligible
):
    predictions = job(spark, awkward_folder).toPandas()
    assert sorted(predictions.sample_id) == sorted(
        run_reference_sql(awkward_folder, "clean_samples").query(eligible).sample_id
    )
    assert np.isfinite(predictions[estimate]).all()


def test_every_in_range_edge_case_location_gets_one_finite_richness_prediction(
    spark, awkward_folder
):
    predictions = queries.species_richness_model(spark, awkward_folder).toPandas()
    in_range = run_reference_sql(awkward_folder, "dim_location").query(
        "-90 <= latitude <= 90 and -180 <= longitude <= 540"
    )
    assert sorted(zip(predictions.latitude, predictions.longitude)) == sorted(
        zip(in_range.latitude, in_range.longitude)
    )
    assert (predictions.row_use == "fill").equals(predictions.actual.isna())
    assert np.isfinite(predictions.predicted).all()


def test_clustering_handles_few_locations_and_scales_constant_features_to_zero(
    spark, folder_with
):
    locations = [{"latitude": float(i), "longitude": 0.0} for i in range(3)]
    data_dir = folder_with(
        plastic_samples=assign_sample_ids(
            location | {"unit": "u", "measurement": m}
            for location, m in zip(locations, [0.0, 9.0, -1.0])
        ),
        species_richness=[
            location | {"species_count": count}
            for location in locations
            for count in (7, -3, None)
        ],
    )
    rows = collect_sorted(queries.cluster_locations(spark, data_dir))
    assert rows == [("u", 0.0, 0.0, -1.0, 0.0, 1), ("u", 1.0, 0.0, 1.0, 0.0, 2)]


@pytest.mark.parametrize(
    "day", ["1-1-2000", "1-1-2024"], ids=["all alike", "nothing to train on"]
)
def test_models_handle_constant_or_empty_training_data(spark, day):
    raw_df = create_raw_samples(
        spark,
        [{"full_date": day, "measurement": 2.0, "concentration_class_text": "High"}]
        * 3,
    )
    assert [
        math.isfinite(row.predicted)
        for row in samples.predict_measurement(raw_df).collect()
    ] == [True] * 3
    assert [
        0 <= row.risk <= 1 for row in samples.high_pollution_risk(raw_df).collect()
    ] == [True] * 3
