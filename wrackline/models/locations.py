"""Location models: species richness regression, and clustering by pollution and biodiversity."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wrackline.analysis.locations import compute_location_means
from wrackline.fields import POSITION_FIELDS
from wrackline.functions.geo import is_valid_position
from wrackline.models.kmeans import fit_centroids, assign_cluster
from wrackline.operators.frames import union_all
from wrackline.operators.joins import lookup_join
from wrackline.sources.scratch import materialize

# Richness is modelled as a Fourier series with this many harmonics in latitude and longitude.
LATITUDE_HARMONICS = 8
LONGITUDE_HARMONICS = 4

_Z_SCORE_COLUMNS = ("z_pollution", "z_species")


def species_richness_model(samples: DataFrame, species: DataFrame) -> DataFrame:
    """Return the ``predicted`` ln(1 + species count) for every valid position in the raw tables.

    ``row_use`` is ``fill`` where the count is missing. Among the other rows, entire one-degree grid
    cells are held out as ``test`` to prevent leakage from nearby training points.
    """
    positions = union_all([samples.select(*POSITION_FIELDS), species]).filter(
        is_valid_position(*map(F.col, POSITION_FIELDS))
    )
    actual = F.expr(
        "log1p(avg(species_count) FILTER (WHERE species_count >= 0)) AS actual"
    )
    is_held_out = "(floor(latitude) + floor(longitude)) % 5 = 0"
    split_expr = f"CASE WHEN actual IS NULL THEN 'fill' WHEN {is_held_out} THEN 'test' ELSE 'train' END"
    df = materialize(
        positions.groupBy(*POSITION_FIELDS)
        .agg(actual)
        .withColumn("row_use", F.expr(split_expr))
    )

    fourier_terms = [
        f"cos({k} * radians(latitude + 90))" for k in range(1, LATITUDE_HARMONICS + 1)
    ]
    fourier_terms += [
        f"{trig_func}({k} * radians(longitude)) * {latitude_term}"
        for k in range(1, LONGITUDE_HARMONICS + 1)
        for trig_func in ("sin", "cos")
        for latitude_term in ("1", "sin(radians(latitude))")
    ]
    df = df.withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(fourier_terms)})"))
    )
    return _with_prediction(df, df.filter("row_use = 'train'")).select(
        *POSITION_FIELDS, "row_use", "actual", "predicted"
    )


def cluster_locations(
    samples: DataFrame, species: DataFrame, n_clusters: int = 4
) -> DataFrame:
    """Cluster locations by log pollution and log richness, standardized within each unit.

    A single k-means model covers all units. Clusters are numbered in order of increasing pollution.
    """
    scores = materialize(
        _compute_z_scores(compute_location_means(samples, species, lowest=0))
    )
    return scores.withColumn(
        "cluster_no",
        assign_cluster(
            fit_centroids(scores, _Z_SCORE_COLUMNS, n_clusters), _Z_SCORE_COLUMNS
        ),
    )


def _with_prediction(df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add ``predicted`` from a ridge regression with a penalty of 1, or 0 if the training set is empty."""
    n_rows, stddev = train_df.agg(F.count("*"), F.stddev_pop("actual")).first()
    if not n_rows:
        return df.withColumn("predicted", F.lit(0.0))
    # MLlib averages the errors, and divides its penalty by the target's standard deviation.
    regression = LinearRegression(
        labelCol="actual",
        predictionCol="predicted",
        standardization=False,
        solver="normal",
    )
    return regression.setRegParam((stddev or 1.0) / n_rows).fit(train_df).transform(df)


def _compute_z_scores(means: DataFrame) -> DataFrame:
    metrics = {"pollution": "avg_measurement", "species": "avg_species"}
    log_means = materialize(
        means.select(
            "unit",
            *POSITION_FIELDS,
            *[F.log1p(mean).alias(metric) for metric, mean in metrics.items()],
        )
    )
    unit_stats = log_means.groupBy("unit").agg(
        *[
            F.expr(
                f"struct(avg({metric}) AS mean, stddev_pop({metric}) AS sd) AS {metric}_norm"
            )
            for metric in metrics
        ]
    )

    def z_score_expr(metric: str) -> str:
        mean = f"{metric}_norm.mean"
        sd = f"{metric}_norm.sd"
        # A standard deviation this small is just floating-point noise between equal means.
        return f"IF({sd} > 1e-14 * {mean}, round(({metric} - {mean}) / {sd}, 6), 0) AS z_{metric}"

    return lookup_join(log_means, unit_stats, ["unit"], "inner").selectExpr(
        "unit", *POSITION_FIELDS, *map(z_score_expr, metrics)
    )
