"""Sample-level models for measurement, concentration class and depth.

The models predict future samples, so they use a time-based split: samples dated on or after
``test_from`` are held out from training. Numeric targets are modelled as ln(1 + value).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wrackline.cleaning.rules import clean_samples, clean_value
from wrackline.fields import CONCENTRATION_CLASSES, HIGH_CLASSES
from wrackline.functions.dates import date_literal
from wrackline.functions.numbers import finite_or_null, parse_typed_number
from wrackline.functions.text import strip
from wrackline.models.additive import classify, regress, traits
from wrackline.operators.frames import drop_computed_nulls
from wrackline.operators.joins import lookup_join
from wrackline.sources.scratch import materialize

TEST_START_DATE = date(2021, 1, 1)


def _normalize_method_and_setting() -> list[Column]:
    """Trim and lowercase the raw method and setting, which distinguishes them as well as full cleaning does."""
    source_columns = {"method": "sampling_method", "setting": "marine_setting"}
    return [
        F.lower(strip(F.col(column))).alias(name)
        for name, column in source_columns.items()
    ]


def _grid_cell_sql(degrees: int) -> str:
    return f"concat(floor(latitude / {degrees}), '/', floor(pmod(longitude, 360) / {degrees}))"


def _log_bucket_sql(column: str) -> str:
    return f"floor(log1p(abs({column})) * 2 + 0.5)"


def _build_feature_exprs(test_from: date) -> dict[str, str]:
    """Return SQL expressions for the features available before a sample is analysed."""
    return {
        "unit": "lower(trim(unit))",
        "method": "method",
        "setting": "setting",
        "ocean": "lower(ocean)",
        "region": "lower(region)",
        "wide_square": _grid_cell_sql(10),
        "narrow_square": _grid_cell_sql(2),
        "depth": _log_bucket_sql("water_sample_depth"),
        "month": "month(full_date)",
        # Three-year periods counted back from the test start; later samples use the most recent period.
        "period": f"greatest({test_from.year - 1} - year(full_date), 0) DIV 3",
    }


def _build_dated_examples(
    samples: DataFrame, target: Column, test_from: date
) -> DataFrame:
    cleaned = clean_samples(
        samples.select("*", *_normalize_method_and_setting()),
        keep=("sample_id", "method", "setting"),
    )
    dated = drop_computed_nulls(cleaned, "full_date")
    is_test = (F.col("full_date") >= date_literal(test_from)).alias("is_test")
    return materialize(
        dated.select(
            "sample_id", is_test, target, traits(_build_feature_exprs(test_from))
        )
    ).dropna()


def predict_measurement(
    samples: DataFrame, test_from: date = TEST_START_DATE
) -> DataFrame:
    """Return ``actual`` and ``predicted`` pollution for each dated raw sample with a non-negative measurement."""
    examples = _build_dated_examples(
        samples,
        F.expr("IF(measurement >= 0, log1p(measurement), NULL) AS actual"),
        test_from,
    )
    return regress(examples, "actual", ~F.col("is_test")).select(
        "sample_id", "is_test", "actual", "predicted"
    )


def high_pollution_risk(
    samples: DataFrame, test_from: date = TEST_START_DATE
) -> DataFrame:
    """Return ``is_high`` (High or above) and its predicted ``risk`` for each dated raw sample with a standard class."""
    class_text = F.col("concentration_class_text")
    is_high = F.when(
        class_text.isin(*CONCENTRATION_CLASSES), class_text.isin(*HIGH_CLASSES)
    ).alias("is_high")
    predictions = classify(
        _build_dated_examples(samples, is_high, test_from), "is_high", ~F.col("is_test")
    )
    return predictions.selectExpr(
        "sample_id", "is_test", "is_high", "probability AS risk"
    )


def impute_depth(samples: DataFrame, test_from: date = TEST_START_DATE) -> DataFrame:
    """Return a ``predicted`` depth for each raw sample, based on its method, setting and ocean bottom depth.

    ``row_use`` is ``fill`` where no valid depth was reported, and otherwise ``train`` or ``test``.
    Samples with identical features are aggregated into one weighted row for training and prediction.
    """
    reported_depth = finite_or_null(F.col("water_sample_depth"))
    derived_columns = {
        "actual": F.when(reported_depth >= 0, F.log1p(reported_depth)),
        "bottom": parse_typed_number(F.col("ocean_bottom_depth")),
        "is_late": clean_value("full_date") >= date_literal(test_from),
    }
    row_use = (
        F.when(F.col("actual").isNull(), "fill")
        .when(F.col("is_late"), "test")
        .otherwise("train")
    )
    group_key = F.struct(
        *_normalize_method_and_setting(),
        F.expr(_log_bucket_sql("bottom")).alias("bottom"),
    )
    df = samples.withColumns(derived_columns)
    df = materialize(
        df.select(
            "sample_id",
            row_use.alias("row_use"),
            "actual",
            group_key.alias("situation"),
        )
    )

    # Include interaction terms because the effect of bottom depth varies by method and setting.
    feature_exprs = {
        "method": "method",
        "setting": "setting",
        "bottom": "bottom",
        "method_in_setting": "concat(method, '/', setting)",
        "setting_over_bottom": "concat(setting, '/', bottom)",
        "method_over_bottom": "concat(method, '/', bottom DIV 2)",
    }
    train_target = F.when(F.col("row_use") == "train", F.col("actual"))
    groups = df.groupBy("situation").agg(
        F.count(train_target).alias("weight"), F.avg(train_target).alias("mean")
    )
    groups = materialize(
        groups.select("*", "situation.*").select(*groups.columns, traits(feature_exprs))
    )
    predictions = regress(groups, "mean", F.col("weight") > 0).select(
        "situation", "predicted"
    )
    joined = lookup_join(df, predictions, ["situation"])
    return joined.selectExpr(
        "sample_id", "row_use", "actual", "greatest(predicted, 0) AS predicted"
    )
