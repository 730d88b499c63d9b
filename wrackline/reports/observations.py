"""Report data access for samples and species estimates, backed by raw tables or a star schema.

Reports are written against the :class:`Observations` interface. In both backends a sample has a
code for each label: either its raw text or its dimension key. Samples are aggregated by those
codes first, so only the few resulting groups need to be cleaned or looked up.

Labels that differ only in case or accents are treated as equal and shown in their canonical
spelling. This is the minimum spelling across all samples, so filters do not affect it.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wrackline.cleaning.labels import canonical_spelling
from wrackline.cleaning.rules import (
    clean_labels,
    clean_species,
    clean_value,
    depth_band,
)
from wrackline.fields import LABEL_FIELDS, NUMERIC_FIELDS, POSITION_FIELDS
from wrackline.functions.dates import ALL_DATES, DateWindow, date_key, date_from_key
from wrackline.functions.literals import typed_literal
from wrackline.operators.concurrency import computed_once, map_concurrently
from wrackline.operators.joins import lookup_join
from wrackline.operators.ranking import repeat_rows
from wrackline.sources.scratch import materialize
from wrackline.sources.tables import raw_tables, read_table
from wrackline.warehouse.locations import build_locations_and_estimates
from wrackline.warehouse.model import (
    CONCENTRATION,
    DATE,
    LABEL_DIMENSIONS,
    LOCATION,
    SAMPLE_FACT,
    SPECIES_FACT,
    YEAR,
    Star,
)

_LABELS = (*LABEL_FIELDS, "country")
_STATISTICS = (
    "count(*) AS n_samples",
    "count(measurement) AS n_measured",
    "sum(measurement) AS total",
    "var_pop(measurement) * count(measurement) AS squares",
)


class Observations(ABC):
    """Storage-independent interface to cleaned samples and species estimates.

    In addition to the 13 cleaned fields, a sample has ``year``, ``month``, ``depth_band`` and
    ``is_classed``, which is true when it has both a class range and a class text.
    """

    # Columns that identify a location. Sorting by them is equivalent to sorting by position.
    location_key: tuple[str, ...]

    _samples: DataFrame

    def samples(self, *fields: str) -> DataFrame:
        """Return one row per sample with the given fields."""
        return self.decode(self.coded(*fields)).select(*fields)

    def coded(self, *fields: str, window: DateWindow = ALL_DATES) -> DataFrame:
        """Return the given fields for samples in ``window``, with labels left encoded as ``<label>_code``."""
        return self._samples.filter(self._within(window)).select(
            *map(self._coded_field, fields)
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Replace each ``<label>_code`` column with its canonical label."""
        for label in _LABELS:
            code_col = f"{label}_code"
            if code_col in df.columns:
                df = lookup_join(
                    df, self.spellings(label).drop("spelling"), [code_col]
                ).drop(code_col)
        return df

    def spellings(self, label: str) -> DataFrame:
        """Return a lookup table from ``<label>_code`` to its cleaned ``spelling`` and canonical ``<label>``."""
        return self._exact_spellings(label).withColumn(
            label, canonical_spelling("spelling")
        )

    def summarize(self, *group_by: str, window: DateWindow = ALL_DATES) -> DataFrame:
        """Compute ``n_samples`` and measurement statistics for each group of samples in ``window``.

        The statistics are ``n_measured``, ``total``, ``mean`` and the sample standard deviation ``sd``.
        ``n_samples`` includes samples without a measurement. Null keys form their own group.
        """
        partials_df = self._partial_summaries(group_by, window)
        # Partial sums of squared deviations are additive after correcting for each partial mean's
        # offset from the group mean.
        group_window = Window.partitionBy(*group_by)
        partials_df = partials_df.withColumn(
            "centre",
            F.try_divide(
                F.sum("total").over(group_window),
                F.sum("n_measured").over(group_window),
            ),
        )
        squared_deviations_sql = (
            "squares + n_measured * pow(try_divide(total, n_measured) - centre, 2)"
        )
        return partials_df.groupBy(*group_by).agg(
            F.expr("sum(n_samples) AS n_samples"),
            F.expr("sum(n_measured) AS n_measured"),
            F.expr("sum(total) AS total"),
            F.expr("try_divide(sum(total), sum(n_measured)) AS mean"),
            F.expr(
                f"sqrt(try_divide(sum({squared_deviations_sql}), sum(n_measured) - 1)) AS sd"
            ),
        )

    @property
    @abstractmethod
    def estimates(self) -> DataFrame:
        """The number of species rows, ``n_estimates``, per location and ``species_count``.

        A location with no species rows may be absent or appear once with a null count.
        """

    @abstractmethod
    def located_estimates(self) -> DataFrame:
        """Return each species row with the ``location_id``, position and ``n_samples`` of its location.

        A location with no species rows appears once, with a null ``species_count``.
        """

    @abstractmethod
    def with_position(self, df: DataFrame) -> DataFrame:
        """Ensure that a DataFrame with the location key also has ``latitude`` and ``longitude``."""

    @abstractmethod
    def _stored_field(self, field: str) -> Column:
        """Return an expression over the stored samples for a cleaned field or label code."""

    @abstractmethod
    def _within(self, window: DateWindow) -> Column:
        """Return a predicate matching stored samples in the date window."""

    @abstractmethod
    def _exact_spellings(self, label: str) -> DataFrame:
        """Return one row per ``<label>_code`` in use, with its cleaned ``spelling``."""

    @abstractmethod
    def _partial_summaries(
        self, group_by: tuple[str, ...], window: DateWindow
    ) -> DataFrame:
        """Return :func:`_aggregate_measurements` results per combination of codes, with canonical labels."""

    def _coded_field(self, field: str) -> Column:
        if field == "depth_band":
            return depth_band(self._stored_field("water_sample_depth")).alias(field)
        return self._stored_field(field).alias(
            f"{field}_code" if field in _LABELS else field
        )


def _aggregate_measurements(df: DataFrame) -> DataFrame:
    """Compute partial aggregates of ``measurement``, grouped by all other columns."""
    return df.groupBy(*df.drop("measurement").columns).agg(*map(F.expr, _STATISTICS))


class RawObservations(Observations):
    """Observations read directly from the raw tables, without loading a warehouse first.

    Any other raw column, such as ``sample_id`` or ``country``, can also be requested as a field.
    """

    location_key = POSITION_FIELDS

    def __init__(self, samples: DataFrame, species: DataFrame | None = None):
        self._samples = samples
        self._species = species

    @property
    def estimates(self) -> DataFrame:
        located_species_df = clean_species(self._raw_species()).dropna(
            subset=POSITION_FIELDS
        )
        return located_species_df.groupBy(*POSITION_FIELDS, "species_count").agg(
            F.count("*").alias("n_estimates")
        )

    def located_estimates(self) -> DataFrame:
        _, estimates_df = build_locations_and_estimates(
            self._samples, self._raw_species()
        )
        return estimates_df.dropna(subset=LOCATION.key)

    def with_position(self, df: DataFrame) -> DataFrame:
        return df

    def _raw_species(self) -> DataFrame:
        if self._species is None:
            raise ValueError("this report needs species estimates as well as samples")
        return self._species

    def _stored_field(self, field: str) -> Column:
        if field in (*NUMERIC_FIELDS, "full_date"):
            return clean_value(field)
        if field in ("year", "month"):
            return F.date_part(F.lit(field), clean_value("full_date"))
        if field == "is_classed":
            return F.expr(
                " AND ".join(f"{name} IS NOT NULL" for name in CONCENTRATION.fields)
            )
        return F.col(field)

    def _within(self, window: DateWindow) -> Column:
        return window.contains(clean_value("full_date"))

    def _exact_spellings(self, label: str) -> DataFrame:
        codes_df = (
            self._samples.select(label)
            .dropna()
            .distinct()
            .withColumn(f"{label}_code", F.col(label))
        )
        return clean_labels(codes_df).withColumnRenamed(label, "spelling")

    def _partial_summaries(
        self, group_by: tuple[str, ...], window: DateWindow
    ) -> DataFrame:
        # Samples outside the date window still affect the canonical spelling. Aggregating them as
        # separate groups and filtering afterwards avoids a second scan.
        columns = [
            self._coded_field(field).alias(field)
            for field in (*group_by, "measurement")
        ]
        partials_df = clean_labels(
            _aggregate_measurements(
                self._samples.select(*columns, self._within(window).alias("is_within"))
            )
        )
        return partials_df.withColumns(
            {label: canonical_spelling(label) for label in group_by if label in _LABELS}
        ).filter("is_within")


class StarObservations(Observations):
    """Observations read from a star schema. Date filters are pushed down to the sample fact table scan."""

    location_key = (LOCATION.key,)

    _DIMENSION_OF = {
        field: dimension for dimension in LABEL_DIMENSIONS for field in dimension.fields
    }

    def __init__(self, star: Star):
        self._star = star
        self._samples = star[SAMPLE_FACT]

    @property
    def estimates(self) -> DataFrame:
        return self._sites.select(LOCATION.key, "species_count", "n_estimates")

    def located_estimates(self) -> DataFrame:
        return repeat_rows(self._sites, "n_estimates", "row_no").drop("row_no")

    @computed_once
    def _sites(self) -> DataFrame:
        """:attr:`estimates`, with each location's position and ``n_samples``."""
        sample_counts_df = self._samples.groupBy(LOCATION.key).agg(
            F.count("*").alias("n_samples")
        )
        locations_df = (
            self._star[LOCATION.table]
            .join(sample_counts_df, LOCATION.key, "left")
            .fillna({"n_samples": 0})
        )
        fact_counts_df = (
            self._star[SPECIES_FACT].groupBy(LOCATION.key, "species_count").count()
        )
        # The species fact table repeats each estimate once per sample at its location.
        n_estimates = F.expr("count DIV greatest(n_samples, 1)")
        return materialize(
            fact_counts_df.join(locations_df, LOCATION.key)
            .withColumn("n_estimates", n_estimates)
            .drop("count")
        )

    def with_position(self, df: DataFrame) -> DataFrame:
        return lookup_join(
            df, self._star[LOCATION.table], self.location_key, "inner", stored=True
        )

    def _stored_field(self, field: str) -> Column:
        if field in self._DIMENSION_OF:
            return F.col(self._DIMENSION_OF[field].key)
        if field == "full_date":
            return date_from_key(F.col(DATE.key))
        derived_exprs = {
            "year": f"int({DATE.key} DIV 10000)",
            "month": f"int({DATE.key} DIV 100 % 100)",
            "is_classed": f"{CONCENTRATION.key} IS NOT NULL",
        }
        return F.expr(derived_exprs.get(field, field))

    def _within(self, window: DateWindow) -> Column:
        in_window = window.contains(F.col(DATE.key), stored_as=date_key)
        return (
            in_window & window.touches(F.col(YEAR))
            if YEAR in self._samples.columns
            else in_window
        )

    def _exact_spellings(self, label: str) -> DataFrame:
        dimension = self._DIMENSION_OF[label]
        return self._star[dimension.table].selectExpr(
            f"{dimension.key} AS {label}_code", f"{label} AS spelling"
        )

    def _partial_summaries(
        self, group_by: tuple[str, ...], window: DateWindow
    ) -> DataFrame:
        partials_df = self._coded_summaries(group_by, window)
        for label in set(group_by) & set(_LABELS):
            partials_df = partials_df.join(
                self.spellings(label).drop("spelling"), f"{label}_code", "left"
            )
        return partials_df

    def _coded_summaries(
        self, group_by: tuple[str, ...], window: DateWindow
    ) -> DataFrame:
        return _aggregate_measurements(
            self.coded(*group_by, "measurement", window=window)
        )


class PreaggregatedObservations(StarObservations):
    """Star schema observations with samples pre-aggregated in a single scan for reuse across reports.

    The aggregates cover any summary grouped by a subset of one of the ``groupings``, within ``window``
    or over all dates. They also identify the dimension members in use, and only those determine a
    label's canonical spelling.
    """

    def __init__(
        self, star: Star, groupings: Sequence[tuple[str, ...]], window: DateWindow
    ):
        super().__init__(star)
        self._groupings, self._window = groupings, window
        fields = list(dict.fromkeys(chain(*groupings)))
        column_by_field = dict(zip(fields, self.coded(*fields).columns))
        in_window = self._within(window).alias("is_within")
        samples_df = self._samples.select(
            *map(self._coded_field, fields), "measurement", in_window
        )
        grouping_sets = [
            ["is_within", *map(column_by_field.get, grouping)] for grouping in groupings
        ]
        grouped_by = F.array_compact(
            F.array(
                *[
                    F.when(F.grouping(column) == 0, field)
                    for field, column in column_by_field.items()
                ]
            )
        )
        aggregates = samples_df.groupingSets(
            grouping_sets, "is_within", *column_by_field.values()
        )
        aggregates = aggregates.agg(
            *map(F.expr, _STATISTICS), F.sort_array(grouped_by).alias("grouped_by")
        )
        self._tallies = materialize(aggregates)

        def build_spelling_lookup(label: str) -> DataFrame:
            used_spellings_df = self._exact_spellings(label).join(
                self._tallies, column_by_field[label], "left_semi"
            )
            return materialize(
                used_spellings_df.withColumn(label, canonical_spelling("spelling"))
            )

        labels = [field for field in fields if field in _LABELS]
        self._spellings = dict(
            zip(
                labels,
                map_concurrently(
                    samples_df.sparkSession, build_spelling_lookup, labels
                ),
            )
        )

    def spellings(self, label: str) -> DataFrame:
        return (
            self._spellings[label]
            if label in self._spellings
            else super().spellings(label)
        )

    def _coded_summaries(
        self, group_by: tuple[str, ...], window: DateWindow
    ) -> DataFrame:
        grouping = next(
            (
                grouping
                for grouping in self._groupings
                if set(group_by) <= set(grouping)
            ),
            None,
        )
        if grouping is None or window not in (self._window, ALL_DATES):
            return super()._coded_summaries(group_by, window)
        partials_df = self._tallies.filter(
            F.col("grouped_by") == typed_literal(sorted(grouping), "array<string>")
        )
        return (
            partials_df.filter("is_within") if window == self._window else partials_df
        )


def load_sample_observations(spark: SparkSession, data_dir: str) -> RawObservations:
    """Load the samples in ``data_dir`` for reporting."""
    return RawObservations(read_table(spark, data_dir, "plastic_samples"))


def load_observations(spark: SparkSession, data_dir: str) -> RawObservations:
    """Load the samples and species estimates in ``data_dir`` for reporting."""
    return RawObservations(*raw_tables(spark, data_dir))
