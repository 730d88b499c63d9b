"""Load externally modelled facts in batches, enforcing the warehouse's key constraints."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wrackline.operators.concurrency import run_concurrently
from wrackline.operators.frames import melt, union_all
from wrackline.operators.joins import lookup_join
from wrackline.session import fits_broadcast
from wrackline.sources.scratch import materialize, scratch_scope
from wrackline.sources.store import Transaction, Snapshot, changing, to_nullable_ddl
from wrackline.warehouse.model import (
    DIMENSIONS,
    FOREIGN_KEYS,
    LOCATION,
    PRIMARY_KEYS,
    SAMPLE_FACT,
    SPECIES_FACT,
    Dimension,
    Star,
)

BATCHES = "batches"
FAULTS = "faults"

_ROW_ID_COLUMNS = ("batch_id", "table_name", "row_key")
_UNKNOWN_MEMBER = "unknown_member"


def get_quarantine_table_name(fact: str) -> str:
    """Return the name of the quarantine table for a fact table's rejected batches."""
    return f"rejected_{fact}"


def build_staged_star(
    labels: DataFrame,
    locations: DataFrame,
    sample_facts: DataFrame,
    species_facts: DataFrame,
) -> Star:
    """Map the four staging tables to the eleven star schema tables, without validation.

    Every member keeps its class range, so unexpected values are still checked against the length limit.
    """
    star = {
        dimension.table: labels.filter(f"dim_name = '{dimension.table}'").selectExpr(
            f"member_id AS {dimension.key}",
            "class_range AS concentration_class_range",
            f"label_text AS {dimension.fields[-1]}",
        )
        for dimension in DIMENSIONS
        if dimension != LOCATION
    }
    return star | {
        LOCATION.table: locations,
        SAMPLE_FACT: sample_facts,
        SPECIES_FACT: species_facts,
    }


def load_batches(staged: Star, store: str) -> None:
    """Append valid batches to the two fact tables in ``store``, and quarantine invalid batches in full.

    A row is invalid if its primary key is null or duplicated among staged and already loaded rows, or if
    a foreign key matches no dimension member. The ``batches`` table records each load status and ``faults``
    each violation. Reruns skip loaded batches and revalidate rejected ones.
    """
    spark = staged[SAMPLE_FACT].sparkSession
    with scratch_scope(spark), changing(spark, store) as txn:
        pending = _filter_unloaded_batches(staged, txn)
        faults = materialize(_find_faults({**staged, **pending}, txn))
        batch_statuses = materialize(_assign_load_status(pending, faults))
        rejected = batch_statuses.filter("load_status = 'rejected'").select("batch_id")

        def load(fact: str) -> None:
            txn.append(
                fact,
                lookup_join(
                    pending[fact], rejected, ["batch_id"], "left_anti", stored=True
                ),
            )

        def quarantine(fact: str) -> None:
            rejected_rows = lookup_join(
                pending[fact], rejected, ["batch_id"], "left_semi", stored=True
            )
            txn.merge(
                get_quarantine_table_name(fact),
                rejected_rows,
                ["batch_id"],
                outdated=batch_statuses,
            )

        run_concurrently(
            spark,
            lambda: load(SAMPLE_FACT),
            lambda: load(SPECIES_FACT),
            lambda: quarantine(SAMPLE_FACT),
            lambda: quarantine(SPECIES_FACT),
            lambda: txn.merge(FAULTS, faults, ["batch_id"], outdated=batch_statuses),
            lambda: txn.merge(BATCHES, batch_statuses, ["batch_id"]),
        )


def build_batch_report(snapshot: Snapshot) -> DataFrame:
    """Return each batch's load status and its actual row count across the two fact tables."""
    fact_rows = union_all(
        snapshot.read(fact).select("batch_id") for fact in FOREIGN_KEYS
    )
    loaded_counts = fact_rows.groupBy("batch_id").agg(
        F.count("*").alias("n_loaded_rows")
    )
    return (
        snapshot.read(BATCHES)
        .join(loaded_counts, "batch_id", "left")
        .fillna({"n_loaded_rows": 0})
    )


def _filter_unloaded_batches(staged: Star, txn: Transaction) -> dict[str, DataFrame]:
    if BATCHES not in txn.names:
        return {fact: staged[fact] for fact in FOREIGN_KEYS}
    loaded = txn.read(BATCHES).filter("load_status = 'loaded'").select("batch_id")
    return {
        fact: lookup_join(staged[fact], loaded, ["batch_id"], "left_anti", stored=True)
        for fact in FOREIGN_KEYS
    }


def _find_faults(staged: Star, txn: Transaction) -> DataFrame:
    """Return key constraint violations, one per fact row and invalid column.

    Foreign keys to small dimensions are checked with broadcast joins to avoid a shuffle. For primary keys
    and large dimensions, the invalid ids are found first and then joined back on that column.
    """
    small_dims = [
        dimension
        for dimension in DIMENSIONS
        if fits_broadcast(staged[dimension.table].select(dimension.key))
    ]
    faults = []
    for fact, dimensions in FOREIGN_KEYS.items():
        key = PRIMARY_KEYS[fact]
        fact_df = staged[fact].selectExpr(
            "*", f"'{fact}' AS table_name", f"{key} AS row_key"
        )
        all_keys = fact_df.select(key).union(
            txn.read(fact, if_absent=to_nullable_ddl(staged[fact])).select(key)
        )
        duplicate_keys = all_keys.groupBy(key).count().filter("count > 1").select(key)
        faults.append(
            _build_fault_records(fact_df.filter(F.isnull(key)), key, "null_key")
        )
        faults.append(
            _build_fault_records(
                lookup_join(fact_df, duplicate_keys, [key], "left_semi"),
                key,
                "duplicate_key",
            )
        )
        faults += _find_orphans_by_broadcast(
            fact_df,
            staged,
            [dimension for dimension in dimensions if dimension in small_dims],
        )
        for large_dim in (
            dimension for dimension in dimensions if dimension not in small_dims
        ):
            orphan_keys = (
                fact_df.select(large_dim.key)
                .dropna()
                .distinct()
                .join(staged[large_dim.table], large_dim.key, "left_anti")
            )
            faults.append(
                _build_fault_records(
                    lookup_join(fact_df, orphan_keys, [large_dim.key], "left_semi"),
                    large_dim.key,
                    _UNKNOWN_MEMBER,
                )
            )
    return union_all(faults)


def _build_fault_records(df: DataFrame, column: str, fault: str) -> DataFrame:
    return df.selectExpr(
        *_ROW_ID_COLUMNS,
        f"'{column}' AS column_name",
        f"{column} AS id",
        f"'{fault}' AS fault",
    )


def _find_orphans_by_broadcast(
    df: DataFrame, staged: Star, dimensions: list[Dimension]
) -> Iterator[DataFrame]:
    """Yield foreign key violations for dimensions small enough to broadcast, using a single scan."""
    for dimension in dimensions:
        members = (
            staged[dimension.table]
            .selectExpr(dimension.key, "true AS is_member")
            .distinct()
        )
        df = df.join(F.broadcast(members), dimension.key, "left")
        df = df.withColumn(
            dimension.key, F.expr(f"IF(is_member, NULL, {dimension.key})")
        ).drop("is_member")
    if dimensions:
        unpivoted_df = melt(
            df, [dimension.key for dimension in dimensions], "id", keep=_ROW_ID_COLUMNS
        )
        yield unpivoted_df.dropna(subset="id").withColumn(
            "fault", F.lit(_UNKNOWN_MEMBER)
        )


def _assign_load_status(facts: Star, faults: DataFrame) -> DataFrame:
    # Rows with a duplicate or null key each have exactly one primary key fault. Any other key identifies one row.
    invalid_counts = faults.groupBy("batch_id", "table_name", "row_key").agg(
        F.expr(f"greatest(count_if(fault != '{_UNKNOWN_MEMBER}'), 1) AS n_faulty_rows")
    )
    row_counts = union_all(
        [
            facts[SAMPLE_FACT].selectExpr("batch_id", "1 AS n_sample_rows"),
            facts[SPECIES_FACT].selectExpr("batch_id", "1 AS n_species_rows"),
            invalid_counts.select("batch_id", "n_faulty_rows"),
        ]
    )
    sum_exprs = [
        F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in row_counts.columns[1:]
    ]
    batches = row_counts.groupBy("batch_id").agg(*sum_exprs)
    return batches.selectExpr(
        "*", "IF(n_faulty_rows = 0, 'loaded', 'rejected') AS load_status"
    )
