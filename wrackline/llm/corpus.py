"""Give documents a surrogate key that operators can rely on, regardless of their ids and other columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wrackline.functions.bitmaps import bitmap_word_index, bitmap_word_agg
from wrackline.operators.frames import union_all
from wrackline.operators.joins import lookup_join
from wrackline.operators.ranking import number_rows
from wrackline.session import fits_broadcast
from wrackline.sources.scratch import materialize


class Corpus:
    """Assigns each row a ``serial``: a unique, non-null bigint key that preserves id order.

    If the ids already meet these requirements, they are used as serials and no data is copied. Otherwise
    each row is still treated as a separate document. Rows with duplicate ids are ordered by a hash of
    their text, and null ids sort last, or first if ``missing_first`` is set.

    ``texts`` contains ``serial``, the id and ``text``, with null text replaced by an empty string. ``rows``
    contains ``serial`` and all input columns, aliased to avoid collisions with an operator's columns.
    """

    def __init__(
        self,
        documents: DataFrame,
        id_column: str = "doc_id",
        missing_first: bool = False,
    ):
        self._names = documents.columns
        self._id_column = id_column
        self._carried = [f"_column_{index}" for index in range(len(self._names))]
        df = documents.toDF(*self._carried)
        key = self.column(id_column)
        text = self.column("text")

        self._ids_are_serials = (
            df.groupBy(key).count().filter(key.isNull() | (F.col("count") > 1)).count()
            == 0
        )
        if self._ids_are_serials:
            self.rows = df.withColumn("serial", key.cast("bigint"))
        else:
            string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
            id_order = key.asc_nulls_first() if missing_first else key.asc_nulls_last()
            # Use the source partition as the final sort key to spread large groups of identical rows across tasks.
            sort_keys = [
                id_order,
                F.xxhash64(text),
                F.xxhash64(key, *string_columns),
                "_origin",
            ]
            self.rows = number_rows(
                df.withColumn("_origin", F.spark_partition_id()), sort_keys, "serial"
            ).drop("_origin")
        self.texts = self.rows.select(
            "serial", key.alias(id_column), F.coalesce(text, F.lit("")).alias("text")
        )

    def column(self, name: str) -> Column:
        """Return the aliased column in ``rows`` for the input column ``name``."""
        if name not in self._names:
            raise ValueError(
                f"the rows need a column {name}, but have only {', '.join(self._names)}"
            )
        return F.col(self._carried[self._names.index(name)])

    def restore(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Restore the input column names and append ``extra_columns``, which replace input columns of the same name."""
        retained = [
            (alias, name)
            for alias, name in zip(self._carried, self._names)
            if name.lower() not in extra_columns
        ]
        return df.select(
            *[F.col(alias).alias(name) for alias, name in retained], *extra_columns
        )

    def without(self, serials: DataFrame) -> DataFrame:
        """Return the original documents, excluding those whose ``serial`` is in ``serials``."""
        return self.restore(filter_serials(self.rows, serials, keep=False))

    def serials_to_ids(self, df: DataFrame, column: str) -> DataFrame:
        """Replace the serials in ``column`` with the corresponding document ids."""
        if self._ids_are_serials:
            return df
        id_mapping = self.texts.select(
            F.col("serial").alias(column), F.col(self._id_column).alias("_id")
        )
        return (
            lookup_join(df, id_mapping, [column])
            .withColumn(column, F.col("_id"))
            .select(*df.columns)
        )


def filter_serials(df: DataFrame, serials: DataFrame, keep: bool = True) -> DataFrame:
    """Keep the rows whose unique ``serial`` is in ``serials``, or drop them if ``keep`` is false.

    The serials are packed into a bitmap of 64-bit words. If it is small enough to broadcast, the rows and
    their texts are not shuffled. Otherwise the shuffle is free of skew, as each word matches at most 64 rows.
    """
    return _filter_by_bitmap(df, _build_serial_bitmap(serials), keep)


def left_join_on_serial(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left join on a unique ``serial``. If the serial bitmap can be broadcast, only matching rows are shuffled."""
    right = materialize(right)
    bitmap = _build_serial_bitmap(right)
    if not fits_broadcast(bitmap):
        return left.join(right, "serial", "left")
    return union_all(
        [
            _filter_by_bitmap(left, bitmap, keep=True).join(right, "serial"),
            _filter_by_bitmap(left, bitmap, keep=False),
        ]
    )


def _build_serial_bitmap(serials: DataFrame) -> DataFrame:
    return materialize(
        serials.groupBy(bitmap_word_index("serial").alias("_word_no")).agg(
            bitmap_word_agg("serial").alias("_word")
        )
    )


def _filter_by_bitmap(df: DataFrame, bitmap: DataFrame, keep: bool) -> DataFrame:
    bitmap = F.broadcast(bitmap) if fits_broadcast(bitmap) else bitmap
    joined = df.withColumn("_word_no", bitmap_word_index("serial")).join(
        bitmap, "_word_no", "left"
    )
    return joined.filter(
        F.expr("coalesce(getbit(_word, int(serial & 63)) = 1, false)") == keep
    ).select(*df.columns)
