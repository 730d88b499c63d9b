"""Array and map literals."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def typed_literal(value: list | tuple | dict, sql_type: str) -> Column:
    """Convert a Python collection to a single literal of ``sql_type``.

    ``F.lit`` needs a JVM call and a plan node per element. This needs one of each regardless of
    size, and Catalyst constant-folds it before any row is read.
    """
    return F.from_json(F.lit(json.dumps(value)), sql_type)
