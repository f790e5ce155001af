"""Keep a table's own columns apart from those that an operator works with."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def apart(*used: str) -> Callable:
    """Decorate an operator that returns the columns of its table: all but ``used`` pass through it under neutral names.

    So a column may have any name, also one that the operator gives to a column of its own on the way.  A column that
    the operator adds replaces one of the table's with the same name.
    """

    def decorate(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(operator)
        def run(table: DataFrame, *args, **options) -> DataFrame:
            names = {f"own_{i}": c for i, c in enumerate(table.columns) if c not in used}
            neutral = {c: n for n, c in names.items()}
            found = operator(table.select(*[F.col(f"`{c}`").alias(neutral.get(c, c)) for c in table.columns]), *args, **options)
            added = set(found.columns) - set(names)
            return found.select(*[F.col(c).alias(names.get(c, c)) for c in found.columns if names.get(c) not in added])

        return run

    return decorate
