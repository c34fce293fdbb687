"""Row generators: user-defined functions that expand one record into zero or more records.

A generator is a named transform that returns an array of structs. In SQL, join them to their source row with
``LATERAL VIEW inline(name(...))``, or use ``LATERAL VIEW OUTER`` to keep rows that yield nothing. Don't write that
as ``LEFT JOIN LATERAL``, which Spark 4.1 turns into an inner join.
"""

from collections.abc import Callable, Iterable
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.expressions import ColumnOrName
from rollbook.functions.registry import Transform, apply_transform, transform


def register_row_generator(
    schema: str,
) -> Callable[[Callable[..., Iterable[tuple]]], Transform]:
    """Register a Python function that yields records of the given columns, such as ``"port int, protocol string"``.

    It is called with each row's values, maps as dictionaries, in Arrow batches. Where column functions can build the
    list, register them with ``@transform`` instead, and no Python runs.
    """

    def decorator(func: Callable[..., Iterable[tuple]]) -> Transform:
        @wraps(func, assigned=("__name__", "__doc__"))
        def wrapper(*values: ColumnOrName) -> Column:
            return F.udf(
                lambda *row: list(func(*row)), f"array<struct<{schema}>>", useArrow=True
            )(*values)

        del wrapper.__wrapped__
        return transform(wrapper)

    return decorator


def apply_row_generator(
    df: DataFrame, generator_name: str, *args: ColumnOrName, keep_empty: bool = False
) -> DataFrame:
    """Explode each row into one row per record that the named generator yields, appending the record's columns.

    A row that yields nothing is dropped or, with ``keep_empty``, kept once with nulls. No shuffle is required.
    """
    records = apply_transform(generator_name, *args)
    return df.select("*", F.inline_outer(records) if keep_empty else F.inline(records))
