"""Expression helpers shared by all column functions."""

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce, wraps

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name, which may be dotted, to a Column. Columns are returned unchanged."""
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, so that dots and backticks in it are treated literally."""
    return f"`{name.replace('`', '``')}`"


def as_condition(condition: Column | str | None) -> Column:
    """Convert a Column or SQL string to a filter predicate. None or a blank string matches every row."""
    if isinstance(condition, Column):
        return condition
    return F.expr(condition) if condition and condition.strip() else F.lit(True)


def aliased(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column in a mapping to its key."""
    return [column.alias(name) for name, column in columns.items()]


def record(**fields: Column) -> Column:
    """Build a struct with the given fields."""
    return F.struct(*aliased(fields))


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``.

    Spark does no common subexpression elimination across lambdas or conditional branches, so an expensive
    value used there would otherwise be recomputed for each element or branch.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def built_once(build: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize an expression builder, since each node costs a JVM call. Calls with Column arguments aren't cached."""
    cache = {}

    @wraps(build)
    def wrapper(*args, **kwargs) -> Column:
        if any(isinstance(arg, Column) for arg in (*args, *kwargs.values())):
            return build(*args, **kwargs)
        if (key := repr((args, kwargs))) not in cache:
            cache[key] = build(*args, **kwargs)
        return cache[key]

    return wrapper


def null_as_false(condition: Column) -> Column:
    """Return ``condition`` with null treated as false."""
    return F.coalesce(condition, F.lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. Returns false if there are none."""
    return reduce(operator.or_, list(conditions) or [F.lit(False)])


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND. Returns true if there are none."""
    return reduce(operator.and_, list(conditions) or [F.lit(True)])


def first_matching_label(
    cases: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the first label whose condition is true, or ``default`` if none is."""
    if not cases:
        return F.lit(default).cast("string")
    (label, condition), *remaining_cases = cases.items()
    case_expr = F.when(condition, label)
    for label, condition in remaining_cases:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def all_matching_labels(cases: Mapping[str, Column]) -> Column:
    """Return an array of all labels whose condition is true, in the order given."""
    # Removing a placeholder keeps the conditions in codegen; array_compact would force interpreted evaluation.
    placeholder = "-" + max(cases, key=len, default="")
    labels = F.array(
        *[
            F.when(condition, label).otherwise(placeholder)
            for label, condition in cases.items()
        ]
    )
    return F.array_remove(labels.cast("array<string>"), placeholder)


def full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches. Unlike ``$``, the end anchor rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact for all 64-bit values."""
    return F.call_function("div", dividend - F.pmod(dividend, divisor), F.lit(divisor))


def is_finite(number: ColumnOrName) -> Column:
    """Return whether a number is neither null, NaN nor infinite. Relies on Spark ordering NaN above infinity."""
    number = as_column(number)
    return number.isNotNull() & (F.abs(number) < float("inf"))


def sum_or_zero(amount: ColumnOrName) -> Column:
    """Return the aggregate sum, or 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0))
