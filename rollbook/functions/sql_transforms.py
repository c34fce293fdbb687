"""Expose registered transforms as session-scoped SQL functions.

During query analysis, Spark replaces each SQL call with the expression that the column function builds.
Each transform therefore has a single definition, gives the same results everywhere, accepts any input type, and
supports code generation. Using ``CREATE FUNCTION ... RETURN`` would require a second definition with fixed types, and
Spark rejects such functions in ``ORDER BY``, lambdas and generators.
"""

import inspect
import typing
from collections.abc import Callable, Mapping
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession

from rollbook.functions.registry import Transform, get_transforms

_REGISTERED_BY_SESSION: WeakKeyDictionary[SparkSession, dict[str, Transform]] = (
    WeakKeyDictionary()
)
_ANALYSIS_LOCK = Lock()


def register_sql_transforms(spark: SparkSession) -> None:
    """Make all currently registered transforms callable from the session's SQL statements and filter expressions.

    Arguments can be positional or named, as in ``segment(name, 3, undefined => '-')``. Parameters that take a plain
    Python value require a SQL constant, and parameters that take a per-element function require a field name.
    """
    registered = _REGISTERED_BY_SESSION.setdefault(spark, {})
    if pending := {
        name: function
        for name, function in get_transforms().items()
        if registered.get(name) is not function
    }:
        function_registry = spark._jsparkSession.sessionState().functionRegistry()
        for name, function in pending.items():
            function_registry.createOrReplaceTempFunction(
                name, _SqlFunction(spark, function), "scala_udf"
            )
        registered |= pending


def run_statement(
    statement: str, parameters: Mapping[str, object] | None, **views: DataFrame
) -> DataFrame:
    """Run a SQL statement with ``:named`` parameters against the given views, with all transforms available."""
    spark = next(iter(views.values())).sparkSession
    register_sql_transforms(spark)
    # Temp views are session-scoped, so no other thread may replace them until the statement has been analyzed.
    with _ANALYSIS_LOCK:
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        return spark.sql(statement, dict(parameters or {}))


class _SqlFunction:
    """Py4J callback that Spark invokes with the argument expressions of a SQL function call."""

    class Java:
        implements = ["scala.Function1"]

    def __init__(self, spark: SparkSession, function: Transform):
        self._session = spark._jsparkSession
        self._jvm = spark._jvm
        self._function = function

    def apply(self, arguments):
        parameters = inspect.signature(self._function).parameters
        ordered_params = list(parameters.values())
        args = []
        kwargs = {}
        for index in range(arguments.size()):
            argument = arguments.apply(index)
            if argument.nodeName() == "NamedArgumentExpression":
                kwargs[argument.key()] = self._value(
                    argument.value(), parameters.get(argument.key())
                )
            else:
                args.append(
                    self._value(
                        argument, ordered_params[min(index, len(ordered_params) - 1)]
                    )
                )
        return self._session.expression(self._function(*args, **kwargs)._jc)

    def _value(self, expression, parameter: inspect.Parameter | None):
        param_type = (
            Column
            if parameter is None or parameter.annotation is parameter.empty
            else parameter.annotation
        )
        expects_callable = typing.get_origin(param_type) is Callable
        if not expects_callable and Column in (
            param_type,
            *typing.get_args(param_type),
        ):
            return Column(
                getattr(
                    self._jvm, "org.apache.spark.sql.classic.ExpressionUtils"
                ).column(expression)
            )
        if not expression.foldable():
            raise ValueError(
                f"the {parameter.name} of {self._function.__name__} must be a constant"
            )
        constant = _literal_to_python(expression.eval(None), expression.dataType())
        return (lambda element: element[constant]) if expects_callable else constant


def _literal_to_python(value, data_type):
    """Convert an evaluated Catalyst literal to a Python value."""
    if value is None or isinstance(value, int | float):
        return value
    if data_type.typeName() == "array":
        return [
            _literal_to_python(element, data_type.elementType())
            for element in value.array()
        ]
    return value.toString()
