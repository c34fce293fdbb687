"""Registry of transforms: column functions that listings can look up by name."""

import importlib
import pkgutil
from collections.abc import Callable
from functools import cache, wraps
from pathlib import Path

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.expressions import ColumnOrName, as_column

Transform = Callable[..., Column]

_TRANSFORMS: dict[str, Transform] = {}


def transform(function: Transform) -> Transform:
    """Register a column function under its own name.

    The decorated function also accepts a column name as its first argument, and an
    ``undefined`` keyword argument that sets the default value for null results.
    """
    if function.__name__ in _TRANSFORMS:
        raise ValueError(
            f"a transform named {function.__name__!r} is already registered"
        )

    @wraps(function)
    def with_default(value: ColumnOrName, *args, undefined=None, **kwargs) -> Column:
        result = function(as_column(value), *args, **kwargs)
        return result if undefined is None else F.coalesce(result, F.lit(undefined))

    _TRANSFORMS[function.__name__] = with_default
    return with_default


def get_transforms() -> dict[str, Transform]:
    """Return all built-in and user-registered transforms, keyed by name."""
    _register_builtin_transforms()
    return dict(_TRANSFORMS)


def list_transform_names() -> list[str]:
    """Return the sorted names of all registered transforms."""
    return sorted(get_transforms())


def apply_transform(name: str, value: ColumnOrName, *args, **kwargs) -> Column:
    """Call the transform registered as ``name``. Pass ``F.struct("*")`` to apply it to the whole record."""
    if name not in get_transforms():
        raise ValueError(
            f"unknown transform {name!r}; choose from {', '.join(list_transform_names())}"
        )
    return _TRANSFORMS[name](value, *args, **kwargs)


@cache
def _register_builtin_transforms() -> None:
    for module in pkgutil.iter_modules(
        [str(Path(__file__).parent)], prefix=f"{__package__}."
    ):
        importlib.import_module(module.name)
