"""Column functions. None of them raise on bad data: invalid input returns null or a specified default.

Importing this package registers the built-in transforms so that listings can call them by name.
"""

from rollbook.functions import (
    arrays,
    csv_text,
    durations,
    maps,
    names,
    paths,
    sizes,
    text,
    times,
)

__all__ = [
    "arrays",
    "csv_text",
    "durations",
    "maps",
    "names",
    "paths",
    "sizes",
    "text",
    "times",
]
