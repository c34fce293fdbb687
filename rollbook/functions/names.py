"""Inflection of collection and field names: pluralization, case conversion and indefinite articles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.registry import transform

# Plural suffixes where dropping the "s" is not enough, mapped to their singular forms.
SINGULAR_ENDINGS = {
    "cies": "cy",
    "xies": "xy",
    "ries": "ry",
    "xes": "x",
    "esses": "ess",
}
# Singular suffixes that are pluralized by adding "es", and by replacing "y" with "ies".
ES_ENDINGS = r"[sxz]|[^aeioudgkprt]h"
IES_ENDINGS = r"[crx]y"
# Word boundary patterns for camelCase names, applied in order.
WORD_BOUNDARIES = (r"(.)([A-Z][a-z0-9]+)", r"([a-z0-9])([A-Z])")


@transform
def singular(name: Column) -> Column:
    """Singularize a name, e.g. ``securityPolicies`` to ``securityPolicy``.

    If the name ends in one of ``SINGULAR_ENDINGS``, every occurrence of that suffix is replaced.
    """
    special_cases = [
        F.when(
            name.endswith(suffix), F.replace(name, F.lit(suffix), F.lit(replacement))
        )
        for suffix, replacement in SINGULAR_ENDINGS.items()
    ]
    return F.coalesce(*special_cases, F.regexp_replace(name, r"s\z", ""))


@transform
def plural(name: Column) -> Column:
    """Pluralize a name, e.g. ``address`` to ``addresses``."""
    suffix = F.when(name.rlike(rf"(?:{ES_ENDINGS})\z"), "es").otherwise("s")
    needs_ies = name.rlike(rf"{IES_ENDINGS}\z")
    return F.when(needs_ies, F.regexp_replace(name, r"y\z", "ies")).otherwise(
        F.concat(name, suffix)
    )


@transform
def spoken(name: Column, delimiter: str = " ") -> Column:
    """Convert a camelCase name to delimited lowercase words, e.g. ``nodeGroup`` to ``node group``."""
    return F.lower(
        F.array_join(
            F.regexp_extract_all(name, F.lit(r"[a-zA-Z][^A-Z]*"), 0), delimiter
        )
    )


@transform
def article(noun: Column) -> Column:
    """Return ``an`` if the noun starts with a lowercase vowel, otherwise ``a``."""
    return F.when(noun.rlike(r"\A[aeiou]"), "an").when(noun.isNotNull(), "a")


@transform
def counted(number: Column, noun: str, plural_noun: str | None = None) -> Column:
    """Format a count with the singular or plural noun, e.g. ``1 day`` or ``3 days``."""
    word = F.when(number == 1, noun).otherwise(plural_noun or f"{noun}s")
    return F.concat(number.cast("string"), F.lit(" "), word)


@transform
def constant_name(name: Column) -> Column:
    """Convert camelCase to UPPER_SNAKE_CASE, e.g. ``backendVPNGateways`` to ``BACKEND_VPN_GATEWAYS``."""
    for boundary in WORD_BOUNDARIES:
        name = F.regexp_replace(name, "(?d)" + boundary, "$1_$2")
    return F.upper(name)


@transform
def camel_case(name: Column) -> Column:
    """Convert snake_case to camelCase, e.g. ``working_dir`` to ``workingDir``.

    Names that don't begin in snake_case are returned unchanged.
    """

    def capitalize_unless_first(word: Column, index: Column) -> Column:
        initial = F.upper(F.substring(word, 1, 1))
        return F.when(index == 0, word).otherwise(F.overlay(word, initial, 1, 1))

    words = F.transform(
        F.split(F.lower(name), r"[-_. ](?=[a-z])"), capitalize_unless_first
    )
    is_snake_case = name.contains("_") & name.rlike(r"\A[a-zA-Z]+_[a-zA-Z]")
    return F.when(is_snake_case, F.array_join(words, "")).otherwise(name)
