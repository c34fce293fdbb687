"""Column functions for parsing resource names and URIs such as ``projects/P/zones/Z/instances/ID``.

Segments are delimited by slashes, and empty segments are counted.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.arrays import sublist
from rollbook.functions.expressions import first_matching_label
from rollbook.functions.registry import transform
from rollbook.functions.text import captured

# Captures the location when it is followed by at least a collection and an ID.
LOCATION_PATTERN = r"locations/(.*)/.*/"
# Captures a resource name up to the end of its region, then matches the zone suffix.
ZONAL_PATTERN = r"(projects/[-a-z0-9]+/locations/[a-z]+-[a-z]+[0-9])[-a-z0-9]*"
# Matches a segment of only dots, which could allow path traversal out of the destination folder.
UNSAFE_PATTERN = r"/\.+(/|$)"


@transform
def basename(path: Column) -> Column:
    """Return the last path segment."""
    return F.substring_index(path, "/", -1)


@transform
def folder(path: Column) -> Column:
    """Return the path up to and including the last slash, or an empty string if there is no slash."""
    return F.left(path, F.length(path) - F.length(basename(path)))


@transform
def dirname(path: Column) -> Column:
    """Return the path before the last slash, or null if there is no slash."""
    return F.when(
        path.contains("/"), F.left(path, F.length(path) - F.length(basename(path)) - 1)
    )


@transform
def enclosing_folders(path: Column) -> Column:
    """Return all ancestor folders: the root (an empty string) and every prefix that ends in a slash."""
    depths = F.sequence(
        F.lit(0), F.length(path) - F.length(F.replace(path, F.lit("/")))
    )
    return F.transform(
        depths,
        lambda depth: F.when(depth == 0, "").otherwise(
            F.concat(
                F.call_function("substring_index", path, F.lit("/"), depth), F.lit("/")
            )
        ),
    )


@transform
def segment(path: Column, index: int) -> Column:
    """Return the segment at a zero-based index, or null if out of range. Negative indexes count from the end."""
    return F.try_element_at(
        F.split(path, "/"), F.lit(index if index < 0 else index + 1)
    )


@transform
def segments(path: Column, start: int = 0, stop: int | None = None) -> Column:
    """Return the segments in the slice ``[start:stop]``, joined with slashes."""
    return F.array_join(sublist(F.split(path, "/"), start, stop), "/")


@transform
def scope(path: Column, *collections: str) -> Column:
    """Return the text after the last ``/collection/`` for the first matching collection, or else the basename.

    The collections default to ``zones``, then ``regions``.
    """
    markers = [f"/{collection}/" for collection in collections or ("zones", "regions")]
    suffixes = [
        F.when(path.contains(marker), F.substring_index(path, marker, -1))
        for marker in markers
    ]
    return F.coalesce(*suffixes, basename(path))


@transform
def project_suffix(path: Column) -> Column:
    """Return the text after the last ``/projects/``, or the whole path if there is none."""
    return F.substring_index(path, "/projects/", -1)


@transform
def project_id(uri: Column) -> Column:
    """Extract the segment after the first ``/projects/``, or null if there is none."""
    return captured(uri, r"/projects/([^/]*)")


@transform
def location(path: Column) -> Column:
    """Extract the location from a resource name, or null if there is none."""
    return captured(path, "(?d)" + LOCATION_PATTERN)


@transform
def full_name(path: Column, project: str) -> Column:
    """Qualify a resource name with ``project`` unless it already includes a project."""
    return F.when(path.rlike(r"projects/[^/]"), path).otherwise(
        F.concat(F.lit(f"projects/{project}/"), path)
    )


@transform
def regional_name(path: Column) -> Column:
    """Replace the first zone in a resource name with that zone's region."""
    return F.regexp_replace(path, rf"(?s)\A(.*?){ZONAL_PATTERN}", "$1$2")


@transform
def location_class(location_id: Column) -> Column:
    """Classify a location ID as ``zone`` (three hyphen-separated parts), ``region`` (two) or ``other``."""
    num_parts = F.array_size(F.split(location_id, "-"))
    return first_matching_label(
        {
            "zone": num_parts == 3,
            "region": num_parts == 2,
            "other": num_parts.isNotNull(),
        }
    )


@transform
def zone_region(location_id: Column) -> Column:
    """Return the region of a zone, or null if the location is not a zone."""
    return F.when(
        location_class(location_id) == "zone", F.substring_index(location_id, "-", 2)
    )


@transform
def image_name(url: Column) -> Column:
    """Strip the scheme and digest from an image URL."""
    return F.substring_index(F.regexp_replace(url, r"(?s)\A.*?//", ""), "@", 1)


@transform
def joined_path(path: Column, part: Column) -> Column:
    """Join two path components with exactly one slash."""
    slash = F.lit("/")
    return F.concat(F.rtrim(path, slash), slash, F.ltrim(part, slash))


@transform
def is_unsafe(path: Column) -> Column:
    """Check whether copying to this path could write outside the destination (path traversal)."""
    return path.rlike("(?d)" + UNSAFE_PATTERN)
