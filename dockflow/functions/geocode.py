"""Reverse-geocoder replies: address components and the place parts a
station location stores.

All expressions work on the decoded reply with Spark's array
higher-order functions, so a reply is resolved inside the scan task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockflow.functions import payload as J

COMPONENT = "struct<short_name:string,long_name:string,types:array<string>>"
RESULT = f"address_components array<{COMPONENT}>"

# Place types the enrichment looks for, as the geocoder tags them.
POSTAL_CODE = "postal_code"
NEIGHBORHOOD = "neighborhood"
SUBLOCALITY = "sublocality"
COUNTY = "administrative_area_level_2"
STATE = "administrative_area_level_1"

# Names the geocoder uses for "nothing here".
UNUSABLE_NAMES = ("", "0")


def document(body: Column) -> Column:
    """A reply's status and the texts of its results; NULL when it is not a JSON object."""
    return J.document(body, "status:string,results:array<string>")


def component_lists(results: Column) -> Column:
    """Per result its address components, NULL lists kept."""
    return F.transform(results, lambda r: F.from_json(r, RESULT, J.STRICT)["address_components"])


def components(lists: Column) -> Column:
    """All address components of all results in document order (result by
    result).  A result with a NULL or missing list adds none and does not
    empty the whole list."""
    return F.flatten(F.filter(lists, lambda a: a.isNotNull()))


def usable(name: Column) -> Column:
    return name.isNotNull() & ~name.isin(*UNUSABLE_NAMES)


def has_type(c: Column, tag: str) -> Column:
    """The component's types contain ``tag`` exactly (any position)."""
    return F.coalesce(F.array_contains(c["types"], tag), F.lit(False))


def first_name(comps: Column, tag: str, field: str = "short_name") -> Column:
    """``field`` of the first component tagged ``tag`` whose name is usable."""
    hits = F.filter(comps, lambda c: has_type(c, tag) & usable(c[field]))
    return F.get(hits, 0)[field]


def neighborhood_names(comps: Column) -> Column:
    hits = F.filter(comps, lambda c: has_type(c, NEIGHBORHOOD) & usable(c["short_name"]))
    return F.transform(hits, lambda c: c["short_name"])


def second_neighborhood(comps: Column) -> Column:
    """The first usable neighbourhood name after the first one that differs
    from it as exact text."""
    return F.get(F.array_distinct(neighborhood_names(comps)), 1)


def place_parts(comps: Column) -> dict:
    """zip, hood_1, hood_2 and borough with their fallbacks: hood_1 falls
    back to the county, borough to the state's long name; hood_2 has none."""
    return {
        "zip": first_name(comps, POSTAL_CODE),
        "hood_1": F.coalesce(first_name(comps, NEIGHBORHOOD), first_name(comps, COUNTY)),
        "hood_2": second_neighborhood(comps),
        "borough": F.coalesce(first_name(comps, SUBLOCALITY),
                              first_name(comps, STATE, "long_name")),
    }
