"""Strict JSON reading on top of Spark's VARIANT type.

Spark's JSON functions read the first value and ignore whatever follows it. A
text is one complete value only when both ``[text]`` is an array of exactly one
element and ``{"k":text}`` is a valid object: whatever follows the first value
would have to close the array and the object at once, which no character does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellwright.functions.text import strip_ascii_space


def is_complete_json(text: Column) -> Column:
    """True when the text holds exactly one JSON value and nothing after it."""
    as_element = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    as_member = F.json_object_keys(F.concat(F.lit('{"k":'), text, F.lit("}")))
    return F.coalesce((as_element == 1) & as_member.isNotNull(), F.lit(False))


def json_object(text: Column) -> Column:
    """Parse text that must be exactly one JSON object into a VARIANT, else null.

    Standard JSON only (no NaN, comments, single quotes or raw control characters);
    a repeated key keeps its last value (see ``cellwright.session``).

    A text without ``]`` cannot close an array around it, so one parse of ``[text]``
    shows whether it is complete. Only other texts need the check by further parses.
    """
    def only_element(array):
        return F.when(F.variant_get(array, "$[1]", "variant").isNull(), F.variant_get(array, "$[0]", "variant"))

    in_array = let(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), only_element)
    return F.when(strip_ascii_space(text).startswith("{"),
                  F.when(~F.contains(text, F.lit("]")), in_array)
                  .when(is_complete_json(text), F.try_parse_json(text)))


def json_type(value: Column) -> Column:
    """Type name of a VARIANT value: STRING, OBJECT<...>, BIGINT, VOID (JSON null), ..."""
    return F.schema_of_variant(value)


def field(value: Column, name: str) -> Column:
    """One top-level field of a VARIANT object, as a VARIANT (null when absent)."""
    return F.variant_get(value, f"$.{name}", "variant")


def string_field(value: Column, name: str) -> Column:
    """A top-level field that must be a JSON string; null when absent or another type."""
    raw = field(value, name)
    return F.when(json_type(raw) == "STRING", F.variant_get(value, f"$.{name}", "string"))


def as_object_map(value: Column) -> Column:
    """A VARIANT object as map<string, variant>; null when it is not an object."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def all_strings(map_of_variants: Column) -> Column:
    """True when every value of a map<string, variant> is a JSON string."""
    return F.forall(F.map_values(map_of_variants), lambda v: F.schema_of_variant(v) == "STRING")


def first_data_key(text: Column) -> Column:
    """The first key of the top-level ``data`` object in text order (null if none)."""
    parsed = F.from_json(text, "struct<data: map<string,string>>")
    return F.get(F.map_keys(parsed["data"]), 0)


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (a function of one Column).

    Catalyst inlines a derived column into every filter that reads it, so a
    parse read by several checks would run several times; binding it as a
    lambda variable keeps it to one evaluation per expression.
    """
    return F.get(F.transform(F.array(value), body), 0)
