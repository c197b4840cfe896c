"""JSON validity tests built from Spark's JSON and variant expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_one_json_value(text: Column) -> Column:
    """True when ``text`` is exactly one strict JSON value.

    ``try_parse_json`` refuses NaN/Infinity and repeated keys but ignores text
    after the first value, so two array-length probes also check that nothing
    follows it: ``[text]`` must hold one element and ``[text,0]`` two.  A
    trailing ``]`` fools either probe alone, never both.  Leading or trailing
    JSON white space must be stripped by the caller.
    """
    return F.coalesce(
        text.isNotNull()
        & F.try_parse_json(text).isNotNull()
        & (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1)
        & (F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2),
        F.lit(False),
    )


def is_json_array(text: Column) -> Column:
    """True when ``text`` is exactly one strict JSON array."""
    return is_one_json_value(text) & F.coalesce(
        F.try_variant_get(F.try_parse_json(text), "$", "array<variant>").isNotNull(),
        F.lit(False),
    )


def json_field(v: Column, path: str) -> Column:
    """The variant at ``path``; SQL NULL when absent, a variant null for JSON null."""
    return F.try_variant_get(v, path, "variant")


def json_text(v: Column, path: str) -> Column:
    """The value at ``path`` as text: strings as-is, numbers as decimal text."""
    return F.try_variant_get(v, path, "string")
