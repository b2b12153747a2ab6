"""Helpers over VARIANT values parsed from raw JSON text.

Keeping the body as VARIANT preserves the JSON type of every field, which the
validation and profiling jobs need (a number where a string belongs is a defect,
not a value to coerce).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def field(v: Column | str, name: str) -> Column:
    """The field `name` of a JSON object as VARIANT; SQL NULL when absent."""
    vc = F.col(v) if isinstance(v, str) else v
    return F.variant_get(vc, f"$['{name}']", "variant")


def vtype(fv: Column) -> Column:
    """Upper-case VARIANT schema of a value (STRING, BIGINT, OBJECT<...>, VOID ...)."""
    return F.schema_of_variant(fv)


def json_type(fv: Column) -> Column:
    """JSON type name of a VARIANT: object, array, string, number, boolean or null; NULL when absent.

    Containers are recognised by a cast (cheap) rather than by computing their full
    schema, which would walk every nested element.
    """
    t = vtype(fv)
    return (
        F.when(fv.isNull(), F.lit(None).cast("string"))
        .when(F.is_variant_null(fv), "null")
        .when(is_array(fv), "array")
        .when(is_object(fv), "object")
        .when(t == "STRING", "string")
        .when(t == "BOOLEAN", "boolean")
        .otherwise("number")
    )


def json_type_of_text(body: Column, parsed: Column) -> Column:
    """JSON type of valid JSON text from its first non-blank character; 'invalid' when it did not parse."""
    first = F.substring(F.ltrim(F.regexp_replace(body, r"^[ \t\r\n]+", "")), 1, 1)
    return (
        F.when(parsed.isNull(), "invalid")
        .when(first == "{", "object")
        .when(first == "[", "array")
        .when(first == '"', "string")
        .when(first.isin("t", "f"), "boolean")
        .when(first == "n", "null")
        .otherwise("number")
    )


def is_string(fv: Column) -> Column:
    return fv.isNotNull() & (vtype(fv) == "STRING")


def is_array(fv: Column) -> Column:
    return F.coalesce(F.try_variant_get(fv, "$", "array<variant>").isNotNull(), F.lit(False))


def is_object(fv: Column) -> Column:
    return F.coalesce(F.try_variant_get(fv, "$", "map<string,variant>").isNotNull(), F.lit(False))


def is_present(fv: Column) -> Column:
    """The key exists and its value is not JSON null."""
    return fv.isNotNull() & ~F.is_variant_null(fv)


def as_string(fv: Column) -> Column:
    """The value when it is a JSON string, else NULL (numbers are not coerced)."""
    return F.when(is_string(fv), F.variant_get(fv, "$", "string"))


def as_text(fv: Column) -> Column:
    """Strings as they are; other non-null values as compact JSON."""
    return F.when(is_string(fv), F.variant_get(fv, "$", "string")).when(
        is_present(fv), F.to_json(fv)
    )


def as_array(fv: Column) -> Column:
    """array<variant> when the value is a JSON array, else NULL."""
    return F.try_variant_get(fv, "$", "array<variant>")
