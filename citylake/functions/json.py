"""Typed access into JSON held in Spark's variant type.

Accessors take the variant column's name and build one SQL expression each, so a
wide projection costs one call into the JVM per column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def vpath(*keys: str) -> str:
    """JSON path of plain keys (letters, digits, underscore)."""
    return "$" + "".join(f".{k}" for k in keys)


def _ref(v: str) -> str:
    return f"`{v}`" if "." not in v else v


def jtype_sql(v: str, *keys: str) -> str:
    return f"schema_of_variant(variant_get({_ref(v)}, '{vpath(*keys)}', 'variant'))"


def jtype(v: str, *keys: str) -> Column:
    """JSON type of the value at ``keys``: STRING, BIGINT, BOOLEAN, OBJECT<...>, ARRAY<...>, VOID for null; NULL when absent."""
    return F.expr(jtype_sql(v, *keys))


def jtext(v: str, *keys: str) -> Column:
    """The value when it is a JSON string, else NULL."""
    return F.expr(f"CASE WHEN {jtype_sql(v, *keys)} = 'STRING' THEN try_variant_get({_ref(v)}, '{vpath(*keys)}', 'string') END")


def jstr(v: str, *keys: str) -> Column:
    """The value written as text: strings as they are, true/false, numbers; NULL when null or absent."""
    return F.expr(f"try_variant_get({_ref(v)}, '{vpath(*keys)}', 'string')")


def jget(v: str, spark_type: str, *keys: str) -> Column:
    return F.expr(f"try_variant_get({_ref(v)}, '{vpath(*keys)}', '{spark_type}')")


def is_object(v: str, *keys: str) -> Column:
    t = jtype_sql(v, *keys) if keys else f"schema_of_variant({_ref(v)})"
    return F.expr(f"coalesce(startswith({t}, 'OBJECT'), false)")


def is_array(v: str, *keys: str) -> Column:
    return F.expr(f"coalesce(startswith({jtype_sql(v, *keys)}, 'ARRAY'), false)")


def is_integer(t: Column) -> Column:
    """Whether a JSON type is a whole number that fits a column; 5.0 is a decimal."""
    return t.isin(*INTEGER_TYPES)


def jarray(v: str, *keys: str) -> Column:
    """The array at ``keys`` as array<variant>; NULL when it is not an array."""
    return F.expr(
        f"CASE WHEN startswith({jtype_sql(v, *keys)}, 'ARRAY') THEN try_variant_get({_ref(v)}, '{vpath(*keys)}', 'array<variant>') END"
    )
