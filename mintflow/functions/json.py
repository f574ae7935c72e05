"""Reading JSON text columns.

A body is parsed once with ``from_json`` into a struct holding only the
top-level fields a job needs, each as a ``variant``, so scalars can be told
from objects and arrays.  A body that is not one valid JSON object gives NULL.

Use :func:`with_doc` to add the parsed body to a DataFrame: the parse then
runs once per row, also when later filters test the fields it yields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_END = "_end"


def _one_body(text: Column | str, *fields: str) -> Column:
    """An array of one element: the struct of the given fields, or NULL.

    ``from_json`` reads an object and ignores what follows it.  So the body is read as
    the first element of an array whose second one marks its end; text after the object,
    a second object or a syntax error leaves another array or none.
    """
    col = F.col(text) if isinstance(text, str) else text
    schema = ", ".join(f"`{f}`: variant" for f in (*fields, _END))
    both = F.from_json(
        F.concat(F.lit("["), col, F.lit(f',{{"{_END}":true}}]')), f"array<struct<{schema}>>", {"allowSingleQuotes": "false"}
    )
    return F.transform(F.array(both), lambda b: F.when((F.size(b) == 2) & F.get(b, F.lit(1))[_END].isNotNull(), F.get(b, F.lit(0))))


def parse(text: Column | str, *fields: str) -> Column:
    """JSON text to a struct of the given top-level fields as variants; NULL when it is not one valid object."""
    return F.get(_one_body(text, *fields), F.lit(0))


def with_doc(df: DataFrame, text: str, fields: tuple[str, ...], *keep: str, name: str = "doc") -> DataFrame:
    """The ``keep`` columns plus ``name``: column ``text`` parsed by :func:`parse`, once per row.

    The parse is the element of a one-element ``explode``.  A filter on a
    generator's output stays above the generator, so a predicate on a parsed
    field reads the parsed column; after a plain projection the optimizer
    would push the predicate below it and substitute the whole parse into
    every reference (tens of parses per row).  A NULL body gives a NULL
    ``name``; no row is added or dropped.  A column that holds parsed bodies already is
    taken as it is.
    """
    if isinstance(df.schema[text].dataType, StructType):
        return df.select(*keep, F.col(text).alias(name))
    return df.select(*keep, F.explode(_one_body(text, *fields)).alias(name))


def field(doc: Column | str, name: str) -> Column:
    """A top-level field of a parsed body as a variant; NULL when missing or when the body is not valid JSON."""
    return (F.col(doc) if isinstance(doc, str) else doc)[name]


def scalar(value: Column, path: str = "$") -> Column:
    """A JSON scalar as text: NULL when missing, JSON null, an object or an array."""
    raw = value if path == "$" else F.try_variant_get(value, path, "variant")
    kind = F.schema_of_variant(raw)
    return F.when(kind.startswith("OBJECT") | kind.startswith("ARRAY"), F.lit(None).cast("string")).otherwise(
        F.try_variant_get(raw, "$", "string")
    )


def text(value: Column, path: str = "$") -> Column:
    """A JSON value as text: strings unquoted, objects and arrays as JSON text."""
    return F.try_variant_get(value, path, "string")


def items(value: Column, path: str = "$") -> Column:
    """A JSON array as ``array<variant>``; NULL when missing or not an array."""
    return F.try_variant_get(value, path, "array<variant>")


def is_non_array(value: Column) -> Column:
    """True when the value is present, not JSON null and not an array."""
    return value.isNotNull() & ~F.is_variant_null(value) & ~F.schema_of_variant(value).startswith("ARRAY")
