"""Reading fields out of JSON payload text.

Payloads are parsed once into a VARIANT.  A field counts as a number only when
the JSON value is a number (a quoted "68" is text), and as text only when it is
a JSON string, so type checks never depend on casts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parse_json(text: Column | str) -> Column:
    """VARIANT of the text, or null when it is not one valid JSON value.

    The parser stops after the first value and ignores what follows.  So the text is put
    into an array before its own hash: only one whole value leaves the hash in second
    place, and no text can hold its own hash to close the array early.  An object that
    repeats a key is not valid either.
    """
    return _parsed(text)[0]


def with_json(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``, the ``parse_json`` value of the column ``text``.

    The value comes out of a generator.  The optimizer copies the expression of a plain
    column into every filter and field that uses it, and each copy parses the text anew.
    """
    return df.select("*", F.explode(_parsed(text)).alias(name))


def _parsed(text: Column | str) -> Column:
    """An array with the one value."""
    text = F.col(text) if isinstance(text, str) else text
    mark = F.xxhash64(text)
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    return F.transform(F.array(pair), lambda p: F.when(
        F.try_variant_get(p, "$[1]", "bigint") == mark, F.try_variant_get(p, "$[0]", "variant")))


def is_json_object(text: Column | str, parsed: Column | None = None) -> Column:
    """True when the text is a JSON object (not an array, scalar or broken)."""
    text = F.col(text) if isinstance(text, str) else text
    parsed = parse_json(text) if parsed is None else parsed
    return F.coalesce(parsed.isNotNull() & text.rlike(r"^\s*\{"), F.lit(False))


def _field(parsed: Column, path: str) -> Column:
    return F.try_variant_get(parsed, f"$.{path}", "variant")


def json_type(parsed: Column, path: str) -> Column:
    """Type name of the value at ``path`` (BIGINT, DECIMAL(p,s), STRING, ...)."""
    return F.schema_of_variant(_field(parsed, path))


def json_number(parsed: Column, path: str) -> Column:
    """The value as a double when it is a JSON number, else null."""
    return F.when(~json_type(parsed, path).isin("STRING", "BOOLEAN"),
                  F.try_variant_get(parsed, f"$.{path}", "double"))


def json_text(parsed: Column, path: str) -> Column:
    """The value when it is a JSON string, else null."""
    return F.when(json_type(parsed, path) == "STRING",
                  F.try_variant_get(parsed, f"$.{path}", "string"))


def json_members(objects: DataFrame, name: str) -> DataFrame:
    """One row per member of the JSON objects in the VARIANT column ``name``: the other
    columns, the member's ``key``, its ``value`` and the ``json_type`` of that."""
    members = objects.withColumnRenamed(name, "_object").lateralJoin(
        objects.sparkSession.tvf.variant_explode(F.col("_object").outer()))
    kind = F.schema_of_variant("value")
    named = F.when(kind == "VOID", "null").when(kind.isin("STRING", "BOOLEAN"), F.lower(kind)) \
        .when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array").otherwise("number")
    return members.drop("_object", "pos").withColumn("json_type", named)
