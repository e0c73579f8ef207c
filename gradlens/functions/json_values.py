"""JSON values as VARIANT: strict element parsing, truthiness, and typed reads of loose values.

Export elements are parsed once into VARIANT; key lookups, type tests and conversions then run
as built-in expressions without re-parsing text. Each helper refers to its input value once or
twice only, so that the optimizer can push predicates through them without multiplying work.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import clean_date, clean_float, clean_text

# VARIANT type names (leading word of schema_of_variant) and the JSON type they stand for.
_JSON_TYPES = {"OBJECT": "object", "ARRAY": "array", "STRING": "string", "BOOLEAN": "boolean", "VOID": "null",
               "BIGINT": "number", "INT": "number", "SMALLINT": "number", "TINYINT": "number",
               "DECIMAL": "number", "DOUBLE": "number", "FLOAT": "number"}
# Compact JSON text of the falsy values: null, "", false, [], {}; numeric zeros are matched below.
_FALSY_JSON = ["null", '""', "false", "[]", "{}"]
_ZERO_JSON = r"^-?0+(\.0*)?([eE][+-]?[0-9]+)?$"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_element(body) -> Column:
    """The single JSON value of ``body`` as VARIANT; SQL null when the text is not exactly one
    valid JSON value (surrounding white space allowed, trailing data rejected).

    The text is parsed once inside brackets, followed by its own hash. Only an array of exactly two
    elements that ends in that hash is accepted: a parser that stops after the first complete value
    never gets to the hash, and no text can hold its own.
    """
    text = _c(body)
    seal = F.sha2(text, 256)
    arr = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), seal, F.lit('"]'))), "$", "array<variant>")
    nothing = F.lit(None).cast("variant")
    start = F.struct(F.lit(0).alias("n"), nothing.alias("v"), nothing.alias("last"))
    return F.aggregate(
        arr, start,
        lambda acc, x: F.struct((acc["n"] + 1).alias("n"), F.when(acc["n"] == 0, x).otherwise(acc["v"]).alias("v"), x.alias("last")),
        lambda acc: F.when((acc["n"] == 2) & (F.try_variant_get(acc["last"], "$", "string") == seal), acc["v"]))


def variant_type(v: Column) -> Column:
    """'object', 'array', 'string', 'number', 'boolean' or 'null'; SQL null for SQL null."""
    names = F.create_map(*[F.lit(x) for kv in _JSON_TYPES.items() for x in kv])
    # The schema of an object spells out all that it holds, so objects are told without it.
    is_object = F.try_variant_get(v, "$", "struct<>").isNotNull()
    return F.when(is_object, F.lit("object")).otherwise(
        F.try_element_at(names, F.regexp_extract(F.schema_of_variant(v), r"^[A-Z]+", 0)))


def get_key(obj: Column, key: str) -> Column:
    """Value of a top-level key as VARIANT; SQL null when the key is absent."""
    escaped = key.replace("\\", "\\\\").replace('"', '\\"')
    return F.try_variant_get(obj, f'$["{escaped}"]', "variant")


def get_keys(obj: Column, keys: list[str]) -> Column:
    """Struct of the top-level ``keys`` as :func:`get_key` gives them, from one pass over the object."""
    fields = ", ".join(f"`{k.replace('`', '``')}`: variant" for k in keys)
    return F.try_variant_get(obj, "$", f"struct<{fields}>")


def is_truthy(v: Column) -> Column:
    """Truthiness of a JSON value: absent, null, '', 0, false, [] and {} are falsy.

    Strings such as '0' or '  ' are truthy.
    """
    j = F.to_json(v)
    return F.coalesce(~(j.isin(*_FALSY_JSON) | j.rlike(_ZERO_JSON)), F.lit(False))


def truthy_coalesce(*values: Column) -> Column:
    """First truthy value, else the last value (which may be falsy or absent)."""
    out = None
    for v in values[:-1]:
        out = F.when(is_truthy(v), v) if out is None else out.when(is_truthy(v), v)
    return values[-1] if out is None else out.otherwise(values[-1])


def variant_text(v: Column) -> Column:
    """Text of a JSON value: strings as they are, other values as their JSON text; null for
    absent or JSON null."""
    return F.try_variant_get(v, "$", "string")


def variant_clean_text(v: Column) -> Column:
    return clean_text(variant_text(v))


def variant_float(v: Column) -> Column:
    """Number of a JSON value: numeric text parsed strictly, numbers as they are, true 1.0 and
    false 0.0; lists, objects, null and junk give null."""
    j = F.to_json(v)
    return (F.when(j == "true", F.lit(1.0)).when(j == "false", F.lit(0.0))
            .otherwise(clean_float(F.try_variant_get(v, "$", "string"))))


def is_json_string(v: Column) -> Column:
    return F.to_json(v).startswith('"')


def variant_date(v: Column) -> Column:
    """Date of a JSON string value in the accepted layouts; other values give null (their text
    never matches a layout)."""
    return clean_date(F.try_variant_get(v, "$", "string"))


def compact_json(v: Column) -> Column:
    """Compact JSON text of a value; null for absent or JSON null."""
    return F.nullif(F.to_json(v), F.lit("null"))
