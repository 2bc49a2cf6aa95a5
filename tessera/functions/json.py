"""JSON helpers on Spark's VARIANT type: strict parsing and type tests of parsed values.

``try_parse_json`` keeps integers exact (ids above 2^53 included), decimals exact where they fit,
and reports each value's type through ``schema_of_variant``; all of it runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGER_TYPE = "BIGINT"
NUMBER_TYPE_REGEX = r"^(BIGINT|DOUBLE|FLOAT|DECIMAL\(\d+,\d+\))$"


def with_parsed_json(df: DataFrame, text: str, out: str) -> DataFrame:
    """``df`` with ``out``: the column ``text`` parsed as one JSON value, NULL when it is anything else.

    A parser stops after the first value, so the text is parsed as the first element of an array whose
    second element is the text's own hash: whatever follows the value, or closes the array early, then
    shows. The parse goes through a one-element ``explode``: the optimizer cannot push later filters on
    the parsed value below that ``Generate`` node, so it never inlines (and repeats) the parse in them.
    """
    seal = F.md5(F.col(text))
    sealed = F.try_parse_json(F.concat(F.lit("["), F.col(text), F.lit(',"'), seal, F.lit('"]')))
    parsed = df.select("*", F.explode(F.array(F.try_variant_get(sealed, "$", "array<variant>"))).alias("_parsed"))
    whole = (F.size("_parsed") == 2) & (F.try_variant_get(F.get("_parsed", F.lit(1)), "$", "string") == seal)
    return parsed.select(*df.columns, F.when(whole, F.get("_parsed", F.lit(0))).alias(out))


def with_json_items(df: DataFrame, text: str, out: str) -> DataFrame:
    """``df`` with ``out``: the elements of the JSON array in ``text``, each as its own JSON text.

    NULL when the text is not one JSON array. The elements are never held as one parsed value, so the
    text may be far larger than a variant can be.
    """
    body, seal = F.rtrim(F.col(text), F.lit(" \t\r\n")), F.md5(F.col(text))
    # The text's own hash becomes the array's last element; it is missing when the array ends earlier.
    sealed = F.concat(F.substr(body, F.lit(1), F.length(body) - 1), F.lit(',"'), seal, F.lit('"]'))
    is_array = F.startswith(F.ltrim(body, F.lit(" \t\r\n")), F.lit("[")) & F.endswith(body, F.lit("]"))
    is_empty = (F.length(body) < 1000) & body.rlike(r"^\s*\[\s*\]\z")
    items = F.when(is_empty, F.array(seal)).when(is_array, F.from_json(sealed, "array<string>"))
    split = df.select("*", F.explode(F.array(F.struct(items.alias("items"), seal.alias("seal")))).alias("_split"))
    count = F.size("_split.items") - 1
    whole = F.get("_split.items", count) == F.col("_split.seal")
    return split.select(*df.columns, F.when(whole, F.slice("_split.items", 1, count)).alias(out))


def field(v: Column, name: str, type_: str = "variant") -> Column:
    """A member of a JSON object; SQL NULL when absent (a JSON null stays a variant null)."""
    return F.try_variant_get(v, f"$.{name}", type_)


def is_integer(v: Column) -> Column:
    """A JSON integer within 64-bit range: no quotes, fraction or exponent."""
    return F.coalesce(F.schema_of_variant(v) == INTEGER_TYPE, F.lit(False))


def is_number(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).rlike(NUMBER_TYPE_REGEX), F.lit(False))


def compact_json(v: Column) -> Column:
    """A parsed value written back as compact JSON, strings and exact number digits kept."""
    return F.to_json(v)
