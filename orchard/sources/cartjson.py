"""Decoding of cart and order bodies stored as JSON text.

Bodies are parsed as Spark VARIANT values. ``try_parse_json`` passes over
whatever follows the first value of a text, so the text is wrapped in an array
that ends with a marker: only if the marker comes out as the second and last
element was the text exactly one value. VARIANT keeps JSON types, so a number
can be told apart from a string where that matters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orchard.functions.text import INT_MAX, VERY_MANY, once, whole_number

# Variant type names that denote JSON numbers.
_NUMERIC_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"
# Marks the end of a wrapped text; no stored body holds it.
_END = "end of stored body"


def _sql(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_json_value(text: Column | str) -> Column:
    """The single JSON value held by ``text`` as a VARIANT, or null if the text is not exactly one value."""

    def single(wrapped: Column) -> Column:
        whole = (F.size(F.try_variant_get(wrapped, "$", "array<variant>")) == 2) & (F.try_variant_get(wrapped, "$[1]", "string") == _END)
        return F.when(whole, F.try_variant_get(wrapped, "$[0]", "variant"))

    return once(F.try_parse_json(F.concat(F.lit("["), _sql(text), F.lit(f',"{_END}"]'))), single)


def json_array(value: Column) -> Column:
    """Elements of a VARIANT array as ``array<variant>``; null when the value is not an array."""
    return F.try_variant_get(value, "$", "array<variant>")


def parse_json_array(text: Column | str) -> Column:
    """Elements of the JSON array held by ``text``; null when the text is not exactly one JSON array."""
    return json_array(parse_json_value(text))


def field_text(element: Column, name: str) -> Column:
    """Field ``name`` of a JSON object as text: strings unquoted, numbers as text, null if absent or null."""
    return F.try_variant_get(element, f"$.{name}", "string")


def field_number(element: Column, name: str, cast: str = "decimal(18,2)") -> Column:
    """Field ``name`` of a JSON object if it is a JSON number, cast to ``cast``; else null."""
    v = F.try_variant_get(element, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(v).rlike(_NUMERIC_TYPES), F.try_variant_get(v, "$", cast))


def field_quantity(element: Column, name: str = "quantity") -> Column:
    """Field ``name`` as a whole number of at least 1 (bigint), from a JSON number in any notation or decimal text."""

    def quantity(v: Column) -> Column:
        number = F.try_variant_get(v, "$", "double")
        whole = F.when((number >= 1) & (number == F.floor(number)), F.least(number, F.lit(float(VERY_MANY))).cast("bigint"))
        typed = once(F.try_variant_get(v, "$", "string"), whole_number)
        return F.when(F.schema_of_variant(v).rlike(_NUMERIC_TYPES), whole).otherwise(typed)

    return once(F.try_variant_get(element, f"$.{name}", "variant"), quantity)


def numbers_as_text(text: Column | str, name: str) -> Column:
    """JSON text in which the numbers of field ``name`` are strings, so that decoding keeps them as written.

    Only for text that :func:`parse_json_value` accepts: quotes would hide a malformed number.
    """
    return F.regexp_replace(_sql(text), rf'("{name}"\s*:\s*)(-?[0-9][0-9.eE+-]*)', '$1"$2"')


def cart_line_fields(element: Column) -> dict[str, Column]:
    """Columns of one cart element ``{"id", "name", "price", "quantity"}``.

    ``quantity`` is the whole number when it is valid (a JSON number or
    decimal text equal to a whole number of at least 1), at most the largest int, else null;
    ``quantity_text`` is the raw value as text. ``valid`` needs a non-empty id
    and a valid quantity.
    """
    pid = field_text(element, "id")
    qty_text = field_text(element, "quantity")
    qty = once(field_quantity(element), lambda number: F.when(number > INT_MAX, INT_MAX).otherwise(number).cast("int"))
    return {
        "product_id": pid,
        "name": field_text(element, "name"),
        "price": field_number(element, "price"),
        "quantity": qty,
        "quantity_text": qty_text,
        "valid": F.coalesce(F.length(pid) > 0, F.lit(False)) & qty.isNotNull(),
    }
