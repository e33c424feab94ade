"""Parsing of billing payloads: a JSON array of ``{"procedure_id": int, "quantity": int}``.

Elements are read as text first, so a scalar element does not null the whole
array, and each field is read as the text of its JSON value: a string gives
its content, a number its digits, ``true`` the word ``true``.  Only an
optional sign and digits within the 32-bit range count as a number; a
fraction, an exponent, a boolean or other text is a bad number.  When an
object repeats a key the last occurrence wins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_PROCEDURES = 3
"""A billing request may list at most this many procedures (repeats count)."""

ELEMENT_FIELDS = "struct<procedure_id:string,quantity:string>"

INT_TEXT = r"^[+-]?[0-9]+\z"

STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
"""Spark's reader accepts 'text' and NaN by default, which are not JSON."""


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once for each row, however often the body reads it.

    Spark computes an expression anew wherever a condition repeats it, and here each repeat would
    parse the payload again.
    """
    return F.transform(F.array(value), body)[0]


def elements(payload: Column) -> Column:
    """The array elements as JSON text, in array order; null when the payload is null, not valid JSON or not an array.

    The payload is read as the only element of another array, so that text after it is an error.
    """
    around = F.from_json(F.concat(F.lit("["), payload, F.lit("]")), "array<array<string>>", STRICT)
    return bound(around, lambda a: F.when(F.size(a) == 1, a[0]))


def int_value(text: Column) -> Column:
    """The 32-bit integer written in ``text``, or null when it is not one."""
    return F.when(text.rlike(INT_TEXT), text.try_cast("int"))


def has_fields(payload: Column, position: int) -> Column:
    """Whether the element at a position is an object with a value in one of the two fields.

    The text of a string element can itself read like an object.  To do so it has to quote its
    keys, which takes a backslash in the payload; a path then tells the two apart, as it
    leads into objects only.
    """
    values = [F.get_json_object(payload, f"$[{position - 1}].{name}") for name in ("procedure_id", "quantity")]
    return ~F.contains(payload, F.lit("\\")) | F.coalesce(*values).isNotNull()


def element_verdict(payload: Column, element: Column, position: int) -> Column:
    """Parse one element text into ``struct(position, procedure_id, quantity, outcome)``.

    outcome is BAD_NUMBER, MISSING_PROCEDURE_ID, BAD_QUANTITY or OK; the two
    values are set only when their text is a good number (quantity 1 when
    absent or null).
    """
    # The text of an object starts with its brace; other text that does so has no fields.
    is_object = F.startswith(element, F.lit("{")) & has_fields(payload, position)
    fields = F.when(is_object, F.from_json(element, ELEMENT_FIELDS, STRICT))
    return bound(fields, lambda f: _verdict(f.getField("procedure_id"), f.getField("quantity"), position))


def _verdict(pid_text: Column, qty_text: Column, position: int) -> Column:
    pid = int_value(pid_text)
    qty_parsed = int_value(qty_text)
    qty = F.when(qty_text.isNull(), F.lit(1)).otherwise(qty_parsed)
    outcome = (F.when((pid_text.isNotNull() & pid.isNull()) | (qty_text.isNotNull() & qty_parsed.isNull()),
                      F.lit("BAD_NUMBER"))
               .when(pid.isNull(), F.lit("MISSING_PROCEDURE_ID"))
               .when(qty <= 0, F.lit("BAD_QUANTITY"))
               .otherwise(F.lit("OK")))
    return F.struct(F.lit(position).alias("position"), pid.alias("procedure_id"), qty.alias("quantity"),
                    outcome.alias("outcome"))


def parsed_elements(payload: Column, found: Column | None = None) -> Column:
    """``array<struct(position, procedure_id, quantity, outcome)>`` for payloads of 1 to 3
    elements, else null.  Positions are 1-based.  ``found`` is the column that holds the payload's
    ``elements``, if there is one already."""
    def verdicts(found: Column) -> Column:
        each = [F.when(F.size(found) >= k, element_verdict(payload, F.try_element_at(found, F.lit(k)), k)) for k in range(1, MAX_PROCEDURES + 1)]
        return F.when(found.isNotNull() & F.size(found).between(1, MAX_PROCEDURES), F.array_compact(F.array(*each)))
    return bound(elements(payload), verdicts) if found is None else verdicts(found)
