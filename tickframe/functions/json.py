"""Reading wire JSON: one parse to a variant, then typed field access.

Messages are parsed once with ``try_parse_json``; invalid text and objects
with a repeated key give NULL.  Field paths are case-sensitive, so the keys
``e``/``E`` and ``p``/``P`` of the futures feed never collide (unlike struct
field resolution, which ignores case).  Quoted and bare numbers both convert;
anything unconvertible gives NULL, so one bad message never stops a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickframe.functions.times import from_epoch_ms


# Follows the message in the array it is parsed in; see parse().
_END = "~end~"
# Text that counts as a number or an integer when quoted.
NUMBER_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
_INTEGER_TEXT = r"^\s*[+-]?\d+\s*$"


def parse(data: Column | str) -> Column:
    """The message as a variant, NULL when it is not valid JSON or repeats a key.

    Spark's parser stops after the first value and ignores what follows.  The
    message is therefore parsed as the first of two array items; if anything
    stands behind it, the second one isn't where it belongs.
    """
    message = F.col(data) if isinstance(data, str) else data
    pair = F.try_parse_json(F.concat(F.lit("["), message, F.lit(f',"{_END}"]')))

    def first_if_complete(found: Column) -> Column:
        complete = (F.try_variant_get(found, "$[1]", "string") == _END) & F.try_variant_get(
            found, "$[2]", "variant").isNull()
        return F.when(complete, F.try_variant_get(found, "$[0]", "variant"))

    # A lambda's argument is computed once, however often its body uses it.
    return F.transform(F.array(pair), first_if_complete)[0]


def is_object(data: Column | str, msg: Column) -> Column:
    """True when the text parsed and is a JSON object."""
    text = F.col(data) if isinstance(data, str) else data
    return msg.isNotNull() & text.rlike(r"^\s*\{")


def json_type(msg: Column, path: str) -> Column:
    """The JSON type at a path as Spark names it ('STRING', 'BIGINT', ...)."""
    return F.schema_of_variant(F.try_variant_get(msg, path, "variant"))


def text(msg: Column, path: str) -> Column:
    """The text of a plain value; objects and arrays give NULL."""
    return F.when(~json_type(msg, path).rlike("^(OBJECT|ARRAY)"), F.try_variant_get(msg, path, "string"))


def string_value(msg: Column, path: str) -> Column:
    """The value only when it is a JSON string."""
    return F.when(has_type(msg, path, "STRING"), text(msg, path))


def number(msg: Column, path: str) -> Column:
    """A bare or quoted number as a double."""
    return _converted(msg, path, "^(BIGINT|DECIMAL|DOUBLE|FLOAT)", NUMBER_TEXT, "double")


def integer(msg: Column, path: str) -> Column:
    """A bare or quoted integer as a long."""
    return _converted(msg, path, "^BIGINT", _INTEGER_TEXT, "bigint")


def _converted(msg: Column, path: str, bare_types: str, quoted: str, kind: str) -> Column:
    """A value of a fitting JSON type, or text that matches ``quoted``, as ``kind``."""
    found = json_type(msg, path)
    fits = found.rlike(bare_types) | (
        (found == "STRING") & F.try_variant_get(msg, path, "string").rlike(quoted))
    return F.when(fits, F.try_variant_get(msg, path, kind))


def has_type(msg: Column, path: str, type_name: str) -> Column:
    """True when the path holds a value of that JSON type; False when absent."""
    return F.coalesce(json_type(msg, path) == type_name, F.lit(False))


def is_integer(msg: Column, path: str) -> Column:
    """True when the value is a bare JSON integer."""
    return has_type(msg, path, "BIGINT")


def boolean(msg: Column, path: str) -> Column:
    """A JSON boolean; text such as "true" and null give NULL."""
    return F.when(has_type(msg, path, "BOOLEAN"), F.try_variant_get(msg, path, "boolean"))


def epoch_ms(msg: Column, path: str) -> Column:
    """Epoch milliseconds (bare or quoted) as an instant."""
    return from_epoch_ms(integer(msg, path))


def present(msg: Column, path: str) -> Column:
    """True when the path holds any value, JSON null included."""
    return F.try_variant_get(msg, path, "variant").isNotNull()


FIELD_READERS = {
    "time": epoch_ms,
    "long": integer,
    "double": number,
    "string": text,
    "bool": boolean,
}


def field(msg: Column, path: str, kind: str) -> Column:
    """Read one field by kind: time, long, double, string or bool."""
    return FIELD_READERS[kind](msg, path)
