"""Column functions over JSON page bodies and records held as Variant.

Bodies are parsed once into Spark's ``VARIANT`` type; every later lookup is a
``try_variant_get`` inside the JVM, so these helpers stay within whole-stage
code generation and never call Python per row.

JSON Pointer (RFC 6901, with the leading ``/`` optional) is translated to a
Variant path string by Spark expressions, so a pointer may come from a column
(for example each endpoint's configured data pointer) as well as a literal.
"""

from __future__ import annotations

import itertools
import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_body(body: Column) -> Column:
    """Parse JSON text into a Variant; NULL when the text is not valid JSON.

    With ``spark.sql.variant.allowDuplicateKeys`` on (see ``session``) a repeated
    object key keeps its last value.
    """
    return F.try_parse_json(body)


def pointer_segments(pointer: Column) -> Column:
    """Decoded segments of a JSON pointer: leading '/' optional, ~1 -> '/', ~0 -> '~'.

    NULL or empty pointers give an empty array (the whole document).
    """
    rest = F.when(pointer.startswith("/"), pointer.substr(F.lit(2), F.length(pointer)))
    rest = rest.otherwise(pointer)
    raw = (F.when(pointer.isNull() | (pointer == ""), F.array().cast("array<string>"))
           .otherwise(F.split(rest, "/", -1)))
    return F.transform(raw, lambda s: F.replace(F.replace(s, F.lit("~1"), F.lit("/")),
                                                F.lit("~0"), F.lit("~")))


def _step(s: Column, digits_as_index: bool) -> Column:
    quoted = (F.when(F.instr(s, '"') > 0, F.concat(F.lit("['"), s, F.lit("']")))
              .otherwise(F.concat(F.lit('["'), s, F.lit('"]'))))
    if digits_as_index:
        return F.when(s.rlike("^[0-9]+$"), F.concat(F.lit("["), s, F.lit("]"))).otherwise(quoted)
    return quoted


def pointer_paths(pointer: Column) -> tuple[Column, Column]:
    """Two Variant paths for a pointer: digit segments as array indexes, and as keys."""
    segs = pointer_segments(pointer)
    as_index = F.concat(F.lit("$"), F.array_join(F.transform(segs, lambda s: _step(s, True)), ""))
    as_key = F.concat(F.lit("$"), F.array_join(F.transform(segs, lambda s: _step(s, False)), ""))
    return as_index, as_key


def at_pointer(variant: Column, pointer: Column | str | None) -> Column:
    """The Variant value at a JSON pointer, SQL NULL when the path leaves the document.

    A segment of digits indexes an array, or else names an object key. JSON null
    comes back as a Variant null (``is_variant_null`` is true), unlike a miss.
    """
    if pointer is None:
        return variant
    if isinstance(pointer, str):
        return at_path(variant, *literal_pointer_paths(pointer))
    index_path, key_path = pointer_paths(pointer)
    segs = pointer_segments(pointer)

    def step(value: Column, seg: Column) -> Column:
        return F.coalesce(*[F.try_variant_get(value, F.concat(F.lit("$"), _step(seg, index)), "variant") for index in (True, False)])

    # Only a pointer with several segments of digits can need both readings at once.
    mixed = F.size(F.filter(segs, lambda s: s.rlike("^[0-9]+$"))) > 1
    return F.coalesce(F.try_variant_get(variant, index_path, "variant"),
                      F.try_variant_get(variant, key_path, "variant"),
                      F.when(mixed, F.aggregate(segs, variant, step)))


def at_path(variant: Column, *paths: str) -> Column:
    """Value at the first matching literal Variant path."""
    found = [F.try_variant_get(variant, p, "variant") for p in dict.fromkeys(paths)]
    return found[0] if len(found) == 1 else F.coalesce(*found)


def _quote_key(key: str) -> str:
    return f"['{key}']" if '"' in key else f'["{key}"]'


def literal_pointer_paths(pointer: str) -> tuple[str, ...]:
    """Variant paths for a pointer known when the plan is built: each segment of digits as an index, and as a key."""
    rest = pointer[1:] if pointer.startswith("/") else pointer
    if rest == "":
        return ("$",)
    segs = [s.replace("~1", "/").replace("~0", "~") for s in rest.split("/")]
    steps = [[f"[{s}]", _quote_key(s)] if s.isdigit() else [_quote_key(s)] for s in segs]
    return tuple("$" + "".join(path) for path in itertools.product(*steps))


_DOTTED = re.compile(r"^([^\[\]]*)(?:\[(\d+)\])?$")


def dotted_path(path: str) -> str:
    """Variant path for a dotted field path with optional indexes, like ``items[0].price``."""
    out = "$"
    for seg in path.split("."):
        m = _DOTTED.match(seg)
        if not m:
            raise ValueError(f"bad path segment {seg!r} in {path!r}")
        out += _quote_key(m.group(1))
        if m.group(2) is not None:
            out += f"[{m.group(2)}]"
    return out


def field(variant: Column, path: str) -> Column:
    """Variant value at a dotted path; NULL when missing (JSON null stays a Variant null)."""
    return F.try_variant_get(variant, dotted_path(path), "variant")


def text(value: Column) -> Column:
    """Text form of a Variant: strings unquoted, other values as JSON, NULL for null.

    A number written with a fraction but integral (``222.0``) is kept by Variant as
    a decimal of scale 0 and would print as ``222``; it gets its ``.0`` back, as it
    reads in the JSON. Longer integers are decimals of scale 0 themselves and stay as they are.
    """
    t = F.try_variant_get(value, "$", "string")
    fractional = F.schema_of_variant(value).rlike(r"^DECIMAL\(\d+,0\)$")
    return F.when(t.rlike(r"^-?[0-9]{1,18}$") & fractional, F.concat(t, F.lit(".0"))).otherwise(t)


def json_text(value: Column) -> Column:
    """JSON text of a Variant value (NULL stays NULL)."""
    return F.to_json(value)


def is_json_null(value: Column) -> Column:
    """True when the value is present and an explicit JSON null."""
    return value.isNotNull() & F.is_variant_null(value)


def present(value: Column) -> Column:
    """Present with a non-null JSON value."""
    return value.isNotNull() & ~F.is_variant_null(value)


def kind(value: Column) -> Column:
    """JSON kind of a Variant: object, array, string, number, boolean or null."""
    t = F.lower(F.schema_of_variant(value))
    return (F.when(value.isNull(), F.lit(None).cast("string"))
            .when(F.is_variant_null(value), F.lit("null"))
            .when(t.startswith("object"), F.lit("object"))
            .when(t.startswith("array"), F.lit("array"))
            .when(t == "string", F.lit("string"))
            .when(t == "boolean", F.lit("boolean"))
            .otherwise(F.lit("number")))


def as_object(value: Column) -> Column:
    """Variant object as map<string, variant>; NULL for anything else."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def as_array(value: Column) -> Column:
    """Variant array as array<variant>; NULL for anything else."""
    return F.try_variant_get(value, "$", "array<variant>")


def is_object(value: Column) -> Column:
    return kind(value) == "object"


def has_key(value: Column, key: str) -> Column:
    """True when the value is an object holding ``key`` (its value may be JSON null)."""
    return F.coalesce(F.array_contains(F.map_keys(as_object(value)), F.lit(key)), F.lit(False))


NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def numeric_text(value: Column) -> Column:
    """The trimmed text of a string value if it reads as a decimal number; NULL for words such as NaN and suffixes."""
    t = F.trim(F.try_variant_get(value, "$", "string"))
    return F.when(t.rlike(NUMBER_TEXT), t)


def number(value: Column) -> Column:
    """A JSON number, or numeric text, as double; NULL otherwise."""
    k = kind(value)
    return (F.when(k == "number", F.try_variant_get(value, "$", "double"))
            .when(k == "string", numeric_text(value).try_cast("double")))


def decimal_number(value: Column, precision: int = 38, scale: int = 10) -> Column:
    """A JSON number or numeric text as a decimal, for exact money sums."""
    k = kind(value)
    dtype = f"decimal({precision},{scale})"
    return (F.when(k == "number", F.try_variant_get(value, "$", dtype))
            .when(k == "string", numeric_text(value).try_cast(dtype)))


def iso_timestamp(text_col: Column) -> Column:
    """Parse ISO-8601 date-time text with a zone (Z or an offset); NULL if it does not parse."""
    t = F.trim(text_col)
    ok = t.rlike(r"^\d{4}-\d{2}-\d{2}[Tt ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?([Zz]|[+-]\d{2}(:?\d{2})?)$")
    return F.when(ok, F.try_to_timestamp(F.regexp_replace(t, " ", "T")))


def timestamp_value(value: Column) -> Column:
    """ISO-8601 text (with zone) or an integer of epoch milliseconds as a timestamp."""
    k = kind(value)
    as_text = F.try_variant_get(value, "$", "string")
    millis = F.try_variant_get(value, "$", "bigint")
    integral = (k == "number") & (F.try_variant_get(value, "$", "double") == millis.cast("double"))
    return (F.when(k == "string", iso_timestamp(as_text))
            .when(integral, F.timestamp_millis(millis)))
