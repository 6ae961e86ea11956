"""Record transformations: map, cast, validate, enrich, rename, schema checks and rules.

Every transformation is compiled once on the driver into Spark Columns over the
Variant ``record``; a whole rule (filter, map, enrich) becomes one Filter and one
Project in the plan. Rules may use any Column, so a user's own Spark function
plugs in unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field as dc_field

from pyspark.sql import Column
from pyspark.sql import functions as F

from pagewise.functions import json as J

# ---------------------------------------------------------------------------
# casts


def _integral_number(v: Column) -> Column:
    """Written as an integer. Variant keeps integer literals as integer types; a decimal of
    scale 0 means a fraction like ``5.0``, unless it is too long for a bigint (19+ digits)."""
    t = F.upper(F.schema_of_variant(v))
    return t.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | t.rlike(r"^DECIMAL\((19|[2-9][0-9]),0\)$")


def to_long(v: Column) -> Column:
    """Integral numbers as they are, fractional ones truncated toward zero,
    text of an optional sign and digits after trimming; anything else NULL."""
    k = J.kind(v)
    txt = F.trim(J.text(v))
    return (F.when((k == "number") & _integral_number(v), F.try_variant_get(v, "$", "bigint"))
            .when(k == "number", F.try_variant_get(v, "$", "double").try_cast("bigint"))
            .when((k == "string") & txt.rlike(r"^[+-]?[0-9]+$"), txt.try_cast("bigint")))


def to_int(v: Column) -> Column:
    return to_long(v).try_cast("int")


def to_double(v: Column) -> Column:
    return J.number(v)


def to_boolean(v: Column) -> Column:
    """True exactly when the text form is 'true' in any case; NULL for missing or null."""
    return F.when(J.present(v), F.lower(J.text(v)) == "true")


def to_string(v: Column) -> Column:
    return J.text(v)


def to_timestamp(v: Column) -> Column:
    return J.timestamp_value(v)


CASTS: dict[str, Callable[[Column], Column]] = {
    "string": to_string, "int": to_int, "integer": to_int, "long": to_long, "bigint": to_long,
    "double": to_double, "boolean": to_boolean, "timestamp": to_timestamp,
}


def cast_value(v: Column, dtype: str) -> Column:
    return CASTS[dtype.lower()](v)


def cast_failed(v: Column, result: Column) -> Column:
    """A present, non-null value whose cast gave NULL."""
    return J.present(v) & result.isNull()


def sorted_names(flags: Mapping[str, Column]) -> Column:
    """Sorted array of the names whose flag is true (empty when none)."""
    if not flags:
        return F.array().cast("array<string>")
    items = [F.when(F.coalesce(flag, F.lit(False)), F.lit(name)) for name, flag in flags.items()]
    return F.array_sort(F.filter(F.array(*items), lambda x: x.isNotNull()))


# ---------------------------------------------------------------------------
# mapping


@dataclass(frozen=True)
class Validation:
    required: bool = False
    pattern: str | None = None
    min_length: int = 0
    max_length: int = 0
    default: object | None = None


@dataclass(frozen=True)
class FieldMapping:
    """Source path -> target path (dotted targets build nested objects).

    A value is cast, then put in place of ``${value}`` in the template, then validated. One that
    fails takes the mapping's default, as a missing or null source does.
    """
    source: str
    target: str
    cast: str | None = None
    default: object | None = None
    template: str | None = None
    validation: Validation | None = None


def _default_variant(default: object | None) -> Column:
    if default is None:
        return F.lit(None).cast("variant")
    return F.lit(default).cast("variant")


def checked_value(record: Column, m: FieldMapping) -> tuple[Column, Column]:
    """(the mapping's value, NULL if there is none or it failed; whether it failed).

    The value is text with a template or a validation, else of the type of the cast, else Variant.
    """
    src = J.field(record, m.source)
    value, failed = F.when(J.present(src), src), F.lit(False)
    if m.cast:
        value = F.when(J.present(src), cast_value(src, m.cast))
        failed = cast_failed(src, value)
    if m.template or m.validation:
        value = value.cast("string") if m.cast else J.text(value)
    if m.template:
        value = F.replace(F.lit(m.template), F.lit("${value}"), value)
    if m.validation:
        failed = failed | validation_failed(value, m.validation)
    return F.when(~failed, value), failed


def mapped_value(record: Column, m: FieldMapping) -> Column:
    return F.coalesce(checked_value(record, m)[0].cast("variant"), _default_variant(m.default))


def _nest(entries: list[tuple[list[str], Column]]) -> Column:
    groups: dict[str, list[tuple[list[str], Column]]] = {}
    leaves: dict[str, Column] = {}
    for parts, col in entries:
        if len(parts) == 1:
            leaves[parts[0]] = col
        else:
            groups.setdefault(parts[0], []).append((parts[1:], col))
    fields = []
    for name in dict.fromkeys([p[0] for p, _ in entries]):
        fields.append((leaves[name] if name in leaves else _nest(groups[name])).alias(name))
    return F.struct(*fields)


def map_fields(record: Column, mappings: list[FieldMapping],
               extra: Mapping[str, Column] | None = None) -> Column:
    """A new Variant object holding only the mapped targets (plus ``extra`` fields).

    A missing source, or one holding JSON null, takes the default if there is
    one, else the target is JSON null.
    """
    entries = [(m.target.split("."), mapped_value(record, m)) for m in mappings]
    entries += [([name], col.cast("variant")) for name, col in (extra or {}).items()]
    return F.to_variant_object(_nest(entries))


# ---------------------------------------------------------------------------
# validation


def validation_failed(value_text: Column, rule: Validation) -> Column:
    """Required fails on NULL; pattern and length fail on a present value that does not fit."""
    checks = []
    if rule.required:
        checks.append(value_text.isNull())
    if rule.pattern:
        checks.append(F.coalesce(~value_text.rlike(f"^(?:{rule.pattern})\\z"), F.lit(False)))
    n = F.char_length(value_text)
    if rule.min_length:
        checks.append(F.coalesce(n < rule.min_length, F.lit(False)))
    if rule.max_length:
        checks.append(F.coalesce(n > rule.max_length, F.lit(False)))
    out = F.lit(False)
    for c in checks:
        out = out | c
    return out


def validated(value_text: Column, rule: Validation) -> tuple[Column, Column]:
    """(value after the default, failed flag)."""
    failed = validation_failed(value_text, rule)
    default = F.lit(rule.default).cast("string") if rule.default is not None else F.lit(None).cast("string")
    return F.when(failed, default).otherwise(value_text), failed


# ---------------------------------------------------------------------------
# rename


def rename_fields(record: Column, renames: Mapping[str, str] | None) -> Column:
    """Move top-level fields to new names; other fields stay; a missing source adds nothing.

    A moved value replaces a field already holding the new name. Non-object
    records and an empty map pass unchanged.
    """
    if not renames:
        return record
    m = J.as_object(record)
    sources = list(renames)
    moved_targets = [F.when(F.array_contains(F.map_keys(m), F.lit(s)), F.lit(t))
                     for s, t in renames.items()]
    drop = F.filter(F.array(*moved_targets), lambda x: x.isNotNull())
    kept = F.map_filter(m, lambda k, v: ~k.isin(sources) & ~F.array_contains(drop, k))
    moved = F.transform_keys(F.map_filter(m, lambda k, v: k.isin(sources)),
                             lambda k, v: _rename_key(k, renames))
    return F.when(m.isNotNull(), F.to_variant_object(F.map_concat(kept, moved))).otherwise(record)


def _rename_key(k: Column, renames: Mapping[str, str]) -> Column:
    out = None
    for s, t in renames.items():
        out = F.when(k == s, F.lit(t)) if out is None else out.when(k == s, F.lit(t))
    return out.otherwise(k)


# ---------------------------------------------------------------------------
# schema


# Declared JSON kinds a field may hold, by declared Spark type.
def fits_type(v: Column, dtype: str) -> Column:
    """A field fits if missing, JSON null, or of the declared kind."""
    k = J.kind(v)
    dtype = dtype.lower()
    if dtype in ("bigint", "long", "int", "integer"):
        ok = (k == "number") & _integral_number(v)
    elif dtype in ("double", "float", "decimal"):
        ok = k == "number"
    elif dtype == "string":
        ok = k == "string"
    elif dtype == "boolean":
        ok = k == "boolean"
    elif dtype == "timestamp":
        ok = (k == "string") & J.iso_timestamp(J.text(v)).isNotNull()
    else:
        raise ValueError(f"unsupported declared type {dtype!r}")
    return ~J.present(v) | F.coalesce(ok, F.lit(False))


def schema_violations(record: Column, schema: Mapping[str, str]) -> Column:
    """Sorted names of present fields that do not fit the declared types."""
    return sorted_names({name: ~fits_type(J.field(record, name), t) for name, t in schema.items()})


# ---------------------------------------------------------------------------
# rules


@dataclass
class Rule:
    """Filter on the input record, then map its fields, then enrich.

    ``keep`` takes the record Column and returns a predicate; ``enrich`` maps
    added field names to Columns. A rule without mappings keeps the record whole.
    """
    name: str
    mappings: list[FieldMapping] = dc_field(default_factory=list)
    keep: Callable[[Column], Column] | None = None
    enrich: dict[str, Column] = dc_field(default_factory=dict)

    def output(self, record: Column) -> Column:
        if self.mappings:
            return map_fields(record, self.mappings, self.enrich)
        if self.enrich:
            extra = F.create_map(*[x for k, c in self.enrich.items()
                                   for x in (F.lit(k), c.cast("variant"))])
            return F.to_variant_object(F.map_concat(J.as_object(record), extra))
        return record

    def predicate(self, record: Column) -> Column:
        return F.lit(True) if self.keep is None else F.coalesce(self.keep(record), F.lit(False))


class RuleBook:
    """Named rules; each record picks its rule by name. Unknown names pass records through."""

    def __init__(self) -> None:
        self._rules: dict[str, Rule] = {}

    def add(self, rule: Rule) -> RuleBook:
        self._rules[rule.name] = rule
        return self

    def names(self) -> list[str]:
        return list(self._rules)

    def keep(self, record: Column, name: Column) -> Column:
        out = None
        for rname, rule in self._rules.items():
            cond = name == F.lit(rname)
            out = F.when(cond, rule.predicate(record)) if out is None else out.when(cond, rule.predicate(record))
        return F.lit(True) if out is None else out.otherwise(F.lit(True))

    def output(self, record: Column, name: Column) -> Column:
        out = None
        for rname, rule in self._rules.items():
            cond = name == F.lit(rname)
            out = F.when(cond, rule.output(record)) if out is None else out.when(cond, rule.output(record))
        return record if out is None else out.otherwise(record)
