"""Derived values: strings, dates, arithmetic, conditionals and run context.

All are built-in Spark expressions. Values fixed once per job run (start time,
host name, a random number) are taken from the caller, so a retried task writes
the same values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pagewise.functions import json as J

ISO_MILLIS = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def upper_text(value: Column) -> Column:
    """Upper case of the text form; '' when missing or null."""
    return F.coalesce(F.upper(J.text(value)), F.lit(""))


def lower_text(value: Column) -> Column:
    return F.coalesce(F.lower(J.text(value)), F.lit(""))


def utf16_length(s: Column) -> Column:
    """Length in UTF-16 code units (characters beyond U+FFFF count two)."""
    return (F.octet_length(F.encode(s, "UTF-16BE")) / 2).cast("int")


def length_text(value: Column) -> Column:
    return F.coalesce(utf16_length(J.text(value)), F.lit(0)).cast("int")


def date_views(clock: Column, pattern: str = "yyyy-MM-dd") -> dict[str, Column]:
    """now (ISO with millis and Z), and today / yesterday / tomorrow in ``pattern``."""
    day = F.to_date(clock)
    return {
        "now": F.date_format(clock, ISO_MILLIS),
        "today": F.date_format(day, pattern),
        "yesterday": F.date_format(F.date_sub(day, 1), pattern),
        "tomorrow": F.date_format(F.date_add(day, 1), pattern),
    }


def number_text(x: Column) -> Column:
    """A double as text: whole values as integers (6.0 -> '6'), others in plain decimal form."""
    s = x.cast("string")
    whole = (x == F.floor(x)) & (F.abs(x) < F.lit(9.0e18))
    plain = F.regexp_replace(F.regexp_replace(s.try_cast("decimal(38,18)").cast("string"),
                                              "0+$", ""), r"\.$", "")
    sci = F.when(F.instr(s, "E") > 0, F.coalesce(plain, s)).otherwise(s)
    return (F.when(x.isNull() | F.isnan(x), F.lit(None).cast("string"))
            .when(whole, x.cast("bigint").cast("string"))
            .otherwise(sci))


def multiply(a: Column, b: Column) -> Column:
    return a * b


def divide(a: Column, b: Column) -> Column:
    """Division in doubles; NULL on division by zero."""
    return F.when(b != 0, a / b)


def truthy(value: Column) -> Column:
    """Present, not JSON null, not empty text and not the text 'false' in any case."""
    t = J.text(value)
    return J.present(value) & (t != "") & (F.lower(t) != "false")
