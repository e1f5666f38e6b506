"""Type conversions applied to whole columns: text to number or date, and fitting target lengths."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text accepted as a number: optional sign, digits, optional fraction.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# Text accepted as a day, with the parse format of each form.
DATE_FORMS = [(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z", "yyyy-MM-dd"),
              (r"^[0-9]{8}\z", "yyyyMMdd"),
              (r"^[0-9]{4}/[0-9]{2}/[0-9]{2}\z", "yyyy/MM/dd")]


class BadValue(ValueError):
    """A value could not be converted in strict mode."""


def to_number(text: Column, dtype: str) -> Column:
    t = F.trim(text)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast(dtype))


def to_day(text: Column) -> Column:
    t = F.trim(text)
    expr = None
    for pattern, fmt in DATE_FORMS:
        parsed = F.try_to_date(t, fmt)
        expr = F.when(t.rlike(pattern), parsed) if expr is None else expr.when(t.rlike(pattern), parsed)
    return expr


def cast_to_target(df: DataFrame, targets: Mapping[str, tuple[str, str]], strict: bool = True) -> DataFrame:
    """Convert text columns: ``targets`` maps a column to (output name, type).

    Text is trimmed first.  Lenient mode sets bad values to NULL and adds
    ``<output>_bad`` flags (true only for non-NULL bad input); strict mode fails
    on the first bad value, naming the column and a sample value.
    """
    out = df
    for c, (name, dtype) in targets.items():
        conv = to_day(F.col(c)) if dtype == "date" else to_number(F.col(c), dtype)
        out = out.withColumn(name, conv).withColumn(f"{name}_bad", F.col(c).isNotNull() & F.col(name).isNull())
    if strict:
        for c, (name, _) in targets.items():
            bad = out.where(F.col(f"{name}_bad")).select(c).limit(1).collect()
            if bad:
                raise BadValue(f"column {c!r} has a value that does not convert, e.g. {bad[0][0]!r}")
        out = out.drop(*[f"{name}_bad" for name, _ in targets.values()])
    return out


def convert_or_fail(text: Column, dtype: str, label: str) -> Column:
    """Text as a number or date; a value that does not convert fails the job that reads it, naming ``label``."""
    found = to_day(text) if dtype == "date" else to_number(text, dtype)
    error = F.concat(F.lit(f"{label} has a value that does not convert to {dtype}: "), text)
    return F.when(text.isNotNull() & found.isNull(), F.raise_error(error).cast(dtype)).otherwise(found)


def fit_bytes(text: Column, limit: int) -> Column:
    """The longest beginning of a text that takes at most ``limit`` bytes in UTF-8 and breaks no character.

    A cut after byte k breaks a character if byte k + 1 continues one (80 to BF); as a character has at
    most four bytes, one of the last four places to cut is whole.
    """
    stored = text.cast("binary")
    cut = F.coalesce(*[F.when(~F.hex(F.substring(stored, k + 1, 1)).between("80", "BF"), F.lit(k))
                       for k in range(limit, max(limit - 4, -1), -1)], F.lit(0))
    return F.when(F.octet_length(text) <= limit, text).otherwise(F.substring(stored, F.lit(1), cut).cast("string"))


def _declared(t: str):
    m = re.fullmatch(r"\s*(\w+)\s*\(\s*(\d+)\s*(?:,\s*(\d+)\s*)?\)\s*", t)
    if not m:
        raise ValueError(f"cannot read declared type {t!r}")
    return m.group(1).lower(), int(m.group(2)), (int(m.group(3)) if m.group(3) else 0)


def fit_length_precision(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cut text to the declared character length and round numbers to the declared scale.

    ``nvarchar(n)`` counts characters; numbers round half away from zero.  Text
    columns get a ``<col>_cut`` flag telling whether characters were removed.
    """
    out = df
    for c, t in types.items():
        kind, p, s = _declared(t)
        if kind in ("nvarchar", "nvarchar2", "nchar", "varchar", "char", "varchar2"):
            out = out.withColumns({f"{c}_cut": F.char_length(c) > p, c: F.left(F.col(c), F.lit(p))})
        else:
            out = out.withColumn(c, F.round(F.col(c), s).cast(f"decimal({p},{s})"))
    return out
