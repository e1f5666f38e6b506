"""Column-level rules, all built from Spark's JVM-side functions."""

from __future__ import annotations

from decimal import Decimal
import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.runtime import RunParams

AUDIT_COLUMNS = ["del_flag", "crt_cycle_id", "last_upd_cycle_id", "dw_last_update_date"]


def ntz(value) -> Column:
    """A zoneless timestamp literal that keeps its wall-clock value under any session time zone.

    A Python datetime becomes a zoned timestamp in Spark, and casting that to
    timestamp_ntz shifts it by the session's offset; a literal built from text
    does not move.  Dates give midnight, None gives NULL; text and columns are cast as they are.
    """
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    if isinstance(value, dt.datetime):
        value = value.replace(tzinfo=None).isoformat(sep=" ")
    elif isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(str(value)).cast("timestamp_ntz")


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_live(flag="del_flag") -> Column:
    """True only for a soft-delete flag that is exactly 'N'; NULL and variants are not live.

    A null-safe equality is never NULL and is pushed down to the Parquet scan.
    """
    return col(flag).eqNullSafe(F.lit("N"))


def filter_live_rows(df: DataFrame, where: Column | None = None, flag: str = "del_flag") -> DataFrame:
    """Live rows that pass the rule's filter; a NULL flag or a NULL filter result drops the row."""
    cond = is_live(flag)
    if where is not None:
        cond = cond & F.coalesce(where, F.lit(False))
    return df.where(cond)


def derive_delete_flag(*flags) -> Column:
    """'N' only when every given flag is exactly 'N', else 'Y'."""
    cond = F.lit(True)
    for f in flags:
        cond = cond & is_live(f)
    return F.when(cond, F.lit("N")).otherwise(F.lit("Y"))


def audit_columns(df: DataFrame, run: RunParams, del_flag: Column | None = None) -> DataFrame:
    """Append the four audit columns every warehouse table carries.

    dw_last_update_date is the run time in whole seconds, zoneless.
    """
    ts = run.run_ts.replace(microsecond=0)
    return df.withColumns({
        "del_flag": del_flag if del_flag is not None else F.lit("N"),
        "crt_cycle_id": F.lit(run.cycle_id).cast("bigint"),
        "last_upd_cycle_id": F.lit(run.cycle_id).cast("bigint"),
        "dw_last_update_date": ntz(ts),
    })


def map_fields(df: DataFrame, mapping: Mapping[str, Column | str]) -> DataFrame:
    """One select producing each target column by copy, expression or constant."""
    return df.select(*[col(v).alias(k) for k, v in mapping.items()])


def null_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Opt-in defaults for NULLs, e.g. amounts to 0; keys are left alone."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType))
                           for c, v in defaults.items()})


def decode(c, mapping: Mapping[object, str], default: str | None) -> Column:
    """Code to label with a mandatory default that also catches NULL."""
    expr = None
    for k, v in mapping.items():
        cond = col(c) == F.lit(k)
        expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def mask_phone(c) -> Column:
    """First 3 characters, '****', last 4; NULL stays NULL."""
    return F.concat(F.left(col(c), F.lit(3)), F.lit("****"), F.right(col(c), F.lit(4)))


def mask_email(c) -> Column:
    """First 2 characters, '***@', then the domain after the last '@' (empty without one)."""
    domain = F.when(F.instr(col(c), "@") > 0, F.substring_index(col(c), "@", -1)).otherwise(F.lit(""))
    return F.when(col(c).isNotNull(), F.concat(F.left(col(c), F.lit(2)), F.lit("***@"), domain))


def mask_id_no(c) -> Column:
    """First 4 characters, ten '*', last 4; NULL stays NULL."""
    return F.concat(F.left(col(c), F.lit(4)), F.lit("*" * 10), F.right(col(c), F.lit(4)))


def digits_to_long(c, trim: bool = True) -> Column:
    """Text read as a whole number when it is one or more digits, else NULL; never fails."""
    v = F.trim(col(c)) if trim else col(c)
    return F.when(v.rlike(r"^[0-9]+\z"), v.try_cast("bigint"))


def divide_half_up(num: Column, den: Column, scale: int) -> Column:
    """num / den rounded half up once; NULL when den is 0.

    A decimal quotient is itself rounded, which can lift it to a half that a second rounding lifts
    again.  Such a result is recognised by multiplying back, and taken one step down.
    """
    step = Decimal(1).scaleb(-scale)
    size = F.round(F.try_divide(F.abs(num), F.abs(den)), scale)
    above = (size - F.lit(step / 2)).try_cast(f"decimal(18,{scale + 1})") * F.abs(den) > F.abs(num)
    size = F.when(above, size - F.lit(step)).otherwise(size)
    return F.when((num < 0) != (den < 0), -size).otherwise(size)


def safe_ratio(num, den, scale: int, on_zero=None) -> Column:
    """num / den rounded half up to ``scale`` decimals; ``on_zero`` (default NULL) when den is 0 or NULL."""
    return F.when(F.coalesce(col(den), F.lit(0)) == 0, F.lit(on_zero)).otherwise(divide_half_up(col(num), col(den), scale))


def rate(num, den, scale: int = 4) -> Column:
    """num / den as decimal rounded half up; NULL when den is 0."""
    return divide_half_up(col(num), col(den), scale).cast(f"decimal(10,{scale})")


def age_years(birth, as_of: dt.date) -> Column:
    """Whole years from birth to as_of; a birthday on as_of counts."""
    a = F.lit(as_of)
    return (F.year(a) - F.year(col(birth))
            - F.when(F.month(a) * 100 + F.dayofmonth(a) < F.month(col(birth)) * 100 + F.dayofmonth(col(birth)), 1)
            .otherwise(0)).cast("int")


def days_between(start, as_of: dt.date) -> Column:
    """Days from the date of ``start`` to as_of."""
    return F.datediff(F.lit(as_of), F.to_date(col(start))).cast("int")
