"""How column values are classified, tested for missingness, keyed and shown.

Every column of a profiled table falls into one of these kinds:

* numeric: integral, floating and decimal columns get moments, extrema and
  quartiles, computed in double;
* everything else (text, boolean, binary, date, timestamp, struct, array, map)
  gets the missing share, distinct count and frequent values only.

A value is missing when it is NULL, or NaN in a floating column. Empty
strings, empty arrays and structs with NULL fields are values.

For distinct counting and frequent values each value gets a key. The key is
either the double ``num`` (small integral and floating columns, where the
double is exact and ``-0.0`` equals ``0.0``) or the text ``txt`` (everything
else; exact for 64-bit integers and decimals, JSON for nested values). Both are
NULL exactly when the value is missing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .numbers import plain_number
from .times import iso_text

#: Times within nested values, in UTC and to the microsecond, so that distinct values stay distinct.
NESTED_TIMES = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FLOATING = (T.FloatType, T.DoubleType)


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, INTEGRAL + FLOATING + (T.DecimalType,))


def is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, FLOATING)


def type_label(dtype: T.DataType) -> str:
    """Spark's simple type string, e.g. ``bigint``, ``decimal(9,2)``, ``array<string>``."""
    return dtype.simpleString()


def mode_label(field: T.StructField) -> str:
    """Field mode as schema snapshots record it."""
    if isinstance(field.dataType, T.ArrayType):
        return "REPEATED"
    return "NULLABLE" if field.nullable else "REQUIRED"


def quoted(name: str) -> Column:
    """Reference a top-level column whose name may hold dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def missing(col: Column, dtype: T.DataType) -> Column:
    """True when the value is NULL, or NaN in a floating column."""
    if is_floating(dtype):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def numeric_value(col: Column, dtype: T.DataType) -> Column:
    """The value as a double for numeric columns, NULL when missing or not numeric."""
    if not is_numeric(dtype):
        return F.lit(None).cast("double")
    return F.when(~missing(col, dtype), col.cast("double"))


@dataclass(frozen=True)
class KeyPlan:
    """Which key slots a column fills and how its values are shown.

    ``num`` (double) carries numeric values; ``lng`` (bigint) carries an exact
    integer identity where a double is not exact or the type is not numeric
    (64-bit integers, decimals up to 18 digits, dates, timestamps, booleans);
    ``txt`` carries text, hex bytes and JSON of nested values.
    """

    uses_num: bool
    uses_lng: bool
    kind: str


def key_plan(dtype: T.DataType) -> KeyPlan:
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType)):
        return KeyPlan(True, False, "integral")
    if isinstance(dtype, T.FloatType):
        return KeyPlan(True, False, "float32")
    if isinstance(dtype, T.DoubleType):
        return KeyPlan(True, False, "floating")
    if isinstance(dtype, T.LongType):
        return KeyPlan(True, True, "long")
    if isinstance(dtype, T.DecimalType):
        if dtype.precision <= 18:
            return KeyPlan(True, True, f"decimal:{dtype.precision}:{dtype.scale}")
        return KeyPlan(True, False, "wide_decimal")
    if isinstance(dtype, T.TimestampType):
        return KeyPlan(False, True, "timestamp")
    if isinstance(dtype, T.TimestampNTZType):
        return KeyPlan(False, True, "timestamp_ntz")
    if isinstance(dtype, T.DateType):
        return KeyPlan(False, True, "date")
    if isinstance(dtype, T.BooleanType):
        return KeyPlan(False, True, "boolean")
    return KeyPlan(False, False, "text")


def key_columns(col: Column, dtype: T.DataType) -> tuple[Column, Column, Column]:
    """``(num, lng, txt)`` key of a value; all three NULL exactly when the value is missing."""
    plan = key_plan(dtype)
    present = ~missing(col, dtype)
    num = F.when(present, col.cast("double")) if plan.uses_num else F.lit(None).cast("double")
    lng = F.lit(None).cast("long")
    txt = F.lit(None).cast("string")
    kind = plan.kind
    if kind == "long":
        lng = col
    elif kind.startswith("decimal:"):
        # Unscaled value: exact for up to 18 digits.
        lng = (col * F.lit(10**dtype.scale)).cast("long")
    elif kind == "wide_decimal":
        txt = F.when(present, col.cast("string"))
    elif kind == "timestamp":
        lng = F.unix_micros(col)
    elif kind == "timestamp_ntz":
        lng = F.unix_micros(col.cast("timestamp"))
    elif kind == "date":
        lng = F.unix_date(col).cast("long")
    elif kind == "boolean":
        lng = col.cast("long")
    elif isinstance(dtype, T.BinaryType):
        txt = F.hex(col)
    elif isinstance(dtype, (T.StructType, T.ArrayType, T.MapType)):
        txt = F.to_json(col, NESTED_TIMES)
    elif not plan.uses_num:
        txt = col.cast("string")
    return num, lng, txt


def show_value(num: Column, lng: Column, txt: Column, dtype: T.DataType) -> Column:
    """Readable text of a keyed value: plain numbers, ISO timestamps, JSON for nested values."""
    kind = key_plan(dtype).kind
    if kind == "integral":
        return num.cast("long").cast("string")
    if kind == "float32":
        return num.cast("float").cast("string")
    if kind == "floating":
        return plain_number(num)
    if kind == "long":
        return lng.cast("string")
    if kind.startswith("decimal:"):
        return (lng.cast(f"decimal({dtype.precision},0)") / F.lit(10**dtype.scale)).cast(
            f"decimal({dtype.precision},{dtype.scale})"
        ).cast("string")
    if kind == "timestamp":
        return iso_text(F.timestamp_micros(lng))
    if kind == "timestamp_ntz":
        return F.timestamp_micros(lng).cast("timestamp_ntz").cast("string")
    if kind == "date":
        return F.date_from_unix_date(lng.cast("int")).cast("string")
    if kind == "boolean":
        return F.when(lng == 1, F.lit("true")).otherwise(F.lit("false"))
    return txt
