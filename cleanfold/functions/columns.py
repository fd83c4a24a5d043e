"""Column classification, quoting and null normalisation.

Every operator in the library classifies columns the same way: numeric, text,
datetime, boolean or other.  Names may hold dots or spaces, so column
references always go through :func:`c`, which backtick-quotes them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType,
                 T.FloatType, T.DoubleType, T.DecimalType)
INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FLOAT_TYPES = (T.FloatType, T.DoubleType)
DATETIME_TYPES = (T.TimestampType, T.TimestampNTZType, T.DateType)


def quote(name: str) -> str:
    """Backtick-quote a column name so dots and spaces are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def c(name: str) -> Column:
    """Column reference that tolerates any character in the name."""
    return F.col(quote(name))


def kind_of(dt: T.DataType) -> str:
    """Broad class of a Spark type: numeric, text, datetime, boolean or other."""
    if isinstance(dt, NUMERIC_TYPES):
        return "numeric"
    if isinstance(dt, T.StringType):
        return "text"
    if isinstance(dt, DATETIME_TYPES):
        return "datetime"
    if isinstance(dt, T.BooleanType):
        return "boolean"
    return "other"


def columns_of(df: DataFrame, kind: str | tuple[str, ...], exclude=()) -> list[str]:
    """Names of the columns of one or more broad classes, in table order."""
    kinds = (kind,) if isinstance(kind, str) else tuple(kind)
    skip = set(exclude or ())
    return [f.name for f in df.schema.fields
            if f.name not in skip and kind_of(f.dataType) in kinds]


def dtype_of(df: DataFrame, name: str) -> T.DataType:
    for f in df.schema.fields:
        if f.name == name:
            return f.dataType
    raise KeyError(f"column not found: {name}")


def require_columns(df: DataFrame, names) -> None:
    """Fail with one clear message when any named column is missing."""
    have = set(df.columns)
    missing = [n for n in names if n not in have]
    if missing:
        raise ValueError(f"column(s) not found: {', '.join(missing)}")


def check_new_name(df: DataFrame, new: str, ignore=()) -> None:
    """A new column name must not equal an existing one, ignoring case."""
    taken = {n.lower() for n in df.columns if n not in set(ignore)}
    if not new or new.lower() in taken:
        raise ValueError(f"column name already exists or is empty: {new!r}")


def clean(name_or_col, dt: T.DataType | None = None) -> Column:
    """The value with floating NaN read as null (pandas-style missing)."""
    col = c(name_or_col) if isinstance(name_or_col, str) else name_or_col
    if dt is None or isinstance(dt, FLOAT_TYPES):
        if dt is None:
            return col
        return F.nanvl(col, F.lit(None).cast(dt))
    return col


def nan_to_null(df: DataFrame, cols=None) -> DataFrame:
    """Replace NaN by null in every float or double column (or the named ones)."""
    wanted = set(cols) if cols is not None else None
    exprs = []
    changed = False
    for f in df.schema.fields:
        if isinstance(f.dataType, FLOAT_TYPES) and (wanted is None or f.name in wanted):
            exprs.append(F.nanvl(c(f.name), F.lit(None).cast(f.dataType)).alias(f.name))
            changed = True
        else:
            exprs.append(c(f.name))
    return df.select(*exprs) if changed else df


def finite(col: Column) -> Column:
    """Null for NaN and for plus or minus infinity, the value otherwise."""
    return F.when(F.isnan(col) | (F.abs(col) == F.lit(float("inf"))), F.lit(None)) \
        .otherwise(col).cast("double")


EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def to_micros(col_name_or_col) -> Column:
    """Microseconds since 1970-01-01 of a timestamp, zone-free for NTZ values."""
    col = c(col_name_or_col) if isinstance(col_name_or_col, str) else col_name_or_col
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), col.cast("timestamp_ntz"))


def from_micros(col: Column) -> Column:
    """Timestamp (without zone) from microseconds since 1970-01-01."""
    return F.timestamp_add("MICROSECOND", col.cast("long"), F.expr(EPOCH_NTZ))
