"""Row hashes and surrogate keys.

Both are lower-case hex MD5 digests of field values joined by a separator,
with a fixed marker standing in for NULL so that a NULL field never makes the
key NULL and (a, NULL, b) never collides with (a, b, NULL).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that stands in for a NULL field inside hash and key inputs.
NULL_MARKER = "_dbt_utils_surrogate_key_null_"

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
DATE_TEXT = "yyyy-MM-dd"


def render(col: Column | str, dtype: T.DataType | None = None) -> Column:
    """Canonical text of a value for hashing.

    Decimals are written with two decimals, dates as yyyy-MM-dd, timestamps as
    yyyy-MM-dd HH:mm:ss.SSSSSS and NULL as the marker. ``dtype`` selects the
    rendering; without it the value is cast to string.
    """
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(dtype, T.DecimalType):
        text = c.cast("decimal(38,2)").cast("string")
    elif isinstance(dtype, T.TimestampNTZType):
        text = timestamp_text(c)
    elif isinstance(dtype, T.TimestampType):
        text = F.date_format(c, TIMESTAMP_TEXT)
    elif isinstance(dtype, T.DateType):
        text = c.cast("string")
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(NULL_MARKER))


def timestamp_text(ts: Column) -> Column:
    """A wall-clock timestamp as yyyy-MM-dd HH:mm:ss.SSSSSS.

    The plain cast already prints the date and time; only the fraction needs
    padding to six digits. This avoids a formatter per row and does not depend
    on the session time zone.
    """
    text = ts.cast("string")
    return F.when(text.contains("."), F.rpad(text, 26, "0")).otherwise(F.concat(text, F.lit(".000000")))


def hash_of(parts: list[Column], sep: str) -> Column:
    """MD5 of already rendered parts joined by ``sep``."""
    return F.md5(F.concat_ws(sep, *parts))


def row_hash(df_schema: T.StructType, columns: list[str]) -> Column:
    """Pipe-joined MD5 over ``columns`` rendered by their types in ``df_schema``."""
    types = {f.name: f.dataType for f in df_schema.fields}
    return hash_of([render(c, types[c]) for c in columns], "|")


def surrogate_key(df_schema: T.StructType, columns: list[str]) -> Column:
    """Dash-joined MD5 over ``columns`` rendered by their types in ``df_schema``."""
    types = {f.name: f.dataType for f in df_schema.fields}
    return hash_of([render(c, types[c]) for c in columns], "-")
