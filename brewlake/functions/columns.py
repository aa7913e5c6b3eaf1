"""Column vocabulary and reusable column expressions.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so
that it stays inside whole-stage code generation; nothing runs in Python per
row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 16 fields every brewery record of the feed carries, in source order.
SOURCE_FIELDS = [
    "id", "name", "brewery_type", "address_1", "address_2", "address_3",
    "city", "state_province", "postal_code", "country", "longitude",
    "latitude", "phone", "website_url", "state", "street",
]

# Keys the feed added later; read when present, NULL otherwise.
EXTRA_FIELDS = ["checked_on"]

# Columns of the silver layer, data columns first and partition keys last.
SILVER_DATA_FIELDS = [
    "id", "name", "brewery_type", "address_1", "address_2", "postal_code",
    "longitude", "latitude", "phone", "website_url", "street",
]
LOCATION_KEYS = ["country", "state", "city"]
SILVER_FIELDS = SILVER_DATA_FIELDS + ["dt_ingestao"] + LOCATION_KEYS

# Columns dropped on the way to silver: the third address line is almost
# always empty and state_province is meant to repeat state.
SILVER_DROPPED = ["address_3", "state_province"]

# The brewery types the directory defines.
BREWERY_TYPES = [
    "micro", "nano", "regional", "brewpub", "large", "planning", "bar",
    "contract", "proprietor", "closed",
]

# Unicode white space (the White_Space property), for trimming and blanks.
_WS = r"\p{IsWhite_Space}"


def quoted(name: str) -> str:
    """A column name for ``select``, whatever characters it has."""
    return "`" + name.replace("`", "``") + "`"


def blank_as_null(name: str) -> Column:
    """The column with an empty string read as NULL (nothing else changes)."""
    c = F.col(name)
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def with_location_nulls(df, keys=LOCATION_KEYS):
    """Read '' as NULL in the location keys, the only cleaning reports apply."""
    return df.withColumns({k: blank_as_null(k) for k in keys if k in df.columns})


def unicode_trim(c: Column) -> Column:
    """Strip leading and trailing Unicode white space."""
    return F.regexp_replace(c, rf"^{_WS}+|{_WS}+$", "")


def content(fields=SOURCE_FIELDS) -> Column:
    """A record's content as one struct; structs compare field by field in
    source order with NULL lowest, which is the tie-break the history jobs use.
    """
    return F.struct(*[F.col(f) for f in fields])


def latest_row_key(fields=SOURCE_FIELDS) -> Column:
    """Ordering key that picks an id's row for a day: latest landed_at, then
    the greatest content."""
    return F.struct(F.col("landed_at"), content(fields).alias("c"))


def pct(part: Column, whole: Column) -> Column:
    """part / whole * 100 as a double, division first, unrounded."""
    return (part.cast("double") / whole.cast("double")) * F.lit(100.0)


def epoch_micros(ts: Column) -> Column:
    """Microseconds since the epoch, independent of the session time zone."""
    return F.unix_micros(ts)


def day_close_micros(day: Column) -> Column:
    """Microseconds since the epoch of midnight UTC that ends ``day``."""
    return (F.unix_date(day).cast("long") + F.lit(1)) * F.lit(86_400_000_000)


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius_km: float = 6371.0088) -> Column:
    """Great-circle distance on a sphere, in kilometres."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * radius_km) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))
