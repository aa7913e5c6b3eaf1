"""Parsing and validating API page responses.

A page body is parsed once into Spark's VARIANT type (``try_parse_json``),
which decodes escaped and literal Unicode alike and ignores white space.
Everything else -- the verdict, the record count, which keys occur, the
records themselves -- is read from that variant with built-in functions, so
no body ever leaves the JVM.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewlake.functions.columns import EXTRA_FIELDS, SOURCE_FIELDS
from brewlake.session import session_conf

VERDICTS = ["no_response", "http_error", "malformed", "not_array", "empty", "ok"]
GOOD_VERDICTS = ["ok", "empty"]

# Explicit all-text schema of one record: the 16 source keys and the extra key.
RECORD_FIELDS = SOURCE_FIELDS + EXTRA_FIELDS


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add ``doc`` (the parsed body; NULL when it is not valid JSON) and
    ``items`` (its elements when the body is a JSON array).

    Each is produced by a one-row ``inline`` generator, which makes it a
    plain column that later operators read.  Computed in a projection, the
    parse would be copied into every filter Spark pushes down or infers
    (such as the non-empty check in front of an ``explode``), parsing each
    body more than once."""
    # The parser stops after the first complete value, so the body is read as
    # the first of exactly two elements, and is valid if the second is there.
    # No body can imitate the second, which is drawn anew for every use.
    end = uuid.uuid4().hex
    parsed = F.expr(f"try_parse_json(concat('[', body, ',\"{end}\"]'))")
    doc = F.expr(f"""CASE WHEN try_variant_get(parsed, '$[1]', 'string') = '{end}'
                           AND try_variant_get(parsed, '$[2]', 'variant') IS NULL
                     THEN try_variant_get(parsed, '$[0]', 'variant') END""")
    items = F.expr("try_variant_get(doc, '$', 'array<variant>')")
    # An object may repeat a key; its last value counts.  Spark reads this
    # setting as it analyses the parse, which is here.
    with session_conf(pages.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}):
        for name, value in [("parsed", parsed), ("doc", doc), ("items", items)]:
            pages = pages.select("*", F.inline(F.array(F.struct(value.alias(name)))))
    return pages.drop("parsed")


def verdict() -> Column:
    """First rule that applies: no response, HTTP error, malformed JSON,
    not an array of objects, empty array, else ok.  Needs ``parse_pages``."""
    status = F.col("http_status")
    # Casting to an empty struct succeeds for objects only and copies nothing.
    all_objects = F.expr("forall(items, e -> try_variant_get(e, '$', 'struct<>') IS NOT NULL)")
    return (F.when(status.isNull(), "no_response")
            .when((status < 200) | (status > 299), "http_error")
            .when(F.col("doc").isNull(), "malformed")
            .when(F.col("items").isNull() | ~all_objects, "not_array")
            .when(F.size("items") == 0, "empty")
            .otherwise("ok"))


def classify_pages(pages: DataFrame) -> DataFrame:
    """Pages with ``verdict`` and ``records`` (the array length for 'ok' and
    'empty', else NULL), plus the parsed ``doc`` and ``items``."""
    return (parse_pages(pages)
            .withColumn("verdict", verdict())
            .withColumn("records", F.when(F.col("verdict").isin(*GOOD_VERDICTS),
                                          F.size("items").cast("int"))))


def key_presence(keys=SOURCE_FIELDS) -> Column:
    """Struct of booleans, one per key: does any record of the page hold the
    key (a JSON null counts as present)?  Evaluated per page, no explode."""
    return F.struct(*[
        F.coalesce(F.expr(f"exists(items, e -> variant_get(e, '$.{k}') IS NOT NULL)"),
                   F.lit(False)).alias(k)
        for k in keys])


def ok_items() -> Column:
    """The elements of 'ok' pages, NULL for any other page.  Selecting
    pages this way, inside the projection, keeps the parse in one place: a
    filter on the verdict would be pushed below the projection and repeat
    the parse for every reference."""
    return F.when(verdict() == "ok", F.col("items"))


#: Names that the lake gives to columns of its own beside a record's fields.
OWN_COLUMNS = ["endpoint", "run_date", "fetch_id", "page_no", "item_no", "snapshot", "ingest_date", "landed_at",
               "dt_ingestao", "run"]


def further_fields(parsed: DataFrame, items: Column | None = None) -> dict[str, str]:
    """The keys of any record that have no column yet, by the column to put
    them in.  It has the key's name; where that is taken (columns ignore case),
    underscores follow."""
    item = parsed.select(F.explode(F.col("items") if items is None else items).alias("item"))
    keys = item.select(F.explode(F.map_keys(F.expr("variant_get(item, '$', 'map<string,variant>')"))).alias("key"))
    taken, columns = {*RECORD_FIELDS, *OWN_COLUMNS}, {}
    for key in sorted({r[0] for r in keys.distinct().collect()} - set(RECORD_FIELDS)):
        name = key
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        columns[name] = key
    return columns


def field(key: str) -> Column:
    """A record's value for a key, as text."""
    quote = '"' if "'" in key else "'"
    return F.variant_get(F.col("item"), f"$[{quote}{key}{quote}]", "string")


def records(parsed: DataFrame, keep: list[str], items: Column | None = None,
            further: dict[str, str] | None = None) -> DataFrame:
    """One row per array element: ``item_no`` (0-based), the 16 source keys
    plus ``checked_on``, and any ``further`` fields (column: key), as text.  Strings are kept
    exactly; numbers become their decimal text; a missing key or JSON null
    gives NULL.  ``items`` picks the arrays to explode (default: every array).

    ``variant_get`` (not the ``try_`` form) fails the job rather than
    produce an all-NULL row if an element cannot be read as text."""
    source = F.col("items") if items is None else items
    exploded = parsed.select(*keep, F.posexplode(source).alias("item_no", "item"))
    return exploded.select(
        *keep, F.col("item_no").cast("int").alias("item_no"),
        *[field(key).alias(name) for name, key in ({k: k for k in RECORD_FIELDS} | (further or {})).items()])


def json_type(value: Column) -> Column:
    """JSON type name of a variant value: string, number, boolean, null,
    object or array."""
    s = F.schema_of_variant(value)
    return (F.when(s == "STRING", "string")
            .when(s == "BOOLEAN", "boolean")
            .when(s == "VOID", "null")
            .when(s.startswith("OBJECT"), "object")
            .when(s.startswith("ARRAY"), "array")
            .otherwise("number"))
