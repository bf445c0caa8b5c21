"""Readers of the three landed feeds: daily weather, case documents, ILI responses.

Each reader turns one landed input table into typed rows with an explicit
position, so that "first write wins" can be decided by a total order instead
of by whichever row a shuffle happens to deliver first.  Rows that cannot be
loaded are not dropped silently: every reader has a matching rejects function.

Source orders (earliest first):

* weather rows:   ``(landed_at, feed_file, pos)``
* case documents: ``(fetched_at, doc_id, pos)``, ``pos`` the array element
* ILI entries:    ``(requested_at, envelope_id, pos)``, ``pos`` the entry
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiroll import settings
from epiroll.functions import nan_to_null, normalize_date

WEATHER_ORDER = ("landed_at", "feed_file", "pos")
CASE_ORDER = ("fetched_at", "doc_id", "pos")
ILI_ORDER = ("requested_at", "envelope_id", "pos")
#: Tasks that share the rows of one station when station codes are checked.
ORPHAN_SALTS = 32

# The one field of a case document that the loader reads, as the only element of an array.  Totals may be written 10, 10.0
# or "10"; read as text, no value in them can make the document unreadable.
_DOCUMENTS = "array<struct<actualsTimeseries: array<struct<date: string, cases: string>>>>"


# ---------------------------------------------------------------- weather


def read_weather(rows: DataFrame) -> DataFrame:
    """Landed weather rows with NaN temperatures as NULL and ``time`` renamed ``date``.

    One output row per input row, exact copies included; codes pass unchanged.
    A temperature column the feed lacks is read as NULL.
    """
    def reading(name: str):
        present = name in rows.columns
        return (nan_to_null(name) if present else F.lit(None).cast("double")).alias(name)

    return rows.select(
        "feed_file",
        "pos",
        "location",
        F.col("time").alias("date"),
        reading("tavg"),
        reading("tmin"),
        reading("tmax"),
        "landed_at",
    )


def weather_orphans(rows: DataFrame, places: DataFrame) -> DataFrame:
    """Landed rows whose station code matches no known station exactly.

    One row per ``(feed_file, pos)`` with ``copies`` = rows at that position.
    The unknown codes are found among the distinct codes first.  They are few, so
    they are repeated once for every salt, and the rows of a hot station, spread
    by salt, are checked in many tasks.
    """
    codes = rows.select("location").distinct()
    unknown = codes.join(places.select("location"), "location", "left_anti")
    salted = unknown.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(ORPHAN_SALTS - 1))))
    spread = rows.select("feed_file", "pos", "location", F.pmod(F.hash("feed_file", "pos"), F.lit(ORPHAN_SALTS)).alias("salt"))
    orphans = spread.join(salted, ["location", "salt"], "left_semi")
    return orphans.groupBy("feed_file", "pos").agg(
        F.min("location").alias("location"), F.count(F.lit(1)).alias("copies")
    )


# ---------------------------------------------------------------- cases


def _document() -> Column:
    """The parsed body as an array of one document; anything else means that it cannot be loaded.

    A body is loadable if the fetch succeeded and it is exactly one JSON object:
    it is parsed as the only element of an array, so text after the object fails.
    """
    one_object = (F.col("http_status") == 200) & F.col("body").rlike(r"^\s*\{") & F.col("body").rlike(r"\}\s*$")
    return F.when(one_object, F.from_json(F.concat(F.lit("["), "body", F.lit("]")), _DOCUMENTS))


def _loadable(document: Column) -> Column:
    return F.coalesce((F.size(document) == 1) & F.get(document, F.lit(0)).isNotNull(), F.lit(False))


def _series(document: Column) -> Column:
    """The entries of a loadable document; NULL unless they are an array."""
    return F.when(_loadable(document), F.get(document, F.lit(0))["actualsTimeseries"])


def _total(cases: Column) -> Column:
    """A reported total as a whole number; NULL if it is none or too large for one."""
    return F.coalesce(cases.try_cast("long"), cases.try_cast("double").try_cast("long"))


def doc_coverage(docs: DataFrame) -> DataFrame:
    """``series``, ``fetched_at``, number of ``entries`` and ``last_date`` of every loadable document."""
    read = docs.select("series", "fetched_at", _document().alias("_document"))
    read = read.select("series", "fetched_at", _loadable(F.col("_document")).alias("_loadable"), _series(F.col("_document")).alias("_e"))
    return read.filter("_loadable").select(
        "series", "fetched_at", F.coalesce(F.size("_e"), F.lit(0)).alias("entries"),
        F.array_max(F.transform("_e", lambda e: normalize_date(e["date"]))).alias("last_date"),
    )


def read_case_docs(docs: DataFrame) -> DataFrame:
    """Entries, empty documents and rejects from one parse of every document.

    A loadable document gives a row per ``actualsTimeseries`` element with its
    ``pos``, or one row without ``pos`` if it has none.  One that cannot be
    loaded gives a row with its ``reason``, 'status' or 'malformed'.
    """
    read = docs.select("doc_id", "series", "http_status", "fetched_at", _document().alias("_document"))
    # One generator over both cases, so that the parse is written into the plan once.
    entry = "struct<pos: int, date: string, cases: string, reason: string>"
    reason = F.when(F.col("http_status") != 200, F.lit("status")).otherwise(F.lit("malformed"))
    entries = F.transform(_series(F.col("_document")), lambda e, i: F.struct(
        i.alias("pos"), e["date"].alias("date"), e["cases"].alias("cases"), F.lit(None).cast("string").alias("reason")).cast(entry))
    other = F.array(F.struct(F.lit(None).cast("int").alias("pos"), F.lit(None).cast("string").alias("date"), F.lit(None).cast("string").alias("cases"),
                             F.when(~_loadable(F.col("_document")), reason).alias("reason")).cast(entry))
    flat = read.select("doc_id", "series", "http_status", "fetched_at",
                       F.explode(F.when(F.size(entries) > 0, entries).otherwise(other)).alias("e"))
    return flat.select("doc_id", "series", "http_status", "fetched_at", "e.pos", normalize_date(F.col("e.date")).alias("date"),
                       _total(F.col("e.cases")).alias("cases"), "e.reason")


def read_case_feed(docs: DataFrame) -> DataFrame:
    """One row per ``actualsTimeseries`` element of every loadable document.

    Columns ``doc_id, series, pos, date, cases`` plus ``fetched_at`` for the
    source order.  Documents without the array, or with an empty one, give no
    rows; repeated dates within a document give one row each.  Totals that are
    no number, or none that fits 64 bits, are NULL.
    """
    # A column of its own: written into the generator, the parse would run once for every mention of the document.
    read = docs.select("doc_id", "series", "fetched_at", _document().alias("_document"))
    flat = read.select("doc_id", "series", "fetched_at", F.posexplode(_series(F.col("_document"))).alias("pos", "e"))
    return flat.select(
        "doc_id",
        "series",
        F.col("pos").cast("int").alias("pos"),
        normalize_date(F.col("e.date")).alias("date"),
        _total(F.col("e.cases")).alias("cases"),
        "fetched_at",
    )


def case_feed_rejects(docs: DataFrame) -> DataFrame:
    """Documents that cannot be loaded: ``reason`` is 'status' or 'malformed'."""
    return docs.filter(~_loadable(_document())).select(
        "doc_id",
        "series",
        "http_status",
        F.when(F.col("http_status") != 200, F.lit("status")).otherwise(F.lit("malformed")).alias("reason"),
    )


# ---------------------------------------------------------------- ILI


def read_ili_feed(envelopes: DataFrame) -> DataFrame:
    """One row per epidata entry of each successful (result 1) response.

    Columns ``envelope_id, pos, region, epiweek, num_ili`` plus
    ``requested_at`` for the source order.  Regions pass as given.
    """
    flat = envelopes.filter(F.col("result") == 1).select(
        "envelope_id", "requested_at", F.posexplode("epidata").alias("pos", "e")
    )
    return flat.select(
        "envelope_id",
        F.col("pos").cast("int").alias("pos"),
        F.col("e.region").alias("region"),
        F.col("e.epiweek").cast("int").alias("epiweek"),
        F.col("e.num_ili").cast("long").alias("num_ili"),
        "requested_at",
    )


def ili_feed_rejects(envelopes: DataFrame) -> DataFrame:
    """Responses that load nothing (result other than 1), with their message."""
    return envelopes.filter(~(F.col("result") == 1) | F.col("result").isNull()).select(
        "envelope_id", "result", "message"
    )


def ili_scope(
    feed: DataFrame,
    regions=settings.ILI_REGIONS,
    first: int = settings.ILI_EPIWEEK_FIRST,
    last: int = settings.ILI_EPIWEEK_LAST,
) -> DataFrame:
    """Feed rows of the requested regions (exact match) and inclusive epiweek range."""
    return feed.filter(F.col("region").isin(list(regions)) & F.col("epiweek").between(first, last))


def encode_region(feed: DataFrame, region_codes: DataFrame) -> DataFrame:
    """Attach ``region_key`` by exact region code; unknown codes get NULL.

    The region dimension is a fixed, small list, so it is broadcast.
    """
    codes = F.broadcast(region_codes.select("region", "region_key"))
    return feed.join(codes, "region", "left")
