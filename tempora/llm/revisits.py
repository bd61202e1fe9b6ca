"""Resolving not-modified revisits of a web archive.

A crawler that asks for a page again may be told "304 Not Modified" and
store only the headers.  ``resolve_revisits`` gives each such capture the
body of the latest earlier full response of the same address, if the
validators (ETag, else Last-Modified) agree, and merges the headers the way
a cache would: the newer ones win, except those describing the stored body
or the connection.

The as-of lookup cuts each address's history into time ranges, so an address
that holds a large share of all captures is spread over many tasks; bodies
only travel to the captures that need them.

Odd input: captures without an address or time resolve to nothing
(``missing``).  A response at the very time of the revisit isn't earlier; of
responses at one time the largest record id counts.  Repeated rows of one
response count once, repeated revisits each get a row.  NULL headers count
as none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempora.llm.text import let
from tempora.operators.prefix import Prefix, ordered_prefix

# Fields of a 304 response that must not replace those of the stored response.
FIXED_HEADERS = (
    "content-length", "content-encoding", "content-type", "content-range", "connection", "keep-alive",
    "proxy-authenticate", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade",
)


def canonical_url(url: Column) -> Column:
    """Address without scheme, ``www.``, default port, fragment or last slash.

    The host is lower-cased and query fields are sorted, so that spellings
    of one address meet.
    """
    bare = F.regexp_replace(F.trim(url), r"#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^(?:[A-Za-z][\w+.-]*://)?([^/?]*)", 1)), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^(?:[A-Za-z][\w+.-]*://)?[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.array_join(F.array_sort(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&")), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _lower_keys(headers: Column) -> Column:
    """Headers by lower-case name; of names differing in case the last counts."""
    entries = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    return let(
        entries,
        lambda e: F.map_from_entries(
            F.transform(
                F.filter(e, lambda x, i: ~F.exists(F.slice(e, i + 2, F.size(e)), lambda y: F.lower(y["key"]) == F.lower(x["key"]))),
                lambda x: F.struct(F.lower(x["key"]).alias("key"), x["value"].alias("value")),
            )
        ),
    )


def merge_headers(stored: Column, newer: Column) -> Column:
    """The stored response's headers, updated by those a 304 may change."""
    allowed = F.map_filter(newer, lambda k, _: ~k.isin(*FIXED_HEADERS))
    kept = F.map_filter(stored, lambda k, _: ~F.map_contains_key(allowed, k))
    return F.map_concat(kept, allowed)


def validators_agree(stored: Column, newer: Column) -> Column:
    """ETags compared weakly, else Last-Modified; true if neither can be compared."""
    etag = lambda h: F.regexp_replace(F.trim(h["etag"]), "^W/", "")
    return F.coalesce(etag(stored) == etag(newer), stored["last-modified"] == newer["last-modified"], F.lit(True))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per not-modified capture with the response it stands for.

    ``captures`` has ``record_id``, ``url``, ``ts_ms`` (long), ``status``
    (int), ``headers`` (map) and ``body``; further columns are ignored.
    Returns ``record_id``, ``url``, ``ts_ms``, ``refers_to``, ``outcome``
    (``resolved``, ``changed`` if validators disagree, ``missing`` without an
    earlier response), ``headers`` and ``body``; the last two are those of
    the revisit alone, and NULL, unless resolved.
    """
    full = F.col("status") == 200
    known = F.col("url").isNotNull() & F.col("ts_ms").isNotNull()
    history = (
        captures.filter(known & F.col("status").isin(200, 304))
        .select("record_id", "ts_ms", canonical_url(F.col("url")).alias("address"), full.cast("int").alias("full"))
    )
    latest = (
        ordered_prefix(
            history,
            [Prefix("refers_to", "last", F.when(F.col("full") == 1, F.col("record_id")))],
            order=["ts_ms", "full", "record_id"],
            partition_by=["address"],
        )
        .filter("full = 0")
        .select("record_id", "ts_ms", "address", "refers_to")
        .distinct()
    )
    revisits = captures.filter(F.col("status") == 304).select(
        "record_id", "url", "ts_ms", canonical_url(F.col("url")).alias("address"), _lower_keys(F.col("headers")).alias("newer")
    )
    stored = (
        captures.filter(full)
        .select(F.col("record_id").alias("refers_to"), _lower_keys(F.col("headers")).alias("stored"), F.col("body").alias("stored_body"))
        .dropDuplicates(["refers_to"])
    )
    joined = revisits.join(latest, ["record_id", "ts_ms", "address"], "left").join(stored, "refers_to", "left")
    outcome = (
        F.when(F.col("refers_to").isNull(), "missing")
        .when(validators_agree(F.col("stored"), F.col("newer")), "resolved")
        .otherwise("changed")
    )
    resolved = F.col("outcome") == "resolved"
    return joined.withColumn("outcome", outcome).select(
        "record_id",
        "url",
        "ts_ms",
        "refers_to",
        "outcome",
        F.when(resolved, merge_headers(F.col("stored"), F.col("newer"))).otherwise(F.col("newer")).alias("headers"),
        F.when(resolved, F.col("stored_body")).alias("body"),
    )
