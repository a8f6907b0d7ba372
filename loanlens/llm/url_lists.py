"""Block and allow lists that change over time, applied to web captures as they stood at fetch time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A host that holds many captures is spread over this many join keys.
SALTS = 16


def validity_intervals(changes: DataFrame) -> DataFrame:
    """Dated list changes as intervals: entry, list_name, valid_from, valid_to (exclusive; null: still valid).

    ``changes`` has entry (a domain, or a host with the first part of a path, as in
    ``example.org/forum``), list_name (``block`` or ``allow``), action (``add`` or ``remove``) and
    changed_on. Of several changes of one entry on one day a removal wins; repeated changes count once.
    Rows with a null are ignored.
    """
    daily = (changes.dropna(subset=["entry", "list_name", "action", "changed_on"])
             .groupBy(F.lower("entry").alias("entry"), "list_name", F.col("changed_on").alias("valid_from"))
             .agg(F.bool_and(F.col("action") == "add").alias("added")))
    ends = F.expr("lead(valid_from) OVER (PARTITION BY entry, list_name ORDER BY valid_from)")
    return daily.withColumn("valid_to", ends).where("added").drop("added")


def url_host(url: Column) -> Column:
    """Lower-case host of a URL without user, port and closing dot; null when there is none."""
    host = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*?)\.?(?:[:/?#]|$)", 1)
    return F.nullif(host, F.lit(""))


def url_keys(url: Column) -> Column:
    """Entries that would cover a URL: its host, every parent domain, and the host with its first path part."""
    labels = F.split(url_host(url), r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    first = F.nullif(F.regexp_extract(F.lower(url), r"^[^:]+://[^/?#]*/([^/?#]+)", 1), F.lit(""))
    return F.array_compact(F.array_append(domains, F.concat(url_host(url), F.lit("/"), first)))


def filter_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Decide for every capture (page_id, url, fetched_on) by the entries valid when it was fetched.

    The longest valid entry decides, and of equal ones ``allow``. Returns page_id, url, fetched_on, entry,
    list_name (both null without a valid entry) and kept. A capture without URL, host or date meets no entry
    and is kept. Repeated rows give one row. Other columns are ignored.
    """
    keyed = captures.select("page_id", "url", "fetched_on", F.explode_outer(url_keys(F.col("url"))).alias("entry"),
                            F.pmod(F.xxhash64("page_id"), F.lit(SALTS)).cast("int").alias("salt"))
    intervals = validity_intervals(changes).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    valid = ((F.col("c.entry") == F.col("i.entry")) & (F.col("c.salt") == F.col("i.salt"))
             & (F.col("fetched_on") >= F.col("valid_from"))
             & (F.col("valid_to").isNull() | (F.col("fetched_on") < F.col("valid_to"))))
    hit = F.when(F.col("i.entry").isNotNull(), F.struct(
        F.length("i.entry").alias("length"), (F.col("list_name") == "allow").alias("allowed"),
        F.col("i.entry").alias("entry"), "list_name"))
    best = (keyed.alias("c").join(intervals.alias("i"), valid, "left")
            .groupBy("page_id", "url", "fetched_on").agg(F.max(hit).alias("hit")))
    return best.select("page_id", "url", "fetched_on", "hit.entry", "hit.list_name",
                       F.coalesce(F.col("hit.allowed"), F.lit(True)).alias("kept"))
