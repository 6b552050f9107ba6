"""URL filters that respect time: was a host listed when its page was fetched?

A filter list changes from day to day. Its dated entries (a domain was added or removed)
become validity intervals, and every capture is judged by the intervals that held its
host, or a parent domain, at the time of the fetch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LONGEST_HOST = 253  # characters of a valid host name


def host_of(url: Column) -> Column:
    """Lower-case host of an absolute URL, without user, port or closing dot; else null."""
    host = F.lower(F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:\s]+)", 1))
    host = F.regexp_replace(host, r"\.$", "")
    return F.when(F.length(host).between(1, LONGEST_HOST), host)


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``domain, valid_from, valid_to`` from dated entries ``domain, listed, changed_at``.

    An entry holds until the domain's next entry; ``valid_to`` is exclusive and null while
    the listing lasts. Of entries of the same domain and time, a listing wins. Entries with
    a null in any column are ignored.
    """
    changes = (
        entries.select(F.lower("domain").alias("domain"), "listed", "changed_at").dropna()
        .groupBy("domain", "changed_at").agg(F.max("listed").alias("listed"))
    )
    later = F.lead("changed_at").over(Window.partitionBy("domain").orderBy("changed_at"))
    return changes.withColumn("valid_to", later).where("listed").select("domain", F.col("changed_at").alias("valid_from"), "valid_to")


def judge_captures(captures: DataFrame, entries: DataFrame, *, url: str = "url", fetched_at: str = "fetched_at") -> DataFrame:
    """``capture`` (a struct of all columns of ``captures``), ``host``, ``listed_domain``
    and ``blocked``: one row for each capture.

    ``listed_domain`` is the longest listed domain that covers the host at the fetch time.
    Captures without a valid URL or time are not blocked. The intervals are first joined
    to the distinct hosts, and each host brings its own to its captures, so a host with a
    large share of all captures costs no more per capture than any other.
    """
    visits = captures.select(F.struct(*[F.col(f"`{c}`") for c in captures.columns]).alias("capture"), host_of(F.col(url)).alias("host"))
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    hosts = visits.select("host").where("host is not null").distinct().select("host", F.explode(parents).alias("domain"))
    listings = (
        hosts.join(validity_intervals(entries), "domain").groupBy("host")
        .agg(F.collect_list(F.struct(F.length("domain").alias("length"), "domain", "valid_from", "valid_to")).alias("listings"))
    )
    at = F.col(f"capture.{fetched_at}")
    active = F.filter("listings", lambda one: (one["valid_from"] <= at) & (one["valid_to"].isNull() | (at < one["valid_to"])))
    found = F.array_max(active)["domain"]
    return visits.join(listings, "host", "left").select("capture", "host", found.alias("listed_domain"), found.isNotNull().alias("blocked"))
