"""URL lists applied as they stood when each page was fetched.

A list of blocked hosts and paths changes over time.  Its dated additions and removals become
intervals in which an entry was active, and every capture is joined to the entries that were active
at its own fetch time.  A page is therefore judged the same however late the filter runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AUTHORITY = r"^\s*(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//(?:[^/?#@]*@)?"


def url_keys(url: Column) -> Column:
    """All entries that can cover a URL: its host, each parent domain, and each leading path on its host.

    ``http://a.b.com/x/y`` gives ``a.b.com``, ``b.com``, ``com``, ``a.b.com/x`` and ``a.b.com/x/y``.
    Hosts are lower-cased; ports, user names, queries and fragments are left out.  A text that is not
    an absolute URL gives none.
    """
    host = F.rtrim(F.lower(F.regexp_extract(url, _AUTHORITY + r"(\[[^\]]*\]|[^/?#:\s]*)", 1)), F.lit("."))
    path = F.regexp_extract(url, _AUTHORITY + r"[^/?#]*([^?#\s]*)", 1)
    labels = F.split(host, r"\.")
    segments = F.filter(F.split(path, "/"), lambda s: s != "")
    count = lambda a: F.filter(F.sequence(F.lit(0), F.size(a)), lambda i: i > 0)
    domains = F.transform(count(labels), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.transform(count(segments), lambda i: F.concat(host, F.lit("/"), F.array_join(F.slice(segments, F.lit(1), i), "/")))
    return F.when(host != "", F.array_distinct(F.concat(domains, paths))).otherwise(F.array().cast("array<string>"))


def active_intervals(changes: DataFrame) -> DataFrame:
    """When each entry was active, from ``entry``, ``listed`` (added or removed) and ``changed_at``.

    Returns ``entry``, ``since`` and ``until`` (exclusive; NULL while still active).  Repeated
    additions extend nothing, removals of entries that are not listed do nothing, and of several
    changes at one time a removal wins.  Changes with a NULL are left out.
    """
    last = (changes.dropna(subset=["entry", "listed", "changed_at"]).groupBy("entry", "changed_at")
            .agg(F.min("listed").alias("listed")))
    order = Window.partitionBy("entry").orderBy("changed_at")
    return (last.withColumn("before", F.lag("listed").over(order))
            .where(~F.col("listed").eqNullSafe(F.col("before")))
            .withColumn("until", F.lead("changed_at").over(order))
            .where("listed").select("entry", F.col("changed_at").alias("since"), "until"))


def judge_urls(captures: DataFrame, changes: DataFrame, url_col: str = "url", time_col: str = "fetched_at") -> DataFrame:
    """The captures with ``blocked_by``, the sorted entries that covered them when they were fetched.

    A verdict depends on the URL and the time alone, so repeated captures are judged once.  Captures
    without a URL or a time are covered by nothing.  A column named ``blocked_by`` is replaced.
    """
    active = active_intervals(changes).select(F.lower(F.rtrim("entry", F.lit("/"))).alias("key"), "entry", "since", "until")
    asked = captures.select(F.col(url_col).alias("_url"), F.col(time_col).alias("_time")).distinct()
    covered = (asked.select("_url", "_time", F.explode(url_keys(F.col("_url"))).alias("key"))
               .withColumn("key", F.lower("key"))
               .join(active, "key").where((F.col("since") <= F.col("_time")) & (
                   F.col("until").isNull() | (F.col("_time") < F.col("until"))))
               .groupBy("_url", "_time").agg(F.sort_array(F.collect_set("entry")).alias("_entries")))
    same = (F.col(url_col) == F.col("_url")) & (F.col(time_col) == F.col("_time"))
    found = captures.drop("blocked_by").join(covered, same, "left")
    return found.withColumn("blocked_by", F.coalesce("_entries", F.array().cast("array<string>"))).drop(
        "_url", "_time", "_entries")
