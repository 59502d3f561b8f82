"""Filtering of page captures by dated URL lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from toxlens.operators.components import stored


def host_of(url: Column) -> Column:
    """The host name in lower case, without user, port and final dot; empty if there is none."""
    return F.lower(F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:@\s]+?)\.?(?:[:/?#\s]|$)", 1))


def path_of(url: Column) -> Column:
    return F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*(/[^?#\s]*)", 1)


def patterns_matching(url: Column) -> Column:
    """Every list pattern that covers the URL: its host, parent domains, and host with leading path parts."""
    labels, parts = F.split(host_of(url), r"\."), F.filter(F.split(path_of(url), "/"), lambda p: p != "")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.when(F.size(parts) > 0, F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.concat(
        host_of(url), F.lit("/"), F.array_join(F.slice(parts, F.lit(1), i), "/"))))
    return F.when(host_of(url) != "", F.array_distinct(F.concat(domains, F.coalesce(paths, F.array().cast("array<string>")))))


def lower_host(pattern: Column) -> Column:
    """The pattern with all before its first slash in lower case."""
    host = F.substring_index(pattern, "/", 1)
    return F.concat(F.lower(host), F.substring(pattern, F.length(host) + 1, F.length(pattern)))


def validity_intervals(entries: DataFrame, pattern: str = "pattern", dated: str = "dated", listed: str = "listed") -> DataFrame:
    """For each pattern, the times at which it was on the list, as ``intervals`` of since and until.

    An entry states from when on a pattern is listed (true) or no longer (false).
    Patterns compare with their host in lower case; the case of a path counts.
    An interval ends with the next change, or is open. If entries of one time
    disagree, the pattern is listed. Entries with a null field are passed over.
    """
    changes = (entries.select(lower_host(F.col(pattern)).alias("pattern"), F.col(dated).cast("timestamp").alias("since"), F.col(listed).alias("on"))
               .dropna().groupBy("pattern", "since").agg(F.max("on").alias("on")))
    by_time = Window.partitionBy("pattern").orderBy("since")
    return (changes.withColumn("until", F.lead("since").over(by_time)).where("on")
            .groupBy("pattern").agg(F.sort_array(F.collect_list(F.struct("since", "until"))).alias("intervals")))


def judge_captures(captures: DataFrame, entries: DataFrame, capture_id: str = "page_id", url: str = "url",
                   fetched: str = "fetched_at") -> DataFrame:
    """Whether each capture's URL was on the list when it was fetched.

    Returns the id, ``blocked``, ``pattern`` (the longest listed pattern that
    covers the URL, ties in alphabetical order) and ``listed_since``. A pattern
    is a domain, which covers its subdomains, or a host with leading path parts.
    A capture with a null or unreadable URL or without a time is not blocked.
    Rows that share an id share their verdict if any of them is blocked.

    A pattern's intervals travel in one row, so a capture meets each pattern
    once, and only URLs are shuffled, not pages. The intervals are stored first;
    Spark broadcasts them if small and splits the captures of a hot host
    otherwise.
    """
    lists = stored(validity_intervals(entries), "list_intervals")
    captures = captures.select(F.col(capture_id).alias("id"), F.col(url).alias("url"), F.col(fetched).cast("timestamp").alias("at"))
    keys = captures.select("id", "at", F.explode(patterns_matching(F.col("url"))).alias("key"))
    active = F.get(F.filter("intervals", lambda i: (i["since"] <= F.col("at")) & (i["until"].isNull() | (F.col("at") < i["until"]))), F.lit(0))
    hits = (keys.join(lists, F.col("key") == F.col("pattern")).withColumn("active", active).where(F.col("active").isNotNull())
            .groupBy(F.col("id").alias("hit_id"))
            .agg(F.min(F.struct((-F.length("pattern")).alias("size"), "pattern", "active.since")).alias("hit")))
    return captures.join(hits, F.col("id").eqNullSafe(F.col("hit_id")), "left").select(
        F.col("id").alias(capture_id), F.col("hit").isNotNull().alias("blocked"), F.col("hit.pattern").alias("pattern"),
        F.col("hit.since").alias("listed_since"))
