"""Filtering page captures by URL lists as they stood when a page was fetched.

Lists change: entries are added and removed on certain days. Each change opens
or closes a validity interval of its entry, and an as-of join tests every capture
against the entries that were active at its fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.storage import stored


def url_host(url: Column) -> Column:
    """The lower-case host of a URL, without user, port and trailing dot; NULL if it has none."""
    host = F.lower(F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:@]+)", 1))
    return F.nullif(F.regexp_replace(host, r"\.+$", ""), F.lit(""))


def host_suffixes(host: Column) -> Column:
    """The host and every domain above it: a.b.org gives a.b.org, b.org and org."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def entry_intervals(changes: DataFrame) -> DataFrame:
    """Turn dated list changes into validity intervals per domain.

    ``changes`` has ``list_name``, ``domain``, ``action`` (``add`` or ``remove``) and
    ``changed_at``. An entry is active from an addition until the next removal,
    that moment excluded, or for good. At equal times the removal counts last;
    repeated changes have no effect, and rows with a NULL or another action are
    ignored. Returns one row per domain with ``entries``, an array of
    ``list_name``, ``active_from`` and ``active_until`` (NULL: still active).
    """
    in_order = Window.partitionBy("domain", "list_name").orderBy("changed_at", "action")
    steps = (
        changes.select(F.lower(F.trim("domain")).alias("domain"), "list_name", "action", "changed_at").dropna()
        .where(F.col("action").isin("add", "remove")).distinct()
        .groupBy("domain", "list_name", "changed_at").agg(F.max("action").alias("action"))
        .withColumn("last", F.lag("action").over(in_order))
        .where(~F.col("action").eqNullSafe(F.col("last"))))
    intervals = steps.withColumn("active_until", F.lead("changed_at").over(in_order)).where("action = 'add'")
    return intervals.groupBy("domain").agg(F.sort_array(F.collect_list(F.struct(
        "list_name", F.col("changed_at").alias("active_from"), "active_until"))).alias("entries"))


def filter_captures(captures: DataFrame, changes: DataFrame, id_col: str = "page_id", url_col: str = "url",
                    time_col: str = "fetched_at") -> DataFrame:
    """Test every capture against the list entries active at its fetch time.

    Returns one row per capture: ``id_col``, ``host``, ``fetched_at``, ``lists`` (names
    of the lists that then held the host or a domain above it, sorted) and
    ``blocked``. A capture without a host or fetch time is on no list. Rows that
    repeat a capture stay apart. The join sees each host once, so a host with
    very many captures costs no more there than any other.
    """
    rows = captures.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), F.col(time_col).alias("time"))
    entries = entry_intervals(changes)
    hosts = (
        rows.where("host IS NOT NULL").select("host").distinct()
        .select("host", F.explode(host_suffixes(F.col("host"))).alias("domain"))
        .join(entries, "domain")
        .groupBy("host").agg(F.flatten(F.collect_list("entries")).alias("entries")))
    # Stored, so that adaptive execution may split a hot host's captures in the join.
    listed = stored(hosts, "listed-hosts")
    time = F.col("time")
    active = F.filter("entries", lambda e: (e["active_from"] <= time) & (e["active_until"].isNull() | (time < e["active_until"])))
    names = F.array_sort(F.array_distinct(F.transform(active, lambda e: e["list_name"])))
    lists = F.coalesce(names, F.array().cast("array<string>"))
    return rows.join(listed, "host", "left").select(
        F.col("id").alias(id_col), "host", F.col("time").alias("fetched_at"), lists.alias("lists"), (F.size(lists) > 0).alias("blocked"))
