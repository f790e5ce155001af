"""Filter web captures by block lists as they stood when each page was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)"


def host_of(url: Column) -> Column:
    """The lower-case host of an absolute URL; empty if it has none."""
    return F.rtrim(F.lower(F.regexp_extract(url, HOST, 1)), F.lit("."))


def domains_of(host: Column) -> Column:
    """The host and every domain above it, longest first."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def listing_intervals(entries: DataFrame, visits: DataFrame) -> DataFrame:
    """Validity intervals of listed domains in the hours that ``visits`` (domain, hour) names.

    ``entries`` (domain, listed_at, listed) say when a domain came on the list or off it; the
    latest decides until the next.  Intervals are cut at full hours: the state a domain brings into an hour is
    looked up among one row per domain and hour, so neither a domain with very many entries nor one with very many captures
    meets itself in a single task.
    """
    entries = entries.groupBy("domain", "listed_at").agg(F.max("listed").alias("listed"))
    entries = entries.withColumn("hour", F.date_trunc("hour", "listed_at"))
    closing = entries.groupBy("domain", "hour").agg(F.max_by(F.struct("listed", "listed_at"), "listed_at").alias("state"))
    asked = visits.distinct().withColumn("state", F.lit(None).cast(closing.schema["state"].dataType))
    hours = closing.withColumn("asked", F.lit(False)).unionByName(asked.withColumn("asked", F.lit(True)))
    hours = hours.withColumn("hour_number", F.unix_timestamp("hour"))
    past = Window.partitionBy("domain").orderBy("hour_number").rangeBetween(Window.unboundedPreceding, -1)
    opening = hours.withColumn("before", F.last("state", ignorenulls=True).over(past)).filter("asked AND before IS NOT NULL")
    changes = entries.select("domain", "hour", F.col("listed_at").alias("valid_from"), "listed", F.col("listed_at").alias("since")).unionByName(
        opening.select("domain", "hour", F.col("hour").alias("valid_from"), "before.listed", F.col("before.listed_at").alias("since"))
    )
    # A change on the full hour itself replaces what the domain brought into that hour.
    changes = changes.groupBy("domain", "hour", "valid_from").agg(F.max_by("listed", "since").alias("listed"), F.max("since").alias("since"))
    following = Window.partitionBy("domain", "hour").orderBy("valid_from")
    until = F.coalesce(F.lead("valid_from").over(following), F.col("hour") + F.expr("INTERVAL 1 HOUR"))
    return changes.withColumn("valid_to", until).filter("listed").drop("listed")


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Say for each capture (page_id, url, fetched_at) whether its host was listed when it was fetched.

    ``entries`` has domain, listed_at and action: "add" lists the domain with all hosts
    below it, anything else takes it off again; of several changes at one moment, adding wins.  Returns the captures' three columns with
    host, blocked, listed_domain (the most specific one) and listed_since.  Captures without a host or time are never
    blocked; entries without a domain or time are void; repeated captures give one row.
    """
    listed = entries.filter("domain IS NOT NULL AND listed_at IS NOT NULL").select(
        F.lower(F.trim("domain")).alias("domain"), "listed_at", F.coalesce(F.col("action") == "add", F.lit(False)).alias("listed")
    )
    pages = captures.select("page_id", "url", "fetched_at", F.coalesce(host_of(F.col("url")), F.lit("")).alias("host")).distinct()
    tried = pages.select("*", F.date_trunc("hour", "fetched_at").alias("hour"), F.explode(domains_of(F.col("host"))).alias("domain"))
    intervals = listing_intervals(listed, tried.filter("hour IS NOT NULL").select("domain", "hour"))
    active = intervals.select(F.col("domain").alias("of"), F.col("hour").alias("at"), "valid_from", "valid_to", "since")
    during = (
        (F.col("domain") == F.col("of")) & (F.col("hour") == F.col("at"))
        & (F.col("fetched_at") >= F.col("valid_from")) & (F.col("fetched_at") < F.col("valid_to"))
    )
    hit = F.max(F.when(F.col("of").isNotNull(), F.struct(F.length("of"), F.col("of").alias("domain"), "since")))
    found = tried.join(active, during, "left").groupBy("page_id", "url", "fetched_at", "host").agg(hit.alias("hit"))
    return found.select(
        "page_id", "url", "fetched_at", "host", F.col("hit").isNotNull().alias("blocked"),
        F.col("hit.domain").alias("listed_domain"), F.col("hit.since").alias("listed_since"),
    )
