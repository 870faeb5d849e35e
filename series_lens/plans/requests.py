"""Submitted comparison requests: validation, grain, identity, popularity and result reuse.

Requests form a table (``request_id, submitted_at, start_date, end_date, measure, relative,
entities``); every step here is a column expression or a grouped aggregation over it, so a day's
worth of form submissions is answered as one job instead of one call each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from series_lens.functions.dates import choose_grain
from series_lens.functions.keys import metric_name, request_key
from series_lens.operators.joins import large_side
from series_lens.workspace import cut_lineage

MISSING_DATES = "missing_dates"
NO_ENTITIES = "no_entities"
CACHE_SECONDS = 300


def reject_reason() -> F.Column:
    """``missing_dates`` without both dates, else ``no_entities`` without a name, else NULL."""
    return (F.when(F.col("start_date").isNull() | F.col("end_date").isNull(),
                   F.lit(MISSING_DATES))
            .when(F.col("entities").isNull() | (F.size("entities") == 0), F.lit(NO_ENTITIES)))


def validate_requests(requests: DataFrame) -> DataFrame:
    """``request_id, reject_reason`` for every request; NULL means usable."""
    return requests.select("request_id", reject_reason().alias("reject_reason"))


def valid_requests(requests: DataFrame) -> DataFrame:
    """Requests that pass validation, with all their columns."""
    return requests.where(reject_reason().isNull())


def rejected_requests(requests: DataFrame) -> DataFrame:
    """The side output of validation: rejected requests with their reason."""
    return (requests.select("request_id", reject_reason().alias("reject_reason"))
            .where(F.col("reject_reason").isNotNull()))


def request_grains(requests: DataFrame) -> DataFrame:
    """Report grain of each request with both dates, by the project's month-gap rule and by
    true calendar months."""
    dated = requests.where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
    return dated.select(
        "request_id",
        choose_grain("start_date", "end_date").alias("grain"),
        choose_grain("start_date", "end_date", true_months=True).alias("grain_true_months"))


def key_column() -> F.Column:
    """Canonical identity of a request's report."""
    return request_key("start_date", "end_date", "measure", "relative", "entities",
                       choose_grain("start_date", "end_date"))


def spec_column() -> F.Column:
    """What tells reports apart: the range, the metric, the set of names and the grain.

    Unlike the published key text it keeps the names apart, so a name holding a comma is never
    taken for two names.
    """
    names = F.array_sort(F.array_distinct(F.array_compact("entities")))
    return F.to_json(F.struct("start_date", "end_date",
                              metric_name("measure", "relative").alias("metric"), names.alias("names"),
                              choose_grain("start_date", "end_date").alias("grain")))


def request_keys(requests: DataFrame) -> DataFrame:
    """``request_id, request_key`` for valid requests; name order and repeats do not matter."""
    return valid_requests(requests).select("request_id", key_column().alias("request_key"))


def request_specs(requests: DataFrame, *keep: str) -> DataFrame:
    """Valid requests with the report spec they ask for: ``spec_id`` (see ``spec_column``),
    ``start, end, metric, grain``, and the columns to keep. Identical requests share a ``spec_id``."""
    return valid_requests(requests).select(
        "request_id", "entities", *keep,
        spec_column().alias("spec_id"),
        F.col("start_date").alias("start"), F.col("end_date").alias("end"),
        metric_name("measure", "relative").alias("metric"),
        choose_grain("start_date", "end_date").alias("grain"))


def popular_territories(requests: DataFrame) -> DataFrame:
    """Per distinct requested name (exact), the number of valid requests naming it; a NULL
    element of a name list is not a name."""
    names = valid_requests(requests).select(
        "request_id", F.explode(F.array_distinct("entities")).alias("name"))
    return names.where(F.col("name").isNotNull()).groupBy("name").agg(F.count("*").cast("long").alias("requests"))


def unmatched_requested_names(requests: DataFrame, served: DataFrame, known: DataFrame) -> DataFrame:
    """Requested names that no served territory has exactly, with the requests that name them.

    ``served`` and ``known`` hold the names of the panel and of the whole feed in ``country``. ``in_feed`` tells a
    territory that isn't served from an unknown name; ``suggestions`` are the served names that differ only in case.
    """
    asked = popular_territories(requests).join(served.select(F.col("country").alias("name")).distinct(), "name", "left_anti")
    in_feed = known.select(F.col("country").alias("name"), F.lit(True).alias("in_feed")).distinct()
    alike = served.distinct().groupBy(F.lower("country").alias("folded")).agg(
        F.array_sort(F.collect_list("country")).alias("suggestions"))
    return (asked.join(in_feed, "name", "left").withColumn("folded", F.lower("name")).join(alike, "folded", "left")
            .select("name", "requests", F.coalesce("in_feed", F.lit(False)).alias("in_feed"),
                    F.coalesce("suggestions", F.array().cast("array<string>")).alias("suggestions")))


def _later_entries(rows: DataFrame, summary: DataFrame, ttl: int) -> DataFrame:
    """Requests that open a further entry in bursts that outlast the first: ``request_key, entry``.

    Every request is linked to the first one at least the lifetime after it. Starting from the
    bursts' first requests, the links are followed by repeated doubling: each round joins the
    entries found so far with links twice as long, so a burst of n entries takes log2(n) rounds.
    """
    by_key = Window.partitionBy("request_key").orderBy("bucket")
    of_burst = Window.partitionBy("request_key", "burst")
    # A burst leaves no bucket empty, so its second next bucket is the second next row.
    long = summary.select(
        "request_key", "bucket", "burst", "opener",
        F.when(F.lead("burst", 2).over(by_key) == F.col("burst"), F.lead("first", 2).over(by_key)).alias("after"),
        F.max("last_t").over(of_burst).alias("burst_end"),
    ).where(F.col("burst_end") - F.col("opener.t") >= ttl)
    moments = (rows.join(large_side(long), ["request_key", "bucket"])
               .groupBy("request_key", "burst", "bucket", "t").agg(
                   F.min(F.struct("t", "request_id")).alias("entry"), F.first("after").alias("after")))
    # A request's successor lies in the next bucket at or after the same place, or opens the one after.
    asking = moments.select("request_key", "burst", (F.col("bucket") + 1).alias("bucket"), (F.col("t") + ttl).alias("t"),
                            F.col("t").alias("asked_by"), "after")
    backwards = (Window.partitionBy("request_key", "burst", "bucket")
                 .orderBy(F.desc("t"), F.asc_nulls_first("asked_by"))
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    links = (moments.drop("after").unionByName(asking, allowMissingColumns=True)
             .withColumn("next", F.coalesce(F.last("entry", ignorenulls=True).over(backwards), "after"))
             .where(F.col("asked_by").isNotNull() & F.col("next").isNotNull())
             .select("request_key", F.col("asked_by").alias("t"), "next"))
    links = cut_lineage(links)
    found = long.select("request_key", F.col("opener").alias("entry")).distinct()
    entries = found.limit(0)
    while not links.isEmpty():
        found = found.withColumn("t", F.col("entry.t"))
        reached = cut_lineage(found.join(large_side(links), ["request_key", "t"]).select("request_key", F.col("next").alias("entry")))
        entries = entries.unionByName(reached)
        found = found.drop("t").unionByName(reached)
        following = links.select("request_key", F.col("t").alias("via"), F.col("next").alias("beyond"))
        links = cut_lineage(links.withColumn("via", F.col("next.t")).join(large_side(following), ["request_key", "via"])
                            .select("request_key", "t", F.col("beyond").alias("next")))
    return entries


def reuse_fresh_reports(requests: DataFrame, ttl_seconds: int = CACHE_SECONDS,
                        identity: Column | None = None) -> DataFrame:
    """Which valid requests a result cache of ``ttl_seconds`` would have served.

    Requests are for the same report when their ``identity`` is equal, by default the published key text.

    Requests for the same report are taken in submission order (ties by id). A request arriving at
    least the lifetime after the previous identical one starts a *burst* and is always a miss, so
    bursts are independent.

    Time is cut into buckets as long as the lifetime. Consecutive requests less than the
    lifetime apart lie in the same or adjacent buckets, so a burst can only start at the first
    request of a bucket, and whether it does follows from the previous non-empty bucket's last
    request. Bursts are therefore found from one summary row per (key, bucket) -- a window
    whose size per key is bounded by the time span divided by the lifetime, however many
    requests share a key. Further entries of long bursts come from ``_later_entries``. A bucket holds
    at most one entry's opening, so a request is served by that of its own bucket or of the one before.
    """
    ttl = ttl_seconds * 1_000_000
    rows = valid_requests(requests).select(
        (key_column() if identity is None else identity).alias("request_key"), "request_id",
        F.unix_micros(F.col("submitted_at")).alias("t"))
    rows = cut_lineage(rows.withColumn("bucket", F.floor(F.col("t") / F.lit(ttl)).cast("long")))
    summary = rows.groupBy("request_key", "bucket").agg(
        F.min(F.struct("t", "request_id")).alias("first"), F.max("t").alias("last_t"))
    by_key = Window.partitionBy("request_key").orderBy("bucket")
    upto = by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    gap = F.col("first.t") - F.lag("last_t").over(by_key)
    summary = summary.withColumn("starts", F.coalesce(gap >= F.lit(ttl), F.lit(True)))
    summary = cut_lineage(summary.select(
        "request_key", "bucket", "first", "last_t", "starts",
        F.sum(F.col("starts").cast("int")).over(upto).alias("burst"),
        F.last(F.when(F.col("starts"), F.col("first")), ignorenulls=True).over(upto).alias("opener")))
    entries = (summary.where("starts").select("request_key", F.col("first").alias("entry"))
               .unionByName(_later_entries(rows, summary, ttl)))
    bucket = F.floor(F.col("entry.t") / F.lit(ttl)).cast("long")
    serving = entries.select("request_key", "entry", F.explode(F.array(bucket, bucket + 1)).alias("bucket"),
                             bucket.alias("opened")).groupBy("request_key", "bucket").agg(
        F.max(F.when(F.col("opened") == F.col("bucket"), F.col("entry"))).alias("own"),
        F.max(F.when(F.col("opened") < F.col("bucket"), F.col("entry"))).alias("before"))
    served_by = F.when(F.col("own.t") <= F.col("t"), F.col("own.request_id")).otherwise(F.col("before.request_id"))
    return (rows.join(large_side(serving), ["request_key", "bucket"]).withColumn("served_by", served_by)
            .select("request_id", (F.col("request_id") != F.col("served_by")).alias("hit"), "served_by"))


def request_traffic(requests: DataFrame, ttl_seconds: int = CACHE_SECONDS) -> DataFrame:
    """Per submission day (UTC): requests, rejected ones, cache hits and misses among the valid
    ones, and the distinct reports asked for -- the load a report service sees.

    Hits and misses come from ``reuse_fresh_reports``; all counts combine partially per day.
    """
    day = F.date_from_unix_date(
        F.floor(F.unix_seconds(F.col("submitted_at")) / 86400).cast("int"))
    base = requests.select("request_id", day.alias("day"),
                           reject_reason().isNotNull().cast("int").alias("rejected"),
                           F.when(reject_reason().isNull(), spec_column()).alias("key"))
    decisions = reuse_fresh_reports(requests, ttl_seconds, spec_column())
    joined = base.join(large_side(decisions), "request_id", "left")
    return joined.groupBy("day").agg(
        F.count("*").cast("long").alias("requests"),
        F.sum("rejected").cast("long").alias("rejected"),
        F.count(F.when(F.col("hit"), 1)).cast("long").alias("hits"),
        F.count(F.when(~F.col("hit"), 1)).cast("long").alias("misses"),
        F.count_distinct("key").cast("long").alias("distinct_reports"))


def report_request_latency(requests: DataFrame, refresh_runs: DataFrame) -> DataFrame:
    """Per valid request, the newest snapshot published by then and its age in seconds.

    Requests and publications are put in order within each day. What a day starts with comes from
    one summary row per day, so no task orders the whole history. Failed runs publish nothing.
    """
    def day(time: str) -> F.Column:
        return F.floor(F.unix_micros(time) / 86_400_000_000)

    run = F.struct("published_at", "run_id")
    published = refresh_runs.where(F.col("published_at").isNotNull()).select(
        day("published_at").alias("day"), F.col("published_at").alias("time"), run.alias("run"))
    asked = valid_requests(requests).select(
        day("submitted_at").alias("day"), F.col("submitted_at").alias("time"), "request_id")
    events = asked.unionByName(published, allowMissingColumns=True)
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = events.groupBy("day").agg(F.max("run").alias("last_run")).select(
        "day", F.max("last_run").over(earlier).alias("carried"))
    # Publications come before requests of the same moment.
    so_far = (Window.partitionBy("day").orderBy("time", F.col("request_id").asc_nulls_first())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    answered = (events.withColumn("run", F.max("run").over(so_far)).where(F.col("request_id").isNotNull())
                .join(carried, "day").withColumn("run", F.coalesce("run", "carried")))
    age = (F.unix_micros("time") - F.unix_micros("run.published_at")) / 1_000_000
    return answered.select("request_id", F.col("time").alias("submitted_at"), "run.run_id", "run.published_at",
                           age.alias("age_seconds"))
