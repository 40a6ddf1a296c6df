"""The seven time-range metrics and their daily and approximate variants.

Every metric takes a DataFrame of events with ``user_id``, ``url``,
``timestamp``, ``browser_family``, ``os_family`` and ``mobile`` and returns a
small DataFrame.  Counts are exact: distinct counts group by the key (the
partial aggregation before the shuffle collapses a hot user to one row per
task), and "seen once" keeps the keys whose group has exactly one event.
Shares divide by the total inside the plan, over the already aggregated
rows (one per family).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtide.functions import url_domain, utc_day
from logtide.functions.fields import range_condition
from logtide.sources.events import SENTINEL

# Relative standard deviation of the approximate distinct counts.  At 1%,
# an error of 5% is five standard deviations away.
APPROX_RSD = 0.01


def check_bounds(start: int | None, end: int | None) -> None:
    if start is not None and end is not None and start > end:
        raise ValueError(f"range start {start} is after its end {end}")


def filter_time_range(events: DataFrame, start: int | None = None, end: int | None = None) -> DataFrame:
    """Events with ``start <= timestamp <= end``; a missing bound is unbounded.

    Raises ``ValueError`` before any work when ``start > end``.
    """
    check_bounds(start, end)
    if start is None and end is None:
        return events
    return events.where(range_condition(F.col("timestamp"), start, end))


def project_event_fields(events: DataFrame) -> DataFrame:
    return events.select(
        "user_id",
        "timestamp",
        url_domain(F.col("url")).alias("domain"),
        "browser_family",
        "os_family",
        "mobile",
    )


def _distinct_count(keys: DataFrame, key: str, out: str) -> DataFrame:
    return keys.agg(F.count_distinct(F.col(key)).alias(out))


def _seen_once_count(keys: DataFrame, key: str, out: str) -> DataFrame:
    per_key = keys.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("_n"))
    return per_key.agg(F.count_if(F.col("_n") == 1).alias(out))


def users_distinct(events: DataFrame, start: int | None = None, end: int | None = None) -> DataFrame:
    return _distinct_count(filter_time_range(events, start, end).select("user_id"), "user_id", "n_users")


def users_seen_once(events: DataFrame, start: int | None = None, end: int | None = None) -> DataFrame:
    return _seen_once_count(filter_time_range(events, start, end).select("user_id"), "user_id", "n_users")


def _domains(events: DataFrame, start: int | None, end: int | None) -> DataFrame:
    return filter_time_range(events, start, end).select(url_domain(F.col("url")).alias("domain"))


def domains_distinct(events: DataFrame, start: int | None = None, end: int | None = None) -> DataFrame:
    return _distinct_count(_domains(events, start, end), "domain", "n_domains")


def domains_seen_once(events: DataFrame, start: int | None = None, end: int | None = None) -> DataFrame:
    return _seen_once_count(_domains(events, start, end), "domain", "n_domains")


def family_share(events: DataFrame, family: str, start: int | None = None, end: int | None = None) -> DataFrame:
    """Percentage of events per family; a null family is shown as the sentinel text."""
    label = F.coalesce(F.col(family), F.lit(SENTINEL)).alias(family)
    counts = filter_time_range(events, start, end).groupBy(label).agg(F.count("*").alias("n_events"))
    total = F.sum("n_events").over(Window.partitionBy())
    return counts.select(family, "n_events", (F.col("n_events") * F.lit(100.0) / total).alias("pct"))


def browser_share(events: DataFrame, start: int | None = None, end: int | None = None) -> DataFrame:
    return family_share(events, "browser_family", start, end)


def os_share(events: DataFrame, start: int | None = None, end: int | None = None) -> DataFrame:
    return family_share(events, "os_family", start, end)


def device_pcts(n_mobile: Column, n_not_mobile: Column, n_all: Column) -> tuple[Column, Column]:
    """Mobile and non-mobile percentages; unknown events count in the total only."""
    hundred = F.lit(100.0)
    return (
        F.try_divide(n_mobile.cast("double") * hundred, n_all.cast("double")),
        F.try_divide(n_not_mobile.cast("double") * hundred, n_all.cast("double")),
    )


def device_share(events: DataFrame, start: int | None = None, end: int | None = None) -> DataFrame:
    counts = filter_time_range(events, start, end).agg(
        F.count_if(F.col("mobile")).alias("m"),
        F.count_if(~F.col("mobile")).alias("nm"),
        F.count("*").alias("n"),
    )
    mobile, not_mobile = device_pcts(F.col("m"), F.col("nm"), F.col("n"))
    return counts.select(mobile.alias("mobile"), not_mobile.alias("not_mobile"))


def users_distinct_approx(events: DataFrame, start: int | None = None, end: int | None = None) -> DataFrame:
    """HyperLogLog++ estimate of distinct users; mergeable, so it never shuffles the keys."""
    ev = filter_time_range(events, start, end)
    return ev.agg(F.approx_count_distinct("user_id", APPROX_RSD).alias("n_users_est"))


def domains_distinct_approx(events: DataFrame, start: int | None = None, end: int | None = None) -> DataFrame:
    ev = _domains(events, start, end)
    return ev.agg(F.approx_count_distinct("domain", APPROX_RSD).alias("n_domains_est"))


def daily_users_distinct_approx(events: DataFrame) -> DataFrame:
    """Per UTC day: exact event count and a distinct-user estimate no larger than it."""
    per_day = events.groupBy(utc_day(F.col("timestamp")).alias("day")).agg(
        F.count("*").alias("n_events"),
        F.approx_count_distinct("user_id", APPROX_RSD).alias("_est"),
    )
    return per_day.select("day", "n_events", F.least("_est", "n_events").alias("n_users_est"))


def day_counts(events: DataFrame, *by: str) -> DataFrame:
    """Events per day and user (``gid`` 1), per day and domain (2) and per day (3), each within the columns ``by``."""
    base = events.select(
        *by,
        utc_day(F.col("timestamp")).alias("day"),
        F.col("user_id"),
        url_domain(F.col("url")).alias("domain"),
        F.col("mobile"),
    )
    within, user, domain = [*map(F.col, by), F.col("day")], F.col("user_id"), F.col("domain")
    return base.groupingSets([[*within, user], [*within, domain], within], *within, user, domain).agg(
        F.grouping_id(*within, user, domain).alias("gid"),
        F.count("*").alias("n"),
        F.count_if(F.col("mobile")).alias("n_mobile"),
        F.count_if(~F.col("mobile")).alias("n_not_mobile"),
    )


def daily_metrics(events: DataFrame) -> DataFrame:
    """Counts and device shares for every UTC day, in one scan and one shuffle.

    Grouping sets compute per (day, user), per (day, domain) and per day in
    the same aggregation; a second aggregation over those small results
    turns the per-key counts into distinct and seen-once counts.  Events
    outside the years 1 to 9999 are counted in one row without a day.
    """
    grouped = day_counts(events)
    per_user = (F.col("gid") == 1) & F.col("user_id").isNotNull()
    per_domain = (F.col("gid") == 2) & F.col("domain").isNotNull()
    per_day = F.col("gid") == 3
    agg = grouped.groupBy("day").agg(
        F.max(F.when(per_day, F.col("n"))).alias("n_events"),
        F.count_if(per_user).alias("users_distinct"),
        F.count_if(per_user & (F.col("n") == 1)).alias("users_seen_once"),
        F.count_if(per_domain).alias("domains_distinct"),
        F.count_if(per_domain & (F.col("n") == 1)).alias("domains_seen_once"),
        F.max(F.when(per_day, F.col("n_mobile"))).alias("_m"),
        F.max(F.when(per_day, F.col("n_not_mobile"))).alias("_nm"),
    )
    mobile, not_mobile = device_pcts(F.col("_m"), F.col("_nm"), F.col("n_events"))
    return agg.select(
        "day",
        "n_events",
        "users_distinct",
        "users_seen_once",
        "domains_distinct",
        "domains_seen_once",
        mobile.alias("mobile_pct"),
        not_mobile.alias("not_mobile_pct"),
    )


def user_retention(events: DataFrame) -> DataFrame:
    """How many users first seen on ``first_day`` have an event on each ``day``, and how many there are in all.

    A user's days are gathered in one set, which is no longer than the
    calendar of the collection, however many events the user has.  Events
    outside the years 1 to 9999 have no day and do not count.
    """
    seen = events.where(F.col("user_id").isNotNull()).select("user_id", utc_day(F.col("timestamp")).alias("day"))
    users = seen.groupBy("user_id").agg(F.min("day").alias("first_day"), F.collect_set("day").alias("days"))
    counts = users.select("first_day", F.explode("days").alias("day")).groupBy("first_day", "day").agg(F.count("*").alias("n_users"))
    on_first_day = F.when(F.col("day") == F.col("first_day"), F.col("n_users"))
    return counts.withColumn("cohort_users", F.max(on_first_day).over(Window.partitionBy("first_day"))).select(
        "first_day", "day", "n_users", "cohort_users"
    )


def all_metrics(events: DataFrame, start: int | None = None, end: int | None = None) -> DataFrame:
    """The seven metrics as ``metric, label, value`` rows, from one scan of the events.

    One grouping-sets aggregation counts events per user, per domain, per
    browser, per OS and overall.  A global aggregation over those counts
    gives the four counts and the device totals (always one row, so an empty
    range gives zeros), and a window per metric over the family rows gives
    the shares.  Both second steps read the same shuffle output.
    """
    ev = filter_time_range(events, start, end).select(
        "user_id",
        url_domain(F.col("url")).alias("domain"),
        F.coalesce(F.col("browser_family"), F.lit(SENTINEL)).alias("browser_family"),
        F.coalesce(F.col("os_family"), F.lit(SENTINEL)).alias("os_family"),
        "mobile",
    )
    keys = [F.col(c) for c in ("user_id", "domain", "browser_family", "os_family")]
    g = ev.groupingSets([[k] for k in keys] + [[]], *keys).agg(
        F.grouping_id(*keys).alias("gid"),
        F.count("*").alias("n"),
        F.count_if(F.col("mobile")).alias("n_mobile"),
        F.count_if(~F.col("mobile")).alias("n_not_mobile"),
    )
    # grouping_id bits are (user, domain, browser, os), 1 = aggregated away.
    gid_user, gid_domain, gid_browser, gid_os, gid_all = 7, 11, 13, 14, 15
    is_user = (F.col("gid") == gid_user) & F.col("user_id").isNotNull()
    is_domain = (F.col("gid") == gid_domain) & F.col("domain").isNotNull()
    is_all = F.col("gid") == gid_all
    once = F.col("n") == 1
    totals = g.agg(
        F.count_if(is_user).alias("users_distinct"),
        F.count_if(is_user & once).alias("users_seen_once"),
        F.count_if(is_domain).alias("domains_distinct"),
        F.count_if(is_domain & once).alias("domains_seen_once"),
        F.coalesce(F.sum(F.when(is_all, F.col("n"))), F.lit(0)).alias("_total"),
        F.sum(F.when(is_all, F.col("n_mobile"))).alias("_m"),
        F.sum(F.when(is_all, F.col("n_not_mobile"))).alias("_nm"),
    )
    mobile, not_mobile = device_pcts(F.col("_m"), F.col("_nm"), F.col("_total"))
    null_label = F.lit(None).cast("string")
    rows = []
    for metric in ("users_distinct", "users_seen_once", "domains_distinct", "domains_seen_once"):
        rows.append(F.struct(F.lit(metric).alias("metric"), null_label.alias("label"), F.col(metric).cast("double").alias("value")))
    rows.append(F.struct(F.lit("device_share").alias("metric"), F.lit("mobile").alias("label"), mobile.alias("value")))
    rows.append(F.struct(F.lit("device_share").alias("metric"), F.lit("not_mobile").alias("label"), not_mobile.alias("value")))
    scalar_rows = totals.select(F.explode(F.array(*rows)).alias("r")).select("r.*")

    fam = g.where(F.col("gid").isin(gid_browser, gid_os)).select(
        F.when(F.col("gid") == gid_browser, F.lit("browser_share")).otherwise(F.lit("os_share")).alias("metric"),
        F.when(F.col("gid") == gid_browser, F.col("browser_family")).otherwise(F.col("os_family")).alias("label"),
        "n",
    )
    share = F.col("n") * F.lit(100.0) / F.sum("n").over(Window.partitionBy("metric"))
    fam_rows = fam.select("metric", "label", share.alias("value"))
    return scalar_rows.unionByName(fam_rows)
