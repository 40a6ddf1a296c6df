"""IP-range geolocation as a join against a ``geo_ranges`` dimension table.

A bare ``ip BETWEEN ip_start AND ip_end`` join plans as a nested-loop join.
Instead every range is cut into /16 buckets (``ip >> 16``) and the join is an
equi-join on the bucket with the range test as a residual condition, which
Spark runs as a hash join.  Non-overlapping ranges explode to at most
``n_ranges + 65536`` bucket rows, so the dimension side stays bounded.

Where ranges overlap, the one with the largest ``ip_start`` wins.  Overlaps
are resolved on the dimension side into disjoint segments, so the event side
never needs a per-line de-duplication shuffle.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtide.functions import effective_ip, ip_number

IP_MAX = 4294967295
BUCKET_BITS = 16
LOCATION_COLUMNS = ("latitude", "longitude", "city", "country")
# Dimension rows broadcast to every task at most; beyond it the join shuffles.
DEFAULT_BROADCAST_MAX_ROWS = 2_000_000

_SEGMENT_SCHEMA = (
    "seg_start bigint, seg_end bigint, latitude double, longitude double, city string, country string"
)


def geo_ranges_validation(geo: DataFrame) -> DataFrame:
    """Ranges that are inverted, outside IPv4, or overlap another range.

    Overlap is found with ordered windows instead of a self join: a range
    overlaps an earlier one when the running maximum end of all earlier
    ranges reaches its start, and a later one when the next start lies inside
    it.  Windows are partitioned by the /16 of ``ip_start`` (at most 65536
    rows each, since starts are unique); the carry between partitions comes
    from a per-bucket summary that has one row per bucket.
    """
    g = geo.select("ip_start", "ip_end")
    inverted = F.col("ip_end") < F.col("ip_start")
    outside = (F.col("ip_start") < 0) | (F.col("ip_end") > IP_MAX) | (F.col("ip_end") < 0) | (
        F.col("ip_start") > IP_MAX
    )
    real = g.where(~inverted).withColumn("bucket", F.shiftright("ip_start", BUCKET_BITS))

    by_bucket = real.groupBy("bucket").agg(F.max("ip_end").alias("b_max_end"), F.min("ip_start").alias("b_min_start"))
    order = Window.orderBy("bucket")
    carry = by_bucket.select(
        "bucket",
        F.max("b_max_end").over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("carry_end"),
        F.lead("b_min_start").over(order).alias("carry_next"),
    )
    w = Window.partitionBy("bucket").orderBy("ip_start", "ip_end")
    local = real.select(
        "ip_start",
        "ip_end",
        "bucket",
        F.max("ip_end").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("prev_end"),
        F.lead("ip_start").over(w).alias("next_start"),
    )
    joined = local.join(F.broadcast(carry), "bucket")
    prev_end = F.greatest("prev_end", "carry_end")
    next_start = F.coalesce("next_start", "carry_next")
    overlaps = joined.where((prev_end >= F.col("ip_start")) | (next_start <= F.col("ip_end"))).select(
        "ip_start", "ip_end", F.lit(True).alias("overlap")
    )
    flagged = g.join(overlaps, ["ip_start", "ip_end"], "left")
    problem = (
        F.when(inverted, F.lit("inverted"))
        .when(outside, F.lit("out_of_range"))
        .when(F.col("overlap"), F.lit("overlap"))
    )
    return flagged.select("ip_start", "ip_end", problem.alias("problem")).where(F.col("problem").isNotNull())


def _sweep_bucket(pdf: pd.DataFrame) -> pd.DataFrame:
    """Disjoint segments of one /16 bucket; the covering range with the largest start wins.

    Rows carry ``seg_start``/``seg_end`` (already clipped to IPv4) and
    ``prio``, the original start.  Starts are clipped to the bucket here.
    """
    lo = int(pdf["bucket"].iloc[0]) << BUCKET_BITS
    hi = lo + (1 << BUCKET_BITS) - 1
    starts = pdf["seg_start"].clip(lower=lo).astype("int64").tolist()
    ends = pdf["seg_end"].clip(upper=hi).astype("int64").tolist()
    prio = pdf["prio"].astype("int64").tolist()
    points = sorted(set(starts) | {e + 1 for e in ends if e < hi})
    order = sorted(range(len(starts)), key=lambda i: starts[i])
    out, heap, k = [], [], 0
    for a, b in zip(points, points[1:] + [hi + 1]):
        while k < len(order) and starts[order[k]] <= a:
            i = order[k]
            heapq.heappush(heap, (-prio[i], i))
            k += 1
        while heap and ends[heap[0][1]] < a:
            heapq.heappop(heap)
        if not heap:
            continue
        i = heap[0][1]
        if out and out[-1][2] == i and out[-1][1] == a - 1:
            out[-1][1] = b - 1
        else:
            out.append([a, b - 1, i])
    rows = pdf.iloc[[r[2] for r in out]]
    return pd.DataFrame(
        {
            "seg_start": pd.Series([r[0] for r in out], dtype="int64"),
            "seg_end": pd.Series([r[1] for r in out], dtype="int64"),
            **{c: rows[c].to_numpy() for c in LOCATION_COLUMNS},
        }
    )


def _clipped(geo: DataFrame) -> DataFrame:
    """Ranges that cover at least one IPv4 address, clipped to IPv4; ``prio`` keeps the original start."""
    return geo.where(F.col("ip_end") >= F.col("ip_start")).select(
        F.greatest("ip_start", F.lit(0)).alias("seg_start"),
        F.least("ip_end", F.lit(IP_MAX)).alias("seg_end"),
        F.col("ip_start").alias("prio"),
        *LOCATION_COLUMNS,
    ).where(F.col("seg_start") <= F.col("seg_end"))


@dataclass(frozen=True)
class GeoProfile:
    """What the lookup needs to know about a range table before planning the join."""

    has_overlap: bool
    bucket_rows: int


def geo_profile(geo: DataFrame) -> GeoProfile:
    """Whether any two ranges share an address, and the row count of the bucketed table, in one job.

    Sorted by start, ranges overlap somewhere exactly when two neighbours
    overlap.  Neighbours are compared inside each /16 bucket of the start
    (windows of at most 65536 rows) and across bucket edges over a summary
    with one row per bucket.  The bucket-row count is summed, not exploded.
    """
    ranges = _clipped(geo).select("seg_start", "seg_end").withColumn(
        "bucket", F.shiftright("seg_start", BUCKET_BITS)
    )
    w = Window.partitionBy("bucket").orderBy("seg_start", "seg_end")
    local = ranges.select(
        "bucket",
        "seg_start",
        "seg_end",
        F.coalesce(F.lead("seg_start").over(w) <= F.col("seg_end"), F.lit(False)).alias("ov"),
        (F.shiftright("seg_end", BUCKET_BITS) - F.col("bucket") + 1).alias("nb"),
    )
    per_bucket = local.groupBy("bucket").agg(
        F.bool_or("ov").alias("ov"),
        F.min("seg_start").alias("first_start"),
        F.max_by("seg_end", "seg_start").alias("last_end"),
        F.sum("nb").alias("nb"),
    )
    # One row per bucket of a range start: at most 65536 rows, ordered in one task.
    edge = F.lead("first_start").over(Window.orderBy("bucket")) <= F.col("last_end")
    row = (
        per_bucket.select("ov", "nb", F.coalesce(edge, F.lit(False)).alias("edge"))
        .agg(F.bool_or(F.col("ov") | F.col("edge")).alias("overlap"), F.sum("nb").alias("nb"))
        .first()
    )
    return GeoProfile(has_overlap=bool(row["overlap"]), bucket_rows=int(row["nb"] or 0))


def geo_segments(geo: DataFrame, profile: GeoProfile | None = None) -> DataFrame:
    """Disjoint address segments, each with the location of the range that wins there.

    Inverted ranges cover nothing and ends are clipped to IPv4.  Without
    overlaps the segments are the ranges themselves.  With overlaps, ranges
    are exploded to the /16 buckets they touch and each bucket is swept on
    its own, so no task sees more than the ranges of one bucket.
    """
    if profile is None:
        profile = geo_profile(geo)
    clipped = _clipped(geo)
    if not profile.has_overlap:
        return clipped.drop("prio")
    exploded = clipped.withColumn(
        "bucket", F.explode(F.sequence(F.shiftright("seg_start", BUCKET_BITS), F.shiftright("seg_end", BUCKET_BITS)))
    )
    return exploded.groupBy("bucket").applyInPandas(_sweep_bucket, _SEGMENT_SCHEMA)


def bucketed_segments(segments: DataFrame) -> DataFrame:
    """Segments repeated once per /16 bucket they touch, keyed by ``bucket``."""
    return segments.withColumn(
        "bucket",
        F.explode(F.sequence(F.shiftright("seg_start", BUCKET_BITS), F.shiftright("seg_end", BUCKET_BITS))),
    )


def with_ip_number(valid: DataFrame) -> DataFrame:
    """Add ``ip_text`` (the deciding address) and ``ip_number`` to valid lines."""
    return valid.withColumn("ip_text", effective_ip(F.col("ip"))).withColumn(
        "ip_number", ip_number(F.col("ip_text"))
    )


def _locate(rows: DataFrame, ip_col: Column, seg: DataFrame, broadcast: bool) -> DataFrame:
    cond = (F.shiftright(ip_col, BUCKET_BITS) == seg["bucket"]) & ip_col.between(seg["seg_start"], seg["seg_end"])
    right = F.broadcast(seg) if broadcast else seg
    return rows.join(right, cond, "left")


def enrich_geo(
    rows: DataFrame,
    geo: DataFrame,
    ip_col: str = "ip_number",
    broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Left-join each row to the segment containing ``ip_col``; adds ``found`` and the location.

    The bucketed segment table is broadcast when its row count is at most
    ``broadcast_max_rows``, so the event side is not shuffled at all.  Above
    that, the distinct addresses are located with a shuffle join on the
    bucket and joined back on the address, where adaptive execution splits
    hot addresses.  Rows never multiply: segments are disjoint.
    """
    profile = geo_profile(geo)
    seg = bucketed_segments(geo_segments(geo, profile)).select("bucket", "seg_start", "seg_end", *LOCATION_COLUMNS)
    # Swept segments are finer than the ranges, so their bucket rows are counted.
    n_rows = seg.count() if profile.has_overlap else profile.bucket_rows
    ip = F.col(ip_col)
    if n_rows <= broadcast_max_rows:
        located = _locate(rows, ip, seg, broadcast=True)
        return located.withColumn("found", F.col("seg_start").isNotNull()).drop("bucket", "seg_start", "seg_end")
    addresses = rows.select(ip.alias("_addr")).where(F.col("_addr").isNotNull()).distinct()
    found = _locate(addresses, F.col("_addr"), seg, broadcast=False).where(F.col("seg_start").isNotNull())
    found = found.select("_addr", *LOCATION_COLUMNS)
    joined = rows.join(found, ip == found["_addr"], "left")
    return joined.withColumn("found", F.col("_addr").isNotNull()).drop("_addr")
