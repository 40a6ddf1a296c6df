"""Answering a log of metric requests, each over its own time range, in one plan.

Running one query per request would scan the events once per request.
Instead the bounds of all valid requests cut the time line into numbered
segments, the events are counted once per segment and key, and every answer is
a sum of a few running totals over those counts:

* Shares add up: a family's events in segments ``lo`` to ``hi`` are its running
  total at ``hi`` minus the one before ``lo``.
* Distinct counts do not add up, since a key can occur in many segments.  A key
  counts once, in its first segment of the range, which is the one whose
  previous segment ``prev`` with that key lies before ``lo``.  So the answer
  counts pairs ``(segment, prev)`` with ``segment`` in the range and
  ``prev < lo``, and keys are no longer needed.  Keys seen once follow from
  the same kind of pairs with other weights (``_pair_weights``).
* The pairs are summed into blocks of 1, 32, 1024, ... segments.  A range reads at
  most 31 blocks a size, and in each the running total over ``prev`` up to ``lo``.
  There are far fewer requests than pairs, so pairs should be in few blocks.

No step has a row per request and user or domain, and equal ranges are
answered once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtide.functions import url_domain
from logtide.operators.metrics import device_pcts
from logtide.session import materialize
from logtide.sources.events import SENTINEL

# Routes of the metric API and the metric each one answers.
ROUTES = {
    "/users/total/": "users_distinct",
    "/users/unique/": "users_seen_once",
    "/domains/total/": "domains_distinct",
    "/domains/unique/": "domains_seen_once",
    "/stats/browser/": "browser_share",
    "/stats/os/": "os_share",
    "/stats/device/": "device_share",
}
COUNT_LABELS = {
    "users_distinct": "n_users",
    "users_seen_once": "n_users",
    "domains_distinct": "n_domains",
    "domains_seen_once": "n_domains",
}
LONG_MIN = -(2**63)
RANGE = ("metric", "lo", "hi")
# Where a running total is read: a label's series, a block of segments in it, and a position in the block.
POINT = ("metric", "label", "level", "node", "pos")
BLOCK_START = -1
BLOCK_BITS = 5  # a block holds 2**BLOCK_BITS blocks of the next smaller size


def parse_bound(text: Column) -> tuple[Column, Column]:
    """(value, ok): a bound is null, or after trimming spaces an optionally signed integer."""
    trimmed = F.trim(text)
    is_int = trimmed.rlike(r"^[+-]?[0-9]+$")
    value = F.when(is_int, trimmed.try_cast("bigint"))
    ok = text.isNull() | (is_int & value.isNotNull())
    return value, ok


def parse_requests(requests: DataFrame) -> DataFrame:
    """Requests with ``metric``, parsed bounds and ``status``: ok, bad_route or bad_bounds."""
    route_map = F.create_map(*[x for kv in ROUTES.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    start, start_ok = parse_bound(F.col("start_date"))
    end, end_ok = parse_bound(F.col("end_date"))
    metric = route_map[F.col("route")]
    order_ok = start.isNull() | end.isNull() | (start <= end)
    status = (
        F.when(metric.isNull(), F.lit("bad_route"))
        .when(~(start_ok & end_ok & order_ok), F.lit("bad_bounds"))
        .otherwise(F.lit("ok"))
    )
    return requests.select(
        "request_id", metric.alias("metric"), start.alias("start"), end.alias("end"), status.alias("status")
    )


def running_totals(points: DataFrame, order: tuple[str, ...]) -> DataFrame:
    """Add ``before``: the sum of ``weight`` over all rows that sort before this one.

    ``order`` must be unique per row.  The rows are cut into ranges of that
    order which are summed side by side; only one row per range (at most one
    per shuffle partition) meets in a single task.
    """
    ranged = points.repartitionByRange(*order).withColumn("part", F.spark_partition_id())
    ranged = materialize(ranged, "request-totals")
    sums = ranged.groupBy("part").agg(F.sum("weight").alias("part_weight"))
    earlier = F.sum("part_weight").over(Window.orderBy("part")) - F.col("part_weight")
    inside = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        ranged.join(F.broadcast(sums.select("part", earlier.alias("earlier"))), "part")
        .withColumn("before", F.col("earlier") + F.sum("weight").over(inside) - F.col("weight"))
        .drop("part", "earlier")
    )


def _number_segments(ok: DataFrame, events: DataFrame) -> DataFrame:
    """``point, seg_id`` for every request bound and every distinct event time.

    A segment starts at each request's start and after each request's end;
    segment 1 starts at the smallest long.  An instant's segment is the number
    of such cuts up to it.
    """
    cuts = ok.select(F.explode(F.array("start", F.try_add(F.col("end"), F.lit(1)), F.lit(LONG_MIN))).alias("point"))
    points = cuts.where("point IS NOT NULL").select("point", F.lit(1).cast("bigint").alias("weight"))
    points = points.unionByName(events.select(F.col("timestamp").alias("point"), F.lit(0).cast("bigint").alias("weight")))
    points = points.groupBy("point").agg(F.max("weight").alias("weight"))
    return running_totals(points, ("point",)).select("point", (F.col("before") + F.col("weight")).alias("seg_id"))


def _request_ranges(ok: DataFrame, segments: DataFrame, n_seg: int) -> DataFrame:
    """``request_id, metric, lo, hi``: the first and last segment inside each request's range."""
    first = segments.select(F.col("point").alias("start"), F.col("seg_id").alias("first_id"))
    after = segments.select(F.col("point").alias("after"), F.col("seg_id").alias("after_id"))
    found = ok.withColumn("after", F.try_add(F.col("end"), F.lit(1))).join(first, "start", "left").join(after, "after", "left")
    return found.select(
        "request_id",
        "metric",
        F.coalesce("first_id", F.lit(1)).cast("bigint").alias("lo"),
        F.coalesce(F.col("after_id") - 1, F.lit(n_seg)).cast("bigint").alias("hi"),
    )


def _count_per_segment(events: DataFrame, segments: DataFrame) -> DataFrame:
    """``kind, key, seg_id, n, n_mobile, n_not_mobile`` for users, domains, browsers, systems and all events."""
    placed = events.join(segments, events["timestamp"] == segments["point"])
    keys = [F.col(c) for c in ("user_id", "domain", "browser_family", "os_family")]
    seg = F.col("seg_id")
    counted = placed.groupingSets([[seg, k] for k in keys] + [[seg]], seg, *keys).agg(
        F.grouping_id(seg, *keys).alias("gid"),
        F.count("*").alias("n"),
        F.count_if(F.col("mobile")).alias("n_mobile"),
        F.count_if(~F.col("mobile")).alias("n_not_mobile"),
    )
    kinds = {7: "users", 11: "domains", 13: "browser_share", 14: "os_share", 15: "device_share"}
    kind = F.create_map(*[F.lit(x) for kv in kinds.items() for x in kv])[F.col("gid")]
    counted = counted.select(kind.alias("kind"), F.coalesce(*keys).alias("key"), "seg_id", "n", "n_mobile", "n_not_mobile")
    # Events without a user or domain count for neither.
    return counted.where((F.col("kind") == "device_share") | F.col("key").isNotNull())


def _pair_weights(per_seg: DataFrame) -> DataFrame:
    """``metric, seg_id, prev, weight``: what the pairs of segments with the same key add to each count.

    For a key's row in a segment let ``n`` be its events there, ``p`` the
    previous segment with the key, ``p2`` the one before and ``np`` the events
    in ``p`` (0 where there is none).  In a range that starts at ``lo``, a key is

    * present, if ``p < lo`` holds for one of its rows;
    * seen more than once, if that row has ``n >= 2``, or if it has one event
      and another row follows, which then has ``np = 1`` and ``p2 < lo <= p``.

    As ``p2 < p``, the last condition is ``p2 < lo`` minus ``p < lo``, so every
    term compares one earlier segment with ``lo``.
    """
    by_key = Window.partitionBy("kind", "key").orderBy("seg_id")
    rows = per_seg.where(F.col("kind").isin("users", "domains")).select(
        "kind",
        "seg_id",
        F.lag("seg_id", 1, 0).over(by_key).alias("p"),
        F.lag("seg_id", 2, 0).over(by_key).alias("p2"),
        (F.col("n") == 1).cast("bigint").alias("single"),
        (F.lag("n", 1, 0).over(by_key) == 1).cast("bigint").alias("after_single"),
    )

    def term(suffix: str, prev: str, weight: Column) -> Column:
        return F.struct(F.concat("kind", F.lit(suffix)).alias("metric"), F.col(prev).alias("prev"), weight.alias("weight"))

    terms = F.array(
        term("_distinct", "p", F.lit(1).cast("bigint")),
        term("_seen_once", "p", F.col("single") + F.col("after_single")),
        term("_seen_once", "p2", -F.col("after_single")),
    )
    rows = rows.select("seg_id", F.explode(terms).alias("t")).select("t.metric", "seg_id", "t.prev", "t.weight")
    return rows.groupBy("metric", "seg_id", "prev").agg(F.sum("weight").alias("weight")).where("weight <> 0")


def _count_points(pairs: DataFrame, levels: int) -> DataFrame:
    """The pairs summed into blocks, by ``prev``, and on a last level of its own all of them by segment.

    Block ``(level, node)`` holds segments ``node * 2**(BLOCK_BITS * level) + 1`` and following.
    """
    return pairs.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(levels)))).select(
        "metric", F.lit("").alias("label"), "level", F.expr(f"shiftright(seg_id - 1, {BLOCK_BITS} * level)").alias("node"),
        F.when(F.col("level") == levels, F.col("seg_id")).otherwise(F.col("prev")).alias("pos"), "weight",
    )


def _count_reads(ranges: DataFrame, levels: int) -> DataFrame:
    """Signed reads of running totals that sum to each range's count.

    The digits of ``hi`` tell how many blocks of each size make up the segments up to ``hi``.
    Pairs of segments before ``lo`` are taken off again; their ``prev`` always lies before ``lo``.
    """
    rows = ranges.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(levels - 1))))
    rows = rows.withColumn("n_blocks", F.expr(f"shiftright(hi, {BLOCK_BITS} * level)"))
    rows = rows.withColumn("n_read", F.col("n_blocks") % (1 << BLOCK_BITS)).where("n_read > 0")
    blocks = rows.select(*RANGE, "level", F.expr("explode(sequence(n_blocks - n_read, n_blocks - 1)) AS node"), F.lit(1).alias("sign"))
    before = ranges.select(*RANGE, F.lit(levels).alias("level"), F.lit(0).cast("bigint").alias("node"), F.lit(-1).alias("sign"))
    reads = F.array(
        F.struct(F.col("lo").alias("pos"), F.col("sign").alias("sign")),
        F.struct(F.lit(BLOCK_START).cast("bigint").alias("pos"), (-F.col("sign")).alias("sign")),
    )
    rows = blocks.unionByName(before).select(*RANGE, "level", "node", F.explode(reads).alias("r"))
    return rows.select(*RANGE, F.lit("").alias("label"), "level", "node", "r.pos", "r.sign")


def _share_points(per_seg: DataFrame) -> DataFrame:
    """Events per family and segment; for devices per answer and in total."""
    devices = F.array(*[
        F.struct(F.lit(name).alias("label"), F.col(c).alias("weight"))
        for name, c in (("mobile", "n_mobile"), ("not_mobile", "n_not_mobile"), ("all", "n"))
    ])
    family = F.array(F.struct(F.col("key").alias("label"), F.col("n").alias("weight")))
    rows = per_seg.where(F.col("kind").isin("browser_share", "os_share", "device_share")).select(
        "kind", "seg_id", F.explode(F.when(F.col("kind") == "device_share", devices).otherwise(family)).alias("x")
    )
    return rows.select(
        F.col("kind").alias("metric"), "x.label", F.lit(0).alias("level"), F.lit(0).cast("bigint").alias("node"),
        F.col("seg_id").alias("pos"), "x.weight",
    )


def _share_reads(ranges: DataFrame, points: DataFrame) -> DataFrame:
    """Two reads per range and label: the running total after ``hi`` and the one before ``lo``."""
    reads = F.array(
        F.struct((F.col("hi") + 1).alias("pos"), F.lit(1).alias("sign")),
        F.struct(F.col("lo").alias("pos"), F.lit(-1).alias("sign")),
    )
    rows = ranges.join(points.select("metric", "label", "level", "node").distinct(), "metric")
    return rows.select(*RANGE, "label", "level", "node", F.explode(reads).alias("r")).select(
        *RANGE, "label", "level", "node", "r.pos", "r.sign"
    )


def _range_values(ranges: DataFrame, per_seg: DataFrame, levels: int) -> DataFrame:
    """``metric, lo, hi, label, value`` of every distinct range; a share without events has no row."""
    is_count = F.col("metric").isin(*COUNT_LABELS)
    shares = _share_points(per_seg)
    reads = _count_reads(ranges.where(is_count), levels).unionByName(_share_reads(ranges.where(~is_count), shares))
    points = _count_points(_pair_weights(per_seg), levels).unionByName(shares)
    points = points.unionByName(reads.select(*POINT, F.lit(0).cast("bigint").alias("weight")))
    totals = running_totals(points.groupBy(*POINT).agg(F.sum("weight").alias("weight")), POINT)
    found = reads.join(totals, list(POINT)).groupBy(*RANGE, "label").agg(F.sum(F.col("sign") * F.col("before")).alias("n"))

    labels = F.create_map(*[F.lit(x) for kv in COUNT_LABELS.items() for x in kv])
    counts = found.where(is_count).select(*RANGE, labels[F.col("metric")].alias("label"), F.col("n").cast("double").alias("value"))

    families = found.where(F.col("metric").isin("browser_share", "os_share") & (F.col("n") > 0))
    share = F.col("n") * F.lit(100.0) / F.sum("n").over(Window.partitionBy(*RANGE))
    families = families.select(*RANGE, "label", share.alias("value"))

    def devices(name: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("label") == name, F.col("n"))), F.lit(0))

    # Ranges come from the requests, so that devices have their two rows even without any event.
    asked = ranges.where(F.col("metric") == "device_share")
    device = asked.join(found, list(RANGE), "left").groupBy(*RANGE).agg(
        devices("mobile").alias("n_mobile"), devices("not_mobile").alias("n_not_mobile"), devices("all").alias("n")
    )
    mobile, not_mobile = device_pcts(F.col("n_mobile"), F.col("n_not_mobile"), F.col("n"))
    pcts = F.create_map(F.lit("mobile"), mobile, F.lit("not_mobile"), not_mobile)
    return counts.unionByName(families).unionByName(device.select(*RANGE, F.explode(pcts).alias("label", "value")))


def answer_range_requests(requests: DataFrame, events: DataFrame) -> DataFrame:
    """One row per label and request: ``request_id, status, label, value``.

    A request that is not ``ok``, and a browser or system share without events,
    has one row with a null label and value.
    """
    parsed = parse_requests(requests)
    ok = parsed.where(F.col("status") == "ok")
    narrow = events.where(F.col("timestamp").isNotNull()).select(
        "timestamp",
        "user_id",
        url_domain(F.col("url")).alias("domain"),
        F.coalesce(F.col("browser_family"), F.lit(SENTINEL)).alias("browser_family"),
        F.coalesce(F.col("os_family"), F.lit(SENTINEL)).alias("os_family"),
        "mobile",
    )
    narrow = materialize(narrow, "request-events")
    segments = materialize(_number_segments(ok, narrow), "request-segments")
    n_seg = segments.agg(F.max("seg_id")).first()[0] or 1
    asked = materialize(_request_ranges(ok, segments, n_seg), "request-ranges")
    per_seg = materialize(_count_per_segment(narrow, segments), "request-counts")

    values = _range_values(asked.select(*RANGE).distinct(), per_seg, -(-n_seg.bit_length() // BLOCK_BITS))
    answers = asked.join(values, list(RANGE), "left").select("request_id", F.lit("ok").alias("status"), "label", "value")
    bad = parsed.where(F.col("status") != "ok").select(
        "request_id", "status", F.lit(None).cast("string").alias("label"), F.lit(None).cast("double").alias("value")
    )
    return answers.unionByName(bad)
