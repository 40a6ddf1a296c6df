"""Which domains are visited by the same users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.functions import url_domain
from logtide.session import materialize

SLICE = 1000  # about so many domains of a user are paired with the others in one task


def _sides(placed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The domains that find pairs, each in one slice of its user, and those they are paired with, in every slice.

    A user who is the last one of all their domains finds no pairs and has no rows, however many domains these are.
    """
    one = placed.where("user <> last_user").withColumnsRenamed({"number": "one", "last_user": "last_of_one"})
    slices = one.groupBy("user").agg(F.expr(f"1 + count(*) div {SLICE}").alias("slices"))
    one = one.join(slices, "user").withColumn("slice", F.expr("pmod(xxhash64(one), slices)")).drop("slices")
    other = placed.withColumnRenamed("number", "other").join(slices, "user")
    return one, other.select("user", "other", "last_user", F.expr("explode(sequence(0, slices - 1)) AS slice"))


def domain_audience_overlap(events: DataFrame) -> DataFrame:
    """``domain_a, domain_b, n_shared, n_users_a, n_users_b, overlap`` of every two domains that share two users or more.

    Users who visit nearly every domain must count, but pairing all their
    domains would make far more rows than the result has.  So users are ordered by
    how many domains they visit.  Two domains that share two users also share one who
    is not the last user of either, so the last user of each domain finds no pairs and is
    only compared afterwards.  Pairs hold numbers; only those of the result get their names.
    """
    named = events.select("user_id", url_domain(F.col("url")).alias("domain")).dropna()
    visits = materialize(named.distinct(), "visits")
    users = visits.groupBy("user_id").agg(F.count("*").alias("n_domains"))
    users = materialize(users.withColumn("user", F.monotonically_increasing_id()), "visitors")
    visits = visits.join(users, "user_id").select("user", "n_domains", "domain")
    domains = visits.groupBy("domain").agg(
        F.count("*").alias("n_users"), F.max(F.struct("n_domains", "user")).getField("user").alias("last_user")
    )
    domains = materialize(domains.withColumn("number", F.monotonically_increasing_id()), "audiences")
    placed = materialize(visits.join(domains, "domain").select("user", "number", "last_user"), "numbered-visits")

    one, other = _sides(placed)
    met = one.join(other, ["user", "slice"]).where("one < other OR (user = last_user AND one <> other)")
    pairs = met.groupBy(F.least("one", "other").alias("number_x"), F.greatest("one", "other").alias("number_y"))
    pairs = pairs.agg((F.count("*") + F.max((F.col("last_of_one") == F.col("last_user")).cast("int"))).alias("n_shared"))
    x, y = (domains.select(F.col("number").alias(f"number_{side}"), F.struct("domain", "n_users").alias(side)) for side in "xy")
    shared = pairs.where("n_shared >= 2").join(x, "number_x").join(y, "number_y")
    shared = shared.select("n_shared", F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
    return shared.select(
        F.col("a.domain").alias("domain_a"),
        F.col("b.domain").alias("domain_b"),
        "n_shared",
        F.col("a.n_users").alias("n_users_a"),
        F.col("b.n_users").alias("n_users_b"),
        (F.col("n_shared") / (F.col("a.n_users") + F.col("b.n_users") - F.col("n_shared"))).alias("overlap"),
    )
