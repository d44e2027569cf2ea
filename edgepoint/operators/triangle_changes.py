"""Triangles of a graph that changes: only those with a changed edge are enumerated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgepoint.operators.events import FOLLOW, is_valid, utc_day
from edgepoint.operators.graph import simple_edges
from edgepoint.operators.joins import PAIRS_PER_TASK, may_match, paired_join
from edgepoint.operators.triangles import triangle_counts
from edgepoint.session import stored


def cycles_with_changes(pairs: DataFrame, pairs_per_task: int = PAIRS_PER_TASK) -> DataFrame:
    """(w_ab, w_bc, w_ca): every directed 3-cycle with at least one changed edge, once.

    ``pairs`` (src, dst, w, changed) has distinct pairs without self-loops, and ``w`` may be
    of any type.  A changed edge a -> b looks for its third node among the accounts that b
    follows or among those that follow a, whichever are fewer, so hot accounts cost little.
    A cycle is kept at the changed edge that starts at its least id.
    """
    out_of = pairs.groupBy("src").agg(F.count(F.lit(1)).alias("n_out")).withColumnRenamed("src", "b")
    into = pairs.groupBy("dst").agg(F.count(F.lit(1)).alias("n_in")).withColumnRenamed("dst", "a")
    changed = pairs.where("changed").select(F.col("src").alias("a"), F.col("dst").alias("b"), F.col("w").alias("w_ab"))
    # An edge whose end follows nobody, or whose start nobody follows, is in no cycle.
    sized = stored(changed.join(out_of, "b").join(into, "a"), "changed-edges")
    second = pairs.select(F.col("src").alias("b"), F.col("dst").alias("c"), F.col("w").alias("w_bc"), F.col("changed").alias("bc"))
    third = pairs.select(F.col("src").alias("c"), F.col("dst").alias("a"), F.col("w").alias("w_ca"), F.col("changed").alias("ca"))
    found = []
    for side, key, near, far, on in (("n_out <= n_in", "b", second, third, ["c", "a"]), ("n_out > n_in", "a", third, second, ["b", "c"])):
        wedges = paired_join(sized.where(side).select("a", "b", "w_ab"), near, key, pairs_per_task).where("a != c and b != c")
        found.append(may_match(wedges, far, on).join(far, on))
    return found[0].unionByName(found[1]).where("not (bc and b < a) and not (ca and c < a)").select("w_ab", "w_bc", "w_ca")


def pair_timelines(edges: DataFrame, first: DataFrame) -> DataFrame:
    """(src, dst, w, changed): each pair ever followed, with the days on which its state is set.

    ``w`` lists (day, follows) in order: a first entry without a day for the state in
    ``edges``, then one per UTC day with a valid event of the pair, as of the day's end.
    ``changed`` tells whether the state is ever another than at first.
    """
    daily = first.where(is_valid() & (F.col("src") != F.col("dst"))).groupBy("src", "dst", utc_day(F.col("event_time")).alias("day")).agg(
        (F.max(F.struct("event_time", "event_id", "action")).getField("action") == FOLLOW).alias("follows"))
    held = simple_edges(edges).select("src", "dst", F.lit(None).cast("date").alias("day"), F.lit(True).alias("follows"))
    listed = daily.unionByName(held).groupBy("src", "dst").agg(F.sort_array(F.collect_list(F.struct("day", "follows"))).alias("w"))
    none = F.array(F.struct(F.lit(None).cast("date").alias("day"), F.lit(False).alias("follows")))
    from_start = F.when(F.col("w")[0]["day"].isNull(), F.col("w")).otherwise(F.concat(none, F.col("w")))
    return (listed.withColumn("w", from_start).where(F.exists("w", lambda s: s["follows"]))
            .withColumn("changed", F.exists("w", lambda s: s["follows"] != F.col("w")[0]["follows"])))


def triangle_history(edges: DataFrame, first: DataFrame) -> DataFrame:
    """(day, formed, broken, triangles) for every UTC day with a valid event.

    ``edges`` is the graph before all events, ``first`` the events' first deliveries.
    Triangles are distinct directed 3-cycles at the end of a day.
    """
    cycles = cycles_with_changes(stored(pair_timelines(edges, first), "pair-timelines"))
    sides = ("w_ab", "w_bc", "w_ca")

    def together(up_to: str) -> Column:
        """Whether all three pairs follow, by their last states up to (``<=``) or before (``<``) the day."""
        last = [f"element_at(filter({w}, s -> s.day is null or s.day {up_to} day), -1).follows" for w in sides]
        return F.expr(" and ".join(last))

    days = F.array_compact(F.array_distinct(F.flatten(F.array(*[F.transform(w, lambda s: s["day"]) for w in sides]))))
    changes = (cycles.withColumn("day", F.explode(days)).select("day", together("<=").alias("now"), together("<").alias("before"))
               .groupBy("day").agg(F.count_if(F.expr("now and not before")).alias("formed"),
                                   F.count_if(F.expr("before and not now")).alias("broken")))
    active = first.where(is_valid()).select(utc_day(F.col("event_time")).alias("day")).distinct()
    at_first = triangle_counts(edges, ("simple",)).first()[0]
    listed = active.join(changes, "day", "left").na.fill(0, ["formed", "broken"])
    # One row per day of the calendar.
    total = F.sum(F.col("formed") - F.col("broken")).over(Window.orderBy("day"))
    return listed.select("day", "formed", "broken", (F.lit(at_first) + total).cast("bigint").alias("triangles"))
