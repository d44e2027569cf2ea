"""Directed triangles (3-cycles x -> y -> z -> x) in four counting modes.

All modes rest on one enumeration of the distinct directed 3-cycles of the
support graph (distinct pairs, self-loops removed), with the repeat count of each
of the three edges.  The enumeration orders nodes by (degree, id) and anchors each
cycle at its lowest-ordered node x (the "node iterator ++" scheme of Suri and
Vassilvitskii, 2011): x pairs its higher-ordered out-neighbours y with its
higher-ordered in-neighbours z, and the wedge closes when y -> z exists.  A node
has at most sqrt(2m) higher-ordered neighbours, so the work is O(m^1.5) and no
hot account produces a quadratic group: a celebrity is ordered last and anchors
almost nothing.

The modes differ in how repeated edges and self-loops count:

* ``simple``: distinct cycles;
* ``walks``: trace(A^3) div 3 over the edge multiset;
* ``exists``: two-hop walks with at least one closing edge, div 3;
* ``rotation``: rotation keys of x != z paths emitted exactly three times, div 3.

Walk-based modes are sums over the cycles plus closed forms over self-loops and
mutual pairs, so none of them enumerates the (much larger) set of two-hop walks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgepoint.operators.graph import edge_weights, simple_edges
from edgepoint.operators.joins import PAIRS_PER_TASK, may_match, paired_join, path_ends
from edgepoint.session import TASK_ROWS, bounded_tasks, joined_in_place, stored


def node_order(support: DataFrame) -> DataFrame:
    """(node, deg): incident distinct edges per node, the first part of the node order."""
    ends = support.select(F.explode(F.array("src", "dst")).alias("node"))
    return ends.groupBy("node").agg(F.count(F.lit(1)).alias("deg"))


def _stored_weights(edges: DataFrame) -> DataFrame:
    """The distinct pairs with their repeat counts, computed once for all later steps."""
    return stored(edge_weights(edges), "edge-weights")


def ordered_edges(weights: DataFrame) -> DataFrame:
    """(src, dst, w, src_first) without self-loops, stored; ``src_first`` says which end comes first in the node order."""
    support = weights.where(F.col("src") != F.col("dst"))
    deg = node_order(support)
    with_src = support.join(deg.select(F.col("node").alias("src"), F.col("deg").alias("dsrc")), "src")
    both = with_src.join(deg.select(F.col("node").alias("dst"), F.col("deg").alias("ddst")), "dst")
    src_first = (F.col("dsrc") < F.col("ddst")) | ((F.col("dsrc") == F.col("ddst")) & (F.col("src") < F.col("dst")))
    return stored(both.select("src", "dst", "w", src_first.alias("src_first")), "ordered-edges")


def _cycle_sides(ordered: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The edges x -> y, z -> x and y -> z of a cycle whose node x comes first in the node order."""
    return (ordered.where("src_first").select(F.col("src").alias("x"), F.col("dst").alias("y"), F.col("w").alias("w_xy")),
            ordered.where("not src_first").select(F.col("dst").alias("x"), F.col("src").alias("z"), F.col("w").alias("w_zx")),
            ordered.select(F.col("src").alias("y"), F.col("dst").alias("z"), F.col("w").alias("w_yz")))


def directed_cycles(weights: DataFrame, wedges_per_task: int = PAIRS_PER_TASK) -> DataFrame:
    """One row per directed 3-cycle of the support graph, anchored at its lowest-ordered node.

    ``weights`` is (src, dst, w).  Output: x, y, z (x -> y -> z -> x) and the repeat
    counts w_xy, w_yz, w_zx.  An anchor with more than ``wedges_per_task`` wedges is split.
    Most wedges have no closing edge; a bitmap of all edges drops them before the shuffle.
    """
    out_hi, in_hi, closing = _cycle_sides(ordered_edges(weights))
    wedges = paired_join(out_hi, in_hi, "x", wedges_per_task).where(F.col("y") != F.col("z"))
    return may_match(wedges, closing, ["y", "z"]).join(closing, ["y", "z"]).select("x", "y", "z", "w_xy", "w_yz", "w_zx")


def grid_cycles(weights: DataFrame, colours: int | None = None) -> DataFrame:
    """The cycles of ``directed_cycles``, found without shuffling a single wedge.

    Nodes get one of ``colours`` colours, and each triple of colours is a cell.  An edge is
    copied to all cells that may need it, so each cell closes the cycles of its own colours
    by itself: one shuffle of 2 * colours copies of each edge replaces that of all wedges.
    This pays when a graph has many more wedges than edges.  By default there are about as
    many cells as shuffle partitions.  Compute the result within ``joined_in_place``.
    """
    spark = weights.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    colours = colours or max(2, round(parts ** (1 / 3) + 0.4))
    colour = lambda node: F.pmod(F.xxhash64(node), F.lit(colours)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(colours - 1)))
    sides = []
    for side, missing in zip(_cycle_sides(ordered_edges(weights)), "zyx"):
        placed = side.withColumn(f"c_{missing}", every)
        cell = [F.col(f"c_{n}") if n == missing else colour(F.col(n)) for n in "xyz"]
        placed = placed.withColumn("cell", (cell[0] * colours + cell[1]) * colours + cell[2]).drop(f"c_{missing}")
        sides.append(placed.repartition(max(parts, 1), "cell"))
    out_hi, in_hi, closing = sides
    wedges = out_hi.join(in_hi, ["cell", "x"]).where(F.col("y") != F.col("z"))
    return wedges.join(closing, ["cell", "y", "z"]).select("x", "y", "z", "w_xy", "w_yz", "w_zx")


def least_first(cycles: DataFrame) -> DataFrame:
    """Rotate each cycle (x, y, z) so that its least id comes first."""
    x, y, z = F.col("x"), F.col("y"), F.col("z")
    least = F.least(x, y, z)
    return cycles.select(
        F.when(least == x, x).when(least == y, y).otherwise(z).alias("x"),
        F.when(least == x, y).when(least == y, z).otherwise(x).alias("y"),
        F.when(least == x, z).when(least == y, x).otherwise(y).alias("z"),
    )


def stored_cycles(edges: DataFrame, task_rows: int) -> DataFrame:
    """(x, y, z): the distinct directed 3-cycles of ``edges``, stored.

    Edges are stored as they come, since their number says over how many tasks the rest is dealt.
    """
    spark = edges.sparkSession
    rows = stored(edges.select("src", "dst"), "edge-rows")
    with bounded_tasks(spark, rows.count(), task_rows):
        # Dealt out before repeats are dropped, as a task that reads many edges would hold them all.
        pairs = simple_edges(rows.repartition("src", "dst"))
        weights = stored(pairs.withColumn("w", F.lit(1).cast("bigint")), "edge-weights")
        return stored(directed_cycles(weights).select("x", "y", "z"), "cycles")


def triangles_list(edges: DataFrame, all_rotations: bool = False, task_rows: int = TASK_ROWS) -> DataFrame:
    """Every distinct directed 3-cycle once as (x, y, z) with x the least id.

    With ``all_rotations`` each cycle also yields (y, z, x) and (z, x, y).
    """
    listed = least_first(stored_cycles(edges, task_rows))
    if not all_rotations:
        return listed
    return listed.select(F.inline(F.array(
        F.struct("x", "y", "z"),
        F.struct(F.col("y").alias("x"), F.col("z").alias("y"), F.col("x").alias("z")),
        F.struct(F.col("z").alias("x"), F.col("x").alias("y"), F.col("y").alias("z")),
    )))


def triangles_per_account(edges: DataFrame, task_rows: int = TASK_ROWS) -> DataFrame:
    """(user_id, triangles): distinct directed 3-cycles each id lies on."""
    return (
        stored_cycles(edges, task_rows).select(F.explode(F.array("x", "y", "z")).alias("user_id"))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("triangles"))
    )


# Partial sums that make up the counts of every mode; see ``triangle_counts``.
_TERMS = (
    "edge_rows", "walks2", "cycles", "cycle_walks", "cycle_exists", "cycle_rotation",
    "loop_cubes", "loop_squares", "loop_mutual", "exists_pairs", "mutual_products",
    "rotation_loop_classes", "rotation_open_paths",
)


def _as_terms(df: DataFrame, **exprs) -> DataFrame:
    """A one-row aggregate of ``df`` with every term column, zero where not given."""
    cols = [exprs[t].alias(t) if t in exprs else F.lit(0).alias(t) for t in _TERMS]
    return df.agg(*cols).select(*[F.coalesce(F.col(t), F.lit(0)).cast("bigint").alias(t) for t in _TERMS])


def _cycle_terms(weights: DataFrame, cycles: DataFrame | None = None) -> DataFrame:
    a, b, c = F.col("w_xy"), F.col("w_yz"), F.col("w_zx")
    return _as_terms(
        directed_cycles(weights) if cycles is None else cycles,
        cycles=F.count(F.lit(1)),
        cycle_walks=F.sum(a * b * c),
        cycle_exists=F.sum(a * b + b * c + c * a),
        cycle_rotation=F.count(F.when((a == 1) & (b == 1) & (c == 1), 1)),
    )


def _degree_terms(weights: DataFrame) -> DataFrame:
    """All two-hop walks: the sum over nodes of in-rows times out-rows."""
    outs = weights.groupBy(F.col("src").alias("node")).agg(F.sum("w").alias("out_rows"))
    ins = weights.groupBy(F.col("dst").alias("node")).agg(F.sum("w").alias("in_rows"))
    return _as_terms(outs.join(ins, "node"), walks2=F.sum(F.col("out_rows") * F.col("in_rows")))


def _row_terms(weights: DataFrame) -> DataFrame:
    return _as_terms(weights, edge_rows=F.sum("w"))


def _loops(weights: DataFrame) -> DataFrame:
    """(a, l): the ids that follow themselves, with the rows that say so."""
    return weights.where(F.col("src") == F.col("dst")).select(F.col("src").alias("a"), F.col("w").alias("l"))


def _loop_terms(weights: DataFrame) -> DataFrame:
    l = F.col("l")
    return _as_terms(_loops(weights), loop_cubes=F.sum(l * l * l), loop_squares=F.sum(l * l))


def _pair_terms(weights: DataFrame) -> DataFrame:
    """Contributions of mutual pairs, with and without self-loops at their ends."""
    loops = _loops(weights)
    plain = weights.where(F.col("src") != F.col("dst"))
    mutual = plain.select(F.col("src").alias("a"), F.col("dst").alias("b"), F.col("w").alias("w_ab")).join(
        plain.select(F.col("dst").alias("a"), F.col("src").alias("b"), F.col("w").alias("w_ba")), ["a", "b"]
    )
    la = loops.select("a", F.col("l").alias("la"))
    lb = loops.select(F.col("a").alias("b"), F.col("l").alias("lb"))
    m = mutual.join(la, "a", "left").join(lb, "b", "left").fillna(0, ["la", "lb"])
    wab, wba, l_a, l_b = F.col("w_ab"), F.col("w_ba"), F.col("la"), F.col("lb")
    return _as_terms(
        m,
        loop_mutual=F.sum(l_a * wab * wba),
        exists_pairs=F.sum(F.when(l_a > 0, wab * wba).otherwise(0) + l_a * wab + wab * l_b),
        mutual_products=F.sum(wab * wba),
    )


def _loop_class_terms(weights: DataFrame) -> DataFrame:
    """Rotation classes (a, a, c): they total l_a * (w_ac + w_ca) and count when that is 3."""
    loops = _loops(weights)
    plain = weights.where(F.col("src") != F.col("dst"))
    between = (
        plain.select(F.inline(F.array(
            F.struct(F.col("src").alias("a"), F.col("dst").alias("c"), F.col("w").alias("w")),
            F.struct(F.col("dst").alias("a"), F.col("src").alias("c"), F.col("w").alias("w")),
        )))
        .join(loops, "a", "left_semi")
        .groupBy("a", "c")
        .agg(F.sum("w").alias("both"))
        .join(loops, "a")
    )
    return _as_terms(between, rotation_loop_classes=F.count(F.when(F.col("l") * F.col("both") == 3, 1)))


def _open_path_terms(weights: DataFrame) -> DataFrame:
    """Open paths a -> b -> c over three ids whose repeat counts multiply to 3, with no c -> a.

    Such a path's rotation keys are emitted exactly three times, so the rotation
    mode counts it.  Only pairs repeated exactly three times take part.
    """
    plain = weights.where(F.col("src") != F.col("dst"))
    triple = plain.where(F.col("w") == 3)
    single = plain.where(F.col("w") == 1)
    into = F.col("src").alias("a"), F.col("dst").alias("b")
    out_of = F.col("src").alias("b"), F.col("dst").alias("c")
    first_triple = paired_join(triple.select(*into), single.select(*out_of), "b").select("a", "b", "c")
    second_triple = paired_join(single.select(*into), triple.select(*out_of), "b").select("a", "b", "c")
    paths = first_triple.unionByName(second_triple).where(F.col("a") != F.col("c"))
    closing = plain.select(F.col("src").alias("c"), F.col("dst").alias("a"))
    open_paths = paths.join(closing, ["c", "a"], "left_anti")
    return _as_terms(open_paths, rotation_open_paths=F.count(F.lit(1)))


# Each count: its formula over the terms and the functions that compute them.
_COUNTS = {
    "simple": ("cycles", (_cycle_terms,)),
    "walks": ("(loop_cubes + 3 * loop_mutual + 3 * cycle_walks) div 3", (_cycle_terms, _loop_terms, _pair_terms)),
    "exists": ("(cycle_exists + loop_squares + exists_pairs) div 3", (_cycle_terms, _loop_terms, _pair_terms)),
    "rotation": ("cycle_rotation + rotation_open_paths + rotation_loop_classes",
                 (_cycle_terms, _open_path_terms, _loop_class_terms)),
    "paths": ("walks2 - loop_squares - mutual_products", (_degree_terms, _loop_terms, _pair_terms)),
    "walks2": ("walks2", (_degree_terms,)),
    "edge_rows": ("edge_rows", (_row_terms,)),
}


def _grid_cycle_terms(weights: DataFrame) -> DataFrame:
    with joined_in_place(weights.sparkSession):
        return stored(_cycle_terms(weights, grid_cycles(weights)), "cycle-terms")


def triangle_counts(edges: DataFrame, counts: tuple[str, ...] = tuple(_COUNTS), replicate: bool = False) -> DataFrame:
    """Triangle counts in one row, one column per name in ``counts``; only what they need is computed.

    Names: simple, walks, exists, rotation, paths (two-hop paths with x != z) and
    walks2 (all two-hop walks), all with multiplicity where the mode has it, plus
    edge_rows.  The cycles are enumerated once; every other term is a closed form.
    With ``replicate`` edges are copied instead of shuffling wedges (see ``grid_cycles``).
    """
    weights = _stored_weights(edges)
    parts = dict.fromkeys(_grid_cycle_terms if replicate and part is _cycle_terms else part
                          for name in counts for part in _COUNTS[name][1])
    terms = reduce(DataFrame.unionByName, [part(weights) for part in parts])
    totals = terms.agg(*[F.sum(t).alias(t) for t in _TERMS])
    return totals.select(*[F.expr(_COUNTS[name][0]).cast("bigint").alias(name) for name in counts])



def two_hop_paths(edges: DataFrame, backtrack: bool = False, paths_per_task: int = PAIRS_PER_TASK) -> DataFrame:
    """Every two-hop path (x, y, z) over edge rows, multiplicities multiplied.

    Without ``backtrack`` paths x -> y -> x are dropped.  The result is as large as
    the sum over nodes of in-rows times out-rows, so callers cap ids first.
    """
    first = edges.select(F.col("src").alias("x"), F.col("dst").alias("y"))
    second = edges.select(F.col("src").alias("y"), F.col("dst").alias("z"))
    paths = paired_join(first, second, "y", paths_per_task).select("x", "y", "z")
    return paths if backtrack else paths.where(F.col("x") != F.col("z"))


def two_hop_walk_counts(edges: DataFrame, walks_per_task: int = PAIRS_PER_TASK) -> DataFrame:
    """(x, z, walks): two-hop walks between every two ids, walks back to the start included.

    Repeated edges multiply.  Pairs are joined with their repeat counts, so repeats cost no rows.
    """
    return path_ends(_stored_weights(edges), walks_per_task).groupBy("x", "z").agg(F.sum("w").alias("walks"))


def rotation_triangles(paths: DataFrame) -> DataFrame:
    """The rotation count over materialised paths: keys emitted exactly 3 times, div 3.

    Each path emits (x,y,z), (y,z,x) and (z,x,y); a key's emissions are counted
    with a partially aggregated group-by.
    """
    keys = paths.select(F.inline(F.array(
        F.struct("x", "y", "z"),
        F.struct(F.col("y").alias("x"), F.col("z").alias("y"), F.col("x").alias("z")),
        F.struct(F.col("z").alias("x"), F.col("x").alias("y"), F.col("y").alias("z")),
    )))
    triangle_keys = keys.groupBy("x", "y", "z").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == 3)
    return triangle_keys.agg(F.expr("count(1) div 3").cast("bigint").alias("triangles"))


def colour_sampled_triangles(edges: DataFrame, colours: int = 4, seed: int = 42) -> DataFrame:
    """Estimate of distinct directed 3-cycles by colour sampling (Pagh and Tsourakakis, 2012).

    Every node gets one of ``colours`` colours from a seeded hash; only edges whose
    ends share a colour are kept, so a triangle survives with probability
    1/colours^2 and about 1/colours of the edges remain.  The kept graph is counted
    exactly and scaled back up.  Columns: triangles_est, sampled_triangles, colours,
    kept_edges.
    """
    e = simple_edges(edges)

    def colour(node):
        return F.pmod(F.xxhash64(F.lit(seed), node), F.lit(colours))

    kept = stored(e.where(colour(F.col("src")) == colour(F.col("dst"))), "sampled-edges")
    cycles = directed_cycles(edge_weights(kept))
    counted = cycles.agg(F.count(F.lit(1)).alias("sampled_triangles"))
    sized = kept.agg(F.count(F.lit(1)).alias("kept_edges"))
    terms = counted.select("sampled_triangles", F.lit(0).cast("bigint").alias("kept_edges")).unionByName(
        sized.select(F.lit(0).cast("bigint").alias("sampled_triangles"), "kept_edges"))
    return terms.agg(F.sum("sampled_triangles").alias("sampled_triangles"), F.sum("kept_edges").alias("kept_edges")).select(
        (F.col("sampled_triangles") * colours * colours).cast("bigint").alias("triangles_est"),
        F.col("sampled_triangles").cast("bigint"),
        F.lit(colours).alias("colours"),
        F.col("kept_edges").cast("bigint"),
    )
