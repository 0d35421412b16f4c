"""Grouped k-means: Lloyd's algorithm for many independent groups in one plan.

Every radar (or any other group) gets its own clustering, and all groups are
fitted together: the points are checkpointed once, and each iteration is one
join of the points with the current centres of their group (a small table,
broadcast after a size check) followed by a grouped mean - a map-side partial
aggregation, so a group holding a third of all points is reduced inside each
input partition before anything is shuffled.

Initial centres are ``k`` distinct points of the group picked by a seeded hash
(random initialisation); ``n_init`` such starts run side by side and the one
with the smallest within-cluster sum of squares is kept.  A start stops when
its cluster sizes are unchanged and no centre moved beyond the tolerance.  A
cluster that loses all its points is moved to the point farthest from its
centre.  The centres of the running starts are checkpointed every iteration
(a small table), so the lineage stays short and a lost executor only costs
the current iteration.

Centres are held wide - one row per (group, start) with columns ``_c{j}_{i}``
(centre j, coordinate i) and ``_n{j}`` (size) - so the nearest centre of a
point is found with plain column arithmetic inside generated code; ties go to
the lower cluster number.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from cratedigger.session import cut_lineage

log = logging.getLogger(__name__)

# Seed of the random initial centres.
DEFAULT_SEED = 43
# Random starts per group; the start with the smallest inertia is kept.
DEFAULT_N_INIT = 10
DEFAULT_MAX_ITER = 300
# Relative change of a centre coordinate that still counts as "not moved".
DEFAULT_TOL = 1e-9
# Largest centre table joined by broadcast; larger ones are shuffled on the group key.
BROADCAST_BYTES = 64 * 1024 * 1024
# Distances that one task computes in an iteration: points x starts x centres.
DISTANCES_PER_PARTITION = 4_000_000
# Rows per partition of the centre table.
CENTRE_ROWS_PER_PARTITION = 100_000


@dataclass
class KMeansFit:
    """A fitted grouped clustering.

    assignments: group columns, id, cluster, distance (Euclidean, to its centre)
    centres:     group columns, cluster, size, centre (array<double>)
    inertia:     group columns, clusters, inertia (sum of squared distances)
    """
    assignments: DataFrame
    centres: DataFrame
    inertia: DataFrame


def xcols(d: int) -> list[str]:
    return [f"_x{i}" for i in range(d)]


def centre_cols(k_max: int, d: int) -> list[str]:
    return [f"_c{j}_{i}" for j in range(k_max) for i in range(d)]


def squared_distance(d: int, j: int) -> str:
    """SQL for the squared Euclidean distance between the point and centre j."""
    return " + ".join(f"(_x{i} - _c{j}_{i}) * (_x{i} - _c{j}_{i})" for i in range(d))


def nearest(points: DataFrame, centres: DataFrame, keys: Sequence[str], d: int,
            k_max: int) -> DataFrame:
    """Join points (with ``_x*``) to wide centres on ``keys``; add ``_cluster`` (nearest,
    ties to the lower number) and ``_d2`` (its squared distance)."""
    joined = points.join(centres, list(keys))
    dists = ", ".join(f"CASE WHEN {j} < _k THEN {squared_distance(d, j)} END"
                      for j in range(k_max))
    return (joined.selectExpr("*", f"array({dists}) AS _dists")
            .selectExpr("*", "array_min(_dists) AS _d2")
            .selectExpr("*", "CAST(array_position(_dists, _d2) - 1 AS INT) AS _cluster")
            .drop("_dists"))


def widen(long: DataFrame, keys: Sequence[str], d: int, k_max: int,
          extra: Sequence[str] = ()) -> DataFrame:
    """(keys, _cluster, _n, _x*) rows to one wide row per key."""
    aggs = []
    for j in range(k_max):
        aggs += [f"max(CASE WHEN _cluster = {j} THEN _x{i} END) AS _c{j}_{i}" for i in range(d)]
        aggs.append(f"max(CASE WHEN _cluster = {j} THEN _n END) AS _n{j}")
    return long.groupBy(*keys).agg(*[F.expr(a) for a in [*aggs, *extra]])


def lengthen(wide: DataFrame, keys: Sequence[str], d: int, k_max: int) -> DataFrame:
    """Wide centres back to rows: keys, cluster, size, centre array (clusters < _k)."""
    entries = F.array(*[F.struct(F.lit(j).alias("cluster"), F.col(f"_n{j}").alias("size"),
                                 F.array(*[F.col(f"_c{j}_{i}") for i in range(d)]).alias("centre"))
                        for j in range(k_max)])
    return (wide.select(*keys, "_k", F.explode(entries).alias("_e"))
            .filter(F.col("_e.cluster") < F.col("_k"))
            .select(*keys, F.col("_e.cluster").cast("int").alias("cluster"),
                    F.col("_e.size").cast("bigint").alias("size"), F.col("_e.centre").alias("centre")))


def _initial_centres(pts: DataFrame, group_cols: list[str], d: int, k_max: int, seed: int,
                     n_init: int) -> DataFrame:
    xs = xcols(d)
    distinct = pts.select(*group_cols, "_kmax", *xs).distinct()
    ks = distinct.groupBy(*group_cols).agg(
        F.least(F.max("_kmax"), F.count(F.lit(1))).cast("int").alias("_k"))
    starts = distinct.select(*group_cols, *xs, F.explode(
        F.sequence(F.lit(0), F.lit(n_init - 1))).alias("_init"))
    order = F.xxhash64(F.lit(seed), F.col("_init"), *[F.col(c) for c in group_cols],
                       *[F.col(x) for x in xs])
    rank = F.row_number().over(Window.partitionBy(*group_cols, "_init").orderBy(order, *xs))
    # A constant bound lets the planner keep only k rows per group in each input
    # partition before the shuffle.
    picked = starts.withColumn("_rn", rank).filter(F.col("_rn") <= k_max)
    picked = picked.join(ks, group_cols).filter(F.col("_rn") <= F.col("_k")).select(
        *group_cols, "_init", "_k", (F.col("_rn") - 1).alias("_cluster"),
        F.lit(None).cast("bigint").alias("_n"), *xs)
    return widen(picked, [*group_cols, "_init"], d, k_max, ["first(_k) AS _k"]).select(
        "*", F.lit(None).cast("double").alias("_sse"), F.lit(False).alias("_done"),
        F.lit(0).alias("_empty"))


def _step(pts: DataFrame, cur: DataFrame, group_cols: list[str], d: int, k_max: int,
          tol: float) -> DataFrame:
    """One Lloyd iteration for the active starts in ``cur``: assign, then average.

    The new centres come out of a single grouped aggregation straight into the
    wide layout (one conditional mean per centre coordinate), so an iteration
    shuffles only the partial aggregates.
    """
    keys = [*group_cols, "_init"]
    assigned = nearest(pts, cur, group_cols, d, k_max)
    aggs = ["sum(_d2) AS _sse"]
    for j in range(k_max):
        aggs.append(f"count(CASE WHEN _cluster = {j} THEN 1 END) AS _n{j}")
        aggs += [f"avg(CASE WHEN _cluster = {j} THEN _x{i} END) AS _c{j}_{i}" for i in range(d)]
    new = assigned.groupBy(*keys).agg(*[F.expr(a) for a in aggs])
    old = cur.selectExpr(*keys, "_k", *[f"{c} AS _o{c}" for c in centre_cols(k_max, d)],
                         *[f"_n{j} AS _on{j}" for j in range(k_max)])
    m = new.join(old, keys)
    moved, empty, cols = [], [], []
    for j in range(k_max):
        live = f"{j} < _k"
        moved.append(f"({live} AND NOT coalesce(_n{j} = _on{j}, false))")
        empty.append(f"CASE WHEN {live} AND _n{j} = 0 THEN 1 ELSE 0 END")
        for i in range(d):
            moved.append(f"({live} AND _n{j} > 0 AND "
                         f"abs(_c{j}_{i} - _o_c{j}_{i}) > {tol!r} * (1.0 + abs(_o_c{j}_{i})))")
            # An emptied cluster keeps its old centre until it is relocated.
            cols.append(f"coalesce(_c{j}_{i}, _o_c{j}_{i}) AS _c{j}_{i}")
        cols.append(f"_n{j}")
    return (m.selectExpr(*keys, "_k", *cols, "_sse", f"({' OR '.join(moved)}) AS _moved",
                         f"({' + '.join(empty)}) AS _empty")
            .selectExpr("*", "NOT _moved AND _empty = 0 AS _done").drop("_moved"))


def _relocate(pts: DataFrame, nxt: DataFrame, cur: DataFrame, group_cols: list[str], d: int,
              k_max: int) -> DataFrame:
    """Move each empty cluster of ``nxt`` onto one of the points farthest from their
    centres under ``cur`` (the r-th empty cluster takes the r-th farthest point)."""
    keys = [*group_cols, "_init"]
    xs = xcols(d)
    needy = cur.join(nxt.filter(F.col("_empty") > 0).select(*keys), keys, "left_semi")
    assigned = nearest(pts, needy, group_cols, d, k_max)
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("_d2").desc(), *xs))
    far = assigned.select(*keys, *xs, rank.alias("_r")).filter(F.col("_r") <= k_max)
    sizes = F.array(*[F.col(f"_n{j}") for j in range(k_max)])
    empties = nxt.filter(F.col("_empty") > 0).select(
        *keys, F.filter(F.sequence(F.lit(0), F.col("_k") - 1),
                        lambda slot: F.element_at(sizes, slot + 1) == 0).alias("_slots"))
    moved = far.join(empties, keys).filter(F.col("_r") <= F.size("_slots")).select(
        *keys, F.element_at("_slots", F.col("_r")).alias("_cluster"),
        F.lit(1).cast("bigint").alias("_n"), *xs)
    fix = widen(moved, keys, d, k_max)
    fix = fix.selectExpr(*keys, *[f"{c} AS _f{c}" for c in fix.columns if c not in keys])
    out = nxt.join(fix, keys, "left")
    cols = [f"coalesce(_f{c}, {c}) AS {c}" for c in centre_cols(k_max, d)]
    cols += [f"coalesce(_f_n{j}, _n{j}) AS _n{j}" for j in range(k_max)]
    relocated = " OR ".join(f"_f_c{j}_0 IS NOT NULL" for j in range(k_max))
    return out.selectExpr(*keys, "_k", *cols, "_sse", f"_done AND NOT ({relocated}) AS _done",
                          f"CASE WHEN {relocated} THEN 0 ELSE _empty END AS _empty")


def fit_kmeans(points: DataFrame, group_cols: Sequence[str], id_col: str,
               features: Sequence[str], k: int | str, k_max: int | None = None,
               seed: int = DEFAULT_SEED, n_init: int = DEFAULT_N_INIT,
               max_iter: int = DEFAULT_MAX_ITER, tol: float = DEFAULT_TOL) -> KMeansFit:
    """Fit k-means in every group of ``points``.

    ``k`` is a number of clusters, or the name of a column holding it per group
    (then ``k_max`` bounds it).  Each group uses min(k, distinct points) clusters.
    Feature values must be non-null.
    """
    group_cols = list(group_cols)
    d = len(features)
    if isinstance(k, int):
        k_col, k_max = F.lit(k), k
    else:
        if k_max is None:
            raise ValueError("k_max is required when k is a column")
        k_col = F.col(k)
    xs = xcols(d)
    pts = cut_lineage(points.select(
        *group_cols, F.col(id_col).alias("_id"),
        *[F.col(f).cast("double").alias(x) for f, x in zip(features, xs)],
        k_col.cast("int").alias("_kmax")))
    # Partitions sized by work: many for a large fit, one for a small one, so an
    # iteration over a few hundred points is not spread over hundreds of tasks.
    parts = math.ceil(pts.count() * n_init * k_max / DISTANCES_PER_PARTITION)
    pts = cut_lineage(pts.repartition(parts)) if parts > 1 else pts.coalesce(1)
    active = cut_lineage(_initial_centres(pts, group_cols, d, k_max, seed, n_init))
    centre_parts = max(1, math.ceil(active.count() / CENTRE_ROWS_PER_PARTITION))
    # Broadcast the centre table only when its size is known to fit: one row per
    # (group, start) of k_max x (d + 1) numbers.
    row_bytes = 8 * (k_max * (d + 1) + 4) + 64 * len(group_cols)
    use_broadcast = active.count() * row_bytes <= BROADCAST_BYTES
    active = active.coalesce(centre_parts)

    def small(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if use_broadcast else df

    def gathered(df: DataFrame) -> DataFrame:
        # Merging partitions without a shuffle would run all tasks of the grouping or join below in one, and
        # keep the memory of each until the last is done.
        return df.repartition(centre_parts)

    finished: list[DataFrame] = []
    for _ in range(max_iter):
        # The convergence counts are observed while the step is checkpointed, so an
        # iteration needs no separate job to read them.
        status_of = Observation()
        nxt = cut_lineage(gathered(_step(pts, small(active), group_cols, d, k_max, tol)).observe(
            status_of, F.sum(F.when(~F.col("_done"), 1).otherwise(0)).alias("active"),
            F.sum(F.when(F.col("_empty") > 0, 1).otherwise(0)).alias("empty")))
        status = {k: v or 0 for k, v in status_of.get.items()}
        if status["empty"]:
            nxt = cut_lineage(gathered(_relocate(pts, nxt, small(active), group_cols, d, k_max)))
        finished.append(nxt.filter(F.col("_done")))
        active = nxt.filter(~F.col("_done"))
        if not status["active"] and not status["empty"]:
            break
    else:
        log.warning("%d k-means starts still moved after %d iterations and count as they are", status["active"], max_iter)
    finished.append(active)
    centres = finished[0]
    for part in finished[1:]:
        centres = centres.unionByName(part)

    best = cut_lineage(centres.groupBy(*group_cols).agg(
        F.min_by(F.struct(*[c for c in centres.columns if c not in group_cols]),
                 F.struct("_sse", "_init")).alias("_b")).select(*group_cols, "_b.*"))
    assigned = nearest(pts, small(best), group_cols, d, k_max)
    assignments = assigned.select(*group_cols, F.col("_id").alias(id_col),
                                  F.col("_cluster").alias("cluster"),
                                  F.sqrt(F.greatest(F.col("_d2"), F.lit(0.0))).alias("distance"))
    sizes = assigned.groupBy(*group_cols, F.col("_cluster").alias("cluster")).agg(
        F.count(F.lit(1)).alias("_size"), F.sum("_d2").alias("_sse"))
    long = lengthen(best, group_cols, d, k_max).drop("size")
    centres_out = long.join(sizes, [*group_cols, "cluster"], "left").select(
        *group_cols, "cluster", F.coalesce("_size", F.lit(0)).cast("bigint").alias("size"),
        "centre")
    inertia = sizes.groupBy(*group_cols).agg(F.sum("_sse").alias("inertia")).join(
        best.select(*group_cols, "_k"), group_cols).select(
        *group_cols, F.col("_k").alias("clusters"), "inertia")
    return KMeansFit(assignments, centres_out, inertia)


def centres_wide(centres: DataFrame, group_cols: Sequence[str], d: int,
                 k_max: int) -> DataFrame:
    """Long centres (group, cluster, centre array) to the wide form ``nearest`` reads."""
    group_cols = list(group_cols)
    xs = xcols(d)
    long = centres.select(*group_cols, F.col("cluster").alias("_cluster"),
                          F.lit(None).cast("bigint").alias("_n"),
                          *[F.col("centre")[i].alias(x) for i, x in enumerate(xs)])
    return widen(long, group_cols, d, k_max, ["CAST(max(_cluster) + 1 AS INT) AS _k"])


def assign_to_centres(points: DataFrame, centres: DataFrame, group_cols: Sequence[str],
                      id_col: str, features: Sequence[str], k_max: int) -> DataFrame:
    """Nearest fixed centre (ties to the lower cluster) and Euclidean distance for each
    point: group columns, id, cluster, distance."""
    group_cols = list(group_cols)
    d = len(features)
    wide = centres_wide(centres, group_cols, d, k_max)
    pts = points.select(*group_cols, F.col(id_col).alias("_id"),
                        *[F.col(f).cast("double").alias(x) for f, x in zip(features, xcols(d))])
    out = nearest(pts, wide, group_cols, d, k_max)
    return out.select(*group_cols, F.col("_id").alias(id_col), F.col("_cluster").alias("cluster"),
                      F.sqrt(F.greatest(F.col("_d2"), F.lit(0.0))).alias("distance"))
