"""Exact neighbour joins over vector tables: k nearest, radius and box.

A distance join has no equi-join key, and a naive one compares every probe
with every point. These operators make one out of a grid: the vector space is
cut into cubic cells of width ``W``, points are keyed by their cell, and each
probe is copied to the few cells that can hold its answers. The exact
distance filter then runs only on pairs that share a cell.

Radius and box joins: a point within distance ``r`` of a probe differs by
less than ``r`` on every axis (for L2 and L1 alike), so it lies in one of the
cells the box ``[p - r, p + r]`` touches. With ``W = 2r`` a probe touches at
most two cells per axis. For L1 the differences even add up to less than ``r``,
which rules out most cells of the box, so that they can be narrower and hold fewer
points: with ``W = 1.25r`` a probe goes to 50 cells on average, not to 64 wide ones.

k nearest: points are cut into regions of about equal numbers. The k-th best
candidate of a probe's own region bounds how far its neighbours can be, and the
probe then visits every region within that bound, so the answer is exact after two
passes. See :mod:`searchkin.operators.regions`.

Skew. Points are first reduced to distinct vectors (with their smallest ids
and counts), so a vector shared by a large share of all users is one row in
the search; users are attached afterwards through an equi-join on the vector,
which adaptive execution splits when one vector is hot. Probes are reduced to
distinct vectors in the same way. Per-probe top-k is a ``row_number() <= k``
filter, which Spark limits inside each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchkin.functions.vectors import DIM, axis, distance, is_valid_vector, vector_key
from searchkin.operators.regions import Regions, place
from searchkin.session import cut_lineage

# Slack added to every cell bound so floating-point rounding can never drop a pair.
EPS = 1e-9
# Share of the bound within which the approximate search looks beyond a probe's own region.
APPROXIMATE_SHARE = 0.6


def _cells(prefix: str, dim: int) -> list[str]:
    return [f"{prefix}{i}" for i in range(dim)]


# ----------------------------------------------------------------- distinct vectors


def distinct_vectors(points: DataFrame, keep_ids: int, id_col: str = "user_id",
                     partition_cols: Sequence[str] = (), dim: int = DIM) -> DataFrame:
    """Reduce valid points to distinct vectors per partition.

    Returns ``partition..., key, tie, n, ids``: ``key`` the vector with
    ``-0.0`` made ``0.0``, ``tie`` its smallest id, ``n`` how many points hold
    it and ``ids`` its ``keep_ids`` smallest ids in ascending order. The ids
    come from a ``row_number`` limit, bounded per task before the shuffle.
    """
    part = list(partition_cols)
    pts = points.filter(is_valid_vector("vector", dim)).select(
        *part, id_col, vector_key("vector", dim).alias("key"))
    counts = pts.groupBy(*part, "key").agg(F.count(F.lit(1)).alias("n"),
                                           F.min(id_col).alias("tie"))
    rn = F.row_number().over(Window.partitionBy(*part, "key").orderBy(id_col))
    firsts = (pts.withColumn("_rn", rn).filter(F.col("_rn") <= keep_ids)
              .groupBy(*part, "key").agg(F.sort_array(F.collect_list(id_col)).alias("ids")))
    return counts.join(firsts, [*part, "key"])


# ----------------------------------------------------------------- k nearest


def _point_cells(keys: DataFrame, width, dim: int) -> DataFrame:
    w = width if isinstance(width, Column) else F.lit(width)
    return keys.select("*", *[F.floor(axis("key", i) / w).alias(f"c{i}") for i in range(dim)])


def nearest_keys(probes: DataFrame, keys: DataFrame, k: int,
                 partition_cols: Sequence[str] = (), dim: int = DIM,
                 exact: bool = True) -> DataFrame:
    """Exact ``k`` nearest keys per probe, ranked by ``(distance, tie)``.

    ``probes``: ``pid, pvec`` plus ``partition_cols``. ``keys``: ``key`` (a
    valid vector), ``tie`` (unique) plus ``partition_cols``; only keys of the
    probe's partition count. Returns ``pid, tie, distance, rank``.

    With ``exact=False`` a probe visits only the closer ones of the regions
    that could hold a neighbour (fast, approximate).
    """
    part = list(partition_cols)
    spots = probes.select("pid", place("pvec", part, dim).alias("place")).filter("place is not null")
    keys = cut_lineage(keys.select("tie", place("key", part, dim).alias("place")).filter("place is not null"))
    regions = Regions(keys)
    if k <= 0 or not len(regions.names):
        return (probes.select("pid").limit(0).withColumn("tie", F.lit(None).cast(keys.schema["tie"].dataType))
                .withColumn("distance", F.lit(None).cast("double")).withColumn("rank", F.lit(None).cast("int")))
    near = regions.nearest(spots, k, 1.0 if exact else APPROXIMATE_SHARE)
    rank = F.row_number().over(Window.partitionBy("pid").orderBy("distance", "tie"))
    return near.withColumn("rank", rank.cast("int")).filter(F.col("rank") <= k)


def knn_join(probes: DataFrame, points: DataFrame, k: int, id_col: str = "user_id",
             probe_id: str = "probe_id", exclude_col: str | None = None,
             partition_cols: Sequence[str] = (), dim: int = DIM,
             exact: bool = True) -> DataFrame:
    """For every valid probe, its ``k`` nearest valid points by L2.

    Rows ``probe_id, rank, <id_col>, distance``; ties go to the smaller id;
    repeated vectors are separate points. ``exclude_col`` names a probe
    column whose value must differ from the point's id (a user is not its own
    neighbour). ``partition_cols`` restrict matches to equal values.
    """
    part = list(partition_cols)
    extra = 1 if exclude_col else 0
    keys = cut_lineage(distinct_vectors(points, k + extra, id_col, part, dim))
    pr = (probes.filter(is_valid_vector("vector", dim))
          .select(*part, F.col(probe_id).alias("pid"), vector_key("vector", dim).alias("pvec"),
                  *([F.col(exclude_col).alias("_excl")] if exclude_col else [])))
    spots = cut_lineage(pr.select(*part, "pvec").distinct().withColumn("spot", F.monotonically_increasing_id()))
    near = nearest_keys(spots.withColumnRenamed("spot", "pid"), keys.select(*part, "key", "tie"),
                        k + extra, part, dim, exact)
    best = F.row_number().over(Window.partitionBy("spot").orderBy("distance", "nid"))
    shared = (near.join(keys.select("tie", "ids"), "tie")
              .select(F.col("pid").alias("spot"), "distance", F.explode("ids").alias("nid"))
              .withColumn("_best", best).filter(F.col("_best") <= k + extra).drop("_best"))
    expanded = pr.join(spots, [*part, "pvec"]).join(shared, "spot")
    if exclude_col:
        expanded = expanded.filter(F.col("_excl").isNull() | (F.col("nid") != F.col("_excl")))
    rank = F.row_number().over(Window.partitionBy("pid").orderBy("distance", "nid"))
    ranked = expanded.withColumn("rank", rank.cast("int")).filter(F.col("rank") <= k)
    return ranked.select(F.col("pid").alias(probe_id), "rank", F.col("nid").alias(id_col), "distance")


def knn_self_join(points: DataFrame, k: int, id_col: str = "user_id",
                  partition_cols: Sequence[str] = (), dim: int = DIM) -> DataFrame:
    """For every valid point, its ``k`` nearest other points (different id).

    The search runs once per distinct vector (for ``k + 1`` nearest vectors,
    each carrying its ``k + 1`` smallest ids); every user holding that vector
    then picks its own ``k`` from that short shared list, so a vector held by
    many users is searched once.
    """
    part = list(partition_cols)
    keys = cut_lineage(distinct_vectors(points, k + 1, id_col, part, dim))
    probes = keys.select(*part, F.col("tie").alias("pid"), F.col("key").alias("pvec"))
    near = nearest_keys(probes, keys.select(*part, "key", "tie"), k + 1, part, dim)
    as_cands = F.transform("ids", lambda i: F.struct(F.col("distance").alias("distance"),
                                                      i.alias("nid")))
    cand = (near.join(keys.select("tie", "ids"), "tie")
            .select("pid", F.explode(as_cands).alias("c"))
            .groupBy("pid")
            .agg(F.sort_array(F.collect_list("c")).alias("cands")))
    per_vector = keys.select(*part, "key", F.col("tie").alias("pid")).join(cand, "pid")
    users = points.filter(is_valid_vector("vector", dim)).select(
        *part, id_col, vector_key("vector", dim).alias("key"))
    mine = users.join(per_vector, [*part, "key"])
    others = F.filter("cands", lambda c: c["nid"] != F.col(id_col))
    picked = mine.select(*part, id_col, F.posexplode(F.slice(others, 1, k)).alias("pos", "c"))
    return picked.select(*part, id_col, (F.col("pos") + 1).cast("int").alias("rank"),
                         F.col("c.nid").alias("neighbour_id"), F.col("c.distance").alias("distance"))


# ----------------------------------------------------------------- radius and box


def _probe_span(probes: DataFrame, reach: float, width: float, dim: int, summed: bool = False) -> DataFrame:
    """Copies of each probe for every cell its box of half-width ``reach`` touches.

    With ``summed``, only for cells whose differences from the probe add up to at most ``reach``.
    """
    w = F.lit(width)
    df = probes.withColumn("_gap", F.lit(0.0)) if summed else probes
    for i in range(dim):
        x, c = axis("pvec", i), F.col(f"c{i}")
        lo = F.floor((x - F.lit(reach)) / w - F.lit(EPS))
        hi = F.floor((x + F.lit(reach)) / w + F.lit(EPS))
        df = df.withColumn(f"c{i}", F.explode(F.sequence(lo, hi)))
        if summed:
            own = F.floor(x / w)
            apart = F.when(c < own, x - (c + 1) * w).when(c > own, c * w - x).otherwise(0.0)
            slack = F.lit(EPS) * (w + F.abs(x))
            df = df.withColumn("_gap", F.col("_gap") + F.greatest(apart - slack, F.lit(0.0))).filter(F.col("_gap") <= reach)
    return df.drop("_gap")


def within_pairs(probes: DataFrame, keys: DataFrame, reach: float, keep: Column,
                 measure: Column | None, partition_cols: Sequence[str] = (),
                 dim: int = DIM, summed: bool = False) -> DataFrame:
    """Pairs ``(pid, key)`` whose vectors share a cell and pass ``keep``.

    ``reach`` bounds the per-axis difference of any pair that can pass; with
    ``summed`` it bounds the sum of these differences.
    ``measure`` (if given) becomes the ``distance`` column.
    """
    part = list(partition_cols)
    if reach < 0:
        return probes.sparkSession.createDataFrame([], "pid string, key array<double>, distance double")
    width = max(1.25 * reach if summed else 2.0 * reach, 1e-12)
    span = _probe_span(probes.select(*part, "pid", "pvec"), reach, width, dim, summed)
    cells = _point_cells(keys.select(*part, "key"), F.lit(width), dim)
    pairs = cells.join(span, [*part, *_cells("c", dim)])
    cols = ["pid", "key"] + ([measure.alias("distance")] if measure is not None else [])
    return pairs.filter(keep).select(*cols)


def radius_join(probes: DataFrame, points: DataFrame, r: float, metric: str = "l2",
                id_col: str = "user_id", probe_id: str = "probe_id", dim: int = DIM) -> DataFrame:
    """Every (probe, point) pair strictly closer than ``r``: ``probe_id, <id>, distance``."""
    keys = points.filter(is_valid_vector("vector", dim)).select(vector_key("vector", dim).alias("key")).distinct()
    pr = (probes.filter(is_valid_vector("vector", dim))
          .select(F.col(probe_id).alias("pid"), F.col("vector").alias("pvec")))
    d = distance("pvec", "key", metric, dim)
    pairs = within_pairs(pr, keys, r, d < F.lit(float(r)), d, (), dim, summed=metric == "l1")
    users = points.filter(is_valid_vector("vector", dim)).select(id_col, vector_key("vector", dim).alias("key"))
    return pairs.join(users, "key").select(F.col("pid").alias(probe_id), id_col, "distance")


def box_join(probes: DataFrame, points: DataFrame, half_width: float,
             id_col: str = "user_id", probe_id: str = "probe_id", dim: int = DIM) -> DataFrame:
    """Every (probe, point) with ``p[i] - h <= v[i] <= p[i] + h`` on all axes."""
    keys = points.filter(is_valid_vector("vector", dim)).select(vector_key("vector", dim).alias("key")).distinct()
    pr = (probes.filter(is_valid_vector("vector", dim))
          .select(F.col(probe_id).alias("pid"), F.col("vector").alias("pvec")))
    h = F.lit(float(half_width))
    inside = F.lit(True)
    for i in range(dim):
        inside = inside & (axis("key", i) >= axis("pvec", i) - h) & (axis("key", i) <= axis("pvec", i) + h)
    pairs = within_pairs(pr, keys, half_width, inside, None, (), dim)
    users = points.filter(is_valid_vector("vector", dim)).select(id_col, vector_key("vector", dim).alias("key"))
    return pairs.join(users, "key").select(F.col("pid").alias(probe_id), id_col)


def _vectors_held(points: DataFrame, id_col: str, dim: int) -> DataFrame:
    """Distinct valid vectors ``key`` with how many points hold them and their smallest id ``tie``."""
    return cut_lineage(points.filter(is_valid_vector("vector", dim))
                       .groupBy(vector_key("vector", dim).alias("key"))
                       .agg(F.count(F.lit(1)).alias("n"), F.min(id_col).alias("tie")))


def radius_self_join(points: DataFrame, r: float, id_col: str = "user_id", dim: int = DIM) -> DataFrame:
    """Unordered pairs of distinct users with L2 distance below ``r``.

    Rows ``user_a < user_b``. Users sharing a vector pair up at distance 0,
    so a vector held by ``n`` users yields ``n (n - 1) / 2`` rows.
    """
    keys = cut_lineage(_vectors_held(points, id_col, dim).select("key", F.monotonically_increasing_id().alias("tie")))
    at = keys.select("tie", place("key", (), dim).alias("place"))
    pairs = cut_lineage(Regions(at).pairs_within(at.withColumnRenamed("tie", "pid"), r))
    users = cut_lineage(points.filter(is_valid_vector("vector", dim)).select(id_col, vector_key("vector", dim).alias("key"))
                        .join(keys, "key").select(id_col, "tie"))
    a = users.select(F.col(id_col).alias("user_a"), F.col("tie").alias("pid"))
    b = users.select(F.col(id_col).alias("user_b"), "tie")
    return (pairs.join(a, "pid").join(b, "tie")
            .filter(F.col("user_a") < F.col("user_b"))
            .select("user_a", "user_b", "distance"))


def radius_neighbour_counts(points: DataFrame, r: float, id_col: str = "user_id",
                            dim: int = DIM) -> DataFrame:
    """Per point: other points within L2 ``r`` and other points at the same vector.

    Counted over distinct vectors with their multiplicities, so no user pair
    is ever formed.
    """
    keys = _vectors_held(points, id_col, dim)
    at = keys.select(F.col("tie").alias("pid"), "n", place("key", (), dim).alias("place"))
    per_vec = (Regions(at.select("place", "n")).count_within(at.select("pid", "place"), r)
               .withColumnRenamed("n", "within_incl_self"))
    vec = keys.select(F.col("tie").alias("pid"), F.col("key"), F.col("n")).join(per_vec, "pid", "left")
    counts = vec.select("key", (F.coalesce("within_incl_self", F.lit(0)) - 1).alias("n_within"),
                        (F.col("n") - 1).alias("n_same"))
    users = points.filter(is_valid_vector("vector", dim)).select(id_col, vector_key("vector", dim).alias("key"))
    return users.join(counts, "key").select(id_col, F.col("n_within").cast("bigint"),
                                            F.col("n_same").cast("bigint"))


def lookup_points(probes: DataFrame, points: DataFrame, id_col: str = "user_id",
                  probe_id: str = "probe_id", dim: int = DIM) -> DataFrame:
    """Points stored at exactly each valid probe's vector, or one null row.

    Matches are an equi-join on the ``-0.0``-safe vector; probes without a
    match come from an anti-join against the distinct stored keys, so a hot
    vector is collapsed before it meets the probes.
    """
    pr = probes.filter(is_valid_vector("vector", dim)).select(
        probe_id, vector_key("vector", dim).alias("key"))
    pts = points.filter(is_valid_vector("vector", dim)).select(
        id_col, "cluster", vector_key("vector", dim).alias("key"))
    hits = pr.join(pts, "key").select(probe_id, id_col, "cluster")
    misses = (pr.join(pts.select("key").distinct(), "key", "left_anti")
              .select(probe_id, F.lit(None).cast("string").alias(id_col),
                      F.lit(None).cast("int").alias("cluster")))
    return hits.unionByName(misses)
