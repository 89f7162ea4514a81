"""Density-based clustering (DBSCAN) of customers for one setting, without comparing all neighbours.

A point is core when at least ``min_samples`` points, itself included, lie within
distance ``eps``.  Space is cut into cells so small that any two points of a cell are
within eps.  A cell of ``min_samples`` points is therefore all core and one cluster, and
only the few points of the other cells need distances: each visits the cells around it.
The core points of a cell always share a cluster, so clusters are components of cells.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.operators.clustering import Z_COLS
from tillsight.operators.density import connected_components
from tillsight.operators.ranking import ordered_index
from tillsight.session import stored

# Points of one cell that a visiting point meets in one task.
CHUNK_POINTS = 4096


def _squared_distance(a: str, b: str, dims: int) -> Column:
    return sum(((F.col(a)[i] - F.col(b)[i]) * (F.col(a)[i] - F.col(b)[i]) for i in range(dims)), F.lit(0.0))


def _squared_gap(low: str, high: str, other_low: str, other_high: str, dims: int) -> Column:
    """Squared distance between two boxes; a point is a box whose corners are equal."""
    gaps = [F.greatest(F.col(low)[i] - F.col(other_high)[i], F.col(other_low)[i] - F.col(high)[i], F.lit(0.0)) for i in range(dims)]
    return sum((g * g for g in gaps), F.lit(0.0))


def _with_cells_around(df: DataFrame, cell: str, offsets: Sequence[Sequence[int]], name: str) -> DataFrame:
    """One row for each offset: ``name`` is the cell there, ``o`` the offset's position in the list."""
    steps = df.select("*", F.posexplode(F.lit([list(o) for o in offsets])).alias("o", "step"))
    return steps.withColumn(name, F.array(*[F.col(cell)[i] + F.col("step")[i] for i in range(len(offsets[0]))])).drop("step")


def _cell_summaries(placed: DataFrame, directions: Sequence[Sequence[int]], dims: int) -> DataFrame:
    """Size, smallest customer, bounding box and the outermost point in each direction, by cell."""
    outermost = [F.max_by("x", sum((F.col("x")[i] * s for i, s in enumerate(d) if s), F.lit(0.0))) for d in directions]
    return placed.groupBy("cell").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("customer_id").alias("node"),
        F.array(*[F.min(F.col("x")[i]) for i in range(dims)]).alias("low"),
        F.array(*[F.max(F.col("x")[i]) for i in range(dims)]).alias("high"),
        F.array(*outermost).alias("outermost"),
    )


def _visits(placed: DataFrame, cells: DataFrame, offsets: Sequence[Sequence[int]], reach: float, dims: int) -> DataFrame:
    """For each point of a thin cell and each cell around it: how many points are within eps.

    ``near`` names them where that cell is thin too, so it has fewer than min_samples entries.
    """
    thin = placed.where(~F.col("dense")).select(F.col("customer_id").alias("guest"), F.col("cell").alias("home"), F.col("x").alias("gx"))
    guests = _with_cells_around(thin, "home", offsets, "cell").join(cells.select("cell", "chunks"), "cell").withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    met = guests.join(placed.select("cell", "chunk", "customer_id", "x", "dense"), ["cell", "chunk"])
    return (
        met.where(_squared_distance("gx", "x", dims) <= F.lit(reach))
        .groupBy("guest", "home", "cell", "dense")
        .agg(F.count(F.lit(1)).alias("n"), F.collect_list(F.when(~F.col("dense"), F.col("customer_id"))).alias("near"))
    )


def _dense_pairs(cells: DataFrame, offsets, directions, reach: float, dims: int) -> DataFrame:
    """Dense cells whose boxes are within eps; ``linked`` when their facing outermost points are, too."""
    half = [o for o in offsets if tuple(o) > (0,) * dims]
    sign = [tuple((s > 0) - (s < 0) for s in o) for o in half]
    ahead = F.array(*[F.lit(directions.index(s)) for s in sign])
    back = F.array(*[F.lit(directions.index(tuple(-v for v in s))) for s in sign])
    dense = cells.where("dense").drop("n", "chunks", "dense")
    left = _with_cells_around(dense.select(*[F.col(c).alias(f"a_{c}") for c in dense.columns]), "a_cell", half, "b_cell")
    pairs = left.join(dense.select(*[F.col(c).alias(f"b_{c}") for c in dense.columns]), "b_cell")
    pairs = pairs.where(_squared_gap("a_low", "a_high", "b_low", "b_high", dims) <= F.lit(reach))
    pairs = pairs.withColumn("p", F.col("a_outermost")[ahead[F.col("o")]]).withColumn("q", F.col("b_outermost")[back[F.col("o")]])
    return pairs.withColumn("linked", _squared_distance("p", "q", dims) <= F.lit(reach)).drop("o", "p", "q", "a_outermost", "b_outermost")


def _late_links(pairs: DataFrame, labels: DataFrame, placed: DataFrame, reach: float, dims: int) -> DataFrame:
    """Links between dense cells still in different clusters, from their points near each other's box.

    Most pairs of cells are settled before; what is left faces each other across the gap
    between two clusters, where few points lie within eps of the other cell's box.
    """
    open_pairs = (
        pairs.where(~F.col("linked"))
        .join(labels.select(F.col("node").alias("a_node"), F.col("label").alias("u")), "a_node")
        .join(labels.select(F.col("node").alias("b_node"), F.col("label").alias("v")), "b_node")
        .where("u <> v")
    )
    sides = []
    for me, other in (("a", "b"), ("b", "a")):
        points = placed.where("dense").select(F.col("cell").alias(f"{me}_cell"), F.col("x").alias(f"{me}x"))
        near = open_pairs.join(points, f"{me}_cell").where(_squared_gap(f"{me}x", f"{me}x", f"{other}_low", f"{other}_high", dims) <= F.lit(reach))
        sides.append(near.select("a_node", "b_node", "u", "v", f"{me}x").distinct())
    met = sides[0].join(sides[1], ["a_node", "b_node", "u", "v"])
    return met.where(_squared_distance("ax", "bx", dims) <= F.lit(reach)).select("u", "v").distinct()


def dbscan_clusters(points: DataFrame, eps: float = 0.5, min_samples: int = 5, coords: Sequence[str] = Z_COLS) -> DataFrame:
    """DBSCAN labels (customer_id, cluster) for one setting; noise is −1.

    Clusters are numbered 0, 1, … by their smallest core customer_id.  A point that is
    not core joins the lowest-numbered cluster with a core within eps.
    """
    dims = len(coords)
    reach = eps * eps
    # A little under eps/√dims, so that rounding never puts points further apart into one cell.
    side = eps / math.sqrt(dims) * (1 - 1e-6)
    steps = math.ceil(math.sqrt(dims))
    offsets = list(itertools.product(range(-steps, steps + 1), repeat=dims))
    directions = [d for d in itertools.product((-1, 0, 1), repeat=dims) if any(d)]

    placed = stored(
        points.select(
            "customer_id",
            F.array(*[F.col(c).cast("double") for c in coords]).alias("x"),
            F.array(*[F.floor(F.col(c) / F.lit(side)).cast("long") for c in coords]).alias("cell"),
        ),
        "dbscan",
    )
    cells = _cell_summaries(placed, directions, dims).withColumn("dense", F.col("n") >= F.lit(min_samples))
    cells = stored(cells.withColumn("chunks", F.ceil(F.col("n") / F.lit(CHUNK_POINTS)).cast("int")), "dbscan")
    placed = placed.join(cells.select("cell", "dense", "chunks"), "cell")
    placed = stored(placed.withColumn("chunk", F.pmod(F.xxhash64("customer_id"), F.col("chunks")).cast("int")).drop("chunks"), "dbscan")

    visits = stored(_visits(placed, cells, offsets, reach, dims), "dbscan")
    cores = stored(visits.groupBy("guest", "home").agg(F.sum("n").alias("n")).where(F.col("n") >= F.lit(min_samples)).drop("n"), "dbscan")
    thin = visits.where(~F.col("dense")).select("guest", "home", "cell", F.explode("near").alias("met"))
    thin = thin.join(cores.select(F.col("guest").alias("met")), "met", "left_semi").select("guest", "home", "cell")
    # Cells with a core within eps of a point.
    reached = visits.where("dense").select("guest", "home", "cell").union(thin.distinct())
    reached = stored(reached.join(cores.select("guest", F.lit(True).alias("core")), "guest", "left"), "dbscan")

    nodes = cells.where("dense").select("cell", "node").union(cores.groupBy(F.col("home").alias("cell")).agg(F.min("guest").alias("node")))
    nodes = stored(nodes, "dbscan")
    from_thin = (
        reached.where("core AND home <> cell").select("home", "cell").distinct()
        .join(nodes.select(F.col("cell").alias("home"), F.col("node").alias("u")), "home")
        .join(nodes.withColumnRenamed("node", "v"), "cell").select("u", "v")
    )
    pairs = stored(_dense_pairs(cells, offsets, directions, reach, dims), "dbscan")
    between = pairs.where("linked").select(F.col("a_node").alias("u"), F.col("b_node").alias("v"))
    labels = connected_components(from_thin.union(between), nodes, group_cols=())
    late = stored(_late_links(pairs, labels, placed, reach, dims), "dbscan")
    if not late.isEmpty():
        merged = connected_components(late, labels.select(F.col("label").alias("node")).distinct(), group_cols=())
        labels = labels.join(merged.select(F.col("node").alias("label"), F.col("label").alias("root")), "label").select("node", F.col("root").alias("label"))

    numbers = ordered_index(labels.select("label").distinct(), [("label", True)], index_col="num")
    clusters = nodes.join(labels, "node").join(numbers, "label").select("cell", (F.col("num") - 1).cast("int").alias("cluster"))
    clusters = stored(clusters, "dbscan")
    joined = cores.select("guest", F.col("home").alias("cell")).union(reached.where("core IS NULL").select("guest", "cell"))
    joined = joined.join(clusters, "cell").groupBy(F.col("guest").alias("customer_id")).agg(F.min("cluster").alias("cluster"))
    rest = placed.where(~F.col("dense")).select("customer_id").join(joined, "customer_id", "left")
    return placed.where("dense").join(clusters, "cell").select("customer_id", "cluster").union(
        rest.select("customer_id", F.coalesce("cluster", F.lit(-1)).alias("cluster"))
    )
