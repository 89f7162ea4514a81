"""Mix sources into one training order whose shares change over time.

Every source gets a target of words and a schedule that says how its demand is spread over
the training.  Reading a source again and again, the place of a document among the words
read so far says when the training needs it: the inverse of the source's cumulative demand.
Sorting all reads by that gives the order in which the sources are mixed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.tables import written
from tillsight.operators.ranking import ordered_index

WEIGHTS = (5.0, 2.0, 1.0)
#: Most times that a source is read.
MOST_REPEATS = 3
#: Demand at the start of the training relative to the mean, repeated over the sources.  It
#: changes evenly to 2 less this at the end.
STARTS = (1.25, 0.75, 0.5)

#: Documents of a source are ordered within so many slices of a hash, each summed on its own.
SLICES = 4096


def word_count(text: Column) -> Column:
    """Runs of characters other than blank, tab, line feed, vertical tab, form feed, return."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most_repeats: float = MOST_REPEATS, starts: Sequence[float] = STARTS) -> DataFrame:
    """Target of each source: its weight's share of all words, at most ``most_repeats`` times its own.

    ``sizes`` has one row per ``source`` with ``source_size``.  Weights go round over the
    sources by code point, null last.  What is over a source's most goes to the others by
    weight.  Sources are a short list, so they are ordered in one task.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())

    def dealt(values: Sequence[float]) -> Column:
        place = (F.row_number().over(order) - 1) % len(values) + 1
        return F.element_at(F.array(*map(F.lit, map(float, values))), place.cast("int"))

    most = F.col("source_size") * float(most_repeats)
    ranked = sizes.select("source", "source_size", dealt(weights).alias("weight"), dealt(starts).alias("start"))
    # With the sources sorted by most / weight, those before some place are at their most and
    # the others get one rate per weight.  The rate that uses up all words is the largest of these.
    before = Window.orderBy(most / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    total, weight = F.sum("source_size").over(everything), F.sum("weight").over(everything)
    rate = (total - F.coalesce(F.sum(most).over(before), F.lit(0.0))) / (weight - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    rated = ranked.withColumn("rate_here", rate)
    rated = rated.withColumn("rate", F.max("rate_here").over(everything))
    return rated.select("source", "source_size", "start", F.least(most, F.col("rate") * F.col("weight")).alias("target"))


def training_positions(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most_repeats: float = MOST_REPEATS, starts: Sequence[float] = STARTS, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """When the training reads each document, and how often.

    Returns one row per document: ``id_col``, ``text_key`` (a digest of the text), ``size`` in
    words, ``source_size``, ``target`` of its source, ``repeats`` (0 if the mix leaves it out),
    ``taken`` words, ``positions``, an ascending array of numbers from 0 to 1, and ``places``,
    the numbers from 0 that these reads have in the order of the whole mix.

    Whole documents are taken while the words read before their middle are within the target,
    so a source is off its target by less than one document.  The order within a source is
    that of a hash, so another run gives the same.  Documents without words are not taken; null
    is a source of its own.  Repeated rows count as documents of their own.
    """
    key = F.xxhash64("row_id", "text_key")
    sized = docs.select(F.col(id_col).alias("row_id"), F.unhex(F.md5(text_col)).alias("text_key"), F.col(source_col).cast("string").alias("source"), word_count(F.col(text_col)).alias("size"))
    sized = written(sized.withColumn("key", key).withColumn("slice", F.pmod("key", F.lit(SLICES)).cast("int")), "sized")

    slices = sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    sources = slices.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("before", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)))
    targets = source_targets(sources, weights, most_repeats, starts).withColumnRenamed("source", "of")
    slices = slices.join(targets, F.col("source").eqNullSafe(F.col("of"))).select(F.col("source").alias("of"), F.col("slice").alias("in"), "before", "source_size", "target", "start")

    within = Window.partitionBy("source", "slice").orderBy("key", "row_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("ahead", F.coalesce(F.sum("size").over(within), F.lit(0)))
    placed = placed.join(slices, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("in")))
    middle = F.col("before") + F.col("ahead") + F.col("size") / 2
    # Reading n begins source_size words after reading n - 1.
    repeats = F.when(F.col("size") > 0, F.least(F.lit(int(most_repeats)), F.greatest(F.lit(0), F.ceil((F.col("target") - middle) / F.col("source_size")).cast("int")))).otherwise(0)
    placed = placed.withColumn("middle", middle).withColumn("repeats", repeats)

    # Demand goes evenly from start to 2 - start; this solves start * t + (1 - start) * t * t = share.
    def position(n: Column) -> Column:
        share = F.least(F.lit(1.0), (F.col("middle") + n * F.col("source_size")) / F.col("target"))
        return 2 * share / (F.col("start") + F.sqrt(F.col("start") * F.col("start") + 4 * (1 - F.col("start")) * share))

    turns = F.when(F.col("repeats") > 0, F.sequence(F.lit(0), F.col("repeats") - 1)).otherwise(F.array().cast("array<int>"))
    mixed = written(placed.select(
        F.monotonically_increasing_id().alias("row"), F.xxhash64("key", "source").alias("tie"), "row_id", "text_key", "size", "source_size", "target",
        "repeats", (F.col("size") * F.col("repeats")).alias("taken"), F.transform(turns, position).alias("positions"),
    ), "mixed")
    reads = mixed.select("row", "tie", F.explode("positions").alias("position"))
    ordered = ordered_index(reads, [("position", True), ("tie", True)], index_col="place")
    places = ordered.groupBy("row").agg(F.array_sort(F.collect_list(F.col("place") - 1)).alias("places"))
    return mixed.join(places, "row", "left").select(
        F.col("row_id").alias(id_col), "text_key", "size", "source_size", "target", "repeats", "taken", "positions",
        F.coalesce("places", F.array().cast("array<long>")).alias("places"),
    )


def in_training_order(docs: DataFrame, positions: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents as the training reads them: repeated or left out, and sorted by place.

    Keeps the columns of ``docs``, whatever their names; partitions and the rows in them follow the order.
    """
    reads = positions.select(F.col(id_col).alias("id_"), F.col("text_key").alias("key_"), "places")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("row_id"), F.unhex(F.md5(text_col)).alias("row_key"))
    # A row that comes several times has places for each, which go to one of them.
    reads = reads.groupBy("id_", "key_").agg(F.flatten(F.collect_list("places")).alias("places"))
    same = F.col("row_id").eqNullSafe(F.col("id_")) & F.col("row_key").eqNullSafe(F.col("key_"))
    once = rows.join(reads, same).dropDuplicates(["id_", "key_"])
    ordered = once.withColumn("place_", F.explode("places")).repartitionByRange("place_").sortWithinPartitions("place_")
    return ordered.select("row.*")
