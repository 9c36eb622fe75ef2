"""Mix document sources to target weights over the course of training.

Every source has a weight schedule: its weight at given moments of training,
from 0 (start) to 1 (end), linear in between. The integral of the schedule is
the source's share of the whole mix. A source may be repeated a few times at
most; what it cannot fill is shared again among the others by weight.

Within a source, documents stand in a fixed random order. The words taken so
far, as a share of the source's target, say how far its schedule has run;
inverting the integral gives the document's position in training. Sorting by
position yields the training order, in which each source appears as densely
as its weight asks for at that moment.

Defined results: a null text has size 0 and is never taken; a null source is
a source of its own; rows that repeat an id are taken alike or one of them
once more; sources without a single word get no words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roomscope.llm.tables import read_corpus_table

WORD = r"[^\x20\x09-\x0D]+"

# Weights 5, 2 and 1 on average: the first kind fades out, the last one fades in.
SCHEDULES = (((0.0, 6.0), (1.0, 4.0)), ((0.0, 2.0), (1.0, 2.0)), ((0.0, 0.5), (1.0, 1.5)))
MIX_SHARE = 1.5
MAX_REPEATS = 2

# Running totals are made within slices of about this many documents.
ROWS_PER_SLICE = 5000


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def segments(schedule: Column) -> Column:
    """A schedule's stretches with their start, length, end weights and integral before them."""
    steps = F.transform(
        F.sequence(F.lit(1), F.size(schedule) - 1),
        lambda i: F.struct(
            F.element_at(schedule, i)["at"].alias("at"),
            (F.element_at(schedule, i + 1)["at"] - F.element_at(schedule, i)["at"]).alias("length"),
            F.element_at(schedule, i)["weight"].alias("w0"),
            F.element_at(schedule, i + 1)["weight"].alias("w1"),
        ),
    )

    def area(s: Column) -> Column:
        return s["length"] * (s["w0"] + s["w1"]) / 2

    return F.transform(
        steps, lambda s, i: s.withField("before", F.aggregate(F.slice(steps, 1, i), F.lit(0.0), lambda total, x: total + area(x)))
    ).alias("segments")


def integral(parts: Column) -> Column:
    last = F.element_at(parts, -1)
    return last["before"] + last["length"] * (last["w0"] + last["w1"]) / 2


def position_at(parts: Column, area: Column) -> Column:
    """The moment by which a schedule's integral has reached ``area``."""
    s = F.element_at(F.filter(parts, lambda s: (s["before"] <= area)), -1)
    rest, slope = area - s["before"], (s["w1"] - s["w0"]) / s["length"]
    # Root of slope/2 * x^2 + w0 * x = rest, in the form that also holds for slope 0.
    root = F.sqrt(F.greatest(s["w0"] * s["w0"] + 2 * slope * rest, F.lit(0.0)))
    return F.least(s["at"] + F.coalesce(F.try_divide(2 * rest, s["w0"] + root), F.lit(0.0)), F.lit(1.0))


def source_targets(sources: DataFrame, share: float = MIX_SHARE, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Adds ``target`` to one row per source with its ``source_size`` and ``weight``.

    The targets add up to ``share`` of all sizes, by weight, but none exceeds
    ``max_repeats`` times its source.
    """
    everything = Window.partitionBy()
    # Sources fill up in the order of their room per weight. The level is the
    # room per weight that the sources not yet full can have.
    before = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("demand") - F.coalesce(F.sum("room").over(before), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    full = F.col("room") / F.col("weight") <= F.col("level")
    open_weight = F.sum(F.when(~full, F.col("weight"))).over(everything)
    taken = F.coalesce(F.sum(F.when(full, F.col("room"))).over(everything), F.lit(0))
    return (
        sources.withColumn("room", F.col("source_size") * max_repeats)
        .withColumn("demand", F.sum("source_size").over(everything) * share)
        .withColumn("level", left / weight_left)
        .withColumn("target", F.when(full, F.col("room")).otherwise((F.col("demand") - taken) * F.col("weight") / open_weight).cast("double"))
        .drop("room", "demand", "level")
    )


def rotating_schedules(sources: DataFrame, schedules: tuple = SCHEDULES) -> DataFrame:
    """Give the sources, sorted by name with null last, the schedules in turn."""
    kinds = F.array(*[F.array(*[F.struct(F.lit(a).alias("at"), F.lit(w).alias("weight")) for a, w in s]) for s in schedules])
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("schedule", F.element_at(kinds, (place % len(schedules) + 1).cast("int")))


def mix_sources(documents: DataFrame, share: float = MIX_SHARE, max_repeats: int = MAX_REPEATS, schedules: tuple = SCHEDULES) -> DataFrame:
    """``(doc_id, text_hash, size, source_size, target, taken, positions)`` per document.

    ``positions`` holds a moment of training for every time the document is
    taken, and is empty when it is left out.
    """
    sized = documents.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.col("source").alias("source"), n_words(F.col("text")).alias("size")
    ).checkpoint()
    slices = max(1, -(-sized.count() // ROWS_PER_SLICE))
    order = F.xxhash64(F.lit("order"), "doc_id")
    placed = sized.withColumn("slice", F.pmod(F.xxhash64("doc_id"), F.lit(slices))).withColumn("order", order)
    totals = placed.groupBy("source", "slice").agg(F.sum("size").alias("slice_size")).checkpoint()
    sources = rotating_schedules(totals.groupBy("source").agg(F.sum("slice_size").alias("source_size")), schedules)
    sources = sources.withColumn("segments", segments(F.col("schedule"))).withColumn("weight", integral(F.col("segments")))
    targets = source_targets(sources, share, max_repeats).drop("schedule")
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("offset", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)))
    plan = offsets.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).select(
        F.col("source").alias("s"), F.col("slice").alias("n"), "offset", "source_size", "target", "segments", "weight"
    ).checkpoint()
    within = Window.partitionBy("source", "slice").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = placed.withColumn("through", F.sum("size").over(within))
    joined = running.join(plan, F.col("source").eqNullSafe(F.col("s")) & (F.col("slice") == F.col("n")))
    # A document is taken in every pass over its source in which the target lies beyond its middle.
    middle = F.col("offset") + F.col("through") - F.col("size") / 2
    passes = F.when(F.col("size") > 0, F.ceil((F.col("target") - middle) / F.col("source_size"))).otherwise(0)
    copies = F.least(F.greatest(passes, F.lit(0)), F.lit(max_repeats)).cast("int")
    moments = F.transform(
        F.when(F.col("copies") > 0, F.sequence(F.lit(0), F.col("copies") - 1)).otherwise(F.array().cast("array<int>")),
        lambda i: position_at(F.col("segments"), (i * F.col("source_size") + F.col("middle")) / F.col("target") * F.col("weight")),
    )
    return joined.withColumn("middle", middle).withColumn("copies", copies).select(
        "doc_id", "text_hash", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), moments.alias("positions")
    )


def in_training_order(documents: DataFrame, mix: DataFrame) -> DataFrame:
    """The documents as often as they are taken, sorted by their moments of training.

    Rows that repeat an id and its text have a plan each. One of them stands for
    all, so that it comes as often as their plans say together.
    """
    key = F.struct(F.col("doc_id").alias("id"), F.col("text_hash").alias("text"))
    taken = mix.select(key.alias("_key"), F.explode("positions").alias("_position"))
    single = documents.withColumn("_key", F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))).dropDuplicates(["_key"])
    return single.join(taken, "_key").orderBy("_position", "_key").select(documents.columns)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes of every document, in the order of first use."""
    mix = mix_sources(read_corpus_table(spark, data_dir, "documents")).drop("text_hash")
    return mix.orderBy(F.try_element_at("positions", F.lit(1)).asc_nulls_last(), "doc_id")
