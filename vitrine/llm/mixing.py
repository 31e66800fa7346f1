"""Mixing sources to target weights: weighted sampling without replacement to word budgets.

Every document draws an exponential key, divided by its quality weight; taking documents by
ascending key is weighted sampling without replacement (Efraimidis and Spirakis). A source whose
budget exceeds its size is first taken whole, as often as it fits; the rest is filled by key.
Keys come from a hash of the id, so reruns take the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.staging import Stage
from vitrine.sources.tables import read_source

WEIGHTS = (5, 2, 1)
MOST_EPOCHS = 3
ROWS_PER_BIN = 20_000
MOST_BINS = 20_000
# Documents are taken in this order; the row number only tells equal rows apart.
ORDER = ("draw", "text_key", "row")


def word_count(text: Column) -> Column:
    """Runs of characters other than space and the controls from tab to carriage return."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def prose_share(text: Column) -> Column:
    """Quality weight of a text: how much of it is letters and spaces, from 0.05 to 1."""
    kept = F.length(F.regexp_replace(text, r"[^\p{L} ]+", ""))
    return F.greatest(F.coalesce(F.try_divide(kept, F.length(text)), F.lit(0.0)), F.lit(0.05))


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, most: float = MOST_EPOCHS) -> DataFrame:
    """Add ``target`` to ``sizes(source, source_size)``: the words each source gives to the mix.

    Sources in code-point order, null last, have ``weights`` in turn and share all words in that
    proportion. None gives more than ``most`` times its size; what it can't give is shared again.
    Sorted by how soon they reach that limit, the full sources come first, so one running sum
    finds where the level settles.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    weighed = (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int") + 1).cast("double"))
               .withColumn("limit", F.col("source_size") * float(most)))
    filled = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, whole = filled.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    levels = (weighed.withColumn("given", F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
              .withColumn("open", F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing)))
              .withColumn("level", (F.sum("source_size").over(whole) - F.col("given")) / F.col("open")))
    settled = F.max(F.when(F.col("limit") > F.col("level") * F.col("weight"), F.col("level"))).over(whole)
    return (levels.withColumn("target", F.least("limit", F.coalesce(settled * F.col("weight"), F.col("limit"))))
            .select("source", "source_size", "target"))


def in_bins(rows: DataFrame, most: int = ROWS_PER_BIN) -> DataFrame:
    """Add ``bin``: ranges of a source in ``ORDER`` with about equally many rows, however the draws are spread.

    Bins have about ``most`` rows until there are ``MOST_BINS`` of them; then they grow, as their
    sums are put in order in one task for each source.
    """
    bins = min(rows.count() // most + 1, MOST_BINS)
    return rows.repartitionByRange(bins, "source", *ORDER).withColumn("bin", F.spark_partition_id())


def filling_steps(placed: DataFrame, budgets: DataFrame, stage: Stage) -> DataFrame:
    """(name, steps): how each source is filled in ``ORDER`` by every document that still fits.

    A step is the open ``gap`` and the place ``after`` which it holds. It ends at the first document
    that would fit the gap alone but not with those before it; the next step goes on behind that
    document with what is left. So only the bin where a step ends is sorted.
    """
    start = F.struct(F.lit(-1.0).alias("draw"), F.lit(0).cast("long").alias("text_key"), F.lit(0).cast("long").alias("row"))
    step = stage.write(budgets.select(F.col("source").alias("name"), F.col("rest").alias("gap"), start.alias("after")), "step-0")
    steps, turn = step, 0
    upto = Window.partitionBy("source").orderBy("bin")
    inside = Window.partitionBy("source", "bin").orderBy(*ORDER)
    while not step.isEmpty():
        turn += 1
        fits = (placed.join(step, F.col("source").eqNullSafe(F.col("name"))).drop("name")
                .where((F.col("size") > 0) & (F.col("size") <= F.col("gap")) & (F.struct(*ORDER) > F.col("after"))))
        ends = stage.write(
            fits.groupBy("source", "bin").agg(F.sum("size").alias("words"), F.first("gap").alias("gap"))
            .withColumn("filled", F.sum("words").over(upto)).where("filled > gap and filled - words <= gap")
            .select(F.col("source").alias("name"), F.col("bin").alias("last"), (F.col("filled") - F.col("words")).alias("before")), f"ends-{turn}")
        step = stage.write(
            fits.join(ends, F.col("source").eqNullSafe(F.col("name")) & (F.col("bin") == F.col("last")))
            .withColumn("filled", F.col("before") + F.sum("size").over(inside)).where("filled > gap")
            .groupBy("name").agg(F.min(F.struct(F.struct(*ORDER).alias("after"), (F.col("gap") - F.col("filled") + F.col("size")).alias("gap"))).alias("end"))
            .select("name", "end.gap", "end.after"), f"step-{turn}")
        steps = steps.unionByName(step)
    return stage.write(steps.groupBy("name").agg(F.collect_list(F.struct("gap", "after")).alias("steps")), "steps")


def plan_mix(docs: DataFrame, stage: Stage, weight: Column | None = None, row: Column | None = None) -> DataFrame:
    """(row, doc_id, size, source, source_size, target, epochs) for every row of ``docs``.

    ``epochs`` is how often the mix takes the document. Documents are taken whole, in order of their
    keys, as long as any fits what is open; one that doesn't fit is passed over. Null texts have size 0 and
    are taken with the whole epochs only. A null source is a source. Rows that share an id have a
    key of their own if their texts differ. An empty table gives an empty plan. ``row`` is a number that
    tells rows apart; they are numbered here if ``docs`` has none.
    """
    key = F.xxhash64(F.col("doc_id"), F.coalesce("text", F.lit("")))
    uniform = (F.pmod(F.xxhash64(key, F.lit("mix")), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    rows = stage.write(docs.select((F.monotonically_increasing_id() if row is None else row).alias("row"), "doc_id", "source", key.alias("text_key"), word_count(F.col("text")).alias("size"),
                                   (-F.log(uniform) / (weight if weight is not None else prose_share(F.col("text")))).alias("draw")),
                       "sizes")
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sources)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budgets = stage.write(
        targets.select("source", "source_size", "target", whole.alias("whole"),
                       (F.col("target") - whole * F.col("source_size")).alias("rest")), "budgets")
    named = budgets.withColumnRenamed("source", "name")
    placed = stage.write(in_bins(rows), "placed")
    stage.drop("sizes")
    steps = filling_steps(placed, budgets, stage)
    place = F.struct(*ORDER)
    fits = F.forall("steps", lambda step: (place < step["after"]) | ((place > step["after"]) & (F.col("size") <= step["gap"])))
    drawn = stage.write(
        placed.join(named, F.col("source").eqNullSafe(F.col("name"))).drop("name")
        .join(steps, F.col("source").eqNullSafe(F.col("name"))).withColumn("taken", fits & (F.col("size") > 0)).drop("name", "steps"), "drawn")
    # One more document closes what whole documents by key left open, if one comes closer.
    gaps = drawn.groupBy("source").agg((F.first("rest") - F.sum(F.when(F.col("taken"), F.col("size")).otherwise(0))).alias("gap"))
    missing = F.abs(F.col("gap") - F.col("size"))
    last = (drawn.where("not taken and size > 0").join(gaps.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
            .where(missing < F.col("gap")).groupBy("source").agg(F.min(F.struct(missing, "draw", "text_key", "row")).alias("best"))
            .select(F.col("source").alias("name"), F.col("best.row").alias("closing")))
    closing = F.coalesce(F.col("row") == F.col("closing"), F.lit(False))
    plan = stage.write(
        drawn.join(last, F.col("source").eqNullSafe(F.col("name")), "left")
        .withColumn("epochs", (F.col("whole") + (F.col("taken") | closing).cast("int")).cast("int"))
        .select("row", "doc_id", "size", "source", "source_size", "target", "epochs"), "plan")
    stage.keep("plan", "numbered")
    return plan


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The rows of the mix: every document as often as ``plan_mix`` takes it, with all its columns."""
    stage = Stage(docs.sparkSession, "mix")
    numbered = stage.write(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    plan = plan_mix(numbered, stage, row=F.col("_row")).where("epochs > 0")
    times = plan.select(F.col("row").alias("_row"), F.sequence(F.lit(1), "epochs").alias("_times"))
    return numbered.join(times, "_row").withColumn("_times", F.explode("_times")).select(*docs.columns)


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words the mix takes of every document."""
    docs = read_source(spark, source_dir, "documents", ["doc_id", "text", "source"])
    return (plan_mix(docs, Stage(spark, "mix"))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("epochs")).alias("taken")))
