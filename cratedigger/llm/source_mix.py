"""Mixing sources to target weights by Pareto order sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cratedigger.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
MOST_COPIES = 3
# Documents of a source are ranked in so many steps first, then exactly inside the step where a run ends.
STEPS = 1 << 12


def cycled_weights(sources: DataFrame, cycle: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """(source, weight): the sources in order of their names, null last, take the weights of ``cycle`` in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.array(*map(F.lit, cycle))[place % len(cycle)]
    return sources.select("source", turn.cast("double").alias("weight"))


def source_targets(sources: DataFrame, weights: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """(source, source_size, target): words to take from each source.

    Together the targets are the size of all sources. They follow the weights, but none exceeds
    ``most`` times its source; what that cuts off goes to the other sources by weight.
    The table has a row per source and is ordered in one task.
    """
    # In order of the share at which a source reaches its limit, the common level is highest where the limits stop.
    limit = (most * F.col("source_size")).cast("double")
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    every = Window.partitionBy()
    rest = F.sum("source_size").over(every) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    levels = with_source(sources, weights).withColumn("level", rest / F.sum("weight").over(after))
    return levels.select("source", "source_size",
                         F.least(limit, F.col("weight") * F.max("level").over(every)).alias("target"))


def mix_sources(docs: DataFrame, cycle: tuple[int, ...] = (1, 2, 3), id_column: str = "doc_id",
                text_column: str = "text", source_column: str = "source", seed: int = 7,
                favour_column: str | None = None) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies, taken) for each row of ``docs``.

    ``size`` is the number of words, 0 for a null text. A source that needs r times its words
    takes the whole part of r as certain copies of each document. For the rest, documents are
    ranked by their random odds over their inclusion odds. Down the ranking, each document that
    fits into the words still needed is taken, and a longer one is passed over; one more
    document then closes the gap if that brings the words nearer. Where more than half of the
    words are needed, the documents to leave out are drawn in the same way, so that the others
    always suffice beside a very long one. A document without words is taken by its own chance.
    ``favour_column`` names a number by which the odds of a document are multiplied, such as a quality score:
    of two documents in a source, one with 3 has three times the odds of one with 1. Without it, or where it is
    null, documents have equal odds; numbers below 1e-9, or above 1e9, count as these. Rows that repeat an id take the greatest.
    The random number is a hash of the id, so reruns agree, and rows that repeat an id share
    their fate. A null source is a source like any other. Sources without words take nothing
    beyond whole copies.
    """
    favour = F.lit(1.0) if favour_column is None else F.coalesce(F.greatest(F.lit(1e-9), F.least(
        F.lit(1e9), F.nanvl(docs[favour_column].cast("double"), F.lit(None)))), F.lit(1.0))
    sized = stored(docs.select(
        docs[id_column].alias("doc_id"), docs[source_column].alias("source"),
        F.coalesce(F.regexp_count(docs[text_column], F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        favour.alias("favour")), "sized")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    plan = stored(source_targets(sources, cycled_weights(sources, cycle)).select(
        "source", "source_size", "target", F.floor(rate + 1e-9).alias("whole"),
        F.greatest(rate - F.floor(rate + 1e-9), F.lit(0.0)).alias("part")).withColumn("leave", F.col("part") > 0.5).withColumn(
        "chance", F.when(F.col("leave"), 1 - F.col("part")).otherwise(F.col("part"))), "mix-plan")

    draw = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    inclusion = F.col("chance") / (1 - F.col("chance")) * F.when(F.col("leave"), 1 / F.col("favour")).otherwise(F.col("favour"))
    odds = F.try_divide(F.col("draw") / (1 - F.col("draw")), inclusion)
    ranked = stored(with_source(with_id_words(sized), plan.select("source", "leave", "chance")).withColumn(
        "draw", F.when(F.col("leave"), 1 - draw).otherwise(draw)).withColumn("odds", odds).select(
            "doc_id", "source", "size", "id_words", F.struct(F.coalesce(F.col("odds") / (1 + F.col("odds")), F.lit(1.0)).alias("place"), "doc_id").alias("rank")), "mix-ranked")
    runs = sample_runs(ranked, plan.select("source", (F.col("chance") * F.col("source_size")).alias("gap")))
    # The place is at most a half where the random number is at most the chance.
    chosen = F.when(F.col("id_words") == 0, F.col("rank.place") <= 0.5).otherwise(
        F.exists("runs", lambda run: (F.col("id_words") <= run["gap"]) & (F.col("rank") <= run["last"])))
    inside = with_source(ranked, runs.select("source", "gap", "runs")).withColumn("chosen", chosen)
    closing = stored(inside.where(~F.col("chosen") & (F.col("id_words") > 0) & (F.col("id_words") < 2 * F.col("gap")))
                     .groupBy("source").agg(F.min(F.struct(F.abs(F.col("gap") - F.col("id_words")).alias("miss"), "rank")).alias("closing"))
                     .select("source", F.col("closing.rank").alias("closing")), "mix-closing")
    final = with_source(with_source(inside, closing), plan)
    drawn = F.col("chosen") | F.coalesce(F.col("rank") == F.col("closing"), F.lit(False))
    return final.withColumn("copies", F.col("whole") + (drawn != F.col("leave")).cast("long")).select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def with_id_words(sized: DataFrame) -> DataFrame:
    """``sized`` with id_words, the words of all rows that have the row's source and id, and the greatest favour of these."""
    repeated = sized.groupBy(F.col("source").alias("of_source"), F.col("doc_id").alias("of_id")).agg(
        F.sum("size").alias("words"), F.max("favour").alias("most"), F.count("*").alias("rows")).where("rows > 1")
    same = sized["source"].eqNullSafe(repeated["of_source"]) & sized["doc_id"].eqNullSafe(repeated["of_id"])
    return sized.join(repeated, same, "left").select(
        "doc_id", "source", "size", F.coalesce("most", "favour").alias("favour"), F.coalesce("words", "size").alias("id_words"))


def with_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """``rows`` with the columns of their source's row, if there is one."""
    sources = sources.withColumnRenamed("source", "of_source")
    return rows.join(sources, rows["source"].eqNullSafe(sources["of_source"]), "left").drop("of_source")


def sample_runs(ranked: DataFrame, needs: DataFrame) -> DataFrame:
    """(source, gap, last, runs, more): the runs of documents that each source takes, and the words it still lacks after them.

    A run (gap, last) takes all documents of at most ``gap`` words that rank up to ``last``. It ends before the first one that
    exceeds the words still needed. The next run passes over all that no longer fit, until none that fits is left.
    """
    rank = ranked.schema["rank"].dataType
    run = f"array<struct<gap:double,last:{rank.simpleString()}>>"
    state = needs.select("source", "gap", F.lit(None).cast(rank).alias("last"), F.array().cast(run).alias("runs"), F.lit(True).alias("more"))
    while True:
        left = with_source(ranked, state.where("more").select("source", "gap", "last")).where(
            (F.col("id_words") > 0) & (F.col("id_words") <= F.col("gap")) & (F.col("last").isNull() | (F.col("rank") > F.col("last"))))
        ends = run_ends(left.drop("last"))
        ended = F.col("end").isNotNull()
        state = stored(with_source(state, ends).select(
            "source", (F.col("gap") - F.coalesce("got", F.lit(0))).alias("gap"), F.coalesce("end", "last").alias("last"),
            F.when(ended, F.concat("runs", F.array(F.struct("gap", F.col("end").alias("last"))).cast(run))).otherwise(F.col("runs")).alias("runs"),
            ended.alias("more")), "mix-runs")
        if state.where("more").isEmpty():
            return state


def run_ends(left: DataFrame) -> DataFrame:
    """(source, end, got): the rank up to which the documents of each source fit into its gap, and their words."""
    left = left.withColumn("step", F.floor(F.col("rank.place") * STEPS))
    steps = left.groupBy("source", "gap", "step").agg(F.sum("size").alias("words"))
    running = Window.partitionBy("source").orderBy("step")
    ends = (steps.withColumn("before", F.sum("words").over(running) - F.col("words"))
            .where("before <= gap").groupBy("source").agg(F.max(F.struct("step", "before")).alias("end"))
            .select("source", F.col("end.step").alias("last_step"), F.col("end.before").alias("before")))
    exact = with_source(left, ends).where("step = last_step").withColumn(
        "got", F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("rank")))
    # If not even the first document of the step fits, the run ends where the step starts.
    fits = F.col("got") <= F.col("gap")
    start = F.struct((F.col("last_step") / STEPS).alias("place"), F.lit(None).cast(left.schema["doc_id"].dataType).alias("doc_id"))
    return exact.groupBy("source", "last_step", "before").agg(F.max(F.when(fits, F.col("rank"))).alias("fitting"), F.max(
        F.when(fits, F.col("got"))).alias("words")).select(
        "source", F.coalesce("fitting", start).alias("end"), F.coalesce("words", "before").alias("got"))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How often the mix takes each document under ``root``, with weights 1, 2 and 3 in turn."""
    return mix_sources(spark.read.parquet(f"{root}/documents.parquet"))
