"""Mixing sources to target weights by repeating documents.

A source's repetition rate is its target in words over the words it has. Each
document comes floor(rate) times, plus once more with a probability equal to
the rate's fraction, decided by a hash of its id, so reruns and lost executors
give the same mix. Independent draws can miss a target by the size of a few
long documents; of several hash seeds each source uses the one whose total
comes nearest.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamscore.llm.batches import free_name
from streamscore.operators.ranking import rank_with_limit
from streamscore.session import run_folder, shared_folder
from streamscore.sources.tables import read_table, write_side_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3.0, 1.0, 2.0)  # of the sources in order, repeating
SIZE_SHARE = 1.5  # words of the mix per word of the input
MOST_REPEATS = 2.0  # words taken per word of a source, at most
SEEDS = 32


def words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
            size_share: float = SIZE_SHARE, most: float = MOST_REPEATS) -> DataFrame:
    """``sizes`` (source, source_size) with ``target``, the words to take per source.
    Sources in code-point order, null last, take the weights in turn; a source
    whose share exceeds ``most`` times its size stops there and the rest is
    shared again among the others."""
    place = rank_with_limit(sizes, [F.col("source").isNull(), F.col("source")], 1 << 62, "place")
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          (F.col("place") % len(weights) + 1).cast("int"))
    weighed = place.withColumn("weight", weight).drop("place").checkpoint(eager=True)
    words, weight = weighed.agg(F.sum("source_size"), F.sum("weight")).first()
    if not words:
        return weighed.select("source", "source_size", F.lit(0.0).alias("target"))
    cap, unit, stopped = most * F.col("source_size"), size_share * words / weight, 0
    while True:  # the unit only grows, so a source that has stopped stays so
        count, taken, light = weighed.where(unit * F.col("weight") > cap).agg(
            F.count("*"), F.sum(cap), F.sum("weight")).first()
        if count == stopped:
            break
        stopped = count
        unit = (size_share * words - taken) / (weight - light) if weight > light else math.inf
    return weighed.select("source", "source_size",
                          F.least(unit * F.col("weight"), cap).alias("target"))


def chance(id_col: str, seed: Column) -> Column:
    """A number in [0, 1) drawn from an id's hash."""
    return F.pmod(F.xxhash64(F.col(id_col), seed), F.lit(1 << 32)) / float(1 << 32)


def source_rates(sized: DataFrame) -> DataFrame:
    """(source, source_size, target, rate, seed) per source of the documents ``sized``
    (id, source, size), which are read twice. It is a stored table, so joins know its
    size and broadcast it only where it is small."""
    work = run_folder(sized.sparkSession, "mix")
    aims = targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rates = write_side_table(aims.withColumn("rate", rate), f"{work}/rates")
    drawn = sized.join(rates, sized["source"].eqNullSafe(rates["source"])).groupBy(
        rates["source"]).agg(*[F.sum(F.when(chance("id", F.lit(seed)) < F.col("rate") % 1,
                                            F.col("size")).otherwise(0)).alias(f"seed{seed}")
                               for seed in range(SEEDS)]).withColumnRenamed("source", "drawn")
    wanted = F.col("target") - F.floor("rate") * F.col("source_size")
    best = F.array_min(F.array(*[F.struct(
        F.abs(F.col(f"seed{seed}") - wanted).alias("miss"), F.lit(seed).alias("seed"))
        for seed in range(SEEDS)]))["seed"]
    return write_side_table(rates.join(drawn, F.col("source").eqNullSafe(F.col("drawn"))).select(
        *rates.columns, best.alias("seed")), f"{work}/seeds")


def with_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", name: str = "mix",
                size_col: str | None = None) -> DataFrame:
    """``docs`` with ``name``: a struct of size (words), source_size, target and
    copies, how often the mix takes the document.

    Null and empty texts have no words; a source without words has rate 0.
    Null is a source of its own. Rows with equal ids share one draw. An
    existing column called ``name`` is replaced. Where ``docs`` is a stored table
    with the words already counted in ``size_col``, no text is needed."""
    shared_folder(docs.sparkSession)
    own = free_name(docs)
    size = F.col(size_col) if size_col else words(F.col(text_col))
    sized = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                        size.alias("size"))
    rates = source_rates(sized if size_col else sized.checkpoint(eager=True)).select(F.struct(
        "source", "source_size", "target", "rate", "seed").alias(own))
    rate = F.col(f"`{own}`")
    joined = docs.join(rates, docs[source_col].eqNullSafe(rate["source"]))
    extra = chance(id_col, rate["seed"]) < rate["rate"] % 1
    return joined.withColumn(name, F.struct(
        size.alias("size"), rate["source_size"].alias("source_size"),
        rate["target"].alias("target"), (F.floor(rate["rate"]) + extra.cast("long")).alias("copies"))).drop(own)


def mixed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          source_col: str = "source") -> DataFrame:
    """The mix itself: each document as often as it is taken."""
    own = free_name(docs) + "_mix"
    copies = F.explode(F.array_repeat(F.lit(0), F.col(f"`{own}`.copies").cast("int")))
    return with_copies(docs, id_col, text_col, source_col, own).withColumn(own, copies).drop(own)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its words, those of its source, the source's target and
    the words that the mix takes of it. Words are counted once and stored, as
    counting them takes longer than all else and the result has no text."""
    shared_folder(spark)
    docs = read_table(spark, folder, "documents")
    sized = docs.select("doc_id", "source", words(docs["text"]).alias("size")).checkpoint(eager=True)
    return with_copies(sized, size_col="size").select(
        "doc_id", "mix.size", "mix.source_size", "mix.target",
        (F.col("mix.copies") * F.col("mix.size")).alias("taken"))
