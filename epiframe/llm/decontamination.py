"""Benchmark passages inside training texts, found by spaced seeds.

A fixed mask picks some of the words at a position and ignores the others,
so a seed still matches where an ignored word was replaced.  Seeds of the
benchmark and of all training texts are joined.  Around each hit the two
texts are laid over each other word by word, and the longest stretch of which
few enough words differ counts as a leak if it is long enough.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.tables import read, small_side, written

#: Word offsets that each mask compares; both masks span eight words.
MASKS = ((0, 1, 3, 6, 7), (0, 2, 3, 4, 7))
SPAN = 8
#: A differing word costs as much as four equal ones earn: a stretch that pays is at least 80 % equal.
MISMATCH_COST = 4


def words(text: str) -> Column:
    """Lower-case runs of letters and digits; none for a null text."""
    return F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def seeds(rows: DataFrame, key: str) -> DataFrame:
    """(key, at, seed): every mask's hash at every word position of ``words``."""
    offsets = sorted({o for mask in MASKS for o in mask})
    positions = F.greatest(F.size("words") - (SPAN - 1), F.lit(0))
    shifted = [F.slice("words", o + 1, positions).alias(f"w{o}") for o in offsets]
    placed = rows.select(key, F.posexplode(F.arrays_zip(*shifted)).alias("at", "w"))
    hashes = [F.xxhash64(F.lit(i), *[F.col(f"w.w{o}") for o in mask]) for i, mask in enumerate(MASKS)]
    return placed.select(key, "at", F.explode(F.array(*hashes)).alias("seed"))


def longest_stretch(same: Column) -> Column:
    """(start, end) of the longest stretch of a boolean array that pays, so with at least 80 % true values.

    A stretch pays if the running sum at its end is not below that at its
    start.  ``firsts`` holds, for each loss from 0 on, the first place where
    the running sum is that low.
    """
    start = F.struct(F.lit(0).alias("at"), F.lit(0).alias("sum"), F.array(F.lit(0)).alias("firsts"), F.lit(0).alias("start"), F.lit(0).alias("end"))

    def step(state: Column, equal: Column) -> Column:
        at, total = state["at"] + 1, state["sum"] + F.when(equal, 1).otherwise(-MISMATCH_COST)
        lower = -total - F.size(state["firsts"]) + 1
        begin = F.when(total >= 0, 0).when(lower > 0, at).otherwise(F.get(state["firsts"], -total))
        longer = at - begin > state["end"] - state["start"]
        return F.struct(
            at.alias("at"), total.alias("sum"),
            F.when(lower > 0, F.concat(state["firsts"], F.array_repeat(at, lower))).otherwise(state["firsts"]).alias("firsts"),
            F.when(longer, begin).otherwise(state["start"]).alias("start"), F.when(longer, at).otherwise(state["end"]).alias("end"),
        )

    return F.aggregate(same, start, step, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))


def leaks(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text",
    min_words: int = 13, broadcast_rows: int = 1_000_000,
) -> DataFrame:
    """One row for each text and benchmark item that share a passage: where it starts (in words), its length and equal words.

    A passage has ``min_words`` words or the whole of a shorter item, and at
    least 80 % of them are equal.  Case, punctuation and spacing don't count.
    Items under eight words are too short to be recognised.  Null and empty
    texts have no leaks; rows that repeat a key are examined one by one and
    their longest passage is returned.
    """
    items = benchmark.select(F.col(item_key).alias("item"), words(item_text).alias("words"))
    item_seeds = written(seeds(items, "item").select("item", F.col("at").alias("item_at"), "seed").distinct(), "benchmark-seeds")
    texts = docs.select(F.col(key).alias("id"), words(text).alias("words"))
    hits = seeds(texts, "id").join(small_side(item_seeds, broadcast_rows), "seed")
    shifts = hits.select("id", "item", (F.col("at") - F.col("item_at")).alias("shift")).distinct()
    found = written(shifts.groupBy("id", "item").agg(F.collect_set("shift").alias("shifts")), "seed-hits")

    laid = small_side(found, broadcast_rows).join(texts, "id").join(small_side(items.withColumnRenamed("words", "item_words"), broadcast_rows), "item")
    laid = laid.withColumn("shift", F.explode("shifts"))
    first, item_first = F.greatest("shift", F.lit(0)), F.greatest(-F.col("shift"), F.lit(0))
    length = F.greatest(F.least(F.size("words") - first, F.size("item_words") - item_first), F.lit(0))
    same = F.zip_with(F.slice("words", first + 1, length), F.slice("item_words", item_first + 1, length), lambda a, b: a == b)
    laid = laid.select("id", "item", first.alias("first"), F.size("item_words").alias("item_size"), same.alias("same"), longest_stretch(same).alias("best"))
    size = F.col("best.end") - F.col("best.start")
    laid = laid.withColumn("n_words", size).where(F.col("n_words") >= F.least(F.lit(min_words), F.col("item_size")))
    equal = F.size(F.filter(F.slice("same", F.col("best.start") + 1, F.col("n_words")), lambda x: x))
    passage = F.struct("n_words", equal.alias("n_equal"), (F.col("first") + F.col("best.start")).alias("start_word"))
    longest = laid.groupBy("id", "item").agg(F.max(passage).alias("p"))
    return longest.select(F.col("id").alias(key), F.col("item").alias(item_key), "p.start_word", "p.n_words", "p.n_equal")


def document_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Passages of ``benchmark`` in every text of ``documents``."""
    return leaks(read(spark, tables, "documents"), read(spark, tables, "benchmark"))
