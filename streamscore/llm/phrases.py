"""Phrases whose words occur together more often than apart.

The words of all texts are stored once as an occurrence relation, sorted by piece
(a stretch between punctuation marks) and position. Longer phrases grow one word
at a time: the relation of frequent phrases is joined with itself at adjacent
positions of a piece, the joined phrases are grouped and counted, and only the
frequent ones are joined again.

The relation lies in blocks, so that adjacent positions meet within a row. The
table is bucketed by block: the frequent phrases of a block come to it, and the
relation itself never moves. What is shuffled is a few packed numbers per phrase
and block: a phrase is named by the ids of the two shorter ones that it joins.
"""

from __future__ import annotations

import itertools
import math
import uuid
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamscore.llm.batches import changes, packed, slices, unpacked
from streamscore.session import run_folder
from streamscore.sources.tables import read_table, write_side_table

LONGEST, LEAST_COUNT = 4, 30  # words of a phrase, occurrences of a frequent one
CONTAINED_PERCENT = 80  # of a phrase's occurrences, within one longer phrase
TOP = 2000  # phrases reported per language
BLOCK_WORDS = 1_000_000  # of one block, about
BUCKET_WORDS = 500_000  # whose phrases a task counts at once, about
MIXER = np.uint64(0x9E3779B97F4A7C15)  # odd, spreads pairs of ids over buckets
UNKNOWN = "und"  # language of texts without one
PACKED = {"left": "<i8", "right": "<i8", "at": "<u4", "n": "<u4"}  # of a block's phrases

# Bytes of a text: A-Z in lower case, piece ends as BREAK (no UTF-8 text has that
# byte), tabs as spaces.
BREAK = b"\xff"
FOLD = bytes(c + 32 if 65 <= c <= 90 else 255 if c in b".,;:!?\n\v\f\r" else 32 if c == 9 else c
             for c in range(256))


def occurrence_blocks(batches: Iterator[pd.DataFrame], most: int) -> Iterator[pd.DataFrame]:
    """Blocks (block, lang, n, words, text) of rows (lang, text): ``text`` holds a number
    per position, 0 at the end of a piece, else a place in ``words``; n counts the
    positions of words. Once ``most`` words are held, those of the language with
    the most leave as a block, so that rarer ones gather to large blocks too."""
    task, number = TaskContext.get().partitionId() << 32, itertools.count()
    held: dict[str, tuple[dict[bytes, int], list[np.ndarray]]] = {}
    sizes: Counter[str] = Counter()

    def block(lang: str) -> pd.DataFrame:
        ids, parts = held.pop(lang)
        text = np.concatenate(parts)
        return pd.DataFrame([(task + next(number), lang, sizes.pop(lang),
                              [w.decode() for w in list(ids)[1:]], text.tobytes())],
                            columns=["block", "lang", "n", "words", "text"])

    total = 0
    for batch in slices(batches):
        for lang, text in zip(batch["lang"], batch["text"]):
            if lang not in held:
                ids = defaultdict()
                ids.default_factory = ids.__len__
                held[lang] = ids, [np.array([ids[BREAK]], "<u4")]
            ids, parts = held[lang]
            words = (text or "").encode().translate(FOLD).replace(BREAK, b" \xff ").split()
            parts.append(np.fromiter(map(ids.__getitem__, [*words, BREAK]), "<u4", len(words) + 1))
            count = np.count_nonzero(parts[-1])
            sizes[lang] += count
            total += count
            if total >= most:
                largest = max(sizes, key=sizes.get)
                total -= sizes[largest]
                yield block(largest)
    for lang in list(held):
        yield block(lang)


def joined(text: np.ndarray, length: int, words: int) -> np.ndarray:
    """A number per position for the ``length`` words that start there, equal
    for equal words. Places are numbered anew where 64 bits would not do."""
    found, largest = text, words + 1
    for step in range(1, length):
        if largest * (words + 1) >= 1 << 63:
            found = np.unique(found, return_inverse=True)[1]
            largest = len(found)
        found = found[:-1] * (words + 1) + text[step:]
        largest *= words + 1
    return found


def block_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(lang, word, block, at, n): each block's words, where they first stand and
    how often they occur."""
    for batch in batches:
        for row in batch.itertuples():
            text = np.frombuffer(row.text, "<u4")
            found, first, counts = np.unique(text, return_index=True, return_counts=True)
            yield pd.DataFrame({"lang": row.lang, "word": row.words, "block": row.block,
                                "at": first[found > 0], "n": counts[found > 0]})


def by_byte(values: bytes, size: int) -> bytes:
    """Packed numbers of ``size`` bytes with all first bytes first, then all second
    ones and so on: the bytes that hardly differ lie together and compress well."""
    return np.frombuffer(values, np.uint8).reshape(-1, size).T.tobytes()


def by_number(values: bytes, size: int) -> bytes:
    """What ``by_byte`` was given."""
    return np.frombuffer(values, np.uint8).reshape(size, -1).T.tobytes()


def longer_phrases(batches: Iterator[pd.DataFrame], length: int,
                   buckets: int) -> Iterator[pd.DataFrame]:
    """(bucket, block, left, right, at, n): each block's phrases of ``length`` words
    whose first and last ``length - 1`` words are frequent phrases, named by their
    ids; packed by byte, with the phrases of a bucket in one row."""
    for batch in batches:
        for row in batch.itertuples():
            text = np.frombuffer(row.text, "<u4").astype(np.int64)
            shorter = joined(text, length - 1, row.words)
            known = shorter[np.asarray(row.places)]
            order = np.argsort(known)
            place = order[np.minimum(np.searchsorted(known, shorter, sorter=order), len(order) - 1)]
            ids = np.where(known[place] == shorter, np.asarray(row.ids)[place], -1)
            at = np.flatnonzero((ids[:-1] >= 0) & (ids[1:] >= 0))
            _, first, counts = np.unique(joined(text, length, row.words)[at],
                                         return_index=True, return_counts=True)
            at = at[first]
            left, right = ids[at], ids[at + 1]
            mixed = (left.astype(np.uint64) * MIXER + right.astype(np.uint64)) * MIXER
            bucket = (mixed >> np.uint64(32)) % np.uint64(buckets)
            order = np.lexsort((right, left, bucket))
            rows = packed(row.block, bucket[order], left=left[order], right=right[order],
                          at=at[order].astype("<u4"), n=counts[order].astype("<u4"))
            for column, kind in PACKED.items():
                size = np.dtype(kind).itemsize
                rows[column] = [by_byte(values, size) for values in rows[column]]
            yield rows


def frequent_phrases(bucket: pd.DataFrame, least: int) -> pd.DataFrame:
    """What the blocks' phrases of one bucket come to: a row with the ids, parts and
    counts of those that occur ``least`` times, and a row per block that says where
    they first stand in it."""
    left, right, at, n = (
        unpacked((by_number(values, np.dtype(kind).itemsize) for values in bucket[column]), kind)
        for column, kind in PACKED.items())
    order = np.lexsort((right, left))
    new = changes(left[order], right[order])
    first = np.flatnonzero(new)
    a = np.add.reduceat(n[order], first, dtype=np.int64)
    phrase = np.empty(len(order), np.int64)
    phrase[order] = new.cumsum() - 1
    often = a >= least
    ids = (int(bucket["bucket"].iloc[0]) << 32) + np.arange(len(a))
    ends = bucket["at"].map(len).to_numpy().cumsum()[:-1] // 4
    none = np.empty(0, np.int64)
    one = order[first[often]]
    rows = [(None, none, ids[often], left[one], right[one], a[often])]
    for block, places, here in zip(bucket["block"], np.split(at, ends), np.split(phrase, ends)):
        kept = often[here]
        if kept.any():
            rows.append((block, places[kept].astype(np.int32), ids[here[kept]], none, none, none))
    return pd.DataFrame(rows, columns=["block", "places", "ids", "left", "right", "a"]).astype(
        {"block": "Int64"})


def frequent_words(found: DataFrame, least: int) -> DataFrame:
    """The rows of words that occur ``least`` times over all blocks of their language,
    with that number as ``a`` and an id per word."""
    word = Window.partitionBy("lang", "word")
    return (found.withColumn("a", F.sum("n").over(word)).where(F.col("a") >= least).drop("n")
            .withColumn("row", F.monotonically_increasing_id())
            .withColumn("id", F.min("row").over(word)).drop("row"))


def phrase_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                  longest: int = LONGEST, least: int = LEAST_COUNT) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, length, a) of all phrases of up to ``longest`` words that
    occur ``least`` times or more, and (lang, n) with the number of all words.

    Null texts count as empty, null languages as UNKNOWN; repeated rows count
    each time."""
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "phrases")
    rows = docs.select(F.coalesce(docs[lang_col].cast("string"), F.lit(UNKNOWN)).alias("lang"),
                       docs[text_col].alias("text"))
    table = f"occurrences_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (rows.mapInPandas(lambda batches: occurrence_blocks(batches, BLOCK_WORDS),
                      "block long, lang string, n long, words array<string>, text binary")
     .write.bucketBy(buckets, "block").option("path", f"{folder}/occurrences")
     .option("compression", "zstd").saveAsTable(table))
    occurrences = spark.table(table)
    totals = write_side_table(
        occurrences.groupBy("lang").agg(F.sum("n").alias("n")), f"{folder}/totals")
    buckets = math.ceil((totals.agg(F.sum("n")).first()[0] or 0) / BUCKET_WORDS) or 1
    words = occurrences.select("block", "lang", "words", "text").mapInPandas(
        block_words, "lang string, word string, block long, at int, n long")
    held = write_side_table(frequent_words(words, least), f"{folder}/1")
    counts = [write_side_table(held.groupBy("id").agg(
        F.first("lang").alias("lang"), F.first("word").alias("phrase"), F.first("a").alias("a"),
        F.lit(1).alias("length")), f"{folder}/1-counts")]
    places = held.groupBy("block").agg(F.collect_list("at").alias("places"),
                                       F.collect_list("id").alias("ids"))
    texts = occurrences.select("block", F.size("words").alias("words"), "text")
    for length in range(2, longest + 1):
        found = texts.join(places.hint("shuffle_merge"), "block").mapInPandas(
            lambda batches, length=length: longer_phrases(batches, length, buckets),
            "bucket long, block long, left binary, right binary, at binary, n binary")
        held = write_side_table(found.groupBy("bucket").applyInPandas(
            lambda bucket: frequent_phrases(bucket, least),
            "block long, places array<int>, ids array<long>, left array<long>, "
            "right array<long>, a array<long>"), f"{folder}/{length}")
        places = held.where("block is not null").groupBy("block").agg(
            *(F.flatten(F.collect_list(c)).alias(c) for c in ("places", "ids")))
        left = counts[-1].select(F.col("id").alias("left"), "lang", "phrase")
        right = counts[-1].select(F.col("id").alias("right"),
                                  F.substring_index("phrase", " ", -1).alias("last"))
        one = held.where("block is null").select(F.inline(F.arrays_zip(
            F.col("ids").alias("id"), "left", "right", "a")))
        counts.append(write_side_table(one.join(left, "left").join(right, "right").select(
            one[0].alias("id"), "lang", F.concat_ws(" ", "phrase", "last").alias("phrase"), "a",
            F.lit(length).alias("length")), f"{folder}/{length}-counts"))
    spark.sql(f"DROP TABLE {table}")
    return reduce(DataFrame.unionByName, counts).drop("id"), totals


def part(start: Column, length: Column) -> Column:
    """``length`` words of the phrase in column ``words``, from ``start`` on."""
    return F.array_join(F.slice("words", start, length), " ")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                 longest: int = LONGEST, least: int = LEAST_COUNT,
                 top: int = TOP) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score) of each language's ``top`` phrases.

    A phrase of two words or more is cut in two where its score, 2,000,000 times
    its occurrences ``a`` over the sum of its parts' (``l`` and ``r``), is lowest.
    A phrase that a longer one contains in CONTAINED_PERCENT of its occurrences
    is left out. Ties go to the more frequent phrase, then by its bytes."""
    counts, totals = phrase_counts(docs, text_col, lang_col, longest, least)
    phrases = counts.where("length > 1").withColumn("words", F.split("phrase", " "))
    cuts = phrases.select("lang", "phrase", "a", "length", "words", F.explode(
        F.sequence(F.lit(1), F.col("length") - 1)).alias("cut")).select(
            "lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("left"),
            part(F.col("cut") + 1, F.col("length") - F.col("cut")).alias("right"))
    left = counts.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r"))
    score = F.expr("(2000000BD * a) div cast(l + r as decimal(20, 0))")
    scored = (cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"])
              .groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.min(F.struct(
                  score.alias("score"), "cut", "l", "r")).alias("cut")))
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("length") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("length") - size + 1), lambda start: part(start, size))))
    held = (phrases.where("length > 2").select("lang", "a", F.explode(inner).alias("phrase"))
            .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = scored.join(held, ["lang", "phrase"], "left").where(
        (F.coalesce("longer", F.lit(0)) * 100 < F.col("a") * CONTAINED_PERCENT)).select(
            "lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    # First the best of each share of a language, so that no task ranks all of it.
    shares = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    share = F.pmod(F.xxhash64("phrase"), F.lit(shares))
    best = kept.withColumn("place", F.row_number().over(
        Window.partitionBy("lang", share).orderBy(*order))).where(F.col("place") <= top)
    return (best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
            .where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language over all documents."""
    return collocations(read_table(spark, folder, "documents"))
