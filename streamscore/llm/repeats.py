"""Repeated byte passages, found with suffix arrays and cut from all but their
first document.

A window is a run of ``length`` bytes; it is repeated when an earlier document
holds it too. Equal windows have the same smallest hash among the short strings
inside them, their anchor. So each text is cut into runs of windows with one
anchor, and only runs whose anchor other documents share go on. A run that an
earlier document holds as a whole is settled. Of the others, the strings of runs
with equal anchors meet in one task, which sorts all their suffixes; equal
windows are then neighbours.

Texts are stored once, in blocks, in a table bucketed by block, and stay there.
What moves is short: packed hashes, in one row per block and bucket of hashes,
the replies to them, and strings that differ around a shared anchor.

Suffixes are sorted in linear time by groups: all suffixes with the same longest
Lyndon prefix form a group. Taken in descending order, a final group extends the
prefixes of the suffixes that its members' pointers to the previous smaller
suffix lead to. An ascending pass then puts each group in order.
"""

from __future__ import annotations

import hashlib
import itertools
import math
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamscore.llm.batches import changes, packed, unpacked
from streamscore.session import run_folder
from streamscore.sources.tables import read_table, write_side_table

ANCHOR = 24  # bytes of the strings inside a window that are hashed
RUN_WINDOWS = 1000  # windows of one run, at most
BLOCK_BYTES = 2_097_152  # text of one block, about
BUCKET_BYTES = 33_554_432  # text whose hashes a task compares at once, about
STRING_BYTES = 1_048_576  # strings that a task gets at once, about
SORTED_BYTES = 16_384  # text in one suffix array, about: it stays in the processor's cache
CROWD = 100_000  # blocks that hold an anchor whose runs are compared as a whole, at most
LAST = 2**63 - 1  # stands for a missing id: later than all others
BASE = 0x9E3779B97F4A7C15  # odd, of the rolling hash
OPEN = -2  # no smaller suffix known yet


def suffix_array(text: bytes) -> np.ndarray:
    """The start positions of all suffixes of ``text`` in ascending order."""
    size = len(text)
    group = [*(byte + 1 for byte in text), 0]  # the end of the text is smallest
    members: list[list[int]] = [[] for _ in range(257)]
    for i, g in enumerate(group):
        members[g].append(i)
    below, above = list(range(-1, 256)), list(range(1, 258))
    smaller = [OPEN] * (size + 2)  # its last slot stands for the place before the text

    g, descending = 256, []
    while g >= 0:
        here = members[g] = sorted(i for i in members[g] if group[i] == g)
        descending.append(g)
        extended = []
        for i in here:
            p = i - 1
            while smaller[p] != OPEN:
                p = smaller[p]
            smaller[i] = p
            if p >= 0:
                extended.append(p)
        # Each turn appends this group's prefix once to the suffixes that it
        # follows. They leave for a new group directly above their old one.
        while extended:
            made: dict[int, int] = {}
            turn, extended, last = extended, [], -1
            for p in turn:
                if p == last:  # followed by the prefix more than once
                    extended.append(p)
                    continue
                last, old = p, group[p]
                if old not in made:
                    made[old] = new = len(members)
                    members.append([])
                    up = above[old]
                    below.append(old)
                    above.append(up)
                    above[old] = below[up] = new
                group[p] = made[old]
                members[group[p]].append(p)
        g = below[g]

    free, at = [0] * len(members), 0
    for g in reversed(descending):
        free[g] = at
        at += len(members[g])
    order = [size] * (size + 1)
    for rank in range(size + 1):
        i = order[rank]
        stop, p = smaller[i], i - 1
        while p != stop:  # those whose next smaller suffix is i
            g = group[p]
            order[free[g]] = p
            free[g] += 1
            p = smaller[p]
    return np.array(order[1:], np.int64)


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def rolling_hashes(data: bytes, width: int) -> np.ndarray:
    """A hash of each string of ``width`` bytes in ``data``, which has as many or more."""
    powers = np.full(len(data), BASE, np.uint64).cumprod()
    inverse = np.full(len(data) - width + 1, pow(BASE, -1, 2**64), np.uint64).cumprod()
    sums = np.r_[np.uint64(0), (powers * (np.frombuffer(data, np.uint8) + np.uint64(1))).cumsum()]
    hashes = (sums[width:] - sums[:-width]) * inverse
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(BASE)
    return hashes ^ (hashes >> np.uint64(29))


def anchors(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of windows and anchor of each run of ``data``."""
    if len(data) < length:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    width = min(ANCHOR, length)
    least = sliding_least(rolling_hashes(data, width), length - width + 1)
    starts = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    return starts, np.diff(starts, append=len(least)), least[starts]


def names(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Hashes rearranged so that the upper half is one of ``buckets`` numbers."""
    half = np.uint64(32)
    return (hashes & np.uint64(2**32 - 1)) % np.uint64(buckets) << half | hashes >> half


def by_bucket(block: int, name: np.ndarray, **columns: np.ndarray) -> pd.DataFrame:
    """Sorted names, and what belongs to them, packed by bucket."""
    return packed(block, name >> np.uint64(32), name=name.astype("<u4"), **columns)


def text_blocks(batches: Iterator[pd.DataFrame], most: int) -> Iterator[pd.DataFrame]:
    """Rows (id, known, text) as blocks (block, size, ids, known, texts), each full
    once its texts have ``most`` characters."""
    task, number = TaskContext.get().partitionId() << 32, itertools.count()
    held, size = [], 0

    def block() -> pd.DataFrame:
        return pd.DataFrame([(task + next(number), size, *map(list, zip(*held)))],
                            columns=["block", "size", "ids", "known", "texts"])

    for batch in batches:
        for row in batch.itertuples(index=False):
            held.append(row)
            size += len(row.text)
            if size >= most:
                yield block()
                held, size = [], 0
    if held:
        yield block()


def block_runs(texts: Iterable[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Text, start, number of windows and anchor of each run in a block's texts."""
    found = [anchors(text, length) for text in texts]
    return (np.repeat(np.arange(len(found)), [len(starts) for starts, _, _ in found]),
            *map(np.concatenate, zip(*found)))


def held_anchors(blocks: DataFrame, length: int, buckets: int) -> DataFrame:
    """(bucket, block, name): the anchors of each block, twice if several of its
    texts have them."""
    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, texts in zip(batch["block"], batch["texts"]):
                text, _, _, anchor = block_runs((t.encode() for t in texts), length)
                name = names(anchor, buckets)
                order = np.argsort(name, kind="stable")
                name, text = name[order], text[order]
                first = np.flatnonzero(changes(name))
                last = np.append(first[1:], len(name))[:len(first)] - 1
                yield by_bucket(block, np.repeat(name[first], 1 + (text[first] != text[last])))

    return blocks.select("block", "texts").mapInPandas(
        found, "bucket long, block long, name binary")


def shared_anchors(bucket: pd.DataFrame, crowd: int) -> pd.DataFrame:
    """(block, shared, crowded): which anchors of a block other texts have too, and
    which of them are in over ``crowd`` blocks, too many to compare their runs as a whole."""
    name = unpacked(bucket["name"], "<u4")
    _, place, counts = np.unique(name, return_inverse=True, return_counts=True)
    counts = counts[place]
    name = name | np.uint64(bucket["bucket"].iloc[0]) << np.uint64(32)
    ends = bucket["name"].map(len).to_numpy().cumsum()[:-1] // 4
    parts = list(zip(np.split(name, ends), np.split(counts, ends)))
    return pd.DataFrame({"block": bucket["block"].to_numpy(),
                         "shared": [part[n > 1].tobytes() for part, n in parts],
                         "crowded": [part[n > crowd].tobytes() for part, n in parts]})


def shared_runs(row: tuple, texts: list[bytes], length: int, buckets: int) -> pd.DataFrame:
    """(text, start, windows, name, piece, id) of a block's runs with shared anchors,
    sorted by name, piece and id; piece is a hash of the run's bytes. Where an
    anchor is crowded, each window is a run of its own, named by both hashes."""
    text, start, windows, anchor = block_runs(texts, length)
    name = names(anchor, buckets)
    some = np.isin(name, unpacked(row.shared, "<u8"))
    text, start, windows, name = text[some], start[some], windows[some], name[some]
    crowded = np.isin(name, unpacked(row.crowded, "<u8"))
    most = np.where(crowded, 1, RUN_WINDOWS)
    parts = -(-windows // most)
    part = np.arange(parts.sum()) - np.repeat(parts.cumsum() - parts, parts)
    text, start, windows, name, crowded, most = (
        np.repeat(column, parts) for column in (text, start, windows, name, crowded, most))
    start, windows = start + part * most, np.minimum(windows - part * most, most)
    piece = np.fromiter((xxhash.xxh3_64_intdigest(texts[t][s:s + n]) for t, s, n in zip(
        text.tolist(), start.tolist(), (windows + length - 1).tolist())), np.uint64, len(text))
    name = np.where(crowded, names(piece ^ name * np.uint64(BASE), buckets), name)
    return pd.DataFrame({"text": text, "start": start, "windows": windows, "name": name,
                         "piece": piece, "id": np.asarray(row.ids, np.int64)[text]}).sort_values(
                             ["name", "piece", "id"], ignore_index=True)


def held_pieces(blocks: DataFrame, length: int, buckets: int) -> DataFrame:
    """(bucket, block, name, piece, id): the different pieces of each block's shared
    runs, with the smallest id that has them."""
    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                runs = shared_runs(row, [t.encode() for t in row.texts], length, buckets)
                name, piece, ids = (runs[c].to_numpy() for c in ("name", "piece", "id"))
                first = changes(name, piece)
                yield by_bucket(row.block, name[first], piece=piece[first], id=ids[first])

    return blocks.mapInPandas(
        found, "bucket long, block long, name binary, piece binary, id binary")


def first_ids(bucket: pd.DataFrame) -> pd.DataFrame:
    """(bucket, block, least, mixed): for each piece of a block the smallest id that
    has it anywhere, and whether its anchor stands in different pieces."""
    name, piece, ids = (unpacked(bucket[c], kind) for c, kind in (
        ("name", "<u4"), ("piece", "<u8"), ("id", "<i8")))
    order = np.lexsort((ids, piece, name))
    name, piece, ids = name[order], piece[order], ids[order]
    first, anchor = changes(name, piece), changes(name)
    pieces = np.add.reduceat(first, np.flatnonzero(anchor), dtype=np.int64)
    least, mixed = np.empty_like(ids), np.empty(len(ids), bool)
    least[order] = ids[first][first.cumsum() - 1]
    mixed[order] = (pieces > 1)[anchor.cumsum() - 1]
    ends = bucket["name"].map(len).to_numpy().cumsum()[:-1] // 4
    return pd.DataFrame({"bucket": bucket["bucket"].to_numpy(), "block": bucket["block"].to_numpy(),
                         "least": [part.tobytes() for part in np.split(least, ends)],
                         "mixed": [part.tobytes() for part in np.split(mixed, ends)]})


def settled_runs(blocks: DataFrame, length: int, buckets: int) -> DataFrame:
    """(block, text, id, start, end, name, string): the spans of a block's texts that
    earlier documents hold as whole runs, without name and string; and the runs
    of which they may hold a part."""
    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                texts = [t.encode() for t in row.texts]
                runs = shared_runs(row, texts, length, buckets)
                place = changes(runs["name"].to_numpy(), runs["piece"].to_numpy()).cumsum() - 1
                least = unpacked((reply["least"] for reply in row.replies), "<i8")[place]
                mixed = unpacked((reply["mixed"] for reply in row.replies), "?")[place]
                runs["block"], runs["end"] = row.block, runs["start"] + runs["windows"] + length - 1
                whole = runs[least < runs["id"]].sort_values(["text", "start"])
                apart = changes(whole["text"].to_numpy())
                apart[1:] |= whole["start"].to_numpy()[1:] > whole["end"].to_numpy()[:-1]
                spans = whole.groupby(apart.cumsum()).agg({
                    "block": "first", "text": "first", "id": "first", "start": "first",
                    "end": "last"}).assign(name=None, string=None)
                part = runs[mixed & (least == runs["id"])]
                part = part.assign(name=part["name"].astype(np.int64), string=[
                    texts[t][s:e] for t, s, e in zip(part["text"], part["start"], part["end"])])
                for some in (spans, part):
                    yield some[["block", "text", "id", "start", "end", "name", "string"]]

    return blocks.mapInPandas(found, "block long, text int, id long, start int, end int, "
                                     "name long, string binary")


def repeated_strings(runs: pd.DataFrame, length: int) -> pd.DataFrame:
    """``runs`` cut down to the part between the first and the last window whose hash
    occurs more than once, so that fewer suffixes have to be sorted."""
    sizes = runs["string"].map(len).to_numpy()
    ends, text = sizes.cumsum(), b"".join(runs["string"])
    owner = np.repeat(np.arange(len(runs)), sizes)
    at = np.flatnonzero(np.arange(length, len(text) + 1) <= ends[owner[:len(text) - length + 1]])
    _, place, counts = np.unique(rolling_hashes(text, length)[at], return_inverse=True,
                                 return_counts=True)
    at = at[counts[place] > 1]
    first = np.flatnonzero(changes(owner[at]))
    last = np.append(first[1:], len(at))[:len(first)] - 1
    kept = owner[at[first]]
    return runs.iloc[kept].assign(
        start=runs["start"].to_numpy()[kept] + at[first] - (ends - sizes)[kept],
        string=[text[a:b + length] for a, b in zip(at[first], at[last])])


def sorted_windows(runs: pd.DataFrame, length: int) -> pd.DataFrame:
    """(block, text, start, end): the spans of ``runs`` whose windows a run with a
    smaller id holds too. All strings of an anchor must be in ``runs``."""
    sizes = runs["string"].map(len).to_numpy()
    ends, text = sizes.cumsum(), b"".join(runs["string"])
    owner = np.repeat(np.arange(len(runs)), sizes)
    order = suffix_array(text)
    order = order[order + length <= ends[owner[order]]]
    windows = np.lib.stride_tricks.sliding_window_view(np.frombuffer(text, np.uint8), length)[order]
    same = np.flatnonzero(np.r_[True, (windows[1:] != windows[:-1]).any(axis=1)])
    ids = runs["id"].to_numpy()[owner[order]]
    least = np.repeat(np.minimum.reduceat(ids, same), np.diff(same, append=len(order)))
    repeated = np.zeros(len(text), bool)
    repeated[order] = least < ids
    cuts = np.flatnonzero(changes(owner, repeated))
    stops = np.append(cuts[1:], len(text))
    starts, stops = cuts[repeated[cuts]], stops[repeated[cuts]]
    run = owner[starts]
    offset = runs["start"].to_numpy()[run] - (ends - sizes)[run]
    return pd.DataFrame({"block": runs["block"].to_numpy()[run],
                         "text": runs["text"].to_numpy()[run],
                         "start": starts + offset, "end": stops + offset + length - 1})


def partly_held(runs: DataFrame, length: int) -> DataFrame:
    """(block, text, start, end): the spans that sorting the strings of ``runs`` finds."""
    def held(bucket: pd.DataFrame) -> pd.DataFrame:
        bucket = repeated_strings(bucket.sort_values("name"), length)
        before = bucket["string"].map(len).cumsum().groupby(bucket["name"]).transform("min")
        found = [sorted_windows(part, length) for _, part in bucket.groupby(before // SORTED_BYTES)]
        return pd.concat(found or [pd.DataFrame(columns=["block", "text", "start", "end"])])

    size = runs.agg(F.sum(F.length("string"))).first()[0] or 0
    bucket = F.pmod(F.xxhash64("name"), F.lit(math.ceil(size / STRING_BYTES) or 1))
    return runs.groupBy(bucket).applyInPandas(held, "block long, text int, start int, end int")


def without_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[bytes, int]:
    """``data`` without the given spans, and how many unbroken runs they form."""
    change = np.zeros(len(data) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    gone = change.cumsum()[:-1] > 0
    return (np.frombuffer(data, np.uint8)[~gone].tobytes(),
            int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    length: int = 50) -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept binary, kept_sha256) per row:
    its text in UTF-8 without every byte that lies in a string of ``length``
    bytes which a document with a smaller id holds too.

    Overlapping strings count, and all are judged on the texts as given; n_spans
    counts the unbroken runs removed. Null texts are empty. Rows with a null id
    come after all others and don't count as earlier than each other. So do
    rows with equal ids. No other column is read; ids are whole numbers."""
    spark, work = docs.sparkSession, run_folder(docs.sparkSession, "repeats")
    table = f"texts_{uuid.uuid4().hex}"
    (docs.select(F.coalesce(docs[id_col].cast("long"), F.lit(LAST)).alias("id"),
                 docs[id_col].isNotNull().alias("known"),
                 F.coalesce(docs[text_col], F.lit("")).alias("text"))
     .mapInPandas(lambda batches: text_blocks(batches, BLOCK_BYTES),
                  "block long, size long, ids array<long>, known array<boolean>, "
                  "texts array<string>")
     .write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "block")
     .option("path", f"{work}/texts").option("compression", "zstd").saveAsTable(table))
    blocks = spark.table(table)
    buckets = math.ceil((blocks.agg(F.sum("size")).first()[0] or 0) / BUCKET_BYTES) or 1

    shared = write_side_table(
        held_anchors(blocks, length, buckets).groupBy("bucket").applyInPandas(
            lambda bucket: shared_anchors(bucket, CROWD),
            "block long, shared binary, crowded binary")
        .groupBy("block").agg(F.collect_list("shared").alias("shared"),
                              F.collect_list("crowded").alias("crowded")), f"{work}/shared")
    asked = blocks.select("block", "ids", "texts").join(shared.hint("shuffle_merge"), "block")
    replies = held_pieces(asked, length, buckets).groupBy("bucket").applyInPandas(
        first_ids, "bucket long, block long, least binary, mixed binary").groupBy("block").agg(
            F.array_sort(F.collect_list(F.struct("bucket", "least", "mixed"))).alias("replies"))
    settled = write_side_table(settled_runs(
        asked.join(replies.hint("shuffle_merge"), "block"), length, buckets), f"{work}/settled")
    span = ["block", "text", "start", "end"]
    spans = write_side_table(
        settled.where("string is null").select(*span).union(
            partly_held(settled.where("string is not null"), length))
        .groupBy("block").agg(*(F.collect_list(F.struct(*span[1:])[c]).alias(c) for c in span[1:])),
        f"{work}/spans")

    def kept(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                text, start, end = (
                    [] if spans is None else spans for spans in (row.text, row.start, row.end))
                order = np.argsort(text, kind="stable")
                cuts = np.searchsorted(np.asarray(text)[order], np.arange(1, len(row.texts)))
                parts = (np.split(np.asarray(c, np.int64)[order], cuts) for c in (start, end))
                out = []
                for doc, known, string, starts, ends in zip(row.ids, row.known, row.texts, *parts):
                    data = string.encode()
                    left, count = without_spans(data, starts, ends)
                    out.append((doc, known, len(data), len(data) - len(left), count, left,
                                hashlib.sha256(left).hexdigest()))
                yield pd.DataFrame(out, columns=["id", "known", "n_bytes", "n_removed", "n_spans",
                                                 "kept", "kept_sha256"])

    result = blocks.join(spans.hint("shuffle_merge"), "block", "left").mapInPandas(
        kept, "id long, known boolean, n_bytes long, n_removed long, n_spans long, kept binary, "
              "kept_sha256 string")
    spark.sql(f"DROP TABLE {table}")  # its files stay, for the result to read
    return result.select(F.when(F.col("known"), F.col("id")).cast(
        docs.schema[id_col].dataType).alias(id_col), "n_bytes", "n_removed", "n_spans", "kept",
        "kept_sha256")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages of 50 bytes or more
    that earlier documents hold."""
    return without_repeats(read_table(spark, folder, "documents")).drop("kept")
