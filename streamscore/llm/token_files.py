"""Token ids of documents in compact binary files.

Ids are replaced by their frequency ranks, so the common ones need one byte. The
bytes of a rank (1 to 4, low byte first) lie apart from their number: a control
byte holds the sizes of four ranks, two bits each, low bits first. A reader looks
the sizes of a control byte up in a table, so numpy decodes a block at once.

A file is a row of blocks, each followed by a line feed. A block is a HEADER, the
document ids (int64), their numbers of ids (int64), the control bytes and the rank
bytes, all little-endian. Documents are in ascending order over all files, those
with a null id first; a header says how many of its block have one. The folder
``ranks`` beside the files holds the ids by falling frequency (uint32).
"""

from __future__ import annotations

import math
import os
import re
import struct
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from streamscore.llm.batches import slices
from streamscore.session import run_folder
from streamscore.sources.tables import read_table, write_side_table

END_ID = 1  # closes every document
# Ids per file and per block, about. A reader holds whole files, several copies of each.
FILE_IDS, BLOCK_IDS = 1 << 22, 1 << 20
HEADER = "<4sQQQQ"  # MAGIC, documents, null ids among them, ids, rank bytes
MAGIC = b"IDS1"
REMEMBERED = 500_000  # words whose ids a task remembers
TAIL = ",.;:!?%$*#\")"  # may follow a word without changing its ids

SIZES = np.array([[(c >> shift & 3) + 1 for shift in (0, 2, 4, 6)] for c in range(256)], np.int64)
MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)


def packed(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and rank bytes of an array of ranks."""
    extra = ((ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF))
    fours = np.zeros((len(ranks) + 3) // 4 * 4, np.uint8)
    fours[:len(ranks)] = extra
    fours = fours.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)
    used = np.arange(4) <= extra[:, None]
    return (np.bitwise_or.reduce(fours, axis=1).tobytes(),
            ranks.astype("<u4").view(np.uint8).reshape(-1, 4)[used].tobytes())


def unpacked(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` ranks of control bytes and rank bytes."""
    sizes = SIZES[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    windows = np.ndarray(len(data), "<u4", buffer=data + b"\0\0\0", strides=(1,))
    return windows[np.cumsum(sizes) - sizes] & MASKS[sizes]


class WordIds(dict):
    """Ids of words, which are stretches of text without spaces.

    The vocabulary drops white space before it merges, so a text's ids are those
    of its words. A word of letters goes to the merge model alone."""

    def __init__(self, vocabulary: str, kind: str):
        super().__init__()
        self.tokenizer, self.kind = Tokenizer.from_str(vocabulary), kind
        self.model = self.tokenizer.model
        # How the vocabulary writes bytes: printable ones as themselves, the
        # others as the characters from 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = iter(range(256, 512))
        self.letters = {b: b if b in shown else next(hidden) for b in range(256)}

    def __missing__(self, word: str) -> bytes:
        if word.isalpha() and (word.isascii() or max(word) < "Ā"):
            text = word.lower()
            if not word.isascii():
                text = text.encode().decode("latin-1").translate(self.letters)
            found = np.array([t.id for t in self.model.tokenize(text)], self.kind).tobytes()
        elif (core := word.rstrip(TAIL)) != word and core.lower()[-1:].isalpha():
            found = self[core] + self[word[len(core):]]
        else:
            found = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids,
                             self.kind).tobytes()
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = found
        return found

    def of(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def encoded(docs: DataFrame, vocabulary: str, end_id: int, kind: str, id_col: str,
            text_col: str) -> DataFrame:
    """(id, ids binary) per row: the text's ids and ``end_id`` as ``kind``."""
    end = np.array([end_id], kind).tobytes()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordIds(vocabulary, kind)
        for batch in slices(batches):
            yield batch[["id"]].assign(ids=[words.of(text or "") + end for text in batch["text"]])

    rows = docs.select(docs[id_col].cast("long").cast("string").alias("id"),
                       docs[text_col].alias("text"))
    return rows.mapInPandas(encode, "id string, ids binary").withColumn("id", F.col("id").cast(
        "long"))


def id_counts(rows: DataFrame, kind: str, size: int) -> DataFrame:
    """(token, n) over all ids of ``rows``."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size, np.int64)
        for batch in slices(batches):
            total += np.bincount(np.frombuffer(b"".join(batch["ids"]), kind), minlength=size)
        yield pd.DataFrame({"token": np.flatnonzero(total), "n": total[total > 0]})

    return rows.select("ids").mapInPandas(count, "token long, n long").groupBy("token").agg(
        F.sum("n").alias("n"))


def write_token_files(docs: DataFrame, path: str, vocabulary_file: str, end_id: int = END_ID,
                      id_col: str = "doc_id", text_col: str = "text",
                      file_ids: int = FILE_IDS) -> None:
    """Write the ids of every whole text, closed by ``end_id``, under ``path``.

    ``vocabulary_file`` is a tokenizers file whose vocabulary drops white space;
    no special ids are added. A null text counts as empty. Repeated rows are
    written each; rows of one id are ordered by their ids."""
    vocabulary = Path(vocabulary_file).read_text(encoding="utf-8")
    size = max(Tokenizer.from_str(vocabulary).get_vocab_size(), end_id + 1)
    kind = "<u2" if size <= 1 << 16 else "<u4"
    rows = write_side_table(encoded(docs, vocabulary, end_id, kind, id_col, text_col), f"{path}-ids")
    # At most one row per id of the vocabulary.
    counts = id_counts(rows, kind, size).orderBy(F.desc("n"), "token").toPandas()
    ranks = np.zeros(size, np.uint32)
    ranks[counts["token"]] = np.arange(len(counts))

    def block(ids: list, parts: list[bytes]) -> bytes:
        control, data = packed(ranks[np.frombuffer(b"".join(parts), kind)])
        lengths = np.array([len(part) // np.dtype(kind).itemsize for part in parts], "<i8")
        numbers = [0 if i is None else int(i) for i in ids]
        return b"".join((struct.pack(HEADER, MAGIC, len(ids), ids.count(None), lengths.sum(), len(data)),
                         np.array(numbers, "<i8").tobytes(), lengths.tobytes(), control, data))

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, parts, held = [], [], 0
        for batch in slices(batches):
            for number, part in zip(batch["id"], batch["ids"]):
                ids.append(number)
                parts.append(part)
                held += len(part)
                if held >= BLOCK_IDS * np.dtype(kind).itemsize:
                    yield pd.DataFrame({"block": [block(ids, parts)]})
                    ids, parts, held = [], [], 0
        if ids:
            yield pd.DataFrame({"block": [block(ids, parts)]})

    files = max(1, math.ceil(int(counts["n"].sum()) / file_ids))
    ordered = rows.repartitionByRange(files, "id", F.xxhash64("ids")).sortWithinPartitions("id", "ids")
    (ordered.select(F.col("id").cast("string"), "ids").mapInPandas(blocks, "block binary")
     .select(F.col("block").cast("string")).write.option("lineSep", "\n").text(f"{path}/files"))
    table = counts["token"].to_numpy().astype("<u4").tobytes()
    docs.sparkSession.createDataFrame([(bytearray(table),)], "ranks binary").coalesce(1).select(
        F.col("ranks").cast("string")).write.option("lineSep", "\n").text(f"{path}/ranks")


def stored_blocks(content: bytes) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, int, int]]:
    """(null ids, ids, document ids, lengths, place of the control bytes, rank
    bytes) of each block of a file; an error if the file is damaged."""
    at = 0
    while at < len(content):
        magic, documents, nulls, count, size = struct.unpack_from(HEADER, content, at)
        start = at + struct.calcsize(HEADER)
        control = start + 16 * documents
        at = control + (count + 3) // 4 + size + 1
        if magic != MAGIC or content[at - 1:at] != b"\n":
            raise ValueError("a block of token ids is damaged")
        numbers = np.frombuffer(content, "<i8", 2 * documents, start)
        yield nulls, count, numbers[:documents], numbers[documents:], control, size


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(id, start, ids binary) per document of the files under ``path``: its ids
    as little-endian uint32, and how many ids lie before it."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(
        f"{path}/files").select("path", "content")
    table = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(
        f"{path}/ranks").select("content").first()["content"]
    tokens = np.frombuffer(table, "<u4", len(table) // 4)

    def sizes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"path": batch["path"], "ids": [
                sum(block[1] for block in stored_blocks(content)) for content in batch["content"]]})

    # One row per file. Files are numbered in the order of their documents.
    found = files.mapInPandas(sizes, "path string, ids long").toPandas()
    found = found.iloc[found["path"].map(lambda p: int(re.search(r"part-(\d+)[^/]*$", p)[1])).argsort()]
    starts = dict(zip(found["path"], found["ids"].cumsum() - found["ids"]))

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"]):
                before = int(starts[name])
                for nulls, count, numbers, lengths, control, size in stored_blocks(content):
                    data = control + (count + 3) // 4
                    ids = tokens[unpacked(content[control:data], content[data:data + size], count)]
                    flat, ends = ids.tobytes(), np.cumsum(lengths)
                    known = pd.array(numbers, "Int64")
                    known[:nulls] = pd.NA
                    yield pd.DataFrame({"id": known, "start": before + ends - lengths, "ids": [
                        flat[4 * (end - length):4 * end] for end, length in zip(
                            ends.tolist(), lengths.tolist())]})
                    before += count

    return files.mapInPandas(decode, "id long, start long, ids binary")


def stored_token_ids(spark: SparkSession, folder: str,
                     vocabulary_file: str | None = None) -> DataFrame:
    """Where each document's ids lie in the token files of all documents, and a
    checksum of them. The vocabulary defaults to the 49k words in TOKENIZER_DIR."""
    vocabulary_file = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"],
                                                      "word_bpe_49k.json")
    path = run_folder(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), path, vocabulary_file)
    return read_token_files(spark, path).select(
        F.col("id").alias("doc_id"), "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
