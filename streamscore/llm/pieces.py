"""SentencePiece encoding and decoding with a merge-type (BPE) vocabulary.

Merging pieces by rank gives one result per text, and that result can be
recognised locally: a sequence of pieces is the merged one exactly when every
two adjacent pieces stay apart if their joined text is merged alone. So a word
is encoded left to right. An Aho-Corasick automaton proposes the longest piece
at each position, the adjacent pair is checked by merging it again (remembered
per pair), and a refused piece gives way to its next shorter prefix. Positions
from which no encoding continues are marked in a bit field, so no dead end is
entered twice and the work stays linear in the text.

No piece has a space inside, and characters outside the vocabulary become byte
pieces that never merge, so texts are cut at both and the codes of words are
remembered per task in a table of bounded size.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from pathlib import Path

import ahocorasick
import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamscore.llm.batches import slices
from streamscore.sources.tables import read_table

SPACE = "▁"  # how the vocabulary writes a space
SPACE_RUN = re.compile(" +")
# Words and pairs remembered per task, and the longest word worth remembering.
REMEMBERED, LONGEST_WORD = 600_000, 64


class PieceCodec:
    """Encodes and decodes texts with the vocabulary of a model file's bytes.

    Covers models that merge by score, fall back to bytes, prefix a space and
    leave texts otherwise unchanged."""

    def __init__(self, model: bytes):
        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.begin, self.end = source.bos_id(), source.eos_id()
        self.bytes = [0] * 256
        self.surface: list[bytes] = []
        self.score: dict[str, float] = {}
        self.ids: dict[str, int] = {}
        for i in range(source.get_piece_size()):
            piece = source.id_to_piece(i)
            if source.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
                self.surface.append(bytes([int(piece[3:5], 16)]))
            elif source.is_control(i) or source.is_unknown(i):
                self.surface.append(b"")
            else:
                self.surface.append(piece.replace(SPACE, " ").encode())
                self.ids[piece], self.score[piece] = i, source.get_score(i)
        letters = re.escape("".join(p for p in self.ids if len(p) == 1))
        self.stretches = re.compile(f"([{letters}]+)|([^{letters}]+)")
        # A piece that merging its own text does not give can never be used.
        self.usable = {p for p in self.ids if self.merged(p) == [p]}
        # The next shorter piece that a piece starts with.
        self.shorter = {p: next((p[:n] for n in range(len(p) - 1, 0, -1) if p[:n] in self.usable),
                                None) for p in self.usable}
        self.automaton = ahocorasick.Automaton()
        for piece in self.usable:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.apart: dict[tuple[str, str], bool] = {}
        self.codes = _Codes(self)

    def merged(self, text: str) -> list[str]:
        """Merge adjacent symbols, best score first, leftmost on ties. Only
        for short texts: the joined text of two pieces."""
        parts = list(text)
        while len(parts) > 1:
            best = max(range(len(parts) - 1), key=lambda i: self.score.get(
                parts[i] + parts[i + 1], -np.inf))
            pair = parts[best] + parts[best + 1]
            if pair not in self.score:
                break
            parts[best:best + 2] = [pair]
        return parts

    def compatible(self, left: str, right: str) -> bool:
        if len(self.apart) >= REMEMBERED:
            self.apart.clear()
        known = self.apart[left, right] = self.merged(left + right) == [left, right]
        return known

    def split_word(self, word: str) -> list[str]:
        """The pieces of a text whose characters are all in the vocabulary."""
        longest, known, shorter = self.automaton.iter_long, self.apart, self.shorter
        failed = bytearray(len(word) + 1)
        pieces, last, at = [], None, 0
        piece = next(longest(word))[1]
        while True:
            end = at + len(piece)
            fits = not failed[end]
            if fits and last is not None:
                fits = known.get((last, piece))
                if fits is None:
                    fits = self.compatible(last, piece)
            if fits:
                pieces.append(piece)
                if end == len(word):
                    return pieces
                last, at = piece, end
                piece = next(longest(word, at))[1]
                continue
            piece = shorter[piece]
            while piece is None:  # nothing fits here: step back and mark it
                failed[at] = 1
                piece = pieces.pop()
                at -= len(piece)
                last = pieces[-1] if pieces else None
                piece = shorter[piece]

    def encode_word(self, word: str) -> bytes:
        """Ids of a stretch of text as little-endian 32-bit integers."""
        ids: list[int] = []
        for known, other in self.stretches.findall(word):
            if known:
                ids += map(self.ids.__getitem__, self.split_word(known))
            else:
                ids += map(self.bytes.__getitem__, other.encode())
        return array("I", ids).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a whole text with begin and end ids, as little-endian
        32-bit integers. An empty text has only these two."""
        ends = np.array([self.begin, self.end], "<u4").tobytes()
        if not text:
            return ends
        text = text.replace(SPACE, " ")
        if "  " in text or text[0] == " ":
            marked = SPACE_RUN.sub(lambda run: " " + SPACE * len(run[0]), text)
            marked = SPACE + (marked[1:] if text[0] == " " else marked)
        else:
            marked = SPACE + text.replace(" ", " " + SPACE)
        words = marked.replace("\n", " \n ").split(" ")
        return b"".join((ends[:4], *map(self.codes.__getitem__, words), ends[4:]))

    def decode(self, ids: bytes) -> str:
        """The text of encoded ids, without the space that encoding prefixes.
        Bytes that are no UTF-8 become replacement characters."""
        text = b"".join(map(self.surface.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return text.removeprefix(b" ").decode("utf-8", "replace")


class _Codes(dict):
    """Remembered words of a codec."""

    def __init__(self, codec: PieceCodec):
        super().__init__()
        self.codec = codec

    def __missing__(self, word: str) -> bytes:
        code = self.codec.encode_word(word)
        if len(word) <= LONGEST_WORD:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = code
        return code


def encode_texts(docs: DataFrame, model_file: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(id, ids binary, decoded string) per row: the whole text's piece ids as
    little-endian 32-bit integers with begin and end ids, and the text these
    ids decode to.

    Null text counts as empty; repeated rows and null ids are kept as they
    are; other columns are not read, whatever their names. The model file is
    read once by the caller and travels with the tasks (about 0.5 MB)."""
    model = Path(model_file).read_bytes()
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = PieceCodec(model)
        for batch in slices(batches):
            codes = [codec.encode(text or "") for text in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "ids": codes,
                                "decoded": [codec.decode(c) for c in codes]})

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(encode, f"id {kind}, ids binary, decoded string").withColumnRenamed(
        "id", id_col)


def encoded_documents(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Per document: its number of piece ids, and digests of the ids and of the
    text they decode to, to compare tokenizations between runs and libraries.
    The model file defaults to the 32k piece vocabulary in TOKENIZER_DIR."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = encode_texts(read_table(spark, folder, "documents"), model_file)
    return coded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))
