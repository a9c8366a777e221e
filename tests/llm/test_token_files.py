"""Token files against the tokenizer library, on small made-up rows."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from streamscore.llm import token_files
from streamscore.session import run_folder


@pytest.fixture(scope="module")
def vocabulary_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ranks_come_back():
    rng = np.random.default_rng(1)
    for count in [0, 1, 2, 3, 4, 5, 1000]:
        ranks = (rng.integers(0, 1 << 32, count) >> rng.integers(0, 32, count)).astype(np.uint32)
        control, data = token_files.packed(ranks)
        assert len(control) == (count + 3) // 4
        assert token_files.unpacked(control, data, count).tolist() == ranks.tolist()


def test_word_ids_equal_the_library(vocabulary_file):
    with open(vocabulary_file, encoding="utf-8") as file:
        text = file.read()
    words, library = token_files.WordIds(text, "<u4"), Tokenizer.from_str(text)
    rng = random.Random(1)
    letters = " \n\t  \u0085\x1c\x00 'sStreVELlmdD01<|>éÉéΣσςßÿŸİıªµ漢ﬀ🙂.,;%$*#\")̸"
    texts = ["", "it's, Don't. O'Mara's", "<|endoftext|>,", "a<|startoftext|>b.", "x" * 3000]
    texts += ["".join(rng.choice(letters) for _ in range(rng.randrange(16))) for _ in range(6000)]
    for text in texts:
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(words.of(text), "<u4").tolist() == expected, ascii(text)


def test_files_hold_all_documents_in_order(spark, vocabulary_file, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 50)
    rng = random.Random(2)
    texts = [" ".join(rng.choice(["tide", "Lantern,", "zzyx", "ÿ"]) for _ in range(rng.randrange(40)))
             for _ in range(200)] + [None, "", "same", "same"]
    ids = [*rng.sample(range(-100, 1000), 201), 5000, None, None]
    rows = spark.createDataFrame([(i, t, "own") for i, t in zip(ids, texts)],
                                 "doc_id long, text string, ids string")
    path = run_folder(spark, "ids")
    token_files.write_token_files(rows.repartition(7), path, vocabulary_file, end_id=1, file_ids=900)
    found = token_files.read_token_files(spark, path).orderBy("start").collect()
    library, start = Tokenizer.from_file(vocabulary_file), 0
    expected = sorted(((i is not None, i or 0), library.encode(
        t or "", add_special_tokens=False).ids + [1], i) for i, t in zip(ids, texts))
    assert len(found) == len(expected)
    for row, (_, tokens, number) in zip(found, expected):
        assert (row["id"], row["start"]) == (number, start)
        assert np.frombuffer(row["ids"], "<u4").tolist() == tokens
        start += len(tokens)


def test_files_stay_small_enough_to_be_read_whole(spark, vocabulary_file):
    rows = spark.range(60).select(F.col("id").alias("doc_id"), F.repeat(F.lit("tide zyx "), 50_000).alias("text"))
    path = run_folder(spark, "ids")
    token_files.write_token_files(rows, path, vocabulary_file)
    files = spark.read.format("binaryFile").load(f"{path}/files").select("length").collect()
    assert max(file["length"] for file in files) < 8_000_000
    assert token_files.read_token_files(spark, path).count() == 60


def test_files_of_no_documents(spark, vocabulary_file):
    path = run_folder(spark, "ids")
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), path,
                                  vocabulary_file)
    assert token_files.read_token_files(spark, path).count() == 0


def test_checksums_of_stored_ids(spark, small):
    found = token_files.stored_token_ids(spark, small)
    assert found.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert found.count() == spark.read.parquet(f"{small}/documents.parquet").count()
