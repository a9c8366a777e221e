"""From raw documents to encoded training text, one stored stage after another.

Each stage takes (spark, docs, folder) and returns the documents it keeps or
makes; its result is written as Parquet and read again as the next one's docs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamscore.llm.line_templates import without_recurring_lines
from streamscore.llm.mixing import mixed
from streamscore.llm.pieces import encode_texts
from streamscore.llm.quality import with_quality
from streamscore.llm.simhash import without_near_duplicates
from streamscore.session import run_folder
from streamscore.sources.tables import read_table, write_side_table


def keep_prose(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality scorer takes for junk."""
    return with_quality(docs).where(F.col("quality") >= 0.5).select(*docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes recurring lines out of the texts; a text of such lines alone goes."""
    cleaned = without_recurring_lines(docs)
    return cleaned.where((F.col("lines_dropped") == 0) | (F.trim("text") != "")).select(
        *docs.columns).withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return without_near_duplicates(docs, shingle=3, bits=3).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats or thins out documents so that sources reach their targets."""
    return mixed(docs).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each text's piece ids, as little-endian 32-bit integers, and their text."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", keep_prose),
    ("line dedup", drop_boilerplate),
    ("SimHash near-dedup", drop_near_duplicates),
    ("mixing to target weights", mix_sources),
    ("piece encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs, work = read_table(spark, folder, "documents"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_side_table(stage(spark, docs, folder), f"{work}/{number}")
    return docs
