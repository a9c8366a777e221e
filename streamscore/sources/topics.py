"""Message topics over two transports that share Kafka's envelope.

``KafkaTransport`` uses Spark's Kafka connector (the
``spark-sql-kafka-0-10`` package must be on the classpath).
``FileTransport`` reads and writes the same envelope as Parquet files in a
folder, so every job can run and be tested without a broker.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from streamscore.schema import ENVELOPE_COLUMNS, ENVELOPE_SCHEMA, VERDICT_SCHEMA


@dataclass(frozen=True)
class KafkaTransport:
    servers: str
    fail_on_data_loss: bool = True
    options: dict = field(default_factory=dict)


@dataclass(frozen=True)
class FileTransport:
    """A folder of envelope Parquet files; ``pattern`` selects the files of
    the input topic, and output topics are written to ``<folder>/<topic>``."""

    folder: str
    pattern: str = "*.parquet"
    one_topic: bool = True  # keep only the topic asked for, where files hold several


def _kafka_reader(reader, transport: KafkaTransport, topic: str):
    reader = (reader.format("kafka")
              .option("kafka.bootstrap.servers", transport.servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest")
              .option("failOnDataLoss", str(transport.fail_on_data_loss).lower()))
    for key, value in transport.options.items():
        reader = reader.option(key, value)
    return reader


def read_topic(spark: SparkSession, transport, topic: str) -> DataFrame:
    """A topic as a bounded table, from its earliest offset."""
    if isinstance(transport, KafkaTransport):
        df = _kafka_reader(spark.read, transport, topic).option(
            "endingOffsets", "latest").load()
        return df.select(*ENVELOPE_COLUMNS)
    df = (spark.read.schema(ENVELOPE_SCHEMA)
          .option("pathGlobFilter", transport.pattern).parquet(transport.folder))
    return df.where(F.col("topic") == topic) if transport.one_topic else df


def stream_topic(spark: SparkSession, transport, topic: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A topic as an unbounded stream, from its earliest offset."""
    if isinstance(transport, KafkaTransport):
        return _kafka_reader(spark.readStream, transport, topic).load().select(
            *ENVELOPE_COLUMNS)
    reader = (spark.readStream.schema(ENVELOPE_SCHEMA)
              .option("pathGlobFilter", transport.pattern))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.parquet(transport.folder)
    return df.where(F.col("topic") == topic) if transport.one_topic else df


def topic_sink(df: DataFrame, transport, topic: str) -> DataStreamWriter:
    """Append each row of a verdict stream as one message of ``topic``.

    The frame carries the source message's ``topic``, ``partition`` and
    ``offset``, a text ``key`` and a text ``value``. On Kafka the key and
    value become the message and the source position travels in headers; on
    files the rows are stored as they are under ``<folder>/<topic>``.
    """
    if isinstance(transport, KafkaTransport):
        out = kafka_records(df, topic)
        writer = (out.writeStream.format("kafka")
                  .option("kafka.bootstrap.servers", transport.servers))
        for key, value in transport.options.items():
            if key.startswith("kafka."):
                writer = writer.option(key, value)
        return writer.outputMode("append")
    return (df.writeStream.format("parquet").outputMode("append")
            .option("path", topic_folder(transport, topic)))


def write_topic(df: DataFrame, transport, topic: str) -> None:
    """Append the rows of a table to ``topic``, as ``topic_sink`` does with a
    stream's."""
    if isinstance(transport, KafkaTransport):
        writer = kafka_records(df, topic).write.format("kafka").option(
            "kafka.bootstrap.servers", transport.servers)
        writer.options(**{key: value for key, value in transport.options.items()
                          if key.startswith("kafka.")}).save()
    else:
        df.write.mode("append").parquet(topic_folder(transport, topic))


def kafka_records(df: DataFrame, topic: str) -> DataFrame:
    """Verdict rows as Kafka records of ``topic``: key and value as bytes, the
    source topic, partition and offset as headers, and the delivery where there
    is one."""
    names = {"source_topic": "topic", "source_partition": "partition", "source_offset": "offset",
             "delivery": "delivery"}
    headers = F.array(*[F.struct(F.lit(name).alias("key"), F.col(column).cast("string").cast(
        "binary").alias("value")) for name, column in names.items() if column in df.columns])
    return df.select(F.col("key").cast("binary").alias("key"),
                     F.col("value").cast("binary").alias("value"),
                     F.lit(topic).alias("topic"), headers.alias("headers"))


def topic_folder(transport: FileTransport, topic: str) -> str:
    return f"{transport.folder.rstrip('/')}/{topic}"


def stream_verdicts(spark: SparkSession, transport, topic: str) -> DataFrame:
    """The verdicts of an output topic as an unbounded stream: source topic,
    partition and offset, key, value and delivery."""
    if isinstance(transport, KafkaTransport):
        records = _kafka_reader(spark.readStream, transport, topic).option(
            "includeHeaders", "true").load()
        return verdict_rows(records)
    return spark.readStream.schema(VERDICT_SCHEMA).parquet(topic_folder(transport, topic))


def verdict_rows(records: DataFrame) -> DataFrame:
    """Kafka records of an output topic as the rows they were written from."""
    header = F.map_from_entries("headers")
    return records.select(
        header["source_topic"].cast("string").alias("topic"),
        header["source_partition"].cast("string").cast("int").alias("partition"),
        header["source_offset"].cast("string").cast("long").alias("offset"),
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
        header["delivery"].cast("string").alias("delivery"))
