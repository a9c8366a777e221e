"""Saving and loading fitted models.

A pipeline save replaces what is at the path; a classifier save refuses to
overwrite unless asked, so a second training run cannot silently replace a
model that serving still reads.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel


def save_pipeline(model: PipelineModel, path: str) -> str:
    model.write().overwrite().save(path)
    return path


def load_pipeline(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def save_classifier(model: LogisticRegressionModel, path: str,
                    overwrite: bool = False) -> str:
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)
    return path


def load_classifier(path: str) -> LogisticRegressionModel:
    return LogisticRegressionModel.load(path)


# ------------------------------------------------------------- registry
#
# Training publishes where its artifact lives under a fingerprint of the input
# tables; scoring and serving load the published artifact for the same data
# instead of training again. A table with another size, number of files or
# modification time gives a new fingerprint and so a fresh fit.


def hadoop_path(spark, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def data_version(spark, *tables: str) -> str:
    """Fingerprint of the tables at these paths, from two calls per table
    however many files it has."""
    parts = []
    for table in tables:
        fs, p = hadoop_path(spark, table)
        status, content = fs.getFileStatus(p), fs.getContentSummary(p)
        parts.append(f"{status.getPath()}|{status.getModificationTime()}|"
                     f"{content.getLength()}|{content.getFileCount()}")
    return hashlib.sha1("\n".join(parts).encode()).hexdigest()[:20]


def _entry(spark, kind: str, version: str) -> str:
    """Registry file of an artifact kind; the library version is part of the
    name, so a new release never serves an artifact fitted by older code."""
    from streamscore import __version__
    from streamscore.session import shared_folder
    return f"{shared_folder(spark)}/registry/{__version__}/{kind}-{version}"


def publish(spark, kind: str, version: str, paths: list[str]) -> None:
    """Record the saved artifact paths of ``kind`` trained on ``version``."""
    fs, p = hadoop_path(spark, _entry(spark, kind, version))
    out = fs.create(p, True)
    out.write(bytearray(json.dumps(paths).encode()))
    out.close()


def lookup(spark, kind: str, version: str) -> list[str] | None:
    """Published artifact paths for ``kind`` on ``version``, if all still exist."""
    fs, p = hadoop_path(spark, _entry(spark, kind, version))
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(
        spark.sparkContext._jvm.java.io.InputStreamReader(stream))
    text = reader.readLine()
    reader.close()
    paths = json.loads(text)
    for path in paths:
        afs, ap = hadoop_path(spark, f"{path}/metadata")
        if not afs.exists(ap):
            return None
    return paths
