"""Helpers that several corpus operations share: freezing intermediate rows, grouped batches, graph components."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile.session import checkpoint_dir

#: White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_SPACE = " \t\n\x0b\x0c\r"


#: Rows that Spark hands to a Python worker at once: texts are long, and a worker holds several copies of a batch.
BATCH_ROWS = 1000


#: Spark's setting by which an action removes its shuffle files when it ends.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Frames made in this block drop their shuffle files when their action ends, not when the session does."""
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEANUP, before)


def frozen(df: DataFrame) -> DataFrame:
    """Write rows to the shared checkpoint folder and go on from there, so a lost executor costs no recomputation."""
    checkpoint_dir(df.sparkSession)
    with shuffles_removed(df.sparkSession):
        return df.select("*").checkpoint(eager=True)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[str]:
    """A new folder inside the shared checkpoint folder, removed with its files when the block ends."""
    folder = f"{checkpoint_dir(spark)}/scratch-{uuid.uuid4().hex}"
    try:
        yield folder
    finally:
        remove(spark, folder)


def remove(spark: SparkSession, made: str) -> None:
    """Delete a file or folder that the calling operation has written itself and no longer reads."""
    path = spark._jvm.org.apache.hadoop.fs.Path(made)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, path: str) -> DataFrame:
    """Like ``frozen``, but as Parquet in a place of the caller's: smaller, and only the columns read later are loaded."""
    spark = df.sparkSession
    with shuffles_removed(spark):
        df.select("*").write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A table of the source folder, in a session set up for texts, whose Python workers can import this package.

    Workers on other machines need the package installed or shipped with the job; those on this machine find it
    where the session's own process did.
    """
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    paths = spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep)
    if root not in paths:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join([root, *filter(None, paths)])
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def bounded_sample(docs: DataFrame, label: str, most: int) -> DataFrame:
    """Distinct (text, label) rows: of each label, the ``most`` texts with the smallest hash. Only hashes are sorted."""
    hashed = docs.select("text", label, F.xxhash64("text").alias("__hash"))
    rank = F.row_number().over(Window.partitionBy(label).orderBy("__hash"))
    last = (hashed.select(label, "__hash").distinct().withColumn("__rank", rank).where(F.col("__rank") <= most)
            .groupBy(label).agg(F.max("__hash").alias("__last")))
    # One row for each label.
    return hashed.join(F.broadcast(last), label).where(F.col("__hash") <= F.col("__last")).select("text", label).distinct()


def ids_repeat(docs: DataFrame) -> bool:
    """Whether several rows share a doc_id; only ids are read."""
    return not docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").isEmpty()


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Regroup batches of rows sorted by ``keys`` so that no group of equal keys is cut between two of them."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        last = np.logical_and.reduce([batch[k].to_numpy() == batch[k].iloc[-1] for k in keys])
        cut = len(batch) - int(np.argmin(last[::-1])) if not last.all() else 0
        if cut:
            yield pd.concat([*held, batch.iloc[:cut]], ignore_index=True)
            held = []
        held.append(batch.iloc[cut:])
    if held:
        yield pd.concat(held, ignore_index=True)


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node named by ``edges`` (a, b); a component is named by its smallest node.

    Every pass gives a node the smallest label among its neighbours and then the label of the node its own label
    names, which halves long chains. Labels are frozen after each pass. Edges with a null end are ignored.
    """
    pairs = edges.where("a IS NOT NULL AND b IS NOT NULL AND a <> b").select("a", "b")
    both = frozen(pairs.union(pairs.select(F.col("b"), F.col("a"))).distinct())
    labels = both.select(F.col("a").alias("node")).distinct().withColumn("component", F.col("node"))
    while True:
        offered = (both.join(labels, both.b == labels.node)
                   .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("offer")))
        lowered = labels.join(offered, "node").select(
            "node", F.col("component").alias("before"), F.least("component", "offer").alias("component"))
        named = lowered.select(F.col("node").alias("component"), F.col("component").alias("further"))
        jumped = frozen(lowered.join(named, "component").select(
            "node", F.col("further").alias("component"), (F.col("further") < F.col("before")).alias("moved")))
        labels = jumped.select("node", "component")
        if jumped.where("moved").isEmpty():
            return labels
