"""Removal of lines that an earlier document already holds.

Lines travel as 128-bit hashes of their normalised form, never as text. The hashes are dealt out by range with
document and position as further sort keys, so even a line that a third of all documents share spreads over many
tasks. Each task streams its sorted rows and reports every occurrence after the first document. Only the first and
the last key of a partition can continue in a neighbouring one; those few edge rows are compared afterwards. The
outcome is a compressed bitmap of kept lines for each document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from turnstile.llm.shared import ASCII_SPACE, frozen, ids_repeat

LATER, HEAD, TAIL = 1, 2, 3


def line_keys(min_chars: int):
    """Column function: for each line its 16-byte hash, or null where the stripped line is shorter than the limit."""

    @F.pandas_udf("array<binary>")
    def keys(texts: pd.Series) -> pd.Series:
        def of(line: str) -> bytes | None:
            key = line.strip(ASCII_SPACE)
            return xxhash.xxh3_128_digest(key.encode().lower()) if len(key) >= min_chars else None

        return pd.Series([[of(line) for line in (text or "").split("\n")] for text in texts])

    return keys


def later_copies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of rows sorted by key, document and line, those outside the key's first document, and the partition's edges."""
    head = key = first = None
    for batch in batches:
        if not len(batch):
            continue
        keys = np.frombuffer(b"".join(batch.key), np.uint64).reshape(-1, 2)
        docs = batch.doc_id.to_numpy()
        starts = np.r_[key is None or (keys[0] != key).any(), (keys[1:] != keys[:-1]).any(axis=1)]
        at = np.maximum.accumulate(np.where(starts, np.arange(len(keys)), -1))
        firsts = np.where(at >= 0, docs[at], first if first is not None else 0)
        head = keys[0].copy() if head is None else head
        kind = np.where(docs != firsts, LATER, np.where((keys == head).all(axis=1), HEAD, 0))
        yield batch.assign(kind=kind)[kind > 0]
        key, first = keys[-1].copy(), firsts[-1]
    if key is not None:
        yield pd.DataFrame({"key": [key.tobytes()], "doc_id": [first], "line": [-1], "copy": [0], "kind": [TAIL]})


@F.pandas_udf(BinaryType())
def bitmap(n_lines: pd.Series, dropped: pd.Series) -> pd.Series:
    """Compressed bits, one for each line, set where the line stays."""
    packed = []
    for n, gone in zip(n_lines, dropped):
        keep = np.ones(n, bool)
        keep[np.asarray(gone, int)] = False
        packed.append(zlib.compress(np.packbits(keep).tobytes()))
    return pd.Series(packed)


@F.pandas_udf(StringType())
def kept_lines(texts: pd.Series, bitmaps: pd.Series) -> pd.Series:
    """The lines of a text whose bit is set, joined again; null where there is no bitmap."""
    out = []
    for text, packed in zip(texts, bitmaps):
        if packed is None:
            out.append(None)
            continue
        lines = text.split("\n")
        keep = np.unpackbits(np.frombuffer(zlib.decompress(packed), np.uint8), count=len(lines))
        out.append("\n".join(line for line, stays in zip(lines, keep) if stays))
    return pd.Series(out, dtype=object)


def repeated_line_bitmaps(docs: DataFrame, min_chars: int = 10, copy: Column | None = None) -> DataFrame:
    """(doc_id, copy, n_dropped, keep_bitmap) for every document that loses lines.

    Two lines are copies if they agree after stripping ASCII white space and lower-casing A-Z. Of a line with at
    least ``min_chars`` characters that occurs in several documents, all copies go except those in the smallest
    doc_id. Repeats inside one document stay, as do short lines. Rows without a doc_id are not compared. Rows that
    share a doc_id count as one document, but each has a bitmap of its own, found by ``copy`` (see ``copy_of``).
    """
    known = docs.where("doc_id IS NOT NULL").select("doc_id", (copy_of(docs) if copy is None else copy).alias("copy"), "text")
    order = ["key", "doc_id", "line"]
    lines = known.select("doc_id", "copy", F.posexplode(line_keys(min_chars)("text")).alias("line", "key")).where("key IS NOT NULL")
    marked = frozen(
        lines.select(*order, "copy").repartitionByRange(*order).sortWithinPartitions(*order)
        .mapInPandas(later_copies, "key binary, doc_id long, line int, copy long, kind int"))
    first = F.min("doc_id").over(Window.partitionBy("key"))
    heads = marked.where(F.col("kind") != LATER).withColumn("first", first).where((F.col("kind") == HEAD) & (F.col("doc_id") > F.col("first")))
    dropped = (marked.where(F.col("kind") == LATER).select("doc_id", "copy", "line").union(heads.select("doc_id", "copy", "line"))
               .groupBy("doc_id", "copy").agg(F.collect_set("line").alias("dropped")))
    sizes = known.groupBy("doc_id", "copy").agg(F.max(line_count("text")).alias("n_lines"))
    return dropped.join(sizes, ["doc_id", "copy"]).select(
        "doc_id", "copy", F.size("dropped").cast("long").alias("n_dropped"), bitmap("n_lines", "dropped").alias("keep_bitmap"))


def copy_of(docs: DataFrame) -> Column:
    """What tells apart rows that share a doc_id: the hash of their text, or 0 throughout if all ids are unique."""
    return F.xxhash64("text") if ids_repeat(docs) else F.lit(0).cast("long")


def line_count(text: str):
    return F.size(F.split(F.coalesce(F.col(text), F.lit("")), "\n")).cast("long")


def without_repeated_lines(docs: DataFrame, min_chars: int = 10, dropped_as: str | None = None) -> DataFrame:
    """``docs`` with the lines of each text that its bitmap keeps; all other columns and rows stay as they are.

    ``dropped_as`` names a further column with the number of lines removed.
    """
    copy = copy_of(docs)
    maps = repeated_line_bitmaps(docs, min_chars, copy).select(
        F.col("doc_id").alias("__doc"), F.col("copy").alias("__copy"), F.col("n_dropped").alias("__dropped"), F.col("keep_bitmap").alias("__keep"))
    joined = docs.join(maps, (docs.doc_id == maps["__doc"]) & (copy == F.col("__copy")), "left")
    changed = kept_lines(F.when(F.col("__keep").isNotNull(), F.coalesce("text", F.lit(""))), "__keep")
    out = joined.withColumn("text", F.when(F.col("__keep").isNull(), F.col("text")).otherwise(changed))
    if dropped_as:
        out = out.withColumn(dropped_as, F.coalesce("__dropped", F.lit(0)).cast("long"))
    return out.drop("__doc", "__copy", "__dropped", "__keep")
