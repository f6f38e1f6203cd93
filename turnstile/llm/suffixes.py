"""Removal of byte passages that occur elsewhere, found by sorting suffixes.

Of every suffix, the first ``length`` bytes matter. Sorting all of them would move many times the corpus, so those
that cannot repeat are ruled out first. Every window of ``length`` bytes holds an anchor: its ``GRAM``-byte substring
with the smallest hash, which a copy of the window holds at the same place. A window repeats only if its anchor does,
and the windows that share an anchor form a block. Blocks whose anchor is unique are done, as are blocks that repeat
as a whole. The windows of the others become suffixes: ranges between sampled splitters of their leading bytes deal
them out, each range is sorted by leading bytes and then by the hash of the whole window, and neighbours are compared.
A range may end within a run of equal suffixes; its first and last rows are compared with those of other ranges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from turnstile.llm.shared import frozen, ids_repeat, remove, scratch, stored

#: Length of anchors in bytes, a power of two.
GRAM = 64
FACTORS = np.array([0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53], np.uint64)


def hashed(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all substrings of GRAM bytes and of all windows; hashes of doubled length come from two halves."""
    state = (np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)) * FACTORS[0]
    state ^= state >> np.uint64(32)
    size, grams = 1, state
    while 2 * size <= length:
        state = state[:-size] * FACTORS[1] + state[size:]
        state ^= state >> np.uint64(29)
        size *= 2
        grams = state if size == GRAM else grams
    count = len(data) - length + 1
    return grams, state[:count] * FACTORS[1] ^ state[length - size:length - size + count] * FACTORS[2]


def blocks(data: bytes, length: int) -> np.ndarray | None:
    """Blocks of windows, one in each column: hash of the anchor, hash of the whole block, first and last window."""
    count, room = len(data) - length + 1, length - GRAM + 1
    if count < 1:
        return None
    grams, windows = hashed(data, length)
    mixed = grams * FACTORS[2]
    mixed ^= mixed >> np.uint64(31)
    least, size = (mixed & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(mixed), dtype=np.uint64), 1
    while 2 * size <= room:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    anchors = (np.minimum(least[:count], least[room - size:room - size + count]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
    last = np.r_[first[1:], count] - 1
    whole = (windows[first] * FACTORS[1] ^ windows[last] * FACTORS[0]) + (last - first).astype(np.uint64)
    return np.stack([mixed[anchors[first]].view(np.int64), whole.view(np.int64), first, last])


def anchored(length: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.iloc[at:at + 500]
                found = [(i, b) for i, text in zip(rows.doc_id, rows.text) if (b := blocks(text.encode(), length)) is not None]
                if found:
                    columns = np.concatenate([b for _, b in found], axis=1)
                    owners = np.repeat([i for i, _ in found], [b.shape[1] for _, b in found])
                    yield pd.DataFrame(dict(zip(["doc_id", "anchor", "block", "first", "last"], [owners, *columns])))

    return run


#: Suffixes that are handed on at once.
AT_ONCE = 100_000


def suffixes(length: int):
    """The windows of each document from each ``first`` to its ``last``, with leading bytes and hash."""

    def frame(held: list[np.ndarray]) -> pd.DataFrame:
        return pd.DataFrame(dict(zip(["doc_id", "start", "lead", "rest"], np.concatenate(held, axis=1))))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            for doc_id, text, first, last in zip(batch.doc_id, batch.text, batch["first"], batch["last"]):
                data = text.encode()
                places = np.concatenate([np.arange(a, b + 1) for a, b in zip(first, last)])
                windows = hashed(data, length)[1][places]
                raw = np.frombuffer(data, np.uint8)
                lead = np.zeros(len(places), np.uint64)
                for i in range(8):
                    lead = lead << np.uint64(8) | raw[places + i].astype(np.uint64)
                # shifted so that signed order is byte order
                held.append(np.stack([np.full(len(places), doc_id), places, (lead ^ np.uint64(1 << 63)).view(np.int64), windows.view(np.int64)]))
                size += len(places)
                if size >= AT_ONCE:
                    yield frame(held)
                    held, size = [], 0
        if held:
            yield frame(held)

    return run


def sorted_ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repeated suffixes of a range sorted by leading bytes and rest; ``edge`` marks those another range may repeat."""
    held: pd.DataFrame | None = None
    begun = False
    for batch in batches:
        if not len(batch):
            continue
        rows = pd.concat([held, batch.assign(twin=False, edge=False)], ignore_index=True)
        same = (rows.lead.to_numpy()[1:] == rows.lead.to_numpy()[:-1]) & (rows.rest.to_numpy()[1:] == rows.rest.to_numpy()[:-1])
        twin = rows.twin.to_numpy() | np.r_[False, same] | np.r_[same, False]
        rows["twin"] = twin
        if not begun:
            rows.loc[0, "edge"] = begun = True
        yield rows.iloc[:-1][twin[:-1] | rows.edge.to_numpy()[:-1]]
        held = rows.iloc[-1:]
    if held is not None:
        yield held.assign(edge=True)


@F.pandas_udf(ArrayType(LongType()))
def runs(starts: pd.Series, stops: pd.Series) -> pd.Series:
    """Start and end of each maximal run of overlapping or touching spans, one after the other."""
    out = []
    for start, stop in zip(starts, stops):
        order = np.argsort(start, kind="stable")
        start, reach = start[order], np.maximum.accumulate(stop[order])
        apart = start[1:] > reach[:-1]
        out.append(np.stack([start[np.r_[True, apart]], reach[np.r_[apart, True]]], axis=1).ravel())
    return pd.Series(out)


def repeated_spans(docs: DataFrame, length: int = 200) -> DataFrame:
    """(doc_id, bounds): start and end of each maximal byte run covered by windows that start anywhere else as well."""
    known = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    spark = docs.sparkSession
    with scratch(docs.sparkSession) as folder:
        anchors = stored(known.mapInPandas(anchored(length), "doc_id long, anchor long, block long, first long, last long"), f"{folder}/anchors")
        # Most anchors are unique; only their hashes are counted, and only the blocks of the others are kept.
        shared = anchors.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
        held = stored(anchors.join(shared, "anchor"), f"{folder}/held")
        remove(spark, f"{folder}/anchors")
        state = stored(held.groupBy("anchor", "block").agg(
            F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc_id", "first")).alias("one")), f"{folder}/state")
        kinds = state.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"))
        done = F.col("copies") > 1
        open_ = (F.col("kinds") > 1) & (~done | (F.struct("doc_id", "first") == F.col("one")))
        marked = stored(held.join(state.join(kinds, "anchor"), ["anchor", "block"]).where(done | open_)
                        .select("doc_id", "first", "last", done.alias("done"), open_.alias("open")), f"{folder}/marked")
        remove(spark, f"{folder}/held")
        remove(spark, f"{folder}/state")
        asked = marked.where("open").groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
        found = (known.join(asked, "doc_id").select("doc_id", "text", "spans.first", "spans.last")
                 .mapInPandas(suffixes(length), "doc_id long, start long, lead long, rest long"))
        order = ["lead", "rest", "doc_id", "start"]
        marks = stored(found.select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
                       .mapInPandas(sorted_ranges, "lead long, rest long, doc_id long, start long, twin boolean, edge boolean"), f"{folder}/marks")
        edges = marks.where("edge").groupBy("lead", "rest").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        across = marks.where("edge AND NOT twin").join(edges, ["lead", "rest"])
        starts = marks.where("twin").select("doc_id", "start").union(across.select("doc_id", "start"))
        spans = (starts.select("doc_id", "start", (F.col("start") + length).alias("stop"))
                 .union(marked.where("done").select("doc_id", "first", F.col("last") + length)))
        listed = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
        return frozen(listed.select("doc_id", runs("spans.start", "spans.stop").alias("bounds")))


RESULT = StructType([StructField("n_bytes", LongType()), StructField("n_removed", LongType()), StructField("n_spans", LongType()), StructField("kept", BinaryType())])


@F.pandas_udf(RESULT)
def cut_out(texts: pd.Series, bounds: pd.Series) -> pd.DataFrame:
    """The bytes of a text outside its runs, with the numbers of bytes and runs removed."""
    rows = []
    for text, own in zip(texts, bounds):
        data, own = (text or "").encode(), own.tolist() if own is not None else []
        kept = b"".join([data[a:b] for a, b in zip([0, *own[1::2]], [*own[::2], len(data)])])
        rows.append((len(data), len(data) - len(kept), len(own) // 2, kept))
    return pd.DataFrame(rows, columns=RESULT.names)


def without_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every row: the UTF-8 bytes that no repeated window covers.

    A window is repeated if it starts anywhere else too, in the same document or another; what is judged is the
    input, so all copies go. Null and short texts lose nothing. Rows without a doc_id stay whole and are not compared.
    Rows that share a doc_id are documents of their own.
    """
    row = F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", "text")) if ids_repeat(docs) else F.col("doc_id").cast("long")
    rows = docs.select("doc_id", row.alias("row"), "text")
    spans = repeated_spans(rows.select(F.col("row").alias("doc_id"), "text"), length).withColumnRenamed("doc_id", "__row")
    joined = rows.join(spans, F.col("row") == F.col("__row"), "left")
    return joined.select("doc_id", cut_out("text", "bounds").alias("r")).select("doc_id", "r.*")
