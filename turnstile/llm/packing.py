"""Packing of tokenised documents into training windows with controlled source proportions.

Every source has a queue of its documents' tokens. Windows are filled by deficit round-robin: each window credits a
queue with its target share of tokens, serves the whole tokens of its credit, and carries the rest (its deficit) to
the next window. The plan repeats after a fixed number of windows, when all deficits are back at zero, so the place of
a token follows from its position in its queue alone. Tasks therefore cut documents without waiting for each other,
and deficits carry over from one partition to the next. What remains when a queue runs short is planned anew with
the shares of the remaining tokens, until less than one window is left.
"""

from __future__ import annotations

import functools
import os
import zlib
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.llm.shared import frozen

#: Distinct words whose ids a Python worker remembers.
REMEMBERED = 1_000_000
#: Signs that the tokenizer parts from a word that ends in a letter or digit; it keeps runs of other signs together.
SIGNS = ".,;:!?|%$&*#)\""
#: Windows after which a plan repeats, at most.
PERIOD = 64
#: Rows of queue offsets that are broadcast at most; beyond, they are joined by a shuffle.
BROADCAST_ROWS = 1_000_000


@functools.cache
def tokenizer(path: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a worker for each core
    from tokenizers import Tokenizer

    loaded = Tokenizer.from_file(path)
    last = np.zeros(loaded.get_vocab_size(), bool)
    last[[i for token, i in loaded.get_vocab().items() if token.endswith("</w>")]] = True
    return loaded, np.uint16 if len(last) <= 1 << 16 else np.uint32, {"": b""}, last


def encoded(parts: list[str], path: str) -> Iterator[tuple[str, bytes]]:
    """Each part with its ids; plain words are encoded many at a time and cut after each token that ends a word."""
    encoder, kind, _, last = tokenizer(path)
    plain, rest = [p for p in parts if p.isalpha()], [p for p in parts if not p.isalpha()]
    for at in range(0, len(plain), 500):
        block = plain[at:at + 500]
        ids = np.array(encoder.encode(" ".join(block), add_special_tokens=False).ids, kind)
        ends = ((np.flatnonzero(last[ids]) + 1) * ids.itemsize).tolist()
        if len(ends) != len(block):
            rest += block
            continue
        data = ids.tobytes()
        yield from zip(block, (data[a:b] for a, b in zip([0, *ends], ends)))
    for part, found in zip(rest, encoder.encode_batch(rest, add_special_tokens=False)):
        yield part, np.array(found.ids, kind).tobytes()


def token_ids(texts: list[str | None], path: str, end_id: int) -> list[bytes]:
    """Ids of each text and the end id, as little-endian numbers.

    The tokenizer treats what lies between spaces or line ends separately, as it does a word and the signs after it,
    and ignores case, so each distinct word is encoded once.
    """
    _, kind, known, _ = tokenizer(path)
    if len(known) > REMEMBERED:
        known.clear()
        known[""] = b""
    split = [(text or "").replace("\n", " ").split(" ") for text in texts]
    parts = {}
    for word in {word for words in split for word in words if word not in known}:
        stem = word.rstrip(SIGNS)
        if "<|" in word or stem and not stem.lower()[-1].isalnum():
            stem = word
        parts[word] = stem.lower() if stem.isascii() and "<|" not in stem else stem, word[len(stem):]
    new = list({part for pair in parts.values() for part in pair if part not in known})
    known.update(encoded(new, path))
    known.update({word: known[stem] + known[signs] for word, (stem, signs) in parts.items()})
    end = np.array([end_id], kind).tobytes()
    return [b"".join([known[word] for word in words]) + end for words in split]


def queued(path: str, end_id: int):
    """Adds to each document its ids and the number of tokens before it in its queue within the partition."""
    width = np.dtype(tokenizer(path)[1]).itemsize

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        served: dict[str, int] = defaultdict(int)
        part = TaskContext.get().partitionId()
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                ids, before = token_ids(rows["text"].to_pylist(), path, end_id), []
                for queue, own in zip(rows["queue"].to_pylist(), ids):
                    before.append(served[queue])
                    served[queue] += len(own) // width
                sizes = [len(own) // width for own in ids]
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], rows["queue"], pa.array([part] * len(ids), pa.int32()), pa.array(before, pa.int64()),
                     pa.array(sizes, pa.int64()), pa.array(ids, pa.binary())],
                    ["doc_id", "queue", "part", "before", "doc_tokens", "ids"])

    return run


@dataclass
class Round:
    """Windows filled by one plan: queue positions, tokens of a period, and their place in each window of it."""

    first_window: int
    periods: int
    length: int
    starts: np.ndarray
    quota: np.ndarray
    served: np.ndarray
    offsets: np.ndarray


def shares(totals: np.ndarray, room: int) -> np.ndarray:
    """Whole tokens for each queue that sum to ``room``, in proportion to the totals and within them."""
    exact = totals * (room / totals.sum())
    quota = np.minimum(np.floor(exact).astype(np.int64), totals)
    while (short := room - int(quota.sum())) > 0:
        open_ = np.flatnonzero(quota < totals)
        most = open_[np.argmax(totals[open_] - quota[open_])]
        quota[most] += min(short, int(totals[most] - quota[most]))
    return quota


def plan(totals: list[int], window: int) -> list[Round]:
    """Rounds of windows that together hold every token of the queues; only the last window may stay short."""
    left, done, first, rounds = np.array(totals, np.int64), np.zeros(len(totals), np.int64), 0, []
    while left.sum() > 0:
        length = 1
        while length < PERIOD and 2 * length * window <= left.sum():
            length *= 2
        quota = shares(left, min(length * window, int(left.sum())))
        periods = int((left[quota > 0] // quota[quota > 0]).min())
        served = np.zeros((length + 1, len(left)), np.int64)
        deficit = np.zeros(len(left))
        for w in range(length - 1):
            deficit += quota / length
            serve = np.clip(np.floor(deficit).astype(np.int64), 0, quota - served[w])
            while (short := window - int(serve.sum())) > 0:
                rank = np.argsort(serve - deficit, kind="stable")
                rank = rank[(served[w] + serve < quota)[rank]][:short]
                serve[rank] += 1
            deficit -= serve
            served[w + 1] = served[w] + serve
        served[length] = quota
        offsets = np.cumsum(np.diff(served, axis=0), axis=1) - np.diff(served, axis=0)
        rounds.append(Round(first, periods, length, done.copy(), quota, served, offsets))
        done, left, first = done + periods * quota, left - periods * quota, first + periods * length
    return rounds


def pieces_of(rounds: list[Round], queue: int, start: int, size: int) -> Iterator[tuple[int, int, int, int]]:
    """(start in document, length, window, offset in window) for tokens ``start`` to ``start + size`` of a queue."""
    at, end = start, start + size
    for r in rounds:
        quota = int(r.quota[queue])
        last = int(r.starts[queue]) + r.periods * quota
        if not quota or at >= last:
            continue
        served, offsets = r.served[:, queue].tolist(), r.offsets[:, queue].tolist()
        while at < min(end, last):
            period, inside = divmod(at - int(r.starts[queue]), quota)
            w = bisect_right(served, inside) - 1
            length = min(end - at, served[w + 1] - inside)
            yield at - start, length, r.first_window + period * r.length + w, offsets[w] + inside - served[w]
            at += length
        if at >= end:
            return


def cut(rounds: list[Round], queues: dict[str, int], kind: type):
    names = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                rows = batch.slice(at, 1024)
                owners, found = [], []
                for i, (queue, start, ids) in enumerate(zip(*(rows[c].to_pylist() for c in ("queue", "position", "ids")))):
                    tokens = np.frombuffer(ids, kind).astype("<u4")
                    for begin, length, window, offset in pieces_of(rounds, queues[queue], start, len(tokens)):
                        owners.append(i)
                        crc = zlib.crc32(tokens[begin:begin + length].tobytes())
                        found.append((begin, length, crc, len(tokens), window, offset))
                columns = np.array(found, np.int64).reshape(-1, len(names)).T
                yield pa.RecordBatch.from_arrays([rows["doc_id"].take(pa.array(owners, pa.int64())), *map(pa.array, columns)], ["doc_id", *names])

    return run


def pack(docs: DataFrame, tokenizer_file: str, window: int = 2048, end_id: int = 1) -> DataFrame:
    """One row for each piece of a document in a window.

    (doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset): tokens ``start`` to ``start + length`` of
    the document lie at ``offset`` of window ``sequence_id``. A document's tokens are those of its text and
    ``end_id``; a null text is empty. The targets are the sources' shares of all tokens. Null and empty sources form
    one queue. Only the last window can hold fewer than ``window`` tokens.
    """
    kind = tokenizer(tokenizer_file)[1]
    rows = docs.select("doc_id", "text", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("queue"))
    tokens = frozen(rows.mapInArrow(
        queued(tokenizer_file, end_id), "doc_id long, queue string, part int, before long, doc_tokens long, ids binary"))
    parts = tokens.groupBy("queue", "part").agg(F.sum("doc_tokens").alias("tokens"))
    earlier = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = frozen(parts.select("queue", "part", "tokens", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("skipped")))
    totals = {r.queue: r.total for r in offsets.groupBy("queue").agg(F.sum("tokens").alias("total")).orderBy("queue").collect()}
    rounds = plan(list(totals.values()), window)
    small = offsets.select("queue", "part", "skipped")
    placed = tokens.join(F.broadcast(small) if small.count() <= BROADCAST_ROWS else small, ["queue", "part"])
    return placed.select("doc_id", "queue", (F.col("before") + F.col("skipped")).alias("position"), "ids").mapInArrow(
        cut(rounds, {queue: i for i, queue in enumerate(totals)}, kind),
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
