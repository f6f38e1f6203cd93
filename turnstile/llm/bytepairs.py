"""Byte-level BPE encoding and decoding in which every distinct word is encoded once.

A word is what stands between two spaces, with the space before it: one or a few whole pre-tokens, as the split
pattern always parts a text before a space and what follows it. Documents are read in chunks. A chunk numbers its
distinct words, and sends each of them once, packed with the others of the same hash bucket, to the task that splits
and encodes that bucket for all chunks. The ids come back to the chunk,
where the numbers that stand at each position of a text are replaced by ids. Only packed numbers, words and ids
travel, no texts and no row for each position. Decoding looks ids up in the table of token bytes.

``docs`` must be a plain reading of stored files, as its rows are read twice and must fall into the same chunks.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import re
import sys
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a chunk, as a power of two.
CHUNK_BITS = 12
#: Distinct words whose ids a task remembers.
REMEMBERED = 100_000
#: Longest word that travels whole; longer ones, as in languages without spaces, go as single pre-tokens.
LONGEST = 48
#: Unicode white space.
SPACE = " \t-\r\x85\xa0  -     　"


@functools.cache
def pre_tokens() -> re.Pattern:
    """The split pattern of the vocabulary, with its letter and number classes spelled out for the standard library.

    The pattern reads ``'s|'t|'re|'ve|'m|'ll|'d| ?letters| ?numbers| ?others|spaces before a word|spaces``.
    """
    numbers = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if unicodedata.category(c) in ("No", "Nl"))
    letter, number, other = rf"[^\W\d_{numbers}]", rf"[\d{numbers}]", rf"(?:[^\w{SPACE}]|_)"
    return re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{number}+| ?{other}+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")


def words_of(text: str) -> list[str]:
    """Words that together are the text; the pre-tokens of each are also those of the text."""
    first, *rest = text.split(" ")
    words = [first]
    for part in rest:
        if part and not part[0].isspace():
            words.append(" " + part)
        else:  # the space belongs to a run of white space that the word before it began
            words[-1] += " " + part
    if max(map(len, words)) > LONGEST:
        words = [piece for word in words for piece in ([word] if len(word) <= LONGEST else pre_tokens().findall(word))]
    return words


@functools.cache
def token_bytes(path: str) -> np.ndarray:
    """The bytes of each token id."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    table = np.empty(max(ranks) + 1, object)
    table[list(ranks)] = list(ranks.values())
    return table


@functools.cache
def encoding(path: str):
    """Encoder of single pre-tokens."""
    import tiktoken

    ranks = {token: rank for rank, token in enumerate(token_bytes(path)) if token is not None}
    return tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})


def chunked(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "text", F.shiftright(F.monotonically_increasing_id(), CHUNK_BITS).alias("chunk"))


def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, dict[str, int] | None, pa.Array, list[bytes]]]:
    """For each slice of a chunk its word numbers, packed by document; after the last slice the chunk's words."""
    current, words = None, {}
    for batch in batches:
        chunks = batch["chunk"].to_numpy()
        cuts = np.flatnonzero(np.diff(chunks)) + 1
        for start, end in zip(np.r_[0, cuts], np.r_[cuts, len(chunks)]):
            if start == end:
                continue
            if current is not None and chunks[start] != current:
                yield current, words, None, []
                words = {}
            current = int(chunks[start])
            for at in range(start, end, 256):
                rows = batch.slice(at, min(256, end - at))
                packed = []
                for text in rows["text"].to_pylist():
                    found = words_of(text or "")
                    for word in dict.fromkeys(found):
                        words.setdefault(word, len(words))
                    numbers = np.fromiter(map(words.__getitem__, found), np.uint32, len(found))
                    packed.append(zlib.compress(numbers.tobytes(), 1))
                yield current, None, rows["doc_id"], packed
    if current is not None:
        yield current, words, None, []


def bucket_of(word: bytes, buckets: int) -> int:
    return zlib.crc32(word) % buckets


def by_bucket(words: dict[str, int], buckets: int) -> list[list[bytes]]:
    """The words of a chunk in the order of their numbers, dealt to buckets."""
    dealt: list[list[bytes]] = [[] for _ in range(buckets)]
    for word in words:
        data = word.encode()
        dealt[bucket_of(data, buckets)].append(data)
    return dealt


def packed_words(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, words, _, _ in coded(batches):
            if words is None:
                continue
            dealt = by_bucket(words, buckets)
            sizes = [np.array([len(w) for w in own], np.uint32).tobytes() for own in dealt]
            data = [zlib.compress(len(own).to_bytes(4, "little") + size + b"".join(own), 1) for own, size in zip(dealt, sizes)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([chunk] * buckets, pa.int64()), pa.array(range(buckets), pa.int32()), pa.array(data, pa.binary())],
                ["chunk", "bucket", "data"])

    return run


def encoded(path: str):
    """Answers each packed list of words with their ids: how many each word has, then all of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, known = encoding(path), {}
        for batch in batches:
            answers = []
            for data in map(zlib.decompress, batch["data"].to_pylist()):
                count = int.from_bytes(data[:4], "little")
                ends = np.cumsum(np.frombuffer(data, np.uint32, count, 4)) + 4 + 4 * count
                if len(known) > REMEMBERED:
                    known.clear()
                ids, start = [], 4 + 4 * count
                for end in ends.tolist():
                    word = data[start:end]
                    if word not in known:
                        parts = pre_tokens().findall(word.decode())
                        known[word] = np.array([i for part in parts for i in encoder.encode_ordinary(part)], np.uint32).tobytes()
                    ids.append(known[word])
                    start = end
                sizes = np.array([len(i) // 4 for i in ids], np.uint32).tobytes()
                answers.append(zlib.compress(count.to_bytes(4, "little") + sizes + b"".join(ids), 1))
            yield pa.RecordBatch.from_arrays([batch["chunk"], batch["bucket"], pa.array(answers, pa.binary())], ["chunk", "bucket", "ids"])

    return run


def packed_documents(buckets: int):
    """Each document's word numbers; the chunk's own row (bucket not null) lists the bucket of each number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["chunk", "bucket", "doc_id", "data"]
        for chunk, words, doc_ids, packed in coded(batches):
            if words is None:
                size = len(packed)
                yield pa.RecordBatch.from_arrays([pa.array([chunk] * size, pa.int64()), pa.nulls(size, pa.int32()), doc_ids, pa.array(packed, pa.binary())], names)
            else:
                order = np.array([bucket_of(w.encode(), buckets) for w in words], np.uint16 if buckets <= 1 << 16 else np.uint32)
                data = order.dtype.str.encode().ljust(4) + zlib.compress(order.tobytes(), 1)
                yield pa.RecordBatch.from_arrays([pa.array([chunk], pa.int64()), pa.array([-1], pa.int32()), pa.nulls(1, pa.int64()), pa.array([data], pa.binary())], names)

    return run


def id_table(order: np.ndarray, answers: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word number the start and count of its ids, and all ids."""
    starts, counts, flat, base = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64), [], 0
    dealt = np.argsort(order, kind="stable")
    ends = np.cumsum(np.bincount(order, minlength=int(answers.bucket.max()) + 1))
    for bucket, data in zip(answers.bucket, map(zlib.decompress, answers.ids)):
        size = int.from_bytes(data[:4], "little")
        own = np.frombuffer(data, np.uint32, size, 4).astype(np.int64)
        ids = np.frombuffer(data, np.uint32, offset=4 + 4 * size)
        numbers = dealt[ends[bucket - 1] if bucket else 0:ends[bucket]]
        if len(numbers) != size:
            raise ValueError("the documents fell into other chunks when they were read again")
        starts[numbers], counts[numbers] = base + np.cumsum(own) - own, own
        flat.append(ids)
        base += len(ids)
    return starts, counts, np.concatenate(flat) if flat else np.zeros(0, np.uint32)


def assembled(key: tuple, docs: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
    """The ids of each document of a chunk, in the order of its words."""
    numbers = docs.bucket.notna()
    head = docs.data[numbers].iloc[0]
    order = np.frombuffer(zlib.decompress(head[4:]), np.dtype(head[:4].strip().decode()))
    starts, counts, flat = id_table(order, answers)
    out = []
    for data in docs.data[~numbers]:
        words = np.frombuffer(zlib.decompress(data), np.uint32)
        sizes = counts[words]
        ends = np.cumsum(sizes)
        places = np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(starts[words] - ends + sizes, sizes)
        out.append(flat[places].astype("<u4").tobytes())
    return pd.DataFrame({"doc_id": docs.doc_id[~numbers].to_numpy(), "ids": out})


def encode(docs: DataFrame, ranks_file: str) -> DataFrame:
    """(doc_id, ids) for every row: the token ids of the text as little-endian 32-bit numbers; none for a null text.

    The result equals encoding each match of the vocabulary's split pattern by itself, without special tokens.
    """
    spark, rows = docs.sparkSession, chunked(docs)
    buckets = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    words = rows.mapInArrow(packed_words(buckets), "chunk long, bucket int, data binary")
    ids = words.repartition(buckets, "bucket").mapInArrow(encoded(ranks_file), "chunk long, bucket int, ids binary")
    numbers = rows.mapInArrow(packed_documents(buckets), "chunk long, bucket int, doc_id long, data binary")
    return numbers.groupBy("chunk").cogroup(ids.groupBy("chunk")).applyInPandas(assembled, "doc_id long, ids binary")


def decode(ids: bytes, ranks_file: str) -> bytes:
    """The bytes that token ids stand for, from the table of token bytes."""
    return b"".join(token_bytes(ranks_file)[np.frombuffer(ids, "<u4")].tolist())


@functools.cache
def decimals(size: int) -> np.ndarray:
    """The decimal digits of every id below ``size``."""
    return np.array([b"%d" % i for i in range(size)], object)


def digests(ranks_file: str):
    """Column function: number of ids, hash of their decimal digits joined by spaces, hash of the decoded bytes."""

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def run(column: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(
            len(ids) // 4,
            hashlib.sha256(b" ".join(decimals(len(token_bytes(ranks_file)))[np.frombuffer(ids, "<u4")].tolist())).hexdigest(),
            hashlib.sha256(decode(ids, ranks_file)).hexdigest(),
        ) for ids in column], columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return run
