"""Write texts as token ids in compact binary blocks, and read them back.

Files are Parquet tables of blocks, written by Spark so that they work on any
shared storage and a lost executor costs only its own tasks. A block holds
whole documents in ascending doc_id order: their ids, their lengths, and their
tokens in Simple-8b words. Blocks name their part of the id range and the
number of tokens before them in that part; parts are in ascending order too.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartlens.llm import simple8b
from cartlens.llm.pretokens import Split, Splitter, tokenizer_text
from cartlens.llm.words import pieces

#: Distinct pieces of text whose ids a worker keeps before it starts afresh.
MOST_PIECES = 1_000_000

BLOCK_SCHEMA = "part int, start long, doc_ids array<long>, lengths array<long>, words binary"


class Encoder:
    """Encodes batches of texts; each distinct piece goes through the tokenizer once."""

    most_pieces = MOST_PIECES

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer, self.splitter = tokenizer, Splitter(tokenizer)
        (self.newline,) = tokenizer.encode("\n", add_special_tokens=False).ids
        self._reset()

    def _reset(self) -> None:
        self.known, self.places = np.empty(0, np.uint64), np.empty(0, np.int64)  # sorted hashes, and where their ids are
        self.ids, self.ends = np.empty(1 << 16, np.uint32), np.zeros((1 << 16) + 1, np.int64)

    def _encoded(self, found: list[str]) -> tuple[list[int], np.ndarray, np.ndarray]:
        """The order in which pieces were encoded, their ids and the length of each.

        Words are encoded in one go, a line each; white space piece by piece.
        """
        words, blanks = [], []
        for k, piece in enumerate(found):
            (blanks if piece.isspace() or "\n" in piece else words).append(k)
        lines = "\n".join(["", *(found[k] for k in words), ""])
        ids = np.array(self.tokenizer.encode(lines, add_special_tokens=False).ids, np.uint32) if words else np.empty(0, np.uint32)
        breaks = np.flatnonzero(ids == self.newline)
        single = [self.tokenizer.encode(found[k], add_special_tokens=False).ids for k in blanks]
        return (
            words + blanks,
            np.concatenate([np.delete(ids, breaks), np.array([x for own in single for x in own], np.uint32)]),
            np.concatenate([np.diff(breaks) - 1, np.array([len(own) for own in single], np.int64)]))

    def _learn(self, split: Split, new: np.ndarray) -> np.ndarray:
        """Encode and keep these distinct pieces; where the ids of each are."""
        order, ids, lengths = self._encoded([split.text[slice(*split.pieces[k])] for k in new.tolist()])
        n = len(self.known)
        used = self.ends[n]
        while len(self.ends) <= n + len(new):
            self.ends = np.concatenate((self.ends, np.zeros_like(self.ends)))
        while len(self.ids) < used + len(ids):
            self.ids = np.concatenate((self.ids, np.empty_like(self.ids)))
        self.ids[used : used + len(ids)] = ids
        self.ends[n + 1 : n + 1 + len(new)] = used + np.cumsum(lengths)
        places = np.empty(len(new), np.int64)
        places[order] = n + np.arange(len(new))
        by_hash = np.argsort(split.hashes[new])
        hashes = split.hashes[new][by_hash]
        at = np.searchsorted(self.known, hashes)
        self.known, self.places = np.insert(self.known, at, hashes), np.insert(self.places, at, places[by_hash])
        return places

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and the length of each."""
        split = self.splitter.split(texts)
        if len(self.known) > self.most_pieces:
            self._reset()
        at = np.searchsorted(self.known, split.hashes)
        seen = at < len(self.known)
        seen[seen] = self.known[at[seen]] == split.hashes[seen]
        places = np.empty(len(at), np.int64)
        places[seen] = self.places[at[seen]]
        new = np.flatnonzero(~seen)
        if len(new):
            places[new] = self._learn(split, new)
        at = places[split.codes]
        begins, lengths = self.ends[at], self.ends[at + 1] - self.ends[at]
        sums = np.concatenate(([0], np.cumsum(lengths)))
        ids = self.ids[np.repeat(begins - sums[:-1], lengths) + np.arange(sums[-1])]
        return ids, np.diff(sums[split.first])


@lru_cache(maxsize=1)
def _encoder(job: str, tokenizer: str) -> Encoder:
    """The encoder of a worker for one job, whose later tasks find the pieces that earlier ones have encoded."""
    return Encoder(Tokenizer.from_str(tokenizer))


def write_token_ids(docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = 2) -> None:
    """Write the token ids of every text, ``end_id`` after each, to a new ``folder``.

    Takes ``doc_id`` and ``text``; other columns are ignored. ``tokenizer`` is
    the path of a byte-level BPE file, by default byte_bpe_50k.json in the
    folder TOKENIZER_DIR. Null texts count as empty and consist of the end id.
    A null doc_id comes first; rows that repeat a doc_id are kept, ordered by
    their text. A table without rows makes a folder without blocks.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    shipped = docs.sparkSession.sparkContext.broadcast(tokenizer_text(docs.sparkSession, path))
    job = uuid.uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(job, shipped.value)
        part, start = TaskContext.get().partitionId(), 0
        for batch in pieces(batches, "text"):
            ids, lengths = encoder.encode(pc.fill_null(batch.column("text"), "").to_pylist())
            ids = np.insert(ids, np.cumsum(lengths), end_id)
            block = {"part": [part], "start": [start], "doc_ids": [batch.column("doc_id").to_pylist()],
                     "lengths": [lengths + 1], "words": [simple8b.encode(ids).tobytes()]}
            start += len(ids)
            yield pa.RecordBatch.from_pydict(block, pa.schema([
                ("part", pa.int32()), ("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                ("lengths", pa.list_(pa.int64())), ("words", pa.binary())]))

    (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
     .mapInArrow(run, BLOCK_SCHEMA).write.mode("errorifexists").parquet(folder))


def read_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the files: doc_id, start, n_tokens and ids_crc32.

    ``start`` counts the ids of all documents before it. ``ids_crc32`` is the
    unsigned CRC-32 of its ids as little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(folder)
    totals = blocks.select("part", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))
    before, offsets = 0, []
    for part, n in sorted(totals.groupBy("part").agg(F.sum("n")).collect()):  # one row per written part
        offsets.append((part, before))
        before += n
    offsets = F.broadcast(spark.createDataFrame(offsets, "part int, before long"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                lengths = np.array(block["lengths"], np.int64)
                ids = simple8b.decode(np.frombuffer(block["words"], np.uint64), int(lengths.sum())).astype("<u4")
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(ids[end - n : end].tobytes()) for end, n in zip(ends, lengths, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block["doc_ids"], pa.int64()), pa.array(block["start"] + ends - lengths),
                     pa.array(lengths), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return (
        blocks.join(offsets, "part").withColumn("start", F.col("start") + F.col("before"))
        .select("start", "doc_ids", "lengths", "words")
        .mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long"))
