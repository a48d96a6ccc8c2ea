"""Align the tokens of two tokenizers by the bytes that they stand for.

Both tokenizers cut the same bytes. Their tokens are put in one order by start;
where a token starts at the largest end so far, both have a boundary, and a new
group begins. Within a group every two tokens that overlap are linked.

How often two token ids are linked in the whole corpus tells which ids
correspond. The ids of all texts are written once; counts and results both come
from there.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache, reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cartlens.llm.pretokens import Split, code_points, distinct_pieces, tokenizer_text
from cartlens.llm.token_counts import byte_letters
from cartlens.llm.token_ids import Encoder
from cartlens.llm.words import pieces, text_bytes
from cartlens.plans.workspace import materialize, run_folder

#: Different pairs of ids whose counts are sent to the tasks at once; more take several passes.
MOST_PAIRS = 4_000_000
#: Pairs that a task counts before it hands them on.
PAIRS_AT_ONCE = 2_000_000
#: Distinct pieces of text whose ids each of the two encoders of a task keeps.
MOST_PIECES = 600_000
#: What the writer of the aligned tokens holds before it writes, in bytes.
ROW_GROUP_BYTES = 32 << 20
SPACE_MARK = "▁"
#: Text that is aligned at once in a task, in bytes.
PIECE_BYTES = 1 << 18
#: Rows that Spark hands to Python at once; their ids are held on both sides.
BATCH_ROWS = 1000


class SpaceSplitter:
    """Cuts texts before every run of spaces; no piece of such a vocabulary has a space after another character."""

    def split(self, texts: list[str]) -> Split:
        text, points, rows = code_points(texts)
        space = points == ord(" ")
        starts = space & ~np.concatenate(([False], space[:-1]))[: len(space)]
        starts[rows[:-1][np.diff(rows) > 0]] = True
        return distinct_pieces(text, points, np.flatnonzero(starts), rows)


class PieceEncoder(Encoder):
    """Encodes texts that begin with a space, as a sentencepiece model does that adds this space itself."""

    most_pieces = MOST_PIECES

    def __init__(self, model: bytes) -> None:
        self.model, self.splitter = SentencePieceProcessor(model_proto=model), SpaceSplitter()
        if any(SPACE_MARK in self.model.id_to_piece(k).lstrip(SPACE_MARK) for k in range(self.model.get_piece_size())):
            raise ValueError("the vocabulary has pieces with a space after another character")
        self.lead = len(self.model.encode("x"))
        self._reset()

    def _encoded(self, found: list[str]) -> tuple[list[int], np.ndarray, np.ndarray]:
        ids = [own[self.lead :] for own in self.model.encode(["x" + piece for piece in found], num_threads=1)]
        return list(range(len(found))), np.fromiter(chain.from_iterable(ids), np.uint32), np.array(list(map(len, ids)))

    def token_bytes(self) -> list[bytes]:
        """What each id stands for."""
        return [
            bytes([int(piece[3:5], 16)]) if self.model.is_byte(k) else piece.replace(SPACE_MARK, " ").encode()
            for k, piece in enumerate(map(self.model.id_to_piece, range(self.model.get_piece_size())))]


class ByteEncoder(Encoder):
    """Encodes texts with a byte-level vocabulary; strings of special tokens are ordinary text."""

    most_pieces = MOST_PIECES

    def __init__(self, tokenizer: str) -> None:
        plain = Tokenizer.from_str(tokenizer)
        plain.encode_special_tokens = True
        super().__init__(plain)

    def token_bytes(self) -> list[bytes]:
        """What each id stands for."""
        letters = byte_letters()
        tokens = map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
        return [bytes(letters[x] for x in token or "" if x in letters) for token in tokens]


class Side(NamedTuple):
    """Tokens of one tokenizer: their ids, and the bytes that they cover in all texts one after the other."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, sizes: np.ndarray) -> Side:
        ends = np.cumsum(sizes[ids])
        return cls(ids, ends - sizes[ids], ends)


def groups(a: Side, b: Side) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token on either side, numbered from 0."""
    starts, ends = np.concatenate((a.starts, b.starts)), np.concatenate((a.ends, b.ends))
    order = np.lexsort((ends, starts))
    reached = np.maximum.accumulate(ends[order])
    opens = np.concatenate(([False], starts[order][1:] >= reached[:-1]))[: len(order)]
    found = np.empty(len(order), np.int64)
    found[order] = np.cumsum(opens)
    return found[: len(a.ids)], found[len(a.ids) :]


def links(a: Side, b: Side) -> tuple[np.ndarray, np.ndarray]:
    """Places of all overlapping tokens (a, b), in order of a."""
    first = np.searchsorted(b.ends, a.starts, "right")
    counts = np.searchsorted(b.starts, a.ends, "left") - first
    before = np.cumsum(counts) - counts
    return np.repeat(np.arange(len(counts)), counts), np.arange(counts.sum()) + np.repeat(first - before, counts)


def _pair_codes(a: Side, b: Side) -> tuple[np.ndarray, np.ndarray]:
    """A number per link for its two ids, that of b in the upper half, and the place of its a."""
    at_a, at_b = links(a, b)
    return b.ids[at_b].astype(np.int64) << 32 | a.ids[at_a], at_a


class GroupTexts:
    """Writes groups as ``a1,a2|b1;a3|b2,b3``."""

    def __init__(self, n_ids: int) -> None:
        self.names = pa.array([f"{k}{mark}" for k in range(n_ids) for mark in (",", "|", ";", "")], pa.large_string())

    def digests(self, a: Side, b: Side, in_a: np.ndarray, in_b: np.ndarray, rows_a: np.ndarray, rows_b: np.ndarray) -> list[str]:
        """SHA-256 of each text's groups; ``rows_a`` and ``rows_b`` say where its tokens begin, and all end."""
        codes = np.empty(len(a.ids) + len(b.ids), np.int64)
        last_a, last_b = (np.append(x[1:] != x[:-1], True)[: len(x)] for x in (in_a, in_b))
        marks_b = np.where(last_b, 2, 0)
        marks_b[rows_b[1:][np.diff(rows_b) > 0] - 1] = 3
        codes[np.arange(len(a.ids)) + np.searchsorted(in_b, in_a, "left")] = a.ids.astype(np.int64) * 4 + last_a
        codes[np.arange(len(b.ids)) + np.searchsorted(in_a, in_b, "right")] = b.ids.astype(np.int64) * 4 + marks_b
        written = self.names.take(pa.array(codes))
        offsets = np.frombuffer(written.buffers()[1], np.int64)[rows_a + rows_b].tolist()
        data = memoryview(written.buffers()[2] or b"")
        return [hashlib.sha256(data[start:end]).hexdigest() if end > start else "" for start, end in zip(offsets, offsets[1:])]


class Aligner:
    """Encodes texts with both tokenizers and describes their groups."""

    def __init__(self, tokenizer: str, model: bytes) -> None:
        self.encoders = ByteEncoder(tokenizer), PieceEncoder(model)
        self.bytes = [pa.array(encoder.token_bytes(), pa.large_binary()) for encoder in self.encoders]
        self.sizes = [pc.binary_length(own).to_numpy() for own in self.bytes]
        self.writer = GroupTexts(max(map(len, self.bytes)))

    def _encoded(self, which: int, texts: list[str], data: memoryview, offsets: list[int]) -> tuple[np.ndarray, np.ndarray, list[bool]]:
        """Ids, the length of each text, and whether its tokens have its own bytes."""
        ids, lengths = self.encoders[which].encode(texts)
        joined = self.bytes[which].take(pa.array(ids.astype(np.int64)))
        bounds = np.frombuffer(joined.buffers()[1], np.int64)[np.concatenate(([0], np.cumsum(lengths)))].tolist()
        found = memoryview(joined.buffers()[2] or b"").cast("B")  # formats must agree for a comparison of bytes
        same = [found[a:b] == data[c:d] for a, b, c, d in zip(bounds, bounds[1:], offsets, offsets[1:])]
        return ids, lengths, same

    def align(self, doc_ids: pa.Array, column: pa.Array) -> pa.RecordBatch:
        present = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False) > 0
        texts = [" " + text if text else "" for text in column.to_pylist()]
        raw, offsets = text_bytes(pa.array(texts, pa.large_string()))
        data, offsets = memoryview(raw.tobytes()), offsets.tolist()
        sides = [self._encoded(which, texts, data, offsets) for which in (0, 1)]
        good = present & np.array(sides[0][2], bool) & np.array(sides[1][2], bool)
        ids, rows = [], []
        for own, lengths, _ in sides:
            ids.append(own[np.repeat(good, lengths)])
            rows.append(np.concatenate(([0], np.cumsum(np.where(good, lengths, 0)))))
        a, b = (Side.of(own, sizes) for own, sizes in zip(ids, self.sizes, strict=True))
        in_a, in_b = groups(a, b)
        changes = np.concatenate(([0], np.cumsum(np.concatenate(([True], in_a[1:] != in_a[:-1]))[: len(in_a)])))
        n_groups = np.diff(changes[rows[0]])
        n_links = np.diff(rows[0]) + np.diff(rows[1]) - n_groups  # every boundary but the common ones adds a link
        return pa.RecordBatch.from_arrays(
            [doc_ids, *(pa.ListArray.from_arrays(pa.array(r.astype(np.int32)), pa.array(i.astype(np.int32)))
                        for r, i in zip(rows, ids, strict=True)),
             pa.array(n_groups), pa.array(n_links), pa.array(self.writer.digests(a, b, in_a, in_b, *rows), pa.string())],
            ["doc_id", "a", "b", "n_groups", "n_links", "groups_sha256"])


@lru_cache(maxsize=1)
def _aligner(job: str, tokenizer: str, model: bytes) -> Aligner:
    """The aligner of a worker for one job, whose later tasks find the pieces that earlier ones have encoded."""
    return Aligner(tokenizer, model)


def _file_bytes(spark: SparkSession, path: str) -> bytes:
    """The content of a file; a path with a scheme is read by Spark."""
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).first()["content"])
    with open(path, "rb") as file:
        return file.read()


@contextmanager
def _small_batches(spark: SparkSession) -> Iterator[None]:
    """Tables written inside hand at most ``BATCH_ROWS`` rows to Python at once."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, BATCH_ROWS)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _sides(batch: pa.RecordBatch, sizes: list[np.ndarray]) -> tuple[Side, Side]:
    a, b = (Side.of(batch.column(name).flatten().to_numpy(), own) for name, own in zip("ab", sizes, strict=True))
    return a, b


def _small(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def _counted(waiting: list[np.ndarray]) -> pa.RecordBatch:
    pairs, counts = np.unique(np.concatenate(waiting), return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "n"])


def linked_ids(aligned: DataFrame, sizes: list[np.ndarray], folder: str) -> DataFrame:
    """How often two ids are linked: pair (the id of b in the upper half), count, and whether b has no larger one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _aligner.cache_clear()  # no text is encoded from here on
        waiting, size = [], 0
        for batch in _small(batches):
            waiting.append(_pair_codes(*_sides(batch, sizes))[0])
            size += len(waiting[-1])
            if size >= PAIRS_AT_ONCE:
                yield _counted(waiting)
                waiting, size = [], 0
        if waiting:
            yield _counted(waiting)
        pa.default_memory_pool().release_unused()

    counts = materialize(
        aligned.select("a", "b").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("count"))
        .withColumn("b", F.shiftright("pair", 32)), f"{folder}/counts")
    most = counts.groupBy("b").agg(F.max("count").alias("most"))
    return materialize(
        counts.join(most.hint("merge"), "b").select("pair", "count", (F.col("count") == F.col("most")).alias("best")),
        f"{folder}/pairs")


def _scored(aligned: DataFrame, pairs: DataFrame, sizes: list[np.ndarray]) -> DataFrame:
    """What each row's links have of one bounded block of pairs: row, n_best, count_sum."""
    table = pairs.toArrow()
    order = np.argsort(table.column("pair").to_numpy())
    shipped = aligned.sparkSession.sparkContext.broadcast(
        [table.column(name).to_numpy()[order] for name in ("pair", "count", "best")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts, best = shipped.value
        for batch in _small(batches):
            codes, at_a = _pair_codes(*_sides(batch, sizes))
            lengths = batch.column("a").value_lengths().to_numpy(zero_copy_only=False)
            bounds = np.searchsorted(at_a, np.concatenate(([0], np.cumsum(lengths))))
            at = np.minimum(np.searchsorted(known, codes), max(len(known) - 1, 0))
            here = known[at] == codes if len(known) else np.zeros(len(codes), bool)
            out = [batch.column("row")]
            for values in (best, counts):
                own = np.zeros(len(codes), np.int64)
                own[here] = values[at[here]]
                out.append(pa.array(np.diff(np.concatenate(([0], np.cumsum(own)))[bounds])))
            yield pa.RecordBatch.from_arrays(out, ["row", "n_best", "count_sum"])

    return aligned.select("row", "a", "b").mapInArrow(run, "row long, n_best long, count_sum long")


def aligned_tokens(docs: DataFrame, tokenizer: str | None = None, model: str | None = None) -> DataFrame:
    """How the tokens of a byte-level tokenizer (a) and of a piece tokenizer (b) correspond in every text.

    Takes ``doc_id`` and ``text``; other columns are ignored. ``tokenizer`` and
    ``model`` are the paths of a byte-level BPE file and of a sentencepiece
    model, by default byte_bpe_50k.json and piece_bpe_32k.model in the folder
    TOKENIZER_DIR. Both encode the text with a space before it; strings of
    special tokens are ordinary text. Null and empty texts have no tokens, nor
    have texts that the tokens of either side don't give back byte by byte.

    Returns doc_id, a and b (the ids), n_a and n_b (their numbers), n_groups, n_links, n_best, count_sum and
    groups_sha256. Byte offsets where tokens of both sides end cut the tokens
    into groups; overlapping tokens are linked. ``count_sum`` adds, over a
    text's links, how often the corpus links the same two ids; ``n_best`` are
    the links of which the id of b has no more frequent one. Repeated rows count
    and stay.
    """
    spark, home = docs.sparkSession, os.environ.get("TOKENIZER_DIR", "")
    files = (tokenizer_text(spark, tokenizer or os.path.join(home, "byte_bpe_50k.json")),
             _file_bytes(spark, model or os.path.join(home, "piece_bpe_32k.model")))
    shipped, job = spark.sparkContext.broadcast(files), uuid.uuid4().hex
    sizes = Aligner(*files).sizes
    folder = run_folder(spark, "token-alignment")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(job, *shipped.value)
        for batch in pieces(batches, "text", PIECE_BYTES):
            yield aligner.align(batch.column("doc_id"), batch.column("text"))
        pa.default_memory_pool().release_unused()

    with _small_batches(spark):
        aligned = materialize(
            docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(run, "doc_id long, a array<int>, b array<int>, n_groups long, n_links long, groups_sha256 string")
            .withColumns({"row": F.monotonically_increasing_id(), "n_a": F.size("a").cast("long"), "n_b": F.size("b").cast("long")}),
            f"{folder}/aligned", **{"parquet.block.size": ROW_GROUP_BYTES})
        pairs = linked_ids(aligned, sizes, folder)
        blocks = pairs.count() // MOST_PAIRS + 1
        scored = materialize(reduce(DataFrame.union, (
            _scored(aligned, pairs.where(F.pmod(F.xxhash64("pair"), F.lit(blocks)) == block), sizes)
            for block in range(blocks))), f"{folder}/scored")
    totals = scored.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return (
        aligned.join(totals.hint("merge"), "row")
        .select("doc_id", "a", "b", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))
