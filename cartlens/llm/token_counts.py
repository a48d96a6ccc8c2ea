"""Token counts of texts by a finite-state transducer compiled from a byte-level BPE vocabulary.

A state holds what the bytes so far can still become: every unfinished token,
the last finished token before it, and the tokens counted up to there. Reading
a byte leads to the next state and emits the change of the token count, so the
count of a text is the sum along its path. States are built when they are first
reached.

White space after a word resets the transducer: whatever the state before, the
next one is the start state. A chunk between two resets thus maps every entry
state to the same exit state, and the maps of chunks compose by adding their
counts. The counts of all texts in a batch come from one prefix sum over their
chunks, each distinct chunk being read once.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartlens.llm.pretokens import Splitter, tokenizer_text
from cartlens.llm.words import pieces

#: States and chunk counts that a worker keeps before it starts afresh.
MOST_STATES = 300_000
MOST_CHUNKS = 1_000_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary file."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class CountTransducer:
    """Counts the tokens of a chunk, byte by byte."""

    def __init__(self, vocabulary: dict) -> None:
        letters = byte_letters()
        raw = {word: bytes(letters[x] for x in word) for word in vocabulary["model"]["vocab"] if set(word) <= set(letters)}
        self.ranks = {}
        for rank, pair in enumerate(vocabulary["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks[raw[left], raw[right]] = rank
        self.tokens = set(raw.values())
        self.prefixes = {token[:k] for token in self.tokens for k in range(1, len(token))}
        self._reset()

    def _reset(self) -> None:
        self.states: list[tuple] = [((b"", b"", 0),)]
        self.numbers = {self.states[0]: 0}
        self.steps: dict[int, tuple[int, int]] = {}
        self.fits: dict[tuple[bytes, bytes], bool] = {}

    def _merged(self, text: bytes) -> list[bytes]:
        parts = [text[k : k + 1] for k in range(len(text))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(pair, 1 << 40), k) for k, pair in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 40:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _follows(self, last: bytes, token: bytes) -> bool:
        """Whether the tokenizer leaves these two tokens side by side."""
        if (last, token) not in self.fits:
            self.fits[last, token] = self._merged(last + token) == ([last, token] if last else [token])
        return self.fits[last, token]

    def _step(self, state: int, byte: int) -> tuple[int, int]:
        """Build a transition: the next state, and the change of the count."""
        grown = [(part + bytes((byte,)), last, count) for part, last, count in self.states[state]]
        token, _, count = next(x for x in grown if x[0] in self.tokens and self._follows(x[1], x[0]))
        live = [(part, last, n - count - 1) for part, last, n in grown if part in self.prefixes]
        new = (*live, (b"", token, 0))
        number = self.numbers.setdefault(new, len(self.states))
        if number == len(self.states):
            self.states.append(new)
        self.steps[state << 8 | byte] = number, count + 1
        return number, count + 1

    def count(self, chunk: bytes) -> int:
        if len(self.states) > MOST_STATES:
            self._reset()
        state = total = 0
        steps = self.steps
        for byte in chunk:
            state, emitted = steps.get(state << 8 | byte) or self._step(state, byte)
            total += emitted
        return total


class Counter:
    """Counts the tokens of batches of texts; each distinct chunk is read once."""

    def __init__(self, tokenizer: str) -> None:
        self.splitter = Splitter(Tokenizer.from_str(tokenizer))
        self.transducer = CountTransducer(json.loads(tokenizer))
        self.known: dict[int, int] = {}

    def count(self, texts: list[str]) -> np.ndarray:
        split = self.splitter.split(texts)
        if len(self.known) > MOST_CHUNKS:
            self.known.clear()
        counts = np.empty(len(split.hashes), np.int64)
        for k, value in enumerate(split.hashes.tolist()):
            count = self.known.get(value)
            if count is None:
                start, end = split.pieces[k]
                chunk = split.text[start:end]
                count = 1 if chunk in self.splitter.special else self.transducer.count(chunk.encode())
                self.known[value] = count
            counts[k] = count
        sums = np.concatenate(([0], np.cumsum(counts[split.codes])))
        return np.diff(sums[split.first])


@lru_cache(maxsize=1)
def _counter(job: str, tokenizer: str) -> Counter:
    """The counter of a worker for one job, whose later tasks use the states and chunks of earlier ones."""
    return Counter(tokenizer)


def token_counts(docs: DataFrame, tokenizer: str | None = None, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every text, and whether it has more than ``limit`` tokens.

    Takes ``doc_id`` and ``text``; other columns are ignored. ``tokenizer`` is
    the path of a byte-level BPE file, by default byte_bpe_50k.json in the
    folder TOKENIZER_DIR. Counts are those of the tokenizers library without
    begin, end or added tokens; a special token's string inside a text is one
    token, as there. Null texts count as empty. Repeated rows stay.
    """
    file = tokenizer_text(docs.sparkSession, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    shipped = docs.sparkSession.sparkContext.broadcast(file)
    job = uuid.uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(job, shipped.value)
        for batch in pieces(batches, "text"):
            texts = pc.fill_null(batch.column("text"), "")
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pc.binary_length(texts).cast(pa.int64()), pa.array(counter.count(texts.to_pylist()))],
                ["doc_id", "n_bytes", "n_tokens"])

    return (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
        .withColumn("over_limit", F.col("n_tokens") > limit))
