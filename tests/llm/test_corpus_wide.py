"""Exact duplicates, ranked search and token alignment against brute force; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cartlens.llm import exact_dedup, ranked_search, token_alignment
from cartlens.llm.words import hash_words

DOCS = "doc_id long, text string"
ODD_TEXTS = [
    None, "", " \n\t ", "one", "o n\ne", "One", "\x0b\x0cone \r", "日本語 🎉🎉 x  y", "x" * 700, "x" * 699 + " x", "x" * 701,
    "ab" * 350, "\u0085", " \n", "<|endoftext|> a", "a▁b", "<0x41> <s>", "it's  a\n\n  b ", "  lead and trail  ", "é ﬁ ½", "\x00\x7f",
]
#: Names that the operators use themselves.
CLASHING = ("row", "place", "name", "level", "n", "a", "b", "m", "terms", "counts", "count", "block", "bare", "length", "best")


def _collected(frame, *drop) -> list[tuple]:
    return sorted((tuple(row) for row in frame.drop(*drop).collect()), key=str)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(11)
    words = ["".join(rng.choice("abcdé") for _ in range(rng.randint(1, 4))) for _ in range(60)]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 80))) for _ in range(60)]
    texts += [re.sub(" ", rng.choice([" ", "\n", "  "]), rng.choice(texts[:8])) for _ in range(60)]
    return [*enumerate(ODD_TEXTS + texts), (5, "One"), (5, "One"), (None, "One"), (None, "no id"), (7, "another text")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(5).withColumns({name: F.lit("x") for name in CLASHING})


@pytest.mark.parametrize("block_length", [7, 4096])
def test_exact_duplicates_equal_brute_force(docs, rows, block_length):
    groups: dict[str, list] = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub("[ \t-\r]", "", text or ""), []).append((-len(text or ""), doc_id is None, doc_id or 0, doc_id))
    wanted, kept = [], []
    for bare, own in groups.items():
        keep = min(own)[3]
        kept.append((keep, hashlib.sha256(bare.encode()).hexdigest()))
        wanted += [(doc_id, keep, len(own), hashlib.sha256(bare.encode()).hexdigest()) for *_, doc_id in own]
    found = exact_dedup.exact_duplicates(docs, block_length)
    assert _collected(found, "kept") == sorted(wanted, key=str)
    assert _collected(found.where("kept").select("doc_id", "text_sha256")) == sorted(kept, key=str)


def test_blocks_that_share_a_hash_keep_their_names(docs, monkeypatch):
    wanted, place = _collected(exact_dedup.exact_duplicates(docs, 50)), exact_dedup._place
    monkeypatch.setattr(exact_dedup, "_place", lambda block, attempt: place(F.substring(block, 1, 50 * attempt), attempt))
    assert _collected(exact_dedup.exact_duplicates(docs, 50), "kept") == sorted(
        ((a, b, c, e) for a, b, c, _, e in wanted), key=str)


def _terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda x: x[0].lower(), term)
            for term in re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


@pytest.mark.parametrize("block_rows", [1000, 3])
def test_ranked_documents_equal_brute_force(spark, docs, rows, block_rows, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(ranked_search, "MOST_COUNTS", 200)
    items = [(k, rows[30 + k][1][:60]) for k in range(8)] + [(8, None), (9, "!?"), (10, "ONE one x"), (11, "unheard"), (None, "日本語 a")]
    n_docs = sum(bool(_terms(text)) for _, text in rows)
    length = sum(len(_terms(text)) for _, text in rows)
    spread = Counter(term for _, text in rows for term in set(_terms(text)))
    wanted = []
    for item_id, query in items:
        scored = []
        for doc_id, text in rows:
            counts, n = Counter(_terms(text)), len(_terms(text))
            m = 25 + 75 * n * n_docs // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * spread[t] + 1)))
                        * (10**9 * counts[t] // (1000 * counts[t] + 8 * m)) for t in _terms(query) if t in counts)
            if score > 0:
                scored.append((-score, doc_id is not None, doc_id or 0, doc_id))
        wanted += [(item_id, rank, own[3], -own[0]) for rank, own in enumerate(sorted(scored)[:10], 1)]
    found = ranked_search.ranked_documents(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert _collected(found) == sorted(wanted, key=str)


def _groups(a: list[tuple[int, bytes]], b: list[tuple[int, bytes]]) -> tuple[list, list]:
    """Groups and links of two lists of tokens, byte by byte."""
    spans = []
    for side in (a, b):
        at, own = 0, []
        for token, raw in side:
            own.append((at, at + len(raw), token))
            at += len(raw)
        spans.append(own)
    cuts = sorted({end for _, end, _ in spans[0]} & {end for _, end, _ in spans[1]})
    groups = [[[x for start, end, x in own if low <= start and end <= high] for own in spans]
              for low, high in zip([0, *cuts], cuts)]
    return groups, [(x, y) for s, e, x in spans[0] for t, f, y in spans[1] if s < f and t < e]


@pytest.mark.parametrize("most_pairs", [4_000_000, 100])
def test_token_alignment_equals_brute_force(docs, rows, most_pairs, monkeypatch):
    monkeypatch.setattr(token_alignment, "MOST_PAIRS", most_pairs)
    home = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(home, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    model = SentencePieceProcessor(model_file=os.path.join(home, "piece_bpe_32k.model"))
    raw = [encoder.token_bytes() for encoder in (
        token_alignment.ByteEncoder(tokenizer.to_str()), token_alignment.PieceEncoder(model.serialized_model_proto()))]
    found = []
    for doc_id, text in rows:
        a = tokenizer.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = model.encode(text) if text else []
        if text and not b"".join(raw[0][x] for x in a) == b"".join(raw[1][x] for x in b) == f" {text}".encode():
            a = b = []
        found.append((doc_id, a, b, *_groups([(x, raw[0][x]) for x in a], [(x, raw[1][x]) for x in b])))
    counts = Counter(link for *_, links in found for link in links)
    most: dict[int, int] = {}
    for (_, b), n in counts.items():
        most[b] = max(n, most.get(b, 0))
    wanted = []
    for doc_id, a, b, groups, links in found:
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        wanted.append((doc_id, a, b, len(a), len(b), len(groups), len(links), sum(counts[x] == most[x[1]] for x in links),
                       sum(counts[x] for x in links), hashlib.sha256(written.encode()).hexdigest() if written else ""))
    assert sum(not a for _, a, *_ in wanted) >= 3
    assert _collected(token_alignment.aligned_tokens(docs)) == sorted(wanted, key=str)


def test_empty_tables(docs):
    none = docs.limit(0)
    items = docs.select(F.lit(1).alias("item_id"), "text")
    for found in (exact_dedup.exact_duplicates(none), ranked_search.ranked_documents(none, items),
                  ranked_search.ranked_documents(docs, items.limit(0)), token_alignment.aligned_tokens(none)):
        assert found.count() == 0


def test_words_built_from_swapped_halves_differ():
    one, other = "a", "b"
    for _ in range(10):
        one, other = one + other, other + one
    found = hash_words(pa.array([one, other, "x" * 300, "x" * 255 + "y" + "x" * 44])).hashes
    assert len(set(found.tolist())) == 4
