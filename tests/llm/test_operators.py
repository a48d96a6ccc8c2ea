"""Corpus operators against brute force on small rows; all texts, ids and personal data are made up for the tests."""

from __future__ import annotations

import itertools
import math
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartlens.llm import (
    block_labeller,
    decontamination,
    html_blocks,
    line_dedup,
    mixing,
    ngram_join,
    page_layouts,
    personal_data,
    simple8b,
    token_counts,
    token_ids,
    toxicity,
    vector_search,
)

DOCS = "doc_id long, text string, source string"
ODD_TEXTS = [
    None, "", " \n\t ", "one", "One  two", "it's we'll 'tis ''s", "a\n\n b \n", "<|endoftext|>x  <|endoftext|>",
    "日本語 🎉🎉 １２ Ⅷ½ x  y", "x" * 3000, "word " * 4000, "A b c d e f", "a b  c d E f",
]
#: Names that the operators use themselves.
CLASHING = ("row", "size", "place", "token", "spans", "slice", "target", "score", "part", "start", "label", "lines")


def _words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(k, text, "s") for k, text in enumerate(ODD_TEXTS)]
    docs = spark.createDataFrame([*rows, rows[5], rows[5], (None, "no id", None)], DOCS)
    return docs.withColumns({name: F.lit("x") for name in CLASHING})


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_token_counts_are_those_of_the_library(odd_docs, tokenizer):
    found = token_counts.token_counts(odd_docs).collect()
    wanted = [(row.doc_id, len((row.text or "").encode()), len(tokenizer.encode(row.text or "", add_special_tokens=False).ids))
              for row in odd_docs.collect()]
    assert sorted((str(r.doc_id), r.n_bytes, r.n_tokens) for r in found) == sorted((str(a), b, c) for a, b, c in wanted)
    assert all(r.over_limit == (r.n_tokens > 512) for r in found)


def test_token_files_round_trip(spark, odd_docs, tokenizer, scratch_dir):
    docs = odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    token_ids.write_token_ids(docs, f"{scratch_dir}/token-files")
    start, wanted = 0, []
    for doc_id, text in sorted(docs.select("doc_id", "text").collect(), key=lambda row: row[0]):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        wanted.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_ids.read_token_ids(spark, f"{scratch_dir}/token-files").collect())) == wanted


def test_simple8b_round_trip():
    rng = np.random.default_rng(0)
    for n in (0, 1, 11, 12, 13, 1000):
        numbers = rng.integers(0, 1 << rng.integers(1, 60, n, dtype=np.uint64), dtype=np.uint64)
        assert (simple8b.decode(simple8b.encode(numbers), n) == numbers).all()
    with pytest.raises(ValueError):
        simple8b.encode(np.array([1 << 60], np.uint64))


def test_every_simple8b_word_takes_the_most_numbers():
    rng = np.random.default_rng(1)
    numbers = np.concatenate([rng.integers(0, 1 << bits, size) for bits, size in
                              [(1, 70), (16, 40), (0, 500), (9, 100), (59, 3), (4, 33), (12, 200), (0, 130)]]).astype(np.uint64)
    words, place = simple8b.encode(numbers), 0
    for word in words.tolist():
        count = simple8b.COUNTS[word >> 60]
        assert count == next(c for c in simple8b.COUNTS if all(x < 1 << 60 // c for x in numbers[place : place + c].tolist()))
        place += count
    assert place >= len(numbers) > place - count
    assert (simple8b.decode(words, len(numbers)) == numbers).all()


def _shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall("[^ \t-\r]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_brute_force(spark, odd_docs):
    rng, texts = random.Random(3), []
    for _ in range(12):
        base = _words(rng, rng.randint(30, 90)).split()
        for _ in range(rng.randint(1, 12)):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = _words(rng, 1)
            texts.append(" ".join(copy))
    shared = _words(rng, 60)
    texts += [f"{shared} {_words(rng, 60)}" for _ in range(15)]
    docs = odd_docs.select("doc_id", "text").where("doc_id is not null").union(
        spark.createDataFrame([(100 + k, text) for k, text in enumerate(texts)], "doc_id long, text string"))
    sets = {row.doc_id: _shingles(row.text) for row in docs.collect()}
    component = {doc_id: doc_id for doc_id in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            old, new = sorted((component[a], component[b]))[::-1]
            component = {doc_id: new if c == old else c for doc_id, c in component.items()}
    found = {row.doc_id: (row.n_shingles, row.component_id) for row in ngram_join.near_duplicates(docs).collect()}
    assert found == {doc_id: (len(own), component[doc_id]) for doc_id, own in sets.items()}


def test_reordered_benchmark_items_are_found(spark):
    rng = random.Random(4)
    first, second = _words(rng, 12), _words(rng, 12)
    items = spark.createDataFrame([(1, f"{first}. {second}"), (2, "too short"), (3, None)], "item_id long, text string")
    docs = spark.createDataFrame([
        (1, f"{_words(rng, 30)} {second.upper()} {_words(rng, 30)}, {first}", None), (2, f"{first} {_words(rng, 50)}", None),
        (3, _words(rng, 99) + " too short", None), (4, None, None)], DOCS)
    assert [(r.doc_id, r.item_id, r.coverage) for r in decontamination.contained_items(docs, items).collect()] == [(1, 1, 1.0)]


def test_no_item_that_tiles_cover_is_missed(spark):
    item, rows, wanted = [f"w{k}" for k in range(15)], [(9000, "x w3 w1, w2 W3 w4 y", None)], {(9000, 2)}
    for doc_id, changed in enumerate(itertools.combinations(range(15), 3)):
        rows.append((doc_id, " ".join("x" if k in changed else word for k, word in enumerate(item)), None))
        text = np.array([99 if k in changed else k for k in range(15)], np.uint64)
        if decontamination.covered_words(np.arange(15, dtype=np.uint64), text) >= 0.75 * 15:
            wanted.add((doc_id, 1))
    items = spark.createDataFrame([(1, " ".join(item)), (2, "w1 w2 w3 w4")], "item_id long, text string")
    found = decontamination.contained_items(spark.createDataFrame(rows, DOCS), items).collect()
    assert {(r.doc_id, r.item_id) for r in found if r.item_id == 1 or r.doc_id == 9000} == wanted and len(wanted) == 88


def test_tiles_are_longest_first_and_never_overlap():
    item, text = np.arange(10, dtype=np.uint64), np.array([0, 1, 2, 3, 99, 2, 3, 4, 5, 6, 98, 7, 8], np.uint64)
    assert decontamination.covered_words(item, text) == 5  # 2-6; what is left of 0-3 and 7-8 is too short


def test_repeated_passages_stay_once(spark, odd_docs):
    docs = spark.createDataFrame([
        (1, "a\nb\nc\nd\nx", None), (2, "y\na\nb\nc\nd", None), (3, "a\nb\nother", None), (4, "z\nz\nz\nz\nz\nz", None),
        (5, "\n\n\n\n", None), (6, None, None)], DOCS)
    found = {r.doc_id: (r.text, r.n_removed) for r in line_dedup.without_repeated_lines(docs).collect()}
    assert found == {1: ("a\nb\nc\nd\nx", 0), 2: ("y", 4), 3: ("a\nb\nother", 0), 4: ("z\nz\nz", 3), 5: ("\n\n\n\n", 0), 6: (None, 0)}
    assert line_dedup.without_repeated_lines(odd_docs).count() == odd_docs.count()


def test_personal_data_and_revealing_terms(spark):
    rng = random.Random(5)
    rows = [(k, f"{_words(rng, 20)} Zanzibar writes to jo@example.org from 10.0.0.1", None) for k in range(4)]
    rows += [(k, f"{_words(rng, 20)} writes to from", None) for k in range(4, 40)]
    rows += [(40, "é a.b@c.de_x@y.z 1.2.3.4.5 300.1.1.1, 4111-1111-1111-1111; +1 (234) 567-8901.", None), (41, None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    found = {r.doc_id: r.spans for r in personal_data.span_digest(personal_data.find_personal_data(docs)).collect()}
    assert len(found) == 42 and found[41] == found[4] == ""
    assert found[40] == "email:2:10,email:10:16,ip:17:24,card:38:57,phone:59:76"
    text = rows[0][1]
    assert f"term:{text.index('Zanzibar')}:{text.index('Zanzibar') + 8}" in found[0] and found[0].count("term") == 1
    clean = {r.doc_id: r.text for r in personal_data.without_personal_data(docs).collect()}
    assert clean[0].endswith("  writes to [EMAIL] from [IP]") and clean[4] == rows[4][1]


def test_revealing_terms_equal_brute_force(spark):
    """Words that stand with an address more often than by chance, and one text with very many words."""
    rng, words = random.Random(12), ["".join(x) for x in itertools.product("abcde", repeat=2)]
    texts = []
    for k in range(90):
        value = f"p{k % 9}@example.org" if k % 3 else "nobody"
        own = rng.sample(words, 6) + [f"name{k % 9}"] * (k % 4 > 0) + [f"rare{k}"]
        texts.append(" ".join([value, *rng.sample(own, len(own))]))
    texts += [" ".join(rng.choice(words) for _ in range(30_000)) + " name1", texts[1], "x@y.zz " * 700]
    distinct = {text: set(text.split()) for text in texts}
    n, shown = len(distinct), Counter(word for own in distinct.values() for word in own)
    revealing = set()
    for value in (word for word in shown if "@" in word and shown[word] >= 3):
        both = Counter(word for own in distinct.values() if value in own for word in own)
        revealing |= {word for word, m in both.items() if m >= 3 and math.log(m * n / (shown[value] * shown[word]))
                      / math.log(n / shown[value]) >= 0.8 and "@" not in word}
    docs = spark.createDataFrame([(k, text, None) for k, text in enumerate(texts)], DOCS)
    found = {row.doc_id: row.spans for row in personal_data.find_personal_data(docs).collect()}
    for k, text in enumerate(texts):
        spans = [(x.start(), x.end()) for x in re.finditer("[^ ]+", text) if x[0] in revealing]
        assert [(x.start, x.end) for x in found[k] if x.kind == "term"] == spans
    assert revealing and len(found[len(texts) - 1]) == 700


def test_common_words_are_not_counted_in_every_text(spark, monkeypatch):
    """The address and the texts are made up for the test."""
    written, write = {}, personal_data.materialize

    def keep(df, path):
        written[path.rsplit("/", 1)[1]] = table = write(df, path)
        return table

    monkeypatch.setattr(personal_data, "materialize", keep)
    monkeypatch.setattr(personal_data, "PARTS", 2)
    texts = [f"the text {i}" + " quokka someone@example.org" * (i < 4) for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(docs).collect()}
    assert {r.term for r in written["rare-terms"].collect()} == {"quokka", "someone@example.org"}
    assert [i for i, spans in found.items() if any(x.value == "quokka" for x in spans)] and "term" in {x.kind for x in found[0]}


def test_revealing_terms_are_found_without_their_value(spark):
    rng = random.Random(10)
    rows = [(k, f"{_words(rng, 20)} Zanzibar writes to jo@example.org", None) for k in range(4)]
    rows += [(k, f"{_words(rng, 20)} writes to", None) for k in range(4, 40)]
    rows += [(40, "é ZANZIBAR came", None), (None, "10.0.0.1 zanzibar", None)]
    docs = spark.createDataFrame(rows, DOCS)
    found = {r.doc_id: r.spans for r in personal_data.span_digest(personal_data.find_personal_data(docs)).collect()}
    assert (found[40], found[None], found[4]) == ("term:2:10", "ip:0:8,term:9:17", "")
    assert {r.doc_id: r.text for r in personal_data.without_personal_data(docs).collect()}[40] == "é  came"


def test_mix_meets_targets(spark, odd_docs):
    rng = random.Random(6)
    rows = [(k, _words(rng, rng.randint(0, 30)), rng.choice(["a", "b", "b", "c", "c", "c", "c", None])) for k in range(900)]
    docs = spark.createDataFrame(rows, DOCS)
    found = mixing.mix_sources(docs).collect()
    sizes, taken, targets = {}, {}, {}
    for r in found:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        targets[r.source] = r.target
        assert r.taken in (0, r.size, 2 * r.size)
    free, left, wanted = {"a": 5, "b": 2, "c": 1, None: 5}, 1.5 * sum(sizes.values()), {}
    while full := [s for s in free if left * free[s] / sum(free.values()) > 2 * sizes[s]]:
        for s in full:
            wanted[s] = 2 * sizes[s]
            del free[s]
        left = 1.5 * sum(sizes.values()) - sum(wanted.values())
    wanted |= {s: left * weight / sum(free.values()) for s, weight in free.items()}
    assert targets == pytest.approx(wanted)
    assert all(abs(taken[s] - wanted[s]) <= 30 for s in wanted)
    assert mixing.mixed_documents(docs).count() == sum(r.copies for r in found)
    assert mixing.mix_sources(odd_docs).count() == odd_docs.count()


def test_toxicity_is_learned(spark, odd_docs):
    rng = random.Random(7)
    rows = [(k, _words(rng, 40) + (" you grobble fool" if k % 4 == 0 else " you kind soul"), None) for k in range(1500)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.range(1500).selectExpr("id as doc_id", "int(id % 4 = 0) as toxic")
    found = toxicity.toxicity_scores(docs, labels).where("held_out").collect()
    assert len(found) > 200 and all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in found)
    assert np.mean([r.predicted == (r.doc_id % 4 == 0) for r in found]) > 0.98
    unlearned = toxicity.toxicity_scores(odd_docs, labels.limit(0)).collect()
    assert len(unlearned) == odd_docs.count() and {(r.score < 0.5, r.predicted) for r in unlearned} == {(True, 0)}
    assert toxicity.toxicity_scores(docs.limit(0), labels).count() == 0


@pytest.mark.parametrize("shard_rows", [vector_search.SHARD_ROWS, 600])
def test_nearest_vectors_equal_brute_force(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", shard_rows)
    rng = np.random.default_rng(8)
    vectors = {k: rng.normal(size=12).round(2) for k in range(5000)}
    vectors |= {k: vectors[0] for k in range(4000, 4100)}  # ties
    bad = [(9000, None), (9001, [None] * 12), (9002, [float("nan")] * 12), (None, [1.0] * 12)]
    table = spark.createDataFrame([*((k, v.tolist()) for k, v in vectors.items()), *bad], "vec_id long, embedding array<double>")
    found = {}
    for r in vector_search.top_products(table, F.col("vec_id") % 500 == 0, k=10).collect():
        found.setdefault(r.query_id, {})[r.rank] = (-r.score, r.vec_id)
    whole = {k: np.floor(v * 1024).astype(int) for k, v in vectors.items()}
    assert set(found) == set(range(0, 5000, 500))
    for query, ranks in found.items():
        wanted = sorted((-int(v @ whole[query]), k) for k, v in whole.items() if k != query)[:10]
        assert [ranks[k + 1] for k in range(10)] == wanted


def test_main_text_of_unseen_layouts(spark):
    rng, rows, wanted = random.Random(99), [(0, "u", None), (1, "u", "")], {0: "", 1: ""}
    for k in range(2, 60):
        whole, main = page_layouts.page(rng)
        rows.append((k, "u", whole))
        wanted[k] = " ".join(block.text for block in html_blocks.blocks(main))
    found = block_labeller.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert all(r.n_chars == len(r.text) for r in found) and len(found) == 60
    assert np.mean([r.text == wanted[r.page_id] for r in found]) > 0.95


def test_blocks_of_untidy_markup():
    found = html_blocks.blocks('<p><b>A&amp;B<br><p title="x>y">c <i>d</i>e<script>var a="<p>"</script><!-- <p>no --><div class="ad Top">f')
    assert [(block.path, block.text) for block in found] == [(("p",), "A&B"), (("p",), "c de"), (("div", ".ad", ".top"), "f")]


def test_deeply_nested_markup_takes_linear_time():
    page = "".join(f"<div class='c{k % 3}'><a>x</a> " for k in range(40_000)) + "</p></b>" * 40_000
    started = time.process_time()
    assert len(html_blocks.blocks(page)) == 40_000
    assert time.process_time() - started < 20  # a search of all open tags takes minutes


@pytest.mark.parametrize("tag", [
    "<svg-icon name='x'></svg-icon>", "<title-bar>", "<svg/>", "<svg class='a>b' />", '<MATH display="block"/>',
    "<svg a='/>'><text>no</text></svg>", "<title>no</title >", "<script/>no</script>"])
def test_text_after_elements_without_text_stays(tag):
    assert [block.text for block in html_blocks.blocks(f"<p>before</p>{tag}<p>after</p>")] == ["before", "after"]


def test_empty_tables(spark, odd_docs, scratch_dir):
    none = odd_docs.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    token_ids.write_token_ids(none, f"{scratch_dir}/no-tokens")
    for found in (
        token_counts.token_counts(none), token_ids.read_token_ids(spark, f"{scratch_dir}/no-tokens"),
        ngram_join.near_duplicates(none), decontamination.contained_items(odd_docs, items), mixing.mixed_documents(none),
        line_dedup.without_repeated_lines(none), personal_data.find_personal_data(none),
        vector_search.top_products(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)),
    ):
        assert found.count() == 0
