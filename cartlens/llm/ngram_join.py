"""Near-duplicate documents by an exact Jaccard join on word n-grams.

Two documents link when the Jaccard similarity of their sets of word shingles
reaches a threshold; linked documents form components.

The join is a grouped prefix join. A document can only link with another if one
of its rarest shingles (its prefix) occurs there too, so:

1. Documents with equal sets become one class. Only classes are compared.
2. Shingles are counted over the whole corpus, dealt out by hash to bins of
   a bounded size. Shingles of a single class can't be shared, so a class needs only
   its repeated ones, and drops out when these can't reach the threshold.
3. Classes with equal prefix and size form one group. Groups that share a
   prefix shingle and whose sizes allow a link are candidates.
4. Groups are expanded and their members verified on their whole sets.

A group of thousands of near copies would give millions of pairs that all tell
the same. Candidates are therefore first compared with one hub per shingle;
pairs are listed only between members that are still in different components.
No link that would join two components is lost by that.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.llm.components import connected_components
from cartlens.llm.words import hash_words, mix, pieces, shingles
from cartlens.plans.workspace import materialize, remove_tables, run_folder


#: Shingles per bin, about; a task reads a bin whole.
BIN_SHINGLES = 1 << 21


def _set_ids(found: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One 64-bit value per row for its set of shingles."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(found + np.uint64(1)), dtype=np.uint64)))
    return mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def _profiles(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Set size and set value of each document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            found, first = shingles(hash_words(batch.column("text")), width)
            sizes = np.diff(first)
            ids = pa.array(_set_ids(found, first), mask=sizes == 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes), ids], ["doc_id", "n_shingles", "set_id"])
    return run


def _dealt(width: int, bins: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Shingles packed by bin, and the sets that they belong to as runs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # equal sets of a task are sent once
        for batch in pieces(batches, "text"):
            found, first = shingles(hash_words(batch.column("text")), width)
            ids = _set_ids(found, first)
            new = np.array([x not in seen and not seen.add(x) for x in ids.tolist()], bool)
            rows = np.repeat(np.arange(len(ids)), np.diff(first))
            found, rows = found[new[rows]], rows[new[rows]]
            bin_of = ((found >> np.uint64(32)) % np.uint64(bins)).astype(np.int32)
            order = np.argsort(bin_of, kind="stable")
            found, rows, bin_of = found[order], rows[order], bin_of[order]
            cuts = np.searchsorted(bin_of, np.arange(bins + 1))
            out: dict[str, list] = {"bin": [], "keys": [], "sets": [], "runs": []}
            for b in np.unique(bin_of).tolist():
                own = slice(cuts[b], cuts[b + 1])
                starts = np.flatnonzero(np.concatenate(([True], rows[own][1:] != rows[own][:-1])))
                out["bin"].append(b)
                out["keys"].append(found[own].tobytes())
                out["sets"].append(ids[rows[own][starts]].tobytes())
                out["runs"].append(np.diff(np.append(starts, len(rows[own]))).astype(np.int32).tobytes())
            yield pa.RecordBatch.from_pydict(out, pa.schema(
                [("bin", pa.int32()), ("keys", pa.binary()), ("sets", pa.binary()), ("runs", pa.binary())]))
    return run


def _repeated(table: pa.Table) -> pa.Table:
    """Of one bin, the shingles that several sets hold: a row for each with each of its sets, and their number."""
    joined = {name: b"".join(table.column(name).to_pylist()) for name in ("keys", "sets", "runs")}
    keys = np.frombuffer(joined["keys"], np.uint64)
    sets = np.repeat(np.frombuffer(joined["sets"], np.int64), np.frombuffer(joined["runs"], np.int32))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    order = order[np.concatenate((same, [False])) | np.concatenate(([False], same))]
    keys, sets = keys[order], sets[order]
    order = np.lexsort((sets, keys))
    keys, sets = keys[order], sets[order]
    distinct = np.concatenate(([True], (keys[1:] != keys[:-1]) | (sets[1:] != sets[:-1])))[: len(keys)]
    keys, sets = keys[distinct], sets[distinct]
    _, at, counts = np.unique(keys, return_inverse=True, return_counts=True)
    spread = counts[at]
    shared = spread > 1
    return pa.table({"set_id": sets[shared], "token": keys[shared].view(np.int64), "spread": spread[shared]})


def _least(size: Column, percent: int) -> Column:
    """Shingles that a set of this size must share to link with any other."""
    return F.ceil(size * percent / F.lit(100))


def _can_link(left_a: str, left_b: str, size_a: str, size_b: str, percent: int) -> Column:
    """Whether what both sets have left, from a shared shingle on, can still make a link.

    This holds at the first shared shingle of every pair that links.
    """
    return (100 + percent) * F.least(left_a, left_b) >= percent * (F.col(size_a) + F.col(size_b))


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The candidate pairs (a, b) whose whole sets reach the threshold."""
    one, other = (
        sets.select(F.col("set_id").alias(x), F.col("size").alias(f"size_{x}"), F.col("tokens").alias(f"tokens_{x}"))
        for x in ("a", "b"))
    shared = F.size(F.array_intersect("tokens_a", "tokens_b"))
    return (
        pairs.join(other, "b").join(one, "a")
        .where((100 + percent) * shared >= percent * (F.col("size_a") + F.col("size_b")))
        .select("a", "b"))


def _posts(rows: DataFrame, name: str) -> DataFrame:
    """A row per prefix shingle, with the number of repeated shingles left from there on."""
    return (
        rows.select(name, "size", "shared", F.posexplode("prefix").alias("at", "token"))
        .withColumn("left", F.col("shared") - F.col("at")))


def _hub_pairs(groups: DataFrame, members: DataFrame, percent: int, folder: str) -> DataFrame:
    """Members with the hubs of their group's prefix shingles, and with the first member of their group.

    The hub of a shingle is the group with the fewest shingles of its own: the
    likely original of a family of copies, and the same for most of its shingles.
    """
    posts = _posts(groups, "leader")
    hubs = materialize(
        posts.groupBy("token").agg(
            F.count("*").alias("n"),
            F.min(F.struct((F.col("size") - F.col("shared")).alias("own"), F.col("leader").alias("b"),
                           F.col("size").alias("hub_size"), F.col("left").alias("hub_left"))).alias("hub"))
        .where("n > 1").select("token", "hub.*"),
        f"{folder}/hubs")
    group_pairs = (
        posts.join(hubs, "token").where("leader != b").where(_can_link("left", "hub_left", "size", "hub_size", percent))
        .select("leader", "b").distinct())
    return (
        members.join(group_pairs, "leader").select(F.col("set_id").alias("a"), "b")
        .union(members.where("set_id != leader").select("set_id", "leader")))


def _components(sets: DataFrame, percent: int, folder: str) -> DataFrame:
    """(node, component) of the classes that link with others."""
    groups = materialize(
        sets.groupBy("group").agg(
            F.min("set_id").alias("leader"), F.first("size").alias("size"), F.max("shared").alias("shared"),
            F.first("prefix").alias("prefix")),
        f"{folder}/groups")
    members = sets.select("set_id", "group").join(groups.select("group", "leader"), "group").drop("group")
    links = materialize(
        _verified(_hub_pairs(groups, members, percent, folder), sets, percent), f"{folder}/hub-links")
    labels = connected_components(links, f"{folder}/hub-components")
    posts = (
        _posts(sets, "set_id").join(labels.withColumnRenamed("node", "set_id"), "set_id", "left")
        .withColumn("component", F.coalesce("component", "set_id")))
    open_tokens = materialize(
        posts.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high"))
        .where("low < high").select("token"), f"{folder}/open-tokens")
    still_open = materialize(posts.join(open_tokens, "token", "left_semi"), f"{folder}/open-posts")
    one, other = (
        still_open.select("token", *(F.col(c).alias(f"{c}_{x}") for c in ("set_id", "size", "left", "component")))
        for x in ("a", "b"))
    rest = (
        one.join(other, (one.token == other.token) & (F.col("component_a") < F.col("component_b"))
                 & _can_link("left_a", "left_b", "size_a", "size_b", percent))
        .select(F.col("set_id_a").alias("a"), F.col("set_id_b").alias("b")).distinct())
    more = materialize(_verified(rest, sets, percent), f"{folder}/other-links")
    return labels if more.isEmpty() else connected_components(links.union(more), f"{folder}/all-components")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """Shingle set size and near-duplicate component of every document.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest doc_id that
    links reach. Words are what white space separates, A-Z lower-cased; a text
    shorter than ``width`` words is one shingle. Null, empty and blank texts
    have no shingles and are alone. Repeated rows give repeated results; a null
    doc_id stays null and never names a component that has another id.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "near-duplicates")
    steps = f"{folder}/steps"  # tables that are no longer needed at the end
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    profiles = materialize(
        texts.mapInArrow(_profiles(width), "doc_id long, n_shingles long, set_id long"), f"{folder}/profiles")
    classes = materialize(
        profiles.where("set_id is not null").groupBy("set_id").agg(
            F.min("doc_id").alias("first_doc"), F.first("n_shingles").alias("size")), f"{steps}/classes")
    bins = (classes.agg(F.sum("size")).first()[0] or 0) // BIN_SHINGLES + 1
    repeated = (
        texts.mapInArrow(_dealt(width, bins), "bin int, keys binary, sets binary, runs binary")
        .groupBy("bin").applyInArrow(_repeated, "set_id long, token long, spread long"))
    rarest_first = F.array_sort(F.collect_list(F.struct("spread", "token")))
    least = _least(F.col("size"), percent)
    sets = materialize(
        repeated.groupBy("set_id").agg(F.count("*").alias("n"), rarest_first.alias("found"))
        .join(classes.select("set_id", "size"), "set_id").where(F.col("n") >= least)
        .select("set_id", "size", F.size("found").alias("shared"), F.col("found.token").alias("tokens"))
        .withColumn("prefix", F.slice("tokens", F.lit(1), (F.size("tokens") - least + 1).cast("int")))
        .withColumn("group", F.xxhash64("size", "prefix")),
        f"{steps}/sets")
    labels = _components(sets, percent, steps)
    named = labels.join(classes.withColumnRenamed("set_id", "node"), "node")
    first_docs = named.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    by_set = materialize(
        classes.join(labels.join(first_docs, "component").select(F.col("node").alias("set_id"), "component_id"),
                     "set_id", "left")
        .select("set_id", F.coalesce("component_id", "first_doc").alias("component_id")),
        f"{folder}/components")
    remove_tables(spark, steps)
    return (
        profiles.join(by_set, "set_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
