"""Find and remove personal data, and the terms that give it away.

E-mail addresses, IP addresses, card and phone numbers are found by pattern.
Words can reveal them too: if a word hardly occurs but in texts with a certain
address, it points to that address even when the address itself is gone, or was
never in the text. How much a term discloses about a value is their pointwise mutual information, as a
share of the value's own information; 1 means that the term occurs with the
value only. Both are estimated over the whole corpus.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.plans.workspace import materialize, run_folder

WORD = r"[^ \t-\r]+"
#: The patterns, in the order in which kinds are listed. Quantifiers are possessive where nothing follows that
#: could need what they took, and a run of characters is tried from its beginning only: time stays linear.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: What a text must contain to be searched for a kind at all.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[ -]?[0-9]){12}", "phone": r"\+[0-9]"}
#: Spans that are gathered at once.
SLICE = 256
#: One text in so many is read to tell common words.
PARTS = 16
SPAN = "struct<kind:string,start:int,end:int,value:string>"


def _valid(kind: str, span: Column) -> Column:
    value = span["value"]
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255)
    if kind == "card":
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def spans(text: Column, kind: str, pattern: str, keep: Callable[[Column], Column] | None = None) -> Column:
    """Matches of a pattern with their places in code points, the end exclusive; all, or those that ``keep`` accepts.

    Spans are gathered in slices, since adding to an array copies it.
    """
    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    nothing = F.array().cast(f"array<{SPAN}>")
    start = F.struct(F.lit(0).alias("at"), nothing.alias("spans"), F.array().cast(f"array<array<{SPAN}>>").alias("slices"))

    def add(done: Column, pair: Column) -> Column:
        begin = done["at"] + F.length(pair["between"])
        end = begin + F.length(pair["found"])
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), pair["found"].alias("value"))
        kept = keep(pair["found"]) if keep else F.lit(True)
        full = F.size(done["spans"]) >= SLICE
        return F.struct(
            end.alias("at"),
            F.when(~kept, done["spans"]).when(full, F.array(span)).otherwise(F.concat(done["spans"], F.array(span))).alias("spans"),
            F.when(kept & full, F.concat(done["slices"], F.array(done["spans"]))).otherwise(done["slices"]).alias("slices"))

    pairs = F.zip_with(F.slice(between, F.lit(1), F.size(found)), found,
                       lambda a, b: F.struct(a.alias("between"), b.alias("found")))
    return F.aggregate(pairs, start, add, lambda done: F.flatten(F.concat(done["slices"], F.array(done["spans"]))))


def _base_spans(text: Column) -> Column:
    nothing = F.array().cast(f"array<{SPAN}>")
    return F.concat(*(
        F.when(text.rlike(HINTS[kind]), F.filter(spans(text, kind, pattern), partial(_valid, kind)))
        .otherwise(nothing)
        for kind, pattern in PATTERNS.items()))


def _distinct_words() -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)))


def _revealing_terms(texts: DataFrame, found: DataFrame, disclosure: float, support: int, folder: str) -> DataFrame:
    """The terms that disclose a protected value; equal texts count once."""
    words = _distinct_words()
    values = found.select("content", "text", F.explode(F.array_distinct("spans.value")).alias("value"))
    known = materialize(
        values.groupBy("value").agg(F.count_distinct("content").alias("n_value")).where(F.col("n_value") >= support),
        f"{folder}/values")
    together = materialize(
        values.join(known, "value").select("value", "n_value", "content", F.explode(words).alias("term")).distinct()
        .groupBy("value", "n_value", "term").agg(F.count("*").alias("n_both")).where(F.col("n_both") >= support),
        f"{folder}/together")
    n = F.lit(float(texts.select("content").distinct().count()))
    # A term in more texts than this discloses too little about all of its values.
    most = F.max(F.col("n_both") * F.pow(n / F.col("n_value"), F.lit(1 - disclosure))) * (1 + 1e-9)
    terms = materialize(together.groupBy("term").agg(most.alias("most")), f"{folder}/terms")

    def counted(some: DataFrame, of: DataFrame) -> DataFrame:
        return (
            some.select("content", F.explode(words).alias("term")).join(of.select("term"), "term")
            .groupBy("term", "content").agg(F.lit(1)).groupBy("term").agg(F.count("*").alias("n_term")))

    # Most words of a text are common ones. A part of the texts is enough to see that they are in too many;
    # only the others are counted in all texts.
    part = counted(texts.where(F.pmod("content", F.lit(PARTS)) == 0), terms)
    rare = materialize(
        terms.join(part, "term", "left").where(F.coalesce("n_term", F.lit(0)) <= F.col("most")).select("term"),
        f"{folder}/rare-terms")
    counts = counted(texts, rare)
    shared = F.log(F.col("n_both") * n / (F.col("n_value") * F.col("n_term"))) / F.log(n / F.col("n_value"))
    return together.join(counts, "term").where(shared >= disclosure).select("term").distinct()


def find_personal_data(docs: DataFrame, disclosure: float = 0.8, support: int = 3) -> DataFrame:
    """Personal data in every text: doc_id, row and spans (kind, start, end, value).

    Takes ``doc_id`` and ``text``; other columns are ignored. Spans are ordered
    by kind, as in PATTERNS and then "term", and by start. A term span is a word
    that discloses at least the share ``disclosure`` of a value, whether or not
    its text holds the value too; only values and pairs seen in ``support``
    different texts are judged.
    Null and empty texts have no spans. Repeated rows give repeated results.
    ``row`` is a hash of doc_id and text.
    """
    folder = run_folder(docs.sparkSession, "personal-data")
    texts = docs.select(
        F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    texts = texts.withColumn("content", F.xxhash64("text")).withColumn("row", F.xxhash64("doc_id", "text"))
    base = materialize(
        texts.select("doc_id", "row", "content", _base_spans(F.col("text")).alias("spans"), "text")
        .withColumn("text", F.when(F.size("spans") > 0, F.col("text"))), f"{folder}/base")
    found = base.where("text is not null")
    revealing = materialize(_revealing_terms(texts, found, disclosure, support, folder), f"{folder}/revealing")
    by_row = materialize(
        texts.select("row", F.explode(_distinct_words()).alias("term")).join(revealing, "term")
        .groupBy("row").agg(F.collect_set("term").alias("terms")), f"{folder}/terms-by-row")
    # Rows with terms grow with the texts, so they are never broadcast.
    more = materialize(
        texts.join(by_row.hint("merge"), "row")
        .select("row", spans(F.col("text"), "term", WORD, lambda word: F.array_contains("terms", F.lower(word))).alias("more"))
        .dropDuplicates(["row"]), f"{folder}/terms-found")

    def apart(word: Column) -> Column:
        return ~F.exists("spans", lambda x: (x["start"] < word["end"]) & (word["start"] < x["end"]))

    return (
        base.select("doc_id", "row", "spans").join(more, "row", "left")
        .select("doc_id", "row", F.when(F.col("more").isNull(), F.col("spans")).otherwise(
            F.concat("spans", F.filter("more", apart))).alias("spans")))


def without_personal_data(docs: DataFrame, disclosure: float = 0.8, support: int = 3) -> DataFrame:
    """doc_id and text, values generalised to their kind, such as [EMAIL], and revealing terms removed."""
    found = find_personal_data(docs, disclosure, support).select("row", "spans").dropDuplicates(["row"])
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def replace(done: Column, span: Column) -> Column:
        until = F.substr(F.col("text"), done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        label = F.when((span["kind"] == "term") | (span["start"] < done["at"]), "").otherwise(
            F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.concat(done["text"], until, label).alias("text"))

    in_order = F.array_sort(F.transform("spans", lambda x: F.struct(
        x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind"))))
    clean = F.aggregate(in_order, start, replace, lambda x: F.concat(x["text"], F.substr(F.col("text"), x["at"] + 1)))
    return (
        docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
        .withColumn("row", F.xxhash64(F.col("doc_id").cast("long"), "text")).join(found, "row")
        .select("doc_id", F.when(F.size("spans") > 0, clean).otherwise(F.col("text")).alias("text")))


def span_digest(found: DataFrame) -> DataFrame:
    """Per row of ``find_personal_data``: counts by kind, a hash of the pattern spans, and all spans as text."""
    def listed(which: Column) -> Column:
        return F.array_join(F.transform(which, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, PATTERNS),
        F.sha2(listed(F.filter("spans", lambda x: x["kind"] != "term")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"), count("term"))
