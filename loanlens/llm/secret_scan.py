"""Secrets in texts, found through a trigram index so that few texts meet the slower expressions."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.regex_trigrams import trigram_query


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its expression, which group is the secret, and the fewest characters of that group.

    Matches are taken from the left without overlap; those with a shorter secret are dropped afterwards.
    """

    kind: str
    pattern: str
    group: int
    min_length: int


ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = (
    Rule("assign", ASSIGN, 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
)
#: Up to the END line, over headers, escaped line breaks and quotes; without one, as far as letters of a key go.
PRIVATE_KEY = (r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:(?:[^-]++|-(?!----(?:BEGIN|END) ))*+-----END [A-Z ]*PRIVATE KEY-----"
               r"|[A-Za-z0-9+/=\s]*)")
RULES = (*BASE_RULES, Rule("private_key", PRIVATE_KEY, 0, 27))
MASK = "[secret]"
BLOCK = 256


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings (trigram, doc_id): which texts hold which of ``trigrams``, letters in either case."""
    lowered = docs.select("doc_id", F.lower("text").alias("lowered"))
    held = F.array_compact(F.array(*[F.when(F.contains("lowered", F.lit(t)), F.lit(t)) for t in trigrams]))
    return lowered.select("doc_id", F.explode(held).alias("trigram"))


def candidates(postings: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Intersect the postings: for each doc_id the kinds whose trigram query it meets."""
    held = postings.groupBy("doc_id").agg(F.collect_set("trigram").alias("held"))

    def meets(rule: Rule) -> Column:
        has_all = lambda grams: reduce(Column.__and__, [F.array_contains("held", g) for g in sorted(grams)])
        return reduce(Column.__and__, [reduce(Column.__or__, map(has_all, clause)) for clause in trigram_query(rule.pattern)])

    kinds = F.array_compact(F.array(*[F.when(meets(r), F.lit(r.kind)) for r in rules]))
    return held.select("doc_id", kinds.alias("kinds_to_check"))


def _with_candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> tuple[DataFrame, dict[str, Column]]:
    """``docs`` with what the index says, and for each kind whether a row must be checked."""
    indexed = tuple(r for r in rules if trigram_query(r.pattern))
    trigrams = sorted({g for r in indexed for clause in trigram_query(r.pattern) for grams in clause for g in grams})
    check = {r.kind: F.lit(True) for r in rules}
    if indexed:
        found = candidates(trigram_index(docs.select("doc_id", "text"), trigrams), indexed)
        docs = docs.join(found, "doc_id", "left")
        check |= {r.kind: F.coalesce(F.array_contains("kinds_to_check", r.kind), F.col("doc_id").isNull()) for r in indexed}
    return docs, check


def _matches(rule: Rule) -> tuple[Column, Column]:
    """All matches of a rule in the column ``text``, and the text around them (one part more)."""
    return F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0)), F.split("text", rule.pattern, -1)


def _secret(rule: Rule, match: Column) -> Column:
    return F.regexp_extract(match, rule.pattern, rule.group) if rule.group else match


def _spans(rule: Rule, rank: int) -> Column:
    """Each match with its length, the length of the text before it, and whether it is long enough."""
    matches, around = _matches(rule)
    kept = F.transform(matches, lambda m: F.length(_secret(rule, m)) >= rule.min_length)
    zipped = F.arrays_zip(F.transform(around, lambda x: F.length(x)).alias("gap"),
                          F.transform(matches, lambda x: F.length(x)).alias("size"), kept.alias("kept"))
    return F.transform(F.slice(zipped, 1, F.size(matches)), lambda m, i: F.struct(
        F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), i.alias("i"),
        m["gap"].alias("gap"), m["size"].alias("size"), m["kept"].alias("kept")))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running(items: Column, first: int, step: Callable[[Column, Column], Column]) -> Column:
    """``first`` and the state after each of ``items``. Appending copies an array, so the states grow in blocks."""
    longer = lambda states, item: F.concat(states, F.array(step(F.element_at(states, -1), item)))
    last = lambda done: F.element_at(F.element_at(done, -1), -1)
    add = lambda done, block: F.concat(done, F.array(F.slice(F.aggregate(block, F.array(last(done)), longer), 2, BLOCK)))
    starts = lambda held: F.sequence(F.lit(1), F.greatest(F.size(held), F.lit(1)), F.lit(BLOCK))
    blocks = _with(items, lambda held: F.transform(starts(held), lambda at: F.slice(held, at, BLOCK)))
    return F.flatten(F.aggregate(blocks, F.array(F.array(F.lit(first).cast("long"))), add))


def _hidden(rule: Rule) -> Column:
    """Begin and end of each secret of a rule, in bytes of the column ``text``."""
    matches, around = _matches(rule)
    sizes = F.zip_with(around, matches, lambda before, match: F.octet_length(before) + F.octet_length(match))
    ends = _running(F.slice(sizes, 1, F.size(matches)), 0, lambda end, size: end + size)

    def span(end: Column, match: Column) -> Column:
        secret = _secret(rule, match)
        return F.when(F.length(secret) >= rule.min_length,
                      F.struct((end - F.octet_length(secret)).alias("begin"), end.alias("end")))

    return F.array_compact(F.zip_with(F.slice(ends, 2, F.size(matches)), matches, span))


def _masked(spans: Column) -> Column:
    """The column ``text`` with ``spans`` replaced; those that overlap or touch get one mask."""
    def mask(spans: Column, ends: Column, text: Column) -> Column:
        cut = lambda begin, end: F.substring(text, (begin + 1).cast("int"), (end - begin).cast("int")).cast("string")
        parts = F.zip_with(spans, ends, lambda span, end: F.when(
            span["begin"] > end, F.concat(cut(F.greatest(end, F.lit(0)), span["begin"]), F.lit(MASK))))
        return F.concat(F.array_join(parts, ""), cut(F.element_at(ends, -1), F.octet_length(text)))

    text = F.make_valid_utf8("text").cast("binary")  # bytes, unlike characters, are found without reading all before them
    ends = lambda spans: _running(spans, -1, lambda end, span: F.greatest(end, span["end"]))
    return _with(F.array_sort(spans), lambda s: _with(ends(s), lambda e: _with(text, lambda t: mask(s, e, t))))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every secret of ``docs`` (doc_id, text): doc_id, rank and kind of its rule, begin, end (code points, exclusive).

    Dropped matches and documents without any give rows with a null kind; null text counts as empty. Rows that share
    a doc_id, or have none, are searched one by one. Other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                        F.monotonically_increasing_id().alias("row"))
    checked, check = _with_candidates(texts, rules)
    found = [F.when(check[rule.kind] & F.col("text").rlike(rule.pattern), _spans(rule, rank))
             for rank, rule in enumerate(rules)]
    rows = (checked.select("doc_id", "row", F.flatten(F.array_compact(F.array(*found))).alias("spans"))
            .select("doc_id", "row", F.explode_outer("spans").alias("span")).select("doc_id", "row", "span.*"))
    end = F.expr("sum(gap + size) OVER (PARTITION BY doc_id, row, rank ORDER BY i)")
    placed = rows.withColumn("end", end).withColumn("begin", F.col("end") - F.col("size"))
    return placed.select("doc_id", "rank", F.when(F.col("kept"), F.col("kind")).alias("kind"), "begin", "end")


def redact_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``[secret]``; all rows and columns stay.

    All kinds are looked for in the text as given; secrets that overlap or touch are replaced as one.
    """
    checked, check = _with_candidates(docs, rules)
    hidden = [F.when(check[rule.kind] & F.col("text").rlike(rule.pattern), _hidden(rule)) for rule in rules]
    text = _with(F.flatten(F.array_compact(F.array(*hidden))),
                 lambda spans: F.when(F.size(spans) > 0, _masked(spans)).otherwise(F.col("text")))
    return checked.withColumn("text", text).select(*docs.columns)


def _listed(only: Column) -> Column:
    spans = F.array_sort(F.array_compact(F.collect_list(F.when(only, F.struct("begin", "rank", "end", "kind")))))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])), ",")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document of ``data_dir`` holds secrets.

    Returns doc_id, the number of spans of each base kind, a digest of the base spans, and all spans as
    kind:begin:end in order.
    """
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
    base = F.col("kind").isin([r.kind for r in BASE_RULES])
    counts = [F.count_if(F.col("kind") == r.kind).alias(f"n_{r.kind}") for r in BASE_RULES]
    return found.groupBy("doc_id").agg(
        *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("kind").isNotNull()).alias("spans"))
