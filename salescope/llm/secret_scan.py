"""Secrets in texts, told apart by who else holds them.

Patterns find candidates: assigned passwords and tokens, access keys, long hexadecimal runs
and other long strings of mixed characters. Hashes of their values are counted over the
whole corpus by distinct repositories and owners. A value that many owners hold is a copied
example; one that stays with its owner looks like a live credential.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.tables import corpus_table, saved

# A value held by this many owners, or by several owners in this many repositories, is a
# widely copied example. One owner's value is never one, however often the owner repeats it.
EXAMPLE_OWNERS = 3
EXAMPLE_REPOSITORIES = 20
REDACTED = "[secret]"
# Lists of matches are worked through in blocks of this many, so that long ones take about linear time.
BLOCK_SPANS = 256

_ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIXED = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{24,}+"
# Kind, pattern, the group that is the value, and the least length of the value.
BASE_KINDS = [
    ("assign", _ASSIGNED, 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
]
# Reported only where the value stays with its owner and no other kind covers it.
OWNED_KIND = ("owned", _MIXED, 0, 24)

_SPANS = "array<struct<start: int, rank: int, end: int, kind: string, value: string>>"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often and deep it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def _blocks(items: Column) -> Column:
    """The items in order, in lists of at most ``BLOCK_SPANS``; at least one item is needed."""
    return F.transform(F.sequence(F.lit(0), F.size(items) - 1, F.lit(BLOCK_SPANS)), lambda at: F.slice(items, at + 1, F.lit(BLOCK_SPANS)))


def _running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each number combined with all before it, for instance running sums.

    Every step copies the list built so far. So blocks are run through one by one, and what
    they come to is then carried from block to block.
    """

    def run(values: Column) -> Column:
        def extend(done: Column, value: Column) -> Column:
            return F.concat(done, F.array(F.when(F.size(done) > 0, combine(F.get(done, F.size(done) - 1), value)).otherwise(value)))

        return F.aggregate(values, F.array().cast("array<int>"), extend)

    def carry(parts: Column) -> Column:
        before = run(F.transform(parts, lambda part: F.get(part, F.size(part) - 1)))
        before = F.concat(F.array(F.lit(None).cast("int")), F.slice(before, 1, F.size(parts) - 1))
        return F.flatten(F.zip_with(parts, before, lambda part, done: F.transform(part, lambda value: F.coalesce(combine(done, value), value))))

    return _bound(F.transform(_blocks(numbers), run), carry)


def _sum(a: Column, b: Column) -> Column:
    return a + b


def _furthest(a: Column, b: Column) -> Column:
    return F.when(a.isNotNull() & b.isNotNull(), F.greatest(a, b))


def _spans(found: str, between: str, rank: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """The matches of one kind, left to right, as code-point spans with hashed values.

    Each match ends where it and all matches and texts before it end.
    """

    def span(match: Column, end: Column) -> Column:
        value = F.regexp_extract(match, pattern, group) if group else match
        named = F.struct(
            (end - F.length(match)).alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"),
            F.sha2(value, 256).alias("value"),
        )
        return F.when(F.length(value) >= least, named)

    # The text after the last match has no match beside it.
    lengths = F.zip_with(found, F.slice(between, 1, F.size(found)), lambda match, gap: F.length(match) + F.length(gap))
    ends = _bound(lengths, lambda each: _running(each, _sum))
    spans = F.filter(F.zip_with(found, ends, span), lambda each: each.isNotNull())
    return F.when(F.size(found) > 0, spans).otherwise(F.array().cast(_SPANS))


def _overlaps(own: Column, kind: str) -> Column:
    """Whether a span meets one of the ordered, separate spans of a kind, found by halving steps."""
    steps = F.array(*(F.lit(1 << bit) for bit in reversed(range(28))))
    before = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(kind, at + step - 1).start < own.end, at + step).otherwise(at))
    return F.coalesce(F.get(kind, before - 1).end > own.start, F.lit(False))


def found_spans(documents: DataFrame, columns: list[str]) -> DataFrame:
    """Each row's named columns as ``row``, its ``base`` spans in order, and other ``owned`` candidates."""
    kinds = [*BASE_KINDS, OWNED_KIND]
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = documents.select(F.struct(*dict.fromkeys(columns)).alias("row"), text.alias("text"))
    none = F.array().cast("array<string>")
    rows = rows.select("row", "text", *(
        F.when(F.col("text").rlike(pattern), F.regexp_extract_all("text", F.lit(pattern), F.lit(0))).otherwise(none).alias(f"found_{kind}")
        for kind, pattern, *_ in kinds
    ))
    rows = rows.select("row", *(f"found_{kind}" for kind, *_ in kinds), *(
        F.when(F.size(f"found_{kind}") > 0, F.split("text", pattern)).otherwise(none).alias(f"between_{kind}")
        for kind, pattern, *_ in kinds
    ))
    rows = rows.select("row", *(_spans(f"found_{k[0]}", f"between_{k[0]}", rank, *k).alias(k[0]) for rank, k in enumerate(kinds)))
    base = [kind for kind, *_ in BASE_KINDS]
    uncovered = F.filter(OWNED_KIND[0], lambda own: ~reduce(or_, (_overlaps(own, kind) for kind in base)))
    return rows.select("row", F.array_sort(F.concat(*base)).alias("base"), uncovered.alias("owned"))


def _examples(candidates: DataFrame) -> DataFrame:
    """Values that many owners, or several in many repositories, hold; counted before rows meet."""
    held = candidates.groupBy("value", "owner", "repository").agg(F.lit(1).alias("one"))
    owned = held.groupBy("value", "owner").agg(F.count("*").alias("repositories"))
    counted = owned.groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    spread = (F.col("owners") > 1) & (F.col("repositories") >= EXAMPLE_REPOSITORIES)
    return counted.where((F.col("owners") >= EXAMPLE_OWNERS) | spread).select("value")


def scanned(documents: DataFrame, columns: list[str], owner: str = "source", repository: str = "doc_id") -> DataFrame:
    """Each row's named columns as ``row``, its ``base`` spans, and the ``live`` and ``example`` ones.

    ``live`` spans stay with few owners, ``example`` spans are widely copied; together they
    are the base spans and the mixed strings outside them that are not copied. Null texts
    hold nothing. Rows without an owner count as one owner, repeated rows as one repository.
    """
    carried = [*columns, owner, repository]
    rows = saved(found_spans(documents, carried).withColumn("number", F.monotonically_increasing_id()), "spans")
    holding = rows.where((F.size("base") > 0) | (F.size("owned") > 0))
    candidates = holding.select(
        "number", F.col("row")[owner].alias("owner"), F.col("row")[repository].alias("repository"),
        F.explode(F.concat("base", "owned")).alias("span"),
    ).withColumn("value", F.col("span.value"))
    examples = saved(_examples(candidates).withColumn("copied", F.lit(True)), "examples")
    told = (
        candidates.select("number", "span", "value")
        .join(examples, "value", "left")
        .groupBy("number")
        .agg(
            F.array_sort(F.collect_list(F.when(F.col("copied").isNull(), F.col("span")))).alias("live"),
            F.array_sort(F.collect_list(F.when(F.col("copied") & (F.col("span.kind") != OWNED_KIND[0]), F.col("span")))).alias("example"),
        )
    )
    none = F.array().cast(_SPANS)
    clean = rows.where((F.size("base") == 0) & (F.size("owned") == 0)).select("row", "base", none.alias("live"), none.alias("example"))
    return holding.join(told, "number").select("row", "base", "live", "example").unionByName(clean)


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span.kind, span.start.cast("string"), span.end.cast("string"))), ",")


def _redacted(text: Column, spans: Column) -> Column:
    """The text with each of its ordered spans replaced; what overlaps an earlier span adds no mark.

    A position is found by reading the text up to it. So each block of spans is cut out
    first, and its spans are looked up in that part only.
    """

    def cut(ends: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), F.slice(ends, 1, F.size(ends) - 1))
        return F.zip_with(spans, starts, lambda span, done: F.struct(done.alias("done"), span.start.alias("start"), F.greatest(span.end, done).alias("end")))

    def replace(block: Column) -> Column:
        first = F.get(block, 0).done
        part = F.substring(text, first + 1, F.get(block, F.size(block) - 1).end - first)

        def piece(part: Column) -> Column:
            def kept(span: Column) -> Column:
                before = F.substring(part, span.done - first + 1, span.start - span.done)
                return F.when(span.start >= span.done, F.concat(before, F.lit(REDACTED))).otherwise(F.lit(""))

            return F.array_join(F.transform(block, kept), "")

        return _bound(part, piece)

    def joined(ends: Column) -> Column:
        pieces = _bound(cut(ends), lambda cuts: F.transform(_blocks(cuts), replace))
        rest = F.substring(text, F.get(ends, F.size(ends) - 1) + 1, F.length(text))
        return F.concat(F.array_join(pieces, ""), rest)

    return _bound(_bound(F.transform(spans, lambda span: span.end), lambda each: _running(each, _furthest)), joined)


def without_live_secrets(documents: DataFrame) -> DataFrame:
    """The documents with every live-looking secret replaced; copied examples stay."""
    rows = scanned(documents, documents.columns)
    text = F.when(F.size("live") > 0, _redacted(F.col("row.text"), F.col("live"))).otherwise(F.col("row.text"))
    return rows.select(F.col("row").withField("text", text).alias("row")).select("row.*").select(documents.columns)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of every document of the corpus, by kind and by who else holds them."""
    rows = scanned(corpus_table(spark, data_dir, "documents"), ["doc_id"])

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda span: span.kind == kind)).cast("long").alias(f"n_{kind}")

    every = F.array_sort(F.array_union("live", "example"))
    return rows.select(
        "row.doc_id",
        *(count(kind) for kind, *_ in BASE_KINDS),
        F.sha2(_written(F.col("base")), 256).alias("base_sha256"),
        _written(every).alias("spans"),
        F.size("live").cast("long").alias("n_live"),
        F.size("example").cast("long").alias("n_examples"),
    )
