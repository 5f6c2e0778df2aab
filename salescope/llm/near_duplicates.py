"""Near-duplicate groups of documents by bottom-k sketches and exact Jaccard similarity.

Every document is a set of five-word shingles. One hash function orders all shingles, and
a document's sketch is its ``k`` smallest hash values. Documents with the same set are one
class from the start. Two classes are compared only if an inverted list of a retained
value holds both; the union of two sketches estimates their similarity, and the whole sets
decide. Groups are the connected components of the confirmed links.

The inverted lists stay short and few comparisons repeat:

- A class is listed only under its rarest retained values, as many as it needs so that a
  partner at the threshold shares one of them. What thousands of texts quote never fills
  that many places, unless the text is mostly quotation.
- Each list first compares its members with one of them, the one with the fewest values
  of its own: the original of edited copies, or the quoted passage by itself. This joins
  large groups with one comparison per member instead of one per pair.
- Members that are still in different groups are listed again, now under the rarest values of
  their whole sets. There the least overlap is exact, so edited copies of one original, which
  share little but what they kept of it, do not meet pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.components import connected_components
from salescope.llm.tables import corpus_table, saved
from salescope.llm.words import mix, shingle_set, utf8_texts, word_hashes

SKETCH_SIZE = 192
# Similarity at which two texts are linked, in hundredths.
THRESHOLD = 75
# A chance overlap or estimate may fall this many standard deviations short before a true link is lost.
SIGMAS = 4.0
# A sketch size that no set exceeds: the sketch is the whole set, and bounds on overlaps are exact.
WHOLE_SET = (1 << 31) - 1
ROWS_PER_BATCH = 512

_SKETCH_SCHEMA = "doc_id long, n_shingles long, set_a long, set_b long, sketch array<long>"


def _shingles(texts: pa.Array) -> Iterator[np.ndarray]:
    for text in utf8_texts(texts):
        yield shingle_set(word_hashes(text)).view(np.int64)


def _batches(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for start in range(0, rows.num_rows, ROWS_PER_BATCH):
        yield rows.slice(start, ROWS_PER_BATCH)


def document_sketches(documents: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """Per row: its id, number of distinct shingles, a 128-bit name of the set, and its sketch."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for rows in batches for part in _batches(rows)):
            counts, first, second, sketches = [], [], [], []
            for values in _shingles(batch.column(1)):
                counts.append(len(values))
                scattered = mix(values.view(np.uint64))
                first.append(scattered.sum(dtype=np.uint64).view(np.int64))
                second.append(mix(scattered).sum(dtype=np.uint64).view(np.int64))
                sketches.append(np.partition(values, size)[:size] if len(values) > size else values)
            ends = np.cumsum([0, *map(len, sketches)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(first, pa.int64()), pa.array(second, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sketches)))],
                names=["doc_id", "n_shingles", "set_a", "set_b", "sketch"],
            )

    ids = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return ids.mapInArrow(sketch, _SKETCH_SCHEMA)


def shingle_sets(documents: DataFrame) -> DataFrame:
    """Per row: its id and the distinct shingle hashes of its whole text."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for rows in batches for part in _batches(rows)):
            values = list(_shingles(batch.column(1)))
            ends = np.cumsum([0, *map(len, values)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(values)))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], names=["node", "shingles"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(sets, "node long, shingles array<long>")


def shared_at_least(n_a: Column, n_b: Column, size: int) -> Column:
    """Sketch values that two sets of these sizes share if they are similar enough.

    Exact while the larger set fits its sketch; beyond that, the expected number less
    ``SIGMAS`` standard deviations of drawing the sketch from the set.
    """
    larger = F.greatest(n_a, n_b).cast("double")
    kept = F.least(larger, F.lit(size))
    share = (n_a + n_b) * F.lit(THRESHOLD / (100 + THRESHOLD)) / larger
    spread = F.sqrt(F.greatest(F.lit(0.0), kept * share * (1 - share) * (1 - kept / larger)))
    return F.ceil(kept * share - SIGMAS * spread - 1e-9)


def _inverted_lists(classes: DataFrame, size: int) -> DataFrame:
    """``(value, node, n, own, reach)``: each class under the rarest values of its sketch.

    ``own`` counts its values that no other class retains; ``reach`` is the most values it
    can share with another member whose first common value is this one.
    """
    rows = classes.select("node", F.explode("sketch").alias("value"))
    spread = saved(rows.groupBy("value").agg(F.count("*").alias("spread")).where("spread > 1"), "spread")
    n, least_ratio = F.col("n"), THRESHOLD / 100
    needed = F.least(shared_at_least(n, n * least_ratio, size), shared_at_least(n, n / least_ratio, size))
    return (
        rows.join(spread, "value")
        .groupBy("node")
        .agg(F.sort_array(F.collect_list(F.struct("spread", "value"))).alias("shared"))
        .join(classes.select("node", "n"), "node")
        .withColumn("needed", F.greatest(F.lit(1), needed).cast("int"))
        .where(F.size("shared") >= F.col("needed"))
        .withColumn("own", (F.least(n, F.lit(size)) - F.size("shared")).cast("int"))
        .select("node", "n", "own", F.size("shared").alias("held"),
                F.posexplode(F.expr("slice(shared, 1, size(shared) - needed + 1)")).alias("place", "item"))
        .select("item.value", "node", "n", "own", (F.col("held") - F.col("place")).alias("reach"))
    )


def _possible(a: str, b: str, size: int) -> Column:
    """Whether two list members can still be similar enough, by their sizes and places."""
    n_a, n_b = F.col(f"{a}.n"), F.col(f"{b}.n")
    return (
        (n_a * 100 >= n_b * THRESHOLD)
        & (n_b * 100 >= n_a * THRESHOLD)
        & (F.least(F.col(f"{a}.reach"), F.col(f"{b}.reach")) >= shared_at_least(n_a, n_b, size))
    )


def _groups_possible(a: str, b: str) -> Column:
    """:func:`_possible` for the members of two groups in a list of whole sets, by their bounds."""
    low_a, low_b, high_a, high_b = (F.col(f"{side}.{bound}") for bound in ("low", "high") for side in (a, b))
    return (
        (high_a * 100 >= low_b * THRESHOLD)
        & (high_b * 100 >= low_a * THRESHOLD)
        & (F.least(F.col(f"{a}.reach"), F.col(f"{b}.reach")) >= shared_at_least(low_a, low_b, WHOLE_SET))
    )


def _confirmed(pairs: DataFrame, classes: DataFrame, documents: DataFrame, size: int) -> DataFrame:
    """The pairs ``(a, b)`` whose whole shingle sets are similar enough."""
    sketches = classes.select("node", "n", "sketch")
    union = f"slice(sort_array(array_union(x.sketch, y.sketch)), 1, {size})"
    common = f"size(array_intersect({union}, array_intersect(x.sketch, y.sketch)))"
    # The union has at least as many values as the larger set; sketches of whole sets do not err.
    unseen = f"(1 - {size} / greatest(x.n, y.n, {size}) * {THRESHOLD / 100})"
    error = f"if(x.n + y.n <= {size}, 0, {SIGMAS} * sqrt({THRESHOLD / 100 * (1 - THRESHOLD / 100) / size} * {unseen}))"
    estimated = F.expr(f"{common} >= ({THRESHOLD / 100} - {error}) * size({union})")
    close = saved(
        pairs.join(sketches.alias("x"), F.col("a") == F.col("x.node"))
        .join(sketches.alias("y"), F.col("b") == F.col("y.node"))
        .where(estimated)
        .select("a", "b"),
        "close",
    )
    named = close.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = saved(shingle_sets(documents.join(named, "doc_id", "left_semi")), "sets")
    shared = F.expr("size(array_intersect(x.shingles, y.shingles))")
    total = F.expr("size(x.shingles) + size(y.shingles)")
    return (
        close.join(sets.alias("x"), F.col("a") == F.col("x.node"))
        .join(sets.alias("y"), F.col("b") == F.col("y.node"))
        .where(shared * (100 + THRESHOLD) >= total * THRESHOLD)
        .select("a", "b")
    )


def _with_groups(lists: DataFrame, groups: DataFrame) -> DataFrame:
    return lists.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))


def _members_apart(lists: DataFrame, size: int) -> DataFrame:
    """List members that may have a partner in the same list but in another group."""
    room = F.col("reach") * ((100 + THRESHOLD) / THRESHOLD) - F.col("n")
    # A member whose list holds nobody small enough or roomy enough for it has no partner there.
    # That is certain only if every possible partner's sketch is its whole set, like its own.
    exact = F.col("n") * 100 <= THRESHOLD * size
    bounds = lists.groupBy("value").agg(
        F.min("n").alias("smallest"),
        F.max(F.when(exact, room).otherwise(F.lit(float("inf")))).alias("roomiest"),
        F.min("component").alias("first"),
        F.max("component").alias("last"),
    )
    open_lists = saved(bounds.where("first <> last").drop("first", "last"), "open-lists")
    return (
        lists.join(open_lists, "value")
        .where(~exact | ((F.col("smallest") <= room) & (F.col("n") <= F.col("roomiest"))))
        .select("value", "component", "node", "n", "reach")
    )


def _across_groups(lists: DataFrame, groups: DataFrame, documents: DataFrame, size: int) -> DataFrame:
    """Pairs of possible partners that share a list but not yet a group."""
    apart = saved(_members_apart(_with_groups(lists, groups), size).select(F.col("node").alias("doc_id")).distinct(), "apart")
    sets = shingle_sets(documents.join(apart, "doc_id", "left_semi"))
    whole = saved(sets.select("node", F.size("shingles").cast("long").alias("n"), F.col("shingles").alias("sketch")), "whole-sets")
    lists = saved(_with_groups(_inverted_lists(whole, WHOLE_SET), groups), "whole-lists")
    members = saved(_members_apart(lists, WHOLE_SET), "members")
    present = members.groupBy("value", "component").agg(F.min("n").alias("low"), F.max("n").alias("high"), F.max("reach").alias("reach"))
    present = saved(present, "present")
    meetings = present.alias("p").join(
        present.alias("q"), F.expr("p.value = q.value and p.component < q.component") & _groups_possible("p", "q")
    )
    meetings = meetings.select("p.value", F.col("p.component").alias("left"), F.col("q.component").alias("right"))
    x, y = members.alias("x"), members.alias("y")
    return (
        meetings.alias("m")
        .join(x, F.expr("m.value = x.value and m.left = x.component"))
        .join(y, F.expr("m.value = y.value and m.right = y.component") & _possible("x", "y", WHOLE_SET))
        .select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
        .distinct()
    )


def near_duplicate_groups(documents: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """Per row of ``documents(doc_id, text, ...)``: ``doc_id, n_shingles, component_id, kept``.

    ``component_id`` is the smallest id of the row's group, itself included, and ``kept``
    marks that document. A text without words (or null) has no shingles and is a group of
    its own. Rows that repeat an id and text share one fate. A row without an id is compared
    with nothing: its ``component_id`` is null and it is kept. Other columns are ignored.
    """
    # Sketches are large: they are stored for one document of each class only.
    same_set = ["set_a", "set_b"]
    named = saved(document_sketches(documents, size).drop("sketch"), "sets")
    filled = named.where("doc_id is not null and n_shingles > 0")
    copies = saved(filled.groupBy(*same_set).agg(F.min("doc_id").alias("node"), F.count("*").alias("copies")), "copies")
    firsts = copies.select("node", *same_set)
    classes = saved(
        document_sketches(documents, size)
        .join(firsts.withColumnRenamed("node", "doc_id"), ["doc_id", *same_set], "left_semi")
        .dropDuplicates(["doc_id", *same_set])
        .select(F.col("doc_id").alias("node"), F.col("n_shingles").alias("n"), "sketch"),
        "classes",
    )
    lists = saved(_inverted_lists(classes, size), "lists")
    centre = F.min(F.struct("own", "n", "node", "reach"))
    centres = saved(lists.groupBy("value").agg(centre.alias("c")).select("value", "c.*"), "centres")
    stars = (
        lists.alias("x")
        .join(centres.alias("y"), "value")
        .where((F.col("x.node") != F.col("y.node")) & _possible("x", "y", size))
        .select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
        .distinct()
    )
    links = saved(_confirmed(stars, classes, documents, size), "star-links")
    rest = _across_groups(lists, connected_components(links), documents, size)
    links = links.unionAll(saved(_confirmed(rest, classes, documents, size), "more-links"))
    groups = connected_components(links)

    # Only classes with copies or links need another id than their row's own.
    moved = saved(
        copies.join(groups, "node", "left")
        .where("copies > 1 or component is not null")
        .select(*same_set, F.coalesce("component", "node").alias("component")),
        "moved",
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (
        named
        .join(moved, same_set, "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def distinct_documents(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` without those that a near duplicate with a smaller id stands for."""
    dropped = saved(near_duplicate_groups(documents).where("not kept").select("doc_id").distinct(), "dropped")
    return documents.join(dropped, "doc_id", "left_anti").select(documents.columns)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document of the corpus."""
    return near_duplicate_groups(corpus_table(spark, data_dir, "documents"))
