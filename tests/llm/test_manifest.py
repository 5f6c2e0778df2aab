"""The manifest against a tree built level by level from all rows."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from salescope.llm.manifest import folded_root, leaf_digest, manifest, siblings
from tests.llm.corpus import SCHEMA, odd_texts, prose


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(doc_id, text, lang, source, n_chars) -> str:
    fields = (doc_id, source, lang, n_chars, text)
    return digest(*("-" if value is None else f"{len(str(value).encode())}:{value}" for value in fields))


def plain_tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and for each node the siblings on its way up."""
    proofs, under = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        pairs = [range(k, min(k + 2, len(nodes))) for k in range(0, len(nodes), 2)]
        for pair in pairs:
            for k in pair:
                for leaf in under[k]:
                    proofs[leaf] += [nodes[other] for other in pair if other != k]
        nodes, under = [digest(*(nodes[k] for k in pair)) for pair in pairs], [sum((under[k] for k in pair), []) for pair in pairs]
    return nodes[0], proofs


@pytest.mark.parametrize("block_levels", [1, 3, 12])
def test_roots_and_witnesses_match_a_tree_of_all_rows(spark, block_levels):
    sizes = {None: 7, "": 1, "de": 33, "en": 70, "é": 8, "zz": 2}
    rows = [(1000 * k + 7 * i, prose(i, 5) if i % 5 else None, lang, "s" if i % 3 else None, i if i % 4 else None)
            for k, (lang, size) in enumerate(sizes.items()) for i in range(size)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5).selectExpr("*", "1 as tree", "2 as place", "3 as node", "4 as root")
    trees = {lang: plain_tree([plain_leaf(*r) for r in rows if r[2] == lang]) for lang in sizes}
    order = sorted(sizes, key=lambda lang: (lang is not None, (lang or "").encode()))
    root, above = plain_tree([trees[lang][0] for lang in order])
    # A changed row leads to another root.
    changed = leaf_digest(n_chars=F.coalesce("n_chars", F.lit(0)) + 1)
    result = manifest(docs.withColumn("other", changed), ["doc_id", "lang", "other"], block_levels).select(
        "row.*", "leaf", "subroot", "root", siblings("steps").alias("proof"), folded_root("leaf", "steps").alias("same"), folded_root("row.other", "steps").alias("apart")
    )
    got = {r.doc_id: r for r in result.collect()}
    assert len(got) == len(rows)
    for lang in sizes:
        for row, proof in zip((r for r in rows if r[2] == lang), trees[lang][1]):
            one = got[row[0]]
            assert (one.leaf, one.subroot, one.root) == (plain_leaf(*row), trees[lang][0], root)
            assert one.proof == "".join(proof + above[order.index(lang)]) and one.same == root != one.apart


def test_odd_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(i, text, "en", None, 0) for i, text in odd_texts()], SCHEMA)
    rows = manifest(docs, ["doc_id"], 2).withColumn("folded", folded_root("leaf", "steps")).collect()
    assert len(rows) == len(odd_texts()) and {r.folded for r in rows} == {rows[0].root}
    one = manifest(docs.where("doc_id = 2"), ["doc_id"]).first()
    assert one.leaf == one.subroot == one.root and one.steps == []
    assert manifest(docs.limit(0), ["doc_id"]).count() == 0
