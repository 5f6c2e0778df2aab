"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random

from salescope.llm.components import connected_components
from salescope.llm.near_duplicates import distinct_documents, near_duplicate_groups
from tests.llm.corpus import odd_texts, prose, table


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def all_pairs(rows: list[tuple[int, str | None]]) -> dict[int, int]:
    group = {i: i for i, _ in rows}
    sets = {i: shingles(text) for i, text in rows}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 75 * len(sets[a] | sets[b]) and group[a] > group[b]:
                    group[a], changed = group[b], True
    return group


def edited(text: str, seed: int, edits: int) -> str:
    draw, words = random.Random(seed), text.split()
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
    return " ".join(words)


def test_groups_match_all_pairs_with_edited_copies_and_a_quoted_passage(spark):
    rows, passage = [], prose(999, 60)
    for base in range(6):
        text = prose(base, 70 + 90 * base)
        rows += [(100 * base + k, edited(text, 100 * base + k, k % 9)) for k in range(25)]
    # Copies of the longest text with so many edits that about half of them are no longer linked to it.
    rows += [(3000 + k, edited(text, 3000 + k, 10 + k % 12)) for k in range(36)]
    rows += [(1000 + k, f"{passage} {prose(2000 + k, 5 + 3 * k)}") for k in range(25)]
    rows += [(2000, passage), (2001, passage.upper()), (2002, "a b c"), (2003, "A  b\nc"), (2004, "a b"), (2005, None), (2006, "")]
    got = {r.doc_id: r for r in near_duplicate_groups(table(spark, rows)).collect()}
    expected = all_pairs(rows)
    assert {i: r.component_id for i, r in got.items()} == expected
    assert all(r.kept == (i == expected[i]) and r.n_shingles == len(shingles(dict(rows)[i])) for i, r in got.items())


def test_a_text_that_fits_its_sketch_meets_a_longer_partner_whose_passages_others_quote(spark):
    rows = []
    for base in range(0, 30, 10):
        text, filler = prose(5000 + base, 194), prose(7000 + base, 190)
        rows += [(base, text), (base + 1, f"{text} {prose(6000 + base, 60)}")]
        # Texts that quote a part each stand first in every list that holds the two above.
        rows += [(base + 2 + part, f"{' '.join(text.split()[48 * part : 48 * part + 52])} {filler}") for part in range(4)]
    got = {r.doc_id: r.component_id for r in near_duplicate_groups(table(spark, rows)).collect()}
    assert got == all_pairs(rows) and got[1] == 0


def test_odd_rows_and_clashing_columns(spark):
    docs = table(spark, odd_texts()).selectExpr("*", "1 as node", "2 as component", "3 as kept")
    rows = near_duplicate_groups(docs).collect()
    assert len(rows) == len(odd_texts())
    assert all(r.kept and r.component_id == r.doc_id for r in rows)
    assert distinct_documents(docs).columns == docs.columns
    assert distinct_documents(docs).count() == len(odd_texts())
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_components_of_chains_loops_and_repeated_links(spark):
    links = [(i, i + 1) for i in range(40)] + [(60, 50), (50, 60), (70, 70), (60, 55)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {50: 50, 55: 50, 60: 50}
