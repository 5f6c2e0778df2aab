"""Archives, packed rows and token files give back what was put in."""

from __future__ import annotations

import io
from collections import defaultdict

import numpy as np
import zstandard

from salescope.llm import packing, web_archives
from salescope.llm.files import create_file, open_file
from salescope.llm.token_files import document_lengths
from salescope.llm.tokens import END_OF_DOCUMENT, ID_TYPE, short_token_ids
from tests.llm.corpus import odd_texts, prose, table


def test_archives_keep_every_payload_and_refer_repeats_to_the_largest_id(spark, scratch):
    large = prose(5, 400)
    pages = [(1, "http://a", large), (2, None, large), (9, "http://b\r\nX: 1", large), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (6, "u", "é" * 600), (None, "u", large)]
    index = web_archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), scratch)
    records = {r.page_id: r for r in web_archives.read_archives(index).collect()}
    assert {i: r.refers_to for i, r in records.items() if r.record_type == "revisit"} == {1: 9, 2: 9}
    assert all(r.payload.decode() == (dict((p[0], p[2]) for p in pages)[i] or "") for i, r in records.items() if r.record_type == "response")
    assert all(r.payload_bytes == len((p[2] or "").encode()) for p in pages for r in [records[p[0]]])
    names = index.select("record_id").where("record_id in ('<urn:page:3>', '<urn:page:6>')")
    assert {r.page_id for r in web_archives.read_records(index, names).collect()} == {3, 6}
    # Any Zstandard reader unpacks a bundle and skips its seek table.
    with open_file(index.first().bundle) as bundle:
        plain = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(bundle.read()), read_across_frames=True).read()
    assert plain.startswith(b"WARC/1.1\r\n")
    assert web_archives.read_archives(web_archives.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), scratch)).count() == 0


def test_best_fit_takes_the_fullest_row_with_room():
    rows = packing.best_fit([5, 7, 3, 2, 10, 3], 10)
    assert [sorted(row) for row in rows] == [[4], [1, 2], [0, 3, 5]] or [sorted(r) for r in rows] == [[4], [1, 5], [0, 2, 3]]
    space = packing.FreeSpace(100)
    for row, free in enumerate([90, 12, 40]):
        space.add(row, free)
    assert space.take_fullest(13) == (2, 40) and space.take_fullest(12) == (1, 12) and space.take_fullest(91) is None


def test_packed_rows_hold_every_token_once(spark, scratch):
    tokens = table(spark, odd_texts()).select("doc_id", short_token_ids(spark, "text").alias("ids"))
    expected = sorted(np.frombuffer(r.ids, ID_TYPE).tolist() for r in tokens.collect() if r.ids)
    pieces = defaultdict(list)
    index = packing.write_packed(tokens, scratch, capacity=64)
    for row in packing.read_packed(index).collect():
        ends = row.cumulative_lengths
        for k, (start, end) in enumerate(zip(row.position_resets, ends)):
            assert row.position_ids[start:end] == list(range(end - start))
            pieces[row.doc_ids[k]].append((row.doc_offsets[k], row.input_ids[start:end]))
        assert set(row.input_ids[ends[-1] :]) <= {END_OF_DOCUMENT}
    # The repeated document is there twice, so each of its offsets is too.
    joined = [[t for _, ids in sorted(parts)[k :: 2 if doc == 4 else 1] for t in ids] for doc, parts in pieces.items() for k in range(2 if doc == 4 else 1)]
    assert sorted(joined) == expected


def test_documents_are_measured_across_blocks(spark, scratch):
    end = END_OF_DOCUMENT
    contents = [[1, 2, end, end, 3, 4, 5, 6, 7, 8, 9, end, 1], [end], [5] * 11 + [end], [7, 7], []]
    files, expected = [], []
    for ids in contents:
        path, out = create_file(scratch, ".bin")
        with out:
            out.write(np.array(ids, ID_TYPE).tobytes())
        files.append((path, 2 * len(ids)))
        start = 0
        for at in [i for i, t in enumerate(ids) if t == end] + ([len(ids)] if ids and ids[-1] != end else []):
            expected.append((path, start, at - start, at < len(ids)))
            start = at + 1
    table_of_files = spark.createDataFrame(files, "path string, bytes long")
    for block in (1, 3, 4, 100):
        rows = document_lengths(table_of_files, block_tokens=block).orderBy("path", "ordinal").collect()
        assert [(r.path, r.start, r.n_tokens, r.ended) for r in rows] == sorted(expected)
