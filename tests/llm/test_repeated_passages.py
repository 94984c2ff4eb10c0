"""Removal of repeated passages against counting every 200-byte string."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from tillstar.llm import queries, repeats


def by_hand(rows):
    texts = [(text or "").encode() for _, text in rows]
    seen = Counter(text[i : i + 200] for text in texts for i in range(len(text) - 199))
    out = []
    for (doc_id, _), text in zip(rows, texts):
        gone = bytearray(len(text))
        for i in range(len(text) - 199):
            if seen[text[i : i + 200]] > 1:
                gone[i : i + 200] = b"\x01" * 200
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        kept = bytes(c for c, g in zip(text, gone) if not g)
        out.append((doc_id, len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def made_up_rows():
    rng = random.Random(4)
    prose = lambda n: "".join(rng.choice("abcdefgh é") for _ in range(n))
    shared, longer = prose(230), prose(1500)
    rows = [(i, prose(rng.randint(0, 600))) for i in range(30)]
    rows += [(100 + i, prose(rng.randint(0, 300)) + shared + prose(50) + (longer[i * 90 :] if i < 6 else "")) for i in range(10)]
    rows += [(200, "z" * 900), (201, None), (202, ""), (203, prose(3000) + longer + prose(20) + longer)]
    # Repeated and null ids, and whole rows that occur twice.
    rows += [(5, prose(400)), (None, prose(250) + shared), (None, prose(300)), (7, rows[7][1]), (300, prose(450)), (300, rows[-1][1])]
    rows += [(301, text := prose(333)), (301, text), (None, text2 := prose(260)), (None, text2)]
    return rows


def test_rows_equal_brute_force(spark, tmp_path):
    rows = made_up_rows()
    table = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, doc string").repartition(4)
    table.write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.repeated_bytes(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got), key=str) == by_hand(rows)


@pytest.mark.parametrize("piece_bytes", [97, 333])
def test_cut_texts_equal_brute_force(spark, piece_bytes):
    rows = made_up_rows()
    table = spark.createDataFrame(rows, "doc_id long, text string")
    changed = repeats.without_repeats(table, piece_bytes).collect()
    got = [(r.doc_id, sum(s.end - s.start for s in r.spans), len(r.spans), hashlib.sha256(r.kept).hexdigest()) for r in changed]
    assert sorted(got, key=str) == sorted([(i, gone, n, kept) for i, _, gone, n, kept in by_hand(rows) if gone], key=str)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.repeated_bytes(spark, str(tmp_path)).collect() == []
