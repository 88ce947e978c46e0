"""Repeated lines against a plain count."""

import random
import string

import pytest

from pulseframe.llm import line_dedup
from pulseframe.llm.line_dedup import drop_repeated_lines

EDGE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _plain(rows, min_docs, min_chars=1, keep_first=False):
    key = lambda line: line.strip(EDGE).translate(LOWER)
    texts = [(i, (t or "").split("\n")) for i, t in rows]
    seen = {}
    for _, lines in texts:
        for k in {key(line) for line in lines}:
            seen[k] = seen.get(k, 0) + 1
    out, met = [], set()
    for i, lines in sorted(texts):
        kept = []
        for line in lines:
            k = key(line)
            if len(k) < min_chars or seen[k] < min_docs or keep_first and k not in met:
                kept.append(line)
            met.add(k)
        out.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


@pytest.mark.parametrize("min_docs, min_chars, keep_first, gathered", [(3, 1, False, 1 << 21), (3, 1, False, 50), (2, 4, False, 50), (3, 1, True, 1 << 21)])
def test_lines_match_a_plain_count(spark, monkeypatch, min_docs, min_chars, keep_first, gathered):
    monkeypatch.setattr(line_dedup, "_GATHERED", gathered)
    draw = random.Random(3)
    pool = ["All rights reserved.", "  ALL RIGHTS reserved.\t", "ÄRGER", "ärger", "ärger ", "", " ", "a", "日本語の行", "日本\r", "x\x0b", " x"]
    pool += [f"line {i}" for i in range(400)]
    rows = [(i, "\n".join(draw.choice(pool[:12] if draw.random() < 0.3 else pool) for _ in range(draw.randint(1, 12)))) for i in range(200)]
    rows += [(500, None), (501, ""), (502, "\n"), (503, "\n\nonly here\n"), (504, "menu\n" * 3000 + "end"), (505, "menu"), (506, "menu"), (507, "x" * 200_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = drop_repeated_lines(docs, min_docs, min_chars, keep_first).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == _plain(rows, min_docs, min_chars, keep_first)


def test_repeated_rows_nulls_and_clashing_names(spark):
    rows = [(None, "a\nb", 9, "x")] * 2 + [(1, "a\nc", 9, "y"), (1, "b\na", 9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_lines int, place string")
    got = sorted((tuple(r) for r in drop_repeated_lines(docs, min_docs=4).collect()), key=repr)
    assert got == sorted([(None, "b", "x", 2, 1)] * 2 + [(1, "c", "y", 2, 1), (1, "b", None, 2, 1)], key=repr)
    assert drop_repeated_lines(docs.where("doc_id > 5")).count() == 0
