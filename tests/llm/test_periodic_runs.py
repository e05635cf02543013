"""Periodic runs against brute force, on small made-up texts with odd rows."""

import random
import re

import numpy as np
import pytest

from clickrank.llm.periodic_runs import CommonPrefixes, find_periodic_runs


def _runs(words):
    """Every run: by each period, the longest stretches whose words that far apart are equal."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(6, 4 * period):
                    found.setdefault((start, i - start), period)
                start = i - period + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def _texts():
    draw = random.Random(11)
    texts = [None, "", " \n", "x", "a a a a a", "a a a a a a", "A a A a A a A a", "ab ab\tab\nab ab ab", "é ß " * 7, "same words " * 5000]
    for _ in range(300):
        words = draw.choices("abc"[: draw.randint(1, 3)], k=draw.randint(1, 60))
        for _ in range(draw.randint(0, 3)):
            words += draw.choices("abcdefgh", k=draw.randint(1, 40)) * draw.randint(1, 7) + draw.choices("abc", k=draw.randint(0, 5))
        texts.append(" ".join(words))
    return texts


def test_runs_are_those_of_brute_force(spark):
    texts = _texts()
    table = spark.createDataFrame([(i, text, 1, "clash") for i, text in enumerate(texts)], "doc_id int, text string, length int, runs string")
    found = {r.doc_id: r for r in find_periodic_runs(table).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = _runs(words) if len(words) < 2000 else [(0, len(words), 2)]
        assert [tuple(r) for r in found[i].runs] == runs, text
        gone = {j for start, length, period in runs for j in range(start + period, start + length)}
        assert found[i].text == " ".join(w for j, w in enumerate(words) if j not in gone)
        assert found[i].n_words == len(words)


@pytest.mark.parametrize("letters", [1, 2, 50])
def test_common_prefixes(letters):
    draw = np.random.default_rng(letters)
    items = np.append(np.tile(draw.integers(1, letters + 1, 300), 4), letters + 1).astype(np.uint32)
    a, b = draw.integers(0, len(items), (2, 2000))
    a, b = a[a != b], b[a != b]
    expected = []
    for i, j in zip(a, b, strict=True):
        size = len(items) - max(i, j)
        unlike = np.flatnonzero(items[i : i + size] != items[j : j + size])
        expected.append(unlike[0] if len(unlike) else size)
    assert CommonPrefixes(items)(a, b).tolist() == expected


def test_empty_table_and_repeated_rows(spark):
    table = spark.createDataFrame([(None, "b a a a a a a"), (None, "b a a a a a a"), (2, None)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, len(r.runs), r.text) for r in find_periodic_runs(table).collect()) == [(0, 1, "b a"), (0, 1, "b a"), (2, 0, "")]
    assert find_periodic_runs(table.limit(0)).collect() == []
