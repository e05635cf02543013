"""Spelling variants against brute force, on small made-up texts with odd rows."""

import random
import re
from collections import Counter

import pytest

from clickrank.llm import spelling_variants
from clickrank.llm.spelling_variants import group_variants


def _edits(word, letters):
    cuts = range(len(word) + 1)
    return (
        {word[:i] + word[i + 1 :] for i in cuts[:-1]}
        | {word[:i] + x + word[i + 1 :] for i in cuts[:-1] for x in letters}
        | {word[:i] + x + word[i:] for i in cuts for x in letters}
    ) - {word}


def _expected(texts):
    counts = Counter()
    for text in texts:
        runs = re.findall("[A-Za-zÀ-ÿ]+", text or "")
        counts.update(re.sub("[A-Z]", lambda m: m[0].lower(), run) for run in runs)
    counts = {w: n for w, n in counts.items() if n >= 5 and len(w) >= 6}
    letters = set("".join(counts))
    rows, forms = {}, {}
    for word, n in counts.items():
        near = [w for w in _edits(word, letters) if w in counts]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        if best and counts[best] >= 5 * n:
            forms[word] = best
        rows[word] = [forms.get(word), None, n, len(near), counts.get(forms.get(word))]
    for word, row in rows.items():
        row[1] = word
        while row[1] in forms:
            row[1] = forms[row[1]]
    return {word: tuple(row) for word, row in rows.items()}


@pytest.mark.parametrize("part_words", [4096, 50])
def test_variants_are_those_of_brute_force(spark, monkeypatch, part_words):
    monkeypatch.setattr(spelling_variants, "PART_WORDS", part_words)
    monkeypatch.setattr(spelling_variants, "SLAB", part_words)
    draw = random.Random(12)
    # Made-up words of few letters, so that many are near, with one chain of ever rarer variants.
    words = ["".join(draw.choices("abé", k=draw.randint(5, 9))) for _ in range(300)]
    texts = [" ".join(draw.choices(words, weights=[1 / (i + 1) for i in range(300)], k=400)) for _ in range(60)]
    texts += [f"{word} " * n for word, n in (("station", 700), ("staton", 130), ("statons", 25), ("stattons", 5), ("Statiön", 20), ("STATION", 9), ("x" * 90, 30), ("x" * 91, 6), ("x" * 92, 4))]
    texts += [None, "", "1234 ...", "abcde " * 9, "one-sided,one_sidedĀsided"]
    table = spark.createDataFrame([(text, 3, "clash") for text in texts], "text string, n int, word string")
    found = {r.word: tuple(r)[1:] for r in group_variants(table).collect()}
    expected = _expected(texts)
    assert found == expected
    assert expected["stattons"][1] == "station"


def test_empty_table(spark):
    assert group_variants(spark.createDataFrame([], "text string")).collect() == []
