"""Collocations against a plain count of every word sequence."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from streamlens.llm import phrases
from streamlens.llm.phrases import collocations

SCHEMA = "text STRING, lang STRING, n LONG, phrase STRING"


def _plain(rows, least, longest, top):
    counts, totals = {}, Counter()
    for text, lang, *_ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            own = counts.setdefault(lang or "und", Counter())
            own.update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, own in counts.items():
        known = {p: n for p, n in own.items() if n >= least}
        inside = {(p[i:i + k], n) for p, n in known.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)}
        found = []
        for p, a in known.items():
            if len(p) > 1 and (p, a) not in inside:
                score, _, l, r = min((1000 * a * totals[lang] // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]])
                                     for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, p.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(4)
    common = ["The", "the", "of", "new york", "état", "a", "b c", "x\x1fy", "日本", "it is what it is", "rare", "ha ha ha ha"]
    texts = []
    for i in range(300):
        words = [draw.choice(common) if draw.random() < 0.9 else f"w{draw.randrange(300)}" for _ in range(draw.randrange(60))]
        texts.append(("".join(w + draw.choice([" ", " ", "  ", "\t", ", ", ".", "\r\n"]) for w in words),
                      draw.choice(["en", "en", "fr", None]), i, "a column of the same name"))
    return texts + [(None, "en", 1, ""), ("", "de", 1, ""), (" .,\n", None, 1, ""), ("long words " * 20_000, "fr", 1, "")]


@pytest.mark.parametrize("most", [1_000_000, 40, 3])
def test_collocations_equal_plain_counts(spark, rows, most):
    found = collocations(spark.createDataFrame(rows, SCHEMA).repartition(4), least=9, top=60, most_numbered=most)
    assert sorted(map(tuple, found.collect())) == _plain(rows, 9, 5, 60)


def test_many_frequent_sequences_of_few_words_are_counted_as_numbers(spark, rows, monkeypatch):
    sizes, as_text = [], phrases._counted_as_text
    monkeypatch.setattr(phrases, "_counted_as_text", lambda texts, size: sizes.append(size) or as_text(texts, size))
    monkeypatch.setattr(phrases, "MARK_BITS", 6)  # so few that rare sequences are marked too
    monkeypatch.setattr(phrases, "AT_ONCE", 3 * phrases.ROW)
    found = collocations(spark.createDataFrame(rows, SCHEMA).repartition(4), least=9, longest=7, top=60, most_numbered=70)
    assert sorted(map(tuple, found.collect())) == _plain(rows, 9, 7, 60)
    assert sizes == [1]


def test_tiles_and_stretches_do_not_change_counts(spark, rows, monkeypatch):
    monkeypatch.setattr(phrases, "TILE", 4)
    monkeypatch.setattr(phrases, "CROWDED", 5)
    draw = np.random.default_rng(1)
    left, right = draw.zipf(1.3, 5000) % 90, draw.zipf(1.3, 5000) % 37
    found = {}
    for a, b, n in phrases._count_pairs(left, right, 37):
        found |= dict(zip(zip(a.tolist(), b.tolist()), n.tolist()))
    assert found == Counter(zip(left.tolist(), right.tolist()))


def test_no_rows(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert collocations(spark.createDataFrame([("a b c", "en", 1, "")], SCHEMA)).count() == 0
