"""Corpus operators against brute-force versions, on small made-up texts."""

import collections
import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamlens.llm.components import connected_components
from streamlens.llm.decontaminate import contamination, drop_contaminated
from streamlens.llm.jaccard import _full_sketch, drop_similar, least_difference, shingle_set, similar_groups
from streamlens.llm.language import drop_unidentified, identify_languages
from streamlens.llm.line_dedup import dedup_lines
from streamlens.llm.mixing import mix
from streamlens.llm.passages import compact_windows, near_duplicate_passages
from streamlens.llm.quality import quality_verdicts
from streamlens.llm.repeats import remove_repeated_bytes
from streamlens.llm.secret_scan import secret_spans
from streamlens.llm.urls import _best_threshold, filter_urls

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, hash string"


def corpus(spark, texts):
    """Documents with columns whose names clash with the operators' own."""
    return spark.createDataFrame([(i, t, None, "s", "x", None) for i, t in enumerate(texts)], SCHEMA)


def words(rng, count, of=60):
    return [f"w{n}" for n in rng.integers(0, of, count)]


ODD = [None, "", " \n ", "a", "é\U0001F600 中", "same text here", "same text here"]


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame([(1, " ".join(f"q{i}" for i in range(20))), (2, "Tiny item"), (3, None)],
                                 "item_id long, text string")


def test_every_operator_takes_odd_and_empty_tables(spark, benchmark):
    per_row = {
        "contamination": lambda d: contamination(d, benchmark), "quality": quality_verdicts, "secrets": secret_spans,
        "lines": dedup_lines, "bytes": remove_repeated_bytes, "similar": similar_groups,
        "language": lambda d: identify_languages(d, d.where("lang is not null")),
    }
    for texts in (ODD, []):
        docs = corpus(spark, texts)
        for name, operator in per_row.items():
            assert operator(docs).count() == len(texts), name
        assert near_duplicate_passages(docs).count() == 0
        assert mix(docs, ("source", "lang")).count() <= len(texts)
        assert filter_urls(docs.select(F.col("doc_id").alias("page_id"), F.col("text").alias("url")), ()).count() == len(texts)


def test_contamination_counts_words_in_benchmark_windows(spark, benchmark):
    item = " ".join(f"Q{i}" for i in range(20))
    docs = corpus(spark, [f"x y {item} z", " ".join(item.split()[:12]), "a tiny, ITEM!", None])
    got = {r.doc_id: (r.n_words, r.n_hit, list(r["items"]), r.contaminated) for r in contamination(docs, benchmark).collect()}
    assert got == {0: (23, 20, ["1"], True), 1: (12, 0, [], False), 2: (3, 2, ["2"], True), 3: (0, 0, [], False)}
    assert {r.doc_id for r in drop_contaminated(docs, benchmark).collect()} == {1, 3}


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_similar_groups_equal_brute_force(spark, width, percent):
    rng = np.random.default_rng(5)
    texts = []
    for _ in range(60):
        base = words(rng, int(rng.integers(1, 90)), 500)
        for _ in range(int(rng.integers(1, 6))):
            copy = list(base)
            for _ in range(int(rng.integers(0, 3))):
                copy[int(rng.integers(len(copy)))] = "new" + str(rng.integers(3))
            texts.append(" ".join(copy))
    sets = [set(shingle_set(t, width).tolist()) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    docs = corpus(spark, texts)
    got = {r.doc_id: r.component_id for r in similar_groups(docs, width, percent).collect()}
    assert got == dict(enumerate(group))
    assert drop_similar(docs, width, percent).count() == len(set(group))


@pytest.mark.parametrize("size", [1, 60, 64, 1000, 4100, 30000])
def test_full_sketches_tell_sets_of_any_size_apart(size):
    rng = np.random.default_rng(size)
    pool = np.unique(rng.integers(0, 1 << 63, 3 * size + 10).astype(np.uint64))
    rng.shuffle(pool)
    own = pool[:size]
    for gone, new in ((0, 0), (size // 20, size // 20), (0, size // 10), (size // 5, size // 5), (size, size)):
        other = np.r_[own[gone:], pool[size:size + new]]
        least = least_difference(_full_sketch(own), _full_sketch(other))
        assert least <= gone + new
        if size >= 1000 and gone >= size // 5:  # similar by less than 0.9, so they must not be compared in full
            assert 190 * least > 10 * (len(own) + len(other))


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 200)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def without_repeats(texts, length):
    """By brute force: bytes, bytes removed, runs removed and what is left of each text."""
    data, counts = [(t or "").encode() for t in texts], collections.Counter()
    for b in data:
        counts.update(b[i:i + length] for i in range(len(b) - length + 1))
    for b in data:
        gone = np.zeros(len(b) + 1, bool)
        for i in range(len(b) - length + 1):
            if counts[b[i:i + length]] > 1:
                gone[i:i + length] = True
        runs = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        yield len(b), int(gone.sum()), runs, bytes(c for c, out in zip(b, gone) if not out)


@pytest.mark.parametrize("lot_bytes", [300, 1 << 20])
@pytest.mark.parametrize("length", [20, 400])
def test_repeated_bytes_equal_brute_force(spark, length, lot_bytes):
    rng = np.random.default_rng(3)
    parts = ["".join(rng.choice(list("abcé \n"), 4 * length)) for _ in range(4)]
    texts = ["".join(rng.choice(list("abcdef"), 30)) + parts[i % 4][i % 30:i % 30 + length * 4 // 5 + 2 * i] + str(i)
             for i in range(50)]
    texts += [texts[3], "x" * (length + 50), parts[0] + "y" + parts[0], "z" * length, parts[1] * 20, None, ""]
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
           for r in remove_repeated_bytes(corpus(spark, texts), length, lot_bytes=lot_bytes).collect()}
    assert got == dict(enumerate(without_repeats(texts, length)))


def test_compact_windows_hold_every_subsequence_once():
    hashes = np.random.default_rng(0).integers(0, 1 << 60, 120).astype(np.uint64)
    seen = collections.Counter((i, j) for a, c, b in compact_windows(hashes, 20)
                               for i in range(a, c + 1) for j in range(c, b + 1) if j - i + 1 >= 20)
    assert set(seen.values()) == {1} and len(seen) == sum(120 - n + 1 for n in range(20, 121))


def test_passages_are_found_and_other_texts_left_alone(spark):
    rng = np.random.default_rng(8)
    shared = words(rng, 80, 10**6)
    near = [*shared[:40], "changed", *shared[41:]]
    texts = [" ".join(words(rng, 100, 10**6) + middle + words(rng, 50, 10**6)) for middle in (shared, [], near, shared, [])]
    got = {(r.doc_id, r.match_doc_id): (r.start_word, r.end_word) for r in near_duplicate_passages(corpus(spark, texts)).collect()}
    assert got == dict.fromkeys([(2, 0), (3, 0), (3, 2)], (100, 180))


def test_passages_are_found_among_many_texts_with_a_common_phrase(spark):
    rng = np.random.default_rng(9)
    phrase = words(rng, 40, 10**6)  # too short for a passage, but most of the passages' hashes lie in it
    texts = [words(rng, 30, 10**6) + phrase + words(rng, 30, 10**6) for _ in range(60)]
    for at in range(5, 15):
        texts[at + 20][25:75] = texts[at][25:75]
    found = near_duplicate_passages(corpus(spark, [" ".join(text) for text in texts])).collect()
    assert sorted((r.doc_id, r.match_doc_id, r.start_word, r.end_word, r.component_id) for r in found) == [
        (at + 20, at, 25, 75, at) for at in range(5, 15)]


def test_copies_of_a_text_are_one_passage_with_the_first(spark):
    rng = np.random.default_rng(10)
    long, short = " ".join(words(rng, 60, 10**6)), " ".join(words(rng, 49, 10**6))
    found = near_duplicate_passages(corpus(spark, [short, long, None, long, short, long + " end"])).collect()
    assert sorted((r.doc_id, r.match_doc_id, r.start_word, r.end_word, r.component_id) for r in found) == [
        (3, 1, 0, 60, 1), (5, 1, 0, 60, 1)]


def test_repeated_line_chunks_go_but_for_the_first(spark):
    block = "\n".join(f"shared line {i} with some words" for i in range(12))
    docs = corpus(spark, [f"own a\nown b\n{block}\nend a", "one\ntwo\nthree", f"other\n{block}\nlast b", block, block])
    got = {r.doc_id: r for r in dedup_lines(docs).collect()}
    assert got[0].removed_lines == got[1].removed_lines == 0
    assert got[2].removed_lines >= 6 and "other" in got[2].text and "last b" in got[2].text
    assert got[4].removed_lines == 12 and got[4].text == ""


def test_short_runs_of_lines_go_whole_whatever_surrounds_them(spark):
    rng = np.random.default_rng(4)
    runs = [[f"run {r} line {i}" for i in range(2 + r % 4)] for r in range(12)]
    texts = []
    for doc in range(40):
        lines = [f"own {doc}", ""]
        for r in rng.integers(0, len(runs), 3):
            begin = int(rng.integers(0, len(runs[r]) - 1))
            lines += [*runs[r][begin:], f"own {doc} {r}", "heading", ""]
        texts.append("\n".join(lines))
    seen, expected = set(), {}
    for doc, text in enumerate(texts):
        lines, gone = text.split("\n"), set()
        filled = [i for i, line in enumerate(lines) if line]
        for a, b in zip(filled, filled[1:]):
            run = tuple(lines[a:b + 1])
            gone |= set(range(a, b + 1)) if run in seen else set()
            seen.add(run)
        expected[doc] = "\n".join(line for i, line in enumerate(lines) if i not in gone), len(gone)
    assert {r.doc_id: (r.text, r.removed_lines) for r in dedup_lines(corpus(spark, texts)).collect()} == expected
    assert sum(count for _, count in expected.values()) > 150


def test_languages_are_told_apart_on_held_out_texts(spark):
    rng = np.random.default_rng(2)
    sounds = {"xx": ["ka", "to", "mi", "ru"], "yy": ["sch", "ein", "ung", "ver"]}
    rows = [(i, " ".join("".join(rng.choice(sounds[lang], 3)) for _ in range(30)), lang)
            for i, lang in enumerate(["xx", "yy"] * 100)] + [(900, "12 34", "xx"), (901, "中文字 " * 9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in identify_languages(docs, docs.where("doc_id % 4 < 2")).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows[:200])
    assert all(0 <= r.score <= 1 for r in got.values())
    assert got[900].lang_pred == "und" and got[901].rejected and not got[5].rejected
    assert {r.doc_id for r in drop_unidentified(docs).collect()} == set(range(200))


def test_one_odd_labelled_text_does_not_lift_the_rejection_bound(spark):
    rng = np.random.default_rng(6)
    rows = [(i, " ".join("".join(rng.choice(["ka", "to", "mi", "ru"], 3)) for _ in range(30)), "xx") for i in range(300)]
    rows.append((900, "".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 3000)), "xx"))  # noise made up for the test
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in identify_languages(docs, docs).where("rejected").collect()} == {900}


def test_url_rules_and_model(spark):
    rules = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"))
    urls = ["HTTP://a.Example.com/en/x?y", "http://www.example.com/en/", "http://b.com/z#q", "http://b.com", None, "no scheme"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in filter_urls(pages, rules).collect()}
    assert got[0] == ("a.example.com", "/en/x", "example.com/en/", "block")
    assert got[1] == ("www.example.com", "/en/", "www.example.com/en/", "allow")
    assert got[2] == ("b.com", "/z", "com/", "allow")
    assert got[3][:3] == ("b.com", "", None) and got[4][:3] == got[5][:3] == ("", "", None)


def test_url_threshold_counts_every_decided_url(spark):
    # One allowed url in 30,000 lies among the blocked ones, and one step tells all others apart.
    scored = spark.range(30_000).select(
        F.when(F.col("id") % 1000 == 7, "allow").otherwise("block").alias("label"),
        F.when(F.col("id") == 7, -900).when(F.col("id") % 1000 == 7, 41).otherwise(F.col("id") % 41).alias("step"))
    assert _best_threshold(scored) == 41
    assert _best_threshold(scored.where("label = 'block'")) == _best_threshold(scored.where("label = 'allow'")) == 0


def test_mix_moves_shares_towards_the_targets(spark):
    rows = [(i, f"word{i} b c", "big" if i % 10 else "small") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.source: r["count"] for r in mix(docs, ("source",)).groupBy("source").count().collect()}
    assert got["small"] / got["big"] == pytest.approx((1 / 9) ** 0.7, rel=0.15)
    assert sum(got.values()) == pytest.approx(2000, rel=0.25)


def test_mix_meets_given_targets(spark):
    rows = [(i, "w " * (1 + i % 7), "abc"[i % 3], ["en", "de", None, "fr"][i % 4]) for i in range(12_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    targets = {"source": {"a": 5, "b": 3, "c": 2}, "lang": {"en": 1, "de": 1, None: 2}}
    got = mix(docs, ("source", "lang"), keep=0.3, targets=targets).toPandas()
    tokens = got["text"].str.split().str.len()
    assert tokens.sum() == pytest.approx(0.3 * sum(1 + i % 7 for i in range(12_000)), rel=0.05)
    for column, weights in targets.items():
        shares = tokens.groupby(got[column].fillna("-")).sum() / tokens.sum()
        assert shares.to_dict() == pytest.approx({v or "-": w / sum(weights.values()) for v, w in weights.items()}, abs=0.02)


def test_stop_words_are_asked_of_known_languages_only(spark):
    text = " ".join(f"palabra{i}" for i in range(60))
    docs = spark.createDataFrame([(i, text, lang) for i, lang in enumerate(["en", "fi", None])], "doc_id long, text string, lang string")
    assert [r.kept for r in quality_verdicts(docs, language="lang").orderBy("doc_id").collect()] == [False, True, True]
    assert all(r.kept for r in quality_verdicts(docs).collect())


def _plain_secrets(text):
    """Pattern spans by Python's own matching."""
    patterns = (("assign", r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I),
                ("access", "AKIA[A-Z0-9]+", 0), ("hex", "[0-9a-f]+", 0))
    kept = lambda kind, m: len(m[1]) >= 8 if kind == "assign" else len(m[0]) >= (16 if kind == "access" else 32)
    return sorted((m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, pattern, flags) in enumerate(patterns)
                  for m in re.finditer(pattern, text, flags) if kept(kind, m))


def test_pattern_spans_equal_plain_matching(spark):
    # Made-up credentials, in texts that repeat them, join them and cut them short.
    rng = np.random.default_rng(3)
    bits = ["password=", "api_key: '", "token ", "\"secret\" : \"", "AKIA", "ABCD1234EFGH", "0a1b" * 8, "ff", "short", "é\U0001F600",
            "\n", " ", "longervalue99", ".", "Passwd=", "=", "x" * 40]
    texts = ["".join(rng.choice(bits, 30)) for _ in range(200)] + [" ".join(f"{i:032x}" for i in range(8000))]
    found = {r.doc_id: r for r in secret_spans(corpus(spark, texts)).collect()}
    for i, text in enumerate(texts):
        want = _plain_secrets(text)
        assert found[i].base_sha256 == hashlib.sha256(",".join(s for *_, s in want).encode()).hexdigest(), text
        assert found[i].n_hex == sum(kind == 2 for _, kind, _ in want)


def test_quality_and_secrets_on_small_texts(spark):
    key = "f3Kd9aQz7LmP2xVb8Rt5Wn1Y"  # made up for this test, like all credentials below
    texts = ["one two three four five " * 3, f"é token = \"abcdefgh1\" AKIA{'A' * 12} {'0a' * 16} {key}", "password=short"]
    quality = {r.doc_id: r for r in quality_verdicts(corpus(spark, texts)).collect()}
    assert (quality[0].n_words, quality[0].n_repeat_words, quality[0].kept) == (15, 15, False)
    spans = {r.doc_id: r.spans for r in secret_spans(corpus(spark, texts)).collect()}
    begin = texts[1].index(key)
    assert spans[1] == f"assign:2:20,access:22:38,hex:39:71,entropy:{begin}:{begin + len(key)}"
    assert spans[0] == spans[2] == "" and re.search("short", texts[2])


def test_harmless_parts_do_not_hide_a_secret(spark):
    key = "f3Kd9aQz7LmP2xVb8Rt5Wn1YcH6uJ0sGe4TiXoDk"  # made up for this test, like all but the published last sample
    secret = [f"AWS_EXAMPLE_KEY={key}", key[:20] + "A" * 8 + key[20:], f"{key}/placeholder"]
    harmless = ["example_placeholder_changeme_1_example", "a1" + "z" * 40, "123e4567-e89b-12d3-a456-426614174000",
                "wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY"]
    got = {r.doc_id: r.spans for r in secret_spans(corpus(spark, secret + harmless)).collect()}
    assert [got[i] for i in range(7)] == [f"entropy:0:{len(text)}" for text in secret] + [""] * 4
