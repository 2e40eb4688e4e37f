"""Periodic runs against a plain search over all periods, on made-up words."""

import random

from stratum.llm.runs import SquareCatcher, collapse_periodic_runs, find_runs


def plain_runs(words, repeats):
    found = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start >= (repeats - 1) * period:
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((*run, period) for run, period in found.items())


def made_up(rng):
    words, letters = [], rng.choice([b"a", b"ab", b"abc", b"abcdef"])
    while len(words) < rng.randint(0, 80):
        words += [bytes([c]) for c in rng.choices(letters, k=rng.randint(1, 9))] * rng.choice([1, 1, 3, 5])
    return words


def test_runs_equal_a_plain_search_however_words_are_appended():
    rng = random.Random(1)
    for _ in range(400):
        words = made_up(rng)
        for repeats in (2, 3, 4):
            assert find_runs(words, repeats) == plain_runs(words, repeats)
            catcher, at = SquareCatcher(repeats), 0
            while at < len(words):
                step = rng.choice([1, 1, 2, 11])
                catcher.append(words[at: at + step])
                at += step
                assert catcher.runs() == plain_runs(words[:at], repeats)


def test_long_texts_of_few_words():
    assert find_runs([b"a"] * 200_000, 4) == [(0, 200_000, 1)]
    found = find_runs(([b"a"] * 1000 + [b"b"]) * 100, 4)
    assert (0, 100_100, 1001) in found and len(found) == 101


def test_collapsed_texts(spark):
    rows = [(1, "x a b a b a b a b y", "z"), (1, "x a b a b a b a b y", "z"), (2, None, None), (3, " \n ", "z"), (None, "a a a a a", "z"),
            (4, "a\ta a a a a  a a a a a a", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = {(r.doc_id, r.runs, r.periodic.text, tuple(map(tuple, r.periodic.runs))) for r in collapse_periodic_runs(docs).collect()}
    assert found == {(1, "z", "x a b y", ((1, 8, 2),)), (2, None, "", ()), (3, "z", "", ()), (None, "z", "a a a a a", ()),
                     (4, "z", "a a a a a a  a", ((6, 6, 1),))}
    assert collapse_periodic_runs(docs).count() == len(rows)
    assert collapse_periodic_runs(docs.limit(0)).collect() == []
