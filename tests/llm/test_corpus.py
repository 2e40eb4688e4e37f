"""Corpus operators against plain Python versions, on small texts made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from corpus_pipeline import keep_one_of_near_copies
from stratum.llm import langmodel, toxicity
from stratum.llm.components import connected_components
from stratum.llm.decontaminate import best_match, find_benchmark_items
from stratum.llm.langmodel import score_texts
from stratum.llm.language import fit_languages, identify_language
from stratum.llm.mixing import mix_sources
from stratum.llm.ngrams import ngram_slots
from stratum.llm.passages import remove_repeated_passages
from stratum.llm.simhash import plan_parts, simhash_near_duplicates, text_fingerprint
from stratum.llm.suffixes import repeated_passages
from stratum.llm.toxicity import fit_from_labels, toxicity_score
from stratum.llm.vectors import near_duplicate_vectors
from stratum.llm.warc import read_warc, write_warc

DOCS = "doc_id long, text string, lang string, source string, n_chars long, suffix string"


def prose(rng: random.Random, n: int, words: str = "abcdefgh") -> list[str]:
    return ["".join(rng.choices(words, k=rng.randint(2, 6))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Shared passages, near and exact copies, and odd rows."""
    rng = random.Random(5)
    shared = [prose(rng, n) for n in (50, 51, 75, 49)]
    rows: list[tuple[int | None, str | None]] = []
    for i in range(60):
        words = prose(rng, rng.choice([3, 40, 90, 200]))
        if i % 3 == 0:
            at = rng.randint(0, len(words))
            words[at:at] = shared[i // 3 % 4]
        rows.append((i * 7 % 61, " ".join(words)))
    rows.append((100, rows[3][1]))
    near = rows[5][1].split()
    rows.append((101, " ".join([*near[:-1], "changed"])))
    rows += [(102, None), (103, ""), (104, " \t\n "), (105, "x"), (None, rows[3][1]), (None, None), (100, rows[3][1]),
             (106, " ".join(["same"] * 300)), (107, " ".join(["same"] * 120)), (108, "é ü " * 60), (109, "w" * 50_000)]
    return rows


def frame(spark, rows, **more):
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), "clash") for i, t in rows], DOCS).repartition(5)


def test_passages_equal_plain_windows(spark, texts):
    seen: dict[tuple[str, ...], int] = {}
    cut = [(i, (t or "").encode().split()) for i, t in texts]
    for i, words in cut:
        for at in range(len(words) - 49 if i is not None else 0):
            key = tuple(words[at: at + 50])
            seen[key] = min(seen.get(key, i), i)
    want = []
    for i, words in cut:
        gone = set()
        for at in range(len(words) - 49 if i is not None else 0):
            if seen[tuple(words[at: at + 50])] < i:
                gone |= set(range(at, at + 50))
        want.append((str(i), " ".join(w.decode() for n, w in enumerate(words) if n not in gone), len(words), len(gone)))
    got = remove_repeated_passages(frame(spark, texts), 50).select("doc_id", "kept.*").collect()
    assert sorted((str(r[0]), *r[1:]) for r in got) == sorted(want)
    assert any(r[3] for r in want)


def test_suffix_matches_cover_shared_windows(spark, texts):
    where: dict[tuple[str, ...], set[int]] = {}
    rows = [(i, (t or "").split(" ")) for i, t in dict(r for r in texts if r[0] is not None and r[0] < 100).items()]
    for i, words in rows:
        for at in range(len(words) - 49):
            where.setdefault(tuple(words[at: at + 50]), set()).add(i)
    want = {(i, n) for i, words in rows for at in range(len(words) - 49) if len(where[tuple(words[at: at + 50])]) > 1
            for n in range(at, at + 50)}
    got = repeated_passages(frame(spark, [(i, " ".join(w)) for i, w in rows])).collect()
    assert {(r.doc_id, n) for r in got for n in range(r.start_word, r.start_word + r.n_words)} == want
    assert all(r.match_doc_id != r.doc_id for r in got)
    words = dict(rows)
    for r in got:
        assert words[r.doc_id][r.start_word: r.start_word + 50] == words[r.match_doc_id][r.match_start: r.match_start + 50]


def test_fingerprint_is_the_majority_of_shingle_hashes():
    hashes = [xxh64_intdigest(s, 42) for s in (b"a b c", b"b c d", b"c d e")]
    want = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > 3)
    assert text_fingerprint(b" A b\tc d  e", 3) % 2**64 == want
    assert text_fingerprint(b"A b", 3) % 2**64 == xxh64_intdigest(b"a b", 42)
    assert text_fingerprint(b" \n", 3) == 0


@pytest.mark.parametrize("total", [300, 10**7, 10**11])
def test_parts_find_every_close_pair(total):
    rng = np.random.default_rng(1)
    prints = rng.integers(0, 2**64, 300, np.uint64)
    parts = plan_parts(prints, total, 3)
    for _ in range(300):
        bits = set(rng.choice(64, 3, replace=False).tolist())
        assert any(len(bits & set(group)) <= allowed for group, allowed in parts)


def test_simhash_groups_equal_all_pairs(spark, texts):
    rows = [(i, text_fingerprint((t or "").encode(), 3) % 2**64) for i, t in texts]
    group = {f: f for _, f in rows}
    for _ in group:
        for a in group:
            for b in group:
                if (a ^ b).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    want = [(str(i), f, str(min((j for j, g in rows if group[g] == group[f] and j is not None), default=None))) for i, f in rows]
    got = simhash_near_duplicates(frame(spark, texts)).collect()
    assert sorted((str(r[0]), r[1] % 2**64, str(r[2])) for r in got) == sorted(want)


def test_one_of_each_group_of_near_copies_is_kept(spark):
    rng = random.Random(13)
    a, b, c, d = (" ".join(prose(rng, 300)) for _ in range(4))
    near = {t: t + " " for t in (a, c)}  # other texts with the same words
    rows = [(1, a), (1, b), (2, near[a]), (None, near[a]), (None, c), (None, near[c]), (3, d), (3, d), (None, d)]
    got = keep_one_of_near_copies(spark, frame(spark, rows), "").collect()
    assert sorted((str(r.doc_id), r.text.strip()) for r in got) == sorted([("1", a), ("1", b), ("None", c), ("3", d)])


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 200)] + [(500, 400), (7, 7), (None, 3)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 1 for i in range(1, 201)} | {400: 400, 500: 400}


def test_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=8).tolist(), i % 2) for i in range(60)]
    rows += [(100 + i, (np.array(rows[i][1]) * 3 + rng.normal(size=8) * 0.2).tolist(), i % 2) for i in range(40)]
    rows += [(200 + i, rows[1][1], 1) for i in range(5)]
    odd = [(300, None, 1), (301, [0.0] * 8, 1), (302, [None] * 8, 1), (303, [float("nan")] * 8, 1), (304, rows[1][1], None)]
    units = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows}
    label = {i: x for i, _, x in rows}
    near = {i: {j for j in units if j != i and label[i] == label[j] and units[i] @ units[j] >= 0.93} for i in units}
    least = {i: i for i in units}
    for _ in units:
        least = {i: min([least[i], *(least[j] for j in near[i])]) for i in units}
    got = near_duplicate_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int"), recall=1.0)
    assert {r.vec_id: (r.n_links, r.component_id) for r in got.collect()} == {
        i: (len(near[i]), least[i]) for i in units} | {i: (0, i) for i, _, _ in odd}


def test_best_match_is_the_edit_distance():
    def plain(item: str, text: str) -> int:
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            new = [i]
            for j, b in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
            row = new
        return min(row)

    rng = random.Random(3)
    for _ in range(300):
        item, text = ("".join(rng.choices("abc", k=rng.randint(low, 90))) for low in (1, 0))
        assert best_match(item, text)[0] == plain(item, text)


def test_benchmark_items_with_edits(spark):
    rng = random.Random(4)
    item = " ".join(prose(rng, 30, "abcdefghijklmnop"))
    edited = item[:20] + "#" + item[21:60] + item[61:]
    far = "".join(c if n % 7 else "#" for n, c in enumerate(item))
    around = " ".join(prose(rng, 50))
    docs = [(1, f"{around} {item.upper()}\n{around}"), (2, f"{edited} {around}"), (3, f"{around} {far}"), (4, None), (5, ""),
            (6, item.replace(" ", "\n ")), (7, around)]
    items = spark.createDataFrame([(1, item), (2, None), (3, " "), (1, item)], "item_id long, text string")
    got = find_benchmark_items(frame(spark, docs), items)
    assert sorted((r.doc_id, r.item_id, r.distance) for r in got.collect()) == [(1, 1, 0), (2, 1, 2), (6, 1, 0)]


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(6)
    rows = [(i, "w " * rng.randint(0, 60), "en", rng.choice("aaaabc") if i % 9 else None, 0, "") for i in range(3000)]
    docs = spark.createDataFrame([*rows, (None, None, None, None, None, None)], DOCS)
    got = mix_sources(docs).select("doc_id", "source", "mix.*").collect()
    again = mix_sources(docs.repartition(7)).select("doc_id", "mix.copies").collect()
    assert {r.doc_id: r.copies for r in got} == {r.doc_id: r.copies for r in again}
    assert len(got) == 3001 and max(r.copies for r in got) <= 3
    total = sum(r.size for r in got)
    targets = {r.source: r.target for r in got}
    assert sum(targets.values()) == pytest.approx(total)
    size = {s: sum(r.size for r in got if r.source == s) for s in targets}
    weight = {"a": 5, "b": 2, "c": 1, None: 5}
    level = {s: targets[s] / weight[s] for s in targets if targets[s] < 3 * size[s] - 1e-6}
    assert max(level.values()) == pytest.approx(min(level.values()))
    for s, target in targets.items():
        assert sum(r.size * r.copies for r in got if r.source == s) == pytest.approx(target, abs=60)


def test_warc_round_trip(spark, workdir):
    long = "<p>ü</p>" * 20
    rows = [(5, "http://a/ b\r\nX: y", long), (2, None, long), (9, "http://c", long), (3, "http://d", None), (4, "http://e", "short"),
            (6, "http://f", "short"), (7, "http://g", "x" * 300_000), (None, "http://h", "no id")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    files = write_warc(pages, f"{workdir}/one", shard_bytes=1000, file_bytes=100).orderBy("name").collect()
    again = write_warc(pages.repartition(3), f"{workdir}/two", shard_bytes=1000, file_bytes=100).orderBy("name").collect()
    assert files == again and len(files) > 3
    got = {r.page_id: r for r in read_warc(spark, f"{workdir}/one").collect()}
    assert len(got) == len(rows)
    for page_id, _, html in rows:
        revisit = page_id in (5, 9)
        assert got[page_id].record_type == ("revisit" if revisit else "response")
        assert got[page_id].refers_to == (2 if revisit else None)
        assert got[page_id].payload_bytes == len((html or "").encode())
        assert revisit or got[page_id].payload == (html or "").encode()
        assert not revisit or got[page_id].payload_digest == got[2].payload_digest


def test_language_model_beats_word_counts(spark):
    rng = random.Random(8)
    docs = [(i, " ".join(prose(rng, 80, ("aeio", "xyzw")[i % 2]))) for i in range(300)] + [(900, None), (901, "")]
    df = frame(spark, docs)
    got = {r.doc_id: r for r in score_texts(df, F.expr("doc_id % 5 <> 0")).collect()}
    held = [r for i, r in got.items() if i % 5 == 0 and i < 900]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert got[900].n_tokens == got[901].n_tokens == 1 and got[900].score == pytest.approx(got[901].score)
    train = [t for i, t in docs if i % 5]
    assert got[0].train_tokens == sum(len((t or "").split()) + 1 for t in train)


@pytest.mark.parametrize("words", [4, 20])
def test_every_task_learns_where_texts_end(spark, monkeypatch, words):
    monkeypatch.setattr(langmodel, "SAMPLE_TEXTS", 1)  # leaves the learning to the tasks
    rng = random.Random(12)
    docs = frame(spark, [(i, " ".join([*rng.choices("abcdefgh", k=words - 1), "last"])) for i in range(100_000 // words)]).coalesce(1)
    ends = frame(spark, [(-1, "a b last"), (-2, "a b last c")])
    got = {r.doc_id: r for r in score_texts(ends.union(docs), F.col("doc_id") >= 0).where("doc_id < 0").collect()}
    # beyond what word counts give: "last" is always followed by the end, and never by "c"
    assert got[-1].score - got[-1].base_score > got[-2].score - got[-2].base_score + 1


def test_counts_and_base_score_equal_a_plain_count(spark):
    rng = random.Random(4)
    docs = [(i, " ".join(rng.choices("aAbcdefghé", weights=range(1, 11), k=rng.randint(0, 30)) + [f"only{i}"])) for i in range(60)]
    tokens = {i: [*(t.replace("A", "a").split()), None] for i, t in docs}
    counts = Counter(w for i, words in tokens.items() if i % 4 for w in words)
    total = sum(counts.values())
    for r in score_texts(frame(spark, docs), F.expr("doc_id % 4 <> 0")).collect():
        words = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert r.base_score == pytest.approx(sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words))


def test_toxic_words_are_learned(spark):
    rng = random.Random(9)
    # invented insults, not words of any language
    docs = [(i, " ".join(prose(rng, 60) + (["zurkle", "vomplet"] if i % 8 == 0 else []))) for i in range(600)] + [(900, None)]
    df = frame(spark, docs)
    labels = spark.createDataFrame([(i, int(i % 8 == 0)) for i in range(0, 400)] + [(900, None)], "doc_id long, toxic int")
    model = fit_from_labels(df.where("doc_id < 400"), labels)
    got = {r[0]: r[1] for r in df.select("doc_id", toxicity_score(df, model)).collect()}
    assert all((got[i] >= 0.7) == (i % 8 == 0) for i in range(400, 600)) and 0 <= got[900] < 0.7
    none = fit_from_labels(df, labels.where("toxic > 1"))
    assert all(0 <= r[0] < 0.7 for r in df.select(toxicity_score(df, none)).collect())


def test_toxicity_does_not_add_up_over_long_texts():
    words = [b"zurkle", b"vomplet", b"grunfo"]  # invented insults, not words of any language
    weights = np.zeros(1 << toxicity.BITS, np.float32)
    for word in words:
        weights[ngram_slots(word, toxicity.SIZE, toxicity.BITS)[1]] = 1
    model = toxicity.ToxicityModel(weights, -1.5)
    filler = b" mild" * 400
    assert model.score(filler + b" " + b" ".join(words) + filler) >= 0.7
    assert model.score(filler.join(b" " + w for w in words)) < 0.7


def test_languages_are_told_apart(spark):
    rng = random.Random(10)
    rows = [(i, " ".join(prose(rng, 40, ("abcd", "efgh", "ijkl")[i % 3])), "xyz"[i % 3], "s", 0, "") for i in range(300)]
    docs = spark.createDataFrame([*rows, (900, None, "x", "s", 0, ""), (901, "12 + 3", "x", "s", 0, ""), (902, "abba", None, None, 0, "")], DOCS)
    model = fit_languages(docs.where("doc_id % 4 <> 2"))
    got = {r.doc_id: r.f for r in docs.select("doc_id", identify_language(docs, model).alias("f")).collect()}
    assert all(got[i].lang == lang and 0 <= got[i].score <= 1 for i, _, lang, *_ in rows)
    assert got[900] == got[901] == ("und", 0.0) and got[902].lang == "x"
    far = docs.where("doc_id = 902").select(identify_language(docs, model, min_similarity=1.1)["lang"]).first()
    assert far[0] == "und"


@pytest.mark.parametrize("operator", [
    repeated_passages, remove_repeated_passages, simhash_near_duplicates, mix_sources, lambda d: score_texts(d, F.lit(True)),
    lambda d: d.select(identify_language(d, fit_languages(d)))])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(frame(spark, [(1, "x")]).where("doc_id < 0")).count() == 0


def test_a_far_page_id_leaves_the_shards_even(spark, workdir):
    html = {i: f"{i} " * 50 for i in [*range(600), 10**15]}
    nameless = [(None, f"page {i} without an id " * 9) for i in range(300)]
    pages = spark.createDataFrame([*html.items(), *nameless], "page_id long, html string").withColumn("url", F.lit(None).cast("string"))
    files = [write_warc(pages.repartition(n), f"{workdir}/{n}", shard_bytes=5000).collect() for n in (2, 5)]
    assert len(files[0]) > 15 and max(f.records for f in files[0]) < 100
    assert {(f.name, f.sha256) for f in files[0]} == {(f.name, f.sha256) for f in files[1]}
    back = read_warc(spark, f"{workdir}/2").select("page_id", F.col("payload").cast("string")).collect()
    assert sorted(map(tuple, back), key=str) == sorted([*html.items(), *nameless], key=str)
