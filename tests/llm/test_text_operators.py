"""Text operators on small rows, odd ones among them, against plain loops.

All texts, insults, credentials and personal data here are made up for the tests.
"""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fxspark.llm import (
    decontamination,
    fingerprints,
    packing,
    personal_data,
    repeated_text,
    secret_scan,
    sharding,
    similar_texts,
    toxicity,
    url_rules,
)
from fxspark.llm.hashing import prefix_sums, span_hashes
from fxspark.llm.suffix_arrays import common_prefixes, suffix_array
from fxspark.llm.tables import probably_among

KEY = 7
WORDS = [a + b + c for a in ("ka", "lo", "mi", "tu") for b in ("r", "st", "v") for c in ("an", "el", "o", "ish", "um")]


def prose(seed, n):
    chosen = random.Random(seed)
    return " ".join(chosen.choice(WORDS) for _ in range(n))


def docs_df(spark, texts):
    """Documents numbered from 0, with a column whose name clashes with results."""
    return spark.createDataFrame(
        [(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string"
    ).repartition(3)


@pytest.fixture(scope="module")
def odd(spark):
    return docs_df(spark, [None, "", " ", "one", prose(1, 300), prose(1, 300), prose(2, 4000), "ä 漢字 🙂 " * 90])


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def test_shards_are_even_and_gapless(spark):
    df = docs_df(spark, [str(i % 7) for i in range(101)])
    rows = sharding.shuffle_into_shards(df, ["doc_id"], 4, seed=3).collect()
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(4)}
    assert sorted(map(len, slots.values())) == [25, 25, 25, 26]
    assert all(found == list(range(len(found))) for found in slots.values())


@pytest.mark.parametrize("size", [1, 2, 5, 64, 1000])
def test_shuffle_is_a_permutation_with_an_inverse(size):
    places = sharding.feistel(np.arange(size), size, 9)
    assert sorted(places) == list(range(size))
    assert sharding.feistel_inverse(places, size, 9).tolist() == list(range(size))


def test_boundaries_have_the_least_padding():
    lengths, counts = [1, 2, 5, 6, 9], [4, 1, 3, 2, 2]
    cost = lambda cut: sum(c * min(b for b in cut if b >= n) for n, c in zip(lengths, counts, strict=True))
    best = min(cost({a, b, 9}) for a in lengths for b in lengths)
    assert cost(packing.bucket_boundaries(lengths, counts, 3)) == best
    assert packing.bucket_boundaries([], [], 3) == []


def test_packing_keeps_every_token_within_the_budget(odd, nothing):
    rows = packing.pack(odd, "doc_id", packing.piece_count(odd.text), context=100, budget=250, buckets=3).collect()
    whole = {r.doc_id: r.n for r in odd.select("doc_id", packing.piece_count(odd.text).alias("n")).collect()}
    for doc_id, n in whole.items():
        assert sum(r.n_tokens for r in rows if r.doc_id == doc_id) == n + 1
    assert len({(r.bucket, r.batch, r.slot) for r in rows}) == len(rows)
    assert all(r.n_tokens <= r.bucket and (r.slot + 1) * r.bucket <= 250 for r in rows)
    assert packing.pack(nothing, "doc_id", packing.piece_count(nothing.text)).count() == 0


def test_longest_url_rule_wins(spark):
    urls = [("a.example.net", "/en/1"), ("example.net", "/de"), ("net", ""), ("", ""), ("notexample.com", "/de/")]
    df = spark.createDataFrame(urls, "host string, path string")
    got = {r.host: (r.rule, r.verdict) for r in url_rules.apply_rules(df, url_rules.RULES).collect()}
    assert got["a.example.net"] == ("example.net/en/", "allow")
    assert got["example.net"] == ("net/", "block")
    assert got["net"] == got[""] == got["notexample.com"] == (None, "allow")


def test_hosts_and_paths(spark):
    urls = ["HTTP://A.Example.COM/De/?q#x", "x://h?p/", "no scheme", None, "a://b://c/d"]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    got = [tuple(r) for r in df.select(url_rules.host_of(df.url), url_rules.path_of(df.url)).collect()]
    assert got == [("a.example.com", "/De/"), ("h", ""), ("", ""), ("", ""), ("b:", "//c/d")]


def test_shared_passages_share_a_fingerprint():
    passage = prose(5, 40)[: fingerprints.GRAM + fingerprints.WINDOW - 1]
    a, b = (fingerprints.winnow(prose(i, 80) + passage + prose(i + 1, 80))[0] for i in (10, 20))
    assert set(a) & set(b)
    assert len(fingerprints.winnow(None)[0]) == 0 and len(fingerprints.winnow("ab")[0]) == 1


def test_short_texts_share_hashes_with_their_edited_form():
    for i in range(200):
        text, other = prose(i, 9)[:40], prose(i + 1000, 9)
        own, edited = fingerprints.winnow(text), fingerprints.winnow(text[:20] + other[:20])
        assert fingerprints.likeness(own[0], edited[0]) > 0
        hashes, at = fingerprints.read(fingerprints.written(*own))
        assert hashes.tolist() == own[0].tolist() and at.tolist() == own[1].tolist()


@pytest.mark.parametrize("text", [prose(3, 60), "ab" * 40, "a" * 50, "漢字 ä" * 9, "short", "exactly8"])
def test_kept_hashes_equal_a_plain_loop(text):
    k, w = fingerprints.GRAM, fingerprints.WINDOW
    codes = lambda gram: np.frombuffer(gram.encode("utf-32-le"), np.uint32)
    whole = lambda gram: int(span_hashes(prefix_sums(codes(gram)), np.array([0]), np.array([len(gram)]))[0])
    hashes = [whole(text[i : i + k]) for i in range(max(1, len(text) - k + 1))]
    kept = {}
    for start in range(max(1, len(hashes) - w + 1)):
        # The least by its upper 40 bits, the rightmost of equal ones.
        at = min(range(start, min(start + w, len(hashes))), key=lambda i: (hashes[i] >> 24, -i))
        kept[at] = hashes[at] >> 32
    got = fingerprints.winnow(text)
    assert dict(zip(got[1].tolist(), got[0].tolist(), strict=True)) == kept


def test_fingerprints_of_documents(spark, odd, nothing):
    rows = fingerprints.fingerprints(odd).collect()
    assert all(r.fingerprint == fingerprints.written(*fingerprints.winnow(r.text or "")) for r in rows)
    assert rows[0].score == "x" and fingerprints.fingerprints(nothing).collect() == []


def test_benchmark_windows_are_found(spark, odd):
    item, short = prose(2, 4000).split()[700:725], "漢字"
    bench = spark.createDataFrame([("a", " ".join(item)), ("b", short), ("c", None), (None, "!")], "item_id string, text string")
    rows = {r.doc_id: r for r in decontamination.find_benchmark(odd, bench).collect()}
    assert (700, 725) in [tuple(s) for s in rows[6].spans] and rows[6]["items"] == ["a"]
    assert rows[7]["items"] == ["b"] and len(rows[7].spans) == 90
    assert all(not rows[i]["items"] for i in (0, 1, 2, 3))


def test_benchmark_windows_match_brute_force(spark, nothing):
    """Few different words, so that windows repeat, overlap and almost match."""
    chosen = random.Random(5)
    line = lambda n: [chosen.choice("abc") for _ in range(n)]
    texts = [*(line(n) for n in (0, 3, 4, 5, 40, 40, 200)), ["a"] * 30, ["x", *"abcab", "y"]]
    items = {"one": ["b"], "copy": list("abcab"), "twin": list("abcab"), "long": line(9), "absent": list("abcz"), "": []}
    docs = docs_df(spark, [" ".join(t) for t in texts])
    docs = docs.union(docs).union(docs.withColumn("doc_id", F.lit(None).cast("long")))
    bench = spark.createDataFrame([(k, " ".join(v)) for k, v in items.items()], "item_id string, text string")

    def expected(text):
        hit, names = set(), set()
        for name, item in items.items():
            size = min(4, len(item))
            runs = [item[i : i + size] for i in range(len(item) - size + 1)] if item else []
            for at in range(len(text)):
                if text[at : at + size] in runs:
                    names.add(name)
                    hit |= set(range(at, at + size))
        return len(text), sorted(hit), sorted(names)

    plain = sorted(str(expected(t)) for t in texts * 3)
    for segment_words in (20, 100_000):
        rows = decontamination.find_benchmark(docs, bench, window=4, segment_words=segment_words).collect()
        covered = [[i for s in r.spans for i in range(s.start, s.end)] for r in rows]
        assert sorted(str((r.n_words, c, r["items"])) for r, c in zip(rows, covered, strict=True)) == plain
    assert decontamination.find_benchmark(nothing, bench).count() == 0
    assert {len(r["items"]) for r in decontamination.find_benchmark(docs, bench.limit(0)).collect()} == {0}


def test_benchmark_words_out_of_place_are_near_matches(spark):
    docs = docs_df(spark, ["one two new three four five", "one two new old more three four five", "two three four five one"])
    bench = spark.createDataFrame([("a", "one two three four five")], "item_id string, text string")
    rows = {r.doc_id: r for r in decontamination.find_benchmark(docs, bench).collect()}
    assert [rows[i].near_items for i in range(3)] == [["a"], [], []]
    assert not any(r["items"] or r.spans for r in rows.values())


def test_similar_texts_match_brute_force(spark, nothing):
    base, texts = prose(3, 200).split(), [None, "", "one", "one"]
    for i in range(25):
        changed = list(base)
        for at in range(i % 5):
            changed[(37 * i + 50 * at) % 200] = f"new{i}"
        texts.append(" ".join(changed))
    sets = [set(similar_texts.shingles(t).tolist()) for t in texts]
    linked = lambda a, b: bool(a and b) and len(a & b) >= 0.8 * len(a | b)
    rows = {r.doc_id: r for r in similar_texts.similar_texts(docs_df(spark, texts), block=8).collect()}
    for i, own in enumerate(sets):
        assert rows[i].n_links == len({frozenset(s) for s in sets if s != own and linked(own, s)})
    assert rows[2].class_id == rows[3].class_id == 2 and rows[0].class_id == 0 and rows[1].class_id == 1
    assert {rows[i].class_id for i in range(4, 29)} == {4}
    assert similar_texts.similar_texts(nothing).count() == 0


def test_texts_with_a_common_passage_are_split_and_keep_their_links(spark):
    passage, texts = prose(5, 60), []
    for i in range(60):
        own = f"{passage} {prose(100 + i, 90)}"
        texts += [own, f"{own} again", f"{own} once more"]
    sets = [set(similar_texts.shingles(t).tolist()) for t in texts]
    rows = {r.doc_id: r for r in similar_texts.similar_texts(docs_df(spark, texts), block=16).collect()}
    for i, own in enumerate(sets):
        assert rows[i].n_links == sum(len(own & s) >= 0.8 * len(own | s) for s in sets) - 1
        assert rows[i].class_id == i - i % 3


def test_only_alike_texts_stay_in_large_buckets(spark):
    own = [np.arange(k, k + 60, dtype=np.uint32) for k in range(1000, 21000, 100)]
    common = np.arange(5, dtype=np.uint32)
    crowd = [np.concatenate([common, s]) for s in own]
    alike = [np.append(np.arange(500, 600, dtype=np.uint32), np.uint32(90000 + i)) for i in range(40)]
    sets = spark.createDataFrame([(i, s.tobytes()) for i, s in enumerate(crowd + alike)], "row long, shingles binary")
    bucket = F.when(F.col("row") < len(crowd), 1).otherwise(2).cast("long").alias("bucket")
    first = sets.select(F.col("row").alias("text_id"), "row", bucket)
    found = similar_texts.small_buckets(first, sets, count=5, block=30).collect()
    assert {r.row for r in found if r.n > 30} == set(range(len(crowd), len(crowd) + len(alike)))
    sizes = {r.bucket: r.n for r in found}
    assert all(sum(r.bucket == b for r in found) == n for b, n in sizes.items())


def test_sketches_leave_out_no_linked_set():
    chosen, sets = np.random.default_rng(3), []
    for size in (1, 5, 60, 64, 65, 130, 500, 1030, 5000):
        base = chosen.integers(0, 1 << 32, size, dtype=np.uint32)
        for new in (0, 0.05, 0.1, 0.12, 0.3, 0.6, 1):
            changed = np.append(base[int(size * new) :], chosen.integers(0, 1 << 32, int(size * new * 0.9), dtype=np.uint32))
            sets.append(np.unique(changed))
    sets = [s for s in sets if len(s)]
    sketches, sizes = [similar_texts.sketch(s) for s in sets], np.array([len(s) for s in sets])
    for side in (np.zeros(len(sets), int), np.arange(len(sets)) % 2):
        linked = similar_texts.linked_pairs(sets, sets, 0.8) & ~np.eye(len(sets), dtype=bool)
        if side.any():
            linked &= side[:, None] != side[None, :]
        near = similar_texts.may_be_linked(sketches, sizes, side, 0.8)
        assert near[linked.any(1)].all() and linked.any(1).sum() <= near.sum() < 0.8 * len(sets)


def test_only_sets_of_texts_that_may_be_linked_are_compared(spark, monkeypatch):
    purposes, passage = {}, prose(5, 60)

    def noted(df, purpose, keep=similar_texts.keep):
        purposes[purpose] = keep(df, purpose)
        return purposes[purpose]

    monkeypatch.setattr(similar_texts, "keep", noted)
    texts = [f"{passage} {prose(100 + i, 90)}" for i in range(40)]
    rows = similar_texts.similar_texts(docs_df(spark, [*texts, f"{texts[0]} again"])).collect()
    assert {r.doc_id for r in rows if r.n_links} == {0, 40}
    assert "shingles" not in purposes["shingle-sets"].columns
    assert {r.text_id for r in purposes["possible-links"].collect()} == {0, 40}


def test_few_rows_but_the_wanted_ones_are_found(spark):
    rows = spark.range(20000).select("id", F.xxhash64("id").alias("key"))
    found = {r.id for r in probably_among(rows, "key", rows.where("id % 10 = 3")).collect()}
    assert set(range(3, 20000, 10)) <= found and len(found) < 4000
    assert probably_among(rows, "key", rows.limit(0)).count() == 0


def test_repeated_rows_are_copies_not_links(spark):
    text = prose(3, 200)
    df = docs_df(spark, [text, text + " more", prose(4, 200)])
    rows = set(map(tuple, similar_texts.similar_texts(df.union(df).union(df)).collect()))
    assert rows == {(0, 0, 1, 3), (1, 0, 1, 3), (2, 2, 0, 3)}


@pytest.mark.parametrize("letters", ["a", "ab", "abc"])
def test_suffix_array_matches_sorting(letters):
    chosen = random.Random(letters)
    for n in range(40):
        text = np.array([*(ord(chosen.choice(letters)) - 96 for _ in range(n)), 0], np.uint16)
        order = suffix_array(text)
        assert order.tolist() == sorted(range(n + 1), key=lambda i: text[i:].tolist())
        shared = common_prefixes(text, order)
        for a, b in zip(order, order[1:], strict=False):
            assert (text[a : a + shared[b]] == text[b : b + shared[b]]).all() and text[a + shared[b]] != text[b + shared[b]]


@pytest.mark.parametrize("shard_bytes", [3_000_000, 100])
def test_repeated_passages_go_to_the_byte(spark, shard_bytes):
    common, length = prose(7, 20), 60
    texts = [None, "", common, *(prose(i, 25) + common[i:] + "é" * i + prose(-i, 9) for i in range(1, 9)), "aé" * 80, common]
    where = {}
    data = [(t or "").encode() for t in texts]
    for i, d in enumerate(data):
        for at in range(len(d) - length + 1):
            where.setdefault(d[at : at + length], []).append((i, at))
    gone = {(i, at + k) for found in where.values() if len(found) > 1 for i, at in found for k in range(length)}
    for r in repeated_text.remove_repeats(docs_df(spark, texts), length, 20, shard_bytes).collect():
        kept = bytes(b for at, b in enumerate(data[r.doc_id]) if (r.doc_id, at) not in gone)
        assert bytes(r.kept) == kept and r.n_removed == len(data[r.doc_id]) - len(kept)


def test_secrets_are_found(spark, nothing):
    chosen = random.Random(4)
    letters = secret_scan.ALPHABETS["base62"]
    keys = ["".join(chosen.choice(letters) for _ in range(40)) for _ in range(300)]
    texts = [None, "", 'é Token : "abcdefgh" x', "token=token:abcdefghij", "AKIA" + "Q7" * 6, "0f" * 16]
    texts += [f"see {k} there" for k in keys] + ["thisisaverylongwordthatnobodywouldeveruse" for _ in range(50)]
    rows = {r.doc_id: [tuple(s) for s in r.secrets] for r in secret_scan.find_secrets(docs_df(spark, texts)).collect()}
    assert rows[0] == rows[1] == rows[3] == []
    assert rows[2] == [("assign", 2, 19)]
    assert rows[4] == [("access", 0, 16)] and rows[5] == [("hex", 0, 32)]
    assert sum(rows[i] == [("random", 4, 44)] for i in range(6, 306)) > 270
    assert not any(rows[i] for i in range(306, 356))


def test_random_keys_in_paths_are_found(spark):
    chosen = random.Random(5)
    keys = ["".join(chosen.choice(secret_scan.ALPHABETS["base62"]) for _ in range(32)) for _ in range(200)]
    texts = [f"see example.com/my-app/T0Zk3/{k} there" for k in keys] + ["example.com/my-app/some_page/of-many-words-in-a-row"]
    rows = {r.doc_id: [tuple(s) for s in r.secrets] for r in secret_scan.find_secrets(docs_df(spark, texts)).collect()}
    assert sum(any(kind == "random" and start <= 29 and end == 61 for kind, start, end in rows[i]) for i in range(200)) > 180
    assert all(len(rows[i]) <= 1 for i in range(200)) and not rows[200]


def test_a_secret_alone_in_its_class_is_found(spark):
    chosen = random.Random(6)
    keys = ["".join(chosen.choice(letters) for _ in range(n)) for letters in (secret_scan.ALPHABETS["base62"],) for n in (30, 60, 120, 240, 500) * 6]
    strings = spark.createDataFrame([(k, "base62") for k in keys], "value string, encoding string")
    tested = secret_scan.randomness(strings).withColumn("length_class", secret_scan.length_class(F.col("value"))).collect()
    low = next(r for r in tested if 0.05 < r.p < 0.45)
    alone = spark.createDataFrame([low] * 5)
    assert secret_scan.thresholds(alone)[low.encoding, low.length_class] <= low.p
    word = spark.createDataFrame([low.asDict() | {"p": 0.001}])
    assert secret_scan.thresholds(word)[low.encoding, low.length_class] > 0.001


def test_surrogates_keep_kind_and_identity(spark):
    texts = [
        "ann.lee7@mail.example.com, ANN.LEE7@MAIL.EXAMPLE.COM; bob.lee7@mail.example.com",
        "4111 1111 1111 1111",
        "Mrs Anna Smith and Mr. Smith",
        "10.1.2.3 then 10.1.2.4",
        "version 1.2.3.4.5 of 2024-01-02",
        None,
        "",
    ]
    rows = {r.doc_id: r.text for r in personal_data.replace_in_documents(docs_df(spark, texts), KEY).collect()}
    first, second, third = rows[0].replace(",", "").replace(";", "").split()
    assert first == second.lower() and first != third and first.split("@")[1] == third.split("@")[1]
    assert "lee7" not in rows[0].lower() and rows[0].count(".com") == 1 + 1
    digits = [int(d) for d in rows[1].replace(" ", "")]
    assert sum(digits[1::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[::2]) and len(rows[1]) == 19 and rows[1] != texts[1]
    assert (sum(digits[1::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[::2])) % 10 == 0
    words = rows[2].split()
    assert words[0] == "Mrs" and words[1].endswith("a") and words[2] == words[5] != "Smith"
    assert len(set(rows[3].split(" then "))) == 2 and "10.1.2.3" not in rows[3]
    assert [rows[i] for i in (4, 5, 6)] == texts[4:]


def test_names_are_replaced_with_and_without_title(spark):
    texts = ["Mrs Oona Quispel came. Oona Quispel sat; Quispel's hat, Oonas Hut.", "Then Anna Smith met Jürgen.", "Smithy and Annapolis"]
    rows = {r.doc_id: r.text for r in personal_data.replace_in_documents(docs_df(spark, texts), KEY).collect()}
    given, family = rows[0].split()[1:3]
    assert given != "Oona" and family != "Quispel"
    assert rows[0] == texts[0].replace("Oona", given).replace("Quispel", family)
    assert not any(name in rows[1] for name in ("Anna", "Smith", "Jürgen")) and rows[1].startswith("Then ")
    assert rows[2] == texts[2]


def test_addresses_and_numbers_of_other_countries(spark):
    found = ["jürgen.müller@example.de", "info@müller.de", "030 1234567", "(030) 123 45 67", "030/1234567", "0171 2345678", "01712345678"]
    found += ["06 12 34 56 78", "0612345678", "06.12.34.56.78", "912 345 678", "91 234 56 78", "612 34 56 78", "+49 30 1234567"]
    others = ["1 912 345 678 901", "2024-01-02", "01-02-2024", "1.912.345.678", "0.12345678"]
    rows = {r.doc_id: r.text for r in personal_data.replace_in_documents(docs_df(spark, [f"so {x}, ja" for x in found + others]), KEY).collect()}
    for i, value in enumerate(found):
        new = rows[i][3:-4]
        assert len(new) == len(value) and new[:6] != value[:6], (value, new)
    assert [rows[i][3:-4] for i in range(len(found), len(rows))] == others


def plain_words():
    """Made-up sentences in which a capitalised word that is no name follows a name."""
    german = "Geld Zeit Brot Wasser Arbeit Urlaub Kuchen Blumen Post Montag Januar Berlin Kaffee Hilfe Obst Milch Karten Bücher Holz Salz".split()
    english = "Monday Friday January March Paris London Christmas English French Easter".split()
    people = ["Anna", "Jürgen", "Herr Quispel", "Frau Weber", "Peter Schmidt"]
    said = [f"Gestern gab {people[i % 5]} {w} zurück. {w} war da." for i, w in enumerate(german)]
    said += [f"Call {['Anna', 'Mr Quispel', 'Peter Schmidt'][i % 3]} {w}. On {w} we rest." for i, w in enumerate(english * 2)]
    places = ["Virginia", "West Virginia", "Florence Italy", "Jan 5, 2024", "San José", "Mr President, the President spoke.", "Der Fuchs im Ernst",
              "El Salvador", "Victoria Station", "Santa Barbara"]
    return german + english * 2, said, places


def test_ordinary_words_stay(spark):
    words, said, places = plain_words()
    rows = {r.doc_id: r.text for r in personal_data.replace_in_documents(docs_df(spark, said + places), KEY).collect()}
    for i, word in enumerate(words):
        assert rows[i].split().count(word) + rows[i].count(f"{word}.") == 2, rows[i]
        assert not any(name in rows[i] for name in ("Anna", "Jürgen", "Quispel", "Weber", "Peter", "Schmidt"))
    assert [rows[i] for i in range(len(said), len(rows))] == places


def test_no_value_is_its_own_surrogate(spark):
    """Made-up values in many scripts, under several keys."""
    values = ["王小明@例子.中国", "أحمد@مثال.مصر", "한글@예시.한국", "தமிழ்@உதாரணம்.இந்தியா", "a@b.de", "10.0.0.1", "+49 30 1234567"]
    names = ["Amy", "Raúl", "Mr Oé", "Mr Ng", "Eva", "Ute", "Léa", "Ян"]
    for key in range(40, 46):
        df = spark.createDataFrame([(v,) for v in values + [n.removeprefix("Mr ") for n in names]], "value string")
        new = {r.value: r.new for r in df.select("value", personal_data.surrogate(F.col("value"), key).alias("new")).collect()}
        assert all(value != surrogate for value, surrogate in new.items()) and len(set(new.values())) == len(new)


def test_clashing_surrogates_are_found(spark, monkeypatch):
    docs = docs_df(spark, ["10.1.2.3 and 10.1.2.4", "10.1.2.3", None])
    assert personal_data.collisions(docs, KEY).collect() == []
    monkeypatch.setattr(personal_data, "surrogate", lambda value, key: F.lit("same"))
    assert [tuple(r) for r in personal_data.collisions(docs, KEY).collect()] == [("same", 2)]
    with pytest.raises(ValueError, match="another key"):
        personal_data.replace_in_documents(docs, KEY)


def test_toxicity_is_learned_and_tolerates_inserted_signs(spark):
    # Made-up insults stand in for real ones.
    insults = ["grobnik", "fezzwort", "plomdug"]
    texts = [prose(i, 30) + (f" {insults[i // 3 % 3]} {insults[(i // 3 + 1) % 3]} " if i % 3 == 0 else " ") + prose(-i, 20) for i in range(240)]
    train = spark.createDataFrame([(t, int(i % 3 == 0)) for i, t in enumerate(texts)], "text string, toxic int")
    model = toxicity.train(train, landmarks=20)
    seen = ["grobnik fezzwort", "g.r.o.b.n.i.k and fezz-wort", "grobbnik plomdugg", prose(999, 60), "", None]
    rows = {r.doc_id: r.score for r in toxicity.score_texts(docs_df(spark, seen), model).collect()}
    assert [rows[i] >= toxicity.REJECT for i in range(6)] == [True] * 3 + [False] * 3, rows


def test_altered_short_words_still_match():
    # Mild insults, altered for the test.
    words = toxicity.Landmarks(["trash", "clown", "loser", "moron", "scum"])
    texts = ["tr*sh", "cl*wn", "lo*er", "mo*on", "scxum"]
    assert (np.diag(words.describe(texts)) > 0.15).all()
    assert (np.diag(words.describe(["txrxaxsxh", "cxlxoxwxn", "lxoxsxexr", "mxoxrxoxn", "sxcxuxm"])) > 0.9).all()


def test_toxicity_without_labels(spark):
    model = toxicity.train(spark.createDataFrame([], "text string, toxic int"))
    assert 0 <= model.score(["anything", None])[0] <= 1
