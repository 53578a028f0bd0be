"""Phrase mining against a plain count of every phrase. All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from fxspark.llm.collocations import collocations

LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def plain(rows, least, most, longest=4):
    counts, totals, out = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for n in range(1, longest + 1):
                counts[lang or "und"].update(" ".join(words[i : i + n]) for i in range(len(words) - n + 1))
    for lang, found in counts.items():
        known = {tuple(p.split(" ")): a for p, a in found.items() if a >= least}
        fragments = {
            words[i : i + n]
            for words, a in known.items()
            for n in range(2, len(words))
            for i in range(len(words) - n + 1)
            if 100 * a >= 80 * known[words[i : i + n]]
        }
        ranked = []
        for words, a in known.items():
            if len(words) > 1 and words not in fragments:
                cuts = [(known[words[:k]], known[words[k:]]) for k in range(1, len(words))]
                score, _, (left, right) = min((2_000_000 * a // (l + r), k, (l, r)) for k, (l, r) in enumerate(cuts))
                ranked.append((-score, -a, " ".join(words).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("seed", [1, 2])
def test_phrases_equal_a_plain_count(spark, seed):
    pick = random.Random(seed)
    words = ["a", "B", "b", "Éa", "é", "漢", "no gap", "x-y"]
    gaps = [" "] * 12 + ["  ", "\t", ", ", ".", "\n", "\r\n", " ! "]
    rows = [
        ("".join(pick.choice(words) + pick.choice(gaps) for _ in range(pick.choice([1, 7, 300]))), pick.choice(["en", None, "de"]))
        for _ in range(30)
    ]
    rows += [rows[0]] * 40 + [(None, "en"), ("", None), (" \n,", "fr"), ("same " * 5000, "en")]
    df = spark.createDataFrame([(*row, 1, "x") for row in rows], "text string, lang string, rank int, phrase string")
    got = sorted(map(tuple, collocations(df.repartition(3), least=5, most=40).collect()))
    assert got == plain(rows, 5, 40) and len(got) > 40


def test_no_texts_give_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).collect() == []
