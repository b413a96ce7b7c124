"""Phrase counts and scores against plain counting of all runs of words."""

import random
import re
from collections import Counter, defaultdict

import pytest

from bankpulse.llm import phrases
from bankpulse.llm.phrases import collocations


def plain_collocations(rows, most, least):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        folded = re.sub("[A-Z]", lambda x: x[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for length in range(1, 5):
                counts[lang or "und"].update(tuple(words[k : k + length]) for k in range(len(words) - length + 1))
    found = []
    for lang, f in counts.items():
        frequent = {phrase: a for phrase, a in f.items() if len(phrase) > 1 and a >= least}
        absorbed = {
            phrase[start:end]
            for phrase, a in frequent.items()
            for start in range(len(phrase))
            for end in range(start + 2, len(phrase) + 1)
            if end - start < len(phrase) and 100 * a >= 80 * f[phrase[start:end]]
        }
        scored = []
        for phrase, a in frequent.items():
            if phrase not in absorbed:
                score, _, l, r = min((2_000_000 * a // (f[phrase[:k]] + f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:most], 1):
            found.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(found)


def made_up_rows():
    """Invented texts of few words, with set phrases, line breaks, marks, nulls, repeats and a very common phrase."""
    rng = random.Random(11)
    vocabulary = ["a", "B", "été", "x-y", "Straße", "\xa0", "'s", "日本", "q", "r", *(f"w{k}" for k in range(30))]
    rows = []
    for i in range(400):
        words = [rng.choice(["one two three", "The Very Same Words", "q r", *vocabulary]) + rng.choice([" ", " ", "  ", "\t", ", ", ".\n", "\r"]) for _ in range(rng.randint(0, 60))]
        rows.append(("".join(words), rng.choice(["en", "de", None, "und"])))
    return rows + [(None, "en"), ("", "fr"), (" \n", None), ("over and over again " * 3000, "de"), *[("said a thousand times", "en")] * 500]


@pytest.mark.parametrize(("prefix", "group"), [(500_000, 2_000_000), (60, 500)])
def test_collocations(spark, monkeypatch, prefix, group):
    monkeypatch.setattr(phrases, "PREFIX_SUFFIXES", prefix)
    monkeypatch.setattr(phrases, "GROUP_SUFFIXES", group)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "text string, lang string, f long, word string").repartition(4)
    found = sorted(map(tuple, collocations(docs, most=50, least=10).collect()))
    assert found == plain_collocations(rows, 50, 10)
    assert len({row[0] for row in found}) == 3
    assert collocations(docs.where("false")).count() == 0


def test_words_in_the_table_by_chance_change_nothing(spark, monkeypatch):
    rows = made_up_rows()[:300]
    docs = spark.createDataFrame(rows, "text string, lang string")
    monkeypatch.setattr(phrases, "TABLE_BITS", 64)
    assert sorted(map(tuple, collocations(docs, least=8).collect())) == plain_collocations(rows, 2000, 8)
