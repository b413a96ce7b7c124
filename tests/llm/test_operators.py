"""Text operators against plain Python versions, over small made-up texts."""

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from bankpulse.llm import components, copies, languages, licences, mixing, neighbours, passages, sharding, shingles, tokens
from bankpulse.llm.words import split_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def fold(text):
    return re.sub("[A-Z]", lambda x: x[0].lower(), text or "")


def made_up_texts():
    """Invented word salad with exact and near copies, shared passages, nulls, blanks and one very long text."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéñ", k=rng.randint(1, 6))) for _ in range(3000)]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    passage = text(70)
    texts = [None, "", " \t\n", "one", "One two", "one two three four", text(30_000), "x" * 300_000, "a " * 200]
    base = text(150)
    for _ in range(40):
        words = base.split()
        for _ in range(rng.randint(0, 6)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        texts.append(" ".join(words))
    texts += [base, base.upper(), base.replace(" ", "\n"), *["same text here for all of them"] * 30]
    texts += [f"{text(rng.randint(0, 90))} {passage} {text(rng.randint(0, 90))}" for _ in range(20)]
    texts += [text(rng.randint(1, 120)) for _ in range(60)]
    rng.shuffle(texts)
    return dict(enumerate(texts))


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ("de", "en", None)[i % 3], (None, "b", "a", "c")[i % 4], i, i) for i, t in texts.items()]
    schema = "doc_id long, text string, lang string, source string, id long, size long"
    return spark.createDataFrame(rows, schema).repartition(3)


@pytest.fixture
def none(docs):
    return docs.where("doc_id < 0")


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def test_words_are_found_and_equal_words_hash_alike(texts):
    given = list(texts.values())
    words = split_words(pa.array(given)[1:])
    assert words.counts.tolist() == [len(WORD.findall(t or "")) for t in given[1:]]
    found = {}
    for word, number in zip((w for t in given[1:] for w in WORD.findall(t or "")), words.hashes.tolist(), strict=True):
        assert found.setdefault(word, number) == number
    assert len(set(found.values())) == len(found)


@pytest.mark.parametrize("largest", [False, True])
def test_exact_copies(docs, texts, none, largest):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[fold(text)].append(i)
    found = by_id(copies.exact_copies(docs, keep_largest=largest))
    best = max if largest else min
    for text, ids in groups.items():
        for i in ids:
            assert tuple(found[i])[1:] == (best(ids), len(ids), i == best(ids), hashlib.sha256(text.encode()).hexdigest())
    kept = copies.drop_exact_copies(docs, keep_largest=largest)
    assert kept.columns == docs.columns
    assert sorted(by_id(kept)) == sorted(best(ids) for ids in groups.values())
    assert copies.exact_copies(none).count() == 0


@pytest.mark.parametrize("largest", [False, True])
def test_exact_copies_under_repeated_ids(spark, largest):
    rows = [(1, "same", "a"), (1, "Same", "b"), (2, "same", "c"), (2, "same", "d"), (3, "first", "e"), (3, "same", "f")]
    rows += [(4, "first", "g"), (4, "own", "h"), (None, "same", "i"), (None, "alone", "j"), (5, None, "k"), (5, "", "l")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    kept = copies.drop_exact_copies(table, keep_largest=largest)
    assert kept.columns == table.columns
    found = kept.collect()
    assert {tuple(row) for row in found} <= set(rows)
    texts = [(3, "same"), (4, "first")] if largest else [(1, "same"), (3, "first")]
    expected = [*texts, (4, "own"), (5, ""), (None, "alone"), (None, "same")]
    assert sorted(((row["doc_id"], fold(row["text"])) for row in found), key=str) == sorted(expected, key=str)
    report = copies.exact_copies(table, keep_largest=largest).where("kept").collect()
    assert sorted((row["doc_id"] or 0) for row in report) == sorted([*(i for i, _ in texts), 4, 5, 0])


def test_near_copies(docs, texts, none):
    sets = {}
    for i, text in texts.items():
        words = WORD.findall(fold(text))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    component = {i: i for i in sets}
    for _ in range(10):
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if a < b and shared and 100 * shared >= 75 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    found = by_id(shingles.near_copies(docs))
    assert {i: tuple(row)[1:] for i, row in found.items()} == {i: (len(sets[i]), component[i]) for i in sets}
    assert len(set(component.values())) < len(sets)
    assert shingles.near_copies(none).count() == 0


def test_near_copies_under_repeated_ids(spark):
    base = [f"w{k}" for k in range(60)]
    texts = [(1, " ".join(base)), (3, " ".join([*base, "end"])), (3, "a text that nothing else has at all"), (4, "one more")]
    table = spark.createDataFrame([(i, t, n) for n, (i, t) in enumerate(texts)], "doc_id long, text string, size long")
    kept = shingles.drop_near_copies(table)
    assert kept.columns == table.columns
    assert sorted(row["size"] for row in kept.collect()) == [0, 2, 3]


def test_large_groups_of_near_copies_are_compared_in_parts(docs, monkeypatch):
    whole = sorted(map(tuple, shingles.near_copies(docs).collect()))
    monkeypatch.setattr(shingles, "GROUP_DOCUMENTS", 8)
    assert sorted(map(tuple, shingles.near_copies(docs).collect())) == whole


def test_groups_of_long_near_copies_are_cut_by_their_ngrams(spark, monkeypatch):
    base = [f"w{k}" for k in range(2000)]
    table = spark.createDataFrame([(i, " ".join([*base, f"end{i}"])) for i in range(60)], "doc_id long, text string")
    monkeypatch.setattr(shingles, "GROUP_NGRAMS", 20_000, raising=False)
    multiplied, most = shingles._multiplied, []

    def watched(texts, deals, *rest):
        most.append(deals.groupBy("group", "deal").count().agg(F.max("count")).first()[0] or 0)
        return multiplied(texts, deals, *rest)

    monkeypatch.setattr(shingles, "_multiplied", watched)
    assert {row["component_id"] for row in shingles.near_copies(table).collect()} == {0}
    assert 2 <= max(most) <= 40


def test_unrelated_texts_are_no_candidates(spark, monkeypatch):
    """Invented texts that share a few words in a row with the next one, among millions of other n-grams."""
    word = lambda start: F.concat(F.lit("w"), F.conv((F.col("id") * 960 + start).cast("string"), 10, 36))
    texts = spark.range(12_000, numPartitions=8).select(F.col("id").alias("doc_id"), F.array_join(F.transform(F.sequence(F.lit(0), F.lit(999)), word), " ").alias("text"))
    compared = []
    monkeypatch.setattr(shingles, "_links", lambda texts, members, *rest: compared.append(members.count()) or members.selectExpr("id a", "id b"))
    assert shingles.near_copies(texts).where("doc_id = component_id").count() == 12_000
    assert compared == [0]


def test_components_over_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "TASK_LINKS", 40)
    links = [(i, i + 1) for i in range(100)] + [(i, i * 7 % 300 + 200) for i in range(200, 260)] + [(5, 5)]
    least = {i: i for pair in links for i in pair if pair[0] != pair[1]}
    for _ in range(200):
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    found = components.components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {row["id"]: row["component"] for row in found} == least


def test_repeated_passages(docs, texts, none):
    first, removed = {}, 0
    expected = {}
    for i, text in sorted(texts.items()):
        words = WORD.findall(text or "")
        gone = set()
        for k in range(len(words) - 49):
            if first.setdefault(tuple(words[k : k + 50]), i) < i:
                gone.update(range(k, k + 50))
        expected[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
        removed += len(gone)
    assert {i: tuple(row)[1:] for i, row in by_id(passages.drop_repeated_passages(docs)).items()} == expected
    assert removed
    assert passages.drop_repeated_passages(none).count() == 0


def test_documents_without_an_id_are_kept_and_linked_with_nothing(spark):
    text = " ".join(f"w{k}" for k in range(60))
    table = spark.createDataFrame([(None, text), (7, text), (8, f"{text} end"), (None, text), (None, None)], "doc_id long, text string")
    found = sorted(map(tuple, shingles.near_copies(table).collect()), key=str)
    assert found == [(7, 56, 7), (8, 57, 7), (None, 0, None), (None, 56, None), (None, 56, None)]
    assert sorted((row["doc_id"] or 0) for row in shingles.drop_near_copies(table).collect()) == [0, 0, 0, 7]
    kept = sorted(map(tuple, passages.drop_repeated_passages(table).collect()), key=str)
    assert kept == [(7, 60, 0, text), (8, 61, 60, "end"), (None, 0, 0, ""), (None, 60, 0, text), (None, 60, 0, text)]


def test_mix(docs, texts, none):
    rows = by_id(mixing.mix_report(docs))
    sizes = {i: len(WORD.findall(t or "")) for i, t in texts.items()}
    assert {i: row["size"] for i, row in rows.items()} == sizes
    totals = defaultdict(int)
    for i, row in rows.items():
        totals[row["source"]] += sizes[i]
    weights, targets, everything = dict(zip(["a", "b", "c", None], (5, 2, 1, 5))), {}, sum(sizes.values())
    while True:
        left = everything - sum(targets.values())
        shares = {s: left * w / sum(v for k, v in weights.items() if k not in targets) for s, w in weights.items() if s not in targets}
        full = {s: 3 * totals[s] for s, share in shares.items() if share > 3 * totals[s]}
        if not full:
            break
        targets |= full
    targets |= shares
    for row in rows.values():
        assert row["source_size"] == totals[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert row["taken"] == row["size"] * row["copies"] and row["copies"] in (int(row["target"] / row["source_size"]), int(row["target"] / row["source_size"]) + 1)
    assert by_id(mixing.mix_report(docs)) == rows
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    times = {row["doc_id"]: row["count"] for row in mixed.groupBy("doc_id").count().collect()}
    assert times == {i: row["copies"] for i, row in rows.items() if row["copies"]}
    assert mixing.mix_report(none).count() == 0


def test_shards(docs, texts, none):
    rows = by_id(sharding.balance_bytes(docs, 4))
    placed = defaultdict(set)
    for i, text in texts.items():
        data = (text or "").encode()
        assert (rows[i]["size"], rows[i]["text_crc32"]) == (len(data) + 16, zlib.crc32(data))
        placed[data].add(rows[i]["shard"])
    assert all(len(shards) == 1 for shards in placed.values())
    for shard in range(4):
        slots = sorted(row["slot"] for row in rows.values() if row["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert sharding.balance_bytes(none, 4).count() == 0


def test_differencing_balances_better_than_one_item():
    rng = random.Random(3)
    sizes = [rng.randint(1, 1000) for _ in range(400)]
    shards = np.bincount(sharding.difference(sizes, 7), sizes)
    assert len(shards) == 7 and shards.max() - shards.min() < 20


def test_tokens_are_those_of_the_whole_text(spark, docs, texts, none):
    codec = tokens.BytePairCodec(spark)
    encoding = tokens._encoding(tokens._read(tokens.default_rank_file()))
    ids = docs.select("doc_id", codec.encode(F.col("text")).alias("ids"))
    for i, row in by_id(ids.withColumn("bytes", codec.decode(F.col("ids")))).items():
        assert row["ids"] == encoding.encode_ordinary(texts[i] or "")
        assert bytes(row["bytes"]) == (texts[i] or "").encode()
    assert none.select(codec.encode(F.col("text"))).count() == 0
    both = ids.join(docs, "doc_id").withColumn("both", codec.round_trip(F.col("text")))
    assert both.where((F.col("both.ids") != F.col("ids")) | (F.col("both.decoded") != codec.decode(F.col("ids")))).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_pieces_encode_like_the_whole(seed):
    encoding = tokens._encoding(tokens._read(tokens.default_rank_file()))
    rng = random.Random(seed)
    text = "".join(rng.choices(["don't", " ", "   ", "\n", "été", "12", "...", "'s", "_", "你好，", " ", "x" * 9], k=400))
    parts = list(tokens.pieces(text, 7))
    assert "".join(part for part, _ in parts) == text and len(parts) > 20
    ids = [encoding._encode_single_piece(part) if blank else encoding.encode_ordinary(part) for part, blank in parts]
    assert sum(ids, []) == encoding.encode_ordinary(text)


def test_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-3, 4, size=(300, 6))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1, None, 1, 1, 1, 1]), (902, [1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<long>")
    found = neighbours.nearest(table, table.where("vec_id % 10 = 0"), 4)
    expected = []
    for q in range(0, 300, 10):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:4]
        expected += [(q, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(best)]
    assert sorted(map(tuple, found.where("query_id < 900").collect())) == expected


def test_licence_notices(spark, none):
    notices = licences.NOTICES
    texts = [f"Some words before it.\n{notice}\nand some after it" for notice in notices.values()]
    changed = notices["MIT (permission)"].split()
    changed[20] = "other"
    rows = [*enumerate(texts), (100, " ".join(changed)), (101, "released under no license at all"), (102, None), (103, "")]
    found = licences.scan_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    pairs = {(row["doc_id"], row["notice"]) for row in found}
    assert {(i, name) for i, name in enumerate(notices)} <= pairs
    assert (100, "MIT (permission)") in pairs and not [i for i, _ in pairs if i > 100]
    assert licences.scan_notices(none).count() == 0


def test_long_numbers_are_multiplied_exactly(spark):
    big = 1 << 30
    rows = [(0, [big, 1]), (1, [big, 1]), (2, [big, 2]), (3, [big, 0]), (4, [-big, 5])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<long>")
    found = neighbours.nearest(table, table.where("vec_id = 0"), 3)
    assert sorted(map(tuple, found.collect())) == [(0, 1, 2, big * big + 2), (0, 2, 1, big * big + 1), (0, 3, 3, big * big)]


def test_rows_with_the_same_id_keep_their_own_passages(spark):
    first, second = (" ".join(f"{x}{k}" for k in range(60)) for x in "ab")
    rows = [(1, first), (5, first), (5, second), (5, None), (7, second)]
    found = sorted(map(tuple, passages.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(1)).collect()))
    assert found == [(1, 60, 0, first), (5, 0, 0, ""), (5, 60, 0, second), (5, 60, 60, ""), (7, 60, 60, "")]


def test_a_passage_of_many_documents_costs_one_entry_a_scan():
    """Made-up passage in 1000 documents; what is compared across tasks does not grow with them."""
    passage = " ".join(f"p{k}" for k in range(60))
    texts = pa.array([f"own{i} {passage}" for i in range(1000)])
    rows = pa.RecordBatch.from_arrays([pa.array(range(1000), pa.int64()), pa.array([0] * 1000, pa.int64()), texts], ["id", "mark", "text"])
    compared = [row for batch in passages._deal_short(50, 4)(iter([rows])) for row in batch.to_pylist() if not row["settled"]]
    assert sum(len(row["place"]) // 4 for row in compared) < 20 + 1000
    ids = np.concatenate([np.frombuffer(row["id"], np.int64)[np.frombuffer(row["place"], np.int32)] for row in compared])
    assert np.bincount(ids).max() < 20


def _notices(text):
    index = licences.NoticeIndex(licences.NOTICES, licences.TELLING_PARTS)
    return {index.names[notice] for _, notice, _ in index.find(pa.array([text]), licences.LEAST_PERCENT)}


@pytest.mark.parametrize("mark", ["", "# ", " * ", "// "])
def test_notices_in_comments_and_without_full_stop(mark):
    for name, notice in licences.NOTICES.items():
        words = notice.rstrip(".:").replace('"', "\u201c").split()
        lines = [" ".join(words[k : k + 8]) for k in range(0, len(words), 8)]
        assert name in _notices("\n".join(mark + line for line in lines)), name


def test_similar_licences_are_told_apart():
    gnu = (
        "This program is free software{0} you can redistribute it and/or modify it under the terms of the GNU {1} as published by "
        "the Free Software Foundation, either version {2} of the License, or (at your option) any later version."
    )
    assert _notices(gnu.format(":", "General Public License", 3)) == {"GPL-3.0 (file header)"}
    assert _notices(gnu.format(";", "General Public License", 2)) == {"GPL-2.0 (file header)"}
    assert _notices(gnu.format(":", "Lesser General Public License", 3)) == {"LGPL-3.0 (file header)"}
    assert not _notices("This work is licensed under the GNU General Public License, version 2.")
    start = (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met: 1. Redistributions of source code must retain the above copyright notice. 2. Redistributions in binary "
        "form must reproduce it in the documentation and/or other materials provided with the distribution."
    )
    third = (
        "Neither the name of Some Company nor the names of its contributors may be used to endorse or promote products derived "
        "from this software without specific prior written permission."
    )
    end = 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"'
    assert _notices(start) == {"BSD (opening)"}
    assert _notices(f"{start} {end}") == {"BSD (opening)", "BSD-2-Clause"}
    assert _notices(f"{start} 3. {third} {end}") == {"BSD (opening)", "BSD-3-Clause"}
    assert _notices(f"{start} * {third} {end}") == {"BSD (opening)", "BSD-3-Clause (unnumbered)"}


def _tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_languages_of_held_out_documents(spark, none):
    docs = spark.read.parquet(f"{_tables()}/documents.parquet")
    filters = languages.learn_languages(docs.where("doc_id % 3 != 0"))
    found = docs.where("doc_id % 3 = 0 and lang is not null").select("lang", languages.language_of(spark, filters, F.col("text")).alias("p"))
    assert found.select(F.avg((F.col("lang") == F.col("p.lang")).cast("int"))).first()[0] > 0.97
    assert filters.predict(pa.array([None, "", "12 !?"]))[0] == ["und"] * 3
    assert languages.learn_languages(none).predict(pa.array(["word"]))[0] == ["und"]


def test_pipeline_stages_keep_the_columns(spark):
    docs = spark.read.parquet(f"{_tables()}/documents.parquet")
    rows = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, _tables()).collect(), docs.schema)
        assert 0 < docs.count() <= rows, name
    tokens_ = corpus_pipeline.encode_texts(spark, docs, _tables())
    assert tokens_.where("not decodes").count() == 0


def test_notices_equal_an_exact_scan():
    """Notices with some words changed, in made-up text, against comparing every notice with every text."""
    rng = random.Random(9)
    grams = lambda text: {tuple(words[k : k + 5]) for words in [re.findall("[a-z0-9]+", text.lower())] for k in range(len(words) - 4)}
    notices = {name: grams(text) for name, text in licences.NOTICES.items()}
    telling = {name: set().union(*map(grams, parts)) for name, parts in licences.TELLING_PARTS.items()}
    texts = []
    for _ in range(400):
        words = rng.choice(list(licences.NOTICES.values())).split()
        words = [rng.choice(["other", "new"]) if rng.random() < rng.choice([0, 0.02, 0.05]) else word for word in words]
        around = [" ".join(rng.choices(["some", "words", "of", "no", "licence"], k=rng.randint(0, 60))) for _ in range(2)]
        texts.append(f"{around[0]} {' '.join(words)} {around[1]}")
    index = licences.NoticeIndex(licences.NOTICES, licences.TELLING_PARTS)
    found = {(text, index.names[notice]) for text, notice, _ in index.find(pa.array(texts), licences.LEAST_PERCENT)}
    exact = {
        (i, name) for i, text in enumerate(texts) for own in [grams(text)] for name, wanted in notices.items()
        if 100 * len(wanted & own) >= licences.LEAST_PERCENT * len(wanted) and telling.get(name, set()) <= own
    }
    assert found <= exact
    assert len(exact) > 200 and len(found) >= 0.99 * len(exact)


def test_sources_come_near_their_targets(spark):
    """Invented texts of 1 to 2000 words, most of them short, in three sources."""
    rng = random.Random(2)
    rows = [(i, "w " * int(2000 ** rng.random()), rng.choice("abc")) for i in range(1500)]
    mixed = mixing.mix_report(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    taken = mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()
    assert all(abs(row["taken"] / row["target"] - 1) < 0.01 for row in taken)
