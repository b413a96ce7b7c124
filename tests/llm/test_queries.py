"""Every query over a folder of small made-up tables, against plain Python."""

import hashlib
import math
import os
import re
import uuid
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from bankpulse.llm import packing, queries, tokens
from tests.llm.test_operators import WORD, by_id, fold, made_up_texts
from tests.llm.test_phrases import plain_collocations


def sha(text):
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(4)
    rows = {i: rng.normal(size=5).tolist() for i in range(0, 400)}
    return rows | {7: None, 9: [1.0, None, 0.0, 0.0, 0.0], 50: [math.nan] * 5, 100: [0.1, -0.1, 0.3, 0.0, -0.7], 11: [math.inf, 0.0, 0.0, 0.0, 0.0], 12: rows[13]}


@pytest.fixture(scope="module")
def folder(spark, scratch, texts, vectors):
    """Tables with a column more than the queries need, under names that the operators use themselves."""
    path = os.path.join(scratch, f"texts-{uuid.uuid4().hex}")
    documents = [(i, text, ("de", "en", None)[i % 3], (None, "b", "a", "c")[i % 4], i, "x") for i, text in texts.items()]
    schema = "doc_id long, text string, lang string, source string, size int, id string"
    spark.createDataFrame(documents, schema).repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(len(text or "") > 200), 0, 1) for i, text in texts.items() if i % 2]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int, _id int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<float>").write.parquet(f"{path}/embeddings.parquet")
    return path


def fold_of(i, folds):
    return zlib.crc32(str(i).encode()) % folds


def test_token_digests(spark, folder, texts):
    encoding = tokens._encoding(tokens._read(tokens.default_rank_file()))
    found = by_id(queries.token_digests(spark, folder))
    for i, text in texts.items():
        ids = encoding.encode_ordinary(text or "")
        assert tuple(found[i]) == (i, len(ids), sha(" ".join(map(str, ids))), sha(text or ""))


def test_copies_passages_and_near_copies(spark, folder, texts):
    copies, passages, near = (by_id(query(spark, folder)) for query in (queries.copy_groups, queries.passage_removal, queries.near_copy_groups))
    groups, seen = {}, {}
    for i, text in texts.items():
        groups.setdefault(fold(text), []).append(i)
    for i, text in sorted(texts.items()):
        same = groups[fold(text)]
        assert tuple(copies[i]) == (i, max(same), len(same), i == max(same), sha(fold(text)))
        words, gone = WORD.findall(text or ""), set()
        for k in range(len(words) - 49):
            if seen.setdefault(tuple(words[k : k + 50]), i) < i:
                gone.update(range(k, k + 50))
        assert tuple(passages[i]) == (i, len(words), len(gone), sha(" ".join(w for k, w in enumerate(words) if k not in gone)))
        folded = WORD.findall(fold(text))
        assert near[i]["n_shingles"] == (len({tuple(folded[k : k + 5]) for k in range(max(len(folded) - 4, 1))}) if folded else 0)
        assert near[i]["component_id"] <= (min(same) if folded else i)


def test_mix_and_shards(spark, folder, texts):
    mix, shards = by_id(queries.source_mix(spark, folder)), by_id(queries.byte_shards(spark, folder))
    for i, text in texts.items():
        assert mix[i]["size"] == len(WORD.findall(text or "")) and mix[i]["taken"] == mix[i]["copies"] * mix[i]["size"] <= 3 * mix[i]["size"]
        data = (text or "").encode()
        assert tuple(shards[i])[:4] == (i, len(data) + 16, zlib.crc32(data), "bytes") and 0 <= shards[i]["shard"] < 40


def test_nearest_vectors(spark, folder, vectors):
    sound = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v in vectors.items() if v and all(x is not None and math.isfinite(x) for x in v)}
    expected = []
    for i in sorted(sound):
        if i % 50 == 0:
            best = sorted((-sum(a * b for a, b in zip(sound[i], other)), j) for j, other in sound.items() if j != i)[:5]
            expected += [(i, rank, j, -score) for rank, (score, j) in enumerate(best, 1)]
    assert sorted(map(tuple, queries.nearest_vectors(spark, folder).collect())) == expected


def test_packed_sequences(spark, folder, texts):
    encoder = packing.WordTokens(packing.read_tokenizer(packing.default_tokenizer_file()))
    parts = {}
    for row in queries.packed_sequences(spark, folder).collect():
        parts.setdefault(row["doc_id"], []).append(row)
    for i, text in texts.items():
        ids = np.array([*encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        at = 0
        for row in sorted(parts[i], key=lambda row: row["start"]):
            assert row["start"] == at and row["doc_tokens"] == len(ids)
            assert row["ids_crc32"] == zlib.crc32(ids[at : at + row["length"]].tobytes())
            at += row["length"]
        assert at == len(ids)


def test_phrases_and_notices(spark, folder, texts):
    rows = [(text, ("de", "en", None)[i % 3]) for i, text in texts.items()]
    assert sorted(map(tuple, queries.set_phrases(spark, folder).collect())) == plain_collocations(rows, 2000, 30)
    assert queries.licence_notices(spark, folder).where(F.col("doc_id").isNull()).count() == 0


def test_pipeline_keeps_one_of_equal_texts(spark, folder, texts):
    """All stages over tables with nulls, blank and very long texts, and columns under clashing names."""
    rows = corpus_pipeline.run(spark, folder).collect()
    assert rows and all(row["decodes"] and row["n_tokens"] == len(row["token_ids"]) for row in rows)
    kept = {row["doc_id"] for row in rows}
    assert kept <= texts.keys()
    assert len({fold(texts[i]) for i in kept}) == len(kept)
