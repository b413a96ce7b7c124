"""Packed sequences hold every token of every document once, next to documents that share words with it."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from bankpulse.llm import packing
from bankpulse.llm.packing import Packer, ShardIndex, WordTokens, default_tokenizer_file, pack_sequences, read_tokenizer


@pytest.fixture(scope="module")
def encoder():
    return WordTokens(read_tokenizer(default_tokenizer_file()))


def whole(encoder, text):
    return encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


def test_words_encode_like_whole_texts(encoder):
    rng = random.Random(7)
    # Made-up strings of characters that normalisation, lower case or the split pattern treat specially.
    signs = ["don't", " ", "́", "é", "É", "J̌", "≠", "<|endoftext|>", " ", "\n", "ΑΣ", "İ", "'s", "42", "...", "\x1c", "한", "ᄀ", "😀", "x,"]
    texts = ["".join(rng.choices(signs, k=40)) for _ in range(1500)] + [None, "", " ", "a" * 50_000, "Word. word! WORD"]
    ids, offsets = encoder.encode(pa.array(texts))
    for text, start, end in zip(texts, offsets[:-1], offsets[1:], strict=True):
        assert ids[start:end].tolist() == whole(encoder, text), text


def made_up_documents():
    """Invented documents on two subjects, with nulls, empty and very long texts, copies and repeated ids."""
    rng = random.Random(3)
    subjects = [["".join(rng.choices("abcdefgh", k=5)) for _ in range(60)], ["".join(rng.choices("mnopqrst", k=5)) for _ in range(60)]]
    texts = [" ".join(rng.choices(subjects[i % 2], k=rng.randint(0, 80))) for i in range(150)]
    texts += [None, "", " \n", " ".join(rng.choices(subjects[0], k=4000)), *["the same text"] * 40]
    return [*enumerate(texts), (None, "no id"), (5, "an id that is used twice")]


def test_every_token_is_in_one_piece(spark, encoder):
    rows = made_up_documents()
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "doc_id long, text string, start long, tokens string").repartition(3)
    pieces = pack_sequences(docs, size=64).collect()
    sequences, documents = defaultdict(dict), defaultdict(list)
    for piece in pieces:
        tokens = np.frombuffer(piece["tokens"], "<u4").tolist()
        sequences[piece["sequence_id"]][piece["offset"]] = len(tokens)
        documents[piece["doc_id"], piece["doc_tokens"]].append((piece["start"], tokens))
    for parts in sequences.values():
        offsets = sorted(parts)
        assert offsets == [sum(parts[o] for o in offsets[:place]) for place in range(len(offsets))]
        length = sum(parts.values())
        assert length <= 64 and length & (length - 1) == 0
    given = Counter((own_id, *whole(encoder, text), packing.END) for own_id, text in rows)
    found = Counter()
    for (own_id, length), parts in documents.items():
        if sum(len(tokens) for _, tokens in parts) == length:
            found[(own_id, *(x for _, tokens in sorted(parts) for x in tokens))] += 1
    assert {key: n for key, n in given.items() if n == 1 and len(key) > 1} == dict(found)
    assert sum(len(tokens) for parts in documents.values() for _, tokens in parts) == sum(len(key) - 1 for key in given.elements())
    assert pack_sequences(docs.where("false")).count() == 0


def test_neighbours_share_words_with_the_seed():
    rng = np.random.default_rng(1)
    subject = np.arange(40) % 4
    documents = [rng.integers(10 + 50 * s, 60 + 50 * s, 25).astype(np.uint32) for s in subject]
    packer = Packer(np.full(300, 1.0), 25.0, size=100)
    packer.pack(list(range(40)), documents)
    packer.finish()
    together = defaultdict(list)
    for own_id, *_, sequence, _ in packer.pieces:
        together[sequence].append(subject[own_id])
    assert len(together) == 10
    assert sum(len(set(found)) == 1 for found in together.values()) >= 7


def test_used_documents_take_no_more_time():
    rng = np.random.default_rng(2)
    documents = [rng.integers(0, 50, 30).astype(np.uint32) for _ in range(20)]
    index, query, used = ShardIndex(documents, np.full(50, 1.0), 30.0), np.arange(0, 50, 3), np.arange(20) % 4 > 0
    before = index.scores(query)
    index.forget(used)
    assert index.scores(query).tolist() == np.where(used, 0, before).tolist()
    assert len(index.owner) == sum(len(set(words.tolist())) for words in documents[::4])


def test_shards_carry_on_an_open_sequence():
    packer = Packer(np.full(300, 1.0), 10.0, size=32)
    for shard in range(5):
        packer.pack([shard], [np.full(10, shard, np.uint32)])
    packer.finish()
    lengths = Counter()
    for *_, tokens, _, sequence, _ in packer.pieces:
        lengths[sequence] += len(tokens)
    assert list(lengths.values()) == [32, 16, 2]
