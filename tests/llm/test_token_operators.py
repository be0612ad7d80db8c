"""Packing and token files against the tokenizer library itself, as exact round trips."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from corpora import odd_rows, prose, table
from cuvee.llm import encoding, packing, planes
from cuvee.llm.encoding import WordEncoder
from cuvee.llm.jobs import tokenizer_file
from tokenizers import Tokenizer

PARTS = ["a", "b", " ", "  ", "\n", "\n\n", " \n", "\t", "|", "<|endoftext|>", "'s", "É", "́", "\x1c", "ß", "12", ".", "!!", "\xa0", "中文", "\0", "\r\n"]


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(name))


def encoded(name: str, text: str | None, end: int) -> list[int]:
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, end]


@pytest.mark.parametrize(("name", "spaced"), [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_word_by_word_ids_equal_those_of_the_whole_text(name, spaced, monkeypatch):
    chance = random.Random(1)
    texts = ["".join(chance.choices(PARTS, k=chance.randint(0, 14))) for _ in range(4000)] + [None, prose(1, 500)]
    want = [e.ids for e in tokenizer(name).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    encoder = WordEncoder(tokenizer(name), spaced)
    for slice_bytes, max_words in ((encoding.SLICE, encoding.MAX_WORDS), (500, 200)):
        monkeypatch.setattr(encoding, "SLICE", slice_bytes)
        monkeypatch.setattr(encoding, "MAX_WORDS", max_words)
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(pa.array(texts))] == want
    assert list(encoder.encode(pa.array([], pa.string()))) == []


def test_first_words_of_texts_are_learnt_in_groups(monkeypatch):
    texts = ["Harbor bell", "École fermée", "ªb c", "lamp|post", "ember\tglow here", "(meadow) path", "s 's"]
    want = [e.ids for e in tokenizer("byte_bpe_50k.json").encode_batch(texts, add_special_tokens=False)]
    encoder, single = WordEncoder(tokenizer("byte_bpe_50k.json"), spaced=True), []
    whole = encoder._whole
    monkeypatch.setattr(encoder, "_whole", lambda text: single.append(text) or whole(text))
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(pa.array(texts))] == want
    assert sorted(single) == ["(meadow)", "lamp|post"]


def test_encoding_starts_no_threads_in_a_worker(spark):
    path, texts = tokenizer_file("byte_bpe_50k.json"), pa.array([prose(i, 500) + "".join(f" word{i}x{k}" for k in range(500)) for i in range(20)])

    def threads(_: object) -> list[int]:
        with encoding.encoder(path, spaced=True) as words:
            before = len(os.listdir("/proc/self/task"))
            assert all(words.encode(texts))
            return [len(os.listdir("/proc/self/task")) - before]

    assert spark.sparkContext.parallelize([0], 1).mapPartitions(threads).collect() == [0]


def test_packed_sequences_hold_every_id_once_with_little_padding(spark):
    rows = odd_rows() + [(100 + i, prose(i, 20 + i * 7 % 900)) for i in range(300)]
    got = packing.pack(table(spark, rows).coalesce(2), tokenizer_file("byte_bpe_50k.json")).collect()
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] > 0
        docs[r["doc_id"]].append((r["start"], ids, r["doc_tokens"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc, text in rows:
        pieces = sorted(docs.pop(doc))
        assert sum((ids for _, ids, _ in pieces), []) == encoded("byte_bpe_50k.json", text, 0)
        assert all(start == sum(len(p[1]) for p in pieces[:i]) for i, (start, _, _) in enumerate(pieces))
        assert {p[2] for p in pieces} == {sum(len(p[1]) for p in pieces)}
    assert not docs
    for pieces in sequences.values():
        pieces.sort()
        assert all(offset == sum(n for _, n in pieces[:i]) for i, (offset, _) in enumerate(pieces))
    filled = [sum(n for _, n in p) for p in sequences.values()]
    assert max(filled) <= 1024 and sum(f < 1024 for f in filled) <= 2


def test_a_piece_goes_where_the_sum_of_squares_is_least():
    levels, chance = packing.Levels(16), random.Random(3)
    for _ in range(300):
        length = chance.randint(1, 15)

        def squares(level):
            after = levels.counts.copy()
            after[level] -= level > 0
            after[level + length] += level + length < 16
            return int((after ** 2).sum())

        allowed = [h for h in range(17 - length) if h == 0 or levels.counts[h]]
        assert squares(levels.place(length)) == min(map(squares, allowed))
        levels.add((0, 0, bytes(4 * length), length))


def test_token_files_give_back_every_id_in_order(spark, scratch):
    rows = odd_rows() + [(100 + i, prose(i, 30)) for i in range(50)]
    docs = table(spark, rows).repartition(4)
    files = planes.write_ids(docs, tokenizer_file("word_bpe_49k.json"), f"file://{scratch}/ids", 2)
    got, start = sorted(map(tuple, planes.read_ids(files).collect())), 0
    assert [r[0] for r in got] == sorted(r[0] for r in rows)
    for doc, before, ids in got:
        want = encoded("word_bpe_49k.json", dict(rows)[doc], 2)
        assert (before, np.frombuffer(ids, "<u4").tolist()) == (start, want)
        start += len(want)
    assert len(os.listdir(f"{scratch}/ids")) == files.count()


def test_empty_tables(spark):
    none = table(spark, [])
    assert packing.pack(none, tokenizer_file("byte_bpe_50k.json")).count() == 0
    assert planes.round_trip(none, tokenizer_file("word_bpe_49k.json"), 2).count() == 0


def test_token_files_can_lie_in_any_file_system_that_spark_names():
    known = {"/data/ids": "/data/ids", "file:/data/ids": "file:///data/ids", "file:///data/ids": "file:///data/ids", "hdfs://host:9000/ids": "hdfs://host:9000/ids",
             "s3a://bucket/ids": "s3://bucket/ids", "s3://bucket/ids": "s3://bucket/ids", "gs://bucket/ids": "gs://bucket/ids",
             "abfss://box@account.dfs.core.windows.net/ids": "abfss://box@account.dfs.core.windows.net/ids"}
    assert {path: planes.arrow_uri(path) for path in known} == known
