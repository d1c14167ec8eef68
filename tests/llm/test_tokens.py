"""Token storage, packing and mixing: exact round trips and placement rules."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from barcast.llm import codec
from barcast.llm.mixing import mix_sources, schedule, whole_parts
from barcast.llm.packing import pack_documents
from barcast.llm.token_store import read_tokens, write_tokens
from barcast.session import new_work_dir

# Made-up texts: null, empty, blank, repeated, unusual spaces and a very long one.
TEXTS = [(5, "Hello  world\n"), (1, None), (2, ""), (3, " \t"), (4, "don't a  b  c\x1cd"), (6, "word other " * 3000),
         (7, "Hello  world\n"), (9, "Été 12345 <|endoftext|>")]
SCHEMA = "doc_id long, text string"


def encoder(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    plain = Tokenizer.from_file(path)
    return path, lambda text: np.array(plain.encode(text or "", add_special_tokens=False).ids + [2], "<u4")


@pytest.mark.parametrize("ids", [np.zeros(0), np.array([7]), np.arange(5000) % 11, np.random.default_rng(0).integers(0, 49000, 20000)])
def test_codec_returns_what_it_was_given(ids):
    ids = ids.astype(np.uint32)
    assert np.array_equal(codec.decode(codec.encode(ids)), ids)


def test_codec_detects_damage_and_compresses_repetition():
    block = codec.encode_block(np.tile(np.arange(50, dtype=np.uint32), 2000))
    assert len(block) < 100_000 * 2 / 4
    with pytest.raises(ValueError):
        codec.decode_block(block[:40] + bytes([block[40] ^ 1]) + block[41:])


def test_token_store_round_trip(spark):
    path, encode = encoder("word_bpe_49k.json")
    target = new_work_dir(spark, "test-tokens") + "/store"
    docs = spark.createDataFrame([(i, t, "x") for i, t in TEXTS], SCHEMA + ", n_tokens string")
    write_tokens(docs, target, path)
    got = {r.doc_id: r for r in read_tokens(spark, target, with_ids=True).collect()}
    start = 0
    for doc_id, text in sorted(TEXTS):
        ids = encode(text)
        assert got[doc_id].ids == ids.tolist()
        assert (got[doc_id].start, got[doc_id].n_tokens, got[doc_id].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_packing_places_every_piece_once(spark):
    path, encode = encoder("byte_bpe_50k.json")
    rows = pack_documents(spark.createDataFrame(TEXTS, SCHEMA), path, capacity=64, packers=2).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    for doc_id, text in TEXTS:
        ids, end = encode(text), 0
        for k, (piece, start, length, crc) in enumerate(sorted(pieces[doc_id])):
            assert (piece, start) == (k, end) and (k == 0 or length == 64)
            assert crc == zlib.crc32(ids[start:start + length].tobytes())
            end += length
        assert end == len(ids)


def test_schedule_stays_within_one_block():
    parts = whole_parts({"a": 0.5, "b": 0.31, "c": 0.17, "d": 0.02}, 512)
    owner = {slot: s for s, slots in schedule(parts).items() for slot in slots}
    assert sorted(owner) == list(range(512))
    given = dict.fromkeys(parts, 0)
    for slot in range(512):
        given[owner[slot]] += 1
        assert all(abs(given[s] - parts[s] * (slot + 1) / 512) < 1 for s in parts)


def test_mixing_keeps_every_row_and_the_weights(spark):
    rows = [(k, "x" * 100, "big" if k % 4 else None) for k in range(4000)]
    docs = spark.createDataFrame(rows, SCHEMA + ", source string")
    found = mix_sources(docs, {"big": 1, "": 1}, block_size=1000).toPandas()
    assert sorted(found.doc_id) == list(range(4000))
    first = found[found.slot < 180].source.value_counts()
    assert abs(first["big"] - first[""]) <= 20


def test_few_documents_share_one_sequence(spark):
    path, _ = encoder("byte_bpe_50k.json")
    docs = spark.createDataFrame([(k, "word") for k in range(20)], SCHEMA).repartition(4)
    assert pack_documents(docs, path).select("sequence_id").distinct().count() == 1


def test_mixing_takes_any_number_of_sources(spark):
    docs = spark.createDataFrame([(k, "x", f"host{k}") for k in range(5000)], SCHEMA + ", source string")
    found = mix_sources(docs).toPandas()
    assert sorted(found.doc_id) == list(range(5000)) and found.slot.is_unique


def test_packed_sequences_follow_the_mix(spark):
    # Made-up texts: the small source has the largest ids, so in id order it would come last.
    rows = [(k, "word other " * 300, "big" if k < 1800 else "small") for k in range(2400)]
    docs = spark.createDataFrame(rows, SCHEMA + ", source string")
    path = new_work_dir(spark, "test-mix") + "/mixed"
    corpus_pipeline.interleave_sources(spark, docs, "").write.parquet(path)
    packed = corpus_pipeline.pack_sequences(spark, spark.read.parquet(path), "").toPandas()
    assert set(packed.doc_id) == set(range(2400))
    first = packed.sort_values("sequence_id").doc_id.head(800)
    assert 0.25 < (first >= 1800).mean() < 0.5  # by the square roots of 1800 and 600: 0.37


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA + ", source string")
    path, _ = encoder("byte_bpe_50k.json")
    assert pack_documents(none, path).count() == 0
    assert mix_sources(none).count() == 0
    target = new_work_dir(spark, "test-tokens") + "/none"
    write_tokens(none, target, path)
    assert read_tokens(spark, target).count() == 0
