"""Encoding, token files, length totals and packing against plain versions of the same."""

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from setlens.llm import length_histogram, packing, token_files
from setlens.llm.batches import small_batches
from setlens.llm.elias_fano import EliasFano
from setlens.llm.tokens import TextEncoder, default_tokenizer, encoder

# made-up texts with odd white space, marks and a special token's string
TEXTS = ["", None, "  a  b   c ", "x\n \n y", "a<|endoftext|> b", "don't 's it's", "  ", "日本 語 12ab", "ab,. cd,'s x.' ..", "word " * 3000]
ROWS = [(i * 3, t) for i, t in enumerate(TEXTS)] + [(None, "no id"), (3, "same id"), (3, "same id")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(a, "en", b) for a, b in ROWS], "doc_id long, start string, text string")


def plain(text):
    return Tokenizer.from_file(default_tokenizer()).encode(text or "", add_special_tokens=False).ids


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_encoding_equals_whole_texts():
    ids, counts = encoder(default_tokenizer()).encode(pa.array(TEXTS))
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == [plain(t) for t in TEXTS]


@pytest.mark.parametrize("values", [[], [0], [7, 7, 9, 10**12], list(range(0, 400_000, 3))])
def test_elias_fano_round_trip(values):
    coded, rest = EliasFano.from_bytes(EliasFano.of(np.array(values, np.int64)).to_bytes())
    assert not rest and coded.values().tolist() == values
    assert all(coded[i] == values[i] for i in range(0, len(values), max(1, len(values) // 97)))


def test_token_files_hold_all_documents_in_order(docs):
    got = sorted(tuple(r) for r in docs.transform(lambda d: token_files.token_file_round_trip(d, default_tokenizer())).select("start", "doc_id", "n_tokens", "ids_crc32").collect())
    want = sorted((plain(t) + [0] for _, t in ROWS), key=len)
    assert [r[1] for r in got] == sorted((i for i, _ in ROWS), key=lambda i: -1 if i is None else i)
    assert sorted((r[2], r[3]) for r in got) == sorted((len(x), crc(x)) for x in want)
    assert [r[0] for r in got] == [sum(r[2] for r in got[:i]) for i in range(len(got))]


def test_length_totals(docs):
    lengths = np.array([len(plain(t)) for _, t in ROWS])
    rows = length_histogram.with_suffix_sums(length_histogram.length_histogram(docs, default_tokenizer())).collect()
    assert sorted(r.length for r in rows) == sorted(set(lengths.tolist()))
    for r in rows:
        assert r.documents_from == (lengths >= r.length).sum()
        assert r.tokens_kept == np.minimum(lengths, r.length).sum()
        assert r.tokens_kept + r.tokens_cut == lengths.sum()


def test_packing_places_every_id_once(docs):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, default_tokenizer(), window=64).collect():
        pieces[r.doc_id, r.doc_tokens].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, text in set(ROWS) - {(3, "same id")}:
        ids, at = plain(text) + [0], 0
        for r in sorted(pieces[doc_id, len(ids)], key=lambda r: r.start):
            assert r.start == at and r.ids_crc32 == crc(ids[at : at + r.length])
            at += r.length
        assert at == len(ids)
    for places in sequences.values():
        places.sort()
        assert [p for p, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 64


def test_long_texts_come_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [batch.nbytes]})

    texts = spark.range(0, 1500, numPartitions=1).select(F.repeat(F.lit("x"), 20_000).alias("text"))
    with small_batches(spark):
        found = [r.n for r in texts.mapInArrow(sizes, "n long").collect()]
    assert sum(found) > 30_000_000 and max(found) < 5_000_000


def test_words_are_encoded_once_with_any_marks_and_line_breaks():
    encode = TextEncoder(default_tokenizer())
    texts = ["one two, two. two\none two!", "a two.\none,\ntwo \n two\n", "1\n2 two\n3"]
    ids, counts = encode.encode(pa.array(texts))
    assert ids.tolist() == [x for text in texts for x in plain(text)] and counts.tolist() == [len(plain(text)) for text in texts]
    assert [x for x in encode._inner if x.startswith("two") and x.rstrip(",.!") != x] == []
    assert "two\none" not in encode._inner


@pytest.mark.parametrize("common", [0, 3, 1024])
def test_neighbour_scores(monkeypatch, common):
    monkeypatch.setattr(packing, "COMMON", common)
    rests = [[5, 5, 7], [7, 9, 2], [5, 2, 2, 2], [1], [7, 5, 5]]
    weights, mean = np.arange(10) / 7, 2.5
    index = packing.InvertedIndex(pa.array([np.array(x, np.uint32).tobytes() for x in rests]), weights, mean)
    for i, seed in enumerate(rests):
        expected = []
        for text in rests:
            norm = packing.K1 * (1 - packing.B + packing.B * len(text) / mean)
            expected.append(sum(weights[x] * text.count(x) * (packing.K1 + 1) / (text.count(x) + norm) for x in set(seed) & set(text)))
        assert np.allclose(index.scores(i), expected)


def test_empty_tables(spark, docs):
    none = docs.where("false")
    assert token_files.token_file_round_trip(none, default_tokenizer()).count() == 0
    assert packing.pack_documents(none, default_tokenizer()).count() == 0
    assert length_histogram.with_suffix_sums(length_histogram.length_histogram(none, default_tokenizer())).count() == 0
