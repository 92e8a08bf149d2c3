"""Token ids against the tokenizer libraries, and exact round trips."""

import os
import random
import tempfile

import numpy as np
import pytest

from textlattice.llm.pieces import PieceEncoder, decode_pieces, encode_pieces
from textlattice.llm.token_files import (
    compress, expand, expand_slice, expansion_lengths, read_token_files, write_token_files)

ODD = [None, "", " ", "  two  blanks ", "\n", "a\n\n b\tc\r\n", "▁mark ▁▁x", "ﬁ Ａ é é ́x", "<s></s><unk>",
       "<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|>", "İ. ΣΑΣ. don't I'LL x's.", "a\x00b\x1cc\x85d e　f",
       "漢字かな 😀👍🏽 ​!", "word " * 5000, "x" * 30000, "1234 5,678.90%%% ..,, ---", "﻿한국어 각"]


@pytest.fixture(scope="module")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


def tables(spark, data_dir):
    yield spark.createDataFrame([(i, t, 7) for i, t in enumerate(ODD)], "doc_id long, text string, decoded int")
    for name in ("sf0.001", "odd"):
        yield spark.read.parquet(f"{data_dir}/{name}/documents.parquet")


def test_piece_ids_are_the_library_s(spark, data_dir, tokenizers):
    import sentencepiece
    model = f"{tokenizers}/piece_bpe_32k.model"
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    assert PieceEncoder(model).chunked
    for df in tables(spark, data_dir):
        both = decode_pieces(encode_pieces(df, model, decoded_col="at_once"), model)
        assert both.columns == [*(c for c in df.columns if c != "decoded"), "piece_ids", "at_once", "decoded"]
        for r in both.collect():
            ids = library.encode(r.text or "")
            assert r.piece_ids == ids
            assert r.decoded == r.at_once == library.decode(ids)
        assert encode_pieces(df.limit(0), model).count() == 0


def test_a_small_table_gives_the_same_ids(tokenizers):
    encoder = PieceEncoder(f"{tokenizers}/piece_bpe_32k.model", table_size=3)
    texts = ["a b c d e f", "f e d", "g a"]
    assert [ids.tolist() for ids in encoder.encode(texts)] == encoder.model.encode(texts)


def test_token_files_give_back_the_library_s_ids(spark, data_dir, tokenizers):
    from tokenizers import Tokenizer
    path = f"{tokenizers}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    for df in tables(spark, data_dir):
        out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/files"
        write_token_files(df, out, path, end_id=1)
        got = read_token_files(spark, out).orderBy("doc_id").collect()
        start, texts = 0, {r.doc_id: r.text for r in df.collect()}
        assert [r.doc_id for r in got] == sorted(texts)
        for r in got:
            want = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [1]
            assert np.frombuffer(r.token_ids, "<u4").tolist() == want
            assert (r.start, r.n_tokens) == (start, len(want))
            start += len(want)


def test_no_documents_and_repeated_ids(spark, tokenizers):
    df = spark.createDataFrame([(2, "b"), (None, "a"), (2, "b"), (2, "c d")], "doc_id long, text string")
    for rows in (df, df.limit(0)):
        out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/files"
        write_token_files(rows, out, f"{tokenizers}/word_bpe_49k.json", end_id=1)
        got = read_token_files(spark, out).collect()
        assert sorted(r.start for r in got) == sorted(
            sum(r.n_tokens for r in got if r.start < s.start) for s in got)
        assert len(got) == rows.count()


def test_grammar_round_trip_and_random_access():
    rng = random.Random(2)
    for size, kinds in ((1, 1), (2, 1), (5000, 1), (5000, 3), (20000, 50)):
        ids = np.array([rng.randrange(kinds) for _ in range(size)], dtype=np.uint16)
        cuts = sorted(rng.sample(range(size + 1), min(9, size)))
        counts = np.diff([0, *cuts, size])
        symbols, sizes, rules = compress(ids, counts, vocabulary=60)
        lengths = expansion_lengths(rules, 60)
        assert expand(symbols, rules, 60).tolist() == ids.tolist()
        ends = np.concatenate([[0], np.cumsum(sizes)])
        for i, n in enumerate(counts):
            assert lengths[symbols[ends[i]:ends[i + 1]]].sum() == n
        for _ in range(50):
            a, b = sorted(rng.choices(range(size + 1), k=2))
            if a < b:
                assert expand_slice(symbols, rules, lengths, 60, a, b).tolist() == ids[a:b].tolist()
    assert len(symbols) < len(ids)
