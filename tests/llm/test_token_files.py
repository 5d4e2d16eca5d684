"""Token files against plain lists of token ids."""

import os
import zlib
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from linkrank.llm import queries, token_files
from linkrank.llm.token_files import WaveletMatrix
from linkrank.llm.vocabularies import WORD, split_words, tokenizer_file


def encoded(rows):
    """``(id, tokens)`` of rows (id, text) in the order of the files."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = sorted(((i, t or "") for i, t in rows), key=lambda r: (r[0] is not None, r[0], r[1].encode()))
    return [(i, [*tokenizer.encode(t, add_special_tokens=False).ids, 2]) for i, t in rows]


def test_wavelet_matrix_answers_as_a_list():
    rng = np.random.default_rng(5)
    for n, top in ((0, 1), (1, 1), (1, 0), (7, 0), (700, 3), (5000, 60_000), (4096, 2)):
        ids = np.minimum(rng.integers(0, top + 1, n), rng.integers(0, top + 1, n)).astype(np.uint32)
        matrix = WaveletMatrix.of(ids)
        assert matrix.ids().tolist() == ids.tolist()
        for at in range(0, n, 1 + n // 50):
            assert matrix.token(at) == ids[at]
        for token in {0, 1, 2, top, top + 1, -1, 1 << 20, *ids[:20].tolist()}:
            assert matrix.places(token) == np.flatnonzero(ids == token).tolist()
            assert matrix.count(token) == np.count_nonzero(ids == token)


def test_texts_part_into_the_words_of_the_pattern():
    rng = np.random.default_rng(8)
    signs = np.array(list("  ab\n\t\xa0\u3000\0é"))
    for size in rng.integers(0, 9, 20_000):
        text = "".join(rng.choice(signs, size))
        assert split_words(text) == WORD.findall(text)


def test_files_of_a_corpus(spark, data_dir):
    for folder in (f"{data_dir}/sf0.01", f"{data_dir}/odd"):
        docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
        expected, start = [], 0
        for doc, ids in encoded(docs):
            expected.append((doc, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
            start += len(ids)
        got = [tuple(r) for r in queries.documents_as_token_ids(spark, folder).orderBy("start").collect()]
        assert got == expected


def test_files_in_many_blocks(spark, scratch):
    """The documents are made up for the test."""
    rows = [(i, f"letter {i} to the lake and the lake " * (i % 5)) for i in range(300)] + [
        (7, "again"), (7, "again"), (None, "no id"), (400, None), (401, "<|endoftext|>"), (402, "very long " * 40_000)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, part int")
    token_files.write_token_files(docs, f"{scratch}/t", tokenizer_file("byte_bpe_50k.json"), end=2, block_tokens=50)
    assert spark.read.parquet(f"{scratch}/t/blocks").count() > 20
    found = encoded(rows)
    whole = [t for _, ids in found for t in ids]
    lake = Counter((doc, at) for doc, ids in found for at, t in enumerate(ids) if t == whole[20])
    assert Counter((r.doc_id, r["at"]) for r in token_files.find_token(spark, f"{scratch}/t", whole[20]).collect()) == lake
    wanted = [2, whole[20], 50_000]
    assert {r.token: r.n for r in token_files.count_tokens(spark, f"{scratch}/t", wanted).collect()} == {t: whole.count(t) for t in wanted}
    some = {r["at"]: r.token for r in token_files.read_tokens(spark, f"{scratch}/t", 1000, 1300).collect()}
    assert some == dict(enumerate(whole[1000:1300], 1000))


def test_files_without_documents(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(docs, f"{scratch}/t", tokenizer_file("byte_bpe_50k.json"), end=2)
    assert token_files.read_token_files(spark, f"{scratch}/t").count() == 0
