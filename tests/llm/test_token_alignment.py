"""Aligned tokens against a program that compares all ends of tokens."""

import hashlib
import os
from collections import Counter

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from linkrank.llm import queries
from linkrank.llm.token_alignment import align_tokenizers, token_groups
from linkrank.llm.vocabularies import tokenizer_file

FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"


def tokens(texts):
    """For each text the tokens of both tokenizers, as lists of (id, end)."""
    first, second = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in FILES)
    a, b = Tokenizer.from_file(first), SentencePieceProcessor(model_file=second)
    a.encode_special_tokens = True
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [x for x in range(256) if x not in shown]
    byte = {chr(x): x for x in shown} | {chr(256 + i): x for i, x in enumerate(hidden)}
    for text in texts:
        sides = []
        for pieces in ([(i, bytes(byte[c] for c in a.id_to_token(i))) for i in a.encode(" " + (text or ""), add_special_tokens=False).ids],
                       [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
                        for i in b.encode(text or "")]):
            end, side = 0, []
            for i, part in pieces:
                end += len(part)
                side.append((i, end))
            sides.append(side if b"".join(p for _, p in pieces) == (" " + (text or "")).encode() else None)
        yield sides if text and None not in sides else ([], [])


def aligned(texts):
    rows, counts = [], Counter()
    for a, b in tokens(texts):
        at_a, at_b = {e: i for i, e in a}, {e: i for i, e in b}
        ends = sorted(at_a.keys() & at_b.keys())
        links = [(at_a[e], at_b[e]) for e in ends]
        # Written out for short texts only, as it looks at all tokens for each group.
        groups = None if len(a) >= 3000 else [
            ([i for i, e in a if lo < e <= hi], [i for i, e in b if lo < e <= hi]) for lo, hi in zip([0, *ends], ends)]
        counts.update(links)
        rows.append((len(a), len(b), groups, links))
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(n_a, n_b, groups, len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links))
            for n_a, n_b, groups, links in rows]


def digest(groups):
    text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
    return hashlib.sha256(text.encode()).hexdigest() if groups else ""


def test_groups_are_cut_where_both_end():
    rng = np.random.default_rng(3)
    for n in (1, 2, 30, 500):
        for share in (0.05, 0.5, 0.95):
            both = np.arange(1, n + 1)
            a, b = (np.append(both[rng.random(n) < share], n + 1).astype(np.int32) for _ in range(2))
            if rng.random() < 0.5:
                b = a.copy() if n < 30 else np.unique(np.append(a, a[::7] - 1))[1:].astype(np.int32)
            ends = np.intersect1d(a, b)
            x, y = token_groups(a, b)
            assert a[np.cumsum(x) - 1].tolist() == ends.tolist() == b[np.cumsum(y) - 1].tolist()


def test_tokens_of_a_corpus(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    got = {r.doc_id: tuple(r)[1:] for r in queries.aligned_token_ids(spark, folder).collect()}
    assert len(got) == len(docs)
    for doc, (n_a, n_b, groups, n_links, n_best, count_sum) in zip(docs, aligned([d.text for d in docs])):
        row = got[doc.doc_id]
        assert row[:6] == (n_a, n_b, n_links, n_links, n_best, count_sum)
        assert groups is None or row[6] == digest(groups)


def test_tokens_of_odd_texts(spark):
    """The texts are made up for the test."""
    texts = [None, "", " ", "  two  blanks ", "<|endoftext|> <s>x</s> <0x41>", "a\n\tb\x00c", "ｆｕｌｌ ﬁ é ümläut 漢字 🙂", "a ▁ sign", "x", "x",
             "word " * 50_000]
    docs = spark.createDataFrame([(None if i == 3 else min(i, 8), t, "c") for i, t in enumerate(texts)], "doc_id long, text string, a string")
    got = Counter((r.n_a, r.n_b, r.n_groups, r.n_best, r.count_sum, hashlib.sha256(r.groups.encode()).hexdigest() * (r.n_a > 0) if r.n_a < 3000 else None)
                  for r in align_tokenizers(docs, *map(tokenizer_file, FILES)).collect())
    assert got == Counter((a, b, n, best, total, None if groups is None else digest(groups)) for a, b, groups, n, best, total in aligned(texts))
    assert align_tokenizers(docs.limit(0), *map(tokenizer_file, FILES)).count() == 0
