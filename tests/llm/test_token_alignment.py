"""Alignment of two tokenizers against whole-text encoding by the libraries and a comparison of all byte ranges."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from phenoforge.llm import jobs
from phenoforge.llm.pair_index import PairIndex
from phenoforge.llm.token_alignment import align_tokens

# Made up: white space of many kinds, letters that only one tokenizer spells, and strings of special tokens.
ODD = [
    None, "", " ", "\n", "a ", "  a", "a\n b", "a\n  b", "a\t b\x85c d", "x \n\ny", "a▁b", "<0x0A></s><|endoftext|> <s>",
    "ÉTÉ \U0001F600 naïve", "a\x1c b", "a" * 3000, "one two three", "one two three", "can't  won't", "a\0 b c", " " * 3000 + "x",
]


@pytest.mark.parametrize("n", [0, 1, 2, 63, 5000])
def test_index_numbers_keys_without_gaps_and_knows_strangers(n):
    keys = np.unique(np.random.default_rng(n).integers(0, 2**63, n).astype(np.uint64))
    index = PairIndex(keys)
    assert sorted(index.numbers(keys)) == list(range(len(keys)))
    strangers = np.setdiff1d(np.arange(1000, dtype=np.uint64), keys)
    assert (index.numbers(strangers) == -1).all()


def brute_force(texts, first: str, second: bytes):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_str(first), SentencePieceProcessor(model_proto=second)
    a.encode_special_tokens = True

    def spans(lengths):
        at = 0
        for n in lengths:
            yield at, at + n
            at += n

    out, documents = [], Counter()
    for text in texts:
        whole = " " + (text or "")
        ids_b = b.encode(text or "")
        pieces = [bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if not text or b"".join(pieces) != whole.encode():
            out.append(None)
            continue
        tokens = a.encode(whole, add_special_tokens=False)
        span_a, span_b = list(spans(map(len, tokens.tokens))), list(spans(map(len, pieces)))  # one letter for each byte
        links = [(i, j) for i, (s, e) in enumerate(span_a) for j, (t, f) in enumerate(span_b) if s < f and t < e]
        ends = sorted({e for _, e in span_a} & {e for _, e in span_b})
        groups, low = [], 0
        for end in ends:
            inside = [[str(ids[k]) for k, (s, e) in enumerate(sp) if low <= s and e <= end] for ids, sp in ((tokens.ids, span_a), (ids_b, span_b))]
            groups.append("|".join(map(",".join, inside)))
            low = end
        pairs = [(tokens.ids[i], ids_b[j]) for i, j in links]
        documents.update(set(pairs))
        out.append((len(span_a), len(span_b), groups, pairs))
    most = defaultdict(int)
    for (i, _), n in documents.items():
        most[i] = max(most[i], n)
    for k, found in enumerate(out):
        if found is None:
            out[k] = (0, 0, 0, 0, 0, 0, "")
        else:
            n_a, n_b, groups, pairs = found
            best = sum(documents[p] == most[p[0]] for p in pairs)
            out[k] = (n_a, n_b, len(groups), len(pairs), best, sum(documents[p] for p in pairs), ";".join(groups))
    return out


@pytest.mark.parametrize("pairs_at_once", [2_000_000, 150])
def test_alignment_equals_brute_force(spark, pairs_at_once):
    rng = random.Random(4)
    mixed = ["".join(rng.choice("abcE'st \n\t-12²ße가") for _ in range(60)) for _ in range(40)]
    texts = [*ODD, *mixed]
    files = jobs.tokenizer_file("byte_bpe_50k.json"), jobs.tokenizer_bytes("piece_bpe_32k.model")
    rows = [(k, text, 1, "g") for k, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_best long, groups string").repartition(3)
    found = {r[0]: tuple(r[1:]) for r in align_tokens(documents, *files, pairs_at_once=pairs_at_once).collect()}
    assert [found[k] for k in range(len(texts))] == brute_force(texts, *files)
    assert align_tokens(documents.limit(0), *files).collect() == []
