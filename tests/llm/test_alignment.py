"""Aligned tokens against both tokenizers run over whole texts."""

import os
import random
from collections import Counter

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tessera.llm import alignment
from tessera.llm.alignment import PerfectHash, align_documents, count_pairs, pair_table


def plain_alignment(texts):
    """Per text: n_a, n_b, the groups, or None; tokens are compared byte by byte."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/{alignment.TOKENIZER_A}")
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=f"{folder}/{alignment.TOKENIZER_B}")
    out = []
    for text in texts:
        if not text:
            out.append(None)
            continue
        whole = (" " + text).encode()
        encoded = a.encode(" " + text, add_special_tokens=False)
        tokens_a = [(i, alignment._byte_level(a.id_to_token(i))) for i in encoded.ids]
        tokens_b = [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode())
                    for i in b.encode(text) for p in [b.id_to_piece(i)]]
        if any(b"".join(t for _, t in tokens) != whole for tokens in (tokens_a, tokens_b)):
            out.append(None)
            continue
        groups, at_a, at_b, end_a, end_b, own = [], 0, 0, 0, 0, ([], [])
        while end_a < len(whole) or end_b < len(whole):
            if end_a <= end_b:
                own[0].append(tokens_a[at_a][0])
                end_a, at_a = end_a + len(tokens_a[at_a][1]), at_a + 1
            else:
                own[1].append(tokens_b[at_b][0])
                end_b, at_b = end_b + len(tokens_b[at_b][1]), at_b + 1
            if end_a == end_b:
                groups.append(own)
                own = ([], [])
        out.append((len(tokens_a), len(tokens_b), groups))
    return out


def expected(texts):
    aligned = plain_alignment(texts)
    links = [Counter((x, y) for a, b in one[2] for x in a for y in b) if one else Counter() for one in aligned]
    counts = Counter(pair for own in links for pair in own)
    best = {}
    for (a, _), n in counts.items():
        best[a] = max(best.get(a, 0), n)
    rows = []
    for one, own in zip(aligned, links):
        if one is None:
            rows.append((0, 0, 0, 0, 0, 0, None))
            continue
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in one[2])
        rows.append((one[0], one[1], len(one[2]), sum(own.values()),
                     sum(n for pair, n in own.items() if counts[pair] == best[pair[0]]),
                     sum(n * counts[pair] for pair, n in own.items()), text))
    return rows, counts


def odd_texts():
    rng = random.Random(3)
    pieces = ["the", "Don't", "é", "ß", "12,000", "...", "=====" * 30, "日本語", "🙂", "<|endoftext|>", "<s>", "<0x41>", "▁",
              "\x00", "\x1c", "\xa0", "　", "\x85", "​", "é", "foo_bar", "()", "\t", "\n\n", "'s", "x" * 50]
    joins = ["", " ", " ", " ", "  ", "   ", "\n", " \n ", "\t", "\xa0 "]
    return [None, "", " ", "  ", "\n", " a", "a ", "a  ", "a \n", "▁", "=" * 5000] + [
        "".join(rng.choice(pieces) + rng.choice(joins) for _ in range(rng.randint(1, 30))) for _ in range(600)]


def test_equals_whole_texts_compared_byte_by_byte(spark, monkeypatch):
    texts = odd_texts()
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, id string")
    # Several levels of the tree of sums.
    monkeypatch.setattr(alignment, "FAN", 2)
    counts = count_pairs(documents.repartition(7), buckets=5)
    got = align_documents(documents, counts).orderBy("doc_id").collect()
    rows, pairs = expected(texts)
    assert [tuple(r)[1:] for r in got] == rows
    assert sum(r[-1] is None for r in rows) > 5 and sum(r[-1] is not None for r in rows) > 300
    assert {(r.a, r.b): r.documents for r in pair_table(spark, counts).collect()} == dict(pairs)


def test_odd_tables(spark):
    documents = spark.createDataFrame([(None, "one two"), (None, "one two"), (1, None)], "doc_id string, text string")
    got = align_documents(documents, count_pairs(documents)).collect()
    assert sorted(r.n_groups for r in got) == [0, 2, 2] and max(r.count_sum for r in got) == 4
    empty = documents.limit(0)
    assert align_documents(empty, count_pairs(empty)).collect() == []


def test_forgetting_pieces_changes_nothing(monkeypatch):
    folder = os.environ["TOKENIZER_DIR"]
    aligner = alignment.Aligner(alignment.TokenizerPair(f"{folder}/{alignment.TOKENIZER_A}", f"{folder}/{alignment.TOKENIZER_B}"))
    texts = [f"one two {i} three{i}  x ".encode() for i in range(50)]
    first = aligner.linked(texts)
    monkeypatch.setattr(alignment, "_REMEMBERED", 20)
    assert np.array_equal(aligner.linked(texts), first) and np.array_equal(aligner.linked(texts), first)


def test_perfect_hash_numbers_every_key_once():
    for n in (0, 1, 2, 63, 64, 100_000):
        keys = np.random.default_rng(n).choice(1 << 40, n, replace=False).astype(np.uint64)
        place = PerfectHash.of(keys)
        assert np.array_equal(np.sort(place(keys)), np.arange(n))
        other = place(keys + np.uint64(1 << 41))
        assert not n or (0 <= other.min() and other.max() < n)
