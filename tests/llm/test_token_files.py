"""Token files against the tokenizer run over whole texts."""

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from tessera.llm.token_files import TOKENIZER, TokenPart, WordEncoder, mounted, read_tokens, write_tokens


def odd_texts():
    rng = random.Random(2)
    pieces = ["Don't", "we'll", "É", "é", "́", "ß", "İ", "Σας", "12,000", "...", " ", " ", "\x1c", "\x85",
              "​", "日本語", "🙂🙂", "<|endoftext|>", "<|startoftext|>x", "</w>", "a-b", "\x00", "ﬁ", "ẛ̣", "﻿"]
    return [None, "", " \n\t "] + ["".join(rng.choice(pieces) + rng.choice(["", " ", "\n", "\r\n", "\x0b", "  "])
                                          for _ in range(rng.randint(1, 40))) for _ in range(400)]


def test_files_hold_the_ids_of_whole_texts_in_order(spark):
    texts = odd_texts()
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    whole = Tokenizer.from_file(path)
    ids = [whole.encode(t or "", add_special_tokens=False).ids + [2] for t in texts]
    rows = [(i * 7 % len(texts), texts[i * 7 % len(texts)], "x") for i in range(len(texts))]
    assert len(set(rows)) == len(texts)
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, part string")
    index, folder, dtype = write_tokens(documents.repartition(5))
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in read_tokens(index, folder, dtype).collect()}
    start, expected = 0, {}
    for i, own in enumerate(ids):
        expected[i] = (start, len(own), zlib.crc32(np.array(own, "<u4").tobytes()))
        start += len(own)
    assert got == expected
    parts = sorted({r.part for r in index.select("part").collect()})
    read = [ids for p in parts for part in [TokenPart(mounted(folder), p, dtype)] for ids in map(part.__getitem__, range(len(part)))]
    assert [list(r) for r in read] == ids


def test_repeated_and_missing_ids(spark):
    documents = spark.createDataFrame([("b", "x"), (None, None), ("b", "x"), ("a", "y z")], "doc_id string, text string")
    got = [tuple(r) for r in read_tokens(*write_tokens(documents)).orderBy("start").collect()]
    assert [(r[0], r[1], r[2]) for r in got] == [(None, 0, 1), ("a", 1, 3), ("b", 4, 2), ("b", 6, 2)]
    assert read_tokens(*write_tokens(documents.limit(0))).count() == 0


def test_a_full_memory_of_words_changes_nothing(monkeypatch):
    encode = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    texts = [b"one two three", b"", b"four, two.", b"one"]
    first = [encode(t) for t in texts]
    monkeypatch.setattr("tessera.llm.token_files._REMEMBERED", 2)
    assert [encode(t) for t in texts + texts] == first + first
