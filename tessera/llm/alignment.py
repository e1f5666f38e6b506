"""How the tokens of two tokenizers correspond, measured over a corpus.

Both tokenizers cut the same bytes.  Wherever a token of each ends at the same byte, the text is cut
into groups, and the tokens A and B of a group are linked.  How many documents link a pair of ids
tells a true correspondence from a chance one.

Counting goes over the corpus twice.  The first pass aligns every document and finds the distinct
pairs.  A minimal perfect hash gives each of them a place of its own, so that counts are plain
vectors without keys, which are summed in a tree: each task's vector first with a few others, then
their sums.  The pairs themselves are stored by place too, and a lookup compares them, as the hash
sends unknown pairs anywhere.  The second pass aligns the documents again and looks the counts up.

Pairs are dealt to buckets by a hash, each with its own perfect hash and vector, so no task ever
holds more than one bucket.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache, partial
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text import mix, slices
from tessera.llm.token_files import mounted
from tessera.runtime import workspace_path
from tessera.sources.tables import read_table

TOKENIZER_A = "byte_bpe_50k.json"
TOKENIZER_B = "piece_bpe_32k.model"

#: Vectors that are summed at once.
FAN = 64
#: Parts of the stored counts.  Pairs grow with the vocabularies rather than with the corpus, so a few are enough.
BUCKETS = 16

_ID_BITS = 20
_IDS = (1 << _ID_BITS) - 1
#: Pieces of text whose alignment a worker keeps; about 100 MB.
_REMEMBERED = 250_000
#: Bytes of text that are aligned at once.
_AT_ONCE = 500_000
_GATHER_PAIRS = 4_000_000
#: Pieces that are tokenized as one text.
_TOGETHER = 64
_UNKNOWN, _UNFINISHED = -1, -2
#: Marks a piece that ends in white space because its text does; such words are no pieces elsewhere.
_LAST = b"\xff "

#: How byte-level tokenizers cut a text before they merge bytes.
_BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in ascending order, and where each begins among the sorted ones."""
    values = np.sort(values)
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1])[:len(values)])
    return values[first], first


def _times(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in ascending order, and how often each occurs."""
    found, first = _distinct(values)
    return found, np.diff(np.append(first, len(values)))


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers from each start on, as many as its size says."""
    before = np.cumsum(sizes) - sizes
    return np.arange(int(sizes.sum())) + np.repeat(starts - before, sizes)


class PerfectHash:
    """Gives each of ``n`` distinct 64-bit keys its own number below ``n``; other keys get any number.

    Every round hashes the keys into a bit array of twice their number.  Keys that are alone on a
    bit keep it; the others go on to the next round.  A key's number is the count of bits before
    its own.
    """

    def __init__(self, sizes: np.ndarray, bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self._starts = np.cumsum(sizes) - sizes
        self._before = np.append(0, np.cumsum(np.bitwise_count(bits), dtype=np.int64))

    @staticmethod
    def _slots(keys: np.ndarray, step: int, size: int) -> np.ndarray:
        return (mix(keys ^ np.uint64((0x9E3779B97F4A7C15 * (step + 1)) % (1 << 64))) % np.uint64(size)).astype(np.int64)

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        sizes, bits = [], []
        while len(keys):
            size = (2 * len(keys) + 63) // 64 * 64
            slots = cls._slots(keys, len(sizes), size)
            alone = np.bincount(slots, minlength=size) == 1
            sizes.append(size)
            bits.append(np.packbits(alone, bitorder="little").view(np.uint64))
            keys = keys[~alone[slots]]
        return cls(np.array(sizes, np.int64), np.concatenate(bits) if bits else np.zeros(0, np.uint64))

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        found = np.zeros(len(keys), np.int64)
        left = np.arange(len(keys))
        for step, (start, size) in enumerate(zip(self._starts, self.sizes)):
            slot = self._slots(keys[left], step, int(size)) + start
            word, bit = self.bits[slot >> 6], (slot & 63).astype(np.uint64)
            hit = (word >> bit & np.uint64(1)).astype(bool)
            own = left[hit]
            below = word[hit] & ((np.uint64(1) << bit[hit]) - np.uint64(1))
            found[own] = self._before[slot[hit] >> 6] + np.bitwise_count(below)
            left = left[~hit]
        return found


def _save(folder: str, name: str, array: np.ndarray) -> None:
    """A file takes its name only when complete, so a retried task leaves a whole one."""
    draft = f"{folder}/{uuid.uuid4().hex}"
    with open(draft, "wb") as out:
        np.save(out, array)
    os.replace(draft, f"{folder}/{name}.npy")


def _stored_hash(folder: str, bucket: int) -> tuple[PerfectHash, np.ndarray]:
    """The perfect hash of a bucket and its keys by number."""
    sizes, bits, keys = (np.load(f"{folder}/{name}-{bucket}.npy", mmap_mode="r" if name == "keys" else None)
                         for name in ("sizes", "bits", "keys"))
    return PerfectHash(sizes, bits), keys


@dataclass
class PairCounts:
    """In how many documents each pair of ids is linked; the arrays lie in ``folder``.

    ``highest`` holds the largest count of each A id, which is at most one number per vocabulary entry.
    """

    folder: str
    buckets: int
    highest: np.ndarray
    _open: dict = field(default_factory=dict, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_open": {}}

    def find(self, pairs: np.ndarray) -> np.ndarray:
        """The counts of pairs, 0 for those that no document links."""
        out = np.zeros(len(pairs), np.int64)
        bucket = _bucket(pairs, self.buckets)
        order = np.argsort(bucket, kind="stable")
        edges = np.searchsorted(bucket[order], np.arange(self.buckets + 1))
        for number in np.flatnonzero(np.diff(edges)).tolist():
            if number not in self._open:
                path = f"{self.folder}/counts-{number}.npy"
                self._open[number] = (*_stored_hash(self.folder, number),
                                      np.load(path, mmap_mode="r")) if os.path.exists(path) else None
            if self._open[number]:
                place, keys, counts = self._open[number]
                own = order[edges[number]:edges[number + 1]]
                at = place(pairs[own])
                out[own] = np.where(keys[at] == pairs[own], counts[at], 0)
        return out


def _bucket(pairs: np.ndarray, buckets: int) -> np.ndarray:
    return (mix(pairs.copy()) % np.uint64(buckets)).astype(np.int64)


class TokenizerPair:
    """Both tokenizers, and the bytes that each of their tokens stands for."""

    def __init__(self, path_a: str, path_b: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor

        self.encode_a, self.bytes_a = _byte_level_encoder(path_a)
        model = SentencePieceProcessor(model_file=path_b)
        names = [model.id_to_piece(i) for i in range(model.vocab_size())]
        self.encode_b = partial(model.encode, num_threads=1)
        self.bytes_b = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(names)]
        if max(len(self.bytes_a), len(self.bytes_b)) > _IDS:
            raise ValueError(f"vocabularies may hold up to {_IDS} tokens")
        self.lengths_a, self.lengths_b = (np.array(list(map(len, t)), np.int64) for t in (self.bytes_a, self.bytes_b))
        #: Ids as text with what may follow them: two forms of each A id, then two of each B id.
        self.texts = [f"{i}{end}" for ids, ends in ((self.bytes_a, ",|"), (self.bytes_b, ",;")) for i in range(len(ids)) for end in ends]
        #: Whether a space after another character always starts a token of B, as it does in A.
        self.cuts_at_spaces = not any(re.search("[^▁]▁", p) for p in names)


def _byte_level_encoder(path: str) -> tuple[Callable[[list[str]], list[list[int]]], list[bytes]]:
    """A function that encodes texts with a byte-level file of the tokenizers library, and its tokens' bytes.

    Names of special tokens are plain text.  Where ids follow the order of the merges, which is usual,
    tiktoken gives the same ids several times faster.
    """
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    vocabulary, merges = stored["model"]["vocab"], stored["model"]["merges"]
    tokens = [b""] * (max([*vocabulary.values(), *(t["id"] for t in stored["added_tokens"])]) + 1)
    special = {t["content"] for t in stored["added_tokens"]}
    for token, i in vocabulary.items():
        tokens[i] = token.encode() if token in special else _byte_level(token)
    merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in merges]
    cut = stored["pre_tokenizer"]
    if (merged == sorted(merged) and cut["type"] == "ByteLevel" and cut["use_regex"] and not cut["add_prefix_space"]
            and not stored["normalizer"]):
        from tiktoken import Encoding

        ranks = {tokens[i]: i for token, i in vocabulary.items() if token not in special}
        encode = Encoding("byte-level", pat_str=_BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        return lambda texts: list(map(encode, texts)), tokens
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)], tokens


class Aligner:
    """Aligns texts piece by piece, remembering pieces it has seen.

    A piece starts at a space that follows another character.  Neither tokenizer has a token that
    runs from a character into a space after it, so both start a token there and the pieces of a
    text can be aligned one by one.
    """

    def __init__(self, tokenizers: TokenizerPair, counts: PairCounts | None = None):
        self._with, self._counts = tokenizers, counts
        #: The number of each piece.  A word that ends in white space is none, as a space after it starts no piece.
        self._index: dict[bytes, int] = {}
        #: One row of numbers per piece: bad, tokens A and B, groups, links, best links, sum of counts.
        self._numbers, self._uses = np.zeros((0, 7), np.int64), np.zeros(0, np.int64)
        self._pairs, self._ends, self._texts = np.zeros(0, np.uint64), np.zeros(1, np.int64), []

    def pieces(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of the pieces of all texts in order, and how many each text has."""
        if len(self._index) > _REMEMBERED:
            self._forget(_REMEMBERED // 2)
        cut = self._with.cuts_at_spaces
        found = [(t.split(b" ") if cut else [t]) if t else [] for t in texts]
        numbers, sizes = self._numbered(found, cut)
        if (numbers == _UNFINISHED).any():
            row = np.repeat(np.arange(len(texts)), sizes)
            for i in set(row[numbers == _UNFINISHED].tolist()):
                found[i] = self._joined(found[i])
            numbers, sizes = self._numbered(found, False)
        self._uses += np.bincount(numbers, minlength=len(self._uses))
        return numbers, sizes

    def _numbered(self, found: list[list[bytes]], words: bool) -> tuple[np.ndarray, np.ndarray]:
        """The number of each piece, learning new ones; of ``words``, some may turn out not to be pieces."""
        flat = list(chain.from_iterable(found))
        numbers = np.fromiter(map(self._index.get, flat, repeat(_UNKNOWN)), np.int64, len(flat))
        missing = np.flatnonzero(numbers == _UNKNOWN).tolist()
        new = {flat[i] for i in missing}
        if words:
            unfinished = {w for w in new if not w or w[-1] <= 32 or w[-1] >= 128 and w[-4:].decode(errors="ignore")[-1:].isspace()}
            self._index.update(zip(unfinished, repeat(_UNFINISHED)))
            new -= unfinished
        new = list(new)
        for part in range(0, len(new), 20_000):
            self._learn(new[part:part + 20_000])
        numbers[missing] = [self._index[flat[i]] for i in missing]
        return numbers, np.array(list(map(len, found)), np.int64)

    def _joined(self, words: list[bytes]) -> list[bytes]:
        """Words put together again where the space between them starts no piece."""
        out, held = [], []
        for word in words:
            held.append(word)
            if self._index[word] != _UNFINISHED:
                out.append(b" ".join(held))
                held = []
        if held:
            # White space at the end of a text belongs to the piece before it.
            out[-1:] = [b" ".join(out[-1:] + held) + _LAST]
        return out

    def _forget(self, keep: int) -> None:
        """Keep only the pieces that were used most."""
        kept = np.zeros(len(self._uses), bool)
        kept[np.argsort(-self._uses, kind="stable")[:keep]] = True
        number = np.cumsum(kept) - 1
        self._index = {w: int(number[i]) for w, i in self._index.items() if i >= 0 and kept[i]}
        self._numbers, self._uses = self._numbers[kept], self._uses[kept]
        if self._counts:
            self._texts = [self._texts[i] for i in np.flatnonzero(kept)]
        else:
            starts, sizes = self._ends[:-1][kept], np.diff(self._ends)[kept]
            self._pairs, self._ends = self._pairs[_ranges(starts, sizes)], np.append(0, np.cumsum(sizes))

    def _encoded(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of A and B for all pieces in a row, and which pieces have none because they do not come back whole."""
        bad = np.zeros(len(pieces), bool)

        def encode(texts: list[str], expected: bytes) -> list[list[list[int]]] | None:
            found = [self._with.encode_a([" " + t for t in texts]), self._with.encode_b(texts)]
            whole = all(b"".join(map(t.__getitem__, chain.from_iterable(ids))) == expected
                        for t, ids in zip((self._with.bytes_a, self._with.bytes_b), found))
            return found if whole else None

        plain = [p.decode(errors="replace") for p in pieces]
        # Many short texts take longer than one; pieces that end in white space would run into the next one.
        if not any(p[-1:].isspace() for p in plain):
            texts = [" ".join(plain[i:i + _TOGETHER]) for i in range(0, len(plain), _TOGETHER)]
            found = encode(texts, b" " + b" ".join(pieces))
        else:
            found = None
        if found is None:
            found = [], []
            for i, (text, piece) in enumerate(zip(plain, pieces)):
                one = encode([text], b" " + piece)
                bad[i] = one is None
                for ids, own in zip(found, one or ()):
                    ids += own
        return *(np.fromiter(chain.from_iterable(ids), np.int64) for ids in found), bad

    def _learn(self, pieces: list[bytes]) -> None:
        """Align new pieces, all at once: their bytes follow each other like one text."""
        texts = [p.removesuffix(_LAST) for p in pieces]
        a, b, bad = self._encoded(texts)
        last = np.cumsum(np.where(bad, 0, [len(t) + 1 for t in texts]))
        a_ends, b_ends = np.cumsum(self._with.lengths_a[a]), np.cumsum(self._with.lengths_b[b])
        ends = np.zeros((2, int(last[-1]) + 1), bool)
        ends[0, a_ends] = ends[1, b_ends] = True
        both = ends.all(0)
        closed = np.cumsum(both)
        groups = int(closed[-1])
        a_group, b_group = closed[a_ends] - both[a_ends], closed[b_ends] - both[b_ends]
        n_a, n_b = np.bincount(a_group, minlength=groups), np.bincount(b_group, minlength=groups)
        group_edges = np.append(0, closed[last])

        # A token may occur often in one group; distinct ones with their numbers keep the links few.
        (a_keys, a_times), (b_keys, b_times) = (_times(g << _ID_BITS | t) for g, t in ((a_group, a), (b_group, b)))
        of_a = a_keys >> _ID_BITS
        b_first = np.searchsorted(b_keys >> _ID_BITS, np.arange(groups + 1))
        partners = np.diff(b_first)[of_a]
        at_b, at_a = _ranges(b_first[of_a], partners), np.repeat(np.arange(len(a_keys)), partners)
        pairs = ((a_keys[at_a] & _IDS) << _ID_BITS | b_keys[at_b] & _IDS).astype(np.uint64)
        times = a_times[at_a] * b_times[at_b]
        pair_ends = np.searchsorted(of_a[at_a], group_edges)

        def per_piece(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
            return np.diff(np.append(0, np.cumsum(values))[edges])

        numbers = np.zeros((len(pieces), 7), np.int64)
        numbers[:, :5] = np.stack([bad, per_piece(n_a, group_edges), per_piece(n_b, group_edges), np.diff(group_edges),
                                   per_piece(n_a * n_b, group_edges)], 1)
        if self._counts:
            counts = self._counts.find(pairs)
            best = counts == self._counts.highest[(pairs >> np.uint64(_ID_BITS)).astype(np.int64)]
            numbers[:, 5:] = np.stack([per_piece(times * best, pair_ends), per_piece(times * counts, pair_ends)], 1)
            # The A ids of each group stand before its B ids; the last of either has a mark of its own.
            a_end, b_end = np.append(0, np.cumsum(n_a)), np.append(0, np.cumsum(n_b))
            a_at, b_at = np.arange(len(a)), np.arange(len(b))
            forms = np.empty(len(a) + len(b), np.int64)
            forms[a_at + b_end[a_group]] = 2 * a + (a_at + 1 == a_end[a_group + 1])
            forms[b_at + a_end[b_group + 1]] = 2 * (len(self._with.bytes_a) + b) + (b_at + 1 == b_end[b_group + 1])
            text = list(map(self._with.texts.__getitem__, forms.tolist()))
            edges = (a_end + b_end)[group_edges].tolist()
            self._texts += ["".join(text[x:y]) for x, y in zip(edges, edges[1:])]
        else:
            self._ends = np.append(self._ends, self._ends[-1] + pair_ends[1:])
            self._pairs = np.append(self._pairs, pairs)
        self._index.update(zip(pieces, range(len(self._numbers), len(self._numbers) + len(pieces))))
        self._numbers = np.append(self._numbers, numbers, 0)
        self._uses = np.append(self._uses, np.zeros(len(pieces), np.int64))

    def linked(self, texts: list[bytes]) -> np.ndarray:
        """The distinct linked pairs of every text, one text after another."""
        found, sizes = self.pieces(texts)
        row = np.repeat(np.arange(len(texts)), sizes)
        bad = np.bincount(row, self._numbers[found, 0], len(texts)) > 0
        distinct, _ = _distinct((row << 32 | found)[~bad[row]])
        row, found = distinct >> 32, distinct & 0xFFFFFFFF
        sizes = self._ends[found + 1] - self._ends[found]
        pairs = self._pairs[_ranges(self._ends[found], sizes)]
        keyed, _ = _distinct(np.repeat(row, sizes).astype(np.uint64) << np.uint64(2 * _ID_BITS) | pairs)
        return keyed & np.uint64((1 << 2 * _ID_BITS) - 1)

    def described(self, texts: list[bytes]) -> tuple[np.ndarray, list[str | None]]:
        """Tokens A and B, groups, links, best links and summed counts of every text, and its groups as text."""
        found, sizes = self.pieces(texts)
        edges = np.append(0, np.cumsum(sizes))
        sums = np.diff(np.append(np.zeros((1, 7), np.int64), np.cumsum(self._numbers[found], 0), 0)[edges], axis=0)
        fine = (sizes > 0) & (sums[:, 0] == 0)
        found = found.tolist()
        return np.where(fine[:, None], sums[:, 1:], 0), [
            "".join(map(self._texts.__getitem__, found[x:y]))[:-1] if ok else None for ok, x, y in zip(fine, edges, edges[1:])]


def _byte_level(token: str) -> bytes:
    """The bytes that a byte-level token stands for: printable ones as they are, the others shifted to 256 and on."""
    return bytes(map(_byte_characters().__getitem__, token))


@lru_cache(maxsize=1)
def _byte_characters() -> dict[str, int]:
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


_tokenizer_pair = lru_cache(maxsize=1)(TokenizerPair)


@lru_cache(maxsize=1)
def _aligner(tokenizer_a: str, tokenizer_b: str, folder: str | None = None, buckets: int = 0, highest: bytes = b"") -> Aligner:
    """The aligner of a Python worker, which keeps what it knows from one task to the next."""
    counts = PairCounts(folder, buckets, np.frombuffer(highest, np.int64)) if folder else None
    return Aligner(_tokenizer_pair(tokenizer_a, tokenizer_b), counts)


def _texts(data: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    text = data.tobytes()
    return [text[a:b] for a, b in zip(offsets, offsets[1:])]


def _find_pairs(batches: Iterable[pa.RecordBatch], tokenizers: tuple[str, str], buckets: int) -> Iterator[pa.RecordBatch]:
    """The distinct pairs of this task's documents and their numbers of documents, one row per bucket."""
    aligner, part = _aligner(*tokenizers), TaskContext.get().partitionId()
    held, size = [], 0

    def summed() -> tuple[np.ndarray, np.ndarray]:
        pairs, n = (np.concatenate(c) for c in zip(*held))
        order = np.argsort(pairs)
        pairs, first = _distinct(pairs)
        return pairs, np.add.reduceat(n[order], first) if len(pairs) else n

    for _, data, offsets in slices(batches, "body", _AT_ONCE):
        held.append(_times(aligner.linked(_texts(data, offsets))))
        size += len(held[-1][0])
        if size > _GATHER_PAIRS:
            held = [summed()]
            size = len(held[0][0]) // 2
    if held:
        pairs, n = summed()
        bucket = _bucket(pairs, buckets)
        order = np.argsort(bucket, kind="stable")
        edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
        used = np.flatnonzero(np.diff(edges)).tolist()
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), pa.array([part] * len(used), pa.int32()),
             *(pa.array([c[order[edges[i]:edges[i + 1]]].tobytes() for i in used], pa.binary()) for c in (pairs, n))],
            ["bucket", "part", "pairs", "n"])


def _row(table: pa.Table, **columns: bytes | None) -> pa.Table:
    """One row with the bucket and part of a group, which all its rows share."""
    kept = table.select(["bucket", "part"]).slice(0, 1)
    for name, value in columns.items():
        kept = kept.append_column(name, pa.array([value], pa.binary()))
    return kept


def _merge_pairs(table: pa.Table) -> pa.Table:
    return _row(table, pairs=_distinct(np.concatenate([np.frombuffer(p, np.uint64) for p in table["pairs"].to_pylist()]))[0].tobytes())


def _merge_counts(table: pa.Table, folder: str) -> pa.Table:
    """Add up count vectors; rows that still hold pairs are turned into a vector first."""
    total = None
    for pairs, n in zip(table["pairs"].to_pylist(), table["n"].to_pylist()):
        n = np.frombuffer(n, np.int64)
        if pairs is not None:
            place, keys = _stored_hash(folder, table["bucket"][0].as_py())
            n = np.bincount(place(np.frombuffer(pairs, np.uint64)), n, len(keys)).astype(np.int64)
        total = n if total is None else total + n
    return _row(table, pairs=None, n=total.tobytes())


def _tree(rows: DataFrame, parts: int, merge: Callable[[pa.Table], pa.Table], columns: str) -> DataFrame:
    """Merge the rows of each bucket, up to ``FAN`` parts at a time, until one is left."""
    while True:
        # Spark asks for the type hints of what it is given, and a partial has none.
        rows = (rows.withColumn("part", F.floor(F.col("part") / FAN).cast("int")).groupBy("bucket", "part")
                .applyInArrow(lambda table: merge(table), f"bucket int, part int, {columns}"))
        parts = (parts - 1) // FAN + 1
        if parts <= 1:
            return rows


def _store_hashes(batches: Iterable[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for bucket, pairs in zip(batch["bucket"].to_pylist(), batch["pairs"].to_pylist()):
            pairs = np.frombuffer(pairs, np.uint64)
            place = PerfectHash.of(pairs)
            keys = np.empty_like(pairs)
            keys[place(pairs)] = pairs
            for name, array in (("sizes", place.sizes), ("bits", place.bits), ("keys", keys)):
                _save(folder, f"{name}-{bucket}", array)
        yield batch.select(["bucket"])


def _store_counts(batches: Iterable[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Store the summed vectors and pass on the highest count of each A id."""
    for batch in batches:
        for bucket, n in zip(batch["bucket"].to_pylist(), batch["n"].to_pylist()):
            counts = np.frombuffer(n, np.int64)
            _save(folder, f"counts-{bucket}", counts)
            a = np.load(f"{folder}/keys-{bucket}.npy") >> np.uint64(_ID_BITS)
            order = np.lexsort((-counts, a))
            ids, first = np.unique(a[order], return_index=True)
            yield pa.RecordBatch.from_arrays([pa.array(ids.astype(np.int64)), pa.array(counts[order][first])], ["a", "n"])


def _tokenizers(tokenizer_a: str | None, tokenizer_b: str | None) -> tuple[str, str]:
    return tuple(given or os.path.join(os.environ["TOKENIZER_DIR"], name)
                 for given, name in ((tokenizer_a, TOKENIZER_A), (tokenizer_b, TOKENIZER_B)))


def count_pairs(documents: DataFrame, tokenizer_a: str | None = None, tokenizer_b: str | None = None,
                text_col: str = "text", buckets: int = BUCKETS) -> PairCounts:
    """Count for every pair of ids how many documents link it, and store the counts in the shared folder.

    A is a byte-level file of the tokenizers library and B a sentencepiece model that puts a space
    before a text; by default those in ``$TOKENIZER_DIR``.  ``buckets`` splits the stored arrays.
    """
    spark = documents.sparkSession
    folder = workspace_path(spark, "alignment")
    files = f"{mounted(folder)}/arrays"
    os.makedirs(files)
    (documents.select(F.col(text_col).alias("body"))
     .mapInArrow(partial(_find_pairs, tokenizers=_tokenizers(tokenizer_a, tokenizer_b), buckets=buckets),
                 "bucket int, part int, pairs binary, n binary").write.parquet(f"{folder}/found"))
    found = spark.read.parquet(f"{folder}/found")
    parts = (found.agg(F.max("part")).first()[0] or 0) + 1
    (_tree(found.drop("n"), parts, _merge_pairs, "pairs binary").mapInArrow(partial(_store_hashes, folder=files), "bucket int")
     .write.format("noop").mode("overwrite").save())
    highest = (_tree(found, parts, partial(_merge_counts, folder=files), "pairs binary, n binary")
               .mapInArrow(partial(_store_counts, folder=files), "a bigint, n bigint").groupBy("a").agg(F.max("n").alias("n")))
    top = np.zeros(_IDS + 1, np.int64)
    rows = highest.toArrow()
    top[rows["a"].to_numpy()] = rows["n"].to_numpy()
    return PairCounts(files, buckets, top[:np.flatnonzero(top).max(initial=0) + 1])


def _read_counts(batches: Iterable[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for bucket in batch["id"].to_pylist():
            if os.path.exists(f"{folder}/counts-{bucket}.npy"):
                keys, counts = (np.load(f"{folder}/{name}-{bucket}.npy") for name in ("keys", "counts"))
                yield pa.RecordBatch.from_arrays(
                    [pa.array((keys >> np.uint64(_ID_BITS)).astype(np.int64)), pa.array((keys & np.uint64(_IDS)).astype(np.int64)),
                     pa.array(counts)], ["a", "b", "documents"])


def pair_table(spark: SparkSession, counts: PairCounts) -> DataFrame:
    """All counted pairs as a table: the ids ``a`` and ``b`` and the number of ``documents`` that link them."""
    return (spark.range(counts.buckets).mapInArrow(partial(_read_counts, folder=counts.folder),
                                                   "a bigint, b bigint, documents bigint"))


def _describe(batches: Iterable[pa.RecordBatch], tokenizers: tuple[str, str], counts: PairCounts) -> Iterator[pa.RecordBatch]:
    aligner = _aligner(*tokenizers, counts.folder, counts.buckets, counts.highest.tobytes())
    for rows, data, offsets in slices(batches, "body", _AT_ONCE):
        numbers, groups = aligner.described(_texts(data, offsets))
        yield pa.RecordBatch.from_arrays(
            [rows.column("id"), *(pa.array(c) for c in np.ascontiguousarray(numbers.T)), pa.array(groups, pa.string())],
            ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])


def align_documents(documents: DataFrame, counts: PairCounts, tokenizer_a: str | None = None, tokenizer_b: str | None = None,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align every text with both tokenizers and weigh its links by the counts of the corpus.

    Returns one row per input row: the id, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``
    (all pairs of an A and a B token in one group), ``n_best`` (links whose count is the highest of
    their A id), ``count_sum`` (the counts of all links) and ``groups``, the ids in the form
    ``a1,a2|b1;a3|b2,b3``.

    A space is put before each text.  A text that is NULL or empty, or that a tokenizer does not
    give back byte for byte, has no tokens: its numbers are 0 and its groups NULL.  Names of special
    tokens are plain text.  Rows that repeat an id, or have none, are aligned one by one.  Other
    columns play no part.
    """
    kind = documents.schema[id_col].dataType.simpleString()
    return (documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"))
            .mapInArrow(partial(_describe, tokenizers=_tokenizers(tokenizer_a, tokenizer_b), counts=counts),
                        f"id {kind}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, "
                        "count_sum bigint, groups string")
            .withColumnRenamed("id", id_col))


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Align all documents with both tokenizers, with counts over all of them."""
    documents = read_table(spark, folder, "documents")
    aligned = align_documents(documents, count_pairs(documents))
    return aligned.withColumn("groups_sha256", F.coalesce(F.sha2(F.col("groups").cast("binary"), 256), F.lit(""))).drop("groups")
