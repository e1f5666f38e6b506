"""Token ids of a corpus in flat binary files that training jobs map into memory.

A token folder holds, for each part p of the corpus,

- ``p.ids``: the token ids of its documents, one after another, as little-endian unsigned integers
  of 16 bits when the vocabulary fits and of 32 bits otherwise;
- ``p.offsets``: for each document the position of its first id in the whole corpus, and last the
  position after the part, as little-endian 64-bit integers.

Parts follow each other in document order.  Each task writes its own part; the position at which a
part begins is the sum of the ids in all earlier parts, known once every part has been counted.
``TokenPart`` reads one part.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import islice
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.text import slices
from tessera.runtime import workspace_path
from tessera.sources.tables import read_table

END_ID = 2
TOKENIZER = "word_bpe_49k.json"

#: Words whose ids a worker keeps between texts; about 250 MB.
_REMEMBERED = 1_200_000

_MARKED = re.compile(rb"([a-zA-Z0-9]+)([.,;:!?]+)")


def mounted(uri: str) -> str:
    """The path under which every machine sees a shared folder; memory maps need a mounted one."""
    parts = urlsplit(uri)
    if parts.scheme not in ("", "file"):
        raise ValueError(f"{uri} is not a mounted folder; set spark.checkpoint.dir to a shared file: path")
    return unquote(parts.path)


class WordEncoder:
    """Encodes texts word by word with a tokenizer that lower-cases and never joins across white space.

    Most words of a text have been seen before, so looking their ids up is far cheaper than
    encoding the text as a whole.  Marks after a word are tokens of their own, so ``word.`` and
    ``word,`` need only ``word``.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self.dtype = id_type(self._tokenizer.get_vocab_size())
        self._ids: dict[bytes, bytes] = {}

    def __call__(self, text: bytes) -> bytes:
        """The ids of a text in the byte layout of the token files."""
        # Names of special tokens count only as they are spelt.
        found = (text if b"<|" in text else text.lower()).split()
        if len(self._ids) > _REMEMBERED:
            # Frequent words are met early, so the oldest half is the more useful one.
            self._ids = dict(islice(self._ids.items(), _REMEMBERED // 2))
        ids = self._ids
        new = {w for w in found if w not in ids}
        if new:
            marked = [m.groups() for m in map(_MARKED.fullmatch, new) if m]
            plain = new.difference(word + marks for word, marks in marked).union(*marked)
            self._encode([w for w in plain if w not in ids])
            ids.update((word + marks, ids[word] + ids[marks]) for word, marks in marked)
        return b"".join(map(ids.__getitem__, found))

    def _encode(self, words: list[bytes]) -> None:
        encoded = self._tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)
        self._ids.update((w, np.array(e.ids, self.dtype).tobytes()) for w, e in zip(words, encoded))


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a Python worker, which keeps the words it knows from one task to the next."""
    return WordEncoder(path)


def id_type(vocabulary: int) -> str:
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


def _write_parts(batches: Iterable[pa.RecordBatch], folder: str, tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """Write this task's ids; one row per document says where they lie.

    A file takes its final name only when complete, so a retried task leaves a whole file.
    """
    encode = word_encoder(tokenizer)
    end = np.array([end_id], encode.dtype).tobytes()
    part, position = TaskContext.get().partitionId(), 0
    draft = f"{folder}/{part:06d}.{uuid.uuid4().hex}"
    with open(draft, "wb") as out:
        for rows, data, offsets in slices(batches, "body"):
            text = data.tobytes()
            counts = []
            for a, b in zip(offsets, offsets[1:]):
                counts.append(out.write(encode(text[a:b]) + end) // len(end))
            n = len(counts)
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), pa.array(np.full(n, part, np.int32)),
                 pa.array(np.arange(position, position + n)), pa.array(np.array(counts, np.int64))],
                ["id", "part", "position", "n_tokens"])
            position += n
    os.replace(draft, f"{folder}/{part:06d}.ids")


def _write_offsets(batches: Iterable[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Write the offsets of whole parts from the counts of their documents, in order."""
    for batch in batches:
        for row in range(batch.num_rows):
            part, base = batch.column("part")[row].as_py(), batch.column("base")[row].as_py()
            counts = batch.column("counts")[row].values.to_numpy()
            offsets = np.append(0, np.cumsum(counts)) + base
            draft = f"{folder}/{part:06d}.{uuid.uuid4().hex}"
            offsets.astype("<i8").tofile(draft)
            os.replace(draft, f"{folder}/{part:06d}.offsets")
        yield batch.select(["part"])


class TokenPart:
    """One part of a token folder, mapped into memory; ``part[i]`` is the ids of its i-th document."""

    def __init__(self, folder: str, part: int, dtype: str):
        self.offsets = np.memmap(f"{folder}/{part:06d}.offsets", "<i8", "r")
        size = os.path.getsize(f"{folder}/{part:06d}.ids")
        self._ids = np.memmap(f"{folder}/{part:06d}.ids", dtype, "r") if size else np.zeros(0, dtype)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, i: int) -> np.ndarray:
        base = self.offsets[0]
        return self._ids[self.offsets[i] - base:self.offsets[i + 1] - base]


def _read_back(batches: Iterable[pa.RecordBatch], folder: str, dtype: str) -> Iterator[pa.RecordBatch]:
    number, part = None, None
    for batch in batches:
        out = []
        for wanted, i in zip(batch.column("part").to_pylist(), batch.column("position").to_pylist()):
            if wanted != number:
                number, part = wanted, TokenPart(folder, wanted, dtype)
            ids = part[i]
            out.append((int(part.offsets[i]), len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
        start, n, crc = (pa.array(c, pa.int64()) for c in (zip(*out) if out else ((), (), ())))
        yield pa.RecordBatch.from_arrays([batch.column("id"), start, n, crc], ["id", "start", "n_tokens", "ids_crc32"])


def write_tokens(documents: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                 end_id: int = END_ID, folder: str | None = None) -> tuple[DataFrame, str, str]:
    """Encode all texts in ascending order of their ids into a new token folder.

    Returns a table with each document's id, ``part`` and ``position`` in it, the folder, and the
    files' integer type.  ``tokenizer`` is a file of the tokenizers library whose tokens do not
    cross white space (by default the word-level one in ``$TOKENIZER_DIR``), and ``end_id`` closes
    every document.

    A NULL or empty text is its end id alone.  Rows without an id come first; rows that repeat an
    id follow each other, ordered by their text.  An empty table gives no parts.  Other columns
    play no part.
    """
    spark = documents.sparkSession
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    from tokenizers import Tokenizer

    dtype = id_type(max(end_id + 1, Tokenizer.from_file(tokenizer).get_vocab_size()))
    folder = folder or workspace_path(spark, "tokens")
    files = mounted(folder)
    os.makedirs(files, exist_ok=True)
    kind = documents.schema[id_col].dataType.simpleString()
    texts = documents.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("body"))
    (texts.repartitionByRange("id").sortWithinPartitions("id", "body")
     .mapInArrow(partial(_write_parts, folder=files, tokenizer=tokenizer, end_id=end_id),
                 f"id {kind}, part int, position bigint, n_tokens bigint")
     .write.parquet(f"{folder}/documents"))
    index = spark.read.parquet(f"{folder}/documents")
    counts = F.array_sort(F.collect_list(F.struct("position", "n_tokens")))
    parts = index.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    (index.groupBy("part").agg(F.transform(counts, lambda c: c.n_tokens).alias("counts")).join(bases, "part")
     .mapInArrow(partial(_write_offsets, folder=files), "part int").write.format("noop").mode("overwrite").save())
    return index, folder, dtype


def read_tokens(index: DataFrame, folder: str, dtype: str, id_col: str = "doc_id") -> DataFrame:
    """Each document's start in the corpus, number of ids and their checksum, from the files."""
    kind = index.schema["id"].dataType.simpleString()
    return index.select("id", "part", "position").mapInArrow(
        partial(_read_back, folder=mounted(folder), dtype=dtype),
        f"id {kind}, `start` bigint, n_tokens bigint, ids_crc32 bigint").withColumnRenamed("id", id_col)


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token files of all documents and describe each document as read back from them."""
    return read_tokens(*write_tokens(read_table(spark, folder, "documents")))
