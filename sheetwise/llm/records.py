"""Token ids in length-delimited binary files.

Each record is framed: its length (8 bytes), a checksum of the length, the record, a checksum of the record. Checksums
are CRC-32, rotated and offset so that a checksum stored inside a record does not upset the outer one. A record holds
the document's id, the width of its token ids (2 or 4 bytes, as the vocabulary needs) and the ids, all little-endian.
The files hold documents in ascending order; a separate Parquet index names file, offset and length of every record,
so that training can read them in any order.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from tokenizers import Tokenizer

from sheetwise.llm.common import LOWER, UPPER

LENGTH, SUM, HEAD = struct.Struct("<Q"), struct.Struct("<I"), struct.Struct("<?qB")
CACHE_WORDS = 600_000
INDEX = "shard int, file string, offset long, length long, id long, n_tokens long"


def masked(data: bytes) -> int:
    """CRC-32, rotated by 15 bits and offset by a constant."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(record: bytes) -> bytes:
    length = LENGTH.pack(len(record))
    return b"".join((length, SUM.pack(masked(length)), record, SUM.pack(masked(record))))


def unframe(stream) -> Iterator[bytes]:
    """The records of an open file; a damaged or cut one raises ValueError."""
    while head := stream.read(LENGTH.size + SUM.size):
        if len(head) < LENGTH.size + SUM.size or SUM.unpack_from(head, LENGTH.size)[0] != masked(head[:LENGTH.size]):
            raise ValueError("damaged record length")
        record, check = stream.read(LENGTH.unpack_from(head)[0]), stream.read(SUM.size)
        if len(check) < SUM.size or SUM.unpack(check)[0] != masked(record):
            raise ValueError("damaged record")
        yield record


class WordEncoder(dict):
    """Encodes each word once and remembers its ids, for tokenizers of lower case that drop white space.

    Such a tokenizer lower-cases A-Z, keeps words of a-z whole until it merges, and splits a full stop or comma from a
    letter before it. Doing so beforehand makes fewer different words and lets plain ones go straight to the merges.
    """

    FOLD = bytes.maketrans(UPPER.encode() + b"\t\n\v\f\r", LOWER.encode() + b" " * 5)

    def __init__(self, definition: str, end_id: int):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.merge = self.tokenizer.model.tokenize
        self.width = 2 if max(self.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        self.end = self._pack([end_id])

    def _pack(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{'H' if self.width == 2 else 'I'}", *ids)

    def _whole(self, text: str) -> bytes:
        return self._pack(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, word: bytes) -> bytes:
        if word.isalpha():  # of bytes, true for ASCII letters only
            ids = self._pack([token.id for token in self.merge(word.decode())])
        elif word[-1:] in (b".", b",") and word[-2:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1:]]
        else:
            ids = self._whole(word.decode("utf-8", "surrogatepass"))
        if len(self) >= CACHE_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a text and the end id, as bytes. Texts with special tokens are encoded as they are written."""
        if "<|" in text:
            return self._whole(text) + self.end
        words = text.encode("utf-8", "surrogatepass").translate(self.FOLD).split(b" ")
        return b"".join(map(self.__getitem__, words)) + self.end


@lru_cache(maxsize=1)
def _encoder(definition: str, end_id: int) -> WordEncoder:
    """One encoder for all tasks of a Python worker, so that later tasks know the words of earlier ones."""
    return WordEncoder(definition, end_id)


def _write(batches: Iterator[pa.RecordBatch], folder: str, definition: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """Write one file for the task; a repeated task writes another, and the index names only the one that counts."""
    shard, encoder, stream, offset = TaskContext.get().partitionId(), None, None, 0
    name = f"{shard:06d}-{uuid.uuid4().hex}.rec"
    for batch in batches:
        if encoder is None:
            encoder = _encoder(definition, end_id)
            store, path = fs.FileSystem.from_uri(folder)
            stream = store.open_output_stream(f"{path}/{name}")
        width = encoder.width
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            offsets, lengths, counts = [], [], []
            for doc, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                ids = encoder.encode(text or "")
                framed = frame(HEAD.pack(doc is not None, doc or 0, width) + ids)
                stream.write(framed)
                offsets.append(offset)
                lengths.append(len(framed))
                counts.append(len(ids) // width)
                offset += len(framed)
            n = part.num_rows
            yield pa.RecordBatch.from_arrays(
                [pa.array([shard] * n, pa.int32()), pa.array([name] * n), pa.array(offsets, pa.int64()),
                 pa.array(lengths, pa.int64()), part.column(0), pa.array(counts, pa.int64())],
                names=["shard", "file", "offset", "length", "id", "n_tokens"])
    if stream:
        stream.close()


def _uri(folder: str) -> str:
    return folder if ":/" in folder else f"file://{folder}"


def write_records(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id",
                  text_col: str = "text") -> None:
    """Encode every text and write it, with ``end_id`` appended, to record files and an index below ``folder``.

    ``folder`` is a new one on storage that all executors share; ids are integers. Null texts are empty and hold the
    end id only; rows without an id come first, and rows with the same id in the order of their texts' hashes. The
    tokenizer must lower-case, drop white space and split full stops and commas from words.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    store, path = fs.FileSystem.from_uri(_uri(folder))
    store.create_dir(f"{path}/records")
    target = f"{_uri(folder)}/records"
    ordered = (docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text"))
               .repartitionByRange("_id").sortWithinPartitions("_id", F.xxhash64("_text")))
    ordered.mapInArrow(lambda batches: _write(batches, target, definition.value, end_id), INDEX).write.parquet(f"{folder}/index")


def _read(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    store, path = fs.FileSystem.from_uri(folder)
    for batch in batches:
        for file, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            rows, size = [], 0
            with store.open_input_stream(f"{path}/{file}", buffer_size=1 << 20) as stream:
                for record in unframe(stream):
                    has_id, doc, width = HEAD.unpack_from(record)
                    ids = np.frombuffer(record, f"<u{width}", offset=HEAD.size).astype("<u4")
                    rows.append((doc if has_id else None, start, ids))
                    start += len(ids)
                    size += len(ids)
                    if size > 1 << 20:
                        yield _rows(rows)
                        rows, size = [], 0
            if rows:
                yield _rows(rows)


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    ids, starts, tokens = zip(*rows)
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), pa.array(starts, pa.int64()), pa.array([len(t) for t in tokens], pa.int64()),
         pa.array([t.tobytes() for t in tokens], pa.binary())], names=["id", "start", "n_tokens", "tokens"])


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read record files back, checksums verified: id, start (token ids of all documents before it), n_tokens, tokens.

    ``tokens`` holds the ids as little-endian unsigned 32-bit numbers.
    """
    index = spark.read.schema(INDEX).parquet(f"{folder}/index")
    # One row per file, so the running total over all of them is small.
    files = index.groupBy("shard", "file").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("shard", "file").rowsBetween(Window.unboundedPreceding, -1)
    listed = files.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")).collect()
    if not listed:
        return spark.createDataFrame([], "id long, start long, n_tokens long, tokens binary")
    source = f"{_uri(folder)}/records"
    spread = spark.createDataFrame(spark.sparkContext.parallelize(listed, len(listed)), "file string, start long")
    return spread.mapInArrow(lambda batches: _read(batches, source), "id long, start long, n_tokens long, tokens binary")
