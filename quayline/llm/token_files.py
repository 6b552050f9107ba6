"""Token-id files: one zstandard frame per document, with a trailing seek table.

A file follows the zstandard seekable format. Each document is an independent frame,
and a final skippable frame lists the compressed size, plain size and checksum of every
frame, so a reader decompresses only the documents it wants and any zstandard tool can
decompress the whole. A frame holds the document id (signed 64 bits) and then its token
ids (unsigned 32 bits each), little-endian. Ids ascend within a file and over the files
in name order, so one document is found by binary search.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayline.llm.chunks import PieceMemory, flattened, gathered, split_for, words
from quayline.llm.words import in_portions

SEEK_TABLE_MAGIC = 0x184D2A5E  # skippable frame that holds the seek table
SEEKABLE_MAGIC = 0x8F92EAB1  # last four bytes of a seekable file
HAS_CHECKSUMS = 0x80
FILE_BYTES = 16 << 20  # compressed bytes after which a file is closed
NO_ID = -(2**63)  # stands for a null document id


def seek_table(entries: list[tuple[int, int, int]]) -> bytes:
    """The closing frame for ``(compressed size, plain size, checksum)`` entries."""
    body = b"".join(struct.pack("<III", *entry) for entry in entries)
    body += struct.pack("<IBI", len(entries), HAS_CHECKSUMS, SEEKABLE_MAGIC)
    return struct.pack("<II", SEEK_TABLE_MAGIC, len(body)) + body


class TokenFile:
    """Reads single documents of one file, given as its bytes."""

    def __init__(self, data: bytes):
        count, flags, magic = struct.unpack_from("<IBI", data, len(data) - 9)
        if magic != SEEKABLE_MAGIC or flags != HAS_CHECKSUMS:
            raise ValueError("not a seekable token file with checksums")
        table = np.frombuffer(data, "<u4", 3 * count, len(data) - 9 - 12 * count).reshape(-1, 3)
        self.data, self.sizes, self.plain, self.checksums = data, table[:, 0], table[:, 1], table[:, 2]
        self.starts = np.cumsum(self.sizes, dtype=np.int64) - self.sizes
        self.reader = zstandard.ZstdDecompressor()

    def __len__(self) -> int:
        return len(self.sizes)

    def document(self, position: int) -> tuple[int | None, np.ndarray]:
        """Document id and token ids of one frame; no other frame is decompressed."""
        start = int(self.starts[position])
        plain = self.reader.decompress(self.data[start:start + int(self.sizes[position])], int(self.plain[position]))
        if xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF != self.checksums[position]:
            raise ValueError(f"checksum of frame {position} does not match")
        found = struct.unpack_from("<q", plain)[0]
        return None if found == NO_ID else found, np.frombuffer(plain, "<u4", offset=8)

    def find(self, doc_id: int) -> np.ndarray | None:
        """Token ids of one document, or None if the file does not hold it."""
        low, high = 0, len(self)
        while low < high:
            middle = (low + high) // 2
            found, ids = self.document(middle)
            if found == doc_id:
                return ids
            if found is None or found < doc_id:
                low = middle + 1
            else:
                high = middle
        return None


PORTION = 2 << 20  # characters of text handled at once
TOGETHER = 1000  # pieces encoded as one text


@lru_cache(maxsize=1)
def _piece_memory(tokenizer_json: str) -> PieceMemory:
    """The memory of a worker, kept for its next tasks.

    New pieces are encoded many at once, because the library spends more on a call than on
    a short piece. Plain words are parted by spaces if the vocabulary marks the last token
    of a word; all else by a special token. Pieces that hold that token go alone.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    split = split_for(tokenizer_json)
    mark, token = next(((k, t.content) for k, t in tokenizer.get_added_tokens_decoder().items() if t.special), (None, None))
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None) if split is words else None
    closes = np.zeros(max(tokenizer.get_vocab().values(), default=0) + 1, dtype=bool)
    if suffix:
        closes[[k for name, k in tokenizer.get_vocab(with_added_tokens=False).items() if name.endswith(suffix)]] = True

    def together(pieces: list[str], between: str) -> np.ndarray:
        # This call leaves out the offsets of tokens, which nothing here needs.
        return np.array(tokenizer.encode_batch_fast([between.join(pieces)], add_special_tokens=False)[0].ids, dtype=np.int64)

    def encode_some(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if suffix and all(map(str.isalpha, pieces)):
            ids = together(pieces, " ")
            last = np.flatnonzero(closes[ids])
            # Each piece has one word at least, so with equal counts each has exactly one.
            if len(last) == len(pieces):
                return ids, np.diff(last, prepend=-1)
        if mark is None or any(token in piece for piece in pieces):
            return flattened([tokenizer.encode(piece, add_special_tokens=False).ids for piece in pieces])
        ids = together(pieces, token)
        marks = np.flatnonzero(ids == mark)
        return np.delete(ids, marks), np.diff(np.concatenate(([-1], marks, [len(ids)]))) - 1

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        plain = np.fromiter(map(str.isalpha, pieces), bool, len(pieces))
        order, others = np.argsort(plain, kind="stable"), int((~plain).sum())
        bounds = [*range(0, others, TOGETHER), *range(others, len(pieces), TOGETHER), len(pieces)]
        found = [encode_some([pieces[k] for k in order[a:b].tolist()]) for a, b in zip(bounds, bounds[1:])]
        ids, lengths = (np.concatenate(arrays) for arrays in zip(*found))
        own = np.argsort(order)
        return gathered(ids, (np.cumsum(lengths) - lengths)[own], lengths[own]), lengths[own]

    return PieceMemory(encode, split)


def _write(tokenizer_json, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = _piece_memory(tokenizer_json.value)
        packer = zstandard.ZstdCompressor(level=1)
        frames, entries, held = [], [], 0

        def closed() -> pa.RecordBatch:
            # The text sink ends each file with a separator: the format's last byte.
            return pa.RecordBatch.from_arrays([pa.array([(b"".join(frames) + seek_table(entries))[:-1]], pa.binary())], ["value"])

        for batch in batches:
            rows = list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
            for portion in in_portions(rows, lambda row: len(row[1]), PORTION):
                for (doc, _), (ids, _) in zip(portion, memory.ids([text for _, text in portion])):
                    plain = struct.pack("<q", NO_ID if doc is None else doc) + ids.astype("<u4").tobytes() + struct.pack("<I", end_id)
                    frames.append(packer.compress(plain))
                    entries.append((len(frames[-1]), len(plain), xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF))
                    held += len(frames[-1])
                    if held >= FILE_BYTES:
                        yield closed()
                        frames, entries, held = [], [], 0
        if frames:
            yield closed()
    return write


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, *, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every text and write the ids to ``folder``, in ascending id order.

    Null texts count as empty; ``end_id`` closes every document. Rows with a null id come
    first, and rows that repeat an id get a frame each. An empty table gives no frames.
    Tasks hold at most one open file in memory, and Spark's commit protocol keeps only
    the files of successful attempts.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())
    ordered = (
        docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    )
    # The text sink writes a string's bytes as they are; its separator is one byte, 0x8F.
    (
        ordered.mapInArrow(_write(vocabulary, end_id), "value binary").select(F.col("value").cast("string"))
        .write.option("lineSep", "\x8f").option("encoding", "ISO-8859-1").option("maxRecordsPerFile", 1).text(folder)
    )


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, data in zip(batch.column(0).to_pylist(), batch.column(1)):
            data = data.as_py()
            if not data:
                continue
            file = TokenFile(data)
            before = 0
            for first in range(0, len(file), 1000):
                docs = [file.document(k) for k in range(first, min(first + 1000, len(file)))]
                lengths = np.array([len(ids) for _, ids in docs])
                yield pa.RecordBatch.from_arrays([
                    pa.array([path] * len(docs)),
                    pa.array([doc for doc, _ in docs], pa.int64()),
                    pa.array(before + np.cumsum(lengths) - lengths, pa.int64()),
                    pa.array(lengths, pa.int64()),
                    pa.array([zlib.crc32(ids.tobytes()) for _, ids in docs], pa.int64()),
                ], ["file", "doc_id", "start", "n_tokens", "ids_crc32"])
                before += int(lengths.sum())


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """``file, doc_id, start, n_tokens, ids_crc32`` of every document, read from the files.

    ``start`` counts the ids of all documents before it, over all files. Only one row per
    file is needed to place the files.
    """
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    found = files.mapInArrow(_read, "file string, doc_id long, start long, n_tokens long, ids_crc32 long")
    totals = found.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("file", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset"))
    return found.join(offsets, "file").select("file", "doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")
