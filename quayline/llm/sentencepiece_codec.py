"""SentencePiece models on the tokenizers library: encoding and decoding of whole tables.

The model file is parsed directly (it is a protobuf message), and its normaliser, space
marker, scores and byte fallback are rebuilt as a tokenizers pipeline, which encodes
batches on several threads. Every distinct piece of text is also encoded by the
sentencepiece library itself, so each document carries a verdict on parity.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.llm.chunks import PieceMemory, flattened, whole_texts
from quayline.llm.words import in_portions

SPACE = "▁"  # stands for a space inside pieces
UNIGRAM, BPE = 1, 2  # model types of the trainer settings
TOGETHER = 5000  # pieces encoded in one batch
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6  # piece types


def fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field number and raw value of every field of a protobuf message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 0x7F) << shift
            shift += 7
            if byte < 0x80:
                return value

    while at < len(message):
        key = number()
        kind = key & 7
        if kind == 0:
            value = number()
        else:
            size = {1: 8, 5: 4}.get(kind) or number()
            value = message[at:at + size]
            at += size
        yield key >> 3, value


class PieceModel:
    """Pieces and settings of a SentencePiece model file."""

    def __init__(self, model: bytes):
        self.pieces, trainer, normalizer = [], {}, {}
        for field, value in fields(model):
            if field == 1:
                piece = dict(fields(value))
                self.pieces.append((piece[1].decode(), struct.unpack("<f", piece.get(2, bytes(4)))[0], piece.get(3, NORMAL)))
            elif field == 2:
                trainer = dict(fields(value))
            elif field == 3:
                normalizer = dict(fields(value))
        self.type = trainer.get(3, UNIGRAM)
        self.byte_fallback = bool(trainer.get(35, 0))
        self.character_map = normalizer.get(2, b"")
        self.leading_space = bool(normalizer.get(3, 1))
        self.single_spaces = bool(normalizer.get(4, 1))
        self.unknown = next((k for k, piece in enumerate(self.pieces) if piece[2] == UNKNOWN), 0)

    def merges(self) -> list[tuple[str, str]]:
        """Byte-pair rules implied by the pieces: best scored results first."""
        rank = {text: (-score, k) for k, (text, score, kind) in enumerate(self.pieces) if kind in (NORMAL, USER_DEFINED)}
        rules = [
            (rank[text], rank[text[:cut]][1], rank[text[cut:]][1], text[:cut], text[cut:])
            for text in rank for cut in range(1, len(text)) if text[:cut] in rank and text[cut:] in rank
        ]
        return [(left, right) for _, _, _, left, right in sorted(rules)]

    def tokenizer(self):
        """The same model as a tokenizers pipeline, for text that already has its leading space."""
        from tokenizers import Regex, Tokenizer, models, normalizers

        if self.type == BPE:
            model = models.BPE({text: k for k, (text, _, _) in enumerate(self.pieces)}, self.merges(),
                               unk_token=self.pieces[self.unknown][0], fuse_unk=True, byte_fallback=self.byte_fallback)
        elif self.type == UNIGRAM:
            model = models.Unigram([(text, score) for text, score, _ in self.pieces], self.unknown, self.byte_fallback)
        else:
            raise ValueError("only unigram and byte-pair models are supported")
        steps = [normalizers.Precompiled(self.character_map)] if self.character_map else []
        steps += [normalizers.Replace(Regex(" {2,}"), " ")] if self.single_spaces else []
        tokenizer = Tokenizer(model)
        tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE)])
        return tokenizer

    def joins_words(self) -> bool:
        """Whether some piece continues over a space, so that words can't be encoded apart."""
        return any(re.search(f"[^{SPACE}]{SPACE}", text) for text, _, _ in self.pieces)


def spaced_words(data: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pieces that start with their spaces; together they are the whole text."""
    space = data == 0x20
    starts = np.flatnonzero(space & ~np.concatenate(([False], space[:-1])))
    text_starts, text_ends = whole_texts(data, text_starts)
    starts = np.union1d(starts, text_starts)
    return starts, np.minimum(np.append(starts[1:], len(data)), text_ends[np.searchsorted(text_starts, starts, "right") - 1])


class Codec:
    """Encodes texts with one model."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.model = PieceModel(model)
        self.tokenizer = self.model.tokenizer()
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        # Unigram scores and changed spaces depend on the whole text.
        whole = self.model.type != BPE or self.model.joins_words() or self.model.single_spaces or bool(self.model.character_map)
        self.memory = PieceMemory(self._encode, whole_texts if whole else spaced_words)

    def _encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each piece, led by 1 if the sentencepiece library gives the same."""
        lead = 1 if self.model.leading_space else 0
        # The library adds the leading space itself, but not to an empty text.
        alone = [self.library.piece_to_id(SPACE)]
        found = []
        for first in range(0, len(pieces), TOGETHER):
            part = pieces[first:first + TOGETHER]
            own = [e.ids for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]
            checked = self.library.encode([piece[lead:] for piece in part], num_threads=1)
            found += [[int(ids == (other or alone)), *ids] for ids, other in zip(own, checked)]
        return flattened(found)

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, bool]]:
        """Ids of each text, and whether both libraries agree on all of its pieces."""
        lead = " " * self.model.leading_space
        found = []
        for ids, lengths in self.memory.ids([lead + text.replace(SPACE, " ") if text else "" for text in texts]):
            agree = np.cumsum(lengths) - lengths  # where each piece starts, its verdict comes first
            found.append((np.delete(ids, agree), bool(ids[agree].all())))
        return found


class Decoder:
    """Texts from ids; needs neither library."""

    def __init__(self, model: bytes):
        pieces = PieceModel(model)
        self.leading_space = pieces.leading_space
        self.surface = [
            bytes([int(text[3:5], 16)]) if kind == BYTE else b"" if kind == CONTROL else text.replace(SPACE, " ").encode()
            for text, _, kind in pieces.pieces
        ]

    def decode(self, ids: list[int] | np.ndarray) -> str:
        text = b"".join(map(self.surface.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.leading_space and text.startswith(" ") else text


@lru_cache(maxsize=1)
def _codec(model: bytes) -> Codec:
    """The codec of a worker, kept with its memory for the next tasks."""
    return Codec(model)


@lru_cache(maxsize=1)
def _decoder(model: bytes) -> Decoder:
    return Decoder(model)


def _encode(model):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model.value)
        for batch in batches:
            rows = list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
            for portion in in_portions(rows, lambda row: len(row[1]), 1 << 20):
                found = codec.encode([text for _, text in portion])
                yield pa.RecordBatch.from_arrays([
                    pa.array([doc for doc, _ in portion], pa.int64()),
                    pa.array([ids.astype(np.int32) for ids, _ in found], pa.list_(pa.int32())),
                    pa.array([agree for _, agree in found], pa.bool_()),
                ], ["doc_id", "ids", "parity"])
    return encode


def _decode(model):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _decoder(model.value)
        for batch in batches:
            for first in range(0, batch.num_rows, 200):
                part = batch.slice(first, 200)
                texts = [None if ids is None else codec.decode(ids) for ids in part.column(part.schema.get_field_index("ids")).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "decoded"])
    return decode


def _broadcast(df: DataFrame, path: str):
    with open(path, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode_documents(docs: DataFrame, model_path: str, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, ids, parity`` for each row: the ids of the whole text, without begin or
    end ids. Null texts count as empty and have no ids; ids of rows may be null or repeated."""
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return source.mapInArrow(_encode(_broadcast(docs, model_path)), "doc_id long, ids array<int>, parity boolean")


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """Add ``decoded``, the text of the column ``ids``; null ids give null."""
    if "decoded" in encoded.columns:
        raise ValueError("the table already has a column named decoded")
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema.fields)
    return encoded.mapInArrow(_decode(_broadcast(encoded, model_path)), f"{types}, decoded string")
