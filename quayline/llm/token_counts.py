"""Token counts by byte-pair merging, without producing token ids.

The symbols of a word form a linked list, and a heap holds every adjacent pair that has
a merge rule. The pair of lowest rank is popped and merged again and again; each merge
leaves one symbol less, so the count is the number of first symbols less the merges.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.llm.chunks import PieceMemory, split_for
from quayline.llm.words import in_portions


class MergeCounter:
    """Counts the tokens that a byte-pair vocabulary in tokenizers' JSON format gives."""

    def __init__(self, vocabulary_json: str):
        from tokenizers import Tokenizer

        settings = json.loads(vocabulary_json)
        model = settings["model"]
        if model["type"] != "BPE" or model.get("unk_token") or model.get("byte_fallback") or model.get("ignore_merges"):
            raise ValueError("only byte-pair vocabularies without unknown tokens are supported")
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
        self.ranks = {(left, right): rank for rank, (left, right) in enumerate(pairs)}
        self.vocabulary = model["vocab"]
        self.suffix = model.get("end_of_word_suffix") or ""
        special = [re.escape(token["content"]) for token in settings["added_tokens"]]
        self.special = re.compile(f"({'|'.join(sorted(special, key=len, reverse=True))})") if special else None
        tokenizer = Tokenizer.from_str(vocabulary_json)
        self.normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str

    def word(self, word: str) -> int:
        """Number of tokens of one word."""
        symbols = [*word[:-1], word[-1] + self.suffix]
        symbols = [s for s in symbols if s in self.vocabulary]
        count = len(symbols)
        after, before = list(range(1, count + 1)), list(range(-1, count - 1))
        ranks = self.ranks
        heap = [(ranks[pair], k, *pair) for k, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
        heapq.heapify(heap)
        merges = 0
        while heap:
            _, left, first, second = heapq.heappop(heap)
            right = after[left]
            if symbols[left] != first or right >= count or symbols[right] != second:
                continue  # an earlier merge took one of the two
            symbols[left], symbols[right] = first + second, None
            merges += 1
            after[left] = following = after[right]
            if following < count:
                before[following] = left
                if (pair := (symbols[left], symbols[following])) in ranks:
                    heapq.heappush(heap, (ranks[pair], left, *pair))
            if (leading := before[left]) >= 0 and (pair := (symbols[leading], symbols[left])) in ranks:
                heapq.heappush(heap, (ranks[pair], leading, *pair))
        return count - merges

    def piece(self, piece: str) -> int:
        """Number of tokens of a text; a special token's string counts as that token."""
        parts = self.special.split(piece) if self.special else [piece]
        plain = sum(self.word(word) for part in parts[::2] if part for word, _ in self.split(self.normalize(part)))
        return plain + len(parts) // 2


@lru_cache(maxsize=1)
def _piece_memory(vocabulary_json: str) -> PieceMemory:
    """The memory of a worker, kept for its next tasks."""
    counter = MergeCounter(vocabulary_json)
    return PieceMemory(lambda pieces: (np.array([counter.piece(piece) for piece in pieces]), np.ones(len(pieces), np.int64)), split_for(vocabulary_json))


def _count(vocabulary):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = _piece_memory(vocabulary.value)
        for batch in batches:
            rows = list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
            for portion in in_portions(rows, lambda row: len(row[1])):
                counts = [int(found.sum(dtype=np.int64)) for found, _ in memory.ids([text for _, text in portion])]
                yield pa.RecordBatch.from_arrays([
                    pa.array([doc for doc, _ in portion], pa.int64()),
                    pa.array([len(text.encode()) for _, text in portion], pa.int64()),
                    pa.array(counts, pa.int64()),
                ], ["doc_id", "n_bytes", "n_tokens"])
    return count


def token_counts(docs: DataFrame, vocabulary_path: str, limit: int, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for each row, in one pass without a shuffle.

    Counts equal the encoding library's, without added begin or end tokens. Null texts
    count as empty; ids may be null or repeated. ``over_limit``: more than ``limit`` tokens.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return source.mapInArrow(_count(vocabulary), "doc_id long, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)
