"""Benchmark decontamination: word runs as seeds, then local alignment.

Every run of three words of a test item that occurs in the corpus is a seed. At the usual
cutoff of 0.8, any copy of an item of more than ten words keeps such a run, and copies of
longer items keep several. Stretches with fewer seeds than a copy must keep are skipped.
Where a document holds a seed, the stretch around it is aligned with the item by the
Smith-Waterman method: a matching word scores 1, a changed, missing or added one -1.
Letter case and ASCII punctuation don't count.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.llm.words import in_portions, many_word_hashes, shingles

SEED_WORDS = 3
ITEM_BLOCK_BYTES = 32 << 20  # test items handled, and sent to every task, at once
PLAIN = bytes.maketrans((string.ascii_uppercase + string.punctuation).encode(), (string.ascii_lowercase + " " * len(string.punctuation)).encode())


def word_runs(texts: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Word hashes of each text and the hashes of its runs of three words."""
    found = many_word_hashes([text.translate(PLAIN) for text in texts])
    return [(words, shingles(words, SEED_WORDS) if len(words) >= SEED_WORDS else words[:0]) for words in found]


class RunSet:
    """A set of run hashes; most other runs are ruled out by their first 20 bits."""

    def __init__(self, runs: np.ndarray):
        self.runs = np.unique(runs)
        self.starts = np.zeros(1 << 20, dtype=bool)
        self.starts[self.runs >> np.uint64(44)] = True

    def find(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``runs`` that hold a member, and its number in the set."""
        at = np.flatnonzero(self.starts[runs >> np.uint64(44)])
        number = np.minimum(np.searchsorted(self.runs, runs[at]), len(self.runs) - 1)
        held = self.runs[number] == runs[at]
        return at[held], number[held]


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Best local alignment score and the position in ``passage`` just after it.

    Rows are computed whole: the best way to come from the left, at -1 a step, is a
    running maximum.
    """
    steps = np.arange(len(passage) + 1)
    above = np.zeros(len(passage) + 1, dtype=np.int64)
    best, end = 0, 0
    for word in item:
        row = np.maximum(above - 1, 0)
        row[1:] = np.maximum(row[1:], above[:-1] + np.where(passage == word, 1, -1))
        above = np.maximum.accumulate(row + steps) - steps
        top = int(above.argmax())
        if above[top] > best:
            best, end = int(above[top]), top
    return best, end


class Seeds:
    """Seeds of a block of test items, ready to search documents."""

    def __init__(self, items: list[tuple[int, np.ndarray, np.ndarray]], present: set[int]):
        self.items = [words for _, words, _ in items]
        self.ids = [item for item, _, _ in items]
        places = defaultdict(list)
        for k, (_, _, runs) in enumerate(items):
            for p, run in enumerate(runs.tolist()):
                if run in present:
                    places[run].append((k, p))
        self.places = dict(places)
        self.runs = RunSet(np.array(list(places), dtype=np.uint64))

    def leaks(self, words: np.ndarray, runs: np.ndarray, least: float) -> list[tuple[int, float, int]]:
        """``item id, similarity, word position after the copy``, best copy of each item.

        A copy of an item of n words scores at least (2 * least - 1) * n, so it has at most
        (2 - 2 * least) * n edits. With m matching words and e edits, m - 2 * (e + 1) runs or
        more stay whole; that is (4 * least - 3) * n - 2 at least.
        """
        stretches = defaultdict(list)
        for at in self.runs.find(runs)[0]:
            for item, p in self.places[int(runs[at])]:
                length = len(self.items[item])
                edits = int((2 - 2 * least) * length) + 1
                low, high = max(0, int(at) - p - edits), int(at) - p + length + edits
                known = stretches[item]
                if known and low <= known[-1][1]:
                    known[-1][0] = min(low, known[-1][0])
                    known[-1][1] = max(high, known[-1][1])
                    known[-1][2] += 1
                else:
                    known.append([low, high, 1])
        found = []
        for item, parts in stretches.items():
            target = self.items[item]
            best = (0.0, 0)
            for low, high, seeds in parts:
                if seeds < (4 * least - 3) * len(target) - 2 - 1e-9:
                    continue
                passage = words[low:high]
                # Words of the item that are there at all bound the score from above.
                if np.isin(target, passage).sum() < least * len(target):
                    continue
                score, end = align(target, passage)
                best = max(best, ((1 + score / len(target)) / 2, low + end))
            if best[0] >= least:
                found.append((self.ids[item], *best))
        return found


def _item_blocks(items: DataFrame, item_id: str, text: str) -> Iterator[list[tuple[int, np.ndarray, np.ndarray]]]:
    """Test items in blocks of bounded size, however many there are."""
    items = items.select(F.col(item_id).cast("long").alias("item"), F.col(text).cast("binary").alias("text")).where("text is not null").distinct()
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = total // ITEM_BLOCK_BYTES + 1
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k).collect()
        yield [(row.item, words, runs) for row, (words, runs) in zip(rows, word_runs([bytes(row.text) for row in rows]))]


def _present(docs: DataFrame, text: str, wanted) -> set[int]:
    """The wanted runs that occur in any document; one row per run and task is shuffled."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = wanted.value
        held = np.zeros(len(runs.runs), dtype=bool)
        for batch in batches:
            for portion in in_portions(batch.column(0).to_pylist(), len):
                for _, found in word_runs(portion):
                    held[runs.find(found)[1]] = True
        yield pa.RecordBatch.from_arrays([pa.array(runs.runs[held].view(np.int64))], ["run"])

    source = docs.select(F.coalesce(F.col(text), F.lit("")).cast("binary"))
    return {row.run % 2**64 for row in source.mapInArrow(search, "run long").distinct().collect()}


def _seeds(docs: DataFrame, items: DataFrame, text: str, item_id: str, item_text: str):
    """A broadcast of the seeds of each block of items."""
    context = docs.sparkSession.sparkContext
    for block in _item_blocks(items, item_id, item_text):
        runs = [runs for _, _, runs in block if len(runs)]
        if runs:
            yield context.broadcast(Seeds(block, _present(docs, text, context.broadcast(RunSet(np.concatenate(runs))))))


def find_leaks(docs: DataFrame, items: DataFrame, *, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
               item_text: str = "text", similarity: float = 0.8) -> DataFrame:
    """``doc_id, item_id, similarity, end_word``: documents that hold a test item.

    ``similarity`` is the share of the item's words that match in order, less what was
    added. One row per document row and item, for its best copy. Null or empty texts
    hold nothing; items with fewer than three words are too common to find. Null and
    repeated ids are kept as they are. Documents are never shuffled.
    """
    schema = "doc_id long, item_id long, similarity double, end_word long"

    def search(seeds):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
                for portion in in_portions(rows, lambda row: len(row[1])):
                    found = [(doc, *leak) for (doc, _), both in zip(portion, word_runs([t for _, t in portion])) for leak in seeds.value.leaks(*both, similarity)]
                    columns = zip(*found) if found else [[]] * 4
                    yield pa.RecordBatch.from_arrays([pa.array(list(c), kind) for c, kind in zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.int64()))], ["doc_id", "item_id", "similarity", "end_word"])
        return run

    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    leaks = docs.sparkSession.createDataFrame([], schema)
    for seeds in _seeds(docs, items, text, item_id, item_text):
        leaks = leaks.unionByName(source.mapInArrow(search(seeds), schema))
    return leaks


def without_leaks(docs: DataFrame, items: DataFrame, *, text: str = "text", item_id: str = "item_id", item_text: str = "text",
                  similarity: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that hold no test item, with all their columns."""
    at = docs.columns.index(text)

    def keep(seeds):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = []
                for portion in in_portions([(t or "").encode() for t in batch.column(at).to_pylist()], len):
                    clean += [not seeds.value.leaks(*both, similarity) for both in word_runs(portion)]
                yield batch.filter(pa.array(clean, pa.bool_()))
        return run

    kept = docs
    for seeds in _seeds(docs, items, text, item_id, item_text):
        kept = kept.mapInArrow(keep(seeds), docs.schema)
    return kept
