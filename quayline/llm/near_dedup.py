"""Near-duplicate documents: similarity sketches, banding, exact verification.

Every document becomes a set of word shingles. Documents with equal sets form a class
with one representative. Representatives are sketched by fast similarity sketching:
in each round every set element is thrown into one hashed bin with a value that grows
with the round, rounds repeat until all bins are filled, and two sketches agree in a bin
with a probability equal to the sets' Jaccard similarity, with concentration as good as
for independent hash functions. Bands of bins bring candidates together, and every pair
of candidates is then compared on its full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline.llm.components import connected_components
from quayline.llm.storage import stored
from quayline.llm.words import in_portions, many_word_hashes, mix, shingles

# 32 bands of 8 bins: a pair at similarity 0.85 shares no band with probability 4e-5,
# a pair at 0.8 with 3e-3, and one at 0.3 shares a band with 2e-3.
BANDS, BAND_BINS = 32, 8
BINS = BANDS * BAND_BINS
# Largest block of candidates compared in one task, in documents and in shingles.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 1000, 1_000_000
COLUMN_BLOCK = 4096


def shingle_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text, A-Z taken as a-z."""
    return [np.unique(shingles(words, size)) for words in many_word_hashes([t.lower() for t in texts])]


def sketch(sets: list[np.ndarray], bins: int = BINS) -> np.ndarray:
    """One row of ``bins`` filled bins for each non-empty set; all ones for an empty set."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    items = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    filled = np.full(len(sets) * bins, np.uint64(2**64 - 1))
    for turn in range(2 * bins):
        drawn = mix(items + np.uint64((turn + 1) * 0xD1B54A32D192ED03 % 2**64))
        # For the first ``bins`` rounds the bin is random; then each bin has a round of its own.
        at = drawn % np.uint64(bins) if turn < bins else np.uint64(turn - bins)
        value = (np.uint64(turn) << np.uint64(54)) | (drawn >> np.uint64(10))
        np.minimum.at(filled, owner * bins + np.asarray(at, dtype=np.int64), value)
        open_sets = (filled.reshape(-1, bins) == np.uint64(2**64 - 1)).any(axis=1)
        going = open_sets[owner]
        if not going.any():
            break
        if not going.all():
            owner, items = owner[going], items[going]
    return filled.reshape(-1, bins)


def band_hashes(sketches: np.ndarray) -> np.ndarray:
    """One 64-bit value per band; equal values in different bands differ."""
    bins = sketches.reshape(len(sketches), BANDS, BAND_BINS)
    out = np.tile(np.arange(BANDS, dtype=np.uint64), (len(sketches), 1))
    for k in range(BAND_BINS):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + bins[:, :, k])
    return out.view(np.int64)


def _describe(size: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
            for portion in in_portions(rows, lambda row: len(row[1])):
                sets = shingle_sets([text for _, text in portion], size)
                bands = band_hashes(sketch(sets))
                yield pa.RecordBatch.from_arrays([
                    pa.array([doc for doc, _ in portion], pa.int64()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                    pa.array(list(bands), pa.list_(pa.int64())),
                ], ["doc_id", "n_shingles", "set_hash", "bands"])
    return describe


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Group number of each set, after linking all pairs with a similarity of
    ``percent`` or more; intersections are counted for all pairs at once."""
    count = len(sets)
    owner = np.repeat(np.arange(count), [len(s) for s in sets])
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = held[column] > 1
    _, column = np.unique(column[shared], return_inverse=True)
    owner = owner[shared]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((count, count), dtype=np.float64)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMN_BLOCK):
        low, high = np.searchsorted(column, [first, first + COLUMN_BLOCK])
        member = np.zeros((count, COLUMN_BLOCK), dtype=np.float32)
        member[owner[low:high], column[low:high] - first] = 1
        common += member @ member.T
    sizes = np.array([len(s) for s in sets], dtype=np.float64)
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    group = np.full(count, -1)
    for start in range(count):
        if group[start] < 0:
            group[start], waiting = start, [start]
            while waiting:
                near = np.flatnonzero(linked[waiting.pop()] & (group < 0))
                group[near] = start
                waiting.extend(near.tolist())
    return group


def _verify(size: int, percent: int):
    def verify(table: pa.Table) -> pa.Table:
        docs = np.asarray(table.column("doc_id").to_pylist(), dtype=np.int64)
        order = np.argsort(docs, kind="stable")
        texts = table.column("text").to_pylist()
        sets = [s for portion in in_portions([texts[i] for i in order], len) for s in shingle_sets(portion, size)]
        docs = docs[order]
        return pa.table({"doc_id": docs, "linked_to": docs[linked_groups(sets, percent)]})
    return verify


def near_duplicates(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 5,
                    percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept``: one row for each row of ``docs``.

    Documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more
    are linked; ``component_id`` is the smallest id reachable over links and ``kept``
    marks that document. A text with fewer words than a shingle is one shingle. Null
    texts and texts without words have no shingles and are linked with nothing. Rows
    with a null id have no component and are kept. Rows that repeat an id count as one
    document with several texts.

    Candidates are documents that share a band. A group of candidates too large for one
    task is split into blocks, and every pair of blocks is compared, so hot groups cost
    more tasks, not larger ones, and no pair of a group is written out.
    """
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    described = stored(
        source.mapInArrow(_describe(shingle_words), "doc_id long, n_shingles long, set_hash binary, bands array<long>"),
        "sketches",
    )
    classes = stored(
        described.where("set_hash is not null and doc_id is not null")
        .groupBy("set_hash").agg(F.min("doc_id").alias("representative"), F.first("n_shingles").alias("n_shingles")),
        "classes",
    )
    leaders = described.join(classes.select("set_hash", F.col("representative").alias("doc_id")), ["set_hash", "doc_id"], "left_semi")
    banded = leaders.select("doc_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).where("first_id < last_id")
    candidates = connected_components(banded.join(shared, "band").select("doc_id", "first_id"), "doc_id", "first_id")

    placed = stored(candidates.join(classes.select(F.col("representative").alias("node"), "n_shingles"), "node"), "candidates")
    blocks = placed.groupBy("component").agg(
        F.greatest(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES), F.ceil(F.count(F.lit(1)) / BLOCK_DOCUMENTS)).cast("int").alias("blocks")
    )
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    others = F.expr("if(blocks = 1, array(0), filter(sequence(0, blocks - 1), b -> b != block))")
    placed = placed.join(blocks, "component").withColumn("block", own).select(
        F.col("node").alias("doc_id"), "component", "block", F.explode(others).alias("other")
    )
    placed = placed.select("doc_id", "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    verified = (
        source.join(placed.hint("merge"), "doc_id")  # candidates grow with the corpus
        .groupBy("component", "low", "high")
        .applyInArrow(_verify(shingle_words, percent), "doc_id long, linked_to long")
    )
    groups = connected_components(verified, "doc_id", "linked_to")
    members = classes.join(groups.withColumnRenamed("node", "representative"), "representative", "left").select(
        "set_hash", F.coalesce("component", "representative").alias("component_id")
    )
    component: Column = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return described.join(members, "set_hash", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )
