"""Exact search for the vectors with the highest inner products, on a bit-sliced index.

Entries are quantised to whole numbers. A block of rows stores each bit of each entry as
one bitmap over its rows. For a query, the bitmaps of all entries are added with bitmap
arithmetic, weighted by the query's entries, which gives the bits of every row's score.
The best rows are then chosen from the most significant bit of the scores downward.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayline.llm.storage import stored
from quayline.llm.vectors import matrix, quantised, same_length

BLOCK_ROWS = 16_384  # rows of one index block: its bitmaps fit the cache of a processor core
GROUP_QUERIES = 1_024  # queries compared with an index block by one task at a time


def slice_rows(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bitmaps ``[entry, bit, word]`` of the entries less their minimum, and the minima."""
    least = values.min(axis=0)
    above = (values - least).T.astype(np.uint64)
    bits = max(int(above.max()).bit_length(), 1)
    padded = np.zeros((len(above), bits, -(-len(values) // 64) * 8), dtype=np.uint8)
    for bit in range(bits):
        packed = np.packbits((above >> np.uint64(bit)) & np.uint64(1) != 0, axis=1, bitorder="little")
        padded[:, bit, :packed.shape[1]] = packed
    return padded.view(np.uint64), least


def signed_digits(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each number as a difference of two that together have few binary ones."""
    size = np.abs(numbers)
    more = size + (size >> 1)
    differ = more ^ (size >> 1)
    up, down = more & differ, (size >> 1) & differ
    return np.where(numbers < 0, down, up), np.where(numbers < 0, up, down)


def add_slices(levels: list[list[np.ndarray]], words: int) -> np.ndarray:
    """Add bitmaps, given by the power of two they stand for: the bits of every row's sum.

    Three bitmaps of one power become one of it and one of the next, the carries, until
    one is left of each.
    """
    sums, carried = [], []
    while levels or carried:
        here = np.concatenate([*(levels.pop(0) if levels else []), *carried, np.zeros((0, words), np.uint64)])
        carried = []
        while len(here) > 1:
            if len(here) == 2:
                here = np.concatenate((here, np.zeros((1, words), np.uint64)))
            thirds = len(here) // 3
            a, b, c = here[:thirds], here[thirds:2 * thirds], here[2 * thirds:3 * thirds]
            either = a ^ b
            carried.append((a & b) | (c & either))
            here = np.concatenate((either ^ c, here[3 * thirds:]))
        sums.append(here[0] if len(here) else np.zeros(words, np.uint64))
    return np.array(sums)


def rows_in(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def highest(sums: np.ndarray, among: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` rows ``among`` a bitmap with the highest sums; the first of equal ones."""
    sure, open_rows = np.zeros_like(among), among
    for bits in sums[::-1]:
        with_bit = open_rows & bits
        if np.bitwise_count(sure | with_bit).sum() <= count:
            sure, open_rows = sure | with_bit, open_rows & ~bits
        else:
            open_rows = with_bit
    chosen = rows_in(sure)
    return np.concatenate((chosen, rows_in(open_rows)[:count - len(chosen)]))


class IndexBlock:
    """The bit-sliced vectors of some rows, in the order of their ids."""

    def __init__(self, ids: np.ndarray, slices: np.ndarray, least: np.ndarray):
        self.ids, self.least, self.bits, self.words = ids, least, slices.shape[1], slices.shape[2]
        self.slices = np.stack((slices, ~slices))  # the second counts down from the largest entry
        self.all_rows = np.packbits(np.arange(self.words * 64) < len(ids), bitorder="little").view(np.uint64)

    def search(self, own_id: int, query: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the best rows for one query, without those of its own id."""
        up, down = signed_digits(query)
        digits = [np.nonzero((np.stack((up, down)) >> power) & 1) for power in range(int((up | down).max()).bit_length())]
        levels = [[] for _ in range(len(digits) + self.bits)]
        for power, (way, entry) in enumerate(digits):
            for bit in range(self.bits):
                levels[power + bit].append(self.slices[way, entry, bit])
        sums = add_slices(levels, self.words)
        among = self.all_rows.copy()
        for row in range(*np.searchsorted(self.ids, [own_id, own_id + 1])):
            among[row // 64] &= ~np.uint64(1 << row % 64)
        rows = highest(sums, among, count)
        bits = (sums[:, rows // 64] >> (rows % 64).astype(np.uint64)) & np.uint64(1)
        above = (bits.astype(np.int64) << np.arange(len(sums))[:, None]).sum(axis=0)
        start = int((query * self.least).sum()) - int(down.sum()) * (2**self.bits - 1)
        return self.ids[rows], above + start


def _packed(vectors: DataFrame, rows: int, size: int, width: int, pack, schema: str) -> DataFrame:
    """Rows dealt by their id over blocks of about ``size``, each block packed as a whole."""
    blocks = -(-rows // size)

    def blocks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, block = [], None

        def packs():
            ids, values = (np.concatenate(parts) for parts in zip(*held))
            for at in range(0, len(ids), 2 * size):  # more than that only if ids repeat
                yield pack(block, ids[at:at + 2 * size], values[at:at + 2 * size])

        for batch in batches:
            numbers = batch.column(0).to_numpy()
            for part in np.split(np.arange(len(numbers)), np.flatnonzero(np.diff(numbers)) + 1):
                if not len(part):
                    continue
                if held and numbers[part[0]] != block:
                    yield from packs()
                    held = []
                block = int(numbers[part[0]])
                here = batch.slice(int(part[0]), len(part))
                held.append((here.column(1).to_numpy(), matrix(here.column(2), width)))
        if held:
            yield from packs()

    dealt = vectors.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), "id", "entries")
    return dealt.repartition("block").sortWithinPartitions("block", "id").mapInArrow(blocks_of, schema)


def _index_row(block: int, ids: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    slices, least = slice_rows(values)
    return pa.record_batch([[block], [ids.tobytes()], [slices.tobytes()], [least.tobytes()]], ["block", "ids", "slices", "least"])


def _query_row(group: int, ids: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([[group], [ids.tobytes()], [values.tobytes()]], ["group", "query_ids", "queries"])


def top_inner_products(vectors: DataFrame, key: str, vector: str, is_query: Column, count: int, scale: int) -> DataFrame:
    """``query_id, rank, <key>, score``: for every row that ``is_query``, the ``count`` other
    rows with the highest inner products of the quantised vectors, ``floor(scale * entry)``.

    Equal scores go to the smaller id; with fewer rows, all are returned. Rows whose vector is
    null, of another length than most, or holds null or non-finite entries take no part, nor do
    rows without an id. Ids are whole numbers. A row that repeats an id is a row of its own, but
    rows with the query's id are never among its results.
    """
    rows = vectors.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), is_query.alias("is_query"), quantised(F.col(vector), scale).alias("entries"))
    rows, n_rows, width = same_length(rows, "entries")
    queries = rows.where("is_query")
    n_queries = queries.count()
    blocks, groups = -(-n_rows // BLOCK_ROWS), -(-n_queries // GROUP_QUERIES)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, queries = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["queries"], np.int64).reshape(-1, width)
                slices = np.frombuffer(row["slices"], np.uint64).reshape(width, -1, -(-len(ids) // 64))
                block = IndexBlock(ids, slices, np.frombuffer(row["least"], np.int64))
                for place, (own, query) in enumerate(zip(np.frombuffer(row["query_ids"], np.int64), queries)):
                    found, scores = block.search(int(own), query, count)
                    same = np.full(len(found), 1)
                    yield pa.record_batch([same * row["group"], same * place, same * own, found, scores],
                                          ["group", "place", "query_id", key, "score"])

    found = f"group long, place long, query_id long, {key} long, score long"
    if not n_queries:
        return vectors.sparkSession.createDataFrame([], f"query_id long, rank int, {key} long, score long")
    index = stored(_packed(rows, n_rows, BLOCK_ROWS, width, _index_row, "block long, ids binary, slices binary, least binary"), "bit-slices")
    packs = stored(_packed(queries, n_queries, GROUP_QUERIES, width, _query_row, "group long, query_ids binary, queries binary"), "queries")
    # Every block meets every group of queries once, each pair in a task of its own.
    pairs = index.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))).join(
        packs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).hint("merge"), ["block", "group"])
    ranking = Window.partitionBy("group", "place", "query_id").orderBy(F.desc("score"), key)
    best = pairs.mapInArrow(search, found).withColumn("rank", F.row_number().over(ranking)).where(F.col("rank") <= count)
    return best.select("query_id", F.col("rank").cast("int").alias("rank"), key, "score")
