"""Removal of passages that repeat across documents, by suffix sorting.

A byte goes if a string of 50 bytes around it also occurs in a document with a smaller
id. A suffix array over all positions would be many times the corpus, so only suffixes
that can matter are sorted:

Of equal texts only that of the smallest id is compared: the others go as a whole. So
anchors are offered under a 64-bit key of their text, and no text has to be moved to find
out which one comes first. Two texts in 2**64 share a key by chance.

1. Of every 23 neighbouring 28-byte strings the one with the least hash is an anchor.
   Equal 50-byte strings hold equal anchors, so anchors that occur in one document only
   rule out everything around them. One position in twelve is an anchor.
2. Anchors of several documents are sent on with the 22 bytes on either side.
3. Where those surroundings differ, all suffixes in them are sorted by bucket-pointer
   refinement: 8-byte buckets are refined by sorting on the bucket identifiers 8 bytes
   later, the new identifiers are used again 16 bytes later, and so on up to 50 bytes.

Hot passages are reduced inside each task before any shuffle: of equal surroundings only
those of the smallest id travel.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.llm.storage import stored
from quayline.llm.words import BASE, BASE_INVERSE, BYTE_VALUES, in_portions, mix, powers

LENGTH = 50  # bytes of a string that must not repeat
ANCHOR = 28  # bytes of an anchor
SIDE = LENGTH - ANCHOR  # surrounding bytes on either side that matter
PART_BYTES = 8 << 20  # text for each group of anchors
PIECE = 1 << 21  # bytes of one text handled at once
SORTED_BYTES = 1 << 20  # bytes of surroundings whose suffixes are sorted together


def _slide(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbouring values."""
    have = 1
    while 2 * have <= width:
        values = pick(values[:-have], values[have:])
        have *= 2
    return pick(values[:len(values) - (width - have)], values[width - have:]) if have < width else values


def _anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position and hash of every anchor of one run of bytes."""
    if len(data) < LENGTH:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(BASE, len(data)), out=sums[1:])
    hashes = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * powers(BASE_INVERSE, len(sums) - ANCHOR))
    least = _slide(hashes, SIDE + 1, np.minimum)
    edge = np.zeros(SIDE, dtype=np.uint64)
    at = np.flatnonzero(hashes == _slide(np.concatenate((edge, least, edge)), SIDE + 1, np.maximum))
    return at, hashes[at]


def anchors(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, position and hash of the anchors of ``texts``; short texts are handled
    together, long ones in overlapping pieces."""
    joined = b"".join(texts)
    data = np.frombuffer(joined, dtype=np.uint8)
    found = [(at + first, hashes) for first in range(0, max(len(data), 1), PIECE) for at, hashes in [_anchors(data[first:first + PIECE + LENGTH - 1])]]
    at, keep = np.unique(np.concatenate([a for a, _ in found]), return_index=True)
    hashes = np.concatenate([h for _, h in found])[keep]
    ends = np.cumsum([len(t) for t in texts])
    owner = np.searchsorted(ends, at, side="right")
    inside = at + ANCHOR <= ends[owner] if len(at) else np.empty(0, bool)
    owner, at, hashes = owner[inside], at[inside], hashes[inside]
    return owner, at - (ends - [len(t) for t in texts])[owner] if len(at) else at, hashes


def _by_document(docs: np.ndarray, values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(docs, kind="stable")
    docs, values = docs[order], values[order]
    cuts = np.flatnonzero(np.diff(docs)) + 1
    yield from zip(docs[np.concatenate(([0], cuts))].tolist() if len(docs) else [], np.split(values, cuts))


PACKED = "part int, docs binary, found binary"


def _packed(part: np.ndarray, docs: np.ndarray, found: np.ndarray) -> pa.Table:
    """One row per part with the documents that go there and what was found in each."""
    order = np.argsort(part, kind="stable")
    cuts = np.flatnonzero(np.diff(part[order])) + 1
    rows = [at for at in np.split(order, cuts) if len(at)]
    return pa.table({
        "part": pa.array([int(part[at[0]]) for at in rows], pa.int32()),
        "docs": pa.array([docs[at].tobytes() for at in rows], pa.binary()),
        "found": pa.array([found[at].tobytes() for at in rows], pa.binary()),
    })


def _short(hashes: np.ndarray) -> np.ndarray:
    """The lower half of each hash: enough to find an anchor again in its own document or
    group. Anchors are picked for low hashes, so the upper half would tell them apart less well."""
    return (hashes & np.uint64(0xFFFFFFFF)).astype(np.uint32)


def _once(docs: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each pair once, by hash and then document."""
    order = np.lexsort((docs, hashes))
    docs, hashes = docs[order], hashes[order]
    new = np.ones(len(docs), dtype=bool)
    new[1:] = (docs[1:] != docs[:-1]) | (hashes[1:] != hashes[:-1])
    return docs[new], hashes[new]


def _gather(kind: type, width: int, key: str = "doc_id"):
    """All that was found in each document: ``key, found``, ``width`` numbers a finding."""
    def gather(table: pa.Table) -> pa.Table:
        docs = np.frombuffer(b"".join(table.column("docs").to_pylist()), dtype=np.int64)
        found = np.frombuffer(b"".join(table.column("found").to_pylist()), dtype=kind).reshape(-1, width)
        rows = list(_by_document(docs, found))
        return pa.table({key: pa.array([d for d, _ in rows], pa.int64()), "found": pa.array([f.tobytes() for _, f in rows], pa.binary())})
    return gather


def _offer(parts: int):
    """Anchors of each text, once each, packed by the group that compares them."""
    def offer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
            for portion in in_portions(rows, lambda row: len(row[1])):
                ids = np.array([doc for doc, _ in portion], dtype=np.int64)
                owner, _, hashes = anchors([text for _, text in portion])
                docs, hashes = _once(ids[owner], hashes)
                # A third document with the same anchor tells the others nothing new: it is
                # known to be shared, and goes to a group of its own choice, marked by -1.
                third = np.zeros(len(docs), dtype=bool)
                third[2:] = hashes[2:] == hashes[:-2]
                part = np.where(third, -1 - (docs % parts), ((hashes >> np.uint64(32)) % np.uint64(parts)).astype(np.int64))
                yield from _packed(part, docs, _short(hashes)).to_batches()
    return offer


def _shared(parts: int):
    """Anchors of several documents, packed by document."""
    def shared(table: pa.Table) -> pa.Table:
        docs = np.frombuffer(b"".join(table.column("docs").to_pylist()), dtype=np.int64)
        docs, hashes = _once(docs, np.frombuffer(b"".join(table.column("found").to_pylist()), dtype=np.uint32))
        if table.column("part")[0].as_py() >= 0:
            same = hashes[1:] == hashes[:-1]
            several = np.append(same, False) | np.append(False, same)
            docs, hashes = docs[several], hashes[several]
        return _packed(docs % parts, docs, hashes)
    return shared


def _wrapped(rows: list[tuple[int, int, bytes]], packer: zstandard.ZstdCompressor) -> tuple[bytes, bytes]:
    """``document, start, bytes`` of many surroundings in two compressed columns."""
    places = np.array([(doc, start, len(around)) for doc, start, around in rows], dtype=np.int64)
    return packer.compress(places.T.tobytes()), packer.compress(b"".join(around for _, _, around in rows))


def _unwrapped(table: pa.Table) -> tuple[list[int], list[int], list[bytes]]:
    """The documents, starts and bytes that ``_wrapped`` put together."""
    reader = zstandard.ZstdDecompressor()
    docs, starts, around = [], [], []
    for places, joined in zip(table.column("places").to_pylist(), table.column("around").to_pylist()):
        doc, start, length = np.frombuffer(reader.decompress(places), dtype=np.int64).reshape(3, -1)
        text, ends = reader.decompress(joined), np.cumsum(length)
        docs += doc.tolist()
        starts += start.tolist()
        around += [text[low:high] for low, high in zip((ends - length).tolist(), ends.tolist())]
    return docs, starts, around


def _surroundings(parts: int):
    """Shared anchors with the bytes around them; repeats inside a task are settled here."""
    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            rows = sorted(zip(*(batch.column(k).to_pylist() for k in range(3))), key=lambda row: row[0])
            for portion in in_portions(rows, lambda row: len(row[1])):
                owner, at, hashes = anchors([text for _, text, _ in portion])
                bounds = np.searchsorted(owner, np.arange(len(portion) + 1))
                seen: dict[bytes, int] = {}
                out, runs = [], []
                for k, (doc, text, wanted) in enumerate(portion):
                    own = slice(bounds[k], bounds[k + 1])
                    shared = np.isin(_short(hashes[own]), np.frombuffer(wanted, dtype=np.uint32))
                    repeat = None  # the open run of surroundings that an earlier document here has
                    for p, value in zip(at[own][shared].tolist(), hashes[own][shared].tolist()):
                        left = min(p, SIDE)
                        around = bytes([left]) + text[p - left:p + ANCHOR + SIDE]
                        if seen.setdefault(around, doc) >= doc:
                            out.append(((value >> 20) % parts, doc, p - left, around))
                        elif len(around) > LENGTH:
                            if repeat and p - left <= repeat[1]:
                                repeat[1] = p - left + len(around) - 1
                            else:
                                repeat = [p - left, p - left + len(around) - 1]
                                runs.append((doc, repeat))
                out += [(-1 - doc % parts, doc, start, (end - start).to_bytes(8, "big")) for doc, (start, end) in runs]
                out.sort(key=lambda one: one[0])
                rows = [(part, *_wrapped([one[1:] for one in group], packer)) for part, group in groupby(out, key=lambda one: one[0])]
                columns = zip(*rows) if rows else [[]] * 3
                yield pa.RecordBatch.from_arrays([pa.array(list(c), kind) for c, kind in zip(columns, (pa.int32(), pa.binary(), pa.binary()))], ["part", "places", "around"])
    return surroundings


def _pair_order(high: np.ndarray, low: np.ndarray, count: int) -> np.ndarray:
    """Order of the pairs ``high, low``, whose numbers are all below ``count``."""
    bits = count.bit_length()
    if 3 * bits > 63:
        return np.lexsort((low, high))
    # Pairs that carry their own place are sorted as plain numbers, many times faster.
    pairs = (high << 2 * bits) | (low << bits) | np.arange(len(high))
    pairs.sort()
    return pairs & ((1 << bits) - 1)


def string_classes(text: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Equal numbers for positions of ``text`` at which equal strings of ``length`` bytes
    start, by bucket-pointer refinement. ``text`` must be shorter than 4 GB.

    A bucket's number is the place of its first suffix in sorted order. Buckets with one
    suffix are final and take no part in later sorting.
    """
    count = len(text) - 3
    first = np.zeros(count, dtype=np.uint64)
    for k in range(4):
        first = (first << np.uint64(8)) | text[k:k + count]
    first = (first << np.uint64(32)) | np.arange(count, dtype=np.uint64)
    first.sort()
    open_at = (first & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.ones(count, dtype=bool)
    new[1:] = np.diff(first >> np.uint64(32)) != 0
    bucket = np.empty(count, dtype=np.int64)
    bucket[open_at] = np.maximum.accumulate(np.where(new, np.arange(count), 0))
    open_at = open_at[~(new & np.append(new[1:], True))]
    depth = 4
    while depth < length:
        step = min(depth, length - depth)
        valid = len(bucket) - step
        open_at = open_at[open_at < valid]
        # Sort each open bucket on the identifiers ``step`` bytes later.
        own, later = bucket[open_at], bucket[open_at + step]
        order = _pair_order(own, later, count)
        open_at, own, later = open_at[order], own[order], later[order]
        place = np.arange(len(own))
        other = np.ones(len(own), dtype=bool)
        other[1:] = own[1:] != own[:-1]
        new = other.copy()
        new[1:] |= later[1:] != later[:-1]
        bucket = bucket[:valid]
        bucket[open_at] = own + np.maximum.accumulate(np.where(new, place, 0)) - np.maximum.accumulate(np.where(other, place, 0))
        open_at = open_at[~(new & np.append(new[1:], True))]
        depth += step
    return bucket


def _covered(parts: int):
    """Spans of each document that an earlier document holds too, packed by document."""
    def covered(table: pa.Table) -> pa.Table:
        docs, starts, around = _unwrapped(table)
        if table.column("part")[0].as_py() < 0:
            spans = [(start, start + int.from_bytes(length, "big")) for start, length in zip(starts, around)]
        else:
            first: dict[bytes, int] = {}
            for doc, text in zip(docs, around):
                first[text] = min(doc, first.get(text, doc))
            rivals: dict[bytes, list[tuple[int, bytes]]] = {}
            for text, doc in first.items():
                rivals.setdefault(text[1 + text[0]:1 + text[0] + ANCHOR], []).append((doc, text))
            partly: dict[bytes, list[tuple[int, int]]] = {}
            for portion in in_portions([group for group in rivals.values() if len(group) > 1], lambda group: len(group) * (LENGTH + SIDE), SORTED_BYTES):
                partly |= _first_holders([one for group in portion for one in group])
            owners, spans = [], []
            for doc, start, text in zip(docs, starts, around):
                own = partly.get(text, ()) if first[text] == doc else [(0, len(text) - 1)] if len(text) > LENGTH else ()
                owners += [doc] * len(own)
                spans += [(start + low, start + high) for low, high in own]
            docs = owners
        docs = np.array(docs, dtype=np.int64)
        return _packed(docs % parts, docs, np.array(spans, dtype=np.int64).reshape(-1, 2))
    return covered


def _first_holders(texts: list[tuple[int, bytes]]) -> dict[bytes, list[tuple[int, int]]]:
    """For surroundings given with their smallest document: the spans that an even
    smaller document holds."""
    lengths = np.array([len(text) - 1 for _, text in texts])
    joined = np.frombuffer(b"".join(text[1:] for _, text in texts) + bytes(LENGTH), dtype=np.uint8)
    starts = np.cumsum(lengths) - lengths
    classes = string_classes(joined)
    windows = np.maximum(lengths - LENGTH + 1, 0)
    owner = np.repeat(np.arange(len(texts)), windows)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    kind = classes[starts[owner] + offset]
    docs = np.array([doc for doc, _ in texts], dtype=np.int64)[owner]
    least = np.full(int(classes.max()) + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, kind, docs)
    found: dict[bytes, list[tuple[int, int]]] = {}
    for k in np.flatnonzero(least[kind] < docs).tolist():
        found.setdefault(texts[owner[k]][1], []).append((int(offset[k]), int(offset[k]) + LENGTH))
    return found


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for doc, text, spans in zip(*(batch.column(k).to_pylist() for k in range(3))):
            if spans is None:  # not compared: too short, without an id, or a copy
                is_copy = doc is not None and len(text) >= LENGTH
                spans = np.array([0, len(text)] if is_copy else [], dtype=np.int64).tobytes()
            pairs = np.frombuffer(spans, dtype=np.int64).reshape(-1, 2)
            pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
            reach = np.maximum.accumulate(pairs[:, 1])
            cuts = np.flatnonzero(pairs[1:, 0] > reach[:-1]) + 1
            runs = list(zip(pairs[np.concatenate(([0], cuts)), 0].tolist(), reach[np.concatenate((cuts - 1, [-1]))].tolist())) if len(pairs) else []
            kept, at = [], 0
            for start, end in runs:
                kept.append(text[at:start])
                at = end
            left = b"".join([*kept, text[at:]])
            out.append((doc, len(text), len(text) - len(left), len(runs), hashlib.sha256(left).hexdigest(), left))
        columns = zip(*out) if out else [[]] * 6
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(list(c), kind) for c, kind in zip(columns, kinds)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeats(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept`` for each row.

    ``kept`` is the text, as UTF-8 bytes, without the removed runs. Strings are compared
    in the input, not in what is left, and never across documents. Null texts count as
    empty. Rows with a null id keep their text and take nothing from others; rows that
    repeat an id must repeat its text.
    """
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    spark = docs.sparkSession
    total = source.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // PART_BYTES + 1)
    compared = source.where(F.length("text") >= LENGTH).where("doc_id is not null")
    text_key = F.xxhash64("text").alias("text_key")
    firsts = stored(compared.groupBy(text_key, F.sha2("text", 256)).agg(F.min("doc_id").alias("doc_id")).select("text_key", "doc_id"), "first-copies")
    offered = compared.select(text_key, "text").mapInArrow(_offer(parts), PACKED)
    shared = stored(offered.groupBy("part").applyInArrow(_shared(parts), PACKED), "shared-anchors")
    wanted = shared.groupBy("part").applyInArrow(_gather(np.uint32, 1, "text_key"), "text_key long, found binary")
    wanted = wanted.join(firsts, "text_key").select("doc_id", "found")
    around = compared.join(wanted, "doc_id").select("doc_id", "text", "found").mapInArrow(
        _surroundings(parts), "part int, places binary, around binary"
    )
    spans = stored(around.groupBy("part").applyInArrow(_covered(parts), PACKED), "repeated-spans")
    spans = spans.groupBy("part").applyInArrow(_gather(np.int64, 2), "doc_id long, found binary")
    spans = firsts.select("doc_id").distinct().join(spans, "doc_id", "left").select("doc_id", F.coalesce("found", F.lit(bytearray())).alias("found"))
    return source.join(spans, "doc_id", "left").select("doc_id", "text", "found").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )
