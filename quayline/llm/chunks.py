"""Encode texts piece by piece, remembering the pieces seen before.

Tokenizers never join characters across white space, so a text's token ids are those of
its pieces in order. Natural text repeats its pieces, and looking up a known piece is far
cheaper than encoding it again. Pieces are known by a 64-bit hash: at a million known
pieces, one new piece in 2 * 10**13 would be taken for another.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable
from itertools import chain

import numpy as np

from quayline.llm.words import BASE, BASE_INVERSE, BLOCK_BYTES, BYTE_VALUES, IS_SPACE, mix, powers

# Memory for known pieces in one worker; beyond that it starts afresh.
MEMORY_BYTES = 48 << 20
LAST_HASH = np.uint64(2**64 - 1)

# The kind of vocabulary whose words can be parted from the punctuation behind them: lower
# case, white space dropped, and letters, single digits and other characters kept apart.
APART = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
APART_NORMALIZERS = {"NFC", "Replace", "Lowercase"}

IS_PLAIN = np.zeros(256, dtype=bool)
IS_PLAIN[[*b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = True
ENDS_WORD = np.zeros(256, dtype=bool)
ENDS_WORD[[*b".,;:!?*#$%&"]] = True
# Two-byte letters from À to ÿ start with this byte; × and ÷ among them are no letters.
LATIN, NO_LETTERS = 0xC3, (0x97, 0xB7)

Split = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def flattened(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of ``lists`` in one array, and the length of each list."""
    lengths = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.uint32, int(lengths.sum())), lengths


def gathered(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs of ``flat`` with these starts and lengths, one behind the other."""
    behind = np.cumsum(lengths)
    return flat[np.arange(int(lengths.sum())) + np.repeat(starts - behind + lengths, lengths)]


def piece_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every piece, from running sums over blocks of the data."""
    hashes = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        low = int(starts[first])
        last = int(np.searchsorted(ends, low + BLOCK_BYTES, "right"))
        if last <= first:  # a piece longer than a block
            digest = hashlib.blake2b(data[low:int(ends[first])].tobytes(), digest_size=8).digest()
            hashes[first] = int.from_bytes(digest, "little")
            first += 1
            continue
        block = data[low:int(ends[last - 1])]
        sums = np.zeros(len(block) + 1, dtype=np.uint64)
        np.cumsum(BYTE_VALUES[block] * powers(BASE, len(block)), out=sums[1:])
        a, b = starts[first:last] - low, ends[first:last] - low
        hashes[first:last] = mix((sums[b] - sums[a]) * powers(BASE_INVERSE, len(block) + 1)[a] + (b - a).astype(np.uint64))
        first = last
    return hashes


def whole_texts(data: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every text that isn't empty as one piece."""
    ends = np.append(text_starts[1:] - 1, len(data))
    filled = ends > text_starts
    return text_starts[filled], ends[filled]


def words(data: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs without white space; a plain word and the punctuation that ends it are two pieces."""
    space = np.concatenate(([True], IS_SPACE[data], [True]))
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return starts, ends
    plain = IS_PLAIN[data] | (data == LATIN)
    after = np.flatnonzero(data[:-1] == LATIN) + 1
    plain[after] = ~np.isin(data[after], NO_LETTERS)
    others = np.concatenate(([0], np.cumsum(~plain)))
    other_ends = np.where(ENDS_WORD[data], 0, np.arange(1, len(data) + 1))
    core = np.maximum(np.maximum.accumulate(other_ends)[ends - 1], starts)
    parted = (core > starts) & (core < ends) & (others[core] == others[starts])
    # A stable sort merges two ascending runs in one pass.
    return tuple(np.sort(np.concatenate((edge, core[parted])), kind="stable") for edge in (starts, ends))


def split_for(vocabulary_json: str) -> Split:
    """How to part texts for a vocabulary in tokenizers' JSON format."""
    settings = json.loads(vocabulary_json)
    normalizer, before = settings.get("normalizer") or {}, settings.get("pre_tokenizer") or {}
    kinds = {step["type"] for step in normalizer.get("normalizers", [normalizer]) if step}
    patterns = [step.get("pattern", {}).get("Regex") for step in before.get("pretokenizers", [before]) if step.get("type") == "Split"]
    return words if patterns == [APART] and kinds <= APART_NORMALIZERS else whole_texts


class PieceMemory:
    """Token ids by piece, kept flat so that whole texts are assembled by numpy.

    ``encode`` gives the ids of new pieces in one array, and how many each piece has;
    ``split`` finds the pieces of texts that stand in one array, a line end between them.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], split: Split):
        self.encode, self.split = encode, split
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.full(1, LAST_HASH)  # ascending; the last one only ends every search
        self.starts, self.lengths, self.flat = np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.uint32)
        self._index()

    def _index(self) -> None:
        """Note where the hashes of each range begin, with about one hash in a range."""
        bits = len(self.hashes).bit_length()
        self.shift = np.uint64(64 - bits)
        counts = np.bincount((self.hashes >> self.shift).astype(np.int64), minlength=1 << bits)
        self.firsts = (np.cumsum(counts) - counts).astype(np.int32)

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each hash stands among the known ones, and whether it is there.

        A search begins in the hash's own range, so that it takes a step or two however
        many pieces are known.
        """
        at = self.firsts[hashes >> self.shift]
        behind = np.flatnonzero(self.hashes[at] < hashes)
        while len(behind):
            at[behind] += 1
            behind = behind[self.hashes[at[behind]] < hashes[behind]]
        return at, (self.hashes[at] == hashes) & (at < len(self.starts))

    def _learn(self, data: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        hashes, first = np.unique(hashes, return_index=True)
        ids, lengths = self.encode([data[a:b].tobytes().decode() for a, b in zip(starts[first].tolist(), ends[first].tolist())])
        own = len(self.flat) + np.cumsum(lengths) - lengths
        at, _ = self._places(hashes)
        self.hashes, self.starts, self.lengths = (
            np.insert(old, at, new) for old, new in ((self.hashes, hashes), (self.starts, own), (self.lengths, lengths)))
        self.flat = np.concatenate((self.flat, ids.astype(np.uint32)))
        self._index()

    def ids(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Token ids of each text, and how many of them each of its pieces has."""
        encoded = [text.encode() for text in texts]
        data = np.frombuffer(b"\n".join(encoded), np.uint8)
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        text_starts = np.cumsum(sizes + 1) - sizes - 1
        starts, ends = self.split(data, text_starts)
        hashes = piece_hashes(data, starts, ends)
        at, known = self._places(hashes)
        if not known.all():
            if sum(kept.nbytes for kept in (self.hashes, self.firsts, self.starts, self.lengths, self.flat)) > MEMORY_BYTES:
                self._forget()
                known[:] = False
            new = ~known
            self._learn(data, hashes[new], starts[new], ends[new])
            at, _ = self._places(hashes)
        lengths = self.lengths[at]
        found = gathered(self.flat, self.starts[at], lengths)
        pieces = np.searchsorted(starts, text_starts[1:])
        return list(zip(np.split(found, np.concatenate(([0], np.cumsum(lengths)))[pieces]), np.split(lengths, pieces)))
