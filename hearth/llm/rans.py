"""Entropy coding of token ids with range asymmetric numeral systems.

All blocks share one static frequency table.  A block's ids are dealt out in
turn to ``LANES`` coder states, whose output words are interleaved, so that
numpy codes one id of every lane at a time.  Checkpoints note the states and the
place in the output at regular rows; decoding can start at any of them.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

LANES = 2048
#: Rows of ``LANES`` ids between two checkpoints.
CHECKPOINT_ROWS = 256
LEAST_BITS = 20
LOWEST = np.uint64(1 << 31)
WORD = np.uint64(32)
HEADER = "<4sIIII"
MAGIC = b"RANS"


class Frequencies:
    """A table of ids and their share of ``2 ** bits`` slots; every id has one at least."""

    def __init__(self, ids: np.ndarray, slots: np.ndarray):
        self.ids = np.asarray(ids, np.uint32)
        self.slots = np.asarray(slots, np.uint64)
        self.bits = int(self.slots.sum()).bit_length() - 1 if len(ids) else 0
        self.starts = np.cumsum(self.slots) - self.slots
        self.places = np.zeros(int(self.ids.max()) + 1 if len(ids) else 0, np.int64)
        self.places[self.ids] = np.arange(len(ids))
        self._symbols: np.ndarray | None = None

    @classmethod
    def from_counts(cls, ids: np.ndarray, counts: np.ndarray) -> Frequencies:
        order = np.argsort(ids)
        ids, counts = np.asarray(ids)[order], np.asarray(counts, np.float64)[order]
        if not len(ids):
            return cls(ids, counts)
        total = 1 << max(LEAST_BITS, len(ids).bit_length() + 2)
        slots = 1 + np.floor(counts / counts.sum() * (total - len(ids))).astype(np.int64)
        slots[np.argmax(slots)] += total - slots.sum()
        return cls(ids, slots)

    def to_bytes(self) -> bytes:
        return struct.pack("<I", len(self.ids)) + self.ids.tobytes() + self.slots.astype(
            np.uint32).tobytes()

    @classmethod
    def from_bytes(cls, content: bytes) -> Frequencies:
        n = struct.unpack_from("<I", content)[0]
        return cls(np.frombuffer(content, np.uint32, n, 4),
                   np.frombuffer(content, np.uint32, n, 4 + 4 * n))

    @property
    def symbols(self) -> np.ndarray:
        """The place in the table that each slot belongs to."""
        if self._symbols is None:
            self._symbols = np.repeat(np.arange(len(self.ids), dtype=np.uint32),
                                      self.slots.astype(np.int64))
        return self._symbols


def encode(ids: np.ndarray, table: Frequencies) -> bytes:
    """A block with ``ids``, all of which must be in ``table``."""
    places = table.places[ids]
    slots, starts = table.slots[places], table.starts[places]
    bits, limit = np.uint64(table.bits), np.uint64(63 - table.bits)
    states = np.full(LANES, LOWEST)
    rows = -(-len(ids) // LANES)
    words, marks = [], []
    for row in range(rows - 1, -1, -1):
        part = slice(row * LANES, (row + 1) * LANES)
        n, first = slots[part], starts[part]
        x = states[:len(n)]
        full = x >= n << limit
        words.append(x[full].astype(np.uint32))
        x[full] >>= WORD
        whole, rest = np.divmod(x, n)
        x[:] = (whole << bits) + rest + first
        if row % CHECKPOINT_ROWS == 0:
            marks.append((len(words), states.copy()))
    lengths = np.cumsum([len(x) for x in words[::-1]]) if words else np.zeros(0, np.int64)
    offsets = [int(lengths[rows - n - 1]) if n < rows else 0 for n, _ in marks[::-1]]
    content = b"".join([np.array(offsets, np.uint32).tobytes(),
                        *[x.tobytes() for _, x in marks[::-1]], *[x.tobytes() for x in words[::-1]]])
    check = zlib.crc32(np.asarray(ids, np.uint32).tobytes())
    return struct.pack(HEADER, MAGIC, len(ids), len(marks), len(content), check) + content


def decode(block: bytes, table: Frequencies, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids of a block, or those between two of its checkpoints.

    Raises ValueError if the block is damaged; the checksum covers all its ids.
    """
    if len(block) < struct.calcsize(HEADER):
        raise ValueError("not a whole block")
    magic, n, marks, size, check = struct.unpack_from(HEADER, block)
    if magic != MAGIC or len(block) != struct.calcsize(HEADER) + size:
        raise ValueError("not a whole block")
    last = marks if last is None else min(last, marks)
    if first >= last:
        return np.zeros(0, np.uint32)
    at = struct.calcsize(HEADER)
    offsets = np.frombuffer(block, np.uint32, marks, at)
    states = np.frombuffer(block, np.uint64, LANES, at + 4 * marks + 8 * LANES * first).copy()
    words = np.frombuffer(block, np.uint32, offset=at + (4 + 8 * LANES) * marks).astype(np.uint64)
    bits, mask = np.uint64(table.bits), np.uint64((1 << table.bits) - 1)
    place, begin = int(offsets[first]), first * CHECKPOINT_ROWS * LANES
    end = min(n, last * CHECKPOINT_ROWS * LANES)
    found = np.empty(end - begin, np.uint32)
    for row in range(begin, end, LANES):
        x = states[:min(LANES, end - row)]
        slot = x & mask
        symbol = table.symbols[slot]
        found[row - begin:row - begin + len(x)] = symbol
        x[:] = table.slots[symbol] * (x >> bits) + slot - table.starts[symbol]
        low = np.flatnonzero(x < LOWEST)
        more = words[place:place + len(low)]
        if len(more) < len(low):
            raise ValueError("the block ends too early")
        x[low] = x[low] << WORD | more
        place += len(low)
    ids = table.ids[found]
    if end - begin == n and zlib.crc32(ids.tobytes()) != check:
        raise ValueError("the checksum doesn't match")
    return ids
