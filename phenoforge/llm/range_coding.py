"""Static range asymmetric numeral coding of token ids, in blocks that decode independently.

A segment is one array of ids with one shared frequency table. It is cut into blocks of
``BLOCK_IDS`` ids; every block has its own coder state, so the coder advances all blocks of a segment
together, one id of each per step. The header keeps a checkpoint of every block (where its words
start, and the state to start from) and a checksum of its ids: any block can be decoded alone.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"TOKR"
BLOCK_IDS = 1024
LOW = np.uint64(1 << 31)  # states stay in [2^31, 2^63) and move 32 bits at a time
WORD = np.uint64(32)
HEADER = "<4sBIIII"  # magic, bits, ids, blocks, symbols, words


def frequencies(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Distinct ids, their frequencies scaled to a power of two (each at least 1), and that power."""
    symbols, counts = np.unique(ids, return_counts=True)
    bits = max(12, int(len(symbols)).bit_length() + 4)
    total = 1 << bits
    scaled = np.maximum(1, counts * total // max(1, len(ids)))
    order = np.argsort(-scaled, kind="stable")
    gap = total - int(scaled.sum())
    if gap > 0:
        scaled[order[0]] += gap
    while gap < 0:  # rare ids were rounded up: take it back from the frequent ones
        room = scaled[order] - 1
        give = np.minimum(room, np.maximum(1, room * -gap // max(1, int(room.sum()))))
        give = np.where(np.cumsum(give) <= -gap, give, np.maximum(0, -gap - (np.cumsum(give) - give)))
        scaled[order] -= give
        gap += int(give.sum())
    return symbols.astype(np.uint32), scaled.astype(np.uint32), bits


def encode_segment(ids: np.ndarray) -> bytes:
    """One segment: header, frequency table, block checkpoints and checksums, code words."""
    ids = np.ascontiguousarray(ids, dtype="<u4")
    n, blocks = len(ids), -(-len(ids) // BLOCK_IDS)
    if not n:
        return struct.pack(HEADER, MAGIC, 0, 0, 0, 0, 0)
    symbols, freq, bits = frequencies(ids)
    starts = (np.cumsum(freq) - freq).astype(np.uint64)
    freq64 = freq.astype(np.uint64)
    places = np.zeros(blocks * BLOCK_IDS, dtype=np.int64)
    places[:n] = np.searchsorted(symbols, ids)
    by_step = np.ascontiguousarray(places.reshape(blocks, BLOCK_IDS).T)
    tail = n - (blocks - 1) * BLOCK_IDS
    state = np.full(blocks, LOW, dtype=np.uint64)
    words = np.zeros((BLOCK_IDS, blocks), dtype=np.uint32)
    wrote = np.zeros((BLOCK_IDS, blocks), dtype=bool)
    shift, high = np.uint64(bits), np.uint64(63 - bits)
    for step in range(BLOCK_IDS - 1, -1, -1):
        live = blocks if step < tail else blocks - 1  # the last block may be shorter
        if not live:
            continue
        x, place = state[:live], by_step[step, :live]
        f = freq64[place]
        full = x >= (f << high)
        words[step, :live] = x
        wrote[step, :live] = full
        x = np.where(full, x >> WORD, x)
        q = x // f
        state[:live] = (q << shift) + (x - q * f) + starts[place]
    counts = wrote.sum(axis=0).astype("<u4")
    stream = words.T[wrote.T].astype("<u4")
    sums = [zlib.crc32(ids[i : i + BLOCK_IDS]) for i in range(0, n, BLOCK_IDS)]
    return b"".join((
        struct.pack(HEADER, MAGIC, bits, n, blocks, len(symbols), len(stream)),
        symbols.astype("<u4").tobytes(), freq.astype("<u4").tobytes(),
        state.astype("<u8").tobytes(), counts.tobytes(), np.array(sums, dtype="<u4").tobytes(),
        stream.tobytes(),
    ))


def decode_segment(data: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids of blocks ``first`` to ``last`` (exclusive; all by default), checked block by block."""
    magic, bits, n, blocks, n_symbols, n_words = struct.unpack_from(HEADER, data)
    if magic != MAGIC:
        raise ValueError("not a token segment")
    if not n:
        return np.zeros(0, dtype="<u4")
    at = struct.calcsize(HEADER)

    def take(kind: str, count: int) -> np.ndarray:
        nonlocal at
        part = np.frombuffer(data, kind, count, at)
        at += part.nbytes
        return part

    symbols, freq = take("<u4", n_symbols), take("<u4", n_symbols)
    state, counts, sums = take("<u8", blocks), take("<u4", blocks), take("<u4", blocks)
    stream = np.append(take("<u4", n_words), np.uint32(0)).astype(np.uint64)
    last = blocks if last is None else min(last, blocks)
    pointer = (np.cumsum(counts, dtype=np.int64) - counts)[first:last]
    x = state[first:last].astype(np.uint64)
    starts = (np.cumsum(freq) - freq).astype(np.uint64)
    freq64 = freq.astype(np.uint64)
    owner = np.repeat(np.arange(n_symbols, dtype=np.uint32), freq)
    tail = n - (blocks - 1) * BLOCK_IDS if last == blocks else BLOCK_IDS
    out = np.zeros((BLOCK_IDS, last - first), dtype="<u4")
    mask, shift = np.uint64((1 << bits) - 1), np.uint64(bits)
    for step in range(BLOCK_IDS):
        live = last - first if step < tail else last - first - 1
        if live <= 0:
            break
        now = x[:live]
        slot = now & mask
        place = owner[slot]
        out[step, :live] = place
        now = freq64[place] * (now >> shift) + slot - starts[place]
        more = now < LOW
        x[:live] = np.where(more, (now << WORD) | stream[pointer[:live]], now)
        pointer[:live] += more
    ids = np.ascontiguousarray(symbols[out.T].reshape(-1)[: (last - first - 1) * BLOCK_IDS + tail])
    for k in range(last - first):
        if zlib.crc32(ids[k * BLOCK_IDS : (k + 1) * BLOCK_IDS]) != sums[first + k]:
            raise ValueError(f"block {first + k} is damaged")
    return ids
