"""Packing tokenised documents into training sequences of a fixed length.

Only the histogram of piece lengths decides the packing, and it has at most one entry per possible
length, however many documents there are. ``plan_sequences`` enumerates the patterns of up to three
lengths that fill a sequence, fits how often to use each by non-negative least squares, rounds, and
packs what is left into the free places and new sequences by best fit. Every piece then finds its
place from its rank among the pieces of its length.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phenoforge.llm.tables import map_texts, staged, with_computed
from phenoforge.llm.word_tokens import word_tokenizer

LEVELS = 192  # steps in which the fit sees lengths
PIECES = "doc_id long, piece int, start long, length long, ids binary, shard int, nth long"
PLACED = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Minimise |a x - b| over x >= 0 with an active set of columns, so that few entries are not 0.

    ``b`` holds counts, and the result gets rounded: it ends where no column gains half a count.
    """
    x = np.zeros(a.shape[1])
    products = a.T @ a
    aims = a.T @ b
    used = np.zeros(a.shape[1], dtype=bool)
    for _ in range(3 * a.shape[0]):
        gain = np.where(used, 0, aims - products[:, used] @ x[used])
        best = int(gain.argmax())
        if gain[best] < 0.5:
            break
        used[best] = True
        while True:
            goal = np.zeros_like(x)
            columns = np.flatnonzero(used)
            square = products[np.ix_(columns, columns)] + 1e-9 * np.eye(len(columns))
            goal[columns] = np.linalg.solve(square, aims[columns])
            below = used & (goal <= 1e-9)
            if not below.any():
                break
            step = float(np.min(x[below] / np.maximum(x[below] - goal[below], 1e-12)))
            x += step * (goal - x)
            used &= x > 1e-9
            x[~used] = 0
            if not used.any():
                goal = np.zeros_like(x)
                break
        x = goal
    return x


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """How many sequences to fill with which lengths: ``(sequences, lengths)``, covering every piece."""
    step = -(-capacity // LEVELS)
    levels = capacity // step
    left = {n: deque() for n in range(1, levels + 1)}  # by level, rounded up: a filled pattern fits
    for length in sorted(histogram, reverse=True):
        if length <= levels * step:
            left[-(-length // step)].append([length, histogram[length]])
    patterns = [
        tuple(n for n in (levels - b - c, b, c) if n)
        for b in range(levels // 2 + 1)
        for c in range(min(b, levels - b) + 1)
        if levels - b - c >= b
    ]
    matrix = np.zeros((levels, len(patterns)))
    for k, pattern in enumerate(patterns):
        for n in pattern:
            matrix[n - 1, k] += 1
    wanted = np.array([sum(count for _, count in left[n]) for n in range(1, levels + 1)], dtype=float)
    repeats = np.floor(non_negative_least_squares(matrix, wanted) + 0.5).astype(int)

    open_ = defaultdict(list)  # free ids -> [sequences, lengths]
    for k in np.argsort(-repeats, kind="stable"):
        todo = int(repeats[k])
        while todo > 0 and all(left[n] for n in patterns[k]):
            runs = [left[n][0] for n in patterns[k]]
            shared = [sum(run is other for other in runs) for run in runs]
            many = min([todo, *(run[1] // times for run, times in zip(runs, shared))])
            if not many:  # one piece of this length is left, and the pattern wants two: leave it
                if sum(count for _, count in left[patterns[k][shared.index(max(shared))]]) < max(shared):
                    break
                level = left[patterns[k][shared.index(max(shared))]]
                level.rotate(-1)
                if level[0][1] < max(shared):
                    break
                continue
            lengths = tuple(run[0] for run in runs)
            for run in runs:
                run[1] -= many
            for n in patterns[k]:
                while left[n] and not left[n][0][1]:
                    left[n].popleft()
            open_[capacity - sum(lengths)].append([many, lengths])
            todo -= many

    rest = defaultdict(int)
    for runs in left.values():
        for length, count in runs:
            rest[length] += count
    for length, count in histogram.items():
        if length > levels * step:
            rest[length] += count
    for length in sorted(rest, reverse=True):
        count = rest[length]
        while count:
            free = next((n for n in range(length, capacity) if open_.get(n)), None)
            if free is None:
                each = min(count, capacity // length)
                many = count // each
                open_[capacity - each * length].append([many, (length,) * each])
                count -= many * each
                continue
            group = open_[free][-1]
            many = min(count, group[0])
            group[0] -= many
            if not group[0]:
                open_[free].pop()
            open_[free - length].append([many, (*group[1], length)])
            count -= many
    return [(many, lengths) for groups in open_.values() for many, lengths in groups]


def places(plan: list[tuple[int, tuple[int, ...]]]) -> dict[str, np.ndarray]:
    """The plan by length: from which rank on pieces go to which sequences, and where in them."""
    taken: dict[int, int] = defaultdict(int)
    rows, base = [], 0
    for many, lengths in plan:
        offset = 0
        for length in lengths:
            rows.append((length, taken[length], base, offset))
            taken[length] += many
            offset += length
        base += many
    rows.sort()
    length, rank, sequence, offset = np.array(rows, dtype=np.int64).reshape(-1, 4).T
    return {"key": (length << 48) + rank, "rank": rank, "sequence": sequence, "offset": offset}


def token_pieces(documents: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Each document's ids, closed by ``end_id``, cut only where they exceed ``capacity``."""
    end = np.array([end_id], dtype="<u4").tobytes()

    def pieces(rows: Iterable[tuple]) -> Iterator[tuple]:
        words, shard = word_tokenizer(tokenizer), TaskContext.get().partitionId()
        seen: dict[int, int] = defaultdict(int)
        for doc_id, text in rows:
            ids = words.encode(text) + end
            for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                part = ids[at : at + 4 * capacity]
                length = len(part) // 4
                yield doc_id, piece, at // 4, length, part, shard, seen[length]
                seen[length] += 1

    return map_texts(documents, pieces, PIECES)


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = 2048) -> DataFrame:
    """Place every piece of every document in a sequence of at most ``capacity`` ids.

    Returns a row per piece: ``doc_id``, ``piece``, ``start`` (ids of its document before it),
    ``length``, ``ids`` (unsigned 32-bit little-endian), ``sequence_id`` and ``offset``, the place of its first
    id in the sequence. ``join_sequences`` makes the sequences of them. A null text counts as empty and so is one
    ``end_id``. Repeated ``doc_id`` values are packed as documents of their own. No rows in, no rows out.
    """
    pieces = staged(token_pieces(documents, tokenizer, end_id, capacity), "token-pieces")
    counts = staged(pieces.groupBy("shard", "length").agg(F.count("*").alias("n")), "piece-counts")
    # At most `capacity` rows: a sum for each possible length.
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    if not histogram:
        return pieces.sparkSession.createDataFrame([], PLACED)
    table = pieces.sparkSession.sparkContext.broadcast(places(plan_sequences(histogram, capacity)))
    earlier = Window.partitionBy("length").orderBy("shard")
    offsets = counts.select("shard", "length", (F.sum("n").over(earlier) - F.col("n")).alias("before"))
    ranked = pieces.join(offsets, ["shard", "length"]).withColumn("rank", F.col("before") + F.col("nth"))

    def place(batch: pa.RecordBatch) -> list[np.ndarray]:
        slots, rank = table.value, batch.column("rank").to_numpy()
        slot = np.searchsorted(slots["key"], (batch.column("length").to_numpy() << 48) + rank, side="right") - 1
        return [slots["sequence"][slot] + rank - slots["rank"][slot], slots["offset"][slot]]

    columns = ("doc_id", "piece", "start", "length", "ids", "rank")
    return with_computed(ranked.select(*columns), place, "sequence_id long, offset long").drop("rank")


def join_sequences(placed: DataFrame) -> DataFrame:
    """The packed sequences, one row each: ``sequence_id``, ``ids``, and ``pieces`` in their order.

    ``pieces`` says which ids are whose: ``offset``, ``length``, ``doc_id``, ``piece`` and ``start``.
    """
    whole = F.sort_array(F.collect_list(F.struct("offset", "length", "doc_id", "piece", "start", "ids")))
    sequences = placed.groupBy("sequence_id").agg(whole.alias("parts"))
    ids = F.unhex(F.array_join(F.transform("parts", lambda part: F.hex(part["ids"])), ""))
    return sequences.select("sequence_id", ids.alias("ids"), F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces"))
