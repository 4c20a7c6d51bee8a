"""Aligning the tokens of two tokenizers, and counting in how many documents each pair of tokens meets.

Both tokenizers cut the same bytes. Where a token of each ends, a group of tokens closes; inside a group, two
tokens are linked if their bytes overlap. The texts are encoded once, and their ids are read twice:

1. Every task aligns its documents and writes the distinct pairs it met with their number of documents. A
   minimal perfect hash numbers the pairs, every task adds its counts into a dense vector at these numbers,
   and the vectors are summed as a tree.
2. Every document is aligned again and its links are looked up in the summed vector.

The pairs of two vocabularies can be many, so they are handled in ranges of first tokens that hold at most
``PAIRS_AT_ONCE`` pairs: nothing larger is sent to the driver or to a task.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phenoforge.llm.pair_index import PairIndex
from phenoforge.llm.tables import kept_in_process, map_texts, staged
from phenoforge.llm.word_tokens import byte_letters

PAIRS_AT_ONCE = 2_000_000
DOCUMENTS_AT_ONCE = 64
# A pair of tokens as one number: the first token above these bits, the second in them.
TOKEN_BITS = 20
TOTALS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
# How byte-level BPE divides a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The fast encoder of that pattern cannot look ahead from the end of a longer run.
LONG_SPACE = re.compile(r"\s{1000}")


@dataclass
class Alignment:
    """The linked tokens of several texts, one after the other.

    ``pairs`` are the links of all texts; those of text ``k`` are ``link_ends[k]`` to ``link_ends[k + 1]``.
    ``closes`` tells which links end a group. ``a``, ``b`` and their ends are the tokens themselves.
    """

    a: np.ndarray
    b: np.ndarray
    a_ends: np.ndarray
    b_ends: np.ndarray
    pairs: np.ndarray
    closes: np.ndarray
    link_ends: np.ndarray


def totals_between(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between each two neighbouring ``ends``."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[ends])


class TokenAligner:
    """Both tokenizers and the sizes of their tokens in bytes."""

    def __init__(self, first: str, second: bytes) -> None:
        import tiktoken
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.slow_a = Tokenizer.from_str(first)
        self.slow_a.encode_special_tokens = True  # their strings in a text are ordinary text
        byte_of = {letter: byte for byte, letter in byte_letters().items()}
        vocabulary = self.slow_a.get_vocab(with_added_tokens=False)
        ranks = {bytes(map(byte_of.__getitem__, token)): k for token, k in vocabulary.items() if byte_of.keys() >= set(token)}
        self.a = tiktoken.Encoding("first", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.a_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, k in ranks.items():
            self.a_sizes[k] = len(token)
        self.b = SentencePieceProcessor(model_proto=second)
        pieces = [(self.b.is_byte(k), self.b.id_to_piece(k)) for k in range(self.b.vocab_size())]
        self.b_bytes = [bytes([int(p[1:-1], 16)]) if is_byte else p.replace("▁", " ").encode() for is_byte, p in pieces]
        self.b_sizes = np.array([len(p) for p in self.b_bytes])
        longest = max(len(self.a_sizes), len(self.b_sizes))
        if longest > 1 << TOKEN_BITS:
            raise ValueError(f"vocabularies of more than {1 << TOKEN_BITS} tokens are not supported")
        self.id_type = np.min_scalar_type(longest)
        # How groups are written: a token is followed by a comma, or by what ends its side of the group.
        self.names = [f"{k}{end}" for end in ",|" for k in range(len(self.a_sizes))] + [f"{k}{end}" for end in ",;" for k in range(len(self.b_sizes))]

    def encode(self, text: str | None) -> tuple[bytes, bytes]:
        """The packed ids of a text behind a space; empty if it is null, empty or not spelled by both."""
        if not text:
            return b"", b""
        b = self.b.encode(text, num_threads=1)  # puts the space there itself
        whole = " " + text
        if b"".join(map(self.b_bytes.__getitem__, b)) != whole.encode():
            return b"", b""
        a = self.slow_a.encode(whole, add_special_tokens=False).ids if LONG_SPACE.search(text) else self.a.encode_ordinary(whole)
        return np.array(a, self.id_type).tobytes(), np.array(b, self.id_type).tobytes()

    def align(self, encoded: Iterable[tuple[bytes, bytes]]) -> Alignment:
        """Mark the byte where each token ends: every mark closes the link of the two tokens that lie there."""
        firsts, seconds = zip(*encoded)
        a, b = (np.frombuffer(b"".join(side), self.id_type).astype(np.int64) for side in (firsts, seconds))
        a_ends, b_ends = (np.cumsum([0, *map(len, side)]) // self.id_type.itemsize for side in (firsts, seconds))
        last_a, last_b = np.cumsum(self.a_sizes[a]) - 1, np.cumsum(self.b_sizes[b]) - 1
        ends_a, ends_b = np.zeros((2, last_a[-1] + 1 if len(a) else 0), np.int8)
        ends_a[last_a], ends_b[last_b] = 1, 1
        marks = np.flatnonzero(ends_a | ends_b)
        ends_a, ends_b = ends_a[marks], ends_b[marks]
        # The token at a mark is the one after all those that ended before it.
        pairs = a[np.cumsum(ends_a, dtype=np.int64) - ends_a] << TOKEN_BITS | b[np.cumsum(ends_b, dtype=np.int64) - ends_b]
        text_ends = np.concatenate([[0], last_a + 1])[a_ends]
        return Alignment(a, b, a_ends, b_ends, pairs, ends_a & ends_b, np.searchsorted(marks, text_ends))

    def groups(self, found: Alignment) -> list[str]:
        """The groups of every text, written as ``a1,a2|b1;a3|b2``."""
        a_last, b_last = np.zeros(len(found.a), np.int64), np.zeros(len(found.b), np.int64)
        closed_a, closed_b = self.tokens_ended(found)
        a_last[closed_a], b_last[closed_b] = 1, 1
        # A token stands behind all tokens of earlier groups; those of the second side also behind their own group's first.
        a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
        written = np.zeros(len(found.a) + len(found.b), np.int64)
        before_a = np.concatenate([[0], closed_b + 1])
        written[np.arange(len(found.a)) + before_a[a_group]] = found.a + a_last * len(self.a_sizes)
        written[np.arange(len(found.b)) + closed_a[b_group] + 1] = found.b + b_last * len(self.b_sizes) + 2 * len(self.a_sizes)
        text_ends = (found.a_ends + found.b_ends).tolist()
        names = list(map(self.names.__getitem__, written.tolist()))
        return ["".join(names[start:end])[:-1] for start, end in zip(text_ends, text_ends[1:])]

    def tokens_ended(self, found: Alignment) -> tuple[np.ndarray, np.ndarray]:
        """The last token of each side in every group."""
        last_a, last_b = np.cumsum(self.a_sizes[found.a]), np.cumsum(self.b_sizes[found.b])
        shared = np.intersect1d(last_a, last_b, assume_unique=True)
        return np.searchsorted(last_a, shared), np.searchsorted(last_b, shared)


class PairCounts:
    """In how many documents each pair of a range of first tokens is linked, and which are a first token's best."""

    def __init__(self, index: PairIndex, documents: np.ndarray) -> None:
        self.index, self.documents = index, documents
        _, token = np.unique(index.keys >> np.uint64(TOKEN_BITS), return_inverse=True)
        most = np.zeros(token.max(initial=-1) + 1, np.int64)
        np.maximum.at(most, token, documents)
        self.best = documents == most[token]

    def look_up(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(is best, number of documents)`` of every pair; zeros for pairs outside the range."""
        numbers = self.index.numbers(pairs)
        known = numbers >= 0
        best, documents = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64)
        best[known], documents[known] = self.best[numbers[known]], self.documents[numbers[known]]
        return best, documents


def token_aligner(first: str, second: bytes) -> TokenAligner:
    """The aligner of this Python process, kept from task to task."""
    return kept_in_process("token aligner".ljust(40) + f"{len(first)} {hash(first)} {hash(second)}", lambda: TokenAligner(first, second))


def encoded_texts(documents: DataFrame, first: str, second: bytes) -> DataFrame:
    """``doc_id, a, b``: the packed ids of every text in both tokenizers."""

    def rows_of(rows: Iterable[tuple]) -> Iterator[tuple]:
        aligner = token_aligner(first, second)
        return ((doc_id, *aligner.encode(text)) for doc_id, text in rows)

    return map_texts(documents, rows_of, "doc_id long, a binary, b binary")


def pairs_met(encoded: DataFrame, first: str, second: bytes) -> DataFrame:
    """``pair, documents``: every task's distinct linked pairs and in how many of its documents each is linked."""

    def rows_of(rows: Iterable[tuple]) -> Iterator[tuple]:
        aligner = token_aligner(first, second)
        held, size = [], 0

        def counted() -> Iterator[tuple]:
            pairs, n = np.unique(np.concatenate(held), return_counts=True)
            return zip(pairs.tolist(), n.tolist())

        for some in batched(rows, DOCUMENTS_AT_ONCE):
            found = aligner.align(some)
            text = np.repeat(np.arange(len(some)), np.diff(found.link_ends))
            pairs = np.unique(text << 2 * TOKEN_BITS | found.pairs) & ((1 << 2 * TOKEN_BITS) - 1)
            held.append(pairs)
            size += len(pairs)
            if size > 8_000_000:
                yield from counted()
                held, size = [], 0
        if held:
            yield from counted()

    return map_texts(encoded, rows_of, "pair long, documents long", ("a", "b"), rows_per_batch=50_000)


def token_ranges(met: DataFrame, at_once: int) -> list[tuple[int, int]]:
    """Ranges of first tokens, end exclusive, that hold at most ``at_once`` pairs each (or a single token)."""
    token = F.shiftright("pair", TOKEN_BITS).alias("token")
    sizes = met.select("pair").distinct().groupBy(token).count().orderBy("token").collect()  # a vocabulary's size at most
    ranges, held = [], 0
    for token, n in sizes:
        if ranges and held + n <= at_once:
            ranges[-1] = (ranges[-1][0], token + 1)
            held += n
        else:
            ranges.append((token, token + 1))
            held = n
    return ranges


def summed_counts(met: DataFrame) -> PairCounts:
    """Number the distinct pairs of ``met``, and sum their counts as dense vectors in a tree of tasks."""
    pairs = met.select("pair").distinct().toArrow().column("pair").to_numpy()
    index = met.sparkSession.sparkContext.broadcast(PairIndex(pairs.astype(np.uint64)))
    n_rows, n_pairs = met.count(), len(pairs)

    def dense(rows: Iterable[tuple]) -> Iterator[tuple]:
        counts = np.zeros(n_pairs, np.int64)
        for part in batched(rows, 200_000):
            pair, n = np.array(part, np.int64).T
            np.add.at(counts, index.value.numbers(pair.astype(np.uint64)), n)
        yield (counts.tobytes(),)

    # As many vectors as the rows fill: together they are no larger than the rows they are made from.
    few = met.coalesce(max(1, n_rows // max(1, n_pairs)))
    vectors = map_texts(few, dense, "counts binary", ("pair", "documents")).rdd.map(lambda row: np.frombuffer(row[0], np.int64))
    return PairCounts(index.value, vectors.treeAggregate(np.zeros(n_pairs, np.int64), np.add, np.add))


def align_tokens(documents: DataFrame, first: str, second: bytes, pairs_at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """Align the tokens of two tokenizers over every whole text behind a space.

    ``first`` is the JSON text of a byte-level BPE tokenizer whose ids follow its merges, ``second`` the bytes of a piece model that puts the
    space there itself. Returns for every row ``doc_id``; the numbers of tokens ``n_a`` and ``n_b``, of groups and
    of links; ``n_best``, the links whose pair meets in as many documents as any pair of that first token;
    ``count_sum``, the sum of these numbers of documents; and ``groups`` as text (``a1,a2|b1;a3|b2``).

    Null and empty texts, and texts that one tokenizer does not spell exactly, have zeros and empty groups and
    count for nobody. Repeated rows count as documents of their own and come out as often as they came in. Other
    columns of ``documents`` are not read.
    """
    spark = documents.sparkSession
    out = staged(encoded_texts(documents, first, second), "token-ids")
    met = staged(pairs_met(out, first, second), "token-pairs")
    token = F.shiftright("pair", TOKEN_BITS)
    ranges = token_ranges(met, pairs_at_once) or [(0, 0)]
    for k, (low, high) in enumerate(ranges):
        counts = spark.sparkContext.broadcast(summed_counts(met.where((token >= low) & (token < high))))
        last = k + 1 == len(ranges)
        out = looked_up(out, counts, first, second, with_groups=last)
        if not last:
            out = staged(out, "token-links")
    return out


def looked_up(encoded: DataFrame, counts, first: str, second: bytes, with_groups: bool) -> DataFrame:
    """Align every text again and look its links up; adds to what an earlier range of pairs gave.

    Returns the totals and the groups or, for the next range, the ids.
    """
    earlier = [F.col(c) if c in encoded.columns else F.lit(0).cast("long").alias(c) for c in ("n_best", "count_sum")]

    def rows_of(rows: Iterable[tuple]) -> Iterator[tuple]:
        aligner = token_aligner(first, second)
        for some in batched(rows, DOCUMENTS_AT_ONCE):
            doc_ids, a, b, best_before, sum_before = zip(*some)
            found = aligner.align(zip(a, b))
            best, documents = (totals_between(values, found.link_ends) for values in counts.value.look_up(found.pairs))
            n_groups = totals_between(found.closes, found.link_ends)
            totals = [np.diff(found.a_ends), np.diff(found.b_ends), n_groups, np.diff(found.link_ends), best + best_before, documents + sum_before]
            rest = (aligner.groups(found),) if with_groups else (a, b)
            yield from zip(doc_ids, *(values.tolist() for values in totals), *rest)

    schema = ", ".join(f"{c} long" for c in TOTALS) + (", groups string" if with_groups else ", a binary, b binary")
    return map_texts(encoded.select("doc_id", "a", "b", *earlier), rows_of, schema, ("doc_id", "a", "b", "n_best", "count_sum"))
