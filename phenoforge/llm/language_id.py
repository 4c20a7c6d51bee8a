"""Language identification for documents that may mix languages.

A document's letter sequences are taken as drawn from a mixture of languages. Expectation
maximisation estimates the share of each language; a language counts only if it raises the
likelihood by more than a penalty. Every language is described by how often it uses each sequence
of three bytes, hashed into a table of fixed size and counted over all labelled texts.

Shares only compare the known languages with each other. Whether a text is in any of them shows in how
much likelier they make it than the same letters in random order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phenoforge.llm.tables import hides_other_columns, map_texts, with_computed

UNKNOWN = "und"
GRAM_BITS = 15
GRAMS = 1 << GRAM_BITS
SMOOTHING = 0.5
ROUNDS = 12
PENALTY = 0.5  # times the logarithm of the number of sequences, for each further language
# Lower-cased bytes; every run of ASCII characters that are no letters reads as one space.
LETTERS = np.array([b if 97 <= b <= 122 or b >= 128 else b + 32 if 65 <= b <= 90 else 32 for b in range(256)], dtype=np.uint32)


def letters(text: str) -> np.ndarray:
    """The bytes of a text as sequences are counted, with a space at both ends."""
    codes = LETTERS[np.frombuffer(text.lower().encode("utf-8", "replace"), dtype=np.uint8)]
    gap = codes == 32
    codes = codes[~(gap & np.append(False, gap[:-1]))]
    return np.concatenate(([32], codes, [32])).astype(np.uint32)


def gram_hash(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    return ((a * 65536 + b * 256 + c) * np.uint32(2654435761)) >> np.uint32(32 - GRAM_BITS)


def grams(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashed three-byte sequences of a text's ``letters`` and how often each occurs."""
    hashed = gram_hash(codes[:-2], codes[1:-1], codes[2:])
    if len(hashed) > GRAMS:
        counts = np.bincount(hashed, minlength=GRAMS)
        kinds = np.flatnonzero(counts)
        return kinds, counts[kinds]
    return np.unique(hashed, return_counts=True)


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def count_grams(labelled: DataFrame) -> DataFrame:
    """``lang, gram, n`` over all texts with a language; counted within each task before the shuffle.

    Numbers from ``GRAMS`` on count single bytes.
    """

    def count(rows: Iterable[tuple]) -> Iterator[tuple]:
        totals: dict[str, np.ndarray] = {}
        for lang, text in rows:
            if has_letter(text):
                codes = letters(text)
                kinds, counts = grams(codes)
                total = totals.setdefault(lang, np.zeros(GRAMS + 256, dtype=np.int64))
                total[kinds] += counts
                total[GRAMS:] += np.bincount(codes, minlength=256)
        for lang, total in totals.items():
            for gram in np.flatnonzero(total).tolist():
                yield lang, gram, int(total[gram])

    counted = map_texts(labelled.where("lang is not null"), count, "lang string, gram int, n long", ("lang", "text"), 50_000)
    return counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def shuffled_letters(counts: np.ndarray) -> np.ndarray:
    """The chance of every hashed sequence if bytes with these counts come in random order.

    Half of the weight is spread evenly, for bytes that were never seen.
    """
    kinds = np.flatnonzero(counts).astype(np.uint32)
    chance = counts[kinds] / counts.sum()
    table = np.zeros(GRAMS)
    for first, weight in zip(kinds, chance):
        pairs = weight * chance[:, None] * chance
        table += np.bincount(gram_hash(first, kinds[:, None], kinds).ravel(), pairs.ravel(), minlength=GRAMS)
    return (table + 1 / GRAMS) / 2


class LanguageModel:
    """Log probabilities of the sequences in each language, and the mixture estimate for a text."""

    def __init__(self, langs: list[str], counts: np.ndarray) -> None:
        self.langs = langs
        sequences = counts[:, :GRAMS]
        totals = sequences.sum(axis=1, keepdims=True)
        self.chances = (sequences + SMOOTHING) / (totals + SMOOTHING * GRAMS)
        # Smoothed like the sequences, so that a language with few texts is not held to more than it can show.
        random_order = np.array([shuffled_letters(row) for row in counts[:, GRAMS:]]).reshape(-1, GRAMS)
        self.backgrounds = (totals * random_order + SMOOTHING) / (totals + SMOOTHING * GRAMS)

    def shares(self, text: str) -> np.ndarray:
        """The share of every language in a text that has letters; the shares add up to 1."""
        kinds, counts = grams(letters(text))
        chance = self.chances[:, kinds]
        total, logs = counts.sum(), np.log(chance) @ counts
        best = int(logs.argmax())
        chosen, score = [best], logs[best]
        # Moving a little weight to a language helps only if its mean likelihood ratio exceeds 1.
        helps = (chance / chance[best]) @ counts / total
        for lang in np.argsort(-helps, kind="stable"):
            if lang in chosen or helps[lang] <= 1:
                continue
            weights, likelihood = self.mixture(chance[[*chosen, lang]], counts)
            if likelihood - score > PENALTY * np.log(total) and weights.min() > 0.02:
                chosen, score = [*chosen, int(lang)], likelihood
        out = np.zeros(len(self.langs))
        out[chosen] = self.mixture(chance[chosen], counts)[0] if len(chosen) > 1 else 1.0
        return out

    def explained(self, text: str | None) -> float:
        """How much likelier the languages of a text make it than their letters in random order.

        The mean logarithm per sequence; minus infinity without letters or known languages.
        """
        if not self.langs or not has_letter(text):
            return -np.inf
        shares = self.shares(text)
        kinds, counts = grams(letters(text))
        gain = np.log(shares @ self.chances[:, kinds]) - np.log(shares @ self.backgrounds[:, kinds])
        return float(gain @ counts / counts.sum())

    @staticmethod
    def mixture(chance: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
        """Expectation maximisation of the weights; returns them and the log likelihood."""
        weights = np.full(len(chance), 1 / len(chance))
        for _ in range(ROUNDS):
            parts = weights[:, None] * chance
            weights = parts @ (counts / parts.sum(axis=0)) / counts.sum()
        return weights, float(np.log(weights @ chance) @ counts)


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from ``text`` and ``lang``. The driver gets one table of fixed size per language."""
    rows = count_grams(labelled).toPandas()
    langs = sorted(rows["lang"].unique())
    counts = np.zeros((len(langs), GRAMS + 256))
    counts[np.searchsorted(langs, rows["lang"]) if langs else [], rows["gram"].to_numpy(dtype=int)] = rows["n"]
    return LanguageModel(langs, counts)


def main_language(model: LanguageModel, text: str | None) -> tuple[str, float, list[str]]:
    """The main language, its share, and all languages chosen."""
    if not model.langs or not has_letter(text):
        return UNKNOWN, 0.0, []
    shares = model.shares(text)
    best = int(shares.argmax())
    return model.langs[best], float(min(1.0, shares[best])), [model.langs[k] for k in np.flatnonzero(shares)]


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, languages``: the main language, its share, and all languages chosen.

    Texts that are null or have no letter get ``und`` and score 0, as does every text if nothing was
    learned. Ties go to the language that sorts first.
    """

    def identify(rows: Iterable[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            yield doc_id, *main_language(model, text)

    return map_texts(documents, identify, "doc_id long, lang_pred string, score double, languages array<string>")


@hides_other_columns
def keep_known_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The same columns, without documents that the known languages explain no better than random letters.

    A document may mix any number of known languages. Null and empty texts, and those without a letter, are in
    no language and go. Repeated rows are treated alike.
    """

    def explained(batch: pa.RecordBatch) -> list[list[float]]:
        return [list(map(model.explained, batch.column("text").to_pylist()))]

    return with_computed(documents, explained, "explained__ double").where("explained__ > 0").drop("explained__")
