"""Secret spans and masks against Python's own matching. All credentials here are made up for the test."""

from __future__ import annotations

import random
import re
import time

from pyspark.sql import functions as F

from phenoforge.llm import secret_scan
from phenoforge.llm.secret_scan import MASK, RULES


def spans_by_hand(text: str) -> list[tuple[int, int, str, int]]:
    found = []
    for order, rule in enumerate(RULES):
        found += [(m.start(), order, rule.kind, m.end()) for m in re.finditer(rule.pattern, text) if len(m[rule.group]) >= rule.at_least]
    return sorted(found)


def masked_by_hand(text: str) -> str:
    out, at = "", 0
    for start, _, _, end in spans_by_hand(text):
        if start >= at:
            out += text[at:start] + MASK
        at = max(at, end)
    return out + text[at:]


def made_up(rng: random.Random, n: int) -> str:
    def run(letters: str, low: int, high: int) -> str:
        return "".join(rng.choice(letters) for _ in range(rng.randint(low, high)))

    parts = [
        lambda: rng.choice(["password", "API_KEY", "Token", "secret"]) + rng.choice(["=", " : ", '" := ', "'='"]) + run("abcXYZ012+/_.=-", 5, 12),
        lambda: "AKIA" + run("ABCXYZ019", 8, 20),
        lambda: run("0123456789abcdef", 25, 70),
        lambda: "password=" + run("0123456789abcdef", 32, 40),  # two rules overlap
        lambda: "ghp_" + run("abcXYZ019", 30, 40),
        lambda: rng.choice(["é\U0001F600", "\n", "\r\n", "plain words", " ", "x" * 1023]),
    ]
    return rng.choice([" ", "", "\n"]).join(rng.choice(parts)() for _ in range(n))


def test_spans_and_masks_match_plain_matching(spark):
    rng = random.Random(11)
    texts = [made_up(rng, n) for n in (1, 2, 3, 5, 8, 130, 400) for _ in range(12)] + ["ab" * 16 + " ", ("0" * 32 + " ") * 128, ("0" * 32 + " ") * 129, "", "x"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(s.start, s.order, s.kind, s.end) for s in r.secret_spans] for r in secret_scan.scan_secrets(docs).collect()}
    assert found == {k: spans_by_hand(t) for k, t in enumerate(texts)}
    assert dict(secret_scan.mask_secrets(docs).collect()) == {k: masked_by_hand(t) for k, t in enumerate(texts)}


def test_time_follows_the_number_of_secrets(spark):
    def seconds(n: int) -> float:
        docs = spark.range(1).select(F.col("id").alias("doc_id"), F.expr(f"array_join(transform(sequence(1, {n}), k -> md5(string(k))), ' ')").alias("text"))
        started = time.time()
        assert secret_scan.mask_secrets(docs).first().text == " ".join([MASK] * n)
        return time.time() - started

    seconds(100)
    assert seconds(32000) < 8 * max(1.0, seconds(8000))
