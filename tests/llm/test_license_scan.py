"""Licence detection against a plain search of every rule over every text."""

from __future__ import annotations

import random
import re

from phenoforge.llm.license_scan import CERTAINTY, PHRASES, read_rules, scan_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
# Made-up texts around real licence names.
TEXTS = [
    None, "", " ", "...", "é", "MIT License", "mit license mit license", "Licensed under CC BY-NC 4.0.",
    "GNU General Public License, version 3. See the GNU\nGeneral  Public License.", "the summit license", "CC-BY and cc by",
    "GNU Lesser General Public License v2.1 or the Apache License, Version 2.0", "MIT License", "apache licenses",
]


def example(pattern: str) -> str:
    """A text that a rule matches: without its optional parts, and with the first of alternatives."""
    while (shorter := re.sub(r"\([^()]*\)(\?|\{0,\d+\})| \?|[a-z]\?", "", pattern)) != pattern:
        pattern = shorter
    return re.sub(r"\[(.)[^]]*\]", r"\1", re.sub(r"\(([^()|]*)[^()]*\)", r"\1", pattern))


def brute_force(text: str | None, rules) -> tuple:
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    line = " ".join(["", *words, ""])
    found = []
    for order, rule in enumerate(rules):
        for m in re.finditer(f"(?<= )(?:{rule.pattern})(?= )", line):
            first = line.count(" ", 0, m.start()) - 1
            found.append((first, first + m[0].count(" "), rule, order))
    base = [d for d in found if d[2].always]

    def hidden(d) -> bool:
        return any(
            not e[2].always and e[2].priority <= d[2].priority and e[0] <= d[0] and e[1] >= d[1]
            and (e[:2] != d[:2] or (e[2].priority, e[3]) < (d[2].priority, d[3]))
            for e in found
        )

    kept = [d for d in found if d[2].always or not hidden(d)]
    return (
        len(words), len(base), min((d[0] for d in base), default=None), max((d[0] for d in base), default=None),
        ",".join(sorted({d[2].label for d in base})), ",".join(sorted({d[2].label for d in kept})),
        max((CERTAINTY[d[2].priority] for d in kept), default=0.0), sorted((d[0], d[1], d[2].label) for d in kept),
    )


def test_scan_equals_brute_force(spark):
    rules = read_rules()
    rng = random.Random(7)
    names = [example(rule.pattern) for rule in rules]
    for rule, name in zip(rules, names):
        assert re.fullmatch(rule.pattern, name), rule
    mixed = [" ".join(rng.choice([*names, "a", "Version 2", "or", "license"]) for _ in range(rng.randint(2, 12))) for _ in range(80)]
    texts = [*TEXTS, *names, *mixed, "mit license " * 3000]
    rows = [(k, text, "l", 1) for k, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, label string, first int")
    found = {r.doc_id: (*r[1:-1], [tuple(x) for x in r.licenses]) for r in scan_licenses(documents).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts[:-1]):
        assert found[k] == brute_force(text, PHRASES + rules), text
    assert found[len(texts) - 1][:4] == (6000, 3000, 0, 5998)
    assert scan_licenses(documents.limit(0)).count() == 0
    assert scan_licenses(documents.limit(5).union(documents.limit(5))).count() == 10
