"""Licence statements against a search of every rule at every word."""

import random
import re

from rowtide.llm import licenses
from rowtide.llm.license_rules import all_rules
from rowtide.llm.queries import LICENSE_NAMES


def plain_search(text):
    """Words, places of phrases, and rules that no other detection holds, one place after the other."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    phrases, hits = [], []
    for i in range(len(words)):
        rest = " ".join(words[i : i + 60]) + " "
        phrases += [(i, len(p.split()), label, True) for p, label in LICENSE_NAMES.items() if rest.startswith(p + " ")]
        for order, rule in enumerate(all_rules()):
            if rest.startswith(rule.pattern.split(" ")[0]) and (match := re.match(f"(?:{rule.pattern}) ", rest)):
                hits.append((i, match[0].count(" "), order, rule.label))
    kept = [h for h in hits if not any(g != h and g[0] <= h[0] and g[0] + g[1] >= h[0] + h[1] and (g[:2] != h[:2] or g[2] < h[2]) for g in hits)]
    return len(words), sorted(phrases + [(i, n, label, False) for i, n, _, label in kept])


def test_detections_equal_a_search_at_every_word(spark):
    rng = random.Random(2)
    parts = """licensed under the terms of gnu general public license version 3 0 mit license apache license, 2.0 lesser released
    CC BY-NC-SA 4.0 Creative Commons Attribution İ é bsd 3-clause all rights reserved copyright spdx-license-identifier:""".split()
    texts = [None, "", "...", "MIT License", "mit-license\nApache (License) Version 2.0", "Smit license", "the licence of 日本", "license " * 300]
    texts += [" ".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(150)]
    texts += ["Permission is hereby granted, free of charge, to any person obtaining a copy", "This is licensed under the GNU General Public License, version 3."]
    docs = spark.createDataFrame([(k // 2, t, "clash") for k, t in enumerate(texts)], "doc_id int, text string, words string")
    got = licenses.find_licenses(docs, LICENSE_NAMES, keep=["text", "words"]).collect()
    assert len(got) == len(texts)
    for r in got:
        assert (r.n_words, sorted((d.start, d.length, d.label, d.phrase) for d in r.found)) == plain_search(r.row.text)


def test_every_rule_can_be_reached():
    for rule in all_rules():
        assert re.fullmatch("[a-z0-9]+", rule.pattern.split(" ")[0])
        assert any(sign in rule.pattern.replace("licen[sc]e", "license") for sign in licenses.SIGNS), rule


def test_no_rows(spark):
    assert licenses.find_licenses(spark.createDataFrame([], "doc_id long, text string"), LICENSE_NAMES, keep=["doc_id"]).count() == 0
