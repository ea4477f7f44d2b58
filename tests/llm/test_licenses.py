"""Licence rules, their suppression, and the places of the plain phrases."""

from __future__ import annotations

import random
import re

from songline.llm.licenses import PHRASES, detections, license_scan, read_rules, scan, word_text

RULES = read_rules()
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def labels(text):
    return scan(text, RULES, PHRASES)["labels"]


def test_hundreds_of_rules_under_keywords_that_can_match():
    assert sum(map(len, RULES.values())) > 200
    ranks = [rule.rank for group in RULES.values() for rule in group]
    assert ranks == sorted(ranks)


def test_notices():
    assert labels("Licensed under the Apache License, Version 2.0.") == "apache,apache-2.0"
    assert labels("SPDX: GPL-3.0-or-later") == "gpl-3.0-or-later"
    assert labels("under CC BY-NC-SA 4.0!") == "cc-by,cc-by-nc-sa-4.0"
    assert labels("GNU Lesser General Public License v2.1") == "lgpl-2.1"
    assert labels("Er kam mit Lizenz und summit licenses") == ""


def notice(pattern):
    """A text that a rule matches: the first of all alternatives, with what is optional."""
    text, groups = pattern.removeprefix("(?<= )(?:").removesuffix(")(?= )").replace(r"\d", "1"), 1
    text = re.sub(r"\.\{\d+,\d+\}\?", "x", text)
    while groups:
        text, groups = re.subn(r"\(\?:([^()|]*)(?:\|[^()]*)?\)[?*]?", r"\1", text)
    return re.sub(r"(.)\?", r"\1", re.sub(r"\[(.)[^]]*\]\+?", r"\1", text))


def test_a_notice_of_each_rule_alone_is_found():
    for keyword, group in RULES.items():
        for rule in group:
            text = notice(rule.pattern.pattern.decode())
            assert rule.pattern.search(f" {text} ".encode()), text
            assert keyword.decode() in f" {text} ", text
            assert scan(text, RULES, {})["labels"], text
    assert labels("Educational Community License, Version 2.0") == "ecl-2.0"
    assert labels("RealNetworks Public Source License") == "rpsl-1.0"
    assert labels("The Software shall be used for Good, not Evil.") == "json"
    assert labels("based in part on the Independent JPEG Group's software") == "ijg"


def test_only_the_outermost_and_highest_ranked_detection_stays():
    found = scan("the GNU Affero General Public License version 3 or any later version", RULES, PHRASES)["detections"]
    assert [d["label"] for d in found] == ["agpl-3.0-or-later"]
    own = read_rules("[ab]\nfirst  ab cd\nsecond  ab cd\nlong  ab cd ef\n")
    assert scan("ab cd", own, {})["labels"] == "first" and scan("ab cd ef", own, {})["labels"] == "long"
    assert scan("AB, CD! ab cd ef", own, {})["labels"] == "first,long"


def test_rank_decides_between_partly_overlapping_detections():
    own = read_rules("[b]\nfirst  b c\nsecond  a b\nthird  c d\nfourth  d e\n")
    assert scan("a b c d e", own, {})["labels"] == "first,fourth"
    assert scan("a b; c d e", own, {})["labels"] == "first,fourth" and scan("a b x c d e", own, {})["labels"] == "second,third"


def plain(words, rules):
    """All rules on every text; a detection goes if it lies in another, then if a higher-ranked one that stays overlaps it."""
    found = [(m.start(), m.end(), rule.rank, rule.label) for group in rules.values() for rule in group for m in rule.pattern.finditer(words)]
    inside = lambda a, b: b[0] <= a[0] and a[1] <= b[1] and (a[:2] != b[:2] or b[2] < a[2])
    outer = [a for a in found if not any(inside(a, b) for b in found)]
    kept = []
    for a in sorted(outer, key=lambda a: (a[2], a[0])):
        if not any(a[0] < b[1] and b[0] < a[1] for b in kept):
            kept.append(a)
    return sorted(kept)


def test_equals_plain_suppression_without_keywords():
    draw = random.Random(6)
    notices = [notice(rule.pattern.pattern.decode()) for group in RULES.values() for rule in group]
    for _ in range(300):
        words = word_text(" ".join(" ".join(draw.choice(notices).split()[draw.randrange(3):][:draw.choice([3, 6, 99])]) for _ in range(5)))
        assert [tuple(d) for d in detections(words, RULES)] == plain(words, RULES)


def test_bsd_texts_have_one_label():
    start = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
             "following conditions are met: 1. Redistributions of source code must retain the above copyright notice. ")
    end = "Neither the name of the holder nor the names of its contributors may be used to endorse or promote products derived from this software."
    assert labels(start) == "bsd-2-clause" and labels(start + end) == "bsd-3-clause"
    advertising = "All advertising materials mentioning features or use of this software must display this notice. "
    assert labels(start + advertising + end) == "bsd-4-clause"
    assert labels("The BSD project has a simplified license process.") == ""


def test_every_place_of_a_phrase_counts():
    found = scan("CC by cc BY. MIT-License; mit licenses CC by", RULES, PHRASES)
    assert (found["n_words"], found["n_base"], found["first_word"], found["last_word"]) == (10, 4, 0, 8)
    assert found["base_labels"] == "cc-by,mit"


def test_odd_rows(documents, odd_rows):
    rows = sorted(license_scan(documents(odd_rows)).collect(), key=lambda r: r.doc_id)
    lowered = [(t or "").translate({c: c + 32 for c in range(65, 91)}) for _, t in odd_rows]
    assert [r.n_words for r in rows] == [len(WORD.findall(t)) for t in lowered]
    assert all(r.first_word is None and r.labels == "" and r.score == 0 for r in rows)
    assert license_scan(documents([])).count() == 0
