"""Operators on documents against plain Python over small rows, odd ones included."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from isobar.llm.licenses import NOTICES, PHRASES, TELLING, scan_licenses
from isobar.llm.line_rules import apply_line_rules, line_rules
from isobar.llm.line_templates import drop_recurring_lines
from isobar.llm.mixing import mix_sources
from isobar.llm.near_duplicates import near_duplicates, parity_sketch, possible_links
from isobar.llm.quality_net import score_quality, train

from .conftest import ODD

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _near_copies() -> list[str]:
    draw = random.Random(4)
    texts = []
    for size in (8, 30, 120, 400):
        first = [f"w{draw.randrange(5000)}" for _ in range(size)]
        for changes in range(12):
            words = list(first)
            for _ in range(changes):
                words[draw.randrange(size)] = f"x{draw.randrange(5000)}"
            texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80)])
def test_near_duplicates_match_all_pairs(rows, words, percent):
    texts = [*ODD, *_near_copies()]
    sets = []
    for text in texts:
        w = WORD.findall((text or "").translate(LOWER))
        sets.append({tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set())
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    want = {(k, len(sets[k]), root[k]) for k in range(len(texts))}
    # Small parts make one block meet in several tasks.
    got = near_duplicates(rows(texts), words, percent, part_shingles=500).collect()
    assert {tuple(r) for r in got} == want


def test_texts_that_share_a_passage_form_no_block():
    draw = random.Random(5)
    passage = [draw.getrandbits(64) for _ in range(60)]
    sets = [np.unique(np.array(passage + [draw.getrandbits(64) for _ in range(60)], np.uint64)) for _ in range(50)]
    copy = np.unique(np.append(sets[3][:-5], np.uint64(7)))
    sets.append(copy)
    root = possible_links([parity_sketch(s) for s in sets], np.array([len(s) for s in sets]), 80)
    assert root[3] == root[50] and len(set(root)) == 50


def test_sketches_never_rule_out_a_link():
    draw = np.random.default_rng(6)
    for size in (1, 2, 5, 31, 32, 33, 64, 500, 5000):
        whole = np.unique(draw.integers(0, 1 << 63, size, dtype=np.uint64))
        for gone in range(0, size // 5 + 1, max(1, size // 40)):
            pair = [whole, whole[: len(whole) - gone]]
            assert 100 * len(pair[1]) >= 80 * len(whole)
            assert len(set(possible_links(list(map(parity_sketch, pair)), np.array(list(map(len, pair))), 80))) == 1


def _counts(text):
    text = text or ""
    words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
    windows = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
    inside = {k + j for k in range(len(words) - 4) if windows[tuple(words[k : k + 5])] > 1 for j in range(5)}
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside)


def test_line_rules_count_as_plain_python_does(odd):
    for r in line_rules(odd).collect():
        assert tuple(r)[1:6] == _counts(ODD[r.doc_id])
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)


def test_spread_lines_go_and_copies_stay(rows):
    own = "this document has its very own line number {} with enough different words"
    menu = [f"{own.format(f'k{chr(97 + k)}')}\nHome About Contact\nthe end of text {chr(97 + k)}" for k in range(6)]
    bare = ["Home About Contact\n" * 5] * 2
    copies = ["a line that\nis copied with\nall the others around it here"] * 6
    docs = rows([*menu, *bare, *copies])
    got = {r.doc_id: r.text for r in apply_line_rules(docs).collect()}
    assert len(got) == 6 + 6 and all("Home" in text for text in got.values() if text.startswith("this"))
    strict = {r.doc_id: r for r in line_rules(docs, most_documents=3, most_neighbours=3).collect()}
    assert strict[0].removed_lines == [1] and strict[0].kept
    assert strict[8].removed_lines is None and strict[8].kept


def test_rows_without_an_identifier_of_their_own_are_judged_alone(spark):
    menu = [(k, f"{' '.join(f'{chr(97 + k)}{chr(97 + j)}' for j in range(12))}\nHome", "s") for k in range(22)]
    other = (0, "a text of its own\nwhose second line is no menu but belongs to it", "t")
    unnamed = (None, "a text without any identifier that has more than ten words in it", None)
    docs = spark.createDataFrame([*menu, other, unnamed, (0, "short", "s")], "doc_id long, text string, source string")
    want = {(k, text.removesuffix("\nHome"), source) for k, text, source in [*menu, other, unnamed]}
    got = [tuple(r) for r in apply_line_rules(docs).collect()]
    assert len(got) == len(want) and set(got) == want


def test_notices_of_several_lines_go_and_changed_copies_stay(rows):
    notice = "all rights reserved\nby the makers\nof this site"
    own = [" ".join(f"{chr(97 + k)}{chr(97 + j)}" for j in range(12)) for k in range(24)]
    little = f"{notice}\n" * 12 + "few words"
    article = [" ".join(f"{chr(97 + k)}{chr(97 + j)}x" for j in range(12)) for k in range(12)]
    copies = ["\n".join([*article[: k % 12], own[k][:5], *article[k % 12 + 1 :]]) for k in range(24)]
    texts = [f"{text}\n{notice}" for text in own] + [little] + copies
    got = {r.doc_id: r for r in line_rules(rows(texts), most_repeated_percent=100).collect()}
    assert all(got[k].removed_lines == [1, 2, 3] and got[k].kept for k in range(24))
    assert not got[24].kept
    assert all(got[k].removed_lines is None and got[k].kept for k in range(25, 49))


def test_recurring_lines_stay_in_their_first_document(rows):
    lines = "user {} logged in from the office at noon today with a new red phone"
    texts = [f"own {'abcde'[k]} line\n{lines.format(k * 11)}\n\nlast" for k in range(5)] + [None, "", "last\nlast"]
    got = {r.doc_id: r for r in drop_recurring_lines(rows(texts)).collect()}
    assert got[0].text == texts[0] and got[0].n_dropped == 0
    assert got[3].text == "own d line\n" and (got[3].n_lines, got[3].n_dropped) == (4, 2)
    assert got[5].text is None and got[5].n_lines == 0 and got[6].text == "" and got[7].text == ""


def test_a_varying_field_makes_no_new_template(rows):
    names = ("anna", "bert", "cleo")
    texts = [f"dear reader please welcome our new member {name} who joins us from today on" for name in names]
    assert [r.n_dropped for r in drop_recurring_lines(rows(texts)).orderBy("doc_id").collect()] == [0, 1, 1]


def test_rows_of_figures_stay_unless_they_are_equal(rows):
    texts = [f"{1990 + k}\n{k} {k + 5} {k * 7}\nBerlin {k}.5 {k}.7 {k}.9\n" + " ".join(str(k + j) for j in range(14)) for k in range(4)]
    got = drop_recurring_lines(rows([f"{text}\n1 2 3 4\npage {k} of 9 in all" for k, text in enumerate(texts)]))
    assert [r.text for r in got.orderBy("doc_id").collect()][1:] == texts[1:]


def test_several_names_may_vary_in_short_and_long_lines(rows):
    people = [("anna", "berlin"), ("bert", "rome"), ("cleo", "oslo"), ("dora", "paris"), ("emil", "wien"), ("finn", "bonn")]
    long = "today we say hello to {} who comes to our little office from the far city of {} in spring"
    texts = [f"user {name} logged in from {city}\n{long.format(name, city)}\nlike {name} in {city}" for name, city in people]
    got = [r.text for r in drop_recurring_lines(rows(texts)).orderBy("doc_id").collect()]
    assert got == [texts[0], *(f"like {name} in {city}" for name, city in people[1:])]


def _templates(line: str, fields: int = 4) -> set[tuple]:
    tokens = ["<*>" if re.search("[0-9]", t) else t for t in line.split()]
    count = len(tokens)
    if 2 * tokens.count("<*>") > count:
        return {tuple(line.split())}
    fields += count <= 10
    cuts = [0, *(1 + (count - 1) * k // fields for k in range(fields + 1))]
    found = set()
    for gone in combinations(range(1, fields + 1), 2) if count > 4 else ():
        kept = [k for k in range(fields + 1) if k not in gone]
        fixed = [t for k in kept for t in tokens[cuts[k] : cuts[k + 1]]]
        constant = len(fixed) - fixed.count("<*>")
        if constant >= 4 and 2 * constant >= len(fixed):
            found.add((count, gone, *fixed))
    return found or ({tuple(tokens)} if tokens else set())


def test_templates_match_a_plain_tree(rows):
    draw = random.Random(9)
    words = ["red", "blue", "7", "x1", "old"]
    forms = [[draw.choice(words) for _ in range(size)] for size in (1, 2, 4, 5, 6, 9, 10, 11, 12, 17, 30) for _ in range(3)]
    texts = []
    for _ in range(40):
        lines = [list(form) for form in draw.sample(forms, 8)]
        for line in lines:
            for _ in range(draw.randrange(4)):
                line[draw.randrange(len(line))] = draw.choice(["new", "12", "green", "a2", "tall"])
        texts.append("\n".join(map(" ".join, lines)))
    having = {}
    for k, text in enumerate(texts):
        for line in text.split("\n"):
            for template in _templates(line):
                having.setdefault(template, set()).add(k)
    recurring = {template: min(docs) for template, docs in having.items() if len(docs) > 2}
    want = [
        "\n".join(x for x in text.split("\n") if all(recurring.get(t, k) >= k for t in _templates(x)))
        for k, text in enumerate(texts)
    ]
    assert [r.text for r in drop_recurring_lines(rows(texts)).orderBy("doc_id").collect()] == want


def test_licenses_match_plain_python(rows):
    texts = [*ODD, "Licensed under the Apache License, Version 2.0.", "the MIT-License; CC BY 4", "apache\nlicence"]
    texts.append("Permission is granted, free of charge, to any person obtaining a copy of this software and associated "
                 "documentation files, to deal in this software without any restriction")
    got = {r.doc_id: r for r in scan_licenses(rows(texts)).collect()}
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        found = [
            (i, label)
            for phrase, label in PHRASES.items()
            for i in range(len(words))
            if words[i : i + len(phrase.split())] == phrase.split()
        ]
        at = [i for i, _ in found]
        want = len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in found}))
        assert tuple(got[k])[1:6] == want
    assert got[len(ODD)].labels == "apache,apache-2.0"
    assert got[len(texts) - 1].labels == "mit-text" and 0.85 <= got[len(texts) - 1].score < 1


def test_notices_match_a_scan_of_all_runs(rows):
    draw = random.Random(8)
    texts = ["Licensed under CC BY 4.0", "This work is licensed under the GNU General Public License version 2", "licensed under cc-by-nc 4.0"]
    texts += ["Licensed under the Apache License, version 1.0", "Licensed under the Apache License, version 2.0", "Released under the ISC license"]
    for notice in NOTICES.values():
        for changes in range(6):
            words = notice.split()
            for _ in range(changes):
                words[draw.randrange(len(words))] = draw.choice(["other", "2", "3", "license", *words])
            texts.append("before it " + " ".join(words) + " behind")
    got = {r.doc_id: set(r.labels.split(",")) - set(r.base_labels.split(",")) for r in scan_licenses(rows(texts)).collect()}
    for k, text in enumerate(texts):
        words, want = re.findall("[a-z0-9]+", text.lower()), set()
        for label, notice in NOTICES.items():
            own, length = set(notice.split()), len(notice.split()) * 125 // 100
            runs = [own & set(words[i : i + length]) for i in range(len(words))]
            if any(100 * len(r) >= 85 * len(own) and set(TELLING.get(label, "").split()) <= r for r in runs):
                want.add(label)
        assert got[k] == want, text
    assert [got[k] for k in range(6)] == [set(), set(), {"cc-by-nc-4.0"}, set(), {"apache-2.0"}, set()]


def test_without_labels_all_texts_score_alike(rows):
    none = train(pa.array([], pa.string()), np.empty(0))
    assert {r.score for r in score_quality(rows(ODD), none).collect()} == {0.5}


def test_mix_meets_its_targets(rows):
    texts = [" ".join(["w"] * (1 + k % 7)) for k in range(900)] + [None, ""]
    sources = {k: (None, "a", "b", "c")[min(k % 40, 3)] for k in range(902)}
    got = mix_sources(rows(texts, sources)).collect()
    sizes, taken, target = Counter(), Counter(), {}
    for r in got:
        sizes[r.source] += r["size"]
        taken[r.source] += r["size"] * r.copies
        target[r.source] = r.target
        assert r.copies <= 3
    # a, b and null fill up at three times their size; c gets the rest.
    assert all(target[s] == 3 * sizes[s] for s in ("a", "b", None))
    assert sum(target.values()) == pytest.approx(sum(sizes.values()))
    assert all(abs(taken[s] - target[s]) <= 7 for s in sizes)
    assert sorted(map(str, got)) == sorted(map(str, mix_sources(rows(texts, sources)).collect()))


def test_quality_is_learned_and_scored(rows):
    draw = random.Random(1)
    plain = [" ".join(draw.choice(("the", "tree", "grows", "old", "and")) for _ in range(80)) + "." for _ in range(300)]
    shouted = [text.upper().replace(" ", "!! ") for text in plain]
    texts, good = plain[:200] + shouted[:200], np.repeat([1.0, 0.0], 200)
    net = train(pa.array(texts), good, steps=150)
    scores = {r.doc_id: r.score for r in score_quality(rows(plain[200:] + shouted[200:] + ODD), net).collect()}
    assert np.mean([(scores[k] > 0.5) == (k < 100) for k in range(200)]) > 0.95
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == 200 + len(ODD)


@pytest.mark.parametrize("operator", [line_rules, drop_recurring_lines, near_duplicates, mix_sources, scan_licenses])
def test_no_rows_give_no_rows(rows, operator):
    assert operator(rows(["x"]).where("doc_id < 0")).count() == 0
