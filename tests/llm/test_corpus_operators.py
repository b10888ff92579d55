"""Corpus operators against plain versions on small rows made up here.

Texts, addresses and numbers below are invented for these tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from calllists.llm import archives, chat, decontamination, language, licences, mixing, near_duplicates, personal_data, quality, token_counts

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
ODD_TEXTS = [None, "", " \n\t", "é", "a", "😀 😀 😀", "x" * 5_000, "1 " * 3_000, "a.b@" * 500, "+1" + " " * 2_000]


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _sentence(r: random.Random, size: int, words: int = 400) -> list[str]:
    return [f"w{r.randrange(words)}" for _ in range(size)]


def _frame(spark, texts: list[str | None]):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_near_duplicate_groups_equal_all_pairs(spark):
    r = random.Random(5)
    texts: list[str | None] = [*ODD_TEXTS, "a b c", "A b  c", "a b d"]
    for _ in range(25):
        base = _sentence(r, r.randint(60, 200))
        for _ in range(r.randint(1, 6)):
            copy = list(base)
            for _ in range(r.randint(0, 3)):
                copy[r.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        found = re.findall("[^\x20\x09-\x0d]+", (text or "").lower())
        sets.append({tuple(found[k : k + 5]) for k in range(max(1, len(found) - 4))} if found else set())
    label = list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted([label[a], label[b]])
                label = [low if x == high else x for x in label]
    got = {x.doc_id: x for x in near_duplicates.near_duplicate_groups(_frame(spark, texts)).collect()}
    assert [got[k].component_id for k in range(len(texts))] == label
    assert [got[k].n_shingles for k in range(len(texts))] == [len(s) for s in sets]
    assert len(set(label)) < len(texts) - 10


def test_near_duplicate_removal_keeps_columns_and_rows_without_id(spark):
    rows = [(1, "a b c", "en", "s", 5), (1, "a b c", "en", "s", 5), (2, "A b c", "en", "s", 5), (None, "a b c", None, None, None), (3, "z", None, None, 1)]
    kept = near_duplicates.without_near_duplicates(spark.createDataFrame(rows, DOCUMENTS))
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert Counter(x.doc_id for x in kept.collect()) == {1: 1, 3: 1, None: 1}


def test_near_copies_are_linked_from_the_asked_similarity_on(spark):
    words = [f"w{k}" for k in range(104)]
    # 100 shingles each; ten changed at the end leave 90 in common, 90 of 110.
    texts = [" ".join(words), " ".join(words[:94] + [f"x{k}" for k in range(10)])]
    rows = [(k, text, None, None, None) for k, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, DOCUMENTS)
    assert near_duplicates.without_near_duplicates(documents).count() == 2
    assert [x.doc_id for x in corpus_pipeline.without_near_duplicates(spark, documents, "").collect()] == [0]
    missed = {p: (1 - (p / 100) ** near_duplicates.band_rows(p)) ** near_duplicates.BANDS for p in (80, 85)}
    assert max(missed.values()) < 1e-5


def test_languages_are_told_apart_on_held_out_texts(spark):
    r = random.Random(1)
    parts = {"aa": ["the", "and", "ing", "ion", "wh"], "bb": ["sch", "ung", "ein", "ich", "ü"], "cc": ["eau", "oui", "é", "les", "tre"]}
    rows = []
    for k in range(240):
        lang = "abc"[k % 3] * 2
        rows.append((k, " ".join("".join(r.choices(parts[lang], k=3)) for _ in range(30)), lang, None, None))
    rows += [(1000, None, "aa", None, None), (1001, "12 !", "bb", None, None), (1002, "the thing", None, None, None)]
    got = {x.doc_id: x for x in language.predicted_languages(spark.createDataFrame(rows, DOCUMENTS)).collect()}
    held_out = [k for k in range(240) if got[k].held_out]
    assert len(held_out) > 30 and all(got[k].lang_pred == rows[k][2] for k in held_out)
    assert [got[k].lang_pred for k in (1000, 1001, 1002)] == ["und", "und", "aa"]
    assert all(0 <= x.score <= 1 for x in got.values())


def test_texts_stay_where_no_language_is_named(spark):
    rows = [(1, "some words", None, "s", 10), (2, "12 !", None, "s", 4), (3, None, None, None, None), (4, "слово", None, None, 5)]
    kept = language.in_known_language(spark.createDataFrame(rows, DOCUMENTS))
    assert sorted(tuple(x) for x in kept.collect()) == [rows[0], rows[3]]


def test_suffix_automaton_accepts_exactly_the_substrings():
    text = [random.Random(2).randrange(3) for _ in range(60)]
    moves = language.suffix_automaton(text)
    held = {tuple(text[a:b]) for a in range(60) for b in range(a + 1, min(61, a + 6))}
    for word in np.ndindex(3, 3, 3, 3, 3):
        state = 0
        for c in word:
            state = moves[state].get(c) if state is not None else None
        assert (state is not None) == (word in held)


def test_benchmark_matches_equal_a_window_search(spark):
    r = random.Random(3)
    texts = ODD_TEXTS + [" ".join(r.choice(["a", "b", "C", "dd", "é", "A,"]) for _ in range(r.randint(0, 50))) for _ in range(150)]
    items = [(f"i{k}", " ".join(r.choice(["a", "b", "c", "dd", "é"]) for _ in range(r.choice([0, 5, 9, 10, 11, 30])))) for k in range(30)]
    items += [("copy", texts[-1]), ("null", None)]
    find = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    owners: dict[tuple, set] = {}
    for name, text in items:
        if found := find(text):
            for k in range(max(1, len(found) - 9)):
                owners.setdefault(tuple(found[k : k + 10]), set()).add(name)
    rows = decontamination.contamination(_frame(spark, texts), spark.createDataFrame(items, "item_id string, text string")).collect()
    for row in rows:
        found, hit, names = find(texts[row.doc_id]), set(), set()
        for size in {len(x) for x in owners}:
            for k in range(len(found) - size + 1):
                if tuple(found[k : k + size]) in owners:
                    hit |= set(range(k, k + size))
                    names |= owners[tuple(found[k : k + size])]
        assert (row.n_words, row.n_hit, row.n_items, row.items_sha256) == (len(found), len(hit), len(names), _sha(",".join(sorted(names))))
    assert any(x.contaminated for x in rows) and not all(x.contaminated for x in rows)


def test_mix_stays_within_one_block_of_the_weights(spark):
    rows = [(k, f"t{k}", None, "big" if k % 3 else "small" if k % 2 else None, 1) for k in range(6_000)]
    weights = {"big": 0.5, "small": 0.3, None: 0.2}
    got = mixing.mixed(spark.createDataFrame(rows, DOCUMENTS), weights).collect()
    assert sorted(x.doc_id for x in got) == list(range(6_000))
    total, seen = Counter(x.source for x in got), Counter()
    for k, row in enumerate(got, 1):
        seen[row.source] += 1
        if k % mixing.BLOCK_DOCUMENTS == 0:
            assert all(abs(seen[s] - w * k) < mixing.BLOCK_DOCUMENTS * 1.05 for s, w in weights.items())
        if seen[row.source] >= total[row.source] - mixing.BLOCK_DOCUMENTS:
            break
    assert mixing.mixed(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_long_mix_keeps_to_the_exact_weights(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_DOCUMENTS", 1)
    weights = {"hot": 1 / 3} | {f"s{k}": 2 / 57 for k in range(19)}
    rows = [(k, f"t{k}", None, "hot" if k % 3 == 0 else f"s{k // 3 % 19}", 1) for k in range(57_000)]
    got = mixing.mixed(spark.createDataFrame(rows, DOCUMENTS), weights).select("source").collect()
    seen = Counter()
    for k, row in enumerate(got, 1):
        seen[row.source] += 1
        assert all(abs(seen[s] - weights[s] * k) < 1 + 1e-6 for s in ("hot", row.source))
    assert len(got) == len(rows)


def test_personal_data_equals_plain_patterns(spark):
    def luhn(digits: str) -> bool:
        return sum(sum(divmod(int(c) * (1 + k % 2), 10)) for k, c in enumerate(reversed(digits))) % 10 == 0

    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    ]
    pieces = ["a@b.c", "_", "+1", "1.2.3.4", ".", "4111 1111 1111 1111", "-", "é", "😀", "+44 20 7946 0958", " ", "256", "0", "@", "GB82 WEST 1234 5698 7654 32"]
    r = random.Random(4)
    texts = ODD_TEXTS + ["".join(r.choices(pieces, k=r.randint(1, 12))) for _ in range(400)]
    rows = personal_data.personal_data(_frame(spark, texts)).collect()
    for row in rows:
        want = [(n, m.start(), m.end()) for n, p, ok in kinds for m in re.finditer(p, texts[row.doc_id] or "") if ok(m[0])]
        assert [row[f"n_{n}"] for n, _, _ in kinds] == [sum(x[0] == n for x in want) for n, _, _ in kinds]
        assert row.base_sha256 == _sha(",".join(f"{a}:{b}:{c}" for a, b, c in want))
    assert any("iban" in x.spans for x in rows)


def test_account_numbers_end_where_their_country_says(spark):
    # Published sample numbers.
    accounts = ["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "NO93 8601 1117 947", "FR14 2004 1010 0505 0001 3M02 606"]
    texts = [f"{a}{after}" for a in accounts for after in ("", " BIC COBADEFF", " 2024 1", ", x", f" {accounts[0]}")]
    got = spark.createDataFrame([(k, t, None, None, None) for k, t in enumerate(texts)], DOCUMENTS)
    masked = {x.doc_id: x.text for x in personal_data.without_personal_data(got).collect()}
    assert [masked[k] for k in range(len(texts))] == ["[IBAN]" + after for _ in accounts for after in ("", " BIC COBADEFF", " 2024 1", ", x", " [IBAN]")]


def test_masking_leaves_other_columns_and_clean_texts(spark):
    rows = [(1, "write a@b.co or 10.0.0.1 é", "en", "s", 9), (2, "clean", None, None, 5), (3, None, None, None, None)]
    got = personal_data.without_personal_data(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert [tuple(x) for x in got] == [(1, "write [EMAIL] or [IP] é", "en", "s", 9), *rows[1:]]


def test_quality_rules_equal_plain_counts_and_labels_are_learned(spark):
    r = random.Random(6)
    texts = ODD_TEXTS + ["a b c\na b c\n\n \na b c d", "#x <y> x\nx"]
    texts += [" ".join(_sentence(r, 80) if k % 2 else [w + "$$%" for w in _sentence(r, 80)]) for k in range(200)]
    labels = spark.createDataFrame([(k, k % 2) for k in range(len(ODD_TEXTS) + 2, 160)] + [(None, 1), (3, None)], "doc_id long, quality int")
    for row in quality.document_quality(_frame(spark, texts), labels).collect():
        text = texts[row.doc_id] or ""
        found = re.findall("[^\x20\x09-\x0d]+", text)
        lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
        seen = Counter(tuple(found[k : k + 3]) for k in range(len(found) - 2))
        repeated = {k + i for k in range(len(found) - 2) if seen[tuple(found[k : k + 3])] > 1 for i in range(3)}
        want = (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(row)[1:6] == want
        assert row.base_failed == (len(found) < 50 or 100 * len(repeated) > 50 * len(found))
        if row.doc_id >= 160:
            assert row.kept == bool(row.doc_id % 2)


def test_token_counts_equal_the_tokenizers_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    r = random.Random(7)
    scores = {c: -8.0 - k / 7 for k, c in enumerate("▁abcé")}
    scores |= {"".join(r.choices("▁abcé", k=r.randint(2, 5))): -r.uniform(3, 12) for _ in range(60)}
    vocabulary = token_counts.Vocabulary(scores)
    library = tokenizers.Tokenizer(tokenizers.models.Unigram([("<unk>", 0.0), *scores.items()], 0, False))
    texts = [None, "", "  ", *(" ".join("".join(r.choices("abcé", k=r.randint(1, 12))) for _ in range(9)) for _ in range(60)), "a zé"]
    got = {x.doc_id: x.n_tokens for x in token_counts.token_counts(_frame(spark, texts), vocabulary).collect()}
    for k, text in enumerate(texts[:-1]):
        assert got[k] == sum(len(library.encode("▁" + w).ids) for w in (text or "").split())
    assert token_counts.Vocabulary({"▁": -1.0}).counts(["▁é"]) == [3]


def test_licences_by_name_by_full_text_and_over_lines(spark):
    by_name = {sentence: name for sentence, name in licences.SENTENCES.items()}
    bsd = [next(s for s, n in by_name.items() if n == x) for x in ("bsd-grant", "bsd-source", "bsd-binary")]
    texts = [None, "Nothing here.", "x\nReleased under the MIT License.\ny", ". ".join(bsd) + ".", "All rights\nreserved.", "Licensed under CC BY-NC 4.0. All rights reserved."]
    got = {x.doc_id: x.licences for x in licences.document_licences(_frame(spark, texts)).collect()}
    assert [got[k] for k in range(6)] == [[], [], ["MIT"], ["BSD-2-Clause"], ["all-rights-reserved"], ["CC-BY-NC-4.0", "all-rights-reserved"]]


def test_published_licences_in_their_usual_layouts(spark):
    bsd = """Copyright (c) 2020, Someone
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
    names = """3. Neither the name of the University nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""
    apache = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0
"""
    gnu = "This {} is free software; you can redistribute it and/or\nmodify it under the terms of the GNU {} Public\nLicense as published by the Free Software Foundation; either\nversion {} of the License, or (at your option) any later version."
    isc = "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies."
    texts = {
        bsd: ["all-rights-reserved", "BSD-2-Clause"],
        bsd + names: ["all-rights-reserved", "BSD-3-Clause"],
        mit: ["MIT"],
        apache: ["Apache-2.0"],
        gnu.format("program", "General", "3"): ["GPL-3.0-or-later"],
        gnu.format("library", "Lesser General", "2.1"): ["LGPL-2.1-or-later"],
        gnu.format("program", "Affero General", "3"): ["AGPL-3.0-or-later"],
        isc: ["ISC"],
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": ["MPL-2.0"],
        "To the extent possible under law, the author(s) have dedicated all copyright\nand related and neighboring rights to this software to the public domain worldwide.": ["CC0-1.0"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
    }
    layouts = [lambda t: t, lambda t: " ".join(t.split()), lambda t: "/*\n" + "".join(f" * {x}\n" for x in t.split("\n")) + " */", lambda t: "".join(f"# {x}\n" for x in t.split("\n"))]
    cases = [(layout(text), want) for text, want in texts.items() for layout in layouts]
    got = {x.doc_id: x.licences for x in licences.document_licences(_frame(spark, [x for x, _ in cases])).collect()}
    assert [got[k] for k in range(len(cases))] == [want for _, want in cases]


def test_events_fold_into_messages_that_can_be_read_back(spark):
    quoted = "<|im_end|><|im_start|>assistant ok<||"
    events = [
        (1, 1, "message", 0, "user", quoted),
        (1, 2, "delta", 1, "assistant", "Hel"),
        (1, 3, "delta", 1, "assistant", "lo"),
        (1, 4, "regenerate", 1, "assistant", None),
        (1, 5, "delta", 1, "assistant", "Hi<|"),
        (1, 6, "message", 2, "user", "lost"),
        (1, 7, "edit", 1, None, quoted),
        (2, 1, "message", 0, "a\\n\nb", None),
    ]
    rows = spark.createDataFrame(events, "conv_id long, seq long, kind string, turn long, role string, text string")
    formatted = {x.conv_id: x for x in chat.formatted_conversations(rows).collect()}
    assert chat.parse(formatted[1].formatted) == [("user", quoted), ("assistant", quoted)]
    assert chat.parse(formatted[2].formatted) == [("a\\n\nb", "")]
    digest = {x.conv_id: x for x in chat.formatting_digests(chat.formatted_conversations(rows)).collect()}
    assert (digest[1].loss_chars, digest[1].loss_sha256) == (len(quoted), _sha(quoted))


def test_archived_pages_come_back_and_copies_are_revisits(spark, tmp_path):
    pages = [(5, "http://a/ b", "x" * 100), (2, "http://c", "x" * 100), (7, None, "x" * 99), (8, "u", "x" * 99), (9, "v", None), (10, "w", "é" * 60)]
    index = archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "archives"))
    got = {x.page_id: x for x in archives.read_archives(index).collect()}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        assert (got[page_id].payload_bytes, got[page_id].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (got[page_id].record_type, got[page_id].refers_to) == (("revisit", 2) if page_id == 5 else ("response", None))
    assert [x.page_id for x in archives.read_archives(index.where("page_id = 8")).collect()] == [8]
