"""Document operators against brute force, on small made-up rows with odd ones among them."""

from __future__ import annotations

import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from parcelstar.llm import personal_data
from parcelstar.llm.contamination import find_leaks, without_leaks
from parcelstar.llm.license_rules import license_scan
from parcelstar.llm.license_sentences import RULES, SENTENCES
from parcelstar.llm.near_duplicates import near_duplicate_groups, without_near_duplicates
from parcelstar.llm.private_terms import personal_spans, redacted
from parcelstar.llm.source_mix import mix_sources, mixed_documents
from parcelstar.llm.token_counts import chunks, token_counts
from parcelstar.llm.token_files import token_index, write_token_files
from parcelstar.llm.pieces import PieceEncoder
from parcelstar.llm.storage import table_path
from parcelstar.llm.toxicity import fit_severity, graded

# Columns named like the operators' own, to see that they don't clash.
SCHEMA = "doc_id long, text string, source string, size long, set_id string, toxic string"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up texts: random ones, families of near copies, exact copies, and odd cases."""
    rng = random.Random(5)
    rows: list[str | None] = [None, "", " \n\t", "one", "One", "two words", "é ü", "x" * 70_000, " ".join(words(rng, 9000))]
    shared = words(rng, 60)
    for _ in range(12):
        rows.append(" ".join(words(rng, 80) + shared))
    for _ in range(4):
        base = words(rng, rng.randint(40, 120))
        for edits in range(9):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = words(rng, 1)[0]
            rows += [" ".join(copy)] * rng.choice([1, 1, 3])
    return dict(enumerate(rows, 7))


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, [None, "a", "b", "c"][i % 4], 1, "x", "y") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(documents):
    return documents.limit(0)


def groups_by_brute_force(texts) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, t in texts.items():
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in re.findall(r"[^\x20\x09-\x0D]+", t or "")]
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and label[b] < label[a]:
                    label[a], changed = label[b], True
    return {i: (len(s), label[i]) for i, s in sets.items()}


def test_near_duplicates_equal_brute_force(documents, texts, nothing):
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicate_groups(documents).collect()}
    expected = groups_by_brute_force(texts)
    assert found == expected
    kept = [r["doc_id"] for r in without_near_duplicates(documents.union(documents.where("doc_id = 20"))).collect()]
    assert sorted(kept) == sorted(i for i, (_, group) in expected.items() if i == group)
    assert near_duplicate_groups(nothing).count() == 0


def test_mix_meets_its_targets(documents, texts, nothing):
    rows = mix_sources(documents).collect()
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in texts.items()}
    assert {r["doc_id"]: r["size"] for r in rows} == sizes
    source = {i: (i % 4 == 0, "abc"[i % 4 - 1]) for i in sizes}  # null last
    names = sorted(set(source.values()))
    own = {s: sum(n for i, n in sizes.items() if source[i] == s) for s in names}
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)}
    target, free, left = {}, set(names), float(sum(own.values()))
    while free:  # share, cut at three times the size, share the rest again
        level = left / sum(weight[s] for s in free)
        over = {s for s in free if level * weight[s] > 3 * own[s]}
        for s in over or free:
            target[s] = float(3 * own[s]) if over else level * weight[s]
        left -= sum(target[s] for s in over)
        free = free - over if over else set()
    for s in names:
        mine = [r for r in rows if source[r["doc_id"]] == s]
        assert abs(sum(r["taken"] for r in mine) - target[s]) <= 1
        assert all(r["target"] == pytest.approx(target[s]) and r["taken"] <= 3 * r["size"] for r in mine)
    assert sorted(rows) == sorted(mix_sources(documents.repartition(5)).collect())
    mixed = mixed_documents(documents)
    assert mixed.columns == documents.columns
    assert sum(len((r["text"] or "").split()) for r in mixed.select("text").collect()) == sum(r["taken"] for r in rows)
    assert mix_sources(nothing).count() == 0 and mixed_documents(nothing).count() == 0


def test_licenses_follow_their_sentences(spark):
    clauses = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided "
               "that the following conditions\n are met:\n1. Redistributions of source code must retain the above copyright "
               "notice, this list of conditions and the following\n disclaimer.\n2. Redistributions in binary form must "
               "reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
               "documentation and/or other materials provided with the distribution.\n")
    names = ("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
             "products derived from this software without specific prior written permission.")
    cases = {clauses: ["BSD-2-Clause"], clauses + names: ["BSD-3-Clause"], names: [], "": [], None: [],
             "text | table\nLicensed under the Apache License, Version 2.0.\nReleased under the MIT License.": ["Apache-2.0", "MIT"],
             "We licensed it under the Apache License, Version 2.0, I think.": []}
    rows = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    found = {r["doc_id"]: r["licenses"] for r in license_scan(rows).collect()}
    assert found == dict(enumerate(cases.values()))


def test_official_headers_are_found_plain_and_in_comments(spark):
    gnu = ("This program is free software{0} you can redistribute it and/or modify\nit under the terms of the GNU General Public License as "
           "published by\nthe Free Software Foundation{1} either version {2} of the License, or\n(at your option) any later version.\n\n"
           "This program is distributed in the hope that it will be useful,\nbut WITHOUT ANY WARRANTY; without even the implied warranty "
           "of\nMERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the\nGNU General Public License for more details.")
    headers = {
        "GPL-3.0-or-later": gnu.format(":", ",", 3), "GPL-2.0-or-later": gnu.format(";", ";", 2),
        "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not "
                   "distributed with this\nfile, You can obtain one at https://mozilla.org/MPL/2.0/.",
        "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in compliance with '
                      "the License.\nYou may obtain a copy of the License at\n\n    http://www.apache.org/licenses/LICENSE-2.0",
        "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation "
               'files (the "Software"), to deal\nin the Software without restriction, including without limitation the rights\nto use, copy, '
               "modify, merge, publish, distribute, sublicense, and/or sell\ncopies of the Software, and to permit persons to whom the Software "
               "is\nfurnished to do so, subject to the following conditions:\n\nThe above copyright notice and this permission notice shall be "
               "included in all\ncopies or substantial portions of the Software.",
        "ISC": "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided "
               "that the above\ncopyright notice and this permission notice appear in all copies.",
        "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0\nInternational License.",
        "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0\nInternational License.",
        "CC-BY-NC-4.0": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0\nInternational License."}
    texts = {}
    for name, header in headers.items():
        named = "Copyright (c) 2020 Jane Doe\n\n" + header  # a made-up holder
        texts |= {(name, "plain"): named, **{(name, mark): "\n".join(f"{mark} {line}".rstrip() for line in named.split("\n")) for mark in (" *", "#", "//")}}
    rows = spark.createDataFrame([(f"{n} {m}", t) for (n, m), t in texts.items()], "doc_id string, text string")
    assert {r["doc_id"]: r["licenses"] for r in license_scan(rows).collect()} == {f"{n} {m}": [n] for n, m in texts}


def test_names_tags_and_titles_of_licenses(spark):
    gnu = ("Lamp {0} is free software{1} you can redistribute it and/or modify it under the terms of the GNU {2} General Public License as "
           "published by the Free Software Foundation, either version {3} of the License, or (at your option) any later version.")
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
           "conditions are met:\n\n* Redistributions of source code must retain the above copyright notice, this list of conditions and the "
           "following disclaimer.\n* Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
           "following disclaimer in the documentation and/or other materials provided with the distribution.\n* Neither the name of {} nor the "
           "names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.")
    title = "  GNU GENERAL PUBLIC LICENSE\n    Version 3, 29 June 2007\n\n Everyone may copy it.\n\n"
    cases = {  # made-up names of programs and companies
        "// SPDX-License-Identifier: MIT\nint main() {}": ["MIT"], "/* SPDX-License-Identifier: GPL-2.0+ */": ["GPL-2.0-or-later"],
        "# SPDX-License-Identifier: GPL-2.0\n": ["GPL-2.0-only"], "SPDX-License-Identifier: (MIT OR Apache-2.0)": ["MIT OR Apache-2.0"],
        gnu.format("two", ":", "Lesser", "2.1"): ["LGPL-2.1-or-later"], gnu.format("", ",", "Affero", "3"): ["AGPL-3.0-or-later"],
        bsd.format("Lamps, Inc."): ["BSD-3-Clause"], bsd.format("the University"): ["BSD-3-Clause"], title: ["GPL-3.0-only"],
        title + "How to Apply These Terms to Your New Programs\n\n" + gnu.format("", ":", "", "3"): ["GPL-3.0-only"],
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that "
        "the above copyright notice and this permission notice appear in all copies.": ["ISC"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "   Apache License\n  Version 2.0, January 2004\n http://www.apache.org/licenses/\n\n": ["Apache-2.0"],
        "The library is distributed under the Boost Software License, Version 1.0.": ["BSL-1.0"],
        "SPDX-License-Identifier: Lamp-1.0": [], "Lamp is free software you can use.": []}
    rows = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    found = {r["doc_id"]: r["licenses"] for r in license_scan(rows).collect()}
    assert found == dict(enumerate(cases.values()))
    assert license_scan(rows.limit(0)).count() == 0


def test_licenses_equal_a_plain_matcher(spark):
    """Random sequences of known and unknown sentences against the rules, applied one by one."""
    rng, names = random.Random(8), {i: s for s, i in SENTENCES.items()}
    pieces = [*(i for _, run in RULES for i in run), None]
    rows, expected = [], []
    for n in range(400):
        run = [i for _ in range(rng.randint(0, 3)) for i in rng.choice(RULES)[1]] + rng.choices(pieces, k=rng.randint(0, 4))
        rows.append((n, "\n".join(names.get(i, "an unknown sentence stands here") for i in run)))
        left, licenses = [i for i in run if i], set()
        for name, ids in RULES:
            at = 0
            while at + len(ids) <= len(left):
                if left[at:at + len(ids)] == ids:
                    left[at:at + len(ids)] = ["|"]
                    licenses.add(name)
                at += 1
        expected.append(sorted(licenses))
    found = {r["doc_id"]: r["licenses"] for r in license_scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == dict(enumerate(expected))


def test_token_files_round_trip(spark, documents, texts, nothing, tokenizer_dir):
    path = table_path(documents, "test-tokens")
    write_token_files(documents, f"{tokenizer_dir}/word_bpe_49k.json", path)
    found = {r["doc_id"]: tuple(r)[1:] for r in token_index(spark, path).collect()}
    tokenizer, start = Tokenizer.from_file(f"{tokenizer_dir}/word_bpe_49k.json"), 0
    for i, t in sorted(texts.items()):
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4")
        assert found[i] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    empty = table_path(documents, "test-tokens")
    write_token_files(nothing, f"{tokenizer_dir}/word_bpe_49k.json", empty)
    assert token_index(spark, empty).count() == 0


def test_token_counts_equal_the_tokenizer(documents, texts, nothing, tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    tokenizer = Tokenizer.from_file(path)
    expected = {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in texts.items()}
    for r in token_counts(documents, path).collect():
        assert r["n_tokens"] == expected[r["doc_id"]] and r["n_bytes"] == len((texts[r["doc_id"]] or "").encode())
        assert r["over_limit"] == (r["n_tokens"] > 512)
    assert token_counts(nothing, path).count() == 0


def test_pieces_and_chunks_encode_like_whole_texts(tokenizer_dir):
    rng = random.Random(2)
    parts = [" ", "  ", "\n", " \n", "\t", "a", "É", "H̱", "'s", "'", "<|endoftext|>", "1", "don't", "...", "Word,", "́", "İ", "漢字", "\x85"]
    odd = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(3000)]
    import pyarrow as pa
    for name in ("word_bpe_49k", "byte_bpe_50k"):
        pieces = PieceEncoder(f"{tokenizer_dir}/{name}.json", keep=500)
        assert [ids.tolist() for ids in pieces.encode(pa.array(odd))] == pieces.encode_whole(odd)
        for text in ("ab cd, ef's  gh\n\n" * 500, "x" * 3000 + " y" * 900, "x" * 5000, "'s'''" * 600 + " a" * 300):
            parts_of = list(chunks(pieces, text, 400, 10))
            assert "".join(parts_of) == text
            assert sum(pieces.encode_whole(parts_of), []) == pieces.encode_whole([text])[0]


def test_leaks_are_found_and_clean_documents_kept(spark, documents, texts):
    rng = random.Random(9)
    items = {k: " ".join(words(rng, n)) + ". " + " ".join(words(rng, 4)) for k, n in enumerate([12, 30, 50])}
    leaking = [(900 + k, " ".join(words(rng, 200)) + " " + t + "\n" + " ".join(words(rng, 90))) for k, t in items.items()]
    table = spark.createDataFrame([*items.items(), (8, None), (9, " ")], "item_id long, text string")
    rows = documents.select("doc_id", "text").union(spark.createDataFrame(leaking, "doc_id long, text string"))
    assert sorted((r["doc_id"], r["item_id"]) for r in find_leaks(rows, table).collect()) == [(900, 0), (901, 1), (902, 2)]
    assert {r["doc_id"] for r in without_leaks(rows, table).collect()} == set(texts)
    assert find_leaks(rows, table.limit(0)).count() == 0


def test_leaks_with_a_short_answer_and_glued_marks_are_found(spark):
    rng = random.Random(12)
    questions = [" ".join(words(rng, 20)) for _ in range(3)]
    table = spark.createDataFrame([(k, q + "? Der.") for k, q in enumerate(questions)] + [(7, "?!")], "item_id long, text string")
    around = [" ".join(words(rng, 40)) for _ in range(2)]
    copies = [questions[0] + "? Der.###", "\u201c" + questions[1] + "? Der.\u201d\u2026", questions[2][:40]]  # made-up junk around them
    rows = spark.createDataFrame([(k, f"{around[0]} {c} {around[1]} ?!") for k, c in enumerate(copies)], "doc_id long, text string")
    assert sorted((r["doc_id"], r["item_id"]) for r in find_leaks(rows, table).collect()) == [(0, 0), (1, 1)]


def test_severity_is_learned_and_ordered(spark, documents):
    rng = random.Random(4)
    bad = ["nitwit", "blockhead", "dimwit"]  # made-up training texts

    def text(grade: int) -> str:
        out = words(rng, rng.randint(20, 300)) + rng.choices(bad[:2], k=2 * (grade > 0)) + bad[2:] * (grade > 1)
        return " ".join(rng.sample(out, len(out)))

    grades = {i: rng.choice([0, 0, 0, 1, 2]) for i in range(900)}
    rows = spark.createDataFrame([(i, text(g)) for i, g in grades.items()], "doc_id long, text string")
    known = spark.createDataFrame([(i, g) for i, g in grades.items() if i % 3], "doc_id long, grade int")
    held_out = graded(rows.where("doc_id % 3 = 0"), fit_severity(rows, known)).collect()
    assert np.mean([r["toxic"] == (grades[r["doc_id"]] > 0) for r in held_out]) > 0.97
    by_grade = [np.mean([r["severity"] for r in held_out if grades[r["doc_id"]] == g]) for g in range(3)]
    assert by_grade[0] < 0.2 < by_grade[1] < by_grade[2]
    unlearned = graded(documents, fit_severity(documents, known.limit(0)))
    assert unlearned.where("toxic").count() == 0 and unlearned.count() == documents.count()


def test_personal_data_and_telling_words(spark):
    rows = [(1, "write to jo.doe@mail.example.com zebulon today"), (2, "ask zebulon jo.doe@mail.example.com today"),
            (3, "today 10.0.0.1 or 300.1.1.1"), (4, "card 4111 1111 1111 1111 or 4111 1111 1111 1112, phone +1 (988) 555-2485"),
            (5, None), (6, "today is today"), (7, "write today"), (8, "today")]  # made-up contacts
    found = {r["doc_id"]: r for r in personal_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1]["base"] == "email:9:32" and found[1]["spans"] == "email:9:32,term:33:40"
    assert found[3]["spans"] == "ip:6:14" and found[5]["spans"] == "" and found[6]["spans"] == ""
    assert (found[4]["n_card"], found[4]["n_phone"]) == (1, 1)
    clean = spark.createDataFrame([(rows[0][1], found[1]["spans"]), (None, "")], "text string, spans string")
    assert [r[0] for r in clean.select(redacted("text", "spans")).collect()] == ["write to <email> <term> today", None]


def test_base_spans_equal_the_plain_patterns():
    """Spans by form against the patterns, tried from left to right, on texts of random pieces."""
    def luhn(digits: str) -> bool:
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    def digits(s: str) -> str:
        return re.sub("[^0-9]", "", s)

    plain = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(digits(s)) <= 19 and luhn(digits(s))),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15)}
    rng = random.Random(6)
    pieces = ["a", "é", "@", ".", "-", " ", "+", "(", ")", "%", "\n", "1", "25", "256", "0.0", "4111 1111 1111 1111", "5500-0000-0000-0004",
              "jo@x.y", "+1 988 555", "10.0.0.1", "\u0663"]  # made-up fragments of contacts
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 12)))
        expected = {kind: [m.span() for m in re.finditer(pattern, text) if right(m.group())] for kind, (pattern, right) in plain.items()}
        assert {kind: list(spans) for kind, spans in personal_data.find(text).items()} == expected, text


def test_many_telling_words_are_joined_with_the_same_result(spark, documents):
    people = [(f"{n}@mail.example.com", f"Mx{n}") for n in ("ada", "bob", "cyd")]  # made-up contacts
    rows = [(i, f"{name} reads {mail} on day {i}. Ask {name}!") for i, (mail, name) in enumerate(people * 3)] + [(50, people[0][1]), (50, people[0][1]), (51, ""), (52, None)]
    table = documents.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    held, joined = (sorted(map(tuple, personal_spans(table, held_words=n).collect()), key=repr) for n in (1_000_000, 0))
    assert held == joined and sum("term" in r[-1] for r in held) >= 11
    assert all(personal_spans(table.limit(0), held_words=n).count() == 0 for n in (10, -1))


def test_telling_words_are_marked_everywhere(spark):
    mail = "jo.doe@mail.example.com"  # a made-up contact
    rows = [(1, f"Zebulon, of the office in town, reads {mail} daily. Zebulon's in."), (2, f"For Zebulon in the town office of ours: {mail}"),
            (3, "\u00bfIs it (Zebulon)?"), *((k, "the office in town of ours reads daily for it") for k in range(4, 9))]
    found = {r["doc_id"]: r["spans"] for r in personal_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1] == "email:38:61,term:0:7,term:69:76" and found[2] == "email:40:63,term:4:11" and found[3] == "term:8:15"
    assert not any(found[k] for k in range(4, 9))


def test_a_row_without_id_connects_its_neighbours(spark):
    base = [f"w{i}" for i in range(40)]
    end = base[:-3] + ["x1", "x2", "x3"]  # links with the text above and that below, which don't link
    both = ["y1", "y2", "y3"] + end[3:]
    rows = [(4, " ".join(base)), (None, " ".join(end)), (9, " ".join(both)), (9, None)]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, found.where("doc_id is not null").collect())) == [(4, 36, 4), (9, 0, 9), (9, 36, 4)]
    assert [r.component_id for r in found.where("doc_id is null").collect()] == [4]
