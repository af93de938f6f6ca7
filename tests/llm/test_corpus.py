"""Corpus operators against brute force, exact round trips and planted cases. All texts and data are made up for the tests."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ridelog.llm import bpe, components, decontaminate, language, licences, neighbours, pseudonyms, quality, simhash, token_files, toxicity

ODD_TEXTS = [None, "", "   ", "one", "don't  stop\n\n <|endoftext|> naïve 漢字 …'s", "word " * 3000, "x" * 20000]
DOC = "doc_id bigint, text string, score string"


def documents(spark, texts):
    """Documents with one repeated row, one without an id, and a column named like an output."""
    rows = [(k, text, "own") for k, text in enumerate(texts)]
    return spark.createDataFrame([*rows, *rows[:1], (None, "no id", "own")], DOC)


def tokenizer(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return bpe.read_definition(path), Tokenizer.from_file(path)


@pytest.mark.parametrize("name, encoder", [("byte_bpe_50k.json", bpe.FragmentCodec), ("word_bpe_49k.json", token_files.WordEncoder)])
def test_encoders_equal_the_library(name, encoder):
    definition, library = tokenizer(name)
    codec, draw = encoder(definition), random.Random(4)
    signs = [*"ab's tréÉ Σİ\n\t…’1.!-_|<>漢😀́", "<|endoftext|>", "'s", "'RE", " don't", "  "]
    texts = [t or "" for t in ODD_TEXTS] + ["".join(draw.choices(signs, k=draw.randint(0, 12))) for _ in range(3000)]
    for text in texts:
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == expected, text


def test_round_trip_of_odd_documents(spark):
    definition, _ = tokenizer("byte_bpe_50k.json")
    docs = documents(spark, ODD_TEXTS)
    rows = docs.select("text", bpe.round_trip(F.col("text"), definition).alias("coded")).collect()
    assert len(rows) == len(ODD_TEXTS) + 2
    assert all(row.coded.decoded == (row.text or "") for row in rows)


def test_encoder_remembers_few_fragments():
    codec, draw = bpe.FragmentCodec(tokenizer("byte_bpe_50k.json")[0]), random.Random(7)
    for _ in range(150):
        codec.encode("\n".join("".join(draw.choices("aeinorst", k=9)) for _ in range(1000)))
        assert len(codec._known) < 105_000


def test_token_files_keep_order_and_answer_ranges(spark, scratch):
    definition, library = tokenizer("word_bpe_49k.json")
    token_files.write_token_files(documents(spark, ODD_TEXTS), f"{scratch}/tokens", definition, end_id=1)
    rows = token_files.read_token_files(spark, f"{scratch}/tokens").orderBy("start").collect()
    assert [r.id for r in rows] == [None, 0, 0, 1, 2, 3, 4, 5, 6]
    at = 0
    for row in rows:
        text = "no id" if row.id is None else ODD_TEXTS[row.id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == [*library.encode(text, add_special_tokens=False).ids, 1]
        assert row.start == at
        at += len(row.ids) // 4
    assert {r.id for r in token_files.read_token_files(spark, f"{scratch}/tokens", 2, 3).collect()} == {2, 3}


def test_fingerprint_links_equal_brute_force(spark):
    draw = random.Random(1)
    base = [draw.getrandbits(64) for _ in range(40)]
    prints = {0, *base, *(b ^ sum(1 << k for k in draw.sample(range(64), draw.randint(1, 5))) for b in base for _ in range(6))}
    expected = {frozenset((a, b)) for a in prints for b in prints if a != b and (a ^ b).bit_count() <= 3}
    frame = spark.createDataFrame([(int(np.uint64(p).astype(np.int64)),) for p in prints], "fp bigint")
    links = [frozenset(x % 2**64 for x in row) for row in simhash.fingerprint_links(frame).collect()]
    assert set(links) == expected and len(links) == len(expected)


def test_components_of_a_chain_and_a_star(spark):
    pairs = [(k, k + 1) for k in range(30)] + [(100, k) for k in range(101, 140)] + [(7, 7)]
    found = {r.node: r.root for r in components.connected_components(spark.createDataFrame(pairs, "a bigint, b bigint")).collect()}
    assert found == {k: 0 for k in range(1, 31)} | {k: 100 for k in range(101, 140)}


def test_near_duplicates_keep_one_of_each_group(spark):
    docs = documents(spark, [None, "", "a b c d e", "A b  c d e", "something else entirely here"])
    groups = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(docs).collect() if r.doc_id is not None}
    assert groups == {0: 0, 1: 0, 2: 2, 3: 2, 4: 4}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {0, 2, 4, None}


def test_neighbours_reach_the_recall_of_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 16))
    vectors[100:140] = vectors[100]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16)]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = neighbours.nearest_neighbours(frame, frame.where("vec_id % 20 = 0"), k=10).collect()
    hits = 0
    for query in range(0, 3000, 20):
        scores = vectors @ vectors[query]
        order = [k for k in np.lexsort((np.arange(3000), -scores)) if k != query][:10]
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert all(abs(r.score - scores[r.id]) < 1e-9 for r in own)
        hits += len({r.id for r in own} & set(order))
    assert hits >= 0.9 * 1500


def test_pseudonyms_keep_formats_and_links(spark):
    text = "born 1987-02-28, card 4111111111111111, ip 97.51.17.173, call +1 (017) 555-7713, ann.b@mail.example.com."
    rows = documents(spark, [text, text, "nothing: 12 of 2024", None, ""])
    found = {r.doc_id: r.text for r in pseudonyms.pseudonymise_column(rows, "key").collect()}
    assert found[0] == found[1] != text
    assert (found[2], found[3], found[4]) == ("nothing: 12 of 2024", None, "")
    pattern = r"born (19|20)\d\d-\d\d-\d\d, card \d{16}, ip (\d+\.){3}\d+, call \+1 \(\d{3}\) \d{3}-\d{4}, \w+@mail\.invalid\."
    assert re.fullmatch(pattern, found[0])
    numbers = spark.range(1000).select(pseudonyms.permute_digits(F.lpad(F.col("id").cast("string"), 3, "0"), "key", "n").alias("n"))
    assert numbers.distinct().count() == 1000


def test_pseudonyms_of_european_numbers_and_written_dates(spark):
    # All numbers and dates are made up for the test.
    cases = ["+33 1 42 68 53 00", "06 12 34 56 78", "+49 30 901820", "+34 912 345 678", "+14155550132", "31/12/1985", "31.12.1985", "12/31/1985", "02/29/1984", "3782 822463 10005"]
    found = pseudonyms.pseudonymise_column(spark.createDataFrame([(c, f"see {c}, thanks") for c in cases], "own string, text string"), "key").collect()
    for row in found:
        assert row.text != f"see {row.own}, thanks"
        assert re.sub(r"\d", "0", row.text) == re.sub(r"\d", "0", f"see {row.own}, thanks")


def test_licences_by_sentence_rules(spark):
    mit = ". ".join(licences.SENTENCES[k].capitalize() for k in ("grant-free", "keep-notice")) + "."
    docs = documents(spark, [mit, "Text\nReleased under the MIT License.\nmore", "Licensed under CC BY-NC 4.0.", "a licence to drive", None])
    found = {r.doc_id: r.licences for r in licences.scan_licences(docs).collect()}
    assert found == {0: ["MIT"], 1: ["MIT"], 2: ["CC-BY-NC-4.0"], 3: [], 4: [], None: []}


def test_licence_lines_and_wrapped_texts_are_both_found(spark):
    mit = ". ".join(licences.SENTENCES[k] for k in ("grant-free", "keep-notice")) + "."
    text = "Tool\nReleased under the Apache License 2.0\n" + mit.replace(" ", "\n", 40)
    [row] = licences.scan_licences(spark.createDataFrame([(1, text)], "doc_id int, text string")).collect()
    assert (row.licences, row.sentences) == (["Apache-2.0", "MIT"], ["notice:Apache-2.0", "grant-free", "keep-notice"])


def test_common_licence_notices_and_texts(spark):
    cases = {
        "This project is licensed under the MIT License - see the LICENSE file for details": ["MIT"],
        "// SPDX-License-Identifier: MIT OR Apache-2.0\nint x;": ["Apache-2.0", "MIT"],
        "Released under the GNU GPL v3 or later.": ["GPL-3.0-or-later"],
        "This library is free software; you can redistribute it and/or\n * modify it under the terms of the GNU Lesser General Public\n * License as published by the "
        "Free Software Foundation; either\n * version 2.1 of the License, or (at your option) any later version.": ["LGPL-2.1-or-later"],
        "   Apache License\n  Version 2.0, January 2004\n  http://www.apache.org/licenses/": ["Apache-2.0"],
        "GNU GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007\n\nCopyright": ["GPL-3.0"],
        "This work is not licensed under the MIT License.": [],
    }
    found = licences.scan_licences(spark.createDataFrame([(t, t) for t in cases], "doc_id string, text string")).collect()
    assert {r.doc_id: r.licences for r in found} == cases


def test_longest_common_subsequence_equals_the_table():
    draw = random.Random(3)
    for _ in range(300):
        a, b = ([draw.randrange(5) for _ in range(draw.randint(0, 12))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert decontaminate.common_words(decontaminate._places(a), len(a), b) == table[-1][-1]


def made_up_text(draw, words, n):
    return " ".join(draw.choices(words, k=n)) + "."


def test_short_items_must_stand_unbroken(spark):
    texts = ["to be or what is it to not be, or so they say to us", "they say: to be, or not to be! and go", "be not to"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id int, text string")
    items = spark.createDataFrame([(1, "To be or not to be"), (2, "")], "item_id int, text string")
    assert [(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, items).collect()] == [(1, 1)]


def test_leaks_are_found_when_paraphrased(spark):
    draw = random.Random(6)
    words = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(3000)]
    items = [made_up_text(draw, words, 30) for _ in range(30)]
    changed = [" ".join(draw.choice(words) if k % 8 == 0 else w for k, w in enumerate(item.split())) for item in items]
    clean = [made_up_text(draw, words, 200) for _ in range(60)]
    docs = documents(spark, clean + [f"{clean[k]} {text} {clean[-k]}" for k, text in enumerate(changed)] + [None, ""])
    benchmark = spark.createDataFrame([*enumerate(items), (99, None), (98, "")], "item_id int, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, benchmark).collect()}
    assert found <= {(60 + k, k) for k in range(30)} and len(found) >= 27
    assert decontaminate.find_leaks(docs, benchmark.where("false")).count() == 0


def test_copies_of_short_items_are_found_among_many_items(spark):
    draw = random.Random(7)
    words = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(900)]
    items = [made_up_text(draw, words, 15) for _ in range(600)]
    around = [made_up_text(draw, draw.sample(words, 4), 60) for _ in items]
    docs = documents(spark, [f"{text} {item} {text}" for text, item in zip(around, items, strict=True)])
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, spark.createDataFrame([*enumerate(items)], "item_id int, text string")).collect()}
    assert {(k, k) for k in range(600)} <= found


def test_only_a_given_answer_must_be_repeated(spark):
    question = "how many wooden bridges cross the narrow river between both old harbour towns"
    docs = documents(spark, [f"{question}? Nobody knows.", f"{question}? Eleven."])
    benchmark = spark.createDataFrame([(1, f"{question}? Eleven.", "eleven")], "item_id int, text string, answer string")
    assert {r.doc_id for r in decontaminate.find_leaks(docs, benchmark).collect()} == {0, 1}
    assert {r.doc_id for r in decontaminate.find_leaks(docs, benchmark, answer_col="answer").collect()} == {1}


def test_classifiers_on_texts_kept_out(spark):
    draw = random.Random(8)
    tongues = {t: ["".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(300)] for t, letters in (("aa", "abcdeio"), ("bb", "klmnuvw"))}
    rows = []
    for k in range(600):
        tongue, bad, junk = draw.choice(["aa", "bb"]), k % 5 == 0, k % 3 == 0
        words = draw.choices(tongues[tongue], k=60) + ["moron", "pathetic"] * bad
        draw.shuffle(words)
        rows.append((k, ("!! " if junk else " ").join(words), tongue, int(not junk), int(bad)))
    rows += [(1000, None, "aa", None, None), (1001, "", None, 1, 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, quality int, toxic int")
    learned, kept_out = docs.where("doc_id % 4 != 2"), docs.where("doc_id % 4 = 2 and doc_id < 1000")
    models = language.train(learned), quality.train(learned), toxicity.train(learned)
    scored = kept_out.select("*", language.identify(F.col("text"), models[0]).alias("found")).collect()
    assert np.mean([r.found.lang_pred == r.lang for r in scored]) > 0.97
    texts = [r.text for r in scored]
    assert np.mean((models[1].score(texts) >= 0.5) == [r.quality for r in scored]) > 0.95
    assert np.mean([(models[2].score(t) >= 0.3) == bool(r.toxic) for t, r in zip(texts, scored, strict=True)]) > 0.95
    assert models[0].predict(None) == models[0].predict("123 !") == ("und", 0.0)
    assert all(0 <= s <= 1 for s in [*models[1].score([None, ""]), models[2].score(None), models[2].score("")])


def test_rows_without_an_id_go_only_when_linked_to_one_that_has(spark):
    text, other = "one two three four five six", "quite another text about something else"
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (None, text), (None, other), (None, other)], "doc_id int, text string")
    assert sorted((str(r.doc_id), r.text) for r in simhash.drop_near_duplicates(docs).collect()) == [("1", text), ("None", other)]


def test_equal_dates_stay_linked_however_written(spark):
    # All dates are made up for the test.
    cases = [("1985-12-31", "12/31/1985", "31.12.1985"), ("2001-04-09", "09/04/2001", "9-4-2001"), ("1984-02-29", "02/29/1984", "29/2/1984")]
    docs = spark.createDataFrame([(" and ".join(c),) for c in cases], "text string")
    for row in pseudonyms.pseudonymise_column(docs, "key").collect():
        iso, first, second = row.text.split(" and ")
        year, month, day = map(int, iso.split("-"))
        assert {int(n) for n in re.split("[/.-]", first)} == {int(n) for n in re.split("[/.-]", second)} == {year, month, day}
        assert row.text not in map(" and ".join, cases)


def test_social_security_pseudonyms_are_valid_and_distinct(spark):
    # All numbers are made up for the test.
    draw = random.Random(1)
    numbers = {f"{draw.choice([1, 665, 667, 899, draw.randrange(1, 666)]):03}-{draw.randrange(1, 100):02}-{draw.randrange(1, 10000):04}" for _ in range(1500)}
    found = {r.text for r in pseudonyms.pseudonymise_column(spark.createDataFrame([(n,) for n in numbers], "text string"), "key").collect()}
    assert len(found) == len(numbers)
    assert all(re.fullmatch(pseudonyms.PATTERNS["ssn"], n) for n in found)


def test_quality_without_labels_says_nothing(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id int, text string, quality int")
    model = quality.train(docs)
    assert model.score(["some text", None]).tolist() == [0.5, 0.5]


def test_licences_that_name_their_own_organisation(spark):
    bsd = ". ".join(licences.SENTENCES[k] for k in ("redistribute", "keep-source", "keep-binary", "no-endorsement")) + "."
    cases = {
        bsd.replace("copyright holder nor", "University of Example Labs, Inc. nor"): ["BSD-3-Clause"],
        bsd.replace("the name of the copyright holder nor", "the name of Example nor"): ["BSD-3-Clause"],
        "Distributed under the Boost Software License, Version 1.0.": ["BSL-1.0"],
        "This program and the accompanying materials are made available under the\nterms of the Eclipse Public License 2.0 which is available at\nhttps://www.eclipse.org": ["EPL-2.0"],
        licences.SENTENCES["zlib-grant"].capitalize() + ":\n\n1. The origin": ["Zlib"],
        "Released under the zlib license.": ["Zlib"],
    }
    found = licences.scan_licences(spark.createDataFrame([(t, t) for t in cases], "doc_id string, text string")).collect()
    assert {r.doc_id: r.licences for r in found} == cases


def test_pattern_voters_read_more_than_single_words():
    # All phrases are made up for the test.
    cases = {
        "you are all such idiots": [":address"],
        "what a moron!!": [":exclaim"],
        "MORON at work": [":shout"],
        "a loser, a loser": [":repeat"],
        "one day I'll hurt you": [":threat"],
        "what an id!ot": [":mask"],
        "b@st*rds": [":mask"],
        "I'll kill the process, then shut the door": [],
        "see or***, d13 and 10x for $5": [],
        "you will find the key": [],
        "": [],
    }
    lexicon = toxicity.Lexicon(sorted({*toxicity.PATTERNS, *(w + end for w in toxicity.INSULTS for end in (".", "s."))}))
    assert {text: [s for s in lexicon.find(text) if s.startswith(":")] for text in cases} == cases
    votes = toxicity.votes_of(lexicon.find("one day I'll hurt you"), [{"idiot."}])
    assert votes == [False, False, False, *(p == ":threat" for p in toxicity.PATTERNS)]
