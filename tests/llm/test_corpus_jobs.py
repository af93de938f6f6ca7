"""Jobs over stored corpus tables against plain Python and the tokenizers library. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from ridelog.llm import corpus_jobs

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
LABELS = "doc_id bigint, quality int, toxic int"
ODD_TEXTS = [None, "", " \t\n", "12 !?", "one", "two words", "don't  STOP\n\n <|endoftext|> naïve 漢字 …'s", "again and " * 4000]


def left_out(doc_id, parts, part):
    return zlib.crc32(str(doc_id).encode()) % parts == part


def store(spark, folder, docs, labels=()):
    spark.createDataFrame([(k, text, lang, "web", len(text or "")) for k, text, lang in docs], DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(labels), LABELS).write.parquet(f"{folder}/labels.parquet")
    return folder


def by_id(frame):
    rows = {r.doc_id: r for r in frame.collect()}
    assert len(rows) == frame.count()
    return rows


@pytest.fixture
def odd_tables(spark, scratch):
    return store(spark, f"{scratch}/tables", [(3 * k + 1, text, "en") for k, text in enumerate(ODD_TEXTS)])


def test_encoded_documents_equal_the_library(spark, odd_tables):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = by_id(corpus_jobs.encode_documents(spark, odd_tables))
    for k, text in enumerate(ODD_TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        row = found.pop(3 * k + 1)
        sums = [hashlib.sha256(b).hexdigest() for b in (np.array(ids, "<u4").tobytes(), decoded.encode())]
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (len(ids), *sums), text
    assert not found


def test_stored_tokens_equal_the_library(spark, odd_tables):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found, start = by_id(corpus_jobs.store_token_ids(spark, odd_tables)), 0
    for k, text in enumerate(ODD_TEXTS):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        row = found.pop(3 * k + 1)
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())), text
        start += len(ids)
    assert not found


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_equal_brute_force(spark, scratch):
    draw = random.Random(5)
    base = [draw.choices("Alpha beta Gamma delta ÉTÉ zeta eta".split(), k=90) for _ in range(12)]
    texts = ODD_TEXTS + [" ".join(w if draw.random() > 0.01 else "other" for w in words) for words in base for _ in range(6)]
    prints = {7 * k + 2: fingerprint(text) for k, text in enumerate(texts)}
    group = {k: k for k in prints}
    for _ in prints:
        merged = {a: min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3) for a in prints}
        if merged == group:
            break
        group = merged
    tables = store(spark, f"{scratch}/tables", [(7 * k + 2, text, None) for k, text in enumerate(texts)])
    found = by_id(corpus_jobs.group_near_duplicates(spark, tables))
    assert {k: (r.fingerprint, r.component_id) for k, r in found.items()} == {k: (f"{prints[k]:016x}", group[k]) for k in prints}
    assert 1 < len(set(group.values())) < len(prints)


@pytest.mark.parametrize(
    "job, parts, part, threshold", [(corpus_jobs.score_quality, 3, 1, 0.5), (corpus_jobs.score_toxicity, 4, 2, 0.3), (corpus_jobs.identify_languages, 4, 2, None)]
)
def test_labels_left_out_never_change_a_score(spark, scratch, job, parts, part, threshold):
    draw = random.Random(9)
    docs, labels = [], []
    for k in range(240):
        bad = k % 3 == 0
        words = draw.choices("the river town bridge old narrow market".split(), k=40) + ["moron", "scum"] * bad
        docs.append((k, ("!! " if bad else " ").join(words), "aa" if bad else "bb"))
        labels.append((k, int(not bad), int(bad)))
    docs += [(1000, None, "aa"), (1001, "", "bb")]
    # The second table set contradicts every label of the part that is left out.
    turned = [(k, text, "cc" if left_out(k, parts, part) else lang) for k, text, lang in docs]
    turned_labels = [(k, 1 - q, 1 - t) if left_out(k, parts, part) else (k, q, t) for k, q, t in labels]
    found = by_id(job(spark, store(spark, f"{scratch}/tables", docs, labels)))
    again = by_id(job(spark, store(spark, f"{scratch}/turned", turned, turned_labels)))
    assert found == again and found.keys() == {k for k, _, _ in docs}
    assert all(r.held_out == left_out(k, parts, part) and 0 <= r.score <= 1 for k, r in found.items())
    if threshold is None:
        assert all(r.lang_pred == ("und" if not text else lang) for (_, text, lang), r in zip(docs, map(found.get, (d[0] for d in docs)), strict=True))
    else:
        assert all(r.predicted == int(r.score >= threshold) for r in found.values())
        assert {r.predicted for r in found.values()} == {0, 1}


@pytest.mark.parametrize(
    "job",
    [
        corpus_jobs.identify_languages,
        corpus_jobs.score_quality,
        corpus_jobs.encode_documents,
        corpus_jobs.store_token_ids,
        corpus_jobs.pseudonymise_documents,
        corpus_jobs.score_toxicity,
        corpus_jobs.group_near_duplicates,
        corpus_jobs.scan_document_licences,
        corpus_jobs.fill_in_middle,
        corpus_jobs.remove_repeated_strings,
    ],
)
def test_empty_tables_give_empty_results(spark, scratch, job):
    frame = job(spark, store(spark, f"{scratch}/tables", []))
    assert frame.columns[0] == "doc_id" and frame.collect() == []
