"""Corpus operators against brute force, library results and exact round trips.

All texts, addresses and numbers are made up for the tests.
"""

import datetime
import hashlib
import os
import random
import re
import struct
import textwrap
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from quayline.llm import near_dedup, repeated_text
from quayline.llm.components import connected_components
from quayline.llm.decontamination import find_leaks, without_leaks
from quayline.llm.license_scan import TEMPLATES, scan_licenses
from quayline.llm.near_dedup import near_duplicates
from quayline.llm.personal_data import FORMATS, KINDS, find_personal_data, redacted
from quayline.llm.quality_rules import COUNTS, judge_quality
from quayline.llm.repeated_text import remove_repeats
from quayline.llm.sentencepiece_codec import decode_documents, encode_documents
from quayline.llm.token_counts import token_counts
from quayline.llm.token_files import TokenFile, token_file_index, write_token_files
from quayline.llm.url_filters import judge_captures

RANDOM = random.Random(11)
WORDS = ["".join(RANDOM.choice("abcdefghilmnorstu") for _ in range(RANDOM.randrange(2, 9))) for _ in range(400)]
ODD = [None, "", "  \n\t ", "one", "é́ ĳ 漢字 😀", "x" * 30_000, "a b " * 8_000, "DON'T <|endoftext|> <s> ▁x  y z \x1f"]
SCHEMA = "doc_id long, text string, set_hash string, part int"  # two names that operators use inside


def prose(count):
    return " ".join(RANDOM.choice(WORDS) for _ in range(count))


def edited(text, every):
    words = text.split(" ")
    words[every // 2::every] = ["changed"] * len(words[every // 2::every])
    return " ".join(words)


def texts():
    base = [prose(RANDOM.randrange(20, 150)) for _ in range(25)]
    copies = [edited(text, 60) for text in base[:8]] + [edited(base[0], step) for step in range(12, 40)]
    glued = [prose(9) + " " + text[:RANDOM.randrange(40, 200)] + " " + prose(9) for text in base[8:16]]
    return [*ODD, *base, *copies, *glued, base[3], base[3]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, "x", 1) for k, text in enumerate(texts())]
    rows += [rows[20], (None, rows[21][1], None, None)]  # a repeated row and one without an id
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shingle_set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize("block", [near_dedup.BLOCK_DOCUMENTS, 3])
def test_near_duplicates_equal_all_pairs(docs, nothing, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK_DOCUMENTS", block)  # small blocks make groups of copies large ones
    rows = near_duplicates(docs, shingle_words=3, percent=85).collect()
    assert len(rows) == docs.count()
    sets = {r.doc_id: shingle_set(r.text, 3) for r in docs.collect() if r.doc_id is not None}
    leader = {k: k for k in sets}

    def find(k):
        while leader[k] != k:
            k = leader[k]
        return k

    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                leader[high] = low
    for row in rows:
        if row.doc_id is None:
            assert row.component_id is None and row.kept
        else:
            assert (row.n_shingles, row.component_id, row.kept) == (len(sets[row.doc_id]), find(row.doc_id), find(row.doc_id) == row.doc_id)
    assert near_duplicates(nothing).collect() == []


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 101), (7, 7), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    assert found == {k: 0 for k in range(41)} | {100: 100, 101: 100}


def test_repeats_equal_brute_force(docs, nothing):
    rows = remove_repeats(docs).collect()
    assert len(rows) == docs.count()
    plain = {r.doc_id: (r.text or "").encode() for r in docs.collect() if r.doc_id is not None}
    first, kept = {}, {}
    for doc in sorted(plain):
        text, cover = plain[doc], bytearray(len(plain[doc]))
        for k in range(len(text) - 49):
            if first.setdefault(text[k:k + 50], doc) < doc:
                cover[k:k + 50] = b"\1" * 50
        kept[doc] = (bytes(c for c, gone in zip(text, cover) if not gone), len([run for run in bytes(cover).split(b"\0") if run]))
    for row in rows:
        if row.doc_id is None:
            assert row.n_removed == 0
        else:
            assert (bytes(row.kept), row.n_spans) == kept[row.doc_id]
            assert row.kept_sha256 == hashlib.sha256(row.kept).hexdigest()
    assert remove_repeats(nothing).collect() == []


def test_texts_stay_in_place_while_anchors_are_compared(docs, monkeypatch):
    plans = {}
    monkeypatch.setattr(repeated_text, "stored", lambda df, name: plans.setdefault(name, df))
    remove_repeats(docs)
    assert "Join" not in plans["shared-anchors"]._jdf.queryExecution().optimizedPlan().toString()


def test_suffixes_are_sorted_in_bounded_portions(spark, monkeypatch):
    shared = [prose(12)[:60] for _ in range(40)]
    rows = [(k, prose(4) + passage + prose(4)) for k, passage in enumerate(shared * 3)]
    offered = repeated_text._surroundings(1)
    anchors = [repeated_text._short(repeated_text.anchors([text.encode()])[2]).tobytes() for _, text in rows]
    batch = pa.record_batch([[k for k, _ in rows], [text.encode() for _, text in rows], anchors], ["doc_id", "text", "found"])
    table = pa.Table.from_batches(offered(iter([batch])))
    table = table.filter(pc.equal(table.column("part"), 0))
    whole = repeated_text._covered(1)(table)
    sizes, sort = [], repeated_text.string_classes
    monkeypatch.setattr(repeated_text, "SORTED_BYTES", 2_000)
    monkeypatch.setattr(repeated_text, "string_classes", lambda text: sizes.append(len(text)) or sort(text))
    parted = repeated_text._covered(1)(table)
    assert len(sizes) > 5 and max(sizes) < 3_000
    spans = [set(zip(np.frombuffer(t["docs"][0].as_py(), np.int64).tolist(), map(tuple, np.frombuffer(t["found"][0].as_py(), np.int64).reshape(-1, 2).tolist()))) for t in (whole, parted)]
    assert spans[0] == spans[1] and {doc for doc, _ in spans[0]} == set(range(40, 120))


def test_equal_strings_share_a_class():
    text = np.frombuffer(bytes(RANDOM.choice(b"ab") for _ in range(3_000)), dtype=np.uint8)
    classes = repeated_text.string_classes(text, 11).tolist()
    strings = [text[k:k + 11].tobytes() for k in range(len(text) - 10)]
    pairs = set(zip(classes, strings))
    assert len(pairs) == len(set(strings)) == len({number for number, _ in pairs})


def test_token_counts_and_files_equal_the_library(spark, docs, nothing, tmp_path):
    from tokenizers import Tokenizer

    path = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    ids = {r.doc_id: library.encode(r.text or "", add_special_tokens=False).ids for r in docs.collect()}
    for row in token_counts(docs, path, 40).collect():
        assert (row.n_tokens, row.over_limit) == (len(ids[row.doc_id]), len(ids[row.doc_id]) > 40)

    folder = str(tmp_path / "ids")
    write_token_files(docs, folder, path, 2)
    rows = sorted(token_file_index(spark, folder).collect(), key=lambda r: r.start)
    assert len(rows) == docs.count()
    assert [r.doc_id for r in rows] == sorted((r.doc_id for r in docs.collect()), key=lambda d: (d is not None, d))
    start = 0
    for row in rows:
        expected = [*ids[row.doc_id], 2]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(expected), zlib.crc32(struct.pack(f"<{len(expected)}I", *expected)))
        start += len(expected)
    files = [TokenFile((tmp_path / "ids" / name).read_bytes()) for name in os.listdir(folder) if name.startswith("part") and (tmp_path / "ids" / name).stat().st_size]
    assert [found.tolist() for file in files if (found := file.find(12)) is not None] == [[*ids[12], 2]]
    damaged = bytearray(files[0].data)
    damaged[-13] ^= 1  # the last frame's checksum
    with pytest.raises(ValueError):
        TokenFile(bytes(damaged)).document(len(files[0]) - 1)
    write_token_files(nothing, folder + "-none", path, 2)
    assert token_file_index(spark, folder + "-none").collect() == []


def test_sentencepiece_equals_the_library(docs, nothing):
    import sentencepiece

    path = vocabulary("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    plain = {r.doc_id: r.text or "" for r in docs.collect()}
    for row in decode_documents(encode_documents(docs, path), path).collect():
        assert row.parity and row.ids == library.encode(plain[row.doc_id])
        assert row.decoded == plain[row.doc_id].replace("▁", " ")
    assert encode_documents(nothing, path).collect() == []


def test_leaks_exact_and_edited(spark, docs, nothing):
    items = [(k, prose(30)) for k in range(6)] + [(90, None), (91, "two words")]
    copy = [items[0][1].upper(), edited(items[1][1], 6), edited(items[2][1], 3), prose(30)]
    held = spark.createDataFrame([(500 + k, prose(40) + "\n" + text + ". " + prose(40), "", 0) for k, text in enumerate(copy)], SCHEMA).union(docs)
    tests = spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(held, tests).collect()} == {(500, 0), (501, 1)}
    clean = without_leaks(held, tests)
    assert clean.columns == held.columns and clean.count() == held.count() - 2
    assert find_leaks(nothing, tests).collect() == [] and find_leaks(docs, tests.limit(0)).collect() == []


def test_personal_data_formats_and_context(spark, docs, nothing):
    seeds = [f"Please call desk +1 (555) 010-{n} today" for n in range(1000, 1012)]
    rows = [*seeds, "Please call desk 555-0199 today", "It has 555-0199 pages", "It has 12345 pages", "Mail a@b.co_d@e.org or 10.0.0.256, 10.0.0.25",
            "pay 4000 0000 0000 0002 now", "9" * 50_000, "1 2 " * 20_000, "a@b" + ".c" * 20_000]
    found = find_personal_data(spark.createDataFrame([(k, text, "", 0) for k, text in enumerate(rows)], SCHEMA).union(docs))
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([ -]?[0-9])+", r"\+[0-9][ ().0-9-]+[0-9]"]
    got = {r.document.text: r for r in found.withColumn("clean", redacted(F.col("document.text"), "spans")).collect()}
    for text in rows[:17]:
        plain = [(m.start(), k, m.end()) for k in (0, 1, 3) for m in re.finditer(patterns[k], text) if "256" not in m[0]]
        assert [tuple(s) for s in got[text].base if s.kind != 2] == sorted(plain)
    assert [s.kind for s in got[rows[16]].base] == [KINDS.index("card")]
    assert got[rows[12]].clean == "Please call desk [CONTEXT] today"
    assert not got[rows[13]].spans or got[rows[13]].clean == "It has [CONTEXT] pages"
    assert got[rows[14]].clean == rows[14] and got[None].spans == []
    assert list(FORMATS) == ["email", "ip", "card", "phone"]
    assert find_personal_data(nothing).collect() == []


def test_texts_without_identifiers_are_not_shuffled(spark):
    docs = spark.range(0, 300, 1, 1).select(F.col("id").alias("doc_id"), F.concat(F.lit("write to ann@example.org about "), "id").alias("text"))
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as if all that is joined were large
    try:
        rows = find_personal_data(docs).collect()
    finally:
        spark.conf.set(threshold, usual)
    assert [r.document.doc_id for r in rows] == list(range(300))


def test_quality_counts_and_guarantee(spark, docs, nothing):
    good = [prose(60) for _ in range(400)]
    bad = [" ".join(word + "***" for word in text.split()) for text in good[:100]]
    rows = [(k, text, "en") for k, text in enumerate(good + bad)]
    rows += [(1000 + k, r.text, None) for k, r in enumerate(docs.collect())]
    labels = spark.createDataFrame([(k, int(k < 400)) for k in range(500)] + [(None, 1), (3, None)], "doc_id long, quality int")
    judged = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string"), labels).collect()
    for row in judged:
        text = row.document.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
        runs = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        seen, twice = set(), set()
        for run in runs:
            (twice if run in seen else seen).add(run)
        covered = {k + j for k, run in enumerate(runs) if run in twice for j in range(5)}
        counts = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert tuple(row[c] for c in COUNTS) == counts
        assert row.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
        if row.document.doc_id < 500:
            assert row.kept == (row.document.doc_id < 400)
    assert judge_quality(nothing.withColumn("lang", F.lit("en")), labels).collect() == []


def test_url_list_as_of_the_fetch(spark):
    day = lambda n: datetime.datetime(2025, 1, 1) + datetime.timedelta(days=n)
    entries = spark.createDataFrame([("Bad.example", True, day(10)), ("bad.example", False, day(20)), ("a.bad.example", True, day(15)), (None, True, day(1))], "domain string, listed boolean, changed_at timestamp")
    visits = [("http://x.bad.example/p", 9, None), ("http://x.bad.example:80/p", 10, "bad.example"), ("https://u@A.BAD.example", 16, "a.bad.example"),
              ("http://bad.example.", 20, None), ("http://a.bad.example", 25, "a.bad.example"), ("http://notbad.example", 12, None), ("bad.example", 12, None), (None, 12, None)]
    captures = spark.createDataFrame([(url, day(n), expected) for url, n, expected in visits], "url string, fetched_at timestamp, host string")
    rows = judge_captures(captures, entries).collect()
    assert len(rows) == len(visits)
    assert all(r.listed_domain == r.capture.host and r.blocked == (r.capture.host is not None) for r in rows)
    assert judge_captures(captures.limit(0), entries).collect() == []


def test_licenses_by_notice_and_folder(spark):
    files = [("a/LICENSE", "Released under the MIT License.", "MIT", "notice"), ("a/b/c/code.py", "x = 1", "MIT", "folder"),
             ("a/b/COPYING", "This work is licensed under the GNU General Public License, version 3.", "GPL-3.0", "notice"),
             ("a/b/d.py", None, "GPL-3.0", "folder"), ("ab/e.py", "", None, None), ("f.py", "# Licensed under the Apache License, Version 2.0\nx", "Apache-2.0", "notice"),
             ("f2.py", "The license plate was green", None, None), (None, "text", None, None)]
    table = spark.createDataFrame(files, "path string, text string, license string, origin string")
    for row in scan_licenses(table).collect():
        expected = (row.file.license, row.file.origin)
        if row.file.path == "a/b/c/code.py":
            expected = ("GPL-3.0", "folder")  # a/b is nearer than a
        assert (row.license, row.origin) == expected
    assert scan_licenses(table.limit(0)).collect() == []


def test_restricted_and_unknown_licenses_are_not_inherited_over(spark):
    files = [("a/LICENSE", "Released under the MIT License.", "MIT", "notice"), ("a/plain.txt", "text", "MIT", "folder"),
             ("a/nc.txt", "text\nLicensed under CC BY-NC 4.0.", "CC-BY-NC-4.0", "notice"),
             ("a/long.txt", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", "CC-BY-NC-4.0", "notice"),
             ("a/by.txt", "This work is licensed under a Creative Commons Attribution 4.0 International License.", "CC-BY-4.0", "notice"),
             ("a/own.txt", "Use is subject to the Example Corporation evaluation license.", "unknown", "notice"),
             ("a/owner.py", "# Copyright 2024 Example Corporation", "MIT", "folder"), ("a/mention.txt", "The license plate was green", "MIT", "folder")]
    table = spark.createDataFrame(files, "path string, text string, license string, origin string")
    rows = scan_licenses(table).collect()
    assert {r.file.path: (r.license, r.origin) for r in rows} == {path: (name, origin) for path, _, name, origin in files}
    assert all((r.similarity is None) == (r.license == "unknown") for r in rows)


def test_full_license_texts_and_wrapped_headers(spark):
    texts = dict(TEMPLATES)  # the last template of each licence is its full text
    def comment(name, start):
        header = next(text for known, text in TEMPLATES if known == name and text.startswith(start) and "WARRANT" in text)
        return "\n".join("# " + line for line in textwrap.wrap(header, 60)) + "\n\nimport os\n"
    files = [(f"{name}/COPYING", "Copyright (c) 2020 Example\n\n" + texts[name], name, "notice") for name in ("GPL-2.0", "GPL-3.0", "BSD-2-Clause", "BSD-3-Clause", "MIT", "MPL-2.0", "LGPL-2.1")]
    files += [("h/gpl2.py", comment("GPL-2.0", "This program"), "GPL-2.0", "notice"), ("h/apache.py", comment("Apache-2.0", "Licensed"), "Apache-2.0", "notice"),
              ("h/mpl.c", "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed with this\n * file, You can obtain one at http://mozilla.org/MPL/2.0/. */\nint x;", "MPL-2.0", "notice"),
              ("h/bsd.c", "/*\n * Copyright (c) 2020 Example\n *\n * " + texts["BSD-3-Clause"].replace("\n", "\n * ") + "*/\nint x;", "BSD-3-Clause", "notice"),
              ("n/nd.txt", "CC BY-NC-ND 3.0", "CC-BY-NC-ND-3.0", "notice"), ("GPL-2.0/x/code.py", "x = 1", "GPL-2.0", "folder"),
              ("MIT/own/LICENSE", "You may look at this text on Sundays only.", "unknown", "notice"), ("MIT/own/code.py", "x = 1", "unknown", "folder")]
    table = spark.createDataFrame(files, "path string, text string, license string, origin string")
    assert {r.file.path: (r.license, r.origin) for r in scan_licenses(table).collect()} == {path: (name, origin) for path, _, name, origin in files}


def best_alignment(item, passage):
    above, best = [0] * (len(passage) + 1), 0
    for word in item:
        row = [0]
        for k, other in enumerate(passage):
            row.append(max(0, above[k] + (1 if word == other else -1), above[k + 1] - 1, row[k] - 1))
        above, best = row, max(best, *row)
    return (1 + best / len(item)) / 2


def test_leaks_with_isolated_runs_equal_full_alignment(spark):
    short, long = [f"s{k}" for k in range(15)], [f"l{k}" for k in range(30)]
    copies = [[word if k not in (3, 7, 11) else "changed" for k, word in enumerate(short)],
              [word for k in range(0, 30, 3) for word in (*long[k:k + 3], "added")][:-1]]
    held = [(k, " ".join(["x"] * 50 + copy + ["y"] * 50)) for k, copy in enumerate(copies)]
    items = [(0, " ".join(short)), (1, " ".join(long))]
    found = find_leaks(spark.createDataFrame(held, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    expected = {(k, k): best_alignment(items[k][1].split(), held[k][1].split()) for k in (0, 1)}
    assert min(expected.values()) >= 0.8
    assert {(r.doc_id, r.item_id): r.similarity for r in found} == pytest.approx(expected)


def test_personal_data_beside_labels_and_before_words(spark):
    # Made-up numbers.
    rows = [f"Name\nPhone: +1 (555) 010-{n}\nend" for n in range(1000, 1012)] + [f"+1 (555) 011-{n} answers daily" for n in range(1000, 1012)]
    expected = {"Phone: 555-0199": "Phone: [CONTEXT]", "Name\n  Phone: 555-0198\nx": "Name\n  Phone: [CONTEXT]\nx", "555-0197 answers daily": "[CONTEXT] answers daily", "Pages: 12345": "Pages: 12345"}
    table = spark.createDataFrame([(text,) for text in [*rows, *expected]], "text string")
    clean = find_personal_data(table).select("document.text", redacted(F.col("document.text"), "spans").alias("clean")).collect()
    assert {r.text: r.clean for r in clean if r.text in expected} == expected


def test_leak_of_an_item_that_repeats_a_run_keeps_its_start(spark):
    item = [f"r{k}" for k in range(30)]
    item[15:18] = item[:3]
    copy = [word if k not in (2, 5, 8, 11, 14) else "changed" for k, word in enumerate(item)]
    held = spark.createDataFrame([(0, " ".join(["x"] * 50 + copy + ["y"] * 50))], "doc_id long, text string")
    found = find_leaks(held, spark.createDataFrame([(0, " ".join(item))], "item_id long, text string")).collect()
    assert [r.similarity for r in found] == pytest.approx([best_alignment(item, copy)])
