"""Each corpus operation against brute force, an exact round trip or held-out accuracy, on small and odd rows."""

import base64
import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridlens.llm import bpe, decontamination, graph, lattice_lm, license_scan, metric_tree, near_duplicates, token_files, warc
from gridlens.llm.language_id import identify_language, train_language_filters
from gridlens.llm.surrogates import replace_personal_data

SCHEMA = "doc_id bigint, text string, lang string, n_replaced string, score string, ids string"
FOLDER = os.environ["TOKENIZER_DIR"]


def prose(seed: int, n: int, letters: str = "abcdefghij") -> str:
    """Made-up words."""
    chance = random.Random(seed)
    return " ".join("".join(chance.choices(letters, k=chance.randint(1, 4))) for _ in range(n))


def table(spark, texts, langs=None):
    """Documents with an id per text; the last columns only clash with names that operations use."""
    langs = langs or [None] * len(texts)
    return spark.createDataFrame([(i, t, x, "a", "b", "c") for i, (t, x) in enumerate(zip(texts, langs, strict=True))], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    base = prose(1, 60)
    near = [" ".join(w if i != j * 7 else "new" for i, w in enumerate(base.split())) for j in range(1, 5)]
    odd = [None, "", "  \n\t ", "one", "two words", "One", "a b  c \n d", "x" * 30_000, "Ünï çødé <|endoftext|> ok's 12"]
    return [base, base, base.upper(), *near, *odd, prose(2, 3000), prose(3, 5), prose(3, 5)]


def components_by_hand(texts, size, percent):
    sets, parent = [], list(range(len(texts)))
    for text in texts:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w)} if 0 < len(w) < size else {tuple(w[i : i + size]) for i in range(len(w) - size + 1)} if w else set())
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = sorted((parent[i], parent[j]), reverse=True)
                parent = [new if p == old else p for p in parent]
    return {i: (len(s), p) for i, (s, p) in enumerate(zip(sets, parent, strict=True))}


@pytest.mark.parametrize("block", [1000, 3])
def test_near_duplicates(spark, texts, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)  # small blocks take the way of large groups
    rows = near_duplicates.near_duplicates(table(spark, texts), shingle=3, similarity=0.85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == components_by_hand(texts, 3, 85)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)


def test_near_duplicates_of_rows_without_id_or_rows(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (4, "a b c"), (4, "a b c")], "doc_id bigint, text string")
    rows = near_duplicates.near_duplicates(docs).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in rows) == [(0, 0, True)] * 2 + [(4, 4, True)] * 2
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 60), (70, 70)], "a bigint, b bigint")
    found = {r["node"]: r["component"] for r in graph.components(links).collect()}
    assert found == {**dict.fromkeys(range(1, 41), 1), 50: 50, 60: 50}


def test_encoding_and_decoding(spark, texts):
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for row in bpe.decode(bpe.encode(table(spark, texts), path), path).collect():
        ids = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert row["ids"] == ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize(("name", "before"), [("word_bpe_49k.json", ""), ("byte_bpe_50k.json", " ")])
def test_encoding_by_words_equals_encoding_whole_texts(name, before):
    chance = random.Random(3)
    bits = [" ", " ", "  ", "\n", "\t ", "\x0b", "\xa0", "\x01", "\x1c", "Ġ", "it's", "The", "é", "e\u0301", "12", "...", "<|endoftext|>", "日本", "🙂", "\u2028", "a b"]
    odd = ["".join(chance.choices(bits, k=chance.randint(0, 30))) for _ in range(1500)]
    library = Tokenizer.from_file(os.path.join(FOLDER, name))
    plain = bpe.WordTable(library, before)
    known = ["The", "it's", "12", "é", "..."]
    frequent = pa.table({"word": pa.array(known), "ids": pa.array(plain.encode_words(known), pa.binary())})
    for words in (plain, bpe.WordTable(library, before, frequent)):
        ids, ends = words.encode(odd)
        wanted = [x.ids for x in library.encode_batch(odd, add_special_tokens=False)]
        assert [x.tolist() for x in np.split(ids, ends[:-1])] == wanted


def test_columns_of_words_are_encoded_part_by_part(monkeypatch):
    table = bpe.WordTable(Tokenizer.from_file(os.path.join(FOLDER, "word_bpe_49k.json")))
    words, sizes, encode_words = [f"w{i}" for i in range(25_000)], [], table.encode_words
    monkeypatch.setattr(table, "encode_words", lambda part: sizes.append(len(part)) or encode_words(part))
    assert table.encode_column(pa.array(words)).to_pylist() == encode_words(words)
    assert max(sizes) <= 10_000


def test_token_files(spark, texts, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 100)
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    library, start = Tokenizer.from_file(path), 0
    files = token_files.write_token_files(table(spark, texts).repartition(3), path, end_id=2)
    for row in sorted(token_files.read_token_files(files).collect()):
        ids = [*library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids, 2]
        assert tuple(row)[1:] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert token_files.read_token_files(token_files.write_token_files(table(spark, texts).limit(0), path, 2)).count() == 0


def test_packed_integers_of_all_sizes():
    numbers = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 7], np.uint32)
    control, data = token_files.pack(numbers)
    assert len(control) == 3 and len(data) == 1 + 1 + 2 + 2 + 3 + 3 + 4 + 4 + 1
    assert (token_files.unpack(control, data, 9) == numbers).all()


def test_archives(spark):
    payloads = ["<p>same</p>", None, "", "<p>same</p>", "é\r\n\r\nWARC/1.1", "x" * 100_000, "<p>same</p>"]
    pages = spark.createDataFrame([(i, None if i else "http://a.example/ b\n", p) for i, p in enumerate(payloads)], "page_id bigint, url string, html string")
    files = warc.write_archives(pages)
    rows = {r["page_id"]: tuple(r)[1:] for r in warc.read_archives(files).collect()}
    last = {p or "": i for i, p in enumerate(payloads)}
    for i, payload in enumerate(payloads):
        data = (payload or "").encode()
        digest, response = base64.b32encode(hashlib.sha1(data).digest()).decode(), last[payload or ""]
        assert rows[i] == (len(data), digest, *(("response", None) if i == response else ("revisit", response)))
    assert warc.read_archives(warc.write_archives(pages.limit(0))).count() == 0


def test_largest_inner_products(spark, monkeypatch):
    monkeypatch.setattr(metric_tree, "TREE_VECTORS", 150)
    monkeypatch.setattr(metric_tree, "PAGE", 8)
    numbers = np.random.default_rng(5).integers(-40, 40, (400, 6))
    numbers[100:180] = numbers[100]  # ties
    rows = [(i, v) for i, v in enumerate(numbers.tolist())]
    monkeypatch.setattr(metric_tree, "TREES", 2)
    odd = [*rows[:30], (None, [1] * 6), (900, None), (901, [None] * 6)]  # repeated rows, nulls
    vectors = spark.createDataFrame([*rows, *odd], "vec_id bigint, vector array<bigint>")
    vectors = vectors.withColumns({name: F.lit("clash") for name in ("id", "part", "score", "file")})
    found = metric_tree.top_inner_products(vectors, vectors.where("vec_id % 20 = 0"), 5).collect()
    wanted = set()
    for q in range(0, 400, 20):
        scores = numbers @ numbers[q]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:5]
        wanted |= {(q, r, int(i), int(scores[i])) for r, i in enumerate(best, 1)}
    assert set(map(tuple, found)) == wanted
    assert metric_tree.top_inner_products(vectors.limit(0), vectors, 5).count() == 0


def test_marginal_sums_over_all_segmentations():
    pieces = lattice_lm.read_pieces(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))
    pieces.weights[:] = -3.0

    def by_hand(text: bytes) -> float:
        sums = [1.0]
        for end in range(1, len(text) + 1):
            sums.append(sum(sums[i] * np.exp(-3) for i in range(end) if lattice_lm._rolled(np.frombuffer(text[i:end], np.uint8)[None])[0, -1] in pieces.hashes[end - i - 1]))
        return np.log(sums[-1])

    words = [b"the", b"therein", b"\xff\x00q"]
    assert np.allclose(lattice_lm.marginal(words, pieces), [by_hand(b" " + w) for w in words])


def test_long_words_are_spelled_like_others(monkeypatch):
    pieces = lattice_lm.read_pieces(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))
    pieces.weights = np.log(np.random.default_rng(3).dirichlet(np.ones(len(pieces.weights))))
    words = [b"a", b"international", "größenwahn".encode(), b"\x00\xff", b"ab" * 30]
    scores, counts = lattice_lm.marginal(words, pieces), lattice_lm.expected_counts(words, pieces)
    monkeypatch.setattr(lattice_lm, "TOGETHER_BYTES", 0)
    assert np.allclose(lattice_lm.marginal(words, pieces), scores)
    assert np.allclose(lattice_lm.expected_counts(words, pieces), counts)
    text = b"textwithoutanyspace" * 10_000
    assert np.isfinite(lattice_lm.marginal([text], pieces)).all()
    assert lattice_lm.expected_counts([text], pieces).sum() <= len(text) + 1


def test_language_model(spark, texts):
    docs = table(spark, texts)
    rows = lattice_lm.score_documents(docs, "doc_id % 3 > 0", os.path.join(FOLDER, "byte_bpe_50k.tiktoken")).collect()
    tokens = {i: [*(t or "").encode().lower().split(), b" end"] for i, t in enumerate(texts)}
    counts = collections.Counter(w for i, t in tokens.items() if i % 3 for w in t)
    total = sum(counts.values())
    assert len(rows) == len(texts)
    for r in rows:
        own = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(w in counts for w in own), total)
        assert np.isclose(r["base_score"], sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own))
        assert -np.inf < r["score"] < 0
    assert lattice_lm.score_documents(docs.limit(0), "true", os.path.join(FOLDER, "byte_bpe_50k.tiktoken")).count() == 0


def test_language_identification(spark):
    made = [(prose(i, 40, "abcdeö" if i % 2 else "mnopqé"), "xx" if i % 2 else "yy") for i in range(80)]
    known = table(spark, *zip(*made, strict=True))
    filters = train_language_filters(known.where("doc_id < 60"))
    found = {r["doc_id"]: r for r in identify_language(known, filters).collect()}
    assert all(found[i]["lang_pred"] == made[i][1] and found[i]["score"] > 0.8 for i in range(60, 80))
    odd = identify_language(table(spark, [None, "", "12 !?", "a", "ab " * 200_000]), filters).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in odd][:3] == ["und"] * 3
    assert {r["lang_pred"] for r in odd[3:]} <= {"xx", "yy"} and odd[0]["score"] == 0
    for unlabelled in (known.limit(0), known.withColumn("lang", F.lit(None).cast("string"))):
        rows = identify_language(known, train_language_filters(unlabelled)).collect()
        assert len(rows) == 80 and {(r["lang_pred"], r["score"]) for r in rows} == {("und", 0)}


def test_more_languages_than_bits_in_a_word(spark):
    made = [(prose(i, 60, "".join(chr(0x4E00 + 8 * (i % 70) + j) for j in range(8))), f"l{i % 70:02}") for i in range(210)]
    known = table(spark, [*(t for t, _ in made), ""], [*(x for _, x in made), "without letters"])
    found = identify_language(known, train_language_filters(known.where("doc_id < 140 or text = ''"))).where("text != ''").collect()
    assert {r["doc_id"]: r["lang_pred"] for r in found} == {i: x for i, (_, x) in enumerate(made)}


def test_copies_teach_a_language_once(spark):
    often, once = prose(1, 40, "abcde"), prose(2, 40, "mnopq")
    filters = train_language_filters(table(spark, [often] * 100 + [once, once], ["xx"] * 101 + ["yy"]))
    found = identify_language(table(spark, [once]), filters).first()
    assert found["lang_pred"] == "xx" and 0.45 < found["score"] < 0.55  # both languages use its letters


def test_leaks(spark):
    items = [prose(100 + i, 30) for i in range(4)]
    edited = [w if i % 8 else "changed" for i, w in enumerate(items[1].split())]
    texts = [prose(7, 50) + " " + items[0].upper() + "\n" + prose(8, 50), " ".join(edited), prose(9, 400), None, "", items[2][:20], items[0]]
    benchmark = spark.createDataFrame([*enumerate(items), (8, None), (9, "two words"), (0, items[0])], "item_id bigint, text string")
    found = decontamination.benchmark_leaks(table(spark, texts), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(0, 0), (1, 1), (6, 0)}
    assert all((r["score"] == 1) == (r["item_id"] == 0) for r in found)
    assert decontamination.benchmark_leaks(table(spark, texts), benchmark.limit(0)).count() == 0


def test_leaks_beside_exact_copies(spark):
    items = [prose(200 + i, 40, "abcdefghijklmnopqrstuvwxyz") for i in range(6)]
    edited = [" ".join("changed" if i % 5 == 4 else w for i, w in enumerate(x.split())) for x in items]
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id bigint, text string")
    found = decontamination.benchmark_leaks(table(spark, [*items, *items, *edited]), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(i, i % 6) for i in range(18)}
    assert all(r["score"] == 1 if r["doc_id"] < 12 else 0.5 < r["score"] < 1 for r in found)


def test_phrase_of_all_items_makes_no_pairs(spark, monkeypatch):
    phrase = "which of the following answers is right"
    items = [f"{phrase} {prose(300 + i, 12, 'abcdefghijklmnopqrstuvwxyz')}" for i in range(40)]
    texts = [f"{prose(i, 30)} {phrase} {prose(i + 1, 30)}" for i in range(60)] + [items[3], phrase]
    benchmark = spark.createDataFrame([*enumerate([*items, phrase])], "item_id bigint, text string")
    pairs = spark.sparkContext.accumulator(0)
    aligned = decontamination._aligned

    def counted(batches, least):
        for batch in aligned((pairs.add(b.num_rows) or b for b in batches), least):
            yield batch

    monkeypatch.setattr(decontamination, "_aligned", counted)
    found = decontamination.benchmark_leaks(table(spark, texts), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(60, 3), *((i, 40) for i in range(62))}
    assert pairs.value < 200


def test_local_alignment():
    assert decontamination.local_alignment(np.array([9, 1, 2, 3, 9, 4]), np.array([1, 2, 3, 4])) == 7
    assert decontamination.local_alignment(np.array([5]), np.array([1])) == 0


# People, addresses, numbers and keys below are made up for the tests.
MAIL, PHONE, CARD, KEY = "ann.b7@mail.example.com", "+1 (743) 555-3824", "4111 1111 1111 1111", "AKIA" + "B7" * 8


def test_surrogates(spark):
    texts = [
        f"Mail {MAIL}, call {PHONE}.", f"{MAIL.upper()} or 10.1.2.3 or 10.1.2.4", f"Card {CARD}; password=abc12345xyz {KEY}",
        "Mrs. Anna Smith met Mr. John Smith and Mrs. Smith; госпожа Анна Петрова", "No data in 2025, version 4.0.", None, "",
    ]
    docs = table(spark, texts)
    new = {r["doc_id"]: (r["text"], r["n_replaced"]) for r in replace_personal_data(docs, "key").collect()}
    assert [new[i][1] for i in range(7)] == [2, 3, 3, 4, 0, 0, 0]
    assert [new[i][0] for i in (4, 5, 6)] == texts[4:]
    everything = " ".join(t or "" for t, _ in new.values())
    assert not any(x in everything for x in (MAIL, MAIL.upper(), PHONE, CARD, KEY, "abc12345xyz", "Smith", "Anna", "Анна", "10.1.2."))
    mail = re.search(r"Mail (\S+), call \+1 \(\d{3}\) \d{3}-\d{4}\.", new[0][0])[1]
    assert new[1][0].startswith(mail.upper() + " or ")
    one, two = re.findall(r"\d+\.\d+\.\d+\.\d+", new[1][0])
    assert one != two
    assert spark.sql(f"select luhn_check('{re.sub(r'[^0-9]', '', new[2][0].split(';')[0])}')").first()[0]
    names = re.fullmatch(r"Mrs. (\w+) (\w+) met Mr. (\w+) (\w+) and Mrs. (\w+); госпожа ([а-яА-Я]+) ([а-яА-Я]+)", new[3][0])
    assert names[2] == names[4] == names[5] and names[1].endswith("na") and not names[3].endswith("na")
    assert replace_personal_data(docs.limit(0), "key").count() == 0


def test_text_without_personal_data_stays(spark):
    texts = ["Mr. Will Brown left. Will it rain? Brown bears sleep. Will Brown came back.", "At 1735689600123 ms, order 9807915762804490.",
             "Mrs. Rose May sings. In May every Rose blooms."]
    new = {r["doc_id"]: (r["text"], r["n_replaced"]) for r in replace_personal_data(table(spark, texts), "key").collect()}
    a = re.fullmatch(r"Mr\. (\w+) (\w+) left\. Will it rain\? Brown bears sleep\. (\w+) (\w+) came back\.", new[0][0])
    assert a[1] == a[3] != "Will" and a[2] == a[4] != "Brown" and new[0][1] == 3
    assert new[1] == (texts[1], 0)
    assert new[2][0].endswith(" sings. In May every Rose blooms.") and "Rose May" not in new[2][0]


def test_surrogates_of_long_names_and_later_mentions(spark):
    texts = [
        "Mr. John Ronald Smith came. Later Smith said that SMITH's son John left; smithy.", "Prof. Dr. Müller and Frau Dr. Eva von der Linden-Koch",
        "Mr. J. Smith met Dr. J.R. O'Brien Mrs. Jones", "Smith stays here.",
    ]
    new = {r["doc_id"]: (r["text"], r["n_replaced"]) for r in replace_personal_data(table(spark, texts), "key").collect()}
    assert [new[i][1] for i in range(4)] == [4, 2, 3, 0] and new[3][0] == texts[3]
    a = re.fullmatch(r"Mr\. (\w+) (\w+) (\w+) came\. Later (\w+) said that (\w+)'s son (\w+) left; smithy\.", new[0][0])
    assert a[3] == a[4] == a[5].capitalize() and a[5].isupper() and a[1] == a[6]
    assert re.fullmatch(r"Prof\. Dr\. \w+ and Frau Dr\. \w+na von der \w+", new[1][0])
    b = re.fullmatch(r"Mr\. [A-Z]\. (\w+) met Dr\. [A-Z]\. \w+ Mrs\. \w+", new[2][0])
    assert b[1] == a[3]
    assert not re.search("John|Ronald|Smith|Müller|Eva|Linden|Koch|Brien|Jones", " ".join(new[i][0] for i in range(3)))


def test_licenses(spark):
    model = license_scan.train_license_model(table(spark, [prose(i, 300).replace(" a ", "\n") for i in range(30)]))
    texts = [
        "Some words\nReleased under the MIT License.\nmore", "LICENSED UNDER the Apache License - Version 2.0", None, "",
        "All rights reserved.", "You need a license to fish here.", prose(5, 2000), "This work is licensed under CC BY-NC 4.0",
    ]
    rows = license_scan.scan_licenses(table(spark, texts), model).orderBy("doc_id").collect()
    assert [[(x["paragraph"], x["family"]) for x in r["licenses"]] for r in rows] == [
        [(1, "MIT")], [(0, "Apache-2.0")], [], [], [], [], [], [(0, "CC-BY-NC")]
    ]


@pytest.mark.parametrize("footer", ["Released under the MIT License.", "(c) Ann, licensed under MIT"])
def test_licenses_in_a_footer_of_many_documents(spark, footer):
    texts = [prose(i, 60).replace(" a ", "\n") + ("\n" + footer if i % 3 == 0 else "\nSee the details") for i in range(60)]
    docs = table(spark, texts)
    rows = license_scan.scan_licenses(docs, license_scan.train_license_model(docs)).collect()
    assert {r["doc_id"]: [x["family"] for x in r["licenses"]] for r in rows} == {i: [] if i % 3 else ["MIT"] for i in range(60)}


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:"""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:"""
APACHE = """# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at"""
GPL = """ * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version."""


def test_wrapped_and_unknown_licenses(spark):
    docs = table(spark, [prose(i, 300).replace(" a ", "\n") for i in range(30)])
    known = {MIT: "MIT", BSD: "BSD", APACHE: "Apache-2.0", GPL: "GPL", "MIT licensed": "MIT", f"{prose(1, 90)}\n\n{MIT}\n\n{prose(2, 90)}": "MIT"}
    unknown = ["Licensed under the Eclipse Public License 2.0", "Released under the Open Software License 3.0.", "The Public License Office is open."]
    for sample in (docs, docs.limit(0)):
        rows = license_scan.scan_licenses(table(spark, [*known, *unknown]).withColumn("licenses", F.lit(1)), license_scan.train_license_model(sample))
        found = [{x["family"] for x in r["licenses"]} for r in rows.orderBy("doc_id").collect()]
        assert found == [*({f} for f in known.values()), set(), set(), set()]
    assert license_scan.scan_licenses(docs.limit(0), license_scan.train_license_model(docs)).count() == 0
