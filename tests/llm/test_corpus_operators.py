"""The corpus operators against brute-force versions, on small made-up texts with odd rows."""

import base64
import gzip
import hashlib
import os
import random
import re
import textwrap
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from possum.llm import (languages, licences, packing, quality, repeats, sharding, simhash, tiling, warc, wavelet)
from possum.llm.tokens import WordIds, tokenizer_file

SCHEMA = "doc_id long, text string, lang string, fingerprint string, n_words string"


def sentence(rnd, words=12):
    return " ".join("".join(rnd.choice("aeinrst") for _ in range(rnd.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Texts made up for the tests: copies, near copies, shared passages, nulls, blanks and a very long one."""
    rnd = random.Random(5)
    texts = [sentence(rnd, rnd.randint(60, 200)) + "." for _ in range(40)]
    shared = sentence(rnd, 60)
    texts += [texts[0], texts[0], texts[1] + " end", texts[2].upper(), f"{texts[3]}\n{shared}", f"{shared} {texts[4]}",
              None, "", " \n\t", "one", "one two three", "again " * 90, sentence(rnd, 20_000)]
    out = [(i * 3, t, "en", "clash", None) for i, t in enumerate(texts)]
    return [*out, out[5], (None, texts[6], None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_match_all_pairs(docs, rows, empty):
    def plain(text):
        words = (text or "").lower().split()
        parts = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [plain(r[1]) for r in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] != group[b]:
                group = [group[b] if g == group[a] else g for g in group]
    smallest = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    expected = Counter((r[0], p, smallest[g]) for r, p, g in zip(rows, prints, group))
    found = Counter((r.doc_id, r.fingerprint % 2 ** 64, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert found == expected
    assert simhash.near_duplicates(empty).count() == 0


def test_forest_connects_what_all_pairs_connect():
    rnd = np.random.default_rng(1)
    values = np.unique(np.uint64(99) ^ (np.uint64(1) << rnd.integers(0, 64, 500).astype(np.uint64)))
    assert len(simhash.forest(values, 2)) == len(values) - 1


def test_repeated_windows_are_cut(docs, rows, empty):
    counts = Counter(tuple(w[k:k + 35]) for r in rows for w in [(r[1] or "").split()] for k in range(len(w) - 34))
    expected = Counter()
    for r in rows:
        words = (r[1] or "").split()
        gone = {i for k in range(len(words) - 34) if counts[tuple(words[k:k + 35])] > 1 for i in range(k, k + 35)}
        expected[r[0], len(gone), tuple(w for i, w in enumerate(words) if i not in gone)] += 1
    found = Counter((r.doc_id, r.n_removed, tuple((r.text or "").split())) for r in repeats.without_repeats(docs).collect())
    assert found == expected
    assert repeats.without_repeats(empty).count() == 0


def test_crowded_windows_give_the_same_result(docs, monkeypatch):
    usual = sorted((r.doc_id or -1, r.n_removed) for r in repeats.without_repeats(docs).collect())
    monkeypatch.setattr(repeats, "CROWDED", 1)
    assert sorted((r.doc_id or -1, r.n_removed) for r in repeats.without_repeats(docs).collect()) == usual


def test_quality_measures_and_lines(spark, docs, rows, empty):
    for r in quality.cleaned(docs).collect():
        words = (r.text or "").split()
        threes = Counter(tuple(words[k:k + 3]) for k in range(len(words) - 2))
        again = {i for k in range(len(words) - 2) if threes[tuple(words[k:k + 3])] > 1 for i in range(k, k + 3)}
        assert (int(r.n_words), r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(again))
        assert r.base_failed == (len(words) < 50 or 2 * len(again) > len(words))
    text = "\n".join([sentence(random.Random(1), 80) + ".", "Home | News | Contact | About | Shop"])
    got = quality.cleaned(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert got.kept and got.clean_text == text.split("\n")[0]
    assert quality.cleaned(docs).where("kept").count() == sum(r.kept for r in quality.cleaned(docs).collect())
    assert quality.cleaned(empty).count() == 0


def test_clean_lines_of_any_script_stay(spark):
    """The lines are made up."""
    good = ["هذا نص عادي مكتوب باللغة العربية", "यह हिन्दी में लिखा एक सामान्य वाक्य है", "이것은 한국어로 쓰인 아주 평범한 문장이고 길이도 충분합니다",
            "这是一个用中文写成的完全正常的句子没有任何大写字母或者小写字母", "Stop!", "No! No! No!", "# Title", "### Part", "* milk", "**Note**",
            "Tea $3, cake $4, pie $5", "NASA", "Up 5%, 6% and 7%"]
    bad = ["BUY YOUR NEW WATCHES HERE TODAY", "Home | News | Contact | Shop", "ab### cd$$$ ef%%% gh***", "Wow!! Cheap!! Now!!"]
    lines = spark.createDataFrame([(x,) for x in good + bad], "line string")
    assert [r.line for r in lines.where(quality.bad_line(F.col("line"))).collect()] == bad


@pytest.mark.parametrize("name, spaced", [("word_bpe_49k.json", False), ("byte_bpe_50k.json", True)])
def test_word_ids_equal_the_tokenizers(name, spaced):
    rnd = random.Random(2)
    texts = ["", " a", "a ", "x.) (y., 5.5 1,000", "<|endoftext|> a <|ENDOFTEXT|>", "É à ß ﬁ\x1cx", "a  b", "日本語。ok.",
             *("".join(rnd.choice("ab.,  \n'sé!1\tÉ<|>×") for _ in range(30)) for _ in range(500))]
    words, whole = WordIds(tokenizer_file(name), spaced, limit=50), Tokenizer.from_file(tokenizer_file(name))
    for t in texts:
        assert np.frombuffer(words.encode(t.encode()), "<u4").tolist() == whole.encode(t, add_special_tokens=False).ids


def test_wavelet_matrix_answers_like_the_array():
    ids = np.random.default_rng(3).integers(0, 300, 3000).astype(np.uint32)
    matrix = wavelet.WaveletMatrix(wavelet.build(ids, np.array([1]), np.array([3000])))
    assert (matrix.tokens() == ids).all()
    for at in (0, 511, 512, 1777, 2999):
        assert matrix.access(at) == ids[at]
        assert matrix.rank(7, at) == (ids[:at] == 7).sum()
    assert [matrix.select(7, k) for k in range((ids == 7).sum())] == np.flatnonzero(ids == 7).tolist()
    assert matrix.select(7, 3000) == -1 and matrix.rank(5000, 3000) == 0


def test_token_shards_round_trip(spark, docs, rows, tmp_path):
    path, file = str(tmp_path / "shards"), tokenizer_file("word_bpe_49k.json")
    wavelet.write_shards(docs, path, file, shard_tokens=2000)
    found = sorted(wavelet.read_shards(spark, path, {"ids": F.col("ids")}).collect(), key=lambda r: r.start)
    tokenizer, at = Tokenizer.from_file(file), 0
    texts = {r[0]: r[1] for r in rows}
    assert len(found) == len(rows) and found[0].doc_id is None
    for r in found:
        ids = tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [1]
        assert (r.start, r.n_tokens) == (at, len(ids)) and np.frombuffer(r.ids, "<u4").tolist() == ids
        at += len(ids)


def test_archives_round_trip_over_small_ranges(spark, tmp_path):
    """The payloads are made up; they hold the first bytes of a gzip member, which must not mislead the reader."""
    pages = [(i, f"http://a.example/{i} x", "same" if i % 3 == 0 else f"page {i} " * 50) for i in range(60)]
    pages += [(100, None, None), (101, "u", ""), (None, "u", "same")]
    path = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path, archive_bytes=900)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300b")
    try:
        found = {r.page_id: r for r in warc.read_archives(spark, path).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(found) == len(pages)
    first = {}
    for page_id, _, html in sorted(pages, key=lambda p: (p[0] is None, p[0] or 0)):
        data, r = (html or "").encode(), found[page_id]
        of = first.setdefault(data, page_id) if page_id is not None else page_id
        assert r.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (r.payload_bytes, r.refers_to) == (len(data), None if of == page_id else of)
        assert r.payload == (data if of == page_id else None)


def test_members_cut_by_false_starts_are_joined():
    """A stored member whose payload, made up here, contains the first bytes of other members."""
    payload = warc.MAGIC + b"a" * 20 + warc.MAGIC + warc.MAGIC + gzip.compress(b"no record") + b"z"
    whole = gzip.decompress(warc.record(7, "u", payload, None, "1970-01-01T00:00:00Z"))
    data = gzip.compress(whole, 0) + warc.record(8, "u", b"x", None, "1970-01-01T00:00:00Z")
    fragments = [(("f", 0), warc.MAGIC + x) for x in data.split(warc.MAGIC)[1:]]
    loose = []
    assert [r[0] for r in warc.records(iter(fragments), loose)] == [7, 8] and not loose
    cut = [((f, 9 * (k > 1)), x) for k, ((f, _), x) in enumerate(fragments)]
    found = [r[0] for r in warc.records(iter(cut), loose)]
    assert sorted(found + [r[0] for r in warc.records(((("f", 0), x[3]) for x in loose), [])]) == [7, 8]


def test_archives_of_other_writers_are_read(spark, tmp_path):
    """Records as crawlers write them, with all addresses and texts made up."""
    def member(head, block=b""):
        return gzip.compress("\r\n".join(["WARC/1.0", *head, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n")

    page = b"HTTP/1.1 200 OK\r\ncontent-type: text/html\r\n\r\n<p>tea</p>"
    chunked = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n3\r\ntea\r\n0\r\n\r\n"
    tea = warc.payload_digest(b"tea")
    data = [member(["WARC-Type: warcinfo", "WARC-Record-ID: <urn:uuid:1>"], b"software: made up"),
            member(["WARC-Type: request", "WARC-Record-ID: <urn:uuid:2>", "WARC-Target-URI: http://a.example/"], b"GET / HTTP/1.1\r\n\r\n"),
            member(["warc-type:response", "warc-record-id:<urn:uuid:3>", "warc-target-uri:http://a.example/"], page),
            member(["WARC-Type: response", "WARC-Record-ID: <urn:uuid:4>", f"WARC-Payload-Digest: sha1:{tea}"], chunked),
            member(["WARC-Type: metadata"], b""),
            member(["WARC-Type: revisit", "WARC-Record-ID: <urn:uuid:5>", "WARC-Refers-To: <urn:uuid:3>"], b"HTTP/1.1 304 Not Modified\r\n\r\n")]
    (tmp_path / "crawl.warc").write_bytes(b"".join(data))
    found = {r.record_id: r for r in warc.read_archives(spark, str(tmp_path)).collect()}
    assert {k: (r.record_type, r.url, r.payload_bytes) for k, r in found.items()} == {
        "<urn:uuid:1>": ("warcinfo", None, 17), "<urn:uuid:2>": ("request", "http://a.example/", 18),
        "<urn:uuid:3>": ("response", "http://a.example/", 10), "<urn:uuid:4>": ("response", None, 13), None: ("metadata", None, 0),
        "<urn:uuid:5>": ("revisit", None, None)}
    assert bytes(found["<urn:uuid:3>"].payload) == b"<p>tea</p>" and found["<urn:uuid:4>"].payload_digest == tea
    assert found["<urn:uuid:3>"].payload_digest == warc.payload_digest(b"<p>tea</p>")
    assert all(r.page_id is None and r.refers_to is None for r in found.values())
    with pytest.raises(ValueError, match="uuid:6"):
        warc.parse(gzip.decompress(member(["WARC-Type: response", "WARC-Record-ID: <urn:uuid:6>", f"WARC-Payload-Digest: sha1:{tea}"], page)))


def test_odd_pages_are_archived(spark, tmp_path):
    """An empty table, repeated rows and a payload of several megabytes, all made up."""
    schema = "page_id long, url string, html string"
    warc.write_archives(spark.createDataFrame([], schema), str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0
    rows = [(1, "u", "x"), (1, "u", "x"), (2, "v", "x"), (3, "w", "abcdefgh" * 500_000)]
    warc.write_archives(spark.createDataFrame(rows, schema), str(tmp_path / "some"))
    found = warc.read_archives(spark, str(tmp_path / "some")).collect()
    assert sorted((r.page_id, r.record_type, r.payload_bytes, r.refers_to) for r in found) == [
        (1, "response", 1, None), (1, "response", 1, None), (2, "revisit", 1, 1), (3, "response", 4_000_000, None)]


def test_packing_places_every_id_once(docs, rows, empty):
    file = tokenizer_file("byte_bpe_50k.json")
    found = packing.packed(docs, file).cache()
    tokenizer = Tokenizer.from_file(file)
    total = sum(len(tokenizer.encode(r[1] or "", add_special_tokens=False).ids) + 1 for r in rows)
    used = {}
    for r in found.collect():
        assert zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length
        used.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in used.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [at for at, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 1024
    assert sum(length for places in used.values() for _, length in places) == total
    assert {len(r.ids) for r in packing.sequences(found).collect()} == {4096}
    assert packing.packed(empty, file).count() == 0


def test_packing_plan_uses_up_the_histogram():
    histogram = np.random.default_rng(4).integers(0, 500, 1025)
    plan = packing.packing_plan(histogram, 1024)
    used = np.zeros(1025, np.int64)
    for lengths, times in plan:
        assert sum(lengths) <= 1024
        np.add.at(used, lengths, times)
    assert (used[1:] == histogram[1:]).all()
    assert histogram @ np.arange(1025) > 0.99 * 1024 * sum(times for _, times in plan)


def test_shards_are_even_and_keep_copies_together(spark, docs, rows, empty):
    found = sharding.balanced_shards(docs, 4).collect()
    sizes = Counter(r.shard for r in found)
    assert len(found) == len(rows) and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in found if r.shard == s) == list(range(n)) for s, n in sizes.items())
    assert len({r.shard for r in found if r.doc_id in (0, 120, 123)}) == 1
    crowd = spark.range(400).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 200, "same").otherwise(
        F.col("id").cast("string")).alias("text"))
    assert set(Counter(r.shard for r in sharding.balanced_shards(crowd, 4).collect()).values()) == {100}
    assert sharding.balanced_shards(empty).count() == 0


def test_reordered_items_are_found(spark, docs, empty):
    rnd = random.Random(8)
    a, b, other = sentence(rnd), sentence(rnd), sentence(rnd, 30)
    items = spark.createDataFrame([(1, f"{a}. {b}."), (2, other), (3, None), (4, "too short")], "item_id long, text string")
    planted = spark.createDataFrame([(1000, f"{sentence(rnd)} {b.upper()}, and {a} {sentence(rnd)}"),
                                     (1001, f"{a} {sentence(rnd)}")], "doc_id long, text string")
    found = tiling.leaks(docs.select("doc_id", "text").unionByName(planted), items).collect()
    assert [(r.doc_id, r.item_id, r.n_covered) for r in found] == [(1000, 1, 24)]
    assert tiling.leaks(empty, items).count() == 0 and tiling.leaks(docs, items.limit(0)).count() == 0


def test_languages_on_held_out_documents(spark):
    """The labels come with the documents; a third of these is kept from training."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    true = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    held = [r for r in languages.document_languages(spark, folder).collect() if r.held_out]
    assert sum(r.lang_pred == true[r.doc_id] for r in held) >= 0.98 * len(held)
    assert all(0 <= r.score <= 1 for r in held)


def test_languages_of_texts_without_letters(docs, empty):
    found = languages.identified(docs, languages.fit(docs)).collect()
    assert all((r.lang_pred == "und") == (r.score == 0) for r in found) and {r.lang_pred for r in found} == {"en", "und"}
    assert languages.identified(empty, languages.fit(empty)).count() == 0


def test_languages_share_a_bounded_sample(spark, monkeypatch):
    """Thirty made-up languages, one of which has an id that a thousand rows share."""
    rnd, learnt = random.Random(8), []
    rows = [(k, sentence(rnd), f"l{k % 30}") for k in range(300)] + [(0, sentence(rnd), "l0") for _ in range(1000)]
    clusters = languages._clusters
    monkeypatch.setattr(languages, "_clusters", lambda own, k: learnt.append(len(own)) or clusters(own, k))
    model = languages.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"), most=60)
    assert len(set(model.langs)) == 30 and max(learnt) <= 2 and sum(learnt) <= 60


def test_licence_copies_are_recognised(spark, docs, empty):
    """The copies differ from the known texts in case, spelling, line breaks and owner."""
    known = licences.known(spark)
    mit = licences.resources.files(licences.__package__).joinpath("licences/MIT.txt").read_text()
    copy = mit.replace("<year> <copyright holders>", "2020 Some One").replace("sublicense", "sub-licence").upper()
    texts = [(1, copy), (2, mit + " more"), (3, f"{sentence(random.Random(1))}\nReleased under the MIT Licence"), (4, None)]
    found = licences.scanned(spark.createDataFrame(texts, "doc_id long, text string"), known).orderBy("doc_id").collect()
    assert [(r.license_id, r.notices) for r in found] == [("MIT", []), (None, []), (None, ["MIT"]), (None, [])]
    assert licences.scanned(docs, known).count() == docs.count() and licences.scanned(empty, known).count() == 0


def test_boilerplate_and_menus_are_removed(spark):
    """The page is made up."""
    body = [sentence(random.Random(k), 70).capitalize() + "." for k in range(3)]
    junk = ["Home", "News", "About us", "Contact", "Terms of service", "Log in"]
    notes = ["© 2020 Example. All rights reserved.", "We use cookies to improve your visit.", "Subscribe to our newsletter!",
             "Diese Website verwendet Cookies."]
    kept = ["A Title", body[1], "* Milk", "* Eggs", "* Bread", "* Salt", "* Tea", body[2]]
    docs = spark.createDataFrame([(1, "\n".join([*junk, body[0], *kept, *notes])), (2, "\n".join(notes * 9))], "doc_id long, text string")
    page, only = quality.cleaned(docs).orderBy("doc_id").collect()
    assert page.kept and page.clean_text.split("\n") == [body[0], *kept]
    assert not only.kept and only.clean_text == ""


@pytest.mark.parametrize("name", ["ISC", "BSD-2-Clause", "BSD-3-Clause", "MIT"])
def test_wrapped_licences_are_recognised(spark, name):
    text = licences.resources.files(licences.__package__).joinpath(f"licences/{name}.txt").read_text()
    wrapped = [(w, "\n\n".join(textwrap.fill(p, w) for p in text.split("\n\n"))) for w in range(50, 90)]
    found = licences.scanned(spark.createDataFrame(wrapped, "doc_id long, text string"), licences.known(spark)).collect()
    assert {r.license_id for r in found} == {name}


def test_full_texts_and_usual_statements_are_recognised(spark):
    """The statements are made up in the forms that projects use."""
    folder = licences.resources.files(licences.__package__).joinpath("licences")
    full = ["Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0", "CC0-1.0"]
    texts = ["\n".join(map(str.strip, folder.joinpath(f"{x}.txt").read_text().upper().split("\n"))) for x in full]
    texts[0] = texts[0].replace("[YYYY] [NAME OF COPYRIGHT OWNER]", "2020 Some One")
    texts[2] = texts[2][:texts[2].index("END OF TERMS")]
    said = {"Licensed under the MIT License.": ["MIT"], "SPDX-License-Identifier: MIT": ["MIT"],
            "# SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0"], "Distributed under GPLv3, see LICENSE.": ["GPL-3.0"],
            "Licensed under the Apache License,\n# Version 2.0 (the License)": ["Apache-2.0"],
            "modify it under the terms of the GNU Lesser General Public License as published by\nthe Free Software "
            "Foundation; either version 2.1 of the License": ["LGPL-2.1"],
            "Available under MIT or Apache-2.0.": ["Apache-2.0", "MIT"], "License: BSD 3-Clause": ["BSD-3-Clause"],
            "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"], "Released under the Mozilla Public Licence 2.0": ["MPL-2.0"],
            "It is not licensed under the MIT License.": [], "He was released under a bridge.": []}
    docs = spark.createDataFrame(list(enumerate([*texts, *said])), "doc_id long, text string")
    found = licences.scanned(docs, licences.known(spark)).orderBy("doc_id").collect()
    assert [r.license_id for r in found[:len(full)]] == full
    assert {t: r.notices for t, r in zip(said, found[len(full):])} == said


def test_copies_of_repetitive_items_are_found(spark):
    item = "row row row your boat " * 12
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    docs = spark.createDataFrame([(5, f"{sentence(random.Random(3))} {item}")], "doc_id long, text string")
    assert [(r.doc_id, r.item_id, r.n_covered) for r in tiling.leaks(docs, items).collect()] == [(5, 1, 60)]


def test_clean_lines_keep_their_place(spark):
    """Code, a table, a list of names and the blank lines between paragraphs stay when one line goes; all made up."""
    body = [sentence(random.Random(k), 60).capitalize() + "." for k in range(3)]
    code = ["#include <vector>", "std::vector<int> x = f<int>(a && b || c);", "if (a && b && c && !d) {", "  return **p;", "}"]
    rows = ["| Name | Price | Stock |", "|---|---|---|", "| Tea | $$ | % |"]
    names = ["Anna Miller", "Ben Okafor", "Chloé Roux", "Dan Wu", "Eva Stein", "Finn Ober"]
    parts = [body[0], "", *code, "", *rows, "", body[1], " ", *names, "", body[2]]
    bar = "Home | News | Contact | Shop | About | Login"
    texts = ["\n".join(parts), "\n".join([*parts, bar]), "\n".join([bar, *parts])]
    found = quality.cleaned(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [(r.kept, r.clean_text) for r in found] == [(True, texts[0])] * 3


def test_quality_measures_match_plain_counts(docs, rows):
    def plain(text):
        text = text or ""
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = Counter(zip(words, words[1:], words[2:]))
        again = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        failed = len(words) < 50 or 100 * len(again) > 50 * len(words)
        return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
                len(again), failed)

    found = quality.cleaned(docs).select("text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                         "base_failed", "kept").collect()
    assert len(found) == len(rows) and all(tuple(r)[1:7] == plain(r.text) for r in found)
    # Only the text in capitals has a line to remove; for the others the base rules decide.
    assert all(r.kept != r.base_failed or (r.text or "").isupper() and not r.kept for r in found)


def test_repeated_rows_cost_in_proportion(spark):
    text = sentence(random.Random(9), 200)
    docs = spark.range(10_000).select(F.lit(1).cast("long").alias("doc_id"), F.lit(text).alias("text"))
    starts = repeats.repeated_starts(repeats.keyed(docs)).collect()
    assert [sorted(r.starts) for r in starts] == [list(range(166))]
    assert repeats.without_repeats(docs).where("n_removed = 200").count() == 10_000


def plain_tiles(item, passages, least):
    """Covered words by greedy string tiling that tries every length and pair of places."""
    marked, taken, covered = [False] * len(item), [[False] * len(p) for p in passages], 0
    for length in range(len(item), least - 1, -1):
        for k, p in enumerate(passages):
            for j in range(len(p) - length + 1):
                for i in range(len(item) - length + 1):
                    if item[i:i + length] == p[j:j + length] and not any(marked[i:i + length]) \
                            and not any(taken[k][j:j + length]):
                        marked[i:i + length] = taken[k][j:j + length] = [True] * length
                        covered += length
    return covered


def test_tiles_match_a_plain_greedy_tiling():
    rnd = random.Random(6)
    for _ in range(400):
        item = [rnd.choice([b"a", b"b", b"c"]) for _ in range(rnd.randint(1, 30))]
        passages = [[rnd.choice([b"a", b"b", b"c"]) for _ in range(rnd.randint(1, 25))] for _ in range(rnd.randint(0, 3))]
        least = rnd.randint(1, 5)
        assert sum(t[3] for t in tiling.tiles(item, passages, least)) == plain_tiles(item, passages, least)
    words = sentence(rnd, 20_000).encode().split()
    parts = [words[k:k + 2000] for k in range(0, 20_000, 2000)]
    rnd.shuffle(parts)
    assert sum(t[3] for t in tiling.tiles(words, [sum(parts, [])])) == 20_000


def test_short_items_are_found_as_a_whole(spark):
    items = spark.createDataFrame([(k, t) for k, t in enumerate(["Quux", "red fox?", "the old oak tree", "", None])],
                                  "item_id long, text string")
    docs = spark.createDataFrame([(1, "A red fox, seen today"), (2, "fox red"), (3, "Under the old OAK tree: quux"), (4, None),
                                  (5, "the old oak")], "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in tiling.leaks(docs, items).collect()} == {(1, 1), (3, 2), (3, 0)}


def test_columns_named_like_helpers_come_back_unchanged(spark):
    """Texts and column values are made up for the test."""
    rnd = random.Random(21)
    shared, names = sentence(rnd, 40), ("starts", "_id", "_body", "_others", "_lines", "_good", "_words", "_menu", "run")
    texts = [f"{sentence(rnd, 60)}. {shared}", f"{shared} {sentence(rnd, 60)}.", None]
    docs = spark.createDataFrame([(k, t, *(f"{n}{k}" for n in names)) for k, t in enumerate(texts)],
                                 "doc_id long, text string, " + ", ".join(f"`{n}` string" for n in names))
    for found, added in ((repeats.without_repeats(docs), 1), (quality.cleaned(docs), 8)):
        assert found.columns[:-added] == docs.columns
        rows = found.collect()
        assert len(rows) == 3 and all(r[n] == f"{n}{r.doc_id}" for r in rows for n in names)
