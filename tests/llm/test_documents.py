"""The document operators against brute force, public tokenizers and held-out labels."""

import base64
import hashlib
import random
import re
import zlib

import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from scholarlake.llm import bpe, decontaminate, exact_dedup, html_text, jobs, licenses, quality, simhash, toxicity

LONG = "one two three " * 20_000
#: Made-up texts: null, empty, blank, repeated, unusual white space and characters, very long.
ODD = [None, "", "   ", "Same text", "same TEXT", "same text", "a b  c\t\n\n d ", "naïve Ünïcode 漢字 😀 don't 123456",
       "<|endoftext|> x<|startoftext|>y", " line\u0085next \x1c z", " lead", "trail ", LONG, LONG + "end"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """The odd texts with a further column whose name clashes with results."""
    rows = [(i, text, "x") for i, text in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string")


@pytest.fixture(scope="module")
def texts(spark, sf001):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()}


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def check_copies(found, texts):
    groups = {}
    for i, text in texts.items():
        groups.setdefault(lower(text), []).append(i)
    assert len(found) == len(texts)
    for row in found:
        same = groups[lower(texts[row.doc_id])]
        assert (row.keep_id, row.group_size, row.kept) == (max(same), len(same), row.doc_id == max(same))
        assert row.text_sha256 == hashlib.sha256(lower(texts[row.doc_id]).encode()).hexdigest()


def test_exact_duplicates(spark, sf001, texts, odd_docs):
    check_copies(jobs.exact_duplicate_groups(spark, sf001).collect(), texts)
    check_copies(exact_dedup.exact_duplicates(odd_docs).collect(), dict(enumerate(ODD)))
    # Buckets of a few bytes split until single hashes are left.
    check_copies(exact_dedup.exact_duplicates(odd_docs, bucket_bytes=8).collect(), dict(enumerate(ODD)))
    assert exact_dedup.exact_duplicates(odd_docs.limit(0)).count() == 0


def test_exact_duplicates_of_null_and_large_ids(spark):
    large = (1 << 53) + 1
    rows = [(None, "a"), (large, "A"), (None, "b"), (None, "b"), (5, "c"), (5, "d")]
    found = exact_dedup.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in found if r.doc_id is not None) == [
        (5, 5, 1, True), (5, 5, 1, True), (large, large, 2, True)]
    assert sorted((str(r.keep_id), r.group_size, r.kept) for r in found if r.doc_id is None) == [
        (str(large), 2, False), ("None", 2, True), ("None", 2, True)]


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    if not words:
        return 0
    grams = [" ".join(words[i: i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def check_groups(found, texts):
    prints = {i: fingerprint(t) for i, t in texts.items()}
    root = {i: i for i in texts}
    ids = sorted(texts)

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            if (prints[a] ^ prints[b]).bit_count() <= 4:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    assert {r.doc_id: (r.print % 2**64, r.component_id) for r in found} == {i: (prints[i], find(i)) for i in ids}


def test_near_duplicates(spark, sf001, texts, odd_docs):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    check_groups(simhash.near_duplicates(docs).collect(), texts)
    check_groups(simhash.near_duplicates(odd_docs).collect(), dict(enumerate(ODD)))
    assert simhash.near_duplicates(odd_docs.limit(0)).count() == 0


def test_byte_bpe_equals_tiktoken(spark, texts, odd_docs, sf001):
    path = jobs.tokenizer_file(jobs.RANK_FILE)
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    coded = odd_docs.select("text", bpe.round_trip(F.col("text"), bpe.ship(spark, path)).alias("coded")).collect()
    for row in coded:
        assert row.coded.ids == library.encode_ordinary(row.text or "")
        assert bytes(row.coded.decoded).decode() == (row.text or "")
    for row in jobs.encode_documents(spark, sf001).collect():
        ids = library.encode_ordinary(texts[row.doc_id] or "")
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((texts[row.doc_id] or "").encode()).hexdigest()


def test_corpus_ids_give_back_their_text(spark, odd_docs, monkeypatch):
    rows = corpus_pipeline.encode(spark, odd_docs, "").collect()
    assert len(rows) == len(ODD) and all(r.restored and r.n_tokens == len(r.ids) for r in rows)
    # A made-up coder whose ids stand for other bytes.
    monkeypatch.setattr(bpe, "round_trip", lambda text, tokens: F.struct(F.array(F.lit(1)).alias("ids"), F.lit(b"?").alias("decoded")))
    assert not any(r.restored for r in corpus_pipeline.encode(spark, odd_docs, "").collect())


def test_token_counts_equal_the_library(spark, texts, odd_docs, sf001, tmp_dir):
    library = Tokenizer.from_file(jobs.tokenizer_file(jobs.TOKENIZER_FILE))
    odd_docs.write.parquet(f"{tmp_dir}/documents.parquet")
    for root, expected in ((sf001, texts), (tmp_dir, dict(enumerate(ODD)))):
        for row in jobs.count_document_tokens(spark, root).collect():
            text = expected[row.doc_id] or ""
            n = len(library.encode(text, add_special_tokens=False).ids)
            assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), n, n > 2048), repr(text[:80])


def test_benchmark_passages(spark, sf001, texts):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    windows = {}
    for item in spark.read.parquet(f"{sf001}/benchmark.parquet").collect():
        found = words(item.text)
        for i in range(max(1, len(found) - 9) if found else 0):
            windows.setdefault(tuple(found[i: i + 10]), set()).add(str(item.item_id))
    sizes = {len(w) for w in windows}
    for row in jobs.find_contamination(spark, sf001).collect():
        found, hit, items = words(texts[row.doc_id]), set(), set()
        for size in sizes:
            for i in range(len(found) - size + 1):
                if holders := windows.get(tuple(found[i: i + size])):
                    hit.update(range(i, i + size))
                    items |= holders
        assert (row.n_words, row.n_hit, row.n_items, row.contaminated) == (len(found), len(hit), len(items), bool(hit))
        assert row.items_sha256 == hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()


def test_no_benchmark_and_odd_texts(spark, odd_docs):
    empty = spark.createDataFrame([], "item_id long, text string")
    short = spark.createDataFrame([(7, "Same, text!"), (8, None), (9, "...")], "item_id long, text string")
    for bench, hits in ((empty, 0), (short, 3)):
        found = odd_docs.select(decontaminate.find_benchmark(F.col("text"), bench).alias("f")).collect()
        assert sum(bool(r.f.spans) for r in found) == hits


def test_languages_of_held_out_documents(spark, sf001, texts):
    found = jobs.predict_language(spark, sf001).join(
        spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id").collect()
    assert len(found) == len(texts)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 for r in found)
    rows = [r for r in found if r.held_out and r.lang and r.lang_pred != "und"]
    assert sum(r.lang == r.lang_pred for r in rows) > 0.97 * len(rows)


def test_unlabelled_documents_stay_in_the_corpus(spark, odd_docs, tmp_dir):
    docs = odd_docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_language(spark, docs, tmp_dir)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, text in enumerate(ODD) if any(map(str.isalpha, text or ""))}


@pytest.mark.parametrize("job, label, least", [(jobs.score_quality, "quality", 0.95), (jobs.score_toxicity, "toxic", 0.9)])
def test_held_out_labels(spark, sf001, job, label, least):
    rows = job(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").filter("held_out").collect()
    assert sum(r.predicted == r[label] for r in rows) >= least * len(rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)


def test_classifiers_without_labels_and_odd_texts(spark, odd_docs):
    none = spark.createDataFrame([], "doc_id long, y int")
    for module in (quality, toxicity):
        model = module.train(odd_docs, none, "doc_id", "text", "y")
        assert all(0 <= r.s <= 1 for r in odd_docs.select(module.score(F.col("text"), model).alias("s")).collect())


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_automaton_finds_every_word_one_edit_away():
    entries = {"idiot": 1.0, "clown": 2.0, "scum": 3.0}
    lexicon = toxicity.Lexicon({**entries, "abuse*": 4.0})
    for word in ["idiot", "idiiot", "idot", "id1ot", "idoit", "clowns", "xclown", "crown", "lown", "scum", "scam", "abusers",
                 "abus", "", "i", "diot", "idio", "dioti"]:
        near = [(edits(word, e), w) for e, w in entries.items() if edits(word, e) <= (len(e) >= 5)]
        near += [(0, 4.0)] * word.startswith("abuse")
        assert lexicon.match(word) == (min(near)[::-1] if near else None), word


def test_automaton_equals_edit_distances():
    pick = random.Random(1)
    for _ in range(100):
        entries = {"".join(pick.choices("abc", k=pick.randint(3, 7))): pick.random() for _ in range(6)}
        lexicon = toxicity.Lexicon({**entries, "abcab*": 0.5})
        for _ in range(40):
            word = "".join(pick.choices("abcd", k=pick.randint(0, 8)))
            near = [(-edits(word, e), w) for e, w in entries.items() if edits(word, e) <= (len(e) >= 5)]
            best = max(near + [(0, 0.5)] * word.startswith("abcab"), default=None)
            assert lexicon.match(word) == (best and (best[1], -best[0])), (word, entries)


def test_quoted_words_count_apart():
    scanner = toxicity.Scanner({"idiot": 2.0})
    aimed, quoted = scanner.features("you are an idiot"), scanner.features('the word "idiot" has Greek roots')
    assert aimed[0] > 0 and aimed[2] == 0
    assert quoted[0] == 0 and quoted[2] > 0


def test_licenses(spark):
    filler = "plain words of a document that states nothing about its terms " * 40
    docs = spark.createDataFrame([
        (1, filler + "Released under the MIT License. " + filler), (2, "LICENSED under CC-BY-NC 4.0!"), (3, None), (4, ""),
        (5, filler), (6, "This work is licensed under the GNU General Public License, version 3. Released under the MIT License."),
        (7, "license"),
    ], "doc_id long, text string")
    found = licenses.scan_licenses(docs, licenses.notice_table(spark))
    assert {(r.doc_id, r.license) for r in found.collect()} == {(1, "MIT"), (2, "CC-BY-NC-4.0"), (6, "GPL-3.0"), (6, "MIT")}
    assert licenses.scan_licenses(docs, licenses.notice_table(spark).limit(0)).count() == 0


def test_license_tags(spark):
    """Made-up file heads: a tag of four words has one short shingle of its own."""
    rows = [(i, f"/* SPDX-License-Identifier: {name} */ int x;") for i, name in enumerate(licenses.IDENTIFIERS)]
    rows += [(90, "SPDX-License-Identifier:"), (91, "the license identifier MIT")]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), licenses.notice_table(spark)).collect()
    assert sorted((r.doc_id, r.license) for r in found) == list(enumerate(licenses.IDENTIFIERS))


def test_licenses_at_every_position(spark):
    """Windows cut a notice at some positions; one of them always holds it whole."""
    notices = {name: texts[-1] for name, texts in licenses.NOTICES.items() if name in ("MIT", "GPL-3.0", "GPL-2.0")}
    rows = [(f"{name} {n}", "word " * n + text) for name, text in notices.items() for n in range(80)]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id string, text string"), licenses.notice_table(spark))
    assert sorted((r.doc_id, r.license, r.containment) for r in found.collect()) == sorted(
        (key, key.split()[0], 1.0) for key, _ in rows)


#: How source files usually state their license; "free software" is followed by a semicolon or a colon.
HEADERS = {
    f"{name} {work}": f"This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {gnu} "
    f"Public License as published by the Free Software Foundation; either version {version} of the License, or (at your "
    "option) any later version." for work in ("program", "library", "file") for name, gnu, version in [
        ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.0", "Library General", "2"),
        ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3")]
} | {
    "GPL-2.0 only": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
    "Public License version 2 as published by the Free Software Foundation.",
    "LGPL-2.1 short": "This work is licensed under the GNU Lesser General Public License, version 2.1.",
    "EPL-1.0": "All rights reserved. This program and the accompanying materials are made available under the terms of the "
    "Eclipse Public License v1.0 which accompanies this distribution",
    "EPL-2.0": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 "
    "which is available at https://www.eclipse.org/legal/epl-2.0/",
    "MPL-1.1": "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\")",
    "BSL-1.0": "Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt)",
    "ISC": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, "
    "provided that the above copyright notice and this permission notice appear in all copies.",
    "Zlib": "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
    "liable for any damages arising from the use of this software.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "CC-BY-NC-SA-4.0": "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
}


def test_source_headers_name_their_own_license(spark):
    docs = spark.createDataFrame(list(HEADERS.items()), "doc_id string, text string")
    found = licenses.scan_licenses(docs, licenses.notice_table(spark)).collect()
    assert sorted((r.doc_id, r.license) for r in found) == sorted((key, key.split()[0]) for key in HEADERS)


def test_short_notices_beside_long_ones(spark):
    """Dual licensing: a notice of one or two shingles is found beside any header of many."""
    short = {"MIT": "Licensed under the MIT License.", "CC-BY-4.0": "Licensed under CC BY 4.0."}
    rows = [(f"{name}, {key}", f"{header} {text}") for name, text in short.items() for key, header in HEADERS.items()
            if not key.startswith("CC")]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id string, text string"), licenses.notice_table(spark))
    assert sorted((r.doc_id, r.license) for r in found.collect()) == sorted(
        (key, part.split()[0]) for key, _ in rows for part in key.split(", "))


def test_main_text_of_pages():
    story = "This is the story of a town by the sea and of the people who live in it. " * 4
    page = (f"<html><head><title>T</title><script>if (a<b) '</p>'</script></head><body><nav><a href=/>Home</a></nav>"
            f"<div class='ad'>Buy <div>it</div> now</div><h2>Short&nbsp;&amp; clear</h2><p>{story}<p>Yes.</p>"
            f"<form>Name <input></form><div id=comments><p>{story}</p></div><footer>&copy; {story}</footer>")
    assert html_text.main_text(page) == "\n".join(["Short & clear", story.strip(), "Yes."])
    assert html_text.main_text("<nav>x</nav><article><h1>A</h1><p>b<br>c</article><p>" + story) == "A\nb c"
    assert [html_text.main_text(p) for p in (None, "", "<", "<!-- open", "<p class='x")] == [""] * 5


#: Made-up paragraphs: few stop words in English, a listed language, and two without a list or without spaces.
PARAGRAPHS = {
    "reference": "Supported formats include Parquet, ORC, Avro, JSON, CSV, plain text, binary files, JDBC tables, Hive tables, Delta "
                 "tables, Iceberg tables; compression codecs: snappy, gzip, zstd, lz4, brotli, uncompressed output files everywhere.",
    "pl": "Miasto leży nad morzem i jest znane z tego, że jego mieszkańcy od wieków żyją z połowu ryb oraz handlu. " * 3,
    "ja": "この町は海のそばにあり、人々は昔から魚を取って暮らしてきました。春になると山の桜が咲き、遠くから多くの人が訪れます。" * 3,
    "sw": "Mji huu uko kando ya bahari na watu wake wamekuwa wakivua samaki tangu zamani sana kabla ya barabara kujengwa. " * 3,
}


@pytest.mark.parametrize("name", PARAGRAPHS)
def test_paragraphs_with_few_known_stop_words_stay(name):
    menu = "<ul>" + "<li><a href=/>A section of the site</a>" * 5 + "</ul>"
    text = PARAGRAPHS[name].strip()
    page = f"<body>{menu}<h1>Title</h1><p>{text}</p><p>{text}</p>{menu}<footer>{text}</footer></body>"
    assert html_text.main_text(page).split("\n")[-2:] == [text, text]
    story = "This is the story of a town by the sea and of the people who live in it. " * 4
    assert text in html_text.main_text(f"<body>{menu}<p>{story}</p><p>{text}</p><p>{story}</p>{menu}</body>")


def test_names_inside_articles_drop_only_boilerplate():
    # A made-up article whose names speak of its content, with a menu, shares and comments inside.
    kept = ['<h2 id="related-work">Related work</h2>', '<h2 id="social-history">Social history</h2>',
            '<section id="search"><p>How a search begins.</p></section>', '<p class="share-price">It rose to 12.</p>',
            '<div class="notice-period">Three months.</div>', '<p><a href="/a">The whole paragraph is one link</a></p>']
    dropped = ['<div class="comments"><p>First reader!</p></div>', '<div id="comment-list">Second reader!</div>',
               '<nav><a href="/">Home</a></nav>', '<div class="social share-buttons"><a href="/s">Share</a></div>',
               '<ul><li><a href="/1">One</a></li><li><a href="/2">Two</a></li><li><a href="/3">Three</a></li></ul>']
    story = "<p>" + "This is the story of a town by the sea and of the people who live in it. " * 4 + "</p>"
    page = f"<body><article id='social-club'>{story}{''.join(kept)}{story}{''.join(dropped)}</article></body>"
    plain = [re.sub("<[^>]*>", "", part).strip() for part in (story, *kept, story)]
    assert html_text.main_text(page) == "\n".join(plain)


def test_pages_keep_whole_articles(spark, sf001):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    for row in jobs.extract_pages(spark, sf001).collect():
        article = re.search("<article>(.*)</article>", pages[row.page_id], re.S)[1]
        plain = re.sub(r"\s+", "", html_text.html.unescape(re.sub("<[^>]*>", "", article)))
        assert re.sub(r"\s+", "", row.text) == plain
        assert row.n_chars == len(row.text)


def test_license_plan_has_no_python(spark, sf001):
    plan = jobs.find_licenses(spark, sf001)._jdf.queryExecution().toString()
    assert not re.search("Python|Pandas|Arrow", plan)
