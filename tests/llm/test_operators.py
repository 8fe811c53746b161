"""Operators for training text on small made-up rows, odd ones included."""

from __future__ import annotations

import base64
import hashlib
import random
import time
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from clickwise.llm import byte_bpe, decontamination, jobs, near_dup
from clickwise.llm.decontamination import find_leaks
from clickwise.llm.language import identify, train_on_sample
from clickwise.llm.licenses import find_licenses
from clickwise.llm.main_text import least_cut, main_text
from clickwise.llm.shingles import shingle_set
from clickwise.llm.syncmers import likeness, sketch, with_anchors
from clickwise.llm.token_files import WordBpe, read_token_files, write_token_files
from clickwise.llm.token_rollup import TokenRollup, count_tokens, signed_changes
from clickwise.llm.warc import read_archives, write_archives
from clickwise.operators.graph import connected_components
from clickwise.session import scratch_dir

DOCS = "doc_id bigint, text string, lang string, source string, bands string"
WORDS = [a + b for a in "ka lo mi ne ru sa to vi".split() for b in "ban del fos gim hur jal kor".split()]


def prose(seed: int, n: int) -> str:
    """Made-up words, the same for the same seed."""
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up texts: NULL, empty, blank, one word, very long, repeated rows
    and a further column that shares a name with internal ones."""
    texts = [None, "", " \n\t ", "word", prose(1, 60), prose(1, 60), "x" * 70_000 + " " + prose(2, 30_000), "Ünï ½ 'll \x1c  中文 🙂\r\n", "...123"]
    rows = [(i, t, "aa" if i % 2 else None, None, "b") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[4]], DOCS).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_byte_bpe_equals_whole_text_encoding(spark, odd, empty):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, byte_bpe.read_ranks(byte_bpe.default_ranks()).splitlines())}
    whole = tiktoken.Encoding("whole", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = {r.doc_id: r.text or "" for r in odd.collect()}
    for sizes in ({}, {"chunk_chars": 50, "overlap_chars": 12}):
        found = byte_bpe.decode_documents(byte_bpe.encode_documents(odd.where("doc_id != 6") if sizes else odd, **sizes)).collect()
        assert len(found) == odd.count() - bool(sizes)
        for row in found:
            assert np.frombuffer(row.ids, "<u4").tolist() == whole.encode_ordinary(texts[row.doc_id])
            assert bytes(row.decoded).decode() == texts[row.doc_id]
    assert byte_bpe.encode_documents(empty).count() == 0


def test_near_duplicates_equal_brute_force(spark, odd, empty):
    rng, rows = random.Random(5), []
    for family in range(6):
        words = prose(family, 80).split()
        for _ in range(12):
            copy = list(words)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(len(copy))] = "changed%d" % rng.randrange(9)
            rows.append(" ".join(copy))
    rows += [None, "", "one", "One", rows[0]]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string")
    sets, group = [set(shingle_set(t, 5).tolist()) for t in rows], list(range(len(rows)))
    for _ in rows:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: r for r in near_dup.near_duplicates(docs).collect()}
    assert [found[i].component_id for i in range(len(rows))] == group
    assert all(r.n_shingles == len(sets[i]) and r.kept == (group[i] == i) for i, r in found.items())
    assert near_dup.near_duplicates(odd).count() == odd.count()
    assert near_dup.near_duplicates(empty).count() == 0


def test_links_that_a_star_misses(spark):
    words = prose(3, 100).split()
    chain = [" ".join(words[i * 8 : i * 8 + 60]) for i in range(5)]
    docs = spark.createDataFrame([(d, t) for d, t in zip((9, 3, 7, 1, 5), chain)], "doc_id bigint, text string")
    assert {r.component_id for r in near_dup.near_duplicates(docs, percent=70).collect()} == {1}


def test_pairs_grow_with_rare_wording_only(spark):
    """Many documents of one bucket that share most of their text but are no
    near duplicates give no pairs; two of them that are, give one."""
    common = prose(8, 300)
    texts = [f"{common} {prose(500 + i, 100)}" for i in range(60)]
    texts.append(" ".join([*texts[7].split()[:-12], "other end"]))
    table = spark.createDataFrame(list(enumerate(texts)), "set_id bigint, text string")
    members = table.selectExpr("named_struct('set_id', 0L) AS centre", "set_id")
    groups = spark.createDataFrame([], "node bigint, component bigint")
    pairs = near_dup._left_out(members, groups, table, 5, 80, scratch_dir(spark, "pairs")).collect()
    assert [tuple(r) for r in pairs] == [(7, 60)]


def test_components_of_a_long_path(spark):
    links = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(links, scratch_dir(spark, "path")).collect()
    assert {r.node for r in found} == set(range(1, 41)) and {r.component for r in found} == {0}


def test_language_on_held_out_documents(spark, sf_medium, odd, empty):
    docs = spark.read.parquet(f"{sf_medium}/documents.parquet")
    found = jobs.run_language_id(spark, sf_medium).join(docs.select("doc_id", "lang"), "doc_id")
    right, total = found.where("held_out").agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert right / total > 0.97
    labels = {r.doc_id: r.lang_pred for r in identify(odd, train_on_sample(odd)).collect()}
    assert {i for i, x in labels.items() if x == "und"} == {0, 1, 2, 8} and labels[3] == "aa"
    assert train_on_sample(empty) is None and identify(odd, None).count() == odd.count()


def test_documents_without_labels_stay(spark):
    docs = spark.createDataFrame([(1, "plain words", None), (2, None, None), (3, "12 !", None), (4, "é", None)], "doc_id bigint, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 4}


def test_token_files_round_trip(spark, odd, empty):
    from tokenizers import Tokenizer

    import os

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole, start = Tokenizer.from_file(path), 0
    folder = scratch_dir(spark, "ids")
    write_token_files(odd, folder)
    rows = sorted(read_token_files(spark, folder).collect(), key=lambda r: r.start)
    for row, doc in zip(rows, odd.orderBy("doc_id").collect(), strict=True):
        ids = np.array(whole.encode(doc.text or "", add_special_tokens=False).ids + [1], "<u4")
        assert tuple(row) == (doc.doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    write_token_files(empty, nothing := scratch_dir(spark, "ids"))
    assert read_token_files(spark, nothing).count() == 0
    rng, words = random.Random(1), WordBpe(open(path, "rb").read())
    for _ in range(3000):
        text = "".join(rng.choices("aB1é½.,!'s \n\t<|>€İ́中", k=12))  # made-up mixtures
        assert np.frombuffer(words.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_leaks(spark, odd, empty):
    items = spark.createDataFrame([(i, prose(100 + i, 20 + 10 * i)) for i in range(4)] + [(9, None), (None, "x"), (10, "")], "item_id bigint, text string")
    changed = prose(103, 50).split()
    changed[20] = "other"
    docs = [prose(1, 300), prose(2, 50) + " " + prose(101, 30).upper() + "!", " ".join(changed), prose(102, 40)[:100], None, prose(3, 20_000) + " " + prose(100, 20)]
    found = find_leaks(spark.createDataFrame(list(enumerate(docs)), "doc_id bigint, text string"), items)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 1), (2, 3), (5, 0)}
    assert find_leaks(odd, items).count() == find_leaks(empty, items).count() == find_leaks(odd, items.limit(0)).count() == 0


def test_leaks_with_several_changed_words_equal_brute_force(spark):
    rng, items, docs, expected = random.Random(5), [], [], set()
    shingles = lambda words: {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
    for i in range(150):
        item = prose(1000 + i, rng.randrange(30, 220)).split()
        changed = list(item)
        for at in rng.sample(range(len(item)), rng.randrange(1, 2 + len(item) // 25)):
            changed[at] = f"other{at}"
        items.append((i, " ".join(item)))
        docs.append((i, " ".join([prose(i, 40), *changed, prose(i + 500, 40)])))
        own = shingles(item)
        if len(own & shingles(changed)) / len(own) >= 0.8:
            expected.add((i, i))
    found = find_leaks(spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string"))
    assert len(expected) > 80 and {(r.doc_id, r.item_id) for r in found.collect()} == expected


def test_leaks_do_not_depend_on_slices(spark, monkeypatch):
    common = prose(1, 89)
    items = spark.createDataFrame([(i, f"{common} {prose(10 + i, 15)}") for i in range(6)], "item_id bigint, text string")
    docs = spark.createDataFrame([(1, f"{common} {prose(12, 15)}")], "doc_id bigint, text string")
    whole = find_leaks(docs, items).collect()
    monkeypatch.setattr(decontamination, "ITEMS_AT_ONCE", 1)
    assert [r.item_id for r in whole] == [2] and find_leaks(docs, items).collect() == whole


def test_licenses(spark, odd, empty):
    docs = ["x y\nReleased under the MIT License.", "licensed under the gnu general public license version 3", "a license", None,
            prose(1, 9000) + " Licensed under CC BY-NC 4.0. " + prose(2, 9000), "Released under the", "MIT License."]
    found = find_licenses(spark.createDataFrame(list(enumerate(docs)), "doc_id bigint, text string"))
    assert {(r.doc_id, r.license) for r in found.collect()} == {(0, "MIT"), (1, "GPL-3.0"), (4, "CC-BY-NC-4.0")}
    assert find_licenses(odd).count() == find_licenses(empty).count() == 0


def test_overlapping_and_short_licences(spark):
    header = ("This program is free software%s you can redistribute it and/or modify it under the terms of the GNU %sGeneral Public License as published by "
              "the Free Software Foundation%s either version %s of the License, or (at your option) any later version.")
    two, three, affero = header % (";", "", ";", 2), header % (":", "", ",", 3), header % (":", "Affero ", ",", 3)
    cases = [(two, {"GPL-2.0"}), (three, {"GPL-3.0"}), (affero, {"AGPL-3.0"}), (two + " " + three, {"GPL-2.0", "GPL-3.0"}),
             ("SPDX-License-Identifier: MIT", {"MIT"}), ("// SPDX-License-Identifier: MIT-0 */", {"MIT-0"}), ("SPDX-License-Identifier: GPL-2.0-or-later", {"GPL-2.0"}),
             ("License-Identifier: MIT", set())] + [(prose(1, n) + " " + two + " " + prose(2, 9000), {"GPL-2.0"}) for n in range(8150, 8700, 10)]
    found = {i: set() for i in range(len(cases))}
    for r in find_licenses(spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "doc_id bigint, text string")).collect():
        found[r.doc_id].add(r.license)
    assert list(found.values()) == [c[1] for c in cases]


def test_fingerprints_follow_shared_text(spark, odd):
    a, b = prose(1, 300), prose(2, 300)
    df = spark.createDataFrame([(a, a), (a, b), (a, a[: len(a) * 2 // 3] + b[: len(b) // 3]), ("", ""), ("", a), ("ab", "ab")], "a string, b string")
    df = with_anchors(with_anchors(df, text_col="a", name="x"), text_col="b", name="y")
    same, other, edited, blank, one, short = [r[0] for r in df.select(likeness(sketch(F.col("x")), sketch(F.col("y")))).collect()]
    assert same == blank == short == 1 and one == 0 and other < 0.1 and 0.4 < edited < 0.9
    assert with_anchors(odd).count() == odd.count()


def test_fingerprints_follow_places_and_single_characters(spark):
    a, b = prose(1, 600), prose(2, 600)
    signs = "".join(random.Random(3).choices([chr(0x4E00 + i) for i in range(800)], k=2000))  # made-up text without spaces
    pairs = [(f"{a} {b}", f"{b} {a}"), (signs, signs[:5] + "x" + signs[5:]), (a, f"{prose(4, 9000)} {a} {prose(5, 9000)}"), (a * 3, a * 3), (f"{a} {b}", f"{a} x {b}")]
    df = with_anchors(with_anchors(spark.createDataFrame(pairs, "a string, b string"), text_col="a", name="x"), text_col="b", name="y")
    turned, inserted, part, repeated, near = [r[0] for r in df.select(likeness(sketch(F.col("x")), sketch(F.col("y")))).collect()]
    assert 0.3 < turned < 0.7 and inserted > 0.95 and 0.02 < part < 0.2 and repeated == 1 and near > 0.95


def test_rollup_counts_each_batch_once(spark):
    docs = lambda *rows: count_tokens(spark.createDataFrame(rows, "text string, source string, lang string"))
    rollup = TokenRollup(spark, scratch_dir(spark, "rollup"))
    assert rollup.totals().count() == 0
    first = signed_changes(added=docs(("a b c", "s", "en"), ("a", "s", None), (None, "t", "en")))
    second = signed_changes(added=docs(("a b", "s", "en")), removed=docs(("a b c", "s", "en"), ("a", "s", None)))
    assert [rollup.commit(n, c) for n, c in (("1/a", first), ("2", second), ("1/a", first), ("2", second))] == [True, True, False, False]
    assert {(r.source, r.lang, r.documents, r.tokens) for r in rollup.totals().collect()} == {("s", "en", 1, 2), ("t", "en", 1, 0)}


def test_archives_round_trip(spark):
    long = "<p>é" * 200_000
    pages = [("u:1", "http://a/ b", long), ("u:2", None, long), ("u:3", "é", None), ("u:4", "x", "short"), ("u:5", "x", "short")]
    folder = scratch_dir(spark, "warc")
    write_archives(spark.createDataFrame(pages, "record_id string, url string, payload string"), folder)
    rows = sorted(read_archives(spark, folder).collect(), key=lambda r: (r.record_id, r.chunk))
    for name, _, payload in pages:
        own = [r for r in rows if r.record_id == name]
        data = (payload or "").encode()
        assert own[-1].payload_digest == hashlib.sha1(data).hexdigest() and own[-1].payload_bytes == len(data)
        assert b"".join(r.data for r in own) == (b"" if name == "u:1" else data)
        assert own[-1].record_type == ("revisit" if name == "u:1" else "response")
        assert own[-1].refers_to == ("u:2" if name == "u:1" else None)
    assert sum(r.record_id == "u:2" for r in rows) > 1


def test_archives_keep_rows_without_id_and_repeated_ones(spark, tmp_path):
    long = "<p>a" * 500
    pages = [(None, "a", long), (None, "b", "x"), (1, "c", long), (1, "c", long), (1, "c", "y"), (2, "d", None)]
    spark.createDataFrame(pages, "page_id bigint, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    rows = jobs.run_warc(spark, str(tmp_path)).collect()
    digest = lambda text: hashlib.sha1((text or "").encode()).hexdigest()
    assert sorted((r.page_id or 0, r.payload_digest) for r in rows) == sorted((i or 0, digest(text)) for i, _, text in pages)
    assert sorted((r.page_id or 0, r.refers_to) for r in rows if r.record_type == "revisit") == [(0, 1), (1, 1)]


def test_main_text():
    page = """<html><head><title>T</title><style>p{}</style></head><body><header><a href=/>Home</a></header><div class="cookie-notice">We use cookies on this page to make it better for everyone who reads it.</div>
    <main><article><h1>A &amp; B</h1><p>First <b>bold</b>ness<br>line.<p>Short.<div class="advert">Buy now, this is a long advert with many words that wants to be read.</div><p>Last one.</article>
    <section id="comments"><h2>Comments</h2><p>I liked this article a lot, thank you for writing such a long one.</p></section></main>
    <form>Name <input></form><footer>&copy; all</footer></body>"""
    assert main_text(page) == "A & B First boldness line. Short. Last one."
    assert main_text(None) == main_text("") == main_text("<nav><a>x</a></nav>") == ""
    assert main_text("<p>" + "word " * 50_000).count("word") == 50_000


def test_main_text_inside_misleading_wrappers():
    text = "This is the first long sentence of an article that everybody wants to read, and it goes on."
    article, side = f"<article><h1>Title</h1><p>{text}</p></article>", "<aside class=sidebar><p>Read these other pages, which have nothing to do with the one that you opened.</p></aside>"
    for wrapper in ('div class="has-sidebar"', 'div class="content-sidebar-wrap"', 'div id="rightSidebar"', 'div class="page sidebar-right"', "form"):
        assert main_text(f"<body><{wrapper}>{article}{side}</{wrapper.split()[0]}></body>") == f"Title {text}"
    assert main_text(f'<div class="banner"><main><p>{text}</p></main></div>') == text
    assert main_text(f'<div class="has-sidebar"><p>{text}</p>{side}</div>') == text
    assert main_text(f'<div class="modal"><div class="entry-content"><p>{text}</p></div></div>') == text
    teaser = "<article><p>A few words about another article, which are not part of this page at all.</p></article>"
    assert main_text(f'{article}<div class="sidebar">{teaser}</div><div class="related">{teaser}</div>') == f"Title {text}"
    assert main_text(f'<div class="related">{teaser}</div><div class="main-nav-wrapper">Home and many other places to go to.</div>') == ""


def test_least_cut_equals_brute_force():
    rng = random.Random(2)
    for _ in range(60):
        n = rng.randrange(1, 8)
        scores = [rng.choice([-3, -1.5, -1, 0.7, 2, 4]) for _ in range(n)]
        edges = [(a, b, rng.random() * 2) for a in range(n) for b in range(a) if rng.random() < 0.5]
        cost = lambda keep: sum(abs(s) for s, k in zip(scores, keep) if (s > 0) != k) + sum(c for a, b, c in edges if keep[a] != keep[b])
        best = min(cost([bool(m >> i & 1) for i in range(n)]) for m in range(1 << n))
        assert abs(cost(least_cut(scores, edges)) - best) < 1e-6


def test_main_text_takes_time_in_proportion_to_the_page():
    # Made-up pages with signs that look like tags, or tags that never end.
    parts = ["if a <b then c; ", "</ ", "<script ", "<! ", '<i "', "<b>x", "<td>x", "<div>", "<b><p>x</p>", "</i>x"]
    for part in parts:
        times = []
        for n in (20_000, 80_000):
            start = time.process_time()
            main_text("<p>" + part * n)
            times.append(time.process_time() - start)
        assert times[1] < 10 * times[0] + 1, part
    assert main_text("<p>If a <b then c, and if 2 < 3 then <i>this</i> is text as well.</p>") == "If a <b then c, and if 2 < 3 then this is text as well."


def test_main_text_without_telling_names():
    text = "This is a long sentence of an article that everybody wants to read, and it goes on for a while."
    links = "".join(f"<li><a href=/{i}>Place number {i}</a></li>" for i in range(9))
    page = f'<body><div class="x1"><ul>{links}</ul></div><div class="q7"><h1>Title</h1><p>{text}</p><p>Short one.</p><p>{text}</p></div><div class="z3"><a href=/a>About</a> <a href=/b>Jobs</a></div></body>'
    assert main_text(page) == f"Title {text} Short one. {text}"
