"""Collocations against a count of every phrase in plain Python."""

import random
import re
from collections import Counter, defaultdict

from scholarlake.llm import phrases

SCHEMA = "text string, lang string, phrase string"


def expected(rows, min_count, absorbed, top):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(" ".join(words[i: i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    found = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if a >= min_count and " " in p}
        inside = {part for p, a in often.items() for part in (p.rsplit(" ", 1)[0], p.split(" ", 1)[1])
                  if part in often and 100 * a >= absorbed * often[part]}
        scored = []
        for phrase in often.keys() - inside:
            words, a = phrase.split(" "), f[phrase]
            parts = [(f[" ".join(words[:k])], f[" ".join(words[k:])]) for k in range(1, len(words))]
            score, _, left, right = min((10**6 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(parts))
            scored.append((-score, -a, phrase.encode(), phrase, a, left, right, total[lang], score))
        found += [(lang, rank, *row[3:]) for rank, row in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


def check(spark, rows, top=2000):
    docs = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA).repartition(4)
    found = phrases.collocations(docs, min_count=10, absorbed=50, top=top)
    assert sorted(map(tuple, found.collect())) == expected(rows, 10, 50, top)


def test_random_texts(spark):
    rng = random.Random(7)
    words, gaps = ["a", "B", "c", "Dd", "é", "x\u00a0y", "\\", "z\x1c"], [" "] * 4 + ["  ", "\t", ". ", ",", "\r\n"]
    texts = ["".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randint(1, 60))) for _ in range(250)]
    rows = [(text, rng.choice([None, "und", "en", "fr"])) for text in texts]
    check(spark, rows + [(None, "en"), ("", None), (" .,;", "de")])
    check(spark, rows, top=5)


def test_long_paths_rings_and_repeats(spark):
    line = " ".join(f"word{i}" for i in range(300))
    rows = [(line, "en")] * 11 + [("k l m k l m k l m k", "es")] * 12 + [("q q q q q q", "fr")] * 5 + [("tail " * 100_000, "en")]
    check(spark, rows)


def test_paths_hold_every_edge_once(spark):
    edges = [("en", "a b c", 12), ("en", "b c d", 11), ("en", "c d e", 10), ("en", "c d f", 13), ("fr", "x y x", 5), ("fr", "y x y", 6)]
    paths = phrases.compact_paths(spark.createDataFrame(edges, "lang string, phrase string, n long"))
    found = {(r.lang, " ".join(r.words)) for r in paths.collect()}
    assert {("en", "a b c d"), ("en", "c d e"), ("en", "c d f")} <= found
    assert sorted(map(tuple, phrases.path_edges(paths).collect())) == sorted(edges)


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
