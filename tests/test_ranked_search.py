"""Relevance ranking compared with a direct computation over all papers."""

import math
from collections import Counter

import pytest
import regex

from scholarlake.operators import ranked_search
from scholarlake.plans import lookup
from scholarlake.plans.common import clean

TERM = regex.compile(r"[\p{L}\p{M}\p{Nd}]{2,}")


def terms(text):
    return TERM.findall((text or "").lower())


def expected(papers, searches, k):
    bags = {p.arxiv_id: Counter(terms(p.title) + terms(p.abstract)) for p in papers}
    mean = sum(b.total() for b in bags.values()) / len(bags)
    held = Counter(t for b in bags.values() for t in b)
    out = {}
    for search in set(searches):
        scores = {}
        for paper, bag in bags.items():
            parts = [math.log(1 + (len(bags) - held[t] + 0.5) / (held[t] + 0.5)) * 2.2 * bag[t]
                     / (bag[t] + 1.2 * (0.25 + 0.75 * bag.total() / mean)) for t in set(terms(search)) if bag[t]]
            if parts:
                scores[paper] = round(sum(parts), 6)
        for rank, (paper, score) in enumerate(sorted(scores.items(), key=lambda s: (-s[1], s[0]))[:k], 1):
            out[search, rank] = paper, score
    return out


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_ranking_equals_direct_scores(spark, folder, request):
    root = request.getfixturevalue(folder)
    searches = (*lookup.SEARCHES, "the of and", "deep learning", "no-such-term-anywhere", "")
    found = {(r.query, r.rank): (r.arxiv_id, r.score) for r in lookup.ranked_search(spark, root, searches, 7).collect()}
    wanted = expected(clean(spark, root).select("arxiv_id", "title", "abstract").collect(), searches, 7)
    assert found.keys() == wanted.keys() and len(found) > 7
    for key, (paper, score) in wanted.items():
        assert found[key][0] == paper and abs(found[key][1] - score) < 2e-6


def test_case_punctuation_and_order_do_not_matter(spark, sf0001, tmp_dir):
    ranked_search.build_index(clean(spark, sf0001), tmp_dir)
    rows = ranked_search.search(spark, tmp_dir, ["deep learning", "LEARNING, (Deep)!"], 5).collect()
    first, second = ([(r.rank, r.arxiv_id, r.score) for r in sorted(rows, key=lambda r: r.rank) if r.query == q]
                     for q in ("deep learning", "LEARNING, (Deep)!"))
    assert first == second and len(first) == 5


def test_empty_table(spark, sf0001, tmp_dir):
    ranked_search.build_index(clean(spark, sf0001).limit(0), tmp_dir)
    assert ranked_search.search(spark, tmp_dir, ["deep learning"]).count() == 0


def test_papers_are_counted_by_themselves(spark, tmp_dir, monkeypatch):
    # Made-up papers. Postings need no aggregate, whose memory would grow with the papers of a task.
    papers = spark.createDataFrame([("a", "Deep deep sea", "sea of DEEP nets"), ("b", None, None), ("c", "sea", "")],
                                   "arxiv_id string, title string, abstract string")
    plans, write = [], ranked_search.overwrite_table
    monkeypatch.setattr(ranked_search, "overwrite_table", lambda df, path: plans.append(
        df._jdf.queryExecution().executedPlan().toString()) or write(df, path))
    ranked_search.build_index(papers, tmp_dir)
    assert not any("Aggregate" in plan for plan in plans)
    found = sorted((r.term, r.arxiv_id, r.length, r.n) for r in spark.read.parquet(f"{tmp_dir}/postings").collect())
    assert found == [("deep", "a", 7, 3), ("nets", "a", 7, 1), ("of", "a", 7, 1), ("sea", "a", 7, 2), ("sea", "c", 1, 1)]
