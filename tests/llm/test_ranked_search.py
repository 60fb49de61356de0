"""Ranked search against scores worked out one by one."""

import math
import random
import re

import pytest

from tablewright.llm import jobs, ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return TERM.findall(lowered)


def best_documents(docs, queries, k):
    """{(query, rank): (doc, score)} by the definition of the score."""
    found = [(i, terms(t)) for i, t in docs]
    found = [(i, t) for i, t in found if t]
    n, total = len(found), sum(len(t) for _, t in found)
    holding = {}
    for _, own in found:
        for t in set(own):
            holding[t] = holding.get(t, 0) + 1
    out = {}
    for q, text in queries:
        asked = set(terms(text)) & set(holding)
        weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) for t in asked}
        scores = []
        for i, own in found:
            m = 10 + 90 * len(own) * n // total
            score = sum(weight[t] * (10**9 * own.count(t) // (1000 * own.count(t) + 8 * m)) for t in asked)
            if score > 0 and i is not None:
                scores.append((-score, i))
        for rank, (score, i) in enumerate(sorted(scores)[:k], 1):
            out[q, rank] = (i, -score)
    return out


def answers(frame):
    return {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in frame.collect()}


@pytest.mark.parametrize("query_terms", [1 << 18, 20])
def test_results_equal_scores_worked_out_one_by_one(spark, monkeypatch, query_terms):
    monkeypatch.setattr(ranked_search, "BLOCK_CELLS", 2000)  # several blocks of documents in a task
    draw = random.Random(5)
    words = ["alpha", "Beta", "GAMMA", "δέλτα", "Δέλτα", "é", "x1", "1", "the", "of", "日本", "eps\u0085ilon"]
    text = lambda n: draw.choice([" ", "-", "_", "\n"]).join(draw.choice(words) for _ in range(n))
    docs = [(i, text(draw.randint(1, 30))) for i in range(200)]
    docs += [(i, "the of the") for i in range(200, 230)]  # more equal scores than places
    docs += [(300, None), (301, ""), (302, "?! _"), (303, "alpha " * 20_000), (None, "alpha x1"), (5, docs[5][1])]
    queries = [(i, text(draw.randint(1, 8))) for i in range(12)] + [(20, None), (21, "..."), (22, "unheard"), (23, "the of"), (24, "THE of 1 x1")]
    frame = spark.createDataFrame([(*d, "z") for d in docs], "doc_id long, text string, score string").repartition(3)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    got = answers(ranked_search.search_ranked(frame, asked.unionByName(asked.limit(2)), query_terms=query_terms))
    assert got == best_documents(docs, queries, 10)


def test_stored_benchmark_items_find_what_the_definition_gives(spark, odd):
    table = lambda name, key: [(r[key], r.text) for r in jobs.read(spark, odd, name).collect()]
    items = table("benchmark", "item_id")[:8]
    expected = best_documents(table("documents", "doc_id"), items, 10)
    got = answers(jobs.benchmark_matches(spark, odd))
    assert {key: got.get(key) for key in expected} == expected


def test_shared_sets_add_up_to_the_queries():
    draw = random.Random(1)
    queries = [sorted({*range(draw.randint(0, 12)), *(draw.randint(0, 60) for _ in range(10))}) for _ in range(40)] + [[]]
    graph = ranked_search.share_terms(queries)
    nodes = [list(leaf) for leaf in graph.leaves]
    for a, b in graph.sums:
        nodes.append(nodes[a] + nodes[b])
    assert [sorted(t for n in q for t in nodes[n]) for q in graph.queries] == queries
    # sharing saves additions
    assert len(graph.sums) + sum(map(len, graph.queries)) < sum(map(len, queries)) * 0.8


def test_empty_tables_find_nothing(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranked_search.search_ranked(docs.limit(0), items).count() == 0
    assert ranked_search.search_ranked(docs, items.limit(0)).count() == 0
