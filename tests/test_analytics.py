"""Queries without an SQL statement, checked against brute-force computations."""

import itertools
import math
from collections import defaultdict
from decimal import Decimal

import pytest

from martforge.plans import baskets, reports
from martforge.plans.star import Star, build_star
from martforge.sources.collections import read_raw


@pytest.fixture(scope="module")
def star_small(spark, sf001):
    return build_star(read_raw(spark, sf001))


@pytest.fixture(scope="module")
def baskets_small(star_small):
    by_sale = defaultdict(set)
    for r in star_small.fact_sales_items.select("sale_id", "product_id").collect():
        by_sale[r.sale_id].add(r.product_id)
    return by_sale


def test_pair_cooccurrence_matches_brute_force(star_small, baskets_small):
    pairs = defaultdict(int)
    per_product = defaultdict(int)
    for items in baskets_small.values():
        for p in items:
            per_product[p] += 1
        for a, b in itertools.combinations(sorted(items), 2):
            pairs[(a, b)] += 1
    s = len(baskets_small)
    want = {k: (v, v * s / (per_product[k[0]] * per_product[k[1]])) for k, v in pairs.items() if v >= 2}
    got = {(r.product_a, r.product_b): (r.carts, r.lift) for r in baskets.product_pair_cooccurrence(star_small).collect()}
    assert got.keys() == want.keys()
    for k, (c, lift) in want.items():
        assert got[k][0] == c and got[k][1] == pytest.approx(lift)


def test_association_rules_match_brute_force(star_small, baskets_small):
    n = len(baskets_small)
    counts = defaultdict(int)
    for items in baskets_small.values():
        items = sorted(items)
        for k in range(1, min(len(items), 4) + 1):
            for combo in itertools.combinations(items, k):
                counts[combo] += 1
    min_count = 0.005 * n
    frequent = {k: v for k, v in counts.items() if v >= min_count}
    want = {}
    for itemset, c in frequent.items():
        if len(itemset) < 2:
            continue
        for y in itemset:
            ante = tuple(x for x in itemset if x != y)
            conf = c / counts[ante]
            if conf >= 0.05:
                want[(ante, y)] = (c / n, conf, conf / (counts[(y,)] / n))
    got = {
        (tuple(r.antecedent), r.consequent): (r.support, r.confidence, r.lift)
        for r in baskets.basket_association_rules(star_small).collect()
    }
    assert max((len(k[0]) for k in got), default=0) < 4
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k] == pytest.approx(v)


def test_rfm_scores_match_brute_force(star_small):
    sales = star_small.fact_sales.select("user_id", "transaction_date", "discountedtotal").collect()
    latest = max(r.transaction_date.date() for r in sales)
    per = defaultdict(lambda: [None, 0, Decimal(0)])
    for r in sales:
        p = per[r.user_id]
        d = r.transaction_date.date()
        p[0] = d if p[0] is None or d > p[0] else p[0]
        p[1] += 1
        p[2] += r.discountedtotal or 0
    n = len(per)
    rec = {u: (latest - v[0]).days for u, v in per.items()}
    freq = {u: v[1] for u, v in per.items()}
    mon = {u: v[2] for u, v in per.items()}

    def score(vals, u, larger=False):
        x = vals[u]
        k = sum(1 for v in vals.values() if (v > x if larger else v < x))
        return 1 + math.floor(5 * k / n)

    got = {r.user_id: r for r in reports.rfm_scores(star_small).collect()}
    assert len(got) == n
    for u in per:
        g = got[u]
        assert (g.recency_days, g.frequency, g.monetary) == (rec[u], freq[u], mon[u])
        assert (g.r_score, g.f_score, g.m_score) == (score(rec, u, True), score(freq, u), score(mon, u))


def test_pareto_cutoff_matches_brute_force(star_small):
    tr = {r.title: r.revenue for r in reports.title_revenue(star_small).collect()}
    total = sum(v for v in tr.values() if v is not None)
    got = {r.title: r for r in reports.pareto_cutoff(star_small).collect()}
    assert got.keys() == tr.keys()
    for t, rev in tr.items():
        a = sum(v for v in tr.values() if v is not None and v >= rev)
        assert got[t].cumulative_pct == round(100.0 * float(a) / float(total), 2)
        assert got[t].within_cutoff == (a * 100 <= total * 80)


def test_pareto_products_agrees_with_cutoff(star_small):
    top = reports.pareto_products(star_small).collect()
    full = {r.title: r.cumulative_pct for r in reports.pareto_cutoff(star_small).collect()}
    assert len(top) == 20
    assert all(full[r.title] == r.cumulative_pct for r in top)
    revs = [r.revenue for r in top]
    assert revs == sorted(revs, reverse=True)


def test_sketches_within_tolerance(star_small):
    sales = star_small.fact_sales.collect()
    exact = defaultdict(set)
    for r in sales:
        exact[r.transaction_date.date()].add(r.user_id)
    for r in reports.approx_distinct_buyers_daily(star_small).collect():
        want = len(exact[r.full_date])
        assert r.buyers == want if want < 100 else abs(r.buyers - want) <= 0.05 * want
    values = sorted(r.discountedtotal for r in sales if r.discountedtotal is not None)
    n = len(values)
    for r in reports.approx_cart_value_quantiles(star_small).collect():
        ranks = [i + 1 for i, v in enumerate(values) if v == r.value]
        assert any(abs(k - r.q * n) <= 0.01 * n + 1 for k in ranks)
    units = defaultdict(int)
    for r in star_small.fact_sales_items.collect():
        units[r.product_id] += r.quantity
    total = sum(units.values())
    got = {r.product_id: r.units for r in reports.approx_top_products(star_small).collect()}
    assert {p for p, u in units.items() if u >= 0.01 * total} <= got.keys()
    assert all(units[p] >= 0.009 * total and abs(units[p] - u) <= 0.001 * total for p, u in got.items())
