"""Medians and pair counts from running totals equal those over all values and pairs."""

import random
import statistics

import pytest

from sitelens.operators import ranks
from sitelens.operators.ranks import exact_medians, pushback_finding_check

BANDS = (1, 3)


@pytest.fixture
def scored(spark):
    rng = random.Random(9)
    far = lambda: rng.choice([0, 0, 5, rng.randrange(60), rng.randrange(50_000), rng.randrange(10 ** 9)])
    rows = [(rng.choice(["Yes", "Unknown", "No", None]), rng.choice(["VA", "VA ", "TX", None]), far(), far()) for _ in range(500)]
    return spark.createDataFrame(rows, "community_pushback string, state string, population_within_1mi long, population_within_3mi long")


def test_medians(spark, scored):
    groups = {}
    for r in scored.collect():
        if r.state:
            groups.setdefault(r.state, []).append((r.population_within_1mi, r.population_within_3mi))
    groups["one"], groups["two"] = [(7, None)], [(3, -9), (4, 10)]
    rows = [(g, *v) for g, values in groups.items() for v in values] + [("none", None, None)]
    got = exact_medians(spark.createDataFrame(rows, "g string, a long, b long"), ["g"], ["a", "b"]).collect()
    assert {r.g: (r.a, r.b) for r in got} == {
        g: tuple(statistics.median(v) if (v := [x[i] for x in values if x[i] is not None]) else None for i in (0, 1))
        for g, values in groups.items()}


def test_pairs(scored):
    sites = scored.collect()
    for r in pushback_finding_check(scored, BANDS).collect():
        pairs = [(y[f"population_within_{r.miles}mi"], u[f"population_within_{r.miles}mi"])
                 for y in sites if y.community_pushback == "Yes" for u in sites if u.community_pushback == "Unknown"
                 if r.scope == "all" or y.state is not None and y.state == u.state]
        want = [sum(a < b for a, b in pairs), sum(a == b for a, b in pairs), sum(a > b for a, b in pairs)]
        assert [r.fewer, r.equal, r.more] == want and r.pairs == len(pairs)
        assert r.fewer_share == pytest.approx((want[0] + want[1] / 2) / len(pairs))


def test_no_pairs(scored):
    rows = pushback_finding_check(scored.where("community_pushback = 'Yes'"), BANDS).collect()
    assert [(r.pairs, r.more, r.fewer_share) for r in rows] == [(0, 0, None)] * 4


def test_no_task_orders_all_values(spark):
    """A group's values lie in many ranges, each put in order apart."""
    counts = spark.range(0, 1_000_000, 100).selectExpr("'x' as g", "id as value", "1L as n")
    below = ranks.with_totals_below(counts, ["g"], ["n"])
    assert below.where("n_below != value / 100").count() == 0
    assert counts.groupBy((counts.value / ranks.RANGE_VALUES).cast("long")).count().agg({"count": "max"}).first()[0] < 50
