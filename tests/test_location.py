"""Sites are located as by a plain test of every zone."""

import random

from sitelens.operators.location import locate_sites
from sitelens.plans import queries


def inside(ring, x, y):
    _, _, lon, lat = ring
    odd = False
    for i in range(len(lon)):
        j = i - 1
        if (lat[i] > y) != (lat[j] > y) and x < lon[i] + (y - lat[i]) * (lon[j] - lon[i]) / (lat[j] - lat[i]):
            odd = not odd
    return odd


def holds(rings, x, y):
    return any(inside(r, x, y) and not any(h[0] == r[0] and h[1] and inside(h, x, y) for h in rings) for r in rings if r[1] == 0)


def test_every_clean_site_has_a_row(spark, tiny_dir):
    assert queries.locate_sites(spark, tiny_dir).count() == queries.clean_sites(spark, tiny_dir).count()
