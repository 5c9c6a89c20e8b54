"""Merged runs equal those read off the exports one site at a time."""

import random

import pytest
from pyspark.sql import functions as F

from sitelens.operators.history import HISTORY_SCHEMA, merge_export, site_runs
from sitelens.plans import jobs
from sitelens.sources.tables import read_sites_raw


def plain(exports):
    """exports: {number: {site: status}} in order."""
    out, last = [], max(exports)
    for site in {s for e in exports.values() for s in e}:
        run = None
        for n, export in exports.items():
            if run and (site not in export or export[site] != run[3]):
                out.append((*run, False))
                run = None
            if site in export:
                run = (site, run[1] if run else n, n, export[site])
        if run:
            out.append((*run, run[2] == last))
    return sorted(out, key=repr)


def test_runs_of_many_exports(spark):
    rng = random.Random(8)
    exports = {n: {s: rng.choice(["a", "b", None]) for s in range(60) if rng.random() < 0.7} for n in (1, 2, 4, 7, 8)}
    exports[7] = {}
    history = spark.createDataFrame([], HISTORY_SCHEMA)
    for n, export in exports.items():
        clean = spark.createDataFrame(list(export.items()), "site_id long, status string")
        history = spark.createDataFrame(merge_export(history, clean, n).collect(), HISTORY_SCHEMA)
    assert sorted(map(tuple, site_runs(history).collect()), key=repr) == plain(exports)


def test_stored_history(spark, tiny_dir, tmp_path):
    raw, out = read_sites_raw(spark, tiny_dir), str(tmp_path)
    rows = lambda df: sorted(map(tuple, df.collect()), key=repr)
    first = rows(jobs.merge_site_export(spark, raw, 1, out))
    closed = raw.where("site_id % 3 > 0").withColumn("status", F.lit("Cancelled"))
    second = rows(jobs.merge_site_export(spark, closed, 2, out))
    assert len(second) > len(first) and {r[4] for r in first} == {True}
    for again in (1, 2):  # merged before: nothing changes
        assert rows(jobs.merge_site_export(spark, raw, again, out)) == second
    broken = raw.withColumn("status", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        jobs.merge_site_export(spark, broken, 3, out)
    assert rows(jobs.merge_site_export(spark, raw, 2, out)) == second
