"""Cleaning from a CSV export gives the rows that the table gives."""

from __future__ import annotations

import pytest

from sitelens.operators import cleaning
from sitelens.sources import files
from sitelens.sources.tables import MissingColumnsError, read_sites_csv, read_sites_raw


def test_clean_sites_from_csv(spark, tiny_dir, tmp_path):
    raw = read_sites_raw(spark, tiny_dir)
    files.write_csv(raw.select(*reversed(raw.columns)), str(tmp_path / "csv"))
    got = cleaning.clean_sites(read_sites_csv(spark, str(tmp_path / "csv")))
    want = cleaning.clean_sites(raw.replace("", None))
    assert got.columns == want.columns and got.count() == want.count() > 0
    assert got.exceptAll(want).isEmpty()


def test_csv_without_a_required_column_fails(spark, tiny_dir, tmp_path):
    files.write_csv(read_sites_raw(spark, tiny_dir).drop("mw"), str(tmp_path / "csv"))
    with pytest.raises(MissingColumnsError):
        read_sites_csv(spark, str(tmp_path / "csv"))
