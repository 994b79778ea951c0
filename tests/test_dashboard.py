"""The dashboard's reports are those of the single jobs, and are published all or none."""

from __future__ import annotations

import shutil

import pytest

from poolscope import reports
from poolscope.dashboard import read_dashboard, refresh_dashboard
from poolscope.plans import pricing
from tests.helpers import CLOSE, rows_of, run_at_close


def test_dashboard_holds_the_reports_of_one_run(spark, sf0001, tmp_path, monkeypatch):
    output = str(tmp_path / "dashboard")
    assert read_dashboard(spark, output) == {}
    counts = dict(refresh_dashboard(spark, sf0001, output=output, as_of=CLOSE).collect())
    first = read_dashboard(spark, output)
    assert len(counts) == 12 and first.keys() == counts.keys()
    for name, written in first.items():
        job = run_at_close(getattr(reports, name), spark, sf0001)
        assert written.columns == job.columns
        assert written.count() == counts[name]
        if name != "pool_assets":  # one row, whose elements may come in any order
            assert rows_of(written) == rows_of(job), name

    # A run over other tables that fails at its last report changes nothing for readers.
    fewer = tmp_path / "tables"
    shutil.copytree(sf0001, fewer)
    fewer.chmod(0o755)
    (fewer / "fund_creations.parquet").unlink()
    spark.read.parquet(f"{sf0001}/fund_creations.parquet").limit(3).write.parquet(str(fewer / "fund_creations.parquet"))
    with monkeypatch.context() as broken:
        failing = lambda *tables: spark.range(1).selectExpr("raise_error('no quotes') AS pair")
        broken.setattr(pricing, "lp_fair_price", failing)
        with pytest.raises(Exception, match="no quotes"):
            refresh_dashboard(spark, str(fewer), output=output, as_of=CLOSE)
    assert {name: df.count() for name, df in read_dashboard(spark, output).items()} == counts

    again = dict(refresh_dashboard(spark, str(fewer), output=output, as_of=CLOSE).collect())
    assert again["pool_catalog"] <= 3 < counts["pool_catalog"]
    assert {name: df.count() for name, df in read_dashboard(spark, output).items()} == again
