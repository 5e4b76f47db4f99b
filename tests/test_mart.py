"""The mart's report against a plain Python build, and its tables."""

from __future__ import annotations

import shutil
import unicodedata
from collections import Counter, defaultdict

import pandas as pd
import pytest

from salesgrid.plans.common import load_inputs
from salesgrid.plans.mart import INPUTS, build_mart, mart_report
from tests.test_facts import plain_facts


def plain_dimension(table, key, columns):
    rows = defaultdict(Counter)
    for r in table.to_dict("records"):
        given = ("" if pd.isna(r[c]) else unicodedata.normalize("NFC", r[c]).strip(" \t").upper() for c in columns)
        rows[r[key]][tuple(g or "UNKNOWN" for g in given)] += 1
    return {k: min(n, key=lambda t: (-n[t], t)) for k, n in rows.items()}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_report_agrees_with_plain_build(spark, request, folder, tmp_out):
    data_dir = request.getfixturevalue(folder)
    product = plain_dimension(pd.read_parquet(f"{data_dir}/product_master.parquet"), "product_id", ["division", "gender", "category"])
    store = plain_dimension(pd.read_parquet(f"{data_dir}/store_master.parquet"), "store_id", ["country", "channel"])
    weeks = {r.date_key: (r.year, r.week) for r in load_inputs(spark, data_dir).weeks.collect()}
    want, unknown = defaultdict(lambda: [0, 0, 0.0]), 0
    for _, _, s, p, day, units, net, *known in plain_facts(data_dir).values():
        if all(known):
            sums = want[(*product[p], *store[s], *weeks[day])]
            for i, value in enumerate((1, units or 0, net or 0.0)):
                sums[i] += value
        else:
            unknown += 1
    for _ in range(2):
        build_mart(spark, data_dir, tmp_out)
        got = {tuple(r)[:7]: list(r)[7:] for r in mart_report(spark, tmp_out).collect()}
        assert got.keys() == want.keys()
        assert all(got[k] == pytest.approx(want[k], abs=1e-6) for k in want)
    quarantined = spark.read.parquet(f"{tmp_out}/sales").where("status = 'quarantined'")
    assert quarantined.count() == unknown == quarantined.where("reason LIKE 'unknown %'").count()
    assert spark.read.parquet(f"{tmp_out}/product").count() == len(product)


def test_missing_and_empty_inputs_are_named(spark, small_dir, tmp_path):
    for name in INPUTS[:-1]:
        shutil.copy(f"{small_dir}/{name}.parquet", tmp_path)
    with pytest.raises(ValueError, match="calendar_days' is missing"):
        build_mart(spark, str(tmp_path), str(tmp_path / "mart"))
    pd.read_parquet(f"{small_dir}/calendar_days.parquet").head(0).to_parquet(tmp_path / "calendar_days.parquet")
    with pytest.raises(ValueError, match="calendar_days is empty"):
        build_mart(spark, str(tmp_path), str(tmp_path / "mart"))
    assert not (tmp_path / "mart").exists()
