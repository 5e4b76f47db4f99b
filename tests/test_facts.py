"""The fact table of both feeds against a plain Python merge, and product classes."""

from __future__ import annotations

import re

import pandas as pd
import pytest

from salesgrid.operators.ranking import running_total
from salesgrid.plans.analytics import PRODUCT_ABC_CLASSES_SQL, product_abc_classes
from salesgrid.plans.facts import conformed_sales_facts, write_sales_facts
from tests.compare import assert_same
from tests.test_exports import brute_force


def number(text):
    text = (text or "").strip(" ")
    if re.fullmatch(r"[+-]?\d{1,3}(,\d{3})+(\.\d+)?", text, re.ASCII):
        text = text.replace(",", "")
    return float(text) if re.fullmatch(r"[+-]?\d+(\.\d+)?", text, re.ASCII) else None


def plain_facts(data_dir):
    read = lambda name: pd.read_parquet(f"{data_dir}/{name}.parquet")
    value = lambda v: None if pd.isna(v) else v
    arrived = read("sales_export_lines").groupby("file_name").received_at.first()
    sales = [((0, r.received_at), r.sale_id, "pos", r.store_id, r.product_id, value(r.date_id), r.sales_units, r.net_sales)
             for r in read("pos_sales").itertuples()]
    sales += [((1, arrived[r[0]], r[0], r[1]), r[2], "export", r[5], r[7], r[6], r[4], r[3]) for r in brute_force(data_dir)[0]]
    stores, products, days = (set(read(t)[c]) for t, c in (
        ("store_master", "store_id"), ("product_master", "product_id"), ("calendar_days", "date_key")))
    out = {}
    for _, sale_id, source, store, product, day, units, net in sorted(sales, key=lambda s: s[0]):
        if sale_id is None or sale_id in out:
            continue
        store, product = (v and v.strip(" ") for v in (store, product))
        if product and product.isdigit():
            product = product.zfill(14)
        units = number(units)
        out[sale_id] = (sale_id, source, store, product, day, None if units is None else int(units), number(net),
                        store in stores, product in products, day in days)
    return out


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_facts_agree_with_plain_merge(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = [tuple(r) for r in conformed_sales_facts(spark, data_dir).collect()]
    want = plain_facts(data_dir)
    assert len(got) == len(want) and all(want[r[0]] == r for r in got)


def test_records_without_a_sale_id_are_set_aside(spark, odd_dir, tmp_out):
    for _ in range(2):
        write_sales_facts(spark, odd_dir, tmp_out)
    assert spark.read.parquet(f"{tmp_out}/facts").count() == len(plain_facts(odd_dir))
    unnamed = sum(r[2] is None for r in brute_force(odd_dir)[0])
    assert spark.read.parquet(f"{tmp_out}/unnamed").count() == unnamed


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_classes_match_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(product_abc_classes(spark, data_dir), data_dir, PRODUCT_ABC_CLASSES_SQL)


def test_running_total_over_many_ranges(spark):
    rows = spark.range(5000).selectExpr("cast(id % 2 * (id % 3) as int) AS g", "id % 50 AS v", "id")
    got = running_total(rows, "g", [rows.v.desc(), rows.id], "v").collect()
    for g in {r.g for r in got}:
        total = 0
        for rank, r in enumerate(sorted((r for r in got if r.g == g), key=lambda r: (-r.v, r.id)), 1):
            total += r.v
            assert (r["rank"], r.running) == (rank, total)
