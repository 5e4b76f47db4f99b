"""Measures, CSV inputs, checks and publishing on small hand-made tables."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from salesgrid.operators.star import clean_sales_table
from salesgrid.plans.analytics import delay_days

FILES = {
    "pos_sales": "productId,netSales,extra,saleId,salesUnits,storeId,dateId\n"
                 '001,10.5,x,1,2,7,1\n001,"1,000.00",x,2,3,7,2\n002, 4 ,x,3,,7,1\n001,"",x,4,1,"7\r\n",1\n',
    "product_master": "category,productid,division,gender\nRUNNING,001,SHOES,\nRUNNING,001,SHOES,\n\"A \"\"B\"\"\",002,HATS,MENS\n",
    "store_master": "storeid,channel,country\n7,Store, SPAIN \n",
    "calendar_days": "datekey,datecalendarday,datecalendaryear,weeknumberofseason\n1,1,2000,1\n2,2,2000,2\n",
}


@pytest.fixture()
def paths(tmp_path):
    for name, text in FILES.items():
        (tmp_path / f"{name}.csv").write_bytes(text.encode())
    return {name: str(tmp_path / f"{name}.csv") for name in FILES}


def test_measures(spark):
    want = {"12.5": (12.5, True), " 3.0 ": (3.0, True), "-2.7": (-2.7, True), "12.5\r": (0.0, False), "12.5\n": (0.0, False),
            "1" * 30: (float("1" * 30), True), "1" * 33: (float("1" * 33), True), "": (0.0, False), "1,000.00": (0.0, False), None: (0.0, False)}
    rows = [(str(i), text, text, "7", 1, "1", datetime(2024, 1, 1)) for i, text in enumerate(want)]
    sales = spark.createDataFrame(rows[:5] + rows[7:], "sale_id string, net_sales string, sales_units string, store_id string, "
                                  "date_id long, product_id string, received_at timestamp")
    units = {r.sale_id: r.sales_units for r in clean_sales_table(sales).collect()}
    assert [units[str(i)] for i in range(5)] == [12, 3, -2, 0, 0]
    nets = spark.createDataFrame([(*r[:2], "1", *r[3:]) for r in rows], sales.schema)
    assert [(r.net_sales, r.net_valid) for r in clean_sales_table(nets).orderBy(F.col("sale_id").cast("int")).collect()] == [*want.values()]


def test_delay_in_another_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    lines = spark.sql("SELECT 8767L AS date_id, timestamp_seconds(1704067200 + 86340) AS received_at")
    try:
        for zone in ("UTC", "Asia/Tokyo", "America/Lima"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert lines.select(delay_days()).first()[0] == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
