"""Export CSV parsing against a plain Python parse of the same lines."""

from __future__ import annotations

import csv
import io
import os
import re
from decimal import Decimal

import pandas as pd
import pytest

from salesgrid.plans import exports as e
from salesgrid.plans.report import WEEKLY_SALES_REPORT_SQL
from salesgrid.sources.exports import export_sales_lines, malformed_export_lines, parse_export_lines
from tests.compare import assert_same

NAMES = {"saleId": "sale_id", "netSales": "net_sales", "salesUnits": "sales_units",
         "storeId": "store_id", "dateId": "date_id", "productId": "product_id"}
NUMBER = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?$")


def fields(text):
    return next(csv.reader(io.StringIO(text), quotechar='"', strict=False)) if text else [""]


def measure(text):
    if text is None or not NUMBER.match(text.strip(" ")):
        return Decimal(0)
    return Decimal(text.strip(" "))


def brute_force(data_dir):
    df = pd.read_parquet(os.path.join(data_dir, "sales_export_lines.parquet"))
    records, bad = [], []
    for name, g in df.groupby("file_name"):
        g = g.sort_values("line_no")
        header = [h.strip(" ") for h in fields(g.iloc[0]["line"].removesuffix("\r"))]
        known = all(n in header for n in NAMES)
        for row in g.iloc[1:].itertuples():
            text = row.line.removesuffix("\r")
            if text.strip(" ") == "":
                bad.append((name, row.line_no, row.line, "blank", 0))
                continue
            f = fields(text)
            if len(f) != len(header):
                reason = "too_few_fields" if len(f) < len(header) else "too_many_fields"
                bad.append((name, row.line_no, row.line, reason, len(f)))
                continue
            if not known:
                bad.append((name, row.line_no, row.line, "unknown_header", len(f)))
                continue
            v = {col: (f[header.index(n)] or None) for n, col in NAMES.items()}
            records.append((name, row.line_no, v["sale_id"], v["net_sales"], v["sales_units"],
                            v["store_id"], int(v["date_id"]) if v["date_id"] else None,
                            v["product_id"], int(measure(v["sales_units"])),
                            float(measure(v["net_sales"]))))
    return sorted(records, key=lambda r: (r[0], r[1])), sorted(bad, key=lambda r: (r[0], r[1]))


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_records_and_quarantine_match_plain_parse(spark, which, request):
    data_dir = request.getfixturevalue(which)
    want_records, want_bad = brute_force(data_dir)
    got = sorted((tuple(r[:10]) for r in e.export_csv_ingest(spark, data_dir).collect()),
                 key=lambda r: (r[0], r[1]))
    assert got == want_records
    got_bad = sorted((tuple(r) for r in e.export_malformed_lines(spark, data_dir).collect()),
                     key=lambda r: (r[0], r[1]))
    assert got_bad == want_bad


def test_quoted_fields_and_header_order(spark):
    # Made-up export file: reordered header, a quoted field with a comma, CRLF endings.
    rows = [("f.csv", 1, "dateId,productId,saleId,storeId,netSales,salesUnits\r"),
            ("f.csv", 2, '9000,001,7,"12,3",  1.50 ,2\r'),
            ("f.csv", 3, "9000,001,8,5,,\r"),
            ("f.csv", 4, "9000,001\r"),
            ("f.csv", 5, "  \r"),
            ("g.csv", 1, "dateId,productId,saleId,storeId,netSales"),
            ("g.csv", 7, "1,2,3,4,5")]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string").withColumn(
        "received_at", __import__("pyspark.sql.functions", fromlist=["x"]).current_timestamp())
    from salesgrid.sources.exports import malformed_export_lines, parse_export_lines
    recs = {r.line_no: r for r in parse_export_lines(lines).collect()}
    assert sorted(recs) == [2, 3]
    assert (recs[2].store_id, recs[2].net_sales, recs[2].measure_net, recs[2].measure_units) == (
        "12,3", "  1.50 ", 1.5, 2)
    assert (recs[3].net_sales, recs[3].sales_units, recs[3].measure_units) == (None, None, 0)
    bad = {r.line_no: (r.reason, r.field_count) for r in malformed_export_lines(lines).collect()}
    assert bad == {4: ("too_few_fields", 2), 5: ("blank", 0), 7: ("unknown_header", 5)}


def test_ingest_takes_each_file_once(spark, small_dir, tmp_out):
    lines = spark.read.parquet(os.path.join(small_dir, "sales_export_lines.parquet"))
    files = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    first = lines.where(lines.file_name.isin(files[: len(files) // 2]))
    e.ingest_exports(spark, first, tmp_out)
    e.ingest_exports(spark, lines, tmp_out)
    e.ingest_exports(spark, lines, tmp_out)
    got = e.read_ingested(spark, tmp_out).drop("run_id")
    assert got.count() == e.export_csv_ingest(spark, small_dir).count()
    assert got.select("file_name", "line_no").distinct().count() == got.count()
    assert e.read_ingested(spark, tmp_out, "quarantine").count() == \
        e.export_malformed_lines(spark, small_dir).count()


WITH_EXPORTS_SQL = WEEKLY_SALES_REPORT_SQL


def test_report_with_exports_adds_export_records(spark, small_dir):
    both = e.weekly_report_with_exports(spark, small_dir)
    from salesgrid.plans.report import weekly_sales_report
    only = weekly_sales_report(spark, small_dir)
    assert both.count() == only.count()
    tot = both.agg({"sales_units": "sum"}).first()[0] - only.agg({"sales_units": "sum"}).first()[0]
    assert tot != 0


def test_bad_lines_never_stop_a_job(spark):
    """A line of very many quotes and numbers that fit no type are flagged or set aside."""
    header = "saleId,netSales,salesUnits,storeId,dateId,productId"
    lines = [header, "1,5.00,1,7,3,9", '2,' + '"a,b"' * 20_000 + ',1,7,3,9', '"' * 40_000, "3,1.00,12345678901234567890,7,3,9",
             '4,"1,234.50","say ""hi"", ok",7,3,9', "5,0.00000049,1,7,3,9", f"6,{'9' * 40},1,7,3,9"]
    table = spark.createDataFrame([("f", i, line, None) for i, line in enumerate(lines)],
                                  "file_name string, line_no long, line string, received_at timestamp")
    got = {r.sale_id: r for r in parse_export_lines(table).collect()}
    assert set(got) == set("123456") and [r.line_no for r in malformed_export_lines(table).collect()] == [3]
    assert (got["3"].measure_units, got["3"].measure_net) == (0, 1.0)
    assert (got["4"].net_sales, got["4"].sales_units) == ("1,234.50", 'say "hi", ok')
    assert got["5"].measure_net == 4.9e-7 and got["6"].measure_net == 1e40
    sales = export_sales_lines(parse_export_lines(table))
    flags = {r.sale_id: (r.units_valid, r.net_valid) for r in sales.collect()}
    assert flags["3"] == (False, True) and flags["6"] == (True, True)
    assert sales.agg({"units": "sum", "net": "sum"}).count() == 1
