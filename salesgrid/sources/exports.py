"""Parsing raw store CSV export lines into typed sales records.

Each delivered file arrives as rows of ``(file_name, line_no, line,
received_at)``. The first line of a file is its header and names the six
fields in the file's own order; records bind fields by those names. All of
it is Spark column expressions: the header of each file is found with one
grouped ``min_by`` (one small row per file, joined back to the lines),
fields are split on commas outside double quotes in one pass, and the six values are picked by the header's positions. No line ever
leaves the JVM, and each file's lines are processed wherever they sit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesgrid.functions.measures import is_valid_count, is_valid_number, money_value, number_value, units_value

# Header names of the six fields and the record columns they fill.
EXPORT_FIELDS = {"saleId": "sale_id", "netSales": "net_sales", "salesUnits": "sales_units",
                 "storeId": "store_id", "dateId": "date_id", "productId": "product_id"}

RECORD_COLUMNS = ["file_name", "line_no", "sale_id", "net_sales", "sales_units", "store_id",
                  "date_id", "product_id", "measure_units", "measure_net", "received_at"]
QUARANTINE_COLUMNS = ["file_name", "line_no", "line", "reason", "field_count"]


def without_cr(line: Column | str) -> Column:
    """The line without one trailing carriage return."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(c, r"\r$", "")


def split_fields(text: Column) -> Column:
    """Fields of a CSV line (commas inside double quotes do not split).

    The line is cut at its quotes, so that every other part lies outside of
    them. Commas there become line feeds, which a line cannot hold, and then part
    the fields.
    """
    outside = F.transform(F.split(text, '"', -1), lambda part, i: F.when(i % 2 == 0, F.translate(part, ",", "\n")).otherwise(part))
    return F.when(F.contains(text, F.lit('"')), F.split(F.array_join(outside, '"'), "\n", -1)).otherwise(F.split(text, ",", -1))


def unquote(field: Column) -> Column:
    """A field's value: surrounding double quotes removed, doubled quotes undone."""
    quoted = field.rlike(r'^".*"$')
    inner = F.regexp_replace(F.regexp_extract(field, r'^"(.*)"$', 1), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header line number and the position of each field name.

    ``header_ok`` is false when the header lacks one of the six names; such
    a file yields no records, and all its lines go to quarantine.
    """
    heads = lines.groupBy("file_name").agg(
        F.min("line_no").alias("header_no"),
        F.min_by("line", "line_no").alias("_header"))
    names = F.transform(split_fields(without_cr("_header")), lambda n: F.btrim(unquote(n), F.lit(" ")))
    heads = heads.select("file_name", "header_no", names.alias("_names"))
    positions = [F.array_position("_names", name).cast("int").alias(f"_pos_{col}")
                 for name, col in EXPORT_FIELDS.items()]
    ok = F.lit(True)
    for name in EXPORT_FIELDS:
        ok = ok & F.array_contains("_names", name)
    return heads.select("file_name", "header_no", F.size("_names").alias("header_fields"),
                        ok.alias("header_ok"), *positions)


def classified_lines(lines: DataFrame) -> DataFrame:
    """Every non-header line with its fields and verdict.

    ``reason`` is null for a valid record, else ``blank``, ``too_few_fields``,
    ``too_many_fields`` or, where the file's header lacks one of the six names,
    ``unknown_header``.
    """
    heads = file_headers(lines)
    body = lines.join(heads, "file_name").where(F.col("line_no") != F.col("header_no"))
    text = without_cr("line")
    blank = F.btrim(text, F.lit(" ")) == ""
    fields = split_fields(text)
    count = F.when(blank, F.lit(0)).otherwise(F.size(fields)).cast("int")
    reason = (F.when(blank, F.lit("blank"))
              .when(count < F.col("header_fields"), F.lit("too_few_fields"))
              .when(count > F.col("header_fields"), F.lit("too_many_fields"))
              .when(~F.col("header_ok"), F.lit("unknown_header")))
    return body.select("*", fields.alias("_fields"), count.alias("field_count"),
                       reason.alias("reason"))


def _field(col: str) -> Column:
    value = unquote(F.try_element_at("_fields", F.col(f"_pos_{col}")))
    return F.when(value != "", value)


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Typed sales records of the valid lines, bound by each file's header names."""
    valid = classified_lines(lines).where(F.col("reason").isNull())
    rec = valid.select("file_name", "line_no", "received_at",
                       *[_field(c).alias(c) for c in EXPORT_FIELDS.values()])
    return rec.select(
        "file_name", "line_no", "sale_id", "net_sales", "sales_units", "store_id",
        F.col("date_id").try_cast("bigint").alias("date_id"), "product_id",
        units_value("sales_units").alias("measure_units"),
        number_value("net_sales").alias("measure_net"),
        "received_at")


def malformed_export_lines(lines: DataFrame) -> DataFrame:
    """Non-header lines that are not records, with the reason and their field count."""
    bad = classified_lines(lines).where(F.col("reason").isNotNull())
    return bad.select(*QUARANTINE_COLUMNS)


def export_sales_lines(records: DataFrame) -> DataFrame:
    """Records shaped as typed sales lines (the columns the report sums)."""
    return records.select(
        "sale_id", "net_sales", "sales_units", "store_id", "date_id", "product_id", "received_at",
        F.col("measure_units").alias("units"),
        money_value("net_sales").alias("net"),
        is_valid_count("sales_units").alias("units_valid"),
        is_valid_number("net_sales").alias("net_valid"))
