"""Building blocks of the DuckDB reference SQL used to test the queries.

Each query's reference SQL is a constant beside its code; these fragments
are the common table expressions they share, over views named after the
input tables (pos_sales, product_master, store_master, calendar_days,
sales_export_lines).
"""

from __future__ import annotations


def measure(col: str) -> str:
    """Exact value of a measure text, 0 unless it spells a number."""
    return (f"(CASE WHEN regexp_full_match(trim({col}, ' '), '[+-]?[0-9]+(\\.[0-9]+)?') "
            f"THEN TRY_CAST(trim({col}, ' ') AS DECIMAL(38,6)) ELSE 0 END)")


def valid(col: str) -> str:
    return f"coalesce(regexp_full_match(trim({col}, ' '), '[+-]?[0-9]+(\\.[0-9]+)?'), false)"


def weeks_cte(partition: str = "") -> str:
    """Calendar rows numbered by day key with derived week numbers."""
    part = f"PARTITION BY {partition} " if partition else ""
    return f"""
cal_rn AS (
  SELECT *, row_number() OVER ({part}ORDER BY date_key) AS rn,
         first_value(season_week) OVER ({part}ORDER BY date_key) AS first_sw
  FROM calendar_days),
cal_k AS (
  SELECT *, sum(CASE WHEN rn <= 7 AND season_week = first_sw THEN 1 ELSE 0 END)
              OVER ({'PARTITION BY ' + partition if partition else ''}) AS k
  FROM cal_rn),
weeks AS (
  SELECT date_key, year, day_of_month, lpad(season_week, 2, '0') AS season_week,
         CAST(CASE WHEN rn <= k THEN 1 ELSE ceil((rn - k) / 7.0) + 1 END AS INTEGER) AS week
  FROM cal_k)"""


LINES_CTE = f"""
lines AS (
  SELECT *, CAST({measure('sales_units')} AS BIGINT) AS units, {measure('net_sales')} AS net,
         {valid('sales_units')} AS units_valid, {valid('net_sales')} AS net_valid
  FROM pos_sales)"""

ENRICHED_CTE = """
enriched AS (
  SELECT l.sale_id, l.store_id, l.product_id, l.date_id AS date_key, w.year, w.week,
         w.season_week, p.division, p.gender, p.category,
         trim(s.country, ' ') AS country, s.channel, l.units, l.net, l.net_valid,
         l.units_valid, l.received_at
  FROM lines l
  JOIN weeks w ON l.date_id = w.date_key
  JOIN product_master p ON l.product_id = p.product_id
  JOIN store_master s ON l.store_id = s.store_id)"""

SPARSE_CTE = """
sparse AS (
  SELECT division, gender, category, country, channel, year, week,
         count(*) AS lines, sum(units) AS units, sum(net) AS net
  FROM enriched GROUP BY ALL)"""

GRID_CTE = """
grid AS (
  SELECT * FROM (SELECT DISTINCT division, gender, category FROM product_master)
  CROSS JOIN (SELECT DISTINCT trim(country, ' ') AS country, channel FROM store_master)
  CROSS JOIN (SELECT DISTINCT year, week FROM weeks))"""

SAME_SERIES_WEEK = " AND ".join(
    f"g.{c} IS NOT DISTINCT FROM s.{c}"
    for c in ("division", "gender", "category", "country", "channel", "year", "week"))

REPORT_SELECT = f"""
SELECT concat_ws('-', g.division, g.country, g.category, g.gender, g.channel,
                 CAST(g.year AS VARCHAR)) AS unique_id,
       g.division, g.gender, g.category, g.country, g.channel,
       CAST(g.year AS INTEGER) AS year, CAST(g.week AS INTEGER) AS week,
       'W' || CAST(g.week AS VARCHAR) AS week_label,
       CAST(coalesce(s.units, 0) AS BIGINT) AS sales_units,
       CAST(coalesce(s.net, 0) AS DOUBLE) AS net_sales
FROM grid g LEFT JOIN sparse s ON {SAME_SERIES_WEEK}"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


REPORT_CTES = with_ctes(weeks_cte(), LINES_CTE, ENRICHED_CTE, SPARSE_CTE, GRID_CTE)
