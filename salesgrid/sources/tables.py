"""Typed loading of the report's input tables.

Tables are read by column name and cast to declared types, so the column
order of the files never matters and only the declared columns are scanned.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesgrid.sources.csv_records import read_csv

POS_SALES = T.StructType([
    T.StructField("sale_id", T.StringType()),
    T.StructField("net_sales", T.StringType()),
    T.StructField("sales_units", T.StringType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("date_id", T.LongType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

SALES_EXPORT_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

PRODUCT_MASTER = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("division", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("category", T.StringType()),
])

PRODUCT_HISTORY = T.StructType(PRODUCT_MASTER.fields + [
    T.StructField("valid_from", T.DateType()),
    T.StructField("valid_to", T.DateType()),
])

STORE_MASTER = T.StructType([
    T.StructField("store_id", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("country", T.StringType()),
])

CALENDAR_DAYS = T.StructType([
    T.StructField("date_key", T.LongType()),
    T.StructField("day_of_month", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("season_week", T.StringType()),
])

SCHEMAS = {
    "pos_sales": POS_SALES,
    "sales_export_lines": SALES_EXPORT_LINES,
    "product_master": PRODUCT_MASTER,
    "product_history": PRODUCT_HISTORY,
    "store_master": STORE_MASTER,
    "calendar_days": CALENDAR_DAYS,
}


class MissingTableError(ValueError):
    """An input table is absent; the message names it."""


def table_path(location: str, name: str) -> str:
    """Where table ``name`` lives under ``location``."""
    return f"{location.rstrip('/')}/{name}.parquet"


def typed(df: DataFrame, schema: T.StructType, name: str = "table") -> DataFrame:
    """Select the declared columns by name and cast them to their types."""
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"{name} lacks columns {missing}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, location: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` from ``location`` with its declared schema.

    A missing table raises :class:`MissingTableError` naming it.
    """
    schema = schema or SCHEMAS[name]
    path = table_path(location, name)
    try:
        df = spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            raise MissingTableError(f"input table {name!r} is missing: {path}") from None
        raise
    return typed(df, schema, name)


@dataclass(frozen=True)
class Star:
    """The report's four inputs as typed DataFrames."""

    sales: DataFrame
    product: DataFrame
    store: DataFrame
    calendar: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {"sales": self.sales, "product": self.product,
                "store": self.store, "calendar": self.calendar}


STAR_TABLES = {"sales": "pos_sales", "product": "product_master",
               "store": "store_master", "calendar": "calendar_days"}


# Headers of the CSV files, and the columns that they fill.
CSV_COLUMNS = {
    "pos_sales": {"saleId": "sale_id", "netSales": "net_sales", "salesUnits": "sales_units",
                  "storeId": "store_id", "dateId": "date_id", "productId": "product_id"},
    "product_master": {"productid": "product_id", "division": "division", "gender": "gender", "category": "category"},
    "store_master": {"storeid": "store_id", "channel": "channel", "country": "country"},
    "calendar_days": {"datekey": "date_key", "datecalendarday": "day_of_month",
                      "datecalendaryear": "year", "weeknumberofseason": "season_week"},
}
# Quotes are doubled inside quoted fields, which may hold line breaks. An empty
# field is null; a quoted empty one is read as this mark, to tell it from null.
_EMPTY = "\x00"
CSV_OPTIONS = {"emptyValue": _EMPTY, "escape": '"', "encoding": "UTF-8",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "maxCharsPerColumn": "-1"}


def load_star_csv(spark: SparkSession, paths: dict[str, str], delimiter: str = ",") -> Star:
    """Load the star from CSV files, finding columns by their header names.

    ``paths`` names the file or folder of each table; many tasks read a large file,
    also where quoted fields hold line breaks. Other columns are ignored,
    and a missing file or column fails by name. ``received_at`` is null if the
    sales file lacks it.
    """
    frames = {}
    for role, name in STAR_TABLES.items():
        try:
            df = read_csv(spark, paths[name], CSV_OPTIONS | {"sep": delimiter})
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err):
                raise MissingTableError(f"input table {name!r} is missing: {paths[name]}") from None
            raise
        missing = [header for header in CSV_COLUMNS[name] if header not in df.columns]
        if missing:
            raise ValueError(f"{name} lacks columns {missing}")
        text = lambda header: F.when(F.col(f"`{header}`") == _EMPTY, "").otherwise(F.col(f"`{header}`"))
        df = df.select(*[text(header).alias(column) for header, column in CSV_COLUMNS[name].items()],
                       *[c for c in df.columns if c == "received_at"])
        if name == "pos_sales" and "received_at" not in df.columns:
            df = df.withColumn("received_at", F.lit(None).cast("timestamp"))
        frames[role] = typed(df, SCHEMAS[name], name)
    return Star(**frames)


def load_star(spark: SparkSession, location: str) -> Star:
    """Load pos_sales, product_master, store_master and calendar_days.

    Every missing table is named in one :class:`MissingTableError`.
    """
    frames, missing = {}, []
    for role, name in STAR_TABLES.items():
        try:
            frames[role] = read_table(spark, location, name)
        except MissingTableError:
            missing.append(name)
    if missing:
        raise MissingTableError(f"input tables missing under {location}: {', '.join(missing)}")
    return Star(**frames)


def read_export_lines(spark: SparkSession, location: str) -> DataFrame:
    """The raw store export lines table."""
    return read_table(spark, location, "sales_export_lines")
