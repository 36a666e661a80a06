"""File, stage, workbook, fetch and catalog jobs.

The jobs that read a data folder take ``(spark, data_dir)``.  The jobs that
work on files dropped elsewhere (a stage of CSV files, a folder of
workbooks, a table of URLs) take that location or DataFrame, so the same
code runs on whatever an upstream system delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import cleanse, feed, tables
from quayside.session import run_name, scratch_path
from quayside.sources import fetch, outputs, stage, workbooks
from quayside.sources.files import input_checksums, read_csv
from quayside.sources.tables import read_table

# The CSV format staged position files arrive in: comma-separated, fields
# optionally enclosed in double quotes, no header line, \N for NULL (so an
# empty field stays an empty string).
POSITIONS_CSV = stage.CsvFormat(name="positions_csv", field_delimiter=",", enclosed_by='"', skip_header=0,
                                null_if="\\N")

# Only files whose path below the stage mentions sales and ends in .csv are loaded.
SALES_PATTERN = r".*sales.*[.]csv"

# Input files the transaction classification expects in its data folder.
CLASSIFICATION_INPUTS = ["ubo_periods.parquet", "transactions.parquet"]


def feed_schema_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per message type of the feed: how many valid repaired messages, and their inferred schema as DDL."""
    return feed.message_schemas(read_table(spark, data_dir, "feed_lines"))


def input_file_checksums(spark: SparkSession, data_dir: str, expected: list[str] | None = None) -> DataFrame:
    """SHA-256 of each expected input file of the classification job, flagging missing files."""
    return input_checksums(spark, data_dir, expected or CLASSIFICATION_INPUTS)


def scan_ubo_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """The transaction, allocation and withholding sheets of every workbook under ``path``, as rows.

    Every workbook is parsed once, into a table of cells; each sheet is then typed by its
    own columns and the three are stacked by name with the sheet beside
    each row.  Account keys stay text, so leading zeros survive.
    """
    cells = outputs.saved(workbooks.cells_long(spark, path, sheets=list(workbooks.UBO_SHEETS)), scratch_path(spark, "workbook-cells"))
    parts = [workbooks.ubo_sheet(cells, sheet) for sheet in workbooks.UBO_SHEETS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def workbook_errors(spark: SparkSession, path: str) -> DataFrame:
    """Workbooks under ``path`` that could not be read, with the reason."""
    return workbooks.cells_long(spark, path, sheets=list(workbooks.UBO_SHEETS)).filter(F.col("error").isNotNull()) \
        .select("workbook", "error")


def load_staged_positions(spark: SparkSession, stage_path: str, schema, table: str | None = None,
                          fmt: stage.CsvFormat = POSITIONS_CSV, pattern: str = SALES_PATTERN) -> DataFrame:
    """Create ``table`` (a new name by default) with ``schema``, bulk-load the matching staged CSV files into it, return the table.

    The per-file load report is kept as the temporary view ``<table>_load_report``.
    """
    registry = stage.FormatRegistry()
    registry.create_or_replace(fmt)
    table = table or run_name("positions_loaded")
    location = scratch_path(spark, table)
    columns = tables.columns_from_schema(schema, with_defaults=False)
    tables.create_table(spark, table, columns, location)
    report = stage.copy_into(spark, table, stage_path, registry.get(fmt.name), pattern)
    report.createOrReplaceTempView(f"{table}_load_report")
    return spark.table(table)


#: Columns of delivered transaction files, in their order, and what stands for a missing cell.
TRANSACTION_COLUMNS = ("txn_ref string, account_no string, value_date date, description string, entry_date date, amount double, "
                       "txn_type string, currency string")
TRANSACTION_DEFAULTS = {"entry_date": "1900-01-01", "amount": 0, "currency": "-"}


def load_transaction_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the delivered CSV files below ``path``; missing cells take the default of their column, if it has one."""
    return cleanse.fill_nulls_by_column(read_csv(spark, path, TRANSACTION_COLUMNS), TRANSACTION_DEFAULTS)


def inspect_stage(spark: SparkSession, stage_path: str, fmt: stage.CsvFormat = POSITIONS_CSV) -> DataFrame:
    """Every staged file with its size and the first column of each of its rows, read by position."""
    return stage.columns_by_position(spark, stage_path, fmt, [1])


def fetch_pages(pages: DataFrame, url_col: str = "url", as_lines: bool = False,
                fetcher: fetch.Fetcher | None = None) -> DataFrame:
    """Fetch the page behind each URL; body as one text or as numbered lines, error text on failure."""
    return fetch.fetch_urls(pages, url_col, as_lines=as_lines, fetcher=fetcher)


# Typed defaults a loaded position takes for the columns its feed omits.
POSITION_DEFAULTS = {
    "status": "'-'",
    "book": "'-'",
    "trade_date": "DATE'1900-01-01'",
    "is_active": "false",
}

# Columns the position feed delivers; the others take their defaults.
DELIVERED_COLUMNS = ["position_id", "account_code", "isin", "holder_name", "holder_uid", "quantity", "price",
                     "market_value", "updated_at"]


def table_defaults_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a plain and a defaulted positions table, empty them, then fill both from the ledger.

    Both tables get a serial ``row_serial`` numbered by position id.  The
    ledger is inserted without its status, book, trade date and active
    flag: the plain table holds NULL there, the defaulted one its typed
    default.  Returns both tables' rows with the table name.
    """
    ledger = read_table(spark, data_dir, "ledger_positions")
    delivered = ledger.select(*DELIVERED_COLUMNS)
    out = []
    for label, with_defaults in (("positions_plain", False), ("positions_defaulted", True)):
        name = run_name(label)
        cols = []
        for f in ledger.schema.fields:
            default = POSITION_DEFAULTS.get(f.name) if with_defaults else None
            cols.append(tables.ColumnSpec(f.name, f.dataType.simpleString(), default))
        cols.append(tables.ColumnSpec("row_serial", "BIGINT", serial=True))
        tables.create_table(spark, name, cols, scratch_path(spark, name))
        tables.insert_columns(spark, name, delivered, serial=["row_serial"], serial_order=["position_id"])
        tables.empty_table(spark, name)
        tables.insert_columns(spark, name, delivered, serial=["row_serial"], serial_order=["position_id"])
        out.append(spark.table(name).withColumn("table_name", F.lit(label)))
    return out[0].unionByName(out[1])


def view_ddl_roundtrip(spark: SparkSession, data_dir: str, excluded_status: str = "CLOSED") -> DataFrame:
    """Define a view over the ledger, filter it by a division whose divisor is 0 for one status.

    ``try_divide`` turns the zero divisor into NULL, so those rows drop out
    instead of failing the query.  Each returned row carries the view's
    definition text as the catalog stores it.
    """
    source, view = run_name("ledger_positions_src"), run_name("ledger_positions_v")
    tables.register_parquet_table(spark, source, f"{data_dir.rstrip('/')}/ledger_positions.parquet")
    ddl = tables.define_view(spark, view, source)
    literal = tables.sql_literal(excluded_status)
    rows = spark.sql(
        f"SELECT * FROM {view} WHERE try_divide(1, if(status = {literal}, 0, 1)) = 1")
    return rows.withColumn("view_ddl", F.lit(ddl))
