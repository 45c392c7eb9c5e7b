"""Readers for the four CSV log layouts. Fields are read as strings, without schema inference."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.folders import Folder
from quotemill.functions.csv_text import get_field_text, split_fields, split_records
from quotemill.operators.rows import last_per_key, with_columns_evaluated_once
from quotemill.schemas import CSV_FILES
from quotemill.session import configure_session
from quotemill.sources.csv_lines import FILE_KEY, read_records

# Header-to-column mapping for each layout, in file order.
LAYOUTS = {
    "raw": {
        "GoldType": "instrument",
        "Buy": "buy",
        "Sell": "sell",
        "Timestamp": "stamp",
    },
    "clean": {
        "GoldType": "instrument",
        "Buy": "buy",
        "Sell": "sell",
        "Timestamp": "stamp",
        "Day": "day",
        "Month": "month",
        "Year": "year",
        "Hour": "hour",
        "Minute": "minute",
        "Second": "second",
    },
    "feed": {
        "timestamp": "stamp",
        "gold_type": "instrument",
        "sell_price": "sell",
        "buy_price": "buy",
    },
    "scrape": {"timestamp": "stamp", "sell_price": "sell", "buy_price": "buy"},
}
QUOTE_COLUMNS = ("instrument", "buy", "sell", "stamp")
# The order in which records were logged.
LOG_ORDER = ["modified_at", "path", "record_no"]
_FILE_COLUMNS = ("file_id", *FILE_KEY, "layout")


@dataclass(frozen=True)
class CsvFolder:
    """A directory of CSV logs in one layout. `instrument` is used if the layout lacks that column.

    Copied logs keep their original identity if each is stored in a `file_id=<id>` directory and
    `originals` maps each `file_id` to its `path` and `modified_at`.
    """

    spark: SparkSession
    path: str
    layout: str
    instrument: str | None = None
    pattern: str = "*.csv"
    originals: DataFrame | None = None


def layout_schema(layout: str) -> str:
    """Return a layout's DDL schema, with every column typed as a string."""
    return ", ".join(f"{column} string" for column in LAYOUTS[layout].values())


def read_quote_csv(files: DataFrame) -> DataFrame:
    """Parse each file's `content` into one row per record, with 1-based `record_no` and `n_fields`.

    `QUOTE_COLUMNS` are located by header name. A file without an instrument column falls back to
    the `instrument` of its row in `files`. Blank lines and repeated headers are skipped.
    """
    header = split_fields(F.get("lines", 0))
    column_indices = []
    for column in QUOTE_COLUMNS:
        aliases = {
            name
            for layout in LAYOUTS.values()
            for name in layout
            if layout[name] == column
        }
        position = F.greatest(
            *[F.array_position("header", name) for name in sorted(aliases)]
        )
        column_indices.append((position - 1).cast("int").alias(column))
    files_with_lines = with_columns_evaluated_once(
        files, lines=split_records(F.col("content"))
    ).withColumn("header", header)
    records = F.filter(
        F.transform("lines", split_fields), lambda fields: fields != F.col("header")
    )
    field_exprs = {
        name: get_field_text(F.col("fields"), F.col("places")[name])
        for name in QUOTE_COLUMNS
    }
    has_instrument = F.col("places.instrument") >= 0
    field_exprs["instrument"] = F.when(
        has_instrument, field_exprs["instrument"]
    ).otherwise(F.col("instrument"))
    return (
        files_with_lines.withColumn("places", F.struct(*column_indices))
        .select(*_FILE_COLUMNS, "instrument", "places", F.posexplode(records))
        .withColumnRenamed("col", "fields")
        .select(
            *_FILE_COLUMNS,
            (F.col("pos") + 1).alias("record_no"),
            F.size("fields").alias("n_fields"),
            *[expr.alias(name) for name, expr in field_exprs.items()],
        )
    )


def read_csv_folder(logs: CsvFolder) -> DataFrame:
    """Read logs from disk into the same columns as `read_quote_csv`, matching fields by position.

    Fields must be in the layout's order. Files of any size can be split across tasks. A missing
    directory yields an empty DataFrame.
    """
    spark = configure_session(logs.spark)
    layout = LAYOUTS[logs.layout]
    if not Folder(spark, logs.path).exists():
        return read_quote_csv(spark.createDataFrame([], CSV_FILES))

    def parse_fields(text: Column) -> Column:
        return split_fields(F.get(split_records(F.concat(text, F.lit("\n"))), 0))

    def is_record(line: Column) -> Column:
        is_header = line.contains(next(iter(layout))) & (
            parse_fields(line) == F.lit(list(layout))
        )
        return ~F.ltrim(line, F.lit("\N{BYTE ORDER MARK}")).isin("", "\r") & ~is_header

    options = {
        "lineSep": "\n",
        "pathGlobFilter": logs.pattern,
        "recursiveFileLookup": True,
    }
    records = read_records(spark.read.text(logs.path, **options), is_record)
    records = with_columns_evaluated_once(records, fields=parse_fields(F.col("text")))
    if logs.originals is None:
        records = records.withColumn("file_id", F.xxhash64(*FILE_KEY))
    else:
        file_id = F.regexp_extract("path", r"/file_id=(-?[0-9]+)/[^/]*$", 1).cast(
            "bigint"
        )
        records = records.withColumn("file_id", file_id).drop(*FILE_KEY)
        records = records.join(logs.originals, "file_id")
    field_exprs = {
        name: get_field_text(F.col("fields"), F.lit(i))
        for i, name in enumerate(layout.values())
    }
    field_exprs.setdefault("instrument", F.lit(logs.instrument).cast("string"))
    return records.withColumn("layout", F.lit(logs.layout)).select(
        *_FILE_COLUMNS,
        F.col("record_no").cast("int"),
        F.size("fields").alias("n_fields"),
        *[field_exprs[name].alias(name) for name in QUOTE_COLUMNS],
    )


def get_latest_versions(files: DataFrame, layout: str) -> DataFrame:
    """Return the latest version of each path among the files with the given layout."""
    versions = files.where(F.col("layout") == layout)
    return last_per_key(versions, ["path"], ["modified_at", "file_id"])


def read_logs(files: DataFrame | CsvFolder, layout: str) -> DataFrame:
    """Read the current log records for one layout, from disk or from a DataFrame of files."""
    if isinstance(files, CsvFolder):
        return read_csv_folder(files).where(F.col("layout") == layout)
    return read_quote_csv(get_latest_versions(files, layout))


def list_csv_files(
    spark: SparkSession, folder: str, layout: str, instrument: str | None = None
) -> DataFrame:
    """Load each CSV file under `folder` as one row. A missing directory yields no rows."""
    if layout not in LAYOUTS:
        raise ValueError(f"unknown layout {layout!r}; choose from {sorted(LAYOUTS)}")
    if not Folder(configure_session(spark), folder).exists():
        return spark.createDataFrame([], CSV_FILES)
    options = {"pathGlobFilter": "*.csv", "recursiveFileLookup": "true"}
    return spark.read.load(folder, "binaryFile", **options).select(
        F.xxhash64("path", "modificationTime").alias("file_id"),
        "path",
        F.lit(layout).alias("layout"),
        F.lit(instrument).cast("string").alias("instrument"),
        F.col("modificationTime").alias("modified_at"),
        F.col("content").cast("string"),
    )
