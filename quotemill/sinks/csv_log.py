"""Append-only CSV logs with one header per file, CRLF line endings and verbatim field text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.folders import Folder
from quotemill.functions.csv_text import join_fields
from quotemill.functions.messages import format_plain_decimal
from quotemill.sinks.table import Table, TableSpec
from quotemill.sources.csv_logs import LAYOUTS, layout_schema

LINE_END = "\r\n"


class CsvLog(Table):
    """A table of CSV files in one of the `LAYOUTS`. Empty fields read back as null."""

    def __init__(self, spark: SparkSession, path: str, layout: str):
        super().__init__(spark, path, TableSpec(layout_schema(layout)))
        self.header = ",".join(LAYOUTS[layout])

    def _scan(self, paths: list[str]) -> DataFrame:
        return self.spark.read.csv(
            paths,
            self.schema,
            header=True,
            escape='"',
            multiLine=True,
            lineSep=LINE_END,
            recursiveFileLookup=True,
        )

    def _write(self, df: DataFrame, path: str) -> None:
        """Write preformatted lines as text, as the CSV writer would convert embedded LF to CRLF."""
        fields = [
            (
                format_plain_decimal(name)
                if dtype == "double"
                else F.col(name).cast("string")
            )
            for name, dtype in df.dtypes
        ]
        partition_start_id = F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
        is_first_row = F.monotonically_increasing_id() == partition_start_id
        header = F.when(is_first_row, self.header + LINE_END).otherwise("")
        formatted_df = df.select(*fields).toDF(*df.columns)
        lines_df = formatted_df.select(
            F.concat(
                header, join_fields([F.col(name) for name in formatted_df.columns])
            )
        )
        lines_df.write.option("maxRecordsPerFile", 0).text(path, lineSep=LINE_END)
        output_folder = Folder(self.spark, path)
        for name in output_folder.names():
            if name.endswith(".txt"):
                output_folder.rename(name, name.removesuffix(".txt") + ".csv")
