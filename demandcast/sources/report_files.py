"""Read and write the CSV files exchanged with buyers: request lists, forecast reports and backlogs.

Each is written as a folder of part files with headers, whose names sort in row order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from demandcast.config import SKU, WEEKS_PER_YEAR, Level
from demandcast.functions.text import split_csv_fields, csv_unquote, parse_code
from demandcast.operators.ordering import with_global_row_number
from demandcast.operators.reporting import week_column_names
from demandcast.operators.skew import salted_lookup
from demandcast.sources.audit import list_files
from demandcast.sources.csv_records import POSITION_COLUMNS, read_records
from demandcast.sources.schemas import SchemaError, to_ddl
from demandcast.sources.sizes import bytes_per_task, estimate_size_bytes
from demandcast.sources.tables import SUCCESS_MARKER_OPTIONS
from demandcast.sources.workspace import checkpoint, replacing_folder

# File names and column headers that the buyers' spreadsheets expect.
REPORT_FILE = "SalesUnits_forecast_result_by_{level}.csv"
BACKLOG_FILE = "tobeforecastedlist_by_{level}.csv"
ERROR_HEADING = "Percent Error(MAPE)"
VENDOR_HEADINGS = ("Vendor Number", "Vendor Name")

# Escape quotes by doubling and preserve leading and trailing whitespace; both differ from Spark's defaults.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class ReportLayout:
    """Report schema: code, label, error, one column per week and optional vendor columns."""

    level: Level = SKU
    weeks: int = WEEKS_PER_YEAR
    vendors: bool = True

    @property
    def columns(self) -> dict[str, str]:
        """Column names and types, in file order."""
        base_columns = {
            "key": self.level.code_type,
            "label": "string",
            "percent_error": "bigint",
        }
        vendor_columns = (
            {"vendor_number": "bigint", "vendor_name": "string"} if self.vendors else {}
        )
        return (
            base_columns
            | dict.fromkeys(week_column_names(self.weeks), "double")
            | vendor_columns
        )

    @property
    def headings(self) -> list[str]:
        """The header row."""
        base_headings = [
            self.level.code_heading,
            self.level.name_heading,
            ERROR_HEADING,
        ]
        return [
            *base_headings,
            *map(str, range(1, self.weeks + 1)),
            *(VENDOR_HEADINGS if self.vendors else ()),
        ]


class MethodLayout(ReportLayout):
    """Schema of a report that combines several forecast methods: code, pass, method and one column per week."""

    @property
    def columns(self) -> dict[str, str]:
        """Column names and types, in file order."""
        base_columns = {
            "key": self.level.code_type,
            "pass_no": "int",
            "method": "string",
        }
        return base_columns | dict.fromkeys(week_column_names(self.weeks), "double")

    @property
    def headings(self) -> list[str]:
        """The header row."""
        return [
            self.level.code_heading,
            "Pass",
            "Method",
            *map(str, range(1, self.weeks + 1)),
        ]


def report_path(output_dir: str, level: Level = SKU) -> str:
    """Return the path of a level's report under ``output_dir``."""
    return f"{output_dir}/{REPORT_FILE.format(level=level.code_heading)}"


def backlog_path(output_dir: str, level: Level = SKU) -> str:
    """Return the path of a level's backlog under ``output_dir``."""
    return f"{output_dir}/{BACKLOG_FILE.format(level=level.code_heading)}"


def build_report_writer(report: DataFrame, layout: ReportLayout) -> DataFrameWriter:
    """Build a writer that saves ``report`` as comma-separated UTF-8 with a header."""
    renamed = report.selectExpr(
        *(
            f"{name} AS `{heading}`"
            for name, heading in zip(layout.columns, layout.headings)
        )
    )
    return renamed.write.format("csv").options(
        lineSep="\n", **_CSV_OPTIONS, **SUCCESS_MARKER_OPTIONS
    )


def write_report(report: DataFrame, path: str, layout: ReportLayout) -> None:
    """Overwrite the report at ``path``. The header is written even if the report is empty."""
    with replacing_folder(report.sparkSession, path) as staging_path:
        build_report_writer(report, layout).save(staging_path)


def read_report(
    spark: SparkSession, paths: str | list[str], layout: ReportLayout
) -> DataFrame:
    """Read reports using ``layout``. Empty strings become null; mismatched headers and malformed rows raise."""
    return read_report_parts(spark, paths, layout).drop("part")


def read_report_parts(
    spark: SparkSession, paths: str | list[str], layout: ReportLayout
) -> DataFrame:
    """Read reports like :func:`read_report`, adding each row's source file name as ``part``.

    Spark parses a multiline CSV file in a single task, so files too large for one task are first split into records.
    """
    schema = to_ddl(dict(zip(layout.headings, layout.columns.values())))
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    df = reader.csv(
        paths, multiLine=True, lineSep="\n", mode="FAILFAST", enforceSchema=False
    )
    df = df.select("*", "_metadata.file_name").toDF(*layout.columns, "part")
    max_bytes = bytes_per_task(spark)
    if (
        estimate_size_bytes(df) > max_bytes
        and not list_files(spark, paths).filter(F.col("size") > max_bytes).isEmpty()
    ):
        is_valid_header = F.col("header") == F.lit(layout.headings)
        records = _validate_and_drop_headers(
            read_records(spark, paths), is_valid_header, "other headings"
        )
        options = {
            name: str(value)
            for name, value in (_CSV_OPTIONS | {"mode": "FAILFAST"}).items()
        }
        parsed_fields = F.inline(
            F.array(F.from_csv("record", to_ddl(layout.columns), options))
        )
        df = records.select(
            parsed_fields, F.substring_index("file", "/", -1).alias("part")
        )
    return df.fillna({"key": ""}) if layout.level.code_type == "string" else df


def read_report_keys(
    spark: SparkSession, paths: str | list[str], layout: ReportLayout
) -> DataFrame:
    """Read the ``key`` column of the reports at ``paths``."""
    return read_report(spark, paths, layout).select("key")


def build_backlog_writer(entries: DataFrame, level: Level = SKU) -> DataFrameWriter:
    """Build a writer for a single-column, pipe-delimited backlog in request order, keeping duplicates and blanks.

    The output is itself a request list, so a later run can take it as input.
    """
    code = F.coalesce(F.col("key").cast("string"), F.lit("")).alias(level.code_heading)
    return (
        entries.orderBy("line_no")
        .select(code)
        .write.format("csv")
        .options(sep="|", **_CSV_OPTIONS)
    )


def write_backlog(entries: DataFrame, path: str, level: Level = SKU) -> None:
    """Overwrite the backlog at ``path``."""
    with replacing_folder(entries.sparkSession, path) as staging_path:
        build_backlog_writer(entries, level).save(staging_path)


def read_requests(
    spark: SparkSession,
    paths: str | list[str],
    level: Level = SKU,
    multiline: bool = True,
) -> DataFrame:
    """Read CSV request lists as ``line_no, key``, numbered by file name and then by position within the file.

    Keys come from the first column whose header matches the level's code heading. Invalid codes become null and keep
    their position. Large files are read in parallel, even if values contain line breaks. Set ``multiline=False`` to
    skip line break detection when values are known to contain none.
    """
    is_string_key = level.code_type == "string"
    records = read_records(
        spark, paths, multiline, line_end="\n" if is_string_key else None
    )
    key_index = F.array_position("header", level.code_heading).cast("int") - 1
    entries = _validate_and_drop_headers(
        records, key_index >= 0, f"no column headed {level.code_heading}"
    )
    # A backlog has a single column and does not quote commas in its codes, so use the whole record as the key.
    whole_record = F.when(
        F.lit(is_string_key) & (F.size("header") == 1), F.col("record")
    )
    fields = entries.withColumn(
        "text",
        whole_record.otherwise(F.get(split_csv_fields(F.col("record")), key_index)),
    )
    text = F.nullif(csv_unquote(F.col("text")), F.lit(""))
    key = (
        parse_code(F.col("text"))
        if level.code_type == "bigint"
        else F.col("text").try_cast(level.code_type)
    )
    sort_cols = {
        "name": F.substring_index("file", "/", -1),
        **{name: F.col(name) for name in POSITION_COLUMNS},
    }
    keys = fields.withColumns({"text": text, **sort_cols}).select(
        *sort_cols, key.alias("key")
    )
    return with_global_row_number(keys, list(sort_cols), "line_no").select(
        "line_no", "key"
    )


def _validate_and_drop_headers(
    records: DataFrame, is_valid_header: Column, error_detail: str
) -> DataFrame:
    """Move each file's first record into a ``header`` array column. Raise ``SchemaError`` if a header is invalid."""
    position = F.struct("split", "line")
    first_records = records.groupBy("file").agg(
        F.min(position).alias("first"), F.min_by("record", position).alias("header")
    )
    headers = checkpoint(
        first_records.withColumn(
            "header", F.transform(split_csv_fields(F.col("header")), csv_unquote)
        )
    )
    file_count, invalid_file = headers.agg(
        F.count("*"), F.min(F.when(~is_valid_header, F.col("file")))
    ).first()
    if invalid_file or not file_count:
        raise SchemaError(f"{invalid_file or 'an empty file'} has {error_detail}")
    return salted_lookup(records, headers, "file", ["split", "line"]).filter(
        position != F.col("first")
    )
