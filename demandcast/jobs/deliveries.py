"""Validation and ingestion of nightly sales files from a landing directory into the forecast's sales table."""

from __future__ import annotations

import uuid
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from demandcast.functions.rates import zero_if_null
from demandcast.sources.audit import (
    FILES,
    first_file_per_schema,
    file_name,
    list_files_to_audit,
    with_file_schemas,
)
from demandcast.sources.conversions import can_convert, is_text
from demandcast.sources.manifest import item_change_log
from demandcast.sources.schemas import TABLE_SCHEMAS, Columns, to_ddl
from demandcast.sources.sizes import collect_with_limit
from demandcast.sources.tables import AppendTable
from demandcast.sources.warehouse import ParquetSource, Warehouse
from demandcast.sources.workspace import (
    checkpoint,
    list_entry_sizes,
    read_parquet_schema,
    replacing_parts,
)

# Spark needs every file path on the driver to plan a scan, and this many paths take about 100 MB.
MAX_FILES_PER_RUN = 1_000_000

_DELIVERY_FOLDER_PATTERN = r"/(?:load_date=)?(\d{4}-\d\d-\d\d)/[^/]+$"
_CHECK_RESULT_SCHEMA = "struct<status: string, bad_column: string>"
_LEDGER_SCHEMA = f"run_no int, load_date date, {FILES}, own {_CHECK_RESULT_SCHEMA}, finding {_CHECK_RESULT_SCHEMA}, sales_rows bigint, units double"


class SalesInbox:
    """Ingests sales from a landing directory and keeps an audit log of every file validated.

    A delivery is a directory of Parquet files named by date, such as ``2018-12-02`` or ``load_date=2018-12-02``. It is
    accepted or quarantined as a whole. The output directory contains the ``unit_sales`` table, so it can be used as a
    warehouse :attr:`source`.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        columns: Columns = TABLE_SCHEMAS["unit_sales"],
    ) -> None:
        self.source = ParquetSource(output_dir)
        self._spark, self._columns, self._path = (
            spark,
            columns,
            self.source.path("unit_sales"),
        )
        self._ledger = AppendTable(
            spark, f"{output_dir}/delivered_files", _LEDGER_SCHEMA
        )
        self._touched = item_change_log(spark, self._path, columns["item_key"])

    def take(self, landing_dir: str) -> DataFrame:
        """Validate and load deliveries with new or changed files, and return their :meth:`outcomes`.

        A valid delivery overwrites its partition, and an invalid one leaves it unchanged. Other deliveries are not
        read and can be deleted from ``landing_dir``. The audit log is committed last, so the next run retries an
        interrupted one.
        """
        run_no = len(self._ledger.log.commits()) + 1
        files_df = self._checked(
            self._files_of_changed_deliveries(landing_dir), landing_dir
        )
        is_valid = F.col("finding.status") == "ok"
        invalid_dates_df = files_df.filter(~is_valid).select("load_date").distinct()
        quarantined_deliveries = collect_with_limit(
            invalid_dates_df, MAX_FILES_PER_RUN, "deliveries to hold back in one run"
        )
        totals_df = (
            self._stored(quarantined_deliveries)
            .groupBy("load_date")
            .agg(*_delivery_aggregates())
        )
        valid_files_df = files_df.filter(is_valid).select("layout", "load_date", "file")
        if accepted_files := collect_with_limit(
            valid_files_df, MAX_FILES_PER_RUN, "files to accept in one run"
        ):
            totals_df = totals_df.unionByName(self._replace(accepted_files, run_no))
        audit_df = files_df.join(totals_df, "load_date", "left").withColumn(
            "run_no", F.lit(run_no)
        )
        self._ledger.append(str(run_no), audit_df.drop("layout"))
        return self.outcomes().filter(F.col("run_no") == run_no)

    def outcomes(self) -> DataFrame:
        """Return ``run_no, load_date, status, bad_column, sales_rows, units`` per run and delivery.

        The totals describe the delivery's stored rows as of that run. The status is ``ok``, or the error of the first
        invalid file: ``unreadable``, ``missing_column`` or ``wrong_type``. Files outside a delivery directory have a
        null date and the status ``misplaced``.
        """
        total_columns = [
            zero_if_null(F.col(name)).alias(name) for name in ("sales_rows", "units")
        ]
        return (
            self._ledger.read()
            .select("run_no", "load_date", "finding.*", *total_columns)
            .distinct()
        )

    def quarantine(self) -> DataFrame:
        """Return ``load_date, file, status, bad_column`` for the invalid files that currently block a delivery."""
        return (
            self._last_seen()
            .filter(F.col("own.status") != "ok")
            .select("load_date", "file", "own.*")
        )

    def touched_items(self) -> DataFrame:
        """Return ``run_no, item_key`` for the items that had rows inserted or deleted in each run."""
        return self._touched.read().select("run_no", "item_key").dropna().distinct()

    def _files_of_changed_deliveries(self, landing_dir: str) -> DataFrame:
        fingerprint = F.bit_xor(F.xxhash64(file_name("file"), "size", "stamp"))
        files_df = list_files_to_audit(self._spark, landing_dir, recursive=True).select(
            "*", _parse_load_date("file")
        )
        known_versions_df = (
            self._last_seen().groupBy("load_date").agg(fingerprint.alias("version"))
        )
        versioned_df = files_df.withColumn(
            "version", fingerprint.over(Window.partitionBy("load_date"))
        )
        return versioned_df.join(known_versions_df, "version", "left_anti").drop(
            "version"
        )

    def _last_seen(self) -> DataFrame:
        """Return each delivery's file records from the latest run that validated it."""
        last_run = F.max("run_no").over(Window.partitionBy("load_date"))
        return (
            self._ledger.read()
            .withColumn("last_run", last_run)
            .filter(F.col("run_no") == F.col("last_run"))
        )

    def _checked(self, files_df: DataFrame, landing_dir: str) -> DataFrame:
        """Validate files, adding the schema (``layout``), file result (``own``) and delivery result (``finding``)."""
        repartitioned_df = files_df.repartition(
            2 * self._spark.sparkContext.defaultParallelism, "file"
        )
        file_schemas_df = checkpoint(
            with_file_schemas(repartitioned_df, landing_dir, decode=True)
        )
        file_result = F.when(
            F.col("load_date").isNull(), _check_result_struct("misplaced")
        )
        for schema_key, file in first_file_per_schema(file_schemas_df).items():
            result = (
                self._check_columns(read_parquet_schema(self._spark, file))
                if schema_key
                else _check_result_struct("unreadable")
            )
            file_result = file_result.when(
                F.col("layout").eqNullSafe(schema_key), result
            )
        invalid_first_order = F.struct(F.col("own.status") == "ok", "file")
        result = F.min_by("own", invalid_first_order).over(
            Window.partitionBy("load_date")
        )
        return checkpoint(
            file_schemas_df.withColumn("own", file_result).withColumn("finding", result)
        )

    def _check_columns(self, schema: StructType) -> Column:
        actual_types = {field.name.lower(): field.dataType for field in schema}
        for name, expected_type in self._columns.items():
            if name not in actual_types:
                return _check_result_struct("missing_column", name)
            if not can_convert(actual_types[name], expected_type) or (
                is_text(actual_types[name]) and expected_type != "string"
            ):
                return _check_result_struct("wrong_type", name)
        return _check_result_struct("ok")

    def _replace(self, accepted_files: list[Row], run_no: int) -> DataFrame:
        """Overwrite the ``load_date`` partitions of ``accepted_files`` and return the totals per delivery."""
        files_by_schema = (
            [file for *_, file in group]
            for _, group in groupby(sorted(accepted_files), lambda row: row.layout)
        )
        sales_df = reduce(DataFrame.union, map(self._read_files, files_by_schema))
        with replacing_parts(
            self._spark,
            self._path,
            {f"load_date={row.load_date}" for row in accepted_files},
        ) as staging_path:
            sales_df.write.parquet(staging_path, partitionBy="load_date")
            staged_df = self._spark.read.schema(
                f"{to_ddl(self._columns)}, load_date date"
            ).parquet(staging_path)
            items_df, totals_df = _collect_items_and_totals(staged_df)
            # Write the change log before swapping partitions, while the old rows are still readable.
            added_df = items_df.withColumn("replaced", F.lit(None).cast("string"))
            removed_df = (
                self._stored(accepted_files).select("item_key", "file").distinct()
            )
            changes_df = added_df.union(removed_df).withColumn("run_no", F.lit(run_no))
            self._touched.append(f"{run_no}-{uuid.uuid4().hex[:8]}", changes_df)
        return totals_df

    def _read_files(self, files: list[str]) -> DataFrame:
        file_schema = read_parquet_schema(self._spark, files[0])
        read_schema, conversions = Warehouse(self._spark, self.source).projection(
            "unit_sales", self._columns, file_schema
        )
        return (
            self._spark.read.schema(read_schema)
            .parquet(*files)
            .select(*conversions, _row_load_date())
        )

    def _stored(self, deliveries: list[Row]) -> DataFrame:
        """Read the rows already ingested for ``deliveries``, with their ``load_date`` and ``file``."""
        partitions = {
            f"load_date={row.load_date}" for row in deliveries
        } & list_entry_sizes(self._spark, self._path).keys()
        sales_df = self._spark.read.schema(to_ddl(self._columns)).parquet(
            *(f"{self._path}/{partition}" for partition in partitions)
        )
        sales_df = sales_df.select(
            "*", _row_load_date(), file_name("_metadata.file_path").alias("file")
        )
        return sales_df if partitions else sales_df.limit(0)


def _collect_items_and_totals(sales_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct ``item_key`` values and ``load_date, sales_rows, units`` per delivery, in a single scan."""
    # Emit each row twice, keyed by item and by date. Grouping sets would also shuffle per-item totals.
    stacked_df = sales_df.selectExpr(
        "stack(2, item_key, NULL, NULL, NULL, load_date, units) AS (item_key, load_date, units)"
    )
    summary_df = checkpoint(
        stacked_df.groupBy("item_key", "load_date").agg(*_delivery_aggregates())
    )
    is_item = F.col("load_date").isNull()
    return summary_df.filter(is_item).select("item_key"), summary_df.filter(
        ~is_item
    ).drop("item_key")


def _delivery_aggregates() -> list[Column]:
    return [F.count("load_date").alias("sales_rows"), F.sum("units").alias("units")]


def _parse_load_date(path_column: str) -> Column:
    return (
        F.regexp_extract(path_column, _DELIVERY_FOLDER_PATTERN, 1)
        .try_cast("date")
        .alias("load_date")
    )


def _row_load_date() -> Column:
    """Extract the date suffix of an accepted file's directory name. A regex would cost more than reading the row."""
    dir_name = F.substring_index(file_name("_metadata.file_path"), "/", 1)
    return F.substring(dir_name, -10, 10).try_cast("date").alias("load_date")


def _check_result_struct(status: str, bad_column: str | None = None) -> Column:
    return F.struct(F.lit(status), F.lit(bad_column)).cast(_CHECK_RESULT_SCHEMA)
