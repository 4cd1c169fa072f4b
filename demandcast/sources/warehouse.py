"""Read the sales warehouse from a directory of Parquet tables or a JDBC database."""

from __future__ import annotations

import copy
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from datetime import timedelta
from functools import cached_property
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType, TimestampNTZType

from demandcast.config import SKU, Level
from demandcast.session import clone_session
from demandcast.sources.audit import FAULT, infer_audited_schema
from demandcast.sources.calendar import FiscalCalendar, Weeks
from demandcast.sources.conversions import can_convert, code_type, convert, is_whole
from demandcast.sources.schemas import TABLE_SCHEMAS, Columns, SchemaError
from demandcast.sources.sizes import small_scan_options, estimate_partition_count
from demandcast.sources.workspace import path_exists


@dataclass(frozen=True, kw_only=True)
class _NameMapping:
    """Source-specific overrides for the tables and columns declared in :data:`TABLE_SCHEMAS`.

    Attributes:
        table_names: Logical-to-physical table names, where they differ.
        column_names: Logical-to-physical column names for each table, where they differ.
        calendar: A calendar to use instead of the ``fiscal_calendar`` table.
    """

    table_names: Mapping[str, str] = field(default_factory=dict)
    column_names: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    calendar: FiscalCalendar | None = None


@dataclass(frozen=True)
class ParquetSource(_NameMapping):
    """A directory with one Parquet file or subdirectory per table, named ``<table>.parquet``.

    ``locations`` gives the full path of any table stored elsewhere.
    """

    folder: str
    locations: Mapping[str, str] = field(default_factory=dict)

    def path(self, table: str) -> str:
        """Return the table's path."""
        return self.locations.get(
            table, f"{self.folder}/{self.table_names.get(table, table)}.parquet"
        )

    def has(self, spark: SparkSession, table: str) -> bool:
        """Return whether the table exists."""
        return path_exists(spark, self.path(table))

    def schema(self, spark: SparkSession, table: str) -> StructType:
        """Infer the table's physical schema from all of its files."""
        return infer_audited_schema(spark, self.path(table))

    def read(
        self,
        spark: SparkSession,
        table: str,
        schema: StructType,
        weeks: Weeks | None = None,
    ) -> DataFrame:
        """Read the columns in ``schema``. ``weeks`` is unused because Spark partitions file scans automatically."""
        return spark.read.schema(schema).parquet(self.path(table))


@dataclass(frozen=True)
class JdbcSource(_NameMapping):
    """A database that is read over ``connections`` parallel JDBC connections.

    ``options`` are passed to Spark's JDBC reader (user, password, fetchsize).
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16

    def has(self, spark: SparkSession, table: str) -> bool:
        """Return whether the table is readable. Tables listed in ``table_names`` are assumed to be."""
        try:
            return table in self.table_names or bool(self.schema(spark, table))
        except (Py4JJavaError, PySparkException):
            return False

    def schema(self, spark: SparkSession, table: str) -> StructType:
        """Return the table's physical schema."""
        return self._reader(spark, table).load().schema

    def read(
        self,
        spark: SparkSession,
        table: str,
        schema: StructType,
        weeks: Weeks | None = None,
    ) -> DataFrame:
        """Read a table range-partitioned on the first ``schema`` column: by date over ``weeks``, or by integer key."""
        reader = self._reader(spark, table)
        partition_field = schema[0]
        column = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier(partition_field.name)
        lower = upper = None
        if weeks is not None and isinstance(partition_field.dataType, DateType):
            lower = weeks.first
            upper = weeks.last_day + timedelta(days=1)
        elif weeks is not None:
            return reader.jdbc(
                self.url,
                self.table_names.get(table, table),
                predicates=self._stretches(column, weeks),
            )
        elif is_whole(partition_field.dataType):
            lower, upper = self._extremes(spark, table, column)
        if lower is not None:
            bounds = {"lowerBound": str(lower), "upperBound": str(upper)}
            reader = reader.options(
                partitionColumn=partition_field.name,
                numPartitions=self.connections,
                **bounds,
            )
        return reader.load()

    def _stretches(self, column: str, weeks: Weeks) -> list[str]:
        """Build one predicate per connection, together covering all rows. Spark cannot partition on TIMESTAMP_NTZ."""
        days = (
            weeks.first + timedelta(weeks=weeks.count * n / self.connections)
            for n in range(1, self.connections)
        )
        bounds = [
            "1 = 1",
            *(
                f"{column} IS NOT NULL AND {column} >= {{ts '{day} 00:00:00'}}"
                for day in days
            ),
            "1 = 0",
        ]
        return [f"{start} AND NOT ({end})" for start, end in pairwise(bounds)]

    def _extremes(
        self, spark: SparkSession, table: str, column: str
    ) -> list[int | None]:
        """Query the database for a column's min and max, clamped to a range that Spark can partition."""
        query = f"SELECT MIN({column}) AS low, MAX({column}) AS high FROM {self.table_names.get(table, table)}"
        bounds = self._reader(spark, f"({query}) extremes").load().first()
        return [
            None if value is None else max(-(2**62), min(int(value), 2**62 - 1))
            for value in bounds
        ]

    def _reader(self, spark: SparkSession, table: str) -> DataFrameReader:
        options = {"fetchsize": "10000", "preferTimestampNTZ": "true", **self.options}
        return spark.read.format("jdbc").options(
            url=self.url, dbtable=self.table_names.get(table, table), **options
        )


Source = str | ParquetSource | JdbcSource


def _is_missing_column(source_field: StructField | None) -> bool:
    return source_field is None or FAULT in source_field.metadata


def _get_type_error(source_field: StructField | None, dtype: str) -> str | None:
    """Return the reason a source column cannot be read as ``dtype``, or None if it can."""
    if _is_missing_column(source_field):
        return source_field.metadata[FAULT] if source_field else "is missing"
    return (
        None
        if can_convert(source_field.dataType, dtype)
        else f"is {source_field.dataType.simpleString()}, not {dtype}"
    )


class Warehouse:
    """Reader for the tables of one source. SKU columns are renamed to ``key`` to match the operators.

    Requesting a table validates its schema eagerly and raises :class:`SchemaError` on a mismatch, so a job that
    resolves its inputs first fails before writing anything. Parquet would otherwise read a missing column as nulls.
    """

    def __init__(self, spark: SparkSession, source: Source) -> None:
        self.spark = spark
        self.source = (
            source
            if isinstance(source, ParquetSource | JdbcSource)
            else ParquetSource(str(source))
        )
        self._schemas: dict[str, StructType] = {}
        self._sales_filters: tuple[Callable[[DataFrame], DataFrame], ...] = ()

    def has(self, table: str) -> bool:
        """Return whether an optional table exists in the source."""
        return self.source.has(self.spark, table)

    def verify(self, *tables: str) -> None:
        """Validate the tables against their declared schemas, raising :class:`SchemaError` on a mismatch."""
        for table in tables:
            self.projection(table, TABLE_SCHEMAS[table])

    def projection(
        self,
        table: str,
        columns: Columns | None = None,
        stored: StructType | None = None,
    ) -> tuple[StructType, list[Column]]:
        """Return a table's read schema and the expressions that convert its fields to ``columns``.

        ``columns`` defaults to the columns used by the jobs, and ``stored`` to the source's physical schema.
        """
        fields, conversions, errors = {}, [], []
        for name, dtype in (columns or self._used_columns(table, stored)).items():
            source_field = self._stored_field(table, name, stored)
            if error := _get_type_error(source_field, dtype):
                errors.append(
                    f"{self.source.table_names.get(table, table)}.{self._stored_name(table, name)} {error}"
                )
                continue
            # Many writers, including older Spark versions, cannot mark a timestamp as timezone-naive.
            read_type = (
                TimestampNTZType()
                if dtype == "timestamp_ntz"
                else source_field.dataType
            )
            conversions.append(
                convert(
                    fields.setdefault(
                        source_field.name, StructField(source_field.name, read_type)
                    ),
                    name,
                    dtype,
                )
            )
        if errors:
            raise SchemaError("; ".join(errors))
        return StructType(list(fields.values())), conversions

    def table(self, name: str) -> DataFrame:
        """Read a table with all its declared columns."""
        if name != "unit_sales":
            return self._read(name)
        self.verify(name)
        return self.sales()

    @cached_property
    def calendar(self) -> FiscalCalendar:
        """The fiscal calendar."""
        return self.source.calendar or FiscalCalendar.from_days(
            self.table("fiscal_calendar")
        )

    def sales(self, weeks: Weeks | None = None) -> DataFrame:
        """Read the sales in ``weeks`` (default: all rows, including null dates), with load timestamps if available."""
        df = self._read("unit_sales", weeks=weeks or self.calendar.all_weeks)
        if weeks is not None:
            df = df.filter(weeks.contains(F.col("date_key")))
        for filter_fn in self._sales_filters:
            df = filter_fn(df)
        return df

    def sales_to_total(self, weeks: Weeks | None = None) -> DataFrame:
        """Read :meth:`sales` with small input splits at any table size, since each task holds partial aggregates."""
        df = self.sales(weeks)
        if not self.sales_tasks:
            return df
        # File splits follow the config of the session that read them. A union uses the session of its left side.
        return df.limit(0).union(
            self.with_settings(small_scan_options(self.spark)).sales(weeks)
        )

    @cached_property
    def sales_tasks(self) -> int | None:
        """The partition count for work that scales with sales volume; None for small tables and JDBC sources."""
        return (
            estimate_partition_count(self._read("unit_sales"))
            if isinstance(self.source, ParquetSource)
            else None
        )

    def filter_sales(self, filter_fn: Callable[[DataFrame], DataFrame]) -> Warehouse:
        """Return a view of this warehouse with ``filter_fn`` applied to its sales."""
        view = copy.copy(self)
        view._sales_filters = (*self._sales_filters, filter_fn)
        return view

    def with_settings(self, settings: Mapping[str, str | int]) -> Warehouse:
        """Return a view of this warehouse that uses a cloned session with the given SQL ``settings``."""
        view = copy.copy(self)
        view.spark = clone_session(self.spark, settings)
        return view

    @property
    def is_filtered(self) -> bool:
        """Whether :meth:`filter_sales` was applied, in which case a file listing does not describe the rows."""
        return bool(self._sales_filters)

    def as_stored(self, level: Level) -> Level:
        """Return ``level`` with its code type (numeric or string) matched to its column in the item table."""
        source_field = self._stored_field("item_master", level.code_column)
        return (
            replace(level, code_type=code_type(source_field.dataType))
            if source_field
            else level
        )

    def items(self, level: Level) -> DataFrame:
        """Return ``item_key, key, name`` for items with a non-null code at ``level``."""
        # The item key, code and name may share a source column.
        columns = self._item_key()
        columns.setdefault(level.code_column, level.code_type)
        columns.setdefault(level.name_column, "string")
        items = self._read("item_master", columns)
        code = F.col(f"`{level.code_column}`").cast(level.code_type)
        name = F.col(f"`{level.name_column}`")
        return items.filter(code.isNotNull()).select(
            "item_key", code.alias("key"), name.cast("string").alias("name")
        )

    def item_keys(self) -> DataFrame:
        """Return the ``item_key`` of every item, with the same data type as in the sales."""
        return self._read("item_master", self._item_key())

    def requests(self, level: Level = SKU) -> DataFrame:
        """Return ``line_no, key`` for the buyers' forecast requests."""
        return self._by_key("forecast_requests", level)

    def vendors(self, level: Level = SKU) -> DataFrame:
        """Return ``key, vendor_number, vendor_name``, with at most one row per SKU."""
        return self._by_key("sku_vendors", level)

    def plan_issues(self) -> DataFrame:
        """Return ``key, ds, yhat, issued_at`` for the full history of planner forecasts."""
        return self._by_key("planner_forecasts")

    def curves(self) -> DataFrame:
        """Return the planner-maintained demand curves, in the same schema as fitted models."""
        return self._by_key("demand_curves")

    def _by_key(self, table: str, level: Level = SKU) -> DataFrame:
        return self._read(
            table, {**TABLE_SCHEMAS[table], "sku": level.code_type}
        ).withColumnRenamed("sku", "key")

    def _read(
        self, table: str, columns: Columns | None = None, weeks: Weeks | None = None
    ) -> DataFrame:
        schema, conversions = self.projection(table, columns)
        return self.source.read(self.spark, table, schema, weeks).select(*conversions)

    def _used_columns(self, table: str, stored: StructType | None) -> Columns:
        columns = dict(TABLE_SCHEMAS[table]) | (
            self._item_key() if "item_key" in TABLE_SCHEMAS[table] else {}
        )
        if "loaded_at" in columns and _is_missing_column(
            self._stored_field(table, "loaded_at", stored)
        ):
            del columns["loaded_at"]
        return columns

    def _item_key(self) -> dict[str, str]:
        """Return the column spec of the sales-to-items join key: numeric or string, following the item table."""
        source_field = self._stored_field("item_master", "item_key")
        return {
            "item_key": code_type(source_field.dataType) if source_field else "bigint"
        }

    def _stored_name(self, table: str, column: str) -> str:
        return self.source.column_names.get(table, {}).get(column, column)

    def _stored_field(
        self, table: str, column: str, stored: StructType | None = None
    ) -> StructField | None:
        if stored is None and table not in self._schemas:
            self._schemas[table] = self.source.schema(self.spark, table)
        fields_by_name = {
            source_field.name.lower(): source_field
            for source_field in stored or self._schemas[table]
        }
        return fields_by_name.get(self._stored_name(table, column).lower())
