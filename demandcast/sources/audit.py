"""Schema validation for every file in a Parquet directory.

Spark infers a directory's schema from one file and reads columns missing from other files as null. This module reads
every footer on the executors and collects only one sample file path per distinct schema for inspection on the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from demandcast.kernels.footers import (
    read_schema_signature,
    resolve_filesystem,
    read_zone_map,
)
from demandcast.sources.schemas import SchemaError
from demandcast.sources.sizes import collect_with_limit
from demandcast.sources.workspace import (
    is_directory,
    read_parquet_schema,
    path_exists,
    qualify_path,
)

FILES = "file string, size bigint, stamp bigint"
ZONE = (
    "struct<n_rows: bigint, first_day: date, last_day: date, low: bigint, high: bigint>"
)
MAX_LAYOUTS = 1000
# Field metadata key for the reason a column is unusable.
FAULT = "fault"
# Sentinel schema signature for a valid file that table scans skip.
_PASSED_OVER = "passed over"

# Type widening chains: Spark can read each type as any later type in the same chain.
_WIDENINGS = (
    (ByteType(), ShortType(), IntegerType(), LongType()),
    (ByteType(), ShortType(), IntegerType(), DoubleType()),
    (FloatType(), DoubleType()),
    (TimestampType(), TimestampNTZType()),
)


def list_files(
    spark: SparkSession, path: str | list[str], recursive: bool = False
) -> DataFrame:
    """Return ``file, size, stamp`` for the data files at ``path`` as of this call, without opening them.

    Unless ``recursive`` is set, only the files that make up the table at ``path`` are listed.
    """
    return _versions(_read_binary_files(spark, path, recursive))


def list_files_to_audit(
    spark: SparkSession, path: str, recursive: bool = False
) -> DataFrame:
    """Extend :func:`list_files` with the ``.parquet`` files it skips under ``path``, giving them a size and stamp of 0.

    Spark scans skip zero-byte files, such as those left by failed uploads. They also skip files alongside partition
    directories and in non-partition subdirectories. Empty files without the extension are treated as marker files.
    """
    all_files = _read_binary_files(spark, path, recursive=True)
    table_files = all_files if recursive else _read_binary_files(spark, path)
    uris = spark.createDataFrame(
        pa.table({"uri": pa.array(all_files.inputFiles(), pa.string())})
    )
    expected_files = uris.select(normalize_file_uri("uri")).filter(
        F.col("file").endswith(".parquet")
    )
    # Coalesce because Spark would partition by file size, although no file contents are read here.
    scanned_files = _versions(table_files).coalesce(
        spark.sparkContext.defaultParallelism
    )
    return scanned_files.join(expected_files, "file", "full").fillna(0)


def normalize_file_uri(uri: str) -> Column:
    """Normalize a URI column to the percent-decoded ``file`` format used by :func:`list_files`."""
    return F.regexp_replace(
        F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B"))), ":///", ":/"
    ).alias("file")


def with_file_schemas(files: DataFrame, folder: str, decode: bool = False) -> DataFrame:
    """Add a ``layout`` schema signature, null for unreadable files, to :func:`list_files` rows under ``folder``.

    If PyArrow cannot open the file system, Spark has to fetch entire files to read their footers.
    """
    spark = files.sparkSession

    @F.arrow_udf("string")
    def schema_signature_udf(sources: pa.Array) -> pa.Array:
        return pa.array(
            [read_schema_signature(source.as_py(), decode) for source in sources],
            pa.string(),
        )

    if _arrow_can_open(qualify_path(spark, folder)):
        return files.withColumn("layout", schema_signature_udf("file"))
    binary_files = _read_binary_files(spark, folder, recursive=True)
    signatures = binary_files.select(
        normalize_file_uri("_metadata.file_path"),
        schema_signature_udf("content").alias("layout"),
    )
    return files.join(signatures, "file", "left")


def with_zone_maps(
    files: DataFrame, folder: str, day_column: str, code_column: str
) -> DataFrame:
    """Add a ``zone`` column with each file's min/max date and code from footer statistics. Unknown values are null.

    Footers are not read for a single-file table, whose zone map spans the whole table, or if PyArrow cannot open the path.
    """

    @F.arrow_udf(ZONE)
    def zone_map_udf(versions: pa.Array) -> pa.Array:
        bound_types = {
            "first_day": pa.date32(),
            "last_day": pa.date32(),
            "low": pa.int64(),
            "high": pa.int64(),
        }
        zone_maps = [
            read_zone_map(**version, day_column=day_column, code_column=code_column)
            for version in versions.to_pylist()
        ]
        return pa.array(zone_maps, pa.struct({"n_rows": pa.int64(), **bound_types}))

    is_readable = is_directory(files.sparkSession, folder) and _arrow_can_open(
        qualify_path(files.sparkSession, folder)
    )
    return files.withColumn(
        "zone",
        (
            zone_map_udf(F.struct("file", "size", "stamp"))
            if is_readable
            else F.lit(None).cast(ZONE)
        ),
    )


def first_file_per_schema(files: DataFrame) -> dict[str | None, str]:
    """Map each schema signature in the result of :func:`with_file_schemas` to its first file."""
    return dict(
        collect_with_limit(
            files.groupBy("layout").agg(F.min("file")),
            MAX_LAYOUTS,
            "layouts among the files",
        )
    )


def infer_audited_schema(spark: SparkSession, path: str) -> StructType:
    """Infer a merged schema across all files of the table at ``path``.

    A column that is missing from a file or has incompatible types is flagged with :data:`FAULT` in its metadata, so only
    the jobs that need it fail. Raises :class:`SchemaError` if a file is unreadable or would be skipped by scans.
    """
    if not (path_exists(spark, path) and is_directory(spark, path)):
        return read_parquet_schema(spark, path)
    files = list_files_to_audit(spark, path).repartition(
        spark.sparkContext.defaultParallelism
    )
    signature = F.nvl2(
        "layout",
        F.when(F.col("size") > 0, F.col("layout")).otherwise(_PASSED_OVER),
        F.lit(None),
    )
    sample_files = first_file_per_schema(
        with_file_schemas(files, path).withColumn("layout", signature)
    )
    if None in sample_files:
        raise SchemaError(f"{sample_files[None]} is not a readable Parquet file")
    if _PASSED_OVER in sample_files:
        raise SchemaError(
            f"{sample_files[_PASSED_OVER]} would not be read; keep all files in one folder, or in partitions"
        )
    fields_by_file = {
        file: _fields_by_name(read_parquet_schema(spark, file))
        for file in sorted(sample_files.values())
    }
    names = dict.fromkeys(name for fields in fields_by_file.values() for name in fields)
    data_fields = [
        _merge_field(
            {file: fields.get(name) for file, fields in fields_by_file.items()}
        )
        for name in names
    ]
    # Partition columns come from directory names and do not appear in the footers.
    partition_fields = _fields_by_name(
        _read_binary_files(spark, path)
        .drop("path", "modificationTime", "length", "content")
        .schema
    )
    return StructType(list((_fields_by_name(data_fields) | partition_fields).values()))


def file_name(path: Column | str) -> Column:
    """Return the parent directory and file name, which do not depend on how the table path is written."""
    return F.substring_index(path, "/", -2)


def _read_binary_files(
    spark: SparkSession, path: str | list[str], recursive: bool = False
) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", recursive)
        .load(path)
    )


def _versions(binary_files: DataFrame) -> DataFrame:
    file = normalize_file_uri("_metadata.file_path")
    mtime_ms = F.unix_millis("_metadata.file_modification_time")
    return binary_files.select(file, "_metadata.file_size", mtime_ms).toDF(
        "file", "size", "stamp"
    )


def _arrow_can_open(folder: str) -> bool:
    try:
        filesystem, path = resolve_filesystem(folder)
        return filesystem.get_file_info(path).type != fs.FileType.NotFound
    except (pa.ArrowException, OSError):
        return False


def _fields_by_name(
    fields: Sequence[StructField] | StructType,
) -> dict[str, StructField]:
    return {field.name.lower(): field for field in fields}


def _merge_field(field_by_file: Mapping[str, StructField | None]) -> StructField:
    first_field = next(filter(None, field_by_file.values()))
    if files_missing_field := [
        file for file, field in field_by_file.items() if field is None
    ]:
        return StructField(
            first_field.name,
            first_field.dataType,
            metadata={FAULT: f"is missing from {files_missing_field[0]}"},
        )
    file_by_type = {field.dataType: file for file, field in field_by_file.items()}
    for widening_chain in ((first_field.dataType,), *_WIDENINGS):
        if file_by_type.keys() <= set(widening_chain):
            return StructField(
                first_field.name, max(file_by_type, key=widening_chain.index)
            )
    type_conflict = " but ".join(
        f"{data_type.simpleString()} in {file}"
        for data_type, file in file_by_type.items()
    )
    return StructField(
        first_field.name, first_field.dataType, metadata={FAULT: f"is {type_conflict}"}
    )
