"""Casts from compatible source types to the column types that the jobs expect."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    CharType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

_TIMESTAMP_TYPES = (TimestampType, TimestampNTZType)


def is_text(data_type: DataType) -> bool:
    """Check whether ``data_type`` is a string, varchar or char type."""
    return isinstance(data_type, StringType | VarcharType | CharType)


def is_whole(data_type: DataType) -> bool:
    """Check whether ``data_type`` is an integral type or a decimal with scale 0."""
    return isinstance(data_type, IntegralType) or (
        isinstance(data_type, DecimalType) and data_type.scale == 0
    )


def code_type(source_type: DataType) -> str:
    """Return the type, ``bigint`` or ``string``, that keeps all codes of ``source_type`` distinct."""
    fits_64_bits = is_whole(source_type) and getattr(source_type, "precision", 0) <= 18
    return "bigint" if fits_64_bits else "string"


def can_convert(source_type: DataType, target_type: str) -> bool:
    """Check whether :func:`convert` supports a cast. Fractional types cannot be keys, and strings cannot be quantities."""
    supported_by_target = {
        "bigint": is_whole(source_type) or is_text(source_type),
        "int": is_whole(source_type),
        "double": isinstance(source_type, NumericType),
        "string": is_whole(source_type) or is_text(source_type),
        "date": isinstance(source_type, (DateType, *_TIMESTAMP_TYPES)),
        "timestamp_ntz": isinstance(source_type, _TIMESTAMP_TYPES),
    }
    return supported_by_target.get(
        target_type, source_type.simpleString() == target_type
    )


def convert(source_field: StructField, name: str, target_type: str) -> Column:
    """Cast a source column to ``target_type`` and alias it as ``name``.

    A key that is not a valid 64-bit integer fails the job instead of becoming null, with two exceptions. An invalid
    ``item_key`` becomes null, which leaves the sale unmatched. An invalid ``store_id`` is replaced by its 64-bit hash,
    since stores are only counted.
    """
    column = F.col("`{}`".format(source_field.name.replace("`", "``")))
    if target_type != "bigint" or code_type(source_field.dataType) == "bigint":
        return column.cast(target_type).alias(name)
    string_value = column.cast("string")
    bigint_value = F.when(
        string_value.try_cast("bigint").cast("string") == string_value,
        string_value.try_cast("bigint"),
    )
    cast_error = F.raise_error(
        F.concat(
            F.lit(f"{source_field.name} must be read as text, since it holds "),
            string_value,
        )
    )
    fallback = {"item_key": F.lit(None), "store_id": F.xxhash64(string_value)}.get(
        name, cast_error
    )
    return F.when(string_value.isNotNull(), F.coalesce(bigint_value, fallback)).alias(
        name
    )
