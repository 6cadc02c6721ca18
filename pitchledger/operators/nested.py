"""Flattening and serialization of nested columns."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, MapType, NullType, StructType

from pitchledger.functions.parsing import quoted


def iter_leaf_fields(
    schema: StructType, prefix: tuple[str, ...] = ()
) -> Iterator[tuple[tuple[str, ...], DataType]]:
    """Recursively yield the path and type of every non-struct field. Empty structs yield nothing."""
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from iter_leaf_fields(field.dataType, (*prefix, field.name))
        else:
            yield (*prefix, field.name), field.dataType


def flatten_structs(df: DataFrame, separator: str = ".") -> DataFrame:
    """Flatten structs at any depth into `parent.child` columns. Arrays are left intact."""
    if not any(isinstance(field.dataType, StructType) for field in df.schema):
        return df
    return df.selectExpr(
        *(
            f"{'.'.join(map(quoted, path))} AS {quoted(separator.join(path))}"
            for path, _ in iter_leaf_fields(df.schema)
        )
    )


def stringify_complex(df: DataFrame) -> DataFrame:
    """Serialize arrays, maps and structs as compact JSON, keeping null fields. Cast `NullType` columns to string."""

    def stringify_expr(column: str, data_type: DataType) -> str:
        if isinstance(data_type, (ArrayType, MapType, StructType)):
            return f"to_json({column}, map('ignoreNullFields', 'false')) AS {column}"
        return (
            f"string({column}) AS {column}"
            if isinstance(data_type, NullType)
            else column
        )

    return df.selectExpr(
        *(stringify_expr(quoted(field.name), field.dataType) for field in df.schema)
    )
