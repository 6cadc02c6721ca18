"""Schema evolution for combining batches with different columns and types."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FractionalType,
    IntegralType,
    LongType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from pitchledger.functions.parsing import quoted
from pitchledger.runtime import run_concurrently


def sql_type(kind: DataType) -> str:
    """Render a data type as SQL, with field names quoted."""
    if isinstance(kind, StructType):
        return f"struct< {', '.join(f'{quoted(field.name)}: {sql_type(field.dataType)}' for field in kind)} >"
    if isinstance(kind, ArrayType):
        return f"array< {sql_type(kind.elementType)} >"
    return kind.simpleString()


def common_type(data_types: Sequence[DataType]) -> DataType:
    """Return a common type for `data_types`: widen numerics, merge arrays and structs, or fall back to string."""

    def all_instances_of(type_class: type) -> bool:
        return all(isinstance(data_type, type_class) for data_type in data_types)

    if len(set(data_types)) == 1:
        return data_types[0]
    if all_instances_of(NumericType):
        return LongType() if all_instances_of(IntegralType) else DoubleType()
    if all_instances_of(ArrayType):
        return ArrayType(
            common_type([data_type.elementType for data_type in data_types])
        )
    if all_instances_of(StructType):
        merged = StructType()
        for name, field_types in _group_types_by_name(data_types).items():
            merged.add(name, common_type(field_types))
        return merged
    return StringType()


def _group_types_by_name(schemas: Iterable[StructType]) -> dict[str, list[DataType]]:
    """Group field types by name, in first-seen order. Names are case-insensitive, as in Spark."""
    canonical_names: dict[str, str] = {}
    types_by_name = defaultdict(list)
    for schema in schemas:
        for field in schema:
            types_by_name[
                canonical_names.setdefault(field.name.lower(), field.name)
            ].append(field.dataType)
    return types_by_name


def _cast_expr(expr: str, source: DataType | None, target: DataType) -> str:
    if source is None:
        return f"CAST(NULL AS {sql_type(target)})"
    if source == target:
        return expr
    if isinstance(source, ArrayType) and isinstance(target, ArrayType):
        return f"transform({expr}, item -> {_cast_expr('item', source.elementType, target.elementType)})"
    if isinstance(source, StructType) and isinstance(target, StructType):
        return f"if({expr} IS NULL, NULL, struct({', '.join(_cast_field_exprs(source, target, f'{expr}.'))}))"
    if isinstance(source, (ArrayType, MapType, StructType)):
        expr = f"to_json({expr}, map('ignoreNullFields', 'false'))"
    if isinstance(source, FractionalType) and isinstance(target, IntegralType):
        expr = f"if({expr} = rint({expr}), {expr}, NULL)"
    return f"try_cast({expr} AS {sql_type(target)})"


def _cast_field_exprs(
    source: StructType, target: StructType, prefix: str = ""
) -> list[str]:
    source_types = {field.name.lower(): field.dataType for field in source}
    return [
        f"{_cast_expr(prefix + quoted(field.name), source_types.get(field.name.lower()), field.dataType)}"
        f" AS {quoted(field.name)}"
        for field in target
    ]


def conform_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Select exactly the columns of `schema`, casting to its types and filling missing columns with null."""
    target = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return df.selectExpr(*_cast_field_exprs(df.schema, target))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by name. They must have the same columns, in any order."""
    return reduce(DataFrame.unionByName, dfs)


def _drop_empty_columns(frame: DataFrame, names: set[str]) -> DataFrame:
    """Drop the all-null columns of `frame` whose lowercase names are in `names`."""
    columns = [name for name in frame.columns if name.lower() in names]
    if not columns:
        return frame
    counts = frame.selectExpr(*(f"count({quoted(name)})" for name in columns)).first()
    return frame.drop(*(name for name, count in zip(columns, counts) if count == 0))


def find_type_conflicts(dfs: Iterable[DataFrame]) -> set[str]:
    """Return the lowercase names of the columns whose type differs across `dfs`."""
    declared_types = _group_types_by_name(df.schema for df in dfs)
    return {
        name.lower()
        for name, types in declared_types.items()
        if len(set(map(sql_type, types))) > 1
    }


def union_with_schema_evolution(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union `dfs` by name, keeping all columns in first-seen order.

    Type conflicts resolve to the `common_type` of the DataFrames with non-null values in that column, so an
    all-null batch never widens a numeric column to string. Only the conflicting columns are scanned for nulls.
    """
    declared_types = _group_types_by_name(df.schema for df in dfs)
    if conflicts := find_type_conflicts(dfs):
        dfs = run_concurrently(
            dfs[0].sparkSession,
            (partial(_drop_empty_columns, df, conflicts) for df in dfs),
        )
    populated_types = {
        name.lower(): types
        for name, types in _group_types_by_name(df.schema for df in dfs).items()
    }
    schema = StructType()
    for name, types in declared_types.items():
        schema.add(name, common_type(populated_types.get(name.lower(), types)))
    return union_all(conform_to_schema(df, schema) for df in dfs)
