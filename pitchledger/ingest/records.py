"""Flatten JSON records into typed rows, preserving fields that are not in the declared schema."""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Iterator
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    NullType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from pitchledger.functions.parsing import parse_boolean, quoted
from pitchledger.operators.evolution import sql_type

IS_OBJECT = "try_cast({} AS struct< >) IS NOT NULL"


class MixedType(StructType):
    """Struct type for a field that is an object in some records and has the type `otherwise` in the rest."""

    def __init__(self, fields: list[StructField], otherwise: DataType) -> None:
        super().__init__(fields)
        self.otherwise = otherwise


def _parse_variant_schema(schema: str) -> DataType:
    """Parse the output of `schema_of_variant_agg` into a Spark data type."""
    return DataType.fromDDL(
        re.sub(r"(`[^`]*`)|OBJECT<", lambda match: match[1] or "STRUCT< ", schema)
    )


def _infer_variant_types(df: DataFrame) -> tuple[StructType | None, DataType]:
    """Infer separate types for the objects (None if absent) and non-objects in the variant column `value`."""
    is_object = IS_OBJECT.format("value")
    object_ddl, non_object_ddl = df.selectExpr(
        *(
            f"schema_of_variant_agg(value) FILTER (WHERE {predicate})"
            for predicate in (is_object, f"NOT {is_object}")
        )
    ).first()
    object_type = (
        _resolve_mixed_fields(_parse_variant_schema(object_ddl), df)
        if object_ddl.startswith("OBJECT")
        else None
    )
    return object_type, _to_parquet_type(_parse_variant_schema(non_object_ddl))


def _resolve_mixed_fields(schema: StructType, objects: DataFrame) -> StructType:
    """Re-infer variant fields, since a single scalar among objects hides their nested fields from schema inference."""
    fields = []
    for field in schema:
        data_type = field.dataType
        name = quoted(field.name)
        field_expr = f"try_cast(value AS struct<{name}: variant>).{name} AS value"
        if isinstance(data_type, StructType):
            data_type = _resolve_mixed_fields(data_type, objects.selectExpr(field_expr))
        elif isinstance(data_type, VariantType):
            object_type, non_object_type = _infer_variant_types(
                objects.selectExpr(field_expr)
            )
            data_type = (
                non_object_type
                if object_type is None
                else MixedType(object_type.fields, non_object_type)
            )
        else:
            data_type = _to_parquet_type(data_type)
        fields.append(StructField(field.name, data_type))
    return StructType(fields)


def infer_record_schema(
    captures: DataFrame, records_expr: str, declared: StructType
) -> StructType:
    """Infer the record schema of the variant arrays in `records_expr`. Only the merged schema reaches the driver."""
    objects = captures.selectExpr(f"explode({records_expr}) AS value").filter(
        IS_OBJECT.format("value")
    )
    (schema,) = objects.selectExpr("schema_of_variant_agg(value)").first()
    if not schema.startswith("OBJECT"):
        return StructType()
    declared_scalars = {
        field.name
        for field in declared
        if not isinstance(field.dataType, (StructType, ArrayType))
    }
    return _resolve_mixed_fields(
        StructType(
            [
                field
                for field in _parse_variant_schema(schema)
                if field.name not in declared_scalars
            ]
        ),
        objects,
    )


def _to_parquet_type(data_type: DataType, in_list: bool = False) -> DataType:
    """Map decimals to doubles, and mixed types or types that Parquet cannot store to JSON strings."""
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_parquet_type(data_type.elementType, in_list=True))
    if isinstance(data_type, StructType) and (len(data_type) or not in_list):
        return StructType(
            [
                StructField(field.name, _to_parquet_type(field.dataType, in_list))
                for field in data_type
            ]
        )
    if isinstance(data_type, (StructType, NullType, VariantType)):
        return StringType()
    return DoubleType() if isinstance(data_type, DecimalType) else data_type


def _merge_schemas(declared: DataType, inferred: DataType | None) -> DataType:
    """Add extra `inferred` fields to `declared`. Declared types take precedence, so a bad value cannot change them."""
    if isinstance(declared, ArrayType) and isinstance(inferred, ArrayType):
        return ArrayType(_merge_schemas(declared.elementType, inferred.elementType))
    if not (isinstance(declared, StructType) and isinstance(inferred, StructType)):
        return declared
    inferred_types = {field.name: field.dataType for field in inferred}
    declared_fields = [
        StructField(
            field.name,
            _merge_schemas(field.dataType, inferred_types.pop(field.name, None)),
        )
        for field in declared
    ]
    return StructType(
        declared_fields
        + [StructField(name, data_type) for name, data_type in inferred_types.items()]
    )


def _with_string_leaves(data_type: DataType) -> DataType:
    """Replace leaf types with strings. Casting JSON directly would read `1.5` and `true` as the integer 1."""
    if isinstance(data_type, MixedType):
        return VariantType()
    if isinstance(data_type, ArrayType):
        return ArrayType(_with_string_leaves(data_type.elementType))
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _with_string_leaves(field.dataType))
                for field in data_type
            ]
        )
    return StringType()


def _cast_expr(expr: str, data_type: DataType) -> str:
    return (
        parse_boolean(expr)
        if isinstance(data_type, BooleanType)
        else f"try_cast({expr} AS {sql_type(data_type)})"
    )


def _claim_unique_name(name: str, used_names: set[str]) -> str:
    """Reserve and return `name`, adding a suffix (`_2`, `_3`, ...) on a case-insensitive collision."""
    candidates = (f"{name}_{suffix}" if suffix > 1 else name for suffix in count(1))
    unique_name = next(
        candidate
        for candidate in candidates
        if candidate and candidate.lower() not in used_names
    )
    used_names.add(unique_name.lower())
    return unique_name


def _disambiguate_field_names(data_type: DataType) -> DataType:
    """Rename sibling fields whose names collide. JSON keys are case-sensitive, but Spark field names are not."""
    if isinstance(data_type, ArrayType):
        return ArrayType(_disambiguate_field_names(data_type.elementType))
    if isinstance(data_type, StructType) and not isinstance(data_type, MixedType):
        used_names: set[str] = set()
        return StructType(
            [
                StructField(
                    _claim_unique_name(field.name, used_names),
                    _disambiguate_field_names(field.dataType),
                )
                for field in data_type
            ]
        )
    return data_type


def _columns(
    expr: str, data_type: DataType, path: tuple[str, ...] = ()
) -> Iterator[tuple[str, str]]:
    """Yield the dotted name and SQL of each flattened column of `expr`, typed as `_with_string_leaves(data_type)`."""
    if isinstance(data_type, MixedType):
        non_object_expr = f"try_cast(if({IS_OBJECT.format(expr)}, NULL, {expr}) AS {sql_type(_with_string_leaves(data_type.otherwise))})"
        yield ".".join(path), _cast_expr(non_object_expr, data_type.otherwise)
        object_type = StructType(data_type.fields)
        data_type = _disambiguate_field_names(object_type)
        expr = f"CAST(try_cast({expr} AS {sql_type(_with_string_leaves(object_type))}) AS {sql_type(_with_string_leaves(data_type))})"
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _columns(
                f"{expr}.{quoted(field.name)}", field.dataType, (*path, field.name)
            )
    else:
        yield ".".join(path), _cast_expr(expr, data_type)


def explode_records(captures: DataFrame, records_expr: str) -> DataFrame:
    """Explode the array `records_expr` into `record` and its position `record_no`, and drop `document`."""
    return captures.selectExpr(
        "* EXCEPT (document)", f"posexplode({records_expr}) AS (record_no, record)"
    )


def decode_records(
    captures: DataFrame,
    build_records_expr: Callable[[str], str],
    declared_ddl: str,
    reserved: Collection[str] = (),
) -> DataFrame:
    """Return one row per record and one column per field, flattening objects into `parent.child` columns.

    `build_records_expr` returns the SQL for a capture's record array, given an element type. Fields in `declared_ddl`
    are always present; all others are inferred. A value that fails to cast becomes null without affecting other
    values. An undeclared field that is only sometimes an object keeps its non-object values under its own name.
    A field name that collides with an existing or `reserved` column gets a numeric suffix.
    """
    declared_schema = StructType.fromDDL(declared_ddl)
    source_schema = _merge_schemas(
        declared_schema,
        infer_record_schema(captures, build_records_expr("variant"), declared_schema),
    )
    target_schema = _disambiguate_field_names(source_schema)
    records_expr = f"CAST({build_records_expr(sql_type(_with_string_leaves(source_schema)))} AS array<{sql_type(_with_string_leaves(target_schema))}>)"
    records = explode_records(captures, records_expr)
    used_names = {name.lower() for name in (*records.columns, *reserved)} - {"record"}
    columns = [
        f"{expr} AS {quoted(_claim_unique_name(name, used_names))}"
        for name, expr in _columns("record", target_schema)
    ]
    return records.selectExpr("* EXCEPT (record)", *columns)
