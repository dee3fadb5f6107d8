"""Validate raw lines, parsed rows and summaries against a schema document.

A violation is named ``<field>:missing``, ``<field>:type`` or ``<field>:value``; a field has at most one. A raw
line can also be ``malformed`` or have an ``extra_key``. The value constraints are the schema's numeric bounds, its
length bounds and the ``date-time`` format.
"""

from __future__ import annotations

import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    isnan,
    isnotnull,
    isnull,
    length,
    lit,
    map_keys,
    schema_of_variant,
    size,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.types import (
    DataType,
    FractionalType,
    NullType,
    StructField,
    StructType,
)

from reviewsieve.functions.columns import all_of, with_columns_evaluated_once
from reviewsieve.functions.json_values import (
    cast_to_declared_type,
    has_json_type,
    plain_values,
    parse_rfc3339_timestamp,
    with_json_fields,
)
from reviewsieve.sources.schema import Field, RecordSchema

MALFORMED, EXTRA_KEY = "malformed", "extra_key"

_NUMBER_BOUNDS = {
    "minimum": operator.ge,
    "exclusiveMinimum": operator.gt,
    "maximum": operator.le,
    "exclusiveMaximum": operator.lt,
}
_LENGTH_BOUNDS = {"minLength": operator.ge, "maxLength": operator.le}


def validate_lines(
    lines: DataFrame, schema: RecordSchema, line: str = "line"
) -> DataFrame:
    """Add ``violations``, in schema order, and the typed ``record`` to raw lines.

    The record is null unless the line is valid. Valid lines in plain JSON form take a fast path, and only the rest
    are parsed as variants. Also supports streaming DataFrames.
    """
    fields = {f"_value{index}": field for index, field in enumerate(schema.fields)}
    required = {name: field for name, field in fields.items() if field.required}
    preparsed = _with_fast_path_values(lines, line, required)
    is_fast_path = isnotnull("_plain")
    variants = {
        name: try_element_at("json_fields", lit(field.name))
        for name, field in fields.items()
    }
    variant_types = {name: col(f"{name}_type") for name in fields}
    extra_keys = F.filter(
        map_keys("json_fields"),
        lambda key: ~key.isin([field.name for field in schema.fields]),
    )

    # Variant casts are slow, so each step is a separate projection that later steps reference. The lambda also makes
    # Spark compile the casts separately from the scan; fused, they generate a method too large for the JVM to optimise.
    typed = (
        with_json_fields(
            preparsed.withColumn("_other_line", when(~is_fast_path, col(line))),
            "_other_line",
        )
        .withColumns(
            {f"{name}_type": schema_of_variant(variants[name]) for name in fields}
        )
        .withColumns(
            {"_undeclared": extra_keys}
            | {
                name: cast_to_declared_type(
                    variants[name], variant_types[name], field.json_type
                )
                for name, field in fields.items()
            }
        )
        .withColumns(
            {
                name: parse_rfc3339_timestamp(col(name))
                for name, field in fields.items()
                if field.is_instant
            }
        )
    )
    checks = [
        _line_violation(field, variant_types[name], col(name))
        for name, field in fields.items()
    ]
    checks.append(when(lit(schema.closed) & (size("_undeclared") > 0), EXTRA_KEY))
    violations = (
        when(is_fast_path, array())
        .when(isnull("_undeclared"), array(lit(MALFORMED)))
        .otherwise(array_compact(array(*checks)))
    )
    record = struct(
        *(
            coalesce(col("_plain")[name], name).alias(field.name)
            for name, field in required.items()
        )
    )
    return with_columns_evaluated_once(typed, violations=violations).select(
        *lines.columns, "violations", when(is_valid(), record).alias("record")
    )


def validate_rows(rows: DataFrame, schema: RecordSchema) -> DataFrame:
    """Add ``violations`` to already typed rows. A nested field is reported under its own name."""
    checks = [
        violation
        for field in schema.required
        for violation in _row_violations(field, col(field.name))
    ]
    return rows.withColumn("violations", array_compact(array(*checks)))


def conform_to_schema(rows: DataFrame, schema: RecordSchema) -> DataFrame:
    """Round fractional values in fields declared as integers, half away from zero, then apply ``validate_rows``."""
    types = {field.name: field.dataType for field in rows.schema}
    rounded = {
        field.name: _round_integer_fields(field, col(field.name), types[field.name])
        for field in schema.required
    }
    return validate_rows(rows.withColumns(rounded), schema)


def is_valid() -> Column:
    return size("violations") == 0


def is_malformed() -> Column:
    return array_contains("violations", MALFORMED)


def _with_fast_path_values(
    lines: DataFrame, line: str, required: dict[str, Field]
) -> DataFrame:
    """Add ``_plain``: the values of a valid line in plain JSON form with only the required keys, otherwise null."""
    if not required or any(
        field.json_type not in ("integer", "number", "string")
        for field in required.values()
    ):
        return lines.withColumn(
            "_plain",
            lit(None).cast(StructType([StructField(n, NullType()) for n in required])),
        )
    parsed = plain_values(
        line, RecordSchema(tuple(required.values())).struct, list(required)
    )
    values = [(field, col("_plain")[name]) for name, field in required.items()]
    valid = all_of(
        value.isNotNull() & _within_bounds(field, value) for field, value in values
    )
    return lines.withColumn("_plain", parsed).withColumn(
        "_plain", when(valid, col("_plain"))
    )


def _line_violation(field: Field, variant_type: Column, typed_value: Column) -> Column:
    is_missing = variant_type.isNull() | has_json_type(variant_type, "null")
    has_wrong_type = (
        ~has_json_type(variant_type, "string")
        if field.is_instant
        else typed_value.isNull()
    )
    return (
        when(is_missing, f"{field.name}:missing" if field.required else None)
        .when(has_wrong_type, f"{field.name}:type")
        .when(
            typed_value.isNull() | ~_within_bounds(field, typed_value),
            f"{field.name}:value",
        )
    )


def _row_violations(field: Field, value: Column) -> list[Column]:
    if field.members:
        return [
            violation
            for member in field.members.required
            for violation in _row_violations(member, value[member.name])
        ]
    return [
        when(value.isNull(), f"{field.name}:missing").when(
            ~_within_bounds(field, value), f"{field.name}:value"
        )
    ]


def _within_bounds(field: Field, value: Column) -> Column:
    rules, checks = field.declaration, [lit(True)]
    if field.json_type in ("integer", "number"):
        checks += [
            compare(value, rules[name])
            for name, compare in _NUMBER_BOUNDS.items()
            if name in rules
        ]
    if field.json_type == "number":
        checks.append(~isnan(value))
    if field.json_type == "string" and not field.is_instant:
        checks += [
            compare(length(value), rules[name])
            for name, compare in _LENGTH_BOUNDS.items()
            if name in rules
        ]
    return all_of(checks)


def _round_integer_fields(field: Field, value: Column, actual_type: DataType) -> Column:
    if field.members:
        for member in field.members.required:
            value = value.withField(
                member.name,
                _round_integer_fields(
                    member, value[member.name], actual_type[member.name].dataType
                ),
            )
        return value
    if field.json_type == "integer" and isinstance(actual_type, FractionalType):
        return F.round(value).try_cast("long")
    return value
