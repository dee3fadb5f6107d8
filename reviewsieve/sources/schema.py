"""Load the JSON Schema documents that define a feed's columns, types and validation rules."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, replace
from importlib import resources
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from reviewsieve.sources import storage

_SPARK_TYPES = {"integer": LongType(), "number": DoubleType(), "string": StringType()}


class UnsupportedSchemaError(ValueError):
    """Raised when a schema document declares something that feeds do not support."""


@dataclass(frozen=True)
class Field:
    name: str
    declaration: Mapping[str, Any]
    required: bool = True

    @property
    def json_type(self) -> str:
        return "string" if self.is_instant else str(self.declaration.get("type"))

    @property
    def is_instant(self) -> bool:
        return self.declaration.get("format") == "date-time"

    @property
    def members(self) -> RecordSchema | None:
        """The nested schema of an object field, or None for any other type."""
        return (
            RecordSchema.from_document(self.declaration)
            if self.json_type == "object"
            else None
        )

    @property
    def spark_type(self) -> DataType:
        if self.json_type not in _SPARK_TYPES:
            raise UnsupportedSchemaError(
                f"field {self.name!r} has the unsupported type {self.json_type!r}"
            )
        return TimestampType() if self.is_instant else _SPARK_TYPES[self.json_type]


@dataclass(frozen=True)
class RecordSchema:
    """The declared fields of a record, required ones first. A ``closed`` schema disallows additional properties."""

    fields: tuple[Field, ...]
    closed: bool = False

    @classmethod
    def from_document(cls, document: Mapping[str, Any]) -> RecordSchema:
        properties = document.get("properties", {})
        required = document.get("required", [])
        for name in required:
            if name not in properties:
                raise UnsupportedSchemaError(
                    f"field {name!r} is required but not declared"
                )
            if "." in name or "`" in name:
                raise UnsupportedSchemaError(
                    f"field {name!r} has a name that cannot be a column name"
                )
        field_names = dict.fromkeys([*required, *properties])
        fields = tuple(
            Field(name, properties[name], name in required) for name in field_names
        )
        return cls(fields, closed=document.get("additionalProperties") is False)

    @classmethod
    def bundled(cls, name: str) -> RecordSchema:
        """Load a schema from the package's ``schemas`` folder, such as ``review`` or ``restaurant_summary``."""
        schema_file = resources.files("reviewsieve").joinpath("schemas", f"{name}.json")
        return cls.from_document(json.loads(schema_file.read_text(encoding="utf-8")))

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> RecordSchema:
        """Load a schema from a path, or a bundled schema if ``location`` has the form ``bundled:<name>``."""
        if location.startswith("bundled:"):
            return cls.bundled(location.removeprefix("bundled:"))
        return cls.from_document(json.loads(storage.read_text_file(spark, location)))

    @property
    def required(self) -> list[Field]:
        return [field for field in self.fields if field.required]

    @property
    def columns(self) -> list[str]:
        """The feed's column names. Optional fields are validated when present but are not stored."""
        return [field.name for field in self.required]

    @property
    def struct(self) -> StructType:
        """The feed's Spark schema. All columns are nullable because the producer may omit any of them."""
        return StructType(
            [StructField(field.name, field.spark_type) for field in self.required]
        )

    def renamed(self, name_mapping: Mapping[str, str]) -> RecordSchema:
        """Return a copy with the same validation rules and the fields renamed according to ``name_mapping``."""
        return replace(
            self,
            fields=tuple(
                replace(f, name=name_mapping.get(f.name, f.name)) for f in self.fields
            ),
        )
