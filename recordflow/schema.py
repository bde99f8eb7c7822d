"""Declared schemas and helpers for naming columns safely.

A schema may be given as a ``StructType``, a DDL string or an Avro record schema in JSON. Spark
has no Avro data source here, so Avro JSON is mapped to a ``StructType`` on the driver; only the
schema text crosses, never data.
"""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Avro primitive type names and the Spark types they map to.
_AVRO_PRIMITIVES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "long": T.LongType(),
    "float": T.FloatType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "bytes": T.BinaryType(),
}


def quote(name: str) -> str:
    """Backtick-quote a column name so dots, spaces and backticks are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """A column reference by exact name, with no nesting read into dots."""
    return F.col(quote(name))


def _avro_field_type(avro_type) -> tuple[T.DataType, bool]:
    if isinstance(avro_type, str):
        if avro_type not in _AVRO_PRIMITIVES:
            raise ValueError(f"unsupported Avro type {avro_type!r}")
        return _AVRO_PRIMITIVES[avro_type], False
    if isinstance(avro_type, list):
        branches = [b for b in avro_type if b != "null"]
        if len(branches) != 1:
            raise ValueError(f"only unions of null and one type are supported: {avro_type!r}")
        inner, _ = _avro_field_type(branches[0])
        return inner, "null" in avro_type
    if isinstance(avro_type, dict):
        kind = avro_type.get("type")
        if kind == "record":
            return avro_to_struct(avro_type), False
        if kind == "array":
            item, item_nullable = _avro_field_type(avro_type["items"])
            return T.ArrayType(item, item_nullable), False
        if kind == "map":
            value, value_nullable = _avro_field_type(avro_type["values"])
            return T.MapType(T.StringType(), value, value_nullable), False
        return _avro_field_type(kind)
    raise ValueError(f"unsupported Avro type {avro_type!r}")


def avro_to_struct(avro) -> T.StructType:
    """Map an Avro record schema (JSON text or parsed) to a ``StructType``.

    A field is nullable exactly when its Avro type is a union with ``null``.
    """
    record = json.loads(avro) if isinstance(avro, str) else avro
    if record.get("type") != "record":
        raise ValueError("an Avro schema for a table must be a record")
    fields = []
    for field in record["fields"]:
        data_type, nullable = _avro_field_type(field["type"])
        fields.append(T.StructField(field["name"], data_type, nullable))
    return T.StructType(fields)


def as_struct(schema) -> T.StructType:
    """Accept a ``StructType``, a DDL string or Avro record JSON and return a ``StructType``."""
    if isinstance(schema, T.StructType):
        return schema
    if isinstance(schema, dict):
        return avro_to_struct(schema)
    text = schema.strip()
    if text.startswith("{"):
        return avro_to_struct(text)
    parsed = T._parse_datatype_string(text)
    if not isinstance(parsed, T.StructType):
        raise ValueError("a table schema must be a struct")
    return parsed


# The raw character record as the roster's CSV-to-Parquet conversion leaves it, declared the way
# the roster's readers expect it: four strings, of which only Combiner may be null, and two
# 32-bit integers.
RAW_ROSTER_AVRO = json.dumps(
    {
        "type": "record",
        "name": "RawCharacter",
        "fields": [
            {"name": "Name", "type": "string"},
            {"name": "AlternateForm", "type": "string"},
            {"name": "Combiner", "type": ["null", "string"]},
            {"name": "allegiance", "type": "string"},
            {"name": "FirstApperanceSeason", "type": "int"},
            {"name": "FirstApperanceEpisode", "type": "int"},
        ],
    }
)

RAW_ROSTER_COLUMNS = [
    "Name",
    "AlternateForm",
    "Combiner",
    "allegiance",
    "FirstApperanceSeason",
    "FirstApperanceEpisode",
]

# The typed character record: raw column, typed name, and whether a value is required.
CHARACTER_FIELDS = [
    ("Name", "name", True),
    ("AlternateForm", "alternateForm", True),
    ("Combiner", "combiner", False),
    ("allegiance", "allegiance", True),
    ("FirstApperanceSeason", "firstApperanceSeason", True),
    ("FirstApperanceEpisode", "firstApperanceEpisode", True),
]

CHARACTER_COLUMNS = [typed for _, typed, _ in CHARACTER_FIELDS]

CHARACTER_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType(), False),
        T.StructField("alternateForm", T.StringType(), False),
        T.StructField("combiner", T.StringType(), False),
        T.StructField("allegiance", T.StringType(), False),
        T.StructField("firstApperanceSeason", T.IntegerType(), False),
        T.StructField("firstApperanceEpisode", T.IntegerType(), False),
    ]
)

CHANGE_COLUMNS = [
    "change_id",
    "Name",
    "op",
    "changed_at",
    "ingested_at",
    "AlternateForm",
    "Combiner",
    "allegiance",
    "FirstApperanceSeason",
    "FirstApperanceEpisode",
]

CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("Name", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("AlternateForm", T.StringType()),
        T.StructField("Combiner", T.StringType()),
        T.StructField("allegiance", T.StringType()),
        T.StructField("FirstApperanceSeason", T.LongType()),
        T.StructField("FirstApperanceEpisode", T.LongType()),
    ]
)

RAW_ROSTER_SCHEMA = T.StructType(
    [
        T.StructField("Name", T.StringType()),
        T.StructField("AlternateForm", T.StringType()),
        T.StructField("Combiner", T.StringType()),
        T.StructField("allegiance", T.StringType()),
        T.StructField("FirstApperanceSeason", T.LongType()),
        T.StructField("FirstApperanceEpisode", T.LongType()),
    ]
)

# The header line of a roster export file.
ROSTER_CSV_HEADER = "Name,AlternateForm,Combiner,allegiance,FirstApperanceSeason,FirstApperanceEpisode"
