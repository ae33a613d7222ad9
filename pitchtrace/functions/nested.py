"""Flatten nested records into columns named by field path. Arrays are not flattened."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import DataType, StructType

SEPARATOR = "_"

# Column metadata key for the path of the undeclared field that the column was derived from.
FIELD_PATH = "field_path"

_FLAT_RECORDS = pa.list_(
    pa.map_(pa.string(), pa.struct({"json_type": "str", "text": "str"}))
)
_FIELD_COUNTS_TYPE = pa.list_(
    pa.struct(
        {
            "in_list": "bool",
            "column_name": "str",
            "json_type": "str",
            "records": "int64",
        }
    )
)


def iter_leaf_fields(schema: StructType) -> Iterator[tuple[tuple[str, ...], DataType]]:
    """Yield the path and data type of each non-struct field, in schema order."""
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from (
                ((field.name, *path), dtype)
                for path, dtype in iter_leaf_fields(field.dataType)
            )
        else:
            yield (field.name,), field.dataType


def flatten_struct(record: Column, schema: StructType) -> list[Column]:
    """Return one column per leaf field of a struct."""
    return [
        reduce(lambda parent, field: parent[field], path, record).alias(
            SEPARATOR.join(path)
        )
        for path, _ in iter_leaf_fields(schema)
    ]


def extract_undeclared_fields(
    document: Column, schema: StructType, array_field: str
) -> Column:
    """Extract the non-null fields of a JSON string that are not declared in ``schema``.

    The input must be null or conform to ``schema``. Returns an array of maps from flattened name to
    ``struct<json_type, text>``: one for the document, followed by one per element of
    ``array_field``. Numbers keep their original string representation.
    """
    entry_schema = schema[array_field].dataType.elementType

    def extract_fields(text: str) -> list[dict]:
        record = _parse_json_object(text) or {}
        entries = (
            _find_undeclared_fields(entry or {}, entry_schema)
            for entry in record.get(array_field) or ()
        )
        return [_find_undeclared_fields(record, schema), *entries]

    def extract_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text and extract_fields(text) for text in texts.to_pylist()], _FLAT_RECORDS
        )

    return F.arrow_udf(extract_batch, from_arrow_type(_FLAT_RECORDS))(document)


def with_field_columns(df: DataFrame, map_col: str) -> DataFrame:
    """Replace a map from ``extract_undeclared_fields`` with one column per distinct key.

    All-numeric fields become doubles, all-boolean fields become booleans, fields with any array
    value become variants, and the rest stay strings. Spark column names are case-insensitive, so
    separators are appended to a name until it is unique ignoring case.
    """
    field_types_df = (
        df.select(F.explode(map_col))
        .groupBy("key")
        .agg(F.collect_set("value.json_type"))
    )
    declared_columns = df.drop(map_col).columns
    used_names = {"", *map(str.lower, declared_columns)}
    new_columns = []
    for path, json_types in sorted(field_types_df.collect()):
        name, value = path, F.col(map_col)[path]
        while name.lower() in used_names:
            name += SEPARATOR
        used_names.add(name.lower())
        new_columns.append(
            _cast_json_value(value, set(json_types)).alias(
                name, metadata={FIELD_PATH: path}
            )
        )
    return df.select(*declared_columns, *new_columns)


def count_json_fields(document: Column, array_field: str) -> Column:
    """Count the records per flattened field and type in a JSON string with an unknown schema.

    Returns ``array<struct<in_list, column_name, json_type, records>>``, which is empty unless the
    input is a single JSON object. Each object in the top-level ``array_field`` counts as one
    record, and so does the rest of the document.
    """

    def count_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_count_fields(text, array_field) for text in texts.to_pylist()],
            _FIELD_COUNTS_TYPE,
        )

    return F.arrow_udf(count_batch, from_arrow_type(_FIELD_COUNTS_TYPE))(document)


class _RawNumber(str):
    """A JSON number in its original string representation."""


def _cast_json_value(value: Column, json_types: set[str]) -> Column:
    text = value["text"]
    if "list" in json_types:
        is_list = value["json_type"] == "list"
        return F.when(is_list, F.try_parse_json(text)).otherwise(text.cast("variant"))
    if json_types == {"number"}:
        return text.cast("double")
    return text.cast("boolean") if json_types == {"boolean"} else text


def _parse_json_object(text: str) -> dict | None:
    try:
        # int() rejects NaN and Infinity, which json.loads accepts although they are not valid JSON.
        document = json.loads(
            text, parse_int=_RawNumber, parse_float=_RawNumber, parse_constant=int
        )
    except (ValueError, RecursionError):
        return None
    return document if isinstance(document, dict) else None


def _json_type(value: object) -> str:
    type_names = {
        str: "string",
        _RawNumber: "number",
        bool: "boolean",
        list: "list",
        type(None): "null",
    }
    return type_names[type(value)]


def _serialize_json(value: object) -> str:
    """Serialize a parsed value back to JSON."""
    if isinstance(value, list):
        return f"[{','.join(map(_serialize_json, value))}]"
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{json.dumps(key)}:{_serialize_json(v)}" for key, v in value.items()
            )
            + "}"
        )
    return str(value) if isinstance(value, _RawNumber) else json.dumps(value)


def _sanitize_surrogates(text: str) -> str:
    """Replace unpaired surrogates, which JSON allows but UTF-8 cannot encode."""
    return text.encode(errors="replace").decode()


def _iter_leaf_values(record: dict) -> Iterator[tuple[tuple[str, ...], object]]:
    stack = [((), record)]
    while stack:
        path, fields = stack.pop()
        for key, value in fields.items():
            if isinstance(value, dict):
                stack.append(((*path, _sanitize_surrogates(key)), value))
            else:
                yield (*path, _sanitize_surrogates(key)), value


def _find_undeclared_fields(
    record: dict, schema: StructType
) -> dict[str, tuple[str, str]]:
    declared_paths = {path for path, _ in iter_leaf_fields(schema)}
    return {
        SEPARATOR.join(path): (
            _json_type(v),
            _sanitize_surrogates(v) if isinstance(v, str) else _serialize_json(v),
        )
        for path, v in _iter_leaf_values(record)
        if v is not None and path not in declared_paths
    }


def _count_fields(text: str, array_field: str) -> list[tuple[bool, str, str, int]]:
    if (document := _parse_json_object(text)) is None:
        return []
    entries = document.pop(array_field, None)
    counts = Counter((False, *column) for column in _infer_column_types(document))
    for record in entries if isinstance(entries, list) else ():
        if isinstance(record, dict):
            counts.update((True, *column) for column in _infer_column_types(record))
    return [(*column, record_count) for column, record_count in counts.items()]


def _infer_column_types(record: dict) -> set[tuple[str, str]]:
    return {
        (SEPARATOR.join(path), _json_type(value))
        for path, value in _iter_leaf_values(record)
    }
