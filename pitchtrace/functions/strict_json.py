"""JSON parsing with strict schema validation.

``from_json`` accepts two kinds of malformed input: it ignores trailing content after the first
value, and it coerces any value to a string where the schema expects one. To detect trailing
content, the input is wrapped in an array between two sentinels, which end up in the expected
positions only if it is exactly one value. The sentinel is a hash of the input, so the input cannot
spoof it. To detect coercion, string fields are parsed as variants and their types are checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

_SENTINEL_FIELD = "envelope_seal"
_OPTIONS = {
    "columnNameOfCorruptRecord": "damaged",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def with_parsed_record(df: DataFrame, json_col: str, schema: StructType) -> DataFrame:
    """Parse ``json_col`` into a ``record`` column, null unless it is one object matching ``schema``.

    Missing fields are null and unknown fields are ignored.
    """
    items_type = ArrayType(
        _strings_as_variants(schema).add(_SENTINEL_FIELD, StringType())
    )
    envelope_schema = f"items {items_type.simpleString()}, damaged string"
    hash_expr = f"string(xxhash64(`{json_col}`))"
    sentinel = F.concat(
        F.lit(f'{{"{_SENTINEL_FIELD}":"'), F.expr(hash_expr), F.lit('"}')
    )
    wrapped = F.concat(
        F.lit('{"items":['),
        sentinel,
        F.lit(","),
        json_col,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )

    item_expr = "get(parsed.items, 1)"
    structure_checks = [
        "parsed.damaged IS NULL",
        "size(parsed.items) = 3",
        f"{item_expr} IS NOT NULL",
    ]
    sentinel_checks = [
        f"get(parsed.items, {index}).{_SENTINEL_FIELD} = {hash_expr}"
        for index in (0, 2)
    ]
    is_valid = " AND ".join(
        [*structure_checks, *sentinel_checks, *_string_checks(item_expr, schema)]
    )
    fields = ", ".join(f"{item_expr}.`{name}`" for name in schema.names)
    record_expr = (
        f"IF({is_valid}, CAST(struct({fields}) AS {schema.simpleString()}), NULL)"
    )
    # Use a generator (explode) so the JSON is parsed only once. With a plain column, the optimizer
    # would inline the parsing expression into every filter on the record.
    return (
        df.withColumn("envelope", F.from_json(wrapped, envelope_schema, _OPTIONS))
        .withColumn(
            "record",
            F.expr(f"explode(transform(array(envelope), parsed -> {record_expr}))"),
        )
        .drop("envelope")
    )


def _strings_as_variants(dtype: DataType) -> DataType:
    if isinstance(dtype, StructType):
        return StructType(
            [StructField(f.name, _strings_as_variants(f.dataType)) for f in dtype]
        )
    if isinstance(dtype, ArrayType):
        return ArrayType(_strings_as_variants(dtype.elementType))
    return VariantType() if isinstance(dtype, StringType) else dtype


def _string_checks(expr: str, dtype: DataType) -> list[str]:
    """Build SQL predicates checking that every string field in ``expr`` is a JSON string or null."""
    if _strings_as_variants(dtype) == dtype:
        return []
    if isinstance(dtype, StructType):
        return [
            check
            for f in dtype
            for check in _string_checks(f"{expr}.`{f.name}`", f.dataType)
        ]
    if isinstance(dtype, ArrayType):
        element_predicate = " AND ".join(_string_checks("element", dtype.elementType))
        predicate = f"forall({expr}, element -> {element_predicate})"
    else:
        predicate = f"schema_of_variant({expr}) IN ('STRING', 'VOID')"
    return [f"({expr} IS NULL OR {predicate})"]
