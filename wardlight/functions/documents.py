"""Strict parsing of JSON and XML text.

Spark's parsers stop after the first value and ignore trailing content, so a document with an
error message appended would be accepted as valid. These functions also reject trailing content.

Spark's parsers also reject valid documents that exceed their limits, so a host could hide all its
findings behind one oversized banner. Only rejected documents are sent, in Arrow batches, to a
Python fallback parser, which distinguishes oversized from malformed input and parses it in full.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cache, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    expr,
    from_xml,
    inline,
    lit,
    make_valid_utf8,
    schema_of_variant,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from wardlight.functions import large_json, large_xml
from wardlight.functions.arrays import let
from wardlight.schemas import struct_ddl
from wardlight.session import ship_package

# Spark parses scientific notation as a double, which loses precision for large stakes.
_NUMBER_WITH_EXPONENT = r"\d[eE][+-]?\d++\s*+[,}\]]"

_XML_MISC = r"\s++|(?><\?.*?\?>)|(?><!--.*?-->)"
_XML_DOCTYPE = r"<!DOCTYPE[^>\[]*+(?>\[.*?\]\s*+(?=>))?>"
_XML_ATTRIBUTES = r"""(?:[^>"'/]++|"[^"]*+"|'[^']*+')*+"""
_XML_CONTENT = r"(?:[^<]++|(?><!--.*?-->)|(?><!\[CDATA\[.*?\]\]>)|<(?!/\1[\s>]))*+"
_ONE_ROOT_ELEMENT = (
    rf"(?s)\A\x{{FEFF}}?(?:{_XML_MISC}|{_XML_DOCTYPE})*+"
    rf"<([^\s/>]++){_XML_ATTRIBUTES}(?:/>|>{_XML_CONTENT}</\1\s*+>)"
    rf"(?:{_XML_MISC})*+\z"
)
_XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "malformed_text",
    "ignoreSurroundingSpaces": "false",
}

_data_type = cache(DataType.fromDDL)


class JsonDocuments:
    """A column of parsed JSON documents that can be read with several named schemas.

    ``shapes`` maps each schema name to a SQL type whose leaves are strings and variants.
    """

    def __init__(self, column_name: str, shapes: Mapping[str, str]):
        self._column = column_name
        self._shapes = shapes

    def parse(self, df: DataFrame, text: Column) -> DataFrame:
        """Add the parsed column, null unless ``text`` is exactly one JSON value of any size."""
        allow_repeated_json_keys(df.sparkSession)
        schemas = _data_type(struct_ddl(self._shapes))
        native_result = when(
            ~text.rlike(_NUMBER_WITH_EXPONENT), parse_json_document(text)
        )
        fallback_parser = partial(large_json.outlines, shapes=schemas)
        parsed_df = _parse_with_fallback(
            df,
            text,
            native_result,
            fallback_parser,
            large_json.to_string_leaf_type(schemas),
        )
        is_valid = col("_first").isNotNull() | col("_second").isNotNull()
        document = when(is_valid, struct("_first", "_second"))
        return parsed_df.withColumn(self._column, document).drop("_first", "_second")

    def read(self, schema_name: str) -> Column:
        """Cast the document to the named schema. Only values of the wrong type become null."""
        sql_type = self._shapes[schema_name]
        fallback_sql = large_json.build_cast_sql(
            f"{self._column}._second.{schema_name}", _data_type(sql_type)
        )
        return coalesce(
            col(self._column)["_first"].try_cast(sql_type), expr(fallback_sql)
        )


def allow_repeated_json_keys(spark: SparkSession) -> None:
    """Keep the last value of a duplicate JSON key; by default Spark rejects the document."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_json_document(text: Column) -> Column:
    """Parse ``text`` as a variant; null unless it is exactly one JSON value within Spark's limits.

    The text is wrapped in an array, followed by its own hash as a sentinel. The sentinel is the
    second element only if the text contains exactly one complete value.
    """
    sentinel = xxhash64(text)
    wrapped_json = concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    return let(
        try_parse_json(wrapped_json),
        lambda pair: when(
            try_variant_get(pair, "$[1]", "bigint") == sentinel,
            try_variant_get(pair, "$[0]", "variant"),
        ),
    )


def json_string(value: Column) -> Column:
    """Return the string value of a variant, or null if it is not a JSON string."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def with_xml_document(
    df: DataFrame, column_name: str, text: Column, schema: str
) -> DataFrame:
    """Add the root element's children as a struct column, null unless ``text`` is well-formed.

    In ``schema``, every element is an array of structs and every attribute is a string.
    """
    schema = f"{schema}, malformed_text string"
    parsed = from_xml(text, schema, _XML_OPTIONS)
    valid_root = let(parsed, lambda root: when(root["malformed_text"].isNull(), root))
    native_result = when(text.rlike(_ONE_ROOT_ELEMENT), valid_root)
    fallback_parser = partial(large_xml.read_elements, schema=_data_type(schema))
    parsed_df = _parse_with_fallback(
        df, text, native_result, fallback_parser, _data_type(schema)
    )
    return parsed_df.withColumn(column_name, coalesce("_first", "_second")).drop(
        "_first", "_second"
    )


def _parse_with_fallback(
    df: DataFrame,
    text: Column,
    native_result: Column,
    fallback_parser: Callable[[str], object],
    fallback_type: DataType,
) -> DataFrame:
    """Add the native result as ``_first`` and, where it is null, the fallback as ``_second``."""
    arrow_type = to_arrow_type(fallback_type)

    @arrow_udf(fallback_type)
    def parse_rejected(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fallback_parser(text) if text else None for text in texts.to_pylist()],
            arrow_type,
        )

    def with_rejected_text(parsed: Column) -> Column:
        rejected_text = when(parsed.isNull(), make_valid_utf8(text))
        return struct(parsed.alias("_first"), rejected_text.alias("_refused"))

    ship_package(df.sparkSession)
    native_df = df.select(
        "*", inline(transform(array(native_result), with_rejected_text))
    )
    return native_df.withColumn("_second", parse_rejected("_refused")).drop("_refused")
