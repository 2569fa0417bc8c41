"""Fallback JSON parser for documents that Spark's variant parser rejects.

Spark limits string, key and number length, nesting depth and total size. Here a Python worker
parses the document without those limits and projects it onto the target schema, encoding each leaf
as a tagged string. Spark then converts each leaf with its own parser and casts, so the native and
fallback paths produce the same values.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

# The first character of an encoded leaf tags its payload as plain text or JSON.
_PLAIN, _JSON = "p", "j"
_NEXT_BRACKET_PATTERN = re.compile(
    r'(?:[^"\[\]{}]++|"(?:[^"\\]++|\\.)*+")*+([\[\]{}]|\Z)', re.DOTALL
)


class _RawJsonSpan(NamedTuple):
    """A number, array or object whose source text is ``document[start:end]``."""

    document: str
    start: int = 0
    end: int | None = None
    members: list | dict | None = None


def to_string_leaf_type(schema: DataType) -> DataType:
    """Return ``schema`` with every leaf type (string or variant) replaced by string."""
    if isinstance(schema, StructType):
        return StructType(
            [StructField(f.name, to_string_leaf_type(f.dataType)) for f in schema]
        )
    if isinstance(schema, ArrayType):
        return ArrayType(to_string_leaf_type(schema.elementType))
    if isinstance(schema, MapType):
        return MapType(StringType(), to_string_leaf_type(schema.valueType))
    return StringType()


def outlines(text: str, shapes: StructType) -> dict | None:
    """Project a document onto each schema in ``shapes``; None unless it is one JSON value."""
    try:
        root = _parse(text)
    except ValueError:
        return None
    return {field.name: _project_to_schema(root, field.dataType) for field in shapes}


def build_cast_sql(source_sql: str, schema: DataType, depth: int = 0) -> str:
    """Build a SQL expression that casts the encoded projection in ``source_sql`` to ``schema``."""
    item = f"item{depth}"
    if isinstance(schema, StructType):
        values = {
            f.name: build_cast_sql(f"{source_sql}.`{f.name}`", f.dataType, depth)
            for f in schema
        }
        fields = [f"'{name}', {value}" for name, value in values.items()]
        return f"IF({source_sql} IS NULL, NULL, named_struct({', '.join(fields)}))"
    if isinstance(schema, ArrayType):
        return f"transform({source_sql}, {item} -> {build_cast_sql(item, schema.elementType, depth + 1)})"
    if isinstance(schema, MapType):
        value = build_cast_sql(item, schema.valueType, depth + 1)
        return f"transform_values({source_sql}, (key{depth}, {item}) -> {value})"
    payload = f"substr({source_sql}, 2)"
    sql_type = schema.simpleString()
    # A leaf that itself exceeds the parser's limits stays raw text or becomes a non-string variant.
    fallback = "double('NaN')" if isinstance(schema, VariantType) else payload
    parsed = f"coalesce(try_cast(try_parse_json({payload}) AS {sql_type}), CAST({fallback} AS {sql_type}))"
    cases = f"WHEN '{_PLAIN}' THEN CAST({payload} AS {sql_type}) WHEN '{_JSON}' THEN {parsed}"
    return f"CASE left({source_sql}, 1) {cases} END"


def _parse(text: str) -> object:
    """Parse JSON iteratively, innermost containers first, to support any nesting depth.

    Each parsed container is replaced by a ``NaN`` placeholder in its parent's text. ``NaN`` is not
    valid JSON, but it triggers the decoder's ``parse_constant`` hook, which returns the container.
    """
    stack: list[tuple[int, list[str], list]] = [(0, [], [])]
    position = 0
    while match := _NEXT_BRACKET_PATTERN.match(text, position):
        start, parts, children = stack[-1]
        bracket, position = match[1], match.end()
        if bracket in ("[", "{"):
            parts += [match[0][:-1], " NaN "]
            stack.append((position - 1, [bracket], []))
            continue
        stack.pop()
        if bool(bracket) != bool(stack):
            break
        value = _decode("".join([*parts, match[0]]), iter(children))
        if not bracket:
            return value
        stack[-1][2].append(_RawJsonSpan(text, start, position, value))
    raise ValueError("Brackets or quotes do not match")


def _decode(flat_text: str, containers: Iterator[_RawJsonSpan]) -> object:
    def resolve_placeholder(constant: str) -> _RawJsonSpan:
        if (container := next(containers, None)) is None:
            raise ValueError(f"{constant} is not JSON")
        return container

    hooks = {
        "parse_int": _RawJsonSpan,
        "parse_float": _RawJsonSpan,
        "parse_constant": resolve_placeholder,
    }
    return json.loads(flat_text, **hooks)


def _project_to_schema(value: object, schema: DataType) -> object:
    """Project ``value`` onto ``schema``; type mismatches give null, like a variant ``try_cast``."""
    members = value.members if isinstance(value, _RawJsonSpan) else None
    if isinstance(schema, (StringType, VariantType)):
        return _encode_leaf(value, as_text=isinstance(schema, StringType))
    if isinstance(schema, ArrayType) and isinstance(members, list):
        return [_project_to_schema(item, schema.elementType) for item in members]
    if isinstance(schema, MapType) and isinstance(members, dict):
        return {
            _replace_lone_surrogates(key): _project_to_schema(item, schema.valueType)
            for key, item in members.items()
        }
    if isinstance(schema, StructType) and isinstance(members, dict):
        return {
            f.name: _project_to_schema(members[f.name], f.dataType)
            for f in schema
            if f.name in members
        }
    return None


def _encode_leaf(value: object, as_text: bool) -> str | None:
    if isinstance(value, str):
        return _PLAIN + _replace_lone_surrogates(value)
    if not isinstance(value, _RawJsonSpan):
        return None if as_text and value is None else _JSON + json.dumps(value)
    raw_text = value.document[value.start : value.end]
    # Spark would parse scientific notation as a double and lose precision.
    has_exponent = value.members is None and "e" in raw_text.lower()
    return (_PLAIN if as_text and has_exponent else _JSON) + raw_text


def _replace_lone_surrogates(text: str) -> str:
    """Replace unpaired surrogates with a question mark, matching the JVM."""
    return text.encode(errors="replace").decode()
