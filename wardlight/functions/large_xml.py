"""Fallback XML parser for documents that Spark's parser rejects.

Spark limits attribute length, attribute count and nesting depth. Here a Python worker streams
through the document without those limits and keeps only the elements declared in the schema.
"""

from __future__ import annotations

from xml.parsers import expat

from pyspark.sql.types import ArrayType, StructType

ATTRIBUTE_PREFIX = "_"
_SKIPPED_ELEMENT_SCHEMA = StructType()


def read_elements(text: str, schema: StructType) -> dict | None:
    """Parse the root element using ``schema``, or return None if ``text`` is malformed.

    Each schema field is either a string attribute or an array of child elements.
    """
    document: dict = {}
    stack: list[tuple[dict, StructType]] = []

    def handle_start_element(name: str, attributes: dict[str, str]) -> None:
        element, element_schema = document, schema
        if stack:
            parent, parent_schema = stack[-1]
            element = {}
            element_schema = _SKIPPED_ELEMENT_SCHEMA
            if name in parent_schema.names and isinstance(
                parent_schema[name].dataType, ArrayType
            ):
                element_schema = parent_schema[name].dataType.elementType
                parent.setdefault(name, []).append(element)
        for key, value in attributes.items():
            if ATTRIBUTE_PREFIX + key in element_schema.names:
                element[ATTRIBUTE_PREFIX + key] = value
        stack.append((element, element_schema))

    parser = expat.ParserCreate()
    parser.StartElementHandler = handle_start_element
    parser.EndElementHandler = lambda name: stack.pop()
    try:
        parser.Parse(text, True)
    except expat.ExpatError:
        return None
    return document
