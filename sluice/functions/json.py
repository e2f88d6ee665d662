"""JSON text to semi-structured values.

Lenient parsing turns anything that is not one complete JSON document (empty
text, cut-off documents, duplicate keys, plain prose) into NULL; strict parsing
fails the query on the first such value. Both run JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


#: Put after a text to see where its first document ends.
_MARK = "\u0001end of document\u0001"


def _with_mark(col: Column) -> Column:
    """The text as the first element of a JSON array whose second element is a mark.

    The parser ignores what follows a document. Here a text with anything after its
    first document breaks the array, or leaves it without the mark in second place.
    """
    return F.try_parse_json(F.concat(F.lit("["), col, F.lit(',"\\u0001end of document\\u0001"]')))


def _complete(marked: Column) -> Column:
    second = F.try_variant_get(marked, "$[1]", "string")
    size = F.array_size(F.try_variant_get(marked, "$", "array<variant>"))
    return F.coalesce((size == 2) & (second == F.lit(_MARK)), F.lit(False))


def parse_json_text(col: Column, strict: bool = False) -> Column:
    """A VARIANT from JSON text; NULL text stays NULL."""
    marked = _with_mark(col)
    value = F.when(_complete(marked), F.variant_get(marked, "$[0]", "variant"))
    if not strict:
        return value
    message = F.concat(F.lit("not one complete JSON document: "), F.substring(col, 1, 200))
    return F.when(col.isNotNull() & ~_complete(marked), F.parse_json(F.raise_error(message).cast("string"))).otherwise(value)


def is_valid_json(col: Column) -> Column:
    """True when the text is non-NULL and one complete JSON document."""
    return col.isNotNull() & _complete(_with_mark(col))


def field(variant: Column, path: str, type_name: str) -> Column:
    """A typed field of a VARIANT, NULL when absent or not convertible."""
    return F.try_variant_get(variant, path, type_name)


def array_length(variant: Column, path: str) -> Column:
    """Length of an array field, NULL when absent or not an array."""
    return F.array_size(F.try_variant_get(variant, path, "array<variant>"))


def canonical_json(variant: Column) -> Column:
    """Compact JSON text of a VARIANT; object keys come out sorted."""
    return F.to_json(variant)
