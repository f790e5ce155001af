"""Column helpers for the key-value store's typed JSON images.

An image is a JSON object whose every value is a one-key tag object:
``{"S": text}``, ``{"N": "digits"}``, ``{"BOOL": b}``, ``{"NULL": true}``,
``{"L": [...]}`` or ``{"M": {...}}``.  Everything here is a native Spark
expression, so decoding runs inside whole-stage code generation.  The larger
expressions are written as SQL text and parsed by Spark once, instead of being
assembled from many small column objects.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tag names of the store's typed JSON, in the store's own spelling.
TAGS = ["S", "N", "BOOL", "NULL", "L", "M"]

# Text that reads as a finite decimal number.
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

# One parse gives attribute -> {tag -> raw text}; a nested list or map arrives
# as its JSON text, which Spark's JSON reader produces for a string-typed slot.
IMAGE_SCHEMA = "MAP<STRING, MAP<STRING, STRING>>"

# A JSON string literal, matched possessively so long texts never backtrack.
_STR = r'"(?:[^"\\]|\\.)*+"'
# One token of tagged JSON after the other, from the left: a whole leaf value, the opening of
# a list or map with its tag, a closing bracket with its tag's brace, or a plain string (a map
# key).  Each replacement keeps the captured part, so tags go at every depth in a single pass,
# and an attribute that is itself called "N" or "M" is read as a key, never as a tag.
_TOKENS = "|".join([
    r'\{"N":"([^"]*)"\}',
    r'\{"S":(' + _STR + r')\}',
    r'\{"BOOL":(true|false)\}',
    r'\{"[LM]":([\[{])',
    r'([\]}])\}',
    "(" + _STR + ")",
])


def json_object(text: Column, schema: str) -> Column:
    """``text`` parsed under a map schema; null unless the whole text is one JSON object.

    Spark's JSON reader stops at the end of the first value and ignores what follows.  So the text is also put into
    a list, alone and before another element, and the elements are counted, which reads no values.  Text after the object
    changes one of the counts: a further element the first, a bracket that closes the list early the second.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    followed = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    return F.when(alone & followed, F.from_json(text, schema))


def parse_image(image: Column) -> Column:
    """Parse image text into ``MAP<attribute, MAP<tag, raw>>``; null when not exactly one object."""
    return json_object(image, IMAGE_SCHEMA)


def wellformed_sql(parsed: str) -> str:
    """SQL: the parsed image is an object whose values all carry exactly one known tag."""
    tags = ", ".join(f"'{t}'" for t in TAGS)
    return (
        f"({parsed} IS NOT NULL AND forall(map_values({parsed}), v -> v IS NOT NULL AND size(v) = 1 "
        f"AND try_element_at(map_keys(v), 1) IN ({tags})))"
    )


def untag_json_sql(tagged_json: str) -> str:
    """SQL: remove type tags at every depth from the JSON text of one tagged value."""
    nulls = f"""regexp_replace({tagged_json}, r'\\{{"NULL":true\\}}', 'null')"""
    return f"regexp_replace({nulls}, r'{_TOKENS}', '$1$2$3$4$5$6')"


def untag_value_sql(tagged: str) -> str:
    """SQL: one tagged attribute (``MAP<tag, raw>``) as text: S as is, N digits, BOOL true/false,
    NULL null, L and M as untagged JSON."""
    nested = untag_json_sql(f"""concat('{{"', map_keys({tagged})[0], '":', map_values({tagged})[0], '}}')""")
    return (
        f"CASE WHEN map_contains_key({tagged}, 'S') THEN try_element_at({tagged}, 'S') "
        f"WHEN map_contains_key({tagged}, 'N') THEN try_element_at({tagged}, 'N') "
        f"WHEN map_contains_key({tagged}, 'BOOL') THEN try_element_at({tagged}, 'BOOL') "
        f"WHEN map_contains_key({tagged}, 'L') OR map_contains_key({tagged}, 'M') THEN {nested} END"
    )


def image_is_wellformed(parsed_column: str) -> Column:
    """True when the parsed image column is an object whose values all carry exactly one known tag."""
    return F.expr(wellformed_sql(f"`{parsed_column}`"))


def untag_image(parsed_column: str) -> Column:
    """The parsed image column as ``MAP<STRING, STRING>`` of untagged attribute texts."""
    return F.expr(f"transform_values(`{parsed_column}`, (k, v) -> {untag_value_sql('v')})")


def attr(fields: Column | str, name: str, dtype: str | None = None) -> Column:
    """An attribute of an untagged ``fields`` map (a column or a column name); cast with
    ``try_cast`` when a type is given."""
    if isinstance(fields, str):
        value = f"try_element_at(`{fields}`, '{name}')"
        return F.expr(f"try_cast({value} AS {dtype})" if dtype else value)
    value = F.try_element_at(fields, F.lit(name))
    return value.try_cast(dtype) if dtype else value
