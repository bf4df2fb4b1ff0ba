"""JSON payload handling as column expressions (all JVM-side).

Spark's JSON reader is lenient by default: it accepts single-quoted strings
and NaN. Payloads here must be real JSON, so every parse uses the strict
options below. A payload that fails to parse gives a NULL struct or map,
never an error, which is what lets malformed records be counted instead of
failing a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Reader options that make Spark refuse what the JSON standard refuses.
STRICT_JSON = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
}

# Spark's reader rewrites numbers it returns as text (1.50 becomes 1.5). Payloads
# that hold such a number have all numbers turned into strings behind a mark
# first. The pattern runs from one number to the next and steps over whole
# strings, so text inside them is never touched.
REWRITTEN = r'(?:"\s*:|[\[,])\s*(?:-?[0-9]+[.eE]|-0)'
NUMBER = (r'(?s)\G((?:[^"0-9-]|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
          r'(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,}\]])')
MARK = "\ue000"
MARKED = f'"?{MARK}([-+.0-9eE]+)"?'
HAS_MARK = f"(?i){MARK}|\\\\ue000"

# Output options: leave NULL fields out of the object.
JSON_OUT = {"ignoreNullFields": "true"}


def as_text(col: Column | str) -> Column:
    """Decode a binary payload as UTF-8 text; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def _one_object(text: Column, kind: str) -> Column:
    """The text as ``kind`` if it is exactly one valid JSON object, else NULL.

    The reader stops at an object's end; inside a list, with an element behind
    it, it has to read all of the text.
    """
    listed = F.from_json(F.concat(F.lit("["), text, F.lit(",null]")), f"array<{kind}>", STRICT_JSON)
    # Naming the parsed list once keeps Spark from parsing twice.
    return F.get(F.get(F.filter(F.array(listed), lambda found: F.size(found) == 2), F.lit(0)), F.lit(0))


def _marked(text: Column) -> Column:
    """The text with its numbers as marked strings, where Spark would rewrite one."""
    marked = F.regexp_replace(text, NUMBER, f'$1"{MARK}$2"')
    return F.when(text.rlike(REWRITTEN) & ~text.rlike(HAS_MARK), marked).otherwise(text)


def parse_object(text: Column | str, schema: StructType | str) -> Column:
    """Parse JSON text into a struct with a fixed schema.

    Missing fields are NULL, a field whose value does not fit its type is
    NULL while the others are kept, and empty or invalid text gives a NULL
    struct (so every field reads as NULL).
    """
    c = F.col(text) if isinstance(text, str) else text
    kind = schema.simpleString() if isinstance(schema, StructType) else f"struct<{schema}>"
    return _one_object(c, kind)


def object_fields(text: Column | str) -> Column:
    """Parse a JSON object whose field names are data, into map<string,string>.

    Values keep their JSON text: strings unquoted, numbers as written, nested
    values as JSON, JSON null as NULL. Anything that is not exactly one valid
    JSON object gives NULL, also an object with more text behind it. Only a
    payload that holds the private-use character U+E000 may get its numbers
    back in another notation.
    """
    c = F.col(text) if isinstance(text, str) else text
    fields = _one_object(_marked(c), "map<string,string>")
    return F.transform_values(fields, lambda _, v: F.when(
        v.contains(MARK), F.regexp_replace(v, MARKED, "$1")).otherwise(v))


def field_types(text: Column | str) -> Column:
    """The top-level fields of a JSON object and their types, ``array<struct<field, json_type>>``.

    A type is string, integer (a number without fraction or exponent), decimal
    (any other number), boolean, object, array or null. Of a name written twice
    the first value counts. Anything that is not one valid JSON object gives NULL.
    """
    c = F.col(text) if isinstance(text, str) else text

    def json_type(value: Column) -> Column:
        kind, written = F.schema_of_variant(value), value.cast("string")
        # Numbers stand unmarked only in payloads without fractions and exponents.
        return (F.when(value.isNull() | (kind == "VOID"), "null")
                .when((kind == "STRING") & written.startswith(MARK),
                      F.when(written.rlike("[.eE]"), "decimal").otherwise("integer"))
                .when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean")
                .when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array")
                .otherwise("integer"))

    types = F.transform_values(_one_object(_marked(c), "map<string,variant>"), lambda _, value: json_type(value))
    # The outer list of one names the map, so that it is worked out once.
    return F.get(F.transform(F.array(types), lambda named: F.transform(
        F.array_distinct(F.map_keys(named)),
        lambda name: F.struct(name.alias("field"), named[name].alias("json_type")))), F.lit(0))


def is_json_object(text: Column | str) -> Column:
    """True when the text is a valid JSON object (NULL and empty are not)."""
    return object_fields(text).isNotNull()


def to_json_object(*cols: Column | str) -> Column:
    """Pack columns, in the given order, into a JSON object; NULLs left out."""
    return F.to_json(F.struct(*cols), JSON_OUT)
