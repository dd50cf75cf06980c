"""Strict, lossless parsing of JSON bodies using built-in Spark expressions.

On its own, `from_json` ignores content after the first value, reformats numeric literals (`1.50`
becomes `1.5`, `0.00001` becomes `1.0E-5`), returns an object's JSON where a string was expected,
and drops a whole array if one element has the wrong type. These functions work around those issues.
"""

from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    from_json,
    is_valid_utf8,
    lit,
    regexp_replace,
    replace,
    struct,
    substr,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
# In valid JSON a quote after a word character can only close a string, so this finds the keys
# with an unquoted numeric value and never matches inside a string.
_KEYED_NUMBER_PATTERN = r'("(?<=\w")\s*+:\s*+)(-?\d[\d.eE+-]*+)'
_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'
# These markers are Unicode noncharacters, which the standard reserves for internal use.
_NUMBER_MARK = chr(0xFDD0)
_STRING_MARK = chr(0xFDD1)


def is_well_formed(json_col: str) -> Column:
    """Check whether a string column contains exactly one valid JSON object; false for null.

    The body is wrapped in an array, followed by a sentinel element containing its hash. The parser
    reads the sentinel as the second element only after a complete object with no trailing content.
    """
    checksum = f"string(xxhash64({json_col}))"
    wrapped = f"""concat('[', {json_col}, ',{{"__end":"', {checksum}, '"}}]')"""
    tail = f"slice(from_json({wrapped}, 'array<struct<__end: string>>', {_STRICT_JSON_OPTIONS}), 2, 2)"
    starts_with_object = col(json_col).rlike(r"\A\s*+\{")
    return starts_with_object & expr(
        f"{tail} <=> array(named_struct('__end', {checksum}))"
    )


def mark_string_values(json_col: Column | str, marker: str) -> Column:
    """Prefix every string value in valid JSON with `marker`, leaving keys unchanged.

    When a value is later read as text, its first character shows whether it was a JSON string.
    """
    string_pattern = rf'\G((?:[^"]++|"{_STRING_CONTENT_PATTERN}"\s*+:)*+)"({_STRING_CONTENT_PATTERN})"'
    return regexp_replace(json_col, string_pattern, f'$1"{marker}$2"')


def mark_leaf_values(json_col: Column | str, marker: str) -> Column:
    """Like `mark_string_values`, but also quote and mark numbers and booleans verbatim."""
    leaf_pattern = rf'\G((?:[^-"\dtf]++|"{_STRING_CONTENT_PATTERN}"\s*+:)*+)(?:"({_STRING_CONTENT_PATTERN})"|([-+.\w]++))'
    return regexp_replace(json_col, leaf_pattern, f'$1"{marker}$2$3"')


def is_safe_for_json_reader(json_col: str, schema: StructType) -> Column:
    """Check for an unpadded, single-line object that Spark's JSON reader cannot silently misparse.

    The reader returns an object or array in a leaf field as text, and unquotes strings in arrays.
    Text that merely resembles either case also fails this check, which only affects performance.
    """
    # A string that neither follows nor precedes a colon is an array element.
    array_string_pattern = r'[\[,](?<!",)\s*+"(?:[^"\\]++|\\.)*+"\s*+[,\]]'
    text = col(json_col)
    is_single_line = ~text.contains("\n") & ~text.contains("\r")
    is_object_line = text.startswith("{") & text.endswith("}") & is_single_line
    may_misparse = text.rlike(_container_as_leaf_pattern(schema)) | text.rlike(
        array_string_pattern
    )
    return (
        is_object_line & is_valid_utf8(text) & is_well_formed(json_col) & ~may_misparse
    )


def extract_text(json_col: str, path: str) -> Column:
    """Extract the value at a dotted path as a string, or null if any level is missing."""
    return _get_nested_field(
        from_json(json_col, build_nested_schema(path, StringType())), path
    )


def parse(json_col: Column | str, schema: StructType) -> Column:
    """Parse well-formed JSON into a struct whose leaf fields are all strings.

    Keys are case-sensitive and numeric literals are preserved verbatim. Missing keys and values
    that do not match the schema's structure become null without affecting their siblings.
    """
    quoted = regexp_replace(json_col, _KEYED_NUMBER_PATTERN, '$1"$2"')
    # Rename leaf keys that hold an object or array so that those fields are parsed as missing.
    sanitised = regexp_replace(quoted, _container_as_leaf_pattern(schema), '?"')
    # Variants reject duplicate keys, which JSON allows; the `from_json` fallback keeps the last.
    return coalesce(
        try_variant_get(try_parse_json(sanitised), "$", schema.simpleString()),
        _parse_by_element(sanitised, schema),
    )


def extract_array_elements(json_col: str, path: str) -> Column:
    """Return the array elements at a dotted path as JSON lines, preserving numeric literals."""
    marked = regexp_replace(json_col, _KEYED_NUMBER_PATTERN, f'$1"{_NUMBER_MARK}$2"')
    variants = try_variant_get(try_parse_json(marked), f"$.{path}", "array<variant>")
    # Variants reject duplicate keys. `from_json` accepts them, but unquotes string elements.
    fallback = from_json(
        mark_string_values(marked, _STRING_MARK),
        build_nested_schema(path, ArrayType(StringType())),
    )
    lines = coalesce(
        transform(variants, lambda element: to_json(element)),
        transform(_get_nested_field(fallback, path), _to_unmarked_json),
    )
    return transform(
        lines,
        lambda line: regexp_replace(
            coalesce(line, lit("null")), rf'":"{_NUMBER_MARK}([\d.eE+-]++)"', '":$1'
        ),
    )


def build_nested_schema(path: str, data_type: DataType) -> DataType:
    """Build a nested schema containing only a field of `data_type` at a dotted path."""
    for key in reversed(path.split(".")):
        data_type = StructType().add(key, data_type)
    return data_type


def _parse_by_element(json_col: Column, schema: StructType) -> Column:
    """Apply `from_json`, parsing each array element separately to isolate failures."""

    def with_string_arrays(data_type: DataType) -> DataType:
        if isinstance(data_type, StructType):
            return StructType(
                [StructField(f.name, with_string_arrays(f.dataType)) for f in data_type]
            )
        return (
            ArrayType(StringType()) if isinstance(data_type, ArrayType) else data_type
        )

    def parse_nested_arrays(value: Column, data_type: DataType) -> Column:
        if data_type == with_string_arrays(data_type):
            return value
        if isinstance(data_type, ArrayType):
            objects = transform(value, lambda x: when(x.startswith("{"), x))
            return transform(
                objects, lambda x: _parse_by_element(x, data_type.elementType)
            )
        fields = (
            parse_nested_arrays(value[f.name], f.dataType).alias(f.name)
            for f in data_type
        )
        return when(value.isNotNull(), struct(*fields))

    parsed = array(from_json(json_col, with_string_arrays(schema)))
    return transform(parsed, lambda value: parse_nested_arrays(value, schema))[0]


def _to_unmarked_json(value: Column) -> Column:
    quoted = to_json(substr(value, lit(2)).cast("variant"))
    unmarked = replace(value, lit(f'"{_STRING_MARK}'), lit('"'))
    return when(value.startswith(_STRING_MARK), quoted).otherwise(unmarked)


def _get_nested_field(value: Column, path: str) -> Column:
    for key in path.split("."):
        value = value[key]
    return value


def _container_as_leaf_pattern(schema: StructType) -> str:
    """Build a regex matching the closing quote of a leaf key whose value is an object or array."""
    leaf_keys = "|".join(sorted(set(_leaf_names(schema))))
    return rf'"(?=\s*+:\s*+[{{\[])(?<="(?:{leaf_keys})")'


def _leaf_names(schema: StructType) -> Iterator[str]:
    for field in schema:
        data_type = field.dataType
        while isinstance(data_type, ArrayType):
            data_type = data_type.elementType
        if isinstance(data_type, StructType):
            yield from _leaf_names(data_type)
        else:
            yield field.name
