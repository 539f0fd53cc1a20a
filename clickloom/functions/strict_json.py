"""Strict JSON parsing that requires the entire input to be exactly one valid document.

``from_json`` stops after the first value and returns partial results for malformed input, so it would
accept concatenated records or trailing garbage. To detect these, the input is wrapped in an array
followed by a random sentinel, which must be parsed as the second element.

``from_json`` also normalizes numbers with a fraction or exponent when reading them into a string field:
1.50 becomes 1.5. The few affected inputs are parsed again, with those numbers marked as strings.
"""

import uuid
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

_SENTINEL = f"seal{uuid.uuid4().hex[:16]}"
_STRICT_JSON_OPTIONS = "'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'"
# Captures the text before the next unquoted number with a fraction or exponent, then the number itself.
_NEXT_FLOAT_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|-?\d++(?![.eE]))*+)(-?\d[\d.eE+-]*+)'
)
# Matches such a number after normalization, either alone or inside an object or array.
_REWRITTEN_NUMBER_PATTERN = r'\A(?:-?\d++\.|"-?Infinity|[\[{](?:[^.]++|\.(?!\d))*+\.)'


def is_blank(text: str) -> Column:
    return F.expr(rf"{text} RLIKE r'\A\s*+\z'")


def is_json(text: str) -> Column:
    """Check whether the text is exactly one valid JSON value, of any type."""
    return F.expr(_is_json(text))


def parse_object(text: str, fields_ddl: str) -> Column:
    """Parse the text as a struct with schema ``fields_ddl``; return null if it is invalid or not an object.

    A nested field of the wrong type becomes null without affecting its siblings. String fields store
    non-string values as JSON text. Only inputs that don't match the schema are parsed a second time,
    to distinguish a schema mismatch from a syntax error.
    """
    return F.expr(f"get({_parse_object_array(text, fields_ddl, is_bare='TRUE')}, 0)")


def parse_objects(text: str, fields_ddl: str) -> Column:
    """Parse an array of objects as in :func:`parse_object`, treating a bare object as a one-element array."""
    return F.expr(_parse_object_array(text, fields_ddl, _is_bare_object(text)))


def parse_first_object(text: str, fields_ddl: str) -> Column:
    """Parse the first object as in :func:`parse_objects`, allowing non-objects later in a valid array."""
    starts_with_object = rf"{text} RLIKE r'\A\s*+\[\s*+\{{' AND {_is_json(text)}"
    return F.expr(
        f"get({_parse_object_array(text, fields_ddl, _is_bare_object(text), or_if=starts_with_object)}, 0)"
    )


def with_pushdown_barrier(column: Column) -> Column:
    """Prevent Spark from inlining ``column`` into downstream filters, while still allowing column pruning.

    Shuffling a one-element array is a no-op, but Spark never duplicates a nondeterministic expression.
    """
    return F.shuffle(F.array(column), seed=0)[0]


def string_fields_ddl(names: Iterable[str]) -> str:
    """Return DDL that declares a string field for each name."""
    return ", ".join(f"`{name}`: string" for name in names)


def field_types(text: str) -> Column:
    """Return ``array<struct<field, json_type>>`` for the top-level fields of a valid JSON object.

    Repeated keys are deduplicated, keeping the last value.
    """
    # Empty all string values so that types can be inferred from the parsed text without confusing "5" with 5.
    string_body = r'[^"\\]*(?:\\.[^"\\]*)*+'
    key_pattern = rf'("{string_body}"\s*:\s*)'
    string_pattern = f'("){string_body}(")'
    masked_json = f"regexp_replace({text}, r'{key_pattern}(?:{string_pattern})?|{string_pattern}', '$1$2$3$4$5')"
    entries = f"map_entries(from_json({masked_json}, 'map<string, string>', map({_STRICT_JSON_OPTIONS})))"
    deduplicated_entries = """
        IF(size(array_distinct(entries.key)) = size(entries), entries,
           filter(entries, (entry, i) -> NOT array_contains(slice(entries.key, i + 2, size(entries)), entry.key)))"""
    json_type = r"""
        CASE WHEN entry.value IS NULL THEN 'null'
             WHEN entry.value = '' THEN 'string'
             WHEN startswith(entry.value, '{') THEN 'object'
             WHEN startswith(entry.value, '[') THEN 'array'
             WHEN entry.value IN ('true', 'false') THEN 'boolean'
             WHEN entry.value RLIKE r'\A-?\d+\z' THEN 'integer'
             ELSE 'float' END"""
    fields = _let("entries", entries, deduplicated_entries)
    return F.expr(
        f"transform({fields}, entry -> named_struct('field', entry.key, 'json_type', {json_type}))"
    )


def _let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` in the SQL expression ``body``, so that it is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _is_json(text: str) -> str:
    items = f"""from_json(concat('[', {text}, ',"{_SENTINEL}"]'), 'array<string>', map({_STRICT_JSON_OPTIONS}))"""
    return f"(slice({items}, 2, 2) <=> array('{_SENTINEL}'))"


def _is_bare_object(text: str) -> str:
    return rf"{text} RLIKE r'\A\s*+\{{'"


def _parse_object_array(
    text: str, fields_ddl: str, is_bare: str, or_if: str = "FALSE"
) -> str:
    """Parse a valid array of objects, or any array when ``or_if`` is true; otherwise return null."""
    leaf_paths = ", ".join(
        _string_leaf_paths("item", StructType.fromDDL(f"struct<{fields_ddl}>"))
    )
    has_rewritten_numbers = f"""exists(items, item -> exists(array({leaf_paths}), leaf -> leaf RLIKE r'{_REWRITTEN_NUMBER_PATTERN}')) IS TRUE
        AND {text} RLIKE r'{_NEXT_FLOAT_PATTERN}'"""
    item_ddl = f"struct<{fields_ddl}, {_SENTINEL}: boolean>"
    result_expr = f"IF(IF(items IS NULL, {or_if}, {has_rewritten_numbers}), {_parse_preserving_numbers(text, item_ddl, is_bare)}, items)"
    return _let("items", _parse_with_sentinel(text, item_ddl, is_bare), result_expr)


def _string_leaf_paths(path: str, data_type) -> list[str]:
    if isinstance(data_type, StructType):
        return [
            leaf
            for field in data_type
            for leaf in _string_leaf_paths(f"{path}.`{field.name}`", field.dataType)
        ]
    return [path] if isinstance(data_type, StringType) else []


def _parse_preserving_numbers(text: str, item_ddl: str, is_bare: str) -> str:
    """Parse valid JSON element by element, passing numbers through as sentinel-prefixed strings."""
    json_array = f"IF({is_bare}, concat('[', {text}, ']'), {text})"
    marked = f"""regexp_replace({json_array}, r'{_NEXT_FLOAT_PATTERN}', '$1"{_SENTINEL}$2"')"""
    # After serialization, a marked number inside a leaf's JSON text has escaped quotes, which are stripped too.
    serialized = f"to_json(from_json(element, '{item_ddl}'))"
    unmarked = rf"""regexp_replace({serialized}, r'\\"{_SENTINEL}([\d.eE+-]++)\\"|{_SENTINEL}', '$1')"""
    return f"transform(from_json({marked}, 'array<string>'), element -> from_json({unmarked}, '{item_ddl}'))"


def _parse_with_sentinel(text: str, item_ddl: str, is_bare: str) -> str:
    """Parse ``{"SENTINEL": [<the text as an array>, [{"SENTINEL": true}]]}`` and return the first element.

    The outer object is required for ``from_json`` to populate the corrupt record column, ``misfit``.
    """
    prefix = f"""'{{"{_SENTINEL}":['"""
    suffix = f"""',[{{"{_SENTINEL}":true}}]]}}'"""
    envelope = f"""from_json(
        IF({is_bare}, concat({prefix}, '[', {text}, ']', {suffix}), concat({prefix}, {text}, {suffix})),
        '{_SENTINEL} array<array<{item_ddl}>>, misfit string',
        map({_STRICT_JSON_OPTIONS}, 'columnNameOfCorruptRecord', 'misfit'))"""
    items = f"get(envelope.{_SENTINEL}, 0)"
    has_sentinel = f"get(get(envelope.{_SENTINEL}, 1), 0).{_SENTINEL}"
    is_valid = f"""
        {has_sentinel} AND (size({items}) = 1 OR NOT ({is_bare})) AND forall({items}, item -> item IS NOT NULL)
        AND (envelope.misfit IS NULL OR {_is_json(text)})"""
    return _let("envelope", envelope, f"IF({is_valid}, {items}, NULL)")
