"""Strict JSON object parsing with Spark's built-in parser.

``from_json`` is lenient in two ways that matter for logs and requests. It ignores trailing content after
the first value, and it returns the same text for the string "12" and the number 12. Input is therefore
parsed inside a validated wrapper, and strings are prefixed with a type tag first where types matter.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from ebbwatch.functions.sql import literal, literal_list, quoted

_STRICT = """map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'error')"""
_END = "_end"
_REST_OF_STRING = r'((?:[^"\\]++|\\.)*+"?)'

# No JSON number, literal, array or object begins with this letter.
STRING_TAG = "s"


def _parse_single_object(text: str, schema: str) -> str:
    """Parse the text as the first element of an array whose second element holds its checksum.

    The parser reaches the checksum only if the text is exactly one JSON value. The enclosing struct
    captures errors that the parser would otherwise ignore.
    """
    checksum = f"string(xxhash64({text}))"
    wrapped = f"""concat('{{"pair":[', {text}, ',{{"{_END}":"', {checksum}, '"}}]}}')"""
    wrapper_schema = literal(f"struct<pair: array<{schema}>, error: string>")
    is_valid = f"doc.error IS NULL AND size(doc.pair) = 2 AND doc.pair[1]['{_END}'] = {checksum}"
    parsed = f"from_json({wrapped}, {wrapper_schema}, {_STRICT})"
    return f"transform(array({parsed}), doc -> if({is_valid}, doc.pair[0], NULL))[0]"


def _string_struct_schema(names: Iterable[str]) -> str:
    return f"struct<{', '.join(f'{quoted(name)}: string' for name in names)}>"


def parse_json_fields(text: str, fields: Mapping[str, str]) -> str:
    """Parse top-level fields into a struct of strings, or null if the text is not a single JSON object.

    ``fields`` maps each struct field name to its exact JSON key. For duplicate keys, the last value
    is used. Missing fields and JSON nulls both become null.
    """
    parsed = _parse_single_object(text, _string_struct_schema([*fields.values(), _END]))
    return f"CAST({parsed} AS {_string_struct_schema([*fields, _END])})"


def parse_json_map(text: str) -> str:
    """Parse a single JSON object into a string map, keeping duplicate keys. Other input returns null."""
    return _parse_single_object(text, "map<string, string>")


def parse_fields_with_extras(
    tagged: str, fields: Mapping[str, str], extras_field: str
) -> str:
    """Like ``parse_json_fields`` for tagged text, with other non-null fields as one sorted JSON object."""
    entries = f"reverse(map_entries({parse_json_map(tagged)}))"
    field_exprs = (
        f"get(found.value, int(array_position(found.key, {literal(field)})) - 1) AS {quoted(name)}"
        for name, field in fields.items()
    )
    # The entries are reversed and the sort is stable, so the last occurrence of a duplicate key comes first.
    extra_entries = f"""array_sort(
        filter(found, entry -> entry.key NOT IN ({literal_list(fields.values())})),
        (one, other) -> int(one.key > other.key) - int(one.key < other.key))"""
    deduplicated = "filter(rest, (entry, n) -> entry.value IS NOT NULL AND NOT entry.key <=> get(rest, n - 1).key)"
    untagged = f"transform({deduplicated}, entry -> struct({untag_scalar('entry.key')}, {untag_value('entry.value')}))"
    extras_json = f"transform(array({extra_entries}), rest -> nullif(to_json(map_from_entries({untagged})), '{{}}'))[0]"
    result_struct = (
        f"struct({', '.join(field_exprs)}, {extras_json} AS {quoted(extras_field)})"
    )
    return f"transform(array({entries}), found -> if(found IS NULL, NULL, {result_struct}))[0]"


def tag_strings(text: str) -> str:
    """Prefix every string in the JSON text, including keys, with ``STRING_TAG``."""
    string_pattern = literal(f'"{_REST_OF_STRING}')
    return f"""regexp_replace({text}, {string_pattern}, '"{STRING_TAG}$1')"""


def is_string(tagged: str) -> str:
    """Check whether a value parsed from tagged text was a JSON string."""
    return f"startswith({tagged}, '{STRING_TAG}')"


def untag_scalar(tagged: str) -> str:
    """Restore the original key, string, number or literal from a value parsed from tagged text."""
    return f"if({is_string(tagged)}, substr({tagged}, 2), {tagged})"


def untag_value(tagged: str) -> str:
    """Like ``untag_scalar``, but also handles arrays and objects, which are returned as JSON text."""
    string_pattern = literal(f'"{STRING_TAG}{_REST_OF_STRING}')
    return f"""if({is_string(tagged)}, substr({tagged}, 2), regexp_replace({tagged}, {string_pattern}, '"$1'))"""


def json_type(tagged: str) -> str:
    """Return the JSON type of a value parsed from tagged text."""
    return f"""CASE
        WHEN {tagged} IS NULL THEN 'null'
        WHEN {is_string(tagged)} THEN 'string'
        WHEN {tagged} IN ('true', 'false') THEN 'boolean'
        WHEN startswith({tagged}, '[') THEN 'array'
        WHEN startswith({tagged}, '{{') THEN 'object'
        ELSE 'number'
    END"""
