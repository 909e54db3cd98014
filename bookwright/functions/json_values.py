"""Strict, typed access to JSON payloads with a single ``from_json`` per row.

``from_json`` is about twice as fast as parsing into variants, but is too permissive in three ways.
`parse_payloads` works around each of them:

* It silently coerces numbers into string fields. To preserve the type, a space is inserted after every quote before
  parsing. This is harmless between tokens, and means that keys and strings, and nothing else, start with a space.
* It ignores anything after the first complete value. To detect this, the payload is wrapped in an array and followed
  by a sentinel (``seal``). The sentinel is the second element only if the payload was exactly one value, and cannot
  be spoofed because its key has no leading space.
* It does not distinguish syntax errors from schema mismatches. Those few rows are rechecked with the variant parser.

The field parsers extract the typed value at a path, or null on a type mismatch. They return SQL strings because a
feed has dozens of fields, and parsing one expression is much cheaper than building hundreds of Column objects.
"""

import re
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookwright.functions.amounts import AMOUNT_PATTERN
from bookwright.functions.times import EPOCH_LIMIT

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "trouble",
}


def parse_payloads(rows: DataFrame, paths: Iterable[str]) -> DataFrame:
    """Parse the given dotted paths into a ``document`` struct, which is null unless ``payload`` is one JSON object.

    Pass columns derived from it through `add_pushdown_barrier` before filtering on them.
    """
    key_paths = [path.split(".") for path in paths]
    input_ddl = _struct_fields_ddl(key_paths, lambda key: f" {key}")
    output_ddl = _struct_fields_ddl(key_paths, _field_name)
    wrapped_payload = F.expr(
        """concat('{"items":[', replace(payload, '"', '" '), ',{"seal":true}]}')"""
    )
    parsed = F.from_json(
        wrapped_payload,
        f"items array<struct<{input_ddl}, seal: boolean>>, trouble string",
        _STRICT_JSON_OPTIONS,
    )
    document = F.expr(f"""
        CASE WHEN get(parsed.items, 1).seal AND (parsed.trouble IS NULL OR try_parse_json(payload) IS NOT NULL)
             THEN CAST(get(parsed.items, 0) AS struct<{output_ddl}, _seal: boolean>) END
    """)
    return (
        rows.withColumn("parsed", parsed)
        .withColumn("document", document)
        .drop("parsed")
    )


def raw_value(path: str) -> str:
    """Return SQL for the untyped value at a parsed path or one of its parents, null if absent or JSON null."""
    return ".".join(["document", *(f"`{_field_name(key)}`" for key in path.split("."))])


def has_key(path: str) -> str:
    """Return SQL to check that a path exists, even if its value is null. Only rows without a value are reparsed."""
    return f"({raw_value(path)} IS NOT NULL OR {_reparse_path(path, 'variant')} IS NOT NULL)"


def text(path: str) -> str:
    """Return SQL to extract a JSON string. Strings with embedded quotes are reparsed to avoid the inserted spaces."""
    value_sql = raw_value(path)
    unpadded_sql = f"""if(contains({value_sql}, '"'), {_reparse_path(path, "string")}, substr({value_sql}, 2))"""
    return f"CASE WHEN startswith({value_sql}, ' ') THEN {unpadded_sql} END"


def integer(path: str) -> str:
    """Return SQL to extract a 64-bit integer from a JSON number with no decimal point or exponent."""
    return f"CASE WHEN NOT startswith({raw_value(path)}, ' ') THEN try_cast({raw_value(path)} AS bigint) END"


def boolean(path: str) -> str:
    """Return SQL to extract a JSON boolean."""
    return f"CASE {raw_value(path)} WHEN 'true' THEN true WHEN 'false' THEN false END"


def instant(path: str) -> str:
    """Return SQL to extract a timestamp from integer epoch milliseconds, null if out of range."""
    return f"CASE WHEN {integer(path)} BETWEEN 1 AND {EPOCH_LIMIT - 1} THEN timestamp_millis({integer(path)}) END"


def amount(path: str, signed: bool = False) -> str:
    """Return SQL to extract a valid amount string, preserving its original formatting."""
    return rf"CASE WHEN {raw_value(path)} RLIKE r'\A {'-?' if signed else ''}{AMOUNT_PATTERN}\z' THEN ltrim({raw_value(path)}) END"


def ladder(path: str) -> str:
    """Return SQL to extract ``[price, quantity]`` pairs as an array of ``price:quantity`` strings.

    The result is null if any entry is invalid.
    """
    value_sql = raw_value(path)
    entry_pattern = rf'\[" {AMOUNT_PATTERN}"," {AMOUNT_PATTERN}"\]'
    delimited_sql = (
        f"""replace(replace(btrim({value_sql}, '[]" '), '"],[" ', ';'), '"," ', ':')"""
    )
    return rf"""
        CASE WHEN {value_sql} = '[]' THEN array()
             WHEN {value_sql} RLIKE r'\A\[(?:{entry_pattern},?+)++\]\z' THEN split({delimited_sql}, ';') END
    """


def _reparse_path(path: str, data_type: str) -> str:
    return f"try_variant_get(try_parse_json(payload), '$.{path}', '{data_type}')"


def _field_name(key: str) -> str:
    """Escape uppercase letters so keys like ``t`` and ``T`` stay distinct as case-insensitive Spark field names."""
    return re.sub("[A-Z]", r"^\g<0>", key)


def _struct_fields_ddl(
    paths: list[list[str]], format_name: Callable[[str], str]
) -> str:
    """Build the DDL field list for a nested struct with a string leaf at each key path."""
    fields = []
    for key in dict.fromkeys(path[0] for path in paths):
        child_paths = [path[1:] for path in paths if path[0] == key and path[1:]]
        fields.append(
            f"`{format_name(key)}`: {f'struct<{_struct_fields_ddl(child_paths, format_name)}>' if child_paths else 'string'}"
        )
    return ", ".join(fields)
