"""Strict parsing and serialization of JSON objects in string columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    json_array_length,
    lit,
    regexp_replace,
    schema_of_variant,
    size,
    struct,
    to_json,
    transform,
    when,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}

# Captures the text from the end of the previous match to the next number outside a string, then that number.
_UP_TO_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"{skipped})*+)(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)'
_NUMBER_START = r"[:,\[]\s*+[0-9-]"
_SHORT_NUMBER = r"|[0-9.eE+-]{1,99}+(?![0-9.eE+-])"


def parse_json_object(
    text: Column, members: list[str], member_type: str = "string"
) -> Column:
    """Parse the given top-level members into a struct, or return null unless `text` is exactly one JSON object.

    With `string`, non-string members are returned as compact JSON with number literals preserved verbatim.
    With `variant`, members keep their JSON type for `is_json_type`, except numbers of 100 or more characters.
    Missing members are null, and duplicate keys use the last value. The maximum nesting depth is 1,000.
    """
    fields = ", ".join(f"`{name}`: {member_type}" for name in members)

    def parse_escaped(marker: int, skip_pattern: str = "") -> Column:
        # Escape numbers, e.g. 1.50 as ["1.50",0], because the parser would round them or reject long ones.
        return _parse(
            regexp_replace(
                text, _UP_TO_NUMBER.format(skipped=skip_pattern), f'$1["$2",{marker}]'
            ),
            fields,
        )

    def unescape_numbers(parsed: Column) -> Column:
        reparsed = parse_escaped(marker=1)

        def unescape_member(name: str) -> Column:
            # A string may look like an escaped number, but it will not change with the marker.
            has_numbers = parsed[name].contains('",0]') & (
                parsed[name] != reparsed[name]
            )
            unescaped = regexp_replace(parsed[name], r'\["([0-9.eE+-]++)",0]', "$1")
            return when(has_numbers, unescaped).otherwise(parsed[name]).alias(name)

        return when(parsed.isNotNull(), struct(*map(unescape_member, members)))

    # Parsers stop after the first value, so they would miss trailing data after a `]` that closes the wrapper array.
    ends_early = (
        text.contains("]") & json_array_length(concat(lit("["), text)).isNotNull()
    )
    parsed = (
        _bind_once(parse_escaped(marker=0), unescape_numbers)
        if member_type == "string"
        else parse_escaped(0, _SHORT_NUMBER)
    )
    return (
        when(ends_early, None)
        .when(text.rlike(_NUMBER_START), parsed)
        .otherwise(_parse(text, fields))
    )


def _parse(text: Column, fields: str) -> Column:
    """Parse `text` wrapped in a single-element array, so trailing data after its first value is an error."""
    wrapped = concat(lit('{"items":['), text, lit("]}"))

    def get_single_item(parsed: Column) -> Column:
        return when(
            parsed["broken"].isNull() & (size(parsed["items"]) == 1),
            get(parsed["items"], 0),
        )

    return _bind_once(
        from_json(
            wrapped,
            f"items array<struct<{fields}>>, broken string",
            _STRICT_JSON_OPTIONS,
        ),
        get_single_item,
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once regardless of how often it is referenced."""
    return transform(array(value), func)[0]


def is_json_type(member: Column, *types: str) -> Column:
    """Check whether a `variant` member has one of `types`: STRING, BIGINT (64-bit) or VOID (null or missing)."""
    return coalesce(schema_of_variant(member), lit("VOID")).isin(*types)


def to_json_object(*members: Column | str) -> Column:
    """Serialize columns as a JSON object, preserving their order and including nulls."""
    return to_json(struct(*members), {"ignoreNullFields": "false"})
