"""Strict parsing of CSV lines.

Spark's CSV reader skips blank lines, accepts unclosed quotes, rejects ``3.0`` as an id and does not
report why a line failed. Ingestion needs a validation result for every line, so lines are parsed here.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    forall,
    isnotnull,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    split,
    substring_index,
    transform,
    when,
)

from swipewatch.functions.numbers import JSON_NUMBER, finite_or_null

_FIELD_AND_COMMA = r'((?:[^,"]++|"[^"]*+")*+),'


def split_fields(line: Column) -> Column:
    """Split a line into fields and strip their enclosing quotes. Return null if a quote is unclosed."""
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_AND_COMMA), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        regexp_count(line, lit('"')) % 2 == 0,
        transform(
            quoted_fields, lambda field: regexp_replace(field, r'(?s)^"(.*)"\z', "$1")
        ),
    )


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"^(?:{pattern})\z")


def read_whole(text: Column) -> Column:
    """Parse a 64-bit integer, allowing a leading minus sign and a trailing ``.0``."""
    return when(
        _full_match(text, r"-?[0-9]+(?:\.0)?"),
        substring_index(text, ".", 1).try_cast("bigint"),
    )


def read_decimal(text: Column) -> Column:
    """Parse a finite double written in JSON number syntax."""
    return when(_full_match(text, JSON_NUMBER), finite_or_null(text.try_cast("double")))


def read_time(text: Column) -> Column:
    """Parse a valid timestamp in ``yyyy-MM-dd HH:mm:ss`` format."""
    pattern = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
    return when(_full_match(text, pattern), text.try_cast("timestamp_ntz"))


def read_id_list(text: Column) -> Column:
    """Parse a list of ids such as ``[]``, ``[4]`` or ``[4, 17]``."""
    ids = regexp_extract_all(text, lit("-?[0-9]+"), 0).try_cast("array<bigint>")
    return when(
        _full_match(text, r"\[(?:-?[0-9]+(?:, -?[0-9]+)*+)?\]")
        & forall(ids, isnotnull),
        ids,
    )


# Parsers by column type. Each returns null for text that is not valid for its type.
FIELD_PARSERS: dict[str, Callable[[Column], Column]] = {
    "bigint": read_whole,
    "double": read_decimal,
    "timestamp_ntz": read_time,
    "array<bigint>": read_id_list,
}
