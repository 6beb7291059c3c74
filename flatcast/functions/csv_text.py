"""Parse CSV records stored in a string column, where each row may have a different header.

``from_csv`` requires a single schema for all rows. These functions split each record into a
variable-length array of fields instead, so the column layout can be supplied by a join.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    lower,
    ltrim,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    trim,
    when,
)

# Matches a quoted or unquoted field and its trailing comma. A field with malformed quoting is read as unquoted.
_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


def split_record(line: Column) -> Column:
    """Split a CSV record into fields, preserving quotes. Backslashes are not escape characters."""
    quote_aware_fields = regexp_extract_all(
        concat(line, lit(",")), lit(_FIELD_PATTERN), 1
    )
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def field_text(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes. Empty fields become null."""
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.like('"%"'), unquoted)
        .otherwise(field)
    )


def normalize_header(name: Column) -> Column:
    """Normalize a header to a column name, e.g. ``' Flat Type '`` becomes ``flat_type``."""
    return replace(lower(trim(name)), lit(" "), lit("_"))


def header_names(header_line: Column) -> Column:
    """Return a header record's normalized column names in order, stripping any leading byte order mark."""
    fields = split_record(ltrim(header_line, lit("\ufeff")))
    return transform(fields, lambda field: normalize_header(field_text(field)))
