"""Parse and format CSV in string columns.

Quoted fields may contain commas, doubled quotes and line breaks.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"(?!\r?\n|\z)({_FIELD}(?:,{_FIELD})*+)"
_NEXT_FIELD = rf',"?((?<=,"){_QUOTED_CONTENT}|[^,]*+)[^,]*+'
_UNCLOSED_QUOTE = rf'\A(?:(?:"{_QUOTED_CONTENT}"|(?!"))[^,]*+,)*+"{_QUOTED_CONTENT}\z'


def split_records(content: Column) -> Column:
    """Split file content into records on CRLF or LF, skipping blank lines and any leading BOM."""
    return F.regexp_extract_all(
        F.ltrim(content, F.lit("\N{BYTE ORDER MARK}")), F.lit(_RECORD)
    )


def ends_inside_quotes(line: Column) -> Column:
    """Return whether the first line of a record has an unclosed quoted field."""
    return line.contains('"') & line.rlike(_UNCLOSED_QUOTE)


def split_fields(record: Column) -> Column:
    """Split a record into fields and strip enclosing quotes. Read values with `get_field_text`."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_NEXT_FIELD))


def get_field_text(fields: Column, index: Column) -> Column:
    """Return the unescaped field at zero-based `index`, or null if it is empty or missing."""
    return F.nullif(F.replace(F.get(fields, index), F.lit('""'), F.lit('"')), F.lit(""))


def join_fields(fields: Sequence[Column]) -> Column:
    """Join fields into a CSV record with minimal quoting. Nulls become empty fields."""
    return F.concat_ws(
        ",", *[_quote_if_needed(F.coalesce(field, F.lit(""))) for field in fields]
    )


def _quote_if_needed(text: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike('[,"\r\n]'), quoted).otherwise(text)
