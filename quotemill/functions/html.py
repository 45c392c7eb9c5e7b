"""Extract span text from possibly malformed HTML.

The patterns scan a page token by token, so markup inside a comment, script or attribute value is
never matched as a tag. Possessive quantifiers keep the scan linear and avoid stack overflows
regardless of page size.
"""

import re
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

_NAME_END = r"(?![^\s/>])"
_VALUE = r"""\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_TAG_REST = rf"(?:[^>=]++|{_VALUE})*+>?"
_TAG = rf"<[a-zA-Z/!?]{_TAG_REST}"
_COMMENT = r"<!--.*?(?:-->|\z)"
_SCRIPT = rf"(?i:<script{_NAME_END}.*?(?:</script{_NAME_END}{_TAG_REST}|\z))"
_MARKUP = rf"(?s:{_COMMENT}|{_SCRIPT}|{_TAG})"
_TOKEN = rf"(?>[^<]++|{_MARKUP}|<)"
_ATTRIBUTE = rf"[\s/]*+[^\s/>=]++(?:{_VALUE})?+"
_SPAN_START = rf"<(?i:span){_NAME_END}"
_SPAN_START_OR_END = rf"</?(?i:span){_NAME_END}"
_UP_TO_SPAN_TAG = rf"(?:(?!{_SPAN_START_OR_END}){_TOKEN})*+"

_CHAR_REFERENCE = r"\A&(#[0-9]++;?|#[xX][0-9a-fA-F]++;?|[a-zA-Z0-9]++;|nbsp)"
_OUTER_WHITESPACE = r"(?U)\A\s++|(?<!\s)\s++\z"


def extract_span_content(html: Column, span_id: str) -> Column:
    """Return the inner HTML of the first span with id `span_id`, or null if there is none.

    The content stops at the opening tag of any nested span; see `has_nested_span`.
    """
    escaped_id = re.escape(span_id)
    id_name = r"[\s/]*+(?i:id)(?![^\s/>=])"
    id_value = rf"""\s*+=\s*+(?:"{escaped_id}"|'{escaped_id}'|{escaped_id}(?![^\s>]))"""
    opening_tag = (
        rf"{_SPAN_START}(?:(?!{id_name}){_ATTRIBUTE})*+{id_name}{id_value}{_TAG_REST}"
    )
    prefix = rf"\A(?:[^<]++|(?!{opening_tag}){_TOKEN})*+"
    pattern = rf"{prefix}{opening_tag}({_UP_TO_SPAN_TAG}(?:{_SPAN_START})?)"
    return F.get(F.regexp_extract_all(html, F.lit(pattern)), 0)


def has_nested_span(content: Column) -> Column:
    """Return whether a span's content contains the opening tag of another span."""
    return content.rlike(rf"\A{_UP_TO_SPAN_TAG}{_SPAN_START}")


def extract_number_text(content: Column) -> Column:
    """Extract numeric text, stripping tags, thousands separators and surrounding whitespace."""
    fragments = F.split(F.regexp_replace(content, _MARKUP, ""), "(?=&)")
    decoded = F.array_join(F.transform(fragments, _decode_leading_reference), "")
    return F.regexp_replace(F.replace(decoded, F.lit(",")), _OUTER_WHITESPACE, "")


def _decode_leading_reference(piece: Column) -> Column:
    """Decode a leading ASCII or whitespace character reference.

    Other references cannot be part of a number and are left unchanged.
    """
    reference = F.regexp_extract(piece, _CHAR_REFERENCE, 1)
    decimal = F.regexp_extract(reference, r"\A#([0-9]+)", 1)
    hexadecimal = F.regexp_extract(reference, r"\A#[xX]0*([0-9a-fA-F]{1,6});?\z", 1)
    code_point = F.coalesce(
        decimal.try_cast("int"), F.conv(hexadecimal, 16, 10).try_cast("int")
    )
    unicode_spaces = [code for code in range(128, 0x3001) if chr(code).isspace()]
    character = (
        F.when(code_point < 128, F.char(code_point))
        .when(code_point.isin(unicode_spaces), " ")
        .when(
            reference.isin(
                [entity for entity, text in html5.items() if text.isspace()]
            ),
            " ",
        )
    )
    for entity in ("comma;", "period;", "plus;"):
        character = character.when(reference == entity, html5[entity])
    return F.coalesce(
        F.concat(character, F.substr(piece, F.length(reference) + 2)), piece
    )
