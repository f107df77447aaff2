"""Extract link targets from HTML using regular expressions and array functions.

The patterns do not backtrack, and any unterminated construct consumes the rest of the page.
Matching therefore takes linear time and constant stack space, even on large or malformed pages.
"""

import json
import re
import sys
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    conv,
    decode,
    expr,
    format_string,
    from_json,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    split,
    struct,
    substr,
    transform,
    unhex,
    when,
)

_TEXT = r"(?>[^<]*)"
_NAME_END = r"(?=[\s/>])"
_ATTRIBUTE_VALUE = r"""(?>"[^"]*"?|'[^']*'?|[^\s>]*)"""
_REST_OF_TAG = rf"(?:[^>=]+|=\s*{_ATTRIBUTE_VALUE})*+"
_COMMENT = r"!--(?:-?>|.*?(?:--!?>|\z))"
_RAW_TEXT_ELEMENT = "|".join(
    rf"{name}{_NAME_END}{_REST_OF_TAG}.*?(?=</{name}{_NAME_END}|\z)"
    for name in ("script", "style", "textarea", "title")
)
# Any construct starting with '<'. The empty alternative matches a literal '<' in text.
_MARKUP = rf"<(?>(?=[st])(?:{_RAW_TEXT_ELEMENT})|/?[a-z]{_REST_OF_TAG}|{_COMMENT}|[!?/][^>]*|)"

# In an attribute, a name with no semicolon is not an entity when followed by '=', as in '?a=1&copy=2'.
_ENTITY = r"\A&(#[0-9]++;?|#[xX][0-9a-fA-F]++;?|[A-Za-z0-9]++(?:;|(?!=)))"
_REPLACEMENT_CHARACTER = "\ufffd"
# HTML decodes numeric entities 128 to 159 as Windows-1252, where that encoding defines them.
_CP1252_CHARACTERS = "".join(
    bytes([code]).decode("cp1252", "ignore") or chr(code) for code in range(128, 160)
)


def extract_container_outline(html: Column, container_class: str) -> Column:
    """Extract an outline of the HTML after the opening tag of the first `div` with class `container_class`.

    The array contains '<div' or '</div' for each div tag, and each anchor's `href` with its preceding delimiter.
    """
    class_token = rf"(?-i:{re.escape(container_class)})"
    quoted_patterns = [
        rf"{quote}(?:[^{quote}]*?\s)??{class_token}(?=[\s{quote}])" for quote in "\"'"
    ]
    class_pattern = "|".join([*quoted_patterns, rf"{class_token}[\s>]"])
    container_tag = rf"{_attribute_prefix_pattern('div', 'class')}=\s*+(?={class_pattern}){_ATTRIBUTE_VALUE}{_REST_OF_TAG}>"
    # The first match locates the container; each later match resumes at the end of the previous one.
    match_start = rf"(?:\G(?!\A)|\A{_skip_until_pattern(container_tag)}{container_tag})"

    href_prefix = (
        rf"""{_attribute_prefix_pattern("a", "href")}(?>=\s*(?=["'\s])|(?==))"""
    )
    entry = rf"""(?:{href_prefix}|(?=</?div))(</?div|"[^"]*|'[^']*|[=\s][^\s>]*)"""
    next_entry = rf"{_skip_until_pattern(f'<(?:a|/?div){_NAME_END}')}(?>{entry}|<a){_REST_OF_TAG}>"
    return regexp_extract_all(html, lit(rf"(?is){match_start}{next_entry}"), 1)


def extract_container_hrefs(outline: Column) -> Column:
    """Map the `extract_container_outline` entries inside the container to decoded `href` values or null."""

    def track_depth(acc: Column, entry: Column) -> Column:
        depth_delta = (
            when(~entry.startswith("<"), 0)
            .when(entry.startswith("</"), -1)
            .otherwise(1)
        )
        next_acc = struct(
            (acc["depth"] + depth_delta).alias("depth"),
            (acc["taken"] + 1).alias("taken"),
        )
        return when(acc["depth"] > 0, next_acc).otherwise(acc)

    def decode_href(entry: Column) -> Column:
        return when(~entry.startswith("<"), decode_entities(substr(entry, lit(2))))

    entry_count = aggregate(
        outline, expr("named_struct('depth', 1, 'taken', 0)"), track_depth
    )["taken"]
    return transform(F.slice(outline, 1, entry_count), decode_href)


def decode_entities(value: Column) -> Column:
    """Decode named and numeric HTML entities in an attribute value."""
    named_entities = from_json(lit(json.dumps(html5)), "MAP<STRING, STRING>")

    def decode_leading_entity(segment: Column) -> Column:
        entity = regexp_extract(segment, _ENTITY, 1)
        character = when(
            entity.startswith("#"), _decode_numeric_entity(entity)
        ).otherwise(named_entities[entity])
        return coalesce(
            concat(character, regexp_replace(segment, _ENTITY, "")), segment
        )

    decoded = array_join(transform(split(value, "(?=&)"), decode_leading_entity), "")
    return when(value.contains("&"), decoded).otherwise(value)


def _decode_numeric_entity(entity: Column) -> Column:
    """Decode a numeric entity such as '#233;' or '#xE9;'. Invalid code points become U+FFFD."""
    decimal_digits = regexp_substr(entity, lit(r"(?<=#)0*[0-9]{1,7}\b"))
    hex_digits = regexp_substr(entity, lit(r"(?i)(?<=#x)0*[0-9a-f]{1,6}\b"))
    code_point = coalesce(decimal_digits, conv(hex_digits, 16, 10)).cast("int")
    is_valid = code_point.between(1, sys.maxunicode) & ~code_point.between(
        0xD800, 0xDFFF
    )
    return (
        when(
            code_point.between(128, 159),
            substr(lit(_CP1252_CHARACTERS), code_point - 127, lit(1)),
        )
        .when(
            is_valid, decode(unhex(format_string("0000FEFF%08X", code_point)), "UTF-32")
        )
        .otherwise(_REPLACEMENT_CHARACTER)
    )


def _skip_until_pattern(stop_pattern: str) -> str:
    """Build a pattern that consumes all text and markup before the next match of `stop_pattern`."""
    return rf"{_TEXT}(?:(?!{stop_pattern}){_MARKUP}{_TEXT})*+"


def _attribute_prefix_pattern(tag: str, attribute: str) -> str:
    """Build a pattern that matches from the start of `tag` through its first `attribute` name, excluding the '='."""
    other_attribute = (
        rf"(?!{attribute}[\s/=>])[^\s/>][^\s/>=]*(?:\s*+=\s*{_ATTRIBUTE_VALUE})?"
    )
    return rf"<{tag}{_NAME_END}(?:[\s/]+|{other_attribute})*+{attribute}\s*+"
