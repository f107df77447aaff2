"""URL resolution per RFC 3986 section 5.2. No percent-encoding or decoding is applied."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    concat_ws,
    left,
    length,
    lit,
    regexp_extract,
    split,
    substr,
    substring_index,
    transform,
    when,
)

_SCHEME = r"[A-Za-z][A-Za-z0-9+.-]*+:"
_ORIGIN = rf"\A(?:{_SCHEME})?+(?://[^/?#]*)?"


def base_name(address: Column | str) -> Column:
    """Return the text after the last '/', or the whole string if there is none. Percent-encoding is preserved."""
    return substring_index(address, "/", -1)


def join_url(base_url: Column, href: Column) -> Column:
    """Resolve `href` against `base_url`. Apply `remove_dot_segments` afterwards to normalize the path."""
    origin = _origin(base_url)
    page_url = _strip_query(base_url)
    directory_url = when(page_url == origin, page_url).otherwise(_parent_path(page_url))
    return (
        when(
            href.startswith("//"),
            concat(regexp_extract(base_url, rf"\A{_SCHEME}", 0), href),
        )
        .when(href.startswith("/"), concat(origin, href))
        .when(href.contains(":") & href.rlike(rf"\A{_SCHEME}"), href)
        .when(href.startswith("?"), concat(page_url, href))
        .when(
            href.startswith("#") | (href == ""),
            concat(substring_index(base_url, "#", 1), href),
        )
        .otherwise(concat_ws("/", directory_url, href))
    )


def remove_dot_segments(address: Column) -> Column:
    """Resolve the '.' and '..' segments in a URL's path."""

    def apply_segment(path: Column, segment: Column) -> Column:
        child_path = concat_ws("/", path, segment)
        return (
            when(segment == ".", path)
            .when(segment == "..", _parent_path(path))
            .otherwise(child_path)
        )

    def normalize_url(origin: Column) -> Column:
        page_url = _strip_query(address)
        segments = split(substr(page_url, length(origin) + 2), "/")
        trailing_slash = when(
            page_url.endswith("/.") | page_url.endswith("/.."), "/"
        ).otherwise("")
        query = substr(address, length(page_url) + 1)
        normalized = concat(
            origin, aggregate(segments, lit(""), apply_segment), trailing_slash, query
        )
        return when(
            page_url.startswith(concat(origin, lit("/"))), normalized
        ).otherwise(address)

    return when(
        address.contains("/."), transform(array(_origin(address)), normalize_url)[0]
    ).otherwise(address)


def _origin(address: Column) -> Column:
    return regexp_extract(address, _ORIGIN, 0)


def _strip_query(address: Column) -> Column:
    has_query = address.contains("?") | address.contains("#")
    return when(has_query, regexp_extract(address, r"\A[^?#]*", 0)).otherwise(address)


def _parent_path(path: Column) -> Column:
    return left(path, length(path) - length(base_name(path)) - 1)
