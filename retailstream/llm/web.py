"""Column expressions for parsing URLs and extracting text from HTML."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

URL_PARTS_PATTERN = "://([^/?#]*)([^?#]*)([^#]*)"

HIDDEN_HTML_PATTERN = r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1\s*>|\z))"
# Inline elements do not break a line. Every other tag is treated as a line break.
INLINE_TAG_PATTERN = r"(?i)</?(?:a|abbr|b|cite|code|em|font|i|mark|q|s|small|span|strong|sub|sup|time|u)\b[^<>]*+>"
BLOCK_TAGS_PATTERN = r"<[/!A-Za-z][^<>]*+>(?:\s*+<[/!A-Za-z][^<>]*+>)*+"


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased.

    The result is empty if the URL has no ``://``.
    """
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host to the next ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def url_query(url: Column) -> Column:
    """Extract the query string, including the leading ``?`` and excluding any fragment."""
    return _extract_url_part(url, 3)


def html_to_text(html: Column) -> Column:
    """Extract the text from HTML, with one line per block element. HTML entities are not decoded."""
    visible = F.regexp_replace(
        F.regexp_replace(html, HIDDEN_HTML_PATTERN, ""), INLINE_TAG_PATTERN, ""
    )
    return F.array_join(F.array_remove(F.split(visible, BLOCK_TAGS_PATTERN), ""), "\n")


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), URL_PARTS_PATTERN, group)
