"""Column expressions for parsing URLs and extracting visible text from HTML."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# HTML elements that start a new line.
BLOCK_TAGS = (
    "p|br|li|div|h[1-6]|ul|ol|dl|dt|dd|tr|td|th|table|title|hr|pre|blockquote|form|figure"
    "|nav|header|footer|main|section|article|aside"
)
# An unclosed comment, script or style extends to the end of the page.
LINE_BREAK_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script\s*>|\z)|style\b.*?(?:</style\s*>|\z)"
    rf"|/?(?:{BLOCK_TAGS})\b[^<>]*>)"
)
INLINE_TAG_PATTERN = r"<[/!?a-zA-Z][^<>]*>"
# The most common HTML entities. The ampersand comes last to avoid double decoding.
HTML_ENTITIES = {
    "&nbsp;": " ",
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&copy;": "©",
    "&middot;": "·",
    "&amp;": "&",
}


def extract_url_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, with ASCII letters lowercased.

    Returns an empty string if the URL has no ``://``.
    """
    host = F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``, or an empty string if there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def extract_visible_text(html: Column | str) -> Column:
    """Strip markup, comments, scripts and styles from HTML, inserting a line break at each block element."""
    text = F.regexp_replace(
        F.regexp_replace(html, LINE_BREAK_PATTERN, "\n"), INLINE_TAG_PATTERN, ""
    )
    for entity, character in HTML_ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text
