"""Column expressions that read counts from stored pages and entries from stored feeds.

All of them are native Spark expressions (regular expressions and the built-in XML reader), so
they run inside whole-stage code generation with no Python in the data path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Title suffix that the registry's "newest entries" feed appends to each entry name.
TITLE_MARKER = " added to the index"

# Parts of a page that never hold the visible count: comments and script elements. An
# unterminated comment or script runs to the end of the page. Matching both in one pattern
# scans the page once, left to right, so a comment inside a script (or the reverse) is
# handled the way a browser would. A mark takes their place, so text before and after one stays apart.
_HIDDEN = r"(?is)<!--.*?(?:-->|$)|<script\b[^>]*>.*?(?:</script\s*>|$)"
# The first start tag named p (not pre, param, ...).
_FIRST_P = r"(?i)<p(?=[\s/>])"
# The first start tag named strong after that, and the text up to the next tag.
_STRONG_TEXT = r"(?is)<strong(?:[\s/][^>]*)?>([^<]*)"


def html_count(html: Column, p_tag: str = _FIRST_P, count_tag: str = _STRONG_TEXT) -> Column:
    """The integer in the first ``<strong>`` that follows the first ``<p>`` start tag.

    The text between the tag's end and the next ``<`` (or the page's end), with white space
    trimmed, must be ASCII digits fitting 64 bits; anything else, thousands separators included,
    gives NULL, as do pages without the tags, empty or NULL pages. Broken markup is not repaired.
    """
    visible = F.regexp_replace(html, _HIDDEN, "<!>")
    at = F.regexp_instr(visible, F.lit(p_tag))
    tail = F.when(at > 0, F.substr(visible, at))
    text = F.regexp_replace(F.regexp_extract(tail, count_tag, 1), r"^\s+|\s+$", "")
    return digits_to_bigint(text)


def digits_to_bigint(text: Column, signed: bool = False) -> Column:
    """ASCII digits to BIGINT (after a ``-`` too with ``signed``); any other text and what overflows 64
    bits gives NULL, never an error. ``\\z`` is the very end: ``$`` also matches before a last line end."""
    digits = F.when(text.rlike(r"\A-?[0-9]+\z" if signed else r"\A[0-9]+\z"), text)
    return digits.try_cast("bigint")


def strip_marker(title: Column, marker: str = TITLE_MARKER) -> Column:
    """Remove every occurrence of the literal ``marker`` (case-sensitive, no trimming)."""
    return F.replace(title, F.lit(marker), F.lit(""))


_MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
_RFC822 = (r"^(\d{1,2}) (" + _MONTHS + r") (\d{4}) (\d{2}:\d{2}:\d{2}) (GMT|UT|Z|[+-]\d{4})$")
_ISO = r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2})(Z|[+-]\d{2}:\d{2})$"
_WEEKDAY = r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun),\s*"


def _offset_minutes(zone: Column) -> Column:
    """Minutes east of UTC for ``GMT``/``UT``/``Z``, ``+HHMM`` or ``+HH:MM``."""
    digits = F.regexp_replace(zone, ":", "")
    sign = F.when(F.substring(digits, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    hours = F.substring(digits, 2, 2).cast("int")
    minutes = F.substring(digits, 4, 2).cast("int")
    return F.when(zone.isin("GMT", "UT", "Z"), F.lit(0)).otherwise(sign * (hours * 60 + minutes))


def feed_time(raw: Column) -> Column:
    """A feed item's publication time as UTC wall clock (``TIMESTAMP_NTZ``), or NULL.

    Accepts RFC 822 ``d MMM yyyy HH:mm:ss`` with ``GMT``, ``UT``, ``Z`` or ``+HHMM``, optionally
    after an English weekday and comma (not checked against the date), and ISO
    ``yyyy-MM-ddTHH:mm:ss`` with ``Z`` or ``+HH:MM``. Impossible dates and other text give NULL.
    """
    s = F.regexp_replace(F.regexp_replace(raw, r"^\s+|\s+$", ""), _WEEKDAY, "")
    rfc_local = F.concat_ws(" ", F.regexp_extract(s, _RFC822, 1), F.regexp_extract(s, _RFC822, 2),
                            F.regexp_extract(s, _RFC822, 3), F.regexp_extract(s, _RFC822, 4))
    rfc = F.try_to_timestamp(rfc_local, F.lit("d MMM yyyy HH:mm:ss"))
    iso_local = F.concat_ws(" ", F.regexp_extract(s, _ISO, 1), F.regexp_extract(s, _ISO, 2))
    iso = F.try_to_timestamp(iso_local, F.lit("yyyy-MM-dd HH:mm:ss"))
    local = F.when(s.rlike(_RFC822), rfc).when(s.rlike(_ISO), iso)
    zone = F.when(s.rlike(_RFC822), F.regexp_extract(s, _RFC822, 5)).when(s.rlike(_ISO), F.regexp_extract(s, _ISO, 3))
    utc = local - F.make_dt_interval(F.lit(0), F.lit(0), _offset_minutes(zone))
    return utc.cast("timestamp_ntz")


# What the built-in XML parser reads of each of the channel's items.
ITEM_FIELDS = ("title", "pubDate")
FEED_OPTIONS = {"ignoreSurroundingSpaces": "false", "mode": "PERMISSIVE"}
# A document whose root element is rss: optional declaration, comments and doctype first.
_RSS_ROOT = r"(?s)^\s*(<\?xml[^>]*\?>\s*)?((<!--.*?-->|<!DOCTYPE[^>]*>)\s*)*<rss[\s>/]"
# ... and that ends with the root's end tag (a document cut off after its channel is not whole).
_RSS_END = r"(?s)</rss\s*>\s*(<!--.*?-->\s*)*$"


def parse_feed(xml: Column, fields: Sequence[str] = ITEM_FIELDS) -> Column:
    """Items of an RSS 2.0 document as an array of structs with ``fields`` (texts), or NULL.

    NULL when the text is not a well-formed XML document whose root is ``rss`` with a
    ``channel`` child (cut-off documents and HTML error pages included); an empty array for a
    channel without items. Entities and character references are decoded and CDATA unwrapped;
    surrounding spaces are kept.
    """
    items_type = f"array<struct<{', '.join(f'{f}: string' for f in fields)}>>"
    doc = F.from_xml(xml, f"channel struct<item: {items_type}>", FEED_OPTIONS)
    ok = xml.rlike(_RSS_ROOT) & xml.rlike(_RSS_END) & doc.isNotNull() & doc["channel"].isNotNull()
    items = F.coalesce(doc["channel"]["item"], F.array().cast(items_type))
    return F.when(ok, items)
