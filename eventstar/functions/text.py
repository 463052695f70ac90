"""HTML and paragraph cleaning of free text (event descriptions, pages, documents)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Entities decoded by the cleaning, in the order they are replaced. The replacements run
# one after another, so '&amp;lt;' becomes '&lt;' and then '<'; '&#39;' stays.
ENTITIES = [
    ("&nbsp;", " "),
    ("&amp;", "&"),
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&quot;", '"'),
]

# White space collapsed by the cleaning: space, tab, line feed, carriage return,
# form feed and vertical tab (not U+00A0).
WHITESPACE_RUN = "[ \\t\\n\\r\\f\\x0B]+"
PILCROW = "¶"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tags_to_space(col) -> Column:
    """Each non-empty tag ``<[^>]+>`` becomes one space."""
    return F.regexp_replace(_col(col), "<[^>]+>", " ")


def delete_tags(col) -> Column:
    """Every tag ``<[^>]*>`` is removed, empty ``<>`` included; nothing else changes."""
    return F.regexp_replace(_col(col), "<[^>]*>", "")


def decode_entities(col) -> Column:
    """Replace the five entities in order (&nbsp; &amp; &lt; &gt; &quot;); others stay."""
    out = _col(col)
    for entity, text in ENTITIES:
        out = F.replace(out, F.lit(entity), F.lit(text))
    return out


def collapse_whitespace(col) -> Column:
    """Runs of white space become one space; the result is trimmed."""
    return F.trim(F.regexp_replace(_col(col), WHITESPACE_RUN, " "))


def dedupe_paragraphs(col) -> Column:
    """Split at runs of line feeds, trim U+0020 from each piece, drop empty and repeated
    pieces (first one kept) and join the rest with a pilcrow. NULL stays NULL."""
    pieces = F.transform(F.split(_col(col), "\n+"), lambda p: F.trim(p))
    kept = F.array_distinct(F.filter(pieces, lambda p: F.length(p) > 0))
    return F.array_join(kept, PILCROW)


def clean_description(col) -> Column:
    """The description cleaning: tags to spaces, entities decoded, white space collapsed.

    Collapsing runs after tag and entity handling, so it also removes every line
    feed; paragraph dedup (``dedupe_paragraphs``) is a separate step for raw text.
    """
    return collapse_whitespace(decode_entities(tags_to_space(col)))
