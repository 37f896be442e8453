"""Text cleaning for mail bodies, as column expressions.

The chain reduces a mail to lower-case body words:

1. remove every line feed;
2. lower-case, and keep the first longest ``<body> ... </body>`` stretch that
   holds no other line terminator (CR, U+0085, U+2028, U+2029); without
   such a stretch the text is kept as after step 1, *not* lower-cased;
3. replace each HTML tag or comment opener with one space;
4. remove ``-`` and ``=``;
5. remove all ASCII punctuation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.parsing import PUNCT_PATTERN

# Java's '.' stops at line terminators, so this finds a body on one line.
BODY_PATTERN = r"<body>.*</body>"
# '<', then '!--', a letter or '/'+letter, then anything but '>', then '>'.
# No group repeats: Java's matcher recurses on those, and a long tag would overflow its stack.
TAG_PATTERN = r"<(?:!--|/?[A-Za-z])[^>]*>"
# Runs of Unicode white space separate terms.
UNICODE_SPACE_PATTERN = r"(?U)\s+"


def remove_line_feeds(c: Column) -> Column:
    return F.regexp_replace(c, "\n", "")


def html_body(c: Column) -> Column:
    lowered = F.lower(c)
    return F.when(lowered.rlike(BODY_PATTERN), F.regexp_extract(lowered, BODY_PATTERN, 0)).otherwise(c)


def strip_tags(c: Column) -> Column:
    return F.regexp_replace(c, TAG_PATTERN, " ")


def remove_dashes_equals(c: Column) -> Column:
    return F.regexp_replace(c, "[-=]", "")


def remove_punctuation(c: Column) -> Column:
    return F.regexp_replace(c, PUNCT_PATTERN, "")


def clean_mail_text(c: Column) -> Column:
    """Apply the whole cleaning chain to a text column."""
    return remove_punctuation(remove_dashes_equals(strip_tags(html_body(remove_line_feeds(c)))))


def terms(c: Column) -> Column:
    """Lower-case terms: maximal runs of non-white-space characters."""
    return F.filter(F.split(F.lower(c), UNICODE_SPACE_PATTERN), lambda t: t != "")
