"""String functions: card masking, prefixes, tokenising, case and Base64."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feedback lexicons: the words counted as good and as bad.
GOOD_WORDS = ("happy", "good", "helpful")
BAD_WORDS = ("angry", "sad", "bad")


def mask_card(card: Column) -> Column:
    """Replace the first run of 12 consecutive ASCII digits with 12 stars.

    Only the leftmost run is masked; later digits stay.  A number written in
    groups (``1234-5678-...``) has no 12-digit run and is left as it is; null
    stays null.
    """
    return F.regexp_replace(card, r"(?s)^(.*?)[0-9]{12}", "$1************")


def starts_with_ignore_case(c: Column, prefix: str) -> Column:
    """True when ``c`` starts with ``prefix`` in any letter case; null gives false."""
    return F.coalesce(F.lower(F.substring(c, 1, len(prefix))) == prefix.lower(), F.lit(False))


def starts_with_exact(c: Column, prefix: str) -> Column:
    """Case-sensitive prefix test with no trimming; null gives false."""
    return F.coalesce(c.startswith(prefix), F.lit(False))


def initial_code(c: Column) -> Column:
    """Upper-cased first character followed by ``***`` (``Chennai`` -> ``C***``)."""
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lit("***"))


def base64_text(c: Column) -> Column:
    """Standard Base64 of the UTF-8 bytes, padded, with no line breaks."""
    return F.regexp_replace(F.base64(F.encode(c, "UTF-8")), "[\r\n]", "")


def words(text: Column) -> Column:
    """Distinct words of a text.

    Every character that is not an ASCII letter or a plain space is deleted
    (so ``good-bad`` becomes ``goodbad``), the rest is lower-cased and split
    on runs of spaces; each word is kept once.  Null text gives null.
    """
    tokens = F.split(F.lower(F.regexp_replace(text, "[^a-zA-Z ]", "")), " +")
    return F.array_distinct(F.filter(tokens, lambda w: w != ""))


def sentiment_of(word: Column, good=GOOD_WORDS, bad=BAD_WORDS) -> Column:
    return F.when(word.isin(*good), F.lit("good")).when(word.isin(*bad), F.lit("bad"))
