"""Expressions for written feedback. A blank is a space, tab, CR or LF, and nothing else."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLANKS = r" \t\r\n"


def has_content(text: Column) -> Column:
    """True if the text holds anything besides blanks; false for null."""
    return F.coalesce(text.rlike(f"[^{_BLANKS}]"), F.lit(False))


def normalize(text: Column | str) -> Column:
    """Lower-case the text, turn each run of blanks into one space and trim it."""
    return F.trim(F.regexp_replace(F.lower(text), f"[{_BLANKS}]+", " "))


def word_count(texts: Column | str) -> Column:
    """The number of blank-separated words in a text or in a list of texts; null has none."""
    return F.regexp_count(F.concat_ws(" ", texts), F.lit(f"[^{_BLANKS}]+")).cast("long")


def words(text: Column | str) -> Column:
    """The lower-cased runs of letters in a text, in any script."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}]+"), 0)
