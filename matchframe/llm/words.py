"""Word and letter-case expressions shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of anything but the ASCII white space characters (\s in Java means no others).
SPACED_WORD = r"\S+"


def whole_text(text: Column) -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and leave every other letter as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def spaced_word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.regexp_count(whole_text(text), F.lit(SPACED_WORD)).cast("long")
