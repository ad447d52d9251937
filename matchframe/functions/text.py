"""Column expressions for names and free text, built from Spark built-ins.

Two notions of "white space" appear in the product: the web form trims and
tests names with JavaScript rules, while the API strips names with Python
rules. Both are spelled out as regex character classes (Java syntax).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters JavaScript's String.prototype.trim() and regex \s treat as white space.
JS_WHITESPACE = r"\t\n\x0B\f\r \u00A0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000\uFEFF"

# Characters Python's str.strip() removes by default (str.isspace()).
PY_WHITESPACE = r"\t\n\x0B\f\r\x1C-\x1F \x85\u00A0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"


def strip_chars(col: Column, char_class: str) -> Column:
    """Remove leading and trailing characters of a regex character class."""
    return F.regexp_replace(col, f"^[{char_class}]+|[{char_class}]+$", "")


def js_trim(col: Column) -> Column:
    """Trim as the web form does (JavaScript ``trim``)."""
    return strip_chars(col, JS_WHITESPACE)


def py_strip(col: Column) -> Column:
    """Strip as the API does (Python ``str.strip``)."""
    return strip_chars(col, PY_WHITESPACE)


def ascii_lower(col: Column) -> Column:
    """Lower-case ASCII letters only; every other character is kept."""
    return F.translate(col, ASCII_UPPER, ASCII_LOWER)


# The web form's accepted characters for a player name: ASCII letters, white space, dots, hyphens.
NAME_PATTERN = rf"^[A-Za-z{JS_WHITESPACE}.-]*$"


def is_valid_player_name(name: Column) -> Column:
    """The web form's rule: trimmed length >= 3, a space in the text as typed,
    and only ASCII letters, white space, dots and hyphens."""
    return (
        (F.length(js_trim(name)) >= 3)
        & (F.instr(name, " ") > 0)
        & name.rlike(NAME_PATTERN)
    )


def format_player_name(name: Column) -> Column:
    """Format a typed name the way the web form sends it.

    The name is trimmed and split on every single space; each word but the
    last becomes upper-case first letter plus lower-case rest, and the last
    word becomes its upper-case initial and a dot.
    """
    words = F.split(js_trim(name), " ", -1)
    last = F.size(words) - 1

    def shape(word: Column, idx: Column) -> Column:
        head = F.upper(F.substring(word, 1, 1))
        rest = F.lower(F.substring(word, 2, 1 << 30))
        return F.when(idx < last, F.concat(head, rest)).otherwise(F.concat(head, F.lit(".")))

    return F.array_join(F.transform(words, shape), " ")
