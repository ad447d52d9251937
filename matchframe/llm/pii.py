"""Personal data in texts, also where it is disguised.

Plain e-mail addresses, IP addresses, card and phone numbers are matched in the
text as it stands. Then small transducers rewrite disguises: lookalike letters
become Latin ones, spelled-out digits become digits, "(at)" and "dot" become
signs. They record which source characters each piece came from, so what is
found in the rewritten text is reported at its place in the original.
"""

from __future__ import annotations

import itertools
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

EMAIL_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
EMAIL_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Greedy runs never give back here, and start where a run of digits starts, so
# that long runs take linear time.
NUMBERS = re.compile(r"[0-9][0-9.]*+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGITS = re.compile(r"[^0-9]+")

# Cyrillic, Greek, Armenian and phonetic letters that look like Latin ones, and what they look like.
LOOKALIKES = dict(zip("аеорсухіјѕкмтвнһԁԛԝӏАЕОРСУХІЈЅКМТВНαονρικτΑΒΕΗΙΚΜΝΟΡΤΥΧΖոսօհɡɑɩ",
                      "aeopcyxijskmtbhhdqwlAEOPCYXIJSKMTBHaovpiktABEHIKMNOPTYXZnuohgai"))
# Letter-like signs, circled, mathematical and full-width characters. Unicode says which letters they stand for.
STYLED_RANGES = ((0x2100, 0x2150), (0x2460, 0x2500), (0x1D400, 0x1D800), (0xFF01, 0xFF5F))
# Characters without width, which part what a reader sees as one.
UNSEEN = "\u200b\u200c\u200d\u2060\ufeff"

# The digits 0 to 9 in English, German, French and Spanish.
DIGIT_WORDS = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
DIGIT_OF = {word: str(digit) for words in DIGIT_WORDS for digit, word in enumerate(words.split())}
# The shortest identifier, an IP address, has so many digits, and the longest IP address so many.
LEAST_DIGITS = 4
MOST_IP_DIGITS = 12

_DIGIT_WORD = "(?:" + "|".join(sorted(DIGIT_OF, key=len, reverse=True)) + ")"
_DOT = r"(?:\s?[\[({<]\s?dot\s?[\])}>]\s?|\s+dot\s+)"
# Numbers of words and digits, as in "+49 one seven six 555", "one dot 2 dot ..."
SPELLED = re.compile(rf"\b(?:plus[ \n]+)?(?:{_DIGIT_WORD}|[0-9]++)(?:(?:[ ,.\n()-]{{1,3}}|{_DOT})(?:{_DIGIT_WORD}|[0-9]++))+\b", re.IGNORECASE)
SPELLED_PART = re.compile(rf"{_DIGIT_WORD}|[0-9]++", re.IGNORECASE)
# Lower-cases ASCII and turns its punctuation into spaces.
PLAIN_WORDS = bytes(ord(chr(i).lower()) if chr(i).isalnum() or i > 127 else 32 for i in range(128)) + bytes(range(128, 256))
SPELLED_BYTES = frozenset(form.encode().translate(PLAIN_WORDS) for word in DIGIT_OF for form in (word, word.upper()))
# Signs and words in brackets stand for the sign wherever they are; a word alone only where the rest is like an address.
SIGNS_IN_BRACKETS = tuple(f"{left}{sign}{right}" for sign in ".@" for left, right in ("[]", "()", "{}", "<>"))
BRACKETED_AT = re.compile(r"[\[({<]\s?(?:at|arroba|arobase)", re.IGNORECASE)
_BRACKETED_DOT = r"\s?[\[({<]\s?(?:dot|punto|point|punkt|\.)\s?[\])}>]\s?"
AT = re.compile(
    r"\s?[\[({<]\s?(?:at|arroba|arobase|@)\s?[\])}>]\s?"
    rf"|\s+at\s+(?=[a-z0-9-]+(?:\s+(?:dot|punkt)\s+|{_BRACKETED_DOT})[a-z])"
    rf"|\s+(?:arroba|arobase)\s+(?=[a-z0-9-]+(?:\s+(?:dot|punto|point)\s+|{_BRACKETED_DOT}|\.)[a-z])", re.IGNORECASE)
DOT = re.compile(rf"{_BRACKETED_DOT}|\s+dot\s+(?=[a-z0-9])", re.IGNORECASE)
# "Point" and the like are common words: they are signs only in texts that spell the at sign in their language.
FOREIGN_DOT = re.compile(rf"{_BRACKETED_DOT}|\s+(?:dot|punto|point|punkt)\s+(?=[a-z0-9])", re.IGNORECASE)


def _lookalike_table() -> dict[int, str]:
    """Single characters to rewrite: lookalikes, styled ASCII, other digits, and those without width."""
    table = {ord(char): latin for char, latin in LOOKALIKES.items()} | dict.fromkeys(map(ord, UNSEEN), "")
    for point in itertools.chain.from_iterable(itertools.starmap(range, STYLED_RANGES)):
        plain = unicodedata.normalize("NFKC", chr(point))
        if len(plain) == 1 and "!" <= plain <= "~":
            table[point] = plain
    for point in range(0x660, 0x1000):
        if unicodedata.category(chr(point)) == "Nd":
            table[point] = str(unicodedata.decimal(chr(point)))
    return table


LOOKALIKE_TABLE = _lookalike_table()
FIRST_LOOKALIKE = min(LOOKALIKE_TABLE)
LOOKALIKE = re.compile("[" + "".join(re.escape(chr(point)) for point in LOOKALIKE_TABLE) + "]")


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """An address has one @, so each @ is looked at once, with the name before it."""
    done, at = 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > done and text[begin - 1] in EMAIL_NAME:
            begin -= 1
        host = EMAIL_HOST.match(text, at + 1) if begin < at else None
        done = host.end() if host else at + 1
        if host:
            yield begin, done
        at = text.find("@", done)


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of all identifiers, kinds numbered as in KINDS."""
    spans = [(begin, 0, end) for begin, end in _emails(text)]
    spans += [(m.start(), 1, m.end()) for numbers in NUMBERS.finditer(text) if numbers[0].count(".") >= 3
              for m in IP.finditer(text, numbers.start(), numbers.end())
              if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split("."))]
    for match in CARD.finditer(text):
        if match.end() - match.start() >= 14:
            digits = NOT_DIGITS.sub("", match[0])
            if 14 <= len(digits) <= 19 and _luhn(digits):
                spans.append((match.start(), 2, match.end()))
    spans += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(NOT_DIGITS.sub("", m[0])) <= 15]
    return sorted(spans)


def _has_spelled_number(words: list[bytes]) -> bool:
    """Whether a digit word stands next to another, a number or a "dot"."""
    spelled = bytes(map(SPELLED_BYTES.__contains__, words))
    at = spelled.find(1)
    while at >= 0:
        if any(word in SPELLED_BYTES or word == b"dot" or word.isdigit() for word in (*words[max(at - 1, 0):at], *words[at + 1:at + 2])):
            return True
        at = spelled.find(1, at + 1)
    return False


def _spelled_digits(text: str, begin: int, end: int) -> list[tuple[int, int, str]]:
    """What the words in a number of words and digits stand for."""
    parts = [(m.start(), m.end(), DIGIT_OF.get(m[0].lower())) for m in SPELLED_PART.finditer(text, begin, end)]
    size = sum(1 if digit else upto - start for start, upto, digit in parts)
    if size < LEAST_DIGITS or not any(digit for _, _, digit in parts):
        return []
    found = [(begin, parts[0][0], "+")] if parts[0][0] > begin else []
    last = None  # where the word before ends
    for start, upto, digit in parts:
        if digit:
            gap = "" if last is None else text[last:start]
            # What parts two words belongs to the second, but for the dots of an IP address.
            dotted = "dot" in gap.lower() or gap == "." and size <= MOST_IP_DIGITS
            found.append((start if dotted else start - len(gap), upto, digit))
        last = upto if digit else None
    return found


def rewrites(text: str) -> list[tuple[int, int, str]]:
    """Disjoint source ranges and what they stand for, in order."""
    found = []
    if not text.isascii():
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        if (points >= FIRST_LOOKALIKE).any():
            found += [(m.start(), m.end(), LOOKALIKE_TABLE[ord(m[0])]) for m in LOOKALIKE.finditer(text)]
    # The patterns are slow; these looks at the plain words tell where one can match.
    plain = text.encode("utf-8", "surrogatepass").translate(PLAIN_WORDS)
    dot, signs = b" dot " in plain, any(sign in text for sign in SIGNS_IN_BRACKETS)
    foreign = b" arroba " in plain or b" arobase " in plain or b" at " in plain and b" punkt " in plain
    if signs or foreign or b" at " in plain and (dot or BRACKETED_AT.search(text)):
        found += [(m.start(), m.end(), "@") for m in AT.finditer(text)]
    if signs or foreign or dot:
        found += [(m.start(), m.end(), ".") for m in (FOREIGN_DOT if foreign else DOT).finditer(text)]
    if _has_spelled_number(plain.split()):
        for run in SPELLED.finditer(text):
            found += _spelled_digits(text, run.start(), run.end())
    found.sort()
    disjoint, done = [], 0
    for begin, end, replacement in found:
        if begin >= done:
            disjoint.append((begin, end, replacement))
            done = end
    return disjoint


def disguised_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)``, in the source, of what shows only when rewritten."""
    changes = rewrites(text)
    if not changes:
        return []
    pieces, places, done, length = [], [], 0, 0  # places: where a piece starts in the result, its source range
    for begin, end, replacement in changes:
        for piece, a, b in ((text[done:begin], done, begin), (replacement, begin, end)):
            if piece:
                pieces.append(piece)
                places.append((length, a, b, piece is replacement))
                length += len(piece)
        done = end
    pieces.append(text[done:])
    places.append((length, done, len(text), False))
    starts = [place[0] for place in places]
    spans = []
    for start, kind, end in plain_spans("".join(pieces)):
        first, last = bisect_right(starts, start) - 1, bisect_right(starts, end - 1) - 1
        if last > first or places[first][3]:  # two pieces of the source have a change between them
            at, begin, _, changed = places[first]
            source_start = begin if changed else begin + start - at
            at, begin, upto, changed = places[last]
            spans.append((source_start, kind, upto if changed else begin + end - at))
    return spans


def personal_spans(text: str | None) -> list[list[int]]:
    """All spans as ``[start, kind, end, disguised]``, by start and kind. A
    disguised one that overlaps a plain one is left out. Null is the empty text."""
    plain = plain_spans(text or "")
    spans = [[*span, 0] for span in plain]
    starts = [span[0] for span in plain]
    reach = [0]
    for span in plain:
        reach.append(max(reach[-1], span[2]))
    for start, kind, end in disguised_spans(text or ""):
        before = bisect_right(starts, end - 1)  # plain spans that start before this one ends
        if reach[before] <= start:
            spans.append([start, kind, end, 1])
    return sorted(spans)


def find_personal_data(text: Column) -> Column:
    """Array of ``start, kind, end`` (code points, end exclusive) and
    ``disguised``, for each text, in order of start and kind. A null, empty or clean
    text has an empty array; every row is judged by itself."""
    @F.pandas_udf("array<array<bigint>>")
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([personal_spans(text) for text in texts], dtype=object)

    kinds = F.array(*map(F.lit, KINDS))
    return F.transform(find(text), lambda span: F.struct(
        span[0].alias("start"), F.get(kinds, span[1].cast("int")).alias("kind"), span[2].alias("end"),
        (span[3] == 1).alias("disguised")))
