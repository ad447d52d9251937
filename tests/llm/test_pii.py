"""Personal data against the plain patterns, and disguises mapped back.

All addresses and numbers are made up for the tests."""

import hashlib
import random
import re

import pytest

from matchframe.llm import jobs, pii


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_patterns(text):
    """The four patterns as regular expressions over the whole text."""
    text = text or ""
    digits = lambda s: re.sub(r"[^0-9]", "", s)
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(part) <= 255 for part in m[0].split("."))]
    found += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
              if 14 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))]
    found += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= len(digits(m[0])) <= 15]
    return sorted(found)


def test_plain_spans_on_random_texts():
    draw = random.Random(6)
    for alphabet in ("ab.@-1 ", "0123456789", "12. ", "+12 ().-3", "4111 -١é"):
        for _ in range(3000):
            text = "".join(draw.choice(alphabet) for _ in range(draw.randint(0, 40)))
            assert pii.plain_spans(text) == plain_patterns(text), repr(text)


def test_long_runs_take_linear_time():
    for text in ("a" * 300_000, "1" * 300_000, "1.2." * 60_000, "+1 " * 60_000, "a@" * 100_000, "one " * 60_000,
                 "one 2 dot " * 30_000, "one 1" + " " * 300_000, "one two " + "1" * 300_000 + "x"):
        pii.personal_spans(text)


@pytest.mark.parametrize("text,found,kind", [
    ("ask jo.roe (at) example [dot] com today", "jo.roe (at) example [dot] com", "email"),
    ("é ask jo at mail dot example dot com", "jo at mail dot example dot com", "email"),
    ("Frag jo@example dot com dazu", "jo@example dot com", "email"),
    ("Frag jo@example[dot]com dazu", "jo@example[dot]com", "email"),
    ("Frag jo[at]example.com dazu", "jo[at]example.com", "email"),
    ("\U0001F600 ｊｏ＠ｅｘａｍｐｌｅ．com", "ｊｏ＠ｅｘａｍｐｌｅ．com", "email"),
    ("call plus four nine, one seven one five five five one two!", "plus four nine, one seven one five five five one two", "phone"),
    ("call +49 one seven six 5551234 now", "+49 one seven six 5551234", "phone"),
    ("call plus 49 one seven six 5551234 now", "plus 49 one seven six 5551234", "phone"),
    ("card 4111 1111 one one one one 1111 ok", "4111 1111 one one one one 1111", "card"),
    ("ip one nine two dot one six eight dot zero dot one there", "one nine two dot one six eight dot zero dot one", "ip"),
    ("ip 192.168.zero.one there", "192.168.zero.one", "ip"),
    ("ip acht [dot] acht [dot] vier [dot] 4 da", "acht [dot] acht [dot] vier [dot] 4", "ip"),
    ("ip ١٠.0.0.1 there", "١٠.0.0.1", "ip"),
    ("ip 192[.]168[.]0[.]1 there", "192[.]168[.]0[.]1", "ip"),
    ("ask jo[@]example[.]com today", "jo[@]example[.]com", "email"),
    ("a jo arroba example punto com ya", "jo arroba example punto com", "email"),
    ("a jo arobase example point fr, merci", "jo arobase example point fr", "email"),
    ("an jo at example punkt de, bitte", "jo at example punkt de", "email"),
    ("an jo (at) example (punkt) de, bitte", "jo (at) example (punkt) de", "email"),
    ("ask 𝐣𝐨@𝐞𝐱𝐚𝐦𝐩𝐥𝐞.𝐜𝐨𝐦 today", "𝐣𝐨@𝐞𝐱𝐚𝐦𝐩𝐥𝐞.𝐜𝐨𝐦", "email"),
    ("ask jo@exam\u200bple.com today", "jo@exam\u200bple.com", "email"),
    ("ask jo@\u200b\u200bexample\u2060.com today", "jo@\u200b\u200bexample\u2060.com", "email"),
    ("ask һelp@ɡood.com today", "һelp@ɡood.com", "email"),
])
def test_disguises_are_found_in_place(text, found, kind):
    (start, number, end, disguised), = pii.personal_spans(text)
    assert (text[start:end], pii.KINDS[number], disguised) == (found, kind, 1)


def test_clean_texts_have_none():
    for text in (None, "", "Look at the dot.", "one two three", "Привет, как дела?", "un deux trois quatre cinq", "one of 20 000 000 000 000", "plus 1 000 000 000 euros", "version one dot two dot three", "1.2.3 and 4-5",
                 "We met at that point in time.", "Look at example.com (etc.)", "Le point de vue, at last", "Der Punkt ist: at home", "می\u200cخواهم 🧑\u200d💻"):
        assert pii.personal_spans(text) == []


def test_job(spark, odd_dir):
    wanted = []
    for doc_id, text in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect():
        spans = plain_patterns(text)
        digest = hashlib.sha256(",".join(f"{pii.KINDS[kind]}:{a}:{b}" for a, kind, b in spans).encode()).hexdigest()
        wanted.append((doc_id, *[sum(span[1] == i for span in spans) for i in range(4)], digest))
    got = jobs.find_personal_data(spark, odd_dir).collect()
    assert sorted((tuple(row[:6]) for row in got), key=repr) == sorted(wanted, key=repr)
