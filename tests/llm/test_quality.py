"""Quality measures against plain counting, and verdicts on made-up junk."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from matchframe.llm import jobs, quality


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    covered = {j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
    lines, seen = 0, set()
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            lines += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), lines, len(covered)


def test_measures(odd_rows):
    draw = random.Random(3)
    texts = [text for _, text in odd_rows] + ["a b c d e f\n a b c d e\nx\nx\n\n# <|>\x1f"]
    texts += ["".join(draw.choice("ab \n") for _ in range(draw.randint(0, 300))) for _ in range(200)]
    for text in texts:
        assert quality.measure_text(text)[:5] == plain_measures(text)


def test_distance(spark):
    from pyspark.sql import functions as F
    p, q = [0.5, 0.5, 0.0], [0.25, 0.25, 0.5]
    mean = [(a + b) / 2 for a, b in zip(p, q)]
    wanted = np.sqrt(sum(x * np.log2(x / m) for side in (p, q) for x, m in zip(side, mean) if x) / 2)
    arrays = [F.array(*map(F.lit, values)) for values in (p, q, [0.0, 0.0, 1.0])]
    row = spark.range(1).select(quality.jensen_shannon(arrays[0], arrays[1]), quality.jensen_shannon(arrays[0], arrays[0]),
                                quality.jensen_shannon(arrays[0], arrays[2])).first()
    assert tuple(row) == pytest.approx((wanted, 0, 1))


def prose(draw, words=80):
    return " ".join(draw.choice(["the", "of", "and", "river", "stone", "walked", "quiet", f"w{draw.randrange(999)}"]) for _ in range(words)) + "."


def test_junk_goes_and_prose_stays(make_documents, odd_rows):
    draw = random.Random(4)
    good = [(i, prose(draw)) for i in range(150)]
    junk = [(1000, prose(draw).upper()), (1001, prose(draw).replace(" ", " | ")), (1002, "buy now today friends ok " * 30), (1003, "too short")]
    df = make_documents(good + junk + odd_rows + junk[:1] * 300)
    kept = quality.keep_good_documents(df)
    assert kept.columns == df.columns
    assert {row["doc_id"] for row in kept.collect()} == set(range(150))
    report = quality.quality_report(df).collect()
    assert len(report) == df.count()
    assert {row["doc_id"] for row in report if row["kept"]} == set(range(150))


def test_verdicts_do_not_depend_on_the_table(spark):
    """Clean texts without a reference stay, junk goes, alone as among many. All texts are made up."""
    draw = random.Random(5)
    chinese = " ".join("".join(chr(draw.randrange(0x4E00, 0x9FA5)) for _ in range(30)) for _ in range(40))
    common = "der der der die die und und den in von zu das mit sich auf für ist im dem nicht ein eine".split()
    german = " ".join(draw.choice(common) if draw.random() < 0.3 else f"wort{chr(97 + draw.randrange(26))}{chr(97 + draw.randrange(26))}" for _ in range(300))
    strange = " ".join(draw.choice(["als", "auch", "es", "an", "eine", "ein", f"wort{draw.randrange(999)}"]) for _ in range(300))
    few = [(1, chinese, "zh"), (2, chinese, None), (3, german, "de"), (4, german, None), (5, strange, "de"),
           (6, prose(draw, 90).replace(" ", " | "), None)]
    many = few + [(100 + i, prose(draw), "en") for i in range(150)]
    for rows in (few, many):
        report = quality.quality_report(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
        assert {row["doc_id"] for row in report.filter("kept and doc_id < 100").collect()} == {1, 2, 3, 4}


def test_empty_table(make_documents):
    assert quality.quality_report(make_documents([])).count() == 0
    assert quality.keep_good_documents(make_documents([])).count() == 0


def test_job(spark, odd_dir):
    texts = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()
    got = jobs.judge_quality(spark, odd_dir).collect()
    assert sorted((tuple(row[:6]) for row in got), key=repr) == sorted(((i, *plain_measures(text)) for i, text in texts), key=repr)
    for row in got:
        assert row["base_failed"] == (row["n_words"] < 10 or 100 * row["n_repeat_words"] > 20 * row["n_words"])
        assert not (row["kept"] and row["base_failed"])


def test_gibberish_and_numbers_go(spark):
    draw = random.Random(6)
    rows = [(i, kind, lang) for lang in ("en", "de", "fr", "es") for i, kind in enumerate((
        " ".join("".join(draw.choice("bcdfghjklmnp") for _ in range(6)) for _ in range(300)),
        " ".join(str(draw.randrange(10 ** 6)) for _ in range(300))))]
    assert quality.quality_report(spark.createDataFrame(rows, "doc_id long, text string, lang string")).filter("kept").count() == 0


def test_measured_references(spark):
    """Shares over all texts together, capitals included; a text like them is near, others are not."""
    texts = ["The river and the stone", "the " * 20 + "END", None, ""]
    rows = [(i, text, "en") for i, text in enumerate(texts)] + [(9, "no reference", "xx")]
    measured = quality.measure_references(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert measured.keys() == {"en"}
    common = dict(zip(quality.COMMON_WORDS["en"].split(), measured["en"].common))
    assert common["the"] == pytest.approx(22 / 26) and common["and"] == pytest.approx(1 / 26)
    letters = "".join(text or "" for text in texts)
    assert measured["en"].classes[quality.CLASSES.index("upper")] == pytest.approx(4 / len(letters))
    assert sum(measured["en"].classes) == pytest.approx(1) == sum(measured["en"].common)
    draw = random.Random(7)
    trusted = spark.createDataFrame([(i, prose(draw), "en") for i in range(50)], "doc_id long, text string, lang string")
    own = quality.measure_references(trusted)
    fresh = spark.createDataFrame([(1, prose(draw, 300), "en"), (2, "der die das " + "wort " * 300, "de")], "doc_id long, text string, lang string")
    near, unknown = quality.quality_report(fresh, own).orderBy("doc_id").collect()
    assert near["class_distance"] < 0.05 and near["word_distance"] < 0.15
    assert unknown["class_distance"] is None and unknown["word_distance"] is None
