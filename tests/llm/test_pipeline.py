"""All pipeline stages on odd rows that carry columns named as the stages' own."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from matchframe.llm import html_text, mixing, secrets
from matchframe.llm.words import spaced_word_count

# Names that the operators use inside.
CLASHING = ("shard slot size record document document_key text_hash fingerprint component measured kept classes ticket ranges "
            "copies copy order piece mix_record target hit_id blob findings template template_host host page found items").split()

# Texts made up for the tests.
PROSE = ("The river was in flood and the people of the town had to leave it for a day with all that they owned, "
         "as happens in many a place by the sea.")
BENCHMARK = "one two three four five six seven eight nine ten"
ROWS = [
    (1, PROSE, "en", "a"), (1, PROSE, "en", "a"), (2, PROSE, "en", "b"), (3, None, None, None), (4, "", None, "b"),
    (None, "Nobody knows how old this harbour is, but its walls were built before any of the houses around it stood.", None, None),
    (5, "word " * 100_000, "xx", "b"), (6, f"Count with me, children, slowly and loudly: {BENCHMARK}.", "en", "c"),
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = spark.createDataFrame(ROWS, "doc_id long, text string, lang string, source string")
    return rows.select("*", *[F.lit(f"own {name}").alias(name) for name in CLASHING])


def _own_columns_stay(rows, but=()):
    for row in rows:
        assert all(row[name] == f"own {name}" for name in CLASHING if name not in but)


def test_stages_keep_columns_and_survive_odd_rows(spark, documents, tmp_path):
    spark.createDataFrame([(1, BENCHMARK), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = documents
    left = []
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        assert stage(spark, documents.limit(0), str(tmp_path)).count() == 0
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        rows = docs.collect()
        assert set(docs.columns) == set(documents.columns)
        _own_columns_stay(rows, but=("shard",) if name == "sharding" else ())
        left.append({row["doc_id"] for row in rows})
    assert left[0] == {1, 2, None, 6} and left[1] == {1, None, 6} and left[2] == {1, None}
    assert left[3] <= left[2] and left[4] == left[3]


def test_other_operators_keep_columns(documents):
    _own_columns_stay(html_text.extract_main_text(documents.selectExpr("*", "text AS html", "'//h/' AS url"), "main").collect())
    _own_columns_stay(secrets.scan_versions(documents).collect(), but=("blob", "findings"))
    taken = mixing.take_documents(documents, mixing.repeating_weights(documents), spaced_word_count(F.col("text")), ["doc_id"])
    _own_columns_stay(taken.collect(), but=("size", "target", "copies"))
