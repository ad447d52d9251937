"""Secret scans over versioned texts, with a ledger of what has been scanned.

Every version of every file is addressed by the hash of its content. A blob is
scanned once per version of the rules, however many paths and commits hold it;
its findings are kept in the ledger and joined back to all paths.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchframe.llm.words import whole_text
from matchframe.session import scratch_path


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern``, leftmost and non-overlapping,
    whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int
    least: int


# Version of the rules below; a change of a rule needs a new one, which makes
# the next run scan every blob again.
RULES_VERSION = "1"
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}", 0, 32),
)

LEDGER_SCHEMA = ("blob string, rules string, "
                 "findings array<struct<start:bigint, rank:int, kind:string, end:bigint>>")


def _matches(text: Column, rank: int, rule: Rule) -> Column:
    """Per match, the characters before it (since the match before) and its own."""
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    gaps = F.split(text, rule.pattern, -1)
    return F.transform(found, lambda match, i: F.struct(
        F.lit(rank).alias("rank"), i.alias("i"), F.char_length(F.get(gaps, i)).cast("long").alias("gap"),
        F.char_length(match).cast("long").alias("length"),
        (F.char_length(F.regexp_extract(match, rule.pattern, rule.group)) >= rule.least).alias("holds")))


def scan_blobs(blobs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``blob, findings`` for each row of ``blob, text``, clean ones included.

    A finding is a span of code points, ``start`` to ``end`` (exclusive), with
    its ``kind``; findings are ordered by start, then by the order of the rules.
    """
    matches = F.concat(*[_matches(F.col("text"), rank, rule) for rank, rule in enumerate(rules)])
    rows = blobs.select("blob", F.explode_outer(matches).alias("match")).select("blob", "match.*")
    upto = Window.partitionBy("blob", "rank").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.col("length")).over(upto)
    kind = F.element_at(F.array(*[F.lit(rule.kind) for rule in rules]), F.col("rank") + 1)
    spans = rows.select("blob", "holds", F.struct(
        (end - F.col("length")).alias("start"), "rank", kind.alias("kind"), end.alias("end")).alias("finding"))
    # collect_list leaves nulls out, and so failing matches and clean blobs.
    return spans.groupBy("blob").agg(
        F.array_sort(F.collect_list(F.when(F.col("holds"), F.col("finding")))).alias("findings"))


def scan_versions(versions: DataFrame, ledger_path: str | None = None, rules: tuple[Rule, ...] = RULES,
                  rules_version: str = RULES_VERSION) -> DataFrame:
    """Add ``blob`` and ``findings`` to every row of a table with a ``text``.

    ``ledger_path`` is a folder of Parquet files with the findings of earlier
    runs; this run scans only the (blob, rule version) pairs missing there and
    appends them. Without one, a new ledger starts under the checkpoint folder.

    A null text is the empty text. Repeated rows and copies under other paths
    share one scan and all get its findings; clean texts get an empty array.
    Columns already called ``blob`` or ``findings`` are replaced.
    """
    spark = versions.sparkSession
    addressed = versions.drop("blob", "findings").withColumn("blob", F.sha2(whole_text(F.col("text")), 256))
    unseen = addressed.select("blob", whole_text(F.col("text")).alias("text"))
    if ledger_path is None:
        ledger_path = scratch_path(spark, "secret-ledger")
    else:
        unseen = unseen.join(read_ledger(spark, ledger_path, rules_version), "blob", "left_anti")
    scanned = scan_blobs(unseen.dropDuplicates(["blob"]), rules)
    scanned.select("blob", F.lit(rules_version).alias("rules"), "findings").write.mode("append").parquet(ledger_path)

    dirty = read_ledger(spark, ledger_path, rules_version).filter(F.size("findings") > 0)
    joined = addressed.join(dirty, "blob", "left")
    return joined.withColumn("findings", F.coalesce("findings", F.array().cast(joined.schema["findings"].dataType)))


def read_ledger(spark, ledger_path: str, rules_version: str = RULES_VERSION) -> DataFrame:
    """``blob, findings`` of all blobs scanned with one version of the rules, once
    each, also if runs at the same time have scanned the same blob.

    The folder may be missing or empty: then no blob has been scanned."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(ledger_path)
    exists = folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)
    ledger = (spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path) if exists
              else spark.createDataFrame([], LEDGER_SCHEMA))
    return ledger.filter(F.col("rules") == rules_version).select("blob", "findings").dropDuplicates(["blob"])
