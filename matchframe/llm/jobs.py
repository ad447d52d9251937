"""Corpus jobs over a folder of tables, with the parameters used in production."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.llm import (
    centroids, decontamination, html_text, mixing, pii, quality, runs, secrets, sharding, simhash, toxicity,
)
from matchframe.llm.words import spaced_word_count, whole_text
from matchframe.sources.staging import stage

SHARDS = 16
TOXIC_SCORE = 0.3
EMBEDDING_SIZE = 64
CLUSTERS = 8
CLUSTER_ROUNDS = 10
CLUSTER_SEED = 3


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document, and its shard if there were one more."""
    documents = read_table(spark, tables_dir, "documents")
    text = whole_text(F.col("text"))
    rows = documents.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                            F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"))
    rows = sharding.assign_shards(rows, ["doc_id"], sharding.equal_shards(SHARDS))
    rows = sharding.assign_shards(rows, ["doc_id"], sharding.equal_shards(SHARDS + 1), "grown_shard")
    return sharding.number_slots(rows).select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard")


def find_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many of its words belong to benchmark passages."""
    report = decontamination.contamination_report(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return report.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    documents = read_table(spark, tables_dir, "documents").select(
        "doc_id", "source", F.xxhash64("text").alias("text_hash"), spaced_word_count(F.col("text")).alias("words"))
    documents = stage(documents, "document-sizes")
    taken = mixing.take_documents(documents, mixing.repeating_weights(documents), F.col("words"),
                                  ["doc_id", "text_hash"], SHARDS)
    return taken.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.size("copies")).cast("long").alias("taken"), "copies")


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kinds(spans: str, kinds: Sequence[str]) -> list[Column]:
    """The number of spans of each kind, as columns ``n_<kind>``."""
    found = F.transform(spans, lambda span: span["kind"])
    return [(F.size(found) - F.size(F.array_remove(found, kind))).cast("long").alias(f"n_{kind}") for kind in kinds]


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, as counts by kind and as spans."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scanned = secrets.scan_versions(documents).withColumn("spans", span_list(F.col("findings")))
    return scanned.select("doc_id", *count_kinds("findings", [rule.kind for rule in secrets.RULES]), F.sha2("spans", 256).alias("base_sha256"), "spans")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint and the group of near duplicates it is in."""
    labelled = simhash.label_documents(read_table(spark, tables_dir, "documents"))
    return labelled.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the quality rules measure in every document, and their verdict."""
    report = quality.quality_report(read_table(spark, tables_dir, "documents"))
    return report.select("doc_id", "measured.n_words", "measured.word_chars", "measured.n_symbols", "measured.n_dup_lines",
                         "measured.n_repeat_words", "base_failed", "kept", "class_distance", "word_distance")


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document. A quarter of the labels, by a hash of the id,
    is held out from training and serves to measure the model."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = toxicity.fit_on_labels(documents, read_table(spark, tables_dir, "labels").filter(~held_out))
    scored = toxicity.score_documents(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of what stands there
    plainly, and the spans of that and of what is disguised."""
    documents = read_table(spark, tables_dir, "documents")
    found = documents.select("doc_id", pii.find_personal_data(F.col("text")).alias("found"))
    found = found.withColumn("plain", F.filter("found", lambda span: ~span["disguised"]))
    return found.select("doc_id", *count_kinds("plain", pii.KINDS), F.sha2(span_list(F.col("plain")), 256).alias("base_sha256"),
                        span_list(F.col("found")).alias("spans"))


def extract_page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    extracted = html_text.extract_main_text(read_table(spark, tables_dir, "pages"))
    return extracted.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def run_digests(documents: DataFrame) -> DataFrame:
    """Per document, the number of its periodic runs, the longest of them (the
    first of equals), and digests of all runs and of the text without repeats."""
    found = runs.find_runs(documents.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda run: F.struct(
        run["length"].alias("length"), (-run["start"]).alias("before"), (-run["period"]).alias("repeats"))))
    listed = F.array_join(F.transform("runs", lambda run: F.concat(
        F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))), "")
    found = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
                         F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    length, period = F.col("longest.length"), -F.col("longest.repeats")
    return found.select("doc_id", "n_runs", (-F.col("longest.before")).alias("start"), length.alias("length"), period.alias("period"),
                        F.floor(1000 * length / period).alias("exponent_milli"), "runs_sha256", "collapsed_sha256")


def cluster_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every whole embedding, its distance to the centroid, and how
    tight the clusters are.

    Embeddings of another length, or with a null or infinite component, are left
    out. Components count in 1024ths.
    """
    embeddings = read_table(spark, tables_dir, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = embeddings.filter((F.size("embedding") == EMBEDDING_SIZE) & finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("vector"))
    drawn = F.sha2(F.concat(F.lit(f"{CLUSTER_SEED}:"), F.col("vec_id").cast("string")), 256)
    start = [row["vector"] for row in vectors.orderBy(drawn, "vector").limit(CLUSTERS).collect()]
    clustered, found = centroids.cluster_vectors(vectors, start, CLUSTER_ROUNDS)
    clustered = stage(clustered.drop("vector"), "clustered-embeddings")
    sums = dict(clustered.groupBy("cluster").agg(F.sum("distance")).collect())  # a row per cluster
    named = [(number, sums.get(number, 0), sum(sums.values()), ",".join(map(str, centroid))) for number, centroid in enumerate(found)]
    named = spark.createDataFrame(named, "cluster int, cluster_inertia bigint, inertia bigint, centroid string")
    return clustered.join(F.broadcast(named), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("centroid", 256).alias("centroid_sha256"))
