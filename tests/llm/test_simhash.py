"""Fingerprints, masks, links and groups against brute force."""

import itertools
import random

import pytest
import xxhash
from pyspark.sql import functions as F

from matchframe.llm import jobs, simhash
from matchframe.llm.components import connected_components


def plain_fingerprint(text, size=3):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else " " if c in "\t\n\v\f\r" else c for c in text or "").split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(links, nodes):
    head = {node: node for node in nodes}
    def find(node):
        while head[node] != node:
            node = head[node]
        return node
    for a, b in links:
        low, high = sorted((find(a), find(b)))
        head[high] = low
    return {node: find(node) for node in nodes}


def test_fingerprints(odd_rows):
    for text in [text for _, text in odd_rows] + ["A b C d", "One TWO  three\x0bfour one two three", "a b"]:
        assert simhash.fingerprint(text) == plain_fingerprint(text)


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_some_mask_hides_any_differing_bits(radius):
    masks = simhash.covering_masks(radius)
    for bits in itertools.combinations(range(64), radius):
        assert any(all(not mask >> bit & 1 for bit in bits) for mask in masks)


def test_groups_of_fingerprints(spark):
    """Chains of small steps, a dense cluster and strangers; small blocks."""
    draw = random.Random(5)
    values = {draw.getrandbits(64) for _ in range(200)}
    for _ in range(20):
        value = draw.getrandbits(64)
        for _ in range(10):
            values.add(value)
            for bit in draw.sample(range(64), draw.choice([1, 3, 3, 4])):
                value ^= 1 << bit
    center = draw.getrandbits(64)
    values |= {center ^ (1 << a) ^ (1 << b) for a, b in itertools.combinations(range(24), 2)}
    signed = [simhash._signed(value) for value in values]
    links = [(a, b) for a, b in itertools.combinations(signed, 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3]
    df = spark.createDataFrame([(value,) for value in signed], "fingerprint long")
    found = simhash.link_fingerprints(df, block=16).collect()
    assert {tuple(sorted(map(int, link))) for link in found} <= {tuple(sorted(link)) for link in links}
    got = {row["fingerprint"]: row["component"] for row in simhash.near_duplicates(df).collect()}
    assert got == plain_components(links, signed)


def test_components(spark):
    draw = random.Random(2)
    links = [(i, i + 1) for i in range(60)] + [(draw.randrange(100, 400), draw.randrange(100, 400)) for _ in range(180)] + [(900, 900)]
    got = {row["node"]: row["component"] for row in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    nodes = {node for a, b in links if a != b for node in (a, b)}
    assert got == plain_components([link for link in links if link[0] != link[1]], nodes)


def documents_and_groups(rows):
    prints = [plain_fingerprint(text) for _, text in rows]
    links = [(i, j) for i, j in itertools.combinations(range(len(rows)), 2) if (prints[i] ^ prints[j]).bit_count() <= 3]
    heads = plain_components(links, range(len(rows)))
    groups = {}
    for i, head in heads.items():
        groups.setdefault(head, []).append(i)
    smallest = {head: min((rows[i][0] for i in group if rows[i][0] is not None), default=None) for head, group in groups.items()}
    return [(rows[i][0], f"{prints[i]:016x}", smallest[heads[i]]) for i in range(len(rows))], len(groups)


def test_one_of_each_group_stays(make_documents, odd_rows):
    base = " ".join(f"w{i}" for i in range(400))
    rows = odd_rows + [(20, base), (21, base + " tail"), (22, base), (None, base + " end")]
    labels, groups = documents_and_groups(rows)
    df = make_documents(rows)
    hexed = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    got = simhash.label_documents(df).select("doc_id", hexed, "component_id").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(labels, key=repr)
    kept = simhash.keep_one_of_each(df)
    assert kept.columns == df.columns
    assert kept.count() == groups


def test_empty_table(make_documents):
    assert simhash.label_documents(make_documents([])).count() == 0
    assert simhash.keep_one_of_each(make_documents([])).count() == 0


def test_job(spark, odd_dir):
    rows = [tuple(row) for row in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, jobs.near_duplicate_documents(spark, odd_dir).collect()), key=repr) == sorted(documents_and_groups(rows)[0], key=repr)
