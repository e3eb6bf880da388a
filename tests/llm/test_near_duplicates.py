"""Fingerprint groups against comparison of all pairs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cinerank.llm import simhash
from cinerank.llm.components import beside_least, connected_components


def groups(prints, max_bits):
    """Smallest reachable node of every node, by comparing all pairs."""
    label = {n: n for _, n in prints}
    changed = True
    while changed:
        changed = False
        for a, x in prints:
            for b, y in prints:
                if ((a ^ b) % 2**64).bit_count() <= max_bits and label[x] < label[y]:
                    label[y], changed = label[x], True
    return label


@pytest.mark.parametrize("chunk", [3, 20_000])
def test_links_connect_what_all_pairs_connect(spark, chunk):
    random.seed(5)
    signed = lambda x: x - 2**64 if x >> 63 else x
    centres, found = [random.getrandbits(64) for _ in range(4)], set()
    for c in centres:  # dense groups of near copies and some strangers
        for _ in range(40):
            found.add(signed(c ^ sum(1 << b for b in random.sample(range(64), random.randint(0, 4)))))
    prints = [(f, i) for i, f in enumerate(sorted(found | {signed(random.getrandbits(64)) for _ in range(40)}))]
    links = simhash.links(spark.createDataFrame(prints, "fingerprint long, node long"), chunk=chunk)
    got = {n: n for _, n in prints} | {r.node: r.component for r in connected_components(links).collect()}
    assert got == groups(prints, 4)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(10, 60)] + [(7, 7), (3, 4)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**{i: 10 for i in range(10, 61)}, 3: 3, 4: 3}


def test_links_of_a_hot_node_are_split(spark):
    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100KB", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50KB",
    }
    before = {name: spark.conf.get(name, None) for name in small}
    try:
        for name, value in small.items():
            spark.conf.set(name, value)
        links = spark.range(400_000).selectExpr("IF(id % 4 > 0, 5, id) AS u", "id + 1 AS v").repartition(16)
        found = beside_least(links).groupBy("least").count()
        assert {r.least: r["count"] for r in found.where("least = 2").collect()} == {2: 300_000}
        joined = beside_least(links)
        joined.write.format("noop").mode("overwrite").save()
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
        star = links.where("u = 5").select(F.col("u").alias("a"), F.col("v").alias("b"))
        assert connected_components(star).select("component").distinct().collect() == [(2,)]
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_odd_rows(odd_documents, no_documents):
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(odd_documents).collect()}
    assert got[1] == got[2] == got[3] == (0, 1)
    assert got[5] == got[6] and got[6][1] == 5 and len(got) == 8
    assert simhash.near_duplicates(no_documents).count() == 0
