"""Paths that only large inputs take, reached here by small limits; and rows without ids."""

import random

import pytest

from ridelake.llm import components, line_dedup, ring_shards, simhash, url_filter
from ridelake.llm.worktables import WorkTables


def test_shards_beyond_one_tree_lose_no_link(spark):
    rng = random.Random(3)
    values = {rng.getrandbits(63) for _ in range(3)}
    while len(values) < 200:
        values.add(rng.choice(sorted(values)) ^ (1 << rng.randrange(62)) ^ (1 << rng.randrange(62)))
    values, root = sorted(values), {x: x for x in values}

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    for k, a in enumerate(values):
        for b in values[:k]:
            if (a ^ b).bit_count() <= 3:
                low, high = sorted((top(a), top(b)))
                root[high] = low
    nodes = spark.createDataFrame([(x,) for x in values], "fingerprint bigint")
    found = dict(map(tuple, components.connected_components(simhash.near_links(nodes, 3, tree_size=60)).collect()))
    assert all(found.get(x, x) == top(x) for x in values)


def test_trust_follows_links_and_distrust_runs_against_them(spark):
    seeds = spark.createDataFrame([("good", 2, 0), ("bad", 0, 2)], "host string, trust int, distrust int")
    links = spark.createDataFrame([("good", "friend", 1), ("farm", "bad", 1)], "src string, dst string, pages int")
    spread = url_filter.spread_trust(seeds, links, WorkTables(spark, "test-trust"))
    found = {r.host: (round(r.trust, 2), round(r.distrust, 2)) for r in spread.collect()}
    assert found == {"good": (2, 0), "bad": (0, 2), "friend": (1.7, 0), "farm": (0, 1.7)}


def test_rows_without_ids(spark):
    line = "a line that both of them have"
    docs = spark.createDataFrame([(None, line), (5, line), (None, None)], "doc_id bigint, text string")
    kept = {(r.doc_id, r.text) for r in line_dedup.drop_shared_lines(docs).collect()}
    assert kept == {(5, line), (None, "")}
    assert ring_shards.assign_shards(docs, shards=3).select("shard").distinct().count() == 3
    assert [r.component_id for r in simhash.near_duplicates(docs.where("text is not null")).collect()] == [5, 5]


@pytest.mark.parametrize("columns,key", [(("id as doc_id", "'' as text"), "doc_id"), (("cast(null as bigint) as doc_id", "cast(id as string) as text"), "text_crc32")])
def test_a_new_shard_moves_few_rows(spark, columns, key):
    docs = spark.range(20_000).selectExpr(*columns)
    before, after = (ring_shards.assign_shards(docs, shards=n).select(key, "shard") for n in (8, 9))
    moved = before.join(after.withColumnRenamed("shard", "new_shard"), key).where("shard != new_shard")
    # A ninth of the rows must move; dealing them out anew would move eight ninths.
    assert 20_000 // 9 <= moved.count() < 20_000 // 3
