"""Merkle proofs, the index of exact texts and spelling variants, against plain Python versions."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ridelake.llm import digest_index, merkle, queries, spelling
from tests.llm import brute

ROW = "doc_id bigint, source string, lang string, n_chars bigint, text string, node string, path string, tree string"


def bag(df, *columns):
    return Counter(tuple(r) for r in df.select(*(columns or df.columns)).collect())


@pytest.fixture(scope="module")
def sourced():
    """Made-up rows in trees of one, a few, exactly 16, 256 and more leaves, with nulls, ties and repeated rows."""
    rng, rows = random.Random(2), []
    for source, n in {None: 3, "": 1, "a": 16, "b": 17, "c": 256, "é": 257, "d": 700, "z": 2}.items():
        rows += [(rng.choice([None, *range(n)]), source, rng.choice(["en", None]), k, rng.choice([None, "", "Text", "text", f"Row {k} é"])) for k in range(n)]
    rows += rows[:5] + [(1, "d", "en", 9, "Long text " * 50_000)]
    rng.shuffle(rows)
    return rows


def test_proofs_lead_to_the_root_unless_a_row_changed(spark, sourced):
    docs = spark.createDataFrame([(*r, "n", "p", "t") for r in sourced], ROW).repartition(5)
    found = merkle.verify_documents(docs, F.lower("text"))
    expected = brute.verified(sourced, lambda r: (*r[:4], r[4] and r[4].lower()))
    assert bag(found) == Counter(expected)
    assert {x[-1] for x in expected} == {True, False}


@pytest.mark.parametrize("rows", [0, 1, 2])
def test_smallest_trees(spark, rows):
    docs = [(k, "s", None, 1, "Text") for k in range(rows)]
    found = merkle.verify_documents(spark.createDataFrame([(*r, "n", "p", "t") for r in docs], ROW), F.col("text"))
    assert bag(found) == Counter(brute.verified(docs, lambda r: r) if docs else [])


def test_later_deliveries_lose_known_texts(spark, tmp_path):
    def deliver(rows, name):
        # Opened anew each time, as later jobs do.
        index = digest_index.DigestIndex(spark, str(tmp_path), buckets=3)
        docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("digest", F.lit("a column of the same name"))
        return {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in digest_index.drop_known_texts(docs, index, name).collect()}, index.entries().count()

    first = [(5, "a  b"), (4, "a\tb"), (None, "a b"), (9, None), (8, "")]
    assert deliver(first, "monday") == ({(5, 4, 3, False), (4, 4, 3, True), (None, 4, 3, False), (9, 8, 2, False), (8, 8, 2, True)}, 2)
    assert deliver([(1, "a b"), (2, "new"), (2, "new")], "tuesday") == ({(1, 4, 1, False), (2, 2, 2, True), (2, 2, 2, False)}, 3)
    # A delivery given again gets the same answer and adds nothing.
    assert deliver(first, "monday") == ({(5, 4, 3, False), (4, 4, 3, True), (None, 4, 3, False), (9, 8, 2, False), (8, 8, 2, True)}, 3)


def test_the_index_is_not_shuffled(spark, tmp_path):
    index = digest_index.DigestIndex(spark, str(tmp_path))
    groups = spark.createDataFrame([(b"1", 1)], "digest binary, keep_id bigint").groupBy("digest").agg(F.min("keep_id").alias("keep_id"))
    plan = groups.join(index.entries().hint("merge"), "digest", "left_anti")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and plan.count("Exchange hashpartitioning") == 1


def test_spelling_variants(spark):
    """Words made up from few letters, so that many are one edit apart; some are hundreds of letters long."""
    rng = random.Random(4)
    stems = ["".join(rng.choice("abÀé") for _ in range(rng.choice([5, 6, 7, 9, 63, 64, 65, 66, 300]))) for _ in range(60)]
    words = []
    for stem in stems:
        words += [stem] * rng.choice([5, 30, 200])
        for _ in range(6):
            k, letter = rng.randrange(len(stem)), rng.choice(["", "a", "b", "ÿ", "ab"])
            words += [stem[:k] + letter + stem[k + rng.randrange(2) :]] * rng.choice([4, 5, 6, 40])
    words += ["lantern"] * 5 + ["lanterns"] * 30 + ["lanternss"] * 200  # a form that has a form
    rng.shuffle(words)
    docs = [(k % 7, " ".join(words[k::50]) + "×A1b") for k in range(50)] + [(None, None), (3, "")]
    docs += [(1, "WORDLY wordly, Wordly-WORDLY_wordly"), (1, "k" * 3_000_000)]
    found = spelling.spelling_variants(spark.createDataFrame(docs, "doc_id bigint, text string").withColumn("word", F.lit("x")))
    expected = brute.variants(docs)
    assert any(x[1] and x[1] != x[2] for x in expected) and any(x[1] and len(x[0]) > 100 for x in expected)
    assert bag(found) == Counter(expected)
    assert spelling.spelling_variants(spark.createDataFrame([], "doc_id bigint, text string")).isEmpty()


def test_neighbours_of_words_are_not_collected_for_a_broadcast(spark):
    words = spark.createDataFrame([("lantern", 5), ("lanterns", 30), ("k" * 70, 5)], "word string, n bigint")
    assert "Broadcast" not in spelling.near_words(words)._jdf.queryExecution().executedPlan().toString()
