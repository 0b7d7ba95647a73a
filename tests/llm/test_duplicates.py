"""Near and exact duplicates against brute-force versions."""

import random

import pytest
from brute_force import exact_groups, near_groups, pairs
from pyspark.sql import functions as F
from support import data_folder

from aerostat.llm.decontamination import without_benchmark_text
from aerostat.llm.exact_dedup import CuckooFilter, LiveDigests, exact_duplicates, live_digests, text_digests, without_exact_duplicates
from aerostat.llm.mixing import mixed
from aerostat.llm.near_dedup import near_duplicates, without_near_duplicates

SCHEMA = "doc_id long, text string, family string, digest long, root int"


def made_up():
    """Texts made up for the test: a chain of edits, copies, odd and empty rows."""
    draw = random.Random(5)
    base = [f"w{draw.randrange(10**6)}" for _ in range(120)]
    rows, words = [], list(base)
    for i in range(12):  # neighbours are alike, the ends of the chain are not
        rows.append((100 - i, " ".join(words)))
        words[i * 9] = f"new{i}"
        words[i * 9 + 1] = f"other{i}"
    rows += [(200 + i, "Same Text\tagain  and again") for i in range(7)] + [(300, "same text again and AGAIN")]
    rows += [(1, None), (2, ""), (3, " \n "), (4, "one"), (5, "One"), (6, "é one"), (7, "x" * 200_000), (8, "long " * 60_000)]
    return rows


@pytest.fixture(scope="module", params=["made up", "sf0.001", "odd"])
def documents(request, spark):
    rows = made_up() if request.param == "made up" else pairs(data_folder(request.param))
    return rows, spark.createDataFrame([(a, b, "x", 1, 2) for a, b in rows], SCHEMA)


@pytest.mark.parametrize("size", [4, 5])
def test_near_duplicates_are_those_of_brute_force(documents, size):
    rows, docs = documents
    found = near_duplicates(docs, words=size).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == near_groups(rows, size, 80)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_exact_duplicates_are_those_of_brute_force(documents):
    rows, docs = documents
    found = exact_duplicates(docs).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in found} == exact_groups(rows)
    assert all(r.kept == (r.doc_id == r.keep_id) for r in found)


def test_empty_tables_and_missing_ids(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(empty).count() == exact_duplicates(empty).count() == 0
    text = "five words make one shingle"
    docs = spark.createDataFrame([(None, text), (3, text), (None, "alone"), (3, text)], "doc_id long, text string")
    near = sorted((str(r.doc_id), str(r.component_id), r.kept) for r in near_duplicates(docs).collect())
    assert near == [("3", "3", True), ("3", "3", True), ("None", "3", False), ("None", "None", True)]
    assert sorted(str(r.keep_id) for r in exact_duplicates(docs).collect()) == ["3", "3", "3", "None"]


def test_filter_and_index_follow_insertions_deletions_and_growth():
    digests = [f"{(i * 0x9E3779B97F4A7C15) % 2**64:016x}{i:048x}" for i in range(20_000)]
    live = LiveDigests(buckets=2)
    for i, digest in enumerate(digests):
        live.add(digest, i, 5, 1)
    assert live.filter.mask > 2 and all(live._key(d) in live.filter for d in digests)
    assert all(live.remove(d) for d in digests[::2]) and not live.remove(digests[0])
    assert {e[0] for e in live.entries()} == set(digests[1::2])
    small = CuckooFilter(1)
    assert [small.insert(k << 16 | k) for k in range(1, 10)].count(False) > 0


def test_index_takes_later_rows_in_and_removed_digests_out(spark):
    frame = lambda rows: text_digests(spark.createDataFrame(rows, "doc_id long, text string"))
    live = live_digests(frame([(1, "a b"), (2, "ab"), (3, "c")]))
    gone = frame([(0, "c")]).select("digest")
    after = live_digests(frame([(4, "a  b"), (5, "d")]), live, gone)
    assert sorted((r.keep_id, r.group_size) for r in after.collect()) == [(4, 3), (5, 1)]


#: Column names of search engines' exports, and those that the operators use themselves.
NAMES = ["_id", "_source", "copy", "dropped_id", "copy_id", "mix_rate"]


def test_removal_keeps_unrelated_rows_with_repeated_or_missing_ids(spark):
    """Texts made up for the test."""
    draw = random.Random(9)
    base = [f"w{draw.randrange(10**6)}" for _ in range(80)]
    near = [" ".join([*base[:i], "changed", *base[i + 1 :]]) for i in (3, 40, 77)]
    rows = [(7, near[0]), (7, "quite another text with the same id"), (7, near[1]), (None, near[2]), (None, "a text without an id"), (None, "and one more"),
            (None, " ".join(reversed(base))), (None, " ".join(["changed", *reversed(base)])), (8, None), (9, None)]
    docs = spark.createDataFrame([(*row, *NAMES) for row in rows], f"doc_id long, text string, {', '.join(f'{name} string' for name in NAMES)}")
    kept = without_near_duplicates(docs)
    texts = [r.text for r in kept.collect()]
    assert kept.columns == docs.columns
    assert len(texts) == 7 and len(set(near).intersection(texts)) == 1 and len({rows[6][1], rows[7][1]}.intersection(texts)) == 1
    assert without_exact_duplicates(docs).count() == 9  # both null texts are empty
    taken = mixed(docs.withColumn("source", F.lit("one")))
    assert taken.columns == [*docs.columns, "source", "_copy"] and taken.count() == len(rows)
    assert without_benchmark_text(docs, spark.createDataFrame([(1, rows[1][1])], "item_id long, text string")).count() == len(rows) - 1
