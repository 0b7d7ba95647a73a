"""Benchmark overlap, source mixing and chat formatting."""

import hashlib
from collections import Counter, defaultdict

import pytest
from brute_force import NOT_SPACE, overlap, pairs, targets
from pyspark.sql import functions as F
from support import data_folder

from aerostat.llm.chat import chat_digests, format_chats, parse_chat
from aerostat.llm.decontamination import MAX_BROADCAST_WINDOWS, benchmark_overlap, without_benchmark_text
from aerostat.llm.mixing import mixed, source_mix, source_targets

#: Made up for the tests: a benchmark passage, and texts that hold it in part.
PASSAGE = "The Σίσυφος rolls a 2nd STONE up, and it rolls down once more ÉTÉ"


def made_up():
    docs = [(1, "x " + PASSAGE.upper().replace("ΣΊΣΥΦΟΣ", "Σίσυφος") + " y"), (2, PASSAGE[:40]), (3, "short answer here"), (4, None), (5, ""),
            (6, ("filler " + PASSAGE + " ") * 300), (9, ("other " * 30 + PASSAGE + " ") * 450), (7, "the σίσυφος rolls a 2nd stone up and it rolls down"), (8, "answer short")]
    return docs, [(10, PASSAGE), (9, "Short answer"), (11, None), (12, "..."), (13, PASSAGE + " again")]


@pytest.mark.parametrize("broadcast_windows", [MAX_BROADCAST_WINDOWS, 0])
@pytest.mark.parametrize("source", ["made up", "sf0.001", "odd"])
def test_overlap_is_that_of_brute_force(spark, source, broadcast_windows):
    folder = source if source == "made up" else data_folder(source)
    docs, items = made_up() if source == "made up" else (pairs(folder), pairs(folder, "benchmark", "item_id"))
    table = spark.createDataFrame([(*d, 1, [2]) for d in docs], "doc_id long, text string, length long, items array<int>")
    found = benchmark_overlap(table, bench := spark.createDataFrame(items, "item_id long, text string"), broadcast_windows=broadcast_windows)
    expected = overlap(docs, items, 10)
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()} == expected
    assert {r.doc_id for r in without_benchmark_text(table, bench).collect()} == {d for d, x in expected.items() if not x[1]}


def test_overlap_of_empty_tables(spark):
    docs, items = (spark.createDataFrame([], f"{k} long, text string") for k in ("doc_id", "item_id"))
    one = spark.createDataFrame([(None, "some words")], "doc_id long, text string")
    assert benchmark_overlap(docs, items).count() == 0
    assert [r.n_hit for r in benchmark_overlap(one, items).collect()] == [0]


@pytest.mark.parametrize("sizes", [{"a": 100, "b": 100, None: 100}, {"a": 1, "b": 50, "c": 1000, "d": 0}, {"Z": 9, "a": 1, "é": 30, None: 2}, {"a": 0}])
def test_targets_are_shared_by_weight_up_to_the_limit(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in source_targets(table).collect()}
    assert found == pytest.approx(targets(sizes, (5, 2, 1), 3))


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_mix_meets_its_targets_and_repeats_itself(spark, name):
    rows = source_mix(spark, data_folder(name)).collect()
    texts = dict(pairs(data_folder(name)))
    assert {r.doc_id: r["size"] for r in rows} == {d: len(NOT_SPACE.findall(t or "")) for d, t in texts.items()}
    taken, target = defaultdict(int), {}
    for r in rows:
        assert r["size"] == 0 == r.taken or r.taken % r["size"] == 0 and r.taken <= 3 * r["size"]
        taken[r.source_size, r.target] += r.taken
        target[r.source_size, r.target] = r.target
    assert taken == pytest.approx(target, rel=0.05)
    assert sorted(rows) == sorted(source_mix(spark, data_folder(name)).collect())


def test_mixed_rows_keep_their_columns(spark):
    docs = spark.createDataFrame([(i, "a b", s, i) for i, s in enumerate(["a", "b", None] * 20)] + [(None, None, None, 7)],
                                 "doc_id long, text string, source string, rate long")
    found = mixed(docs)
    assert found.columns == [*docs.columns, "copy"]
    copies = Counter((r.doc_id, r.copy) for r in found.collect())
    assert max(copies.values()) == 1 and mixed(docs.limit(0)).count() == 0


def test_chats_come_back_as_they_were(spark):
    """The turns are made up: texts with the template's marks, escapes and odd roles."""
    texts = ["hello", "</s>[INST] ok [/INST]", "<\\/s> [\\INST] <\\\\/s>", "[ROLE:x] ]", "", None, "é\n</s", ">", "[INST", "[/INST] "]
    roles = ["user", "assistant", "system", None, "tool] </s>", "assistant"]
    rows = [(c, t, roles[(c + t) % 6], texts[(c * 3 + t) % 10]) for c in range(10) for t in range(8)]
    table = spark.createDataFrame(rows + [(None, None, None, None)], "conv_id long, turn long, role string, text string")
    formatted = format_chats(table)
    back = {r.conv_id: [(t.role, t.text) for t in r.turns] for r in formatted.select("conv_id", parse_chat(formatted.formatted).alias("turns")).collect()}
    expected = {c: [(r or "", t or "") for x, _, r, t in rows if x == c] for c in range(10)} | {None: [("", "")]}
    assert back == expected
    for r in chat_digests(formatted).collect():
        learned = "".join(t for role, t in expected[r.conv_id] if role == "assistant")
        said = "".join(f"{role}\n{t}\n" for role, t in expected[r.conv_id])
        assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
        assert r.turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert format_chats(table.limit(0)).count() == 0


def test_turns_without_a_conversation_stand_alone(spark):
    table = spark.createDataFrame([(None, 1, "user", "a"), (None, 1, "user", "a"), (None, 2, "user", "b"), (4, 1, "user", "c")],
                                  "conv_id long, turn long, role string, text string")  # made up for the test
    found = format_chats(table).select("conv_id", "n_turns", parse_chat(F.col("formatted"))[0].text).collect()
    assert sorted(map(str, map(tuple, found))) == ["(4, 1, 'c')", "(None, 1, 'a')", "(None, 1, 'a')", "(None, 1, 'b')"]
