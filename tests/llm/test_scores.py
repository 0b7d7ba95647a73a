"""Classifiers on held-out rows, token counts against the vocabulary's library, and archives."""

import hashlib
import io
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from brute_force import pairs
from pyspark.sql import functions as F
from support import data_folder

from aerostat.llm import language, quality, tokens, toxicity, warc
from aerostat.llm.samples import held_out, odds_shift, training_sample, with_label
from aerostat.llm.words import WordHasher

#: Odd texts made up for the tests.
ODD = [None, "", " \n ", "12 %", "x" * 300_000, "a " * 100_000, "é", "漢字かな交じり文", "</s> <s>\0", "\r\n▁a  ▁"]


@pytest.fixture(scope="module")
def odd_rows(spark):
    return spark.createDataFrame([(i, t, 1.0, "k") for i, t in enumerate(ODD)] + [(None, "a b", 2.0, "k")], "doc_id long, text string, score double, text_key string")


def ranking_quality(scores, good):
    """Chance that a row with the label scores above one without it."""
    return np.mean(scores[good][:, None] > scores[~good]) + np.mean(scores[good][:, None] == scores[~good]) / 2


@pytest.mark.parametrize(("query", "label", "least"), [(toxicity.document_toxicity, "toxic", 0.9), (quality.document_quality, "quality", 0.95)])
def test_held_out_rows_are_ranked_well(spark, query, label, least):
    folder = data_folder("sf0.1")
    found = query(spark, folder).toPandas().merge(pd.read_parquet(f"{folder}/labels.parquet"), on="doc_id")
    held = found[found["held_out"]]
    assert ranking_quality(held["score"].to_numpy(), held[label].to_numpy() == 1) > least
    assert held["score"].between(0, 1).all()


def test_held_out_languages_are_right(spark):
    folder = data_folder("sf0.01")
    found = language.document_languages(spark, folder).toPandas().merge(pd.read_parquet(f"{folder}/documents.parquet"), on="doc_id")
    held = found[found["held_out"]]
    assert (held["lang_pred"] == held["lang"]).mean() > 0.97


def test_language_spans_of_a_mixed_text(spark):
    """The sentences are made up for the test."""
    english, greek = "the cat sat on the mat with the other cats and then they ate", "η γάτα κάθισε στο χαλί με τις άλλες γάτες"
    german = "die katze saß auf der matte und dann haben sie alle gegessen"
    model = language.LanguageModel.fit([english, german, greek] * 3, ["en", "de", "el"] * 3)
    docs = spark.createDataFrame([(1, f"{german} {english} {greek}"), (2, "1234"), (3, greek)], "doc_id long, text string")
    found = {r.doc_id: r for r in language.predict_languages(docs, model).collect()}
    assert [(s.word, s.language) for s in found[1].spans] == [(0, "de"), (12, "en"), (26, "el")]
    assert (found[2].language, found[2].score, found[3].language) == ("und", 0.0, "el")


def test_hundreds_of_languages_and_none_at_all(spark):
    """The languages are made up for the test: each has a word of its own."""
    word = lambda k: "".join(chr(97 + k // 17**i % 17 + i) for i in range(3)) * 4
    docs = spark.createDataFrame([(k, word(k) + " " + word(k), f"l{k:03}") for k in range(300)], "doc_id long, text string, lang string")
    found = language.predict_languages(docs, language.learn_languages(docs)).collect()
    assert all(r.language == f"l{r.doc_id:03}" for r in found) and len(found) == 300
    unknown = language.predict_languages(docs, language.learn_languages(docs.withColumn("lang", F.lit(None)))).collect()
    assert {(r.language, r.score) for r in unknown} == {("und", 0.0)} and len(unknown) == 300


def test_disguised_words_are_restored(spark):
    """The insult is made up, and so are its disguises."""
    docs = spark.createDataFrame([(i, "the plain gromble went home and the gromble slept") for i in range(50)], "doc_id long, text string")
    letters = toxicity.letter_model(docs)
    for disguise in ("gr0mble", "gr0mb1e", "groooomble", "g.r.o.m.b.l.e", "gr*omb*le"):
        assert toxicity.restore(disguise, letters) == "gromble"
    near = [a + b + c for a in "abcdefg" for b in "hijklmn" for c in "opqrstu"]
    texts = [f"{near[i]} {'home' if i % 3 else 'gromble'} {near[-i]} here" for i in range(300)]
    model = toxicity.ToxicityModel.fit(texts, np.arange(300) % 3 == 0, letters)
    probe = ["you gr0mble there", "g r o m b l e", "GROOOMBLE!", "you home there"]
    found = toxicity.toxicity_scores(spark.createDataFrame(list(enumerate(probe)), "doc_id long, text string"), model).collect()
    assert [r.score >= toxicity.TOXIC_SCORE for r in sorted(found)] == [True, True, True, False]


@pytest.fixture(scope="module")
def insults():
    """A model that knows two made-up insults."""
    near = [a + b + c for a in "abcdefg" for b in "hijklmn" for c in "opqrstu"]
    plain = "you are a plain gromble and they hate the other slut who went home there"
    texts = [f"{plain if i % 3 == 0 else 'you are a plain one and they went home there'} {near[i]} {('home', 'gromble', 'hate')[0 if i % 3 else 1 + i % 2]} {near[-i]} here" for i in range(300)]
    counts = sum(np.bincount(f["triple"], f["times"], toxicity.LETTERS**3) for f in toxicity._triple_counts([pd.DataFrame({"text": texts})])) + 0.01
    table = counts.reshape((toxicity.LETTERS,) * 3)
    return toxicity.ToxicityModel.fit(texts, np.arange(300) % 3 == 0, np.log(table / table.sum(axis=2, keepdims=True)))


#: Disguises made up for the tests.
INSIDE_WORDS = ["you gr0mble there", "gr0mb1e", "groooomble", "g.r.o.m.b.l.e", "gr*omb*le", "they hat3 there", "g  r  o  m  b  l  e", "g\tr\to\tm\tb\tl\te", "g r 0 m b l e"]
LONG_OR_RUN_TOGETHER = ["gr" + 60 * "o" + "mble", "you are a g r o m b l e", "y o u a r e a g r o m b l e", "y o u  a r e  a  g r o m b l e", "x-" * 30 + "gr0mble"]


@pytest.mark.parametrize("text", INSIDE_WORDS + LONG_OR_RUN_TOGETHER)
def test_texts_with_disguised_insults_score_as_toxic(spark, insults, text):
    docs = spark.createDataFrame([(1, text), (2, "you went home there"), (3, "y o u  w e n t  h o m e")], "doc_id long, text string")
    found = sorted(toxicity.toxicity_scores(docs, insults).collect())
    assert [r.score >= toxicity.TOXIC_SCORE for r in found] == [True, False, False]


def test_long_words_are_known_and_marks_belong_to_their_letters():
    """The word is made up for the test; the sentence is a plain one."""
    hasher, word = toxicity._hasher(), b"gromble" * 6
    vocabulary = toxicity.Vocabulary.count([hasher([b"you are " + word] * 5)])
    assert vocabulary.split(b"youare" + word, hasher).split() == [b"you", b"are", word]
    assert not any(map(toxicity.is_disguised, "मेरी बिल्ली चटाई पर बैठी है और सो रही है".split()))


def test_a_rare_label_is_learned_from_a_large_table(spark):
    docs = spark.range(20_000).selectExpr("id doc_id", "concat('text ', id) text", "if(id % 2000 = 7, 'rare', 'common') lang")
    sample = training_sample(docs, "lang", 3, 1, rows=100)
    counts = sample["lang"].value_counts()
    assert counts["rare"] == docs.where(~held_out(F.col("doc_id"), 3, 1) & (F.col("lang") == "rare")).count() > 0
    assert 50 < counts["common"] < 150
    assert np.isclose(odds_shift(sample, "lang"), np.log(counts["common"] / sample["of_label"].max()))


def test_toxic_terms_are_learned_from_every_labelled_text(spark):
    """The insults are made up for the test: each is in four of 9,000 toxic texts."""
    learned_from = [i for i in range(36_000) if zlib.crc32(str(i).encode()) % 4 != 2]
    name = lambda k: "".join(chr(97 + k // 26**i % 26) for i in range(3)) + "ombler"
    insults = [name(k * 577) for k in range(30)]
    texts = {i: f"{name(i % 9001)} went home" for i in learned_from}
    toxic = [i for i in learned_from if i % 3 == 0]
    for k, i in enumerate(toxic[:: len(toxic) // 120][:120]):
        texts[i] = f"{name(k)} {insults[k % 30]}x here"
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    model = toxicity.fit_toxicity(docs, docs.selectExpr("doc_id", "int(doc_id % 3 = 0) toxic"))
    words = toxicity._hasher()([" ".join(f"{insult}x" for insult in insults).encode()])
    assert np.isin(toxicity._terms(words)[0], model.terms.terms).all()


def test_neighbours_are_counted_once_in_all_tasks():
    """The words are made up for the test."""
    hasher, draw = toxicity._hasher(), random.Random(5)
    for number in (1, 3, 40, 1000, 30_000):
        before = ["".join(draw.choices("abcdefghij", k=9)) for _ in range(number)]
        copied = [" gromble ".join([*before[first:], ""]) for first in (0, number // 3, 0)]
        rows = pd.concat([c for t in copied for c in toxicity._term_counts([pd.DataFrame({"text": [t], "half": 0, "toxic": True})])])
        term = int(toxicity._terms(hasher([b"gromble"]))[0][0])
        rows = rows[(rows["term"] == term) & (rows["place"] >= 0)]
        levels, maps = toxicity._joined(rows["place"].to_numpy(np.uint64), rows[toxicity.MAPS].to_numpy(np.int64).view(np.uint64))
        _, found = toxicity._number_of_neighbours(levels, maps)
        assert abs(found[0] - number) <= 3 * toxicity.COUNT_ERROR * number


def test_word_vectors_know_the_neighbours_in_every_text(spark):
    docs = spark.createDataFrame([("one two",), ("two three",), (None,)], "text string").repartition(3)
    index, found = quality.index_vectors(), quality.word_vectors(docs)[0]
    one, two, three = (quality._buckets(WordHasher()([word]))[0] for word in (b"one", b"two", b"three"))
    for word, expected in ((one, index[two]), (two, index[one] + index[three]), (three, index[two])):
        assert np.allclose(found[word], expected / np.linalg.norm(expected))
    assert np.count_nonzero(found.any(axis=1)) == 3


def test_odd_rows_and_empty_tables_are_scored(spark, odd_rows):
    empty = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    models = [
        lambda d: toxicity.toxicity_scores(d, toxicity.fit_toxicity(d, empty)),
        lambda d: quality.quality_scores(d, quality.QualityModel.fit([], np.zeros(0, bool))),
        lambda d: language.predict_languages(d, language.LanguageModel.fit(["one", "eins"], ["en", "de"])),
        lambda d: tokens.token_counts(d, tokens.MergeTable([("a", -1.0)])),
    ]
    for score in models:
        assert score(odd_rows).count() == len(ODD) + 1 and score(odd_rows.limit(0)).count() == 0
    assert toxicity.without_toxic_texts(odd_rows, empty).columns == odd_rows.columns
    assert with_label(odd_rows, empty, "toxic").count() == 0


def test_token_counts_are_those_of_the_library(spark, odd_rows):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY)
    library, table = sentencepiece.SentencePieceProcessor(model_file=path), tokens.MergeTable.read(path)
    draw = random.Random(3)
    pieces = [library.id_to_piece(i).replace("▁", " ") for i in range(300, 32_000, 97)]
    mixed = ["".join(draw.choices(pieces, k=30)) + "".join(draw.choices("aabthein  \n\té漢1,", k=60)) for _ in range(500)]
    rows = [*enumerate(ODD), *((1000 + i, t) for i, t in enumerate(mixed)), *((10_000 + d, t) for d, t in pairs(data_folder("sf0.001")))]
    found = tokens.token_counts(spark.createDataFrame(rows, "doc_id long, text string"), table).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in found} == {d: (len((t or "").encode()), len(library.encode(t or ""))) for d, t in rows}


def test_archives_read_back_and_share_payloads(spark, tmp_path):
    """Pages made up for the test; some hold the marks that separate records."""
    long = "\r\n\r\nWARC/1.1\r\n" + "é" * 600
    rows = [(1, "http://a\nb", long), (2, None, long), (9, "u", long), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (None, "u", long), (9, "v", long), (-7, "u", "x" * 999)]
    pages = spark.createDataFrame([(*r, "z") for r in rows], "page_id long, url string, html string, payload string")
    warc.write_archives(pages, str(tmp_path / "out"))
    found = warc.read_archives(spark, str(tmp_path / "out")).collect()
    expected = [(i, "response" if i == 9 or h != long else "revisit", 9 if h == long and i != 9 else None, len((h or "").encode()),
                 hashlib.sha1((h or "").encode()).hexdigest()) for i, _, h in rows]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))
    files = [part.read_bytes() for part in (tmp_path / "out").glob("*/part-*")]
    assert sum(len(list(warc.parse_records(io.BytesIO(f)))) for f in files) == len(rows)
    for cut in (1, 5, 700):  # deliberately damaged: an archive that was not written to its end
        with pytest.raises(ValueError):
            list(warc.parse_records(io.BytesIO(max(files, key=len)[:-cut])))


def test_archives_are_cut_by_bytes_and_read_by_offset(spark, tmp_path):
    """Pages made up for the test: many copies of one text, and large pages of their own."""
    rows = [(n, "u", "copy " * 1000) for n in range(200)] + [(1000 + n, "u", f"{n} " * 20_000) for n in range(40)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "out"), file_bytes=100_000)
    files = [part.read_bytes() for part in (tmp_path / "out").glob("*/part-*")]
    assert len(files) >= 10 and max(map(len, files)) < 1_000_000
    assert warc.read_archives(spark, str(tmp_path / "out")).where("record_type = 'revisit' and refers_to = 199").count() == 199
    archive = io.BytesIO(max(files, key=len))
    offset = archive.getvalue().index(b"WARC/1.1", 100)
    archive.seek(offset)
    header, _, payload = next(warc.parse_records(archive))
    assert header["WARC-Payload-Digest"] == f"sha1:{hashlib.sha1(payload).hexdigest()}"


def test_a_page_with_two_texts_keeps_both(spark, tmp_path):
    """Pages made up for the test: page 9 holds the shared text and another one."""
    shared, other = "a" * 2000, "b" * 3000
    rows = [(9, "u", shared), (9, "u", other), (1, "u", shared)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    found = warc.deduplicated_page_archives(spark, str(tmp_path), str(tmp_path / "out")).collect()
    assert sorted((r.page_id, r.payload_bytes, r.record_type, r.refers_to or 0) for r in found) == [
        (1, 2000, "revisit", 9), (9, 2000, "response", 0), (9, 3000, "response", 0)]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_page_archives_follow_the_page_table(spark, name):
    pages = pd.read_parquet(f"{data_folder(name)}/pages.parquet")
    payloads = {p: (h or "").encode() for p, h in zip(pages["page_id"], pages["html"].astype(object).where(pages["html"].notna(), None))}
    groups = defaultdict(list)
    for page, payload in payloads.items():
        groups[payload].append(page)
    for r in warc.deduplicated_page_archives(spark, data_folder(name)).collect():
        payload = payloads[r.page_id]
        original = max(groups[payload]) if len(payload) >= 1000 else r.page_id
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("response", None) if original == r.page_id else ("revisit", original))
