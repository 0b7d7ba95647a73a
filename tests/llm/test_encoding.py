"""Token ids and decoded texts against the vocabulary's own library."""

import hashlib
import os
import random

import numpy as np
import pytest
from support import data_folder
from tokenizers import Tokenizer

from aerostat.llm import encoding
from aerostat.llm.encoding import ChunkEncoder, chunks, document_encodings, encoded_texts

BYTE_VOCABULARY = "byte_bpe_50k.json"


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def new_encoder(name):
    with open(vocabulary(name), encoding="utf-8") as file:
        return ChunkEncoder(file.read())


def encoded(encoder, texts):
    return [(np.frombuffer(ids, dtype=np.int32).tolist(), decoded) for ids, decoded in encoder([text.encode() for text in texts])]


def library(texts, name):
    tokenizer = Tokenizer.from_file(vocabulary(name))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    ids = [found.ids for found in tokenizer.encode_batch(texts, add_special_tokens=False)]
    return list(zip(ids, tokenizer.decode_batch(ids, skip_special_tokens=False), strict=True))


def made_up():
    """Texts made up for the test: marks, odd spaces, special tokens, long words and long gaps."""
    draw = random.Random(1)
    pieces = ["a", "B", "é", " ", "  ", "\n", " ", "<|endoftext|>", "'s", "it's", "Σ", "ΑΣ ", "é", "漢字", "1", "!", "...", "word", "\t",
              "́", "\x1c", " ", "İ", "<|", "|>", "ß"]
    texts = ["".join(draw.choice(pieces) for _ in range(draw.randrange(3000))) for _ in range(150)]
    return [*texts, "", "x" * 50_000, "word " * 20_000, " " * 5000, "a  " * 5000, "\n \n" * 1000]


@pytest.mark.parametrize("name", [encoding.VOCABULARY, BYTE_VOCABULARY])
def test_ids_and_decoded_texts_are_those_of_the_library(name):
    texts = made_up()
    assert encoded(new_encoder(name), texts) == library(texts, name)


def test_text_is_encoded_whole_where_joins_disagree(monkeypatch):
    texts = made_up()[:20]
    encoder = new_encoder(encoding.VOCABULARY)
    monkeypatch.setattr(encoder, "_learn_joins", lambda joins: encoder.joins.update(dict.fromkeys(joins)))
    assert encoded(encoder, texts) == library(texts, encoding.VOCABULARY)


def test_shared_passages_fall_into_the_same_chunks():
    draw = random.Random(2)
    words = lambda count: " ".join(f"w{draw.randrange(10**6)}" for _ in range(count))
    passage = words(2000)
    first, second = (set(chunks(f"{words(50)} {passage} {words(70)}".encode())) for _ in range(2))
    assert len(first & second) > 0.8 * len(first)
    assert "".join(chunks(passage.encode())) == passage


def test_all_documents_and_odd_rows(spark):
    folder = data_folder("sf0.001")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    expected = dict(zip(texts, library(list(texts.values()), encoding.VOCABULARY), strict=True))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for row in document_encodings(spark, folder).collect():
        ids, decoded = expected.pop(row.doc_id)
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (len(ids), digest(" ".join(map(str, ids))), digest(decoded))
    assert not expected
    rows = [(1, None, "x"), (1, None, "x"), (None, "one two", "x"), (2, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = encoded_texts(docs, vocabulary(encoding.VOCABULARY)).collect()
    assert sorted((str(r.doc_id), len(r.ids), r.decoded) for r in found) == [("1", 0, ""), ("1", 0, ""), ("2", 0, ""), ("None", 2, "one</w> two</w>")]
    assert encoded_texts(docs.where("false"), vocabulary(encoding.VOCABULARY)).count() == 0
