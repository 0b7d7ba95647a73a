"""Encoding texts with a BPE vocabulary, and decoding them, by reusing chunks.

A rolling hash cuts texts where their content says so, hence passages that documents share
fall into the same chunks wherever they stand.  A task encodes and decodes each distinct
chunk once, without the words at its ends.  Those are encoded again across each join, with a
whole word more on both sides, whose tokens must agree with the chunks'; where they do not,
the text is encoded as a whole.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched, chain, pairwise
from pathlib import Path
from unicodedata import category, is_normalized

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostat.llm.words import BLOCK_BYTES, batches, mix

VOCABULARY = "word_bpe_49k.json"
WINDOW_BYTES = 16  # that the rolling hash looks back on, a power of two
MEAN_CHUNK_BYTES = 1024  # a power of two
MAX_CACHED_CHARACTERS, MAX_CACHED_WORDS = 16_000_000, 400_000
WORDS_AT_ONCE = 2000

Encoded = tuple[bytes, str]  # ids and the text decoded from them
Join = tuple[str, str, str]
NOTHING = b"", ""

WORD = re.compile(r" *[^ ]+(?:(?<=\s) +[^ ]+)*")  # with the spaces before it; a space after other white space parts no words
UNUSUAL = re.compile("[^\0-\u058f]|[\x1c-\x1fΣ]")  # where libraries may differ about letters, white space or lower case

_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_FACTOR = 0x9E3779B97F4A7C15


def chunk_starts(text: bytes) -> np.ndarray:
    """Where the chunks of a text begin: behind bytes with a certain hash, between characters."""
    data, found = np.frombuffer(text, dtype=np.uint8), [np.zeros(1, dtype=np.int64)]
    for begin in range(0, len(data) - WINDOW_BYTES, BLOCK_BYTES):
        end = min(begin + BLOCK_BYTES, len(data) - WINDOW_BYTES)
        rolling, span, factor = _CODES[data[begin : end + WINDOW_BYTES - 1]], 1, _FACTOR
        while span < WINDOW_BYTES:  # the hash of twice as many bytes from those of its halves
            rolling = rolling[:-span] * np.uint64(factor) + rolling[span:]
            span, factor = 2 * span, factor * factor % (1 << 64)
        cuts = np.flatnonzero(rolling >> np.uint64(65 - MEAN_CHUNK_BYTES.bit_length()) == 0) + begin + WINDOW_BYTES
        found.append(cuts[data[cuts] & 0xC0 != 0x80])
    return np.concatenate(found)


def chunks(text: bytes) -> list[str]:
    starts = chunk_starts(text).tolist()
    return [text[a:b].decode() for a, b in zip(starts, [*starts[1:], len(text)], strict=True)]


def _break_after(text: str, start: int) -> int:
    """The next space that follows a word, where no token reaches across; -1 if there is none."""
    at = text.find(" ", max(start, 1))
    while at > 0 and text[at - 1].isspace():
        at = text.find(" ", at + 1)
    return at


def _break_before(text: str, end: int) -> int:
    at = text.rfind(" ", 1, end)
    while at > 0 and text[at - 1].isspace():
        at = text.rfind(" ", 1, at)
    return at


def parts(text: bytes) -> tuple[list[str], list[Join]]:
    """The inner words of the chunks, and the joins around them, one more than those.

    A join is the last whole word before it, the text between, and the first whole word after it.
    Chunks with fewer than three breaks between words become part of a join.
    """
    inner, joins, before, held = [], [], "", []
    for chunk in chunks(text):
        first, last = _break_after(chunk, 0), _break_before(chunk, len(chunk))
        second, last_but_one = _break_after(chunk, first + 1), _break_before(chunk, last)
        if not 0 < first < second <= last_but_one < last:
            held.append(chunk)
            continue
        joins.append((before, "".join([*held, chunk[:first]]), chunk[first:second]))
        inner.append(chunk[first:last])
        before, held = chunk[last_but_one:last], [chunk[last:]]
    return inner, [*joins, (before, "".join(held), "")]


def _old_characters(kind: str) -> str:
    """Those of a Unicode category below the limit of ``UNUSUAL``, for a character class."""
    return re.escape("".join(c for c in map(chr, range(0x590)) if category(c)[0] == kind))


def _byte_signs() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte that has none."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return {byte: chr(256 + i) for i, byte in enumerate(b for b in range(256) if b not in shown)}


BYTE_SIGNS = _byte_signs()


def _runs(vocabulary: dict) -> re.Pattern | None:
    """The runs of like characters that a vocabulary encodes one by one, if it lowers them and drops all between."""
    match vocabulary:
        case {"decoder": None, "normalizer": {"normalizers": [{"type": "NFC"}, {"pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]}, "pre_tokenizer": {"pretokenizers": [
                {"type": "Split", "pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False}]}}:
            return re.compile(pattern.replace(r"\p{L}", _old_characters("L")).replace(r"\p{N}", _old_characters("N")))
    return None


class ChunkEncoder:
    """Ids, as the bytes of 32-bit numbers, and decoded texts of whole texts; what was encoded once is remembered."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.between = " " if self.tokenizer.decoder is None else ""  # what stands between tokens when decoded
        self.runs = _runs(json.loads(vocabulary))
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.words: dict[str, Encoded] = {}
        self.chunks: dict[str, Encoded] = {}
        self.joins: dict[Join, Encoded | None] = {}

    def __call__(self, texts: list[bytes]) -> Iterator[Encoded]:
        if sum(map(len, self.chunks)) > MAX_CACHED_CHARACTERS:
            self.chunks, self.joins = {}, {}
        if len(self.words) > MAX_CACHED_WORDS:
            self.words = {}
        cut = [parts(text) for text in texts]
        self._learn_chunks({piece for inner, _ in cut for piece in inner}.difference(self.chunks))
        self._learn_joins({join for _, around in cut for join in around}.difference(self.joins))
        for text, (inner, around) in zip(texts, cut, strict=True):
            joins = list(map(self.joins.__getitem__, around))
            if None in joins:
                ids = self.tokenizer.encode(text.decode(), add_special_tokens=False).ids
                yield _bytes(ids), self.tokenizer.decode(ids, skip_special_tokens=False)
            else:
                yield self._together(chain(*zip(joins, [*map(self.chunks.__getitem__, inner), NOTHING], strict=True)))

    def _together(self, pieces: Iterable[Encoded]) -> Encoded:
        ids, decoded = zip(*pieces, strict=True) if (pieces := list(pieces)) else ((), ())
        return b"".join(ids), self.between.join(filter(None, decoded))

    def _learn_chunks(self, new: set[str]) -> None:
        """Encode the inner words of new chunks, each distinct run or word once."""
        runs = {piece: self.runs.findall(piece.lower()) for piece in new if self._is_usual(piece)} if self.runs else {}
        self._learn_runs(set(chain.from_iterable(runs.values())).difference(self.words))
        words = {piece: WORD.findall(piece) for piece in new.difference(runs)}
        self._learn_words(set(chain.from_iterable(words.values())).difference(self.words))
        self.chunks.update((piece, self._together(map(self.words.__getitem__, own))) for piece, own in (runs | words).items())

    def _is_usual(self, text: str) -> bool:
        """Whether lower case and the vocabulary's own runs are all that its library makes of a text."""
        return not UNUSUAL.search(text) and is_normalized("NFC", text) and not any(map(text.__contains__, self.special))

    def _learn_runs(self, new: set[str]) -> None:
        for run in new:
            tokens = self.tokenizer.model.tokenize(run.encode().decode("latin-1").translate(BYTE_SIGNS))
            self.words[run] = _bytes([token.id for token in tokens]), self.between.join([token.value for token in tokens])

    def _learn_words(self, new: set[str]) -> None:
        for words in batched(new, WORDS_AT_ONCE):
            found = self.tokenizer.encode(list(words), is_pretokenized=True, add_special_tokens=False)
            ends = np.searchsorted(np.array(found.word_ids, dtype=np.int64), np.arange(len(words) + 1)).tolist()
            ids = found.ids
            self._remember(self.words, words, [ids[a:b] for a, b in pairwise(ends)])

    def _learn_joins(self, new: set[Join]) -> None:
        """Encode the text around new joins; none is kept whose outer words have other tokens than in their chunks."""
        joins = list(new)
        self._learn_words({word for before, _, after in joins for word in (before, after)}.difference(self.words))
        between: dict[Join, list[int]] = {}
        for join, found in zip(joins, self.tokenizer.encode_batch(["".join(join) for join in joins], add_special_tokens=False), strict=True):
            ids, (before, _), (after, _) = _bytes(found.ids), self.words[join[0]], self.words[join[2]]
            if len(ids) >= len(before) + len(after) and ids.startswith(before) and ids.endswith(after):
                between[join] = found.ids[len(before) // 4 : (len(ids) - len(after)) // 4]
        self.joins.update(dict.fromkeys(joins))
        self._remember(self.joins, list(between), list(between.values()))

    def _remember(self, known: dict, keys: list, ids: list[list[int]]) -> None:
        known.update(zip(keys, zip(map(_bytes, ids), self.tokenizer.decode_batch(ids, skip_special_tokens=False), strict=True), strict=True))


def _bytes(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> ChunkEncoder:
    """The encoder that a Python worker keeps from one task to the next."""
    return ChunkEncoder(vocabulary)


def _encode(frames: Iterator[pd.DataFrame], vocabulary: str) -> Iterator[pd.DataFrame]:
    encoder = _encoder(vocabulary)
    for frame in frames:
        for first, texts in batches(list(frame["text"])):
            ids, decoded = zip(*encoder(texts), strict=True)
            yield pd.DataFrame({"doc_id": frame["doc_id"].to_numpy()[first : first + len(texts)],
                                "ids": [np.frombuffer(own, dtype=np.int32) for own in ids], "decoded": decoded})


def encoded_texts(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id``, the token ``ids`` and the text ``decoded`` from them, for every row.

    ``path`` is a BPE vocabulary file of the ``tokenizers`` library, whose tokens don't reach across white
    space but may begin with it.  The results are those of the library without truncation, padding and added
    special tokens; strings of special tokens inside texts count as such tokens.  A null text counts as empty.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))  # a few MB at any corpus size
    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInPandas(
        lambda frames: _encode(frames, vocabulary.value), "doc_id long, ids array<int>, decoded string")


def document_encodings(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Number and digest of the tokens of all documents, and a digest of the texts decoded from them."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return encoded_texts(spark.read.parquet(f"{folder}/documents.parquet"), path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
