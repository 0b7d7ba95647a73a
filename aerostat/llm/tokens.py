"""Counting the tokens of a SentencePiece BPE vocabulary with array operations.

Texts are cut where no piece can reach across, and each distinct part is worked out
once.  All parts of a batch lie in one array of symbols; in every round each part merges
its lowest-ranking pair, all parts at once, until none has a pair left.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from aerostat.llm.words import batches

VOCABULARY = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
MAX_CACHED_PARTS = 300_000
SPACE = "▁"
NEVER = np.iinfo(np.int64).max


class MergeTable:
    """Symbols and merge ranks of a vocabulary, as arrays."""

    def __init__(self, pieces: list[tuple[str, float]]):
        ranked = [piece for piece, _ in sorted(pieces, key=lambda x: -x[1])]
        symbols = {piece: i for i, piece in enumerate(ranked)}
        for character in sorted({c for piece in ranked for c in piece}):
            symbols.setdefault(character, len(symbols))  # in pieces, but none of its own: falls back to bytes
        self.unknown = len(symbols)
        self.width = len(symbols) + 1
        self.of_character = np.full(0x110000, self.unknown, dtype=np.int64)
        for symbol, i in symbols.items():
            if len(symbol) == 1:
                self.of_character[ord(symbol)] = i
        self.is_piece = np.arange(self.width) < len(ranked)
        pairs = {(symbols[p[:k]], symbols[p[k:]]): i for i, p in enumerate(ranked) for k in range(1, len(p)) if p[:k] in symbols and p[k:] in symbols}
        keys = np.array([a * self.width + b for a, b in pairs] or [-1], dtype=np.int64)
        order = np.argsort(keys)
        self.keys, self.merged = keys[order], np.array(list(pairs.values()) or [0], dtype=np.int64)[order]
        self.maybe = np.zeros(1 << 22, dtype=bool)  # most pairs do not merge; this tells so without a search
        self.maybe[self.keys & (len(self.maybe) - 1)] = True
        if any(SPACE in piece.lstrip(SPACE) for piece in ranked):
            raise ValueError("a piece reaches from one word into the next")
        self.parts = re.compile(r" +[^ ]*|[^ ]+" if any("\n" in p for p in ranked if len(p) > 1) else r" +[^ \n]*|[^ \n]+|\n")

    @classmethod
    def read(cls, path: str) -> MergeTable:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
        return cls([(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size()) if not special(i)])

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Each pair's rank, which is also the symbol that it merges into."""
        keys = left * self.width + right
        ranks = np.full(len(keys), NEVER)
        maybe = np.flatnonzero(self.maybe[keys & (len(self.maybe) - 1)])
        keys = keys[maybe]
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        found = self.keys[at] == keys
        ranks[maybe[found]] = self.merged[at[found]]
        return ranks

    def count(self, parts: list[str]) -> np.ndarray:
        """Number of tokens of each part; a character without a piece gives one for each of its bytes."""
        points = np.frombuffer("".join(parts).replace(" ", SPACE).encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
        symbols, owner = self.of_character[points], np.repeat(np.arange(len(parts)), [len(p) for p in parts])
        weights = np.where(self.is_piece[symbols], 1, 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF))
        counts = np.zeros(len(parts), dtype=np.int64)
        ranks = self._pair_ranks(symbols, owner, np.arange(len(symbols)))
        while len(symbols):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(symbols)))
            done = lowest == NEVER
            if done.any():
                counts += np.bincount(owner[done], weights[done], len(parts)).astype(np.int64)
                symbols, owner, weights, ranks, lowest = (x[~done] for x in (symbols, owner, weights, ranks, lowest))
                if not len(symbols):
                    break
            here = self._in_turn(symbols, owner, np.flatnonzero(ranks == lowest), ranks)
            symbols[here], weights[here] = ranks[here], 1
            stays = np.ones(len(symbols), dtype=bool)
            stays[here + 1] = False
            here = (np.cumsum(stays) - 1)[here]
            symbols, owner, weights, ranks = symbols[stays], owner[stays], weights[stays], ranks[stays]
            for changed in (here, here[here > 0] - 1):
                ranks[changed] = self._pair_ranks(symbols, owner, changed)
        return counts

    def _pair_ranks(self, symbols: np.ndarray, owner: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Ranks of the pairs that begin at ``places``; a part's last symbol begins none."""
        after = np.minimum(places + 1, len(symbols) - 1)
        inside = np.flatnonzero((owner[after] == owner[places]) & (after > places))
        ranks = np.full(len(places), NEVER)
        ranks[inside] = self.ranks(symbols[places[inside]], symbols[after[inside]])
        return ranks

    def _in_turn(self, symbols: np.ndarray, owner: np.ndarray, here: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Of a part's equal lowest pairs, those that one merge after another would also take now.

        Of overlapping pairs the left one goes first.  A merge that makes room for a
        still lower pair ends its part's turn, since that pair would come next.
        """
        run = np.flatnonzero(np.diff(here, prepend=-2) != 1)
        here = here[(np.arange(len(here)) - np.repeat(run, np.diff(run, append=len(here)))) % 2 == 0]
        own = ranks[here]
        after = np.minimum(here + 2, len(symbols) - 1)
        next_rank = np.where((here + 2 < len(symbols)) & (owner[after] == owner[here]), self.ranks(own, symbols[after]), NEVER)
        changed = symbols.copy()
        changed[here + 1] = own
        before = np.maximum(here - 1, 0)
        last_rank = np.where((here > 0) & (owner[before] == owner[here]), self.ranks(changed[before], own), NEVER)
        early = np.minimum(next_rank, last_rank) < own
        if not early.any():
            return here
        earlier = np.cumsum(early) - early
        first = np.flatnonzero(np.diff(owner[here], prepend=-1))
        return here[earlier == np.repeat(earlier[first], np.diff(first, append=len(here)))]


def _counts(frames: Iterator[pd.DataFrame], table: MergeTable) -> Iterator[pd.DataFrame]:
    known: dict[str, int] = {}
    for frame in frames:
        ids = frame["doc_id"].to_numpy()
        for first, texts in batches(list(frame["text"])):
            parts = [table.parts.findall((" " + t.decode()).replace(SPACE, " ")) if t else [] for t in texts]
            distinct = set().union(*parts)
            if len(known) > MAX_CACHED_PARTS:
                known = {}
            fresh = list(distinct.difference(known))
            if fresh:
                known.update(zip(fresh, table.count(fresh).tolist(), strict=True))
            yield pd.DataFrame({"doc_id": ids[first : first + len(texts)], "n_bytes": [len(t) for t in texts],
                                "n_tokens": [sum(map(known.__getitem__, p)) for p in parts]})


def token_counts(docs: DataFrame, table: MergeTable) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row; a null text counts as empty.

    The numbers are those of the vocabulary's own library, without tokens for the
    beginning or end; strings of special tokens inside texts are ordinary text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(table)
    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInPandas(
        lambda frames: _counts(frames, shared.value), "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts of all documents, and whether they exceed a context of 4096 tokens."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    counts = token_counts(spark.read.parquet(f"{folder}/documents.parquet"), MergeTable.read(path))
    return counts.selectExpr("*", f"n_tokens > {TOKEN_LIMIT} over_limit")
