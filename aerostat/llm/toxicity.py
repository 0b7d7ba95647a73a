"""Toxicity of texts, including words disguised by digits, symbols, spacing or repetition.

A disguised word is read as a lattice: every character may stand for itself, for the
letters it is commonly used for, or for nothing, and a new word may begin before it.  A
letter-triple model of the whole corpus picks the likeliest reading, known words show where
its words part, and the restored words are scored like all others.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from unicodedata import category

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostat.llm.components import saved, without_rows
from aerostat.llm.samples import held_out
from aerostat.llm.words import WordHasher, Words, batches, mix, sum_by_text

FOLDS, FOLD = 4, 2
TOXIC_SCORE = 0.3
PREFIX_BYTES = (4, 5)  # words of one family share their beginning
PRIOR_CONTEXTS = 4.0  # a term needs more contexts than this to outweigh the base rate
LEAST_CONTEXTS = 3
DEVIATIONS = 1.5  # a term's share of toxic contexts counts at so many standard deviations less
COUNT_ERROR = 0.08  # of a large number of contexts
MOSTLY_TAKEN = 0.9
HELD_KEYS = 8_000_000  # of neighbours, in the memory of a task
LEAST_SHARE = 1e-6
SHORTER = np.uint64(16)  # bits that terms leave out of their hashes
LONGEST = 2**15 - 1
ALL, WORD, TOXIC_WORD, TOTAL = 2, 3, 4, 5  # after the two halves, the kinds of rows that training counts
QUARTERS = 4
MAPS = [f"places_{n}" for n in range(QUARTERS)]
EVIDENCE = ["strongest", "total", "density"]
MAX_CACHED_CHARACTERS = 4_000_000
NOT_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())

#: Letters that digits and symbols commonly stand for.
STANDS_FOR = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
FILLERS = "*._-~^'"
CHANGE_PRICE, DROP_PRICE, FILLER_PRICE, BREAK_PRICE = 1.0, 0.5, 0.1, 1.0
UNKNOWN_PRICE = 12.0  # of each byte outside known words
EDGES = ".,;:?\"()[]{}<>#%&=/\\"  # around a word, these are punctuation

_EDGE = f"[{re.escape(EDGES)}]*+"
_SINGLE = rf"{_EDGE}(?:\S{_EDGE})?(?!\S)"
LETTERS_APART = re.compile(rf"(?<!\S)(?=\S){_SINGLE}(?:\s++{_SINGLE}){{2,}}")
REPEAT = re.compile(r"(.)\1\1+", re.DOTALL)

LETTERS = 28  # 0 between words, 1-26 a-z, 27 any other letter
LETTER = np.zeros(256, dtype=np.uint8)
LETTER[97:123] = LETTER[65:91] = np.arange(1, 27)
LETTER[128:] = 27


def _triple_counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = np.zeros(LETTERS**3, dtype=np.int64)
    for frame in frames:
        for _, texts in batches(list(frame["text"])):
            letters = LETTER[np.frombuffer(b"\n".join([b"", *texts, b""]), dtype=np.uint8)].astype(np.int32)
            counts += np.bincount((letters[:-2] * LETTERS + letters[1:-1]) * LETTERS + letters[2:], minlength=len(counts))
    seen = np.flatnonzero(counts)
    yield pd.DataFrame({"triple": seen, "times": counts[seen]})


def letter_model(docs: DataFrame) -> np.ndarray:
    """Log probability of a letter after two others, from the letters of all texts."""
    counts = docs.selectExpr("cast(text as string) text").mapInPandas(_triple_counts, "triple int, times long")
    rows = counts.groupBy("triple").agg(F.sum("times").alias("times")).toPandas()  # at most 28 to the third
    table = np.full(LETTERS**3, 0.01)
    table[rows["triple"].to_numpy(dtype=np.int64)] += rows["times"].to_numpy(dtype=np.float64)
    table = table.reshape(LETTERS, LETTERS, LETTERS)
    return np.log(table / table.sum(axis=2, keepdims=True))


def restore(word: str, model: np.ndarray | list) -> str:
    """The likeliest plain reading of a disguised string, in one or more words (Viterbi over the last two letters)."""
    paths: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}  # readings are linked from their end
    previous = ""
    for character in REPEAT.sub(r"\1\1", word.lower()):
        own = LETTER[ord(character)] if character < "\x80" else 27 if character.isalpha() else 0
        options = [(int(own), character, 0.0)] if own or character == " " else []
        options += [(int(LETTER[ord(c)]), c, CHANGE_PRICE) for c in STANDS_FOR.get(character, "")]
        skip = DROP_PRICE if character == previous else FILLER_PRICE if character in FILLERS else None if options and character not in " !" else CHANGE_PRICE
        following: dict[tuple[int, int], tuple[float, tuple | None]] = {}
        for (a, b), (score, text) in paths.items():
            after = model[a][b]
            steps = [((b, code), score + after[code] - price, (text, c)) for code, c, price in options]
            if b and character != " ":
                begun, first = score + after[0] - BREAK_PRICE, model[b][0]
                steps += [((0, code), begun + first[code] - price, ((text, " "), c)) for code, c, price in options]
            if skip is not None:
                steps.append(((a, b), score - skip, text))
            for state, value, reading in steps:
                if state not in following or value > following[state][0]:
                    following[state] = (value, reading)
        paths, previous = following, character
    reading = max(((score + model[a][b][0], text) for (a, b), (score, text) in paths.items()), key=lambda path: path[0])[1]
    characters = []
    while reading:
        reading, character = reading
        characters.append(character)
    return "".join(reversed(characters))


def letters_apart(text: str) -> Iterator[str]:
    """Runs of single characters, joined after a space, which no word begins with.

    A gap wider than the narrowest of its run stays as a space.
    """
    for run in map(str.strip, LETTERS_APART.findall(text)):
        narrow = min(map(len, re.findall(r"\s+", run)), default=0)
        joined = re.sub(r"\s+", lambda gap: " " if len(gap[0]) > narrow else "", run)
        yield " " + joined.translate(dict.fromkeys(map(ord, EDGES)))


def is_disguised(word: str) -> bool:
    """Whether a word holds letters along with other characters, or one character three times in a row."""
    word = word.strip(EDGES)
    if not word.isascii():  # marks that combine with letters belong to them, as in Hindi
        word = "".join(c for c in word if category(c)[0] != "M")
    return not word.isalpha() and len(word) > 2 and any(map(str.isalpha, word)) or bool(REPEAT.search(word)) and any(map(str.isalpha, word))


def _neighbours(words: Words, group: np.ndarray) -> np.ndarray:
    """A number for each term of the words and the word before it, in which the same neighbours of a group agree.

    From the highest bit on it holds the term (48 bits), the group of its text (2), a level that
    each fourth neighbour passes (5), and one of 256 places (8).
    """
    before, of_word, keys = mix(np.roll(words.hashes, 1)), group[words.text_of_word()].astype(np.uint64) << np.uint64(13), []
    before[words.firsts[:-1][words.firsts[:-1] < len(before)]] = 0
    for term in _terms(words):
        drawn = mix(term + before)
        rest = drawn | np.uint64(1 << 31)
        level = np.bitwise_count(~rest & (rest - np.uint64(1))).astype(np.uint64) >> np.uint64(1)  # half the zeros at the end
        keys.append(term << np.uint64(15) | of_word | level << np.uint64(8) | drawn >> np.uint64(56))
    return _distinct(np.concatenate(keys))


def _distinct(keys: np.ndarray) -> np.ndarray:
    keys = np.sort(keys)
    return keys[np.flatnonzero(np.diff(keys, prepend=~keys[:1]))]


def _term_counts(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For the terms of texts maps of their neighbours, 256 places in each row, and for words how often they occur.

    Maps of one term from several tasks are joined by a bitwise or, so copied passages count once.
    """
    hasher = _hasher()
    neighbours: list[np.ndarray] = []
    words: list[np.ndarray] = []

    def counted() -> pd.DataFrame:
        keys = _distinct(np.concatenate([np.zeros(0, np.uint64), *neighbours]))
        firsts = np.flatnonzero(np.diff(keys >> np.uint64(6), prepend=np.uint64(2**64 - 1)))
        quarters, level = keys[firsts] >> np.uint64(6), keys[firsts] >> np.uint64(8)
        row = np.cumsum(np.diff(level, prepend=np.uint64(2**64 - 1)) > 0) - 1
        maps = np.zeros((row[-1] + 1 if len(row) else 0, QUARTERS), np.uint64)
        if len(keys):
            maps[row, quarters & np.uint64(3)] = np.bitwise_or.reduceat(np.uint64(1) << (keys & np.uint64(63)), firsts)
        level = _distinct(level)
        known, times = _summed(np.concatenate([np.zeros(0, np.uint64), *words]))
        neighbours.clear()
        words.clear()
        columns = np.concatenate([maps.view(np.int64), np.stack([times, *[np.zeros_like(times)] * (QUARTERS - 1)], axis=1)])
        return pd.DataFrame(columns, columns=MAPS).assign(
            term=np.concatenate([level >> np.uint64(7), known >> np.uint64(15)]).astype(np.int64),
            place=np.concatenate([(level & np.uint64(127)).astype(np.int32), -1 - (known & np.uint64(LONGEST)).astype(np.int32)]))

    for frame in frames:
        group = 2 * frame["half"].to_numpy(dtype=np.int64) + frame["toxic"].to_numpy(dtype=np.int64)
        for first, texts in batches(list(frame["text"])):
            hashed = hasher(texts)
            neighbours.append(_neighbours(hashed, group[first : first + len(texts)]))
            words.append(_word_keys(hashed))
            if sum(map(len, neighbours)) > HELD_KEYS:
                yield counted()
    yield counted()


def _number_of_neighbours(levels: np.ndarray, maps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Terms, each with a last bit for toxic texts, and how many neighbours their maps stand for.

    Few are counted nearly one by one.  Of many, the levels whose places are mostly taken are left
    out, and the count is multiplied by four for each, which is right within about ``COUNT_ERROR``.
    """
    level, places = (levels & np.uint64(31)).astype(np.int64), 64 * QUARTERS
    taken = np.bitwise_count(maps).sum(axis=1, dtype=np.int64)
    terms, firsts = np.unique(levels >> np.uint64(5), return_index=True)
    if not len(terms):
        return terms, np.zeros(0)
    left_out = np.maximum.reduceat(np.where(taken > MOSTLY_TAKEN * places, level + 1, 0), firsts)
    found = -places * np.log1p(-np.minimum(taken, places - 0.5) / places)
    found[level < np.repeat(left_out, np.diff(firsts, append=len(levels)))] = 0
    return terms, np.rint(np.add.reduceat(found, firsts) * 4.0**left_out)


def _weighed(frames: Iterable[pd.DataFrame], base: float) -> Iterator[pd.DataFrame]:
    """From the rows of ``_term_counts`` in order of their terms: toxic terms, known words, and the number of all words."""
    held = pd.DataFrame({name: [] for name in (*MAPS, "term", "place")}, dtype=np.int64)
    for frame in itertools.chain(frames, [None]):
        rows = held if frame is None else pd.concat([held, frame])
        whole = len(rows) if frame is None else int(np.searchsorted(rows["term"], rows["term"].iloc[-1])) if len(rows) else 0
        held, rows = rows.iloc[whole:], rows.iloc[:whole]
        if not len(rows):
            continue
        term, place, maps = rows["term"].to_numpy(np.uint64), rows["place"].to_numpy(np.int64), rows[MAPS].to_numpy(np.int64)
        is_word = place < 0
        keys, maps, times = term[~is_word] << np.uint64(7) | place[~is_word].astype(np.uint64), maps[~is_word].view(np.uint64), maps[is_word, 0]
        half = keys >> np.uint64(6) & np.uint64(1)
        for part, chosen in ((0, half == 0), (1, half == 1), (ALL, half < 2)):
            levels, joined = _joined(keys[chosen] & ~np.uint64(64), maps[chosen])
            # The bit of the half is cleared, and the label moves next to the term.
            terms, number = _number_of_neighbours((levels >> np.uint64(7)) << np.uint64(6) | levels & np.uint64(63), joined)
            toxic, shares = _toxic_shares(terms, number, base)
            yield pd.DataFrame({"part": part, "term": toxic.astype(np.int64), "value": shares, "length": 0})
        words, times = _summed(term[is_word] << np.uint64(15) | (-1 - place[is_word]).astype(np.uint64), times)
        yield pd.DataFrame({"part": [TOTAL], "term": [0], "value": [float(times.sum())], "length": [0]})
        known, times = words[times >= LEAST_CONTEXTS], times[times >= LEAST_CONTEXTS]
        short = known >> np.uint64(15)
        yield pd.DataFrame({"part": np.where(np.isin(short, toxic), TOXIC_WORD, WORD), "term": short.astype(np.int64),
                            "value": times.astype(np.float64), "length": (known & np.uint64(LONGEST)).astype(np.int64)})


def _toxic_shares(terms: np.ndarray, number: np.ndarray, base: float) -> tuple[np.ndarray, np.ndarray]:
    """Terms that are clearly more frequent in toxic texts, with the share of those among their neighbours."""
    is_toxic = terms & np.uint64(1) > 0
    toxic, bad = terms[is_toxic] >> np.uint64(1), number[is_toxic]
    others, counts = np.append(terms[~is_toxic] >> np.uint64(1), np.uint64(2**63)), np.append(number[~is_toxic], 0)
    at = np.searchsorted(others, toxic)
    total = bad + np.where(others[at] == toxic, counts[at], 0) + PRIOR_CONTEXTS
    shares = (bad + PRIOR_CONTEXTS * base) / total
    spread = shares * (1 - shares)
    shares = shares - DEVIATIONS * np.sqrt(spread / total + 2 * (COUNT_ERROR * spread) ** 2)
    strong = (bad >= LEAST_CONTEXTS) & (shares > base)
    return toxic[strong], shares[strong]


def _joined(keys: np.ndarray, maps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, each with all bits of its rows."""
    order = np.argsort(keys)
    found, firsts = np.unique(keys[order], return_index=True)
    return found, np.bitwise_or.reduceat(maps[order], firsts) if len(found) else maps


def _summed(keys: np.ndarray, times: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, each with the sum of its ``times``, or the number of its rows."""
    if times is None:
        return np.unique(keys, return_counts=True)
    order = np.argsort(keys)
    found, firsts = np.unique(keys[order], return_index=True)
    return found, np.add.reduceat(times[order], firsts) if len(found) else times


@dataclass
class ToxicTerms:
    """Hashes of terms and word beginnings with the share of toxic texts among their neighbours."""

    terms: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(cls, weighed: pd.DataFrame, part: int) -> ToxicTerms:
        """Those learned from one half of the texts, or from all."""
        rows = weighed[weighed["part"] == part].sort_values("term")
        return cls(rows["term"].to_numpy(np.uint64), rows["value"].to_numpy(np.float64))

    def evidence(self, words: Words) -> np.ndarray:
        """For each text its strongest term, the sum over its words, and that sum by length."""
        of_word = np.zeros(len(words.hashes))
        if len(self.terms):
            for term in _terms(words):
                at = np.minimum(np.searchsorted(self.terms, term), len(self.terms) - 1)
                np.maximum(of_word, np.where(self.terms[at] == term, self.shares[at], 0), out=of_word)
        total, found = sum_by_text(words, of_word), np.flatnonzero(of_word)
        top = np.zeros(len(total))
        np.maximum.at(top, np.searchsorted(words.firsts, found, side="right") - 1, of_word[found])
        return np.stack([top, np.log1p(total), np.log1p(100 * total / np.maximum(np.diff(words.firsts), 20))], axis=1)


@dataclass
class Vocabulary:
    """Hashes of words with what each costs: the rarer, the more; and all lengths that they have in bytes."""

    words: np.ndarray
    prices: np.ndarray
    lengths: np.ndarray

    @classmethod
    def count(cls, hashed: list[Words]) -> Vocabulary:
        keys, times = _summed(np.concatenate([np.zeros(0, np.uint64), *map(_word_keys, hashed)]))
        often = times >= LEAST_CONTEXTS
        return cls.of(keys[often] >> np.uint64(15), (keys[often] & np.uint64(LONGEST)).astype(np.int64), times[often], times.sum())

    @classmethod
    def of(cls, words: np.ndarray, lengths: np.ndarray, times: np.ndarray, total: float) -> Vocabulary:
        order = np.argsort(words)
        return cls(words[order], np.log(total / times[order]), np.unique(lengths))

    def split(self, text: bytes, hasher: WordHasher) -> bytes:
        """Put spaces into ``text`` so that its words are the cheapest; what is unknown stays together."""
        begins, ends, prices = [np.arange(len(text))], [np.arange(len(text)) + 1], [np.full(len(text), UNKNOWN_PRICE)]
        for length, hashes in hasher.spans(text, self.lengths.tolist()):
            short = hashes >> SHORTER
            at = np.minimum(np.searchsorted(self.words, short), len(self.words) - 1)
            found = np.flatnonzero(self.words[at] == short)
            begins.append(found)
            ends.append(found + length)
            prices.append(self.prices[at[found]])
        begin, end, price = (np.concatenate(x) for x in (begins, ends, prices))
        order = np.argsort(begin, kind="stable")
        best = [(0.0, 0, False), *[(np.inf, 0, False)] * len(text)]  # price up to here, where the last piece begins, whether it is known
        for a, b, cost in zip(begin[order].tolist(), end[order].tolist(), price[order].tolist(), strict=True):
            if best[a][0] + cost < best[b][0]:
                best[b] = (best[a][0] + cost, a, cost != UNKNOWN_PRICE)
        pieces, at = [], len(text)
        while at:
            _, begin_of_last, known = best[at]
            pieces.append(b" %b " % text[begin_of_last:at] if known else text[begin_of_last:at])
            at = begin_of_last
        return b"".join(reversed(pieces))


@dataclass
class ToxicityModel:
    """Terms, the weights that turn their evidence into a probability, letter triples, and known words."""

    terms: ToxicTerms
    weights: np.ndarray
    letters: np.ndarray
    vocabulary: Vocabulary

    @classmethod
    def fit(cls, texts: list[str], toxic: np.ndarray, letters: np.ndarray) -> ToxicityModel:
        """Learn from texts at hand, as ``fit_toxicity`` does from tables."""
        rows = pd.DataFrame({"text": texts, "half": np.arange(len(texts)) % 2, "toxic": toxic})
        counts = pd.concat(_term_counts([rows])).sort_values("term")
        weighed = pd.concat(_weighed([counts], float(np.mean(toxic))))
        evidence = pd.concat(_evidence([rows], [ToxicTerms.of(weighed, half) for half in (0, 1)]))
        return cls.of(weighed, evidence.assign(texts=1), letters)

    @classmethod
    def of(cls, weighed: pd.DataFrame, evidence: pd.DataFrame, letters: np.ndarray) -> ToxicityModel:
        """Put together what was counted; ``evidence`` says how many ``texts`` have the same."""
        words = weighed[weighed["part"].isin([WORD, TOXIC_WORD])]
        vocabulary = Vocabulary.of(words["term"].to_numpy(np.uint64), words["length"].to_numpy(), words["value"].to_numpy(),
                                   weighed.loc[weighed["part"] == TOTAL, "value"].sum())
        weights = _logistic(*(evidence[names].to_numpy(np.float64) for names in (EVIDENCE, "toxic", "texts")))
        return cls(ToxicTerms.of(weighed, ALL), weights, letters, vocabulary)

    def scores(self, words: Words) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.terms.evidence(words) @ self.weights[1:] + self.weights[0])))


def _logistic(inputs: np.ndarray, target: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Weights, the constant first, of a logistic regression with a slight pull towards zero; rows count ``times``."""
    inputs = np.concatenate([np.ones((len(inputs), 1)), inputs], axis=1)
    weights, pull = np.zeros(inputs.shape[1]), np.diag([0.01, *[0.1] * (inputs.shape[1] - 1)])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (times * (chance - target)) + pull @ weights
        weights = weights - np.linalg.solve((inputs * (times * chance * (1 - chance))[:, None]).T @ inputs + pull, slope)
    return weights


def _hasher() -> WordHasher:
    return WordHasher(NOT_LETTERS, prefix_bytes=PREFIX_BYTES)


def _terms(words: Words) -> list[np.ndarray]:
    """Whole words and their beginnings; those of each kind have hashes of their own, of 48 bits."""
    return [kind >> SHORTER for kind in (words.hashes, *(mix(words.prefixes[n] + np.uint64(n)) for n in PREFIX_BYTES))]


def _word_keys(words: Words) -> np.ndarray:
    """The hash of each word, of 48 bits, followed by its length in bytes."""
    return words.hashes >> SHORTER << np.uint64(15) | np.minimum(words.ends - words.starts, LONGEST).astype(np.uint64)


class DisguisedTerms:
    """The toxic terms that disguised words of a text stand for; what was read once is remembered."""

    def __init__(self, model: ToxicityModel, hasher: WordHasher):
        self.terms, self.letters, self.vocabulary, self.hasher = model.terms, model.letters.tolist(), model.vocabulary, hasher
        self.known: dict[str, str] = {}

    def __call__(self, texts: list[bytes]) -> list[str]:
        """For each text its restored strings with toxic terms, or nothing."""
        if sum(map(len, self.known)) > MAX_CACHED_CHARACTERS:
            self.known = {}
        words = [{*text.split(), *letters_apart(text)} for text in map(bytes.decode, texts)]
        new = set().union(*words).difference(self.known)
        self.known.update(dict.fromkeys(new, ""))
        disguised = [word for word in new if is_disguised(word)]
        for first, readings in batches(self._readings(disguised)):
            toxic = self.terms.evidence(self.hasher(readings))[:, 0] > 0
            self.known.update((disguised[first + i], readings[i].decode()) for i in np.flatnonzero(toxic))
        return [" ".join(filter(None, map(self.known.__getitem__, of_text))) for of_text in words]

    def _readings(self, words: list[str]) -> list[str]:
        """The plain readings of each: as restored, as one word, and parted where known words meet."""
        readings = [restore(word.strip(EDGES + " "), self.letters) for word in words]
        joined = [reading.replace(" ", "") for reading in readings]
        parted = self.vocabulary.split("\n".join(joined).encode(), self.hasher).decode().split("\n")
        return [" ".join(dict.fromkeys([reading, one, known.strip()])) for reading, one, known in zip(readings, joined, parted, strict=False)]


def _score(frames: Iterator[pd.DataFrame], model: ToxicityModel) -> Iterator[pd.DataFrame]:
    hasher = _hasher()
    disguised_terms = DisguisedTerms(model, hasher)
    for frame in frames:
        ids = frame["doc_id"].to_numpy()
        for first, texts in batches(list(frame["text"])):
            scores = model.scores(hasher(texts))
            restored = disguised_terms(texts)
            suspects = [i for i, terms in enumerate(restored) if terms]
            if suspects:
                whole = [texts[i] + b" " + restored[i].encode() for i in suspects]
                scores[suspects] = np.maximum(scores[suspects], model.scores(hasher(whole)))
            yield pd.DataFrame({"doc_id": ids[first : first + len(texts)], "text_key": frame["text_key"].to_numpy()[first : first + len(texts)], "score": scores})


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``text_key`` (a hash of the text) and ``score`` from 0 to 1 of every row; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.selectExpr("cast(doc_id as long) doc_id", "xxhash64(cast(text as string)) text_key", "cast(text as string) text").mapInPandas(
        lambda frames: _score(frames, shared.value), "doc_id long, text_key long, score double")


def _evidence(frames: Iterable[pd.DataFrame], halves: list[ToxicTerms]) -> Iterator[pd.DataFrame]:
    """What speaks for each text being toxic, by the terms of the half that it does not belong to."""
    hasher = _hasher()
    for frame in frames:
        half = frame["half"].to_numpy()
        for first, texts in batches(list(frame["text"])):
            hashed, rows = hasher(texts), slice(first, first + len(texts))
            found = np.where(half[rows, None] == 0, halves[1].evidence(hashed), halves[0].evidence(hashed))
            yield pd.DataFrame(found, columns=EVIDENCE).assign(toxic=frame["toxic"].to_numpy()[rows])


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn terms, known words and weights from all labelled rows outside the held-out fold, and letters from all texts.

    Copies of a text are in the same half, so the weights come from texts whose own words were
    left out of the counts.  Of a large table, known words are those that make up at least
    ``LEAST_SHARE`` of its words, and toxic ones.  The labels, an id and a bit each, are sent to
    every task, so that no text moves.
    """
    letters = letter_model(docs)
    known = labels.where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id"), FOLDS, FOLD)).groupBy(F.col("doc_id").alias("labelled")).agg(
        (F.max("toxic") != 0).alias("is_toxic"))
    texts = docs.join(F.broadcast(known), F.col("doc_id") == F.col("labelled")).select(
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.col("is_toxic").alias("toxic"))
    base = texts.agg(F.avg(F.col("toxic").cast("int"))).first()[0] or 0.0
    texts = texts.withColumn("half", F.pmod(F.xxhash64("text"), F.lit(2)).cast("int"))
    counts = texts.mapInPandas(_term_counts, ", ".join(f"{name} long" for name in MAPS) + ", term long, place int")
    weighed = saved(counts.repartition("term").sortWithinPartitions("term").mapInPandas(
        lambda frames: _weighed(frames, base), "part int, term long, value double, length long"))
    total = weighed.where(F.col("part") == TOTAL).agg(F.sum("value")).first()[0] or 0.0
    model = weighed.where((F.col("part") != WORD) | (F.col("value") >= LEAST_SHARE * total)).toPandas()
    halves = docs.sparkSession.sparkContext.broadcast([ToxicTerms.of(model, part) for part in (0, 1)])
    evidence = texts.mapInPandas(lambda frames: _evidence(frames, halves.value), ", ".join(f"{name} double" for name in EVIDENCE) + ", toxic boolean")
    # Texts with nearly the same evidence are counted together, so that their number does not matter below.
    alike = evidence.groupBy(*(F.round(name, 2).alias(name) for name in EVIDENCE), "toxic").agg(F.count("*").alias("texts"))
    return ToxicityModel.of(model, alike.toPandas(), letters)


def without_toxic_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose text scores below the threshold."""
    return without_rows(docs, toxicity_scores(docs, fit_toxicity(docs, labels)).where(F.col("score") >= TOXIC_SCORE))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for all documents, learned outside the held-out quarter."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    return toxicity_scores(docs, fit_toxicity(docs, labels)).select(
        "doc_id", held_out(F.col("doc_id"), FOLDS, FOLD).alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))
