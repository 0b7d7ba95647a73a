"""Plain Python versions of the text operators, to compare the distributed ones with."""

import hashlib
import re
from collections import Counter, defaultdict

import pandas as pd

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
NOT_SPACE = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def near_groups(docs, size, percent):
    """{doc_id: (number of shingles, smallest linked doc_id)} for (doc_id, text) pairs."""
    sets, holders = [], defaultdict(list)
    for k, (_, text) in enumerate(docs):
        words = NOT_SPACE.findall((text or "").translate(LOWER))
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
        for shingle in sets[-1]:
            holders[shingle].append(k)
    root = list(range(len(docs)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for k, own in enumerate(sets):
        for j, common in Counter(j for shingle in own for j in holders[shingle] if j < k).items():
            if 100 * common >= percent * (len(own) + len(sets[j]) - common):
                a, b = sorted((find(j), find(k)), key=lambda x: docs[x][0])
                root[b] = a
    return {doc[0]: (len(sets[k]), docs[find(k)][0]) for k, doc in enumerate(docs)}


def overlap(docs, items, size):
    """{doc_id: (words, words hit, sorted item ids)}."""
    windows = defaultdict(set)
    for item, text in items:
        words = LETTERS.findall((text or "").translate(LOWER))
        n = min(size, len(words))
        for i in range(len(words) - n + 1 if words else 0):
            windows[tuple(words[i : i + n])].add(str(item))
    lengths, found = {len(w) for w in windows}, {}
    for doc, text in docs:
        words, hit, which = LETTERS.findall((text or "").translate(LOWER)), set(), set()
        for n in lengths:
            for i in range(len(words) - n + 1):
                if (run := tuple(words[i : i + n])) in windows:
                    hit.update(range(i, i + n))
                    which |= windows[run]
        found[doc] = (len(words), len(hit), sorted(which))
    return found


def exact_groups(docs):
    """{doc_id: (keep_id, group size, digest)}."""
    groups = defaultdict(list)
    for doc, text in docs:
        bare = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        groups[hashlib.sha256(bare.encode()).hexdigest()].append((-len(text or ""), doc))
    return {doc: (min(rows)[1], len(rows), digest) for digest, rows in groups.items() for _, doc in rows}


def targets(sizes, weights, repeats):
    """{source: target} for {source: size}: share by weight, reshare what exceeds the limit."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    fixed = {}
    while True:
        rest, left = [s for s in order if s not in fixed], sum(sizes.values()) - sum(fixed.values())
        share = {s: left * weight[s] / sum(weight[x] for x in rest) for s in rest}
        over = [s for s in rest if share[s] > repeats * sizes[s]]
        if not over:
            return fixed | share
        fixed |= {s: repeats * sizes[s] for s in over}


def pairs(folder, table="documents", key="doc_id"):
    frame = pd.read_parquet(f"{folder}/{table}.parquet", columns=[key, "text"])
    return [(int(k), None if t is None else t) for k, t in zip(frame[key], frame["text"].astype(object).where(frame["text"].notna(), None))]
