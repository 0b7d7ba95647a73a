"""Repairing the structure of conversations at the least cost.

A repaired conversation alternates between user and assistant, may open with a system turn, and
has no blank or repeated turns.  What a repair costs depends only on each turn's role and fault,
written as one letter a turn.  These signatures form a graph built from their ends, where
conversations that end alike share their nodes.  The cheapest way on from a node is worked out
once for each state of the grammar, however many conversations pass through it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerostat.llm.components import saved

NOT_WHITE_SPACE = r"[^\x20\x09-\x0D]"
UNFINISHED = r"[^\x20\x09-\x0D.!?][\x20\x09-\x0D]*\z"
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1  # what each edit costs, and a truncated turn that stays

#: States of the grammar, named by the last turn; other roles than these can't stay.
BEGIN, SYSTEM, USER, ASSISTANT = range(4)
ROLES = ("", "system", "user", "assistant")
FOLLOWING = (USER, USER, ASSISTANT, USER)  # the turn to insert, or to make of another
MAY_STAY = ((SYSTEM, USER), (USER,), (ASSISTANT,), (USER,))
AT_THE_END = (0, 2 * INSERT, INSERT, 0)

FAULTS = ("", "truncated", "blank", "duplicate")
SIGNS = "ABCDEFGHIJKLMNOP"  # a role and a fault each: role * 4 + fault, role 0 standing for all others
TURNS_AT_ONCE = 4096
MAX_NODES = 500_000
ORDER = ("turn", "role", "opening", "said")  # null turn numbers first


class SuffixGraph:
    """For every run of last turns, the cheapest edits from each state of the grammar."""

    def __init__(self) -> None:
        self.nodes: dict[tuple[str, int], int] = {}
        self.after, self.costs, self.edits = [0], [AT_THE_END], ["".join("I" if cost else " " for cost in AT_THE_END)]

    def add(self, signature: str) -> int:
        """The node from which ``signature`` is still to come; only turns before a known ending add nodes."""
        node = 0
        for sign in reversed(signature):
            key = sign, node
            if key not in self.nodes:
                self.nodes[key] = len(self.after)
                self._solve(*key)
            node = self.nodes[key]
        return node

    def _solve(self, sign: str, after: int) -> None:
        role, fault = divmod(SIGNS.index(sign), 4)
        ahead, stays = self.costs[after], fault < FAULTS.index("blank")
        options = []
        for state in range(4):
            edits = {"D": DELETE + ahead[state]}
            if stays:
                edits["R"] = REROLE + fault * TRUNCATED + ahead[FOLLOWING[state]]
                if role in MAY_STAY[state]:
                    edits["K"] = fault * TRUNCATED + ahead[role]
            options.append(edits)
        least = [min(edits.values()) for edits in options]
        for state in (USER, ASSISTANT, BEGIN, SYSTEM):  # two inserted turns in a row lead back to where they began
            options[state]["I"] = INSERT + least[FOLLOWING[state]]
            least[state] = min(least[state], options[state]["I"])
        self.after.append(after)
        self.costs.append(tuple(least))
        self.edits.append("".join(min(edits, key=lambda edit: (edits[edit], edit)) for edits in options))

    def audit(self, node: int, signature: str) -> str:
        """The edits' initials in order; of equally cheap ones the first in the alphabet."""
        state, edits, place = BEGIN, [], 0
        while (edit := self.edits[node][state]) != " ":
            edits.append(edit)
            if edit == "K":
                state = SIGNS.index(signature[place]) // 4
            elif edit != "D":
                state = FOLLOWING[state]
            if edit != "I":
                node, place = self.after[node], place + 1
        return "".join(edits)


def _cheapest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    graph = SuffixGraph()
    for frame in frames:
        found = []
        for signature in frame["signature"]:
            if len(graph.after) > MAX_NODES:
                graph = SuffixGraph()
            node = graph.add(signature)
            found.append((signature, graph.costs[node][BEGIN], graph.audit(node, signature)))
        yield pd.DataFrame(found, columns=["signature", "cost", "audit"])


def _keyed(turns: DataFrame) -> DataFrame:
    """The columns of the turns, null roles and texts as empty ones, with what puts equal turn numbers in order."""
    empty = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    turns = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), empty("role"), empty("text"))
    return turns.select("*", F.substring("text", 1, 64).alias("opening"), F.md5("text").alias("said"))


def _first_letter(role: Column) -> Column:
    """The role's number by its first letter; 0 for all other roles."""
    return F.coalesce(*(F.when(F.startswith(role, F.lit(name[0])), n) for n, name in enumerate(ROLES) if name), F.lit(0))


def signed_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: its ``signature``, its faults by kind, and gaps in its turn numbers.

    The texts themselves are not moved, and a long conversation is gathered as one letter for each turn.
    """
    keyed = _keyed(turns).select(
        "conv_id", "turn", "role", "opening", "said", _first_letter(F.col("role")).alias("who"),
        F.col("text").rlike(NOT_WHITE_SPACE).alias("speaks"), F.col("text").rlike(UNFINISHED).alias("unfinished"))
    in_order = Window.partitionBy("conv_id").orderBy(*ORDER)
    alike = Window.partitionBy("conv_id", "role", "said").orderBy("place")
    placed = keyed.select("*", F.row_number().over(in_order).alias("place"), F.lag("who").over(in_order).alias("before"), F.lag("turn").over(in_order).alias("turn_before"))
    fault = F.when(~F.col("speaks"), FAULTS.index("blank")).when(F.row_number().over(alike) > 1, FAULTS.index("duplicate"))
    placed = placed.withColumn("fault", fault.when(F.col("unfinished"), FAULTS.index("truncated")).otherwise(0))
    legal = F.concat("before", "who").isin(*(f"{a}{b}" for a, b in [(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)]))
    sign = F.substring(F.lit(SIGNS), F.col("who") * 4 + F.col("fault") + 1, F.lit(1))
    parts = placed.groupBy("conv_id", F.floor(F.col("place") / TURNS_AT_ONCE).alias("part")).agg(
        F.array_join(F.array_sort(F.collect_list(F.struct("place", sign.alias("sign")))).getField("sign"), "").alias("signs"),
        *(F.count_if(F.col("fault") == number).alias(name) for number, name in enumerate(FAULTS) if name),
        F.count_if(F.col("before").isNotNull() & ~legal).alias("illegal"),
        F.count_if(F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("turn_before"))).alias("turns"),
        F.min("turn").alias("first"), F.max("turn").alias("last"))
    return parts.groupBy("conv_id").agg(
        F.array_join(F.array_sort(F.collect_list(F.struct("part", "signs"))).getField("signs"), "").alias("signature"),
        F.coalesce(F.max("last") - F.min("first") + 1 - F.sum("turns"), F.lit(0)).alias("gaps"),
        *(F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated", "illegal")))


def cheapest_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the ``cost`` of the cheapest repair and its edits, the ``audit``.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``.  Turns follow their number, those without one first,
    then role, the beginning of the text and its hash.  A turn counts for its first fault: ``blank``,
    ``duplicate`` (an earlier turn has its role and text) or ``truncated`` (it doesn't end with ``.``, ``!``
    or ``?``).  ``illegal`` counts neighbours whose roles may not follow each other, ``gaps`` the turn
    numbers left out.  The audit has a letter for each edit: Keep, Rerole, Delete, Insert.  Null roles and
    texts count as empty; a role that begins with none of s, u and a can't stay.  Rows without a conv_id
    form one conversation.
    """
    conversations = saved(signed_conversations(turns))
    ends = F.reverse(F.right("signature", F.lit(64)))  # those that end alike come to the same task
    signatures = conversations.select("signature").distinct().repartitionByRange(ends).sortWithinPartitions(F.reverse("signature"))
    repairs = signatures.mapInPandas(_cheapest, "signature string, cost long, audit string")
    return conversations.join(repairs, "signature").drop("signature")


def _edited(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Apply the edits row by row; each conversation begins with a row that holds them."""
    conversation, edits, at, state, place = None, "", 0, BEGIN, 0
    for frame in frames:
        rows: list[tuple] = []

        def put(role: str, text: str) -> None:
            nonlocal state, place
            state, place = next((n for n, name in enumerate(ROLES) if name and role.startswith(name[0]))), place + 1
            rows.append((conversation, place, role, text))

        columns = (frame[name].astype(object).where(frame[name].notna(), None) for name in ("conv_id", "audit", "role", "text"))
        for conv_id, audit, role, text in zip(*columns, strict=True):
            if audit is not None:
                conversation, edits, at, state, place = conv_id, audit, 0, BEGIN, 0
            else:
                edit = edits[at]
                at += 1
                if edit != "D":
                    put(role if edit == "K" else ROLES[FOLLOWING[state]], text)
            while edits[at : at + 1] == "I":  # before the next turn, or after the last
                put(ROLES[FOLLOWING[state]], "")
                at += 1
        yield pd.DataFrame(rows, columns=["conv_id", "place", "role", "text"]).astype({"conv_id": "Int64"})


def _with_edits(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns of each conversation in order, behind a row with its edits."""
    id_as_number = F.col("conv_id").cast("long").alias("conv_id")
    rows = _keyed(turns).withColumn("conv_id", id_as_number).unionByName(repairs.select(id_as_number, "audit"), allowMissingColumns=True)
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *ORDER).select("conv_id", "audit", "role", "text")


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns after the edits of ``cheapest_repairs``: ``conv_id``, ``place`` from 1, ``role`` and ``text``."""
    return _with_edits(turns, repairs).mapInPandas(_edited, "conv_id long, place long, role string, text string")


def _digests(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Hash each conversation's turns as they come, so that none is held whole."""
    open_id, digest = None, None
    for frame in _edited(frames):
        done = []
        for conv_id, place, role, text in frame.itertuples(index=False):
            if place == 1:
                if digest:
                    done.append((open_id, digest.hexdigest()))
                open_id, digest = conv_id, hashlib.sha256()
            digest.update(f"{'' if place == 1 else chr(10)}{role}:{text}".encode())
        yield _digest_rows(done)
    if digest:
        yield _digest_rows([(open_id, digest.hexdigest())])


def _digest_rows(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["repaired_id", "repaired_sha256"]).astype({"repaired_id": "Int64"})


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation, and a digest of its repaired turns as lines ``role:text``.

    ``conversations`` names by ``conv_id`` all that get a row; those without turns have no faults and
    nothing to repair.
    """
    repairs = saved(cheapest_repairs(turns))
    digests = _with_edits(turns, repairs).mapInPandas(_digests, "repaired_id long, repaired_sha256 string")
    listed = conversations.select(F.col("conv_id").cast("long").alias("listed_id")).distinct()
    report = listed.join(repairs, F.col("listed_id").eqNullSafe(F.col("conv_id")), "left").join(
        digests, F.col("listed_id").eqNullSafe(F.col("repaired_id")), "left")
    counts = (F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"))
    return report.select(F.col("listed_id").alias("conv_id"), *counts, F.coalesce("audit", F.lit("")).alias("audit"),
                         F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
