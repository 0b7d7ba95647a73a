"""Chat conversations as training text, with Spark expressions only.

A turn is an opening mark, its text and an end mark:

    [INST] question</s>[/INST] answer</s>[ROLE:system] other roles</s>

A strict parser reads the text back.  Where a turn does not come back as it was,
because its text holds marks of its own, those marks are escaped: each gets one more
backslash after its first character, and the parser takes one away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = "</s>"
USER, ASSISTANT = "[INST] ", "[/INST] "
OPENING = r"^(\[INST\] |\[/INST\] |\[ROLE:([^\]]*)\] )"
MARK = r"[<\[](?:/s>|/?INST\]|ROLE:)"
PLAIN_OR_ESCAPED = r"([<\[])(\\*)(/s>|/?INST\]|ROLE:)"
ESCAPED = r"([<\[])\\(\\*)(/s>|/?INST\]|ROLE:)"


def _opening(role: Column) -> Column:
    other = F.concat(F.lit("[ROLE:"), F.url_encode(role), F.lit("] "))
    return F.when(role == "user", USER).when(role == "assistant", ASSISTANT).otherwise(other)


def escape(text: Column) -> Column:
    return F.regexp_replace(text, PLAIN_OR_ESCAPED, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def parse_turn(piece: Column) -> Column:
    """Role and text of one turn without its end mark; null if it is not one turn exactly."""
    opening, other = F.regexp_extract(piece, OPENING, 1), F.regexp_extract(piece, OPENING, 2)
    text = F.substring(piece, F.length(opening) + 1, F.length(piece))
    role = F.when(opening == USER, "user").when(opening == ASSISTANT, "assistant").otherwise(F.url_decode(other))
    turn = F.struct(role.alias("role"), unescape(text).alias("text"))
    return F.when((opening != "") & ~text.rlike(MARK), turn)


def parse_chat(formatted: Column) -> Column:
    """All turns of a formatted conversation, in order."""
    pieces = F.split(formatted, END)
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), parse_turn)


def format_chats(conversations: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``n_turns`` and the text ``formatted``.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``.  Turns follow their number (those
    without one first), then role and text; repeated rows are repeated turns.  Null texts
    and roles count as empty.  Nothing tells which rows without a conv_id belong together, so
    each is a conversation of its own.
    """
    empty = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    turns = conversations.select("conv_id", "turn", empty("role"), empty("text"))
    source = F.struct("role", "text")
    plain = F.concat(_opening(F.col("role")), F.col("text"))
    comes_back = parse_turn(plain).eqNullSafe(source)
    kept = F.when(comes_back, plain).otherwise(F.concat(_opening(F.col("role")), escape(F.col("text"))))
    turns = turns.select("conv_id", F.struct("turn", "role", "text", kept.alias("piece")).alias("one"))
    ordered = turns.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("one")).alias("all"))
    ordered = ordered.union(turns.where("conv_id is null").select("conv_id", F.array("one")))
    return ordered.select("conv_id", F.size("all").cast("long").alias("n_turns"),
                          F.concat(F.array_join("all.piece", END), F.lit(END)).alias("formatted"))


def chat_digests(formatted: DataFrame) -> DataFrame:
    """Digests of the turns, and of the text that a loss mask leaves, as read back from the text."""
    parsed = formatted.select("conv_id", F.length("formatted").cast("long").alias("formatted_chars"), parse_chat(F.col("formatted")).alias("turns"))
    lines = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    learned = F.array_join(F.transform(F.filter("turns", lambda t: t.role == "assistant"), lambda t: t.text), "")
    return parsed.select("conv_id", "formatted_chars", F.size("turns").cast("long").alias("n_turns"),
                         F.array_join(lines, "").alias("said"), learned.alias("learned")).select(
        "conv_id", "n_turns", F.sha2("said", 256).alias("turns_sha256"), F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")
