"""Conversations from messages that quote each other.

Messages quote by starting lines with ``>``, once more for each level. With one mark taken off,
what a message quotes is what the quoted message held: its own lines, and its quotations one
level deeper. So the whole quotation, each of its lines and its passages of 2, 4, 8 and more lines
are normalised and hashed, and an equality join finds the message that held them. Greetings and
stock answers stand in many messages, but a passage often in one only. Following these links gives
the order of replies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.llm.saving import SavedTables

_MARKS = r"^(?:[ \t]*>)+"
# "On <date>, <name> wrote:" and its like, which mail programs put before a quotation.
_INTRODUCTION = r"(?i)^(on|am|le|el)\b.{0,200}\b(wrote|schrieb|écrit|escribió)\s*:\s*$"


def quote_level(line: Column) -> Column:
    """How many ``>`` a line begins with; spaces between them don't count."""
    return F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 0), r"[ \t]", ""))


def _normal(text: Column) -> Column:
    """Lower case without punctuation, and one space between words, so that small changes don't matter."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def _passages(text: str, quoted: bool) -> Column:
    """Normalised lines that have words, each after its level: all of a text, or what it quotes, a level up."""
    lines = F.transform(F.split(text, "\n"), lambda x: F.struct((quote_level(x) - int(quoted)).alias("level"), _normal(x).alias("line")))
    return F.transform(F.filter(lines, lambda x: (x["level"] >= 0) & (x["line"] != "")), lambda x: F.concat_ws(" ", x["level"].cast("string"), x["line"]))


def _runs(lines: Column) -> Column:
    """Hashes ``a, b`` of each line and of each run of 2, 4, 8 and so on neighbouring lines."""
    hashed = F.transform(lines, lambda x: F.struct(F.xxhash64(x).alias("a"), F.xxhash64(F.lit(1), x).alias("b")))
    doublings = F.filter(F.sequence(F.lit(1), F.lit(31)), lambda n: F.pow(F.lit(2.0), n) <= F.size(lines))

    def double(found: Column, n: Column) -> Column:
        """Runs twice as long, each from two that follow each other."""
        half, last = F.pow(F.lit(2.0), n - 1).cast("int"), found["last"]
        pairs = F.zip_with(F.slice(last, F.lit(1), F.size(last) - half), F.slice(last, half + 1, F.size(last)), lambda x, y: F.struct(
            F.xxhash64(x["a"], y["a"]).alias("a"), F.xxhash64(x["b"], y["b"]).alias("b")))
        return F.struct(pairs.alias("last"), F.concat(found["all"], pairs).alias("all"))

    return F.aggregate(doublings, F.struct(hashed.alias("last"), hashed.alias("all")), double, lambda found: found["all"])


def _keys(messages: DataFrame, quoted: bool) -> DataFrame:
    """``message_id, sent, whole, a, b``: hashes of each line and run of lines, and of all lines together."""
    found = messages.select("message_id", "sent", _passages("text", quoted).alias("lines")).where(F.size("lines") > 0)
    text = F.array_join("lines", "\n")
    all_ = F.struct(F.lit(True).alias("whole"), F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))
    each = F.transform(F.array_distinct(_runs(F.col("lines"))), lambda x: F.struct(F.lit(False).alias("whole"), x["a"].alias("a"), x["b"].alias("b")))
    return found.select("message_id", "sent", F.explode(F.concat(F.array(all_), each)).alias("k")).select("message_id", "sent", "k.*")


def unquoted_text(text: str = "text") -> Column:
    """A message's own words: no quoted lines, no line that introduces a quotation, no blank ends."""
    own = F.filter(F.split(text, "\n"), lambda x: (quote_level(x) == 0) & ~F.rlike(x, F.lit(_INTRODUCTION)))
    return F.trim(F.array_join(own, "\n"), F.lit(" \t\r\n"))


def link_quotations(messages: DataFrame) -> DataFrame:
    """``message_id, parent_id``: the message that each one quotes (``messages``: ``message_id, sent, text``).

    Of several messages that held the same, the first sent counts, and only if it was sent
    before. A match of the whole quotation decides, then the line or passage that the fewest messages
    hold; among equally rare ones all vote, rare ones with more weight. A line that very many
    messages hold is one row after aggregation.
    """
    first = F.min(F.struct("sent", "message_id")).alias("first")
    held = _keys(messages, quoted=False).groupBy("whole", "a", "b").agg(first, F.count("*").alias("holders"))
    votes = _keys(messages, quoted=True).join(held, ["whole", "a", "b"]).where(F.struct("sent", "message_id") > F.col("first"))
    weight = [F.max("whole").alias("whole"), (-F.min("holders")).alias("rare"), F.sum(1 / F.col("holders")).alias("weight")]
    best = votes.groupBy("message_id", "first").agg(*weight).groupBy("message_id")
    best = best.agg(F.max(F.struct("whole", "rare", "weight", "first")).alias("best"))
    return best.select("message_id", F.col("best.first.message_id").alias("parent_id"))


def build_conversations(messages: DataFrame) -> DataFrame:
    """``conversation_id, depth, sent, message_id, parent_id, text`` of every message, without quotations.

    ``conversation_id`` is the message that began it, and ``depth`` the number of replies up to it:
    sorted by ``depth`` and ``sent``, each message comes after the one it answers. A message that
    quotes nothing known begins a conversation. A null or empty text stays so and is never quoted.
    ``message_id`` must be unique; rows without one are conversations of their own.
    """
    saved = SavedTables(messages.sparkSession, "conversations")
    links = saved.save(link_quotations(messages.where("message_id IS NOT NULL")), "links")
    # Each turn doubles the distance to the ancestor that a message knows.
    known, turn = links.select("message_id", F.col("parent_id").alias("root"), F.lit(1).alias("depth")), 0
    while True:
        known = saved.save(known, f"ancestors-{turn}")
        further = known.select(F.col("message_id").alias("_id"), F.col("root").alias("_root"), F.col("depth").alias("_depth"))
        ahead = known.join(further, F.col("root") == F.col("_id"), "left")
        if not ahead.where("_root IS NOT NULL").limit(1).count():
            break
        known, turn = ahead.select("message_id", F.coalesce("_root", "root").alias("root"), (F.col("depth") + F.coalesce("_depth", F.lit(0))).alias("depth")), turn + 1
    place = known.join(links, "message_id")
    return messages.join(place, "message_id", "left").select(
        F.coalesce("root", "message_id").alias("conversation_id"), F.coalesce("depth", F.lit(0)).alias("depth"),
        "sent", "message_id", "parent_id", unquoted_text().alias("text"),
    )
