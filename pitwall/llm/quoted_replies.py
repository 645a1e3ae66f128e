"""Conversations from messages that quote one another.

Mail and forum messages repeat what they answer, marked by one ``>`` for each level of quoting.  Here a
message's lines are parsed into passages of one level each; the quoted ones are hashed after white space
and case are evened out, whole and line by line, and joined to the messages that said the same in their own words.  The message
that a reply answers is the original of its first-level quotes, or of the nearest deeper ones where those are
unknown.  Following these links gives each
conversation's first message and how deep in it a reply is, and the quotes themselves are dropped.

A passage may have been said many times (a greeting, a signature).  Originals are therefore reduced to one
per passage, context and folder before the join: the earliest message with them.  The context is what the
original quoted itself, which its replies repeat one level deeper, so copies in different conversations are
told apart.  A reply follows the quote that the fewest messages have said, the longest among equals.  So the join never grows with the number of
copies, and common phrases only decide where there is nothing else.

Defined results: a null text counts as empty; a null folder is a folder of its own; a message that quotes
nothing known, or only later messages, starts a conversation; rows that repeat a folder and a position are
one message, that with the smallest text of its own; rows without a position are left out; an empty table gives an
empty result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.session import shared_dir

#: The marks before a quoted line, as in ``>> text`` or ``> > text``.
_MARKS = r"^(?:> ?)*"


def _normal(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def _with_passages(messages: DataFrame) -> DataFrame:
    """Add ``passages``, the runs of lines of one quote level in order; blank ones are left out.

    A message is parsed within its row, so no text moves.
    """
    marked = F.transform(F.split("text", "\n"), lambda raw: F.struct(F.regexp_extract(raw, _MARKS, 0).alias("marks"), raw.alias("raw")))
    lines = F.transform(marked, lambda x: F.struct(F.length(F.translate(x["marks"], " ", "")).alias("level"),
                                                   F.substr(x["raw"], F.length(x["marks"]) + 1).alias("text")))
    turns = F.filter(F.sequence(F.lit(0), F.size("lines") - 1), lambda i: (i == 0) | (
        F.get("lines", i)["level"] != F.get("lines", i - 1)["level"]))
    end = lambda i: F.coalesce(F.get("turns", i + 1), F.size("lines"))
    passages = F.transform("turns", lambda at, i: F.struct(
        i.alias("passage"), F.get("lines", at)["level"].alias("level"),
        F.array_join(F.slice("lines", at + 1, end(i) - at)["text"], "\n").alias("text")))
    return (messages.withColumn("lines", lines).withColumn("turns", turns)
            .withColumn("passages", F.filter(passages, lambda p: F.trim(p["text"]) != "")).drop("lines", "turns"))


def quoted_passages(messages: DataFrame) -> DataFrame:
    """Per message its passages in order: quote ``level`` and ``text``.

    A passage is a run of lines of one level; blank lines at its ends don't matter.
    """
    return _with_passages(messages).select("folder", "position", F.explode("passages").alias("p")).select("folder", "position", "p.*")


def _pieces(text: Column) -> Column:
    """A passage as a whole and its lines, since replies leave lines out or answer between them."""
    pieces = F.transform(F.concat(F.array(text), F.split(text, "\n")), _normal)
    return F.array_distinct(F.filter(pieces, lambda x: x != ""))


def _parsed(messages: DataFrame) -> DataFrame:
    """Per message its ``own`` text, and of all that it says and quotes only hashes.

    ``levels`` has one hash for each quote level, ``pieces`` the level, hash and length of every passage and line.
    """
    def said(level: Column) -> Column:
        return F.array_join(F.filter("passages", lambda p: p["level"] == level)["text"], "\n")

    levels = F.transform(F.array_sort(F.array_distinct(F.col("passages.level"))),
                         lambda level: F.struct(level.alias("level"), F.xxhash64(_normal(said(level))).alias("hash")))
    pieces = F.flatten(F.transform("passages", lambda p: F.transform(_pieces(p["text"]), lambda piece: F.struct(
        p["level"].alias("level"), F.xxhash64(piece).alias("hash"), F.length(piece).alias("size")))))
    return _with_passages(messages).select("folder", "position", "role", said(F.lit(0)).alias("own"), levels.alias("levels"),
                                           pieces.alias("pieces"))


def _key(context: Column) -> Column:
    """A piece with the first ``context`` levels below it; one more than there are stands for all and no others."""
    return F.xxhash64("hash", F.slice("below", 1, context), context > F.size("below"))


def reply_links(parsed: DataFrame) -> DataFrame:
    """``folder``, ``position`` and ``answers``: the position of the message that each reply answers."""
    # Each piece comes with what its message quotes below it: the deeper levels, counted from the piece's own.
    deeper = F.filter("levels", lambda x: x["level"] > F.col("level"))
    below = F.transform(deeper, lambda x: F.struct((x["level"] - F.col("level")).alias("level"), x["hash"].alias("hash")))
    placed = (parsed.select("folder", "position", "levels", F.explode("pieces").alias("p"))
              .select("folder", "position", "levels", "p.*").withColumn("below", below).drop("levels"))
    contexts = F.sequence(F.lit(0), F.size("below") + 1)
    said = (placed.where("level = 0").withColumn("context", F.explode(contexts))
            .groupBy("folder", _key(F.col("context")).alias("key"))
            .agg(F.min("position").alias("answers"), F.count(F.lit(1)).alias("times")))
    # Powers of two and the whole context, so that deeply nested quotes don't make a key for every pair of levels.
    tried = F.filter(contexts, lambda n: (n.bitwiseAND(n - 1) == 0) | (n >= F.size("below")))
    quoted = (placed.where("level > 0").withColumn("context", F.explode(tried))
              .select("folder", "position", "level", "context", _key(F.col("context")).alias("key"),
                      "size").alias("q"))
    known = quoted.join(said.alias("s"), F.expr("q.folder <=> s.folder AND q.key = s.key AND s.answers < q.position"))
    telling = F.struct("q.level", "s.times", -F.col("q.context"), -F.col("q.size"), -F.col("s.answers"))
    return known.groupBy("q.folder", "q.position").agg(F.min_by("s.answers", telling).alias("answers"))


def _follow(links: DataFrame) -> DataFrame:
    """For every reply the first message of its conversation and the number of replies up to it.

    Each round doubles the distance followed, so a chain of a thousand replies takes
    ten, and only replies that haven't reached their first message go on.
    """
    spark = links.sparkSession
    rounds = [f"{shared_dir(spark)}/replies/{uuid.uuid4().hex}"]
    first = links.select("folder", "position", F.col("answers").alias("start"), F.lit(1).alias("depth"))
    first.withColumn("moved", F.lit(True)).write.parquet(rounds[0])
    while True:
        going = spark.read.parquet(rounds[-1]).where("moved")
        arrived = spark.read.parquet(*rounds).where("NOT moved")
        if going.isEmpty():
            return arrived.drop("moved")
        further = going.alias("a").join(arrived.union(going).alias("b"),
                                        F.expr("a.folder <=> b.folder AND a.start = b.position"), "left")
        rounds.append(f"{rounds[0]}-{len(rounds)}")
        further.select("a.folder", "a.position", F.coalesce("b.start", "a.start").alias("start"),
                       (F.col("a.depth") + F.coalesce("b.depth", F.lit(0))).alias("depth"),
                       F.col("b.start").isNotNull().alias("moved")).write.parquet(rounds[-1])


def conversations(messages: DataFrame) -> DataFrame:
    """Messages without their quotes, by conversation.

    ``messages`` has ``folder``, ``position`` (the order of arrival in the folder, an integer), ``role`` and
    ``text``.  The result has for each message ``starts_at`` (the position of the conversation's first message),
    ``depth`` (0 for that one), ``turn`` (its place in the conversation: replies follow what they answer, the
    earlier of two first), ``answers``, ``role`` and ``text``.
    """
    texts = messages.where("position IS NOT NULL").select("folder", F.col("position").cast("long").alias("position"), "role",
                                                          F.coalesce("text", F.lit("")).alias("text"))
    whole = (_parsed(texts).groupBy("folder", "position").agg(F.min(F.struct("own", "role", "levels", "pieces")).alias("m"))
             .select("folder", "position", "m.*").checkpoint())
    links = reply_links(whole).checkpoint()
    places = links.join(_follow(links).alias("f"), ["position"]).where(links["folder"].eqNullSafe(F.col("f.folder")))
    places = places.select(links["folder"], "position", "answers", "start", "depth")
    same = "m.folder <=> {0}.folder AND m.position = {0}.position"
    # Conversations are put in order before the texts join, so a long one is a list of numbers.
    placed = (whole.select("folder", "position").alias("m").join(places.alias("p"), F.expr(same.format("p")), "left")
              .select("m.folder", "m.position", F.coalesce("p.start", "m.position").alias("starts_at"),
                      F.coalesce("p.depth", F.lit(0)).alias("depth"), "p.answers"))
    in_reply_order = Window.partitionBy("folder", "starts_at").orderBy("depth", "position")
    placed = placed.withColumn("turn", F.row_number().over(in_reply_order) - 1)
    return (whole.alias("m").join(placed.alias("p"), F.expr(same.format("p")))
            .select("p.folder", "p.position", "p.starts_at", "p.depth", "p.turn", "p.answers", "m.role", F.col("m.own").alias("text")))
