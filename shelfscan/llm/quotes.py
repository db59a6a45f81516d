"""Conversations rebuilt from messages that quote each other, as mail and forum posts do.

Messages carry no reply links, only quoted lines (``> text``, deeper quotes
with more marks).  Each message is cut into paragraphs of one quote level.  A
hash of each paragraph, without case and spacing, leads from a quote to the
message that first wrote it, and so to the message replied to.  Following
these links to their end gives each conversation its first message and every
message its depth; the quotes are then left out of the text.

A paragraph that many messages wrote is one row when quotes are looked up, so
common phrases never form pairs.  Its writers are told apart by what else is
quoted with it, at any level.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscan.llm.tables import stored

QUOTE_MARKS = r"^(?:>[ \t]?)+"


def paragraphs(messages: DataFrame) -> DataFrame:
    """``id, sent, level, n, body, hash`` of each paragraph of ``messages`` (``id, sent, text``).

    Blank lines and changes of the quote level end a paragraph; ``n`` orders
    them, and ``level`` counts the quote marks before each line.
    """
    lines = messages.select("id", "sent", F.posexplode(F.split("text", r"\r?\n")).alias("n", "line"))
    marks = F.regexp_extract("line", QUOTE_MARKS, 0)
    parted = lines.select(
        "id", "sent", "n", F.char_length(F.regexp_replace(marks, "[^>]", "")).alias("level"), F.regexp_replace("line", QUOTE_MARKS, "").alias("body")
    ).withColumn("blank", F.trim("body") == "")
    in_order = Window.partitionBy("id").orderBy("n")
    opens = F.col("blank") | (F.col("level") != F.lag("level", 1, -1).over(in_order))
    body = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("n", "body"))), lambda x: x["body"]), "\n")
    return (
        parted.withColumn("opens", opens.cast("int"))
        .withColumn("paragraph", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .filter(~F.col("blank"))
        .groupBy("id", "sent", "level", "paragraph")
        .agg(F.min("n").alias("n"), body.alias("body"))
        .withColumn("hash", F.md5(F.lower(F.trim(F.regexp_replace("body", r"\s+", " ")))))
        .drop("paragraph")
    )


def with_passages(rows: DataFrame, passages: DataFrame) -> DataFrame:
    """``rows`` once for each of ``passages`` (``id, level, beside``) of their message, which joins their ``hash``."""
    joint = F.md5(F.concat_ws(" ", "hash", "level", "beside"))
    return rows.join(passages, "id").withColumn("hash", joint).drop("beside")


def reply_links(parts: DataFrame) -> DataFrame:
    """``id, parent``: the earlier message whose own words a message quotes at the first level.

    Of several quoted paragraphs, the one that fewest messages wrote decides, then the longest.
    While several messages wrote it, the quoted paragraph that leaves the fewest of them is added:
    they must have it one level higher.  If no paragraph leaves fewer, the earliest of them counts.
    """
    place = F.struct("sent", "id")
    summary = F.min(place).alias("first"), F.count(F.lit(1)).alias("writers")
    written = parts.filter("level = 0").groupBy("hash").agg(*summary)
    choice = F.struct("writers", -F.char_length("body"), "n")
    best = F.min_by(F.struct("hash", "first", "writers"), choice).alias("best")
    quoted = parts.filter("level = 1").join(written, "hash").filter(F.col("first") < place).groupBy("id", "sent").agg(best)
    found = [stored(quoted.select("id", "sent", "best.*"), "quoted-passages")]

    held = parts.select("id", "level", F.col("hash").alias("beside")).distinct()
    repeated = held.filter("level > 0").withColumn("level", F.col("level") - 1)
    writers = parts.filter("level = 0").select("id", "sent", "hash").distinct()
    while found[-1].filter("writers > 1").take(1):
        shared = found[-1].filter("writers > 1")
        wanted = writers.join(shared.select("hash").distinct(), "hash", "left_semi")
        writers = stored(with_passages(wanted, held).drop("level"), "passage-writers")
        asked = with_passages(shared.select("id", "sent", "hash", F.col("writers").alias("before")), repeated)
        fewest = F.min_by(F.struct("hash", "first", "writers"), F.struct("writers", "level", "first", "hash")).alias("best")
        fewer = (
            asked.join(writers.groupBy("hash").agg(*summary), "hash")
            .filter((F.col("first") < place) & (F.col("writers") < F.col("before")))
            .groupBy("id", "sent")
            .agg(fewest)
        )
        found.append(stored(fewer.select("id", "sent", "best.*"), "quoted-passages"))
    return reduce(DataFrame.unionAll, found).groupBy("id").agg(F.min_by("first.id", "writers").alias("parent"))


def roots(links: DataFrame) -> DataFrame:
    """``id, root, depth`` for every linked message.

    Each round doubles the distance followed, and only messages that haven't
    reached the start of their conversation take part in the next.
    """
    first = links.select("id", F.col("parent").alias("root"), F.lit(1).cast("long").alias("depth"), F.lit(False).alias("done"))
    step = stored(first, "reply-links")
    arrived: list[DataFrame] = []
    while step.filter("NOT done").take(1):
        active = step.filter("NOT done").drop("done")
        onward = reduce(DataFrame.unionAll, [*arrived, step]).select(
            F.col("id").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"), F.col("done").alias("there")
        )
        followed = active.join(onward, "root", "left").select(
            "id",
            F.coalesce("next", "root").alias("root"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.coalesce("there", F.lit(True)).alias("done"),
        )
        arrived.append(step.filter("done"))
        step = stored(followed, "reply-roots")
    return reduce(DataFrame.unionAll, [*arrived, step]).drop("done")


def conversations_from_quotes(messages: DataFrame, id_col: str = "message_id", text_col: str = "text", sent_col: str = "sent") -> DataFrame:
    """``conversation_id, depth, id_col, parent_id, text`` for every message, its text without quotes.

    ``conversation_id`` is the id of the first message; ordering by it, ``depth``
    and id gives each conversation in reply order.  A message that quotes
    nothing written before it, by ``sent`` and id, starts a conversation.
    Copies of a text that nothing quoted tells apart count as written by the earliest.  Repeated ids keep
    their first row by ``sent`` and text; rows with a NULL id are left out, as nothing can refer to
    them.  A NULL text is empty.  Other columns are ignored.
    """
    rows = stored(
        messages.select(F.col(id_col).alias("id"), F.col(sent_col).alias("sent"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
        .filter("id IS NOT NULL")
        .groupBy("id")
        .agg(F.min(F.struct("sent", "text")).alias("first"))
        .select("id", "first.*"),
        "messages",
    )
    parts = stored(paragraphs(rows), "paragraphs")
    links = stored(reply_links(parts), "replies")
    own = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("n", "body"))), lambda x: x["body"]), "\n\n")
    texts = parts.filter("level = 0").groupBy("id").agg(own.alias("own"))
    return (
        rows.select("id")
        .join(texts, "id", "left")
        .join(links, "id", "left")
        .join(roots(links), "id", "left")
        .select(
            F.coalesce("root", "id").alias("conversation_id"),
            F.coalesce("depth", F.lit(0)).cast("long").alias("depth"),
            F.col("id").alias(id_col),
            F.col("parent").alias("parent_id"),
            F.coalesce("own", F.lit("")).alias(text_col),
        )
    )
