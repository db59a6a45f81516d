"""Secret scan that links the parts of a credential.

Some secrets are plain: an assigned password, an access key, a long
hexadecimal string.  Others are weak by themselves: a user name, a host, a
random-looking word.  A credential has parts that complement each other, so weak
candidates are reported only if one of another role stands close by.  That is
an interval join within each document: the furthest end before each part and the
next start after it tell whether a complement lies within ``REACH`` characters,
without forming pairs.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscan.llm.tables import row_key, stored

# Characters between two parts of one credential.
REACH = 200


class Kind(NamedTuple):
    """What to look for: matches of ``pattern`` whose ``group`` has ``least`` characters, if ``hint`` holds for the text.

    ``role`` is the part of a credential that a match plays.  A weak kind is reported only beside another role.
    """

    name: str
    role: str
    pattern: str
    group: int
    least: int
    hint: str
    weak: bool


KINDS = (
    Kind("assign", "secret", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12, r"(?i)(?:passw(?:or)?d|secret|token|api_?key)[\"' ]*[:=]", False),
    Kind("access", "identifier", r"AKIA[A-Z0-9]+", 0, 18, r"AKIA[A-Z0-9]", False),
    Kind("hex", "secret", r"[0-9a-f]{16,}", 0, 16, r"[0-9a-f]{16}", False),
    Kind("login", "identifier", r"""(?i)\b(user(?:name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@._-]+)""", 2, 3, r"(?i)(?:user(?:name)?|login|account|client_?id)[\"' ]*[:=]", True),
    Kind("random", "secret", r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*+[0-9])(?=[a-z0-9+/]*+[A-Z])(?=[A-Z0-9+/]*+[a-z])[A-Za-z0-9+/]{20,}", 0, 20, r"[A-Za-z0-9+/]{20}", True),
    Kind("endpoint", "endpoint", r"(?i)\b[a-z][a-z0-9]*+://[^\s\"'<>]+", 0, 8, r"://", True),
)
ROLES = ("secret", "identifier", "endpoint")
# A bare hexadecimal string may be a checksum or a commit, so it completes nothing.
HEX = [k.name for k in KINDS].index("hex")


def matches(text: Column, kind: Kind) -> Column:
    """Lengths, in characters, of what lies before each match since the last, of the match, and of its group.

    Matches are the leftmost that don't overlap.  NULL where the text has none.
    """
    pattern = F.lit(kind.pattern)
    lengths = [
        F.transform(found, F.char_length)
        for found in (
            F.slice(F.split(text, kind.pattern, -1), 1, F.size(F.regexp_extract_all(text, pattern, F.lit(0)))),
            F.regexp_extract_all(text, pattern, F.lit(0)),
            F.regexp_extract_all(text, pattern, F.lit(kind.group)),
        )
    ]
    return F.when(text.rlike(kind.hint), F.arrays_zip(*[x.alias(n) for x, n in zip(lengths, ("gap", "size", "value"), strict=True)]))


def found_parts(docs: DataFrame) -> DataFrame:
    """``key, kind, start, end`` of all matches in ``docs`` (``key, text``), long enough or not worth dropping."""
    wide = stored(
        docs.select("key", *[matches(F.col("text"), k).alias(k.name) for k in KINDS])
        .filter(F.coalesce(*[F.col(k.name) for k in KINDS]).isNotNull()),
        "secret-matches",
    ).dropDuplicates(["key"])
    each = [
        wide.select("key", F.lit(n).alias("kind"), F.posexplode(k.name).alias("n", "m")).select("key", "kind", "n", "m.*")
        for n, k in enumerate(KINDS)
    ]
    so_far = Window.partitionBy("key", "kind").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.col("size")).over(so_far)
    least = F.element_at(F.array(*[F.lit(k.least) for k in KINDS]), F.col("kind") + 1)
    return (
        reduce(DataFrame.unionAll, each)
        .withColumn("end", end)
        .filter(F.col("value") >= least)
        .select("key", "kind", (F.col("end") - F.col("size")).alias("start"), "end")
    )


def linked(parts: DataFrame, reach: int, spare_links: bool = False) -> DataFrame:
    """The parts to report: all plain ones, and weak ones with at most ``reach`` characters between them and a complement.

    With ``spare_links``, hexadecimal strings within a URL are left out, such as that of a link to a commit.
    """
    role = F.element_at(F.array(*[F.lit(ROLES.index(k.role)) for k in KINDS]), F.col("kind") + 1)
    # Both frames only grow, so each takes one pass; a frame that ends with the last row would be read anew for every part.
    so_far, from_here = (
        Window.partitionBy("key").orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow) for order in (F.asc("start"), F.desc("start"))
    )
    completing = [(F.col("role") == r) & (F.col("kind") != HEX) for r in range(len(ROLES))]
    furthest = [F.max(F.when(c, F.col("end"))).over(so_far) for c in completing]
    beside = [
        F.coalesce(end >= F.col("start") - reach, F.lit(False))
        | F.coalesce(F.min(F.when(c, F.col("start"))).over(from_here) <= F.col("end") + reach, F.lit(False))
        for c, end in zip(completing, furthest, strict=True)
    ]
    # A secret completes an identifier or an endpoint; either of those completes a secret.
    complete = F.when(F.col("role") == 0, beside[1] | beside[2]).otherwise(beside[0])
    weak = F.element_at(F.array(*[F.lit(k.weak) for k in KINDS]), F.col("kind") + 1)
    spared = (F.col("kind") == HEX) & F.coalesce(furthest[ROLES.index("endpoint")] >= F.col("end"), F.lit(False)) & F.lit(spare_links)
    reported = parts.withColumn("role", role).withColumns({"complete": complete, "spared": spared})
    return reported.filter((~weak | F.col("complete")) & ~F.col("spared")).drop("role", "complete", "spared")


def secret_spans(
    docs: DataFrame, reach: int = REACH, id_col: str = "doc_id", text_col: str = "text", spare_links: bool = False
) -> DataFrame:
    """``key, spans`` for the rows of ``docs`` that hold secrets, once for each different ``row_key``.

    ``spans`` is an array of ``start, kind, end`` in text order, in characters
    with the end exclusive; ``kind`` counts in ``KINDS``.  A NULL text is
    empty.  Other columns of ``docs`` are ignored.
    """
    rows = docs.select(row_key(id_col, text_col).alias("key"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    spans = F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("spans")
    return linked(found_parts(rows), reach, spare_links).groupBy("key").agg(spans)


def redacted(docs: DataFrame, reach: int = REACH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with each stretch of secrets replaced by ``[SECRET]``; rows and columns stay as they are.

    Links that hold a hexadecimal string stay whole.  NULL and empty texts stay, too.
    """
    key = "_secret_row_key"
    found = secret_spans(docs, reach, id_col, text_col, spare_links=True)
    # Overlapping spans merge: a span opens a stretch if it starts after all ends before it.
    order = Window.partitionBy("key").orderBy("s.start", "s.end")
    parts = found.select("key", F.explode("spans").alias("s")).withColumn(
        "reached", F.max("s.end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    )
    opens = F.sum(F.when(F.col("s.start") > F.coalesce("reached", F.lit(-1)), 1).otherwise(0)).over(order)
    stretches = (
        parts.withColumn("stretch", opens)
        .groupBy("key", "stretch")
        .agg(F.min("s.start").alias("start"), F.max("s.end").alias("end"))
        .withColumn("from", F.coalesce(F.lag("end").over(Window.partitionBy("key").orderBy("start")), F.lit(0)))
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(F.struct("from", "start", "end"))).alias("cuts"))
        .withColumnRenamed("key", key)
        .withColumnRenamed("cuts", "_secret_cuts")
    )
    text = F.col(f"`{text_col}`")
    pieces = F.transform("_secret_cuts", lambda c: F.concat(text.substr(c["from"] + 1, c["start"] - c["from"]), F.lit("[SECRET]")))
    rest = text.substr(F.element_at("_secret_cuts", -1)["end"] + 1, F.char_length(text))
    clean = F.when(F.col("_secret_cuts").isNull(), text).otherwise(F.concat(F.array_join(pieces, ""), rest))
    return docs.withColumn(key, row_key(id_col, text_col)).join(stretches, key, "left").withColumn(text_col, clean).select(*[F.col(f"`{c}`") for c in docs.columns])


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*[F.lit(k.name) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def documents_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numbers and places of the secrets in every document under ``base_dir``."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    rows = docs.select("doc_id", row_key("doc_id", "text").alias("key"))
    spans = F.coalesce("spans", F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>"))
    all_rows = rows.join(secret_spans(docs), "key", "left").withColumn("spans", spans)
    kinds = F.transform("spans", lambda s: s["kind"])
    count = [(F.size(kinds) - F.size(F.array_remove(kinds, n))).cast("long").alias(f"n_{KINDS[n].name}") for n in range(3)]
    plain = F.filter("spans", lambda s: s["kind"] < 3)
    return all_rows.select("doc_id", *count, F.sha2(written(plain), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
