"""Reply-ordered conversations from messages that quote each other.

Quote marks at the start of a line give its level.  Consecutive lines of one level form a
passage; what a message quotes at level one was written by the message that it answers.  Replies
trim quotes, wrap them anew and answer between the lines, so hashes of single sentences and lines
lead to the original message, and with it to the whole conversation.  All steps are DataFrame
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MARKS = r"^[ \t>]*>[ \t]?"
# A line that only introduces a quotation, such as "On 3 May, A wrote:".
_INTRODUCTION = r"(?i)^[ \t]*(?:on\b.*\bwrote|.*\b(?:schrieb|a écrit|escribió)\b.*)[ \t]*:[ \t]*$"
_SENTENCE_END = r"[.!?]+\s+|[。！？]+"
# Marks of ends within normalised text, and all else that is neither a word nor a single space.
_SENTENCE, _LINE = "\x01", "\x02"
_NO_WORD = r" *[^\p{L}\p{N} \x01\x02][^\p{L}\p{N}\x01\x02]*|  +"
_TELLING_CHARS = 16


def quote_levels(text: Column) -> Column:
    """The text's lines as ``array<struct<level, line>>``, without their quote marks.

    Blank lines and lines that introduce a quotation are left out.
    """
    # only a line that ends with a colon can be an introduction, which is cheap to see
    lines = F.filter(F.split(text, r"\r?\n"), lambda line: ~(F.rtrim(line).endswith(":") & F.regexp_replace(line, _MARKS, "").rlike(_INTRODUCTION)))
    marked = F.transform(lines, lambda line: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 0), "[^>]", "")).alias("level"),
        F.regexp_replace(line, _MARKS, "").alias("line"),
    ))
    return F.filter(marked, lambda x: F.trim(x["line"]) != "")


def with_passages(messages: DataFrame) -> DataFrame:
    """Adds ``passages`` to ``messages``: an array of ``struct<level, words>``, in the text's order.

    ``words`` is the passage in lower case without anything but letters and digits, with marks left
    where sentences and lines end.
    """
    rows = messages.withColumn("lines", quote_levels(F.col("text")))
    # runs of one level are found by comparing neighbours, in one pass over a message
    rows = rows.withColumn("starts", F.filter(F.transform("lines", lambda x, i: F.when(
        (i == 0) | (F.get(F.col("lines"), i - 1)["level"] != x["level"]), i
    )), lambda i: i.isNotNull()))

    def passage(first: Column, nth: Column) -> Column:
        after = F.coalesce(F.get("starts", nth + 1), F.size("lines"))
        text = F.array_join(F.transform(F.slice("lines", first + 1, after - first), lambda x: x["line"]), "\n")
        return F.struct(F.get("lines", first)["level"].alias("level"), marked_words(text).alias("words"))

    return rows.withColumn("passages", F.transform("starts", passage)).drop("lines", "starts")


def marked_words(text: Column) -> Column:
    ends = F.translate(F.regexp_replace(F.lower(text), _SENTENCE_END, _SENTENCE), "\n", _LINE)
    return F.regexp_replace(ends, _NO_WORD, " ")


def unit_rows(messages: DataFrame) -> DataFrame:
    """``group, span, sent, id, level, key, context`` of all that can be recognised in ``messages``.

    That is each whole passage, its sentences and the parts of its lines.  Of a quoted passage,
    short parts such as a greeting or a name only count if it has no longer ones.  With
    ``context`` set, the key is that of a passage together with the one that it answers.

    A text is parsed once, and only keys leave its row.
    """
    def forms(p: Column) -> Column:
        sentences = F.split(F.regexp_replace(p["words"], f"[ {_LINE}]+", " "), _SENTENCE)
        parts = F.concat(sentences, F.split(p["words"], f"[{_LINE}{_SENTENCE}]"))
        whole = F.trim(F.regexp_replace(p["words"], f"[ {_LINE}{_SENTENCE}]+", " "))
        return F.struct(p["level"].alias("level"), whole.alias("whole"), F.array_distinct(F.transform(parts, lambda x: F.trim(x))).alias("parts"))

    def with_long(p: Column) -> Column:
        long = F.when(p["level"] > 0, F.filter(p["parts"], lambda x: F.length(x) >= _TELLING_CHARS))
        return F.struct(p["level"].alias("level"), p["whole"].alias("whole"), p["parts"].alias("parts"), long.alias("long"))

    def unit(level: Column, key: Column, context: bool) -> Column:
        return F.struct(level.alias("level"), key.alias("key"), F.lit(context).alias("context"))

    def units(p: Column) -> Column:
        chosen = F.array_union(F.when(F.size(p["long"]) > 0, p["long"]).otherwise(p["parts"]), F.array(p["whole"]))
        return F.transform(F.filter(chosen, lambda x: x != ""), lambda x: unit(p["level"], F.xxhash64(x), False))

    def pair(p: Column, i: Column) -> Column:
        after = F.get("passages", i + 1)
        lower, deeper = p["whole"], after["whole"]
        key = F.when(p["level"] < after["level"], F.xxhash64(lower, deeper)).otherwise(F.xxhash64(deeper, lower))
        return F.when(F.abs(p["level"] - after["level"]) == 1, unit(F.least(p["level"], after["level"]), key, True))

    rows = with_passages(messages).select("group", "span", "sent", "id", F.transform(F.transform("passages", forms), with_long).alias("passages"))
    pairs = F.filter(F.transform("passages", pair), lambda x: x.isNotNull())
    return rows.select("group", "span", "sent", "id", F.inline(F.array_distinct(F.concat(F.flatten(F.transform("passages", units)), pairs))))


def latest_writers(units: DataFrame) -> DataFrame:
    """Every quoted unit with its ``original``: the latest earlier message that wrote it.

    ``span`` numbers stretches of time.  Each is searched on its own, starting with the last
    writer before it, so that a text which very many messages hold is spread over many tasks.
    """
    writer = F.when(F.col("level") == 0, F.struct("sent", "id"))
    spans = units.groupBy("group", "key", "context", "span").agg(F.max(writer).alias("last"))
    before = Window.partitionBy("group", "key", "context").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = spans.select("group", "key", "context", "span", F.max("last").over(before).alias("last")).where("last is not null")
    carried = carried.select("group", "last.sent", "last.id", F.lit(0).alias("level"), "key", "context", "span")
    # a message's quotes come before its own words, which it cannot quote
    earlier = Window.partitionBy("group", "key", "context", "span").orderBy("sent", "id", F.desc("level")).rowsBetween(Window.unboundedPreceding, -1)
    found = units.unionByName(carried).withColumn("original", F.last(writer, ignorenulls=True).over(earlier))
    return found.where("level > 0 and original is not null")


def reply_conversations(
    messages: DataFrame, *, id_col: str = "message_id", text_col: str = "text", order_col: str = "sent", group_col: str | None = None
) -> DataFrame:
    """Every message with the one it answers, its conversation, and its text without quotes.

    Returns ``id``, ``parent`` (NULL for a first message), ``conversation`` (id of the first
    message), ``depth`` (replies above it), ``sent`` and ``text``.  Ordered by conversation,
    depth, sent and id, every message follows the one that it answers.

    A message answers the earlier message that wrote most of what it quotes at the lowest level;
    if several did, the latest of them.  Of a text sent more than once, the latest earlier sender
    counts, or the one who sent it in answer to the same words, if these are quoted too.
    ``group_col`` restricts originals to the same group (a mailing list or mailbox).  Messages
    with a NULL id or order are left out, rows that share an id are one message, and quotes of unknown
    messages link to nothing.
    """
    group = F.col(group_col).cast("string") if group_col else F.lit("")
    rows = messages.select(
        F.coalesce(group, F.lit("")).alias("group"), F.col(order_col).alias("sent"), F.col(id_col).alias("id"), F.col(text_col).alias("text")
    ).where("id is not null and sent is not null")
    spans = max(1, int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    in_spans = rows.repartitionByRange(spans, "sent").withColumn("span", F.spark_partition_id())
    units = unit_rows(in_spans).distinct().checkpoint()

    links = latest_writers(units).groupBy("id", "key", "context").agg(F.min(F.struct("level", "original")).alias("link"))
    votes = links.groupBy("id", "link.level", "link.original").agg(F.count_if("context").alias("contexts"), F.count("*").alias("n"))
    best = F.max(F.struct(-F.col("level"), "contexts", "n", "original"))["original"]
    parents = votes.groupBy("id").agg(best.alias("original"))

    unquoted = F.filter(quote_levels(F.col("text")), lambda x: x["level"] == 0)
    own = rows.select("id", F.array_join(F.transform(unquoted, lambda x: x["line"]), "\n").alias("text")).groupBy("id").agg(F.max("text").alias("text"))
    # of rows that share an id the first one counts, so that every parent is earlier
    known = rows.groupBy("id").agg(F.min("sent").alias("sent")).join(parents, "id", "left")
    threads = _threads(known.select("id", "sent", F.when(F.col("original") < F.struct("sent", "id"), F.col("original.id")).alias("parent")))
    return threads.join(own, "id", "left").select("id", "parent", "conversation", "depth", "sent", F.coalesce("text", F.lit("")).alias("text"))


def _threads(messages: DataFrame) -> DataFrame:
    """Adds ``conversation`` and ``depth`` by doubling: each step looks twice as far up, so the
    number of steps is the logarithm of the longest chain.  A parent is always earlier, and only
    messages that have not reached their first message go on."""
    replies = F.col("parent").isNotNull()
    at = messages.select("id", "sent", "parent", F.coalesce("parent", "id").alias("up"), replies.cast("int").alias("depth"), replies.alias("open")).checkpoint()
    while not at.where("open").isEmpty():
        above = at.select(F.col("id").alias("up"), F.col("up").alias("above"), F.col("depth").alias("more"), F.col("open").alias("further"))
        moved = at.where("open").drop("open").join(above, "up")
        moved = moved.select("id", "sent", "parent", "above", F.col("depth") + F.col("more"), "further")
        at = at.where("not open").union(moved).checkpoint()
    return at.select("id", "sent", "parent", F.col("up").alias("conversation"), "depth")
