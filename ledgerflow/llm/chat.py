"""Chat transcripts as training text, with typed content parts.

A turn is a list of parts: text, images, audio and documents.  Formatting
walks the parts in order: text is escaped, anything else becomes a numbered
placeholder, with its reference and the tokens it will stand for kept beside
the transcript.  All of it is Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>\n"

#: Strings that chat templates give a meaning: markers in ``<|...|>``,
#: ``<s>``, ``</s>``, ``[INST]`` and ``[/INST]``.
CONTROL = r"(\||/?s>|/?INST\])"

#: Tokens for one unit of each kind of attachment: an image tile, a second of
#: audio, a page of a document.
UNIT_TOKENS = {"image": 256, "audio": 25, "document": 800}

PARTS = "array<struct<type: string, text: string, ref: string, units: int>>"


def escape(text: Column) -> Column:
    """Put a backslash after the bracket that opens a control string.  One
    that has backslashes there already gets another, so nothing is lost."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2$3")


def text_part(text: Column) -> Column:
    """A turn's parts when it is only text; null counts as empty."""
    return F.array(F.struct(F.lit("text").alias("type"), F.coalesce(text, F.lit("")).alias("text"),
                            F.lit(None).cast("string").alias("ref"), F.lit(None).cast("int").alias("units"))).cast(PARTS)


def format_chats(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", parts: str = "parts",
                 taught: str = "assistant", unit_tokens: dict[str, int] = UNIT_TOKENS) -> DataFrame:
    """One row per conversation:

    * ``formatted``: the transcript
    * ``loss_spans``: start and end, in characters, of what the role
      ``taught`` says; training counts only these
    * ``attachments``: placeholder number, type, reference and tokens
    * ``attachment_tokens``: their sum

    ``parts`` has the type :data:`PARTS`.  Turns are ordered by ``turn``, nulls
    first; equal ones by role and content, repeated rows included.  Null roles,
    texts and part lists count as empty, a part of an unknown type counts as a
    one-token attachment, and rows without a key form one conversation.  A
    transcript is one value, so a task needs room for a whole conversation.
    """
    costs = F.create_map(*(F.lit(x) for pair in unit_tokens.items() for x in pair))
    rows = turns.select(F.col(key).alias("key"), F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
                        F.coalesce(F.col(parts), F.array().cast(PARTS)).alias("parts"))
    rows = rows.withColumn("order", F.struct("turn", "role", F.to_json("parts").alias("parts")))
    before = Window.partitionBy("key").orderBy("order").rowsBetween(Window.unboundedPreceding, -1)
    attached = F.filter("parts", lambda part: ~part["type"].eqNullSafe("text"))
    rows = rows.withColumn("attached", attached)
    rows = rows.withColumn("first", F.coalesce(F.sum(F.size("attached")).over(before), F.lit(0)))

    def visit(state: Column, part: Column) -> Column:
        # Only texts between two attachments are escaped, as a whole: a control
        # string may be spread over several parts.
        number = state["number"] + 1
        kind = F.regexp_replace(F.coalesce(part["type"], F.lit("")), r"[^\w-]", "_")
        holder = F.concat(F.lit("<|"), kind, F.lit(" "), number.cast("string"), F.lit("|>"))
        said = F.struct(state["done"], F.concat(state["text"], F.coalesce(part["text"], F.lit(""))).alias("text"), state["number"])
        shown = F.struct(F.concat(state["done"], escape(state["text"]), holder).alias("done"), F.lit("").alias("text"), number.alias("number"))
        return F.when(part["type"] == "text", said).otherwise(shown)

    nothing = F.struct(F.lit("").alias("done"), F.lit("").alias("text"), F.col("first").alias("number"))
    content = F.aggregate("parts", nothing, visit, lambda end: F.concat(end["done"], escape(end["text"])))

    def attachment(part: Column, at: Column) -> Column:
        tokens = F.coalesce(F.try_element_at(costs, part["type"]) * F.coalesce(part["units"], F.lit(1)), F.lit(1))
        return F.struct((F.col("first") + at + 1).cast("int").alias("number"), part["type"].alias("type"),
                        part["ref"].alias("ref"), tokens.cast("bigint").alias("tokens"))

    rows = (rows.withColumn("head", F.concat(F.lit(TURN), escape(F.col("role")), F.lit(SAYS)))
            .withColumn("content", content)
            .withColumn("piece", F.concat("head", "content", F.lit(END)))
            .withColumn("attachments", F.transform("attached", attachment))
            .withColumn("start", F.coalesce(F.sum(F.length("piece")).over(before), F.lit(0)) + F.length("head"))
            .withColumn("place", F.row_number().over(Window.partitionBy("key").orderBy("order"))))
    span = F.when(F.col("role") == taught, F.struct("start", (F.col("start") + F.length("content")).alias("end")))
    chats = rows.groupBy("key").agg(F.array_sort(F.collect_list(F.struct(
        "place", "piece", span.alias("span"), "attachments"))).alias("turns"))
    attachments = F.flatten("turns.attachments")
    return chats.select(F.col("key").alias(key), F.array_join("turns.piece", "").alias("formatted"),
                        F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans"), attachments.alias("attachments"),
                        F.aggregate(attachments, F.lit(0).cast("bigint"), lambda sum_, a: sum_ + a["tokens"])
                        .alias("attachment_tokens"))


def read_turns(formatted: Column) -> Column:
    """The turns of a transcript: ``role`` and ``text``, unescaped, with
    placeholders where attachments were."""
    turns = F.slice(F.split(formatted, r"<\|turn\|>"), 2, 1 << 30)

    def read(piece: Column) -> Column:
        halves = F.split(F.left(piece, F.length(piece) - len(END)), r"<\|says\|>")
        return F.struct(unescape(halves[0]).alias("role"), unescape(halves[1]).alias("text"))

    return F.transform(turns, read)


def read_taught(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, in order and unescaped."""
    return F.transform(loss_spans, lambda s: unescape(
        F.substring(formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))))


def transcript_digests(chats: DataFrame, key: str = "conv_id") -> DataFrame:
    """What the transcripts of :func:`format_chats` say when read back, as
    counts and SHA-256 digests for comparing copies: all turns (role, line
    end, text, line end) and the text under the loss mask."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (chats.withColumn("turns", read_turns(F.col("formatted")))
            .withColumn("taught", F.array_join(read_taught(F.col("formatted"), F.col("loss_spans")), ""))
            .select(key, F.size("turns").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                    F.length("taught").cast("bigint").alias("loss_chars"), F.sha2("taught", 256).alias("loss_sha256"),
                    F.length("formatted").cast("bigint").alias("formatted_chars")))
