"""Chat formatting with typed content parts.

A turn is a list of parts: text, image, audio or document. One expression per
type flattens the parts, in order, into text and numbered placeholders, and
records each attachment's reference and the tokens that its placeholder will
expand to. A template marks turns with control strings. Control strings inside
texts are escaped by a backslash that is taken out again on reading, so a text
can never open or close a turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART_TYPE = "array<struct<type: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>>"
#: Tokens of one image tile of TILE x TILE pixels, one second of sound and one page.
TILE, TILE_TOKENS, SECOND_TOKENS, PAGE_TOKENS = 512, 256, 25, 600
#: Strings that this or other common templates give a meaning, with the backslashes of earlier escapes.
_CONTROL = r"([<\[])(\\*)(\||/?s>|/?INST\])"
_ESCAPED = r"([<\[])\\(\\*)(\||/?s>|/?INST\])"
_OPEN, _CLOSE = "<|turn|>", "<|end|>\n"


def escape(text: Column) -> Column:
    """Make control strings in a text harmless."""
    return F.regexp_replace(text, _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def _visit(part: Column) -> Column:
    """Placeholder name and expanded tokens of an attachment; null for text."""
    def tiles(size: Column) -> Column:
        return F.ceil(F.greatest(F.coalesce(size, F.lit(1)), F.lit(1)) / TILE)

    kind = part["type"]
    return (F.when(kind == "image", tiles(part["width"]) * tiles(part["height"]) * TILE_TOKENS)
            .when(kind == "audio", F.ceil(F.coalesce(part["seconds"], F.lit(0.0)) * SECOND_TOKENS))
            .when(kind == "document", F.coalesce(part["pages"], F.lit(1)) * PAGE_TOKENS)).cast("long")


def flatten_parts(turns: DataFrame, parts: str = "parts") -> DataFrame:
    """Add ``body``, the parts as escaped text with placeholders, and ``attachments``: type, reference and tokens of each.

    Placeholders read ``<|image:0|>`` with the attachment's place in the turn.
    Parts that are null or of another type count as their text; null text is
    empty, and so is a turn without parts.
    """
    kept = F.coalesce(F.col(parts), F.array().cast(PART_TYPE))
    attached = F.filter(kept, lambda p: F.coalesce(_visit(p).isNotNull(), F.lit(False)))

    def add(said: Column, part: Column) -> Column:
        """Texts stay open until an attachment follows, so that a control string cut in two is escaped as well."""
        mark = F.concat(F.lit("<|"), part["type"], F.lit(":"), said["n"].cast("string"), F.lit("|>"))
        found = _visit(part).isNotNull()
        return F.struct(F.when(found, F.concat(said["done"], escape(said["open"]), mark)).otherwise(said["done"]).alias("done"),
                        F.when(found, F.lit("")).otherwise(F.concat(said["open"], F.coalesce(part["text"], F.lit("")))).alias("open"),
                        F.when(found, said["n"] + 1).otherwise(said["n"]).alias("n"))

    start = F.struct(F.lit("").alias("done"), F.lit("").alias("open"), F.lit(0).alias("n"))
    body = F.aggregate(kept, start, add, lambda said: F.concat(said["done"], escape(said["open"])))
    return turns.withColumns({"body": body,
                              "attachments": F.transform(attached, lambda p: F.struct(p["type"].alias("type"), p["ref"].alias("ref"), _visit(p).alias("tokens")))})


def _one_line(role: Column) -> Column:
    """A role without line breaks, as its line ends where the text begins."""
    return F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _as_given(role: Column) -> Column:
    """Undo ``_one_line``."""
    return F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def format_conversations(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", parts: str = "parts") -> DataFrame:
    """One row per conversation: ``formatted``, the spans that count for the loss, and all attachments.

    Turns are ordered by number, then role and body; turns without a number
    come first, repeated rows stay, and a null role is empty. ``loss_spans``
    holds start (from 1) and length, in characters, of each assistant body.
    """
    flat = flatten_parts(turns, parts).select(key, F.struct(
        F.col(turn).alias("turn"), escape(_one_line(F.coalesce(F.col(role), F.lit("")))).alias("role"), "body", "attachments").alias("said"))
    said = F.col("said")
    whole = flat.groupBy(key).agg(F.array_sort(F.collect_list("said"), _earlier).alias("said"))
    heads = F.transform(said, lambda t: F.concat(F.lit(_OPEN), t["role"], F.lit("\n")))
    texts = F.transform(F.arrays_zip(heads.alias("head"), F.transform(said, lambda t: t["body"]).alias("body")), lambda x: F.concat(x["head"], x["body"], F.lit(_CLOSE)))
    sizes = F.transform(said, lambda t: F.struct(
        (t["role"] == "assistant").alias("counts"), (F.char_length(t["role"]) + len(_OPEN) + 1).alias("head"), F.char_length(t["body"]).alias("body")))
    spans = F.aggregate(
        sizes, F.struct(F.lit(1).alias("at"), F.array().cast("array<struct<start: int, length: int>>").alias("spans")),
        lambda s, x: F.struct((s["at"] + x["head"] + x["body"] + len(_CLOSE)).alias("at"),
                              F.when(x["counts"], F.concat(s["spans"], F.array(F.struct((s["at"] + x["head"]).alias("start"), x["body"].alias("length"))))).otherwise(s["spans"]).alias("spans")))
    return whole.select(key, F.array_join(texts, "").alias("formatted"), spans["spans"].alias("loss_spans"),
                        F.flatten(F.transform(said, lambda t: t["attachments"])).alias("attachments"))


def _earlier(a: Column, b: Column) -> Column:
    """Order of two turns: by number, nulls first, then role and body."""
    def compare(x: Column, y: Column, then: Column | int) -> Column:
        return (F.when(x.eqNullSafe(y), then).when(x.isNull(), -1).when(y.isNull(), 1).when(x < y, -1).otherwise(1))

    return compare(a["turn"], b["turn"], compare(a["role"], b["role"], compare(a["body"], b["body"], F.lit(0))))


def read_turns(formatted: Column) -> Column:
    """Role and text of every turn of a formatted conversation, unescaped; placeholders stay."""
    pieces = F.filter(F.split(formatted, r"<\|turn\|>", -1), lambda x: x != "")
    return F.transform(pieces, lambda x: F.struct(
        _as_given(unescape(F.substring_index(x, "\n", 1))).alias("role"),
        unescape(F.substr(x, F.locate("\n", x) + 1, F.char_length(x) - F.locate("\n", x) - len(_CLOSE))).alias("text")))


def read_loss(formatted: Column, spans: Column) -> Column:
    """All text under the loss spans, unescaped, without anything between."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substr(formatted, s["start"], s["length"]))), "")


def text_parts(text: Column) -> Column:
    """A plain text as a list with one part; null is empty."""
    return F.array(F.struct(F.lit("text").alias("type"), F.coalesce(text, F.lit("")).alias("text"), *(F.lit(None).alias(x) for x in ("ref", "width", "height", "seconds", "pages")))).cast(PART_TYPE)


def turn_digests(turns: DataFrame) -> DataFrame:
    """Format conversations given as rows of text and read them back: counts and digests of turns and of the text that counts for the loss."""
    chats = format_conversations(turns.select("conv_id", "turn", "role", text_parts(F.col("text")).alias("parts")))
    read = chats.withColumns({"turns": read_turns(F.col("formatted")), "loss": read_loss(F.col("formatted"), F.col("loss_spans"))})
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.char_length("formatted").cast("long").alias("formatted_chars"))
