r"""Chat formatting that is checked by reading every conversation back.

A turn is written as ``<|im_start|>role``, a line break, the text,
``<|im_end|>`` and a line break.  A strict parser reads the result; where it
does not recover the source, the conflicting texts are escaped and the
conversation is written and read again.  Escaping puts a backslash after
the first character of a control string (``<\|im_end|>``), or one more if
there are some already, and reading takes one away, so it reverses exactly.

All work is done by Spark SQL functions.

Defined results: turns are ordered by turn number, then role, then text;
repeated rows are repeated turns; a null role or text is empty; a null
conversation id is a conversation of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
# Control strings of common chat templates, without their first character.
_REST = r"(?=\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\])"
_CONFLICT = r"[<\[]\\*" + _REST


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _REST, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _REST, "$1$2")


def _render(turns: Column, write) -> Column:
    """Pieces (piece, in_loss) whose concatenation is the formatted conversation."""
    def piece(text: Column, in_loss: Column) -> Column:
        return F.struct(text.alias("piece"), in_loss.alias("in_loss"))

    return F.flatten(F.transform(turns, lambda t: F.array(
        piece(F.concat(F.lit(OPEN), _role_out(t["role"]), F.lit("\n")), F.lit(False)),
        piece(write(t["text"]), t["role"] == "assistant"),
        piece(F.lit(CLOSE), F.lit(False)),
    )))


def _role_out(role: Column) -> Column:
    """A role on one line and free of control strings: every special character becomes backslash and digit."""
    for i, c in enumerate("\\\n<["):
        role = F.replace(role, F.lit(c), F.lit(f"\\{i}"))
    return role


def _role_in(role: Column) -> Column:
    for i, c in reversed(list(enumerate("\\\n<["))):
        role = F.replace(role, F.lit(f"\\{i}"), F.lit(c))
    return role


def parse(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation; text is null where a control string is left in it."""
    parts = F.split(formatted, r"\Q" + CLOSE + r"\E")
    turns = F.slice(parts, F.lit(1), F.size(parts) - 1)

    def turn(part: Column) -> Column:
        body = F.substr(part, F.lit(len(OPEN) + 1))
        text = F.substr(body, F.instr(body, "\n") + 1)
        clean = F.startswith(part, F.lit(OPEN)) & ~F.rlike(text, F.lit(r"[<\[]" + _REST))
        return F.struct(
            _role_in(F.substring_index(body, "\n", 1)).alias("role"), F.when(clean, unescape(text)).alias("text")
        )

    return F.transform(turns, turn)


def _joined(pieces: Column) -> Column:
    return F.array_join(F.transform(pieces, lambda p: p["piece"]), "")


def format_conversations(conversations: DataFrame) -> DataFrame:
    """(conv_id, pieces, formatted, turns): the text with its loss mask, and the turns read back from it.

    ``conversations`` has conv_id, turn, role, text.  ``pieces`` splits the
    formatted text into parts inside and outside the loss mask.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    source = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("source"))
    source = source.withColumn("source", F.transform("source", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))))
    first = source.withColumn("plain", _render(F.col("source"), lambda text: text))
    same = F.coalesce(parse(_joined(F.col("plain"))) == F.col("source"), F.lit(False))

    def conflicting(text: Column) -> Column:
        return F.when(F.rlike(text, F.lit(_CONFLICT)), escape(text)).otherwise(text)

    pieces = F.when(same, F.col("plain")).otherwise(_render(F.col("source"), conflicting))
    written = first.select("conv_id", "source", pieces.alias("pieces")).withColumn("formatted", _joined(F.col("pieces")))
    read = written.withColumn("turns", parse(F.col("formatted")))
    checked = F.when(F.col("turns") == F.col("source"), F.col("turns")).otherwise(
        F.raise_error(F.lit("a formatted conversation does not read back as its source"))
    )
    return read.select("conv_id", "pieces", "formatted", checked.alias("turns"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Per conversation: digests of the turns and of the loss text, both read back from the formatted text."""
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(F.transform(F.filter("pieces", lambda p: p["in_loss"]), lambda p: unescape(p["piece"])), "")
    done = format_conversations(conversations).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        loss.alias("loss"), F.length("formatted").cast("long").alias("formatted_chars"),
    )
    return done.select(
        "conv_id", "n_turns", "turns_sha256", F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars",
    )
