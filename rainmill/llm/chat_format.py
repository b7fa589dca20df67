"""Chat formatting of differently laid out sources.

Sources write the same exchange as prompt and response, as an instruction with
input and output, or as a list of messages.  The paths of a row's filled fields,
nested ones included, are hashed to a fingerprint, which selects a declarative
mapping to canonical turns (role, text).  One template then marks the turns,
escapes its own control strings inside texts, and notes where the loss applies.
Everything is plain column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"

TURNS = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Layout:
    """How one layout becomes turns.

    ``fields`` are the paths that the layout fills, with ``[]`` for the elements
    of an array.  ``turns`` pairs a role with the paths whose filled texts it says
    (joined by a blank line).  ``messages`` names an array of messages instead,
    with the fields of the role and the text and the roles' own names.
    """

    fields: tuple[str, ...]
    turns: tuple[tuple[str, tuple[str, ...]], ...] = ()
    messages: tuple[str, str, str] | None = None
    roles: tuple[tuple[str, str], ...] = ()


LAYOUTS = (
    Layout(("prompt", "response"), (("user", ("prompt",)), ("assistant", ("response",)))),
    Layout(("prompt", "completion"), (("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout(("question", "answer"), (("user", ("question",)), ("assistant", ("answer",)))),
    Layout(("instruction", "output"), (("user", ("instruction",)), ("assistant", ("output",)))),
    Layout(("instruction", "input", "output"),
           (("user", ("instruction", "input")), ("assistant", ("output",)))),
    Layout(("system", "instruction", "output"),
           (("system", ("system",)), ("user", ("instruction",)), ("assistant", ("output",)))),
    Layout(("messages[].role", "messages[].content"), messages=("messages", "role", "content")),
    Layout(("turns[].role", "turns[].text"), messages=("turns", "role", "text")),
    Layout(("conversations[].from", "conversations[].value"),
           messages=("conversations", "from", "value"),
           roles=(("human", "user"), ("gpt", "assistant"))),
)


def _paths(kind: DataType, column: Column, path: str) -> list[tuple[str, Column]]:
    """Every leaf path below a column and whether a row fills it."""
    if isinstance(kind, StructType):
        return [x for f in kind.fields
                for x in _paths(f.dataType, column.getField(f.name), f"{path}.{f.name}")]
    if isinstance(kind, ArrayType) and isinstance(kind.elementType, StructType):
        # The element fields belong to the layout of every row that has the array.
        return [(f"{path}[].{f.name}", column.isNotNull()) for f in kind.elementType.fields]
    return [(path, column.isNotNull())]


def fingerprint(paths: list[Column]) -> Column:
    """One hash for a set of field paths."""
    return F.xxhash64(F.array_sort(F.filter(F.array(*paths), lambda p: p.isNotNull())))


def canonical_turns(rows: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS,
                    keep: list[str] | None = None) -> DataFrame:
    """Turn rows of any known layout into (kept columns, layout, turns).

    ``layout`` is the fingerprint; ``turns`` is null for a row whose filled fields
    match no layout, so unknown layouts show up instead of being guessed.  Null
    texts and roles inside a message list count as empty.  The columns in ``keep``
    play no part in the fingerprint.
    """
    content = [f for f in rows.schema.fields if f.name not in (keep or [])]
    named = [x for f in content for x in _paths(f.dataType, rows[f.name], f.name)]
    known = {path for path, _ in named}
    rows = rows.withColumn("_layout", fingerprint(
        [F.when(filled, F.lit(path)) for path, filled in named] or [F.lit(None).cast("string")]))
    turns = F.lit(None).cast(TURNS)
    for layout in layouts:
        if not set(layout.fields) <= known:
            continue
        matches = F.col("_layout") == fingerprint([F.lit(p) for p in layout.fields])
        turns = F.when(matches, _mapped(layout)).otherwise(turns)
    return rows.select(*(keep or []), F.col("_layout").alias("layout"), turns.alias("turns"))


def _mapped(layout: Layout) -> Column:
    if layout.messages:
        name, role, text = layout.messages

        def turn(message: Column) -> Column:
            said = message.getField(role).cast("string")
            for own, canonical in layout.roles:
                said = F.when(said == own, canonical).otherwise(said)
            return F.struct(F.coalesce(said, F.lit("")).alias("role"), F.coalesce(
                message.getField(text).cast("string"), F.lit("")).alias("text"))
        return F.transform(F.filter(name, lambda m: m.isNotNull()), turn)
    return F.array(*(F.struct(F.lit(role).alias("role"), F.concat_ws(
        "\n\n", *(F.col(p).cast("string") for p in paths)).alias("text"))
        for role, paths in layout.turns))


def escaped(text: Column) -> Column:
    """Control strings made harmless: ``<|`` becomes ``<\\|``, and one backslash
    more is put in where there were some already, so nothing is ambiguous."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def escaped_role(role: Column) -> Column:
    """As ``escaped``, and without the line feed that ends a role: it becomes ``<n``."""
    return F.replace(F.regexp_replace(role, r"<(\\*)([|n])", r"<\\$1$2"), F.lit("\n"), F.lit("<n"))


def unescaped_role(role: Column) -> Column:
    return F.regexp_replace(F.replace(role, F.lit("<n"), F.lit("\n")), r"<\\(\\*)([|n])", "<$1$2")


def format_chats(chats: DataFrame, turns_col: str = "turns", loss_role: str = "assistant",
                 keep: list[str] | None = None) -> DataFrame:
    """Add ``formatted`` and ``loss_spans`` to the kept columns.

    ``formatted`` holds one block per turn: start mark, role, line feed, text, end
    mark, line feed.  ``loss_spans`` has an entry per block: offset in the block
    and length (code points) of the text that the loss covers, or null.  Offsets by
    block keep reading linear in the length of a chat.  Null turns give nulls, no
    turns an empty text.
    """
    def block(turn: Column) -> Column:
        return F.struct(escaped_role(turn["role"]).alias("role"), escaped(turn["text"]).alias("text"),
                        (turn["role"] == loss_role).alias("loss"))

    def span(b: Column) -> Column:
        return F.when(b["loss"], F.struct(
            (F.length(b["role"]) + (len(TURN_START) + 1)).alias("offset"),
            F.length(b["text"]).alias("length")))

    blocks = chats.withColumn("_blocks", F.transform(turns_col, block))
    return blocks.select(
        *(keep or []),
        F.array_join(F.transform("_blocks", lambda b: F.concat(
            F.lit(TURN_START), b["role"], F.lit("\n"), b["text"], F.lit(TURN_END + "\n"))), "")
        .alias("formatted"),
        F.transform("_blocks", span).alias("loss_spans"))


def read_chats(formatted: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Read turns back from ``formatted`` and the text under the loss mask from its
    spans: (kept columns, turns, loss_texts), all unescaped."""
    # What stands before the first start mark is empty.
    parts = formatted.withColumn("_parts", F.split("formatted", r"<\|im_start\|>"))
    marked = parts.withColumn("_blocks", F.transform(F.slice(
        "_parts", 2, F.size("_parts")), lambda b: F.concat(F.lit(TURN_START), b)))

    def turn(b: Column) -> Column:
        body = F.substr(b, F.lit(len(TURN_START) + 1),
                        F.length(b) - (len(TURN_START) + len(TURN_END) + 1))
        cut = F.instr(body, "\n")
        return F.struct(unescaped_role(F.substr(body, F.lit(1), cut - 1)).alias("role"),
                        unescaped(F.substr(body, cut + 1)).alias("text"))

    masked = F.zip_with("_blocks", "loss_spans", lambda b, s: F.when(
        s.isNotNull(), unescaped(F.substr(b, s["offset"] + 1, s["length"]))))
    return marked.select(*(keep or []), F.transform("_blocks", turn).alias("turns"),
                         F.filter(masked, lambda x: x.isNotNull()).alias("loss_texts"))


def gather_turns(rows: DataFrame, chat_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per chat from a table with a row per turn: ``chat_col`` and turns[].

    Turns are ordered by number, and equal numbers by role and text; a repeated
    row is a turn of its own.  A chat is one output text, so its turns meet in one
    row; nothing larger does.
    """
    turn = F.struct(rows[turn_col].alias("n"), F.coalesce(rows[role_col].cast("string"), F.lit(""))
                    .alias("role"), F.coalesce(rows[text_col].cast("string"), F.lit(""))
                    .alias("text"))
    return rows.groupBy(rows[chat_col]).agg(F.sort_array(F.collect_list(turn)).alias("turns")) \
        .withColumn("turns", F.transform("turns", lambda t: F.struct(t["role"], t["text"])))


def chat_digests(turn_rows: DataFrame) -> DataFrame:
    """Format every chat, read the result back, and digest what was read.

    The digests show that the template loses nothing and that the loss covers each
    assistant text once.
    """
    gathered = gather_turns(turn_rows)
    chats = canonical_turns(gathered, keep=["conv_id"])
    formatted = format_chats(chats, keep=["conv_id"])
    read = read_chats(formatted, keep=["conv_id", "formatted"])
    loss = F.array_join("loss_texts", "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(
            t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
