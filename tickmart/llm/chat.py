"""Chat formatting: dialogues in many layouts become one training text with a loss mask.

Records come as JSON in whatever layout their source uses: a list of messages, a prompt with its
response, an instruction with an input. The nested field paths of a record are hashed, and the hash
selects a declarative mapping to canonical turns. A further layout is one more entry in ``LAYOUTS``.

The template writes ``<|role|>``, a new line, the text and ``</s>`` with a new line for each turn.
Where a text holds a control string, a caret is put into it, so that no text can open or close a
turn; ``original`` takes that caret out again. Everything runs as built-in functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_END = "</s>\n"
TURN_OPENED = "|>\n"
#: Control strings of common templates, with the carets that mark them as text.
CONTROL = r"(<|\[)(\^*)(\||/?s>|/?INST\])"
ESCAPED = r"(<|\[)\^(\^*)(\||/?s>|/?INST\])"
#: Names that sources use for the two speakers.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


@dataclass(frozen=True)
class Messages:
    """A list of turns under one field."""

    field: str
    role: str
    text: str

    def paths(self) -> str:
        return f"OBJECT<{self.field}: ARRAY<OBJECT<{', '.join(sorted([self.role, self.text]))}>>>"

    def turns(self, record: Column) -> Column:
        found = F.try_variant_get(record, f"$.{self.field}", f"array<struct<`{self.role}` string, `{self.text}` string>>")
        return F.transform(found, lambda m: turn(known_role(m[self.role]), m[self.text]))


@dataclass(frozen=True)
class Fields:
    """One field, or several that are read as paragraphs, for each turn."""

    speakers: tuple[tuple[str, tuple[str, ...]], ...]

    def paths(self) -> str:
        return f"OBJECT<{', '.join(sorted(f for _, fields in self.speakers for f in fields))}>"

    def turns(self, record: Column) -> Column:
        def text(fields: tuple[str, ...]) -> Column:
            first, *more = (F.try_variant_get(record, f"$.{f}", "string") for f in fields)
            return F.concat_ws("\n\n", first, *(F.nullif(m, F.lit("")) for m in more))

        return F.array(*(turn(F.lit(role), text(fields)) for role, fields in self.speakers))


LAYOUTS: dict[str, Messages | Fields] = {
    "messages": Messages("messages", "role", "content"),
    "conversations": Messages("conversations", "from", "value"),
    "prompt_response": Fields((("user", ("prompt",)), ("assistant", ("response",)))),
    "prompt_completion": Fields((("user", ("prompt",)), ("assistant", ("completion",)))),
    "instruction": Fields((("user", ("instruction", "input")), ("assistant", ("output",)))),
    "question": Fields((("system", ("system_prompt",)), ("user", ("question",)), ("assistant", ("response",)))),
}


def turn(role: Column, text: Column) -> Column:
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def known_role(role: Column) -> Column:
    names = F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))
    return F.coalesce(F.try_element_at(names, role), role)


def field_paths(record: Column) -> Column:
    """The nested fields of a record that mappings can use: no types, and no other single values."""
    used = {name for layout in LAYOUTS.values() for name in layout.paths().replace("OBJECT<", " ").replace("ARRAY<", " ")
            .replace(">", " ").replace(",", " ").replace(":", " ").split()}
    scalar = r": [A-Z]+(?:\([0-9,]+\))?(?=, |>)"
    other = rf"(?<=<|, )(?!(?:{'|'.join(sorted(used))}):)(?:`[^`]*`|\w+){scalar}(?:, )?"
    kept = F.regexp_replace(F.schema_of_variant(record), other, "")
    return F.regexp_replace(F.regexp_replace(kept, ", >", ">"), scalar, "")


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"$1^$2$3")


def original(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def canonical_turns(records: DataFrame, column: str = "record") -> DataFrame:
    """``records`` with ``layout`` (null if unknown) and ``turns`` (role and text) in place of the JSON column."""
    parsed = records.withColumn(column, F.try_parse_json(column))
    names = F.create_map(*(c for layout, mapping in LAYOUTS.items() for c in (F.xxhash64(F.lit(mapping.paths())), F.lit(layout))))
    named = parsed.withColumn("layout", F.try_element_at(names, F.xxhash64(field_paths(F.col(column)))))
    turns = None
    for layout, mapping in LAYOUTS.items():
        fits = F.col("layout") == layout
        turns = F.when(fits, mapping.turns(F.col(column))) if turns is None else turns.when(fits, mapping.turns(F.col(column)))
    return named.withColumn("turns", turns).drop(column)


def format_chats(records: DataFrame, column: str = "record") -> DataFrame:
    """Each record's other columns, its ``layout`` and its ``segments``: pieces of ``text`` with ``loss``.

    The pieces put together are the training text; ``loss`` marks the texts of the assistant. Null
    texts and roles count as empty. A record that is null, no JSON, or of unknown layout keeps its row,
    with null ``layout`` and ``segments``. Repeated records are formatted each; an empty table gives no
    rows. Columns named ``layout``, ``turns`` or ``segments`` are replaced.
    """
    def pieces(t: Column) -> Column:
        head = F.concat(F.lit("<|"), F.url_encode(t["role"]), F.lit(TURN_OPENED))
        return F.array(F.struct(head.alias("text"), F.lit(False).alias("loss")),
                       F.struct(escaped(t["text"]).alias("text"), (t["role"] == "assistant").alias("loss")),
                       F.struct(F.lit(TURN_END).alias("text"), F.lit(False).alias("loss")))

    found = canonical_turns(records, column)
    return found.withColumn("segments", F.flatten(F.transform("turns", pieces))).drop("turns")


def whole_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def turns_of(text: Column) -> Column:
    """The turns that a training text was made from."""
    def read(t: Column) -> Column:
        opened = F.instr(t, TURN_OPENED)
        return F.struct(F.url_decode(F.substr(t, F.lit(3), opened - 3)).alias("role"),
                        original(F.substr(t, opened + len(TURN_OPENED))).alias("text"))

    return F.transform(F.filter(F.split(text, TURN_END), lambda t: t != ""), read)


def loss_text(segments: Column) -> Column:
    """What the assistant says, without anything between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: original(s["text"])), "")


def digests(chats: DataFrame) -> DataFrame:
    """``conv_id`` and digests of each formatted dialogue, all read back from the formatted text and its mask."""
    back = chats.select("conv_id", "segments", whole_text(F.col("segments")).alias("text"))
    back = back.select("*", turns_of(F.col("text")).alias("turns"), loss_text(F.col("segments")).alias("learned"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("learned").cast("bigint").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.length("text").cast("bigint").alias("formatted_chars"))


def dialogues(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``messages`` (role and content) from a table with a row for each turn.

    Turns are ordered by ``turn``, rows without one last; equal ones by role and text.
    """
    order = F.struct(F.col("turn").isNull().alias("last"), "turn", "role", "text")
    return turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(order)).alias("rows")).select(
        "conv_id", F.transform("rows", lambda r: F.struct(r["role"].alias("role"), r["text"].alias("content"))).alias("messages"))
