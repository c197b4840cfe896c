"""Chat records of many layouts, as one training format with a loss mask."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "<|end|>\n"
TRAINED_ROLE = "assistant"

# Strings that tokenizers and chat templates read as control marks; a backslash
# goes after the first character of each one that a text contains.
MARKS = r"<(?=\\*(?:\||/?s>))|\[(?=\\*/?INST\])|\|(?=\\*>)"
ESCAPED_MARKS = r"(?<=<)\\(?=\\*(?:\||/?s>))|(?<=\[)\\(?=\\*/?INST\])|(?<=\|)\\(?=\\*>)"


@dataclass(frozen=True)
class Turns:
    """Layout with a list of turns: the field that holds it, and each turn's role and text fields."""

    items: str
    role: str
    text: str

    @property
    def shape(self) -> str:
        return f"OBJECT<{self.items}: ARRAY<OBJECT<{', '.join(sorted((self.role, self.text)))}>>>"

    def turns(self, record: Column) -> Column:
        kind = f"array<struct<`{self.role}`:string,`{self.text}`:string>>"
        return F.transform(F.variant_get(record, f"$.{self.items}", kind), lambda t: _turn(t[self.role], t[self.text]))


@dataclass(frozen=True)
class Fields:
    """Layout with one field per turn: role and field pairs, in order."""

    fields: tuple[tuple[str, str], ...]

    @property
    def shape(self) -> str:
        return f"OBJECT<{', '.join(sorted(field for _, field in self.fields))}>"

    def turns(self, record: Column) -> Column:
        return F.array(*(_turn(F.lit(role), F.variant_get(record, f"$.{field}", "string"))
                         for role, field in self.fields))


LAYOUTS = (
    Turns("messages", "role", "content"),
    Turns("conversations", "from", "value"),
    Fields((("user", "prompt"), ("assistant", "completion"))),
    Fields((("user", "prompt"), ("assistant", "response"))),
    Fields((("system", "system"), ("user", "prompt"), ("assistant", "response"))),
    Fields((("user", "question"), ("assistant", "answer"))),
    Fields((("user", "instruction"), ("assistant", "output"))),
    Fields((("system", "instruction"), ("user", "input"), ("assistant", "output"))),
)
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def _turn(role: Column, text: Column) -> Column:
    names = F.create_map(*(F.lit(x) for pair in ROLE_NAMES.items() for x in pair))
    return F.struct(F.coalesce(names[role], role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def fingerprint(record: Column) -> Column:
    """Hash of a variant's nested field paths; values and their scalar types do not matter."""
    return F.xxhash64(F.regexp_replace(F.schema_of_variant(record), r": (?!ARRAY<|OBJECT<)[A-Z]+(\([0-9, ]+\))?", ""))


def canonical_turns(record: Column, layouts: tuple = LAYOUTS) -> Column:
    """Array of ``role, text`` turns of a record, by the layout whose fingerprint it has.

    Null roles and texts become empty.  Records of no known layout give null,
    so that callers can set them aside.
    """
    shape = fingerprint(record)
    chosen = F.lit(None).cast("array<struct<role:string,text:string>>")
    for layout in layouts:
        chosen = F.when(shape == F.xxhash64(F.lit(layout.shape)), layout.turns(record)).otherwise(chosen)
    return chosen


def escape(text: Column) -> Column:
    """Text without any control mark, from which :func:`unescape` restores the original."""
    return F.regexp_replace(text, MARKS, r"$0\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED_MARKS, "")


def segments(turns: Column) -> Column:
    """Pieces of the formatted conversation, each with ``loss``: whether training learns to produce it.

    A turn reads ``<|turn ROLE|>``, line break, escaped text, ``<|end|>``, line
    break.  The loss covers exactly the assistants' texts.
    """
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    return F.flatten(F.transform(turns, lambda t: F.array(
        piece(F.concat(F.lit("<|turn "), escape(t["role"]), F.lit("|>\n")), F.lit(False)),
        piece(escape(t["text"]), t["role"] == TRAINED_ROLE),
        piece(F.lit(END), F.lit(False)))))


def parse(formatted: Column) -> Column:
    """The ``role, text`` turns of a formatted conversation."""
    parts = F.filter(F.split(formatted, r"<\|end\|>\n"), lambda p: p != "")
    return F.transform(parts, lambda p: F.struct(
        unescape(F.regexp_extract(p, r"(?s)^<\|turn (.*?)\|>\n", 1)).alias("role"),
        unescape(F.regexp_replace(p, r"(?s)^<\|turn .*?\|>\n", "")).alias("text")))


def records(rows: DataFrame) -> DataFrame:
    """One ``record`` per conversation from a table of ``conv_id, turn, role, text`` rows.

    Turns go by number (null first), then role and text; repeated rows stay.  A
    conversation must fit a variant value (128 MB).
    """
    turns = F.array_sort(F.collect_list(F.struct("turn", "role", "text")))
    messages = F.transform(turns, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("content")))
    return rows.groupBy("conv_id").agg(F.to_variant_object(F.struct(messages.alias("messages"))).alias("record"))


def format_records(df: DataFrame) -> DataFrame:
    """Add ``segments`` and their concatenation ``formatted`` to rows with a variant ``record``.

    Both are null for records of unknown layouts; columns of these names are replaced.
    """
    return (df.withColumn("segments", segments(canonical_turns(F.col("record"))))
            .withColumn("formatted", F.array_join("segments.text", "")))


def format_report(rows: DataFrame) -> DataFrame:
    """Format conversations given by turn; returns digests of what the output says when read back."""
    done = format_records(records(rows)).select(
        "conv_id", "formatted", parse(F.col("formatted")).alias("turns"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "").alias("loss"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
