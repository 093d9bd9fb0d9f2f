"""Chat records of many layouts as canonical turns, and turns as marked text.

A record's nested field paths are hashed.  The hash selects a mapping, declared
as data, that says where roles and texts are; a record of a new layout needs a
new mapping and no code.  A record with further fields has another hash; it gets
the mapping that finds all its paths in it.

In the formatted text ``<turn role>`` opens a turn and ``</turn>`` closes it.  A
backslash goes into every ``<turn`` or ``</turn`` of a text (and one more where
there are some already), so that only real marks look like marks and reading
the text back gives every turn as it was.  Everything is a built-in expression.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiflow.llm.columns import free_name

TURNS = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Fields:
    """A record with one field per turn: (role, field) in the order of the turns."""

    turns: tuple[tuple[str, str], ...]

    def paths(self) -> str:
        return "OBJECT<" + ", ".join(sorted(field for _, field in self.turns)) + ">"

    def fits(self, record: Column) -> Column:
        """Whether the record has every field, among others."""
        return reduce(and_, (F.try_variant_get(record, f"$.{field}", "variant").isNotNull() for _, field in self.turns))

    def read(self, record: Column) -> Column:
        turns = F.array(*(F.struct(F.lit(role).alias("role"), F.variant_get(record, f"$.{field}", "string").alias("text"))
                          for role, field in self.turns))
        # An instruction's optional input is often there and empty.
        return F.filter(turns, lambda t: (t["role"] != "context") | (F.coalesce(t["text"], F.lit("")) != "")).cast(TURNS)


@dataclass(frozen=True)
class Messages:
    """A record with a list of messages, each with a role and a text."""

    messages: str
    role: str
    text: str

    def paths(self) -> str:
        return f"OBJECT<{self.messages}: ARRAY<OBJECT<{', '.join(sorted((self.role, self.text)))}>>>"

    def _list(self, record: Column) -> Column:
        return F.try_variant_get(record, f"$.{self.messages}", "array<variant>")

    def fits(self, record: Column) -> Column:
        """Whether the record has the list with roles and texts in it, among other fields."""
        has = lambda field: F.exists(self._list(record), lambda m: F.try_variant_get(m, f"$.{field}", "variant").isNotNull())
        return has(self.role) & has(self.text)

    def empty(self, record: Column) -> Column:
        return F.size(self._list(record)) == 0

    def read(self, record: Column) -> Column:
        found = F.try_variant_get(record, f"$.{self.messages}", f"array<struct<{self.role}:string,{self.text}:string>>")
        return F.transform(found, lambda m: F.struct(m[self.role].alias("role"), m[self.text].alias("text"))).cast(TURNS)


LAYOUTS = (
    Messages("messages", "role", "content"),
    Messages("conversations", "from", "value"),
    Fields((("user", "prompt"), ("assistant", "completion"))),
    Fields((("user", "prompt"), ("assistant", "response"))),
    Fields((("system", "system"), ("user", "prompt"), ("assistant", "response"))),
    Fields((("user", "instruction"), ("assistant", "output"))),
    Fields((("user", "instruction"), ("context", "input"), ("assistant", "output"))),
    Fields((("user", "question"), ("assistant", "answer"))),
)
# Other names of the canonical roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant", "context": "user"}


def fingerprint(record: Column) -> Column:
    """A hash of the nested field paths of a variant value, whatever the types of its leaves."""
    return F.xxhash64(F.regexp_replace(F.schema_of_variant(record), r": (?!OBJECT<|ARRAY<)[A-Z]+(\([0-9,]+\))?", ""))


def canonical_turns(records: DataFrame, record_col: str = "record", turns_col: str = "turns", layouts=LAYOUTS) -> DataFrame:
    """Add the turns of each record as an array of ``role, text``.

    A role or text that is null or missing becomes empty.  Fields that no layout
    uses are ignored; where several layouts fit, a filled list of messages goes
    before single fields, and more fields before fewer.  An empty list gives no
    turns.  Turns are null if the record is null or no layout fits.  All rows
    and other columns are kept.
    """
    paths, record, found = free_name(records, "paths"), F.col(record_col), F.lit(None).cast(TURNS)
    lists, fields = ([x for x in layouts if isinstance(x, kind)] for kind in (Messages, Fields))
    for layout in lists:
        found = F.when(layout.empty(record), F.array().cast(TURNS)).otherwise(found)
    for layout in [*sorted(fields, key=lambda x: len(x.turns)), *lists]:
        found = F.when(layout.fits(record), layout.read(record)).otherwise(found)
    for layout in layouts:
        found = F.when(F.col(paths) == F.xxhash64(F.lit(layout.paths())), layout.read(record)).otherwise(found)
    roles = F.create_map(*(F.lit(x) for names in ROLES.items() for x in names))
    turns = F.transform(found, lambda t: F.struct(
        F.coalesce(F.try_element_at(roles, t["role"]), t["role"], F.lit("")).alias("role"),
        F.coalesce(t["text"], F.lit("")).alias("text")))
    return records.drop(turns_col).withColumn(paths, fingerprint(record)).withColumn(turns_col, turns).drop(paths)


def escape_marks(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*/?turn)", r"<\\$1")


def unescape_marks(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*/?turn)", "<$1")


def format_turns(df: DataFrame, turns_col: str = "turns", formatted_col: str = "formatted",
                 loss_col: str = "loss_spans", loss_role: str = "assistant") -> DataFrame:
    """Add the marked text of an array of turns, and the spans that training should learn.

    Spans are ``start, end`` in code points, end exclusive; each covers the text
    of one ``loss_role`` turn without its marks.  Null turns give a null text
    and null spans, no turns an empty text.
    """
    marked = F.transform(turns_col, lambda t: F.struct(
        F.concat(F.lit("<turn "), F.url_encode(t["role"]), F.lit(">")).alias("opening"),
        escape_marks(t["text"]).alias("text"), (t["role"] == loss_role).alias("learned")))
    closing, name = "</turn>", free_name(df, "marked")
    spans = F.aggregate(
        name, F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans")),
        lambda done, t: F.struct(
            (done["at"] + F.length(t["opening"]) + F.length(t["text"]) + len(closing)).alias("at"),
            F.when(t["learned"], F.array_append(done["spans"], F.struct(
                (done["at"] + F.length(t["opening"])).alias("start"),
                (done["at"] + F.length(t["opening"]) + F.length(t["text"])).alias("end"))))
            .otherwise(done["spans"]).alias("spans")),
        lambda done: done["spans"])
    text = F.array_join(F.transform(name, lambda t: F.concat(t["opening"], t["text"], F.lit(closing))), "")
    return df.withColumn(name, marked).withColumns({formatted_col: text, loss_col: spans}).drop(name)


def read_turns(formatted: Column) -> Column:
    """The turns of a marked text, as they were before formatting."""
    part = lambda group: F.regexp_extract_all(formatted, F.lit(r"(?s)<turn ([^>]*)>(.*?)</turn>"), F.lit(group))
    return F.zip_with(part(1), part(2), lambda role, text: F.struct(
        F.url_decode(role).alias("role"), unescape_marks(text).alias("text")))


def read_spans(formatted: Column, spans: Column) -> Column:
    """The text under some spans of a marked text, without escapes and with nothing between."""
    return F.array_join(F.transform(spans, lambda s: unescape_marks(
        F.substring(formatted, s["start"] + 1, s["end"] - s["start"]))), "")
