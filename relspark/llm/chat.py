"""Chat formatting: records of many layouts become canonical turns, then one marked-up text.

A record's layout is known by a hash of the nested field paths that it holds, which selects
a declarative mapping to turns. The template marks each turn's role and end with control
strings, and escapes what looks like one inside a text, so the turns can be read back.
"""

from __future__ import annotations

from itertools import combinations

import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relspark.llm.hamming import signed

#: Field paths of each known layout, the prompt's first, and how they map to turns: a list's items
#: by role and text, single fields by the role that speaks them, or a row that is one turn. Where
#: several fit, the first counts.
LAYOUTS: dict[tuple[str, ...], dict] = {
    ("turn", "role", "text"): {"turn": "turn", "role": "role", "text": "text"},
    ("messages[].content", "messages[].role"): {"list": "messages", "role": "role", "text": "content"},
    ("conversations[].from", "conversations[].value"): {"list": "conversations", "role": "from", "text": "value"},
    ("instruction", "input", "output"): {"user": ["instruction", "input"], "assistant": ["output"]},
    ("instruction", "output"): {"user": ["instruction"], "assistant": ["output"]},
    ("prompt", "completion"): {"user": ["prompt"], "assistant": ["completion"]},
    ("prompt", "response"): {"user": ["prompt"], "assistant": ["response"]},
}
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
FIELDS = {path for layout in LAYOUTS for path in layout}
TURNS = "array<struct<turn: bigint, role: string, text: string>>"

TRAINED = "assistant"
END = "<|end|>"


def field_paths(kind: T.DataType, at: str = "") -> list[str]:
    """The paths of all leaves of a schema; [] stands for a list's items."""
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, f"{at}[]")
    if isinstance(kind, T.StructType):
        return [p for f in kind.fields for p in field_paths(f.dataType, f"{at}.{f.name}" if at else f.name)]
    return [at]


def fingerprint(paths: Column) -> Column:
    return F.xxhash64(F.array_join(F.array_sort(paths), ";"))


def layout_of(held: set[str], there: set[str]) -> tuple[str, ...] | None:
    """The first layout whose fields a record holds, or else the first whose prompt or list it holds.

    Only layouts count whose fields are all ``there`` in the table. A row that is one turn may lack any of its fields.
    """
    known = [x for x in LAYOUTS if there.issuperset(x)]
    bare = [x for x in known if "turn" in LAYOUTS[x] and held.issubset(x)]
    return next(iter([x for x in known if held.issuperset(x)] + [x for x in known if x[0] in held] + bare), None)


def layouts_by_fingerprint(columns: list[list[str]]) -> dict[tuple[str, ...], list[int]]:
    """The fingerprints that select each layout, for all choices of columns that a record may hold.

    Each column is given by its paths.
    """
    there, found = {p for paths in columns for p in paths}, {}
    for n in range(len(columns) + 1):
        for some in combinations(columns, n):
            held = sorted(p for paths in some for p in paths)
            if layout := layout_of(set(held), there):
                found.setdefault(layout, []).append(signed(xxhash.xxh64_intdigest(";".join(held), 42)))
    return found


def canonical_turns(records: DataFrame, conv_id: str = "conv_id") -> DataFrame:
    """conv_id, turn, role and text of every turn of every record.

    A row is a conversation or one turn of it. Its layout is that of its fields that aren't NULL, so
    one table may mix layouts. Fields that its layout doesn't name don't matter, and a NULL answer is
    an empty one. A row that fits no layout raises an error. NULL texts and roles count as empty.
    """
    paths = {f.name: sorted(FIELDS.intersection(field_paths(f.dataType, f.name))) for f in records.schema.fields}
    held = {c: known for c, known in paths.items() if known and c != conv_id}
    selected = layouts_by_fingerprint(list(held.values()))
    if not selected:
        raise ValueError(f"no known layout has all its fields among {', '.join(records.columns)}")
    own = [F.when(F.col(f"`{c}`").isNotNull(), F.array(*map(F.lit, known))).otherwise(F.array().cast("array<string>"))
           for c, known in held.items()]
    marked = records.withColumn("_layout", fingerprint(F.concat(*own)))
    which = F.coalesce(F.col(conv_id).cast("string"), F.lit("NULL"))
    turns = F.raise_error(F.concat(F.lit("no known layout fits the record "), which)).cast(TURNS)
    for layout, prints in selected.items():
        turns = F.when(F.col("_layout").isin(prints), mapped(LAYOUTS[layout])).otherwise(turns)
    each = marked.select(F.col(conv_id).alias("conv_id"), F.explode(turns).alias("said"))
    return each.select("conv_id", "said.turn", named(F.col("said.role")).alias("role"), filled("said.text").alias("text"))


def mapped(mapping: dict) -> Column:
    """The turns of a record, as TURNS."""
    def said(turn: Column, role: Column, text: Column) -> Column:
        return F.struct(turn.cast("bigint").alias("turn"), role.cast("string").alias("role"), text.cast("string").alias("text"))

    if "turn" in mapping:
        return F.array(said(*[F.col(mapping[x]) for x in ("turn", "role", "text")])).cast(TURNS)
    if "list" in mapping:
        return F.transform(mapping["list"], lambda x, i: said(i, x[mapping["role"]], x[mapping["text"]])).cast(TURNS)
    return F.array(*[said(F.lit(i), F.lit(role), F.concat_ws("\n", *fields))
                     for i, (role, fields) in enumerate(mapping.items())]).cast(TURNS)


def named(role: Column) -> Column:
    """The canonical name of a role."""
    known = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])
    return F.coalesce(known[F.lower(role)], role, F.lit(""))


def filled(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def escaped(text: Column) -> Column:
    """The text without control strings: a mark between < and |, one more where there are some already."""
    return F.regexp_replace(text, r"<(\^*)\|", "<^$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\^(\^*)\|", "<$1|")


def format_chats(turns: DataFrame, trained: str = TRAINED) -> DataFrame:
    """conv_id, formatted and loss_spans (start and end in code points, end exclusive) of every conversation.

    The loss spans cover the texts of the trained role, without their marks. Turns with equal
    numbers stand in the order of their role and text.
    """
    head = F.concat(F.lit("<|turn "), F.url_encode("role"), F.lit("|>"))
    parts = turns.select("conv_id", "turn", "role", "text", head.alias("head"), escaped(F.col("text")).alias("body"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    upto = F.sum(F.length("head") + F.length("body") + len(END)).over(order) - len(END)
    placed = parts.withColumn("end", upto).withColumn("nth", F.count("*").over(order))
    said = F.struct("nth", F.concat("head", "body", F.lit(END)).alias("part"), (F.col("end") - F.length("body")).alias("start"),
                    "end", (F.col("role") == trained).alias("trained"))
    chats = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(said)).alias("said"))
    spans = F.transform(F.filter("said", lambda x: x["trained"]), lambda x: F.struct(x["start"], x["end"]))
    return chats.select("conv_id", F.array_join("said.part", "").alias("formatted"), spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as array<struct<role, text>>."""
    parts = F.filter(F.split(formatted, r"<\|end\|>"), lambda x: x != "")
    return F.transform(parts, lambda x: F.struct(
        F.url_decode(F.regexp_extract(x, r"^<\|turn (.*?)\|>", 1)).alias("role"),
        unescaped(F.regexp_replace(x, r"^<\|turn .*?\|>", "")).alias("text")))


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss spans, unescaped, with nothing between."""
    return F.array_join(F.transform(loss_spans, lambda s: unescaped(
        F.substring(formatted, s["start"].cast("int") + 1, (s["end"] - s["start"]).cast("int")))), "")


def chat_digests(records: DataFrame) -> DataFrame:
    """Format conversations and describe what can be read back from the formatted texts."""
    chats = format_chats(canonical_turns(records))
    turns = F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n")))
    read = chats.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                        read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))
