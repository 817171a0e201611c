"""Convert chat records from multiple JSON layouts to one training format, using only built-in Spark functions.

A record's nested field paths are hashed into a schema fingerprint, which selects a declarative `ChatLayout`. The layout
maps the record to normalized turns, and a `ChatTemplate` renders those as text with a loss mask.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsift.common.skew import Groups, running_sum

_TURNS_TYPE = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class FieldTurnMapping:
    """Maps the non-empty top-level fields in `names`, joined by a blank line, to one turn with a fixed `role`."""

    role: str
    names: tuple[str, ...]

    def turns(self, record: Column) -> Column:
        values = F.array_compact(
            F.array(*(_get_variant_string(record, name) for name in self.names))
        )
        turn = _make_turn(
            F.lit(self.role), F.array_join(F.array_remove(values, ""), "\n\n")
        )
        return F.when(F.size(values) > 0, F.array(turn)).otherwise(
            F.array().cast(_TURNS_TYPE)
        )


@dataclass(frozen=True)
class ArrayTurnMapping:
    """Maps each array element at `path` to a turn. If `part` is set, text may be a list of objects with that field."""

    path: str
    role: str
    text: str
    part: str | None = None
    role_names: tuple[tuple[str, str], ...] = ()

    def turns(self, record: Column) -> Column:
        return F.transform(
            _get_variant_array(record, self.path),
            lambda item: _make_turn(self._role(item), self._text(item)),
        )

    def _role(self, item: Column) -> Column:
        role = _get_variant_string(item, self.role)
        return F.coalesce(
            *(F.when(role == alias, name) for alias, name in self.role_names), role
        )

    def _text(self, item: Column) -> Column:
        if self.part is None:
            return _get_variant_string(item, self.text)
        parts = F.try_variant_get(item, f"$.{self.text}", "array<variant>")
        joined_text = F.array_join(
            F.transform(parts, lambda part: _get_variant_string(part, self.part)), ""
        )
        return F.coalesce(joined_text, _get_variant_string(item, self.text))


def _get_variant_string(value: Column, path: str) -> Column:
    return F.try_variant_get(value, f"$.{path}", "string")


def _get_variant_array(value: Column, path: str) -> Column:
    return F.coalesce(
        F.try_variant_get(value, f"$.{path}", "array<variant>"),
        F.array().cast("array<variant>"),
    )


def _make_turn(role: Column, text: Column) -> Column:
    return F.struct(
        F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text"),
    )


@dataclass(frozen=True)
class ChatLayout:
    """Defines the turn `mapping` for records with all `required` field paths and any subset of the `optional` ones."""

    name: str
    required: tuple[str, ...]
    optional: tuple[str, ...]
    mapping: tuple[FieldTurnMapping | ArrayTurnMapping, ...]

    def fingerprints(self) -> Iterator[str]:
        for subset_size in range(len(self.optional) + 1):
            for optional_paths in combinations(self.optional, subset_size):
                yield hashlib.sha256(
                    "\n".join(sorted({*self.required, *optional_paths})).encode()
                ).hexdigest()


_SYSTEM_TURN = FieldTurnMapping("system", ("system",))


def _exchange(
    user_field: str, assistant_field: str, *context_fields: str
) -> ChatLayout:
    mapping = (
        _SYSTEM_TURN,
        FieldTurnMapping("user", (user_field, *context_fields)),
        FieldTurnMapping("assistant", (assistant_field,)),
    )
    return ChatLayout(
        f"{user_field}_{assistant_field}",
        (user_field, assistant_field),
        ("system", *context_fields),
        mapping,
    )


# Common layouts of public chat and instruction datasets.
CHAT_LAYOUTS = (
    ChatLayout(
        "messages",
        ("messages[].role", "messages[].content"),
        ("system", "messages[].content[].text"),
        (_SYSTEM_TURN, ArrayTurnMapping("messages", "role", "content", part="text")),
    ),
    ChatLayout(
        "from_value",
        ("conversations[].from", "conversations[].value"),
        ("system",),
        (
            _SYSTEM_TURN,
            ArrayTurnMapping(
                "conversations",
                "from",
                "value",
                role_names=(("human", "user"), ("gpt", "assistant")),
            ),
        ),
    ),
    _exchange("instruction", "output", "input"),
    _exchange("instruction", "response", "context"),
    _exchange("prompt", "completion"),
    _exchange("prompt", "response"),
    _exchange("question", "answer", "context"),
)


def extract_field_paths(record: Column, max_depth: int) -> Column:
    """Return a variant's sorted, distinct paths, such as `messages[].role`, up to `max_depth` field or array levels."""

    def make_node(path: Column, value: Column) -> Column:
        return F.struct(path.alias("path"), value.alias("value"))

    def get_children(parent: Column) -> Column:
        fields = F.map_entries(
            F.try_variant_get(parent.value, "$", "map<string, variant>")
        )
        return F.coalesce(
            F.transform(
                fields,
                lambda field: make_node(
                    F.concat_ws(".", parent.path, field.key), field.value
                ),
            ),
            F.transform(
                F.try_variant_get(parent.value, "$", "array<variant>"),
                lambda element: make_node(
                    F.concat_ws("", parent.path, F.lit("[]")), element
                ),
            ),
        )

    def append_next_level(levels: Column, _: Column) -> Column:
        return F.array_append(
            levels,
            F.flatten(
                F.array_compact(F.transform(F.element_at(levels, -1), get_children))
            ),
        )

    root = F.array(F.array(make_node(F.lit(None), record))).cast(
        "array<array<struct<path: string, value: variant>>>"
    )
    nodes = F.flatten(
        F.aggregate(F.sequence(F.lit(1), F.lit(max_depth)), root, append_next_level)
    )
    return F.sort_array(F.array_distinct(F.array_compact(nodes.path)))


def normalize_turns(
    df: DataFrame, layouts: Sequence[ChatLayout] = CHAT_LAYOUTS
) -> DataFrame:
    """Parse each JSON `record` and add its schema `fingerprint`, matching `layout` and normalized `turns`.

    Paths not used by any layout, such as metadata, are excluded from the fingerprint. Records that are null, are
    invalid JSON or match no layout are kept, with a null layout and no turns. In an array of turns, a null role or
    text becomes an empty string; a null top-level field produces no turn.
    """
    layout_by_fingerprint = {
        fingerprint: layout.name
        for layout in layouts
        for fingerprint in layout.fingerprints()
    }
    if len(layout_by_fingerprint) < sum(
        2 ** len(layout.optional) for layout in layouts
    ):
        raise ValueError("two layouts accept the same fields")
    known_paths = sorted(
        {path for layout in layouts for path in (*layout.required, *layout.optional)}
    )
    max_depth = max(1 + path.count(".") + path.count("[]") for path in known_paths)
    record = F.col("turns")
    paths = F.array_intersect(
        extract_field_paths(record, max_depth), F.lit(known_paths)
    )
    turn_exprs = (
        F.when(
            F.col("layout") == layout.name,
            F.concat(*(rule.turns(record) for rule in layout.mapping)),
        )
        for layout in layouts
    )
    # Store the parsed record in `turns` until it is overwritten, which avoids needing a temporary column name.
    return (
        df.withColumn("turns", F.try_parse_json("record"))
        .withColumn("fingerprint", F.sha2(F.array_join(paths, "\n"), 256))
        .withColumn(
            "layout",
            F.create_map(*map(F.lit, chain(*layout_by_fingerprint.items())))[
                F.col("fingerprint")
            ],
        )
        .withColumn("turns", F.coalesce(*turn_exprs, F.array().cast(_TURNS_TYPE)))
    )


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as `start`, role, `separator`, text and `end`.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character of each delimiter
    and `reserved` token. This prevents control token injection, and unescaping restores the original content.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "<|endoftext|>",
    )
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if any(len(token) < 2 or "\\" in token for token in self.controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        for delimiter, token in product(self.controls[:3], self.controls):
            if any(
                token.endswith(delimiter[:i]) or token.startswith(delimiter[i:])
                for i in range(1, len(delimiter))
            ):
                raise ValueError(f"text next to {delimiter!r} could complete {token!r}")

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.start, self.separator, self.end, *self.reserved)

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(
            text, rf"(?s)\\|(?={'|'.join(map(re.escape, self.controls))}).", r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def render(self, turn: Column) -> Column:
        """Render a turn as a struct of `head` (role prefix), `body` (escaped text) and an `is_trained` flag."""
        return F.struct(
            F.concat(
                F.lit(self.start), self.escape(turn.role), F.lit(self.separator)
            ).alias("head"),
            self.escape(turn.text).alias("body"),
            turn.role.isin(*self.trained_roles).alias("is_trained"),
        )

    def parse(self, text: Column) -> Column:
        """Parse rendered `text` back into turns."""

        def parse_turn(rendered_turn: Column) -> Column:
            role = F.substring_index(rendered_turn, self.separator, 1)
            body = F.substring_index(
                F.substring_index(rendered_turn, self.separator, -1), self.end, 1
            )
            return _make_turn(self.unescape(role), self.unescape(body))

        return F.transform(
            F.array_remove(F.split(text, re.escape(self.start)), ""), parse_turn
        )


def format_conversations(
    df: DataFrame,
    layouts: Sequence[ChatLayout] = CHAT_LAYOUTS,
    template: ChatTemplate = ChatTemplate(),
    part_chars: int = 1_000_000,
) -> DataFrame:
    """Render the JSON `record`s of each `conv_id`, ordered by `position`, as training text.

    Returns `conv_id`, `part`, `text` and `loss_spans`: the zero-based `start` and `length`, in code points, of each
    text from a trained role. Conversations longer than `part_chars` are split into parts at turn boundaries, so that
    no single row or task has to hold a very large conversation. All other conversations have only part 0.

    A null `conv_id` is treated as a regular key, and null positions sort last. Ties on position are broken by turn
    content, and duplicate records are preserved. Records without turns are skipped; use `normalize_turns` to find them.
    """
    grouped_records = normalize_turns(
        df.select("conv_id", "position", "record"), layouts
    ).groupBy("conv_id", "position", "turns")
    sort_key_sql = "struct(position IS NULL, position, get(turns, 0), sha2(to_json(turns), 256)) AS record_order"
    turns_df = (
        grouped_records.count()
        .selectExpr(
            "conv_id", sort_key_sql, "turns", "explode(sequence(1, count)) AS copy"
        )
        .selectExpr(
            "conv_id", "record_order", "copy", "posexplode(turns) AS (index, turn)"
        )
        .withColumn("turn", template.render(F.col("turn")))
        .select("conv_id", "record_order", "copy", "index", "turn.*")
    )
    turn_length = F.length("head") + F.length("body") + len(template.end)
    offsets_df = Groups.of(turns_df, "conv_id").with_scans(
        ["record_order", "copy", "index"], stop=running_sum(turn_length)
    )
    spans_sql = """transform(filter(turns, turn -> turn.is_trained),
        turn -> struct(int(turn.start - turns[0].start) + length(turn.head) AS start, length(turn.body) AS length))"""
    rendered_turns = F.transform(
        "turns", lambda turn: F.concat(turn["head"], turn.body, F.lit(template.end))
    )
    return (
        offsets_df.withColumn("start", F.col("stop") - turn_length)
        .groupBy("conv_id", F.expr(f"start div {part_chars} AS part"))
        .agg(
            F.expr(
                "sort_array(collect_list(struct(start, head, body, is_trained))) AS turns"
            )
        )
        .select(
            "conv_id",
            "part",
            F.array_join(rendered_turns, "").alias("text"),
            F.expr(spans_sql).alias("loss_spans"),
        )
    )


def audit_conversations(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute one audit row per conversation, using only the text and loss mask from `format_conversations`.

    `turns_sha256` hashes each turn's role and text, each followed by a newline; `loss_sha256` and `loss_chars` cover
    the unescaped text in the loss spans. Hashing needs the whole conversation, so its parts are collected into one row.
    """
    loss_texts = F.transform(
        "loss_spans", lambda span: F.substring("text", span.start + 1, span.length)
    )
    parts_df = formatted_df.select(
        "conv_id",
        F.struct(
            "part",
            template.parse(F.col("text")).alias("turns"),
            template.unescape(F.array_join(loss_texts, "")).alias("trained"),
        ).alias("content"),
        F.length("text").alias("chars"),
    )
    return (
        parts_df.groupBy("conv_id")
        .agg(
            F.expr("sort_array(collect_list(content)) AS parts"),
            F.sum("chars").alias("formatted_chars"),
        )
        .selectExpr(
            "*",
            "flatten(parts.turns) AS turns",
            "array_join(parts.trained, '') AS trained",
        )
        .selectExpr(
            "conv_id",
            "bigint(size(turns)) AS n_turns",
            r"sha2(array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), ''), 256) AS turns_sha256",
            "bigint(length(trained)) AS loss_chars",
            "sha2(trained, 256) AS loss_sha256",
            "formatted_chars",
        )
    )
