"""Render conversations as training text that is verified to parse back into the same turns.

Each conversation is rendered, parsed with the template's grammar, and compared with its source.
If the round trip fails, it is rendered again at the next escape level:

0. nothing is escaped;
1. a control string gets a backslash after its first character, so `</s>` becomes `<\\/s>`;
2. strings that already look like escaped control strings are escaped as well.

The parser removes one such backslash. All other backslashes are left unchanged.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    length,
    lit,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from tillhouse.llm import expressions as E

_ESCAPE_LEVELS = 3


@dataclass(frozen=True)
class Template:
    """A chat template, defined by the control strings that delimit turns.

    `marks` maps a role to the prefix and suffix of its text. Any other role is written by name,
    with the `spelled_out` delimiters before the role, before the text and after it. `reserved`
    strings are never emitted, but are special to the tokenizer and so must also be escaped.
    """

    marks: Mapping[str, tuple[str, str]]
    spelled_out: tuple[str, str, str]
    reserved: Sequence[str] = ()

    @property
    def controls(self) -> list[str]:
        """All control strings, which must not appear unescaped in a turn's content."""
        return sorted(set(chain(*self.marks.values(), self.spelled_out, self.reserved)))


INSTRUCTION_TAGS = Template(
    marks={
        "system": ("[SYS]", "[/SYS]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[REPLY]", "</s>"),
    },
    spelled_out=("[ROLE]", "[TEXT]", "[/ROLE]"),
    reserved=("<s>",),
)
ROLE_HEADERS = Template(
    marks={},
    spelled_out=("<|im_start|>", "<|im_sep|>", "<|im_end|>"),
    reserved=("<|endoftext|>",),
)


def format_conversations(
    turns: DataFrame,
    template: Template = INSTRUCTION_TAGS,
    *,
    trained_role: str = "assistant",
    turns_per_part: int = 256,
) -> DataFrame:
    """Render rows of (`conv_id`, `turn`, `role`, `text`) as (`conv_id`, `part`, `text`, ...).

    `loss_spans` are the code point spans of `text` with the `trained_role`'s content, and
    `escape_level` is the level that was needed. Each row covers at most `turns_per_part` turn
    numbers, so a conversation doesn't have to fit in one task. Concatenating its parts in order
    gives the full text.

    A null role or text is treated as empty. Null turn numbers sort last. Ties are ordered by role
    and text, and duplicate rows are all rendered. Rows with a null `conv_id` form one conversation.
    Other columns are ignored regardless of name, and empty input gives an empty result. Texts are
    never truncated.
    """
    turn_number = coalesce(col("turn").cast("bigint"), lit(2**63 - 1))
    message = _turn_struct(E.or_empty("role"), E.or_empty("text"))
    source_turns = col("turns")

    def round_trips(level: int) -> Column:
        rendered = _concat_turns(_render(source_turns, lit(level), template))
        return parse_turns(rendered, template) == source_turns

    level = coalesce(
        *(when(round_trips(level), level) for level in range(_ESCAPE_LEVELS)),
        raise_error("the template's control strings can't be told apart").cast("int"),
    )
    return (
        turns.select("conv_id", turn_number.alias("number"), message.alias("said"))
        .groupBy("conv_id", expr(f"number div {turns_per_part:d}").alias("part"))
        .agg(sort_array(collect_list(struct("number", "said")))["said"].alias("turns"))
        .withColumn("escape_level", level)
        .withColumn("rendered", _render(source_turns, col("escape_level"), template))
        .select(
            "conv_id",
            "part",
            _concat_turns(col("rendered")).alias("text"),
            _loss_spans(col("rendered"), trained_role).alias("loss_spans"),
            "escape_level",
        )
    )


def parse_turns(text: Column, template: Template = INSTRUCTION_TAGS) -> Column:
    """Parse rendered text into (`role`, `text`) turns, stopping at the first syntax error.

    The grammar never backtracks: each turn starts where the previous one ended, and its content
    runs to the next control string, which must be the delimiter the template expects.
    """
    first_chars = re.escape(
        "".join(sorted({control[0] for control in template.controls}))
    )
    control_pattern = "|".join(map(re.escape, template.controls))
    content_pattern = f"((?:[^{first_chars}]++|(?!{control_pattern})[{first_chars}])*+)"

    def build_pattern(tags: Sequence[str]) -> str:
        return content_pattern.join(map(re.escape, tags))

    def parse_turn(turn: Column) -> Column:
        def extract(tags: Sequence[str], group: int) -> Column:
            return unescape(regexp_extract(turn, build_pattern(tags), group), template)

        role_cases = (
            when(turn.startswith(tags[0]), _turn_struct(lit(role), extract(tags, 1)))
            for role, tags in template.marks.items()
        )
        fallback = _turn_struct(
            extract(template.spelled_out, 1), extract(template.spelled_out, 2)
        )
        return coalesce(*role_cases, fallback)

    turn_pattern = "|".join(
        map(build_pattern, [*template.marks.values(), template.spelled_out])
    )
    return transform(
        regexp_extract_all(text, lit(rf"\G(?:{turn_pattern})"), 0), parse_turn
    )


def extract_loss_text(
    text: Column, spans: Column, template: Template = INSTRUCTION_TAGS
) -> Column:
    """Return the text covered by the loss spans, unescaped and concatenated without a separator."""

    def extract_span(span: Column) -> Column:
        return unescape(substring(text, span["start"] + 1, E.width(span)), template)

    return array_join(transform(spans, extract_span), "")


def unescape(content: Column, template: Template = INSTRUCTION_TAGS) -> Column:
    """Remove one backslash from each escaped control string."""
    patterns = (
        rf"(?<={first}\\)(?=\\*+{rest})" for first, rest in _split_controls(template)
    )
    return regexp_replace(content, rf"\\(?:{'|'.join(patterns)})", "")


def _escape(content: Column, level: Column, template: Template) -> Column:
    def insert_backslashes(infix: str) -> Column:
        patterns = (
            f"{first}(?={infix}{rest})" for first, rest in _split_controls(template)
        )
        return regexp_replace(content, "|".join(patterns), r"$0\\")

    return (
        when(level == 0, content)
        .when(level == 1, insert_backslashes(""))
        .otherwise(insert_backslashes(r"\\*+"))
    )


def _split_controls(template: Template) -> list[tuple[str, str]]:
    return [
        (re.escape(control[0]), re.escape(control[1:])) for control in template.controls
    ]


def _render(turns: Column, level: Column, template: Template) -> Column:
    """Render each turn as a struct of its `role` and the `head`, `body` and `tail` of its text."""

    def render_turn(turn: Column) -> Column:
        role = turn["role"]
        before_role, before_text, after_text = map(lit, template.spelled_out)
        heads = (when(role == name, tags[0]) for name, tags in template.marks.items())
        tails = (when(role == name, tags[1]) for name, tags in template.marks.items())
        fallback_head = concat(before_role, _escape(role, level, template), before_text)
        return struct(
            role.alias("role"),
            coalesce(*heads, fallback_head).alias("head"),
            _escape(turn["text"], level, template).alias("body"),
            coalesce(*tails, after_text).alias("tail"),
        )

    return transform(turns, render_turn)


def _concat_turns(rendered: Column) -> Column:
    texts = transform(
        rendered, lambda turn: concat(turn["head"], turn["body"], turn["tail"])
    )
    return array_join(texts, "")


def _loss_spans(rendered: Column, trained_role: str) -> Column:
    def make_state(position: Column, spans: Column) -> Column:
        return struct(position.alias("position"), spans.alias("spans"))

    def add_turn(acc: Column, turn: Column) -> Column:
        start = acc["position"] + length(turn["head"])
        end = start + length(turn["body"])
        appended = array_append(acc["spans"], E.span(start, end))
        spans = when(turn["role"] == trained_role, appended).otherwise(acc["spans"])
        return make_state(end + length(turn["tail"]), spans)

    return aggregate(rendered, make_state(lit(0), array().cast(E.SPANS)), add_turn)[
        "spans"
    ]


def _turn_struct(role: Column, text: Column) -> Column:
    return struct(role.alias("role"), text.alias("text"))
