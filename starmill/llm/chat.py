"""Format conversations for training using a declarative template, and validate role order with a state machine.

Each conversation is split into parts with a bounded number of turns, so very long ones are distributed across tasks.
Each part is first reduced to a transition map from entry state to exit state.
Composing these maps, hierarchically if there are many, gives the entry state of each part.

Uses only built-in Spark functions.
"""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.constants import collection_literal
from starmill.llm.expressions import bind, scan_left, last_element
from starmill.operators.joins import lookup
from starmill.operators.numbering import assign_surrogate_keys
from starmill.sources.scratch import materialize, materialize_with_metric

# Sink state: entered on the first invalid role transition and never left.
_INVALID_STATE = 0
_START_STATE = 1
_FAN_IN = 256


def _default_role_transitions() -> dict[str, dict[str, str]]:
    return {
        "new": {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    }


@dataclass(frozen=True)
class ChatTemplate:
    """Defines the conversation format and the valid role sequences.

    A conversation is `opening`, then for each turn `turn_start`, the role, `role_end`, the text and `turn_end`.
    Within roles and texts, these delimiters, the `reserved` strings and the `escape` character itself are encoded
    as the escape character plus two digits, which prevents turn injection. `transitions` maps a state and role to
    the next state. Its first key is the start state, and a valid conversation ends in one of `final_states`.
    """

    opening: str = "<s>"
    turn_start: str = "<|"
    role_end: str = "|>\n"
    turn_end: str = "</s>\n"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
    escape: str = "\\"
    transitions: Mapping[str, Mapping[str, str]] = field(
        default_factory=_default_role_transitions
    )
    final_states: tuple[str, ...] = ("asked", "answered")
    loss_roles: tuple[str, ...] = ("assistant",)
    loss_on_turn_end: bool = False

    def __post_init__(self) -> None:
        if not (self.turn_start.strip() and self.role_end and self.turn_end.strip()):
            raise ValueError(
                "a turn needs visible marks at its start and end, and a mark after its role"
            )
        escape_chars = set(f"{self.escape}0123456789")
        if (
            len(self.escape) != 1
            or self.escape.isdigit()
            or escape_chars & set("".join(self.controls[1:]))
        ):
            raise ValueError(
                "the escape must be one character, and no control string may hold it or a digit"
            )
        for delimiter in (self.role_end, self.turn_end):
            if any(
                delimiter.endswith(delimiter[:length])
                for length in range(1, len(delimiter))
            ):
                raise ValueError(
                    f"{delimiter!r} begins as it ends, so the text before it could not be told from it"
                )

    @property
    def controls(self) -> list[str]:
        """The control tokens that must be escaped in text, starting with the escape character."""
        tokens = (
            self.opening,
            self.turn_start,
            self.role_end,
            self.turn_end,
            *self.reserved,
        )
        return [
            self.escape,
            *dict.fromkeys(token.strip() for token in tokens if token.strip()),
        ]


DEFAULT_TEMPLATE = ChatTemplate()
CHATML_TEMPLATE = ChatTemplate(
    opening="", turn_start="<|im_start|>", role_end="\n", turn_end="<|im_end|>\n"
)


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    turns_per_part: int = 256,
) -> DataFrame:
    """Format turns (`conv_id`, `turn`, `role`, `text`) into one row per `conv_id` and `part`.

    Read the output in `conv_id`, `part` order. `segments` holds pieces of `text`, each with a `loss` flag. `valid`
    indicates whether the whole conversation follows the template's role order, and `turns_in_order` counts how many
    of the part's `n_turns` precede the first invalid transition. Invalid conversations are still formatted.

    Null roles and texts are treated as empty, and rows are not deduplicated. Ties on turn number are broken by role
    and then text, and null turn numbers sort last. No part exceeds `turns_per_part` turns, regardless of ties.
    """
    keyed_turns, num_ranges = _partition_by_turn_range(turns, turns_per_part)
    keyed_turns, parts_per_range = _split_oversized_ranges(keyed_turns, turns_per_part)
    last_part = num_ranges * parts_per_range - 1

    def step(state: Column, role: Column) -> Column:
        return _next_state(state, role, template)

    state_ids = _state_numbers(template)
    transition_maps = _collect_sorted_turns(keyed_turns, "role").select(
        "key", _exit_states(F.col("turns.role"), step, len(state_ids))
    )
    parts = _collect_sorted_turns(keyed_turns, "role", "text").join(
        _propagate_states(transition_maps, last_part, len(state_ids)), "key"
    )
    states = scan_left(F.col("turns.role"), F.col("entry"), step)
    opening = F.array(_segment(F.lit(template.opening), F.lit(False)))
    turn_segments = F.flatten(
        F.transform("turns", lambda turn: _turn_segments(turn, template))
    )
    return parts.select(
        "key.*",
        F.col("final")
        .isin([state_ids[state] for state in template.final_states])
        .alias("valid"),
        F.size("turns").alias("n_turns"),
        F.greatest(F.size(F.array_remove(states, _INVALID_STATE)) - 1, F.lit(0)).alias(
            "turns_in_order"
        ),
        F.concat(
            F.when(F.col("is_first"), opening).otherwise(F.array()), turn_segments
        ).alias("segments"),
    )


def formatted_text(segments: Column) -> Column:
    """Concatenate segments into the model input string."""
    return F.array_join(segments.text, "")


def loss_text(segments: Column, template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """Return the unescaped text of the segments that contribute to the loss."""
    return _unescape(
        formatted_text(F.filter(segments, lambda segment: segment.loss)),
        template.controls,
    )


def parse_turns(text: Column, template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """Parse `formatted_text` output back into the original `role` and `text` of each turn."""
    turn_start, role_end, turn_end = (
        re.escape(delimiter)
        for delimiter in (template.turn_start, template.role_end, template.turn_end)
    )
    roles, texts = (
        F.regexp_extract_all(
            text, F.lit(f"(?s){turn_start}(.*?){role_end}(.*?){turn_end}"), group
        )
        for group in (1, 2)
    )

    def unescape_turn(role: Column, content: Column) -> Column:
        role = _unescape(role, _role_control_tokens(template))
        return F.struct(
            role.alias("role"), _unescape(content, template.controls).alias("text")
        )

    return F.zip_with(roles, texts, unescape_turn)


def _partition_by_turn_range(
    turns: DataFrame, range_size: int
) -> tuple[DataFrame, int]:
    """Bucket turns into ranges of `range_size` turn numbers (`key.part`). Return the rows and the range count."""
    turn_number = F.col("turn").cast("long")
    bucket = F.call_function("div", turn_number, F.lit(range_size))
    min_bucket, max_bucket = turns.agg(
        F.zeroifnull(F.min(bucket)), F.zeroifnull(F.max(bucket))
    ).first()
    part = F.coalesce(bucket, F.lit(max_bucket + 1)) - min_bucket
    keyed_turns = turns.select(
        F.struct("conv_id", part.alias("part")).alias("key"),
        F.struct(
            turn_number.isNull().alias("unnumbered"), turn_number.alias("number")
        ).alias("place"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    return keyed_turns, max_bucket - min_bucket + 2


def _split_oversized_ranges(df: DataFrame, max_rows: int) -> tuple[DataFrame, int]:
    """Split ranges that exceed `max_rows` due to ties. Return the rows and an upper bound on parts per range.

    Only rows in oversized ranges are ranked, using a sort that distributes even identical rows across tasks.
    """
    oversized_counts = df.groupBy("key").count().filter(F.col("count") > max_rows)
    oversized_ranges, num_oversized_rows = materialize_with_metric(
        oversized_counts, F.zeroifnull(F.sum("count"))
    )
    parts_per_range = num_oversized_rows // max_rows + 1
    oversized_df, remaining_df = (
        lookup(df, oversized_ranges.select("key"), "key", how)
        for how in ("left_semi", "left_anti")
    )
    ranked = assign_surrogate_keys(
        oversized_df, df.columns, "rank", first=0
    ).unionByName(remaining_df.withColumn("rank", F.lit(0)))
    part = F.col("key.part") * parts_per_range + F.call_function(
        "div", F.col("rank"), F.lit(max_rows)
    )
    return (
        ranked.withColumn("key", F.col("key").withField("part", part)).drop("rank"),
        parts_per_range,
    )


def _collect_sorted_turns(df: DataFrame, *fields: str) -> DataFrame:
    return df.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("place", *fields))).alias("turns")
    )


def _state_numbers(template: ChatTemplate) -> dict[str, int]:
    """Map state names to integer IDs, starting at `_START_STATE`."""
    targets = (
        target
        for role_transitions in template.transitions.values()
        for target in role_transitions.values()
    )
    states = dict.fromkeys([*template.transitions, *targets, *template.final_states])
    return {
        state: state_id for state_id, state in enumerate(states, start=_START_STATE)
    }


def _next_state(state: Column, role: Column, template: ChatTemplate) -> Column:
    state_ids = _state_numbers(template)
    transition_table = [
        {
            name: state_ids[target]
            for name, target in template.transitions.get(source, {}).items()
        }
        for source in state_ids
    ]
    return F.coalesce(
        F.try_element_at(
            collection_literal([{}, *transition_table], "array<map<string, int>>")[
                state
            ],
            role,
        ),
        F.lit(_INVALID_STATE),
    )


def _exit_states(
    inputs: Column, step: Callable[[Column, Column], Column], state_count: int
) -> Column:
    """Compute the exit state after consuming `inputs`, for every possible entry state."""
    states = F.sequence(F.lit(_INVALID_STATE), F.lit(state_count))
    return F.transform(states, lambda entry: F.aggregate(inputs, entry, step)).alias(
        "exits"
    )


def _propagate_states(
    transition_maps: DataFrame, last_part: int, state_count: int
) -> DataFrame:
    """Derive each part's `entry` state, `is_first` flag and conversation-level `final` state from the `exits` maps.

    Each group collects at most `_FAN_IN` adjacent parts. If a conversation may have more, groups are composed
    recursively.
    """

    def step(state: Column, part: Column) -> Column:
        return part.exits[state]

    def annotate_parts(states: Column) -> Column:
        def annotate_part(key: Column, i: Column) -> Column:
            is_first = F.col("is_first") & (i == 0)
            final = F.coalesce("final", last_element(states)).alias("final")
            return F.struct(
                key.alias("key"),
                states[i].alias("entry"),
                is_first.alias("is_first"),
                final,
            )

        return F.transform("parts.key", annotate_part)

    group_key = F.struct(
        "key.conv_id",
        F.call_function("div", F.col("key.part"), F.lit(_FAN_IN)).alias("part"),
    )
    groups = transition_maps.groupBy(group_key.alias("key")).agg(
        F.sort_array(F.collect_list(F.struct("key", "exits"))).alias("parts")
    )
    if last_part < _FAN_IN:
        groups = groups.withColumns(
            {
                "entry": F.lit(_START_STATE),
                "is_first": F.lit(True),
                "final": F.lit(None),
            }
        )
    else:
        groups = materialize(groups)
        parent_maps = groups.select(
            "key", _exit_states(F.col("parts"), step, state_count)
        )
        groups = groups.join(
            _propagate_states(parent_maps, last_part // _FAN_IN, state_count), "key"
        )
    return groups.select(
        F.inline(bind(scan_left(F.col("parts"), F.col("entry"), step), annotate_parts))
    )


def _turn_segments(turn: Column, template: ChatTemplate) -> Column:
    role = _escape(turn.role, _role_control_tokens(template))
    is_loss_role = turn.role.isin(list(template.loss_roles))
    return F.array(
        _segment(
            F.concat(F.lit(template.turn_start), role, F.lit(template.role_end)),
            F.lit(False),
        ),
        _segment(_escape(turn.text, template.controls), is_loss_role),
        _segment(F.lit(template.turn_end), is_loss_role & template.loss_on_turn_end),
    )


def _segment(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def _role_control_tokens(template: ChatTemplate) -> list[str]:
    """Return the tokens to escape in a role. These include `role_end`, even if it is only whitespace."""
    return [*template.controls, template.role_end]


def _escape_pairs(controls: list[str]) -> list[tuple[Column, Column]]:
    return [
        (F.lit(token), F.lit(f"{controls[0]}{index:02}"))
        for index, token in enumerate(controls)
    ]


def _escape(text: Column, controls: list[str]) -> Column:
    return reduce(
        lambda acc, pair: F.replace(acc, *pair), _escape_pairs(controls), text
    )


def _unescape(text: Column, controls: list[str]) -> Column:
    return reduce(
        lambda acc, pair: F.replace(acc, *reversed(pair)),
        reversed(_escape_pairs(controls)),
        text,
    )
