"""Format the top-scoring branches of reply trees as training conversations with a loss mask."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    get,
    inline,
    isnull,
    length,
    lit,
    regexp_replace,
    sort_array,
    split,
    split_part,
    struct,
    transform,
    when,
    zip_with,
)

from reelworks.llm.corpus import stored
from reelworks.llm.expressions import let, running_sums
from reelworks.llm.reply_trees import select_best_branches
from reelworks.operators.ordered import with_running_aggregates
from reelworks.operators.skew import SkewedGroups


@dataclass(frozen=True)
class ChatTemplate:
    """Conversation format: ``begin``, then ``role_mark`` role ``text_mark`` text ``end_of_turn`` for each turn.

    Markers and ``reserved`` strings inside a role or text are escaped by inserting a backslash after
    their first character. If backslashes are already present there, one more is added so that
    escaping is reversible. All other text is unchanged.
    """

    begin: str = "<s>"
    role_mark: str = "<|role|>"
    text_mark: str = "<|text|>"
    end_of_turn: str = "</s>"
    reserved: tuple[str, ...] = (
        "[INST]",
        "[/INST]",
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
    )

    def __post_init__(self):
        forbidden = {token[:1] for token in self.control_strings} | {"\\"}
        if any(
            len(token) < 2 or token[0] == "\\" or forbidden & set(token[1:])
            for token in self.control_strings
        ):
            raise ValueError(
                "a control string needs two characters, no backslash, and no other's opening inside it"
            )

    @property
    def control_strings(self) -> tuple[str, ...]:
        return (
            self.begin,
            self.role_mark,
            self.text_mark,
            self.end_of_turn,
            *self.reserved,
        )

    def escape(self, text: Column) -> Column:
        return regexp_replace(text, self._openings(r"\\*+"), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, self._openings(r"\\++") + r"\\", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation back into each turn's original ``role`` and ``text``."""

        def parse_turn(turn: Column) -> Column:
            content = split_part(turn, lit(self.end_of_turn), lit(1))
            role, text = (
                self.unescape(split_part(content, lit(self.text_mark), lit(part)))
                for part in (1, 2)
            )
            return struct(role.alias("role"), text.alias("text"))

        segments = split(formatted, re.escape(self.role_mark))
        return transform(F.filter(segments, lambda _, index: index > 0), parse_turn)

    def read_masked(self, formatted: Column, loss_mask: Column) -> Column:
        """Return the unescaped text of each span in the loss mask."""
        escaped = transform(
            loss_mask,
            lambda span: formatted.substr(span.start + 1, span.end - span.start),
        )
        return transform(escaped, self.unescape)

    def _openings(self, backslashes: str) -> str:
        patterns = (
            f"{re.escape(token[0])}(?={backslashes}{re.escape(token[1:])})"
            for token in self.control_strings
        )
        return f"({'|'.join(patterns)})"


DEFAULT_TEMPLATE = ChatTemplate()


def format_reply_trees(
    messages: DataFrame,
    top_k: int = 1,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    target_role: str = "assistant",
) -> DataFrame:
    """Format the ``top_k`` best root-to-leaf paths of each tree, one conversation per path.

    ``messages`` has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``; other
    columns are ignored. The result has ``conv_id``, ``branch`` (1 is the best, see ``select_best_branches``),
    ``leaf_id``, ``score``, ``text`` and ``loss_mask``. The mask holds the ``start`` and exclusive ``end``
    offsets, in code points, of each message text from ``target_role``.

    Null roles and texts are treated as empty, and null or NaN scores are excluded from the mean. A message
    with a null or missing parent is a root. Messages in a cycle and their descendants are excluded. Ids use
    null-safe equality. Rows with duplicate ids are merged, taking the minimum parent, role and text and
    the maximum score. Empty input produces empty output.
    """
    branches = _with_turns(select_best_branches(messages, top_k), messages)
    return _render_conversations(
        branches.withColumn("turns", let(col("turns"), _deduplicate_turns)),
        template,
        target_role,
    )


def format_transcripts(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    target_role: str = "assistant",
) -> DataFrame:
    """Format linear transcripts (``conv_id``, ``turn``, ``role``, ``text``) in the same way as ``format_reply_trees``.

    Each turn replies to the previous one. All rows are kept, including duplicates. Null turns sort last,
    and ties are broken by role, then text.
    """
    messages = turns.selectExpr("conv_id", "turn AS message_id", "role", "text")
    ids = messages.select("conv_id", "message_id")
    order = [asc_nulls_last("message_id")]
    edges = with_running_aggregates(
        ids, ["conv_id"], order, before=True, latest=("max", "message_id")
    ).selectExpr(
        "*", "nullif(latest, message_id) AS parent_id", "double(NULL) AS score"
    )
    return _render_conversations(
        _with_turns(select_best_branches(edges), messages), template, target_role
    )


def _with_turns(branches: DataFrame, messages: DataFrame) -> DataFrame:
    """Return one row per branch with its ordered ``turns``.

    Texts are shuffled once, by tree. For skewed trees, they are first matched to their branch positions,
    so that a task never collects more than one conversation.
    """

    def collect_turns(df: DataFrame) -> DataFrame:
        return (
            df.withColumn(
                "places",
                collect_list("place").over(Window.partitionBy("conv_id", "message_id")),
            )
            .where(isnull("place"))
            .select("conv_id", "role", "text", inline("places"))
            .groupBy("conv_id", "branch", "leaf_id", "score")
            .agg(
                sort_array(collect_list(struct("position", "role", "text"))).alias(
                    "turns"
                )
            )
        )

    texts = messages.select("conv_id", "message_id", "role", "text").fillna(
        "", ["role", "text"]
    )
    positions = stored(branches).select(
        "message.*", struct("branch", "leaf_id", "score", "position").alias("place")
    )
    return SkewedGroups(texts, ["conv_id"]).per_group(
        texts.unionByName(positions, allowMissingColumns=True), collect_turns
    )


def _render_conversations(
    branches: DataFrame, template: ChatTemplate, target_role: str
) -> DataFrame:
    def format_turn(turn: Column) -> Column:
        header = concat(
            lit(template.role_mark), template.escape(turn.role), lit(template.text_mark)
        )
        body = template.escape(turn.text)
        is_target = turn.role == target_role
        return struct(
            header.alias("header"), body.alias("body"), is_target.alias("learned")
        )

    rendered_turns = transform(
        "turns", lambda turn: concat(turn.header, turn.body, lit(template.end_of_turn))
    )
    text = concat(lit(template.begin), array_join(rendered_turns, ""))
    return (
        branches.withColumn("turns", transform("turns", format_turn))
        .withColumns({"text": text, "loss_mask": _loss_mask(col("turns"), template)})
        .drop("turns")
    )


def _deduplicate_turns(turns: Column) -> Column:
    return F.filter(
        turns,
        lambda turn, index: ~turn.position.eqNullSafe(get(turns, index - 1).position),
    )


def _loss_mask(turns: Column, template: ChatTemplate) -> Column:
    def build_span(turn: Column, cumulative_length: Column) -> Column:
        end = cumulative_length + len(template.begin) - len(template.end_of_turn)
        return when(
            turn.learned,
            struct((end - length(turn.body)).alias("start"), end.alias("end")),
        )

    lengths = transform(
        turns,
        lambda turn: length(turn.header)
        + length(turn.body)
        + len(template.end_of_turn),
    )
    return array_compact(zip_with(turns, running_sums(lengths), build_span))
