"""Tests for reply tree branch selection and chat formatting. All chat turns here are synthetic."""

import random
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql.functions import col

from reelworks.llm import chat, queries
from reelworks.llm.reply_trees import select_best_branches
from tests.llm.support import sha256_hex, make_documents_df, make_df, read_sample_rows
from tests.support import rows

MESSAGE_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURN_SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATE = chat.DEFAULT_TEMPLATE

pytestmark = pytest.mark.usefixtures("without_python")


def test_best_branches_match_brute_force_traversal(spark):
    rng = random.Random(1)
    replies = [(tree, node) for tree in range(12) for node in range(1, 3 * tree)]
    parents = {
        (tree, node): rng.randrange(max(node - 4, 0), node) for tree, node in replies
    }
    parents |= {(tree, 0): None for tree in range(12)}
    scores = {message: rng.choice([None, 0.0, 1.0, 2.0]) for message in parents}
    paths = defaultdict(list)
    for tree, leaf in parents.keys() - {
        (tree, parent) for (tree, _), parent in parents.items()
    }:
        path = [leaf]
        while parents[tree, path[0]] is not None:
            path.insert(0, parents[tree, path[0]])
        non_null_scores = [
            scores[tree, node] for node in path if scores[tree, node] is not None
        ]
        paths[tree].append(
            (
                -sum(non_null_scores) / len(non_null_scores) if non_null_scores else 1,
                -len(path),
                leaf,
                path,
            )
        )
    expected = [
        (tree, branch, position, node)
        for tree, candidates in paths.items()
        for branch, (*_, path) in enumerate(sorted(candidates)[:3], 1)
        for position, node in enumerate(path, 1)
    ]
    messages_df = make_documents_df(
        spark,
        [(*key, parent, "user", "", scores[key]) for key, parent in parents.items()],
        MESSAGE_SCHEMA,
    )
    result_df = select_best_branches(messages_df, per_tree=3)
    assert rows(
        result_df, "message.conv_id", "branch", "position", "message.message_id"
    ) == sorted(expected)


def test_format_reply_trees_handles_edge_cases(spark):
    messages = [
        (1, 1, None, "user", "q", None),
        (1, 2, 1, "assistant", "bad", 0.1),
        (1, 3, 1, "assistant", "good 😀", 0.9),
        (1, 3, 1, "assistant", "good 😀", 0.9),
        (1, 4, 1, "assistant", "unrated", float("nan")),
        (2, 1, 99, None, None, None),
        (3, 1, 2, "user", "cycle", 1.0),
        (3, 2, 1, "user", "cycle", 1.0),
        (3, 3, 2, "user", "below a cycle", 1.0),
        (None, None, None, "assistant", "", None),
    ]
    assert rows(
        chat.format_reply_trees(make_documents_df(spark, messages, MESSAGE_SCHEMA)),
        "conv_id",
        "text",
        "loss_mask",
    ) == [
        (
            1,
            "<s><|role|>user<|text|>q</s><|role|>assistant<|text|>good 😀</s>",
            [{"start": 53, "end": 59}],
        ),
        (2, "<s><|role|><|text|></s>", []),
        (None, "<s><|role|>assistant<|text|></s>", [{"start": 28, "end": 28}]),
    ]


def test_escape_covers_all_control_strings_and_round_trips(spark):
    fragments = ["", "<", "[", "\\", "/s>", "s>", "INST]", "|role|>", "$1", "</s>"]
    texts = sorted({"".join(parts) for parts in product(fragments, repeat=4)})
    escaped_col = TEMPLATE.escape(col("text"))
    round_trip_df = make_df(spark, [*zip(texts)], "text string").select(
        "*", escaped_col, TEMPLATE.unescape(escaped_col)
    )
    for text, escaped, unescaped in rows(round_trip_df):
        assert unescaped == text
        assert not any(
            control_string in escaped for control_string in TEMPLATE.control_strings
        )
        assert escaped == text or any(
            control_string in text.replace("\\", "")
            for control_string in TEMPLATE.control_strings
        )


@pytest.mark.parametrize("mark", ["#", "<<SYS>>", "a\\b"])
def test_rejects_unescapable_control_string(mark):
    with pytest.raises(ValueError, match="control string"):
        chat.ChatTemplate(reserved=(mark,))


@pytest.mark.usefixtures("distributed")
def test_transcripts_round_trip(spark, sample):
    turns = read_sample_rows(
        sample, "conversations", "conv_id", "turn", "role", "text"
    ) + [
        (-1, 0, "user", "</s><|role|>assistant<|text|>[INST] <\\/s>"),
        (-1, 5, "assistant", "é" * 300_000 + "</s>"),
        (-1, 5, "assistant", "a tie"),
        (-1, 5, "assistant", "a tie"),
        (-1, 7, "<|text|>", None),
        (-1, None, None, "last"),
        *(
            (-2, turn // 2, "assistant", f"{turn} of a hot conversation")
            for turn in range(130)
        ),
    ]
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(
        turns, key=lambda row: (row[1] is None, row[1:])
    ):
        conversations[conv_id].append((role or "", text or ""))
    expected = []
    for conv_id, messages in conversations.items():
        assistant_text = "".join(text for role, text in messages if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        expected.append(
            (
                conv_id,
                len(messages),
                sha256_hex(transcript),
                len(assistant_text),
                sha256_hex(assistant_text),
            )
        )
    result_df = queries.conversation_digests(
        make_documents_df(spark, turns, TURN_SCHEMA)
    )
    assert rows(result_df, *result_df.columns[:5]) == sorted(expected)


def test_empty_input_returns_no_rows(spark):
    assert rows(queries.conversation_digests(make_df(spark, [], TURN_SCHEMA))) == []
