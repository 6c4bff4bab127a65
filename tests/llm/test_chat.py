import hashlib
import random

import pytest
from pyspark.sql import functions as F

from ordermill.llm.chat import ChatTemplate, format_reply_trees, format_turn_log
from ordermill.llm.chat_audit import compute_chat_digests
from ordermill.llm.queries import chat_digests
from ordermill.session import create_small_df
from tests.llm.corpus import with_conflicting_columns
from tests.support.compare import collect_sorted_rows

# All chat turns in this module are synthetic test data.
MESSAGES_SCHEMA = "conv_id bigint, message_id bigint, parent_id bigint, role string, text string, score double"
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def collect_conversation_paths(session, rows, branches):
    messages_df = with_conflicting_columns(
        create_small_df(session, rows, MESSAGES_SCHEMA)
    )
    chats_df = format_reply_trees(messages_df, branches).withColumn(
        "texts", ChatTemplate().turns("formatted")["text"]
    )
    return collect_sorted_rows(chats_df, "conv_id", "branch", "texts")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_top_branches_match_reference_tree_traversal(session):
    rng, rows, expected = random.Random(0), [], []
    for conv_id, (size, max_parent_offset) in enumerate(
        [(1, 1), (2, 1), (17, 1), (40, 3), (60, 60)]
    ):
        paths, scores = {None: []}, [rng.randint(0, 3) for _ in range(size)]
        for node in range(size):
            parent = (
                rng.randint(max(node - max_parent_offset, 0), node - 1)
                if node
                else None
            )
            paths[node] = [*paths[parent], node]
            rows.append((conv_id, node, parent, "user", str(node), float(scores[node])))
        internal_nodes = {node for path in paths.values() for node in path[:-1]}
        leaf_paths = [paths[node] for node in range(size) if node not in internal_nodes]
        leaf_paths.sort(
            key=lambda path: (
                -sum(scores[node] for node in path) / len(path),
                -len(path),
                path[-1],
            )
        )
        expected += [
            (conv_id, rank, list(map(str, path)))
            for rank, path in enumerate(leaf_paths[:3], 1)
        ]
    assert collect_conversation_paths(session, rows, branches=3) == expected


def test_handles_malformed_reply_trees(session):
    rows = [
        (None, 1, None, None, None, None),
        (None, 2, 1, "user", "no conversation id", None),
        (1, 1, 99, "user", "orphan", 0.0),
        (1, 2, 1, "assistant", "twice", 0.0),
        (1, 2, 1, "assistant", "twice", 0.0),
        (1, None, 2, "user", "no id", 0.0),
        (2, 1, 2, "user", "circle", 0.0),
        (2, 2, 1, "user", "circle", 0.0),
        (2, 3, 2, "user", "below a circle", 0.0),
    ]
    assert collect_conversation_paths(session, rows, 5) == [
        (None, 1, ["", "no conversation id"]),
        (1, 1, ["orphan", "twice"]),
    ]
    assert collect_conversation_paths(session, [], 1) == []


def test_text_round_trips_and_loss_mask_covers_only_assistant_turns(session):
    rng = random.Random(1)
    fragments = [
        "\\",
        "<",
        "|",
        "\n",
        "é😀",
        "</s>",
        "[INST]",
        "<|im_end|>",
        "<|im_start|>",
        "<|im_sep|>",
        "<\\|im_end|>",
        "$1",
    ]
    texts = [
        None,
        "",
        "long " * 50_000,
        *["".join(rng.choices(fragments, k=6)) for _ in range(57)],
    ]
    roles = ["assistant", "user", "assistant", None, "<|im_sep|>assistant"]
    rows = [(i // 6, i % 6, roles[i % 5], text) for i, text in enumerate(texts)]
    expected = []
    for chat_id in range(10):
        turns = [
            (role or "", text or "")
            for conv_id, _, role, text in rows
            if conv_id == chat_id
        ]
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        expected.append(
            (
                chat_id,
                6,
                sha256("".join(f"{role}\n{text}\n" for role, text in turns)),
                len(assistant_text),
                sha256(assistant_text),
            )
        )
    turns = create_small_df(session, rows, TURNS_SCHEMA)
    assert collect_sorted_rows(chat_digests(turns).drop("formatted_chars")) == expected
    assert turns.filter(
        ChatTemplate().escape("text").rlike(r"</s>|\[INST]|<\|im_")
    ).isEmpty()


def test_retains_tied_duplicate_and_unnumbered_turns(session):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 7, "assistant", "c"),
        (1, 7, "assistant", "c"),
    ]
    [digest] = chat_digests(
        create_small_df(session, rows, TURNS_SCHEMA).withColumn("score", F.lit("mine"))
    ).collect()
    assert digest.turns_sha256 == sha256(
        "user\na\nuser\nb\nassistant\nc\nassistant\nc\nuser\nlast\n"
    )
    assert digest.loss_sha256 == sha256("cc")


def test_long_conversation_is_split_into_bounded_parts_and_round_trips(session):
    texts = [f"</s> é {i}" for i in range(70)]
    roles = ["user", "assistant"] * 35
    rows = [(None, 3 * i, roles[i], texts[i]) for i in range(70)] + [
        (1, 0, "user", "short")
    ]
    random.Random(2).shuffle(rows)
    turns_df = create_small_df(session, rows, TURNS_SCHEMA)
    tree_df = turns_df.withColumns(
        {
            "message_id": F.col("turn"),
            "parent_id": F.col("turn") - 3,
            "score": F.lit(0.0),
        }
    )
    expected_text = "".join(
        f"<|im_start|>{role}<|im_sep|><\\/s> é {i}<|im_end|>"
        for i, role in enumerate(roles)
    )
    transcript = "".join(f"{role}\n{text}\n" for role, text in zip(roles, texts))
    assistant_text = "".join(texts[1::2])
    for chats_df in (
        format_turn_log(turns_df, part_turns=16),
        format_reply_trees(tree_df, part_turns=16),
    ):
        parts = [
            row.formatted
            for row in chats_df.filter("conv_id IS NULL").sort("part").collect()
        ]
        assert [part.count("<|im_start|>") for part in parts] == [16, 16, 16, 16, 6]
        assert "".join(parts) == expected_text
        long_chat, short_chat = compute_chat_digests(chats_df).sort("conv_id").collect()
        assert long_chat == (
            None,
            1,
            70,
            sha256(transcript),
            len(assistant_text),
            sha256(assistant_text),
            len(expected_text),
        )
        assert short_chat[:6] == (1, 1, 1, sha256("user\nshort\n"), 0, sha256(""))


def test_chat_digests_shuffles_once_and_handles_empty_input(session):
    turns_df = create_small_df(
        session, [(1, 0, "user", "a"), (1, 1, "assistant", "b")], TURNS_SCHEMA
    )
    plan = chat_digests(turns_df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert chat_digests(turns_df.limit(0)).collect() == []


@pytest.mark.parametrize(
    "markers", [("<", "<b>", "<c>"), ("<a<", "<b>", "<c>"), ("<a>", "<a>b", "<c>")]
)
def test_rejects_ambiguous_template_markers(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers)
