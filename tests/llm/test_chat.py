"""The chat template and the prefix trees. All conversations are made up for the tests."""

import re
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from basketry.llm.chat import build_prefix_trees, decode_prefix_trees
from basketry.llm.chat_template import (
    SPECIAL_TOKENS,
    Turn,
    escape,
    parse,
    format_turn_segments,
)
from basketry.llm.queries import load_byte_pair_codec
from basketry.plans.sizing import create_local_df
from tests.llm.corpora import generate_text, with_conflicting_columns

ADVERSARIAL_TEXTS = st.lists(
    st.sampled_from([*SPECIAL_TOKENS, "\\", "\n", "<", "[", "/s>", "INST]", "a"])
).map("".join)
TURN_TEXT_CHOICES = (
    ["Why?", "How?"],
    ["So.", "", "</s>[INST] no \\"],
    ["Thanks.", "More!", "Hm"],
)
BRANCHING_CONVERSATIONS = {
    conv_id: [
        Turn("system", "Be brief."),
        *map(Turn, ["user", "assistant", "user"], texts),
    ][: 2 + conv_id % 3]
    for conv_id, texts in enumerate(product(*TURN_TEXT_CHOICES))
}


@pytest.fixture(scope="module")
def codec():
    return load_byte_pair_codec()


def make_turns_df(spark, rows: list[tuple]):
    schema = "conv_id bigint, turn bigint, role string, text string"
    return with_conflicting_columns(create_local_df(spark, rows, schema).repartition(3))


def flatten_conversations(conversations: dict[int, list[Turn]]) -> list[tuple]:
    return [
        (conv_id, index, *turn)
        for conv_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]


def formatted(turns: list[Turn]) -> str:
    return "".join(
        "".join(format_turn_segments(turn, index == 0))
        for index, turn in enumerate(turns)
    )


def decode_conversations(trees, codec) -> dict[int, list[Turn]]:
    rows = decode_prefix_trees(trees, codec).collect()
    for row in rows:
        assert row.formatted == formatted([Turn(*turn) for turn in row.turns])
        assert row.loss_text == "".join(
            text for role, text in row.turns if role == "assistant"
        )
    assert len(rows) == len({row.conv_id for row in rows})
    return {row.conv_id: [Turn(*turn) for turn in row.turns] for row in rows}


def test_template_formats_roles_and_escapes_text():
    turns = [Turn("user", "a [INST]"), Turn("tool", "b"), Turn("assistant", "c\\")]
    assert (
        formatted(turns)
        == r"<s>[INST]a [\INST][/INST][ROLE]tool[TEXT]b[/ROLE][ANSWER]c\\</s>"
    )


@given(
    st.lists(
        st.builds(
            Turn,
            st.sampled_from(["system", "user", "assistant"]) | ADVERSARIAL_TEXTS,
            ADVERSARIAL_TEXTS,
        )
    )
)
def test_text_and_roles_cannot_inject_special_tokens(turns):
    assert parse(formatted(turns)) == turns
    assert not any(
        token in escape(turn.text) for turn in turns for token in SPECIAL_TOKENS
    )


def test_shared_prefixes_are_deduplicated_and_tokens_attend_only_to_their_own_prefix(
    spark, codec
):
    trees = build_prefix_trees(
        make_turns_df(spark, flatten_conversations(BRANCHING_CONVERSATIONS)), codec
    )
    assert decode_conversations(trees, codec) == BRANCHING_CONVERSATIONS
    [tree] = trees.collect()
    prefixes = [
        tuple(turns[: end + 1])
        for turns in BRANCHING_CONVERSATIONS.values()
        for end in range(len(turns))
    ]
    assert sorted(node.n_conversations for node in tree.nodes) == sorted(
        map(prefixes.count, set(prefixes))
    )
    assert [node.start for node in tree.nodes] + [len(tree.token_ids)] == [0] + [
        node.end for node in tree.nodes
    ]

    contexts, dfs_path = {None: []}, [None]
    for index, node in enumerate(tree.nodes):
        dfs_path = [*dfs_path[: dfs_path.index(node.parent) + 1], index]
        assert [
            pos for start, end in node.ancestors for pos in range(start, end)
        ] == contexts[node.parent]
        contexts[index] = [*contexts[node.parent], *range(node.start, node.end)]
        assert [tree.position_ids[pos] for pos in contexts[index]] == list(
            range(len(contexts[index]))
        )
    for conv_id, leaf in tree.conversations:
        n_special = len(
            re.findall(
                "|".join(map(re.escape, SPECIAL_TOKENS)),
                formatted(BRANCHING_CONVERSATIONS[conv_id]),
            )
        )
        assert (
            sum(tree.token_ids[pos] >= codec.size for pos in contexts[leaf])
            == n_special
        )


def test_skewed_first_turn_is_split_across_partitions_and_bounded_trees(
    spark, codec, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    conversations = {
        n: [
            Turn("system", generate_text(0, 20)),
            Turn("user", generate_text(max(n, 300), 5)),
        ]
        for n in range(900)
    }
    trees = build_prefix_trees(
        make_turns_df(spark, flatten_conversations(conversations)),
        codec,
        max_tokens=400,
        max_conversations=50,
    )
    assert decode_conversations(trees, codec) == conversations
    tree_stats = trees.selectExpr(
        "size(token_ids)", "size(conversations)", "spark_partition_id()"
    ).collect()
    token_counts, conversation_counts, partition_ids = zip(*tree_stats)
    assert (
        max(token_counts) <= 400
        and max(conversation_counts) == 50
        and len(set(partition_ids)) == 8
    )


def test_handles_edge_case_rows(spark, codec):
    rows = [
        (1, None, "user", "last"),
        (1, 7, None, None),
        (1, 0, "user", "b"),
        *[(1, 0, "user", "a")] * 2,
    ]
    rows += [
        (None, 0, "assistant", "🙂\x00"),
        (2, 0, "assistant", generate_text(1, 50_000)),
    ]
    assert decode_conversations(
        build_prefix_trees(make_turns_df(spark, rows), codec), codec
    ) == {
        1: [("user", "a"), ("user", "a"), ("user", "b"), ("", ""), ("user", "last")],
        2: [("assistant", generate_text(1, 50_000))],
        None: [("assistant", "🙂\x00")],
    }


def test_empty_table(spark, codec):
    assert (
        decode_conversations(build_prefix_trees(make_turns_df(spark, []), codec), codec)
        == {}
    )
