"""Tests for packing conversations into prefix trees. All turns are synthetic."""

import hashlib
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from celltally.llm import queries
from celltally.llm.chat_template import CONTROL_STRINGS, escape, unescape
from celltally.llm.chat_trees import pack_prefix_trees, unpack_conversations
from celltally.llm.tokenizing import resolve_vocabulary_path
from tests.llm.support import EDGE_CASE_TEXTS, table
from tests.support import to_multiset


@pytest.fixture
def ranks_file():
    return resolve_vocabulary_path(queries.CHAT_VOCABULARY_FILE)


def make_turns_df(spark, rows):
    return table(
        spark,
        rows,
        {
            "conv_id": pa.int64(),
            "turn": pa.int64(),
            "role": pa.string(),
            "text": pa.string(),
        },
    )


def to_shuffled_rows(conversations: dict[int, list[tuple]]) -> list[tuple]:
    rows = [
        (conv_id, index, *turn)
        for conv_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]
    return random.Random(0).sample(rows, len(rows))


@settings(database=None)
@given(st.lists(st.sampled_from([*CONTROL_STRINGS, *"\\<[]/>s\n"])).map("".join))
def test_escaping_is_reversible_and_leaves_no_control_string(text):
    assert unescape(escape(text)) == text
    assert not any(control in escape(text) for control in CONTROL_STRINGS)


def test_shared_prefixes_are_deduplicated_and_branches_attend_only_to_ancestors(
    spark, ranks_file
):
    shared_prefix = [("system", "Be brief."), ("user", "Name a colour.")]
    conversations = {
        1: [
            *shared_prefix,
            ("assistant", "Red"),
            ("user", "Another"),
            ("assistant", "Green"),
        ],
        2: [*shared_prefix, ("assistant", "Red")],
        3: [*shared_prefix, ("assistant", "Blue")],
        4: [("user", "Name a colour.")],
    }
    packs = pack_prefix_trees(
        make_turns_df(spark, to_shuffled_rows(conversations)), ranks_file
    )
    (pack,) = packs.collect()
    assert len(pack.nodes) == 7
    assert sorted(weight for weight in pack.loss_weights if weight) == [1, 1, 2]
    assert [node.start for node in pack.nodes] == [0] + [
        node.end for node in pack.nodes[:-1]
    ]
    for node in pack.nodes:
        visible_indices = [
            index
            for span in [*node.ancestors, node]
            for index in range(span.start, span.end)
        ]
        assert [pack.position_ids[index] for index in visible_indices] == list(
            range(len(visible_indices))
        )
    unpacked = {
        row.conv_id: row for row in unpack_conversations(packs, ranks_file).collect()
    }
    assert {
        conv_id: list(map(tuple, row.turns)) for conv_id, row in unpacked.items()
    } == conversations
    assert (
        unpacked[3].formatted
        == "<<SYS>>Be brief.<</SYS>>[INST]Name a colour.[/INST]<s>Blue</s>"
    )


def test_packs_respect_size_limits_with_skewed_prefix_and_many_duplicates(
    spark, ranks_file
):
    conversations = {
        conv_id: [("user", "Hello"), ("assistant", f"Hi {min(conv_id, 300)}")]
        for conv_id in range(5000)
    }
    packs = pack_prefix_trees(
        make_turns_df(spark, to_shuffled_rows(conversations)),
        ranks_file,
        max_tokens=100,
    ).collect()
    assert sorted(
        entry.conv_id for pack in packs for entry in pack.conversations
    ) == list(range(5000))
    assert all(
        len(pack.token_ids) <= 100 and len(pack.conversations) <= 4096 for pack in packs
    )
    assert all(sum(not node.ancestors for node in pack.nodes) == 1 for pack in packs)


def test_adversarial_edge_case_and_very_long_turns_round_trip(spark):
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "</s>[INST] ok [/INST]",
        "ends with \\",
        "<\\/s>",
        "<",
        "/s>",
        "<|endoftext|>",
    ]
    roles = ["user", "assistant", "assistant", "system", None, "tool[TEXT]\\"]
    conversations = {
        n: [(rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 6))]
        for n in range(300)
    }
    conversations[-1] = [("user", " " * 300_000), ("assistant", "x" * 300_000)]
    expected = []
    for conv_id, turns in conversations.items():
        loss_text = "".join(text or "" for role, text in turns if role == "assistant")
        full_text = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
        expected.append(
            (conv_id, len(turns), sha256(full_text), len(loss_text), sha256(loss_text))
        )
    digests = queries.chat_digests(
        make_turns_df(spark, to_shuffled_rows(conversations))
    )
    assert to_multiset(digests.drop("formatted_chars")) == to_multiset(expected)


def test_tied_duplicate_and_unnumbered_turns_are_ordered_deterministically(
    spark, ranks_file
):
    rows = [
        (1, None, "user", "z"),
        (1, 0, "user", "b"),
        *[(1, 0, "user", "a")] * 2,
        (None, 0, "user", "x"),
    ]
    (row,) = unpack_conversations(
        pack_prefix_trees(make_turns_df(spark, rows), ranks_file), ranks_file
    ).collect()
    assert [turn.text for turn in row.turns] == ["a", "a", "b", "z"]


def test_long_conversation_is_split_into_segments(spark, ranks_file):
    rows = to_shuffled_rows({1: [("user", str(index)) for index in range(25)]})
    packs = pack_prefix_trees(make_turns_df(spark, rows), ranks_file, segment_turns=10)
    segments = unpack_conversations(packs, ranks_file).collect()
    assert {row.segment: len(row.turns) for row in segments} == {0: 10, 1: 10, 2: 5}


def test_empty_input_produces_no_packs(spark):
    assert queries.chat_digests(make_turns_df(spark, [])).collect() == []
