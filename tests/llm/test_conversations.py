"""Tests for conversation repair. All chat turns are synthetic, and most are intentionally malformed."""

import hashlib
import re
from itertools import product

import numpy as np
import pytest

from tastegrid.llm.conversations import ConversationRepair
from tastegrid.llm.repair_tables import (
    END,
    START,
    TRUNCATED,
    UNUSABLE,
    BlockTables,
    EditCosts,
)
from tastegrid.sources.tables import read_input
from tests.building import table
from tests.comparing import rows
from tests.llm.corpus import sort_rows, with_conflicting_columns
from tests.llm.plain_repair import find_min_cost_repair, repair_all
from tests.observing import executed_plans

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"

# With the default costs, deletion is always cheaper than insertion. These costs produce insertions and many ties.
LOW_INSERT_COSTS = EditCosts(rerole=2, delete=2, insert=1, truncated=1)


@pytest.fixture(scope="module")
def turns():
    rng, records = np.random.default_rng(20), []
    edge_case_roles = ["system", "user", "assistant", "tool", "User", "usr", "", None]
    edge_case_texts = [
        None,
        "",
        " \t\x0b\n",
        "Again.",
        "Again.",
        "cut of",
        "Done!\r\n",
        "Ähm…",
        "\xa0",
        "a.\nb",
    ]
    for conv_id, length in [
        *enumerate(rng.integers(1, 12, 150).tolist()),
        (900, 150),
        (None, 40),
    ]:
        for turn in range(length):
            role = (
                rng.choice(edge_case_roles)
                if rng.random() < 0.25
                else ("user", "assistant")[turn % 2]
            )
            text = (
                rng.choice(edge_case_texts)
                if rng.random() < 0.3
                else f"Saying {rng.integers(2 * length)}?"
            )
            records += [
                (conv_id, rng.choice([turn] * 8 + [None, 3]), role, text)
            ] * rng.choice([0, 2] + [1] * 10)
    return [
        *records,
        (901, -2, "user", "long " * 50_000 + "."),
        (901, 5, "assistant", "Yes."),
    ]


@pytest.mark.parametrize("costs", [EditCosts(), LOW_INSERT_COSTS])
def test_block_lookups_match_brute_force_for_all_short_conversations(costs):
    tables = BlockTables(costs, block_length=2)
    alphabet = [0, 1, 2, 3, 2 + TRUNCATED, UNUSABLE]
    for symbols in (
        row for length in range(5) for row in product(alphabet, repeat=length)
    ):
        texts = [
            "" if code == UNUSABLE else f"{n}{'.' * (code < TRUNCATED)}"
            for n, code in enumerate(symbols)
        ]
        roles = [
            ("tool", "system", "user", "assistant")[code % TRUNCATED]
            for code in symbols
        ]
        edits = [
            edit
            for move in tables.trace([*symbols, END], START, 0)[0]
            for edit in tables.moves[move]
        ]
        actual = sum(edit.cost for edit in edits), "".join(
            edit.letter for edit in edits
        )
        assert (
            actual
            == find_min_cost_repair(list(zip(roles, texts, strict=True)), costs)[:2]
        )


def test_repair_matches_hand_computed_example(spark):
    records = [
        (0, "system", "Be brief."),
        *[(1, "user", "Hi?")] * 2,
        (2, "user", "Hello."),
        (5, "user", "And"),
    ]
    repair = ConversationRepair(
        table(spark, TURNS_SCHEMA, [(7, *row) for row in records])
    )
    digest = hashlib.sha256(b"system:Be brief.\nuser:Hi?\nassistant:Hello.").hexdigest()
    assert rows(repair.report()) == [(7, 2, 0, 1, 1, 3, 5, "KKDRD", digest)]
    assert rows(
        repair.edits().filter("edit != 'K'"),
        "step",
        "edit",
        "cost",
        "turn",
        "fault",
        "old_role",
        "role",
    ) == [
        (2, "D", 2, 1, "duplicate", "user", None),
        (3, "R", 1, 2, None, "user", "assistant"),
        (4, "D", 2, 5, "truncated", "user", None),
    ]


@pytest.mark.parametrize(
    ("costs", "segment_bytes"),
    [(EditCosts(), 2**20), (EditCosts(), 800), (LOW_INSERT_COSTS, 1500)],
)
def test_repairs_match_brute_force_across_segment_sizes(
    spark, turns, costs, segment_bytes
):
    repair = ConversationRepair(
        with_conflicting_columns(table(spark, TURNS_SCHEMA, turns)),
        costs,
        segment_bytes,
    )
    expected_report, expected_turns = repair_all(turns, costs, expected=[3, 5000])
    assert rows(
        repair.report(table(spark, "conv_id long", [(3,), (5000,), (5000,)]))
    ) == sort_rows(expected_report)
    assert rows(repair.repaired()) == sort_rows(expected_turns)
    assert any("I" in row[-2] for row in expected_report) == (costs == LOW_INSERT_COSTS)


def test_repaired_rows_preserve_extra_columns(spark):
    data = [
        (None, "user", "Hi?", 10),
        (1, None, "Hello.", 11),
        (2, "user", "Hi?", 12),
        *[(3, "user", "And?", 13)] * 2,
    ]
    turns_df = table(
        spark,
        f"{TURNS_SCHEMA}, origin int",
        [(conv_id, *row) for conv_id in (None, 7) for row in data],
    )
    turns_df = turns_df.selectExpr("*", "map('minute', origin) AS `place.row`")
    repaired_df = ConversationRepair(turns_df, LOW_INSERT_COSTS).repaired_rows()
    expected = [
        ("user", "Hi?", 10),
        ("assistant", "Hello.", 11),
        ("user", "And?", 13),
        ("assistant", "", None),
    ]
    assert repaired_df.columns == turns_df.columns
    assert rows(
        repaired_df.selectExpr(
            "conv_id", "turn", "role", "text", "origin", "`place.row`.minute"
        )
    ) == sort_rows(
        (conv_id, turn, *row, row[-1])
        for conv_id in (None, 7)
        for turn, row in enumerate(expected)
    )


def test_large_conversation_is_split_into_bounded_segments(spark, as_if_huge):
    exprs = (
        "if(id % 2 = 0, 'user', 'assistant') AS role",
        "least(id, 1999) || '.' AS text",
    )
    repair = ConversationRepair(
        spark.range(3000).selectExpr("0L AS conv_id", "id AS turn", *exprs),
        segment_bytes=2**14,
    )
    assert (
        max(size for _, size in rows(repair.edits().groupBy("segment").count())) <= 64
    )
    assert rows(repair.report(), "duplicate", "audit") == [
        (999, "K" * 2000 + "D" * 1000)
    ]


@pytest.mark.parametrize("crowd", [0, 700])
def test_multi_turn_spans_match_unsegmented_repair(spark, crowd):
    records = [
        (0, 3 * n, ("user", "assistant")[n % 2], f"Saying {n % 601}.")
        for n in range(-400, 400)
    ]
    records += [
        (0, (None, 5)[n % 2], "user", f"Saying {n % 650}.") for n in range(crowd)
    ]
    turns_df = table(
        spark,
        TURNS_SCHEMA,
        [*records, (0, None, "us", "er:Hi."), (0, 2**62, "us:er", "Hi.")],
    )
    with executed_plans(spark) as plans:
        segmented = ConversationRepair(turns_df, segment_bytes=2**16)
    assert rows(segmented.report()) == rows(ConversationRepair(turns_df).report())
    assert bool(re.search(r"rangepartitioning\(.*place", plans.text)) == bool(crowd)


def test_segmentation_preserves_order_of_long_texts_with_same_turn(spark):
    tied_df = table(
        spark,
        TURNS_SCHEMA,
        [(0, None, "user", f"{'so ' * 200}{i % 12}.") for i in range(30)],
    )
    unsegmented, segmented = (
        rows(ConversationRepair(tied_df, segment_bytes=size).report())
        for size in (2**20, 2_000)
    )
    assert unsegmented == segmented and unsegmented[0][3] == 18


def test_repair_shuffles_text_once(spark, tiny_dir):
    repaired_df = ConversationRepair(
        read_input(spark, tiny_dir, "conversations")
    ).repaired()
    with executed_plans(spark) as plans:
        assert repaired_df.collect()
    assert plans.text.partition("Initial Plan")[0].count("Exchange") == 1


def test_empty_input_returns_empty_report_and_turns(spark):
    repair = ConversationRepair(table(spark, TURNS_SCHEMA, []))
    assert repair.report().isEmpty() and repair.repaired().isEmpty()
