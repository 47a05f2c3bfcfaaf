"""Tests that chat windows respect the token budget and round-trip conversations unchanged.

All chat turns are synthetic test data.
"""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from fleetodds.llm.chat import WindowBudget, build_chat_windows, parse_windows
from fleetodds.llm.jobs import chat_audit
from fleetodds.operators.staging import create_local_dataframe
from tests.llm.samples import EDGE_CASE_TEXTS, prose

SCHEMA = "conv_id long, turn long, role string, text string"
DELIMITER_FRAGMENTS = [
    "\\",
    "b",
    "h",
    "e",
    "n",
    "#",
    "###",
    "### user:\n",
    "</turn>\n",
    "</tur",
    ":\n",
]


def render_turns(*turns):
    return "".join(f"### {role}:\n{text}</turn>\n" for role, text in turns)


@pytest.fixture(scope="module")
def odd_rows():
    rng = random.Random(1)

    def make_delimiter_text():
        return "".join(rng.choices(DELIMITER_FRAGMENTS, k=rng.randrange(8)))

    rows = [
        (1, 0, "system", "Be brief."),
        (2, 5, "system", "alone"),
        (None, 0, "assistant", "x"),
    ]
    rows += [
        (1, n, ["assistant", "user"][n % 2], make_delimiter_text())
        for n in range(1, 300)
    ]
    rows += [
        (3, n, "assistant", text)
        for n, text in enumerate([*EDGE_CASE_TEXTS, prose(1, 100_000)])
    ]
    roles = [None, "", "system", "assistant", "assistant"]
    rows += [
        (
            4,
            rng.choice([None, -1, 0, 7]),
            rng.choice([*roles, make_delimiter_text()]),
            make_delimiter_text(),
        )
        for _ in range(40)
    ]
    return rng.sample(rows + rows[-3:], len(rows) + 3)


@pytest.fixture(scope="module")
def expected(odd_rows):
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in odd_rows:
        turns_by_conv[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in turns_by_conv.items()
    }


def test_builds_expected_windows_and_loss_spans(spark):
    system = ("system", "x")
    turn1 = ("user", "xx")
    turn2 = ("assistant", "xxx")
    turn3, turn4, turn5 = ("user", "xx!"), ("assistant", "x" * 9), ("assistant", "x###")
    rows = [
        (7, n, *turn)
        for n, turn in enumerate([system, turn1, turn2, turn3, turn4, turn5])
    ]
    budget = WindowBudget(7, 2, 3, lambda text: F.regexp_count(text, F.lit("x")))
    windows = sorted(
        build_chat_windows(
            create_local_dataframe(spark, rows, SCHEMA), budget
        ).collect()
    )
    assert [window[1:6] for window in windows] == [
        (0, render_turns(system, turn1, turn2), 6, False, 0),
        (3, render_turns(system, turn2, turn3), 6, False, 2),
        (4, render_turns(system, turn4), 10, True, 1),
        (5, render_turns(system, ("assistant", r"x\h")), 2, False, 1),
    ]
    loss_texts = [
        [w.text[start : start + size] for start, size in w.loss_spans] for w in windows
    ]
    assert loss_texts == [["xxx"], [], ["x" * 9], [r"x\h"]]


@pytest.mark.parametrize("section_turns", [1000, 7])
def test_edge_case_conversations_round_trip(
    spark, odd_rows, expected, section_turns, plan_of
):
    budget = WindowBudget(60, 2, 25, section_turns=section_turns)
    extra_columns = dict.fromkeys(
        ["turns", "section", "number", "count"], F.lit("extra")
    )
    turns_df = create_local_dataframe(spark, odd_rows, SCHEMA).withColumns(
        extra_columns
    )
    windows_df = parse_windows(build_chat_windows(turns_df, budget))
    assert not any(
        node in plan_of(windows_df) for node in ("Python", "Pandas", "InArrow")
    )
    turns_by_conv = defaultdict(list)
    loss_texts = defaultdict(list)
    for window in sorted(windows_df.collect(), key=lambda window: window.first_turn):
        previous_turns = turns_by_conv[window.conv_id]
        assert window.first_turn == len(previous_turns)
        assert window.n_tokens <= 60 or (
            window.over_budget and len(window.new_turns) == 1
        )
        if window.conv_id == 1:
            assert window.text.startswith(render_turns(("system", "Be brief.")))
            assert window.n_repeated <= 3
        previous_turns += map(tuple, window.new_turns)
        loss_texts[window.conv_id] += window.loss_texts
    assert turns_by_conv == expected
    for conv_id, turns in expected.items():
        assert loss_texts[conv_id] == [
            text for role, text in turns if role == "assistant"
        ]


def test_history_is_preserved_across_sections(spark):
    turns = [("user", str(n)) for n in range(6)]
    turns_df = create_local_dataframe(
        spark, [(1, n, *turn) for n, turn in enumerate(turns)], SCHEMA
    )
    windows = sorted(
        build_chat_windows(turns_df, WindowBudget(section_turns=4)).collect()
    )
    assert [(w.text, w.n_repeated) for w in windows] == [
        (render_turns(*turns[:4]), 0),
        (render_turns(*turns[2:]), 2),
    ]


def test_audit_counts_and_hashes_match_input(spark, odd_rows, expected):
    audit = {
        row.conv_id: row
        for row in chat_audit(create_local_dataframe(spark, odd_rows, SCHEMA)).collect()
    }
    assert audit.keys() == expected.keys()
    for conv_id, turns in expected.items():
        conv_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        conv_hash, loss_hash = (
            sha256(text.encode()).hexdigest() for text in (conv_text, loss_text)
        )
        assert audit[conv_id][1:5] == (len(turns), conv_hash, len(loss_text), loss_hash)
    assert audit[2].formatted_chars == len(render_turns(("system", "alone")))


def test_empty_input_returns_no_rows(spark):
    assert chat_audit(create_local_dataframe(spark, [], SCHEMA)).collect() == []
