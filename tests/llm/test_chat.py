"""Snapshots of made-up chats against comparing every pair of logs."""

import random

import pytest

from tidelake.llm import chat


def made_up_logs(seed: int) -> list[tuple]:
    draw = random.Random(seed)
    rows, conv = [], 0
    for _ in range(60):
        talk = [(draw.choice(["user", "assistant"]), draw.choice(["hi", "yes", "no", None, "ok é"])) for _ in range(draw.randint(1, 9))]
        for _ in range(draw.randint(1, 4)):
            conv += 1
            size = draw.randint(1, len(talk))
            rows += [(conv, turn, *message) for turn, message in enumerate(talk[:size])]
    rows += [(900, 0, "user", "hi"), (900, 0, "user", "hi"), (900, 0, "user", "again"), (900, None, None, "first"), (None, 0, "user", "lost"), (901, 5, "user", "late")]
    return rows + draw.sample(rows, 30)


def compared(rows: list[tuple]) -> dict[int, str]:
    logs: dict[int, set] = {}
    for conv, turn, role, text in rows:
        if conv is not None:
            logs.setdefault(conv, set()).add((-1 if turn is None else turn, role or "", text or ""))
    kept = {}
    for conv, own in logs.items():
        last = max(turn for turn, _, _ in own)
        begun = lambda other: {message for message in other if message[0] <= last}
        if not any(own == begun(log) and (len(log) > len(own) or other < conv) for other, log in logs.items() if other != conv):
            kept[conv] = "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for _, role, text in sorted(own))
    return kept


@pytest.mark.parametrize("part", [1000, 2])
def test_maximal_logs_equal_comparing_pairs(spark, monkeypatch, part):
    monkeypatch.setattr(chat, "TURNS_PER_PART", part)
    rows = made_up_logs(part)
    table = spark.createDataFrame([(*row, "x") for row in rows], "conv_id long, turn int, role string, text string, part string")
    found: dict[int, str] = {}
    for row in sorted(chat.format_chats(table, 2 if part == 2 else None).collect(), key=lambda row: (row.conv_id, row.part)):
        found[row.conv_id] = found.get(row.conv_id, "") + row.text
    assert found == compared(rows)


def test_long_chats_and_messages_without_a_turn_stay_whole(spark):
    """Made-up chats: one of 1,500 turns, one whose first message has no turn number."""
    rows = [(1, turn, "user", f"m{turn}") for turn in range(1500)] + [(2, None, "user", "first"), (2, 0, "assistant", "then")]
    found = chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert sorted((row.conv_id, row.part, row.n_messages) for row in found) == [(1, 0, 1500), (2, 0, 2)]


def test_empty_table(spark):
    assert chat.format_chats(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0


def test_every_conversation_of_a_table(spark, small_root):
    rows = [tuple(row) for row in spark.read.parquet(f"{small_root}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()]
    assert {row.conv_id: row.text for row in chat.formatted_conversations(spark, small_root).collect()} == compared(rows)
