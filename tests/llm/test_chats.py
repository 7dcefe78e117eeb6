"""Tests for chat formatting. All chat turns here are synthetic."""

import random
from collections import defaultdict

from tests.llm.samples import create_df_with_extra_columns, generate_text, read_rows
from tillstream.llm import queries
from tillstream.llm.chats import ChatTemplate, format_chats

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def brute_force_format_chats(rows: list[tuple]) -> dict[int, tuple]:
    chats = defaultdict(tuple)
    for conv_id, _, role, text in sorted(set(rows)):
        chats[conv_id] += ((role, text),)
    rendered = {}
    for chat in set(chats.values()):
        if not any(
            len(other) > len(chat) and other[: len(chat)] == chat
            for other in chats.values()
        ):
            conv_ids = [conv_id for conv_id, other in chats.items() if other == chat]
            text = "".join(
                f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in chat
            )
            rendered[min(conv_ids)] = (len(conv_ids), text)
    return rendered


def merge_chat_parts(parts: list) -> dict[int, tuple]:
    merged = {}
    for row in sorted(parts):
        merged[row.conv_id] = (
            row.copies,
            merged.get(row.conv_id, (0, ""))[1] + row.text,
        )
    return merged


def test_snapshot_deduplication_matches_brute_force(spark):
    rng, rows = random.Random(0), []
    for conv_id in range(300):
        turn_numbers = sorted(rng.sample(range(-3, 20), rng.randint(1, 7)))
        rows += [
            (conv_id, turn, ["user", "assistant"][i % 2], rng.choice("xxy"))
            for i, turn in enumerate(turn_numbers)
        ]
    rows += [
        (conv_id, turn, "user", "again")
        for conv_id in (900, 901)
        for turn in range(conv_id)
    ]
    rows += rows[:50]
    rng.shuffle(rows)
    parts = format_chats(
        create_df_with_extra_columns(spark, rows, TURNS_SCHEMA), part_turns=4
    ).collect()
    assert merge_chat_parts(parts) == brute_force_format_chats(rows)
    assert max(row.n_turns for row in parts) == 4


def test_rendered_chats_match_brute_force_on_sample_data(spark, data_root):
    rows = [
        tuple(row.values()) for row in read_rows(data_root / "sf0.01", "conversations")
    ]
    parts = queries.rendered_chats(spark, str(data_root / "sf0.01")).collect()
    assert merge_chat_parts(parts) == brute_force_format_chats(rows)


def test_formats_edge_case_turns_and_marks_assistant_spans(spark):
    long_answer = generate_text(1, 100_000)
    rows = [
        (1, None, "assistant", long_answer),
        (1, 0, None, "😀 </s>"),
        (1, 1, "assistant", None),
    ]
    rows += [
        (None, 0, "user", "lost"),
        (2, 0, "user", "a"),
        (2, 0, "user", "b"),
        (3, 0, "user", "b"),
        (3, 0, "user", "a"),
    ]
    template = ChatTemplate("[", "] ", "</s>", ("</s>",))
    *parts, tied_turns_chat = sorted(
        format_chats(
            create_df_with_extra_columns(spark, rows, TURNS_SCHEMA), template
        ).collect()
    )

    assert (
        tied_turns_chat.conv_id,
        tied_turns_chat.n_turns,
        tied_turns_chat.copies,
    ) == (2, 2, 2)
    assert parts[0].text == "[unknown] 😀 <\u200b/s></s>[assistant] </s>"
    answers = [row.text[start:end] for row in parts for start, end in row.trained_spans]
    assert answers == ["</s>", f"{long_answer}</s>"]


def test_empty_input_returns_no_rows(spark):
    assert (
        format_chats(create_df_with_extra_columns(spark, [], TURNS_SCHEMA)).collect()
        == []
    )
