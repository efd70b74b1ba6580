"""Round-trip tests for chat formatting on synthetic conversations, including adversarial ones."""

import random

import pytest
from pyspark.sql.functions import col, lit

from tallymill.llm.chat_format import format_conversations, extract_masked_texts
from tallymill.llm.chat_template import INSTRUCTION_TEMPLATE, ChatTemplate
from tests.llm.corpus import sorted_rows, with_conflicting_columns

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
ROLE_HEADER_TEMPLATE = ChatTemplate(
    begin="<|begin|>",
    roles={
        role: (f"<|{role}|>\n", "<|end|>\n") for role in ("system", "user", "assistant")
    },
)


def parse_formatted_chats(formatted_df, template=INSTRUCTION_TEMPLATE):
    return formatted_df.withColumns(
        {
            "turns": template.parse(col("formatted")),
            "trained": extract_masked_texts(
                col("formatted"), col("loss_mask"), template
            ),
        }
    ).collect()


def test_escapes_only_conflicting_texts_and_loss_mask_covers_assistant_turns(table):
    turns = [
        (1, 3, "assistant", "é🙂</s>"),
        (1, 0, "system", r"a\b [x] <y>"),
        (1, 2, "user", r"[INST] [\INST]"),
        (1, 4, "assistant", "ok"),
    ]
    (row,) = format_conversations(table(TURN_SCHEMA, *turns)).collect()
    assert row.formatted == (
        r"<s>[SYSTEM_PROMPT]a\b [x] <y>[/SYSTEM_PROMPT]"
        r"[INST][\INST] [\\INST][/INST]é🙂<\/s></s>ok</s>"
    )
    assert row.n_escaped == 2
    masked_texts = [
        row.formatted[span.start : span.start + span.length] for span in row.loss_mask
    ]
    assert masked_texts == [r"é🙂<\/s>", "ok"]


@pytest.mark.parametrize("template", [INSTRUCTION_TEMPLATE, ROLE_HEADER_TEMPLATE])
def test_adversarial_texts_and_roles_round_trip(table, template):
    rng = random.Random(11)
    fragments = "<s> </s> [INST] [/INST] [ROLE] [TURN] [/TURN] < [ \\ /s> INST] $1 é🙂 a".split()
    fragments += ["\n", " ", "<|end|>\n", "|user|>\n", "\x00"]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 7)))

    conversations = [
        [
            (
                rng.choice(["user", "assistant", "system", None, random_text()]),
                random_text(),
            )
            for _ in range(5)
        ]
        for _ in range(300)
    ]
    conversations.append(
        [("user", "[a<" * 200_000), ("assistant", "<" + "\\" * 200_000 + "s>")]
    )
    rows = [
        (conv_id, i, *turn)
        for conv_id, chat in enumerate(conversations)
        for i, turn in enumerate(chat)
    ]
    rng.shuffle(rows)
    input_df = with_conflicting_columns(table(TURN_SCHEMA, *rows)).withColumn(
        "part", lit("extra")
    )
    actual = parse_formatted_chats(
        format_conversations(input_df, template).orderBy("conv_id"), template
    )
    assert [list(map(tuple, row.turns)) for row in actual] == conversations
    assert [row.trained for row in actual] == [
        [text for role, text in turns if role == "assistant"] for turns in conversations
    ]


def test_handles_nulls_ties_and_duplicate_rows(table):
    turns = [
        (None, "user", "z"),
        (1, "user", "b"),
        (1, "user", "a"),
        (0, "assistant", None),
    ]
    input_df = table(TURN_SCHEMA, *((None, *turn) for turn in [*turns, turns[-1]]))
    (row,) = format_conversations(input_df).collect()
    assert row.conv_id is None
    assert row.formatted == "<s></s></s>[INST]a[/INST][INST]b[/INST][INST]z[/INST]"


def test_splits_long_conversation_into_parts(table):
    input_df = table(
        TURN_SCHEMA, *((1, turn, "assistant", str(turn)) for turn in range(5))
    )
    parts = parse_formatted_chats(format_conversations(input_df, turns_per_part=2))
    expected = [(0, ["0", "1"]), (1, ["2", "3"]), (2, ["4"])]
    assert sorted_rows((row.part, row.trained) for row in parts) == expected


def test_parse_returns_null_for_malformed_text(table):
    texts = [
        "",
        "[INST]a[/INST]",
        "<s>[INST]a",
        "<s>[INST]a</s>",
        "<s>a</s>b",
        "<s><s>a</s>",
    ]
    parsed_df = table("text string", *texts).select(
        INSTRUCTION_TEMPLATE.parse(col("text"))
    )
    assert [turns for (turns,) in parsed_df.collect()] == [None] * len(texts)


@pytest.mark.parametrize(
    "roles",
    [
        {"a": ("<a>", "")},
        {"a": ("<a>", "<z>"), "b": ("<a>", "<z>")},
        {"a": ("<<a>>", "<z>")},
    ],
)
def test_rejects_ambiguous_template(roles):
    with pytest.raises(ValueError, match="template"):
        ChatTemplate("<s>", roles)


def test_empty_input_returns_no_rows(table):
    assert format_conversations(table(TURN_SCHEMA)).collect() == []
