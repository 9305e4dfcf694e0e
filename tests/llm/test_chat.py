"""All conversations and URIs in these tests are synthetic."""

import random

from pyspark.sql import functions as F

from shoptrail.llm import chat
from tests.helpers import collect_tuples
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text, with_clashing_columns

PART_FIELDS_DDL = ", ".join(
    f"{name}: {dtype}" for name, dtype in chat.PART_FIELDS.items()
)
MESSAGE_SCHEMA = (
    f"conv_id long, turn long, role string, parts array<struct<{PART_FIELDS_DDL}>>"
)


def text(content: str | None) -> dict:
    return {"kind": "text", "text": content}


def test_typed_parts_become_ordered_placeholders_with_attachments(spark):
    image = {"kind": "image", "uri": "store://cat.png", "width": 449, "height": 448}
    audio = {"kind": "audio", "uri": "store://purr.wav", "seconds": 2.5}
    document = {"kind": "document", "uri": "store://care.pdf", "pages": 3}
    rows = [
        (1, 1, "assistant", [text("Voilà: "), document, text("<|image|>")]),
        (1, 0, "user", [text("é?"), image, audio, {"kind": "image", "width": -1}]),
    ]
    [row] = chat.format_conversations(
        spark.createDataFrame(rows, MESSAGE_SCHEMA)
    ).collect()
    assert row.formatted == (
        "<|start|>user<|message|>é?<|image|><|audio|><|image|><|end|>"
        "<|start|>assistant<|message|>Voilà: <|document|>&lt;|image|><|end|>"
    )
    assert [tuple(part)[1:] for part in row.attachments] == [
        ("image", "store://cat.png", 512),
        ("audio", "store://purr.wav", 75),
        ("image", None, 256),
        ("document", "store://care.pdf", 3072),
    ]
    data = row.formatted.encode()
    assert all(
        data[part.start :].startswith(f"<|{part.kind}|>".encode())
        for part in row.attachments
    )
    loss_texts = [data[start:stop].decode() for start, stop in row.loss_spans]
    assert loss_texts == ["Voilà: ", "&lt;|image|>"]
    assert (row.n_turns, row.attachment_tokens) == (2, 3915)


def test_escaping_prevents_control_token_injection_and_round_trips(spark):
    rng = random.Random(0)
    fragments = [
        *"<|>[]&/s;\n",
        "<|end|>",
        "end|>",
        "INST]",
        "</s>",
        "&lt;",
        "amp;",
        "#91;",
        "lt;",
    ]

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 5)))

    roles = [rng.choice(["assistant", random_text()]) for _ in range(3000)]
    turns = [(role, [random_text(), random_text(), random_text()]) for role in roles]
    turns += [("assistant", [*EDGE_CASE_TEXTS[1:], generate_text(50_000, 0)])]
    rows = [
        (1, turn, role, list(map(text, parts)))
        for turn, (role, parts) in enumerate(turns)
    ]
    messages_df = spark.createDataFrame(rows, MESSAGE_SCHEMA).repartition(3)
    [(formatted, parsed_turns, loss_text)] = collect_tuples(
        chat.format_conversations(messages_df, section_turns=None).select(
            "formatted",
            chat.parse_turns("formatted"),
            chat.extract_loss_text("formatted", "loss_spans"),
        )
    )
    assert parsed_turns == [
        {"role": role, "text": "".join(parts)} for role, parts in turns
    ]
    assert loss_text == "".join(
        "".join(parts) for role, parts in turns if role == "assistant"
    )
    assert formatted.count("<|") == 3 * len(turns)
    assert not any(token in formatted for token in ("<s>", "</s>", "[INST]", "[/INST]"))

    sections = (
        chat.format_conversations(messages_df, section_turns=500)
        .orderBy("section")
        .collect()
    )
    assert [row.n_turns for row in sections] == [500] * 6 + [1]
    assert "".join(row.formatted for row in sections) == formatted


def test_escape_leaves_ordinary_code_unchanged(spark):
    code = "if (a < b && c[0]) { <div> }"
    assert collect_tuples(spark.range(1).select(chat.escape(F.lit(code)))) == [(code,)]


def test_handles_nulls_ties_duplicate_rows_and_clashing_columns(spark):
    rows = [
        (None, None, "user", [text("last")]),
        *[(None, 2, "user", [text("b")])] * 2,
        (None, 2, "user", [text("a")]),
        (None, 1, None, None),
        (
            None,
            0,
            "assistant",
            [None, text(None), {"kind": "video", "text": "read as text"}],
        ),
    ]
    messages_df = with_clashing_columns(
        spark.createDataFrame(rows, MESSAGE_SCHEMA), "formatted", "body"
    )
    formatted_df = chat.format_conversations(messages_df, section_turns=None)
    [(conv_id, turns)] = formatted_df.select(
        "conv_id", chat.parse_turns("formatted")
    ).collect()
    assert conv_id is None
    assert list(map(tuple, turns)) == [
        ("assistant", "read as text"),
        ("", ""),
        *(("user", content) for content in ("a", "b", "b", "last")),
    ]
