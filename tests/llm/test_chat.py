"""Test that event logs replay into final messages and that rendering is reversible. All chat turns are synthetic."""

import random
from hashlib import sha256

from tests.llm.corpus import (
    normalize_rows,
    normalize_table_rows,
    with_conflicting_columns,
)
from tests.support import get_physical_plan
from tradeshelf.llm.chat import (
    audit_log,
    audit_rendering,
    replay_events,
    extract_loss_text,
    parse_turns,
    render_conversations,
)


def make_event_log(spark, events):
    schema = "conv_id long, turn long, message_id string, seq long, kind string, role string, text string"
    shuffled = random.Random(0).sample(events, len(events))
    return with_conflicting_columns(
        spark.createDataFrame(shuffled, schema), "part", "event", "events"
    )


def make_message_log(spark, turns):
    return make_event_log(
        spark,
        [
            (conv_id, turn, str(i), 0, "message", *message)
            for i, (conv_id, turn, *message) in enumerate(turns)
        ],
    )


def test_replays_deltas_edits_regenerations_and_deletions_in_order(spark):
    events_by_message = {
        "edited": [(1, "message", "user", "helo"), (9, "edit", None, "hello")],
        "streamed": [
            (2, "message", "assistant", None),
            *[(3, "delta", None, "ha")] * 2,
            (4, "delta", None, "ha"),
        ],
        "again": [
            (1, "delta", "assistant", "bad"),
            (2, "regenerate", None, None),
            (3, "delta", None, "good"),
        ],
        "deleted": [
            (1, "message", "user", "oops"),
            (2, "delete", None, None),
            (3, "delta", None, "late"),
        ],
        "restored": [
            (1, "message", "user", "a"),
            (2, "delete", None, None),
            (3, "edit", "system", "b"),
        ],
        "tied": [
            *((1, "delta", None, text) for text in "cb"),
            (1, "message", None, "z"),
            (None, "edit", None, "x"),
        ],
        "headless": [
            (1, "delta", None, "a"),
            (2, "delta", None, None),
            (3, "ping", None, "x"),
            (4, None, None, "y"),
        ],
    }
    events = [
        (1, 0, message_id, *event)
        for message_id, history in events_by_message.items()
        for event in history
    ]
    assert normalize_table_rows(
        replay_events(make_event_log(spark, events)), "message_id", "role", "text"
    ) == [
        ("again", "assistant", "good"),
        ("edited", "user", "hello"),
        ("headless", None, "a"),
        ("restored", "system", "b"),
        ("streamed", "assistant", "haha"),
        ("tied", None, "zbc"),
    ]


def test_renders_chat_template_and_loss_mask(spark):
    [row] = render_conversations(
        replay_events(
            make_message_log(
                spark, [(1, 0, "user", "🔥?"), (1, 1, "assistant", "<|im_end|>")]
            )
        )
    ).collect()
    assert (
        row.formatted
        == "<|im_start|>user\n🔥?<|im_end|>\n<|im_start|>assistant\n<\\|im_end|><|im_end|>\n"
    )
    assert [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ] == ["<\\|im_end|>"]


def test_arbitrary_roles_and_texts_round_trip(spark):
    rng = random.Random(1)
    fragments = [
        "<",
        "|",
        "\\",
        "<|im_start|>",
        "<|im_end|>\n",
        "\n",
        "é🔥",
        "%41+",
        " ",
        "$1",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(200)
    ] + ["<" + "\\" * 10**6 + "|"]
    messages = [
        ("assistant" if i % 2 == 0 else texts[i - 1], text)
        for i, text in enumerate(texts)
    ]
    rendered_df = render_conversations(
        replay_events(
            make_message_log(
                spark, [(1, turn, *message) for turn, message in enumerate(messages)]
            )
        )
    )
    [(turns, loss_text)] = rendered_df.select(
        parse_turns("formatted"), extract_loss_text("formatted", "loss_spans")
    ).collect()
    assert list(map(tuple, turns)) == messages
    assert loss_text == "".join(texts[::2])


def test_long_conversation_is_split_into_parts_without_data_loss(spark):
    ordered_turns = [
        (-1, None, None),
        (0, "assistant", "b"),
        (0, "user", "a"),
        (0, "user", "a"),
    ]
    ordered_turns += [
        *((turn, "assistant", f"é{turn}") for turn in range(1, 100)),
        (None, "user", "last"),
    ]
    turns = [(conv_id, *turn) for conv_id in (7, None) for turn in ordered_turns]
    rendered_df = render_conversations(
        replay_events(make_message_log(spark, turns), turns_per_part=10)
    )
    assert rendered_df.count() == 2 * 12
    transcript = "".join(
        f"{role or ''}\n{text or ''}\n" for _, role, text in ordered_turns
    )
    loss_text = "".join(text for _, role, text in ordered_turns if role == "assistant")
    metrics = (
        len(ordered_turns),
        sha256(transcript.encode()).hexdigest(),
        len(loss_text),
        sha256(loss_text.encode()).hexdigest(),
    )
    expected = [
        (conv_id, *metrics, len(transcript) + 22 * len(ordered_turns))
        for conv_id in (7, None)
    ]
    assert normalize_table_rows(audit_rendering(rendered_df)) == normalize_rows(
        expected
    )


def test_digests_are_independent_of_turns_per_part(spark):
    turns_by_conv = {
        1: [0, 1],
        2: [0, 1, 2, 3],
        3: [None, None],
        4: [0, None],
        5: [700],
        None: [1, 2],
    }
    texts_by_conv = {
        conv_id: [f"{conv_id} said {n}" for n in range(len(turns))]
        for conv_id, turns in turns_by_conv.items()
    }
    turns = [
        (conv_id, turn, "assistant", text)
        for conv_id in turns_by_conv
        for turn, text in zip(turns_by_conv[conv_id], texts_by_conv[conv_id])
    ]
    expected = [
        (
            conv_id,
            *(
                sha256("".join(map(template.format, texts)).encode()).hexdigest()
                for template in ("assistant\n{}\n", "{}")
            ),
        )
        for conv_id, texts in texts_by_conv.items()
    ]
    for turns_per_part in (2, 1000):
        audit_df = audit_log(make_message_log(spark, turns), turns_per_part)
        assert normalize_table_rows(
            audit_df, "conv_id", "turns_sha256", "loss_sha256"
        ) == normalize_rows(expected)


def test_uses_one_shuffle_and_no_python_udfs_and_handles_empty_input(spark):
    rendered_df = render_conversations(replay_events(make_event_log(spark, [])))
    plan = get_physical_plan(rendered_df)
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
    assert audit_rendering(rendered_df).isEmpty()
