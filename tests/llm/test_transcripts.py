from itertools import product

import numpy as np
import pytest

from fundtrail.llm.transcripts import fit_transcript_model, format_chats, viterbi
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_untouched,
    make_docs_df,
    random_text,
    with_clashing_columns,
)

EXAMPLES_SCHEMA = "text string, turns array<struct<role: string, first_line: int>>"
# All chat turns and speaker names are synthetic test data.
STYLES = [
    ("User: ", "Assistant: ", "\n"),
    ("[Kim] ", "[Lee] ", "\n"),
    ("- ", "- ", "\n"),
    ("", "", "\n\n"),
]
FENCED_CODE_BLOCK = "\n```\nUser: quoted\n```"


def make_conversation(
    seed: int, style: tuple[str, str, str]
) -> tuple[str, list[tuple], list[tuple]]:
    """Return a transcript, its (role, first_line) labels and its expected (role, text) turns."""
    text, turn_starts, turns = "", [], []
    for turn_index in range(2 + seed % 5):
        role = ("user", "assistant")[turn_index % 2]
        body = (
            random_text(seed, 8)
            if role == "user"
            else f"{random_text(seed, 40)}\n{random_text(turn_index, 30)}{FENCED_CODE_BLOCK * (seed % 3 == 0)}"
        )
        turn_starts.append((role, text.count("\n")))
        turns.append((role, body))
        text += f"{style[turn_index % 2]}{body}{style[2]}"
    return text, turn_starts, turns


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        make_conversation(seed, style)[:2] for seed in range(60) for style in STYLES
    ]
    edge_cases = [
        (None, None),
        ("a", []),
        ("a\nb", [None, (None, 0), ("tool", 1), ("user", None), ("user", 9)]),
    ]
    return fit_transcript_model(
        spark.createDataFrame(examples + edge_cases, EXAMPLES_SCHEMA)
    )


def get_chat_turns(spark, model, texts: list[str | None]) -> list[list[tuple]]:
    return [
        list(map(tuple, row.turns))
        for row in format_chats(make_docs_df(spark, enumerate(texts)), model).collect()
    ]


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 3, 3, 4, 10, 12])
    transitions = rng.normal(size=(4, 3))
    scores = rng.normal(size=(12, 3))
    expected = []
    for start, end in zip(offsets, offsets[1:]):
        path_scores = {
            path: sum(
                transitions[a, b] + scores[start + i, b]
                for i, (a, b) in enumerate(zip((3, *path), path))
            )
            for path in product(range(3), repeat=end - start)
        }
        expected += max(path_scores, key=path_scores.get)
    assert viterbi(transitions, scores, offsets).tolist() == expected


def test_parses_unseen_transcripts_with_new_speakers_and_missing_or_quoted_markers(
    spark, model
):
    styles = [
        *STYLES,
        ("**Zoë:** ", "**Speaker 2:** ", "\r\n"),
        ("### Human: ", "### AI: ", "\n"),
    ]
    texts, _, expected = zip(
        *(
            make_conversation(seed, style)
            for seed in range(100, 115)
            for style in styles
        )
    )
    assert get_chat_turns(spark, model, texts) == list(expected)


def test_preserves_text_of_edge_case_rows(spark, model):
    parsed = get_chat_turns(
        spark, model, [*EDGE_CASE_TEXTS, "User: hello\nAssistant: hi\n" * 5000]
    )
    assert [[text for _, text in turns] for turns in parsed[:-1]] == [[]] * 3 + [
        [t.strip()] for t in EDGE_CASE_TEXTS[3:]
    ]
    assert parsed[-1] == [("user", "hello"), ("assistant", "hi")] * 5000
    assert (
        get_chat_turns(spark, model, [None]) == [[]]
        and get_chat_turns(spark, model, []) == []
    )


def test_renders_chat_with_empty_training_set_and_clashing_columns(spark):
    text = "\nSystem: Be brief.\n<|user|>\nSay <|im_end|>\n\nplease\nA: No."
    docs_df = with_clashing_columns(
        make_docs_df(spark, [(None, text), (None, text)]), "turns", "chat"
    )
    rows = format_chats(
        docs_df, fit_transcript_model(spark.createDataFrame([], EXAMPLES_SCHEMA))
    ).collect()
    turns = "system\nBe brief.", "user\nSay < |im_end|>\n\nplease", "assistant\nNo."
    assert [row.chat for row in rows] == [
        "".join(f"<|im_start|>{turn}<|im_end|>\n" for turn in turns)
    ] * 2
    assert_columns_untouched(rows)
