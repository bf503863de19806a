from tokenizers import Tokenizer

from starstream.llm.preferences import format_conversations, format_preferences
from starstream.llm.tokenizing import default_tokenizer_file
from starstream.session import create_small_df
from tests.llm.samples import generate_prose

TURNS_TYPE = "array<struct<role string, text string>>"
PAIR_SCHEMA = f"conv_id long, chosen {TURNS_TYPE}, rejected {TURNS_TYPE}, usable string"
TURN_SCHEMA = "conv_id long, turn long, role string, text string"

# These chat turns are synthetic test data.
ASK = ("user", "Is it far?")
AGAIN = ("user", "Sure?")
YES = ("assistant", "Yes, très far. ")
NO = ("assistant", "\nNo<|im_end|>")
CASES = [
    ([("system", "Be brief."), ASK, YES], [("system", "Be brief."), ASK, NO], 2, True),
    ([ASK, YES, AGAIN, YES], [ASK, NO, AGAIN, YES], 1, True),
    ([ASK, YES], [AGAIN, YES], 0, True),
    ([ASK, YES], [ASK, ("user", YES[1])], 1, False),
    ([ASK, YES], [ASK, YES], 2, False),
    ([ASK, YES, AGAIN, NO], [ASK, YES], 2, False),
    (
        [(None, None), ("assistant", None)],
        [None, ("assistant", generate_prose(1, 50_000))],
        1,
        True,
    ),
    (None, [ASK], 0, False),
    ([], [], 0, False),
]


def normalize_turns(turns):
    return [
        (role or "unknown", text or "")
        for role, text in (t or (None, None) for t in turns)
    ]


def render(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def encode(turns, tokenizer):
    """Encode the turns as a flat list of (token ID, loss mask) pairs."""

    def tokenize(text, mask):
        return [
            (token, mask)
            for token in tokenizer.encode(text, add_special_tokens=False).ids
        ]

    vocab_size, pairs = tokenizer.get_vocab_size(), []
    for role, text in turns:
        loss_mask = int(role == "assistant")
        pairs += [
            (vocab_size, 0),
            *tokenize(role, 0),
            *tokenize("\n", 0),
            *tokenize(text, loss_mask),
        ]
        pairs += [(vocab_size + 1, loss_mask), *tokenize("\n", 0)]
    return pairs


def test_shared_turns_form_prompt_and_loss_masks_select_assistant_tokens(spark):
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    pairs = [
        {"conv_id": n, "chosen": case[0], "rejected": case[1]}
        for n, case in enumerate(CASES)
    ]
    rows = sorted(
        format_preferences(create_small_df(spark, pairs, PAIR_SCHEMA)).collect()
    )
    for row, (chosen, rejected, n_shared, usable) in zip(rows, CASES, strict=True):
        assert (row.n_shared_turns, row.usable) == (n_shared, usable)
        for side, turns in (
            ("chosen", normalize_turns(chosen or [])),
            ("rejected", normalize_turns(rejected)),
        ):
            assert row.prompt_text == render(turns[:n_shared])
            assert row.prompt_text + row[f"{side}_text"] == render(turns)
            assert row.prompt_ids == [
                token for token, _ in encode(turns[:n_shared], tokenizer)
            ]
            token_mask_pairs = zip(row[f"{side}_ids"], row[f"{side}_mask"], strict=True)
            assert list(token_mask_pairs) == encode(turns[n_shared:], tokenizer)


def turn_table(spark, *rows):
    columns = ["conv_id", "turn", "role", "text"]
    return create_small_df(
        spark, [dict(zip(columns, row)) for row in rows], f"{TURN_SCHEMA}, side string"
    )


def test_turn_rows_are_sorted_and_deduplicated(spark):
    chosen = turn_table(
        spark, (1, 2, *NO), (1, 1, *AGAIN), (1, 1, *YES), *[(1, None, *ASK)] * 2
    )
    rejected = turn_table(spark, (2, 0, *ASK), (None, 0, *ASK))
    result = format_conversations(chosen, rejected).select(
        "chosen_text", "rejected_text"
    )
    assert sorted(result.collect()) == [
        ("", render([ASK])),
        (render([ASK, YES, AGAIN, NO]), ""),
    ]
    assert format_conversations(turn_table(spark), turn_table(spark)).collect() == []


def test_sections_reconstruct_long_conversation(spark):
    chosen = [ASK, YES] * 10
    rejected = [*chosen[:5], NO, *chosen[6:17]]
    dfs = [
        turn_table(
            spark, *((1, turn_idx, *turn) for turn_idx, turn in enumerate(turns))
        )
        for turns in (chosen, rejected)
    ]
    rows = sorted(format_conversations(*dfs, section_turns=4).collect())
    assert [row.n_shared_turns for row in rows] == [4, 1, 0, 0, 0]
    parts = {"prompt": chosen[:5], "chosen": chosen[5:], "rejected": rejected[5:]}
    for part, turns in parts.items():
        assert "".join(row[f"{part}_text"] for row in rows) == render(turns)
