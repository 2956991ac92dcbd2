"""Test that sequence packing is lossless, needs little padding and balances training steps."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallymart.llm.packing import pack_sequences, plan_steps, plan_windows
from tallymart.llm.queries import TOKENIZER_FILE
from tallymart.llm.tokens import Encoder
from tests.llm.support import documents, generate_text, with_conflicting_columns


def get_tokenizer_path(name=TOKENIZER_FILE):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_json = Path(get_tokenizer_path(request.param)).read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json, end_id=1)
    assert encoder.by_words == (request.param == TOKENIZER_FILE)
    return encoder, Tokenizer.from_str(tokenizer_json)


EDGE_CASE_FRAGMENTS = [
    *"abST.,' \n1éΣİ\u0301\u00a0\x1c\x85中😀",
    "'re",
    "<|endoftext|>",
]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    lengths, ids = encoder.encode(pa.array(texts))
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
    ]
    assert [
        part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])
    ] == expected


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 100), min_size=1))
def test_windows_cover_each_token_once_and_only_last_needs_padding(lengths):
    windows = list(plan_windows(lengths, (8, 16, 32)))
    pieces = [piece for _, window in windows for piece in window]
    tokens = sorted((p.document, p.start + n) for p in pieces for n in range(p.length))
    assert tokens == [
        (document, n) for document, size in enumerate(lengths) for n in range(size)
    ]
    padding = [tier - sum(piece.length for piece in window) for tier, window in windows]
    assert not any(padding[:-1]) and padding[-1] >= 0
    assert len(pieces) < len(lengths) + len(windows)


def test_assigns_tiers_by_length_and_fills_long_windows_with_short_documents():
    windows = plan_windows([20, 7, 5, 16, 6, 2], (8, 16, 32))
    layout = [(tier, [piece.length for piece in window]) for tier, window in windows]
    assert layout == [(32, [20, 7, 5]), (16, [16]), (8, [6, 2])]


ROWS = [(n, generate_text(n, n % 90)) for n in range(600)] + [
    (600, generate_text(0, 400_000)),
    (601, None),
]
ROWS += [(None, "no id"), (602, None), (602, None)]


@pytest.fixture(scope="module")
def sequences(spark):
    docs_df = with_conflicting_columns(documents(spark, ROWS))
    return pack_sequences(
        docs_df, get_tokenizer_path(), 1, (64, 128, 256), pool_tokens=10_000
    )


def test_documents_can_be_reconstructed_from_sequences(sequences):
    actual, rows = Counter(), sequences.collect()
    for row in rows:
        ids = np.frombuffer(row.token_ids, "<u4").tolist()
        end_offsets = np.cumsum([piece.length for piece in row.pieces])
        assert [*(piece.offset for piece in row.pieces), len(ids)] == [0, *end_offsets]
        assert len(ids) <= row.tier
        for p in row.pieces:
            piece_tokens = enumerate(ids[p.offset : p.offset + p.length], p.start)
            actual.update((p.doc_id, p.doc_tokens, *token) for token in piece_tokens)
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = Counter()
    for doc_id, text in ROWS:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update((doc_id, len(ids), *token) for token in enumerate(ids))
    assert actual == expected
    assert len({row.sequence_id for row in rows}) == len(rows)
    assert sum(row.tier for row in rows) < 1.001 * expected.total()


def test_steps_balance_tokens_and_attention_cost_across_devices(sequences):
    steps = defaultdict(lambda: defaultdict(list))
    for row in plan_steps(sequences, devices=4, device_tokens=1024).collect():
        steps[row.tier, row.step][row.device].append(row.attention_cost)
    full_steps = {
        key: devices for key, devices in steps.items() if (key[0], key[1] + 1) in steps
    }
    assert len(full_steps) > 10
    for (tier, _), devices in full_steps.items():
        assert [len(devices[device]) * tier for device in range(4)] == [1024] * 4
        costs = list(map(sum, devices.values()))
        assert max(costs) < 1.1 * min(costs)


def test_empty_table(spark):
    assert (
        plan_steps(
            pack_sequences(documents(spark, []), get_tokenizer_path(), 1)
        ).count()
        == 0
    )
