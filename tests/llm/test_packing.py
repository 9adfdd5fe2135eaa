import os
import zlib
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, generate_text
from wattshed.llm.packing import (
    balance_windows,
    pack_windows,
    pack_documents,
    rebalance_overflows,
)
from wattshed.llm.reports import packed_pieces
from wattshed.llm.tokenizing import pack_ids, build_text_encoder

TEXT_FRAGMENTS = [
    "Word",
    "ÄÖßÿ",
    "àí",
    "'s",
    "'",
    ".",
    ",!",
    "$$",
    " ",
    "\n",
    "\x1c",
    "7",
    "\u0301",
    "ΟΣ",
    "<|endoftext|>",
]
TEXT_FRAGMENTS += ["<|ENDOFTEXT|>", "J\u030c"]


def reference_differencing_loads(sizes, num_windows):
    partials = [[size] + [0] * (num_windows - 1) for size in sizes]
    while len(partials) > 1:
        partials.sort(key=lambda loads: max(loads) - min(loads))
        partials.append(
            [
                a + b
                for a, b in zip(
                    sorted(partials.pop()), sorted(partials.pop(), reverse=True)
                )
            ]
        )
    return sorted(filter(None, partials[0]))


@pytest.mark.parametrize("count", [2, 3, 7, 60])
def test_balance_windows_matches_reference_differencing(count):
    sizes = np.random.default_rng(count).integers(1, 10**12, 50).tolist()
    assert sorted(
        load for load, _ in balance_windows(sizes, count)
    ) == reference_differencing_loads(sizes, count)


def test_window_count_increases_when_differencing_overflows():
    assert sorted(load for load, _ in pack_windows([8, 7, 6, 5, 4], 16)) == [14, 16]
    assert sorted(load for load, _ in pack_windows([8, 7, 6, 5, 4], 15)) == [8, 11, 11]


def test_rebalance_swaps_items_between_overflowing_and_underfilled_windows():
    sizes = [6, 5, 9, 4, 3, 2]
    windows = [(11, [0, 1]), (9, [2]), (9, [3, 4, 5])]
    assert sorted(load for load, _ in rebalance_overflows(windows, sizes, 10)) == [
        9,
        10,
        10,
    ]


def test_padding_is_below_half_a_percent_for_long_tailed_sizes():
    sizes = (
        np.random.default_rng(0).lognormal(6.3, 0.9, 3000).astype(int) % 4096 + 1
    ).tolist()
    assert sum(sizes) / (4096 * len(pack_windows(sizes, 4096))) > 0.995


@given(st.lists(st.integers(1, 20)))
def test_packs_each_item_exactly_once_within_capacity(sizes):
    windows = pack_windows(sizes, 20)
    assert sorted(item for _, items in windows for item in items) == list(
        range(len(sizes))
    )
    assert all(
        load == sum(sizes[item] for item in items) <= 20 for load, items in windows
    )


@pytest.mark.parametrize("file_name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_ids_match_full_text_tokenization(file_name, monkeypatch):
    monkeypatch.setattr("wattshed.llm.tokenizing.MAX_CACHED_WORDS", 100)
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], file_name).read_text(
        encoding="utf-8"
    )
    encode = build_text_encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    text_strategy = st.lists(
        st.sampled_from(TEXT_FRAGMENTS)
        | st.characters(max_codepoint=0x17F)
        | st.text(max_size=2)
    ).map("".join)

    @settings(deadline=None, max_examples=300)
    @given(st.lists(text_strategy, max_size=4))
    def assert_ids_match(batch):
        expected = [
            pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)
            for text in batch
        ]
        assert encode(pa.array(batch, pa.string())) == expected

    assert_ids_match()


def test_chunks_reconstruct_documents_and_are_packed_contiguously(
    spark, tokenizer_json
):
    rows = [(n, generate_text(n, 3 * n)) for n in range(60)] + EDGE_CASE_ROWS
    tokenizer = Tokenizer.from_str(tokenizer_json)
    chunks = pack_documents(
        documents(spark, rows), tokenizer_json, 128, end_id=2, pool_tokens=3000
    ).collect()
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected += [
            (doc_id, start, len(ids), pack_ids(ids[start : start + 128]))
            for start in range(0, len(ids), 128)
        ]
    assert sort_rows(
        (row.doc_id, row.start, row.doc_tokens, bytes(row.ids)) for row in chunks
    ) == sort_rows(expected)
    for _, sequence in groupby(
        sorted(chunks, key=lambda row: (row.sequence_id, row.offset)),
        lambda row: row[4],
    ):
        next_offset = 0
        for chunk in sequence:
            assert (chunk.offset, 4 * chunk.length) == (next_offset, len(chunk.ids))
            next_offset += chunk.length
        assert next_offset <= 128


def test_packs_sample_corpus_with_little_padding(
    spark, medium_dir, sample_documents, tokenizer_json
):
    chunks = (
        packed_pieces(spark, medium_dir).toPandas().merge(sample_documents, on="doc_id")
    )
    assert chunks.doc_id.nunique() == len(sample_documents)
    assert chunks.length.sum() / (4096 * chunks.sequence_id.nunique()) > 0.99
    chunk = chunks.loc[chunks.start.idxmax()]
    ids = [
        *Tokenizer.from_str(tokenizer_json)
        .encode(chunk.text, add_special_tokens=False)
        .ids,
        2,
    ]
    assert chunk.ids_crc32 == zlib.crc32(np.array(ids[chunk.start :], "<u4"))


def test_empty_input_returns_no_chunks(no_documents, tokenizer_json):
    assert pack_documents(no_documents, tokenizer_json, 128, end_id=2).collect() == []
