"""Tests for the prefix table against a reference BPE merge, and for the tokenizer against SentencePiece."""

from __future__ import annotations

import os
import random
from itertools import pairwise

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from mostrador.llm.prefix_table import PrefixTable
from mostrador.llm.queries import token_digests
from mostrador.llm.tokenization import (
    DEFAULT_MODEL,
    Tokenizer,
    decode,
    encode,
    load_vocabulary,
    round_trip,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    column,
    documents,
    sha256,
    read_texts,
    with_edge_cases,
)
from tests.support import get_physical_plan, table


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


def reference_bpe_merge(text, scores):
    pieces = list(text)
    while candidates := [
        (-scores[a + b], pos)
        for pos, (a, b) in enumerate(pairwise(pieces))
        if a + b in scores
    ]:
        _, pos = min(candidates)
        pieces[pos : pos + 2] = [pieces[pos] + pieces[pos + 1]]
    return pieces


def test_prefix_table_matches_reference_bpe_with_ties_and_unreachable_pieces():
    rng = random.Random(0)
    for _ in range(200):
        pieces = [
            "a",
            "b",
            *("".join(rng.choices("ab", k=rng.randint(2, 5))) for _ in range(14)),
        ]
        scores = {piece: rng.randint(0, 3) for piece in pieces}
        prefix_table = PrefixTable(scores)
        for text in (
            "".join(rng.choices("aaaabbbb?", k=rng.randint(0, 30))) for _ in range(30)
        ):
            assert prefix_table.split(text) == reference_bpe_merge(text, scores)


def test_encode_matches_sentencepiece_on_random_pieces(library, vocabulary):
    rng = random.Random(1)
    pieces = [*vocabulary.ids, *["\n", "▁", "\U00010000", "<s>", "<0x41>", " "] * 500]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 20))) for _ in range(3000)]
    texts += [
        f"{prefix}{' ' * n_spaces}{suffix}"
        for n_spaces in range(70)
        for prefix in ("", "a")
        for suffix in ("", "the", "\r")
    ]

    assert Tokenizer(vocabulary).encode(pa.array(texts)).to_pylist() == library.encode(
        texts, add_eos=True
    )


def test_decode_matches_sentencepiece_on_random_ids(library, vocabulary):
    rng = random.Random(2)
    edge_case_ids = [
        0,
        1,
        2,
        *(vocabulary.ids[piece] for piece in (" ", "  ", " a", "b")),
    ]
    edge_case_ids += [
        vocabulary.byte_ids[byte] for byte in " A▁😀".encode() + b"\xed\xa0\xc0\xff"
    ]
    sequences = [rng.choices(edge_case_ids, k=rng.randint(0, 6)) for _ in range(5000)]

    decoded = Tokenizer(vocabulary).decode(pa.array(sequences, pa.list_(pa.int32())))

    assert decoded.to_pylist() == [
        library.decode(ids) if ids else "" for ids in sequences
    ]


def test_edge_case_rows_round_trip_without_shuffle(spark, library, vocabulary):
    docs_df = with_edge_cases(documents(spark, [" first", *EDGE_CASE_TEXTS]))

    for result_df in (
        round_trip(docs_df, vocabulary),
        decode(encode(docs_df, vocabulary), vocabulary),
    ):
        rows = collect_sorted_by_id(result_df)
        assert len(rows) == len(
            EDGE_CASE_TEXTS
        ) + 3 and "Exchange" not in get_physical_plan(result_df)
        for row in rows:
            assert row["ids"] == library.encode(row["text"] or "", add_eos=True)
            assert row["decoded_text"] == (row["text"] or "").replace("▁", " ")


def test_null_ids_decode_to_empty_string(spark, vocabulary):
    ids_df = table(
        spark,
        "doc_id long, ids array<int>",
        [(0, None), (1, []), (2, [None, vocabulary.ids[" a"]])],
    )

    assert column(decode(ids_df, vocabulary), "decoded_text") == ["", "", "a"]


def test_token_digests_query_matches_sentencepiece(spark, library, larger_dir):
    encoded = library.encode(read_texts(larger_dir), add_eos=True)

    assert [
        tuple(row.values())
        for row in collect_sorted_by_id(token_digests(spark, larger_dir))
    ] == [
        (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(library.decode(ids)))
        for doc_id, ids in enumerate(encoded)
    ]
