"""Test byte-pair encoding against tiktoken and a naive merge loop."""

from itertools import pairwise

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from callweave.llm import batches, bpe, queries
from tests.compare import assert_rows_equal, collect_tuples
from tests.llm import corpus


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_default_vocabulary()


def build_reference_encoder(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def expected(vocabulary):
    return build_reference_encoder(vocabulary)


def _bpe_merge_naive(piece, ranks):
    parts = [piece] if piece in ranks else [bytes([byte]) for byte in piece]
    while pairs := [
        (ranks[a + b], index)
        for index, (a, b) in enumerate(pairwise(parts))
        if a + b in ranks
    ]:
        index = min(pairs)[1]
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return [ranks[part] for part in parts]


@settings(database=None, deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.lists(st.text("ab", min_size=1, max_size=70)),
)
def test_merges_leftmost_lowest_rank_pair_first(tokens, pieces):
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        token.encode(): 256 + n for n, token in enumerate(tokens)
    }
    pieces += [(piece * 300)[:300] for piece in pieces[:1]]
    encoded = bpe.encode_pieces(
        bpe.Vocabulary.from_ranks(ranks), pa.array(pieces, pa.binary())
    )
    assert encoded.to_pylist() == [
        _bpe_merge_naive(piece.encode(), ranks) for piece in pieces
    ]


def test_pretokenization_matches_tiktoken_across_character_classes(
    vocabulary, expected
):
    characters = [
        chr(code)
        for code in (
            *range(0x800),
            *range(0x2000, 0x2190),
            0x3000,
            0x4E2D,
            0xFEFF,
            0x1F600,
        )
    ]
    texts = [f"a{c}1{c}{c} {c}'s{c}  {c}\n" for c in characters]
    assert bpe.encode_texts(vocabulary, pa.array(texts)).to_pylist() == list(
        map(expected, texts)
    )


def test_code_point_classification_matches_tiktoken():
    # A byte merges with a preceding letter or following digit only if both are in the same pre-tokenized piece.
    byte_tokens = [bytes([byte]) for byte in range(256)]
    tokens = dict.fromkeys(
        [
            *byte_tokens,
            *(b"a" + byte for byte in byte_tokens),
            *(byte + b"1" for byte in byte_tokens),
        ]
    )
    probe_vocab = bpe.Vocabulary.from_ranks(
        {token: rank for rank, token in enumerate(tokens)}
    )
    for start in range(0, 0x110000, 0x10000):
        text = "".join(
            f"a{chr(code)}1\n"
            for code in range(start, start + 0x10000)
            if not 0xD800 <= code < 0xE000
        )
        assert bpe.encode_texts(probe_vocab, pa.array([text])).to_pylist() == [
            build_reference_encoder(probe_vocab)(text)
        ]


def test_tokenize_matches_tiktoken_and_round_trips(spark, vocabulary, expected):
    texts = [
        *corpus.EDGE_CASE_TEXTS * 2,
        "I'll pay  $12.50\n\n <|endoftext|>",
        "ab" * 20_000,
        corpus.TextGenerator(7).prose(5000),
    ]
    tokenized_df = bpe.tokenize(
        corpus.with_conflicting_columns(corpus.documents(spark, texts), "token_ids"),
        vocabulary,
    )
    actual = collect_tuples(
        tokenized_df.select("doc_id", "token_ids", bpe.decode("token_ids", vocabulary))
    )
    assert sorted(actual) == [
        (doc_id, expected(text or ""), (text or "").encode())
        for doc_id, text in enumerate(texts)
    ]
    assert corpus.preserves_conflicting_columns(tokenized_df)
    assert bpe.tokenize(corpus.documents(spark, []), vocabulary).isEmpty()


def test_unknown_ids_decode_to_null(spark, vocabulary):
    df = corpus.create_df(
        spark,
        list(enumerate([[64], None, [64, -1], [10**6], [None]])),
        "n int, ids array<int>",
    )
    assert_rows_equal(
        df.select("n", bpe.decode("ids", vocabulary)),
        enumerate([b"a", b"", None, None, None]),
    )


def test_iter_slices_preserves_values_and_order():
    texts = pa.array(["x" * size for size in (1, 500, 0, 30, 30, 30, 2)])
    slices = list(batches.iter_slices(texts, 80))
    assert pa.concat_arrays(slices) == texts
    assert all(chunk.nbytes <= 80 or len(chunk) == 1 for chunk in slices)
