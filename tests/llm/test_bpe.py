import base64
import random
from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import rows
from tests.llm.corpora import corpus, sort_rows, make_edge_case_documents, write_corpus
from tillhouse.llm import bpe
from tillhouse.llm.corpus import resolve_tokenizer_path
from tillhouse.llm.queries import token_round_trip
from tillhouse.session import create_literal_dataframe


def load_tiktoken_encoding(name: str) -> tiktoken.Encoding:
    entries = map(bytes.split, resolve_tokenizer_path(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        name, pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def encoders(request) -> tuple[bpe.Vocabulary, tiktoken.Encoding]:
    return bpe.Vocabulary.read(
        resolve_tokenizer_path(request.param)
    ), load_tiktoken_encoding(request.param)


def assert_encodings_match(encoders, texts: list[str]) -> None:
    vocabulary, reference = encoders
    ids = vocabulary.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(reference.encode_ordinary, texts))
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_round_trip_digests_match_tiktoken(spark, sample_documents, tmp_path):
    documents = [*sample_documents, *make_edge_case_documents()]
    reference = load_tiktoken_encoding("byte_bpe_50k.tiktoken")

    def compute_digests(text: str) -> tuple:
        ids = reference.encode_ordinary(text)
        return (
            len(ids),
            sha256(" ".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    expected = sort_rows(
        (doc_id, *compute_digests(text or "")) for doc_id, text in documents
    )
    assert rows(token_round_trip(spark, write_corpus(tmp_path, documents))) == expected


@settings(deadline=None, max_examples=60)
@given(
    texts=st.lists(
        st.text(
            st.characters(max_codepoint=0x7FF) | st.sampled_from(" \n's漢😀\u3000")
        ),
        min_size=1,
    )
)
def test_encoding_matches_tiktoken_for_arbitrary_text(encoders, texts):
    assert_encodings_match(encoders, texts)


def test_rank_ties_merge_leftmost_first_in_short_and_long_pretokens(encoders):
    rng = random.Random(1)
    assert_encodings_match(
        encoders, ["".join(rng.choices("aab", k=1 + n % 70)) for n in range(3_000)]
    )
    assert_encodings_match(
        encoders, ["a" * 20_001, "=" * 5_000, "".join(rng.choices("etaoin", k=20_000))]
    )


def test_decode_round_trips_and_returns_null_for_invalid_ids(spark):
    vocabulary = bpe.Vocabulary.read(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))
    decoded_col = bpe.decode("ids", vocabulary).cast("string")
    encoded_df = bpe.encode(corpus(spark, make_edge_case_documents()), vocabulary)
    assert rows(encoded_df.select("doc_id", decoded_col)) == sort_rows(
        (doc_id, text or "") for doc_id, text in make_edge_case_documents()
    )
    ids_df = create_literal_dataframe(
        spark, zip([None, [1, None], [-1], [60_000], [64]]), "ids array<int>"
    ).coalesce(1)
    assert rows(ids_df.select(decoded_col)) == [(None,)] * 4 + [("a",)]
    assert rows(bpe.encode(corpus(spark, []), vocabulary)) == []
