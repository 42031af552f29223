"""Tests for BPE parity with the tokenizers library and for token file round trips."""

from __future__ import annotations

import hashlib
import json
import os
import random
import string
import zlib
from itertools import accumulate
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    ODD_TEXTS,
    create_docs,
    collect_sorted_by_id,
    create_docs_from_rows,
)
from tests.support import get_physical_plan, collect_tuples
from tillbook.llm import addressable_codes, bpe, queries
from tillbook.llm.addressable_codes import AddressableCode
from tillbook.llm.bpe import BytePairCodec, decode_documents, encode_documents
from tillbook.llm.pretokens import read_tokenizer
from tillbook.llm.text import pack_texts
from tillbook.llm.token_files import TokenFiles
from tillbook.session import using_settings

FRAGMENTS = [
    *"'''  \n\tstdmaa1.é٣\x1c\x85\N{EM SPACE}\N{BASKET}",
    "ll",
    "re",
    "ve",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join) | st.text(
    max_size=30
)


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path())


@pytest.fixture(scope="module")
def codec() -> BytePairCodec:
    return BytePairCodec.load(tokenizer_path())


def reference_token_ids(
    tokenizer: Tokenizer, texts: list[str | None]
) -> list[list[int]]:
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@settings(deadline=None, max_examples=500)
@given(texts=st.lists(TEXTS, max_size=5))
def test_encoding_matches_reference(codec, library, texts):
    ids = codec.encode(pack_texts(texts))
    assert ids.to_pylist() == reference_token_ids(library, texts)
    assert codec.decode(ids).to_pylist() == texts


def test_encoding_very_long_words_matches_reference(codec, library):
    letters = "".join(random.Random(8).choices(string.ascii_letters, k=200_000))
    texts = [letters, letters.lower(), "ab" * 100_000, " " * 9_999, "7" * 9_999]
    assert codec.encode(pack_texts(texts)).to_pylist() == reference_token_ids(
        library, texts
    )


def test_encoding_repeated_runs_in_long_words_matches_reference(codec, library):
    rng = random.Random(5)
    run_lengths = [1, 1, 1, 2, 3, 127, 400, 901]
    texts = [
        "".join(rng.choice(fragments) * rng.choice(run_lengths) for _ in range(200))
        for fragments in ("-=*_.#/", "aeloszt", "019", ["ÃÂ", "Ã", "the", "ha", "e"])
    ]
    assert codec.encode(pack_texts(texts)).to_pylist() == reference_token_ids(
        library, texts
    )


def test_text_without_spaces_avoids_one_iteration_per_merge_rank(codec, library):
    words = sorted(
        word for word in library.get_vocab() if word.isascii() and word.isalpha()
    )
    text = "".join(random.Random(6).choices(words, k=10_000))
    with patch.object(bpe, "find_sorted", wraps=bpe.find_sorted) as find_sorted_spy:
        assert codec.encode(pack_texts([text])).to_pylist() == reference_token_ids(
            library, [text]
        )
    assert find_sorted_spy.call_count < 1_000


def test_rejects_out_of_order_merges(tmp_path):
    spec = read_tokenizer(tokenizer_path())
    spec["model"]["merges"].reverse()
    (tmp_path / "reversed.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="made before"):
        BytePairCodec.load(str(tmp_path / "reversed.json"))


@settings(deadline=None)
@given(ids=st.lists(st.integers(94, 260) | st.integers(50_250, 50_260), max_size=12))
def test_decoding_invalid_utf8_and_unknown_ids_matches_reference(codec, library, ids):
    (actual,) = codec.decode(pa.array([ids], pa.list_(pa.int64()))).to_pylist()
    assert actual == library.decode(ids, skip_special_tokens=False)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec.load(tokenizer_path("word_bpe_49k.json"))


def test_documents_round_trip_without_shuffle(spark, codec):
    encoded_df = encode_documents(create_docs(spark, ODD_TEXTS), codec)
    null_tokens_df = spark.sql(f"SELECT {len(ODD_TEXTS)}, NULL, NULL")
    decoded_df = decode_documents(encoded_df.union(null_tokens_df), codec)
    assert [row["text"] for row in collect_sorted_by_id(decoded_df)] == [
        text or "" for text in [*ODD_TEXTS, None]
    ]
    assert "Exchange" not in get_physical_plan(decoded_df)


def test_round_trip_query_matches_reference_digests(
    spark, library, mixed_dir, mixed_texts
):
    def sha256_hex(data: bytes) -> str:
        return hashlib.sha256(data).hexdigest()

    assert sorted(collect_tuples(queries.bpe_round_trip(spark, mixed_dir))) == [
        (
            n,
            len(ids),
            sha256_hex(pack_token_ids(ids)),
            sha256_hex(library.decode(ids, False).encode()),
        )
        for n, ids in enumerate(reference_token_ids(library, mixed_texts))
    ]


@settings(deadline=None)
@given(st.integers(0, 3_000), st.integers(0, 32), st.integers(0, 99))
def test_addressable_code_supports_random_access(count, bits, seed):
    rng = np.random.default_rng(seed)
    values = (
        rng.integers(0, 1 << bits, count) >> rng.integers(0, bits + 1, count)
    ).astype(np.uint32)
    code = AddressableCode(addressable_codes.encode(values))
    positions = rng.permutation(count)
    assert code.decode().tolist() == values.tolist()
    assert code.at(positions).tolist() == values[positions].tolist()
    with pytest.raises(IndexError):
        code.at(np.array([count]))


def test_addressable_code_uses_multiple_levels_and_under_16_bits_per_token(
    library, mixed_texts
):
    tokens = np.array(
        [token for ids in reference_token_ids(library, mixed_texts) for token in ids],
        np.uint32,
    )
    packed_words = addressable_codes.encode(tokens)
    assert len(AddressableCode(packed_words).levels) > 1 and 64 * len(
        packed_words
    ) < 15 * len(tokens)


def test_token_files_contain_reference_ids_in_order(
    spark, library, mixed_dir, mixed_texts
):
    ids_with_eos = [[*ids, 0] for ids in reference_token_ids(library, mixed_texts)]
    offsets = accumulate(map(len, ids_with_eos), initial=0)
    with using_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = sorted(collect_tuples(queries.token_file_contents(spark, mixed_dir)))
    assert actual == [
        (n, offset, len(ids), zlib.crc32(pack_token_ids(ids)))
        for n, (ids, offset) in enumerate(zip(ids_with_eos, offsets))
    ]


def test_position_lookup_spans_segments_and_ignores_orphan_files(
    spark, library, mixed_texts, tmp_path
):
    rows = [(None, "no id"), *((n // 2, mixed_texts[n // 2]) for n in range(40))]
    files = TokenFiles(spark, str(tmp_path / "my tokens"))
    files.write(
        create_docs_from_rows(spark, rows[::-1]), end_id=50_256, segment_tokens=2_000
    )
    (tmp_path / "my tokens" / "part-00000-lost-attempt.dac").write_bytes(
        b"half written"
    )
    assert files.index().count() > 5

    ids = reference_token_ids(library, [text for _, text in rows])
    stream = [
        (token, doc_id)
        for (doc_id, _), tokens in zip(rows, ids)
        for token in [*tokens, 50_256]
    ]
    actual_df = files.tokens_at(spark.range(-7, len(stream) + 20, 7).toDF("position"))
    assert sorted(collect_tuples(actual_df)) == [
        (n, *stream[n]) for n in range(0, len(stream), 7)
    ]
    with pytest.raises(FileExistsError):
        files.write(create_docs(spark, ["again"]))
