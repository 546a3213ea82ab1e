import os
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salesmart.llm.kernels.encoder import Encoder, shared_encoder
from salesmart.llm.kernels.words import WHITE_SPACE, Words, build_translation_table
from salesmart.llm.queries import default_tokenizer
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, token_ids

TEXTS = st.lists(
    st.text(st.sampled_from(" \n\tab'sA.é\x00") | st.characters(codec="utf-8"))
)


def encode_texts(
    encoder: Encoder, texts: list, end_id: int | None = None
) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), end_id)
    return [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]


@settings(deadline=None, database=None)
@given(TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = Words.split(
        pa.array(texts, pa.string()), build_translation_table(WHITE_SPACE)
    )
    expected = [re.findall(r"[^ \t-\r]+", text) for text in texts]
    flat = [word for text in expected for word in text]
    assert words.strings(np.arange(len(words.starts))) == flat
    assert np.diff(words.offsets).tolist() == list(map(len, expected))
    assert (
        len(set(zip(flat, words.hashes())))
        == len(set(flat))
        == len(set(words.hashes()))
    )


def test_long_word_hash_depends_on_every_byte_and_position():
    variants = ["a" * pos + "b" + "a" * (40 - pos) for pos in range(41)]
    assert (
        len(set(Words.split(pa.array(variants), build_translation_table(" ")).hashes()))
        == 41
    )


@settings(deadline=None, database=None, max_examples=300)
@given(TEXTS)
def test_cached_encoder_matches_reference_tokenizer(texts):
    assert encode_texts(shared_encoder(default_tokenizer()), texts) == list(
        map(token_ids, texts)
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_are_correct_on_cache_overflow_or_bypass(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    encoder = Encoder(path, cache_slots=16, cached_ids=400)
    for texts in [
        EDGE_CASE_TEXTS,
        *[[generate_text(50, seed)] for seed in range(8)],
        [],
        EDGE_CASE_TEXTS,
    ]:
        assert encode_texts(encoder, texts, 7) == [
            [*token_ids(text, path), 7] for text in texts
        ]
