import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pitchtrace.llm import tokenizing
from tests.llm.brute_force import get_tokenizer_path

# Fragments that the pre-tokenizer special-cases, combined in arbitrary order.
PIECES = [
    *" \n\t\r\x1c\x85\xa0 　​",
    *"'.!1é©ß字🙂\0",
    "s",
    "ll",
    "the",
    "<|endoftext|>",
    "<|end",
]
TEXTS = st.lists(st.sampled_from(PIECES)).map("".join) | st.text() | st.none()


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = get_tokenizer_path(request.param).read_text("utf-8")
    return tokenizing.Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, database=None, derandomize=True, max_examples=500)
@given(texts=st.lists(TEXTS, min_size=1))
def test_piecewise_encoding_matches_whole_text_encoding(encoders, texts):
    encoder, reference = encoders
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected
