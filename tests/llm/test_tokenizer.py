import json

import pytest

from tests.llm.corpus import (
    BYTE_FILE,
    EDGE_CASE_TEXTS,
    WORD_FILE,
    make_edge_case_texts,
    binary,
    encode_with_reference,
    needs_tokenizers,
)
from wardbook.llm.tokenizer import (
    Encoder,
    load_tokenizer,
    read_definition,
    detect_split_mode,
)

pytestmark = needs_tokenizers


def encode_to_lists(encoder, texts):
    ids, offsets = encoder.encode(binary(texts))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@pytest.mark.parametrize("path", [BYTE_FILE, WORD_FILE])
def test_fragment_encoding_matches_full_text_encoding(path, monkeypatch):
    monkeypatch.setattr("wardbook.llm.tokenizer.MAX_REMEMBERED", 500)
    encoder = Encoder(read_definition(path))
    for seed in range(3):
        texts = make_edge_case_texts(2000, seed) + EDGE_CASE_TEXTS
        assert encode_to_lists(encoder, texts) == encode_with_reference(path, texts)
    assert encode_to_lists(encoder, ["", ""]) == [[], []]


def test_unknown_split_mode_falls_back_to_full_text_encoding():
    config = json.loads(read_definition(BYTE_FILE))
    config["pre_tokenizer"]["add_prefix_space"] = True
    assert detect_split_mode(config) is None
    definition = json.dumps(config)
    texts = make_edge_case_texts(50)
    tokenizer = load_tokenizer(definition)
    assert encode_to_lists(Encoder(definition), texts) == [
        tokenizer.encode(text).ids for text in texts
    ]
