"""Small test corpora. All text is synthetic."""

import base64
import os
import random

import pyarrow as pa
import pytest

from wardbook.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from wardbook.llm.tokenizer import load_tokenizer, read_definition

TOKENIZER_DIR = os.environ.get("TOKENIZER_DIR")
BYTE_FILE, WORD_FILE = (
    f"{TOKENIZER_DIR}/{name}" for name in (BYTE_TOKENIZER, WORD_TOKENIZER)
)
needs_tokenizers = pytest.mark.skipif(
    not TOKENIZER_DIR, reason="TOKENIZER_DIR is not set"
)

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo an er in on st th".split()

# Fragments that tokenizers and splitters tend to handle inconsistently.
EDGE_CASE_FRAGMENTS = [
    *["'", "s", "t", "re", "r", "v", "e", "l", "ll", "d", "a", "B", "the", "1", "23"],
    *[" ", " ", "  ", "\n", "\t", "\r", "\v", "\x85", "\xa0", "\u2003", "\u3000"],
    *["!", ",", ".", "-", "#", "\x00", "\x01", "\x1c"],
    *["é", "e\u0301", "\u0301", "Σ", "İ", "中", "😀"],
    *["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|", "endoftext", "|>"],
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "x" + "a" * 5000,
    "ab " * 3000,
    " " * 700 + "end\n",
]


def load_reference_tokenizer(path):
    return load_tokenizer(read_definition(path))


def encode_with_reference(path, texts):
    encodings = load_reference_tokenizer(path).encode_batch(
        [t or "" for t in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def make_edge_case_texts(count, seed=1):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(30)))
        for _ in range(count)
    ]


def words(rng, count):
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def make_prose(rng, n_lines=4):
    def make_sentence():
        return " ".join(words(rng, rng.randint(8, 16))).capitalize() + "."

    return "\n".join(
        " ".join(make_sentence() for _ in range(rng.randint(2, 4)))
        for _ in range(n_lines)
    )


def make_junk_text(rng):
    """Generate a keyword list, an all-caps text, or a symbol-heavy text."""
    junk_words = words(rng, rng.randint(80, 160))
    return rng.choice(
        [
            " | ".join(junk_words),
            "!! ".join(junk_words).upper(),
            "$$# ".join(junk_words),
        ]
    )


def make_unseen_junk_texts():
    """Generate kinds of junk text that do not appear in any training corpus."""
    rng = random.Random(6)

    def make_random_text(alphabet):
        return " ".join(
            "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(400)
        )

    base64_text = base64.encodebytes(rng.randbytes(6000)).decode()
    alphabets = ["0123456789", "0123456789abcdef", "()[]{}", "😀😁😂🤣😃", ".·…"]
    return [
        None,
        "",
        " \n ",
        "a" * 5000,
        "!" * 3000,
        base64_text,
        *map(make_random_text, alphabets),
    ]


def binary(texts):
    return pa.array([(text or "").encode() for text in texts], pa.binary())


def documents(spark, texts, ids=None, partitions=3, **extra_columns):
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        **{name: pa.repeat(value, len(texts)) for name, value in extra_columns.items()},
    }
    return spark.createDataFrame(pa.table(columns)).repartition(partitions)


def brute_force_components(ids, edges):
    """Map each id to the lowest id in its connected component, using label propagation."""
    labels = {node: node for node in ids}
    while any(labels[src] != labels[dst] for src, dst in edges):
        for src, dst in edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels
