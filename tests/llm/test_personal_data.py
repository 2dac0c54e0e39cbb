"""Tests for PII detection and masking. All identifiers and obfuscated variants are synthetic."""

import hashlib
import random
import re
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.helpers import to_multiset, index_by_key, physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_prose
from wardbook.llm import personal_data
from wardbook.llm.deobfuscation import RegexRewriter
from wardbook.llm.personal_data import (
    find_personal_data,
    find_spans,
    mask_personal_data,
)
from wardbook.llm.queries import personal_data_spans

CARD = "4111 1111 1111 1111"

OBFUSCATED_PII = [
    ("email", "jo [at] example [dot] com"),
    ("email", "jo(AT)mail{.}example<punkt>de"),
    ("email", "jo dot bloggs at example dot co dot uk"),
    ("email", "jo_at_mail.example_dot_org"),
    ("email", "jo @ example . net"),
    ("email", "ｊｏ＠ｅｘａｍｐｌｅ．ｃｏｍ"),
    ("email", "jо@еxаmple.сom"),
    ("email", "jo\u200b@\u200bexample\u00ad.com"),
    ("email", "𝐣𝐨 [аt] example [d\u200bοt] com"),
    ("ip", "192[.]0[.]2[.]7"),
    ("ip", "one nine two dot zero dot two point seven"),
    ("ip", "١٩٢.٠.٢.٧"),
    ("card", "four triple one 1111 one-one-one-one 1one1one"),
    ("card", "４１１１–１１１１–１１１１\xa0１１１１"),
    ("phone", "plus four four 20 seven nine four six oh nine five eight"),
    ("phone", "+vier neun 30 fünf fünf fünf null eins zwei"),
    ("phone", "＋1 (555) 010 dash 0199"),
    ("email", "&#106;&#x6F;&commat;exam&shy;ple&period;co&#109;"),
    ("email", "jo%40example%2Ecom"),
    ("email", r"jo\u0040example\x2ecom"),
    ("email", "jo&nbsp;[at]&nbsp;&#1077;xample.com"),
    ("email", "j o @ e x a m p l e . c o m"),
    ("ip", "1 9 2 . 0 . 2 . 1 7"),
    ("ip", "l92.O.2.7"),
    ("ip", "one ninety-two dot zero dot two dot Seventeen"),
    ("ip", "two hundred and three dot zero dot one hundred thirteen dot two hundred"),
    ("card", "4lll 1111 IIII 1l1I"),
    ("card", "forty-one eleven eleven eleven 1111 eleven eleven"),
    ("phone", "%2B1%20555%20O1O%200199"),
    ("phone", "plus forty-four twenty seventy-nine forty-six oh nine fifty-eight"),
]
NON_PII_TEXTS = [
    "We met at example.com, then worked at a dot com.",
    "Look at this dot on the map, at one point or two.",
    "Buy 3 @ 4.50 each, plus 2 more; un deux trois.",
    "four one one one 1111 1111 1112",
    "two five six dot one dot one dot one",
    "Привет, ça va? １２３",
    "R&amp;D grew 10%40 times &#xD800; &#9999999; &nosuchname; in C:\\x41",
    "S P R I N G . S A L E, with a b c d e f g",
    "twenty-one or thirty, a hundred and ten, 10l of oil in 1.2.3",
    "two hundred fifty-six dot one dot one dot ten",
    "Rooms 4111 1111 I 111 1111, or 4000 0000 o 000 0002",
]
FRAGMENTS = [
    *[
        CARD,
        "4111-1111-1111-1111",
        "+1 (555) 010-0199",
        "10.0.0.255",
        "0000256",
        "00.",
        "a@b.c",
    ],
    *[
        "jo",
        "@",
        ".",
        "-",
        "_",
        "%",
        "+",
        " ",
        " ",
        "\n",
        "(",
        "1",
        "25",
        "é",
        "😀",
        "７",
        "\u200b",
    ],
    *[
        " at ",
        " dot ",
        "com",
        "[at]",
        "(.)",
        " @ ",
        " . ",
        "one",
        "Two ",
        "un ",
        "plus ",
        " dash ",
    ],
    *[
        "&#64;",
        "%2e",
        "j o b s",
        "c o m",
        "forty-",
        "ten",
        " hundred ",
        "and ",
        "O",
        "lll",
    ],
]


def make_random_texts(count):
    rng = random.Random(5)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(count)]


def find_reference_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_luhn_valid(match):
        doubled = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
        total = sum(extract_digits(match)[-1::-2]) + sum(
            doubled[d] for d in extract_digits(match)[-2::-2]
        )
        return total % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 13 <= len(extract_digits(m)) <= 19 and is_luhn_valid(m),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 9 <= len(extract_digits(m)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_unobfuscated_spans_match_reference_patterns():
    texts = make_random_texts(20_000)
    spans_per_text = find_spans(texts)
    assert [
        [span[:3] for span in spans if not span[3]] for spans in spans_per_text
    ] == [find_reference_spans(text) for text in texts]
    assert len({(span[0], span[3]) for spans in spans_per_text for span in spans}) == 8


def test_prefilter_does_not_drop_matches(monkeypatch):
    texts = make_random_texts(8000) + [text for _, text in OBFUSCATED_PII]
    prefiltered_spans = find_spans(texts)
    original_rows_with = personal_data._rows_with
    monkeypatch.setattr(
        personal_data, "_rows_with", lambda column, cue: original_rows_with(column, "")
    )
    assert find_spans(texts) == prefiltered_spans


@pytest.mark.parametrize(("kind", "disguise"), OBFUSCATED_PII)
def test_obfuscated_pii_maps_to_source_offsets(kind, disguise):
    prefix = "😀 Sev\u200ben (dot) wrote, twelve times: "
    (spans,) = find_spans([f"{prefix}{disguise}; that is all, nine [at] best"])
    assert spans == [(kind, len(prefix), len(prefix) + len(disguise), True)]


def test_partially_obfuscated_email_yields_full_and_plain_spans():
    assert find_spans(["jo dot bloggs@example.com"]) == [
        [("email", 0, 25, True), ("email", 7, 25, False)]
    ]


def test_randomly_mixed_escapes_map_to_source_offsets():
    rng = random.Random(3)
    formats = [
        "{0:c}",
        "&#{0};",
        "&#x{0:x};",
        "%{0:02X}",
        "{0:c}&#8203;",
        "&#{1};",
        "{1:c}",
    ]
    identifiers = {
        "email": "jo@example.com",
        "ip": "192.0.2.7",
        "phone": "+1-555-010-0199",
    }
    for kind, identifier in (identifiers | {"card": CARD.replace(" ", "-")}).items():
        codes = [(code, code + ord("Ａ") - ord("A")) for code in identifier.encode()]
        obfuscated = [
            "".join(rng.choice(formats).format(*code) for code in codes)
            for _ in range(200)
        ]
        expected = [
            [(kind, 6, 6 + len(text.removesuffix("&#8203;")), True)]
            for text in obfuscated
        ]
        assert find_spans([f"&lt;😀 {text} &gt;" for text in obfuscated]) == expected


def test_non_pii_text_has_no_false_positives():
    texts = NON_PII_TEXTS + [make_prose(random.Random(seed)) for seed in range(200)]
    assert not any(find_spans(texts))


@given(st.text("abxyz", max_size=20))
def test_alignment_maps_each_output_character_to_source_span(text):
    rules = {"x+": "", "ab": "1", "y": "234"}
    expected_spans = [
        match.span()
        for match in re.finditer("x+|ab|.", text)
        for _ in rules.get(match[0], match[0].strip("x"))
    ]
    output, alignment = RegexRewriter("", rules).apply(text)
    assert [
        alignment.source_span(i, i + 1) for i in range(len(output))
    ] == expected_spans


@pytest.mark.parametrize(
    "unit",
    ["a", "1", "1 ", "1.", "a@", "+1(", " ", "one", " at a", "[ "]
    + ["&#", "%41", "a . ", "- ", "ten ", "1l", "l"],
)
def test_long_adversarial_input_runs_in_linear_time(unit):
    start_time = time.process_time()
    (spans,) = find_spans([f"{unit * 200_000}x\njo [at] example.com, one"])
    assert spans[0][0] == "email" and time.process_time() - start_time < 10


def test_query_summarizes_unobfuscated_spans_and_lists_all_spans(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *make_random_texts(400),
        f"jo[at]example.com paid with {CARD}",
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = personal_data_spans(spark, str(tmp_path))
    assert "Exchange" not in physical_plan(result_df)
    rows = index_by_key(result_df, "doc_id")
    kinds = ("email", "ip", "card", "phone")
    for doc_id, text in enumerate(texts):
        expected_spans = [
            ":".join(map(str, span)) for span in find_reference_spans(text)
        ]
        counts = [sum(s.startswith(kind) for s in expected_spans) for kind in kinds]
        assert rows[doc_id][1:6] == (
            *counts,
            hashlib.sha256(",".join(expected_spans).encode()).hexdigest(),
        )
        assert set(expected_spans) <= set(rows[doc_id].spans.split(","))
    assert rows[len(texts) - 1][6:] == ("email:0:17,card:28:47", 1)


def test_masking_preserves_edge_case_rows_and_merges_overlapping_spans(spark):
    text = f"Ask 192.0.2.7@example.com or jo(at)example.org about {CARD}."
    docs_df = documents(
        spark, [text, text, None], ids=[1, 1, None], spans="stale", kind="own"
    )
    masked_text = "Ask [EMAIL] or [EMAIL] about [CARD]."
    expected = {(1, masked_text, "stale", "own"): 2, (None, "", "stale", "own"): 1}
    assert to_multiset(mask_personal_data(docs_df)) == expected
    assert sorted(len(row.spans) for row in find_personal_data(docs_df).collect()) == [
        0,
        4,
        4,
    ]
    assert find_personal_data(documents(spark, [])).collect() == []
