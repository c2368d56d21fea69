"""Synthetic test data: generated prose and edge-case rows."""

import random
import re

SCHEMA = "doc_id bigint, text string"

_SYLLABLES = [
    "an",
    "be",
    "ca",
    "do",
    "el",
    "fi",
    "gu",
    "ho",
    "ir",
    "ja",
    "ko",
    "lu",
    "me",
    "no",
]
_FUNCTION_WORDS = ["the", "of", "and", "to", "in", "is", "that", "for", "with", "as"]


def generate_prose(seed, num_words, syllables=_SYLLABLES):
    """Generate synthetic sentences with a compression ratio similar to natural text."""
    rng, parts = random.Random(seed), []
    for _ in range(num_words):
        synthetic_word = "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        word = rng.choice(_FUNCTION_WORDS) if rng.random() < 0.3 else synthetic_word
        parts.append(word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]))
    return "".join(parts).rstrip()


def split_words(text):
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS",
    " leading and trailing \n",
    "a b c a b c a b c\na b c a b c a b c\n \n \n",
    "ÉCOLE École école İstanbul ΟΔΟΣ straße e\u0301 \u0301x",
    "no\u00a0break\u00a0  and\u2028other\u3000 spaces\x85 \x1c end\x00nul\x00a,",
    "😀 emoji 👩\u200d👩\u200d👧 漢字かな ▁marked▁ \U0010ffff \ufeff",
    "it's we'll <|endoftext|> <s> </s> <unk> <0x41> x.y,z!w a...b",
    "### $$$ <b>50% & more</b> | * |",
    "12345 67.89",
    "z" * 3000,
    "=" * 50_000 + "н" * 50_000,
    generate_prose("long", 30_000),
]
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, start=-3),
    (2**62, generate_prose("repeated", 80)),
    (2**62, generate_prose("repeated", 80)),
    (2**62, generate_prose("same id", 80)),
    (None, generate_prose("no id", 80)),
    (None, None),
]
