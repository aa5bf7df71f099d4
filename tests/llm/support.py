"""Synthetic text generators and reference implementations shared by the corpus tests."""

from __future__ import annotations

import random
import re
import string

DOCS_SCHEMA = "doc_id long, text string"

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "an ber co de é fi gu ha in jo ka lü mo ne ol pa qui ro su tra".split()

# Synthetic texts with unusual whitespace, scripts, combining marks and lengths.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Mixed CASE, Ünïcode É and é; ΟΔΟΣ İ ǅ J̌",
    "no break and\x1cother\x85gaps ́mark \x00 nul",
    "漢字かな交じり文 😀😀 it's 'll <|endoftext|> <|ENDOFTEXT|> 12345",
    "x" * 5000 + " " + "y" * 17,
    "line\n\nline\r\nline\n \n \nline",
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate ``num_words`` synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Return ``text`` with ``num_replacements`` randomly chosen words replaced."""
    rng = random.Random(seed)
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"new{rng.randrange(3)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles_of(text: str | None) -> set[tuple[str, ...]]:
    words = split_words((text or "").translate(_LOWER))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering the edge-case texts, a very long text, a duplicate, and null and negative IDs."""
    duplicate_row = (50, generate_text(50, 30))
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (40, generate_text(40, 150_000)),
        duplicate_row,
        duplicate_row,
        (None, generate_text(60, 30)),
        (-7, "b a"),
    ]
