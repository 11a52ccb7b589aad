"""Small test corpora. All texts, names, addresses and numbers are synthetic."""

import random
import re
import string

DOCS_SCHEMA = "doc_id long, text string"

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Edge cases every operator must handle: nulls, empty text, unusual whitespace, a duplicate row and a duplicate ID.
EDGE_CASE_DOCS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r "),
    (9004, "One"),
    (9005, "oNE"),
    (9006, "ÉTÉ été x\x1cy 😀 a\x00b"),
    (9007, "a row that comes twice"),
    (9007, "a row that comes twice"),
    (9007, "another text under the same id as those"),
    (None, "a text without any id at all"),
    (None, None),
    (-5, "ha " * 3000),
    (9008, "x" * 50_000),
]


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )


def prose(rng: random.Random, length: int, vocab_size: int = 5000) -> list[str]:
    """Generate random alphabetic words with a long-tailed frequency distribution."""
    ranks = (int(vocab_size ** rng.random()) for _ in range(length))
    return [
        "w" + "".join(string.ascii_lowercase[int(digit)] for digit in str(rank))
        for rank in ranks
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    edited_words = list(words)
    for position in rng.sample(range(len(words)), num_edits):
        edited_words[position] = "".join(rng.choices(string.ascii_lowercase, k=8))
    return edited_words


def collect_sorted_rows(df, *columns: str) -> list[tuple]:
    """Collect the selected columns as tuples in a deterministic order."""
    return sort_rows(tuple(row) for row in df.select(*columns).collect())


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
