"""Small test corpora. All texts are synthetic."""

import random

from tests.support import frame

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "shard row_hash bucket digest locator first seen score label node root count start ids seed "
    "item_id row listed _metadata _salt"
).split()

_SYLLABLES = "ba de ki lo mu na pe ri so tu va ze än ço".split()
_STOP_WORDS = "the of and to in a is that".split()


def generate_words(seed, count):
    """Generate prose-like words with almost no n-gram overlap between seeds."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for _ in range(count)
    ]


def prose(seed, count=80):
    """Generate a text of ``count`` synthetic words, grouped into sentences."""
    words = generate_words(seed, count)
    return " ".join(
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, count, 9)
    )


def replace_words(text, positions, prefix="x"):
    """Replace the word at each given position with ``prefix`` followed by that position."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"{prefix}{position}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ONE",
    "two words",
    "two\n\nwords",
    "nul\x00 and \x01 and \x1c and \x85 and \xa0 and   and ​",
    "İstanbul ΣΑΣ J̌ é ́ 字漢 🙂🙂 <|endoftext|> it's",
    "ab" * 3000,
    "spam " * 2000,
    prose("long", 40_000),
    prose("tie"),
    prose("tie"),
]

EDGE_CASE_TEXT_ROWS = [(3 * i - 7, text) for i, text in enumerate(EDGE_CASE_TEXTS)]

# Null, boundary and duplicate ids, plus fully duplicated rows.
EDGE_CASE_ID_ROWS = [
    (None, prose("tie")),
    (None, prose("nameless")),
    (2**63 - 1, prose("last")),
    (-(2**63), prose("first")),
    (500, prose("twice")),
    (500, prose("twice")),
    (501, prose("one of two")),
    (501, prose("two of two")),
]


def make_documents_df(spark, rows):
    """Build a documents DataFrame in reverse order, with extra columns to test name collisions."""
    schema = ", ".join(
        [DOCUMENTS_SCHEMA, *(f"`{name}` string" for name in CONFLICTING_COLUMNS)]
    )
    extra_values = [None if i % 2 else "x" for i in range(len(CONFLICTING_COLUMNS))]
    return frame(spark, [(*row, *extra_values) for row in list(rows)[::-1]], schema)


def id_order(doc_id):
    """Return a sort key that orders null ids last."""
    return doc_id is None, doc_id or 0
