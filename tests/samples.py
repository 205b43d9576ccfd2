"""Shared test data. All texts, labels and models are synthetic."""

import random
from datetime import datetime, timezone

from labelflow.settings import SERVED_MODEL_NAME
from tests import plain
from tests.support import append_parquet_file

NOON = datetime(2025, 3, 1, 12, tzinfo=timezone.utc)

LEXICON = {
    "good": ("valence", 1.9),
    "bad": ("valence", -2.5),
    "calm": ("valence", 2.5),
    "meh": ("valence", 0.2),
    "kind": ("valence", 2.4),
    "bomb": ("valence", -2.2),
    "über": ("valence", 1.0),
    "very": ("booster", 0.293),
    "barely": ("booster", -0.293),
    "not": ("negation", -0.74),
    "never": ("negation", -0.74),
    "isn't": ("negation", -0.74),
}
LEXICON_ROWS = [(token, *entry) for token, entry in LEXICON.items()]

MODEL = {
    "model_id": "m-1",
    "analyzer": None,
    "ngram_min": 1,
    "ngram_max": 2,
    "sentiment_weight": 1.5,
    "sentiment_mean": 0.0,
    "sentiment_scale": 0.8,
    "classes": [
        {"label": "Anxiety", "intercept": -0.5, "sentiment_coef": -0.3},
        {"label": "Normal", "intercept": 0.1, "sentiment_coef": 0.4},
        {"label": "Stress", "intercept": 0.1, "sentiment_coef": -0.2},
    ],
}
MODEL_TERMS = {
    "worry": {"idf": 2.0, "coefs": [2.0, -1.0, 0.0]},
    "deadline": {"idf": 1.5, "coefs": [0.0, -1.0, 1.5]},
    "not good": {"idf": 3.0, "coefs": [1.0, -2.0, 0.5]},
    "calm": {"idf": 1.0, "coefs": [-1.0, 1.0, -1.0]},
}

# Synthetic files; several are deliberately malformed.
EDGE_CASE_CSV_FILES = [
    b"",
    b"text,label\n\n",
    b'text,label\n"cut inside',
    b"text,label\ncaf\xe9,x\n",
    b"text,label\na,b,c\n",
    b'text,label\n"a"b,c\n',
    b"label,foo\na,b\n",
    b"only\na\n",
    b'\xef\xbb\xbf\r\n"Text",LABEL,text\r\n\r\nx,Normal,"one\r\n\r\n""two"""\r\ny\r\n',
    b',,score,none\n"N/A",1,+1.5e3,\n"",-2,.5,NA\n n/a ,1234567890123456789,7,',
]

_SPACES = [*"     \t\n\r\x0b\x0c\x1c\x1f\x85\xa0    　​", "", ""]
_FRAGMENTS = [
    *LEXICON,
    *"GOOD BAD ÜBER but BUT worry deadline HTTP http://a.b/c www. WWW.x NaN null a I 42".split(),
    *"@#!?.,-'\"_\\$()",
    *"İ ß ΟΔΟΣ é é ½ ٣ 漢字 😀 𝐀𝐁 K ᠎ ﻿ \x00".split(" "),
]


def generate_noisy_texts(count, seed=7):
    """Generate random mixes of words, tags, URLs, Unicode whitespace and scripts, plus a null."""
    rng = random.Random(seed)

    def generate_text():
        return "".join(
            rng.choice(_FRAGMENTS) + rng.choice(_SPACES)
            for _ in range(rng.randrange(14))
        )

    return [None, "", " ", " good", *(generate_text() for _ in range(count))]


def generate_csv_files(count):
    rng = random.Random(11)
    fields = ["a", "b", "", "NA", " 1", "2", '"a,b"', '"a""\n"', '""', "a\rb", "é", '"']
    delimiters = [",", ",", "\n", "\r\n", "\n\n"]

    def generate_body():
        return "".join(
            rng.choice(fields) + rng.choice(delimiters) for _ in range(rng.randrange(7))
        )

    return [
        f"text,label,more\n{generate_body()}{rng.choice(fields)}".encode()
        for _ in range(count)
    ]


def generate_separable_statements(per_label=60, seed=3):
    """Rows of (row_id, statement, status) whose wording gives their label away."""
    rng = random.Random(seed)
    common_words = "the day was very long and not good at home".split()
    keywords_by_label = {
        "Anxiety": "worry fear panic",
        "Normal": "calm walk lunch",
        "Stress": "rush exam deadline",
    }
    pairs = [
        (
            " ".join(
                rng.sample(
                    rng.choices(keywords.split(), k=3) + rng.sample(common_words, 5), 8
                )
            ),
            label,
        )
        for _ in range(per_label)
        for label, keywords in keywords_by_label.items()
    ]
    return [(row_id, *pair) for row_id, pair in enumerate(pairs)]


def write_catalog(data_dir):
    """Write the sample model and register it as version 9 of the served model, in Staging."""
    append_parquet_file(data_dir, "models", [MODEL.values()])
    append_parquet_file(
        data_dir,
        "model_terms",
        [("m-1", t, *row.values()) for t, row in MODEL_TERMS.items()],
    )
    append_parquet_file(data_dir, "sentiment_lexicon", LEXICON_ROWS)
    append_parquet_file(
        data_dir,
        "model_versions",
        [(SERVED_MODEL_NAME, 9, "r9", "m-1", "Staging", [], NOON)],
    )
    return str(data_dir)


def sample_scores(text):
    """Return the sample model's per-label scores for a text."""
    return plain.compute_class_scores(text, MODEL, MODEL_TERMS, LEXICON)


def predict_with_sample_model(text):
    """Return the label that the sample model predicts for a text."""
    scores = sample_scores(text)
    return max(scores, key=scores.get)
