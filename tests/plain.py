"""Row-at-a-time, pure Python reference implementations used to verify the Spark versions."""

import json
import math
import re
from collections import Counter
from itertools import groupby
from string import ascii_lowercase, digits, punctuation
from urllib.parse import parse_qsl

from labelflow.functions.csv_syntax import MISSING_MARKERS
from labelflow.operators.polarity import IDIOMS
from labelflow.settings import EXPECTED_LABELS

_PHRASES = {phrase: ("idiom", value) for phrase, value in IDIOMS.items()}
_PHRASES |= dict.fromkeys(("just enough", "kind of", "sort of"), ("booster", -0.293))


def _is_word_character(character):
    return character.isalnum() or character == "_"


def _replace_prefixed_spans(text, prefixes, is_span_char):
    """Replace each span of a prefix plus one or more ``is_span_char`` characters with a space."""
    output_chars, pos = [], 0
    while pos < len(text):
        start = end = next(
            (pos + len(p) for p in prefixes if text.startswith(p, pos)), len(text)
        )
        while end < len(text) and is_span_char(text[end]):
            end += 1
        output_chars.append(" " if end > start else text[pos])
        pos = end if end > start else pos + 1
    return "".join(output_chars)


def clean_strict(text):
    text = _replace_prefixed_spans(
        (text or "").lower(), ("http", "www."), lambda c: not c.isspace()
    )
    for prefix in "@#":
        text = _replace_prefixed_spans(text, prefix, _is_word_character)
    allowed = ascii_lowercase + digits + ".,!?-'\""
    return " ".join("".join(c if c in allowed else " " for c in text).split())


def clean_light(text):
    return " ".join((text or "").replace("\N{ZERO WIDTH SPACE}", "").split())


def deduplicate_valid_rows(rows):
    """Map each cleaned text to the key and label of its first valid (key, text, label) row."""
    first_by_text = {}
    for key, text, label in sorted(rows, key=lambda row: row[0]):
        cleaned = clean_strict(text)
        if label is not None and cleaned not in ("", "nan", "none", "null"):
            first_by_text.setdefault(cleaned, (key, label))
    return first_by_text


def terms(text, analyzer="word", ngram_min=1, ngram_max=2):
    def build_ngrams(units):
        sizes = range(ngram_min, ngram_max + 1)
        return [units[i : i + n] for n in sizes for i in range(len(units) - n + 1)]

    text = (text or "").lower()
    if analyzer == "char":
        return Counter(build_ngrams(re.sub(r"\s\s+", " ", text)))
    if analyzer == "char_wb":
        padded = [f" {word} " for word in text.split()]
        return Counter(term for word in padded for term in build_ngrams(word) or [word])
    tokens = [
        "".join(chars)
        for is_word, chars in groupby(text, _is_word_character)
        if is_word
    ]
    return Counter(
        map(" ".join, build_ngrams([token for token in tokens if len(token) > 1]))
    )


def compute_normalized_tfidf(counts, idf):
    weights = {
        term: (1 + math.log(n)) * idf[term] for term, n in counts.items() if term in idf
    }
    l2_norm = math.hypot(*weights.values())
    return {term: weight / l2_norm for term, weight in weights.items()}


def _sign(value):
    return (value > 0) - (value < 0)


def _compute_punctuation_emphasis(text):
    question_emphasis = {0: 0, 1: 0, 2: 0.36, 3: 0.54}.get(text.count("?"), 0.96)
    return min(text.count("!"), 4) * 0.292 + question_emphasis


def _normalize_score(total, text):
    adjusted = total + _sign(total) * _compute_punctuation_emphasis(text)
    return adjusted / math.sqrt(adjusted * adjusted + 15) if abs(total) >= 1e-9 else 0.0


def compute_compound_score(text, lexicon):
    """Return the compound sentiment score. ``lexicon`` maps each token to (kind, strength)."""
    text = text or ""
    tokens = [
        token for raw_token in text.split() if (token := raw_token.strip(punctuation))
    ]
    words = [token.lower() for token in tokens]
    entries = [lexicon.get(word, (None, 0)) for word in words]
    total = 0.0
    for i, (kind, valence) in enumerate(entries):
        if kind != "valence":
            continue
        if tokens[i].isupper() and not all(token.isupper() for token in tokens):
            valence += _sign(valence) * 0.733
        for (prev_kind, strength), decay in zip(
            entries[max(i - 3, 0) : i][::-1], (1, 0.95, 0.9)
        ):
            if prev_kind == "booster":
                valence += strength * _sign(valence) * decay
            elif prev_kind == "negation":
                valence *= strength
        if "but" in words and i != words.index("but"):
            valence *= 0.5 if i < words.index("but") else 1.5
        total += valence
    return _normalize_score(total, text)


def _compute_token_valence(tokens, index, lexicon):
    def get_word(offset):
        return (
            tokens[index + offset].lower()
            if 0 <= index + offset < len(tokens)
            else "<none>"
        )

    def get_phrase(first, last):
        return " ".join(get_word(offset) for offset in range(first, last + 1))

    def lookup_strengths(target_kind, spans):
        entries = (
            lexicon.get(get_phrase(*span)) or _PHRASES.get(get_phrase(*span))
            for span in spans
        )
        return (entry[1] for entry in entries if entry and entry[0] == target_kind)

    def get_caps_emphasis(offset):
        return 0.733 * (
            tokens[index + offset].isupper() and not all(map(str.isupper, tokens))
        )

    kind, valence = lexicon.get(get_word(0), (None, 0))
    if kind != "valence" or get_phrase(0, 1) == "kind of":
        return 0
    valence += _sign(valence) * get_caps_emphasis(0)
    for offset, decay, never_so_factor in (
        (-1, 1, None),
        (-2, 0.95, 1.5),
        (-3, 0.9, 1.25),
    ):
        kind, strength = lexicon.get(get_word(offset), (None, 0))
        if kind == "booster":
            valence += _sign(valence) * (strength + get_caps_emphasis(offset)) * decay
        if get_word(offset) == "never" and {"so", "this"} & set(
            get_phrase(offset + 1, -1).split()
        ):
            valence *= never_so_factor
        elif kind == "negation" or "n't" in get_word(offset):
            valence *= strength if kind == "negation" else -0.74
    preceding_spans = [(-2, -1), (-3, -1), (-3, -2)]
    valence = next(
        lookup_strengths("idiom", [(0, 2), (0, 1), (-1, 0), (-2, 0), *preceding_spans]),
        valence,
    )
    valence += _sign(valence) * next(lookup_strengths("booster", preceding_spans), 0)
    return valence * (
        -0.74 if get_word(-1) == "least" and get_word(-2) not in ("at", "very") else 1
    )


def polarity(text, lexicon):
    """Return the compound score and positive, neutral and negative proportions using all rules."""
    text = text or ""
    tokens = [
        token
        for raw_token in text.split()
        if len(token := raw_token.strip(punctuation)) > 1
    ]
    valences = [_compute_token_valence(tokens, i, lexicon) for i in range(len(tokens))]
    if "but" in (words := [token.lower() for token in tokens]):
        valences = [
            v * (0.5 if i < words.index("but") else 1.5) for i, v in enumerate(valences)
        ]
    pos_sum = sum(v + 1 for v in valences if v > 0)
    neg_sum = sum(1 - v for v in valences if v < 0)
    diff = round(pos_sum - neg_sum, 9)
    pos_sum = pos_sum + _compute_punctuation_emphasis(text) * (diff > 0)
    neg_sum = neg_sum + _compute_punctuation_emphasis(text) * (diff < 0)
    scores = pos_sum, valences.count(0), neg_sum
    return _normalize_score(sum(valences), text), *(
        score / (sum(scores) or 1) for score in scores
    )


def compute_class_scores(text, model, model_terms, lexicon):
    """Return scores by label, given a ``models`` row and its ``model_terms`` rows keyed by term."""
    counts = terms(text, "word", model["ngram_min"], model["ngram_max"])
    vector = compute_normalized_tfidf(
        counts, {t: model_terms[t]["idf"] for t in counts if t in model_terms}
    )
    weighted_sentiment = (
        compute_compound_score(text, lexicon) * model["sentiment_weight"]
    )
    sentiment = (weighted_sentiment - model["sentiment_mean"]) / model[
        "sentiment_scale"
    ]
    return {
        entry["label"]: entry["intercept"]
        + entry["sentiment_coef"] * sentiment
        + sum(
            weight * model_terms[term]["coefs"][class_index]
            for term, weight in vector.items()
        )
        for class_index, entry in enumerate(model["classes"])
    }


def compute_profile(pairs, num_cols, expected_labels=EXPECTED_LABELS):
    """Return the validation profile of (text, label) pairs as a tuple."""
    text_counts = Counter(text for text, _ in pairs)
    label_counts = Counter(label for _, label in pairs)
    num_null_labels = label_counts.pop(None, 0)
    word_counts = [len((text or "").split()) for text, _ in pairs]
    num_empty = sum(text is not None and not text.split() for text, _ in pairs)
    duplicate_counts = [
        sum(n for n in counts.values() if n > 1)
        for counts in (text_counts, Counter(pairs))
    ]
    num_short = sum(n < 2 for n in word_counts)
    num_long = sum(n > 200 for n in word_counts)
    majority_share = (
        max(label_counts.values()) / label_counts.total() if label_counts else 0.0
    )
    checks = {
        "empty_text": text_counts[None] + num_empty,
        "missing_label": num_null_labels,
        "too_few_classes": len(label_counts) < 5,
        "unknown_labels": set(label_counts) - set(expected_labels),
        "duplicate_text": duplicate_counts[0],
        "duplicate_text_label": duplicate_counts[1],
        "too_short_text": num_short,
        "too_long_text": num_long,
        "class_imbalance_gt_60pct": majority_share >= 0.6 and len(label_counts) > 1,
    }
    anomalies = [name for name, failed in checks.items() if failed]
    counts = (
        len(pairs),
        num_cols,
        text_counts[None],
        num_null_labels,
        num_empty,
        len(label_counts),
        *duplicate_counts,
    )
    return (
        *counts,
        num_short,
        num_long,
        majority_share,
        anomalies,
        "Failed" if anomalies else "Success",
    )


def parse_csv(content):
    """Parse CSV bytes into a header and null-padded records, or return None if unreadable."""
    try:
        text = content.decode("utf-8-sig") + "\r\n"
    except UnicodeDecodeError:
        return None
    records = []
    fields = []
    value = ""
    state = "start"
    for pos, character in enumerate(text):
        if state == "quoted":
            state, value = (
                ("closed", value) if character == '"' else (state, value + character)
            )
        elif character == '"' and state != "bare":
            state, value = "quoted", value + '"' * (state == "closed")
        elif character in ",\n":
            if character == "," or fields or state != "start":
                fields.append(value)
            if character == "\n" and fields:
                records.append(fields)
                fields = []
            state, value = "start", ""
        elif not text.startswith("\r\n", pos):
            if character == '"' or state == "closed":
                return None
            state, value = "bare", value + character
    if (
        state == "quoted"
        or len(records) < 2
        or max(map(len, records)) > len(records[0])
    ):
        return None
    header, *data = records
    padded = [record + [""] * (len(header) - len(record)) for record in data]
    return header, [
        [None if v in MISSING_MARKERS else v for v in record] for record in padded
    ]


def find_text_and_label_indices(header):
    """Return the text and label column indices, or None unless they are two distinct columns."""

    def find_last_index(*names, default):
        matches = [
            [i for i, name in enumerate(header) if name.lower() == n] for n in names
        ]
        return next((indices[-1] for indices in matches if indices), default)

    text_index = find_last_index("text", "statement", default=0)
    label_index = find_last_index("label", "status", default=1)
    return (
        (text_index, label_index)
        if text_index != label_index and label_index < len(header)
        else None
    )


def _parse_json(document):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(document, parse_constant=reject_constant)
    except ValueError:
        return None


def _is_string_list(values):
    return isinstance(values, list) and all(isinstance(value, str) for value in values)


def allowed_labels(setting):
    if not (setting or "").strip():
        return set(EXPECTED_LABELS)
    parsed = _parse_json(setting)
    return (
        set(parsed)
        if _is_string_list(parsed)
        else {label.strip() for label in setting.split(",")} - {""}
    )


def _extract_table_rows(payload):
    if "dataframe_records" in payload:
        return payload["dataframe_records"]
    match payload.get("dataframe_split"):
        case {"columns": list(names), "data": list(rows)}:
            if all(isinstance(row, list) and len(row) == len(names) for row in rows):
                return [dict(zip(names, row)) for row in rows]
    return None


def parse_request_texts(endpoint, body):
    """Return the texts in a scoring request, or None if the request is invalid."""
    texts, payload = None, _parse_json(body or "")
    if endpoint == "/":
        value = dict(parse_qsl(body or "", keep_blank_values=True)).get("user_text")
        texts = [value] if value else None
    elif endpoint == "/predict" and isinstance(payload, dict):
        texts = payload.get("text")
    elif endpoint == "/invocations" and isinstance(payload, dict):
        rows = _extract_table_rows(payload)
        if isinstance(rows, list) and all(isinstance(row, dict) for row in rows):
            texts = [
                next(iter(row.values())) if len(row) == 1 else row.get("text")
                for row in rows
            ]
    return texts if texts and _is_string_list(texts) else None
