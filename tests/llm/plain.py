"""Brute-force reference implementations of the corpus operators."""

import re
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

from tests.llm.samples import id_order


def get_shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def find_jaccard_components(rows, width, threshold_percent):
    """Return (id, shingle count, smallest id in the component, degree) for each row."""
    shingle_sets = [get_shingles(text, width) for _, text in rows]
    components = [{idx} for idx in range(len(rows))]
    degrees = [0] * len(rows)
    for i, j in combinations(range(len(rows)), 2):
        intersection = len(shingle_sets[i] & shingle_sets[j])
        union = len(shingle_sets[i]) + len(shingle_sets[j]) - intersection
        if intersection and Fraction(intersection, union) >= Fraction(
            threshold_percent, 100
        ):
            degrees[i], degrees[j] = degrees[i] + 1, degrees[j] + 1
            if components[i] is not components[j]:
                merged = components[i] | components[j]
                for idx in merged:
                    components[idx] = merged
    min_ids = [
        min((rows[idx][0] for idx in component), key=id_order)
        for component in components
    ]
    return [
        (row[0], len(shingles), min_id, degree)
        for row, shingles, min_id, degree in zip(rows, shingle_sets, min_ids, degrees)
    ]


def without_repeats(rows, length):
    """Remove repeated substrings; return (id, byte size, removed spans, kept bytes) per row."""
    seen, result = set(), []
    for doc_id, text in sorted(rows, key=lambda row: id_order(row[0])):
        data = (text or "").encode()
        mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                mask[i : i + length] = b"\1" * length
            seen.add(data[i : i + length])
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", mask)
        ]
        result.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(b for b, removed in zip(data, mask) if not removed),
            )
        )
    return result


def exact_groups(rows):
    """Group exact duplicates; return (id, canonical id, group size, is canonical) per row."""
    groups = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: id_order(row[0])):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return [
        (member_id, ids[0], len(ids), i == 0)
        for ids in groups.values()
        for i, member_id in enumerate(ids)
    ]


def _extract_digits(match):
    return re.sub("[^0-9]", "", match)


def _is_card_number(match):
    luhn_digits = "".join(
        str(int(d) * (1 + i % 2)) for i, d in enumerate(_extract_digits(match)[::-1])
    )
    return (
        13 <= len(_extract_digits(match)) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    )


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(float, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", _is_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(_extract_digits(match)) <= 15,
    ),
}


def find_pii(text):
    """Return (kind, start, end) for each email, IP address, card and phone number in the text."""
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def overlaps_benchmark_item(text, item_text):
    """Return whether the text overlaps a benchmark item."""
    doc_words, item_words = (
        re.findall(r"[^\W_]+", (s or "").lower()) for s in (text, item_text)
    )
    if len(item_words) < 8:
        return bool(item_words) and doc_words == item_words
    width, max_mismatches = (13, 2) if len(item_words) >= 13 else (len(item_words), 0)
    return any(
        sum(a != b for a, b in zip(doc_words[i : i + width], item_words[j:]))
        <= max_mismatches
        for i in range(len(doc_words) - width + 1)
        for j in range(len(item_words) - width + 1)
    )
