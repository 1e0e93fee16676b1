"""Brute-force reference implementations that compute the operators' expected results."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import combinations, groupby

import numpy as np

from tests.llm.corpus import connected_components

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def deduplicate_documents(rows):
    return sorted({(doc_id, text or "") for doc_id, text in rows if doc_id is not None})


def positions_to_spans(positions):
    grouped = groupby(enumerate(sorted(positions)), lambda pair: pair[1] - pair[0])
    return [
        {"start": run[0][1], "end": run[-1][1] + 1}
        for run in (list(members) for _, members in grouped)
    ]


def remove_repeated_words(rows, window):
    seen, removed = set(), defaultdict(set)
    for doc_id, text in deduplicate_documents(rows):
        words = WORD_PATTERN.findall(text)
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed[doc_id].update(range(start, start + window))
            seen.add(ngram)
    for doc_id, text in rows:
        words = WORD_PATTERN.findall(text or "")
        cleaned_text = " ".join(
            word for i, word in enumerate(words) if i not in removed[doc_id]
        )
        yield doc_id, len(words), len(removed[doc_id]), positions_to_spans(
            removed[doc_id]
        ), cleaned_text


def without_repeated_bytes(rows, window):
    def get_ngrams(data):
        return [data[start : start + window] for start in range(len(data) - window + 1)]

    counts = Counter(
        ngram
        for _, text in deduplicate_documents(rows)
        for ngram in get_ngrams(text.encode())
    )
    for doc_id, text in rows:
        data = (text or "").encode()
        removed = np.zeros(len(data), bool)
        for start, ngram in enumerate(get_ngrams(data)):
            if doc_id is not None and counts[ngram] > 1:
                removed[start : start + window] = True
        cleaned_bytes = np.frombuffer(data, np.uint8)[~removed].tobytes()
        yield doc_id, len(data), int(removed.sum()), positions_to_spans(
            np.flatnonzero(removed).tolist()
        ), cleaned_bytes


def remove_repeated_lines(rows, min_lines):
    seen, removed = set(), defaultdict(set)
    for doc_id, text in deduplicate_documents(rows):
        lines = text.encode().split(b"\n")
        for start, end in combinations(range(len(lines) + 1), 2):
            block = tuple(lines[start:end])
            if block in seen and sum(bool(line.strip()) for line in block) >= min_lines:
                removed[doc_id].update(range(start, end))
            seen.add(block)
    for doc_id, text in rows:
        lines = text.split("\n") if text else []
        cleaned_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed[doc_id]
        )
        yield doc_id, len(lines), len(removed[doc_id]), positions_to_spans(
            removed[doc_id]
        ), cleaned_text


def near_duplicate_groups(rows, width, threshold_percent):
    def get_shingles(text):
        words = WORD_PATTERN.findall(
            re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        )
        return {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, 1))
            if words
        }

    shingles = {
        doc_id: get_shingles(text) for doc_id, text in deduplicate_documents(rows)
    }
    overlaps = (
        (a, b, len(shingles[a] & shingles[b])) for a, b in combinations(shingles, 2)
    )
    edges = [
        (a, b)
        for a, b, n in overlaps
        if 0 < threshold_percent * (len(shingles[a]) + len(shingles[b]) - n) <= 100 * n
    ]
    component_ids = connected_components(shingles, edges)
    return [
        (
            doc_id,
            len(get_shingles(text)),
            component_ids.get(doc_id),
            component_ids.get(doc_id) == doc_id,
        )
        for doc_id, text in rows
    ]


def find_pii_spans(text):
    def is_valid(pii_type, matched_text):
        digits = [int(digit) for digit in re.findall("[0-9]", matched_text)]
        if pii_type == "card":
            doubled = [digit * 2 - 9 * (digit > 4) for digit in digits[-2::-2]]
            return (
                16 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0
            )
        if pii_type == "ip":
            return all(int(octet) <= 255 for octet in matched_text.split("."))
        return pii_type == "email" or 8 <= len(digits) <= 15

    matches = (
        (pii_type, match)
        for pii_type, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (pii_type, *match.span())
        for pii_type, match in matches
        if is_valid(pii_type, match[0])
    ]


def compute_mix_targets(sizes, weights, max_copies=3, share=1.0):
    targets, budget, uncapped_weights = {}, share * sum(sizes.values()), dict(weights)
    while over_cap := [
        s
        for s, w in uncapped_weights.items()
        if budget * w > max_copies * sizes[s] * sum(uncapped_weights.values())
    ]:
        for source in over_cap:
            targets[source] = max_copies * sizes[source]
            budget -= targets[source]
            del uncapped_weights[source]
    return targets | {
        source: w and budget * w / sum(uncapped_weights.values())
        for source, w in uncapped_weights.items()
    }
