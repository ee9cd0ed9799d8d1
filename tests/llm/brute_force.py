"""Brute-force reference implementations of the corpus operators."""

import re
import string
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_shingles(text, size=5):
    words = split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
    return (
        {" ".join(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))}
        if words
        else set()
    )


def near_duplicate_groups(texts, threshold):
    """Map each document id to its shingle count and the smallest id in its near-duplicate group."""
    shingle_sets = {
        doc_id: get_shingles(text) for doc_id, text in sorted(texts.items())
    }
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    overlap_counts = Counter()
    for doc_ids, shingles in Counter(map(tuple, inverted_index.values())).items():
        for pair in combinations(doc_ids, 2):
            overlap_counts[pair] += shingles
    min_jaccard = Fraction(str(threshold))
    edges = [
        (a, b)
        for (a, b), overlap in overlap_counts.items()
        if overlap
        >= min_jaccard * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    component_ids = find_connected_components(edges)
    return {
        doc_id: (len(shingle_sets[doc_id]), component_ids.get(doc_id, doc_id))
        for doc_id in shingle_sets
    }


def find_connected_components(edges):
    """Map each node in ``edges`` to the smallest id in its connected component, using union-find."""
    parents = {}

    def find_root(node):
        while parents.setdefault(node, node) != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {node: find_root(node) for node in parents}


def deduplicate_passages(texts, window=13):
    """Map each document id to its word count, removed word count and deduplicated text."""
    seen_ngrams, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        words = split_words(text)
        ngrams = [
            " ".join(words[i : i + window]) for i in range(len(words) - window + 1)
        ]
        removed_indices = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram in seen_ngrams
            for offset in range(window)
        }
        seen_ngrams.update(ngrams)
        deduplicated_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        result[doc_id] = len(words), len(removed_indices), deduplicated_text
    return result


def nearest(vectors, query_id, k):
    """Return the ids of the top ``k`` other vectors by inner product, breaking ties by smallest id."""
    candidate_ids = [vec_id for vec_id in vectors if vec_id != query_id]
    scores = (
        np.array([vectors[vec_id] for vec_id in candidate_ids], float)
        * np.array(vectors[query_id], float)
    ).sum(axis=1)
    return [vec_id for _, vec_id in sorted(zip(-scores, candidate_ids))[:k]]


def certain_spans(text):
    """Return (kind, start, end) for each valid email address, IP address, card number and phone number in ``text``."""

    def extract_digits(match):
        return [int(character) for character in match if character in string.digits]

    def is_valid_card(match):
        luhn_doubled = [
            sum(divmod(2 * digit, 10)) for digit in extract_digits(match)[-2::-2]
        ]
        return (
            14 <= len(extract_digits(match)) <= 19
            and (sum(luhn_doubled) + sum(extract_digits(match)[::-2])) % 10 == 0
        )

    detectors = [
        (
            "email",
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match: True,
        ),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        ("card", r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 10 <= len(extract_digits(match)) <= 15,
        ),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, is_valid in detectors
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])
