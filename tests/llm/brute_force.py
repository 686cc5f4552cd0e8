"""Brute-force, single-machine reference implementations of the operators."""

import re
import string
from collections import Counter
from itertools import combinations

from tests.llm.corpora import Document

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_ngrams(words: list[str], ngram_size: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[i : i + ngram_size]) for i in range(len(words) - ngram_size + 1)
    ]


def remove_duplicate_substrings(docs: list[Document], window_size: int) -> list[tuple]:
    """Remove previously seen byte windows, processing documents in input order.

    Return (ID, byte count, removed byte count, removed spans, remaining bytes) per document.
    """
    seen, results = set(), []
    for doc_id, text in docs:
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for i in range(len(data) - window_size + 1):
            if data[i : i + window_size] in seen:
                removal_mask[i : i + window_size] = b"\x01" * window_size
            seen.add(data[i : i + window_size])
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\x01+", removal_mask)
        ]
        remaining_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append((doc_id, len(data), sum(removal_mask), spans, remaining_bytes))
    return results


def find_repeated_positions(
    words: list[str], ngram_counts: Counter, ngram_size: int
) -> set[int]:
    starts = [
        i
        for i, ngram in enumerate(get_ngrams(words, ngram_size))
        if ngram_counts[ngram] > 1
    ]
    return {start + offset for start in starts for offset in range(ngram_size)}


def repeated_passages_removed(docs: list[Document], ngram_size: int) -> list[tuple]:
    """Remove every word covered by an n-gram that occurs more than once in the corpus.

    Return (ID, word count, removed word count, remaining text) per document.
    """
    ngram_counts = Counter(
        ngram for _, text in docs for ngram in get_ngrams(split_words(text), ngram_size)
    )
    results = []
    for doc_id, text in docs:
        words = split_words(text)
        removed_positions = find_repeated_positions(words, ngram_counts, ngram_size)
        remaining_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        results.append((doc_id, len(words), len(removed_positions), remaining_text))
    return results


def near_duplicate_groups(
    docs: list[Document], shingle_size: int, threshold_percent: int
) -> list[tuple]:
    """Group near-duplicate documents into connected components by Jaccard similarity.

    Return (ID, shingle count, component ID, degree) per document.
    """
    shingles = {}
    for doc_id, text in docs:
        words = split_words((text or "").translate(ASCII_LOWER))
        shingles[doc_id] = (
            set(get_ngrams(words, min(shingle_size, len(words)))) if words else set()
        )
    components = {doc_id: {doc_id} for doc_id in shingles}
    degrees = Counter()
    for left_id, right_id in combinations(shingles, 2):
        overlap = len(shingles[left_id] & shingles[right_id])
        if overlap and 100 * overlap >= threshold_percent * len(
            shingles[left_id] | shingles[right_id]
        ):
            degrees.update([left_id, right_id])
            merged = components[left_id] | components[right_id]
            components.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles[doc_id]), min(components[doc_id]), degrees[doc_id])
        for doc_id in shingles
    ]


def compute_repetition_signals(text: str | None) -> tuple:
    """Compute the quality signals for one document.

    Return the counts of words, code points in words, symbols, duplicate lines and words in repeated
    5-grams, followed by whether the document fails the quality filter.
    """
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    repeated_word_count = len(
        find_repeated_positions(words, Counter(get_ngrams(words, 5)), 5)
    )
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        repeated_word_count,
        len(words) < 10 or 100 * repeated_word_count > 20 * len(words),
    )


def passes_luhn(digits: str) -> bool:
    doubled = "".join(
        str(int(digit) * (1 + i % 2)) for i, digit in enumerate(reversed(digits))
    )
    return sum(map(int, doubled)) % 10 == 0


def find_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Return (PII type, start, end) for each email address, IP address, card and phone number."""
    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match, digits: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda match, digits: 13 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match, digits: 9 <= len(digits) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
