"""Brute-force reference implementations of the exact operators, used to compute expected test results."""

import re
from collections import Counter, defaultdict


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def word_ngrams(words, n):
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def contamination(texts, items, ngram_size=13):
    """For each text, yield its word count, the number of words in benchmark n-grams, and the sorted matching item ids."""

    def split_words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := split_words(text):
            for ngram in word_ngrams(words, min(ngram_size, len(words))):
                item_ids_by_ngram[ngram].add(item_id)
    sizes = set(map(len, item_ids_by_ngram))
    for text in texts:
        words, hit_positions, matched_ids = split_words(text), set(), set()
        for size in sizes:
            for start, ngram in enumerate(word_ngrams(words, size)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[ngram]
        yield len(words), len(hit_positions), sorted(
            str(item_id) for item_id in matched_ids - {None}
        )


def quality_counts(text):
    """Return counts of words, word characters, symbols, duplicate lines and words in repeated 8-grams, plus a failure flag."""
    text, word_pattern = text or "", r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    ngram_counts = Counter(word_ngrams(words, 8))
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(word_ngrams(words, 8))
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text)), len(
        words
    ) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def repeats(documents, window_size=50):
    """For each (id, text), yield the byte spans that also occur in a document with a smaller id, and the remaining bytes."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in documents]
    min_id_by_window = {}
    for doc_id, data in sorted(row for row in encoded if row[0] is not None):
        for start in range(len(data) - window_size + 1):
            min_id_by_window.setdefault(data[start : start + window_size], doc_id)
    for doc_id, data in encoded:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if (
                doc_id is not None
                and min_id_by_window[data[start : start + window_size]] < doc_id
            ):
                duplicate_mask[start : start + window_size] = b"x" * window_size
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        yield spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


def shingles(text, shingle_size=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    return set(word_ngrams(words, min(shingle_size, len(words)))) if words else set()


def find_near_duplicates_naive(documents):
    """For each (id, text), return the id, its shingle count, the smallest id in its connected component, and whether the ids match."""
    shingle_sets = [shingles(text) for _, text in documents]
    parent = {doc_id: doc_id for doc_id, _ in documents}
    rows_by_shingle = defaultdict(list)

    def find_root(doc_id):
        while parent[doc_id] != doc_id:
            doc_id = parent[doc_id]
        return doc_id

    for row, (doc_id, _) in enumerate(documents):
        if doc_id is None:
            continue
        for other_row, n_shared in Counter(
            other_row
            for shingle in shingle_sets[row]
            for other_row in rows_by_shingle[shingle]
        ).items():
            if 100 * n_shared >= 75 * (
                len(shingle_sets[row]) + len(shingle_sets[other_row]) - n_shared
            ):
                min_root, max_root = sorted(
                    (find_root(doc_id), find_root(documents[other_row][0]))
                )
                parent[max_root] = min_root
        for shingle in shingle_sets[row]:
            rows_by_shingle[shingle].append(row)
    return [
        (doc_id, len(shingle_set), find_root(doc_id), find_root(doc_id) == doc_id)
        for (doc_id, _), shingle_set in zip(documents, shingle_sets)
    ]
