"""Brute-force Python reference implementations used to verify the operators."""

import re
import string

import numpy as np
import xxhash

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def normalised(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def remove_repeated_substrings(rows, width):
    """Yield each row's document ID, word count, removed word count and remaining text."""
    tokenized = [
        (doc_id, float("inf") if doc_id is None else doc_id, words(text))
        for doc_id, text in rows
    ]
    min_rank = {}
    for _, rank, tokens in sorted(tokenized, key=lambda row: row[1]):
        for i in range(len(tokens) - width + 1):
            min_rank.setdefault(tuple(tokens[i : i + width]), rank)
    for doc_id, rank, tokens in tokenized:
        starts = [
            i
            for i in range(len(tokens) - width + 1)
            if min_rank[tuple(tokens[i : i + width])] < rank
        ]
        removed = {pos for i in starts for pos in range(i, i + width)}
        yield doc_id, len(tokens), len(removed), " ".join(
            word for i, word in enumerate(tokens) if i not in removed
        )


def contamination(text, items, width=13):
    """Return the text's word count, matched word positions and matching benchmark item IDs."""
    tokens = _normalized_words(text)
    hit_positions = set()
    matched_ids = set()
    positions_by_word = {}
    for pos, word in enumerate(tokens):
        positions_by_word.setdefault(word, []).append(pos)
    for item_id, item_text in items:
        item_tokens = _normalized_words(item_text)
        for ngram in (
            item_tokens[i : i + width]
            for i in range(max(len(item_tokens) - width + 1, bool(item_tokens)))
        ):
            for pos in positions_by_word.get(ngram[0], ()):
                if tokens[pos : pos + len(ngram)] == ngram:
                    hit_positions.update(range(pos, pos + len(ngram)))
                    matched_ids.add(item_id)
    return (
        len(tokens),
        tuple(sorted(hit_positions)),
        tuple(sorted(map(str, matched_ids - {None}))),
    )


def simhash(text, width=4):
    """Return the text's SimHash fingerprint as a signed 64-bit integer."""
    tokens = words((text or "").translate(_LOWER))
    shingles = [
        " ".join(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    unsigned = sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )
    return unsigned - (unsigned >> 63 << 64)


def hamming_groups(values, max_distance):
    """Map each value to its connected component (a frozenset), linking values within ``max_distance`` bits."""
    groups = []
    for value in set(values):
        neighbors = {
            other
            for other in values
            if ((value ^ other) % 2**64).bit_count() <= max_distance
        }
        adjacent = [group for group in groups if group & neighbors]
        groups = [group for group in groups if group not in adjacent] + [
            frozenset({value}.union(*adjacent))
        ]
    return {value: group for group in groups for value in group}


def min_doc_id(ids):
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (source_char != target_char),
                )
            )
    return row[-1]


def _normalized_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )
