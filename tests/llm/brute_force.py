"""Brute-force reference implementations of the corpus operators, independent of the library."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections import defaultdict

import tiktoken
import xxhash

Documents = list[tuple[int | None, str | None]]

SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def folded(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded(text))


def windows(items: list, width: int) -> list[tuple]:
    """Return all sliding windows of ``width`` items. A shorter, non-empty input gives one partial window."""
    return [
        tuple(items[start : start + width])
        for start in range(max(len(items) - width + 1, bool(items)))
    ]


def jaccard(left: list[str], right: list[str]) -> float:
    left_shingles = set(windows(left, 5))
    right_shingles = set(windows(right, 5))
    return len(left_shingles & right_shingles) / len(left_shingles | right_shingles)


def find_secret_spans(
    text: str | None, patterns: dict = SECRET_PATTERNS
) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in patterns.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def secret_report(documents: Documents) -> list[tuple]:
    rows = []
    for doc_id, text in documents:
        spans = find_secret_spans(text)
        counts = [sum(span[0] == kind for span in spans) for kind in SECRET_PATTERNS]
        rows.append(
            (
                doc_id,
                *counts,
                sha256(",".join(":".join(map(str, span)) for span in spans)),
            )
        )
    return rows


def contamination(
    documents: Documents, benchmark: Documents, width: int = 13
) -> list[tuple]:
    ngram_index = defaultdict(set)
    for item_id, text in benchmark:
        for ngram in windows(words(text), width):
            ngram_index[ngram].add(item_id)
    rows, ngram_sizes = [], set(map(len, ngram_index))
    for doc_id, text in documents:
        tokens = words(text)
        matched_positions = set()
        item_ids = set()
        for size in ngram_sizes:
            for start in range(len(tokens) - size + 1):
                if (ngram := tuple(tokens[start : start + size])) in ngram_index:
                    matched_positions.update(range(start, start + size))
                    item_ids |= ngram_index[ngram]
        sorted_ids = sorted(item_ids, key=lambda item: (item is not None, item))
        rows.append(
            (
                doc_id,
                len(tokens),
                sorted(matched_positions),
                sorted_ids,
                bool(matched_positions) and 20 * len(matched_positions) >= len(tokens),
            )
        )
    return rows


def simhash(text: str | None) -> int:
    shingles = windows(re.findall(r"[^\x20\x09-\x0D]+", folded(text)), 3)
    hash_bits = "".join(
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    )
    return int(
        "".join(
            "01"[2 * hash_bits[bit::64].count("1") > len(shingles)] for bit in range(64)
        ),
        2,
    )


def simhash_components(
    fingerprints: list[tuple[int | None, int]], max_distance: int = 2
) -> list[tuple]:
    """Return ``(doc_id, fingerprint, minimum doc_id in its connected component)`` for each document."""
    unvisited, component_ids = {fingerprint for _, fingerprint in fingerprints}, {}
    while unvisited:
        component = [unvisited.pop()]
        for fingerprint in component:
            neighbors = {
                other
                for other in unvisited
                if (fingerprint ^ other).bit_count() <= max_distance
            }
            unvisited -= neighbors
            component += neighbors
        members = set(component)
        doc_ids = [
            doc_id
            for doc_id, fingerprint in fingerprints
            if fingerprint in members and doc_id is not None
        ]
        component_ids |= dict.fromkeys(component, min(doc_ids, default=None))
    return [
        (doc_id, fingerprint, component_ids[fingerprint])
        for doc_id, fingerprint in fingerprints
    ]


def repeated_bytes(documents: Documents, width: int = 50) -> list[tuple]:
    ranked_texts = [
        (float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in documents
    ]
    min_rank_by_window = {}
    for rank, data in sorted(ranked_texts):
        for offset in range(len(data) - width + 1):
            min_rank_by_window.setdefault(data[offset : offset + width], rank)
    rows = []
    for (doc_id, _), (rank, data) in zip(documents, ranked_texts):
        duplicate_mask = bytearray(len(data))
        for offset in range(len(data) - width + 1):
            if min_rank_by_window[data[offset : offset + width]] < rank:
                duplicate_mask[offset : offset + width] = b"x" * width
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        rows.append(
            (
                doc_id,
                len(data),
                [match.span() for match in re.finditer(b"x+", duplicate_mask)],
                deduplicated,
            )
        )
    return rows


def tokenizer() -> tiktoken.Encoding:
    with open(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb"
    ) as vocab_file:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, vocab_file)
        }
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    return tiktoken.Encoding(
        "plain", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
