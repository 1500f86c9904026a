"""Naive reference implementations used to verify the operators."""

import re
import struct
from collections import Counter
from functools import cache
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from gantryflow.llm.tokens import resolve_tokenizer_path


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def fingerprint(text: str | None) -> int:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingle_starts = range(max(len(tokens) - 2, 1)) if tokens else ()
    hashes = [
        xxh64_intdigest(" ".join(tokens[i : i + 3]).encode(), 42)
        for i in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def links(fingerprints, max_hamming_distance: int = 2) -> set[tuple[int, int]]:
    pairs = combinations(sorted(set(fingerprints)), 2)
    return {
        (a, b)
        for a, b in pairs
        if ((a ^ b) % 2**64).bit_count() <= max_hamming_distance
    }


def find_connected_components(fingerprints: dict[int, int]) -> dict[int, int]:
    labels = {}
    for doc_id in sorted(fingerprints):
        labels.setdefault(fingerprints[doc_id], doc_id)
    edges = links(labels)
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return {doc_id: labels[simhash] for doc_id, simhash in fingerprints.items()}


def remove_repeated_passages(
    texts: dict[int, str | None], ngram_size: int = 20
) -> dict[int, list[str]]:
    seen_ngrams, deduplicated = set(), {}
    for doc_id in sorted(texts):
        tokens, duplicate_indices = words(texts[doc_id]), set()
        for start in range(len(tokens) - ngram_size + 1):
            ngram = " ".join(tokens[start : start + ngram_size])
            if ngram in seen_ngrams:
                duplicate_indices.update(range(start, start + ngram_size))
            seen_ngrams.add(ngram)
        deduplicated[doc_id] = [
            word for i, word in enumerate(tokens) if i not in duplicate_indices
        ]
    return deduplicated


def compute_text_counts(text: str | None) -> dict[str, int]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_indices = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(map((text or "").count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_indices),
    }


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def tokenize_text(name: str, text: str | None) -> list[int]:
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def pack_token_ids(token_ids: list[int]) -> bytes:
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def nearest(
    vectors: dict[int, list[float]], query_ids, k: int
) -> dict[int, list[tuple[int, float]]]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float64)
    neighbours = {}
    for query_id in query_ids:
        query_vector = np.array(vectors[query_id], np.float64)
        similarities = (
            (matrix * query_vector).sum(1)
            / np.linalg.norm(matrix, axis=1)
            / np.linalg.norm(query_vector)
        )
        ranked_indices = [
            i for i in np.lexsort((ids, -similarities))[: k + 1] if ids[i] != query_id
        ]
        neighbours[query_id] = [
            (int(ids[i]), float(similarities[i])) for i in ranked_indices[:k]
        ]
    return neighbours
