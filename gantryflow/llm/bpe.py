"""Byte-pair encoding (BPE) that pre-splits words at guaranteed token boundaries, and decoding.

If a pair of adjacent bytes appears in no vocabulary token, it can never be merged, so every
encoding has a token boundary there. Words are split at all such boundaries. The fragments are
merged independently, with caching for repeated fragments, and their ids are concatenated.

Normalisation and pre-tokenization follow the tokenizer file and are delegated to the tokenizers
library, so that both implementations agree on Unicode edge cases.
"""

import json
import re
from functools import lru_cache
from heapq import heapify, heappop, heappush
from operator import add
from pathlib import Path

import numpy as np
from pyspark.sql import Column
from tokenizers import Tokenizer

from gantryflow.llm.text import to_utf8_bytes
from gantryflow.llm.tokens import WordEncoder, pack_ids, build_text_encoder
from gantryflow.llm.workers import PerWorker, map_lists, map_values

_MAX_CACHED_FRAGMENTS = 1 << 16
_MAX_CACHED_FRAGMENT_BYTES = 32
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def encode(path: str, text: Column | str = "text") -> Column:
    """Encode text to packed token ids using the byte-level BPE tokenizer file at ``path``.

    No special tokens are added, but one that appears literally in the text is encoded to its id.
    Null and empty texts produce no ids.
    """
    return map_lists(
        build_text_encoder(path, FragmentEncoder), "binary", to_utf8_bytes(text)
    )


def decode(path: str, ids: Column | str = "ids") -> Column:
    """Decode packed ids to text, keeping special tokens. Unknown ids are skipped; null stays null.

    If the tokenizer file defines no decoder, tokens are joined with spaces.
    """
    decoder = PerWorker(_Decoder, Path(path).read_text(encoding="utf-8"))
    return map_values(lambda packed: decoder.get().decode(packed), "string", ids)


class FragmentEncoder(WordEncoder):
    """Encodes words by splitting at guaranteed token boundaries and merging within each fragment.

    Fragments represent each byte as one character, as byte-level vocabularies do.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        config = json.loads(tokenizer_json)
        model = config["model"]
        added_tokens = config["added_tokens"]
        if (
            model["type"] != "BPE"
            or config["pre_tokenizer"] is None
            or any(model.get(option) for option in _UNSUPPORTED_MODEL_OPTIONS)
            or any(
                token[option]
                for token in added_tokens
                for option in _UNSUPPORTED_TOKEN_OPTIONS
            )
        ):
            raise ValueError("only plain byte-level BPE tokenizers are supported")

        self._ids = vocab = model["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = {
            (vocab[left], vocab[right]): (rank, vocab[left + right])
            for rank, (left, right) in enumerate(pairs)
        }
        self._joinable = {
            pair for token in vocab for pair in map(add, token, token[1:])
        }
        self._special = {
            token["content"]: pack_ids([token["id"]]) for token in added_tokens
        }
        longest_first = map(re.escape, sorted(self._special, key=len, reverse=True))
        self._special_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        normalizer = self.tokenizer.normalizer
        self._normalize = str if normalizer is None else normalizer.normalize_str
        self._split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self._merge_cached = lru_cache(_MAX_CACHED_FRAGMENTS)(self._merge)

    def encode_parts(self, parts: list[str]) -> list[bytes]:
        """Encode each part to packed token ids, one fragment at a time."""
        return list(map(self._encode_part, parts))

    def _encode_part(self, text: str) -> bytes:
        ids = []
        for section in self._special_pattern.split(text):
            if section in self._special:
                ids.append(self._special[section])
                continue
            for word, _ in self._split(self._normalize(section)):
                *leading_fragments, last_fragment = self.fragments(word)
                ids += [
                    self._encode_fragment(fragment, "")
                    for fragment in leading_fragments
                ]
                ids.append(self._encode_fragment(last_fragment, self.word_end))
        return b"".join(ids)

    def fragments(self, word: str) -> list[str]:
        """Split a word at every adjacent byte pair that appears in no vocabulary token."""
        if self._joinable.issuperset(map(add, word, word[1:])):
            return [word]
        boundaries = [
            pos
            for pos in range(1, len(word))
            if word[pos - 1 : pos + 1] not in self._joinable
        ]
        return [
            word[start:end]
            for start, end in zip([0, *boundaries], [*boundaries, len(word)])
        ]

    def _encode_fragment(self, fragment: str, suffix: str) -> bytes:
        merge = (
            self._merge_cached
            if len(fragment) <= _MAX_CACHED_FRAGMENT_BYTES
            else self._merge
        )
        return merge(fragment, suffix)

    def _merge(self, fragment: str, suffix: str) -> bytes:
        """Apply merges by rank, leftmost first, using a heap over a linked list of tokens."""
        get_merge = self._merges.get
        symbols = map(self._ids.get, [*fragment[:-1], fragment[-1] + suffix])
        tokens = [None, *[token for token in symbols if token is not None], None]
        prev_pos = list(range(-1, len(tokens) - 1))
        next_pos = list(range(1, len(tokens) + 1))
        merges = enumerate(map(get_merge, zip(tokens, tokens[1:])))
        heap = [(merge[0], pos) for pos, merge in merges if merge]
        heapify(heap)
        while heap:
            rank, pos = heappop(heap)
            right = next_pos[pos]
            merge = get_merge((tokens[pos], tokens[right]))
            if not merge or merge[0] != rank:
                continue
            tokens[pos] = token = merge[1]
            tokens[right] = None
            next_pos[pos] = right = next_pos[right]
            prev_pos[right] = pos
            if merge := get_merge((tokens[prev_pos[pos]], token)):
                heappush(heap, (merge[0], prev_pos[pos]))
            if merge := get_merge((token, tokens[right])):
                heappush(heap, (merge[0], pos))
        return pack_ids([token for token in tokens if token is not None])


class _Decoder:
    def __init__(self, tokenizer_json: str):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        vocab = tokenizer.get_vocab()
        # The last entry is an empty sentinel; out-of-range ids are clipped to it.
        self._tokens = np.full(max(vocab.values()) + 2, "", object)
        self._tokens[list(vocab.values())] = np.array(list(vocab), object)
        self._join = " ".join if tokenizer.decoder is None else tokenizer.decoder.decode

    def decode(self, packed: bytes | None) -> str | None:
        if packed is None:
            return None
        tokens = self._tokens.take(np.frombuffer(packed, "<u4"), mode="clip")
        return self._join(list(filter(None, tokens.tolist())))
