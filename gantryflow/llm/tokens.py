"""Tokenize text with a tokenizer file, caching the token IDs of each distinct word per worker.

Texts are split before a single space or after a single line feed between two visible characters,
and between a letter and a punctuation mark. Tokenizers that pre-tokenize into words never merge
across these boundaries, so a text's token IDs are the concatenation of its segments' IDs.
"""

import os
import string
import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import octet_length
from tokenizers import Tokenizer

from gantryflow.llm.workers import PerWorker, batch_by_size

ID_BYTES = 4
CACHE_BYTES = 112 << 20
# Larger batches have a lower proportion of distinct words, so they deduplicate better.
TOKENIZE_BATCH_BYTES = 6 << 20

# Maps UTF-8 texts to their packed token IDs.
Encode = Callable[[Sequence[bytes]], list[bytes]]

_BLANK, _SPACE, _LINE_FEED, _VISIBLE, _LETTER, _MARK = range(6)
_CHARACTER_CLASSES = {
    " ": _SPACE,
    "\n": _LINE_FEED,
    **dict.fromkeys(string.ascii_letters, _LETTER),
    **dict.fromkeys('.,;:!?"()/*#$%&', _MARK),
}
_BYTE_CLASS_TABLE = bytes(
    _CHARACTER_CLASSES.get(chr(n), _VISIBLE if n > ord(" ") else _BLANK)
    for n in range(256)
)
_MULTIBYTE_WHITESPACE = [
    char.encode() for char in map(chr, range(0x80, 0x3001)) if char.isspace()
]
_BYTES_PER_ENTRY = 120
_CHUNK_CHARACTERS = 1 << 11
# The symbol that represents a space in byte-level vocabularies.
_SPACE_SYMBOL = "Ġ"
_PROBE_TEXT = "It's a  trial, of 12 345 cuts.\nSo . \n\n Ünder\tit: the end "


class WordEncoder:
    """Caching encoder that matches ``tokenizers`` without special tokens, padding or truncation."""

    def __init__(self, tokenizer_json: str):
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

        self.word_end = getattr(self.tokenizer.model, "end_of_word_suffix", None) or ""
        vocabulary = self.tokenizer.get_vocab()
        self._marks_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._marks_word[list(vocabulary.values())] = [
            (
                token.endswith(self.word_end)
                if self.word_end
                else token.startswith(_SPACE_SYMBOL)
            )
            for token in vocabulary
        ]

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Return the packed token IDs of each UTF-8 text."""
        content = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        split_offsets = _find_split_offsets(content, text_offsets)
        buffers = [None, pa.py_buffer(split_offsets), pa.py_buffer(content)]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(split_offsets) - 1, buffers
        ).dictionary_encode()
        ids = pa.array(self._recall(segments.dictionary), pa.large_binary()).take(
            segments.indices
        )
        _, id_offsets, packed = ids.buffers()
        ends = np.frombuffer(id_offsets, np.int64, len(split_offsets))[
            np.searchsorted(split_offsets, text_offsets)
        ]
        result_buffers = [None, pa.py_buffer(ends), packed]
        return pa.Array.from_buffers(
            pa.large_binary(), len(texts), result_buffers
        ).to_pylist()

    def encode_parts(self, segments: list[str]) -> list[bytes]:
        """Return the packed token IDs of segments that are not cached."""
        words = [
            segment
            for segment in segments
            if segment[0] == " " and segment[1:].isalpha()
        ]
        ids = dict(zip(words, self._encode_joined(words)))
        remaining = [segment for segment in segments if segment not in ids]
        ids.update(zip(remaining, self.encode_uncut(remaining)))
        return [ids[segment] for segment in segments]

    def encode_uncut(self, texts: list[str]) -> list[bytes]:
        """Tokenize each text without splitting it and return its packed token IDs."""
        return [
            pack_ids(encoding.ids)
            for batch in batch_by_size(texts, len, _CHUNK_CHARACTERS)
            for encoding in self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]

    def _encode_joined(self, words: list[str]) -> Iterator[bytes]:
        """Encode words as concatenated text, which costs half as much as encoding them separately.

        The result is split at word-boundary tokens. If there is not exactly one per word, the
        batch falls back to encoding each word separately.
        """
        for batch in batch_by_size(words, len, _CHUNK_CHARACTERS):
            (ids,) = self.encode_uncut(["".join(batch)])
            marker_offsets = ID_BYTES * np.flatnonzero(
                self._marks_word[np.frombuffer(ids, "<u4")]
            )
            bounds = (
                np.append(0, marker_offsets + ID_BYTES)
                if self.word_end
                else np.append(marker_offsets, len(ids))
            )
            ids_per_word = [ids[start:end] for start, end in pairwise(bounds.tolist())]
            yield from (
                ids_per_word
                if len(ids_per_word) == len(batch)
                else self.encode_uncut(batch)
            )

    def _recall(self, distinct_segments: pa.Array) -> list[bytes]:
        segments = distinct_segments.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self._known.get, segments))
        cache_misses = [i for i, cached in enumerate(ids) if cached is None]
        for i, packed in zip(
            cache_misses,
            self.encode_parts([segments[i].decode() for i in cache_misses]),
        ):
            ids[i] = self._known[segments[i]] = packed
            self._known_bytes += _BYTES_PER_ENTRY + len(segments[i]) + len(packed)
        if self._known_bytes > CACHE_BYTES:
            # Evict the newest entries first, since frequent words tend to be cached early.
            while self._known_bytes > CACHE_BYTES * 0.75:
                self._known_bytes -= _BYTES_PER_ENTRY + sum(
                    map(len, self._known.popitem())
                )
        return ids


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def build_text_encoder(
    path: str, encoder_cls: type[WordEncoder] = WordEncoder
) -> Encode:
    """Build an encoder that can be sent to executors; only the driver needs the tokenizer file.

    Raises ``ValueError`` if the tokenizer merges across segment boundaries in a probe text.
    """
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    local_encoder = encoder_cls(tokenizer_json)
    added_tokens = local_encoder.tokenizer.get_added_tokens_decoder().values()
    probe_texts = [_PROBE_TEXT, *(f"a {token.content} b" for token in added_tokens)]
    if local_encoder.encode(
        [text.encode() for text in probe_texts]
    ) != local_encoder.encode_uncut(probe_texts):
        raise ValueError(f"{path} does not encode words independently of each other")
    encoder = PerWorker(encoder_cls, tokenizer_json)
    return lambda texts: encoder.get().encode(texts)


def encode_documents(
    docs: Iterable[dict], encode: Encode, end_id: int
) -> Iterator[tuple]:
    """Tokenize each row's UTF-8 ``text`` and yield ``(doc_id, ids)`` with ``end_id`` appended."""
    packed_end_id = pack_ids([end_id])
    for batch in batch_by_size(
        docs, lambda doc: _BYTES_PER_ENTRY + len(doc["text"]), TOKENIZE_BATCH_BYTES
    ):
        for doc, ids in zip(batch, encode([doc["text"] for doc in batch])):
            yield doc["doc_id"], ids + packed_end_id


def token_count(ids: Column | str = "ids") -> Column:
    """Return the number of tokens in a column of packed IDs."""
    return (octet_length(ids) / ID_BYTES).cast("long")


def pack_ids(ids: list[int]) -> bytes:
    """Pack token IDs as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def _find_split_offsets(content: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets where concatenated texts can be split, including ``text_offsets``."""
    data = np.frombuffer(content, np.uint8)
    byte_classes = np.frombuffer(
        bytearray(content.translate(_BYTE_CLASS_TABLE)), np.uint8
    )
    lead_offsets = np.flatnonzero(data >= _MULTIBYTE_WHITESPACE[0][0])
    lead_offsets = lead_offsets[
        np.isin(
            data[lead_offsets], [whitespace[0] for whitespace in _MULTIBYTE_WHITESPACE]
        )
    ]
    for whitespace in _MULTIBYTE_WHITESPACE:
        starts = lead_offsets
        for shift, byte in enumerate(whitespace):
            starts = starts[data[starts + shift] == byte]
        byte_classes[starts[:, None] + np.arange(len(whitespace))] = _BLANK

    is_visible = byte_classes >= _VISIBLE
    between_visible = is_visible[:-2] & is_visible[2:]
    is_split = np.zeros(len(content) + 2, bool)
    is_split[1:-3] |= between_visible & (byte_classes[1:-1] == _SPACE)
    is_split[2:-2] |= between_visible & (byte_classes[1:-1] == _LINE_FEED)
    is_split[1:-2] |= (byte_classes[:-1] == _LETTER) & (byte_classes[1:] == _MARK)
    # Never split before a text's trailing space, regardless of how the next text starts.
    is_split[text_offsets - 1] = False
    is_split[text_offsets] = True
    return np.flatnonzero(is_split)
