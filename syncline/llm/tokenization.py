"""Tokenizers built from a vocabulary file whose contents are serialized with each task."""

import base64
import json
import os
import re
import string
import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import tokenizers

from syncline.llm.batches import Words, split_binary, flatten_bytes, lengths_to_offsets

# Pre-tokenization pattern used by the public byte-level BPE vocabularies.
BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Known tokenizer pipeline steps, each identified by its required settings.
# These normalizers map a letter independently of its context and preserve whitespace boundaries.
_PER_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
# This pre-tokenizer keeps runs of letters intact, splits off everything else and drops whitespace.
_LETTER_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_SPACE_DROPPING_SPLITS = [
    _LETTER_SPLIT,
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
]
_BYTE_LEVEL_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": False,
}

# A plain word is ASCII or Latin-1 letters, which normalize independently, plus an optional trailing period or comma.
_PLAIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD = re.compile(f"([{_PLAIN_LETTERS}]+)([.,]?)")
_MARKS = ["", ".", ","]
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_MAX_REMEMBERED_WORDS = 800_000
_WORDS_PER_CALL = 256

# Returns the start and exclusive end character offsets of each token in a text.
SpanEncoder = Callable[[str], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Vocabulary:
    """A Hugging Face tokenizers ``.json`` file, or a ``.tiktoken`` rank file with its ``split`` pattern."""

    name: str
    content: bytes
    split: str = BYTE_LEVEL_SPLIT

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> "Vocabulary":
        """Read the file ``name`` from ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
        return cls(name, Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes())

    def tokenizer(self) -> tokenizers.Tokenizer:
        # Disable tokenizer threads by default: Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def span_encoder(self) -> SpanEncoder:
        return (
            self._rank_spans()
            if self.name.endswith(".tiktoken")
            else self._offset_spans()
        )

    def _offset_spans(self) -> SpanEncoder:
        tokenizer = self.tokenizer()

        def encode_spans(text: str) -> tuple[np.ndarray, np.ndarray]:
            offsets = np.array(
                tokenizer.encode(text, add_special_tokens=False).offsets, np.int64
            ).reshape(-1, 2)
            return offsets[:, 0], offsets[:, 1]

        return encode_spans

    def _rank_spans(self) -> SpanEncoder:
        """Build a span encoder for a tiktoken rank file.

        Byte-level tokens cover the text without gaps, so spans follow from how many characters start in each token.
        """
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self.content.splitlines())
        }
        encoding = tiktoken.Encoding(
            self.name, pat_str=self.split, mergeable_ranks=ranks, special_tokens={}
        )
        char_counts, starts_mid_char = np.zeros((2, encoding.n_vocab), np.int64)
        for token, rank in ranks.items():
            char_counts[rank] = len(token.translate(None, _CONTINUATION_BYTES))
            starts_mid_char[rank] = token[:1] in _CONTINUATION_BYTES

        def encode_spans(text: str) -> tuple[np.ndarray, np.ndarray]:
            try:
                ids = encoding.encode_to_numpy(text, disallowed_special=())
            except ValueError:
                # tiktoken's regex engine overflows its stack on very long whitespace runs, so split in Python.
                unsplit_encoding = tiktoken.Encoding(
                    self.name,
                    pat_str="(?s).+",
                    mergeable_ranks=ranks,
                    special_tokens={},
                )
                ids = np.concatenate(
                    [
                        unsplit_encoding.encode_ordinary(match[0])
                        for match in regex.finditer(self.split, text)
                    ]
                )
            ends = np.cumsum(char_counts[ids])
            return ends - char_counts[ids] - starts_mid_char[ids], ends

        return encode_spans


class IdEncoder:
    """Encodes texts to token ids, without special tokens.

    A tokenizer that drops whitespace encodes each word independently, so the ids of a bounded number of
    words are cached, which is several times faster and gives identical output. The cache is used only if
    every step of the tokenizer pipeline is known to be compatible; otherwise whole texts are encoded.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._tokenizer = vocabulary.tokenizer()
        self._remembered: dict[str, bytes] = {}
        self.dtype = np.dtype(
            "<u2" if max(self._tokenizer.get_vocab().values()) < 1 << 16 else "<u4"
        )
        self.is_wordwise, self._takes_plain_words = _detect_fast_paths(
            json.loads(vocabulary.content)
        )
        self._merge, self._marks = self._tokenizer.model.tokenize, dict(
            zip(_MARKS, self._encode(_MARKS))
        )
        self._spelling = {ord(letter): self._spell(letter) for letter in _PLAIN_LETTERS}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, returning the concatenated token ids and the offsets of each text."""
        if not self.is_wordwise:
            packed = self._encode(texts.to_pylist())
            return (
                np.frombuffer(b"".join(packed), self.dtype),
                lengths_to_offsets([*map(len, packed)]) // self.dtype.itemsize,
            )

        words = Words.of(texts)
        dict_encoded = words.values().dictionary_encode()
        distinct_words = dict_encoded.dictionary.view(pa.string()).to_numpy(
            zero_copy_only=False
        )
        packed = np.fromiter(
            map(self._remembered.get, distinct_words), object, len(distinct_words)
        )
        is_uncached = np.equal(packed, None)
        uncached_words = distinct_words[is_uncached].tolist()
        packed[is_uncached] = np.fromiter(self._encode_new(uncached_words), object)
        self._remembered.update(
            islice(
                zip(uncached_words, packed[is_uncached]),
                _MAX_REMEMBERED_WORDS - len(self._remembered),
            )
        )
        data, offsets = flatten_bytes(
            pa.array(packed, pa.binary()).take(dict_encoded.indices)
        )
        return data.view(self.dtype), offsets[words.word_offsets] // self.dtype.itemsize

    def _encode_new(self, words: list[str]) -> Iterator[bytes]:
        plain_ids = [
            self._takes_plain_words and self._encode_plain(word) for word in words
        ]
        remaining = [word for word, ids in zip(words, plain_ids) if not ids]
        batches = (
            remaining[start : start + _WORDS_PER_CALL]
            for start in range(0, len(remaining), _WORDS_PER_CALL)
        )
        remaining_ids = chain.from_iterable(map(self._encode_words, batches))
        return (ids or next(remaining_ids) for ids in plain_ids)

    def _spell(self, letter: str) -> str:
        """Apply the tokenizer's normalizer and pre-tokenizer to a single letter."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        letter = letter if normalizer is None else normalizer.normalize_str(letter)
        return (
            letter
            if pre_tokenizer is None
            else "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(letter))
        )

    def _encode_plain(self, word: str) -> bytes | None:
        """Encode a plain word directly with the tokenizer's model, or return None if it is not plain.

        Only valid if the tokenizer just maps each letter and splits off the trailing punctuation.
        """
        match = _PLAIN_WORD.fullmatch(word)
        if match is None:
            return None
        ids = [token.id for token in self._merge(match[1].translate(self._spelling))]
        return (
            struct.pack(f"<{len(ids)}{self.dtype.char}", *ids) + self._marks[match[2]]
        )

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode the words as one string, which is cheaper, and split the ids by word.

        Falls back to encoding each word separately if the token spans do not align with word boundaries.
        """
        encoding = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        starts, ends = (
            np.fromiter(chain.from_iterable(encoding.offsets), np.int64)
            .reshape(-1, 2)
            .T
        )
        char_offsets = lengths_to_offsets([len(word) + 1 for word in words])
        token_offsets = np.searchsorted(starts, char_offsets)
        word_spans = [char_offsets[:-1], char_offsets[1:] - 1]
        if np.diff(token_offsets).all() and np.array_equal(
            [starts[token_offsets[:-1]], ends[token_offsets[1:] - 1]], word_spans
        ):
            return (
                split_binary(np.array(encoding.ids, self.dtype), token_offsets)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
        return self._encode(words)

    def _encode(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, self.dtype).tobytes() for encoding in encodings]


def _detect_fast_paths(config: dict) -> tuple[bool, bool]:
    """Return whether words are encoded independently, and whether plain words can go directly to the model."""
    normalizers = _flatten_steps(config.get("normalizer"), "normalizers")
    first_pre_tokenizer, *other_pre_tokenizers = _flatten_steps(
        config.get("pre_tokenizer"), "pretokenizers"
    ) or [{}]
    added_tokens = [token["content"] for token in config.get("added_tokens", [])]
    is_wordwise = (
        all(_matches_any(step, _PER_WORD_NORMALIZERS) for step in normalizers)
        and _matches_any(first_pre_tokenizer, _SPACE_DROPPING_SPLITS)
        and all(
            _matches_any(step, [_BYTE_LEVEL_PRE_TOKENIZER])
            for step in other_pre_tokenizers
        )
        and all(token.split() == [token] for token in added_tokens)
        and not config["model"].get("dropout")
    )
    # Added tokens are matched before pre-tokenization, so each needs a character that cannot occur in a plain word.
    no_collisions = all(
        any(char.isascii() and char not in [*_PLAIN_LETTERS, *_MARKS] for char in token)
        for token in added_tokens
    )
    return is_wordwise, is_wordwise and no_collisions and _matches_any(
        first_pre_tokenizer, [_LETTER_SPLIT]
    )


def _flatten_steps(step: dict | None, children_key: str) -> list[dict]:
    """Return the steps of a normalizer or pre-tokenizer in order, flattening nested sequences."""
    if step is None:
        return []
    return (
        [
            leaf
            for child in step[children_key]
            for leaf in _flatten_steps(child, children_key)
        ]
        if children_key in step
        else [step]
    )


def _matches_any(step: dict, known_steps: list[dict]) -> bool:
    return any(settings.items() <= step.items() for settings in known_steps)
