"""Batch encoding with public tokenizer files, producing the same IDs as their native libraries.

Texts are split into *segments* at safe boundaries that no token crosses: before a single space
between two visible characters. This avoids passing long texts to the tokenizer whole, and lets each
worker cache segments instead of encoding them again.
"""

import os
import re
from array import array
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import AddedToken, Tokenizer

from tillbook.llm.common.arrays import segment_sums
from tillbook.llm.common.batches import as_bytes, balanced_slices, flatten

_ID_BYTES = 4
_LIBRARY_BATCH_BYTES = 4_096
# Per-worker cache limits: number of segments and segment size. Each entry uses about 150 bytes.
_CACHED_SEGMENTS = 800_000
_CACHED_SEGMENT_BYTES = 24

# Covers the UTF-8 lead bytes of all multibyte whitespace and of the SentencePiece space marker.
_MAY_START_SPACE = np.isin(
    np.arange(256), [*range(0x21), 0x7F, 0xC2, 0xE1, 0xE2, 0xE3, 0xEF]
)
_PROBE = "It's one of the best ,  isn't it?\n\n In the year 2024 : 1 000 000 (Größe)\n... a - b "


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file's content, serialized with tasks so that executors need no local copy."""

    suffix: str
    content: bytes = field(repr=False)

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Read a ``.json`` or ``.model`` file. Relative paths resolve against ``TOKENIZER_DIR``."""
        file = Path(os.environ.get("TOKENIZER_DIR", "")) / path
        if file.suffix not in _BACKENDS:
            raise ValueError(f"{path} must end in one of {sorted(_BACKENDS)}")
        return cls(file.suffix, file.read_bytes())

    def encoder(self) -> "Encoder":
        """Return the per-process encoder for this vocabulary, which is reused across tasks."""
        return _get_shared_encoder(self)


class Encoder:
    """Encodes texts without BOS/EOS tokens, truncation or padding. Nulls are treated as empty."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._library = _BACKENDS[vocabulary.suffix](vocabulary.content)
        self._cache: dict[bytes, bytes] = {}
        # Disable splitting if the vocabulary has tokens that span spaces.
        self.cuts_texts = self._library.may_be_cut
        unsplit_ids = self._library.encode([self._library.prefix + _PROBE])[0]
        self.cuts_texts &= self.ids(pa.array([_PROBE]))[0].tobytes() == unsplit_ids

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        encoded, indices, text_offsets = self._encode_segments(texts)
        lengths = pc.binary_length(encoded).to_numpy() // _ID_BYTES
        return segment_sums(lengths[indices.to_numpy()], text_offsets)

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and the offsets delimiting each text."""
        encoded, indices, text_offsets = self._encode_segments(texts)
        data, byte_offsets = flatten(encoded.take(indices))
        return data.view(np.int32), byte_offsets[text_offsets] // _ID_BYTES

    def _encode_segments(
        self, texts: pa.Array
    ) -> tuple[pa.Array, pa.Array, np.ndarray]:
        """Return IDs per distinct segment, dictionary indices and each text's segment offsets."""
        segments, text_offsets = self._cut(texts)
        segments = segments.dictionary_encode()
        distinct = segments.dictionary.to_numpy(zero_copy_only=False)
        encoded = list(map(self._cache.get, distinct))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        uncached = segments.dictionary.take(pa.array(cache_misses, pa.int64()))
        for batch_slice in balanced_slices(uncached, _LIBRARY_BATCH_BYTES):
            batch = [
                distinct[i].decode(errors="replace") for i in cache_misses[batch_slice]
            ]
            for i, ids in zip(
                cache_misses[batch_slice], self._library.encode(batch), strict=True
            ):
                encoded[i] = ids
        cacheable = (
            i for i in cache_misses if len(distinct[i]) <= _CACHED_SEGMENT_BYTES
        )
        for i in islice(cacheable, _CACHED_SEGMENTS - len(self._cache)):
            self._cache[distinct[i]] = encoded[i]
        return pa.array(encoded, pa.large_binary()), segments.indices, text_offsets

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        prefix, separator = (
            pa.scalar(x, pa.large_binary()) for x in (self._library.prefix, "")
        )
        data, offsets = flatten(
            pc.binary_join_element_wise(prefix, as_bytes(texts), separator)
        )
        if self._library.newline_is_space:
            data = np.where(data == ord("\n"), np.uint8(ord(" ")), data)
        boundaries = (
            find_safe_boundaries(data, offsets) if self.cuts_texts else offsets[:0]
        )
        insert_indices = np.searchsorted(boundaries, offsets)
        segment_offsets = np.insert(boundaries, insert_indices, offsets)
        buffers = [None, pa.py_buffer(segment_offsets), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(segment_offsets) - 1, buffers
        )
        return segments, insert_indices + np.arange(len(offsets))


def find_safe_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of spaces between two definitely visible characters of the same text."""
    # Padded by three bytes on each side, so that byte i is at i + 3.
    padded = np.pad(data, 3)
    maybe_space = _MAY_START_SPACE[padded]
    multibyte = maybe_space & (padded > 0x7F)
    is_safe = padded == 0x20
    is_safe[3:-3] &= ~(
        maybe_space[4:-2] | maybe_space[2:-4] | multibyte[1:-5] | multibyte[:-6]
    )
    is_safe[offsets + 3] = is_safe[offsets + 2] = False
    return np.flatnonzero(is_safe[3:-3])


class _SentencePieceBackend:
    # SentencePiece prepends a space to its input, so each segment's own leading space is stripped.
    prefix = " "
    newline_is_space = False

    def __init__(self, content: bytes) -> None:
        self._model = SentencePieceProcessor(model_proto=content)
        pieces = self._model.id_to_piece(list(range(len(self._model))))
        self.may_be_cut = not any("▁" in piece.lstrip("▁") for piece in pieces)

    def encode(self, segments: list[str]) -> list[bytes]:
        encoded = self._model.encode(
            [segment[1:] for segment in segments], num_threads=1
        )
        return [array("i", ids).tobytes() for ids in encoded]


class _HuggingFaceBackend:
    prefix = ""
    _SEPARATOR = "\0"

    def __init__(self, content: bytes) -> None:
        self._plain, self._separating = (
            Tokenizer.from_buffer(content) for _ in range(2)
        )
        for tokenizer in (self._plain, self._separating):
            tokenizer.no_truncation()
            tokenizer.no_padding()
        # Text between added tokens is encoded independently, so a separator token lets one call
        # encode many segments. That is much cheaper than one call per segment.
        self._separating.add_tokens([AddedToken(self._SEPARATOR, normalized=False)])
        self._separator_id = self._separating.token_to_id(self._SEPARATOR)
        self.may_be_cut = self._plain.pre_tokenizer is not None
        self._plain_words = _PlainWords.of(self._plain)
        normalize = (
            self._plain.normalizer.normalize_str if self._plain.normalizer else str
        )
        self.newline_is_space = normalize(_PROBE) == normalize(
            _PROBE.replace("\n", " ")
        )

    def encode(self, segments: list[str]) -> list[bytes]:
        if self._plain_words is None:
            return self._encode_in_full(segments)
        encoded = list(map(self._plain_words.encode, segments))
        fallback = [segment for segment, ids in zip(segments, encoded) if ids is None]
        fallback = iter(self._encode_in_full(fallback))
        return [next(fallback) if ids is None else ids for ids in encoded]

    def _encode_in_full(self, segments: list[str]) -> list[bytes]:
        ids = self.ids(self._separating, self._SEPARATOR.join(segments))
        separators = np.flatnonzero(ids == self._separator_id).tolist()
        if len(separators) != len(segments) - 1:
            return [self.ids(self._plain, segment).tobytes() for segment in segments]
        data = ids.tobytes()
        spans = pairwise([-1, *separators, len(ids)])
        return [
            data[_ID_BYTES * (left + 1) : _ID_BYTES * right] for left, right in spans
        ]

    @staticmethod
    def ids(tokenizer: Tokenizer, text: str) -> np.ndarray:
        (encoding,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, np.int32)


class _PlainWords:
    """Fast path that passes Latin-letter words directly to the tokenizer model for a 3x speedup.

    The normalizer and pre-tokenizer are run once up front to build a per-letter translation table.
    """

    _MARKS = '!"#$%&()*+,-./:;=?'
    _WORD = re.compile(f" ([A-Za-zÀ-ÖØ-öø-ÿ]+)([{re.escape(_MARKS)}]{{0,8}})")

    def __init__(
        self, tokenizer: Tokenizer, prefix: str, char_map: dict[int, str]
    ) -> None:
        self._tokenize = tokenizer.model.tokenize
        self._lead = prefix
        self._spellings = char_map
        num_word_tokens = len(_HuggingFaceBackend.ids(tokenizer, " a"))

        @lru_cache(maxsize=4_096)
        def encode_suffix(suffix: str) -> bytes:
            return _HuggingFaceBackend.ids(tokenizer, f" a{suffix}")[
                num_word_tokens:
            ].tobytes()

        self._ending = encode_suffix

    @classmethod
    def of(cls, tokenizer: Tokenizer) -> "_PlainWords | None":
        """Build the fast path if words pre-tokenize whole and apart from punctuation, else None."""

        def pre_tokenize(text: str) -> list[str]:
            if tokenizer.normalizer is not None:
                text = tokenizer.normalizer.normalize_str(text)
            return [
                piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
            ]

        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        if tokenizer.pre_tokenizer is None or not all(
            "<" in text for text in added_tokens
        ):
            return None
        letters = [
            chr(code) for code in range(256) if cls._WORD.fullmatch(f" {chr(code)}")
        ]
        prefix = pre_tokenize(" a")[0][:-1]
        char_map = {
            ord(letter): pre_tokenize(f" {letter}")[0][len(prefix) :]
            for letter in letters
        }
        probe = "".join(letters + letters[::-1])
        expected = prefix + probe.translate(char_map)
        is_valid = all(
            pre_tokenize(f" {probe}{char}") == [expected, char] for char in cls._MARKS
        )
        return cls(tokenizer, prefix, char_map) if is_valid else None

    def encode(self, segment: str) -> bytes | None:
        """Encode a space, a word and any trailing punctuation. Return None for other segments."""
        if not (match := self._WORD.fullmatch(segment)):
            return None
        tokens = self._tokenize(self._lead + match[1].translate(self._spellings))
        return array("i", [token.id for token in tokens]).tobytes() + self._ending(
            match[2]
        )


_BACKENDS = {".json": _HuggingFaceBackend, ".model": _SentencePieceBackend}


@lru_cache(maxsize=1)
def _get_shared_encoder(vocabulary: Vocabulary) -> Encoder:
    # Spark already runs one task per core, so disable tokenizer parallelism by default.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(vocabulary)
