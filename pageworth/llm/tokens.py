"""Vectorized tokenization of text columns, using a tokenizer file from the `tokenizers` library.

Each document's token ids are packed into one binary value of little-endian unsigned 32-bit
integers, which Spark copies as a single block. Read it with `numpy.frombuffer(ids, "<u4")`.
"""

from __future__ import annotations

import os
import string
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from pageworth.llm.batches import counts_to_offsets, split_words

DEFAULT_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
ID_TYPE = np.dtype("<u4")
# Bytes of text to encode per batch.
ENCODING_BYTES = 8 * 2**20

_MAX_REMEMBERED_WORDS = 1_500_000
_WORDS_PER_CALL = 1024
_SPACES = " \t\n\v\f\r"
_PUNCTUATION = string.punctuation.replace("'", "")
# Latin, Greek and Cyrillic letters, none of which are combining characters.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))


def tokenizer_path(path: str | None = None) -> str:
    """Return `path`, falling back to the default tokenizer in the TOKENIZER_DIR directory.

    Executors read the file directly, so it must exist at this path on every executor.
    """
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


class Encoder:
    """Encodes text to the same ids as the tokenizer, without special tokens, truncation or padding.

    If the tokenizer splits on whitespace and discards it, texts can be encoded word by word. Each
    distinct word is then tokenized once per task and cached, which is several times faster.
    Otherwise the encoder falls back to tokenizing whole texts.
    """

    def __init__(self, path: str, plain_specials: bool = False) -> None:
        """If `plain_specials` is set, treat special token strings in the input as ordinary text."""
        self._path = path
        self._plain_specials = plain_specials
        self._forget()

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Nulls are treated as empty."""
        suffix_ids = np.array([] if end_id is None else [end_id], ID_TYPE)
        return (self._by_word if self._drops_spaces else self._by_text)(
            texts, suffix_ids
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_file(self._path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._plain_specials
        return tokenizer

    @cached_property
    def _drops_spaces(self) -> bool:
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        if self._tokenizer.pre_tokenizer is None or set("".join(added_tokens)) & set(
            _SPACES
        ):
            return False
        probe_words = ["It's", "an", "été", "12", "34", "-", "...", "'s", "漢", "字"]
        expected_pieces = [
            piece
            for word in probe_words
            for piece in _pre_tokenize(self._tokenizer, word)
        ]
        probe_texts = (
            space.join(["", *probe_words, ""]) for space in [*_SPACES, _SPACES]
        )
        return all(
            _pre_tokenize(self._tokenizer, text) == expected_pieces
            for text in probe_texts
        )

    @cached_property
    def _plain(self) -> _PlainWordTokenizer:
        return _PlainWordTokenizer(self._tokenizer)

    def _by_text(
        self, texts: pa.Array, suffix_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode
        ids_per_text = [
            np.append(
                np.array(encode(text, add_special_tokens=False).ids, ID_TYPE),
                suffix_ids,
            )
            for text in texts.fill_null("").to_pylist()
        ]
        return np.concatenate([suffix_ids[:0], *ids_per_text]), counts_to_offsets(
            list(map(len, ids_per_text))
        )

    def _by_word(
        self, texts: pa.Array, suffix_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        parts = pa.concat_arrays(self._plain.split(words.vocabulary.cast(pa.string())))
        parts = parts.dictionary_encode()
        vocab_size = len(words.vocabulary)
        ids = self._ids_of(parts.dictionary).take(parts.indices)
        ids_per_word = pc.binary_join_element_wise(
            ids[:vocab_size], ids[vocab_size:], b""
        )
        # Treat the suffix as an extra vocabulary entry appended to every text.
        codes = np.insert(words.codes, np.cumsum(words.counts), vocab_size)
        ordered_ids = pa.concat_arrays(
            [ids_per_word, pa.array([suffix_ids.tobytes()])]
        ).take(codes)
        _, offsets_buffer, data_buffer = ordered_ids.buffers()
        offsets = (
            np.frombuffer(offsets_buffer, np.int32)[counts_to_offsets(words.counts + 1)]
            // ID_TYPE.itemsize
        )
        return np.frombuffer(data_buffer, ID_TYPE, offsets[-1]), offsets.astype(
            np.int64
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if len(self._words) > _MAX_REMEMBERED_WORDS:
            self._forget()
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        is_plain = self._plain.covers(words)
        for mask, tokenize in (
            (is_plain, self._plain.tokenize),
            (~is_plain, self._tokenize),
        ):
            misses = np.flatnonzero(mask & (cache_indices < 0))
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            self._words = pa.concat_arrays([self._words, words.take(misses)])
            self._ids = pa.concat_arrays(
                [self._ids, *_tokenize_in_batches(tokenize, words.take(misses))]
            )
        return self._ids.take(cache_indices)

    def _tokenize(self, words: list[str]) -> pa.Array:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return to_binary(np.array(encoding.ids, ID_TYPE), offsets)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array([], pa.binary())


class _PlainWordTokenizer:
    """Fast path that passes letter-only words directly to the tokenizer's model.

    Normalization and pre-tokenization dominate tokenization time, but for these words they reduce
    to a per-character mapping. The fast path is disabled unless probe inputs confirm that this
    holds for the given tokenizer.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        normalized = {letter: _pre_tokenize(tokenizer, letter) for letter in _LETTERS}
        self._letters = "".join(
            letter for letter in _LETTERS if len(normalized[letter]) == 1
        )
        self._spelling = str.maketrans(
            {letter: normalized[letter][0] for letter in self._letters}
        )
        self._model = Tokenizer(tokenizer.model)
        self._model.pre_tokenizer = pre_tokenizers.WhitespaceSplit()

        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        self._ends_word = np.array(
            [bool(suffix) and str(token).endswith(suffix) for token in tokens]
        )
        if not (suffix and self._agrees_with(tokenizer)):
            self._letters = ""

    def split(self, words: pa.Array) -> list[pa.Array]:
        """Split each word into (letters, trailing punctuation), or (word, "") if not of that form."""
        remainder = pc.utf8_ltrim(words, self._letters)
        can_split = pc.equal(pc.ascii_ltrim(remainder, _PUNCTUATION), "")
        return [
            pc.if_else(can_split, pc.ascii_rtrim(words, _PUNCTUATION), words),
            pc.if_else(can_split, remainder, ""),
        ]

    def covers(self, words: pa.Array) -> np.ndarray:
        only_letters = pc.equal(pc.utf8_ltrim(words, self._letters), "")
        return pc.and_(only_letters, pc.not_equal(words, "")).to_numpy(
            zero_copy_only=False
        )

    def tokenize(self, words: list[str]) -> pa.Array:
        (encoding,) = self._model.encode_batch_fast(
            [" ".join(words).translate(self._spelling)]
        )
        ids = np.array(encoding.ids, ID_TYPE)
        return to_binary(ids, np.flatnonzero(np.append(True, self._ends_word[ids])))

    def _agrees_with(self, tokenizer: Tokenizer) -> bool:
        def encode(text: str) -> bytes:
            return np.array(
                tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
            ).tobytes()

        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        probe_words = [self._letters, self._letters[::-1], *self._letters]
        return (
            all(
                token.lstrip(self._letters).lstrip(_PUNCTUATION)
                for token in added_tokens
            )
            and self.tokenize(probe_words).to_pylist()
            == [encode(word) for word in probe_words]
            and all(
                encode(f"word{punct}") == encode("word") + encode(punct)
                for punct in [*_PUNCTUATION, _PUNCTUATION]
            )
        )


def to_binary(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array over `ids`, with one value per pair of adjacent `offsets`."""
    offsets_buffer = pa.py_buffer((offsets * ID_TYPE.itemsize).astype(np.int32))
    data_buffer = pa.py_buffer(np.ascontiguousarray(ids, ID_TYPE))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def _pre_tokenize(tokenizer: Tokenizer, text: str) -> list[str]:
    """Normalize and pre-tokenize `text` into the strings passed to the tokenizer's model."""
    text = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
    return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]


def _tokenize_in_batches(
    tokenize: Callable[[list[str]], pa.Array], words: pa.Array
) -> Iterator[pa.Array]:
    for start in range(0, len(words), _WORDS_PER_CALL):
        yield tokenize(
            words.slice(start, _WORDS_PER_CALL).to_numpy(zero_copy_only=False).tolist()
        )
