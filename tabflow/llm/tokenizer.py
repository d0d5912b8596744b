"""Pretrained tokenizer loading and encoding, with word splitting that preserves token ids."""

import json
import os
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tabflow.errors import ConfigurationError
from tabflow.llm import arrays

WORD_BPE = "word_bpe_49k.json"

# Outside Latin and Cyrillic letters and common punctuation, lowercasing before Unicode
# composition may give a different result than lowercasing after it.
_COMPLEX_CHAR_PATTERN = (
    r"[^\x00-\x{12F}\x{131}-\x{2FF}\x{400}-\x{482}\x{2010}-\x{205E}]"
)
_PUNCTUATION_AFTER_LETTER = r"([a-zß-öø-ÿ])([.,;:!?])"
_MAX_CACHED_WORDS = 2**19
_MAX_CACHED_WORD_LENGTH = 32
_ENCODE_BATCH_SIZE = 2_048


def resolve_tokenizer_path(filename: str = WORD_BPE, folder: str | None = None) -> str:
    """Return the path to a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ConfigurationError(
            "set TOKENIZER_DIR to the folder that holds the tokenizer files"
        )
    return os.path.join(folder, filename)


class WordSplitter(NamedTuple):
    """Splits texts into words whose concatenated token ids match those of the full text.

    Words are lowercased and separated from trailing punctuation where the tokenizer would do the
    same, which greatly reduces the number of distinct words. ``delicate`` is a regex matching texts
    that are unsafe to normalize this way; these are only split on whitespace.
    """

    delicate: str

    def split(self, texts: pa.Array) -> arrays.EncodedWords:
        """Split each text into words. Null texts produce no words."""
        lowercased = pc.utf8_lower(texts)
        normalized = pc.replace_substring_regex(
            lowercased, _PUNCTUATION_AFTER_LETTER, r"\1 \2"
        )
        safe_texts = pc.if_else(
            pc.match_substring_regex(texts, self.delicate), texts, normalized
        )
        return arrays.split_words(safe_texts, arrays.WHITESPACE_TO_SPACE)


@dataclass(frozen=True)
class Vocabulary:
    """A Hugging Face tokenizer. It is serialized with tasks, so executors do not need the file.

    ``splitter`` is None if the token ids depend on the whitespace between words.
    """

    tokenizer: Tokenizer
    splitter: WordSplitter | None

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a tokenizer, disable truncation and padding, and detect how it splits words."""
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode(*texts: str) -> list[int]:
            encodings = tokenizer.encode_batch_fast(
                list(texts), add_special_tokens=False
            )
            return [token_id for encoding in encodings for token_id in encoding.ids]

        if encode(" in  to\nan\t.") != encode("in", "to", "an", "."):
            return cls(tokenizer, None)
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        unsafe_patterns = [
            _COMPLEX_CHAR_PATTERN,
            *(rf"(?i:\Q{added_token}\E)" for added_token in added_tokens),
        ]
        can_normalize = encode("Été, In.") == encode("été", ",", "in", ".")
        return cls(
            tokenizer, WordSplitter("|".join(unsafe_patterns) if can_normalize else "")
        )

    @property
    def id_type(self) -> str:
        """The narrowest little-endian NumPy dtype (16 or 32 bits) that fits every token id."""
        return "<u2" if max(self.tokenizer.get_vocab().values()) < 2**16 else "<u4"

    @property
    def has_decoder(self) -> bool:
        """Whether a decoder is configured. Without one, decoding just joins tokens with spaces."""
        return json.loads(self.tokenizer.to_str())["decoder"] is not None


def encode_packed_ids(
    tokenizer: Tokenizer, texts: list[str], id_type: str
) -> list[bytes]:
    """Encode each text as token ids packed into bytes, without adding special tokens."""
    packed_ids = []
    for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
        batch = texts[start : start + _ENCODE_BATCH_SIZE]
        encodings = tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        packed_ids += [
            np.array(encoding.ids, id_type).tobytes() for encoding in encodings
        ]
    return packed_ids


class TextEncoder:
    """Encodes full texts on executors, using a bounded cache of token ids per word."""

    def __init__(self, spark: SparkSession, vocabulary: Vocabulary) -> None:
        # Worker processes reuse broadcast values, so the word cache persists across tasks.
        self._shared = spark.sparkContext.broadcast((vocabulary.tokenizer, {}))
        self._splitter = vocabulary.splitter
        self._id_type = vocabulary.id_type

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids for each text."""
        tokenizer, cache = self._shared.value
        if self._splitter is None:
            return encode_packed_ids(
                tokenizer, texts.fill_null("").to_pylist(), self._id_type
            )
        words = self._splitter.split(texts)
        distinct_words = words.vocabulary.to_numpy(zero_copy_only=False)
        token_ids = list(map(cache.get, distinct_words))
        cache_misses = [
            index for index, packed in enumerate(token_ids) if packed is None
        ]
        uncached_words = distinct_words[cache_misses].tolist()
        encoded = encode_packed_ids(tokenizer, uncached_words, self._id_type)
        for index, word, packed in zip(cache_misses, uncached_words, encoded):
            token_ids[index] = packed
            if len(cache) < _MAX_CACHED_WORDS and len(word) <= _MAX_CACHED_WORD_LENGTH:
                cache[word] = packed
        ordered_ids = pa.array(token_ids, pa.binary()).take(words.codes)
        return arrays.concat_binary_ranges(ordered_ids, words.offsets).to_pylist()
