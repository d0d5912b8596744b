"""NumPy and Arrow steps that tasks apply to one batch of rows."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Work arrays are many times the size of their text, so a batch is taken in pieces of this size.
CHUNK_BYTES = 4 * 2**20

_BYTES = [bytes([value]) for value in range(256)]
# Translation tables for ``split_words``, which turn every byte between words into a space.
WHITESPACE_TO_SPACE = b"".join(b" " if byte.isspace() else byte for byte in _BYTES)
LOWER_ALPHANUMERIC = b"".join(
    byte.lower() if byte.isalnum() or not byte.isascii() else b" " for byte in _BYTES
)


def sizes_to_offsets(sizes) -> np.ndarray:
    """Where consecutive items of these sizes start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All the numbers of several ranges, one range after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """For each value, whether it differs from the one before it."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into consecutive slices of at most ``limit`` in total, or of one larger item.

    After each, the memory that Arrow no longer needs goes back to the system. Idle workers would
    otherwise all keep their peak.
    """
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        pa.default_memory_pool().release_unused()
        start = stop


def slice_texts(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Cut a batch into slices of whole texts, each about ``limit`` bytes."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def chunk_text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches by the size of their column ``text``."""
    return (batch[part] for batch in batches for part in slice_texts(batch["text"]))


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Each text in UTF-8; null counts as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def make_list_array(offsets: np.ndarray, values) -> pa.ListArray:
    """Consecutive values as one list per row."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Where each list starts among the flattened values; null counts as empty."""
    return sizes_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def make_struct_array(**fields) -> pa.StructArray:
    """Equally long columns as one struct per row."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def get_binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The offsets and the bytes of binary values, without a copy; null counts as empty."""
    values = values.cast(pa.binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return offsets - offsets[0], np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]


def make_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Consecutive bytes as one binary value per row."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def concat_binary_ranges(parts: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Concatenate the binary values between each bound and the next."""
    offsets, data = get_binary_buffers(parts)
    return make_binary_array(offsets[bounds], data)


def pack_varints(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Consecutive non-negative numbers as one binary value per row, in LEB128: 7 bits a byte."""
    sizes = np.ones(len(values), np.int8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 2**bits
    starts = sizes_to_offsets(sizes)
    data = np.empty(starts[-1], np.uint8)
    places = starts[:-1]
    while len(places):
        goes_on = values > 127
        data[places] = values & 127 | goes_on.view(np.uint8) << 7
        places = places[goes_on] + 1
        values = values[goes_on] >> 7
    return make_binary_array(starts[offsets], data)


def unpack_varints(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The offsets and the numbers that :func:`pack_varints` was given."""
    offsets, data = get_binary_buffers(packed)
    lasts = np.flatnonzero(data < 128)
    values = data[lasts].astype(np.int64)
    sizes = np.diff(lasts, prepend=-1)
    for back in range(1, sizes.max(initial=0)):
        longer = np.flatnonzero(sizes > back)
        values[longer] = values[longer] << 7 | data[lasts[longer] - back] & 127
    return np.searchsorted(lasts, offsets), values


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """A one-to-one hash of 64-bit numbers. The constants are those of SplitMix64."""
    mixed = values.astype(np.uint64) + np.uint64(
        0x9E3779B97F4A7C15 * (seed + 1) % 2**64
    )
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


class EncodedWords(NamedTuple):
    """The words of several texts: text ``i`` has ``codes[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def owners(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def coded_by(self, vocabulary: pa.Array) -> np.ndarray:
        """For each word, its place in another vocabulary, or -1."""
        return (
            pc.index_in(self.vocabulary, vocabulary)
            .fill_null(-1)
            .to_numpy()[self.codes]
        )


def split_words(texts: pa.Array, translation: bytes) -> EncodedWords:
    """Translate the texts' bytes and split at spaces, making no Python object per word."""
    encoded = encode_utf8(texts)
    joined = b" ".join([b"", *encoded, b""]).translate(translation)
    in_word = np.frombuffer(joined, np.uint8) != ord(" ")
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, stops = edges[0::2], edges[1::2]
    letters = joined.translate(None, b" ")
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(stops - starts)),
        pa.py_buffer(letters),
    ]
    words = pa.Array.from_buffers(
        pa.large_string(), len(starts), buffers
    ).dictionary_encode()
    text_starts = sizes_to_offsets([len(text) + 1 for text in encoded])
    return EncodedWords(
        words.dictionary, words.indices.to_numpy(), np.searchsorted(starts, text_starts)
    )
