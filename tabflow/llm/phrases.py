"""Content-defined chunking of texts into phrases, used to detect duplicate windows.

A *window* is a substring of the minimum length that counts as a duplicate. Phrases start at
*anchors* (minimizers): among any ``reach`` consecutive positions, the one whose next 8 bytes have the
smallest hash. An anchor depends only on nearby bytes, so all copies of a window contain the same
complete phrases and can differ only in the partial phrases at either end. Spans are (start, stop) rows.
"""

from typing import NamedTuple

import numpy as np
import xxhash

from tabflow.llm.arrays import sizes_to_offsets, run_start_mask

GRAM_BYTES = 8
PROVEN, DOUBTFUL, WITNESS, _UNIQUE = range(4)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BITS = np.uint64(2**32 - 1)


class PhraseScheme(NamedTuple):
    """Chunking scheme for windows of ``window`` bytes, giving about six phrases per window."""

    window: int

    @property
    def reach(self) -> int:
        """The maximum phrase length in bytes."""
        return self.window * 8 // 25

    def _anchors(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the anchors and, for each, the start of the first ``reach`` positions that select it."""
        ngrams = np.ndarray(len(text) - GRAM_BYTES + 1, "<u8", text, strides=(1,))
        keys = (ngrams * _GOLDEN_RATIO) & ~_LOW_BITS | np.arange(
            len(ngrams), dtype=np.uint64
        )
        width = 1
        while step := min(width, self.reach - width):
            keys = np.minimum(keys[:-step], keys[step:])
            width = width + step
        (selection_starts,) = run_start_mask(keys).nonzero()
        return (keys[selection_starts] & _LOW_BITS).view(np.int64), selection_starts

    def phrases(self, text: bytes) -> np.ndarray:
        """Return a (start, stop, hash) row per phrase. A text shorter than a window has none."""
        if len(text) < self.window:
            return np.empty((0, 3), np.int64)
        anchors, _ = self._anchors(text)
        starts, stops = anchors[:-1], anchors[1:]
        return np.column_stack(
            [starts, stops, _hash_spans(text, starts, stops)[:, 0] | 1]
        )

    def assess(
        self,
        texts: list[bytes],
        match_lengths: np.ndarray,
        max_depth: int,
        is_duplicate: np.ndarray,
    ) -> list[np.ndarray]:
        """Classify spans by how many leading phrases, up to ``max_depth``, each suffix shares.

        Returns rows of start, stop, kind and two hashes. ``PROVEN`` rows are spans of shared phrases
        at least one window long. The others are runs of window starts whose complete phrases are
        shared: ``DOUBTFUL`` if they extend beyond the proven spans, otherwise ``WITNESS``, kept
        because a ``DOUBTFUL`` window elsewhere may duplicate them. The first hash covers the *core*,
        the bytes common to all windows of the run from its anchor on. The second covers all its bytes.

        The texts are concatenated with a one-byte separator and processed as a batch. The result
        has one array per text.
        """
        text_offsets = sizes_to_offsets([len(text) + 1 for text in texts])
        text_spans = np.column_stack([text_offsets[:-1], text_offsets[1:] - 1])
        anchors_per_text = [self._anchors(text) for text in texts]
        anchor_counts = np.array([len(anchors) for anchors, _ in anchors_per_text])
        base_offsets = np.repeat(text_offsets[:-1], anchor_counts)
        anchors, selection_starts = (
            np.concatenate(arrays) + base_offsets for arrays in zip(*anchors_per_text)
        )
        # The last anchor of each text does not start a phrase.
        match_lengths = np.insert(match_lengths, np.cumsum(anchor_counts - 1), 0)
        matches = np.column_stack(
            [anchors, anchors[np.arange(len(match_lengths)) + match_lengths]]
        )
        proven = merge_spans(
            np.vstack(
                [
                    matches[np.diff(matches)[:, 0] >= self.window],
                    text_spans[is_duplicate],
                ]
            )
        )

        starts, stops, kinds, first_phrase = self._runs(
            text_spans, proven, selection_starts, match_lengths, max_depth
        )
        joined = b" ".join(texts)
        core_hashes = _hash_spans(
            joined,
            anchors[first_phrase],
            anchors[first_phrase] + self.window - self.reach + 1,
        )
        content_hashes = _hash_spans(joined, starts, stops + self.window - 1)
        runs = np.column_stack(
            [starts, stops, kinds, core_hashes[:, 0], content_hashes[:, 0]]
        )
        rows = np.vstack(
            [np.pad(proven, [(0, 0), (0, 3)], constant_values=PROVEN), runs]
        )
        return _split_spans_by_text(rows, text_offsets)

    def _runs(
        self,
        text_spans: np.ndarray,
        proven_spans: np.ndarray,
        selection_starts: np.ndarray,
        match_lengths: np.ndarray,
        max_depth: int,
    ) -> tuple[np.ndarray, ...]:
        """Return the start, stop, kind and first phrase of each run of candidate duplicate windows.

        Only evaluates the window offsets at which one of these values can change.
        """
        valid_bounds, proven_bounds = (
            (spans - [0, self.window - 1]).ravel()
            for spans in (text_spans, proven_spans)
        )
        last_selection = self.window - self.reach - GRAM_BYTES + 1
        offsets = np.concatenate(
            [
                selection_starts,
                selection_starts - last_selection,
                valid_bounds,
                proven_bounds,
            ]
        )
        offsets = np.sort(offsets[offsets >= 0], kind="stable")
        first, last = (
            selection_starts.searchsorted(offsets + n, "right") - 1
            for n in (0, last_selection)
        )
        kinds = np.where(
            proven_bounds.searchsorted(offsets, "right") % 2, WITNESS, DOUBTFUL
        )
        kinds[match_lengths[first] < np.minimum(last - first, max_depth)] = _UNIQUE
        kinds[valid_bounds.searchsorted(offsets, "right") % 2 == 0] = _UNIQUE
        run_bounds = np.flatnonzero(run_start_mask(kinds) | run_start_mask(first))
        starts, stops = (
            bounds[kinds[run_bounds[:-1]] != _UNIQUE]
            for bounds in (run_bounds[:-1], run_bounds[1:])
        )
        return offsets[starts], offsets[stops], kinds[starts], first[starts]

    def window_hashes(self, text: bytes, starts: np.ndarray) -> np.ndarray:
        """Return the 128-bit hash of the window at each start offset, as two int64 values."""
        return _hash_spans(text, starts, starts + self.window)

    def repeated_spans(
        self, classified_spans: np.ndarray, unique_starts: np.ndarray
    ) -> np.ndarray:
        """Merge the ``PROVEN`` spans with the ``DOUBTFUL`` windows not listed in ``unique_starts``."""
        candidate_runs = classified_spans[classified_spans[:, 2] == DOUBTFUL, :2]
        # Split runs at each unique window, starting the next run right after it.
        runs = np.sort(
            np.concatenate([candidate_runs, unique_starts[:, None] + [1, 0]]), axis=0
        )
        window_spans = runs[runs[:, 0] < runs[:, 1]] + [0, self.window - 1]
        return merge_spans(
            np.concatenate(
                [window_spans, classified_spans[classified_spans[:, 2] == PROVEN, :2]]
            )
        )


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    endpoints = np.sort(spans, axis=0)
    is_boundary = np.ones(endpoints.shape, bool)
    is_boundary[1:, 0] = is_boundary[:-1, 1] = endpoints[1:, 0] > endpoints[:-1, 1]
    return endpoints[is_boundary].reshape(-1, 2)


def outside(text: bytes, spans: np.ndarray) -> list[bytes]:
    """Return the text segments before, between and after spans merged by :func:`merge_spans`."""
    endpoints = [0, *spans.ravel().tolist(), len(text)]
    return [text[start:stop] for start, stop in zip(endpoints[::2], endpoints[1::2])]


def _split_spans_by_text(
    rows: np.ndarray, text_offsets: np.ndarray
) -> list[np.ndarray]:
    """Group (start, stop, ...) rows by text, making each span relative to the start of its text."""
    text_indices = text_offsets.searchsorted(rows[:, 0], "right") - 1
    rows[:, :2] -= text_offsets[text_indices, None]
    order = np.argsort(text_indices, kind="stable")
    return np.split(
        rows[order],
        text_indices[order].searchsorted(np.arange(1, len(text_offsets) - 1)),
    )


def _hash_spans(text: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    substrings = map(text.__getitem__, map(slice, starts.tolist(), stops.tolist()))
    return np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, substrings)), np.int64
    ).reshape(-1, 2)
