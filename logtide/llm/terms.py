"""The terms of many texts at once, as positions in one array of bytes.

Terms are runs of certain characters, with A-Z lower-cased.  All characters
that part terms are ASCII, so texts can be cut as UTF-8 bytes, a whole batch at
a time, without a Python object per text or term.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text that are cut into terms together; a longer text is a batch of its own.
BATCH_BYTES = 8 << 20
WORD = 8


def byte_rule(digits: bool) -> np.ndarray:
    """What each byte becomes within a term: A-Z lower-cased, 0 for ASCII that parts terms."""
    kept = [byte >= 128 or chr(byte).isalpha() or (digits and chr(byte).isdigit()) for byte in range(256)]
    return np.array([ord(chr(byte).lower()) if byte < 128 and keep else byte * keep for byte, keep in enumerate(kept)], dtype=np.uint8)


LETTERS = byte_rule(digits=False)
LETTERS_AND_DIGITS = byte_rule(digits=True)


class Terms(NamedTuple):
    """Terms in text order: ``data`` at ``starts`` for ``lengths`` bytes, each in text number ``rows``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    rows: np.ndarray

    def text(self, which: np.ndarray) -> pa.Array:
        """The chosen terms as strings."""
        lengths = self.lengths[which]
        ends = np.cumsum(lengths)
        places = np.repeat(self.starts[which] - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)
        offsets = np.concatenate([[0], ends]).astype(np.int64)
        return pa.LargeStringArray.from_buffers(len(which), pa.py_buffer(offsets), pa.py_buffer(self.data[places])).cast(pa.string())


def bounded_batches(batches: Iterator[pa.RecordBatch], text: str = "text", most_rows: int = 1 << 16) -> Iterator[pa.RecordBatch]:
    """``batches`` cut into slices with at most ``most_rows`` rows and about ``BATCH_BYTES`` of text."""
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text)).cast(pa.large_string())
        ends = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1)
        first = 0
        while first < len(column):
            last = int(np.searchsorted(ends, ends[first] + BATCH_BYTES, "right")) - 1
            last = min(max(last, first + 1), first + most_rows, len(column))
            yield batch.slice(first, last - first)
            first = last


def cut_terms(texts: pa.Array, rule: np.ndarray) -> Terms:
    """All terms of ``texts``; a null text has none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    size = int(offsets[-1] - offsets[0])
    data = rule[np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]] if size else np.zeros(0, dtype=np.uint8)
    offsets = offsets - offsets[0]
    inside = np.zeros(size + 2, dtype=bool)
    inside[1:-1] = data != 0
    borders = offsets[offsets < size]
    begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    begins[borders] = inside[1:-1][borders]
    before = borders[borders > 0] - 1
    ends[before] = inside[1:-1][before]
    starts = np.flatnonzero(begins)
    return Terms(data, starts, np.flatnonzero(ends) + 1 - starts, np.searchsorted(offsets, starts, "right") - 1)


def radix_order(order: np.ndarray, words: np.ndarray) -> np.ndarray:
    """``order`` sorted by ``words``, equal words keeping their places: one counting sort for each 16 bits that differ."""
    differing = np.bitwise_or.reduce(words ^ words[0]) if len(words) else 0
    for shift in range(0, 64, 16):
        if (int(differing) >> shift) & 0xFFFF:
            digit = ((words >> np.uint64(shift)) & np.uint64(0xFFFF)).astype(np.uint16)
            order = order[np.argsort(digit[order], kind="stable")]
    return order


def sorted_runs(terms: Terms, groups: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Occurrences ordered by term, then by ``groups`` (below 65,536), then by place.

    With them comes where each run of one term and group begins, and which of
    these runs are the first of their term.

    Terms are packed by length: up to 8 bytes are one number and up to 16 are
    two, sorted digit by digit.  Longer terms are sorted as bytes, those of
    about one length together, so that a very long term widens no other.
    """
    everything = np.argsort(groups.astype(np.uint16), kind="stable")
    widths = np.where(terms.lengths <= WORD, WORD, 1 << np.ceil(np.log2(np.maximum(terms.lengths, 1))).astype(np.int64))
    widest = int(widths.max()) if len(widths) else WORD
    data = np.concatenate([terms.data, np.zeros(widest + WORD, dtype=np.uint8)])
    for width in np.unique(widths):
        order = everything[widths[everything] == width] if widest > WORD else everything
        starts, lengths = terms.starts, terms.lengths
        if width <= 2 * WORD:
            words = np.ndarray(len(data) - WORD + 1, dtype=">u8", buffer=data, strides=(1,))
            keys = []
            for part in range(width // WORD):
                unused = np.clip(WORD * (part + 1) - lengths[order], 0, WORD - 1).astype(np.uint64) * np.uint64(8)
                keys.append(words[starts[order] + WORD * part].astype(np.uint64) >> unused << unused)
            sorted_ = np.arange(len(order))
            for key in reversed(keys):
                sorted_ = radix_order(sorted_, key)
            changed = np.zeros(len(order), dtype=bool)
            for key in keys:
                changed[1:] |= key[sorted_][1:] != key[sorted_][:-1]
        else:
            rows = np.ndarray((len(data) - width + 1, width), dtype=np.uint8, buffer=data, strides=(1, 1))[starts[order]]
            rows[np.arange(width) >= lengths[order][:, None]] = 0
            key = rows.view(f"S{width}").ravel()
            sorted_ = np.argsort(key, kind="stable")
            changed = np.zeros(len(order), dtype=bool)
            changed[1:] = key[sorted_][1:] != key[sorted_][:-1]
        order = order[sorted_]
        changed[:1] = True
        begins = changed.copy()
        begins[1:] |= groups[order][1:] != groups[order][:-1]
        begins = np.flatnonzero(begins)
        yield order, begins, changed[begins]
