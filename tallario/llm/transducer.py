"""A word-to-token-id lexicon, stored as a minimal acyclic finite-state transducer in a flat, memory-mappable array.

Each arc consumes a byte and emits token ids. An id is emitted as soon as the input prefix determines it (Mihov and
Maurel, 2000). States with identical arcs are then merged, so words share suffixes as well as prefixes.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallario.llm.batches import (
    lengths_to_offsets,
    pack_bytes,
    concat_ranges,
    unpack_bytes,
)

CELL_DTYPE = np.dtype("<u4")
END_OF_WORD = 256
# Number of cells in each state's bitmap of outgoing arc labels.
BITMAP_CELLS = END_OF_WORD // 32 + 1

TokenIds = tuple[int, ...]
Arcs = tuple[tuple[int, int, TokenIds], ...]


def compile_lexicon(entries: Iterable[tuple[bytes, Sequence[int]]]) -> bytes:
    """Build and serialise a transducer that maps the given distinct words to their ids and rejects all other input."""
    states: dict[Arcs, int] = {(): 0}

    def build_state(
        words: list[tuple[bytes, TokenIds]], depth: int, num_emitted: int
    ) -> int:
        arcs = []
        for label, branch in groupby(
            words,
            lambda entry: entry[0][depth] if depth < len(entry[0]) else END_OF_WORD,
        ):
            branch = list(branch)
            output_prefix = (
                commonprefix([ids for _, ids in branch])
                if len(branch) > 1
                else branch[0][1]
            )
            target = (
                0
                if label == END_OF_WORD
                else build_state(branch, depth + 1, len(output_prefix))
            )
            arcs.append((label, target, output_prefix[num_emitted:]))
        return states.setdefault(tuple(sorted(arcs)), len(states))

    start_state = build_state(sorted((word, tuple(ids)) for word, ids in entries), 0, 0)
    arcs = [arc for state_arcs in states for arc in state_arcs]
    labels = np.array([label for label, _, _ in arcs], np.int64)
    sources = np.repeat(
        np.arange(len(states)), [len(state_arcs) for state_arcs in states]
    )
    bitmaps = np.zeros(len(states) * BITMAP_CELLS, np.int64)
    np.bitwise_or.at(bitmaps, sources * BITMAP_CELLS + labels // 32, 1 << labels % 32)
    sections = [
        [start_state, len(states), len(arcs)],
        bitmaps,
        lengths_to_offsets(np.bitwise_count(bitmaps).astype(np.int64))[:-1],
        [target for _, target, _ in arcs],
        lengths_to_offsets(np.array([len(ids) for _, _, ids in arcs], np.int64)),
        [token_id for _, _, ids in arcs for token_id in ids],
    ]
    return b"".join(
        np.asarray(section).astype(CELL_DTYPE).tobytes() for section in sections
    )


class Transducer:
    """A compiled lexicon, memory-mapped so that all workers on a machine share one copy of its pages."""

    def __init__(self, path: str):
        cells = np.asarray(np.memmap(path, CELL_DTYPE, "r"))
        self.start, self.states, num_arcs = cells[:3].tolist()
        sizes = [
            3,
            self.states * BITMAP_CELLS,
            self.states * BITMAP_CELLS,
            num_arcs,
            num_arcs + 1,
        ]
        _, self._bitmaps, self._first_arcs, self._targets, self._outputs, self._ids = (
            np.split(cells, np.cumsum(sizes))
        )

    def look_up(self, words: pa.Array) -> pa.LargeBinaryArray:
        """Return each word's packed ids, or null if not in the lexicon. Vectorised across words, one byte per step."""
        data, offsets = unpack_bytes(words)
        labels = np.insert(data.astype(CELL_DTYPE), offsets[1:], END_OF_WORD)
        starts = offsets + np.arange(len(offsets))
        traversed_arcs = np.zeros(len(labels), CELL_DTYPE)
        accepted = np.zeros(len(labels), bool)

        positions = starts[:-1]
        states = np.full(len(words), self.start, CELL_DTYPE)
        while len(positions):
            label = labels[positions]
            cell = states * BITMAP_CELLS + (label >> 5)
            bit = CELL_DTYPE.type(1) << (label & 31)
            bitmap = self._bitmaps[cell]
            traversed_arcs[positions] = arcs = self._first_arcs[
                cell
            ] + np.bitwise_count(bitmap & bit - 1)
            accepted[positions] = has_arc = bitmap & bit > 0
            is_active = has_arc & (label != END_OF_WORD)
            positions = positions[is_active] + 1
            states = self._targets[arcs[is_active]]

        in_lexicon = accepted[starts[1:] - 1]
        path_lengths = np.diff(starts) * in_lexicon
        arcs = traversed_arcs[concat_ranges(starts[:-1], path_lengths)]
        output_starts = self._outputs[arcs].astype(np.int64)
        counts = self._outputs[arcs + 1] - output_starts
        ids = pack_bytes(
            self._ids[concat_ranges(output_starts, counts)],
            lengths_to_offsets(counts)[lengths_to_offsets(path_lengths)],
        )
        return pc.if_else(in_lexicon, ids, None)
