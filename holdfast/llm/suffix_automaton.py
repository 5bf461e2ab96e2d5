"""Suffix automaton for vectorized greedy parsing of texts against a reference text."""

from dataclasses import dataclass
from math import log2

import numpy as np

# Byte 0 pads texts to equal length. It must not occur in the reference or the input texts.
PADDING = 0
# This byte never occurs in valid UTF-8, so it marks unused slots in the transition table.
FREE = 0xFF
# Each slot has 23 bits for the target state's table offset.
MAX_REFERENCE_BYTES = 1 << 19


@dataclass(frozen=True)
class SuffixAutomaton:
    """An automaton that accepts exactly the substrings of a reference text.

    The sparse transition table is compressed by row displacement. A state is identified by its row offset (0 for the
    initial state). Slot `state + byte` holds `target << 8 | byte` if that transition exists, and has a different low
    byte otherwise.
    """

    slots: np.ndarray
    reference_bytes: int

    @classmethod
    def of(cls, reference: bytes) -> "SuffixAutomaton":
        rows = _build_transitions(reference)
        occupied, offsets, offset = set(), [], 0
        for row in rows:
            while not occupied.isdisjoint([offset + byte for byte in row]):
                offset += 1
            occupied.update(offset + byte for byte in row)
            offsets.append(offset)
            offset += 1
        slots = [FREE] * (offset + 256)
        for offset, row in zip(offsets, rows, strict=True):
            for byte, target in row.items():
                slots[offset + byte] = offsets[target] << 8 | byte
        return cls(np.array(slots, np.int32), len(reference))

    @property
    def bits_per_phrase(self) -> float:
        """Cost in bits of encoding a phrase pointer. Penalizes longer references, which produce longer matches."""
        return log2(self.reference_bytes + 256)

    def count_phrases(self, texts: np.ndarray) -> np.ndarray:
        """Count greedy longest-match phrases per column of padded bytes. An unmatched byte counts as one phrase."""
        byte_values = np.arange(256)
        root_transitions = np.where(
            self.slots[:256] & 0xFF == byte_values, self.slots[:256], 0
        )
        states, phrase_counts = np.zeros((2, texts.shape[1]), np.int32)
        for current_bytes in texts:
            transitions = self.slots.take(states + current_bytes)
            starts_phrase = (transitions.astype(np.uint8) != current_bytes) | (
                states == 0
            )
            states = (
                np.where(
                    starts_phrase, root_transitions.take(current_bytes), transitions
                )
                >> 8
            )
            phrase_counts += starts_phrase
        return phrase_counts - np.count_nonzero(texts == PADDING, axis=0)


def _build_transitions(text: bytes) -> list[dict[int, int]]:
    """Build each state's outgoing edges using the online construction of Blumer et al. (1985)."""
    edges = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0

    def add_state(outgoing: dict[int, int], suffix_link: int, length: int) -> int:
        edges.append(outgoing)
        suffix_links.append(suffix_link)
        lengths.append(length)
        return len(edges) - 1

    for byte in text:
        state = last
        last = add_state({}, 0, lengths[last] + 1)
        while state >= 0 and byte not in edges[state]:
            edges[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = edges[state][byte]
        if lengths[target] > lengths[state] + 1:
            clone = add_state(
                dict(edges[target]), suffix_links[target], lengths[state] + 1
            )
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and edges[state].get(byte) == target:
                edges[state][byte] = clone
                state = suffix_links[state]
    return edges
