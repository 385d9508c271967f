"""Re-Pair compression (Larsson and Moffat, 1999) of one shard's token ids, with random access.

The most frequent adjacent pairs are iteratively replaced with new symbols. Each pass replaces many pairs
using a few vectorized array operations. When two pairs overlap, the more frequent one takes priority.
"""

from dataclasses import dataclass

import numpy as np

from celltally.llm.words import lengths_to_offsets

# Store the token offset of every Nth symbol so that decoding can start at any position.
_MARK_INTERVAL = 256
# A rule uses as much storage as four symbols, so it must replace more than four pairs to save space.
_MIN_PAIR_FREQUENCY = 5
_FIRST_PASS_RULES = 2048
# Stop after the first pass that shortens the sequence by less than this fraction.
_MIN_SAVING = 0.02
_HASH_SLOT_BITS = 19
_LOOKUP_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class Grammar:
    """A Re-Pair grammar and its compressed symbol sequence.

    Symbol ``s`` is the token ``terminals[s]`` if ``s < len(terminals)``; otherwise it is the pair of earlier
    symbols ``rules[s - len(terminals)]``. ``lengths`` holds each symbol's expanded length in tokens, and
    ``marks`` holds token offsets sampled at regular intervals of the compressed ``sequence``.
    """

    marks: np.ndarray
    terminals: np.ndarray
    lengths: np.ndarray
    rules: np.ndarray
    sequence: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray) -> "Grammar":
        """Compress token ids. Symbols are 16-bit unless the distinct ids would use over half of that range."""
        is_present = np.zeros(int(ids.max(initial=0)) + 1, bool)
        is_present[ids] = True
        terminals = np.flatnonzero(is_present).astype(np.uint32)
        dtype = np.dtype(np.uint16 if len(terminals) <= 1 << 15 else np.uint32)
        sequence = (np.cumsum(is_present) - 1).astype(dtype)[ids]
        lengths = np.ones(len(terminals), np.uint32)
        rules = np.empty((0, 2), dtype)
        max_rules = _FIRST_PASS_RULES
        while len(sequence) > _MIN_PAIR_FREQUENCY:
            previous_len = len(sequence)
            sequence, pairs = _replace_pairs(
                sequence,
                len(lengths),
                min(max_rules, np.iinfo(dtype).max - len(lengths)),
            )
            rules = np.concatenate([rules, pairs])
            lengths = np.concatenate(
                [lengths, lengths[pairs].sum(axis=1, dtype=np.uint32)]
            )
            max_rules = min(2 * max_rules, (1 << 15) - 1)
            if previous_len - len(sequence) < _MIN_SAVING * previous_len:
                break
        return cls(
            lengths_to_offsets(lengths[sequence])[:-1:_MARK_INTERVAL].copy(),
            terminals,
            lengths,
            rules,
            sequence,
        )

    def decode(self, start: int, end: int) -> np.ndarray:
        """Decode the token ids in ``[start, end)``, expanding only the symbols that overlap that range."""
        ids = np.empty(end - start, np.uint32)
        if not len(ids):
            return ids
        first_mark, last_mark = np.searchsorted(
            self.marks, [start, end - 1], side="right"
        )
        symbols = self.sequence[
            (first_mark - 1) * _MARK_INTERVAL : last_mark * _MARK_INTERVAL
        ].astype(np.intp)
        offsets = lengths_to_offsets(self.lengths[symbols])[:-1] + (
            self.marks[first_mark - 1] - start
        )
        in_range = (offsets >= 0) & (offsets + self.lengths[symbols] <= len(ids))
        self._expand(symbols[in_range], offsets[in_range], ids)
        # At most two symbols cross the range boundaries; split them iteratively into their children.
        stack = list(zip(symbols[~in_range].tolist(), offsets[~in_range].tolist()))
        while stack:
            symbol, offset = stack.pop()
            end_offset = offset + int(self.lengths[symbol])
            if offset >= 0 and end_offset <= len(ids):
                self._expand(np.array([symbol]), np.array([offset]), ids)
            elif end_offset > 0 and offset < len(ids):
                left, right = self.rules[symbol - len(self.terminals)].tolist()
                stack += [(left, offset), (right, offset + int(self.lengths[left]))]
        return ids

    def _expand(
        self, symbols: np.ndarray, offsets: np.ndarray, ids: np.ndarray
    ) -> None:
        """Fully expand ``symbols`` into ``ids`` at the given offsets, one level of rules at a time."""
        while len(symbols):
            is_rule = symbols >= len(self.terminals)
            terminal_indices = np.flatnonzero(~is_rule)
            rule_indices = np.flatnonzero(is_rule)
            ids[offsets[terminal_indices]] = self.terminals[symbols[terminal_indices]]
            left, right = self.rules.take(
                symbols[rule_indices] - len(self.terminals), axis=0
            ).T.astype(np.intp)
            offsets = offsets[rule_indices]
            symbols = np.concatenate([left, right])
            offsets = np.concatenate([offsets, offsets + self.lengths[left]])


def _replace_pairs(
    sequence: np.ndarray, next_symbol: int, max_rules: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run one replacement pass and return the compressed sequence and the pair for each new symbol."""
    bits = 8 * sequence.itemsize
    codes = sequence[:-1].astype(f"u{2 * sequence.itemsize}") << bits | sequence[1:]
    top_codes = _get_most_frequent_codes(codes, max_rules)
    # Priority is the pair's rank by ascending frequency. Position parity breaks ties within a run of one symbol.
    padded_priority = np.zeros(len(sequence) + 1, np.uint16)
    padded_priority[1:-1] = _lookup_one_based_positions(codes, top_codes) << 1
    padded_priority[1::2] |= 1
    priority = padded_priority[1:-1]
    positions = np.flatnonzero(
        (priority > 1)
        & (priority > padded_priority[:-2])
        & (priority > padded_priority[2:])
    )
    ranks = (priority[positions] >> 1).astype(np.intp) - 1
    is_frequent = np.bincount(ranks, minlength=len(top_codes)) >= _MIN_PAIR_FREQUENCY
    replace_indices = np.flatnonzero(is_frequent[ranks])
    positions = positions[replace_indices]
    ranks = ranks[replace_indices]

    sequence[positions] = (next_symbol + np.cumsum(is_frequent) - 1)[ranks]
    keep_mask = np.ones(len(sequence), bool)
    keep_mask[positions + 1] = False
    pairs = np.column_stack(
        [top_codes[is_frequent] >> bits, top_codes[is_frequent]]
    ).astype(sequence.dtype)
    return sequence.compress(keep_mask), pairs


def _get_most_frequent_codes(codes: np.ndarray, limit: int) -> np.ndarray:
    """Return the top ``limit`` codes with at least ``_MIN_PAIR_FREQUENCY`` occurrences, most frequent last."""
    codes = np.sort(codes)
    repeats = codes[_MIN_PAIR_FREQUENCY - 1 :]
    repeats = repeats[repeats == codes[: len(repeats)]]
    run_ends = np.flatnonzero(np.append(repeats[1:] != repeats[:-1], len(repeats) > 0))
    frequency_order = np.argsort(np.diff(run_ends, prepend=-1), kind="stable")
    return repeats[run_ends[frequency_order[max(len(frequency_order) - limit, 0) :]]]


def _lookup_one_based_positions(codes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return each code's one-based position in ``keys``, or 0 if it is not found.

    If several keys collide in a hash slot, only the last one can be found.
    """

    def hash_to_slots(values: np.ndarray) -> np.ndarray:
        bits = 8 * values.itemsize
        return values * values.dtype.type(0x9E3779B97F4A7C15 >> (64 - bits)) >> (
            bits - _HASH_SLOT_BITS
        )

    hash_table = np.zeros(1 << _HASH_SLOT_BITS, np.uint16)
    np.maximum.at(
        hash_table, hash_to_slots(keys), np.arange(1, len(keys) + 1, dtype=np.uint16)
    )
    keys = np.insert(keys, 0, 0)

    def lookup_batch(batch: np.ndarray) -> np.ndarray:
        positions = hash_table.take(hash_to_slots(batch))
        return positions * (keys.take(positions) == batch)

    return np.concatenate(
        [
            lookup_batch(batch)
            for batch in np.array_split(codes, len(codes) // _LOOKUP_BATCH_SIZE + 1)
        ]
    )
