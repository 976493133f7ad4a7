"""A counting quotient filter over 64-bit fingerprints, built and read in bulk.

See Pandey et al., "A General-Purpose Counting Filter: Making Every Bit Count", 2017. The high
bits of a fingerprint (its quotient) select a home slot, and only the remainder is stored.
Remainders with the same quotient form a sorted run, shifted right if the home slot is in use.
"""

import struct
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_HEADER = "<BBQ"
_MAX_LOAD = 0.9
_SLOT = np.dtype("<u8")


@dataclass(frozen=True)
class CountingQuotientFilter:
    """An exact multiset of fingerprints, with three metadata bits per slot.

    ``occupied`` marks the quotients that have a run, ``run_ends`` the last remainder of each run,
    and ``is_counter`` the slots that hold the count of the preceding remainder. A fingerprint
    that occurs once has no counter.
    """

    quotient_bits: int
    occupied: np.ndarray
    run_ends: np.ndarray
    is_counter: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray) -> "CountingQuotientFilter":
        """Build a filter from one or more unsigned fingerprints (any order, duplicates allowed)."""
        return cls._from_sorted(*np.unique(fingerprints, return_counts=True))

    @classmethod
    def merged(
        cls, filters: Sequence["CountingQuotientFilter"]
    ) -> "CountingQuotientFilter":
        """Merge filters of any size, summing their counts.

        The merge is lossless: resizing only moves bits from the remainder to the quotient.
        """
        fingerprints, counts = map(
            np.concatenate, zip(*(cqf.items() for cqf in filters))
        )
        # Each filter lists its items in order, so the stable sort is a merge of sorted runs.
        order = np.argsort(fingerprints, kind="stable")
        fingerprints = fingerprints[order]
        counts = counts[order]
        group_starts = np.flatnonzero(
            np.append(True, fingerprints[1:] != fingerprints[:-1])
        )
        return cls._from_sorted(
            fingerprints[group_starts], np.add.reduceat(counts, group_starts)
        )

    @classmethod
    def _from_sorted(
        cls, fingerprints: np.ndarray, counts: np.ndarray
    ) -> "CountingQuotientFilter":
        has_counter = counts > 1
        widths = 1 + has_counter
        quotient_bits = int(widths.sum() / _MAX_LOAD).bit_length()
        quotients = (fingerprints >> (64 - quotient_bits)).astype(np.int64)
        offsets = np.cumsum(widths) - widths
        positions = offsets + np.maximum.accumulate(quotients - offsets)
        num_slots = max(1 << quotient_bits, positions[-1] + widths[-1])
        occupied, run_ends, is_counter = np.zeros((3, num_slots), bool)
        occupied[quotients] = True
        run_ends[positions[np.append(quotients[1:] != quotients[:-1], True)]] = True
        is_counter[positions[has_counter] + 1] = True
        slots = np.zeros(num_slots, _SLOT)
        slots[positions] = fingerprints & ((1 << (64 - quotient_bits)) - 1)
        slots[is_counter] = counts[has_counter]
        return cls(quotient_bits, occupied, run_ends, is_counter, slots)

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct fingerprints in ascending order and their counts."""
        runs_started = np.cumsum(self.occupied)
        runs_ended = np.cumsum(self.run_ends) - self.run_ends
        positions = np.flatnonzero((runs_started > runs_ended) & ~self.is_counter)
        quotients = np.flatnonzero(self.occupied)[runs_ended[positions]].astype(
            np.uint64
        )
        counts = np.ones(len(positions), np.int64)
        counts[np.append(self.is_counter, False)[positions + 1]] = self.slots[
            self.is_counter
        ]
        return quotients << (64 - self.quotient_bits) | self.slots[positions], counts

    def to_bytes(self) -> bytes:
        """Serialize the filter with bit-packed flags and slots of the minimum byte width."""
        width = -(-int(self.slots.max()).bit_length() // 8)
        header = struct.pack(_HEADER, self.quotient_bits, width, len(self.slots))
        flags = np.packbits([self.occupied, self.run_ends, self.is_counter])
        slots = self.slots.view(np.uint8).reshape(-1, _SLOT.itemsize)[:, :width]
        return header + slots.tobytes() + flags.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> "CountingQuotientFilter":
        """Deserialize a filter written by ``to_bytes``."""
        quotient_bits, width, size = struct.unpack_from(_HEADER, data)
        body = np.frombuffer(data, np.uint8, offset=struct.calcsize(_HEADER))
        slots = np.zeros((size, _SLOT.itemsize), np.uint8)
        slots[:, :width] = body[: size * width].reshape(size, width)
        flags = (
            np.unpackbits(body[size * width :], count=3 * size)
            .view(bool)
            .reshape(3, size)
        )
        return cls(quotient_bits, *flags, slots.view(_SLOT).ravel())
