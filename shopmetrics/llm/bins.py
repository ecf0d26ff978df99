"""Bin packing for one group of items: best-fit decreasing, followed by swap-based local search."""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import combinations, groupby, islice

Bin = list[int]
Bundle = tuple[int, ...]

# Maximum donor candidates per length. All of them fill the target equally well, so the least loaded is chosen.
_MAX_DONOR_BINS = 16


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Return bins of item indices, placing each item, longest first, in the bin where it leaves the least space."""
    bins: list[Bin] = []
    open_bins: list[tuple[int, int]] = []
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        position = bisect_left(open_bins, (lengths[item], 0))
        free_space, bin_idx = (
            open_bins.pop(position)
            if position < len(open_bins)
            else (capacity, len(bins))
        )
        if bin_idx == len(bins):
            bins.append([])
        bins[bin_idx].append(item)
        if free_space > lengths[item]:
            insort(open_bins, (free_space - lengths[item], bin_idx))
    return bins


def improve_by_swaps(
    bins: Iterable[Bin], lengths: Sequence[int], capacity: int
) -> list[Bin]:
    """Swap items between underfull bins while the sum of squared loads increases, then drop empty bins.

    Each pass visits the underfull bins in descending order of load. A bin takes one or two items from another bin in
    exchange for up to two items of smaller total length. This concentrates free space in a few bins until they are
    empty. Every swap increases a bounded integer objective, so the search terminates with a pass that finds no swap.
    """
    search = _SwapSearch(bins, lengths, capacity)
    while search.sweep():
        pass
    return [items for items in search.bins if items]


class _SwapSearch:
    """Local search state: the bins, and the swappable bundles of underfull bins indexed by total length."""

    def __init__(self, bins: Iterable[Bin], lengths: Sequence[int], capacity: int):
        self._lengths, self._capacity = lengths, capacity
        self.bins = sorted(map(list, bins), key=self._total, reverse=True)
        self._fills = list(map(self._total, self.bins))
        self._bundles = list(map(self._bundles_of, self.bins))
        # Map each bundle length to an ordered set of donor bins, and track the available lengths in a bitmask.
        self._offers: dict[int, dict[int, None]] = defaultdict(dict)
        self._offered_lengths = 0
        for bin_idx in range(len(self.bins)):
            self._offer(bin_idx)

    def sweep(self) -> bool:
        """Fill each underfull bin as far as swaps allow, and return whether any swap was applied."""
        improved = False
        for target in sorted(
            range(len(self.bins)), key=self._fills.__getitem__, reverse=True
        ):
            self._withdraw(target)
            while swap := self._best_exchange(target):
                self._apply(target, *swap)
                improved = True
            self._offer(target)
        return improved

    def _best_exchange(self, target: int) -> tuple[int, Bundle, Bundle] | None:
        """Return the donor and the target's outgoing and incoming bundles for the highest-gain swap, if any."""
        free_space = self._capacity - self._fills[target]
        best_swap = None
        best_gain = 0
        for length, outgoing in self._bundles[target].items():
            # Bit g - 1 is set if an available bundle is g longer than the outgoing bundle and still fits.
            gain_mask = (self._offered_lengths >> (length + 1)) & (
                (1 << free_space) - 1
            )
            while (gain := gain_mask.bit_length()) > best_gain:
                donors = islice(reversed(self._offers[length + gain]), _MAX_DONOR_BINS)
                donor = min(donors, key=self._fills.__getitem__)
                # The sum of squared loads increases by 2 * gain * (target load + gain - donor load).
                if self._fills[target] + gain > self._fills[donor]:
                    best_swap = (donor, outgoing, self._bundles[donor][length + gain])
                    best_gain = gain
                gain_mask ^= 1 << (gain - 1)
        return best_swap

    def _apply(
        self, target: int, donor: int, outgoing: Bundle, incoming: Bundle
    ) -> None:
        self._withdraw(donor)
        for bin_idx, removed, added in (
            (target, outgoing, incoming),
            (donor, incoming, outgoing),
        ):
            items = self.bins[bin_idx] = [
                *(item for item in self.bins[bin_idx] if item not in removed),
                *added,
            ]
            self._fills[bin_idx], self._bundles[bin_idx] = self._total(
                items
            ), self._bundles_of(items)
        self._offer(donor)

    def _bundles_of(self, items: Bin) -> dict[int, Bundle]:
        """Map each possible total length to a bundle of at most two items. Full and empty bins have no bundles."""
        if not 0 < self._total(items) < self._capacity:
            return {}
        by_length = groupby(
            sorted(items, key=self._lengths.__getitem__), self._lengths.__getitem__
        )
        items = [item for _, group in by_length for item in islice(group, 2)]
        return {
            self._total(bundle): bundle
            for count in (0, 2, 1)
            for bundle in combinations(items, count)
        }

    def _total(self, items: Iterable[int]) -> int:
        return sum(map(self._lengths.__getitem__, items))

    def _offer(self, bin_idx: int) -> None:
        for length in self._bundles[bin_idx]:
            self._offers[length][bin_idx] = None
            self._offered_lengths |= 1 << length

    def _withdraw(self, bin_idx: int) -> None:
        for length in self._bundles[bin_idx]:
            del self._offers[length][bin_idx]
            if not self._offers[length]:
                self._offered_lengths ^= 1 << length
