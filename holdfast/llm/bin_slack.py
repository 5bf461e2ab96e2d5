"""Bin packing over a length histogram, using the minimum bin slack heuristic (Gupta and Ho, 1999)."""

from collections import Counter
from collections.abc import Iterator, Mapping


def generate_packing_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield (pattern, number of bins) pairs that together pack every item. A pattern maps lengths to item counts.

    Each bin takes the longest remaining item, plus the multiset of others that brings it closest to `capacity`. The
    pattern repeats while enough items remain, so runtime depends mainly on the capacity rather than the item count.
    """
    remaining = {
        length: histogram[length]
        for length in sorted(histogram, reverse=True)
        if histogram[length]
    }
    while remaining:
        longest = next(iter(remaining))
        pattern = Counter([longest]) + best_subset_sum(
            remaining | {longest: remaining[longest] - 1}, capacity - longest
        )
        num_bins = min(remaining[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            remaining[length] -= count * num_bins
            if not remaining[length]:
                del remaining[length]
        yield pattern, num_bins


def best_subset_sum(available: Mapping[int, int], capacity: int) -> Counter:
    """Return the multiset of `available` lengths with the largest sum not exceeding `capacity`.

    Bit `s` of `reachable` is set if the lengths seen so far can sum to `s`. Lengths are tried in input order, and
    later ones are used only as needed, so passing the longest first saves short items to fill gaps in later bins.
    """
    reachable = 1
    mask = (2 << capacity) - 1
    history = []
    for length, count in available.items():
        if length > capacity:
            continue
        history.append((length, reachable))
        usable_count = min(count, capacity // length)
        chunk_size = 1
        while usable_count:
            chunk_size = min(chunk_size, usable_count)
            reachable |= reachable << chunk_size * length & mask
            usable_count = usable_count - chunk_size
            chunk_size = 2 * chunk_size
        if reachable >> capacity:
            break

    selected = Counter()
    total = reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        while not prev_reachable >> total & 1:
            selected[length] += 1
            total -= length
    return selected
