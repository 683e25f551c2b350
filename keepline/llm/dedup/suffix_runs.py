"""Front coding and k-way merging of sorted byte strings, using longest common prefix (LCP) lengths.

Based on Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (2020).
"""

from collections.abc import Iterator, Sequence

_EXHAUSTED = -1


def common_prefix(left: bytes, right: bytes) -> int:
    """Return the length of the longest common prefix."""
    size = min(len(left), len(right))
    difference = int.from_bytes(left[:size], "big") ^ int.from_bytes(
        right[:size], "big"
    )
    return size - (difference.bit_length() + 7) // 8


def front_encode(sorted_strings: Sequence[bytes]) -> Iterator[tuple[int, bytes]]:
    """Encode each string as its LCP length with the previous string and the remaining tail."""
    for previous, string in zip([b"", *sorted_strings], sorted_strings):
        lcp = common_prefix(previous, string)
        yield lcp, string[lcp:]


def merge_runs(
    shared: Sequence[int], tails: Sequence[bytes], offsets: Sequence[int]
) -> Iterator[tuple[int, int]]:
    """Merge non-empty front-coded runs, stored contiguously and delimited by ``offsets``.

    Yields each entry's index in sorted order, along with its LCP length with the previous entry.
    Each node of the loser tree stores a loser and its LCP with that node's winner. Of two strings,
    the one with the longer LCP with the last output is smaller, so bytes are compared only on a tie,
    and only past the known prefix. Those bytes are always in the tail, so no decoding is needed.
    """
    num_runs = len(offsets) - 1
    heads = list(offsets[:-1])
    losers, lcps = [0] * num_runs, [0] * num_runs

    def compare_at_node(node: int, run: int, lcp: int) -> tuple[int, int]:
        other_run, other_lcp = losers[node], lcps[node]
        if other_lcp > lcp:
            losers[node], lcps[node] = run, lcp
            return other_run, other_lcp
        if other_lcp == lcp != _EXHAUSTED:
            tail = tails[heads[run]][lcp - shared[heads[run]] :]
            other_tail = tails[heads[other_run]][lcp - shared[heads[other_run]] :]
            tail_lcp = common_prefix(tail, other_tail)
            lcps[node] = lcp + tail_lcp
            if other_tail[tail_lcp : tail_lcp + 1] < tail[tail_lcp : tail_lcp + 1]:
                losers[node] = run
                return other_run, lcp
        return run, lcp

    winners = [0] * num_runs + list(range(num_runs))
    for node in range(num_runs - 1, 0, -1):
        losers[node] = winners[2 * node + 1]
        winners[node], _ = compare_at_node(node, winners[2 * node], 0)

    run, lcp = (winners[1], 0) if num_runs else (0, _EXHAUSTED)
    while lcp != _EXHAUSTED:
        yield heads[run], lcp
        heads[run] += 1
        lcp = shared[heads[run]] if heads[run] < offsets[run + 1] else _EXHAUSTED
        node = (num_runs + run) // 2
        while node:
            run, lcp = compare_at_node(node, run, lcp)
            node //= 2
