"""Merging of sorted, front-coded runs of strings.

In a front-coded run each string is stored as the length of the prefix it shares
with the string before it, and the rest. The merge keeps for every run how much its
next string shares with the last string put out. Where these lengths differ they
decide the order alone; where they are equal, comparison starts behind them.
"""

from __future__ import annotations

from collections.abc import Iterator


def common_prefix(a: bytes, b: bytes, start: int = 0) -> int:
    """Length of the common prefix of two strings that agree up to ``start``."""
    end = min(len(a), len(b))
    differ = int.from_bytes(a[start:end]) ^ int.from_bytes(b[start:end])
    return end - (differ.bit_length() + 7) // 8


def front_code(ordered: list[bytes]) -> tuple[list[int], list[bytes]]:
    """Shared prefix lengths and remaining bytes of sorted strings."""
    shared = [0] * bool(ordered) + [common_prefix(a, b) for a, b in zip(ordered, ordered[1:])]
    return shared, [text[n:] for n, text in zip(shared, ordered)]


def merge_runs(runs: list[tuple[list[int], list[bytes]]]) -> Iterator[tuple[int, int, int]]:
    """Merge front-coded runs with a tree of losers.

    Yields for each string in order: its run, its place in the run, and the length
    of the prefix it shares with the string yielded before it.
    """
    count = len(runs)
    heads, places, shared = [b""] * count, [-1] * count, [0] * count

    def advance(run: int) -> None:
        places[run] += 1
        lengths, rests = runs[run]
        if places[run] == len(rests):
            shared[run] = -1
            return
        shared[run] = lengths[places[run]]
        heads[run] = heads[run][: shared[run]] + rests[places[run]]

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; a loser that was compared learns what it shares with the winner."""
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        if shared[a] < 0:
            return a, b
        same = common_prefix(heads[a], heads[b], shared[a])
        winner, loser = (a, b) if heads[a][same : same + 1] <= heads[b][same : same + 1] else (b, a)
        shared[loser] = same
        return winner, loser

    for run in range(count):
        advance(run)
    losers, winners = [0] * count, [0] * count + list(range(count))
    for node in range(count - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    first = winners[1] if count > 1 else 0
    while count and shared[first] >= 0:
        yield first, places[first], shared[first]
        advance(first)
        node = (first + count) // 2
        while node:
            first, losers[node] = play(first, losers[node])
            node //= 2
