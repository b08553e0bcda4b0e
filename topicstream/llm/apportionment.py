"""Capped proportional allocation and integer apportionment."""

import heapq
import math
from collections.abc import Sequence
from fractions import Fraction


def allocate_capped_shares(
    total: Fraction, weights: Sequence[Fraction], caps: Sequence[Fraction]
) -> list[Fraction]:
    """Allocate ``total`` in proportion to ``weights``, redistributing any excess over ``caps``.

    If every entry with a nonzero weight reaches its cap, the remainder is left unallocated.
    """
    shares = [Fraction(0)] * len(weights)
    remaining_weight = sum(weights)
    nonzero_indices = (i for i, weight in enumerate(weights) if weight)
    for i in sorted(nonzero_indices, key=lambda i: caps[i] / weights[i]):
        shares[i] = min(caps[i], total * weights[i] / remaining_weight)
        total = total - shares[i]
        remaining_weight = remaining_weight - weights[i]
    return shares


def sainte_lague(votes: Sequence[Fraction], seats: int) -> list[int]:
    """Allocate each seat to the party with the highest quotient ``votes / (2 * allocated + 1)``.

    Ties go to the lowest index. Increasing ``seats`` never reduces a party's allocation. All but
    about one seat per party are allocated directly from the vote shares, so the running time does
    not depend on the number of seats.
    """
    if not any(votes):
        return [0] * len(votes)
    min_seats_per_vote = max(seats - Fraction(len(votes), 2), 0) / sum(votes)
    allocated = [
        math.floor(vote * min_seats_per_vote + Fraction(1, 2)) for vote in votes
    ]

    def heap_entry(party: int) -> tuple[Fraction, int]:
        return -Fraction(votes[party]) / (2 * allocated[party] + 1), party

    heap = sorted(map(heap_entry, range(len(votes))))
    for _ in range(seats - sum(allocated)):
        _, party = heap[0]
        allocated[party] += 1
        heapq.heapreplace(heap, heap_entry(party))
    return allocated
