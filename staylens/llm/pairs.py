"""Byte-pair merging with a heap of open pairs and a linked list of symbols."""

from __future__ import annotations

from heapq import heapify, heappop, heappush


def join_pairs(word: str | bytes, turns: dict) -> tuple[list[int], int]:
    """Join the neighbours of ``word`` whose union has the lowest turn, again and again, the
    leftmost first among equals, until no union has one.

    A symbol goes by the place of its first character. Returned are, for each place, where
    the symbol that begins there ends, or 0 if none does, and the number of joins.
    """
    size, turn_of = len(word), turns.get
    # An open pair is one number: its turn, then the place of its first character.
    bits = size.bit_length()
    place = (1 << bits) - 1
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))
    pairs = [turn << bits | i for i in range(size - 1) if (turn := turn_of(word[i:i + 2])) is not None]
    heapify(pairs)
    joins = 0
    while pairs:
        pair = heappop(pairs)
        left = pair & place
        right = after[left]
        if not right or right == size or turn_of(word[left:after[right]]) != pair >> bits:
            continue  # one of the two was joined with another symbol since
        joins += 1
        after[left] = end = after[right]
        after[right] = 0
        if end < size:
            before[end] = left
            if (turn := turn_of(word[left:after[end]])) is not None:
                heappush(pairs, turn << bits | left)
        if left and (turn := turn_of(word[before[left]:end])) is not None:
            heappush(pairs, turn << bits | before[left])
    return after, joins
