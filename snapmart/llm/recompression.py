"""Name repeated word sequences by recompression.

Recompression shortens a text by rounds.  A run round replaces every maximal
run of one symbol by a new symbol; a pair round splits the alphabet in two
halves by a hash bit and replaces every pair "left-half symbol, right-half
symbol" by a new symbol.  New names are hashes of what they replace, so every
task gives equal content equal names without asking the others.

Whether a symbol forms depends only on a few words around it, its *reach*.
Two equal passages therefore hold the same symbols wherever the reach lies
inside the passage; only at its edges may they differ.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from snapmart.llm.words import ODD, mix


@dataclass
class Symbols:
    """Symbols of several texts in order: name, text index, and reach in words."""

    name: np.ndarray
    text: np.ndarray
    first: np.ndarray
    last: np.ndarray  # one past the reach


def parse(words: np.ndarray, text: np.ndarray, pair_rounds: int) -> Symbols:
    """Name the runs of ``words`` (hashes), then compress pairs ``pair_rounds`` times."""
    at = np.arange(len(words))
    symbols = _runs(Symbols(words, text, at, at + 1))
    for number in range(1, pair_rounds + 1):
        symbols = _pairs(symbols, np.uint64(number * 0x51ED27))
    return symbols


def _neighbours(s: Symbols) -> tuple[np.ndarray, np.ndarray]:
    """Reach including the symbol before and the symbol after.

    At the edge of a text the edge itself decides, so the reach goes one word
    beyond it, where no passage of the text can contain it.
    """
    first, last = s.first - 1, s.last + 1
    same = s.text[1:] == s.text[:-1]
    first[1:][same] = s.first[:-1][same]
    last[:-1][same] = s.last[1:][same]
    return first, last


def _runs(s: Symbols) -> Symbols:
    goes_on = np.zeros(len(s.name), bool)
    goes_on[1:] = (s.name[1:] == s.name[:-1]) & (s.text[1:] == s.text[:-1])
    head = np.flatnonzero(~goes_on)
    length = np.diff(np.append(head, len(s.name)))
    name, many = s.name[head], length > 1
    name[many] = mix(name[many] * ODD + length[many].astype(np.uint64))
    run = Symbols(name, s.text[head], s.first[head], s.last[head + length - 1])
    run.first, run.last = _neighbours(run)
    return run


def _pairs(s: Symbols, salt: np.uint64) -> Symbols:
    left = (mix(s.name + salt) & np.uint64(1)).astype(bool)
    before, after = _neighbours(s)
    joins = np.zeros(len(left), bool)
    joins[:-1] = left[:-1] & ~left[1:] & (s.text[1:] == s.text[:-1])
    # A left symbol that stays alone depends on what follows it, a right one on what precedes it.
    first, last = np.where(left, s.first, before), np.where(left, after, s.last)
    name = s.name.copy()
    at = np.flatnonzero(joins)
    name[at] = mix(s.name[at] * ODD + mix(s.name[at + 1]) + salt)
    keep = np.ones(len(left), bool)
    keep[at + 1] = False
    return Symbols(name[keep], s.text[keep], first[keep], last[keep])
