"""MinHash signatures of weighted sets by throwing darts (DartMinHash).

Darts fall on a plane of weight and rank, the same ones for an element wherever it
occurs. A set catches those below its elements' weights. Every dart belongs to one of the
signature's coordinates, and each coordinate keeps the dart of lowest rank. Two sets agree
in a coordinate with the probability of their weighted Jaccard similarity. A set looks
only at ranks low enough to catch a few hundred darts, whatever its size.
"""

from __future__ import annotations

from math import log

import numpy as np

from deskmetrics.llm.words import mix


def _uniform(keys: np.ndarray) -> np.ndarray:
    """Numbers between 0 and 1, neither included, from hashes."""
    return ((keys >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


def _caught(elements: np.ndarray, weights: np.ndarray, highest: np.ndarray, coordinates: int) -> tuple[np.ndarray, ...]:
    """Every dart caught: index of its element, coordinate, rank and name.

    The weight axis is cut at 1, 2, 4 and so on. In each cell darts follow one another in
    rank at random distances, drawn from a hash of element, cell and number.
    """
    index, low, width = np.arange(len(elements)), np.zeros(len(elements)), np.ones(len(elements))
    cells = [(index, low, width)]
    edge = 1.0
    while len(index := np.flatnonzero(weights > edge)):
        cells.append((index, np.full(len(index), edge), np.full(len(index), edge)))
        edge *= 2
    index, low, width = (np.concatenate(parts) for parts in zip(*cells, strict=True))
    keys, ranks, darts = mix(elements[index] ^ mix((low * 2 + 1).astype(np.uint64))), np.zeros(len(index)), []
    while len(index):
        keys = mix(keys + np.uint64(0x9E3779B97F4A7C15))
        ranks = ranks - np.log(_uniform(keys)) / width
        near = ranks < highest[index]
        index, low, width, keys, ranks = index[near], low[near], width[near], keys[near], ranks[near]
        place = mix(keys ^ np.uint64(0x5851F42D4C957F2D))
        hit = low + width * _uniform(place) < weights[index]
        darts.append((index[hit], (mix(place) % np.uint64(coordinates)).astype(np.int64)[hit], ranks[hit], keys[hit]))
    return tuple(np.concatenate(parts) for parts in zip(*darts, strict=True))


def signatures(elements: np.ndarray, weights: np.ndarray, first: np.ndarray, coordinates: int) -> np.ndarray:
    """Signatures of many sets, one row each; set i has the elements ``first[i]`` to ``first[i + 1]``.

    Elements are 64-bit hashes, different within a set, with positive weights. Sets without
    elements get zeros.
    """
    sizes = np.diff(first)
    out = np.zeros((len(sizes), coordinates), np.uint64)
    todo = np.flatnonzero(sizes)
    totals = np.add.reduceat(np.append(weights, 0.0), first[:-1])[todo] if len(todo) else np.zeros(0)
    highest = (coordinates * log(coordinates) + 2 * coordinates) / totals
    while len(todo):
        counts = sizes[todo]
        at = np.arange(counts.sum()) + np.repeat(first[todo] - (np.cumsum(counts) - counts), counts)
        owner = np.repeat(np.arange(len(todo)), counts)
        index, coordinate, ranks, names = _caught(elements[at], weights[at], highest[owner], coordinates)
        cell = owner[index] * coordinates + coordinate
        order = np.lexsort((names, ranks, cell))
        cell, names = cell[order], names[order]
        earliest = np.append(True, cell[1:] != cell[:-1])[: len(cell)]
        found = np.zeros(len(todo) * coordinates, np.uint64)
        found[cell[earliest]] = names[earliest]
        found = found.reshape(-1, coordinates)
        out[todo] = found
        again = (found == 0).any(axis=1)  # a coordinate without a dart: look at higher ranks too
        todo, highest = todo[again], highest[again] * 2
    return out
