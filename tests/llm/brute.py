"""Plain, slow versions of the corpus operators for small tables, to hold their results against."""

from __future__ import annotations

import hashlib
import random
import re

SPACED = re.compile("[^\x20\x09-\x0D]+")
PLAIN = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def words(text: str | None, kind: re.Pattern = SPACED) -> list[str]:
    return kind.findall(text.translate(LOWER)) if text else []


def shingles(text: str | None, n: int = 5) -> set[tuple[str, ...]]:
    w = words(text)
    return {tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()


def classes(docs: dict[int, str | None], percent: int) -> dict[int, int]:
    """The smallest id that each document reaches over links of all pairs."""
    sets = {i: shingles(t) for i, t in docs.items()}
    component = {i: i for i in docs}
    for a in docs:
        for b in docs:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {i: low if c == high else c for i, c in component.items()}
    return component


def benchmark_hits(text: str | None, items: dict[str, str | None], n: int = 10) -> tuple[int, int, str]:
    """Hit words, items with an occurring window, and the digest of their ids."""
    own, hit, found = words(text, PLAIN), set(), set()
    places: dict[tuple[str, ...], list[int]] = {}
    lengths = {min(n, len(words(t, PLAIN))) for t in items.values()} - {0}
    for size in lengths:
        for i in range(len(own) - size + 1):
            places.setdefault(tuple(own[i : i + size]), []).append(i)
    for item, item_text in items.items():
        w = words(item_text, PLAIN)
        size = min(n, len(w))
        for k in range(len(w) - size + 1) if size else []:
            for i in places.get(tuple(w[k : k + size]), []):
                found.add(item)
                hit.update(range(i, i + size))
    return len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()


def shared_words(docs: dict[int, str | None], min_words: int) -> dict[int, set[int]]:
    """Per document, the positions of words in a run of at least ``min_words`` that a document with a smaller id holds."""
    out, earlier = {}, set()
    for i in sorted(docs):
        w = words(docs[i])
        runs = {tuple(w[k : k + min_words]): None for k in range(len(w) - min_words + 1)}
        out[i] = {p for k in range(len(w) - min_words + 1) if tuple(w[k : k + min_words]) in earlier for p in range(k, k + min_words)}
        earlier.update(runs)
    return out


def prose(rng: random.Random, n: int) -> str:
    """``n`` made-up words."""
    return " ".join("".join(rng.choice("abcdefghijklmnoprstuvé") for _ in range(rng.randint(2, 8))) for _ in range(n))


def edited(rng: random.Random, text: str, changes: int) -> str:
    """``text`` with some of its words replaced."""
    w = text.split(" ")
    for i in rng.sample(range(len(w)), min(changes, len(w))):
        w[i] = prose(rng, 1)
    return " ".join(w)


ODD_TEXTS: list[str | None] = [None, "", " \n\t ", "one", "One", "one two three four", "é", "a " * 3000, "x" * 5000, "nul\x00   \x85 b", "\U0001f600 ok"]
"""Null, empty, wordless, short, repetitive and unusual texts."""
