"""The operators' results by the plainest way, for small tables."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def quality_base(text: str | None) -> tuple[int, int, int, int, int, bool]:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed."""
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), failed


def shingle_set(text: str | None) -> frozenset:
    lower = "".join(x.lower() if "A" <= x <= "Z" else x for x in text or "")
    words = WORD.findall(lower)
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def near_duplicate_components(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    """(n_shingles, component_id) of each document, from all pairs that share a shingle."""
    sets = {i: shingle_set(t) for i, t in texts.items()}
    holders = defaultdict(list)
    root = {i: i for i in texts}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    first: dict[frozenset, int] = {}
    for i in sorted(texts):
        if sets[i] and sets[i] in first:
            root[i] = find(first[sets[i]])
            continue
        first[sets[i]] = i
        common = Counter(j for s in sets[i] for j in holders[s])
        for j, n in common.items():
            if 100 * n >= 75 * (len(sets[i]) + len(sets[j]) - n):
                a, b = sorted((find(i), find(j)))
                root[b] = a
        for s in sets[i]:
            holders[s].append(i)
    return {i: (len(sets[i]), find(i)) for i in texts}


def without_repeats(texts: list[str | None], length: int) -> list[tuple[int, int, int, str]]:
    """n_bytes, n_removed, n_spans and the hash of the rest, by counting every string."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = True
        runs = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        kept = bytes(b for b, x in zip(d, gone) if not x)
        out.append((len(d), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()))
    return out


def nearest(vectors: dict[int, np.ndarray], queries: list[int], k: int) -> dict[int, list[tuple[int, float]]]:
    ids = np.array(sorted(vectors))
    points = np.array([vectors[i] for i in ids], np.float64)
    out = {}
    for q in queries:
        distance = np.sqrt(((points - np.asarray(vectors[q], np.float64)) ** 2).sum(1))
        order = [i for i in np.lexsort((ids, distance)) if ids[i] != q][:k]
        out[q] = [(int(ids[i]), float(distance[i])) for i in order]
    return out


def luhn(number: str) -> bool:
    total = sum(int(x) for x in number[-1::-2])
    return (total + sum(sum(map(int, str(2 * int(x)))) for x in number[-2::-2])) % 10 == 0


def base_spans(text: str | None) -> list[tuple[str, int, int]]:
    """E-mail, IP, card and phone spans by plain patterns."""
    text, out = text or "", []
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    for kind, pattern, check in (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ):
        out += [(kind, *m.span()) for m in re.finditer(pattern, text) if check(m)]
    return out
