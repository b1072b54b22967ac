"""Plain, slow versions of the text jobs over lists of (id, text), to compare results with."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

WORD = re.compile(r"[^\x20\x09-\x0D]+")

SECRETS = {
    "assign": (re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), lambda m: len(m[2]) >= 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    "hex": (re.compile(r"[0-9a-f]+"), lambda m: len(m[0]) >= 24),
}


def _digits(m: re.Match) -> str:
    return re.sub("[^0-9]", "", m[0])


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d)
    return total % 10 == 0


PERSONAL = {
    "email": (re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), lambda m: True),
    "ip": (re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"), lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    "card": (re.compile(r"[0-9]([\x20-]?[0-9])+"), lambda m: 14 <= len(_digits(m)) <= 19 and _luhn(_digits(m))),
    "phone": (re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"), lambda m: 10 <= len(_digits(m)) <= 15),
}


def span_digest(text: str | None, kinds: dict) -> tuple:
    """Counts by kind and the hash of all findings in order."""
    found = []
    for rank, (kind, (pattern, valid)) in enumerate(kinds.items()):
        found += [(m.start(), rank, kind, m.end()) for m in pattern.finditer(text or "") if valid(m)]
    line = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))
    counts = Counter(kind for _, _, kind, _ in found)
    return (*(counts[k] for k in kinds), hashlib.sha256(line.encode()).hexdigest())


def rule_counts(text: str | None) -> tuple:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed."""
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    repeated = len({i + k for i, w in enumerate(windows) if w in often for k in range(8)})
    return (
        len(words),
        sum(map(len, words)),
        sum(c in "#*$%&|<>" for c in text),
        len(lines) - len(set(lines)),
        repeated,
        len(words) < 20 or 100 * repeated > 30 * len(words),
    )


def shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def components(docs: list[tuple[int, str | None]], size: int, percent: int = 80) -> dict[int, tuple[int, int]]:
    """n_shingles and smallest linked id of each document, by comparing those that share a shingle."""
    sets = {i: shingles(t, size) for i, t in docs}
    parent = {i: i for i in sets}

    def root(x: int) -> int:
        while parent[x] != x:
            x = parent[x]
        return x

    holders: dict[tuple, list[int]] = {}
    for i in sorted(sets):
        shared = Counter(j for s in sets[i] for j in holders.get(s, ()))
        for j, n in shared.items():
            if 100 * n >= percent * (len(sets[i]) + len(sets[j]) - n):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
        for s in sets[i]:
            holders.setdefault(s, []).append(i)
    return {i: (len(sets[i]), root(i)) for i in sets}


def check_packing(docs: list[tuple[int, str | None]], pieces: list, tokenizer, window: int = 4096, end_id: int = 2) -> float:
    """Assert that each document's ids lie in exactly one piece and sequences have no gaps; returns the padded share."""
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, end_id] for i, t in docs}
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    assert by_doc.keys() == ids.keys()
    for i, own in by_doc.items():
        at = 0
        for p in sorted(own, key=lambda p: p.start):
            part = ids[i][p.start : p.start + p.length]
            assert p.start == at and p.length == len(part) > 0 and p.doc_tokens == len(ids[i])
            assert p.ids_crc32 == zlib.crc32(b"".join(x.to_bytes(4, "little") for x in part))
            at += p.length
        assert at == len(ids[i])
    for own in by_sequence.values():
        at = 0
        for p in sorted(own, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= window
    return 1 - sum(map(len, ids.values())) / (window * len(by_sequence))


def smallest_reachable(links, n: int) -> list[int]:
    """Smallest reachable number for each of ``n`` nodes."""
    smallest = list(range(n))
    links, changed = list(links), True
    while changed:
        changed = False
        for a, b in links:
            least = min(smallest[a], smallest[b])
            changed |= smallest[a] != smallest[b]
            smallest[a] = smallest[b] = least
    return smallest
