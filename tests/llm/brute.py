"""Plain one-process versions of what the corpus operators compute, for comparison on small tables."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import xxhash

BLANKS = re.compile(r"[\x20\x09-\x0D]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def copies(docs: list[dict]) -> dict:
    """doc_id: (keep_id, group_size, kept, text_sha256)."""
    groups = defaultdict(list)
    for d in docs:
        groups[BLANKS.sub("", d["text"] or "")].append(d)
    out = {}
    for bare, group in groups.items():
        keep = min(group, key=lambda d: (-len(d["text"] or ""), d["doc_id"]))["doc_id"]
        out |= {d["doc_id"]: (keep, len(group), d["doc_id"] == keep, sha(bare)) for d in group}
    return out


def shingle_print(text: str) -> int:
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def near_components(prints: dict[int, int], radius: int = 3) -> dict[int, int]:
    """The smallest id reachable over fingerprints that differ in at most ``radius`` bits."""
    parent = {i: i for i in prints}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(prints)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            if (prints[a] ^ prints[b]).bit_count() <= radius and (x := root(a)) != (y := root(b)):
                parent[max(x, y)] = min(x, y)
    return {i: root(i) for i in ids}


def without_repeats(docs: list[dict], length: int = 50) -> dict:
    """doc_id: (n_bytes, n_removed, n_spans, kept_sha256)."""
    first: dict[bytes, int] = {}
    texts = {d["doc_id"]: (d["text"] or "").encode() for d in docs}
    for i in sorted(texts, reverse=True):
        for at in range(len(texts[i]) - length + 1):
            first[texts[i][at:at + length]] = i
    out = {}
    for i, t in texts.items():
        gone = bytearray(len(t))
        for at in range(len(t) - length + 1):
            if first[t[at:at + length]] < i:
                gone[at:at + length] = b"\1" * length
        kept = bytes(c for c, g in zip(t, gone) if not g)
        out[i] = (len(t), sum(gone), len(re.findall(b"\1+", gone)), sha(kept))
    return out


SECRETS = {
    "assign": (re.compile(r"""(?a:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 1, 6),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile("[0-9a-f]+"), 0, 24),
}


def telling_secrets(text: str) -> list[tuple[int, int, str, int]]:
    """(start, rank of kind, kind, end), in order."""
    return sorted((m.start(), rank, kind, m.end()) for rank, (kind, (pattern, group, least)) in enumerate(SECRETS.items())
                  for m in pattern.finditer(text) if len(m[group]) >= least)


def token_table(docs: list[dict], tokenizer, end: int = 2) -> dict:
    """doc_id: (start, n_tokens, ids_crc32)."""
    out, start = {}, 0
    for d in sorted(docs, key=lambda d: d["doc_id"]):
        ids = [*tokenizer.encode(d["text"] or "", add_special_tokens=False).ids, end]
        out[d["doc_id"]] = (start, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids)))
        start += len(ids)
    return out


def targets(sizes: dict, weights: dict, most: int = 3) -> dict:
    """Each source's share by weight; what is above the limit is shared out again until nothing is."""
    total, capped = sum(sizes.values()), {}
    while True:
        rest = {s: w for s, w in weights.items() if s not in capped}
        left = total - sum(capped.values())
        share = {s: left * w / sum(rest.values()) for s, w in rest.items()}
        over = {s: most * sizes[s] for s in rest if share[s] > most * sizes[s]}
        if not over:
            return capped | share
        capped |= over


def clusters(vectors: list[tuple], count: int = 8, rounds: int = 10) -> dict:
    """vec_id: (cluster, distance, cluster_inertia, inertia, centroid_sha256), by looking at every centroid."""
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in vectors
             if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)}
    centres = [whole[i] for i in sorted(whole, key=lambda i: sha(f"3:{i}"))[:count]]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centres))
    for _ in range(rounds):
        own = defaultdict(list)
        for v in whole.values():
            own[near(v)[1]].append(v)
        centres = [[sum(x) // len(own[n]) for x in zip(*own[n])] if own[n] else c for n, c in enumerate(centres)]
    found = {i: near(v) for i, v in whole.items()}
    inertia = defaultdict(int)
    for distance, n in found.values():
        inertia[n] += distance
    return {i: (n, d, inertia[n], sum(inertia.values()), sha(",".join(map(str, centres[n])))) for i, (d, n) in found.items()}


def quality_counts(text: str) -> tuple[int, ...]:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words."""
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(inside))


def divergence(docs: list[dict], least: int, top: int = 50) -> set:
    """(lang, source, part, item, value, rank) of all groups."""
    fold = lambda t: "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")
    held, counts, out = defaultdict(Counter), defaultdict(Counter), set()
    for d in docs:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", fold(d["text"]))
        held[d["lang"] or ""].update(set(found))
        counts[d["lang"] or "", d["source"] or ""].update(found)
    for lang, documents in held.items():
        kept = {t for t, n in documents.items() if n >= least}
        groups = {s: {t: c[t] for t in kept} for (where, s), c in counts.items() if where == lang}
        whole = {t: sum(c[t] for c in groups.values()) for t in kept}
        share = lambda c: {t: 1 + 10 ** 9 * (n + 5) // (sum(c.values()) + 5 * len(kept)) for t, n in c.items()}
        for source, own in groups.items():
            p, q = share(own), share(whole)
            pairs = [(sum(abs(p[t] - x) for t, x in share(c).items()), s) for s, c in groups.items() if s != source]
            terms = [(p[t] - q[t], t) for t in kept if own[t] and p[t] > q[t]]
            for part, rows in (("pair", pairs), ("term", terms)):
                ranked = sorted(rows, key=lambda x: (-x[0], x[1].encode()))[:top if part == "term" else None]
                out |= {(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    return out
