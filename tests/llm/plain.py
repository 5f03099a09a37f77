"""Plain single-process versions of the corpus operators, for comparison on small tables."""

import hashlib
import re
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def repeats(docs, window=200):
    texts = [(doc, (text or "").encode()) for doc, text in docs]
    seen = Counter(t[i : i + window] for _, t in texts for i in range(len(t) - window + 1))
    out = {}
    for doc, t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - window + 1):
            if seen[t[i : i + window]] > 1:
                gone[i : i + window] = b"\x01" * window
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out[doc] = (len(t), sum(gone), len(re.findall(b"\x01+", bytes(gone))), hashlib.sha256(kept).hexdigest())
    return out


def shingles(text, n=5):
    words = WORD.findall(lower(text))
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def near_duplicates(docs):
    sets = {doc: shingles(text) for doc, text in docs}
    owners = defaultdict(list)
    for doc, held in sets.items():
        for shingle in held:
            owners[shingle].append(doc)
    parent = {doc: doc for doc in sets}

    def root(doc):
        while parent[doc] != doc:
            doc = parent[doc]
        return doc

    for doc, held in sets.items():
        for other, common in Counter(o for s in held for o in owners[s] if o < doc).items():
            if 100 * common >= 80 * (len(held) + len(sets[other]) - common):
                a, b = sorted((root(doc), root(other)))
                parent[b] = a
    return {doc: (len(sets[doc]), root(doc)) for doc in sets}


def contamination(docs, items):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for item, text in items:
        words = word.findall(lower(text))
        for i in range(max(1, len(words) - 12) if words else 0):
            windows[tuple(words[i : i + 13])].add(str(item))
    lengths = {len(w) for w in windows}
    out = {}
    for doc, text in docs:
        words, hit, found = word.findall(lower(text)), set(), set()
        for n in lengths:
            for i in range(len(words) - n + 1):
                if owners := windows.get(tuple(words[i : i + n])):
                    found |= owners
                    hit |= set(range(i, i + n))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out[doc] = (len(words), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(words))
    return out


def base_rules(text):
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    triples = Counter(zip(words, words[1:], words[2:]))
    again = {j for i in range(len(words) - 2) if triples[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
    n = len(words)
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(again), n < 50 or 100 * len(again) > 50 * n)
