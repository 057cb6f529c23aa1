"""Plain Python statements of what the corpus operators return, for small inputs."""

import hashlib
import itertools
import math
import re
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
BLANKS = " \t\n\x0b\x0c\r"


def lower_ascii(text):
    return re.sub("[A-Z]+", lambda m: m.group().lower(), text)


def without_repeated_passages(docs, window=13):
    words = {d: WORD.findall(t or "") for d, t in docs}
    first = {}
    for d in sorted(words):
        for i in range(len(words[d]) - window + 1):
            first.setdefault(tuple(words[d][i : i + window]), d)
    out = {}
    for d, w in words.items():
        gone = set()
        for i in range(len(w) - window + 1):
            if first[tuple(w[i : i + window])] < d:
                gone.update(range(i, i + window))
        out[d] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    return out


def without_repeated_lines(docs, min_chars=10):
    key = lambda line: lower_ascii(line.strip(BLANKS))
    holders = defaultdict(set)
    for d, t in docs:
        for line in (t or "").split("\n"):
            holders[key(line)].add(d)
    out = {}
    for d, t in docs:
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_chars or min(holders[key(x)]) == d]
        out[d] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def benchmark_words(docs, items, window=10):
    runs = defaultdict(set)
    for item, t in items:
        w = LETTERS.findall(lower_ascii(t or ""))
        n = min(window, len(w))
        for k in range(len(w) - n + 1 if n else 0):
            runs[tuple(w[k : k + n])].add(str(item))
    out = {}
    for d, t in docs:
        w, hit, found = LETTERS.findall(lower_ascii(t or "")), set(), set()
        for n in {len(r) for r in runs}:
            for k in range(len(w) - n + 1):
                if items_of := runs.get(tuple(w[k : k + n])):
                    found |= items_of
                    hit.update(range(k, k + n))
        out[d] = (len(w), len(hit), sorted(found))
    return out


def near_groups(docs, size=2):
    sets = {}
    for d, t in docs:
        w = WORD.findall(lower_ascii(t or ""))
        sets[d] = {tuple(w[i : i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set())
    group = {d: d for d in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if b < a and both and 100 * both >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    return {d: (len(sets[d]), group[d]) for d in sets}


def language_model_scores(docs):
    words = {d: WORD.findall(lower_ascii(t or "")) for d, t in docs}
    pairs = {d: Counter(zip(w, w[1:])) for d, w in words.items()}
    count, held = Counter(), Counter()
    for d in words:
        count.update(words[d])
        held.update(pairs[d])
    out, total = {}, count.total()
    for d, w in words.items():
        own = Counter(w)
        others_of = lambda x: max(count[x] - own[x], 0.5)
        score = math.log(others_of(w[0]) / total) if w else 0.0
        for a, b in zip(w, w[1:]):
            others = held[a, b] - pairs[d][a, b]
            score += math.log(others / count[a] * others_of(b) / count[b] if others else 0.4 * others_of(b) / total)
        out[d] = score
    return out


def repeated_wording(text):
    w = WORD.findall(text or "")
    runs = defaultdict(list)
    for i in range(len(w) - 2):
        runs[tuple(w[i : i + 3])].append(i)
    return len({i + k for at in runs.values() if len(at) > 1 for i in at for k in range(3)})


def runs(words, shortest=12):
    """``start, length, period`` of every run, by comparing the words with themselves at every distance."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i + period < len(words) and words[i] == words[i + period]
            if same and start is None:
                start = i
            elif not same and start is not None:
                if i + period - start >= max(shortest, 2 * period):
                    found.setdefault((start, i + period - start), period)
                start = None
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def collapsed(words):
    gone = {i for start, length, period in runs(words) for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def best_matches(vectors, queries, k):
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = set()
    for q in queries:
        ranked = sorted((-score(vectors[q], v), i) for i, v in vectors.items() if i != q)[:k]
        out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(ranked, 1)}
    return out


def token_alignment(docs, first, second):
    """``first`` and ``second`` give a text's tokens as pairs of id and bytes, of a space and the text."""
    aligned, linked = {}, Counter()
    for d, text in docs:
        a, b = (first(text), second(text)) if text else ([], [])
        if not text or not b"".join(t for _, t in a) == b"".join(t for _, t in b) == b" " + text.encode():
            aligned[d] = ([], [], [], [])
            continue
        spans = []
        for tokens in (a, b):
            ends = list(itertools.accumulate(len(t) for _, t in tokens))
            spans.append([(i, end - len(t), end) for (i, t), end in zip(tokens, ends)])
        cuts = sorted({end for _, _, end in spans[0]} & {end for _, _, end in spans[1]})
        groups = [
            "|".join(",".join(str(i) for i, start, _ in side if low <= start < high) for side in spans)
            for low, high in zip([0, *cuts], cuts)
        ]
        links = [(i, j) for i, s, e in spans[0] for j, u, v in spans[1] if s < v and u < e]
        linked.update(links)
        aligned[d] = (a, b, groups, links)
    most = defaultdict(int)
    for (_, j), n in linked.items():
        most[j] = max(most[j], n)
    out = {}
    for d, (a, b, groups, links) in aligned.items():
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        best = sum(linked[link] == most[link[1]] for link in links)
        out[d] = (len(a), len(b), len(groups), len(links), best, sum(linked[link] for link in links), digest)
    return out
