"""The operations' results stated plainly, row by row, for comparison on small tables."""

import hashlib
import re
from collections import Counter, defaultdict

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ITEM_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def ascii_lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def span_report(kinds):
    """Base spans of each kind, as ``kind:start:end`` by start, then kind."""
    spans = sorted((a, k, b) for k, own in enumerate(kinds.values()) for a, b in own)
    return ",".join(f"{list(kinds)[k]}:{a}:{b}" for a, k, b in spans)


def personal_spans(text):
    text = text or ""
    found = lambda p: list(re.finditer(p, text))
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    return {
        "email": [m.span() for m in found(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")],
        "ip": [m.span() for m in found(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)") if all(int(x) <= 255 for x in m[0].split("."))],
        "card": [m.span() for m in found(r"[0-9]([\x20-]?[0-9])+") if 12 <= len(digits(m)) <= 19 and luhn(digits(m))],
        "phone": [m.span() for m in found(r"\+[0-9][\x20().0-9-]+[0-9]") if 9 <= len(digits(m)) <= 15],
    }


def secret_spans(text):
    text = text or ""
    either = lambda w: "".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in w)
    names = "|".join(map(either, ("password", "passwd", "secret", "token", "api_?key")))
    assign = rf"""({names})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    return {
        "assign": [m.span() for m in re.finditer(assign, text) if len(m[2]) >= 8],
        "access": [m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16],
        "hex": [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32],
    }


def without_repeats(docs, window=50):
    """{doc_id: (n_words, n_removed, kept)} of (doc_id, text) rows with distinct ids."""
    words = {d: WORD.findall(t or "") for d, t in docs}
    first = {}
    for d in sorted(words):
        for i in range(len(words[d]) - window + 1):
            first.setdefault(tuple(words[d][i:i + window]), d)
    out = {}
    for d, w in words.items():
        gone = set()
        for i in range(len(w) - window + 1):
            if first[tuple(w[i:i + window])] < d:
                gone |= set(range(i, i + window))
        out[d] = len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)
    return out


def line_figures(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if counts[w] > 1 for j in range(i, i + 8)}
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated), failed)


def benchmark_figures(docs, items, window=13):
    """{doc_id: (n_words, n_hit, n_items, item ids)}."""
    of = lambda t: ITEM_WORD.findall(ascii_lower(t or ""))
    windows = defaultdict(set)
    for item, text in items:
        w = of(text)
        size = min(window, len(w))
        for i in range(len(w) - size + 1 if size else 0):
            windows[tuple(w[i:i + size])].add(str(item))
    sizes, out = {len(w) for w in windows}, {}
    for d, text in docs:
        w, hit, found = of(text), set(), set()
        for size in sizes:
            for i in range(len(w) - size + 1):
                if own := windows.get(tuple(w[i:i + size])):
                    hit |= set(range(i, i + size))
                    found |= own
        out[d] = len(w), len(hit), len(found), ",".join(sorted(found))
    return out


def fingerprint(text, size=3):
    words = WORD.findall(ascii_lower(text or ""))
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def near_groups(docs, bits=3):
    """{doc_id: (fingerprint, smallest id of its group)}."""
    prints = {d: fingerprint(t) for d, t in docs}
    least, todo = {}, set(prints)
    for d in sorted(prints):
        if d not in todo:
            continue
        group, grow = {d}, [d]
        while grow:
            near = {x for x in todo - group if (prints[x] ^ prints[grow[-1]]).bit_count() <= bits}
            grow.pop()
            group |= near
            grow += near
        todo -= group
        least |= dict.fromkeys(group, d)
    return {d: (prints[d], least[d]) for d in prints}


def host_path(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = re.match("[^/?#]*", rest)[0]
    return ascii_lower(host), re.match("[^?#]*", rest[len(host):])[0]


def longest_rule(host, path, rules):
    fit = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return max(fit)[1:] if fit else (None, None)
