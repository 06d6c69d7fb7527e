"""Plain Python versions of the corpus jobs, for comparison on small tables."""

import hashlib
import re
import zlib
from collections import defaultdict

import xxhash

SPACE = " \t\n\x0b\f\r"
LOWER = {c: c + 32 for c in range(65, 91)}


def sha256(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def shared_lines(docs):
    first, held = {}, defaultdict(set)
    order = lambda i: (i is None, i)
    for i, text in docs:
        for line in (text or "").split("\n"):
            key = line.strip(SPACE).translate(LOWER)
            if len(key) >= 10:
                held[key].add(i)
                first[key] = min(first.get(key, i), i, key=order)
    out = []
    for i, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(held[x.strip(SPACE).translate(LOWER)]) < 2 or first[x.strip(SPACE).translate(LOWER)] == i]
        out.append((i, len(lines), len(lines) - len(kept), sha256("\n".join(kept))))
    return out


def overlap(docs, items):
    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))

    windows = defaultdict(set)
    for i, text in items:
        w = words(text)
        n = min(10, len(w))
        for k in range(len(w) - n + 1 if w else 0):
            windows[tuple(w[k : k + n])].add(i)
    sizes = {len(w) for w in windows}
    out = []
    for i, text in docs:
        w, hit, found = words(text), set(), set()
        for n in sizes:
            for k in range(len(w) - n + 1):
                if (x := tuple(w[k : k + n])) in windows:
                    hit.update(range(k, k + n))
                    found |= windows[x]
        out.append((i, len(w), len(hit), len(found), sha256(",".join(sorted(map(str, found)))), bool(hit)))
    return out


def measures(docs):
    out = []
    for i, text in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if x.strip(SPACE)]
        at = defaultdict(list)
        for k in range(len(words) - 7):
            at[tuple(words[k : k + 8])].append(k)
        again = {p for places in at.values() if len(places) > 1 for k in places for p in range(k, k + 8)}
        failed = len(words) < 20 or 100 * len(again) > 30 * len(words)
        out.append((i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again), failed))
    return out


def near_groups(docs):
    prints = []
    for _, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        grams = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(g.encode(), seed=42) for g in grams]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(docs)))
    distinct = list(dict.fromkeys(prints))
    root = {p: p for p in distinct}

    def top(p):
        while root[p] != p:
            p = root[p]
        return p

    for a, p in enumerate(distinct):
        for q in distinct[:a]:
            if (p ^ q).bit_count() <= 3:
                root[top(p)] = top(q)
    least = defaultdict(list)
    for (i, _), p in zip(docs, prints, strict=True):
        if i is not None:
            least[top(p)].append(i)
    return [(docs[k][0], f"{prints[k]:016x}", min(least[top(prints[k])], default=None)) for k in group]


BASE = (
    ("assign", re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), lambda m: len(m[2]) >= 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 18),
    ("hex", re.compile(r"[0-9a-f]+"), lambda m: len(m[0]) >= 16),
)


def secrets(docs):
    out = []
    for i, text in docs:
        found = sorted((m.start(), n, m.end()) for n, (_, p, ok) in enumerate(BASE) for m in p.finditer(text or "") if ok(m))
        counts = [sum(n == k for _, n, _ in found) for k in range(3)]
        out.append((i, *counts, sha256(",".join(f"{BASE[n][0]}:{a}:{b}" for a, n, b in found))))
    return out


MORE = (("github", re.compile(r"gh[opsu]_[A-Za-z0-9]+"), lambda m: len(m[0]) >= 40), ("private_key", re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----"), bool))


def secret_spans(docs):
    rules = BASE + MORE
    out = []
    for i, text in docs:
        found = sorted((m.start(), n, m.end()) for n, (_, p, ok) in enumerate(rules) for m in p.finditer(text or "") if ok(m))
        out.append((i, ",".join(f"{rules[n][0]}:{a}:{b}" for a, n, b in found)))
    return out


def trust(seeds, links, damping=0.85, tolerance=0.001):
    """Trust along links and distrust against them, from (host, trust, distrust) and (src, dst, pages)."""
    moving = {(good, h): n for h, *units in seeds for good, n in zip((True, False), units, strict=True) if n}
    steps = defaultdict(dict)
    for src, dst, n in links:
        steps[True, src][dst] = steps[False, dst][src] = n
    total, start = defaultdict(float, moving), sum(moving.values())
    while sum(moving.values()) > tolerance * start:
        after = defaultdict(float)
        for (good, h), units in moving.items():
            for other, n in steps[good, h].items():
                after[good, other] += damping * units * n / sum(steps[good, h].values())
        moving = after
        for key, units in moving.items():
            total[key] += units
    return total


def ring(docs, stretches, shards, cell_of):
    """Plain placing on a ring: each shard takes its own rows up to its share, what is left goes on clockwise."""
    share = [len(docs) // shards + (s < len(docs) % shards) for s in range(shards)]
    by_stretch = [[i for i in sorted(docs, key=cell_of) if x["first"] <= cell_of(i)[0] <= x["last"]] for x in stretches]
    placed, left = {}, []
    for k, rows in enumerate(by_stretch):
        for i in rows:
            if share[stretches[k]["shard"]]:
                share[stretches[k]["shard"]] -= 1
                placed[i] = stretches[k]["shard"]
            else:
                left.append((k, i))
    for k, i in left:
        while not share[stretches[k]["shard"]]:
            k = (k + 1) % len(stretches)
        share[stretches[k]["shard"]] -= 1
        placed[i] = stretches[k]["shard"]
    return placed


def archived(pages):
    last = {}
    for i, _, html in pages:
        last[html or ""] = max(last.get(html or "", i), i)
    out = []
    for i, _, html in pages:
        body = (html or "").encode()
        other = last[html or ""] if len(body) >= 1000 and last[html or ""] != i else None
        out.append((i, len(body), hashlib.sha1(body).hexdigest(), "response" if other is None else "revisit", other))
    return out


def ruled(pages, rules):
    out = []
    for i, url, _ in pages:
        m = re.search(r"://([^/?#]*)([^?#]*)", url or "")
        host, path = (m[1].translate(LOWER), m[2]) if m else ("", "")
        fits = [(len(r), r, v) for v, r in rules if ("." + host).endswith("." + r.partition("/")[0]) and path.startswith("/" + r.partition("/")[2])]
        out.append((i, host, path, max(fits)[1] if fits else None, max(fits)[2] if fits else None))
    return out


def sizes(docs):
    return [(i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in docs]


def exact_groups(docs):
    rows = defaultdict(list)
    for k, (i, text) in enumerate(docs):
        rows[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append((i is None, i, k))
    out = []
    for text, some in rows.items():
        first = min(some)
        out += [(i, first[1], len(some), (none, i, k) == first, sha256(text)) for none, i, k in some]
    return out


def tree(nodes, fan_out=16):
    """The root over nodes, and per node its siblings left and right, level by level."""
    paths, own = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, k in zip(paths, own, strict=True):
            run, place = nodes[k // fan_out * fan_out :][:fan_out], k % fan_out
            path.append(("".join(run[:place]), "".join(run[place + 1 :])))
        own = [k // fan_out for k in own]
        nodes = [sha256("".join(nodes[k : k + fan_out])) for k in range(0, len(nodes), fan_out)]
    return nodes[0], paths


def verified(docs, claimed):
    """Documents (doc_id, source, lang, n_chars, text) against the root, with ``claimed`` applied to each row."""
    def leaf(row):
        return sha256("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))

    trees = defaultdict(list)
    for row in docs:
        trees[row[1]].append((row[0] is not None, row[0] or 0, leaf(row), leaf(claimed(row))))
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    grown = [tree([x[2] for x in sorted(trees[name])]) for name in names]
    root, upper = tree([subroot for subroot, _ in grown])
    out = []
    for name, (subroot, paths), above in zip(names, grown, upper, strict=True):
        for (known, i, node, folded), path in zip(sorted(trees[name]), paths, strict=True):
            for left, right in path + above:
                folded = sha256(left + folded + right)
            out.append((i if known else None, node, subroot, root, sha256("".join(a + b for a, b in path + above)), folded, folded == root))
    return out


def variants(docs, min_letters=6, min_count=5, factor=5):
    counts = defaultdict(int)
    for _, text in docs:
        for word in re.findall("[A-Za-z\u00C0-\u00FF]+", text or ""):
            counts[word.translate(LOWER)] += 1
    counts = {w: n for w, n in counts.items() if n >= min_count and len(w) >= min_letters}
    near, patterns = defaultdict(set), defaultdict(set)
    for w in counts:
        for k in range(len(w)):
            patterns[w[:k], w[k + 1 :]].add(w)
            if (shorter := w[:k] + w[k + 1 :]) in counts:
                near[w].add(shorter)
                near[shorter].add(w)
    for some in patterns.values():
        for w in some:
            near[w] |= some - {w}
    best = {w: min(near[w], key=lambda x: (-counts[x], x)) for w in counts if near[w]}
    forms = {w: f for w, f in best.items() if counts[f] >= factor * counts[w]}

    def root(w):
        return root(forms[w]) if w in forms else w

    return [(w, forms.get(w), root(w), n, len(near[w]), counts.get(forms.get(w))) for w, n in counts.items()]
