"""Plain-Python statements of what the corpus jobs return, for small inputs."""

import hashlib
import re
from collections import Counter, defaultdict

ASCII_LOWER = {upper: upper + 32 for upper in range(65, 91)}
WHITE = r"[^\x20\x09-\x0D]+"


def words(text):
    return re.findall(WHITE, text or "")


def text_measures(text):
    found = words(text)
    windows = [tuple(found[i:i + 8]) for i in range(len(found) - 7)]
    often = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 8)}
    lines = [line for line in (text or "").split("\n") if words(line)]
    failed = len(found) < 20 or 100 * len(repeated) > 30 * len(found)
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated), failed)


def contamination(texts, items, window=13):
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER))
    windows = defaultdict(set)
    for item, text in items:
        found = split(text)
        for i in range(max(1, len(found) - window + 1) if found else 0):
            windows[tuple(found[i:i + window])].add(str(item))
    lengths = {len(w) for w in windows}
    out = {}
    for doc, text in texts:
        found, hit, names = split(text), set(), set()
        for n in lengths:
            for i in range(len(found) - n + 1):
                if at := windows.get(tuple(found[i:i + n])):
                    hit.update(range(i, i + n))
                    names |= at
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        out[doc] = (len(found), len(hit), len(names), digest, bool(hit) and 20 * len(hit) >= len(found))
    return out


def shingles(text, size=5):
    found = words((text or "").translate(ASCII_LOWER))
    if not found:
        return frozenset()
    return frozenset(tuple(found[i:i + size]) for i in range(max(1, len(found) - size + 1)))


def near_duplicate_groups(texts, min_percent=75):
    """Compare all pairs that share a shingle."""
    sets = {doc: shingles(text) for doc, text in texts}
    group = {doc: doc for doc in sets}

    def root(x):
        while group[x] != x:
            x = group[x]
        return x

    holders = defaultdict(list)
    for doc, found in sets.items():
        for shingle in found:
            holders[shingle].append(doc)
    for doc, found in sets.items():
        common = Counter(other for shingle in found for other in holders[shingle] if other < doc)
        for other, both in common.items():
            if 100 * both >= min_percent * (len(found) + len(sets[other]) - both):
                a, b = sorted((root(doc), root(other)))
                group[b] = a
    return {doc: (len(found), root(doc), root(doc) == doc) for doc, found in sets.items()}


def targets(sizes, weights=(5, 2, 1), share=1.5, epochs=2.0):
    """Reshare what capped sources leave until none is above its cap."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, fixed = share * sum(sizes.values()), {}
    while len(fixed) < len(order):
        rest = [s for s in order if s not in fixed]
        level = left / sum(weight[s] for s in rest)
        over = [s for s in rest if level * weight[s] > epochs * sizes[s]]
        if not over:
            return fixed | {s: level * weight[s] for s in rest}
        for s in over:
            fixed[s] = epochs * sizes[s]
            left -= fixed[s]
    return fixed


def merkle_tree(digests, fan_out=8):
    """The root, and for every digest the (left, right) neighbours of each level."""
    h = lambda texts: hashlib.sha256("".join(texts).encode()).hexdigest()
    proofs, places, level = [[] for _ in digests], list(range(len(digests))), digests
    while len(level) > 1:
        for proof, (i, at) in zip(proofs, enumerate(places)):
            start = at - at % fan_out
            proof.append(("".join(level[start:at]), "".join(level[at + 1:start + fan_out])))
            places[i] = at // fan_out
        level = [h(level[i:i + fan_out]) for i in range(0, len(level), fan_out)]
    return level[0], proofs


def manifest(leaves):
    """From (id, group, leaf): the group's root, the root of all and the proof of every id."""
    groups = defaultdict(list)
    for row, group, leaf in sorted(leaves, key=lambda x: x[0]):
        groups[group].append((row, leaf))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: merkle_tree([leaf for _, leaf in groups[g]]) for g in names}
    root, upper = merkle_tree([trees[g][0] for g in names])
    return {row: (trees[g][0], root, proof + last) for g, last in zip(names, upper)
            for (row, _), proof in zip(groups[g], trees[g][1])}


def trie(conversations):
    """From {conv_id: [(role, text), ...]}: a row per distinct sequence of first turns."""
    members = defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    below = {node: [0, 0, 0] for node in members}
    for node in sorted(members, key=len, reverse=True):
        children, leaves, saved = below[node]
        below[node][1] = leaves = leaves or 1
        below[node][2] = saved = saved + ((len(members[node]) - 1) * len(words(node[-1][1])) if node else 0)
        if node:
            for i, x in enumerate((1, leaves, saved)):
                below[node[:-1]][i] += x
    ends = lambda node: ",".join(str(c) for c in members[node] if len(conversations[c]) == len(node))
    return {(of[0], len(node), members[node[:-1]][0] if node else None, len(of), *below[node],
             hashlib.sha256(ends(node).encode()).hexdigest()) for node, of in members.items()}
