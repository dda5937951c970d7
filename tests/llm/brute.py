"""Plain Python answers for small inputs, to hold the distributed operators against."""

from __future__ import annotations

from collections import Counter, defaultdict


def words(text):
    return (text or "").encode().lower().split()


def components(n, links):
    """The smallest member that each of 0..n-1 reaches."""
    root = list(range(n))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return [find(i) for i in range(n)]


def similar_documents(rows, n, percent):
    """(doc_id, set size, smallest id reached, links) of each (doc_id, text)."""
    sets = []
    for _, text in rows:
        w = words(text)
        sets.append({tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} if w else set())
    links = [(a, b) for a in range(len(rows)) for b in range(a)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    root, degree, least = components(len(rows), links), Counter(x for pair in links for x in pair), {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[root[i]] = min(least.get(root[i], doc_id), doc_id)
    return Counter((rows[i][0], len(sets[i]), least.get(root[i]), degree[i]) for i in range(len(rows)))


def repeated_passages(rows, n):
    """(doc_id, first word, number of words) of the stretches whose n-word runs stand in another document."""
    rows, seen = list(set(rows)), defaultdict(set)
    split = [words(text) for _, text in rows]
    for i, w in enumerate(split):
        for p in range(len(w) - n + 1):
            seen[tuple(w[p:p + n])].add(i)
    found = Counter()
    for i, w in enumerate(split):
        stretches = []
        for p in range(len(w) - n + 1):
            if len(seen[tuple(w[p:p + n])]) > 1:
                if stretches and p <= stretches[-1][1]:
                    stretches[-1][1] = p + n
                else:
                    stretches.append([p, p + n])
        found.update((rows[i][0], a, b - a) for a, b in stretches)
    return found


def url_verdicts(urls, rules, named=5, blocked_branches=5, prior_branches=10, reject=0.7, significant=1.96):
    """(host, path, verdict, template) of each well-formed url, by the rules or by its host's templates."""
    parts = []
    for url in urls:
        host, slash, path = url.split("://", 1)[1].partition("/")
        fits = [(len(d + p), v) for v, d, p in rules if ("." + host).endswith("." + d) and (slash + path).startswith(p)]
        parts.append((host, slash + path, max(fits)[1] if fits else None))
    places = Counter((host, i, name) for host, path, _ in parts for i, name in enumerate(path[1:].split("/")))
    templates, labels = [], defaultdict(lambda: defaultdict(list))
    for host, path, verdict in parts:
        names = path[1:].split("/")
        kept = [places[host, i, name] >= named for i, name in enumerate(names)]
        templates.append("/".join(name if k else "*" for name, k in zip(names, kept)))
        if verdict:
            labels[host, templates[-1]][tuple(names[:kept.index(False) + 1 if False in kept else None])].append(verdict == "block")
    counts = {key: (len(b), sum(map(all, b.values()))) for key, b in labels.items()}
    prior = (sum(k for _, k in counts.values()) + 1) / (sum(n for n, _ in counts.values()) + 2)
    rejected = set()
    for host in {host for host, _ in counts}:
        groups = []
        for share, template, n, k in sorted((k / n, t, n, k) for (h, t), (n, k) in counts.items() if h == host):
            if groups:
                share0, _, n0, k0 = groups[-1][-1]
                p = (k + k0 + 1) / (n + n0 + 2)
            if not groups or share - share0 > significant * (p * (1 - p) * (1 / n + 1 / n0)) ** 0.5:
                groups.append([])
            groups[-1].append((share, template, n, k))
        for group in groups:
            purity = (sum(g[3] for g in group) + prior_branches * prior) / (sum(g[2] for g in group) + prior_branches)
            rejected |= {(host, t) for _, t, n, k in group if purity >= reject and k >= blocked_branches and 2 * k > n}
    return [(h, p, v or ("block" if (h, t) in rejected else "allow"), t) for (h, p, v), t in zip(parts, templates)]
