"""Brute-force reference implementations of the operators."""

import re
from collections import Counter, defaultdict
from itertools import groupby

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def remove_repeated_spans(rows: list[tuple], length: int = 50) -> list[tuple]:
    """Remove byte spans seen in earlier documents. Return `(doc_id, n_bytes, spans, kept)` per `(doc_id, text)`."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_span = {}
    for doc_id, data in sorted(row for row in encoded if row[0] is not None):
        for start in range(len(data) - length + 1):
            first_doc_by_span.setdefault(data[start : start + length], doc_id)
    results = []
    for doc_id, data in encoded:
        mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (
                doc_id is not None
                and first_doc_by_span[data[start : start + length]] < doc_id
            ):
                mask[start : start + length] = b"\1" * length
        spans = tuple(match.span() for match in re.finditer(b"\1+", mask))
        results.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(byte for byte, removed in zip(data, mask) if not removed),
            )
        )
    return results


def shingle_set(text: str | None, width: int = 5) -> set[tuple]:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def find_duplicate_groups(rows: list[tuple], threshold_pct: int = 75) -> list[tuple]:
    """Return `(doc_id, n_shingles, component_id, kept)` for each `(doc_id, text)` row. Ids must be unique."""
    shingle_sets = {doc_id: shingle_set(text) for doc_id, text in sorted(rows)}
    inverted_index = defaultdict(list)
    parent = {}

    def find_root(doc_id: int) -> int:
        return doc_id if parent[doc_id] == doc_id else find_root(parent[doc_id])

    for doc_id, shingles in shingle_sets.items():
        parent[doc_id] = doc_id
        for other_id, overlap in Counter(
            other_id for shingle in shingles for other_id in inverted_index[shingle]
        ).items():
            if 100 * overlap >= threshold_pct * (
                len(shingles) + len(shingle_sets[other_id]) - overlap
            ):
                min_root, max_root = sorted([find_root(doc_id), find_root(other_id)])
                parent[max_root] = min_root
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    return [
        (doc_id, len(shingles), find_root(doc_id), find_root(doc_id) == doc_id)
        for doc_id, shingles in shingle_sets.items()
    ]


def top_k_inner_products(queries: dict, items: dict, k: int) -> list[tuple]:
    """Return each query's top `k` matches as `(query_id, rank, vec_id, score)`. Both inputs map ids to vectors."""
    results = []
    for query_id, query in sorted(queries.items()):
        scores = [
            (-sum(a * b for a, b in zip(query, item)), vec_id)
            for vec_id, item in items.items()
        ]
        top_k = sorted(entry for entry in scores if entry[1] != query_id)[:k]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return results


def find_contaminated_spans(
    text: str | None, benchmark_items: list[str | None]
) -> list[tuple[int, int]]:
    """Return word spans that match at least 13 of 16 consecutive words of a benchmark item, at any alignment."""
    words = re.findall(r"[^\W_]+", (text or "").lower())
    covered = set()
    for item in (
        re.findall(r"[^\W_]+", (item or "").lower()) for item in benchmark_items
    ):
        for window in (
            item[offset : offset + 16]
            for offset in range(max(len(item) - 15, len(item) >= 8))
        ):
            for start in range(-len(window), len(words)):
                positions = range(max(start, 0), min(start + len(window), len(words)))
                if 16 * sum(
                    words[pos] == window[pos - start] for pos in positions
                ) >= 13 * len(window):
                    covered.update(positions)
    spans = [
        list(group)
        for is_covered, group in groupby(range(len(words)), covered.__contains__)
        if is_covered
    ]
    return [(span[0], span[-1] + 1) for span in spans]


def best_fit_bin_count(sizes: list[int], capacity: int) -> int:
    free_space = []
    for size in sorted(sizes, reverse=True):
        if candidates := [space for space in free_space if space >= size]:
            free_space[free_space.index(min(candidates))] -= size
        else:
            free_space.append(capacity - size)
    return len(free_space)


def optimal_bin_count(sizes: list[int], capacity: int) -> int:
    """Return the minimum bin count, using bitmask DP to minimize (bin count, last bin's load) for each subset."""
    dp = [(0, capacity)]
    for subset in range(1, 1 << len(sizes)):
        prev_states = [
            (dp[subset ^ 1 << index], size)
            for index, size in enumerate(sizes)
            if subset >> index & 1
        ]
        dp.append(
            min(
                (n, load + size) if load + size <= capacity else (n + 1, size)
                for (n, load), size in prev_states
            )
        )
    return dp[-1][0]
