"""Brute-force reference implementations of the corpus operators in plain Python."""

import re
from collections import defaultdict
from fractions import Fraction
from itertools import combinations, groupby


def min_reachable_nodes(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def ngram_set(tokens, width):
    return {
        tokens[i : i + width] for i in range(max(len(tokens) - width, 0) + 1) if tokens
    }


def word_shingles(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return ngram_set(tuple(re.findall(r"[^\x20\x09-\x0D]+", lowercased)), 5)


def cluster_by_similarity(shingle_sets, threshold):
    """Cluster ``shingle_sets`` by Jaccard similarity and map each key to its cluster's smallest key."""
    exact_threshold = Fraction(str(threshold))
    edges = [
        (key_a, key_b)
        for (key_a, a), (key_b, b) in combinations(shingle_sets.items(), 2)
        if not a.isdisjoint(b) and len(a & b) >= exact_threshold * len(a | b)
    ]
    return min_reachable_nodes(shingle_sets, edges)


def remove_duplicate_lines(texts):
    lines = {
        (doc_id, line_no): line
        for doc_id, text in texts.items()
        for line_no, line in enumerate(text.split("\n"))
    }
    shingle_sets = {
        key: ngram_set(line.strip().lower(), 5) for key, line in lines.items()
    }
    cluster_ids = cluster_by_similarity(shingle_sets, 0.8)
    retained_lines = defaultdict(list)
    for key, line in lines.items():
        if cluster_ids[key] == key:
            retained_lines[key[0]].append(line)
    return {doc_id: "\n".join(retained_lines[doc_id]) for doc_id in texts}


def remove_duplicate_byte_spans(texts, length):
    """Return (retained bytes, removed byte count, removed span count) for each document ID."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [
            data[offset : offset + length] for offset in range(len(data) - length + 1)
        ]
        removal_mask = bytearray(len(data))
        for offset, window in enumerate(windows):
            if window in seen:
                removal_mask[offset : offset + length] = b"\1" * length
        seen.update(windows)
        retained = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[doc_id] = (
            retained,
            sum(removal_mask),
            sum(is_removed for is_removed, _ in groupby(removal_mask)),
        )
    return results
