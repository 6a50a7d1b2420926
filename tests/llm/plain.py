"""Brute-force reference implementations of the corpus operators, for (doc_id, text) rows."""

import math
import re
from itertools import combinations

from xxhash import xxh64_intdigest

WHITE_SPACE = " \t\n\x0b\x0c\r"


def lower_ascii(text: str) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text)


def compute_simhash(text: str | None, shingle_size: int = 3) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text or ""))
    shingle_starts = range(max(len(words) - shingle_size + 1, min(len(words), 1)))
    hashes = [
        xxh64_intdigest(" ".join(words[start : start + shingle_size]), 42)
        for start in shingle_starts
    ]
    bit_columns = zip(*[f"{value:064b}" for value in hashes])
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in component_by_node[a]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def find_hamming_components(fingerprints, max_distance: int) -> dict:
    pairs = combinations(set(fingerprints), 2)
    edges = [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]
    return components(fingerprints, edges)


def find_simhash_groups(rows, max_distance: int = 3) -> list[tuple]:
    """Return (doc_id, unsigned fingerprint, minimum doc_id in its component) for each row."""
    fingerprinted_rows = [(doc_id, compute_simhash(text)) for doc_id, text in rows]
    component_by_fingerprint = find_hamming_components(
        [fingerprint for _, fingerprint in fingerprinted_rows], max_distance
    )
    min_doc_ids = {}
    for doc_id, fingerprint in sorted(
        row for row in fingerprinted_rows if row[0] is not None
    ):
        min_doc_ids.setdefault(component_by_fingerprint[fingerprint], doc_id)
    return [
        (doc_id, fingerprint, min_doc_ids.get(component_by_fingerprint[fingerprint]))
        for doc_id, fingerprint in fingerprinted_rows
    ]


def find_strong_secrets(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    text = text or ""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) > 5
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) > 19
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) > 23
    ]
    return sorted(spans, key=lambda span: span[1])


def remove_repeated_passages(rows, length: int) -> list[tuple]:
    """Return (doc_id, retained bytes, removed byte spans) for each row."""
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_doc_ids = {}
    for doc_id, data in sorted(row for row in encoded_rows if row[0] is not None):
        for start in range(len(data) - length + 1):
            min_doc_ids.setdefault(data[start : start + length], doc_id)
    results = []
    for doc_id, data in encoded_rows:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1 if doc_id is not None else 0):
            if min_doc_ids[data[start : start + length]] < doc_id:
                removal_mask[start : start + length] = b"x" * length
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                retained_bytes,
                tuple(match.span() for match in re.finditer(b"x+", removal_mask)),
            )
        )
    return results


def rank_top_k(
    vectors: dict, query_ids, k: int, score_fn, sort_sign: int
) -> list[tuple]:
    """Return the top k (query_id, rank, vec_id, score) rows per query.

    Rows are ranked in ascending order of ``sort_sign * score``.
    """
    rows = []
    for query_id in query_ids:
        scores = {
            vec_id: score_fn(vectors[query_id], vectors[vec_id]) for vec_id in vectors
        }
        del scores[query_id]
        top_ids = sorted(
            scores, key=lambda vec_id: (sort_sign * scores[vec_id], vec_id)
        )[:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return rows


def find_nearest_neighbors(vectors: dict, query_ids, k: int) -> list[tuple]:
    return rank_top_k(vectors, query_ids, k, math.dist, 1)


def find_top_inner_products(vectors: dict, query_ids, k: int) -> list[tuple]:
    quantized_vectors = {
        vec_id: [math.floor(64 * x) for x in vector]
        for vec_id, vector in vectors.items()
    }
    return rank_top_k(
        quantized_vectors,
        query_ids,
        k,
        lambda a, b: sum(x * y for x, y in zip(a, b)),
        -1,
    )
