"""Brute-force reference implementations of the operators, used as test oracles."""

import math
import re
from collections import Counter
from hashlib import sha256
from html.parser import HTMLParser
from itertools import combinations, groupby

import numpy as np
import xxhash


def split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def simhash(text: str | None, shingle_words: int = 4) -> int:
    words = split_words(text)
    starts = range(max(1, len(words) - shingle_words + 1)) if words else []
    hash_counts = Counter(
        xxhash.xxh64_intdigest(b" ".join(words[start : start + shingle_words]), 42)
        for start in starts
    )
    bit_counts = [
        sum(count for value, count in hash_counts.items() if value >> bit & 1)
        for bit in range(64)
    ]
    return sum(
        1 << bit for bit in range(64) if 2 * bit_counts[bit] > hash_counts.total()
    )


def connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def hamming_groups(
    fingerprints: dict[int, int], max_distance: int = 4
) -> dict[int, int]:
    edges = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    )
    return connected_components(fingerprints, edges)


def top_k(queries: dict, candidates: dict, k: int) -> list[tuple]:
    """Return each query's top ``k`` as ``(query_id, rank, vec_id, score)``, by inner product summed left to right."""
    rows = []
    for query_id, query in sorted(queries.items()):
        scored = []
        for vec_id, vector in candidates.items():
            score = 0
            for left, right in zip(query, vector):
                score += left * right
            scored += [(-score, vec_id)] * (vec_id != query_id)
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return rows


class ReferenceNgramModel:
    """Dictionary-based implementation of the smoothed n-gram model, without quantization."""

    END = b""

    def __init__(self, texts, order: int, discount: float, prior: float):
        self.order = order
        self.discount = discount
        self.prior = prior
        ngrams = (ngram for text in texts for ngram in self.ngrams(text))
        self.counts = Counter(
            ngram[start:] for ngram in ngrams for start in range(len(ngram))
        )
        self.totals = Counter()
        self.successors = Counter()
        for ngram, count in self.counts.items():
            self.totals[ngram[:-1]] += count
            self.successors[ngram[:-1]] += 1

    def ngrams(self, text) -> list[tuple]:
        tokens = (self.END, *split_words(text), self.END)
        return [
            tokens[max(0, end - self.order) : end] for end in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (self.successors[()] + 1)
        backoff_mass = (
            self.prior + self.discount * self.successors[ngram[:-1]]
        ) * self.probability(ngram[1:])
        return (max(self.counts[ngram] - self.discount, 0) + backoff_mass) / (
            self.totals[ngram[:-1]] + self.prior
        )

    def scores(self, text) -> tuple[int, int, float, float]:
        """Return the token count, the in-vocabulary token count, and the unigram and n-gram log10 probabilities."""
        ngrams = self.ngrams(text)
        counts = [self.counts[ngram[-1:]] for ngram in ngrams]
        denominator = self.totals[()] + 0.1 * (self.successors[()] + 1)
        unigram_score = sum(math.log10((count + 0.1) / denominator) for count in counts)
        return (
            len(ngrams),
            sum(map(bool, counts)),
            unigram_score,
            sum(math.log10(self.probability(ngram)) for ngram in ngrams),
        )


def find_repeated_runs(
    words: list, min_words: int = 24, min_repeats: int = 3
) -> list[tuple[int, int, int]]:
    """Return every run as ``(start, length, period)`` by comparing the sequence with itself shifted by each period."""
    vocab = {word: word_id for word_id, word in enumerate(words)}
    word_ids, min_periods = np.array([vocab[word] for word in words]), {}
    for period in range(len(words) // min_repeats, 0, -1):
        boundaries = np.flatnonzero(
            np.diff(
                word_ids[period:] == word_ids[:-period], prepend=False, append=False
            )
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        is_long_enough = lengths >= max(min_words, min_repeats * period)
        min_periods |= dict.fromkeys(
            zip(starts[is_long_enough].tolist(), lengths[is_long_enough].tolist()),
            period,
        )
    return sorted(
        ((start, length, period) for (start, length), period in min_periods.items()),
        key=lambda run: run[::2],
    )


def collapse_runs(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return b" ".join(
        word for i, word in enumerate(words) if i not in dropped_indices
    ).decode()


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*fields) -> str:
    return digest(
        *(
            "-" if field is None else f"{len(str(field).encode())}:{field}"
            for field in fields
        )
    )


def merkle_tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root and each leaf's inclusion proof, as one ``(left, right)`` sibling pair per level."""
    nodes, proofs, level = leaves, [[] for _ in leaves], 0
    while len(nodes) > 1:
        for leaf_index, proof in enumerate(proofs):
            node_index = leaf_index >> level
            proof.append(
                (nodes[node_index - 1], "")
                if node_index % 2
                else ("", "".join(nodes[node_index + 1 : node_index + 2]))
            )
        nodes, level = [
            digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)
        ], level + 1
    return nodes[0], proofs


def manifest(rows: list[tuple]) -> list[tuple]:
    """Return ``(row, leaf, subroot, root, proof)`` in rank order for rows of ``(doc_id, source, lang, n_chars, text)``."""
    sorted_rows = sorted(
        rows,
        key=lambda r: (
            r[2] is not None,
            (r[2] or "").encode(),
            r[0] is None,
            r[0],
            leaf(*r),
        ),
    )
    lang_groups = [
        list(members) for _, members in groupby(sorted_rows, lambda row: row[2])
    ]
    subtrees = [merkle_tree([leaf(*row) for row in members]) for members in lang_groups]
    root, subroot_proofs = merkle_tree([subroot for subroot, _ in subtrees])
    return [
        (row, leaf(*row), subroot, root, leaf_proof + subroot_proof)
        for members, (subroot, leaf_proofs), subroot_proof in zip(
            lang_groups, subtrees, subroot_proofs
        )
        for row, leaf_proof in zip(members, leaf_proofs)
    ]


class _ArticleParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks, self.is_inside = [""], False

    def handle_starttag(self, tag, attributes):
        self.is_inside |= tag == "article"
        self.blocks += [""] * (tag in ("h1", "p"))

    def handle_endtag(self, tag):
        self.is_inside &= tag != "article"
        self.blocks += [""] * (tag in ("h1", "p"))

    def handle_data(self, text):
        self.blocks[-1] += text * self.is_inside


def extract_article_text(html: str | None) -> str:
    """Extract the headline and paragraphs from a page's ``article`` element."""
    parser = _ArticleParser()
    parser.feed(html or "")
    parser.close()
    return "\n\n".join(
        " ".join(block.split()) for block in parser.blocks if block.strip()
    )
