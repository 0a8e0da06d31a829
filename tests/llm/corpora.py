"""Synthetic corpus generators and pure-Python reference implementations for the tests."""

import random
import re
import string
from itertools import combinations

DOCUMENTS_SCHEMA = "doc_id long, text string"

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_words(seed, length):
    """Generate random words, with almost no overlap between different seeds."""
    rng = random.Random(seed)
    letters = string.ascii_lowercase + "éñ"
    return ["".join(rng.choices(letters, k=rng.randint(3, 9))) for _ in range(length)]


def apply_random_edits(words, seed, num_edits):
    """Return a copy of the words with random substitutions, deletions and insertions."""
    rng, words = random.Random(seed), list(words)
    for new_word in random_words(f"edit {seed}", num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[new_word], [], [new_word, words[index]]]
        )
    return words


def numbered(texts, seed=0):
    """Return (id, text) rows with unique random IDs. Each text may be a string or a word list."""
    ids = random.Random(seed).sample(range(1, 3 * len(texts)), len(texts))
    return list(
        zip(ids, (" ".join(text) if isinstance(text, list) else text for text in texts))
    )


def tokenize(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def lower(text):
    return (text or "").translate(_LOWER)


def shingle_set(tokens, width):
    starts = range(max(len(tokens) - width, 0) + 1) if tokens else ()
    return {tuple(tokens[start : start + width]) for start in starts}


def similar_pairs(sets, threshold_pct):
    """Return the index pairs of sets with Jaccard similarity of at least ``threshold_pct``%."""
    return [
        (i, j)
        for i, j in combinations(range(len(sets)), 2)
        if (overlap := len(sets[i] & sets[j]))
        and 100 * overlap >= threshold_pct * (len(sets[i]) + len(sets[j]) - overlap)
    ]


def connected_components(num_nodes, edges):
    """Return each node's connected component as a set of node indices."""
    components = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for member in merged:
                components[member] = merged
    return components
