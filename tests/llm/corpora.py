"""Synthetic test text and pure-Python reference implementations of the corpus operators."""

import re

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
VECTOR_SCHEMA = "vec_id long, embedding array<double>"

_SYLLABLES = ["ka", "lo", "mi", "Ne", "su", "ta", "rö", "vi", "chen", "ba", "do", "é"]


def generate_text(rng, num_words, syllables=_SYLLABLES):
    """Generate a text of `num_words` words built from random syllables."""
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_duplicate_positions(sequences, window_size):
    """For each (ID, sequence) pair, return the positions covered by a window that also occurs under a smaller ID."""
    ranked = [
        (float("inf") if doc_id is None else doc_id, tokens)
        for doc_id, tokens in sequences
    ]
    min_id_by_window = {}
    for doc_id, tokens in ranked:
        for start in range(len(tokens) - window_size + 1):
            window = tokens[start : start + window_size]
            min_id_by_window[window] = min(doc_id, min_id_by_window.get(window, doc_id))
    return [
        {
            pos
            for start in range(len(tokens) - window_size + 1)
            if min_id_by_window[tokens[start : start + window_size]] < doc_id
            for pos in range(start, start + window_size)
        }
        for doc_id, tokens in ranked
    ]
