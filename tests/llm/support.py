"""Test data builders and shared reference implementations for the corpus operators. All texts are synthetic."""

import random
import re
from collections import Counter

from pyspark.sql.functions import lit

from cardwatch.session import create_small_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "size",
    "count",
    "kept",
    "position",
    "node",
    "id",
    "words",
    "lines",
    "shard",
    "root",
)


def table(spark, rows, schema=DOCUMENT_SCHEMA):
    """Build a DataFrame from null-padded rows, adding columns that collide with the operators' internal names."""
    n_columns = schema.count(",") + 1
    padded_rows = [(*row, *[None] * (n_columns - len(row))) for row in rows]
    return create_small_df(spark, padded_rows, schema).withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS}
    )


def generate_text(seed, n_words=80) -> str:
    """Generate a text of random words, ten per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(3, 7)))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 10]) for start in range(0, n_words, 10)
    )


def split_words(text) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_connected_components(nodes, edges) -> dict:
    """Map each node to its degree and the smallest node ID in its connected component."""
    degrees = Counter(node for edge in edges for node in edge)
    roots = {node: node for node in nodes}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return {node: (degrees[node], roots[node]) for node in nodes}
