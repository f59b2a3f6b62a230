"""Synthetic test corpora and reference implementations shared by the tests."""

import math
import random
import re
import string
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "Ünï ÜNÏ ünï",
    "no\xa0break here\x1c\x00 at all",
    "😀" * 90,
    "a" * 1000,
    "la " * 400,
]


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def random_text(
    rng: random.Random, n_words: int, syllables="ka to mi ré su lon ba ß fe ny"
) -> str:
    parts = syllables.split()
    words = (
        "".join(rng.choices(parts, k=rng.choice([1, 1, 2, 3, 4])))
        for _ in range(n_words)
    )
    return " ".join(words)


def edited(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text after `n_edits` random word substitutions."""
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = random_text(rng, 1)
    return " ".join(words)


def documents(spark: SparkSession, rows, partitions: int = 3) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows."""
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(
        partitions
    )


def groups_of(n_rows: int, edges: list[tuple[int, int]]) -> list[set[int]]:
    """Return the connected component of each row index."""
    components = [{row} for row in range(n_rows)]
    for left, right in edges:
        if components[left] is not components[right]:
            components[left].update(components[right])
            for row in components[right]:
                components[row] = components[left]
    return components


def embeddings(spark: SparkSession, rows, partitions: int = 3) -> DataFrame:
    """Create a DataFrame from (vec_id, embedding, label) rows."""
    schema = "vec_id long, embedding array<double>, label int"
    return spark.createDataFrame(list(rows), schema).coalesce(partitions)


def quantise_vector(vector: list | None, scale: int) -> list[int] | None:
    """Return the quantised vector, or None if it is null or has a null or non-finite element."""
    if vector is None or not all(x is not None and math.isfinite(x) for x in vector):
        return None
    return [math.floor(scale * x) for x in vector]


def reference_k_means(
    points: list[list[int]], centroids: list[list[int]], n_iterations: int
) -> tuple:
    """Run brute-force k-means; return each point's (squared distance, cluster) and the final centroids."""

    def find_nearest_centroid(point: list[int]) -> tuple[int, int]:
        distances = (
            sum((a - b) ** 2 for a, b in zip(point, centroid)) for centroid in centroids
        )
        return min(
            (distance, cluster_id) for cluster_id, distance in enumerate(distances)
        )

    for _ in range(n_iterations):
        clusters = [[] for _ in centroids]
        for point in points:
            clusters[find_nearest_centroid(point)[1]].append(point)
        updated = (
            [sum(column) // len(members) for column in zip(*members)]
            for members in clusters
        )
        centroids = [new or old for new, old in zip(updated, centroids)]
    return list(map(find_nearest_centroid, points)), centroids


def joined_digest(values) -> str:
    return sha256(",".join(map(str, values)).encode()).hexdigest()
