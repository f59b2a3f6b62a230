"""Compare repeated substring removal to a brute-force sliding window reference."""

import random
import re
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql.functions import lit

from starsift.llm import queries, repeats
from tests.llm.samples import EDGE_CASE_TEXTS, documents, edited, random_text


def reference_repeated_spans(
    texts: list[str | None], window_size: int
) -> list[tuple[list, bytes]]:
    """Return the repeated spans and remaining bytes for each text."""
    contents = [(text or "").encode() for text in texts]
    windows = [
        [hash(c[i : i + window_size]) for i in range(len(c) - window_size + 1)]
        for c in contents
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    results = []
    for content, doc_windows in zip(contents, windows):
        mask = bytearray(len(content))
        for start, window in enumerate(doc_windows):
            if counts[window] > 1:
                mask[start : start + window_size] = b"x" * window_size
        remaining = bytes(
            byte for byte, is_repeated in zip(content, mask) if not is_repeated
        )
        results.append(
            ([match.span() for match in re.finditer(b"x+", mask)], remaining)
        )
    return results


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(0)
    passage = random_text(rng, 60)
    base = random_text(rng, 400)
    exact, short, split = (rng.randbytes(100).hex()[:size] for size in (200, 199, 200))
    return [
        *EDGE_CASE_TEXTS,
        *(
            f"{random_text(rng, rng.randrange(20))} {passage} {random_text(rng, 12)}"
            for _ in range(80)
        ),
        *(edited(rng, base, 8) for _ in range(6)),
        *(
            f"{delimiter}{fragment}{delimiter}"
            for fragment in (exact, short)
            for delimiter in "[]"
        ),
        *(
            split,
            split[:120],
            split[120:],
            "b" * 200,
            "c" * 201,
            f"è{passage}é",
            f"ĩ{passage}è",
        ),
        rng.randbytes(2**17 - 70).hex() + base[:300],
        "{0} in between {0}".format(random_text(rng, 50)),
    ]


@pytest.mark.parametrize(
    "options",
    [
        {"min_bytes": 200},
        {"min_bytes": 200, "crowd": 3},
        {"min_bytes": 14, "spread": 5},
    ],
)
def test_repeated_spans_match_reference(spark, texts, options):
    docs = documents(spark, enumerate(texts)).withColumns(
        {"row": lit(1), "repeats": lit(2)}
    )
    annotated = repeats.find_repeats(docs, **options)
    rows = sorted(
        annotated.select(
            "doc_id", "repeats", repeats.remaining_bytes(), "row"
        ).collect()
    )
    actual = [(spans, bytes(remaining or b"")) for _, spans, remaining, _ in rows]
    assert actual == reference_repeated_spans(texts, options["min_bytes"])


def test_handles_duplicate_rows_null_ids_and_split_multibyte_characters(spark):
    shared = "0123456789abcdef"
    duplicate = "the very same row"
    docs = documents(
        spark,
        [(None, f"<{shared}é"), (None, f">{shared}è!"), (1, duplicate), (1, duplicate)],
    )
    annotated = repeats.find_repeats(
        docs.union(documents(spark, [(2, None)])), min_bytes=16
    )
    remaining = Counter(
        text for (text,) in annotated.select(repeats.remaining_text()).collect()
    )
    assert remaining == {"<": 1, ">!": 1, "": 2, None: 1}


def test_sample_corpus_digests_match_reference(spark, snapshots):
    docs = sorted(queries.read_table(spark, snapshots["sample"], "documents").collect())
    expected = [
        (
            doc.doc_id,
            len(content),
            len(content) - len(remaining),
            len(spans),
            sha256(remaining).hexdigest(),
        )
        for doc, (spans, remaining) in zip(
            docs, reference_repeated_spans([doc.text for doc in docs], 200)
        )
        for content in [doc.text.encode()]
    ]
    assert (
        sorted(queries.repeated_passages(spark, snapshots["sample"]).collect())
        == expected
    )
