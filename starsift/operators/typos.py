"""Dictionary-free typo detection: find rare words at edit distance 1 from a common word.

An edit is an insertion, deletion, substitution or adjacent transposition. Two words are one edit
apart only if deleting at most one letter from each makes them equal, so the vocabulary is
self-joined on these deletion variants. At most 26 words per position share a variant, regardless
of corpus size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count,
    explode,
    least,
    left,
    length,
    lit,
    min_by,
    sequence,
    struct,
    substr,
)

from starsift.functions import text

# A correction candidate must be at least this many times as frequent as the suspected typo.
TYPO_RATIO = 25

# Longer tokens are not real words, and the total size of their deletion variants is quadratic.
MAX_WORD_LENGTH = 64


def word_counts(reviews: DataFrame, min_length: int) -> DataFrame:
    """Count the reviews that contain each `word`."""
    words = explode(array_distinct(text.words(col("review"), min_length))).alias("word")
    return reviews.select(words).groupBy("word").agg(count("*").alias("n_reviews"))


def _generate_deletion_variants(counts: DataFrame, struct_name: str) -> DataFrame:
    """Generate each word's single-letter deletions. `place` is 1-based; 0 means no deletion."""
    word, position = col("word"), col("place")
    positions = explode(sequence(lit(0), length(word))).alias("place")
    variant = concat(left(word, position - 1), substr(word, position + 1))
    deletion = struct(
        word, "n_reviews", position, substr(word, position, lit(1)).alias("letter")
    )
    words = counts.filter(length(word) <= MAX_WORD_LENGTH).select("*", positions)
    return words.select(variant.alias("remainder"), deletion.alias(struct_name))


def find_correction_candidates(
    counts: DataFrame, ratio: float = TYPO_RATIO
) -> DataFrame:
    """Pair each `word` in `word_counts` with every much more frequent `neighbour` one edit away."""
    rare, common = col("rare"), col("common")
    common_variants = _generate_deletion_variants(
        counts.filter(col("n_reviews") >= ratio), "common"
    )
    position_diff = F.abs(rare.place - common.place)
    is_single_edit = (
        (least(rare.place, common.place) == 0)
        | (position_diff == 0)
        | ((position_diff == 1) & (rare.letter == common.letter))
    )
    return (
        _generate_deletion_variants(counts, "rare")
        .join(common_variants, "remainder")
        .filter(is_single_edit & (rare.word != common.word))
        .filter(common.n_reviews >= ratio * rare.n_reviews)
        .select(rare.word, rare.n_reviews, common.word, common.n_reviews)
        .toDF("word", "n_reviews", "neighbour", "n_neighbour")
        .distinct()
    )


def suggest_corrections(counts: DataFrame, ratio: float = TYPO_RATIO) -> DataFrame:
    """Select the most frequent `correction` for each likely typo, breaking ties alphabetically."""
    correction = min_by("neighbour", struct(-col("n_neighbour"), "neighbour")).alias(
        "correction"
    )
    typos = find_correction_candidates(counts, ratio).groupBy("word", "n_reviews")
    return typos.agg(correction, F.max("n_neighbour").alias("n_correct"))
