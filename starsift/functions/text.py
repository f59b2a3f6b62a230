"""Review text processing: trimming, tokenization, and word and character n-grams."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    concat,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    substring,
    transform,
    when,
)

from starsift.functions.expressions import let

# Unicode whitespace plus the separators U+001C to U+001F. The highest code point is U+3000.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# English contractions that are split into two tokens after the third letter.
CONTRACTIONS = ("cannot", "gimme", "gonna", "gotta", "lemme", "wanna")

NGRAM_SIZES = (2, 3, 4)

# Using the Unicode property is about 20x faster in the JVM than listing its characters.
_NOT_LETTER_OR_SPACE = r"[^a-z\x1c-\x20\p{IsWhite_Space}]"
_CONTRACTION_PREFIX_PATTERN = rf"(?=(?:{'|'.join(CONTRACTIONS)})\b)..."


def _extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _word(min_length: int) -> str:
    return "[a-z]" * min_length + "+"


def lower_or_empty(text: Column) -> Column:
    """Lowercase the text, treating null as an empty string."""
    return lower(coalesce(text, lit("")))


def strip_text(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def letters_only(text: Column) -> Column:
    """Lowercase the text and keep only a-z and whitespace, so 'Log-in' becomes 'login'."""
    return regexp_replace(lower_or_empty(text), _NOT_LETTER_OR_SPACE, "")


def words(text: Column, min_length: int = 1) -> Column:
    """Extract words of at least `min_length` letters after applying `letters_only`."""
    return _extract_matches(letters_only(text), _word(min_length))


def normalize_text(text: Column) -> Column:
    """Normalize text to lowercase a-z words separated by single spaces."""
    return array_join(words(text), " ")


def split_tokens(cleaned_text: Column, min_length: int = 1) -> Column:
    """Tokenize text already cleaned by `letters_only`, splitting contractions like 'cannot'."""
    return _extract_matches(
        cleaned_text, f"{_CONTRACTION_PREFIX_PATTERN}|{_word(min_length)}"
    )


def tokenize(text: Column, min_length: int = 1) -> Column:
    """Clean raw text and extract tokens of at least `min_length` letters. See `split_tokens`."""
    return split_tokens(letters_only(text), min_length)


def letter_runs(text: Column) -> Column:
    """Extract a-z runs from lowercased text. Punctuation splits tokens, so 'log-in' yields two."""
    return _extract_matches(lower_or_empty(text), "[a-z]+")


def word_ngrams(tokens: Column) -> Column:
    """Return all unigrams and bigrams, including duplicates."""

    def append_bigrams(unigrams: Column) -> Column:
        next_tokens = F.slice(unigrams, 2, F.size(unigrams))
        bigrams = transform(
            next_tokens, lambda token, i: concat(unigrams[i], lit(" "), token)
        )
        return concat(unigrams, bigrams)

    return let(tokens, append_bigrams)


def char_ngrams(text: Column, sizes: Sequence[int] = NGRAM_SIZES) -> Column:
    """Return all overlapping character n-grams of the given sizes, without padding."""
    patterns = (lit(rf"(?s)(?=(.{{{size}}})).") for size in sizes)
    return concat(*(regexp_extract_all(text, pattern, 1) for pattern in patterns))


def has_whole_word(text: Column, phrase: Column) -> Column:
    """Check whether the phrase occurs with no a-z letter directly before or after it."""
    escaped = regexp_replace(phrase, r"\p{Punct}", r"\\$0")
    return regexp_like(text, concat(lit("(?<![a-z])"), escaped, lit("(?![a-z])")))


def truncate_text(text: Column, width: int) -> Column:
    """Truncate text to `width` characters for display, appending '...' if it was longer."""
    truncated = concat(substring(text, 1, width), lit("..."))
    return when(length(text) > width, truncated).otherwise(text)
