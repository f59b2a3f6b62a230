"""DuckDB SQL fragments shared across queries."""

WHITE_SPACE = r"\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
MISSING_MARKERS = "('', 'N/A', 'n/a', 'NA', 'NaN', 'nan', 'None', 'NULL', 'null')"


def null_if_missing(expr: str) -> str:
    return f"if({expr} IN {MISSING_MARKERS}, NULL, {expr})"


def day(expr: str) -> str:
    is_iso_date = rf"regexp_full_match({expr}, '(?s)\d{{4}}-\d\d-\d\d([ T].*)?') AND {expr} >= '0001'"
    return f"if({is_iso_date}, try_cast({expr}[:10] AS DATE), NULL)"


def strip_whitespace(expr: str) -> str:
    return f"regexp_replace({expr}, '^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$', '', 'g')"


def lowercase(expr: str) -> str:
    """Build SQL that lowercases `expr`, treating null as an empty string.

    Dotted capital I (U+0130) is special-cased because it lowercases to two characters,
    whereas DuckDB's case mapping is one-to-one.
    """
    return f"lower(replace(coalesce({expr}, ''), chr(304), 'i' || chr(775)))"


def letters_only(expr: str) -> str:
    return f"regexp_replace({lowercase(expr)}, '[^a-z{WHITE_SPACE}]', '', 'g')"


def ratio(numerator: str, denominator: str, precision: int, scale: int) -> str:
    """Build SQL for a decimal quotient, rounded half up using integer arithmetic."""
    dividend = f"({numerator})::HUGEINT"
    divisor = f"nullif({denominator}, 0)::HUGEINT"
    unscaled = f"sign({dividend}) * ((2 * abs({dividend}) * {10**scale} + {divisor}) // (2 * {divisor}))"
    return f"(({unscaled})::DECIMAL(30, 0) * {10**-scale:.{scale}f})::DECIMAL({precision}, {scale})"


def percent(numerator: str, denominator: str) -> str:
    return ratio(f"100 * {numerator}", denominator, 4, 1)


def count_where(condition: str) -> str:
    return f"count(*) FILTER ({condition})"


def count_labels(*labels: str) -> str:
    counts = (
        f"""{count_where(f"sentiment_label = '{name}'")} AS n_{name.lower()}"""
        for name in labels
    )
    return ", ".join(counts)


def confidence(margin: str) -> str:
    return f"1 / (1 + exp(-abs({margin})))"


def label(margin: str, threshold: str = "0.6") -> str:
    return f"""CASE WHEN {confidence(margin)} < {threshold} THEN 'NEUTRAL'
                    WHEN {margin} > 0 THEN 'POSITIVE' WHEN {margin} <= 0 THEN 'NEGATIVE' END"""


LOGIT_MARGIN = """if(len(logits) = 2 AND isfinite(logits[1]) AND isfinite(logits[2]),
                     logits[2] - logits[1], NULL)"""
STAR_LABEL = "if(rating <= 2, 'NEGATIVE', if(rating = 3, 'NEUTRAL', 'POSITIVE'))"
VALID_STARS = "if(rating BETWEEN 1 AND 5, rating, NULL)"


def with_margin(relation: str, key_col: str, text_col: str) -> str:
    """Build a subquery adding `margin`, the token weight model's positive minus negative logit."""
    return f"""(
        SELECT r.*, coalesce(m.margin, 0) AS margin FROM {relation} r LEFT JOIN (
            SELECT {key_col}, sum(positive_weight - negative_weight) AS margin
            FROM (SELECT {key_col}, unnest(regexp_extract_all({lowercase(text_col)}, '[a-z]+')[:126]) AS token
                  FROM {relation})
            JOIN sentiment_weights USING (token) GROUP BY ALL) m USING ({key_col}))"""


SAVED_KEYWORDS = """(
    SELECT theme_rank, theme, keyword, min(place) AS place
    FROM (SELECT *, unnest(keywords) AS keyword, generate_subscripts(keywords, 1) AS place
          FROM saved_themes)
    WHERE keyword <> '' GROUP BY ALL)"""


def with_theme(relation: str, key_col: str, text_col: str) -> str:
    """Build a subquery adding the saved model's `theme`, `theme_rank` and matched `keyword`."""
    return f"""(
        SELECT r.*, coalesce(k.theme, 'Other') AS theme, k.theme_rank, k.keyword
        FROM {relation} r LEFT JOIN {SAVED_KEYWORDS} k ON contains({lowercase(text_col)}, k.keyword)
        QUALIFY row_number() OVER (PARTITION BY {key_col} ORDER BY k.theme_rank, k.place) = 1)"""
