"""Queries that discover themes, tag reviews with them and report on the result."""

from pyspark.sql import DataFrame, SparkSession

from starsift.operators import clusters, quality, tagging, themes
from starsift.plans import themes as jobs
from starsift.queries import keywords, sql
from starsift.queries.workspace import Workspace
from starsift.sources.review_files import LINEAGE_COLUMNS
from starsift.sources.snapshot import read_table

_TAGGED = sql.with_theme("scored_reviews", "ingest_seq", "review")


def keyword_char_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count character n-grams in each bank's keywords as features for theme clustering."""
    return themes.count_char_ngrams(keywords.bank_keywords(spark, data_dir), ["bank"])


KEYWORD_CHAR_NGRAMS_SQL = f"""
    SELECT bank, term, gram, count(*) AS n_occurrences
    FROM (SELECT bank, term, unnest(flatten(
              [[term[i:i + n - 1] FOR i IN range(1, length(term) - n + 2)] FOR n IN [2, 3, 4]]
          )) AS gram FROM ({keywords.BANK_KEYWORDS_SQL}))
    GROUP BY ALL"""


def fit_global_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the corpus-wide theme model, and return each keyword with its theme."""
    model_dir = Workspace(spark, data_dir).output("theme_model")
    return jobs.fit_theme_model(
        keywords.global_keywords(spark, data_dir), model_dir
    ).rows


def bank_specific_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-bank themes, one row per keyword, for banks with at least 20 reviews."""
    workspace = Workspace(spark, data_dir)
    keywords_df = keywords.top_keywords(spark, data_dir)
    return workspace.report(
        jobs.bank_themes(workspace.table("scored_reviews"), keywords_df)
    ).rows


def bank_exploratory_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each bank's top 30 keywords into named themes, with no minimum review count."""
    return themes.discover_exploratory_themes(
        keywords.bank_keywords(spark, data_dir), ["bank"]
    )


def choose_theme_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the global keywords into 2 to 10 themes and report each clustering's inertia."""
    return themes.compare_theme_counts(keywords.global_keywords(spark, data_dir))


def discover_and_assign_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the theme job and return the themed stage, flagging reviews that matched a keyword."""
    workspace = Workspace(spark, data_dir)
    scored_dir = workspace.table_path("scored_reviews")
    model_dir = workspace.output("theme_model")
    result = jobs.discover_and_assign_themes(
        spark,
        scored_dir,
        workspace.output("themed"),
        model_dir,
        workspace.table("lexicon"),
    )
    return workspace.report(result).rows.select(
        "ingest_seq", *tagging.RESULT_COLUMNS, "has_theme"
    )


def analyze_scored_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag records from externally scored input files with themes fitted on those records."""
    workspace = Workspace(spark, data_dir)
    lexicon_df = workspace.table("lexicon")
    result = jobs.analyze_scored_files(
        workspace.files(), workspace.output("analysis"), lexicon_df
    )
    return workspace.report(result).rows.select(
        *LINEAGE_COLUMNS, *tagging.RESULT_COLUMNS, "has_theme"
    )


def analyze_one_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all keywords, likes, complaints and themes for the bank with the most reviews."""
    workspace = Workspace(spark, data_dir)
    top_bank = quality.value_counts(workspace.table("scored_reviews"), "bank").first()
    job_args = (
        workspace.table_path("scored_reviews"),
        top_bank and top_bank.bank,
        workspace.output("analysis"),
    )
    return jobs.analyze_bank(spark, *job_args, workspace.table("lexicon")).rows


def bank_insight_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one insight record per bank with totals, keywords, likes, complaints and themes."""
    workspace = Workspace(spark, data_dir)
    scored_dir = workspace.table_path("scored_reviews")
    report_dir = workspace.output("insights")
    return jobs.bank_insight_report(
        spark, scored_dir, report_dir, workspace.table("lexicon")
    ).rows


def cluster_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all reviews into five named clusters by TF-IDF similarity."""
    workspace = Workspace(spark, data_dir)
    return clusters.review_clusters(workspace.corpus(), workspace.lexicon())


def cluster_full_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group terms that occur in at least five reviews into 20 clusters by spelling similarity."""
    workspace = Workspace(spark, data_dir)
    return clusters.cluster_term_variants(workspace.corpus(), workspace.lexicon())


def assign_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scored review's theme and matched keyword using the saved model."""
    workspace = Workspace(spark, data_dir)
    tagged_df = workspace.matcher().explain(workspace.table("scored_reviews"))
    return tagged_df.select(
        "ingest_seq",
        "review_id",
        "bank",
        "identified_theme",
        "theme_rank",
        "matched_keyword",
    )


ASSIGN_THEMES_SQL = f"""
    SELECT ingest_seq, review_id, bank,
           if(EXISTS (FROM saved_themes), theme, 'Not Fitted') AS identified_theme,
           theme_rank, keyword AS matched_keyword
    FROM {_TAGGED}"""


def bank_pain_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each bank's themes by negative review count using the saved model."""
    workspace = Workspace(spark, data_dir)
    return tagging.rank_pain_points(
        workspace.matcher().tag(workspace.table("scored_reviews"))
    )


BANK_PAIN_POINTS_SQL = f"""
    SELECT bank, theme, n_reviews, n_positive, n_negative,
           {sql.percent("n_negative", "n_reviews")} AS negative_pct,
           {sql.ratio("stars", "n_rated", 3, 2)} AS avg_rating,
           row_number() OVER (PARTITION BY bank ORDER BY n_negative DESC, theme)::INT AS pain_rank
    FROM (SELECT bank, theme, count(*) AS n_reviews, {sql.count_labels("POSITIVE", "NEGATIVE")},
                 sum({sql.VALID_STARS}) AS stars, count({sql.VALID_STARS}) AS n_rated
          FROM {_TAGGED} WHERE bank IS NOT NULL GROUP BY bank, theme)"""


def theme_keyword_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each saved model keyword matches, determines the theme or is shadowed."""
    workspace = Workspace(spark, data_dir)
    return tagging.audit_keyword_matches(workspace.corpus(), workspace.matcher())


THEME_KEYWORD_AUDIT_SQL = f"""
    WITH hits AS (
        SELECT theme_rank, keyword, true AS hit,
               regexp_matches(
                   body, '(^|[^a-z])' || regexp_escape(keyword) || '($|[^a-z])') AS whole,
               rank() OVER (PARTITION BY ingest_seq ORDER BY theme_rank) > 1 AS shadowed,
               rank() OVER (PARTITION BY ingest_seq ORDER BY theme_rank, place) = 1 AS decided
        FROM (SELECT ingest_seq, {sql.lowercase("review")} AS body FROM scored_reviews)
        JOIN {sql.SAVED_KEYWORDS} ON contains(body, keyword))
    SELECT theme_rank, keyword, theme, count(hit) AS n_hits,
           count(*) FILTER (whole) AS n_whole_word, count(*) FILTER (shadowed) AS n_shadowed,
           count(*) FILTER (decided) AS n_decided
    FROM {sql.SAVED_KEYWORDS} LEFT JOIN hits USING (theme_rank, keyword) GROUP BY ALL"""


def theme_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each assigned theme's count, percentage of all themed reviews and rank."""
    return tagging.theme_shares(read_table(spark, data_dir, "themed_reviews"))


THEME_SHARE_SQL = f"""
    SELECT identified_theme, count(*) AS n_reviews,
           {sql.percent("count(*)", "(SELECT count(*) FROM themed_reviews)")} AS pct,
           row_number() OVER (ORDER BY count(*) DESC, identified_theme)::INT AS share_rank
    FROM themed_reviews WHERE identified_theme IS NOT NULL GROUP BY identified_theme"""


def project_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the six themed review columns that downstream consumers need."""
    return read_table(spark, data_dir, "themed_reviews").select(*tagging.RESULT_COLUMNS)


PROJECT_RESULTS_SQL = """
    SELECT review_id, review, bank, sentiment_label, sentiment_score, identified_theme
    FROM themed_reviews"""


def sample_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten themed reviews, with long text truncated for display."""
    return tagging.preview(read_table(spark, data_dir, "themed_reviews"))


SAMPLE_PREVIEW_SQL = """
    SELECT ingest_seq, if(length(review) > 80, review[:80] || '...', review) AS preview,
           sentiment_label, identified_theme
    FROM themed_reviews ORDER BY ingest_seq LIMIT 10"""
