"""Corpus operators with their production settings, exposed as functions of `(spark, data_dir)`.

`data_dir` contains `documents`, `labels`, `embeddings` and `conversations` as `<name>.parquet`.
"""

import os
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    collect_list,
    concat_ws,
    flatten,
    isnull,
    length,
    lit,
    lower,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from starsift.functions.expressions import nested_literal
from starsift.llm import (
    bpe,
    centroids,
    chat,
    embedding_dedup,
    jaccard,
    language_id,
    language_model,
    mixing,
    pii,
    quality,
    repeats,
    search,
    vector_codes,
)
from starsift.llm.frames import WORD_PATTERN, assign_fold, word_count
from starsift.llm.integer_vectors import digest, long_sum
from starsift.llm.pii_rules import CERTAIN_KINDS
from starsift.operators.joins import lookup_join
from starsift.scratch import materialize, work_area
from starsift.sources.snapshot import table_path

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
EMBEDDING_DIMENSIONS = 64

_WORDS_SQL = f"""(
    SELECT doc_id, regexp_extract_all(lowered, '{WORD_PATTERN}') AS words
    FROM (SELECT doc_id, translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')
          FROM documents) AS texts(doc_id, lowered))"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def held_out(fold: int = 0) -> Column:
    """Flag documents in the holdout fold (one of five). Null ids are never held out."""
    return assign_fold().eqNullSafe(fold).alias("held_out")


def measure_quality(docs: DataFrame) -> DataFrame:
    """Return each `doc_id` with its `statistics`, materialized to avoid recomputation."""
    return materialize(
        docs.select("doc_id", quality.document_statistics().alias("statistics"))
    )


def train_quality_model(
    doc_stats: DataFrame, labels: DataFrame
) -> quality.QualityModel:
    """Fit the quality model on the `statistics` of labelled documents outside the holdout fold."""
    train_labels = labels.filter(~held_out()).select(
        "doc_id", col("quality").alias("label")
    )
    return quality.fit_quality_model(
        doc_stats.select("doc_id", "statistics").join(train_labels, "doc_id")
    )


def load_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> bpe.Tokenizer:
    """Load the multilingual tokenizer from a local directory, defaulting to `$TOKENIZER_DIR`."""
    path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return bpe.Tokenizer.load(spark, f"file://{path.resolve()}")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it meets the threshold."""
    doc_stats = measure_quality(read_table(spark, data_dir, "documents"))
    model = train_quality_model(doc_stats, read_table(spark, data_dir, "labels"))
    scores = doc_stats.select(
        "doc_id", held_out(), model.score("statistics").alias("score")
    )
    return scores.withColumn(
        "predicted", (col("score") >= quality.MIN_QUALITY_SCORE).cast("int")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate connected component and its number of direct matches."""
    components = jaccard.jaccard_join(read_table(spark, data_dir, "documents"))
    return components.select("doc_id", "n_shingles", "component_id", "n_links")


NEAR_DUPLICATE_DOCUMENTS_SQL = f"""
    WITH RECURSIVE shingles AS (
        SELECT DISTINCT doc_id, unnest(
            [words[i:i + 4] FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
        FROM {_WORDS_SQL} WHERE len(words) > 0),
    sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
    links AS (
        SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
        WHERE a.doc_id <> b.doc_id GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
    reach AS (
        SELECT doc_id, doc_id AS other FROM documents
        UNION SELECT r.doc_id, l.other FROM reach r JOIN links l ON r.other = l.doc_id)
    SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = r.doc_id) AS n_shingles,
           min(other) AS component_id,
           (SELECT count(*) FROM links l WHERE l.doc_id = r.doc_id) AS n_links
    FROM reach r GROUP BY doc_id"""


def chat_digests(messages: DataFrame) -> DataFrame:
    """Format text messages, parse them back, and hash each conversation's turns and loss text.

    Each digest covers a whole conversation, so the rows are shuffled once by `conv_id`.
    """
    partitioned_df = messages.select("conv_id", "turn", "role", "text").repartition(
        "conv_id"
    )
    segments = chat.format_chats(
        partitioned_df.withColumn("parts", chat.text_parts(col("text")))
    )
    lines = transform(
        chat.parse_turns(), lambda t: concat_ws("\n", t.role, t.text, lit(""))
    )
    sort_keys = isnull("segment"), "segment", "subsegment"
    parsed_segment = struct(
        *sort_keys, lines.alias("lines"), chat.masked_text().alias("loss")
    )
    conversations = segments.groupBy("conv_id").agg(
        sort_array(collect_list(parsed_segment)).alias("read"),
        F.sum(length("formatted")).alias("formatted_chars"),
    )
    turns = flatten("read.lines")
    loss_text = concat_ws("", "read.loss")
    return conversations.select(
        "conv_id",
        size(turns).cast("long").alias("n_turns"),
        sha2(concat_ws("", turns), 256).alias("turns_sha256"),
        length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fitted on the training folds."""
    scores = language_model.fit_and_score(
        read_table(spark, data_dir, "documents"), ~held_out(1)
    )
    count_cols = ["n_tokens", "n_known", "train_tokens"]
    return scores.select("doc_id", held_out(1), *count_cols, "base_score", "score")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 hits in the corpus, querying with the full text of every 100th id."""
    docs = read_table(spark, data_dir, "documents")
    queries = docs.filter(col("doc_id") % 100 == 0).withColumn(
        "query_id", col("doc_id")
    )
    with work_area(spark, "index") as area:
        return search.search(search.build_index(docs, area.path()), queries)


SIMILAR_DOCUMENTS_SQL = f"""
    WITH postings AS (
        SELECT doc_id, size, word, count(*) AS n, count(*) OVER (PARTITION BY word) AS holders
        FROM (SELECT doc_id, len(words) AS size, unnest(words) AS word FROM {_WORDS_SQL})
        GROUP BY doc_id, size, word),
    corpus AS (SELECT count(*) AS n_docs, avg(len(words)) AS mean_size FROM {_WORDS_SQL}),
    scores AS (
        SELECT q.doc_id AS query_id, d.doc_id, round(sum(
            ln(1 + ((SELECT n_docs FROM corpus) - d.holders + 0.5) / (d.holders + 0.5)) * d.n * 2.2
            / (d.n + 1.2 * (0.25 + 0.75 * d.size / (SELECT mean_size FROM corpus)))), 9) AS score
        FROM postings q JOIN postings d USING (word) WHERE q.doc_id % 100 = 0 GROUP BY 1, 2)
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id)::INT
               AS rank, doc_id, score
    FROM scores QUALIFY rank <= 10"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix sized at 150% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    weights = mixing.assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS)
    plan = mixing.plan_mix(doc_sizes, weights, MIX_BUDGET, size=col("size"))
    n_sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "copies", "source"
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate vectors within each label and flag the one to keep from each group."""
    return embedding_dedup.link_embeddings(read_table(spark, data_dir, "embeddings"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicated 200-byte substrings and hash the remaining bytes."""
    docs = (
        read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .fillna({"text": ""})
    )
    n_removed = aggregate(
        "repeats",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return repeats.find_repeats(docs).select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("repeats").cast("long").alias("n_spans"),
        sha2(repeats.remaining_bytes(), 256).alias("kept_sha256"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    docs = read_table(spark, data_dir, "documents")
    tokenized_df = docs.select(
        "doc_id", load_tokenizer(spark).round_trip("text").alias("coded")
    )
    return tokenized_df.select(
        "doc_id",
        (length("coded.ids") / 4).cast("long").alias("n_tokens"),
        sha2("coded.ids", 256).alias("ids_sha256"),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training folds."""
    docs = read_table(spark, data_dir, "documents")
    model = language_id.fit_language_id_model(docs.filter(~held_out()))
    predictions = language_id.identify_languages(docs.select("doc_id", "text"), model)
    return predictions.select("doc_id", held_out(), "lang_pred", "score", "ambiguous")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each vector to one of eight clusters and report squared distances and inertia."""
    embeddings = read_table(spark, data_dir, "embeddings")
    clustering = centroids.cluster_embeddings(embeddings, EMBEDDING_DIMENSIONS)
    inertia = dict(
        clustering.members.rollup("cluster").agg(long_sum("distance")).collect()
    )
    cluster_inertias = nested_literal(
        [inertia.get(i) for i in range(len(clustering.centroids))], "array<long>"
    )
    digests = nested_literal(list(map(digest, clustering.centroids)), "array<string>")
    return clustering.members.select(
        "*",
        cluster_inertias[col("cluster")].alias("cluster_inertia"),
        lit(inertia.get(None)).cast("long").alias("inertia"),
        digests[col("cluster")].alias("centroid_sha256"),
    )


def _quantized_sql(scale: int) -> str:
    return f"""(
        SELECT vec_id, label, [floor({scale} * x::DOUBLE)::BIGINT FOR x IN embedding] AS v
        FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding))"""


def _k_means_sql(n_iterations: int) -> str:
    """Build k-means CTEs from `points(vec_id, part, v)` and `means0(part, cell, mean)`.

    The last CTE, `assigned`, holds the final cluster assignments.
    """

    def build_assignment_sql(step: int) -> str:
        return f"""
            SELECT *, list_sum([(v[i] - mean[i]) * (v[i] - mean[i])
                                FOR i IN range(1, len(v) + 1)])::BIGINT AS distance
            FROM points JOIN means{step} USING (part)
            QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, cell) = 1"""

    update_ctes = (f"""means{step + 1} AS MATERIALIZED (
            SELECT part, cell, coalesce(moved, mean) AS mean FROM means{step} LEFT JOIN (
                SELECT part, cell, list(x ORDER BY place) AS moved FROM (
                    SELECT part, cell, place, floor(sum(x) / count(*))::BIGINT AS x
                    FROM (SELECT part, cell, unnest(v) AS x, generate_subscripts(v, 1) AS place
                          FROM ({build_assignment_sql(step)})) GROUP BY ALL)
                GROUP BY ALL) USING (part, cell))""" for step in range(n_iterations))
    return (
        f"{', '.join(update_ctes)}, assigned AS ({build_assignment_sql(n_iterations)})"
    )


EMBEDDING_CLUSTERS_SQL = f"""
    WITH points AS MATERIALIZED (
        SELECT vec_id, 0 AS part, v FROM {_quantized_sql(1024)} WHERE len(v) = 64),
    means0 AS (
        SELECT part, row_number() OVER (ORDER BY sha256('3:' || vec_id)) - 1 AS cell, v AS mean
        FROM points QUALIFY cell < 8),
    {_k_means_sql(10)}
    SELECT vec_id, cell::INT AS cluster, distance,
           (sum(distance) OVER (PARTITION BY cell))::BIGINT AS cluster_inertia,
           (sum(distance) OVER ())::BIGINT AS inertia,
           sha256(array_to_string(mean, ',')) AS centroid_sha256
    FROM assigned"""


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of the rule-based matches."""

    def serialize_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(span_strings, ",")

    def count_rule_spans(kind: str) -> Column:
        return size(F.filter(rule_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    rule_spans = F.filter("pii", lambda span: span["certain"])
    return pii.find_pii(docs, pii.fit_pii_model(docs)).select(
        "doc_id",
        *(count_rule_spans(kind).alias(f"n_{kind}") for kind in CERTAIN_KINDS),
        sha2(serialize_spans(rule_spans), 256).alias("base_sha256"),
        serialize_spans(col("pii")).alias("spans"),
    )


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 8-byte product quantization codes with per-vector and per-label reconstruction error."""
    embeddings = read_table(spark, data_dir, "embeddings")
    codebooks = vector_codes.fit_codebooks(embeddings)
    # Wrap the label in a struct to make the join key null-safe.
    columns = "vec_id", "code", "error", struct("label").alias("group")
    encoded_df = materialize(
        vector_codes.encode_vectors(embeddings, codebooks).select(*columns)
    )
    label_errors = materialize(
        encoded_df.groupBy("group").agg(long_sum("error").alias("label_error"))
    )
    return lookup_join(encoded_df, label_errors, ["group"]).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(codebooks.digest()).alias("codebooks_sha256"),
    )


COMPRESSED_EMBEDDINGS_SQL = f"""
    WITH points AS MATERIALIZED (
        SELECT vec_id, label, part, v[part * len(v) // 8 + 1:(part + 1) * len(v) // 8] AS v
        FROM (SELECT *, unnest(range(8)) AS part FROM {_quantized_sql(4096)})),
    means0 AS (
        SELECT part, row_number() OVER (PARTITION BY part ORDER BY vec_id) - 1 AS cell, v AS mean
        FROM points QUALIFY cell < 16),
    {_k_means_sql(6)}
    SELECT vec_id, string_agg(printf('%02x', cell), '' ORDER BY part) AS code,
           sum(distance)::BIGINT AS error,
           (sum(sum(distance)) OVER (PARTITION BY label))::BIGINT AS label_error,
           (SELECT sha256(string_agg(array_to_string(mean, ','), ',' ORDER BY part, cell))
            FROM means6) AS codebooks_sha256
    FROM assigned GROUP BY vec_id, label"""
