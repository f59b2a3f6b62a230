"""Turn raw documents into training tokens: filter, deduplicate documents and passages, mix, encode.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory. All but the
last preserve their input columns, regardless of name. Empty input produces empty output.
Texts of any length are processed whole, but a task may need 30 times a text's size in memory.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT [--run-dir DIR]
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, isnull, length, octet_length, struct, when

from starsift.llm import bpe, jaccard, mixing, quality, queries, repeats
from starsift.llm.frames import attach, row_key, word_count
from starsift.operators.joins import prefilter
from starsift.scratch import materialize, new_scratch_path, work_area, write_table
from starsift.session import session_builder
from starsift.sources import files


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop the documents it rejects.

    Null text is scored as empty and duplicates independently. Without labels, all rows are kept.
    """
    labels = queries.read_table(spark, sf_dir, "labels")
    doc_id = col("doc_id").cast("long").alias("doc_id")
    labelled_df = prefilter(
        docs.select(doc_id, "text"), labels.select(doc_id), "doc_id"
    )
    return quality.filter_by_quality(
        docs, queries.train_quality_model(queries.measure_quality(labelled_df), labels)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates.

    Duplicate rows are kept once, null IDs sort last, and all rows without words are kept.
    """
    return jaccard.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every repeated passage of 200 bytes or more, dropping documents that become empty.

    Null and already empty texts are kept. Duplicate rows count as repeated passages if long enough.
    """
    annotated_df = repeats.find_repeats(_pack_other_columns(docs, "doc_id"))
    first_span = get("repeats", 0)
    filtered_df = annotated_df.filter(
        isnull(first_span)
        | (first_span["end"] - first_span["start"] < octet_length("text"))
    )
    deduplicated_df = filtered_df.withColumn("text", repeats.remaining_text())
    n_chars = when(isnull(first_span), col("others.n_chars")).otherwise(length("text"))
    return _unpack_other_columns(deduplicated_df, docs, n_chars=n_chars)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share. Upsampled rows keep their `doc_id`.

    Null is a source of its own, null text has zero words, and duplicate rows are sampled alike.
    """
    join_keys = {"row": row_key(), "source": col("source")}
    size = word_count("text").alias("size")
    sizes_df = materialize(
        docs.select("doc_id", "source", row_key().alias("row"), size)
    )
    weights = mixing.assign_cyclic_weights(sizes_df, queries.SOURCE_WEIGHTS)
    plan_df = mixing.plan_mix(sizes_df, weights, queries.MIX_BUDGET, size=col("size"))
    copy_counts_df = plan_df.groupBy(*join_keys).agg(F.max("copies").alias("copies"))
    joined_df = attach(
        _pack_other_columns(docs, "doc_id", "source"), copy_counts_df, join_keys
    )
    return _unpack_other_columns(mixing.repeat_rows(joined_df), docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids` and `n_tokens`. Nulls have no tokens; duplicates are kept."""
    return bpe.tokenize(docs, queries.load_tokenizer(spark)).drop("text")


STAGES = [
    ("quality_filter", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    run_dir: str | None = None,
) -> DataFrame:
    """Run the stages on `documents`, writing each result as Parquet to shared storage.

    By default only the final table is kept, in the new directory `output` if given. With `run_dir`,
    intermediate tables are persisted there, and rerunning with the same paths resumes from the
    first incomplete stage. Use new directories when the input tables change.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    if run_dir:
        return _run_resumable(spark, docs, sf_dir, run_dir, output)
    *intermediate_stages, (final_name, final_stage) = STAGES
    with work_area(spark, "corpus") as scratch:
        for _, stage in intermediate_stages:
            docs = scratch.table(stage(spark, docs, sf_dir))
        return write_table(
            final_stage(spark, docs, sf_dir),
            output or new_scratch_path(spark, final_name),
        )


def _run_resumable(
    spark: SparkSession, docs: DataFrame, sf_dir: str, run_dir: str, output: str | None
) -> DataFrame:
    stage_dirs = [f"{run_dir}/{name}" for name, _ in STAGES]
    skip_stage = True
    for stage_dir, (_, stage) in zip(
        [*stage_dirs[:-1], output or stage_dirs[-1]], STAGES
    ):
        skip_stage = skip_stage and files.is_finished(spark, stage_dir)
        if not skip_stage:
            with files.replacing(spark, stage_dir) as temp_dir:
                write_table(stage(spark, docs, sf_dir), temp_dir)
        docs = spark.read.parquet(stage_dir)
    return docs


def _pack_other_columns(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select `text` and `required_cols`, nesting non-text columns in `others` to avoid clashes."""
    return docs.select(
        "text", *required_cols, struct("*").dropFields("text").alias("others")
    )


def _unpack_other_columns(
    packed_df: DataFrame, docs: DataFrame, **overrides: Column
) -> DataFrame:
    overrides["text"] = col("text")
    return packed_df.select(
        [overrides.get(c, col("others")[c]).alias(c) for c in docs.columns]
    )


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the tokens")
    parser.add_argument(
        "--run-dir", help="folder that keeps finished stages, to resume from"
    )
    args = parser.parse_args()
    run(session_builder("corpus").getOrCreate(), args.tables, args.output, args.run_dir)


if __name__ == "__main__":
    main()
