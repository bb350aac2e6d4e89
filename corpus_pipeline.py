"""Filter, deduplicate and pack raw documents into training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except
the last preserve their input columns, regardless of how any extra columns are named. Stages that modify the text
update ``n_chars`` and drop documents left with no words. The first stage drops null, empty and blank texts; if
passed directly to a later stage, they are left unchanged and packed as a single end token. Null ids sort last.
Exact duplicate rows get identical results until the near-duplicate stage keeps one. Empty input gives empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from maintlens.llm import lines, minhash, packing, quality, repeats
from maintlens.llm.queries import PACKING_TOKENIZER, read_corpus_table, tokenizer_path
from maintlens.llm.rows import has_words, unique_column_name
from maintlens.llm.scratch import Scratch
from maintlens.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents based on a weighted vote of the quality rules."""
    return quality.drop_low_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicate lines, keeping the first occurrence of each."""
    removed_col = unique_column_name(docs, "removed")
    return _apply_text_edit(
        lines.remove_duplicate_lines(docs, count=removed_col),
        F.col("text"),
        F.col(removed_col) > 0,
        removed_col,
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of near-duplicates, linked by a five-word shingle similarity of at least 0.8."""
    return minhash.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 200-byte passage that occurs more than once."""
    spans_col = unique_column_name(docs, "spans")
    cleaned_text = repeats.remove_spans_as_text(F.col("text"), F.col(spans_col))
    return _apply_text_edit(
        repeats.mark_duplicate_spans(docs, spans=spans_col),
        cleaned_text,
        F.size(spans_col) > 0,
        spans_col,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 2,048-token sequence."""
    chunks = packing.tokenize_and_chunk(docs, tokenizer_path(PACKING_TOKENIZER))
    return packing.pack_chunks(chunks).select(
        "doc_id",
        "piece",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, staging intermediate results as Parquet."""
    *filter_stages, (_, final_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir, "documents")
    # Packing materializes the chunks its result reads from, so the intermediate documents can be deleted afterwards.
    with Scratch(spark, "pipeline") as scratch:
        for _, stage in filter_stages:
            docs = scratch.stage(stage(spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)


def _apply_text_edit(
    docs: DataFrame, new_text: Column, is_edited: Column, temp_col: str
) -> DataFrame:
    edited_text_col = unique_column_name(docs, "edited_text")
    # Wrap the expression in a generator so Spark evaluates it once instead of recomputing it for the filter.
    docs = docs.withColumn(edited_text_col, F.explode(F.array(new_text))).filter(
        ~is_edited | has_words(edited_text_col)
    )
    column_updates = {"text": F.col(edited_text_col)}
    if "n_chars" in docs.columns:
        column_updates["n_chars"] = F.when(
            is_edited, F.length(edited_text_col)
        ).otherwise(F.col("n_chars"))
    return docs.withColumns(column_updates).drop(edited_text_col, temp_col)


def main() -> None:
    """Run the pipeline and write the assembled sequences."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus into training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="a new folder for the sequences, as Parquet")
    args = parser.parse_args()
    packing.assemble_sequences(run(build_session(), args.data_dir)).write.parquet(
        args.output_dir
    )


if __name__ == "__main__":
    main()
