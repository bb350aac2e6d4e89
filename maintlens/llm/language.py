"""Word-based language identification with character n-gram backoff (Jauhiainen et al. 2016).

For a word in any language's vocabulary, the cost per language is its negative log frequency in that language.
An out-of-vocabulary word gets the mean cost of its longest n-grams found in the model. Each text is assigned the
language with the lowest total cost.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maintlens.llm.rows import unique_column_name, sanitize_utf8
from maintlens.llm.scratch import Scratch
from maintlens.llm.workers import apply_batch_udf, prepare_workers
from maintlens.operators import ordered

UNDETERMINED = "und"

_WHOLE_WORD_SIZE = 0
_COUNTS_PER_FLUSH = 1_000_000
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# A feature unseen in a language costs this much more than the rarest feature of that size in any language.
_PENALTY_MARGIN = 1.0


@dataclass(frozen=True)
class LanguageModel:
    """The supported ``languages`` and their feature costs.

    ``features`` has one row per ``size`` (0 for whole words, otherwise the n-gram length) and ``feature``.
    ``places`` holds the indices of the languages that have the feature, and ``costs`` its cost in each.
    """

    languages: tuple
    features: pa.Table

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's ``lang_pred`` and ``score``, the softmax probability from negative mean word costs."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten().dictionary_encode()
        words, word_to_token = _extract_words(tokens.dictionary)
        text_idx = token_lists.value_parent_indices().to_numpy()
        token_idx = tokens.indices.to_numpy()

        def sum_per_text(word_values: np.ndarray) -> np.ndarray:
            token_sums = np.bincount(word_to_token, word_values, len(tokens.dictionary))
            return np.bincount(text_idx, token_sums[token_idx], len(texts))

        best_idx = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            word_counts = sum_per_text(np.ones(len(words)))
            has_words = word_counts > 0
            means = (
                np.array(
                    [
                        sum_per_text(costs)[has_words]
                        for costs in self._word_costs(words)
                    ]
                )
                / word_counts[has_words]
            )
            best_idx[has_words], scores[has_words] = means.argmin(axis=0), 1 / np.exp(
                means.min(axis=0) - means
            ).sum(axis=0)
        predictions = pa.array([*self.languages, UNDETERMINED]).take(best_idx)
        return pa.StructArray.from_arrays(
            [predictions, pa.array(scores)], ["lang_pred", "score"]
        )

    def _word_costs(self, words: pa.Array) -> np.ndarray:
        """Return a language-by-word cost matrix. Words with no match at any backoff level cost 0 in all languages."""
        costs = np.zeros((len(self.languages), len(words)), np.float32)
        unscored = np.arange(len(words))
        for size, keys, level, penalty in self._levels:
            remaining = words.take(unscored)
            features, word_idx = (
                _hash_ngrams(remaining, size, size > 1)
                if size
                else (remaining, np.arange(len(remaining)))
            )
            entry_idx = pc.index_in(features, value_set=keys)
            word_idx = word_idx[entry_idx.is_valid().to_numpy(zero_copy_only=False)]
            match_counts = np.bincount(word_idx, minlength=len(remaining))
            entries = level.take(entry_idx.drop_null())

            word_idx = word_idx[entries["places"].value_parent_indices().to_numpy()]
            cost_reductions = (
                penalty - entries["costs"].flatten().to_numpy()
            ) / match_counts[word_idx]
            costs[:, unscored[match_counts > 0]] = penalty
            flat_idx = (
                entries["places"].flatten().to_numpy().astype(np.int64) * len(words)
                + unscored[word_idx]
            )
            np.subtract.at(
                costs.reshape(-1), flat_idx, cost_reductions.astype(np.float32)
            )
            unscored = unscored[match_counts == 0]
        return costs

    @cached_property
    def _levels(self) -> list[tuple[int, pa.Array, pa.RecordBatch, float]]:
        """The feature size, lookup keys, entries and unseen-feature penalty of each level, in backoff order."""
        levels = []
        for size in sorted(
            self.features["size"].unique().to_pylist(),
            key=lambda size: (size != _WHOLE_WORD_SIZE, -size),
        ):
            (level,) = (
                self.features.filter(pc.equal(self.features["size"], size))
                .combine_chunks()
                .to_batches()
            )
            keys = (
                _hash_ngrams(level["feature"], size, padded=False)[0]
                if size
                else level["feature"]
            )
            penalty = pc.max(level["costs"].flatten()).as_py() + _PENALTY_MARGIN
            levels.append((size, keys, level.select(["places", "costs"]), penalty))
        return levels


def train_language_model(
    labelled_df: DataFrame, max_ngram: int = 5, max_entries: int = 600_000
) -> LanguageModel:
    """Train on word and n-gram counts from the full ``text`` of rows with a non-null ``lang``, including duplicates.

    The model keeps at most ``max_entries`` (language, feature) pairs to bound its broadcast size. Each language
    gets an equal quota, half for its most frequent words and half for n-grams, with ties broken by code point.
    Words outside the quota are still scored through their n-grams.
    """
    spark = labelled_df.sparkSession
    prepare_workers(spark)
    texts = labelled_df.filter(F.isnotnull("lang")).select(
        F.col("lang").cast("string"), sanitize_utf8("text")
    )
    partial_counts = texts.toDF("lang", "text").mapInArrow(
        _count_words, "lang string, feature string, count bigint"
    )
    with Scratch(spark, "language") as scratch:
        word_counts = scratch.stage(
            partial_counts.groupBy("lang", "feature").agg(F.sum("count").alias("count"))
        )
        lang_rows = (
            word_counts.select("lang")
            .distinct()
            .limit(max_entries // (2 * max_ngram) + 1)
            .collect()
        )
        languages = sorted(row.lang for row in lang_rows)
        base_quota = max_entries // (2 * max(1, len(languages)))
        if base_quota < max_ngram:
            raise ValueError(
                f"There are too many languages for a model of {max_entries} entries."
            )

        word_features = word_counts.withColumn("size", F.lit(_WHOLE_WORD_SIZE))
        ranked_df = ordered.scan(
            word_features.unionByName(
                scratch.stage(_count_ngrams(word_counts, max_ngram))
            ),
            ["lang", "size"],
            [F.desc("count"), "feature"],
            rank=ordered.row_number(),
            total=ordered.group_sum("count"),
        )
        quota = F.when(F.col("size") == _WHOLE_WORD_SIZE, base_quota).otherwise(
            base_quota // max_ngram
        )
        lang_idx = (
            F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
        )
        entry = F.struct(
            lang_idx.cast("int").alias("place"),
            F.log(F.col("total") / F.col("count")).alias("cost"),
        )
        entries = (
            ranked_df.filter(F.col("rank") <= quota)
            .groupBy("size", "feature")
            .agg(F.collect_list(entry).alias("e"))
        )
        features = entries.selectExpr(
            "size", "feature", "e.place AS places", "e.cost AS costs"
        ).toArrow()
    return LanguageModel(tuple(languages), features.combine_chunks())


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1), based only on the full ``text``. Requires no shuffle.

    The result is ``und`` with score 0 if the text is null or has no letters, or if the model is empty. Ties, such
    as for an unseen script, go to the first language in code point order. Duplicate rows get identical results.
    Input columns are preserved unless they share a name with one of these two. Empty input produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        LanguageModel(model.languages, model.features)
    )

    def predict_batch(texts: pa.Array) -> pa.Array:
        return broadcast_model.value.identify(texts)

    temp_col = unique_column_name(docs, "verdict")
    prediction = apply_batch_udf(
        predict_batch, "struct<lang_pred: string, score: double>", sanitize_utf8("text")
    )
    scored_df = docs.withColumn(temp_col, F.explode(F.array(prediction)))
    return scored_df.withColumns(
        {field: F.col(temp_col)[field] for field in ("lang_pred", "score")}
    ).drop(temp_col)


def _extract_words(tokens: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the lowercased words (runs of letters and combining marks) and the source token index of each."""
    runs = pc.split_pattern_regex(pc.utf8_lower(tokens), r"[^\pL\pM]+")
    is_word = pc.match_substring_regex(runs.flatten(), r"\pL")
    return (
        runs.flatten().filter(is_word),
        runs.value_parent_indices().filter(is_word).to_numpy(),
    )


def _hash_ngrams(
    words: pa.Array, size: int, padded: bool
) -> tuple[pa.Array, np.ndarray]:
    """Return each n-gram's hash and source word index. If ``padded``, words are first surrounded with spaces."""
    words = pc.binary_join_element_wise(" ", words, " ", "") if padded else words
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), "")[
        0
    ].as_py()
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    word_idx = np.repeat(np.arange(len(words)), pc.utf8_length(words).to_numpy())
    hashes = np.zeros(max(0, len(code_points) - size + 1), np.uint64)
    for offset in range(size):
        hashes = (
            hashes + code_points[offset : offset + len(hashes)]
        ) * _HASH_MULTIPLIER
    within_word = np.flatnonzero(word_idx[: len(hashes)] == word_idx[size - 1 :])
    return pa.array(hashes[within_word]), word_idx[within_word]


def _count_ngrams(word_counts: DataFrame, max_ngram: int) -> DataFrame:
    """Count n-grams per language. Shorter n-grams are counted as prefixes of longer ones."""
    padded = F.concat(F.lit(" "), "feature", F.lit(" "))
    sliding_windows = F.regexp_extract_all(
        padded, F.lit(f"(?=(.{{1,{max_ngram}}}))."), 1
    )
    longest_ngrams = word_counts.select(
        "lang", "count", F.explode(sliding_windows).alias("stretch")
    )
    longest_ngrams = longest_ngrams.groupBy("lang", "stretch").agg(
        F.sum("count").alias("count")
    )
    exploded_df = longest_ngrams.withColumn(
        "size", F.explode(F.sequence(F.lit(1), F.length("stretch")))
    )
    ngrams = exploded_df.withColumn("feature", F.left("stretch", "size")).filter(
        "feature <> ' '"
    )
    return ngrams.groupBy("lang", "size", "feature").agg(F.sum("count").alias("count"))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate word counts within a partition, flushing when the buffer is full to limit memory use."""
    buffer = []
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            tokens, counts = (
                pc.ascii_split_whitespace(texts).flatten().value_counts().flatten()
            )
            words, word_to_token = _extract_words(tokens)
            languages = pa.repeat(language, len(words))
            buffer.append(
                pa.table(
                    {
                        "lang": languages,
                        "feature": words,
                        "count": counts.take(word_to_token),
                    }
                )
            )
        if sum(map(len, buffer)) > _COUNTS_PER_FLUSH:
            yield from _merge_counts(buffer)
            buffer = []
    if buffer:
        yield from _merge_counts(buffer)


def _merge_counts(counts: list[pa.Table]) -> list[pa.RecordBatch]:
    totals = (
        pa.concat_tables(counts)
        .group_by(["lang", "feature"], use_threads=False)
        .aggregate([("count", "sum")])
    )
    return (
        totals.select(["lang", "feature", "count_sum"])
        .rename_columns({"count_sum": "count"})
        .to_batches()
    )
