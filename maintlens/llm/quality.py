"""Document quality scoring with weak supervision, using only built-in DataFrame functions.

No single rule rejects a document. Each rule votes good or junk, or abstains. Rule accuracies are estimated without
labels, from agreement between rules across the corpus (Dawid and Skene 1979; Ratner et al. 2016), and documents are
filtered on their posterior probability of being good.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maintlens.llm.label_model import ABSTAIN, GOOD, JUNK, LabelModel
from maintlens.llm.rows import WORD_PATTERN, null_to_empty, unique_column_name
from maintlens.llm.scratch import keep

# The model is fitted on vote pattern counts. This limit caps the number of distinct patterns at 3 ** 12.
MAX_RULES = 12

# Matches non-letter characters within words (punctuation, digits and symbols), called "marks" in column names.
_NON_LETTER_PATTERN = r"[^\p{L}\s\p{M}]+"


@dataclass(frozen=True)
class Rule:
    """A labelling function with two SQL conditions on the metrics. Checks ``junk`` first; abstains if neither holds."""

    name: str
    junk: str
    good: str

    def vote(self) -> Column:
        """Return a column with the rule's vote for each row."""
        return (
            F.when(F.expr(self.junk), JUNK)
            .when(F.expr(self.good), GOOD)
            .otherwise(ABSTAIN)
        )


# No rule uses a language-specific vocabulary. Thresholds follow published web-corpus filters where available.
RULES = (
    Rule(
        "symbols", junk="n_symbols > 0.1 * n_words", good="n_symbols <= 0.03 * n_words"
    ),
    Rule(
        "letters",
        junk="n_marks > 0.25 * word_chars",
        good="n_marks <= 0.1 * word_chars",
    ),
    Rule(
        "plain_words",
        junk="n_mark_runs > 0.7 * n_words",
        good="n_mark_runs <= 0.4 * n_words",
    ),
    Rule(
        "function_words",
        junk="n_short_words < 0.06 * n_words",
        good="n_short_words >= 0.15 * n_words",
    ),
    Rule(
        "capitals",
        junk="n_capitals > 0.4 * word_chars",
        good="n_capitals < 0.15 * word_chars",
    ),
    Rule(
        "exclamations",
        junk="n_exclamations > 0.2 * n_words",
        good="n_exclamations <= 0.05 * n_words",
    ),
    Rule(
        "word_length",
        junk="word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
        good="word_chars BETWEEN 4 * n_words AND 8 * n_words",
    ),
    Rule(
        "repeated_lines",
        junk="n_dup_lines > 0.3 * n_lines",
        good="n_lines > 2 AND n_dup_lines <= 0.1 * n_lines",
    ),
    Rule(
        "repeated_phrases",
        junk="n_repeat_words > 0.3 * n_words",
        good="n_repeat_words <= 0.15 * n_words",
    ),
    # Vocabulary grows roughly as the square root of length, so a fixed ratio would penalize long texts.
    Rule(
        "vocabulary",
        junk="n_distinct_words < 3 * sqrt(n_words)",
        good="n_distinct_words >= 5 * sqrt(n_words)",
    ),
)

# Documents that are too short or too repetitive are rejected regardless of the votes.
BASE_FAILURE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"


def with_text_metrics(docs: DataFrame) -> DataFrame:
    """Add the metrics used by the rules, computed per row from the full ``text``.

    Words are split on ASCII whitespace and lines on line feeds. All metrics are 0 for a null, empty or blank text.
    """
    text = null_to_empty("text")
    temp_cols = [
        unique_column_name(docs, name)
        for name in ("words", "lines", "marks", "windows", "neighbours")
    ]
    words, lines, non_letter_runs, trigrams, trigram_pairs = map(F.col, temp_cols)
    temp_exprs = [
        _extract_matches(text, WORD_PATTERN),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        _extract_matches(text, _NON_LETTER_PATTERN),
        _sorted_trigrams(words),
        _adjacent_trigram_pairs(trigrams),
    ]
    # explode(array(...)) forces a single evaluation. Plain columns could be inlined into the lambdas that use them.
    for name, expr in zip(temp_cols, temp_exprs):
        docs = docs.withColumn(name, F.explode(F.array(expr)))

    non_letters = F.array_join(non_letter_runs, "")
    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.size(_extract_matches(non_letters, r"[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeated_trigrams(trigram_pairs),
        "n_lines": F.size(lines),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_short_words": F.size(_extract_matches(text, r" \p{L}{1,3}+(?= )")),
        "n_capitals": F.length(F.array_join(_extract_matches(text, r"\p{Lu}+"), "")),
        "n_marks": F.length(non_letters),
        "n_mark_runs": F.size(non_letter_runs),
        "n_exclamations": F.size(_extract_matches(non_letters, "!")),
    }
    return docs.withColumns(
        {name: metric.cast("bigint") for name, metric in metrics.items()}
    ).drop(*temp_cols)


def fit_label_model(metrics_df: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Estimate the rules' accuracies from their votes on all rows with at least one word."""
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"Give between 1 and {MAX_RULES} rules.")
    votes = F.array(*[rule.vote() for rule in rules]).alias("votes")
    pattern_counts = metrics_df.filter("n_words > 0").groupBy(votes).count().collect()
    return LabelModel.fit(
        {tuple(pattern): count for pattern, count in pattern_counts}, len(rules)
    )


def score_quality(
    metrics_df: DataFrame, rules: Sequence[Rule] = RULES, min_quality: float = 0.5
) -> DataFrame:
    """Add ``base_failed``, the posterior ``quality`` and ``kept`` to the output of ``with_text_metrics``.

    The input is materialized once for both fitting and scoring, so drop unneeded columns first.
    """
    metrics_df = keep(metrics_df, "text-measures")
    quality = fit_label_model(metrics_df, rules).posterior(
        [rule.vote() for rule in rules]
    )
    base_failed = F.expr(BASE_FAILURE_CONDITION)
    return metrics_df.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (quality >= min_quality),
            "quality": F.when(F.col("n_words") > 0, quality).otherwise(0.0),
        }
    )


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_quality: float = 0.5
) -> DataFrame:
    """Filter out low-quality documents, preserving all input columns regardless of their names.

    Only ``text`` is read, and it is never truncated. Null, empty and blank texts fail the base check. Duplicate rows
    all contribute votes and get the same result. ``min_quality`` is inclusive. Empty input returns an empty DataFrame.
    """
    positional_cols = [f"column_{i}" for i in range(len(docs.columns))]
    positional_cols[[name.lower() for name in docs.columns].index("text")] = "text"
    scored = score_quality(
        with_text_metrics(docs.toDF(*positional_cols)), rules, min_quality
    )
    return scored.filter("kept").select(*positional_cols).toDF(*docs.columns)


def _extract_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _sorted_trigrams(words: Column) -> Column:
    """Return all word trigrams with their positions, sorted so that equal trigrams are adjacent."""
    count = F.greatest(F.size(words) - 2, F.lit(0))
    slices = [
        F.slice(words, shift + 1, count).alias(name)
        for shift, name in enumerate(("first", "second", "third"))
    ]
    return F.sort_array(
        F.arrays_zip(
            *slices, F.slice(F.sequence(F.lit(0), count), 1, count).alias("place")
        )
    )


def _adjacent_trigram_pairs(trigrams: Column) -> Column:
    """Pair each trigram with the next. Lambdas are interpreted, so the words compared first are top-level fields."""
    next_trigrams = F.slice(trigrams, 2, F.size(trigrams))
    last_words = trigrams["third"].alias("end"), next_trigrams["third"].alias(
        "next_end"
    )
    return F.arrays_zip(*last_words, trigrams.alias("one"), next_trigrams.alias("next"))


def _count_words_in_repeated_trigrams(trigram_pairs: Column) -> Column:
    def is_duplicate(pair: Column) -> Column:
        first_matches, second_matches = (
            pair["one"][field] == pair["next"][field] for field in ("first", "second")
        )
        return (pair["end"] == pair["next_end"]) & second_matches & first_matches

    def get_word_positions(pair: Column) -> Column:
        return F.concat(
            *[
                F.sequence(pair[side]["place"], pair[side]["place"] + 2)
                for side in ("one", "next")
            ]
        )

    return F.size(
        F.array_distinct(
            F.flatten(
                F.transform(F.filter(trigram_pairs, is_duplicate), get_word_positions)
            )
        )
    )
