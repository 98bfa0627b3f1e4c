"""Quality filtering by weak supervision, using only built-in DataFrame functions.

Each rule is a labeling function that votes good or bad, or abstains. Expectation-maximisation
estimates each rule's accuracy from rule agreement across the corpus, without labels, and a document
is scored by its posterior probability of being good (Ratner et al., "Data Programming", 2016). A
single failed rule therefore does not reject a document that the other rules support.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    exp,
    expr,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    substring,
    transform,
    when,
    xxhash64,
)

from spendpanel.llm.corpus import with_row_key, let, filter_by_row_key, texts
from spendpanel.runtime import materialize_as_table

REPEAT_WINDOW = 8
# Fitting collects one count per vote pattern, so this caps its input at 3 ** 12 rows.
MAX_RULES = 12

# The most common function words in English, German, French and Spanish.
FUNCTION_WORDS = (
    "the of and to a in is that it was for on are as with be by at this from "
    "der die das und den von zu mit sich des auf für ist im dem nicht ein eine "
    "le la les de du et un une est que qui dans pour pas au sur "
    "el los las y en se del por con no una su para al lo"
).split()

# Prior for the fraction of good documents and for each rule's accuracy, and the prior's weight as
# a pseudo-count of documents.
_PRIOR, _PRIOR_WEIGHT = 0.7, 10
_MAX_STEPS, _TOLERANCE = 500, 1e-9


@dataclass(frozen=True)
class QualityRule:
    """A labeling function defined by SQL predicates on the ``compute_text_metrics`` columns."""

    name: str
    bad: str
    good: str = "false"

    def vote(self) -> Column:
        """Return -1 if ``bad`` matches, 1 if ``good`` matches, and 0 (abstain) otherwise."""
        return when(expr(self.bad), -1).when(expr(self.good), 1).otherwise(0)


_NOISY_WORD_COUNT = "n_sign_words + n_capital_words + n_stutters"
# Prose in any language repeats some words, so very low or very high lexical diversity is abnormal.
_ABNORMAL_DIVERSITY = """n_distinct_words < 0.5 * usual_distinct_words OR (
    n_words - usual_distinct_words >= 10
    AND n_words - n_distinct_words < 0.1 * (n_words - usual_distinct_words))"""
_UNPRONOUNCEABLE = "n_vowelless_words > 0.3 * n_words"
# Clean formatting earns a positive vote only if the text is plausibly natural language.
_IS_PROSE_LIKE = f"NOT ({_ABNORMAL_DIVERSITY} OR {_UNPRONOUNCEABLE})"
RULES = (
    QualityRule(
        "plain_words",
        bad=f"{_NOISY_WORD_COUNT} > 0.35 * n_words",
        good=f"{_NOISY_WORD_COUNT} < 0.2 * n_words AND {_IS_PROSE_LIKE}",
    ),
    QualityRule(
        "function_words",
        "n_function_words < 0.06 * n_words",
        "n_function_words > 0.2 * n_words",
    ),
    QualityRule(
        "finished_lines",
        bad="n_finished_lines < 0.3 * n_lines",
        good=f"n_finished_lines > 0.8 * n_lines AND {_IS_PROSE_LIKE}",
    ),
    QualityRule("variety", _ABNORMAL_DIVERSITY),
    QualityRule("vowels", _UNPRONOUNCEABLE),
    QualityRule("symbols", "n_symbols > 0.1 * n_words"),
    QualityRule("capitals", "n_capital_words > 0.25 * n_words"),
    QualityRule("punctuation_runs", "n_punctuation_runs > 0.2 * n_words"),
    QualityRule("word_length", "word_chars < 3 * n_words OR word_chars > 12 * n_words"),
    QualityRule("repeated_lines", "n_dup_lines > 0.3 * n_lines"),
    QualityRule("repeated_words", "n_repeat_words > 0.2 * n_words"),
    QualityRule("stutter", "n_stutters > 0.2 * n_words"),
)


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents, and each rule's accuracy when it does not abstain."""

    good_share: float
    accuracies: tuple[float, ...]

    def log_odds(self, votes: Sequence[int] | Column) -> float | Column:
        """Return the posterior log odds that a document with these votes is good."""
        weights = map(_logit, self.accuracies)
        return _logit(self.good_share) + sum(
            votes[k] * weight for k, weight in enumerate(weights)
        )


def score_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    min_probability: float = 0.5,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Return text metrics, ``base_failed``, ``kept``, ``votes`` and ``good_probability`` per row.

    A text with fewer than ``min_words`` words, or more than ``max_repeat_percent`` of its words in
    repeated n-grams, is flagged ``base_failed`` and never kept; this includes null and empty texts.
    Other texts are kept if their probability is at least ``min_probability``. Each row is scored on
    its own full text, even if its id is null or duplicated. Empty input gives an empty result.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(f"at most {MAX_RULES} rules can vote")
    metrics_df = _with_expected_distinct_words(
        materialize_as_table(compute_text_metrics(documents))
    )
    votes = array(*(rule.vote() for rule in rules))
    pattern_counts = metrics_df.groupBy(votes).count().collect()
    model = fit_label_model(
        sorted((tuple(pattern), count) for pattern, count in pattern_counts), len(rules)
    )
    probability = 1 / (1 + exp(-lit(model.log_odds(votes))))
    base_failed = expr(
        f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    )
    return metrics_df.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (probability >= min_probability),
            "votes": votes,
            "good_probability": probability,
        }
    )


def drop_low_quality(documents: DataFrame, **options) -> DataFrame:
    """Return the rows that pass ``score_quality`` with the given options, preserving all columns."""
    rejected_df = score_quality(with_row_key(documents), **options).filter("NOT kept")
    return filter_by_row_key(documents, rejected_df, keep=False)


def fit_label_model(
    pattern_counts: Sequence[tuple[Sequence[int], int]], n_rules: int
) -> LabelModel:
    """Estimate rule accuracies by expectation-maximisation from document counts per vote pattern.

    Accuracies are clamped to at least 0.5, which breaks the symmetry between the two classes.
    """

    def smoothed_rate(successes: float, trials: float) -> float:
        return (successes + _PRIOR * _PRIOR_WEIGHT) / (trials + _PRIOR_WEIGHT)

    n_documents = sum(count for _, count in pattern_counts)
    n_votes = [
        sum(count for votes, count in pattern_counts if votes[k])
        for k in range(n_rules)
    ]
    model = LabelModel(_PRIOR, (_PRIOR,) * n_rules)
    for _ in range(_MAX_STEPS):
        n_good, n_correct = 0.0, [0.0] * n_rules
        for votes, count in pattern_counts:
            expected_good = count / (1 + math.exp(-model.log_odds(votes)))
            n_good += expected_good
            for k, vote in enumerate(votes):
                if vote:
                    n_correct[k] += expected_good if vote > 0 else count - expected_good
        previous_params = (model.good_share, *model.accuracies)
        accuracies = tuple(
            max(smoothed_rate(*counts), 0.5)
            for counts in zip(n_correct, n_votes, strict=True)
        )
        model = LabelModel(smoothed_rate(n_good, n_documents), accuracies)
        if math.dist(previous_params, (model.good_share, *accuracies)) < _TOLERANCE:
            break
    return model


def compute_text_metrics(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the metrics used by the rules, computed in one pass over ``text``.

    Words are split on ASCII whitespace, and blank lines are ignored.

    - ``n_dup_lines``: lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by an 8-gram that occurs more than once in the text.
    - ``n_stutters``: words equal to the previous word.
    - ``n_sign_words``: words with a special character, such as a digit, symbol or bracket.
    - ``n_vowelless_words``: words of four or more lowercase ASCII consonants, preceded by a space.
    """
    text, words, special_spans, lines = map(col, ("text", "words", "signs", "lines"))
    tokenized_df = texts(documents).withColumns(
        {
            "words": regexp_extract_all(text, lit(r"\S+"), 0),
            "signs": regexp_extract_all(text, lit(r"[^a-z .,'’\s\p{L}\p{M}-]\S*"), 0),
            "lines": F.filter(split(text, "\n"), lambda line: line.rlike(r"\S")),
        }
    )

    def has_terminal_punctuation(line: Column) -> Column:
        return substring(rtrim(line), -4, 4).rlike(r"(?<![.!?])[.!?。][\"'”’»)]?\s*$")

    metrics = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(concat_ws("", special_spans), lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_stutters": size(F.filter(words, lambda word, k: word == get(words, k - 1))),
        "n_lines": size(lines),
        "n_finished_lines": size(F.filter(lines, has_terminal_punctuation)),
        "n_function_words": size(
            F.filter(words, lambda word: word.isin(FUNCTION_WORDS))
        ),
        "n_capital_words": regexp_count(text, lit(r"\p{Lu}\p{Lu}\S*")),
        "n_sign_words": size(special_spans),
        "n_distinct_words": size(array_distinct(words)),
        "n_vowelless_words": regexp_count(
            text, lit(r" [b-df-hj-np-tv-xz]{4,}+(?!\p{L})")
        ),
        "n_punctuation_runs": size(
            F.filter(special_spans, lambda span: span.rlike(r"\p{Punct}{2}"))
        ),
    }
    metric_cols = (value.cast("long").alias(name) for name, value in metrics.items())
    return tokenized_df.select("doc_id", *metric_cols)


def _with_expected_distinct_words(metrics_df: DataFrame) -> DataFrame:
    """Add ``usual_distinct_words``, based on the type-token ratio of texts of similar length.

    Texts with identical counts are deduplicated first, so that copies do not skew the baseline.
    """
    length_bucket = expr("int(2 * log2(n_words + 1))")
    distinct_df = metrics_df.select(
        "n_words", "n_distinct_words", "word_chars"
    ).distinct()
    type_token_ratio = expr("sum(n_distinct_words) / greatest(sum(n_words), 1)")
    ratios = dict(distinct_df.groupBy(length_bucket).agg(type_token_ratio).collect())
    ratio_lookup = lit(
        [ratios.get(bucket, 0.0) for bucket in range(max(ratios, default=0) + 1)]
    )
    return metrics_df.withColumn(
        "usual_distinct_words", ratio_lookup[length_bucket] * col("n_words")
    )


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram of ``REPEAT_WINDOW`` words.

    N-grams are prefiltered by a hash of every other word, so only candidates are built as strings.
    """

    def partial_hash(start: Column) -> Column:
        return xxhash64(
            *(words[start + offset] for offset in range(0, REPEAT_WINDOW, 2))
        )

    def ngram_at(start: Column) -> Column:
        return concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )

    def count_covered(starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return least(start - get(starts, index - 1), lit(REPEAT_WINDOW))

        return aggregate(
            transform(starts, count_new_words), lit(0), lambda acc, x: acc + x
        )

    last_start = size(words) - REPEAT_WINDOW
    candidates = _positions_with_duplicate_key(
        when(last_start > 0, sequence(lit(0), last_start)), partial_hash
    )
    return coalesce(
        let(
            sort_array(_positions_with_duplicate_key(candidates, ngram_at)),
            count_covered,
        ),
        lit(0),
    )


def _positions_with_duplicate_key(
    positions: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Return the positions whose key occurs more than once, or null if there are none."""

    def filter_duplicates(sorted_entries: Column) -> Column:
        def matches_neighbour(entry: Column, index: Column) -> Column:
            return entry["key"].isin(
                *(get(sorted_entries, index + offset)["key"] for offset in (-1, 1))
            )

        return F.filter(sorted_entries, matches_neighbour)["place"]

    def find_duplicates(candidates: Column, keys: Column) -> Column:
        entries = arrays_zip(keys.alias("key"), candidates.alias("place"))
        has_duplicates = size(array_distinct(keys)) < size(keys)
        return when(has_duplicates, let(sort_array(entries), filter_duplicates))

    return let(
        positions,
        lambda candidates: let(
            transform(candidates, key_fn), partial(find_duplicates, candidates)
        ),
    )
