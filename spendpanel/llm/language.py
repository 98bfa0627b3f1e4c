"""Two-stage language identification: predict the family, then the language within it.

Both stages use one-vs-one voting among linear support vector machines (SVMs) on hashed character
n-grams. A classifier trained on just two similar languages can focus on the features that separate
them (Goutte et al., "The NRC System for Discriminating Similar Languages", 2014).

Voting always yields a prediction, even for a language the model was not trained on. Filtering
therefore also checks that the text's n-gram likelihood under the predicted language is comparable
to that of the training examples.
"""

import math
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    floor,
    lit,
    log2,
    map_from_arrays,
    shiftrightunsigned,
    xxhash64,
)

from spendpanel.llm.blocks import (
    to_lowercase_code_points,
    map_text_blocks,
    share,
    sizes_to_offsets,
)
from spendpanel.llm.corpus import texts
from spendpanel.runtime import materialize_as_table, create_report_df

UNDETERMINED = "und"
FEATURE_BITS = 13

# ISO 639-1 codes of easily confused languages. All other languages are clustered into families.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "finnic": ("et", "fi"),
    "malayic": ("id", "ms"),
}

_STEPS_PER_DOUBLING = 16
_MAX_NGRAM_LENGTH = 3
_HASH_MULTIPLIER = 0x9E3779B1
_MAX_EPOCHS, _TOLERANCE = 50, 0.01
# Sigmoid slope from margin to confidence: 0 maps to 0.5, and the target margin of 1 maps to 0.98.
_MARGIN_SLOPE = 4.0
# A language's log-likelihood threshold is this quantile of its training examples, lowered by this
# fraction of the distance to the uniform baseline.
_LOW_QUANTILE, _SLACK = 0.1, 0.4
# Unseen n-grams allowed per text, so that a few unusual words, such as names, do not reject it.
_TOLERANCE_NGRAMS = 100
_UNIFORM_PROBABILITY = 2.0**-FEATURE_BITS

_LanguageGroup = tuple[str, ...]


@dataclass(frozen=True)
class _Profile:
    """A language's n-gram probabilities and the mean log-likelihood that most examples reach."""

    probabilities: np.ndarray
    usual: float

    def margins(self, other: "_Profile") -> np.ndarray:
        """Return each n-gram's log probability minus the threshold, in a mixture with ``other``.

        Pass this profile itself to score the language alone.
        """
        if other is self:
            threshold = self.usual - _SLACK * abs(
                self.usual - np.log(_UNIFORM_PROBABILITY)
            )
        else:
            # Mixing at most halves a probability. A lower threshold would accept other languages.
            threshold = (self.usual + other.usual) / 2 - np.log(2)
        return np.log((self.probabilities + other.probabilities) / 2) - float(threshold)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: languages by family, pairwise SVM weights and per-language profiles."""

    families: dict[str, _LanguageGroup]
    machines: dict[tuple[_LanguageGroup, _LanguageGroup], np.ndarray]
    profiles: dict[str, _Profile]

    def predict(self, text: Column) -> Column:
        """Return a struct of ``lang_pred``, ``score`` (0 to 1) and ``family`` for each full text.

        The ``familiar`` field indicates whether the text fits the predicted language's profile.
        """
        broadcast_model = share(self)
        result_type = "struct<lang_pred: string, score: double, family: string, familiar: boolean>"
        return map_text_blocks(
            lambda block: broadcast_model.value._predict_block(block), text, result_type
        )

    def _predict_block(self, block: pa.Array) -> pa.Array:
        features, ngram_counts = _extract_features(block)
        language = np.full(len(block), UNDETERMINED, object)
        family = np.full(len(block), None, object)
        score = np.zeros(len(block))
        if self.families:
            family_pred, family_score = self._vote(
                features, list(self.families.values())
            )
            family_pred[~features.any(axis=1)] = -1
            for family_idx, (name, members) in enumerate(self.families.items()):
                rows = np.flatnonzero(family_pred == family_idx)
                lang_idx, lang_score = self._vote(
                    features[rows], [(member,) for member in members]
                )
                language[rows], family[rows] = np.array(members, object)[lang_idx], name
                score[rows] = family_score[rows] * lang_score
        columns = [
            pa.array(language, pa.string()),
            pa.array(score),
            pa.array(family, pa.string()),
        ]
        columns.append(pa.array(self._familiar(features, ngram_counts, language)))
        return pa.StructArray.from_arrays(
            columns, ["lang_pred", "score", "family", "familiar"]
        )

    def _familiar(
        self, features: np.ndarray, ngram_counts: np.ndarray, predictions: np.ndarray
    ) -> np.ndarray:
        """Check whether each text fits its predicted language, alone or mixed with a known one."""
        is_familiar = np.zeros(len(features), bool)
        for language, profile in self.profiles.items():
            rows = np.flatnonzero(predictions == language)
            for other in (profile, *self.profiles.values()):
                if not len(rows):
                    break
                margins = profile.margins(other)
                total_margin = ngram_counts[rows] * (features[rows] ** 2 @ margins)
                is_familiar[rows] = total_margin >= _TOLERANCE_NGRAMS * min(
                    margins.min(), 0
                )
                rows = rows[~is_familiar[rows]]
        return is_familiar

    def _vote(
        self, features: np.ndarray, classes: Sequence[_LanguageGroup]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the class with the most votes and its lowest pairwise confidence.

        That confidence also breaks ties.
        """
        votes = np.zeros((len(classes), len(features)))
        min_confidence = np.ones_like(votes)
        for i, j in combinations(range(len(classes)), 2):
            margin = features @ self.machines[classes[i], classes[j]]
            delta = np.tanh(_MARGIN_SLOPE / 2 * margin.astype(float)) / 2
            for class_idx, confidence in ((i, 0.5 + delta), (j, 0.5 - delta)):
                votes[class_idx] += confidence > 0.5
                min_confidence[class_idx] = np.minimum(
                    min_confidence[class_idx], confidence
                )
        best_class = np.argmax(votes + min_confidence / 2, axis=0)
        return best_class, min_confidence[best_class, np.arange(len(features))]


def fit_language_model(
    labelled: DataFrame,
    texts_per_language: int = 1000,
    families: Mapping[str, Collection[str]] = FAMILIES,
    cost: float = 10.0,
    max_languages: int = 1000,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, with one Spark task per classifier and profile.

    At most ``texts_per_language`` distinct full texts are sampled per language. Sampling is by
    hash, so duplicates and row order do not affect the result. Rows with a null language or no
    letters are ignored. Languages not listed in ``families`` are clustered by profile similarity.
    ``cost`` is the SVM penalty for margin violations.

    The model is broadcast and takes about 15 MB for 100 languages and 330 MB for 1,000. If ``lang``
    has more than ``max_languages`` distinct values, a ValueError is raised instead of truncating.
    """
    languages, sample_df = _sample_per_language(
        labelled, texts_per_language, max_languages
    )
    sparse_features = map_text_blocks(
        _extract_sparse_features, col("text"), "array<struct<slot: int, value: float>>"
    )
    examples_df = sample_df.select("lang", "draw", sparse_features.alias("features"))
    family_by_lang = {
        language: name for name, members in families.items() for language in members
    }
    unlisted_langs = [
        language for language in languages if language not in family_by_lang
    ]
    if len(unlisted_langs) > 2:
        examples_df = materialize_as_table(examples_df)
        family_by_lang |= _cluster_families(
            _fit_classifiers_and_profiles(examples_df, [], unlisted_langs, cost)[1]
        )
    langs_by_family: dict[str, _LanguageGroup] = {}
    for language in languages:
        name = family_by_lang.get(language, language)
        langs_by_family[name] = (*langs_by_family.get(name, ()), language)
    class_pairs = list(combinations(langs_by_family.values(), 2))
    for members in langs_by_family.values():
        class_pairs += combinations([(member,) for member in members], 2)
    return LanguageModel(
        langs_by_family,
        *_fit_classifiers_and_profiles(examples_df, class_pairs, languages, cost),
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``family`` per row, using only ``text``.

    The full text is scored. The prediction is ``und`` with score 0 if the text is null or has no
    letters, or if the model is empty. Exact ties go to the language that sorts first. Null and
    duplicate ids are passed through, and empty input gives an empty result.
    """
    predictions_df = texts(documents).select(
        "doc_id", model.predict(col("text")).alias("found")
    )
    return predictions_df.select(
        "doc_id", "found.lang_pred", "found.score", "found.family"
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows in one of ``languages`` (default: any known) that score at least ``min_score``.

    Texts that do not fit the predicted language's profile are dropped, however few languages the
    model knows. Null texts and texts without letters are always dropped. An empty model has no
    basis for rejecting other texts, so it keeps them all unless ``languages`` is specified.
    """
    if languages is None and not model.families:
        return documents.filter(_has_letter())
    prediction = model.predict(col("text"))
    language = prediction["lang_pred"]
    is_allowed = (
        language != UNDETERMINED
        if languages is None
        else language.isin(list(languages))
    )
    return documents.filter(
        is_allowed & prediction["familiar"] & (prediction["score"] >= min_score)
    )


def _fit_classifiers_and_profiles(
    examples_df: DataFrame,
    class_pairs: Sequence[tuple[_LanguageGroup, _LanguageGroup]],
    languages: Sequence[str],
    cost: float,
) -> tuple[
    dict[tuple[_LanguageGroup, _LanguageGroup], np.ndarray], dict[str, _Profile]
]:
    """Fit an SVM for each class pair and a profile for each language in a single shuffle."""
    classifiers, profiles = {}, {}
    if not languages:
        return classifiers, profiles
    assignments = [
        (task_id, language, label)
        for task_id, pair in enumerate(class_pairs)
        for group, label in zip(pair, (1, -1), strict=True)
        for language in group
    ]
    assignments += [
        (task_id, language, 0)
        for task_id, language in enumerate(languages, len(class_pairs))
    ]
    assignments_df = create_report_df(
        examples_df.sparkSession, assignments, "task int, lang string, label int"
    )

    def fit_task(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("draw", "ascending"), ("lang", "ascending")])
        is_classifier = rows["label"][0].as_py() != 0
        weights, baseline = (
            (_fit_svm(rows, cost), 0.0) if is_classifier else _fit_profile(rows)
        )
        result = {
            "task": rows["task"][:1],
            "weights": [weights.tobytes()],
            "usual": [baseline],
        }
        return pa.table(result)

    fitted_df = (
        examples_df.join(broadcast(assignments_df), "lang")
        .groupBy("task")
        .applyInArrow(fit_task, "task int, weights binary, usual double")
    )
    for task_id, weight_bytes, baseline in sorted(fitted_df.collect()):
        weights = np.frombuffer(weight_bytes, np.float32)
        if task_id < len(class_pairs):
            classifiers[class_pairs[task_id]] = weights
        else:
            profiles[languages[task_id - len(class_pairs)]] = _Profile(
                weights, baseline
            )
    return classifiers, profiles


def _cluster_families(profiles: Mapping[str, _Profile]) -> dict[str, str]:
    """Map each language to a family, named after its first member, by average-linkage clustering.

    Clusters are merged down to the count that needs the fewest classifiers, and none may exceed
    twice the mean size. Similarity is the Bhattacharyya coefficient of the n-gram probabilities.
    """
    sqrt_probs = np.sqrt([profile.probabilities for profile in profiles.values()])
    n_families = math.ceil((len(sqrt_probs) ** 2 / 2) ** (1 / 3))
    similarity = sqrt_probs @ sqrt_probs.T
    sizes = np.ones(len(sqrt_probs))
    cluster_ids = np.arange(len(sqrt_probs))
    for _ in range(len(sqrt_probs) - n_families):
        pair_counts = np.triu(np.outer(sizes, sizes), 1)
        pair_counts[np.add.outer(sizes, sizes) > 2 * len(sqrt_probs) / n_families] = 0
        linkage = np.where(pair_counts > 0, similarity / np.maximum(pair_counts, 1), -1)
        i, j = np.unravel_index(linkage.argmax(), linkage.shape)
        similarity[i] += similarity[j]
        similarity[:, i] += similarity[:, j]
        sizes[i], sizes[j] = sizes[i] + sizes[j], 0
        cluster_ids[cluster_ids == j] = i
    names = list(profiles)
    return {
        name: names[cluster_id]
        for name, cluster_id in zip(names, cluster_ids, strict=True)
    }


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _sample_per_language(
    labelled: DataFrame, sample_size: int, max_languages: int
) -> tuple[list[str], DataFrame]:
    """Return the languages and up to ``sample_size`` distinct texts of each, by smallest hash.

    The cutoff comes from a log-scale histogram of the hashes, so no task has to hold an entire
    language and only the sampled texts are shuffled.
    """
    valid_df = labelled.filter(col("lang").isNotNull() & _has_letter())
    hashed_df = valid_df.select(
        "lang", "text", shiftrightunsigned(xxhash64("text"), 2).alias("draw")
    )
    hash_bucket = floor(_STEPS_PER_DOUBLING * log2(col("draw") + 1))
    histogram_df = (
        hashed_df.drop("text").distinct().groupBy("lang", hash_bucket).count()
    )
    cutoffs, totals = {}, Counter()
    for language, bucket, count in sorted(
        histogram_df.take(max_languages * 64 * _STEPS_PER_DOUBLING)
    ):
        totals[language] += count
        if totals[language] <= sample_size or language not in cutoffs:
            cutoffs[language] = bucket
    if len(cutoffs) > max_languages:
        raise ValueError(
            f"more than {max_languages} different values of lang; raise max_languages"
        )
    cutoff = lit(None)
    if cutoffs:
        cutoff = map_from_arrays(lit([*cutoffs]), lit([*cutoffs.values()]))[col("lang")]
    return list(cutoffs), hashed_df.filter(hash_bucket <= cutoff).distinct()


def _extract_features(block: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the square roots of each text's n-gram frequencies, and its total n-gram count.

    A text without letters gets an all-zero feature vector.
    """
    code_points, text_offsets = to_lowercase_code_points(block, str.isalpha)
    row_offsets = np.repeat(
        np.arange(len(block)) << FEATURE_BITS, np.diff(text_offsets)
    )
    counts = np.zeros(len(block) << FEATURE_BITS, np.float32)
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for shift in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + code_points[shift:]) * np.uint32(_HASH_MULTIPLIER)
        buckets = hashes >> np.uint32(32 - FEATURE_BITS)
        # Bucket 0 is reserved for n-grams that have no letters or cross a text boundary.
        buckets |= (buckets == 0) & (hashes != 0)
        for lookback in range(1, shift + 1):
            buckets[text_offsets[1:-1] - lookback] = 0
        counts += np.bincount(
            row_offsets[: len(buckets)] + buckets, minlength=len(counts)
        )
    counts = counts.reshape(len(block), -1)
    counts[:, 0] = 0
    totals = counts.sum(axis=1)
    counts /= np.maximum(totals, 1)[:, None]
    return np.sqrt(counts, out=counts), totals


def _extract_sparse_features(block: pa.Array) -> pa.Array:
    features, _ = _extract_features(block)
    rows, indices = np.nonzero(features)
    entries = [indices.astype(np.int32), features[rows, indices]]
    offsets = sizes_to_offsets(np.bincount(rows, minlength=len(block)))
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(entries, ["slot", "value"])
    )


def _fit_profile(examples: pa.Table) -> tuple[np.ndarray, float]:
    """Estimate a language's n-gram probabilities and its baseline mean log-likelihood.

    Probabilities are smoothed with one uniform pseudo-document. The baseline uses leave-one-out
    scoring, so each example is evaluated as an unseen text would be.
    """
    features = examples["features"].combine_chunks()
    indices = features.values.field("slot").to_numpy()
    frequencies = features.values.field("value").to_numpy().astype(float) ** 2
    totals = np.bincount(indices, frequencies, 1 << FEATURE_BITS) + _UNIFORM_PROBABILITY
    leave_one_out_terms = frequencies * np.log(
        (totals[indices] - frequencies) / len(features)
    )
    log_likelihoods = np.bincount(
        features.value_parent_indices().to_numpy(), leave_one_out_terms, len(features)
    )
    baseline = float(np.quantile(log_likelihoods, _LOW_QUANTILE))
    return (totals / (len(features) + 1)).astype(np.float32), baseline


def _fit_svm(examples: pa.Table, cost: float) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss by dual coordinate descent (Hsieh et al., 2008).

    Class weights are balanced, so both classes contribute equally regardless of their size.
    """
    features = examples["features"].combine_chunks()
    split_by_example = partial(
        np.split, indices_or_sections=features.offsets.to_numpy()[1:-1]
    )
    indices = split_by_example(features.values.field("slot").to_numpy())
    values = split_by_example(features.values.field("value").to_numpy())
    labels = examples["label"].to_pylist()
    ridge = {label: labels.count(label) / len(labels) / cost for label in (1, -1)}
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    duals = [0.0] * len(labels)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for k in rng.permutation(len(labels)).tolist():
            label = labels[k]
            gradient = (
                label * float(weights[indices[k]] @ values[k])
                - 1
                + ridge[label] * duals[k]
            )
            step = max(-gradient / (1 + ridge[label]), -duals[k])
            if step:
                duals[k] += step
                weights[indices[k]] += step * label * values[k]
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return weights
