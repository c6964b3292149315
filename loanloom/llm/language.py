"""Two-stage language identification: predict the family, then the language within it.

Both stages use linear support vector machines (SVMs) over hashed character n-grams. The family is
chosen by one-vs-rest classifiers. The language is then chosen by a vote of the family's one-vs-one
classifiers, each trained only to distinguish one pair of related languages.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanloom.llm.columns import (
    map_arrow_batches,
    unused_column_name,
    sanitize_utf8,
    with_arrow_columns,
)
from loanloom.llm.sharing import share
from loanloom.sources.literal import create_local_dataframe

UNDETERMINED = "und"

# ISO 639-1 codes of closely related languages. Any unlisted language forms its own family.
FAMILIES = {
    "Baltic": ("lt", "lv"),
    "Celtic": ("br", "cy", "ga", "gd"),
    "Finnic": ("et", "fi"),
    "Germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "Indo-Aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "Malayic": ("id", "ms"),
    "Romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "Slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Turkic": ("az", "kk", "tr", "uz"),
}

# These limits keep the broadcast weights at 128 KB per classifier and under 60 MB in total.
MAX_LANGUAGES = 256
_FEATURE_BITS = 15

_MAX_NGRAM_LENGTH = 4
_GRAMS_AT_ONCE = 1 << 18
_HASH_MULTIPLIER = 0x9E3779B1

# Augment each sampled text with excerpts of these word counts to improve accuracy on short texts.
_EXCERPT_WORDS = (1, 2, 4, 16)
_PENALTY = 1.0
_EPOCHS = 6

# Logistic slope that maps an SVM margin of 1 to 98% confidence.
_SLOPE = 4.0


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's hashed letter n-grams and the square roots of their relative frequencies.

    Both arrays are empty if the text contains no letters.
    """
    codepoints = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    is_letter = np.strings.isalpha(codepoints.view("<U1"))
    if not is_letter.any():
        return np.empty(0, np.int64), np.empty(0)
    # Collapse each run of non-letters into a single space.
    keep_mask = is_letter | np.concatenate([[True], is_letter[:-1]])
    codepoints = np.where(is_letter, codepoints, ord(" "))[keep_mask]

    counts = np.zeros(2**_FEATURE_BITS, np.int64)
    for start in range(0, len(codepoints), _GRAMS_AT_ONCE):
        chunk = codepoints[start : start + _GRAMS_AT_ONCE + _MAX_NGRAM_LENGTH - 1]
        hashes_by_length = [chunk * _HASH_MULTIPLIER]
        for length in range(1, _MAX_NGRAM_LENGTH):
            hashes_by_length.append(
                (hashes_by_length[-1][:-1] ^ chunk[length:]) * _HASH_MULTIPLIER
            )
        hashes = np.concatenate(
            [ngram_hashes[:_GRAMS_AT_ONCE] for ngram_hashes in hashes_by_length]
        )
        counts += np.bincount(hashes >> 32 - _FEATURE_BITS, minlength=len(counts))
    indices = np.flatnonzero(counts > 0)
    counts = counts[indices]
    return indices, np.sqrt(counts / counts.sum())


@dataclass(frozen=True)
class LanguageModel:
    """Languages grouped by family, and weight matrices with one column per classifier.

    A family's pairwise classifiers follow the order of `itertools.combinations` over its languages.
    A positive margin is a vote for the first language of the pair.
    """

    languages: tuple[tuple[str, ...], ...]
    family_weights: np.ndarray
    pair_weights: tuple[np.ndarray, ...]

    def predict(self, text: str) -> tuple[str, float]:
        """Return the language and a score from 0 to 1 that increases with both stages' margins."""
        indices, values = features(text)
        if not len(indices) or not self.languages:
            return UNDETERMINED, 0.0
        margins = values @ self.family_weights.take(indices, axis=0)
        family = margins.argmax()
        family_confidence = 1 / np.exp(_SLOPE / 2 * (margins - margins[family])).sum()

        candidates = self.languages[family]
        margins = values @ self.pair_weights[family].take(indices, axis=0)
        pair_margins = {language: [] for language in candidates}
        for (lang_a, lang_b), margin in zip(
            combinations(candidates, 2), margins.tolist()
        ):
            pair_margins[lang_a].append(margin)
            pair_margins[lang_b].append(-margin)
        prediction = max(
            candidates,
            key=lambda lang: (
                sum(m > 0 for m in pair_margins[lang]),
                sum(pair_margins[lang]),
            ),
        )
        min_margin = min(pair_margins[prediction], default=np.inf)
        return prediction, float(
            family_confidence * (1 + np.tanh(_SLOPE / 2 * min_margin)) / 2
        )


def _sample_balanced(
    labelled_df: DataFrame, sample_size: int
) -> tuple[DataFrame, list[str]]:
    """Return a balanced sample of distinct texts, by lowest hash, and the sorted languages."""
    texts_df = labelled_df.select(
        sanitize_utf8("text").alias("text"), F.col("lang").cast("string")
    )
    valid_df = texts_df.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    valid_df = valid_df.withColumn("draw", F.xxhash64("text") / 2.0**64 + 0.5)
    counts = valid_df.groupBy("lang").agg(F.approx_count_distinct("draw"))
    counts = dict(counts.orderBy("lang").limit(MAX_LANGUAGES + 1).collect())
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    # Pre-filter to about twice the quota per language to keep the shuffle small.
    quota = max(sample_size // max(len(counts), 1), 1)
    fractions = [
        (language, (2 * quota + 30) / count) for language, count in counts.items()
    ]
    fractions = create_local_dataframe(
        labelled_df.sparkSession, fractions, "lang string, share double"
    )
    sampled_df = valid_df.join(F.broadcast(fractions), "lang").where(
        F.col("draw") <= F.col("share")
    )
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    ranked_df = sampled_df.dropDuplicates(["lang", "draw"]).withColumn(
        "place", row_number
    )
    return ranked_df.where(F.col("place") <= quota).select(
        "text", "lang", "place"
    ), sorted(counts)


def _extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract features from each text and from several excerpts near its middle."""
    for batch in batches:
        examples = []
        for text, language, rank in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            words = text.split()
            excerpts = (
                " ".join(words[len(words) // 2 + n :][:n]) for n in _EXCERPT_WORDS
            )
            for segment_index, segment in enumerate([text, *excerpts]):
                indices, values = features(segment)
                indices = indices.astype(np.int16)
                values = values.astype(np.float32)
                examples.append((language, rank, segment_index, indices, values))
        column_names = ["lang", "place", "number", "indices", "values"]
        yield pa.record_batch(
            [pa.array(column) for column in zip(*examples)], column_names
        )


def _fit_svm(examples: pa.Table) -> pa.Table:
    """Train one linear SVM by dual coordinate descent (Hsieh et al., 2008)."""
    order = pc.sort_indices(
        examples, [(name, "ascending") for name in ("lang", "place", "number")]
    )
    labels = examples["sign"].to_pylist()
    indices, values = (
        [
            row
            for chunk in examples[name].chunks
            for row in chunk.to_numpy(zero_copy_only=False)
        ]
        for name in ("indices", "values")
    )
    weights = np.zeros(2**_FEATURE_BITS, np.float32)
    duals = [0.0] * len(labels)
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for i in rng.permutation(order.to_numpy()).tolist():
            # Feature vectors have unit norm, so the step size equals the margin violation.
            violation = 1 - labels[i] * float(weights.take(indices[i]) @ values[i])
            dual = min(max(duals[i] + violation, 0.0), _PENALTY)
            if dual != duals[i]:
                weights[indices[i]] += (dual - duals[i]) * labels[i] * values[i]
                duals[i] = dual
    return pa.table(
        {"machine": examples["machine"][:1], "weights": [weights.tobytes()]}
    )


def train_language_model(
    labelled_df: DataFrame,
    sample_size: int = 4000,
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageModel:
    """Train on `text` and `lang` from at most `sample_size` rows, but at least one per language.

    The sample is split equally across languages, deduplicated within each language, and independent
    of partitioning. Rows with a null label or no letters are dropped; if none remain, the model has
    no languages. Each classifier is trained in a separate task.
    """
    sample_df, language_codes = _sample_balanced(labelled_df, sample_size)
    family_by_code = {
        code: (name,) for name, codes in families.items() for code in codes
    }
    languages_by_family = {}
    for language in language_codes:
        languages_by_family.setdefault(
            family_by_code.get(language, language), []
        ).append(language)
    languages = tuple(map(tuple, languages_by_family.values()))

    pairs = [list(combinations(family, 2)) for family in languages]
    label_maps = [
        {code: 1 if code in family else -1 for code in language_codes}
        for family in languages
    ]
    label_maps += [
        {lang_a: 1, lang_b: -1}
        for family_pairs in pairs
        for lang_a, lang_b in family_pairs
    ]
    labels = [
        (i, *item)
        for i, label_map in enumerate(label_maps)
        for item in label_map.items()
    ]
    labels = create_local_dataframe(
        labelled_df.sparkSession, labels, "machine int, lang string, sign int"
    )

    features_df = map_arrow_batches(
        sample_df,
        _extract_features,
        "lang string, place long, number long, indices array<short>, values array<float>",
    )
    training_df = features_df.join(F.broadcast(labels), "lang")
    by_classifier = training_df.repartitionById(
        max(len(label_maps), 1), "machine"
    ).groupBy("machine")
    weights = np.zeros((2**_FEATURE_BITS, len(label_maps)), np.float32)
    for i, weight_bytes in by_classifier.applyInArrow(
        _fit_svm, "machine int, weights binary"
    ).collect():
        weights[:, i] = np.frombuffer(weight_bytes, np.float32)

    weight_blocks = np.split(
        weights, np.cumsum([len(languages), *map(len, pairs)])[:-1], axis=1
    )
    family_weights, *pair_weights = map(np.ascontiguousarray, weight_blocks)
    return LanguageModel(languages, family_weights, tuple(pair_weights))


def with_language(
    documents_df: DataFrame,
    model: LanguageModel,
    output_cols: tuple[str, str] = ("lang_pred", "score"),
) -> DataFrame:
    """Add the predicted language and score as `output_cols`, replacing any existing columns.

    Predictions use the full `text` and nothing else, so duplicate rows get the same result. Text
    that is null or has no letters gets `und` with score 0, as does all text if the model has no
    languages. Exact ties go to the family and language that sort first. Does not shuffle.
    """
    broadcast_model = share(documents_df.sparkSession, model)

    def predict_batch(texts: pa.Array) -> Iterator[tuple]:
        return zip(
            *(broadcast_model.value.predict(text or "") for text in texts.to_pylist())
        )

    schema = "`{}` string, `{}` double".format(*output_cols)
    return with_arrow_columns(
        documents_df, predict_batch, [sanitize_utf8("text")], schema
    )


def filter_by_language(
    documents_df: DataFrame,
    model: LanguageModel,
    min_score: float,
    allowed_languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows whose predicted language is allowed and has a score of at least `min_score`.

    Rows are returned unchanged. By default, any language except `und` is allowed. A model with no
    languages cannot classify text, so in that case only rows without letters are dropped.
    """
    if not model.languages:
        return documents_df.where(sanitize_utf8("text").rlike(r"\p{L}"))
    lang_col = unused_column_name(documents_df, "language")
    score_col = unused_column_name(documents_df, "score")
    is_allowed = (
        F.col(lang_col) != UNDETERMINED
        if allowed_languages is None
        else F.col(lang_col).isin(*allowed_languages)
    )
    scored_df = with_language(documents_df, model, (lang_col, score_col))
    return scored_df.where(is_allowed & (F.col(score_col) >= min_score)).drop(
        lang_col, score_col
    )
