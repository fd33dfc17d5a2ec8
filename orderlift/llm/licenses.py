"""License notice detection using a paragraph classifier and template matching.

A logistic regression over unigrams and bigrams classifies each paragraph as a license family or
unknown. The model is trained with Spark ML on a bounded sample. Inference is a single projection of
built-in expressions with the weights embedded as a literal, so it needs no shuffle or Python UDF.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlift.llm.arrays import bind_once, sliding_windows, with_columns_evaluated_once
from orderlift.llm.documents import PassthroughColumns, text_or_empty
from orderlift.llm.execution import bounded_sample, settle
from orderlift.llm.license_templates import (
    NOTICE_SUFFIXES,
    NOTICE_PREFIXES,
    HARD_NEGATIVES,
    TEMPLATES,
    UNKNOWN_LICENSE,
)

# Split on newlines that follow a sentence or precede a blank line, keeping wrapped text together.
PARAGRAPH_BREAK = r"\n(?:(?<=[.!?]\n|[.!?]\r\n)|[ \t\r]*\n)"
EXAMPLES_PER_TEMPLATE = 40

_HOLDOUT_MODULUS = 4
_WEIGHT_BUCKETS = 2048


@dataclass(frozen=True)
class LicenseModel:
    """N-gram weights and templates for each license family.

    Weights are relative to the unknown class. ``slope`` and ``offset`` are calibration parameters
    that map the top family's score to the log-odds that the prediction is correct.
    """

    families: Sequence[str]
    intercepts: Sequence[float]
    weights: Mapping[str, Sequence[float]]
    template_pairs: Mapping[str, Sequence[Sequence[str]]]
    slope: float = 1.0
    offset: float = 0.0

    def scores(self, ngrams: Column) -> Column:
        """Return each family's score for the given n-grams. The unknown class scores 0."""
        # Spark map lookups are linear scans, so hash the weights into many small maps.
        buckets: list[dict] = [{} for _ in range(_WEIGHT_BUCKETS)]
        for ngram, weights in self.weights.items():
            buckets[zlib.crc32(ngram.encode()) % _WEIGHT_BUCKETS][ngram] = weights
        weight_table = _nested_literal(buckets, "array<map<string, array<double>>>")

        def lookup_weights(ngram: Column) -> Column:
            return weight_table[(F.crc32(ngram) % _WEIGHT_BUCKETS).cast("int")][ngram]

        def add_weights(scores: Column, ngram: Column) -> Column:
            return F.zip_with(
                scores, lookup_weights(ngram), lambda score, weight: score + weight
            )

        known_ngrams = F.array_distinct(
            F.filter(ngrams, lambda ngram: lookup_weights(ngram).isNotNull())
        )
        return F.aggregate(known_ngrams, F.lit(list(self.intercepts)), add_weights)

    def best_family(self, ngrams: Column) -> Column:
        """Return the top ``family`` and its ``score``. Ties go to the first family."""

        def select_best(scores: Column) -> Column:
            position = F.array_position(scores, F.array_max(scores)).cast("int")
            family = F.element_at(F.lit(list(self.families)), position)
            return F.struct(family.alias("family"), F.array_max(scores).alias("score"))

        return bind_once(self.scores(ngrams), select_best)

    def probability(self, score: Column) -> Column:
        """Return the calibrated probability of the top family versus the unknown class."""
        return 1 / (1 + F.exp(-(score * self.slope + self.offset)))


def train_license_model(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    max_background: int = 2_000,
) -> LicenseModel:
    """Train a classifier on license templates, using corpus text for the unknown class.

    The background sample takes one paragraph from each of up to ``max_background`` documents,
    excluding paragraphs that contain a template. Templates are augmented with prefixes, suffixes
    and word dropout, and used both alone and combined with background text. A quarter of the
    examples is held out for Platt scaling. If the corpus is empty, only the templates are used.
    """
    spark = docs.sparkSession
    classes = [UNKNOWN_LICENSE, *templates]
    labeled_texts = [(UNKNOWN_LICENSE, text) for text in HARD_NEGATIVES]
    labeled_texts += [
        (family, text) for family, texts in templates.items() for text in texts
    ]
    vocabulary_texts = [text for _, text in labeled_texts] + [
        *NOTICE_PREFIXES,
        *NOTICE_SUFFIXES,
    ]
    text_ngrams = (
        spark.range(0, 1, 1, 1)
        .select(F.transform(F.lit(vocabulary_texts), _extract_ngrams))
        .first()[0]
    )
    vocabulary = sorted({ngram for ngrams in text_ngrams for ngram in ngrams})
    template_bigrams: dict[str, list] = {family: [] for family in templates}
    for (family, _), ngrams in zip(
        labeled_texts[len(HARD_NEGATIVES) :], text_ngrams[len(HARD_NEGATIVES) :]
    ):
        template_bigrams[family].append(
            sorted({ngram for ngram in ngrams if " " in ngram} or ngrams)
        )

    notices = [(classes.index(family), text) for family, text in labeled_texts]
    examples_df = settle(
        _build_training_examples(
            _sample_background(docs, template_bigrams, max_background), notices
        ).coalesce(1)
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "grams", "features", binary=True
    )
    estimator = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=50, tol=1e-4
    )
    lr_model = estimator.fit(
        vectorizer.transform(examples_df.filter(~F.col("held_out")))
    )
    weights = lr_model.coefficientMatrix.toArray()
    intercepts = lr_model.interceptVector.toArray()
    model = LicenseModel(
        families=classes[1:],
        intercepts=(intercepts[1:] - intercepts[0]).round(3).tolist(),
        weights=dict(zip(vocabulary, (weights[1:] - weights[0]).T.round(3).tolist())),
        template_pairs=template_bigrams,
    )
    return _calibrate_model(model, examples_df.filter("held_out"))


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.5,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Add license ``findings`` and a sorted ``licenses`` array of the confirmed families.

    Each family that outscores the unknown class in a paragraph is matched against its templates
    and reported if confirmed. The top family is always reported if it reaches ``min_probability``.

    A finding contains the zero-based ``paragraph`` index, the ``family``, its ``probability``, and
    its ``similarity``: the largest fraction of any one template's bigrams found in the paragraph.
    It is ``confirmed`` if the similarity is at least ``min_similarity``. For families other than
    the top one, a template that also matches another family's text must be fully contained, so
    that an LGPL notice is not also reported as GPL.

    Rows are scanned independently, including duplicates. Null or empty text has no findings.
    """
    families = F.lit(list(model.families))
    templates = _nested_literal(
        [
            _flag_distinct_templates(model, family, min_similarity)
            for family in model.families
        ],
        "array<array<struct<pairs array<string>, is_distinct boolean>>>",
    )

    def classify_paragraph(paragraph: Column, paragraph_index: Column) -> Column:
        def build_findings(scores: Column) -> Column:
            def evaluate_family(score: Column, family_index: Column) -> Column:
                is_best = (
                    F.array_position(scores, F.array_max(scores)) == family_index + 1
                )
                is_likely = is_best & (model.probability(score) >= min_probability)

                def score_template(ngrams: Column, template: Column) -> Column:
                    containment = _containment_ratio(ngrams, template["pairs"])
                    return F.when(
                        is_best | template["is_distinct"] | (containment == 1),
                        containment,
                    )

                def build_finding(similarity: Column) -> Column:
                    fields = F.struct(
                        paragraph_index.alias("paragraph"),
                        families[family_index].alias("family"),
                        model.probability(score).alias("probability"),
                        similarity.alias("similarity"),
                        (similarity >= min_similarity).alias("confirmed"),
                    )
                    return F.when(is_likely | (similarity >= min_similarity), fields)

                similarities = bind_once(
                    _extract_ngrams(paragraph),
                    lambda ngrams: F.transform(
                        templates[family_index], lambda x: score_template(ngrams, x)
                    ),
                )
                return F.when(
                    (score > 0) | is_likely,
                    bind_once(F.array_max(similarities), build_finding),
                )

            max_score = F.array_max(scores)
            has_candidate = (max_score > 0) | (
                model.probability(max_score) >= min_probability
            )
            return F.when(
                has_candidate, F.array_compact(F.transform(scores, evaluate_family))
            )

        return bind_once(model.scores(_extract_ngrams(paragraph)), build_findings)

    passthrough = PassthroughColumns(docs)
    paragraphs = F.split(text_or_empty(), PARAGRAPH_BREAK)
    findings = F.flatten(F.array_compact(F.transform(paragraphs, classify_paragraph)))
    confirmed_families = F.filter("findings", lambda finding: finding["confirmed"])[
        "family"
    ]
    return passthrough.restore(
        with_columns_evaluated_once(passthrough.rows, findings=findings),
        licenses=F.sort_array(F.array_distinct(confirmed_families)),
        findings=F.col("findings"),
    )


def _extract_ngrams(paragraph: Column) -> Column:
    """Return lowercase unigrams and bigrams, normalizing "licence" to "license"."""
    normalized = F.replace(F.lower(paragraph), F.lit("licence"), F.lit("license"))
    return bind_once(
        F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{N}]+"), 0),
        lambda words: F.concat(
            words, sliding_windows(words, 2, lambda a, b: F.concat_ws(" ", a, b))
        ),
    )


def _max_template_similarity(ngrams: Column, templates: Column) -> Column:
    """Return the largest fraction of any one template's bigrams found in ``ngrams``."""
    return F.array_max(
        bind_once(
            ngrams,
            lambda bound_ngrams: F.transform(
                templates, lambda x: _containment_ratio(bound_ngrams, x)
            ),
        )
    )


def _containment_ratio(ngrams: Column, template_bigrams: Column) -> Column:
    return F.size(F.array_intersect(ngrams, template_bigrams)) / F.size(
        template_bigrams
    )


def _flag_distinct_templates(
    model: LicenseModel, family: str, min_similarity: float
) -> list[dict]:
    """Return a family's templates, flagged ``is_distinct`` if no other family's template matches."""
    other_templates = [
        set(x)
        for name, templates in model.template_pairs.items()
        if name != family
        for x in templates
    ]

    def is_distinct(bigrams: Sequence[str]) -> bool:
        return all(
            len(other & set(bigrams)) / len(bigrams) < min_similarity
            for other in other_templates
        )

    return [
        {"pairs": x, "is_distinct": is_distinct(x)}
        for x in model.template_pairs[family]
    ]


def _sample_background(
    docs: DataFrame, template_bigrams: Mapping[str, list], max_docs: int
) -> DataFrame:
    """Sample paragraphs that contain no complete template and return their ``grams``."""
    paragraphs = F.split("text", PARAGRAPH_BREAK)
    texts_df = bounded_sample(docs.select(text_or_empty().alias("text")), max_docs)
    sampled_df = with_columns_evaluated_once(
        texts_df,
        grams=_extract_ngrams(
            _select_by_hash(paragraphs, F.xxhash64(F.lit(0), "text"))
        ),
    )
    templates = _nested_literal(
        sum(template_bigrams.values(), []), "array<array<string>>"
    )
    return sampled_df.filter(
        _max_template_similarity(F.col("grams"), templates) < 1
    ).select("grams")


def _build_training_examples(
    background_df: DataFrame, notices: Sequence[tuple[int, str]]
) -> DataFrame:
    """Build ``label`` and ``grams`` examples from background text, notices, and both combined."""
    negatives_df = settle(background_df).withColumn("seed", F.xxhash64("grams"))
    seeds_df = background_df.sparkSession.range(EXAMPLES_PER_TEMPLATE * len(notices))
    contexts_df = negatives_df.union(
        seeds_df.select(F.array().cast("array<string>"), "id")
    )

    def hash_seed(salt: Column | str) -> Column:
        return F.xxhash64("seed", F.lit(salt))

    notice_records = [
        {"label": label, "words": text.split()} for label, text in notices
    ]
    notice_array = _nested_literal(
        notice_records, "array<struct<label int, words array<string>>>"
    )
    with_notice_df = contexts_df.withColumn(
        "notice", _select_by_hash(notice_array, F.col("seed"))
    )
    # Skip the 10% word dropout for short notices, which might no longer identify their license.
    is_short_notice = F.size("notice.words") < 10
    words = F.filter(
        "notice.words", lambda _, i: is_short_notice | (hash_seed(i) % 10 != 0)
    )
    prefix = _select_by_hash(F.lit(list(NOTICE_PREFIXES)), hash_seed("lead-in"))
    suffix = _select_by_hash(F.lit(list(NOTICE_SUFFIXES)), hash_seed("ending"))
    ngrams = F.concat("grams", _extract_ngrams(F.concat_ws(" ", prefix, words, suffix)))
    examples_df = with_notice_df.select("notice.label", ngrams.alias("grams"), "seed")
    examples_df = examples_df.unionByName(negatives_df.withColumn("label", F.lit(0)))
    return examples_df.withColumn("held_out", hash_seed("fold") % _HOLDOUT_MODULUS == 0)


def _calibrate_model(model: LicenseModel, holdout_df: DataFrame) -> LicenseModel:
    scored_df = with_columns_evaluated_once(
        holdout_df, best=model.best_family(F.col("grams"))
    )
    true_family = F.lit([UNKNOWN_LICENSE, *model.families])[F.col("label")]
    calibration_df = scored_df.select(
        (F.col("best.family") == true_family).cast("double").alias("label"),
        array_to_vector(F.array("best.score")).alias("features"),
    )
    calibrator = LogisticRegression(regParam=1e-4, maxIter=20, tol=1e-4).fit(
        settle(calibration_df)
    )
    return replace(
        model, slope=float(calibrator.coefficients[0]), offset=calibrator.intercept
    )


def _select_by_hash(choices: Column, hash_value: Column) -> Column:
    return choices[F.pmod(hash_value, F.size(choices)).cast("int")]


def _nested_literal(value: object, data_type: str) -> Column:
    """Build a nested literal from JSON, which Spark parses once during query planning."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
