"""Logistic regression model that predicts a paragraph's licence family from word unigrams and bigrams."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.llm.documents import constant_rows, let
from tripmill.llm.licence_texts import HARD_NEGATIVES, TEMPLATES
from tripmill.scratch import intermediates

UNKNOWN = "unknown"

# Cap the vocabulary size because the model is broadcast to every executor.
MAX_GRAMS = 100_000

# Background paragraphs that match may be licence notices, so they are not used as negative ("unknown") examples.
_NOTICE_PATTERN = r"(?i)licen[cs]|copyright|rights reserved|public domain|permission|redistribut|prohibited|\bcc0"

# Calibration search grid: a scale factor (inverse temperature) for all logits, and a bias for the unknown class.
_SHARPNESS_GRID = (0.5, 0.7, 1.0, 1.4, 2.0, 2.8)
_UNKNOWN_BIAS_GRID = (-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0)


@dataclass(frozen=True)
class LicenceModel:
    """Calibrated model coefficients, ordered by ``classes``. The first class is ``UNKNOWN``."""

    classes: Sequence[str]
    intercepts: Sequence[float]
    weights: Mapping[int, Sequence[float]]
    templates: Mapping[str, Sequence[str]]


def tokenize_paragraph(text: Column) -> Column:
    """Split ``text`` into lowercase alphanumeric tokens, normalizing "licence" to "license"."""
    normalized = F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))
    return F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{N}]+"), 0)


def hash_ngrams(words: Column) -> Column:
    """Hash all unigrams and bigrams, keeping duplicates.

    All numbers get the same hash, because years and versions do not identify the licence family.
    """

    def append_bigrams(hashes: Column) -> Column:
        next_hashes = F.slice(hashes, 2, F.size(hashes))
        return F.concat(
            hashes,
            F.transform(
                next_hashes, lambda next_hash, i: F.xxhash64(hashes[i], next_hash)
            ),
        )

    return let(
        F.transform(
            words, lambda word: F.xxhash64(F.when(word < "a", "0").otherwise(word))
        ),
        append_bigrams,
    )


def template_rows(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return one row per template with its ``family``, ``text`` and distinct n-gram hashes (``grams``)."""
    rows = [(family, text) for family, texts in templates.items() for text in texts]
    ngrams = F.array_distinct(hash_ngrams(tokenize_paragraph(F.col("text"))))
    return constant_rows(spark, rows, "family string, text string").withColumn(
        "grams", ngrams
    )


def train_licence_model(
    background: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    max_background: int = 2_000,
    n_variants: int = 20,
) -> LicenceModel:
    """Train the classifier on ``n_variants`` word-dropout variants of each template, plus negative examples.

    The negatives are ``HARD_NEGATIVES`` and up to ``max_background`` paragraphs (``text``) from ``background``,
    sampled by hash from those without licence keywords. The features are the n-grams of the templates. A quarter of
    the examples is held out for calibration, which selects the logit scale and unknown-class bias that minimize
    log loss.
    """
    spark = background.sparkSession
    classes = [UNKNOWN, *sorted(templates)]
    ngrams = (
        template_rows(spark, templates)
        .select(F.explode("grams").alias("gram"))
        .distinct()
    )
    vocabulary = sorted(row["gram"] for row in ngrams.take(MAX_GRAMS + 1))
    if not 0 < len(vocabulary) <= MAX_GRAMS:
        raise ValueError(
            f"the templates must have between 1 and {MAX_GRAMS} different n-grams"
        )

    negatives = (
        background.filter(~F.col("text").rlike(_NOTICE_PATTERN))
        .select("text")
        .distinct()
    )
    negatives = negatives.orderBy(F.xxhash64("text")).limit(max_background)
    curated = template_rows(spark, {**templates, UNKNOWN: HARD_NEGATIVES}).drop("grams")
    examples = curated.withColumn(
        "variant", F.explode(F.sequence(F.lit(0), F.lit(n_variants - 1)))
    ).unionByName(
        negatives.withColumns(
            {
                "family": F.lit(UNKNOWN),
                "variant": F.pmod(F.hash("text"), F.lit(n_variants)),
            }
        )
    )
    # Word dropout: each variant drops 0%, 10% or 20% of its words.
    words = F.filter(
        tokenize_paragraph(F.col("text")),
        lambda _, i: F.pmod(F.xxhash64("text", "variant", i), F.lit(10))
        >= F.col("variant") % 3,
    )
    with intermediates(spark) as step:
        examples = step(
            examples.select(
                (F.array_position(F.lit(classes), F.col("family")) - 1)
                .cast("int")
                .alias("label"),
                hash_ngrams(words).cast("array<string>").alias("grams"),
                (F.col("variant") % 4 == 3).alias("held_out"),
            )
        )
        vectorizer = CountVectorizerModel.from_vocabulary(
            list(map(str, vocabulary)), "grams", "features", binary=True
        )
        examples = vectorizer.transform(examples)
        estimator = LogisticRegression(
            family="multinomial", regParam=1e-4, standardization=False, tol=1e-3
        )
        model = estimator.fit(examples.filter(~F.col("held_out")))
        held_out = model.transform(examples.filter("held_out"))
        logit_scale, unknown_bias = _fit_calibration(
            held_out.select("label", vector_to_array("rawPrediction").alias("scores"))
        )

    intercepts = (model.interceptVector.toArray() * logit_scale).tolist()
    intercepts[0] += unknown_bias
    weights = dict(
        zip(vocabulary, (model.coefficientMatrix.toArray().T * logit_scale).tolist())
    )
    return LicenceModel(classes, intercepts, weights, templates)


def _fit_calibration(held_out: DataFrame) -> tuple[float, float]:
    """Grid search the logit scale and unknown-class bias that minimize log loss, given ``label`` and ``scores``."""
    param_grid = F.explode(
        F.lit([list(pair) for pair in product(_SHARPNESS_GRID, _UNKNOWN_BIAS_GRID)])
    ).alias("choice")
    logit_scale = F.col("choice")[0]
    unknown_bias = F.col("choice")[1]
    calibrated = F.transform(
        "scores",
        lambda score, i: score * logit_scale
        + F.when(i == 0, unknown_bias).otherwise(0.0),
    )

    def log_loss(scores: Column) -> Column:
        label_score = scores[F.col("label")]
        return F.log(
            F.aggregate(
                scores, F.lit(0.0), lambda acc, score: acc + F.exp(score - label_score)
            )
        )

    losses = (
        held_out.select("*", param_grid)
        .groupBy("choice")
        .agg(F.avg(let(calibrated, log_loss)).alias("loss"))
    )
    best = losses.orderBy("loss", "choice").first()
    return tuple(best["choice"]) if best else (1.0, 0.0)
