"""Filter out documents whose text statistics are outliers for their language and source."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.llm.covariance import (
    chi_square_quantile,
    fit_mcd,
    squared_mahalanobis_distance,
)
from tripmill.llm.documents import (
    select_texts_with_id,
    broadcast_if_small,
    deduplicate_by_id,
    exclude_documents,
)
from tripmill.llm.text_statistics import STATISTICS, text_statistics
from tripmill.llm.workers import python_steps
from tripmill.scratch import Transform, materialize

# Text ratios with variance-stabilizing transforms that bring them closer to normal. Each maps to its minimum
# scale: the variation caused by noise, or by a single address or quotation, in a short piece of plain prose.
FEATURES = {
    "ln(word_chars / n_words)": 0.07,
    "sqrt(n_symbols / n_words)": 0.08,
    "asin(sqrt(n_dup_lines / n_lines))": 0.2,
    "asin(sqrt(n_repeat_words / n_words))": 0.15,
    "asin(sqrt(n_capitals / word_chars))": 0.06,
    "asin(sqrt(n_digits / word_chars))": 0.1,
    "asin(sqrt(n_punctuation / word_chars))": 0.05,
}


def evaluate_quality(
    docs: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    support_fraction: float = 0.6,
    significance: float = 1e-5,
    min_cohort_size: int = 50,
) -> DataFrame:
    """Return each document's ``doc_id``, its ``text_statistics`` counts, and the following quality columns.

    - ``base_failed``: it has fewer than ``min_words`` words, or over ``max_repeat_percent`` of them are repeats.
    - ``cohort``: its comparison group, as a JSON array. This is its ``lang`` and ``source`` if that group has at
      least ``min_cohort_size`` distinct ``FEATURES`` vectors, falling back to its language, the corpus, then null.
    - ``distance``: its Mahalanobis distance from the MCD estimate over all cohort documents that passed the base
      rules. The estimate uses ``support_fraction`` of them and counts identical vectors once, which makes it
      robust to both outliers and heavily duplicated documents.
    - ``kept``: it passed the base rules, and the tail probability of its distance under a normal distribution
      exceeds ``significance``. If there is no cohort, only the base rules apply.

    Null and empty texts have all counts 0 and fail. A null language or source is treated as its own group. Rows are
    deduplicated by id, rows with a null id are dropped, and other columns are ignored. Empty input returns an empty
    DataFrame.
    """
    if min_words < 1 or not 0.5 <= support_fraction <= 1 or not 0 < significance < 1:
        raise ValueError(
            "need min_words of at least 1, a support from 0.5 to 1, and a significance between 0 and 1"
        )
    origin_columns = [
        F.col(name).cast("string").alias(name) for name in ("lang", "source")
    ]
    base_failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    feature_vector = F.when(
        ~base_failed,
        F.array(
            *[F.expr(feature) / min_scale for feature, min_scale in FEATURES.items()]
        ),
    )
    distance_threshold = chi_square_quantile(1 - significance, len(FEATURES)) ** 0.5

    with python_steps(docs.sparkSession) as checkpoint:
        doc_stats = checkpoint(
            text_statistics(
                select_texts_with_id(deduplicate_by_id(docs), *origin_columns)
            )
        )
        doc_stats = doc_stats.withColumns(
            {
                "base_failed": base_failed,
                "vector": feature_vector,
                "origin": _cohorts()[0],
            }
        )
        vectors = checkpoint(
            doc_stats.filter(~base_failed).select("lang", "source", "vector").distinct()
        )
        cohort_assignments = checkpoint(
            _assign_cohorts(vectors, min_cohort_size, checkpoint)
        )
        cohort_vectors = vectors.select(F.explode(_cohorts()).alias("cohort"), "vector")
        cohort_vectors = checkpoint(
            cohort_vectors.join(
                broadcast_if_small(cohort_assignments.select("cohort").distinct()),
                "cohort",
            )
        )
        estimates = checkpoint(
            fit_mcd(cohort_vectors, len(FEATURES), support_fraction, checkpoint).join(
                cohort_assignments, "cohort"
            )
        )

        scored_docs = doc_stats.join(broadcast_if_small(estimates), "origin", "left")
        scored_docs = scored_docs.withColumn(
            "distance", F.sqrt(squared_mahalanobis_distance(len(FEATURES)))
        )
        is_kept = ~F.col("base_failed") & F.coalesce(
            F.col("distance") <= distance_threshold, F.lit(True)
        )
        quality_columns = "base_failed", is_kept.alias("kept"), "cohort", "distance"
        return materialize(scored_docs.select("doc_id", *STATISTICS, *quality_columns))


def drop_low_quality(docs: DataFrame, **settings: float) -> DataFrame:
    """Keep one row per id that passes ``evaluate_quality`` with these settings, and all rows with a null id."""
    docs = deduplicate_by_id(docs)
    return exclude_documents(
        docs, evaluate_quality(docs, **settings).filter(~F.col("kept"))
    )


def _cohorts() -> Column:
    """Return a document's cohort keys, from the most specific to the whole corpus."""
    origin = F.array("lang", "source")
    return F.array(*[F.to_json(F.slice(origin, 1, length)) for length in (2, 1, 0)])


def _assign_cohorts(
    vectors: DataFrame, min_cohort_size: int, checkpoint: Transform
) -> DataFrame:
    """Map each ``origin`` (a language and source pair) to its most specific ``cohort`` that is large enough."""
    origin_counts = checkpoint(vectors.groupBy("lang", "source").count())
    cohort_levels = origin_counts.select(
        _cohorts()[0].alias("origin"),
        "count",
        F.posexplode(_cohorts()).alias("level", "cohort"),
    )
    eligible_cohorts = (
        cohort_levels.groupBy("cohort")
        .agg(F.sum("count").alias("size"))
        .filter(F.col("size") >= min_cohort_size)
    )
    return (
        cohort_levels.join(eligible_cohorts, "cohort")
        .groupBy("origin")
        .agg(F.min_by("cohort", "level").alias("cohort"))
    )
