"""Detect licence notices by classifying each paragraph and confirming it against the predicted family's templates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.llm.documents import (
    constant_rows,
    select_texts_with_id,
    broadcast_if_small,
    deduplicate_by_id,
)
from tripmill.llm.licence_model import (
    UNKNOWN,
    LicenceModel,
    tokenize_paragraph,
    template_rows,
    train_licence_model,
    hash_ngrams,
)
from tripmill.scratch import intermediates, materialize


def scan_licences(
    docs: DataFrame,
    model: LicenceModel | None = None,
    min_probability: float = 0.5,
    min_similarity: float = 0.6,
    separator: str = "\n",
    background_documents: int = 500,
) -> DataFrame:
    """Return one row per paragraph classified into a licence family with at least ``min_probability``.

    The output columns are ``doc_id``, the ``paragraph`` index, the predicted ``family`` and its ``probability``, the
    family's closest ``template``, ``similarity`` (the fraction of that template's n-grams found in the paragraph),
    and ``confirmed`` (whether it reaches ``min_similarity``). All other paragraphs are treated as unknown. Ties
    between classes resolve to the unknown class, then alphabetically; ties between templates resolve to the one
    that sorts last.

    Texts are split into paragraphs on the ``separator`` regex. If no ``model`` is given, one is trained on a
    background sample of about ``background_documents`` documents. Every paragraph of every document is scored.

    Null and empty texts produce no rows. Rows are deduplicated by id, rows with a null id are skipped, and other
    columns are ignored. Empty input gives an empty result.
    """
    texts = select_texts_with_id(deduplicate_by_id(docs))
    paragraphs = texts.select(
        "doc_id", F.posexplode(F.split("text", separator)).alias("paragraph", "text")
    )
    if model is None:
        stride = max(texts.count() // background_documents, 1)
        model = train_licence_model(
            paragraphs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(stride)) == 0)
        )

    vocabulary = ", ".join(f"{ngram}L" for ngram in model.weights)
    known_ngrams = F.expr(
        f"array_distinct(filter(grams, gram -> gram IN ({vocabulary})))"
    )
    hashed = paragraphs.select(
        "doc_id",
        "paragraph",
        hash_ngrams(tokenize_paragraph(F.col("text"))).alias("grams"),
    )
    with intermediates(docs.sparkSession) as step:
        features = step(hashed.withColumn("grams", known_ngrams))
        is_candidate = (F.col("family") != UNKNOWN) & (
            F.col("probability") >= min_probability
        )
        predictions = broadcast_if_small(
            step(_classify(features, model).filter(is_candidate))
        )
        matches = _with_closest_template(
            predictions.join(features, ["doc_id", "paragraph"]), model
        )
        return materialize(
            matches.withColumn("confirmed", F.col("similarity") >= min_similarity)
        )


def _classify(features: DataFrame, model: LicenceModel) -> DataFrame:
    """Predict the most likely ``family`` and its ``probability`` for each paragraph with an in-vocabulary n-gram."""
    weights = constant_rows(
        features.sparkSession,
        list(model.weights.items()),
        "gram bigint, weight array<double>",
    )
    ngrams = features.select("doc_id", "paragraph", F.explode("grams").alias("gram"))
    logits = [
        F.sum(F.col("weight")[i]) + intercept
        for i, intercept in enumerate(model.intercepts)
    ]
    # Safe to broadcast: training limits the weights to MAX_GRAMS rows.
    by_paragraph = ngrams.join(F.broadcast(weights), "gram").groupBy(
        "doc_id", "paragraph"
    )
    scored = by_paragraph.agg(
        F.array(*logits).alias("scores"), F.greatest(*logits).alias("best")
    )
    family = F.element_at(
        F.lit(list(model.classes)),
        F.array_position("scores", F.col("best")).cast("int"),
    )
    softmax_denominator = F.aggregate(
        "scores", F.lit(0.0), lambda acc, score: acc + F.exp(score - F.col("best"))
    )
    return scored.select(
        "doc_id",
        "paragraph",
        family.alias("family"),
        (1 / softmax_denominator).alias("probability"),
    )


def _with_closest_template(predictions: DataFrame, model: LicenceModel) -> DataFrame:
    templates = template_rows(predictions.sparkSession, model.templates).filter(
        F.size("grams") > 0
    )
    by_family = templates.groupBy("family").agg(
        F.collect_list(F.struct("text", "grams")).alias("templates")
    )
    similarities = F.transform(
        "templates",
        lambda template: F.struct(
            (
                F.size(F.array_intersect(template["grams"], "grams"))
                / F.size(template["grams"])
            ).alias("similarity"),
            template["text"].alias("template"),
        ),
    )
    matches = predictions.join(by_family, "family").withColumn(
        "closest", F.array_max(similarities)
    )
    return matches.select(
        "doc_id",
        "paragraph",
        "family",
        "probability",
        "closest.template",
        "closest.similarity",
    )
