"""From raw documents to training tokens: filter, deduplicate, decontaminate, mix and encode.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All but the last preserve the
input columns. Rows are deduplicated by id, null and empty texts are dropped in the first stage, and rows with a null
id pass the filters but are never sampled into the mix. Empty input produces empty output.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from tripmill.llm.decontamination import drop_contaminated
from tripmill.llm.jaccard import drop_near_duplicates
from tripmill.llm.mixing import assign_round_robin_weights, plan_mix
from tripmill.llm.quality import drop_low_quality
from tripmill.llm.queries import stored_token_checksums
from tripmill.scratch import intermediates, materialize
from tripmill.session import build_session
from tripmill.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers for their language and source."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak an item from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents using round-robin source weights of 1, 2 and 3, returning one row per draw."""
    return plan_mix(
        docs, assign_round_robin_weights(docs), whole_documents=True
    ).documents(shard_column=None)


def encode_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write every row to a token store, then read it back and return each row's offset and checksum."""
    return stored_token_checksums(docs, output)


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_output", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet on shared storage.

    The token store is written to the new directory ``output``. If omitted, the store is temporary and lasts only as
    long as the Spark application.
    """
    *filters, encode = (stage for _, stage in STAGES)
    docs = read_table(spark, sf_dir, "documents")
    with intermediates(spark) as materialize_step:
        for stage in filters:
            docs = materialize_step(stage(spark, docs, sf_dir))
        return materialize(encode(spark, docs, sf_dir, output))


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the token store")
    options = parser.parse_args()
    session = build_session(
        "corpus-pipeline", {"spark.sql.catalogImplementation": "in-memory"}
    )
    run(session, options.data_dir, options.output).selectExpr(
        "count(*) AS documents", "sum(n_tokens) AS tokens"
    ).show()
