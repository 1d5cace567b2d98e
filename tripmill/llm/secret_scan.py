"""Detect credentials in text, and distinguish live secrets from examples by how many owners share them.

An example from documentation appears under many unrelated owners. A real credential appears under a single owner,
however often that owner copies it. Candidates are hashed map-side, so no secret is shuffled, stored or returned.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.functions.columns import ColumnOrName, column
from tripmill.llm.documents import select_texts_with_id, deduplicate_by_id
from tripmill.scratch import intermediates, materialize


class Detector(NamedTuple):
    """A regex whose capture ``group`` is a candidate secret if it has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Patterns that are always reported: password assignments, cloud access key ids and long hexadecimal strings.
BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    Detector("access", r"AKIA[A-Z0-9]{12,}"),
    Detector("hex", r"[0-9a-f]{32,}"),
)

# Patterns that are reported only if the value looks real: prefixed service tokens, JWTs, HTTP bearer tokens,
# passwords in URLs, private key bodies, and long mixed-case alphanumeric strings.
EXTRA_DETECTORS = (
    Detector(
        "service",
        r"(?<![A-Za-z0-9])(?:gh[oprsu]_|glpat-|xox[abprs]-|[rs]k_live_|AIza)[A-Za-z0-9_-]{16,}",
    ),
    Detector(
        "web_token",
        r"eyJ(?<![A-Za-z0-9_-]eyJ)[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{16,}",
    ),
    Detector("bearer", r"Bearer\x20([A-Za-z0-9+/_.=~-]{20,})", 1),
    Detector("url_password", r"://[^\s:/@]++:([^\s/@]{8,}+)@", 1),
    Detector(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*+([A-Za-z0-9+/=\r\n]{40,})",
        1,
    ),
    Detector(
        "opaque",
        r"(?<![\w-])(?=\p{Alnum}{24})(?=[A-Za-z]*+\d)(?=[A-Z\d]*+[a-z])(?=[a-z\d]*+[A-Z])\p{Alnum}+",
    ),
)

DETECTORS = BASE_DETECTORS + EXTRA_DETECTORS

# Substrings that mark a value as a placeholder.
PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|xxxx|123456"
)


def scan_secrets(
    docs: DataFrame,
    owner: ColumnOrName = "source",
    repository: ColumnOrName = "doc_id",
    min_example_owners: int = 3,
    min_example_repositories: int = 5,
    min_entropy: float = 2.5,
) -> DataFrame:
    """Return one row per finding: ``doc_id``, ``kind``, ``start``, ``end``, ``secret_sha256``, counts and a verdict.

    Matches of the same kind are leftmost and non-overlapping; matches of different kinds may overlap. The span
    covers the whole match, in code points. ``n_owners`` and ``n_repositories`` count the distinct owners and
    repositories with the same value across the corpus. ``verdict`` is the first of these that applies:

    - ``example``: it appears under at least ``min_example_owners`` owners and ``min_example_repositories``
      repositories.
    - ``placeholder``: it matches ``PLACEHOLDER_PATTERN``, or has less than ``min_entropy`` bits per character.
    - ``shared``: it looks real and appears under multiple owners.
    - ``live``: it looks real and appears under a single owner.

    ``BASE_DETECTORS`` report every verdict, ``EXTRA_DETECTORS`` only the last two. Null and empty texts have no
    findings. Null counts as one owner, or as one repository within an owner. Rows are deduplicated by id, rows with
    a null id are dropped, and other columns are ignored. Empty input returns an empty DataFrame.
    """
    ownership_columns = [
        F.xxhash64(column(owner)).alias("owner"),
        F.xxhash64(column(repository)).alias("repository"),
    ]
    with intermediates(docs.sparkSession) as checkpoint:
        candidates = checkpoint(
            _find_candidates(
                select_texts_with_id(deduplicate_by_id(docs), *ownership_columns),
                min_entropy,
            )
        )
        # Each level is partially aggregated map-side, so a very common value does not cause skew.
        secret_locations = candidates.select(
            "secret_sha256", "owner", "repository"
        ).distinct()
        repository_counts = secret_locations.groupBy("secret_sha256", "owner").count()
        ownership_counts = repository_counts.groupBy("secret_sha256").agg(
            F.count("*").alias("n_owners"), F.sum("count").alias("n_repositories")
        )
        is_example = (F.col("n_owners") >= min_example_owners) & (
            F.col("n_repositories") >= min_example_repositories
        )
        verdict = (
            F.when(is_example, "example")
            .when(~F.col("looks_real"), "placeholder")
            .when(F.col("n_owners") > 1, "shared")
            .otherwise("live")
        )
        findings = candidates.join(
            checkpoint(ownership_counts), "secret_sha256"
        ).select(
            "doc_id",
            "kind",
            "start",
            "end",
            "secret_sha256",
            "n_owners",
            "n_repositories",
            verdict.alias("verdict"),
        )
        is_base_finding = F.col("kind").isin(
            [detector.kind for detector in BASE_DETECTORS]
        )
        return materialize(
            findings.filter(is_base_finding | F.col("verdict").isin("shared", "live"))
        )


def _find_candidates(texts: DataFrame, min_entropy: float) -> DataFrame:
    """Return all matches with their spans. End offsets are a running sum of gap and match lengths per kind."""
    matches = F.flatten(
        F.array_compact(
            F.array(*[_find_matches(F.col("text"), detector) for detector in DETECTORS])
        )
    )
    value = F.col("value")
    hashed_matches = texts.select(
        "doc_id", "owner", "repository", F.inline(matches)
    ).withColumns(
        {
            "secret_sha256": F.sha2(value, 256),
            "looks_real": ~value.rlike(PLACEHOLDER_PATTERN)
            & (_entropy(value) >= min_entropy),
        }
    )
    end_offset = F.sum(F.col("gap") + F.col("length")).over(
        Window.partitionBy("doc_id", "kind").orderBy("place")
    )
    candidates = (
        hashed_matches.drop("value").withColumn("end", end_offset).filter("long_enough")
    )
    return candidates.withColumn("start", F.col("end") - F.col("length")).drop(
        "place", "gap", "length", "long_enough"
    )


def _find_matches(text: Column, detector: Detector) -> Column:
    """Return a detector's matches in order, each with its length and preceding gap length, or null if none match."""
    pattern = F.lit(detector.pattern)
    parts = F.arrays_zip(
        F.regexp_extract_all(text, pattern, 0).alias("match"),
        F.regexp_extract_all(text, pattern, detector.group).alias("value"),
        F.split(text, detector.pattern).alias("gap"),
    )

    def make_match_struct(part: Column, index: Column) -> Column:
        return F.struct(
            F.lit(detector.kind).alias("kind"),
            index.alias("place"),
            F.length(part["gap"]).alias("gap"),
            F.length(part["match"]).alias("length"),
            part["value"].alias("value"),
            (F.length(part["value"]) >= detector.min_length).alias("long_enough"),
        )

    matches = F.filter(parts, lambda part: part["match"].isNotNull())
    return F.when(text.rlike(detector.pattern), F.transform(matches, make_match_struct))


def _entropy(value: Column) -> Column:
    """Compute the Shannon entropy of a string, in bits per character."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - F.length(F.replace(value, character)) / F.length(value)
        return acc - probability * F.log2(probability)

    return F.aggregate(
        F.array_distinct(F.split(value, "")), F.lit(0.0), add_entropy_term
    )
