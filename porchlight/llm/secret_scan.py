"""Detect credentials and distinguish live ones from examples by distinct owner count. Uses only Spark SQL.

Regular expressions find candidates, but cannot distinguish a tutorial key from a real one. Corpus-wide counts can:
an example is copied by many unrelated owners, while a real credential stays with a single owner, regardless of how many
of that owner's repositories contain it.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from porchlight.llm.spans import uncovered_spans, extract_span_texts
from porchlight.sources.scratch import checkpoint, stage

LIVE = "live"
SHARED = "shared"
EXAMPLE = "example"
PLACEHOLDER = "placeholder"

_PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|placeholder|changeme|redacted|your[_-]|xxxxx|^(password|secret|undefined)$"
_MIN_DISTINCT_CHARACTERS = 4


@dataclass(frozen=True)
class Detector:
    """Regex detector for one credential type. Matches are leftmost and non-overlapping.

    Attributes:
        pattern: Java regular expression. Must end with the secret value and must not match the empty string.
        value_group: Capture group containing the value; 0 is the full match.
        min_length: Matches with a shorter value are dropped.
        hint: Substring present in every match, used as a prefilter because it is much cheaper than the regex.
    """

    kind: str
    pattern: str
    value_group: int = 0
    min_length: int = 1
    hint: str = ""

    def applies(self, text: Column) -> Column:
        """Return whether the pattern matches anywhere in ``text``."""
        return text.contains(self.hint) & text.rlike(self.pattern)


BASIC_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        value_group=2,
        min_length=6,
    ),
    Detector("access", r"AKIA[A-Z0-9]{16,}", hint="AKIA"),
    Detector("hex", r"[0-9a-f]{24,}"),
)

# The basic detectors, followed by detectors for the published formats of common tokens and keys.
DETECTORS = (
    *BASIC_DETECTORS,
    Detector("github", r"gh[pousr]_[A-Za-z0-9]{36,}", hint="_"),
    Detector("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}", hint="xox"),
    Detector("stripe", r"[sr]k_live_[A-Za-z0-9]{16,}", hint="k_live_"),
    Detector("google", r"AIza[A-Za-z0-9_-]{35}", hint="AIza"),
    Detector("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}", hint=".eyJ"),
    Detector(
        "bearer", r"Bearer\x20+([A-Za-z0-9+/_.=~-]{20,})", value_group=1, hint="Bearer "
    ),
    Detector(
        "url_password", r"://[^\s:/@]++:([^\s/@]++)(?=@)", value_group=1, hint="://"
    ),
    Detector(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----\s*+([A-Za-z0-9+/=\r\n]{40,})",
        1,
        hint="PRIVATE KEY",
    ),
)


def scan_secrets(
    docs: DataFrame,
    repository: Column,
    owner: Column,
    detectors: Sequence[Detector] = DETECTORS,
    min_example_owners: int = 5,
    min_example_repositories: int = 10,
) -> DataFrame:
    """Add ``secrets``, an array of each document's findings sorted by start offset and then by detector order.

    Each finding has a ``kind``; ``start``, ``value_start`` and exclusive ``end`` as zero-based code point offsets; the
    SHA-256 ``value_hash``; the counts of distinct ``repositories`` and ``owners`` with that value; and a ``verdict``:

    - ``example``: found across at least ``min_example_owners`` owners and ``min_example_repositories`` repositories;
    - ``placeholder``: matches the placeholder pattern or has too few distinct characters;
    - ``live``: appears real and has at most one owner;
    - ``shared``: appears real and has a few owners, for example after a fork.

    Null and empty texts have no findings. Null owners and repositories do not count towards the example thresholds.
    All rows are preserved; duplicates get the same findings and are counted once. An existing ``secrets`` column is
    overwritten. Long texts are not truncated, and empty input returns no rows. Only documents with a candidate are
    shuffled.
    """
    text = coalesce("text", lit(""))
    has_match = reduce(or_, (detector.applies(text) for detector in detectors))
    matched_docs = checkpoint(
        docs.filter(has_match).select(
            monotonically_increasing_id().alias("row_id"),
            struct("*").alias("row"),
            repository.cast("string").alias("repository"),
            owner.cast("string").alias("owner"),
        )
    )
    candidates = stage(_candidates(matched_docs, detectors))
    ownership_counts = stage(
        candidates.select("value_hash", "owner", "repository")
        .distinct()
        .groupBy("value_hash", "owner")
        .agg(count("repository").alias("repositories"))
        .groupBy("value_hash")
        .agg(
            F.sum("repositories").alias("repositories"), count("owner").alias("owners")
        )
    )
    verdict = (
        when(
            (col("owners") >= min_example_owners)
            & (col("repositories") >= min_example_repositories),
            EXAMPLE,
        )
        .when(col("stand_in"), PLACEHOLDER)
        .when(col("owners") > 1, SHARED)
        .otherwise(LIVE)
    )
    fields = (
        "start",
        "detector",
        "kind",
        "value_start",
        "end",
        "value_hash",
        "repositories",
        "owners",
        "verdict",
    )
    sorted_findings = sort_array(collect_list(struct(*fields)))
    # Both join inputs are staged tables, which lets Spark split partitions skewed by a widely copied value.
    findings = (
        candidates.join(ownership_counts, "value_hash")
        .withColumn("verdict", verdict)
        .groupBy("row_id")
        .agg(
            transform(
                sorted_findings, lambda finding: finding.dropFields("detector")
            ).alias("secrets")
        )
    )
    empty_findings = array().cast(findings.schema["secrets"].dataType)
    annotated_docs = matched_docs.join(findings, "row_id", "left").select(
        col("row")
        .withField("secrets", coalesce("secrets", empty_findings))
        .alias("row")
    )
    return (
        docs.filter(~has_match)
        .withColumn("secrets", empty_findings)
        .union(annotated_docs.select("row.*"))
    )


def redact_secrets(
    scanned: DataFrame, verdicts: Sequence[str] = (LIVE, SHARED), mask: str = "[SECRET]"
) -> DataFrame:
    """Mask the values in ``text`` of any ``secrets`` with one of the given verdicts. Overlapping values share one mask.

    The name a value is assigned to is preserved. Texts without a matching finding, including nulls, are unchanged.
    """
    to_redact = F.filter("secrets", lambda finding: finding["verdict"].isin(*verdicts))
    retained_spans = uncovered_spans(
        to_redact["value_start"], to_redact["end"], length("text")
    )
    redacted = array_join(extract_span_texts(col("text"), retained_spans), mask)
    return scanned.withColumn(
        "text", when(size(to_redact) > 0, redacted).otherwise(col("text"))
    )


def _candidates(matched_docs: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return one row per candidate secret, deriving offsets from a running sum of match and gap lengths."""
    text = col("row.text")

    def extract_matches(detector_idx: int, detector: Detector) -> Column:
        pattern = lit(detector.pattern)
        parts = arrays_zip(
            transform(split(text, detector.pattern), length).alias("gap"),
            transform(regexp_extract_all(text, pattern, 0), length).alias("length"),
            regexp_extract_all(text, pattern, detector.value_group).alias("value"),
        )
        return struct(
            lit(detector_idx).alias("detector"),
            lit(detector.kind).alias("kind"),
            lit(detector.min_length).alias("min_length"),
            when(detector.applies(text), parts).alias("parts"),
        )

    source_cols = ("row_id", "repository", "owner")
    window = (
        Window.partitionBy("row_id", "detector")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    has_few_distinct_chars = (
        size(array_distinct(split("value", ""))) < _MIN_DISTINCT_CHARACTERS
    )
    return (
        matched_docs.select(
            *source_cols,
            inline(array(*(extract_matches(*pair) for pair in enumerate(detectors)))),
        )
        .select(
            *source_cols,
            "detector",
            "kind",
            "min_length",
            posexplode("parts").alias("place", "part"),
        )
        .select(*source_cols, "detector", "kind", "min_length", "place", "part.*")
        .filter("value IS NOT NULL")
        .withColumn("end", F.sum(col("gap") + col("length")).over(window))
        .filter("length(value) >= min_length")
        .select(
            *source_cols,
            "detector",
            "kind",
            (col("end") - col("length")).alias("start"),
            (col("end") - length("value")).alias("value_start"),
            "end",
            sha2("value", 256).alias("value_hash"),
            (col("value").rlike(_PLACEHOLDER_PATTERN) | has_few_distinct_chars).alias(
                "stand_in"
            ),
        )
    )
