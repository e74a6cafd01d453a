"""Detect secrets in texts and classify them by how many repositories and owners in the corpus share the value.

A value shared by many unrelated owners is an example copied from documentation. A random-looking value with a
single owner may be a live credential. Everything here runs as Spark SQL expressions, and only the hashes of
the values are shuffled or stored.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.corpus import text_or_empty
from skyledger.operators.skew import salted_join
from skyledger.storage.scratch import materialize

WIDESPREAD_OWNER_THRESHOLD = 3
WIDESPREAD_REPOSITORY_THRESHOLD = 20


class SecretRule(NamedTuple):
    """A detection rule: a ``value`` after an optional ``lead`` prefix, both Java regexes without capturing groups.

    Matches are leftmost and non-overlapping; those with a value shorter than ``min_length`` are then dropped.
    Every match of a ``base`` rule is reported. Matches of other rules are reported only if classified as live.
    """

    kind: str
    value: str
    lead: str = ""
    min_length: int = 1
    base: bool = False


# Base rules (assignments, access key ids, long hex strings), then published token formats and generic long tokens.
RULES = (
    SecretRule(
        "assign",
        "[A-Za-z0-9+/_.=-]+",
        lead=r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        min_length=12,
        base=True,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{14,}", base=True),
    SecretRule("hex", "[0-9a-f]{16,}", base=True),
    SecretRule(
        "service",
        "(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|AIza)[A-Za-z0-9_-]{20,}",
    ),
    SecretRule("bearer", "[A-Za-z0-9+/_.~=-]{20,}", lead=r"Bearer\x20+"),
    SecretRule("url_password", r"[^\s/@]{8,}+(?=@)", lead=r"://[^\s/:@]++:"),
    SecretRule("opaque", "[A-Za-z0-9]{32,}"),
)

# Common placeholders used instead of a real secret.
_PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|placeholder|change_?me|your[_-]|redacted|12345678|abcdefgh|(.)\1{5}"
_ROW_KEY_COLUMNS = ["doc_id", "text_hash"]


def find_secrets(
    docs: DataFrame, repository: Column, owner: Column, **options
) -> DataFrame:
    """Return one row per candidate secret, with the fields documented in ``scan_secrets``."""
    return scan_secrets(docs, repository, owner, **options).select(
        "doc_id", F.inline("findings")
    )


def scan_secrets(
    docs: DataFrame,
    repository: Column,
    owner: Column,
    rules: Sequence[SecretRule] = RULES,
    wide_owners: int = WIDESPREAD_OWNER_THRESHOLD,
    wide_repositories: int = WIDESPREAD_REPOSITORY_THRESHOLD,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id`` and its ``findings``, sorted by start offset and then by rule order.

    A finding contains the ``start`` and exclusive ``end`` of its value in code points, the ``match_start`` of its
    prefix, its ``kind``, the value's ``secret_sha256``, its ``repositories`` and ``owners`` counts, a
    ``reported`` flag, and a ``verdict``:

    - ``example``: found under at least ``wide_owners`` owners, or several owners in ``wide_repositories`` repositories;
    - ``placeholder``: does not look like a generated value;
    - ``shared``: found under more than one owner;
    - ``live``: looks generated and belongs to a single owner, in any number of repositories.

    Texts are scanned in full; null or empty texts have no findings. A null owner counts as one owner, and a null
    repository as one of its owner's repositories. Duplicate rows do not inflate the counts. Every row gets its
    findings, including duplicates and rows with a null id. Empty input produces empty output.
    """
    texts = docs.select(
        F.col(id_column).alias("doc_id"),
        text_or_empty(text_column).alias("text"),
        repository.alias("repository"),
        owner.alias("owner"),
    )
    matches = F.array(*(_matches(F.col("text"), rule) for rule in rules))
    scanned = materialize(
        texts.withColumns({"text_hash": F.xxhash64("text"), "matches": matches}).drop(
            "text"
        )
    )

    candidates = materialize(_extract_candidates(scanned, rules))
    with_counts = salted_join(
        candidates,
        _count_repositories_and_owners(scanned),
        ["secret_sha256"],
        spread_by=["doc_id", "start"],
    )
    owners = F.col("owners")
    repositories = F.col("repositories")
    verdict = (
        F.when(
            (owners >= wide_owners)
            | (owners > 1) & (repositories >= wide_repositories),
            "example",
        )
        .when(~F.col("generated"), "placeholder")
        .when(owners > 1, "shared")
        .otherwise("live")
    )
    finding = F.struct(
        "start",
        "rule",
        "end",
        F.lit([rule.kind for rule in rules])[F.col("rule")].alias("kind"),
        "secret_sha256",
        repositories,
        owners,
        verdict.alias("verdict"),
        (F.col("base") | (verdict == "live")).alias("reported"),
        "match_start",
    )
    sorted_findings = F.transform(
        F.sort_array(F.collect_list(finding)), lambda x: x.dropFields("rule")
    )
    findings_by_row = with_counts.groupBy(F.struct(*_ROW_KEY_COLUMNS).alias("row")).agg(
        sorted_findings.alias("findings")
    )
    all_rows = scanned.select(F.struct(*_ROW_KEY_COLUMNS).alias("row")).join(
        findings_by_row, "row", "left"
    )
    return all_rows.select(
        "row.doc_id", F.coalesce("findings", F.array()).alias("findings")
    )


def _matches(text: Column, rule: SecretRule) -> Column:
    """Return a struct per match: its end offset from the previous match's end in code points, and value metadata."""
    pattern = F.lit(f"{rule.lead}({rule.value})")

    def describe_match(match: Column) -> Column:
        value = match["value"]
        char_class_count = sum(
            value.rlike(char_class).cast("int")
            for char_class in ("[a-z]", "[A-Z]", "[0-9]")
        )
        return F.struct(
            (F.length(match["gap"]) + F.length(match["whole"])).alias("advance"),
            F.length(match["whole"]).alias("whole_length"),
            F.length(value).alias("length"),
            F.when(F.length(value) >= rule.min_length, F.sha2(value, 256)).alias(
                "secret_sha256"
            ),
            ((char_class_count >= 2) & ~value.rlike(_PLACEHOLDER_PATTERN)).alias(
                "generated"
            ),
        )

    parts = F.arrays_zip(
        F.split(text, pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("whole"),
        F.regexp_extract_all(text, pattern, 1).alias("value"),
    )
    matches = F.filter(parts, lambda part: part["whole"].isNotNull())
    return F.when(F.rlike(text, pattern), F.transform(matches, describe_match))


def _extract_candidates(scanned: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return the spans of matches that meet the minimum length, except non-base ones covered by an earlier span."""
    by_rule = scanned.select(
        *_ROW_KEY_COLUMNS, F.posexplode("matches").alias("rule", "matches")
    ).dropna(subset="matches")
    matches = by_rule.distinct().select(
        *_ROW_KEY_COLUMNS, "rule", F.posexplode("matches").alias("number", "match")
    )
    end = F.sum("match.advance").over(
        Window.partitionBy(*_ROW_KEY_COLUMNS, "rule").orderBy("number")
    )
    spans = matches.select(
        *_ROW_KEY_COLUMNS,
        "rule",
        F.lit([rule.base for rule in rules])[F.col("rule")].alias("base"),
        (end - F.col("match.whole_length")).alias("match_start"),
        (end - F.col("match.length")).alias("start"),
        end.alias("end"),
        "match.secret_sha256",
        "match.generated",
    ).dropna(subset="secret_sha256")
    preceding_window = (
        Window.partitionBy(*_ROW_KEY_COLUMNS)
        .orderBy("start", "rule")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new = F.col("base") | (
        F.col("end") > F.coalesce(F.max("end").over(preceding_window), F.lit(0))
    )
    return spans.withColumn("is_new", is_new).filter("is_new").drop("is_new")


def _count_repositories_and_owners(scanned: DataFrame) -> DataFrame:
    """Count distinct repositories and owners per value. Partial aggregation before each shuffle avoids hot keys."""
    matches = scanned.select(
        "owner", "repository", F.inline(F.flatten(F.array_compact("matches")))
    )
    locations = (
        matches.select("secret_sha256", "owner", "repository")
        .dropna(subset="secret_sha256")
        .distinct()
    )
    per_owner = locations.groupBy("secret_sha256", "owner").count()
    return per_owner.groupBy("secret_sha256").agg(
        F.sum("count").alias("repositories"), F.count("*").alias("owners")
    )
