"""Detect credentials in text and link the parts of multi-part credentials.

Some strings are suspicious on their own. Others, such as a username, a short password or a server
address, are common and only sensitive alongside a complementary part. This module uses only Spark
built-in functions.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gablemart.llm.columns import attach_by_key, let, row_key, sanitize_text
from gablemart.operators.joins import union_all
from gablemart.storage.workspace import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
SCOPE_BREAK = "scope break"


class CredentialRule(NamedTuple):
    """Detection rule for a credential part. Matches of ``pattern`` must also match ``accept``.

    A part with ``needs`` is weak: it is reported only alongside a reported part with one of those roles.
    """

    kind: str
    role: str
    pattern: str
    accept: str = ""
    needs: tuple[str, ...] = ()


_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_URL_SCHEME = "(?<![a-z0-9])[a-z][a-z0-9+]{1,15}://"
_ASSIGNMENT = rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}[A-Za-z0-9+/_.=-]"

# Detection rules. Matches with the same start offset are reported in this order.
CREDENTIAL_RULES = (
    CredentialRule("assign", SECRET, _ASSIGNMENT + "+", accept=f"^{_ASSIGNMENT}{{8}}"),
    CredentialRule("access", IDENTIFIER, "AKIA[A-Z0-9]{12,}"),
    CredentialRule("hex", SECRET, "[0-9a-f]{32,}"),
    CredentialRule(
        "login",
        IDENTIFIER,
        rf"(?i)(?:user(?:_?name)?|login|account|(?:client|app|key)_?id){_ASSIGNMENT_OPERATOR}[A-Za-z0-9@_.-]+",
        needs=(SECRET,),
    ),
    CredentialRule(
        "password",
        SECRET,
        rf"""(?i)(?<![a-z])(?:password|passwd|passphrase|pass|pwd|secret){_ASSIGNMENT_OPERATOR}[^\s"',;]+""",
        accept=f"^(?!{_ASSIGNMENT}{{8,}}$)",
        needs=(IDENTIFIER, ENDPOINT),
    ),
    CredentialRule(
        "random",
        SECRET,
        "[A-Za-z0-9+/]{32,}",
        accept="^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
        needs=(IDENTIFIER,),
    ),
    CredentialRule(
        "endpoint",
        ENDPOINT,
        rf"""(?i)(?:{_URL_SCHEME}|(?:host|server|endpoint){_ASSIGNMENT_OPERATOR})[^\s"',;<>]+""",
        needs=(SECRET,),
    ),
)
STRONG_KINDS = tuple(rule.kind for rule in CREDENTIAL_RULES if not rule.needs)

# A blank line or a section heading such as [staging] starts a new scope.
_SCOPE_BREAK = CredentialRule("", SCOPE_BREAK, r"\n[\x20\t\r]*(?:\n|\[[\w\x20.-]+\])")

_SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"


def _may_contain_secret(text: Column) -> Column:
    """Build a cheap prefilter that never rejects a text containing a strong part or any secret."""
    has_marker = text.contains("=") | text.contains(":") | text.contains("AKIA")
    return has_marker | text.rlike("[A-Za-z0-9+/]{32}")


def _matches(text: Column, rank: int, part: CredentialRule) -> Column:
    """Return a struct per match with its length and the gap since the end of the previous match."""
    matches = F.regexp_extract_all(text, F.lit(part.pattern), 0)
    return F.zip_with(
        matches,
        F.split(text, part.pattern),
        lambda match, gap: F.struct(
            F.lit(rank).alias("rank"),
            F.length(gap).alias("gap"),
            F.length(match).alias("length"),
            match.rlike(part.accept).alias("accepted"),
        ),
    )


def _find_matches(texts: DataFrame) -> DataFrame:
    """Return one row per matched part, with its offsets and scope number.

    Most texts match only endpoints, logins and scope breaks, and are dropped before the shuffle.
    """
    rules = (*CREDENTIAL_RULES, _SCOPE_BREAK)
    matches = F.concat(
        *(_matches(F.col("text"), rank, rule) for rank, rule in enumerate(rules))
    )
    trigger_ranks = [
        rank
        for rank, rule in enumerate(CREDENTIAL_RULES)
        if rule.role == SECRET or not rule.needs
    ]

    def keep_if_secret_or_strong(candidates: Column) -> Column:
        return F.when(
            F.exists(
                candidates, lambda m: m["accepted"] & m["rank"].isin(trigger_ranks)
            ),
            candidates,
        )

    match_rows = (
        texts.filter(_may_contain_secret(F.col("text")))
        .select(
            "key",
            F.posexplode(let(matches, keep_if_secret_or_strong)).alias(
                "number", "match"
            ),
        )
        .select("key", "number", "match.*")
        .filter("length IS NOT NULL")
        .distinct()
        .repartition("key")
    )
    running_frame = (Window.unboundedPreceding, 0)
    rule_window = (
        Window.partitionBy("key", "rank").orderBy("number").rowsBetween(*running_frame)
    )
    text_window = (
        Window.partitionBy("key").orderBy("start", "rank").rowsBetween(*running_frame)
    )
    is_break = F.col("role") == SCOPE_BREAK
    return (
        match_rows.withColumn(
            "end", F.sum(F.col("gap") + F.col("length")).over(rule_window)
        )
        .filter("accepted")
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn("role", F.lit([rule.role for rule in rules])[F.col("rank")])
        .withColumn("scope", F.count_if(is_break).over(text_window))
        .filter(~is_break)
        .select("key", "scope", "rank", "start", "end")
    )


def _confirms(other: CredentialRule, part: CredentialRule) -> bool:
    """Return whether ``part`` needs ``other``, and ``other`` is strong or needs ``part`` in turn."""
    return other.role in part.needs and (not other.needs or part.role in other.needs)


def _confirms_transitively(other: CredentialRule, part: CredentialRule) -> bool:
    """Return whether ``other`` confirms ``part`` only after being confirmed by a third part."""
    return other.role in part.needs and not _confirms(other, part)


def _explode_partner_kinds(
    parts: DataFrame, predicate: Callable[[CredentialRule, CredentialRule], bool]
) -> DataFrame:
    """Explode each part into one row per rule satisfying ``predicate``, with its rank as ``sought``."""
    ranks = [
        [rank for rank, other in enumerate(CREDENTIAL_RULES) if predicate(other, rule)]
        for rule in CREDENTIAL_RULES
    ]
    partner_ranks = F.array(
        *(F.lit(rule_ranks).cast("array<int>") for rule_ranks in ranks)
    )
    return parts.withColumn("sought", F.explode(partner_ranks[F.col("rank")]))


def _link_within_scope(parts: DataFrame, strong: DataFrame) -> DataFrame:
    """Return the parts confirmed by a ``strong`` part at any distance within the same scope.

    The minimum end and maximum start per kind are enough to tell whether a non-overlapping partner
    exists, so each candidate joins to one row per kind regardless of how many are in its scope.
    """
    bounds = strong.groupBy("key", "scope", F.col("rank").alias("sought")).agg(
        F.min("end").alias("first_end"), F.max("start").alias("last_start")
    )
    joined = _explode_partner_kinds(parts, _confirms).join(
        bounds, ["key", "scope", "sought"]
    )
    return joined.filter("first_end <= start OR end <= last_start").select(
        parts.columns
    )


def _link_within_distance(
    parts: DataFrame,
    others: DataFrame,
    predicate: Callable[[CredentialRule, CredentialRule], bool],
    reach: int,
) -> DataFrame:
    """Return the parts confirmed by one of ``others`` within ``reach`` in the same scope.

    The range join is an equi-join on bins of ``reach`` characters, so each candidate is compared
    only with nearby parts regardless of how many are in its scope.
    """
    nearby_bins = f"sequence(start DIV {reach} - 1, end DIV {reach} + 1)"
    weak = _explode_partner_kinds(parts, predicate).withColumn(
        "cell", F.explode(F.expr(nearby_bins))
    )
    partners = others.selectExpr(
        "key",
        "scope",
        "rank AS sought",
        f"explode(array_distinct(array(start DIV {reach}, end DIV {reach}))) AS cell",
        "start",
        "end",
    )
    join_conditions = [
        F.expr(f"weak.{c} = partner.{c}") for c in ("key", "scope", "sought", "cell")
    ]
    gap = F.expr("greatest(partner.start - weak.end, weak.start - partner.end)")
    linked = weak.alias("weak").join(
        partners.alias("partner"), [*join_conditions, gap.between(0, reach)], "semi"
    )
    return linked.select(parts.columns)


def find_credentials(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    reach: int = 200,
) -> DataFrame:
    """Add a ``spans`` column of credential parts, sorted by start, then ``CREDENTIAL_RULES`` order.

    Matches of one kind are leftmost and non-overlapping. Strong parts are always reported. A weak
    part is reported if its scope contains a non-overlapping reported part with a role it needs:
    a strong one at any distance, or a weak one at most ``reach`` characters away. Pass the spans to
    ``spans.redacted`` to mask them.

    Null and empty texts have no spans, and texts are never truncated. Rows with null or duplicate
    ids each get the spans of their own text. An existing ``spans`` column is overwritten, and all
    other columns pass through. Empty input yields empty output.
    """
    if reach < 1:
        raise ValueError("reach must be at least 1")
    key = row_key(id_column, text_column)
    texts = docs.select(key.alias("key"), sanitize_text(text_column).alias("text"))
    parts = materialize(_find_matches(texts))
    kinds = F.lit([rule.kind for rule in CREDENTIAL_RULES])
    strong = parts.filter(kinds[F.col("rank")].isin(*STRONG_KINDS))
    spans = F.transform(
        F.sort_array(F.collect_set(F.struct("start", "rank", "end"))),
        lambda span: F.struct(kinds[span["rank"]], span["start"], span["end"]),
    )
    confirmed = _link_within_scope(parts, strong).union(
        _link_within_distance(parts, parts, _confirms, reach)
    )
    spans_by_key = (
        union_all(
            [
                strong,
                confirmed,
                _link_within_distance(parts, confirmed, _confirms_transitively, reach),
            ]
        )
        .groupBy("key")
        .agg(spans.cast(_SPANS_SCHEMA).alias("value"))
    )
    return attach_by_key(docs, key, spans_by_key, "spans").withColumn(
        "spans", F.coalesce("spans", F.array().cast(_SPANS_SCHEMA))
    )
