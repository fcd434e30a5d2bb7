"""Find and redact credentials with built-in DataFrame functions, using a trigram index to prefilter documents."""

from collections.abc import Callable, Sequence
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    decode,
    encode,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from fundtrail.llm import trigrams
from fundtrail.llm.frames import join_as_struct, text_of, unique_column_name
from fundtrail.workspace import materialize


class SecretRule(NamedTuple):
    """Flags matches of `pattern` whose `group` has at least `min_length` characters. Matches must be non-empty."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Assignments to credential-like names, cloud access keys, long hex strings, and some well-known token formats.
RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*(?:-----END [A-Z ]*KEY-----)?",
    ),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_login", r"://[^\s:/@]+:[^\s/@]+@"),
)

_SPANS_TYPE = "array<struct<start: int, rule: int, end: int>>"


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Add a `secrets` column with the `kind`, `start` and `end` of every secret, sorted by start and then rule order.

    Offsets are in code points, end exclusive. Each rule reports its leftmost non-overlapping matches, but matches of
    different rules may overlap. A rule scans only the documents that satisfy its trigram query, or all documents if it
    has no required trigram. `index` is a materialized `trigrams.build_index` of these documents. If omitted, an index
    is built for only the trigrams that the rules need.

    Null and empty texts have no secrets, and long texts are searched in full. Duplicate rows and rows with null ids get
    their own results. Empty input gives empty output. An existing `secrets` column is overwritten.
    """
    queries = {rule.pattern: trigrams.regex_to_query(rule.pattern) for rule in rules}
    queries = {
        pattern: query
        for pattern, query in queries.items()
        if query != trigrams.MATCH_ALL
    }
    query_ids = {pattern: str(i) for i, pattern in enumerate(queries)}
    candidate_col = unique_column_name(docs, "candidate")
    if queries:
        if index is None:
            index = trigrams.build_index(
                docs, set().union(*(query.trigrams() for query in queries.values()))
            )
        candidates = trigrams.search_index(
            index, {query_ids[pattern]: query for pattern, query in queries.items()}
        )
        docs = join_as_struct(
            docs, trigrams.posting_key(), materialize(candidates), candidate_col
        )

    def find_rule_spans(rule_index: int, rule: SecretRule) -> Column:
        if rule.pattern not in queries:
            return _find_spans(text_of(), rule_index, rule)
        is_candidate = array_contains(
            col(candidate_col)["names"], query_ids[rule.pattern]
        )
        return when(is_candidate, _find_spans(text_of(), rule_index, rule)).otherwise(
            array().cast(_SPANS_TYPE)
        )

    def to_secret_struct(span: Column) -> Column:
        kind = get(lit([rule.kind for rule in rules]), span.rule)
        return struct(
            kind.alias("kind"), span.start.alias("start"), span.end.alias("end")
        )

    sorted_spans = sort_array(
        concat(*(find_rule_spans(i, rule) for i, rule in enumerate(rules)))
    )
    return docs.withColumn("secrets", transform(sorted_spans, to_secret_struct)).drop(
        candidate_col
    )


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, mask: str = "[SECRET]"
) -> DataFrame:
    """Add `secrets` and `redacted_text`, in which `mask` replaces each secret or group of overlapping secrets.

    Null texts and texts without secrets are returned unchanged.
    """
    masked = when(
        size("secrets") > 0,
        _let(col("secrets"), lambda spans: _mask_spans(text_of(), spans, mask)),
    )
    return find_secrets(docs, rules).withColumn(
        "redacted_text", masked.otherwise(col("text"))
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once regardless of how often `body` references it."""
    return transform(array(value), lambda x: body(x))[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of a non-empty array of counts, in log n doubling steps instead of n appends."""

    def apply_scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    return _let(
        values,
        lambda arr: aggregate(
            sequence(lit(0), log2(size(arr)).cast("int")), arr, apply_scan_step
        ),
    )


def _find_spans(text: Column, rule_index: int, rule: SecretRule) -> Column:
    """Return the rule's match spans. Spark does not expose offsets, so they are summed from match and gap lengths."""

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, rule.pattern), 1, size(matches))
        ends = _prefix_scan(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match)), add
        )
        spans = zip_with(
            ends,
            matches,
            lambda end, match: struct(end - length(match), lit(rule_index), end),
        )
        captures = (
            regexp_extract_all(text, lit(rule.pattern), rule.group)
            if rule.group
            else matches
        )
        nullable_spans = zip_with(
            spans,
            captures,
            lambda span, value: when(length(value) >= rule.min_length, span),
        )
        valid_spans = F.filter(nullable_spans, lambda span: span.isNotNull()).cast(
            _SPANS_TYPE
        )
        return when(size(matches) > 0, valid_spans).otherwise(array().cast(_SPANS_TYPE))

    return _let(regexp_extract_all(text, lit(rule.pattern), 0), locate_matches)


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace the spans with `mask`. The text is sliced as UTF-32, which allows constant-time access by offset."""

    def extract_gaps(utf32_bytes: Column) -> Column:
        def extract_gap(start: Column, end: Column) -> Column:
            # Prepend a byte order mark so that decoding does not strip one at the start of the gap itself.
            content = concat(
                lit(b"\x00\x00\xfe\xff"),
                utf32_bytes.substr(4 * start + 1, 4 * (end - start)),
            )
            return when(end >= start, decode(content, "UTF-32"))

        starts = array_prepend(_prefix_scan(spans["end"], greatest), 0)
        return zip_with(starts, array_append(spans["start"], length(text)), extract_gap)

    return array_join(_let(encode(text, "UTF-32"), extract_gaps), mask)
