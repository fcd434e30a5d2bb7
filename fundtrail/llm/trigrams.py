"""Build a trigram inverted index and search it with Boolean queries derived from regular expressions.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Only lowercased ASCII trigrams are indexed,
so a query returns a superset of the matching documents.
"""

import math
import re
import warnings
from collections.abc import Collection, Iterable, Mapping
from functools import reduce
from re import _parser as regex_syntax
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    inline,
    length,
    lit,
    lower,
    map_from_entries,
    pmod,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    try_element_at,
    xxhash64,
)

from fundtrail.llm.frames import text_of

MAX_EXACT_STRINGS = 16
DOCS_PER_SHARD = 4096
# Overlapping chunks keep the cost per trigram constant regardless of text length.
_CHUNK_PATTERN = r"(?s)(?=(.{3,258})).{1,256}"


class TrigramQuery(NamedTuple):
    """A Boolean query over trigrams and subqueries: AND if `needs_all` is true, otherwise OR."""

    needs_all: bool
    terms: frozenset["str | Query"]

    def trigrams(self) -> set[str]:
        return set().union(
            *(
                {term} if isinstance(term, str) else term.trigrams()
                for term in self.terms
            )
        )


MATCH_ALL = TrigramQuery(True, frozenset())


def regex_to_query(pattern: str) -> TrigramQuery:
    """Build a trigram query that every matching text satisfies, or `MATCH_ALL` if no trigram is required.

    The pattern is analyzed with Python's regex parser but executed by Java. Java-only syntax returns `MATCH_ALL`.
    """
    has_nested_classes = re.search(r"\[\^?\]?[^\]]*\[", re.sub(r"\\.", "x", pattern))
    try:
        with warnings.catch_warnings(action="error"):
            return (
                MATCH_ALL
                if has_nested_classes
                else _to_query(_analyze_sequence(regex_syntax.parse(pattern)))
            )
    except (re.error, FutureWarning):
        return MATCH_ALL


def _and_queries(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    return TrigramQuery(
        True,
        frozenset().union(
            *(query.terms if query.needs_all else {query} for query in queries)
        ),
    )


def _or_queries(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    branches = set(queries)
    # Drop branches that are stricter than another branch, since they add no matches.
    branches -= {
        a
        for a in branches
        for b in branches
        if a.needs_all and b.needs_all and a.terms > b.terms
    }
    if MATCH_ALL in branches:
        return MATCH_ALL
    return (
        branches.pop()
        if len(branches) == 1
        else TrigramQuery(False, frozenset(branches))
    )


def _to_query(known: set[str] | TrigramQuery) -> TrigramQuery:
    """Convert a subpattern's set of exact strings to a query. An existing query is returned unchanged."""
    if isinstance(known, TrigramQuery):
        return known
    return _or_queries(
        TrigramQuery(True, frozenset(text[i : i + 3] for i in range(len(text) - 2)))
        for text in known
    )


def _analyze_sequence(nodes: Iterable[tuple]) -> set[str] | TrigramQuery:
    queries, exact_strings = [], {""}
    for node in nodes:
        node_info = _analyze_node(*node)
        if isinstance(node_info, TrigramQuery):
            queries, exact_strings = [*queries, _to_query(exact_strings), node_info], {
                ""
            }
        elif len(exact_strings) * len(node_info) > MAX_EXACT_STRINGS:
            queries, exact_strings = [*queries, _to_query(exact_strings)], node_info
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in node_info
            }
    return (
        _and_queries([*queries, _to_query(exact_strings)]) if queries else exact_strings
    )


def _analyze_node(opcode, operand) -> set[str] | TrigramQuery:
    match opcode.name:
        case "LITERAL" if operand < 128:
            return {chr(operand).lower()}
        case "RANGE" if operand[1] < 128:
            return {chr(code).lower() for code in range(operand[0], operand[1] + 1)}
        case "SUBPATTERN":
            return _analyze_sequence(operand[-1])
        case "IN":
            return _analyze_alternation([_analyze_node(*member) for member in operand])
        case "BRANCH":
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in operand[1]]
            )
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT":
            min_reps, max_reps, body = operand
            if max_reps <= 3:
                return _analyze_alternation(
                    [
                        _analyze_sequence(list(body) * n)
                        for n in range(min_reps, max_reps + 1)
                    ]
                )
            return _to_query(_analyze_sequence(list(body) * min(min_reps, 3)))
    return MATCH_ALL


def _analyze_alternation(
    branches: list[set[str] | TrigramQuery],
) -> set[str] | TrigramQuery:
    if (
        all(isinstance(b, set) for b in branches)
        and len(merged := set().union(*branches)) <= MAX_EXACT_STRINGS
    ):
        return merged
    return _or_queries(map(_to_query, branches))


def posting_key() -> Column:
    """Return the document key used in posting lists.

    Rows with duplicate or null IDs share postings, which only adds false positives.
    """
    return xxhash64("doc_id")


def build_index(
    docs: DataFrame,
    trigrams: Collection[str] | None = None,
    docs_per_shard: int = DOCS_PER_SHARD,
) -> DataFrame:
    """Build the `postings` list for each `trigram` and document `shard`, optionally restricted to `trigrams`.

    Sharding bounds the size of every posting list, even for a trigram that appears in all documents.
    """
    chunks = explode(
        regexp_extract_all(lower(text_of()), lit(_CHUNK_PATTERN)).cast("array<binary>")
    )
    chunks_df = docs.select(posting_key().alias("key"), chunks.alias("piece"))
    chunks_df = chunks_df.withColumn(
        "place", explode(sequence(lit(1), length("piece") - 2))
    )
    terms_df = chunks_df.selectExpr(
        "key", "cast(substring(piece, place, 3) AS string) AS trigram"
    )
    is_ascii = expr("is_valid_utf8(trigram) AND length(trigram) = 3")
    terms_df = terms_df.filter(
        is_ascii if trigrams is None else col("trigram").isin(sorted(trigrams))
    ).distinct()
    shard = pmod("key", lit(max(math.ceil(docs.count() / docs_per_shard), 1)))
    return terms_df.groupBy("trigram", shard.alias("shard")).agg(
        sort_array(collect_list("key")).alias("postings")
    )


def search_index(index: DataFrame, queries: Mapping[str, TrigramQuery]) -> DataFrame:
    """Return each matching document's `key` and the `names` of the queries it satisfies.

    `queries` must not contain `MATCH_ALL`.
    """
    query_trigrams = sorted(
        set().union(*(query.trigrams() for query in queries.values()))
    )
    postings_map = map_from_entries(collect_list(struct("trigram", "postings")))
    shards_df = (
        index.filter(col("trigram").isin(query_trigrams))
        .groupBy("shard")
        .agg(postings_map.alias("lists"))
    )

    def evaluate(term: str | TrigramQuery) -> Column:
        if isinstance(term, str):
            return coalesce(
                try_element_at("lists", lit(term)), array().cast("array<long>")
            )
        return reduce(
            array_intersect if term.needs_all else array_union,
            map(evaluate, term.terms),
        )

    results = (
        struct(lit(name).alias("name"), evaluate(query).alias("keys"))
        for name, query in queries.items()
    )
    hits_df = shards_df.select(inline(array(*results))).select(
        explode("keys").alias("key"), "name"
    )
    return hits_df.groupBy("key").agg(collect_set("name").alias("names"))
