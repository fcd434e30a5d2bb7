"""Parse raw chat transcripts into role-labeled turns and render them in a canonical format.

Speaker markers are unreliable: they may be names or bare dashes, be missing, or be quoted inside a turn. A hidden
Markov model (HMM) therefore scores each line's marker and layout, and Viterbi decoding finds the most likely roles for
the whole transcript. A line's hidden state encodes its role and whether it starts or continues a turn.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    lit,
    regexp_replace,
    transform,
)

from fundtrail.llm import arrays
from fundtrail.llm.frames import iter_chunks, text_of, with_arrow_columns

# Standard speaker labels for each role.
ROLE_LABELS = {
    "system": ("system", "instructions"),
    "user": ("user", "human", "customer", "question", "q"),
    "assistant": ("assistant", "ai", "bot", "model", "agent", "answer", "a"),
}
ROLES = tuple(ROLE_LABELS)
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# Matches an optional speaker marker: `Name:`, `### Name:`, `**Name:**`, `[Name]`, `<|Name|>` or a dash.
_LINE_PATTERN = (
    r"(?s)^(?:(?P<opening>(?:#+ |\*\*|\[|<\|?)?)(?P<label>\pL[\pL\d_]{0,19}(?: \d+)?)"
    r"(?P<closing>:\*\*|\*\*:|\]:?|\|?>|:)(?: |$)|(?P<dash>[-—] ))?(?P<body>.*)$"
)
_N_STATES = 2 * len(ROLES)
# Marker IDs after the role labels: the first, second and any later unknown name, a dash, and no marker.
_NAME = len(ROLES)
_DASH = len(ROLES) + 3
_NO_MARKER = len(ROLES) + 4
# Cardinalities of the two line features: the marker with its context, and the size of the block the line starts.
_CONTEXT_SHAPE = (_NO_MARKER + 1, 2, 3, 2)
_N_SIZES = 14
_N_SYMBOLS = int(np.prod(_CONTEXT_SHAPE)) + _N_SIZES


class TranscriptModel(NamedTuple):
    """HMM log probabilities. State `2 * r` starts a turn with role `r`, and state `2 * r + 1` continues it."""

    transitions: (
        np.ndarray
    )  # one row per source state; the last row is the initial distribution
    emissions: np.ndarray  # indexed by [feature value, state]


def fit_transcript_model(examples: DataFrame) -> TranscriptModel:
    """Fit the HMM by counting states and features in labeled transcripts.

    Each example has a `text` and its `turns`, each with a `role` and `first_line`. Lines with null or unknown roles are
    skipped. With no examples, the model relies only on the standard speaker labels.
    """
    turns = col("turns")
    columns = (
        text_of().alias("text"),
        turns["role"].alias("roles"),
        turns["first_line"].alias("first_lines"),
    )
    events_df = (
        examples.select(*columns)
        .mapInArrow(_count_events, "event long, n long")
        .groupBy("event")
        .sum("n")
    )
    counts = _build_prior_counts()
    for event, count in events_df.collect():
        counts.flat[event] += count
    transitions, *features = _split_count_tables(counts)
    with np.errstate(divide="ignore"):
        emissions = np.log(
            np.concatenate([feature / feature.sum(0) for feature in features])
        )
        return TranscriptModel(
            np.log(transitions / transitions.sum(1, keepdims=True)), emissions
        )


def format_chats(transcripts: DataFrame, model: TranscriptModel) -> DataFrame:
    """Add a `turns` column with the parsed turns and a `chat` column with their ChatML rendering.

    Each turn has a `role` and a `text` stripped of its marker and surrounding whitespace. Null or blank transcripts
    produce no turns and an empty chat, and long transcripts are not truncated. Ties go to the role listed first. Rows
    are parsed independently, so duplicates are preserved and empty input gives empty output. Existing `turns` and
    `chat` columns are overwritten.
    """
    fields = "turns array<struct<role: string, text: string>>"
    parsed_df = with_arrow_columns(
        transcripts, lambda texts: [_parse_turns(model, texts)], fields, text_of()
    )
    return parsed_df.withColumn("chat", render_chat(col("turns")))


def render_chat(turns: Column) -> Column:
    """Render turns as ChatML, escaping both control tokens in the text to prevent turn injection."""

    def render_turn(turn: Column) -> Column:
        text = regexp_replace(
            coalesce(turn.text, lit("")), r"<\|(im_start|im_end)\|>", "< |$1|>"
        )
        return concat(lit(TURN_START), turn.role, lit("\n"), text, lit(f"{TURN_END}\n"))

    return array_join(transform(turns, render_turn), "")


class _TranscriptLines:
    """A batch of transcripts split into lines.

    The model uses only non-blank lines: `seen` holds their indices and `bounds` their per-transcript offsets.
    """

    def __init__(self, texts: pa.Array):
        line_lists = pc.split_pattern(pc.replace_substring(texts, "\r\n", "\n"), "\n")
        self.all = line_lists.flatten()
        self.all_bounds = arrays.get_list_offsets(line_lists)
        is_non_blank = _byte_lengths(pc.utf8_trim_whitespace(self.all)) > 0
        self.seen = np.flatnonzero(is_non_blank)
        self.bounds = self.seen.searchsorted(self.all_bounds)
        self.owners = arrays.offsets_to_row_indices(self.bounds)
        self.parts = pc.extract_regex(self.all.take(self.seen), _LINE_PATTERN)

    def features(self) -> np.ndarray:
        """Return two observation symbols per line: marker context and block size bucket."""
        lines = self.all.take(self.seen)
        first_lines = self.bounds[self.owners]
        markers = self._markers()
        delimiters = (self.parts.field(name) for name in ("opening", "closing", "dash"))
        styles, _ = arrays.dictionary_encode(
            pc.binary_join_element_wise(*delimiters, pa.scalar("", lines.type))
        )
        # Type of the previous line: 0 = text, 1 = blank, 2 = start of transcript.
        prev_type = np.where(
            arrays.run_start_mask(self.owners), 2, np.diff(self.seen, prepend=-1) > 1
        )
        fence_counts = arrays.sizes_to_offsets(
            pc.starts_with(lines, "```").to_numpy(zero_copy_only=False)
        )
        in_code = (fence_counts[:-1] - fence_counts[first_lines]) % 2
        matches_first_style = styles == styles[first_lines]
        context = np.ravel_multi_index(
            (markers, matches_first_style, prev_type, in_code), _CONTEXT_SHAPE
        )

        starts = np.flatnonzero(
            (prev_type > 0)
            | ((markers != _NO_MARKER) & matches_first_style & (in_code == 0))
        )
        size_buckets = np.zeros(len(lines), np.int64)
        block_sizes = arrays.row_sums(
            _byte_lengths(lines), np.append(starts, len(lines))
        )
        size_buckets[starts] = np.clip(np.log2(block_sizes), 1, _N_SIZES - 1)
        return np.column_stack([context, _N_SYMBOLS - _N_SIZES + size_buckets])

    def _markers(self) -> np.ndarray:
        labels = pc.utf8_lower(self.parts.field("label"))
        label_ids, unique_labels = arrays.dictionary_encode(labels)
        lookup = {
            label: role
            for role, names in enumerate(ROLE_LABELS.values())
            for label in names
        } | {"": _NO_MARKER}
        markers = np.array(
            [lookup.get(label, _NAME) for label in unique_labels.to_pylist()], np.int64
        )[label_ids]
        markers[_byte_lengths(self.parts.field("dash")) > 0] = _DASH

        named_lines = np.flatnonzero(markers == _NAME)
        rows = self.owners[named_lines]
        _, first_idx, inverse = np.unique(
            rows << 32 | label_ids[named_lines], return_index=True, return_inverse=True
        )
        order = np.sort(first_idx)
        markers[named_lines] += np.minimum(
            order.searchsorted(first_idx[inverse]) - rows[order].searchsorted(rows), 2
        )
        return markers


def _byte_lengths(strings: pa.Array) -> np.ndarray:
    return pc.binary_length(strings).to_numpy()


def _split_count_tables(counts: np.ndarray) -> list[np.ndarray]:
    """Split the stacked count matrix (one column per state) into transition, context and size tables."""
    return np.split(counts, [_N_STATES + 1, len(counts) - _N_SIZES])


def _build_prior_counts() -> np.ndarray:
    """Build pseudocounts for smoothing.

    Every parse stays possible, and a standard label outside a code block starts a turn with that label's role.
    """
    counts = np.full((_N_STATES + 1 + _N_SYMBOLS, _N_STATES), 0.01)
    transitions, contexts, sizes = _split_count_tables(counts)
    contexts = contexts.reshape(*_CONTEXT_SHAPE, _N_STATES)
    transitions[:, 1::2], transitions[:, 0::2], sizes[:] = 0, 1, 1
    contexts[_NO_MARKER, ..., 1::2], contexts[: len(ROLES), :, :, 0] = 1, 1e-6
    for role in range(len(ROLES)):
        transitions[2 * role : 2 * role + 2, 2 * role + 1] = contexts[
            role, :, :, 0, 2 * role
        ] = 1
    return counts


def _count_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count transitions and emissions, keyed by flat index into the stacked matrix (see `_split_count_tables`)."""
    for texts, roles, first_lines in iter_chunks(batch.columns for batch in batches):
        lines = _TranscriptLines(texts)
        states = _get_labeled_states(lines, roles, first_lines)
        prev_states = np.where(
            arrays.run_start_mask(lines.owners), _N_STATES, np.roll(states, 1)
        )
        table_rows = np.column_stack([prev_states, _N_STATES + 1 + lines.features()])
        events = (table_rows * _N_STATES + states[:, None])[
            (table_rows >= 0) & (states[:, None] >= 0)
        ]
        yield pa.record_batch(
            list(np.unique(events, return_counts=True)), ["event", "n"]
        )


def _get_labeled_states(
    lines: _TranscriptLines, roles: pa.Array, first_lines: pa.Array
) -> np.ndarray:
    """Return the state of each non-blank line, or a negative value if it is not in a turn with a known role."""
    rows = arrays.offsets_to_row_indices(arrays.get_list_offsets(roles))
    starts = first_lines.flatten().fill_null(-1).to_numpy()
    in_bounds = (starts >= 0) & (starts < np.diff(lines.all_bounds)[rows])
    role_ids = pc.index_in(roles.flatten(), pa.array(ROLES)).fill_null(-1).to_numpy()
    start_roles = np.full(len(lines.all), -2)
    start_roles[lines.all_bounds[:-1]] = -1
    start_roles[(lines.all_bounds[rows] + starts)[in_bounds]] = role_ids[in_bounds]
    turn_starts = np.maximum.accumulate(
        np.where(start_roles > -2, np.arange(len(start_roles)), 0)
    )[lines.seen]
    return 2 * start_roles[turn_starts] + ~arrays.run_start_mask(turn_starts)


def viterbi(
    transitions: np.ndarray, scores: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Decode the most likely states from emission `scores`, vectorizing each step across all sequences."""
    lengths = np.diff(offsets)
    order = np.argsort(-lengths)
    starts = offsets[order]
    n_active = (-lengths[order]).searchsorted(-np.arange(lengths.max(initial=0) + 1))
    best_scores = scores.copy()
    backpointers = np.zeros(scores.shape, np.int8)
    best_scores[starts[: n_active[0]]] += transitions[-1]
    for step in range(1, len(n_active)):
        idx = starts[: n_active[step]] + step
        path_scores = best_scores[idx - 1, :, None] + transitions[:-1]
        backpointers[idx] = path_scores.argmax(1)
        best_scores[idx] += path_scores.max(1)
    states = best_scores.argmax(1)
    for step in reversed(range(1, len(n_active))):
        idx = starts[: n_active[step]] + step
        states[idx - 1] = backpointers[idx, states[idx]]
    return states


def _parse_turns(model: TranscriptModel, texts: pa.Array) -> pa.Array:
    lines = _TranscriptLines(texts)
    states = viterbi(
        model.transitions, model.emissions[lines.features()].sum(1), lines.bounds
    )
    turn_starts = np.flatnonzero(states % 2 == 0)
    # Strip the marker from each turn's first line. A transcript's leading blank lines are appended to the preceding
    # turn in the batch, where trimming removes them.
    take_indices = np.arange(len(lines.all))
    take_indices[lines.seen[turn_starts]] = len(lines.all) + turn_starts
    bodies = pa.concat_arrays([lines.all, lines.parts.field("body")]).take(take_indices)
    turns = arrays.build_list_array(
        bodies, np.append(lines.seen[turn_starts], len(bodies))
    )
    contents = pc.ascii_trim_whitespace(
        pc.binary_join(turns, pa.scalar("\n", bodies.type))
    )
    turns = pa.StructArray.from_arrays(
        [pa.array(ROLES).take(states[turn_starts] // 2), contents], ["role", "text"]
    )
    return arrays.build_list_array(turns, turn_starts.searchsorted(lines.bounds))
