"""Detect and redact secrets using only built-in expressions, without shuffling document text.

Three regexes match known secret formats. Any other long token in a key encoding is treated as a
secret unless the randomness tests show that it isn't random. The significance threshold is set by
the Benjamini-Hochberg procedure over the corpus's distinct tokens, separately for each band
(encoding and length bucket). Where most tokens are ordinary, as short ones are, weak evidence is
enough to classify one as non-secret. Where most are keys, strong evidence is required. In every
band, the expected fraction of keys among tokens classified as non-secret is at most the chosen
false discovery rate.
"""

from collections.abc import Callable
from functools import partial
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeworks.functions.literals import typed_literal
from tapeworks.llm import randomness
from tapeworks.llm.columns import let, running_sums, text_or_empty

SECRET_KINDS = ("assign", "access", "hex", "random")

# Patterns for a credential assignment, a cloud access key id, a long hex string and any long token.
_ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_ACCESS = r"AKIA[A-Z0-9]{16,}"
_HEX = r"[0-9a-f]{24,}"
_TOKEN = r"([A-Za-z0-9+/_-]{20,})={0,2}"
_MIN_VALUE_LENGTH = 6

# Evidence against randomness is -log2(p) in quarter-bit steps, capped at a level that is always
# classified as non-random.
_LEVELS_PER_BIT = 4
_MAX_LEVEL = 256

# Lengths are bucketed into two bands per doubling; lengths of 256 or more share the last band.
_MAX_BAND = 16


def find_secrets(
    docs: DataFrame,
    false_discovery_rate: float = 0.05,
    *,
    whole_assignments: bool = False
) -> DataFrame:
    """Add ``secrets``, a ``(kind, start, end)`` array sorted by start, then ``SECRET_KINDS`` order.

    Offsets are zero-based code points, and the end is exclusive. An assignment's span covers its
    value, which is the part to mask; with ``whole_assignments`` it starts at the name. Spans of
    different kinds may overlap, but a ``random`` span is omitted if a pattern matched exactly the
    same value. Null or empty text has no spans. Duplicate rows get the same spans, and their tokens
    count once towards the thresholds, which require an initial pass over the texts.
    """
    text = text_or_empty()
    thresholds = typed_literal(
        _compute_evidence_thresholds(docs, false_discovery_rate), "map<string, int>"
    )

    def get_value_length(match: Column) -> Column:
        length = F.length(F.regexp_extract(match, _ASSIGN, 2))
        return let(length, lambda length: F.when(length >= _MIN_VALUE_LENGTH, length))

    def get_assignment_length(match: Column) -> Column:
        return F.when(get_value_length(match).isNotNull(), F.length(match))

    def get_length_if_random(match: Column) -> Column:
        def apply_threshold(score: Column) -> Column:
            return F.when(score.level < thresholds[score.band], F.length(match))

        return let(_score_token(F.replace(match, F.lit("="))), apply_threshold)

    def add_random_spans(known_spans: Column) -> Column:
        random_spans = F.array_except(
            _find_spans(text, _TOKEN, get_length_if_random), F.flatten(known_spans)
        )
        assignment_spans = known_spans[0]
        if whole_assignments:
            # Only rescan texts that contain an assignment.
            full_spans = _find_spans(text, _ASSIGN, get_assignment_length)
            assignment_spans = F.when(
                F.size(assignment_spans) > 0, full_spans
            ).otherwise(assignment_spans)
        return F.array(assignment_spans, known_spans[1], known_spans[2], random_spans)

    spans_by_pattern = F.array(
        _find_spans(text, _ASSIGN, get_value_length),
        _find_spans(text, _ACCESS, F.length),
        _find_spans(text, _HEX, F.length),
    )
    return docs.withColumn(
        "secrets", _sort_spans(let(spans_by_pattern, add_random_spans))
    )


def redact_secrets(scanned: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """Replace ``secrets`` in each ``text`` with ``mask``, merging overlapping or adjacent spans.

    Null texts and texts without secrets are unchanged.
    """
    # With starts and ends sorted separately, no span covers the gap from one end to the next start.
    gap_starts = F.concat(F.array(F.lit(0)), F.array_sort("secrets.end"))
    gap_ends = F.concat(F.array_sort("secrets.start"), F.array(F.length("text")))
    gaps = F.zip_with(
        gap_starts,
        gap_ends,
        lambda start, end: F.struct(start.alias("at"), (end - start).alias("size")),
    )
    retained_gaps = F.filter(
        gaps, lambda gap, i: (gap.size > 0) | (i == 0) | (i == F.size("secrets"))
    )

    def apply_mask(chars: Column) -> Column:
        slices = F.transform(
            retained_gaps, lambda gap: F.slice(chars, gap.at + 1, gap.size)
        )
        parts = F.transform(slices, lambda gap_chars: F.array_join(gap_chars, ""))
        return F.array_join(parts, mask)

    redacted = F.when(F.size("secrets") > 0, let(F.split("text", ""), apply_mask))
    return scanned.withColumn("text", F.coalesce(redacted, "text"))


def _find_spans(
    text: Column, pattern: str, get_secret_length: Callable[[Column], Column]
) -> Column:
    """Return the secret spans among a pattern's matches, each packed as ``start << 32 | end``.

    ``get_secret_length`` returns the length of a match's secret suffix, or null if it has none.
    Spark doesn't expose match offsets, so they are derived from cumulative gap and match lengths.
    """

    def encode_span(match: Column, end: Column) -> Column:
        return F.shiftleft((end - get_secret_length(match)).cast("long"), 32) + end

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = F.filter(
            F.zip_with(matches, running_sums(lengths), encode_span),
            lambda s: s.isNotNull(),
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def _sort_spans(spans_by_kind: Column) -> Column:
    def decode_spans(spans: Column, kind_index: Column) -> Column:
        return F.transform(
            spans, lambda s: F.array(F.shiftright(s, 32), kind_index, s % 2**32)
        )

    def to_struct(span: Column) -> Column:
        kind = F.get(typed_literal(SECRET_KINDS, "array<string>"), span[1])
        return F.struct(
            kind.alias("kind"), span[0].alias("start"), span[2].alias("end")
        )

    triples = F.flatten(F.transform(spans_by_kind, decode_spans)).cast(
        "array<array<int>>"
    )
    return F.transform(F.sort_array(triples), to_struct)


def _score_token(token: Column) -> Column:
    """Return a token's ``band`` and evidence ``level``, or null if it matches no key encoding."""

    def compute_score(token: Column, encoding: Column) -> Column:
        band = F.least(F.floor(2 * F.log2(F.length(token) + 0.5)), F.lit(_MAX_BAND))
        # The logarithm of a zero p-value is null, which ``least`` ignores.
        level = F.floor(
            -_LEVELS_PER_BIT * F.log2(randomness.combined_p_value(token, encoding))
        )
        result = F.struct(
            F.concat_ws(" ", encoding, band).alias("band"),
            F.least(level, F.lit(_MAX_LEVEL)).alias("level"),
        )
        return F.when(encoding.isNotNull(), result)

    return let(
        token,
        lambda value: let(
            randomness.detect_encoding(value), partial(compute_score, value)
        ),
    )


def _compute_evidence_thresholds(
    docs: DataFrame, false_discovery_rate: float
) -> dict[str, int]:
    """Compute each band's minimum evidence level for classifying a token as non-random.

    Only a histogram is collected to the driver, with at most one row per encoding, band and level.
    """
    token_array = F.regexp_extract_all(text_or_empty(), F.lit(_TOKEN), 1)
    tokens = docs.select(F.explode(token_array).alias("token"))
    scores = tokens.distinct().select(F.inline(F.array(_score_token(F.col("token")))))
    histogram = (
        scores.filter(F.isnotnull("band")).groupBy("band", "level").count().collect()
    )
    thresholds = {}
    for band, band_rows in groupby(
        sorted(histogram, reverse=True), lambda row: row.band
    ):
        counts = [(level, count) for _, level, count in band_rows]
        total = sum(count for _, count in counts)
        cumulative_count = 0
        thresholds[band] = _MAX_LEVEL
        for level, count in counts:
            cumulative_count += count
            if (
                2 ** (-level / _LEVELS_PER_BIT)
                <= false_discovery_rate * cumulative_count / total
            ):
                thresholds[band] = level
    return thresholds
