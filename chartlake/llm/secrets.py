"""Detect credentials in text using known patterns and statistical randomness tests.

Any long run of symbols is a candidate. Its encoding is the smallest alphabet that contains it, and
three tests check whether it could have been drawn uniformly from that alphabet. Names, paths and
other structured strings are rejected; strings indistinguishable from random are reported.
A rejected run, such as a URL, may still contain a key, so its long segments are then tested too.
"""

import math
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.functions.constants import collection_literal
from chartlake.llm.columns import let, null_to_empty, prefix_sums

# Known secret patterns. Their order breaks ties between spans with the same start offset.
SECRET_PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
MIN_ASSIGNED_VALUE_LENGTH = 6
# Possible candidate encodings, smallest alphabet first, each given as its character classes.
ENCODINGS = {
    "hex": (digits, "abcdef"),
    "upper hex": (digits, "ABCDEF"),
    "base32": ("234567", ascii_uppercase),
    "base36": (digits, ascii_lowercase),
    "upper base36": (digits, ascii_uppercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": ("+/" + digits, ascii_uppercase, ascii_lowercase),
    "base64url": ("-_" + digits, ascii_uppercase, ascii_lowercase),
}
RANDOM_KIND = "random"
# The length of an 80-bit secret in base32.
MIN_CANDIDATE_LENGTH = 16
DISMISSAL_RATE = 0.05
_MAX_FULL_WEIGHT_LENGTH = 20
_SPANS_TYPE = "array<struct<start: int, order: int, end: int, value: string>>"


def find_secrets(docs: DataFrame, dismissal_rate: float = DISMISSAL_RATE) -> DataFrame:
    """Return ``doc_id`` and ``spans``, a list of (kind, start, end) sorted by start, for each row.

    Kinds are the keys of ``SECRET_PATTERNS``, each matched leftmost and without overlap, plus
    ``random`` for other strings of at least ``MIN_CANDIDATE_LENGTH`` symbols that pass the
    randomness tests. Offsets are zero-based code points, end exclusive.
    ``dismissal_rate`` bounds the expected fraction of truly random strings among those rejected.

    A null or empty text has no spans. Each text is scanned independently and in full, so null and
    duplicate ids have no effect. Other columns are ignored. Empty input returns no rows.
    """
    text = null_to_empty("text")
    assignment_spans, *other_spans = [
        _find_match_spans(text, SECRET_PATTERNS[kind], order)
        for order, kind in enumerate(SECRET_PATTERNS)
    ]

    def is_long_enough(span: Column) -> Column:
        value = F.regexp_extract(span["value"], SECRET_PATTERNS["assign"], 2)
        return F.length(value) >= MIN_ASSIGNED_VALUE_LENGTH

    # Use one column per step: a single expression would nest too deeply for Spark's analyzer.
    tested = (
        docs.select("doc_id", "text", _find_candidates(text, "+/_-").alias("runs"))
        .withColumn("runs", _apply_benjamini_hochberg(F.col("runs"), dismissal_rate))
        .withColumn(
            "pieces", F.flatten(F.transform("runs.dismissed", _split_candidate))
        )
        .withColumn(
            "pieces",
            _apply_benjamini_hochberg(F.col("pieces"), dismissal_rate)["standing"],
        )
    )
    random_spans = F.concat("runs.standing", _merge_overlapping_spans(F.col("pieces")))
    all_spans = F.sort_array(
        F.concat(F.filter(assignment_spans, is_long_enough), *other_spans, random_spans)
    )
    kinds = F.lit([*SECRET_PATTERNS, RANDOM_KIND])
    spans = F.transform(
        let(all_spans, _drop_covered_random_spans),
        lambda span: F.struct(
            kinds[span["order"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        ),
    )
    return tested.select("doc_id", spans.alias("spans"))


def randomness_p_value(value: Column) -> Column:
    """Return the probability that a random string in the same encoding is at least this structured.

    Fisher's method combines a chi-squared test of symbol counts, a runs test on character classes
    and a serial correlation test. A plain word or number has no encoding and gets 0.
    """
    encodings = collection_literal(
        [_describe_alphabet(classes) for classes in ENCODINGS.values()],
        "array<struct<symbols: string, classes: array<int>, same: double, same_thrice: double>>",
    )
    matching_encodings = F.filter(
        encodings, lambda encoding: F.btrim(value, encoding["symbols"]) == ""
    )

    def compute_p_value(encoding: Column, value_bytes: Column) -> Column:
        def combine_tests(symbols: Column) -> Column:
            alphabet_size = F.length(encoding["symbols"])
            p_values = [
                _uniformity_test(symbols, alphabet_size),
                _runs_test(symbols, encoding),
                _serial_correlation_test(symbols, alphabet_size),
            ]
            neg_log_sum = -sum(F.log(F.greatest(p, F.lit(1e-300))) for p in p_values)
            return let(neg_log_sum, lambda x: F.exp(-x) * (1 + x + x * x / 2))

        def get_symbol_index(position: Column) -> Column:
            return (
                F.instr(
                    encoding["symbols"],
                    F.substring(value_bytes, position, 1).cast("string"),
                )
                - 1
            )

        symbols = F.transform(
            F.sequence(F.lit(1), F.length(value_bytes)), get_symbol_index
        )
        return F.when(encoding.isNotNull(), let(symbols, combine_tests))

    # Cast to binary so even a multi-megabyte blob is indexed in place, not split into characters.
    p_value = F.zip_with(
        F.slice(matching_encodings, 1, 1),
        F.array(value.cast("binary")),
        compute_p_value,
    )[0]
    is_plain = value.rlike("^(?:[0-9+/_-]*|[a-z+/_-]*|[A-Z+/_-]*)$")
    return F.coalesce(F.when(~is_plain, p_value), F.lit(0.0))


def _find_match_spans(text: Column, pattern: str, order: int) -> Column:
    """Return a pattern's match spans, with offsets from prefix sums of match and gap lengths."""

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )

        def build_span(match: Column, end: Column) -> Column:
            return F.struct(end - F.length(match), F.lit(order), end, match)

        ends = F.slice(prefix_sums(lengths), 2, F.size(matches))
        spans = F.when(
            F.size(matches) > 0, F.zip_with(matches, ends, build_span).cast(_SPANS_TYPE)
        )
        return spans.otherwise(F.array().cast(_SPANS_TYPE))

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def _find_candidates(text: Column, separators: str) -> Column:
    """Find long runs of letters, digits and the given separators."""
    return _find_match_spans(
        text,
        f"[A-Za-z0-9{separators}]{{{MIN_CANDIDATE_LENGTH},}}",
        len(SECRET_PATTERNS),
    )


def _split_candidate(run: Column) -> Column:
    """Split a run at the plain words between its separators and return the candidate segments.

    A separator may also be part of a key, so base64 and base64url segments are returned as well as
    those without separators. Segments can overlap.
    """
    delimited = F.regexp_replace(
        run["value"], "(?<![A-Za-z0-9])([a-z]{4,}+)[+/_-]", "$1 "
    )
    delimited = F.regexp_replace(delimited, "[+/_-](?=[a-z]{4,}+(?![A-Z0-9]))", " ")
    base64_segments = F.concat(
        _find_candidates(delimited, "+/"), _find_candidates(delimited, "_-")
    )
    segments = F.concat(
        _find_candidates(delimited, ""),
        F.filter(base64_segments, lambda s: s["value"].rlike("[+/_-]")),
    )

    def to_absolute_span(segment: Column) -> Column:
        start = run["start"] + segment["start"]
        end = run["start"] + segment["end"]
        return F.struct(start, segment["order"], end, segment["value"])

    return F.transform(
        F.filter(segments, lambda s: s["value"] != run["value"]), to_absolute_span
    ).cast(_SPANS_TYPE)


def _merge_overlapping_spans(spans: Column) -> Column:
    """Merge each group of overlapping spans into a single span."""

    def merge_intervals(bounds: Column) -> Column:
        starts, ends = bounds[0], bounds[1]
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (F.get(ends, i - 1) < start)
        )
        merged_ends = F.filter(
            ends, lambda end, i: (i == F.size(ends) - 1) | (end < F.get(starts, i + 1))
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda a, b: F.struct(a, F.lit(len(SECRET_PATTERNS)), b, F.lit("")),
        )

    bounds = F.array(F.sort_array(spans["start"]), F.sort_array(spans["end"]))
    return let(bounds, merge_intervals).cast(_SPANS_TYPE)


def _apply_benjamini_hochberg(candidates: Column, fdr: float) -> Column:
    """Split a text's candidates into ``dismissed`` and ``standing`` by weighted Benjamini-Hochberg.

    The tests have low power on short strings and high power on long ones, so a candidate's share of
    the error budget decreases with its length.
    """

    def add_weighted_p_value(span: Column) -> Column:
        length = F.greatest(F.length(span["value"]), F.lit(_MAX_FULL_WEIGHT_LENGTH))
        weighted_p_value = (
            randomness_p_value(span["value"]) * length / _MAX_FULL_WEIGHT_LENGTH
        )
        return F.struct(weighted_p_value.alias("chance"), span.alias("span"))

    def step_up(ranked: Column) -> Column:
        num_tests = F.size(ranked)
        significant_indices = F.transform(
            ranked, lambda c, i: F.when(c["chance"] <= fdr * (i + 1) / num_tests, i)
        )
        num_rejected = F.coalesce(F.array_max(significant_indices) + 1, F.lit(0))
        return F.struct(
            F.slice(ranked, 1, num_rejected)["span"].alias("dismissed"),
            F.slice(ranked, num_rejected + 1, num_tests)["span"].alias("standing"),
        )

    return let(F.sort_array(F.transform(candidates, add_weighted_p_value)), step_up)


def _drop_covered_random_spans(spans: Column) -> Column:
    """Drop random spans contained in the closest preceding match of any known pattern."""

    def forward_fill_ends(order: Column) -> Column:
        match_counts = prefix_sums(
            F.transform(spans, lambda span: (span["order"] == order).cast("int"))
        )
        ends = F.filter(spans, lambda span: span["order"] == order)["end"]
        return let(
            ends,
            lambda ends: F.transform(
                match_counts, lambda count: F.get(ends, count - 1)
            ),
        )

    def drop_covered(ends: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            previous_ends = [ends[order][i] for order in range(len(SECRET_PATTERNS))]
            return (span["order"] < len(SECRET_PATTERNS)) | (
                F.greatest(F.lit(0), *previous_ends) < span["end"]
            )

        return F.filter(spans, should_keep)

    return let(
        F.transform(F.lit(list(range(len(SECRET_PATTERNS)))), forward_fill_ends),
        drop_covered,
    )


def _describe_alphabet(classes: tuple[str, ...]) -> dict:
    """Return an alphabet with the probabilities that two and three random symbols share a class."""
    symbols = "".join(classes)
    class_probabilities = [len(members) / len(symbols) for members in classes]
    return {
        "symbols": symbols,
        "classes": [
            class_index for class_index, members in enumerate(classes) for _ in members
        ],
        "same": sum(p**2 for p in class_probabilities),
        "same_thrice": sum(p**3 for p in class_probabilities),
    }


def _uniformity_test(symbols: Column, alphabet_size: Column) -> Column:
    """Return the p-value of Pearson's chi-squared test, using the Wilson-Hilferty approximation."""
    length = F.size(symbols)
    degrees_of_freedom = alphabet_size - 1
    sum_of_squares = F.aggregate(
        F.array_distinct(symbols),
        F.lit(0.0),
        lambda acc, s: acc + F.pow(length - F.size(F.array_remove(symbols, s)), 2),
    )
    variance = 2 / (9 * degrees_of_freedom)
    statistic = sum_of_squares * alphabet_size / length - length
    return _normal_tail(
        (F.cbrt(statistic / degrees_of_freedom) - 1 + variance) / F.sqrt(variance)
    )


def _runs_test(symbols: Column, encoding: Column) -> Column:
    """Return the p-value for too few runs of digits, uppercase and lowercase, typical of names."""
    classes = encoding["classes"]
    p_same = encoding["same"]
    num_pairs = F.size(symbols) - 1
    next_symbols = F.slice(symbols, 2, num_pairs)
    num_same = F.size(
        F.filter(next_symbols, lambda s, i: classes[s] == classes[symbols[i]])
    )
    covariance_term = 2 * (num_pairs - 1) * (encoding["same_thrice"] - p_same * p_same)
    return _normal_tail(
        (num_same - num_pairs * p_same)
        / F.sqrt(num_pairs * p_same * (1 - p_same) + covariance_term)
    )


def _serial_correlation_test(symbols: Column, alphabet_size: Column) -> Column:
    """Return the two-sided p-value for lag-1 autocorrelation of the symbol values."""
    mean = (alphabet_size - 1) / 2
    variance = (alphabet_size * alphabet_size - 1) / 12
    num_pairs = F.size(symbols) - 1
    next_symbols = F.slice(symbols, 2, num_pairs)
    products = F.transform(next_symbols, lambda s, i: (s - mean) * (symbols[i] - mean))
    total = F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)
    return 2 * _normal_tail(F.abs(total) / variance / F.sqrt(num_pairs))


def _normal_tail(z_score: Column) -> Column:
    """Return the standard normal upper-tail probability, using Page's approximation (1977)."""
    slope = math.sqrt(8 / math.pi)
    return let(z_score, lambda z: 1 / (1 + F.exp(slope * z * (1 + 0.044715 * z * z))))
