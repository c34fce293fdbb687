"""Detectors for sensitive values in free text.

The patterns are possessive and only match from the start of a run of their characters, so a scan takes
linear time and constant stack space regardless of the length of the text or of any run.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.arrays import prefix_scan, running_sums
from rollbook.functions.expressions import (
    ColumnOrName,
    as_column,
    bind,
    first_matching_label,
    full_match,
    record,
)

LIKELIHOODS = ("VERY_UNLIKELY", "UNLIKELY", "POSSIBLE", "LIKELY", "VERY_LIKELY")


@dataclass(frozen=True)
class Detector:
    """A regex ``pattern`` that finds candidates and a ``rate`` function giving each a likelihood, or null to discard.

    ``clue`` is a literal prefilter: texts that don't contain it are skipped without running the pattern.
    """

    pattern: str
    rate: Callable[[Column], Column]
    clue: str = ""


def passes_luhn(digits: Column) -> Column:
    """Return whether a digit string has a valid Luhn check digit."""

    def weight_digit(digit: Column, position: Column) -> Column:
        value = (F.ascii(digit) - ord("0")) * (position % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    weighted_digits = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    return F.aggregate(weighted_digits, F.lit(0), lambda acc, x: acc + x) % 10 == 0


def _score_ip_address(quote: Column) -> Column:
    octet = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return first_matching_label(
        {
            "POSSIBLE": full_match(quote, rf"{octet}(?:\.{octet}){{3}}"),
            "UNLIKELY": full_match(quote, r"[0-9]+(?:\.[0-9]+){3}"),
        }
    )


DETECTORS = {
    "EMAIL_ADDRESS": Detector(
        r"(?:\G|(?<![A-Za-z0-9._+-]))[A-Za-z0-9._+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda quote: F.lit("VERY_LIKELY"),
        clue="@",
    ),
    "PHONE_NUMBER": Detector(
        r"(?:\+1 )?\([0-9]{3}\) [0-9]{3}-[0-9]{4}",
        lambda quote: first_matching_label(
            {"VERY_LIKELY": quote.startswith("+1")}, "LIKELY"
        ),
        clue=") ",
    ),
    "IP_ADDRESS": Detector(
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++)++", _score_ip_address, clue="."
    ),
    "CREDIT_CARD_NUMBER": Detector(
        r"[0-9](?<![0-9]{2})[0-9]{12,18}+(?![0-9])",
        lambda quote: first_matching_label(
            {"LIKELY": passes_luhn(quote)}, "VERY_UNLIKELY"
        ),
    ),
    "AUTH_TOKEN": Detector(r"[0-9a-f]{32,}+", lambda quote: F.lit("POSSIBLE")),
}


def findings(
    text: ColumnOrName,
    info_types: Sequence[str] = (),
    min_likelihood: str = "POSSIBLE",
    excluded_types: Sequence[str] = (),
    measure: Callable[[Column], Column] = F.length,
) -> Column:
    """Return all findings in a text as an array of ``start_pos``, ``info_type``, ``likelihood`` and ``quote``.

    Each info type finds its non-overlapping matches independently; empty ``info_types`` selects all types. Positions
    are zero-based code point offsets unless another ``measure`` is given. Findings are sorted by position and type.
    """
    unknown_types = sorted({*info_types, *excluded_types} - DETECTORS.keys())
    if unknown_types:
        raise ValueError(
            f"unknown info types {unknown_types}; choose from {list(DETECTORS)}"
        )
    if min_likelihood not in LIKELIHOODS:
        raise ValueError(
            f"unknown likelihood {min_likelihood!r}; choose from {list(LIKELIHOODS)}"
        )
    selected_types = [
        name
        for name in dict.fromkeys(info_types or DETECTORS)
        if name not in excluded_types
    ]
    if not selected_types:
        raise ValueError("every info type is excluded")
    accepted_likelihoods = LIKELIHOODS[LIKELIHOODS.index(min_likelihood) :]
    candidates = _find_candidates(
        as_column(text), {name: DETECTORS[name] for name in selected_types}, measure
    )
    return F.sort_array(
        F.filter(
            candidates,
            lambda finding: finding["likelihood"].isin(*accepted_likelihoods),
        )
    )


def redacted(text: ColumnOrName, info_types: Sequence[str] = ()) -> Column:
    """Merge overlapping findings into spans and replace each span in ``text`` with its info type in square brackets.

    A span takes the type of its earliest finding, with ties broken by longest match and then detector order. The
    result also counts the merged spans (``stretches``) and ``removed_chars``. The text is sliced at byte offsets,
    because locating a code point requires scanning from the start and a text may have very many findings.
    """
    text = F.make_valid_utf8(text)

    def to_sortable_span(finding: Column) -> Column:
        rank = F.array_position(F.lit(list(DETECTORS)), finding["info_type"])
        end = finding["start_pos"] + F.octet_length(finding["quote"])
        return record(
            start=finding["start_pos"],
            longest=-end,
            rank=rank,
            end=end,
            info_type=finding["info_type"],
        )

    def build_context(spans: Column) -> Column:
        return record(
            content=text.cast("binary"),
            spans=spans,
            reached=prefix_scan(spans["end"], F.greatest),
        )

    def split_segments(context: Column) -> Column:
        """Return the unredacted segments of the text, each with the placeholder for the span that follows it."""

        def segment_before(start: Column, index: Column, placeholder: Column) -> Column:
            prev_end = F.zeroifnull(F.get(context["reached"], index - 1))
            segment = F.substring(
                context["content"], prev_end + 1, start - prev_end
            ).cast("string")
            return F.when(start >= prev_end, record(kept=segment, mark=placeholder))

        spans = context["spans"]
        segments = F.transform(
            spans,
            lambda span, i: segment_before(
                span["start"], i, F.format_string("[%s]", span["info_type"])
            ),
        )
        return F.array_append(
            F.array_compact(segments),
            segment_before(F.length(context["content"]), F.size(spans), F.lit("")),
        )

    def join_segments(segments: Column) -> Column:
        redacted_text = F.array_join(
            F.transform(segments, lambda s: F.concat(s["kept"], s["mark"])), ""
        )
        removed_chars = F.zeroifnull(
            F.length(text) - F.length(F.array_join(segments["kept"], ""))
        )
        return record(
            text=F.when(text.isNotNull(), redacted_text),
            stretches=F.size(segments) - 1,
            removed_chars=removed_chars,
        )

    sorted_spans = F.sort_array(
        F.transform(
            findings(text, info_types, measure=F.octet_length), to_sortable_span
        )
    )
    return bind(bind(bind(sorted_spans, build_context), split_segments), join_segments)


def _find_candidates(
    text: Column, detectors: Mapping[str, Detector], measure: Callable[[Column], Column]
) -> Column:
    def extract_matches(name: str) -> Column:
        quotes = F.regexp_extract_all(text, F.lit(detectors[name].pattern), 0)
        return record(
            info_type=F.lit(name),
            quotes=F.when(text.contains(detectors[name].clue), quotes),
        )

    def locate_matches(matches: Column) -> Column:
        info_type = matches["info_type"]
        quotes = matches["quotes"]

        def dispatch_by_type(func: Callable[[Detector], Column]) -> Column:
            return F.coalesce(
                *[
                    F.when(info_type == name, func(detector))
                    for name, detector in detectors.items()
                ]
            )

        def build_finding(quote: Column, end: Column) -> Column:
            likelihood = dispatch_by_type(lambda detector: detector.rate(quote))
            return record(
                start_pos=end - measure(quote),
                info_type=info_type,
                likelihood=likelihood,
                quote=quote,
            )

        # Splitting on the pattern yields the gap before each match, from which its offset is derived.
        gaps = F.slice(
            dispatch_by_type(lambda detector: F.split(text, detector.pattern)),
            1,
            F.size(quotes),
        )
        end_offsets = running_sums(
            F.zip_with(gaps, quotes, lambda gap, quote: measure(gap) + measure(quote))
        )
        return F.zip_with(quotes, end_offsets, build_finding)

    matches_by_type = F.filter(
        F.array(*map(extract_matches, detectors)),
        lambda matches: F.size(matches["quotes"]) > 0,
    )
    return F.flatten(F.transform(matches_by_type, locate_matches))
