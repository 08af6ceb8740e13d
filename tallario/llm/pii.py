"""Weakly supervised PII detection and redaction. Text is processed using only Spark's built-in functions.

Rules identify some spans by format alone, such as a card number that passes its checksum. Other spans are candidates
that regex, gazetteer and context labelers vote on. Spark counts the vote patterns across the corpus. From those counts,
expectation-maximisation estimates each labeler's reliability, and the resulting soft labels train a logistic span
classifier on the votes and additional hint features. That classifier then runs as a column expression.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallario.functions.sqltext import literals
from tallario.llm.arrays import let, running_sums
from tallario.llm.corpus import text_or_empty
from tallario.llm.label_model import LabelModel, fit_label_model, fit_soft_logistic
from tallario.llm.pii_labelers import (
    HINTS,
    PII_KINDS,
    CANDIDATE_GENERATORS,
    RULES,
    CandidateGenerator,
    Rule,
)

CONTEXT_CHARACTERS = 48


@dataclass(frozen=True)
class SpanClassifier:
    """Classifier for one PII kind, with its label model and ``weights[signal, value + 1]`` for the votes and hints."""

    labelers: LabelModel
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(cls, signals: np.ndarray, counts: np.ndarray) -> SpanClassifier:
        """Fit on the distinct rows of votes and hints, weighted by their counts."""
        votes = signals[:, : -len(HINTS)]
        label_model = fit_label_model(votes, counts)
        log_ratios = np.log(
            label_model.reliabilities[:, 1] / label_model.reliabilities[:, 0]
        )
        bias = np.log(label_model.share / (1 - label_model.share))
        initial_weights = np.concatenate(
            [log_ratios.ravel(), np.zeros(3 * len(HINTS)), [bias]]
        )
        one_hot = (signals[:, :, None] == [-1, 0, 1]).reshape(
            len(signals), len(initial_weights) - 1
        )
        weights = fit_soft_logistic(
            np.c_[one_hot, np.ones(len(signals))],
            label_model.posterior(votes),
            counts,
            initial_weights,
        )
        return cls(label_model, weights[:-1].reshape(-1, 3), float(weights[-1]))

    def accepts(self, signals: Column) -> Column:
        """Return whether a candidate with these votes and hints has a PII probability of at least 0.5."""
        weights = F.expr(f"array({literals(self.weights.ravel())})")
        terms = F.transform(signals, lambda value, i: weights[3 * i + value + 1])
        return F.aggregate(terms, F.lit(self.bias), lambda acc, term: acc + term) >= 0


@dataclass(frozen=True)
class PiiDetector:
    """Detects and redacts PII. Each row is processed independently, regardless of its other columns."""

    classifiers: Mapping[str, SpanClassifier]

    @classmethod
    def fit(cls, docs_df: DataFrame) -> PiiDetector:
        """Fit on all candidates in the ``text`` column. A kind with no candidates keeps its priors.

        The rows collected to the driver are bounded: at most 3 ** 4 vote patterns times 2 ** 4 hint patterns per kind.
        """

        def extract_signals(generator: CandidateGenerator, spans: Column) -> Column:
            return F.transform(
                spans,
                lambda span: _build_struct(
                    kind=F.lit(generator.kind),
                    signals=_compute_signals(generator, span),
                ),
            )

        candidates_df = docs_df.select(
            F.inline(
                _collect_matches(text_or_empty(), CANDIDATE_GENERATORS, extract_signals)
            )
        )
        pattern_counts = sorted(
            candidates_df.groupBy("kind", "signals").count().collect()
        )
        classifiers = {}
        for generator in CANDIDATE_GENERATORS:
            training_rows = [
                [*signals, count]
                for kind, signals, count in pattern_counts
                if kind == generator.kind
            ]
            training_rows = np.array(training_rows, np.int64).reshape(
                -1, len(generator.labelers) + len(HINTS) + 1
            )
            classifiers[generator.kind] = SpanClassifier.fit(
                training_rows[:, :-1], training_rows[:, -1]
            )
        return cls(classifiers)

    def find(self, docs_df: DataFrame) -> DataFrame:
        """Add or replace ``spans``, an array of structs with ``start``, ``end``, ``kind`` and a ``by_rule`` flag.

        Offsets are in code points, zero-based and end-exclusive. Spans are sorted by start, then in ``PII_KINDS``
        order. All rule matches are kept, even if they overlap; an accepted candidate is dropped if the preceding span
        covers it. Null or empty text has no spans.
        """
        return docs_df.withColumn("spans", self._spans(text_or_empty()))

    def redact(self, docs_df: DataFrame) -> DataFrame:
        """Replace each span in ``text`` with its kind, e.g. ``<EMAIL>``, merging overlaps and preserving nulls."""
        text = text_or_empty()
        masked = let(
            self._spans(text),
            lambda spans: F.when(F.size(spans) > 0, _mask_spans(text, spans)),
        )
        return docs_df.withColumn("text", F.coalesce(masked, "text"))

    def _spans(self, text: Column) -> Column:
        def select_accepted_spans(
            source: Rule | CandidateGenerator, spans: Column
        ) -> Column:
            is_candidate = isinstance(source, CandidateGenerator)
            if is_candidate:
                spans = F.filter(
                    spans,
                    lambda span: self.classifiers[source.kind].accepts(
                        _compute_signals(source, span)
                    ),
                )
            else:
                spans = F.filter(spans, lambda span: source.valid(span["text"]))
            sort_fields = {
                "proposed": F.lit(is_candidate),
                "order": F.lit(PII_KINDS.index(source.kind)),
                "kind": F.lit(source.kind),
            }
            return F.transform(
                spans,
                lambda span: _build_struct(
                    start=span["start"], **sort_fields, end=span["end"]
                ),
            )

        def drop_covered_candidates(spans: Column) -> Column:
            def should_keep(span: Column, i: Column) -> Column:
                return (
                    ~span["proposed"]
                    | (i == 0)
                    | (span["end"] > F.get(spans, i - 1)["end"])
                )

            return F.filter(spans, should_keep)

        return F.transform(
            let(
                F.sort_array(
                    _collect_matches(
                        text, (*RULES, *CANDIDATE_GENERATORS), select_accepted_spans
                    )
                ),
                drop_covered_candidates,
            ),
            lambda span: _build_struct(
                start=span["start"],
                end=span["end"],
                kind=span["kind"],
                by_rule=~span["proposed"],
            ),
        )


def _build_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _compute_signals(generator: CandidateGenerator, span: Column) -> Column:
    return F.array(
        *(
            signal(span).cast("int")
            for signal in (*generator.labelers.values(), *HINTS.values())
        )
    )


def _collect_matches(
    text: Column,
    sources: Sequence[Rule | CandidateGenerator],
    transform: Callable[..., Column],
) -> Column:
    """Apply ``transform`` to each source's matches and flatten the results. Skip sources whose prefilter fails."""
    prefilters = list(dict.fromkeys(source.needs for source in sources))

    def match_text(bound_text: Column) -> Column:
        def match_sources(prefilter_hits: Column) -> Column:
            matches = (
                F.when(
                    prefilter_hits[prefilters.index(s.needs)],
                    transform(s, _find_matches(bound_text, s.pattern)),
                )
                for s in sources
            )
            return F.flatten(F.array_compact(F.array(*matches)))

        return let(
            F.array(*(bound_text.rlike(pattern) for pattern in prefilters)),
            match_sources,
        )

    return let(text, match_text)


def _find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches with their offsets and context, or null if there are none.

    Offsets are cumulative sums of the match and gap lengths, because seeking to each offset in UTF-8 would take time
    linear in the text length.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(offset: Column, i: Column) -> Column:
            start = offset + F.length(gaps[i])
            before = F.substring(gaps[i], -CONTEXT_CHARACTERS, CONTEXT_CHARACTERS)
            after = F.substring(gaps[i + 1], 1, 2)
            return _build_struct(
                start=start,
                end=start + F.length(matches[i]),
                text=matches[i],
                before=before,
                after=after,
            )

        lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return F.transform(let(lengths, running_sums), build_span)

    return let(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda matches: F.when(
            F.size(matches) > 0,
            let(F.split(text, pattern), lambda gaps: build_spans(matches, gaps)),
        ),
    )


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders. Fixed-width UTF-32 lets the gaps between them be sliced without scanning."""

    def slice_text(utf32: Column, start: Column, end: Column) -> Column:
        segment = F.substr(
            utf32, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
        )
        # The decoder strips one leading byte-order mark, so prepend one to preserve any BOM in the text itself.
        return F.decode(
            F.concat(F.lit("\ufeff".encode("utf-32-be")), segment), "UTF-32"
        )

    def build_masked_text(utf32: Column, ends: Column) -> Column:
        # With starts and ends sorted independently, a gap occurs wherever a start is at or after the previous end.
        def render_gap_and_mask(span: Column, i: Column) -> Column:
            previous_end = F.coalesce(F.get(ends, i - 1), F.lit(0))
            mask = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
            return F.when(
                span["start"] >= previous_end,
                F.concat(slice_text(utf32, previous_end, span["start"]), mask),
            )

        last_gap = slice_text(utf32, F.element_at(ends, -1), F.length(utf32) / 4)
        return F.concat(
            F.array_join(F.transform(spans, render_gap_and_mask), ""), last_gap
        )

    ends = F.sort_array(spans["end"])
    return let(
        F.encode(text, "UTF-32"),
        lambda utf32: let(
            ends, lambda bound_ends: build_masked_text(utf32, bound_ends)
        ),
    )
