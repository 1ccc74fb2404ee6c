"""License detection using the Dice coefficient over word bigrams, in pure Spark SQL and without a shuffle.

Two exact filters prune almost all comparisons. Size filter: sets of sizes ``a`` and ``b`` have a coefficient of at most
``2 min(a, b) / (a + b)``, which rules out templates of the wrong size. Prefix filter: if a matching passage can miss at
most ``k`` of a template's bigrams, it must contain at least one of any ``k + 1``, which form the template's signature.

The size filter also bounds runs of consecutive lines and sentences: a run grows until it is too large for every template.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.functions.arrays import constant_array, let, once
from tallyfold.llm.columns import isolate_columns, null_to_empty, restore_columns
from tallyfold.llm.license_templates import LicenseTemplate, default_templates
from tallyfold.llm.tables import constant_table

# Templates are embedded in the query plan. The full SPDX list is about half of this limit.
MAX_TEMPLATE_CHARACTERS = 10_000_000
# Text that varies between copies of the same license: copyright statements and version formats.
VARIABLE_PARTS = (
    r"(?:copyright|©) (?:\(c\)|©|\d{4})[^.\n]*+|v(?:ersion|\.)?(?=\s?\d)|\.0(?!\d)"
)
SPELLINGS = {"licence": "license", "https:": "http:", " & ": " and "}
PARAGRAPH_BREAK = r"\n[^\p{L}\p{N}]*\n"
SENTENCE_BREAK = r"[.!?]\s"
# Paragraph breaks vary between copies of a notice, so these run lengths are always checked, regardless of the templates.
SHORT_RUNS = range(1, 6)
RUN_TYPE = "struct<match: struct<order: double, license: string, dice: double, shared: int>, first: int, last: int>"
SCAN_STATE_TYPE = (
    "struct<max_size: int, recent: array<string>, runs: array<struct<first: int, size: int>>, "
    f"found: array<{RUN_TYPE}>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    min_dice: float = 0.8,
) -> DataFrame:
    """Add the sorted ``licenses`` detected in each ``text``, and the top-scoring ``license`` with its ``dice``.

    Case, punctuation, comment markers, copyright statements and version formats are normalized. A license may be a
    whole file or one line of a long text, so candidate passages are the full text, each line, each sentence, and each
    run of up to five paragraphs or of as many as a template has. A passage matches its most similar template if their
    Dice coefficient is at least ``min_dice``. A match's score is its shared bigram count times that coefficient. Ties
    are broken alphabetically by license.

    Every run of consecutive lines and sentences is also compared, so a license needs no surrounding blank lines. Among
    overlapping runs only the top-scoring one is kept, because part of one license may resemble another.

    If nothing matches, as for null or empty text, ``licenses`` is empty and the other two columns are null. Texts are
    never truncated, duplicate rows are preserved, and empty input produces empty output.
    """
    if not 0 < min_dice <= 1:
        raise ValueError(
            "The lowest Dice coefficient must lie above 0 and be at most 1."
        )
    compiled = _compile_templates(
        docs.sparkSession, default_templates() if templates is None else templates
    )
    template_array = constant_array(
        compiled,
        "struct<license: string, bigrams: array<string>, required: array<string>>",
    )
    signatures = sorted(
        {
            bigram
            for template in compiled
            for bigram in _signature(template["bigrams"], min_dice)
        }
    )
    vocabulary = sorted(
        {
            bigram
            for template in compiled
            for bigram in template["bigrams"] + template["required"]
        }
    )
    run_lengths = sorted(
        {*SHORT_RUNS, *(template["n_paragraphs"] for template in compiled)}
    )

    def may_match(bigrams: Column) -> Column:
        return F.exists(bigrams, lambda bigram: bigram.isin(signatures))

    def find_matches(text: Column) -> Column:
        def match_candidates(candidates: Column) -> Column:
            bigram_sets = F.transform(
                _extract_passages(text, run_lengths),
                lambda passage: F.array_distinct(_text_bigrams(passage)),
            )
            passage_matches = F.transform(
                F.filter(bigram_sets, may_match),
                lambda bigrams: _find_best_match(bigrams, candidates, min_dice),
            )
            run_matches = _find_matching_runs(text, candidates, min_dice).match
            return F.when(
                F.size(candidates) > 0,
                F.concat(F.array_compact(passage_matches), run_matches),
            )

        def prefilter_and_match(bigrams: Column) -> Column:
            known_bigrams = F.array_distinct(
                F.filter(bigrams, lambda bigram: bigram.isin(vocabulary))
            )
            return F.when(
                may_match(bigrams),
                let(
                    _candidate_templates(known_bigrams, template_array, min_dice),
                    match_candidates,
                ),
            )

        return F.coalesce(let(_text_bigrams(text), prefilter_and_match), F.array())

    matched_df = isolate_columns(docs, "text").withColumn(
        "matches", once(let(_normalize_text(null_to_empty("text")), find_matches))
    )
    best_match = F.array_min(F.transform("matches", _match_sort_key))
    licenses = F.sort_array(F.array_distinct("matches.license"))
    output_columns = {
        "license": best_match.license,
        "dice": best_match.dice,
        "licenses": licenses,
    }
    return restore_columns(
        matched_df.withColumns(output_columns), docs, *output_columns
    )


def _match_sort_key(match: Column) -> Column:
    """Return a sort key that puts the top-scoring match first."""
    order = (-match.shared * match.dice).alias("order")
    return F.struct(order, match.license.alias("license"), match.dice.alias("dice"))


def _candidate_templates(bigrams: Column, templates: Column, min_dice: float) -> Column:
    """Return the templates that some subset of ``bigrams`` would match."""

    def is_candidate(text_bigrams: Column, template: Column) -> Column:
        min_shared = F.size(template.bigrams) * min_dice / (2 - min_dice) - 1e-9
        has_required = F.forall(
            template.required, lambda bigram: F.array_contains(text_bigrams, bigram)
        )
        return has_required & (
            F.size(F.array_intersect(text_bigrams, template.bigrams)) >= min_shared
        )

    return let(
        bigrams,
        lambda text_bigrams: F.filter(
            templates, lambda template: is_candidate(text_bigrams, template)
        ),
    )


def _find_matching_runs(text: Column, templates: Column, min_dice: float) -> Column:
    """Return the best-matching runs of segments, each with its ``match`` and its ``first`` and ``last`` segment index.

    Segments are lines, further split at sentence boundaries. A single pass tracks the ``recent`` distinct bigrams, most
    recent first. The bigrams of a run ending at the current segment are the first ``size`` of these. Runs of equal size
    have identical bigram sets and only the shortest is kept, so the templates bound the number of active runs even for
    repetitive text.
    """

    def make_run(first: Column, size: Column) -> Column:
        return F.struct(first.alias("first"), size.alias("size"))

    def advance_window(state: Column, segment: Column) -> Column:
        def extend_runs(positions: Column) -> Column:
            def count_new_bigrams(run: Column) -> Column:
                return F.size(
                    F.filter(positions, lambda position: ~position.between(1, run.size))
                )

            extended_runs = F.transform(
                state.runs,
                lambda run: make_run(run.first, run.size + count_new_bigrams(run)),
            )
            return F.concat(
                F.array(make_run(segment.number, segment.size)), extended_runs
            )

        def prune_runs(runs: Column) -> Column:
            return F.filter(
                runs,
                lambda r, i: (r.size <= state.max_size)
                & ~r.size.eqNullSafe(F.get(runs, i - 1).size),
            )

        positions = F.transform(
            segment.bigrams, lambda bigram: F.array_position(state.recent, bigram)
        )
        recent = F.slice(
            F.array_union(segment.bigrams, state.recent), 1, state.max_size
        )
        return F.struct(
            recent.alias("recent"),
            let(let(positions, extend_runs), prune_runs).alias("runs"),
        )

    def scan_segment(state: Column, segment: Column) -> Column:
        def update_matches(window: Column, candidates: Column) -> Column:
            def match_run(run: Column) -> Column:
                match = let(
                    F.slice(window.recent, 1, run.size),
                    lambda bigrams: _find_best_match(bigrams, candidates, min_dice),
                )
                return F.struct(
                    match.alias("match"),
                    run.first.alias("first"),
                    segment.number.alias("last"),
                )

            matched_runs = F.filter(
                F.transform(window.runs, match_run), lambda run: run.match.isNotNull()
            )
            return F.when(
                F.size(candidates) > 0, _update_best_runs(state.found, matched_runs)
            ).otherwise(state.found)

        def build_next_state(window: Column) -> Column:
            best_runs = let(
                _candidate_templates(window.recent, templates, min_dice),
                lambda candidates: update_matches(window, candidates),
            )
            return F.struct(state.max_size, window.recent, window.runs, best_runs).cast(
                SCAN_STATE_TYPE
            )

        return let(advance_window(state, segment), build_next_state)

    max_template_size = F.array_max(
        F.transform(templates, lambda template: F.size(template.bigrams))
    )
    max_size = F.least(
        F.floor(max_template_size * (2 - min_dice) / min_dice + 1e-9), F.length(text)
    )
    initial_state = F.struct(max_size, F.array(), F.array(), F.array()).cast(
        SCAN_STATE_TYPE
    )
    return F.aggregate(_split_segments(text), initial_state, scan_segment).found


def _update_best_runs(best_runs: Column, new_runs: Column) -> Column:
    """Merge in the runs ending at the current segment, replacing overlapping runs that rank worse by score, then length.

    Among identical matches, only the first is needed for the result and only the last can overlap a new run. The rest
    are dropped, so the state is no larger for a text with thousands of notices than for one with two.
    """

    def sort_key(run: Column) -> Column:
        return F.struct(
            _match_sort_key(run.match).alias("attested"),
            (run.last - run.first).alias("length"),
        )

    def merge_run(acc: Column, run: Column) -> Column:
        def should_keep(other: Column, index: Column) -> Column:
            is_first = (other.match != run.match) | (
                F.array_position(acc.match, run.match) == index + 1
            )
            return (other.last < run.first) & is_first

        is_dominated = F.exists(
            acc,
            lambda other: (run.first <= other.last)
            & (sort_key(other) <= sort_key(run)),
        )
        return F.when(is_dominated, acc).otherwise(
            F.concat(F.filter(acc, should_keep), F.array(run))
        )

    ranked_runs = F.transform(
        new_runs, lambda run: F.struct(sort_key(run).alias("rank"), run.alias("run"))
    )
    return F.aggregate(F.sort_array(ranked_runs).run, best_runs, merge_run)


def _find_best_match(bigrams: Column, templates: Column, min_dice: float) -> Column:
    """Return the most similar template's ``license``, ``dice`` and ``shared`` bigram count, or null if none matches."""

    def dice(n_shared: Column, template: Column) -> Column:
        return 2 * n_shared / (F.size(bigrams) + F.size(template.bigrams))

    def is_candidate(template: Column) -> Column:
        passes_size_filter = (
            dice(F.least(F.size(bigrams), F.size(template.bigrams)), template)
            >= min_dice
        )
        return passes_size_filter & F.forall(
            template.required, lambda bigram: F.array_contains(bigrams, bigram)
        )

    def compare_template(template: Column) -> Column:
        return let(
            F.size(F.array_intersect(bigrams, template.bigrams)),
            lambda n_shared: F.struct(
                (-dice(n_shared, template)).alias("order"),
                template.license.alias("license"),
                dice(n_shared, template).alias("dice"),
                n_shared.alias("shared"),
            ),
        )

    matches = F.filter(
        F.transform(F.filter(templates, is_candidate), compare_template),
        lambda match: match.dice >= min_dice,
    )
    return F.array_min(matches)


def _compile_templates(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> list[dict]:
    """Convert templates to bigram sets, using the same expressions as for documents."""
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"The templates exceed {MAX_TEMPLATE_CHARACTERS:,} characters; scan for them in parts."
        )
    templates_df = constant_table(spark, templates, *LicenseTemplate._fields).select(
        "license",
        F.array_distinct(_text_bigrams(_normalize_text(F.col("text")))).alias(
            "bigrams"
        ),
        _text_bigrams(_normalize_text(F.col("required"))).alias("required"),
        F.size(
            F.split(
                F.btrim(_normalize_text(F.col("text")), F.lit(" \n")), PARAGRAPH_BREAK
            )
        ).alias("n_paragraphs"),
    )
    return [row.asDict() for row in templates_df.collect() if row.bigrams]


def _signature(bigrams: Sequence[str], min_dice: float) -> list[str]:
    """Select one more bigram than a match can miss. The longest are chosen because they are rare in other text."""
    min_shared = math.ceil(len(bigrams) * min_dice / (2 - min_dice) - 1e-9)
    return sorted(bigrams, key=len, reverse=True)[: len(bigrams) - min_shared + 1]


def _normalize_text(text: Column) -> Column:
    text = F.lower(text)
    for variant, canonical in SPELLINGS.items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))
    return F.regexp_replace(text, VARIABLE_PARTS, " ")


def _extract_passages(text: Column, run_lengths: list[int]) -> Column:
    lengths = F.lit(run_lengths)

    def build_runs(paragraphs: Column) -> Column:
        def build_runs_at(_: Column, index: Column) -> Column:
            return F.transform(
                lengths,
                lambda length: F.array_join(
                    F.slice(paragraphs, index + 1, length), "\n"
                ),
            )

        return F.flatten(F.transform(paragraphs, build_runs_at))

    segments = [
        F.split(text, delimiter)
        for delimiter in (r"\n", SENTENCE_BREAK, rf"\n|{SENTENCE_BREAK}")
    ]
    return F.array_distinct(
        F.concat(
            F.array(text), let(F.split(text, PARAGRAPH_BREAK), build_runs), *segments
        )
    )


def _split_segments(text: Column) -> Column:
    """Split text into segments, each with its ``number`` and distinct ``bigrams``.

    The first ``size`` bigrams lie within the segment, followed by the one that joins it to the previous segment.
    """

    def build_segments(segments: Column) -> Column:
        def build_segment(words: Column, index: Column) -> Column:
            boundary_bigram = F.when(
                index > 0,
                F.array(
                    F.concat_ws(" ", F.element_at(segments[index - 1], -1), words[0])
                ),
            )

            def add_boundary_bigram(inner_bigrams: Column) -> Column:
                bigrams = F.array_union(
                    inner_bigrams, F.coalesce(boundary_bigram, F.array())
                )
                return F.struct(
                    index.alias("number"),
                    F.size(inner_bigrams).alias("size"),
                    bigrams.alias("bigrams"),
                )

            return let(F.array_distinct(_word_bigrams(words)), add_boundary_bigram)

        return F.transform(segments, build_segment)

    segments = F.transform(F.split(text, rf"\n|{SENTENCE_BREAK}"), _words)
    return let(F.filter(segments, lambda words: F.size(words) > 0), build_segments)


def _text_bigrams(text: Column) -> Column:
    return let(_words(text), _word_bigrams)


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), 0)


def _word_bigrams(words: Column) -> Column:
    return F.transform(
        F.slice(words, 2, F.size(words)),
        lambda word, i: F.concat(words[i], F.lit(" "), word),
    )
