"""Quality filtering rules with cutoffs calibrated to bound the false rejection rate.

Implements "Learn then Test" (Angelopoulos et al., 2021). The candidate cutoffs are fixed before any
label is seen, so all labels are held out. For each stratum and cutoff combination, an exact binomial
test checks whether the fraction of good documents rejected exceeds ``risk``. A Bonferroni correction
over all strata and combinations controls the family-wise error rate, so selecting the passing
combination with the fewest errors preserves the guarantee. Uses only native Spark expressions.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    exp,
    explode,
    expr,
    flatten,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    log1p,
    min_by,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from claimdesk.llm.expressions import (
    WORD_CHARACTER,
    let,
    text_or_empty,
    split_on_whitespace,
)
from claimdesk.llm.tables import materialise, repartition_small_input, unpack_struct
from claimdesk.operators.joins import lookup

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Regular stratum names are prefixed with "=", so they cannot collide with these sentinels.
_NULL_STRATUM, _POOL = "null", "pool"
_TERMS_PER_CHUNK = 4096


@dataclass(frozen=True)
class Rule:
    """Rejects a document if ``signal`` (SQL over `COUNT_COLUMNS`) exceeds a cutoff. List the loosest cutoff first."""

    name: str
    signal: str
    cutoffs: tuple[float, ...]


RULES = (
    Rule("symbols_per_word", "try_divide(n_symbols, n_words)", (1.0, 0.2, 0.1)),
    Rule("chars_per_word", "try_divide(word_chars, n_words)", (20.0, 12.0, 10.0)),
    Rule("words_per_char", "try_divide(n_words, word_chars)", (1 / 1.5, 1 / 2, 1 / 3)),
    Rule(
        "duplicate_lines_per_word", "try_divide(n_dup_lines, n_words)", (0.2, 0.1, 0.05)
    ),
    Rule("repeated_word_share", "try_divide(n_repeat_words, n_words)", (0.4, 0.3, 0.2)),
)


def add_quality_signals(docs: DataFrame) -> DataFrame:
    """Add `COUNT_COLUMNS` and ``base_failed`` (fewer than 50 words, or over half of them in repeated trigrams).

    ``word_chars`` counts code points in words, ``n_symbols`` counts the characters ``#*$%&|<>``,
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts
    words covered by a trigram that occurs more than once. Null or empty text has zero counts and fails.
    """
    text = text_or_empty()
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_CHARACTER)
    )
    counts = let(
        split_on_whitespace(text),
        lambda words: array(
            size(words),
            length(array_join(words, "")),
            regexp_count(text, lit("[#*$%&|<>]")),
            let(
                non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
            ),
            _count_repeated_words(words),
        ),
    )
    with_counts = repartition_small_input(docs).select(
        struct("*").alias("row"), counts.cast("array<long>").alias("counts")
    )
    count_cols = {name: col("counts")[i] for i, name in enumerate(COUNT_COLUMNS)}
    is_repetitive = (
        100 * count_cols["n_repeat_words"]
        > MAX_REPEATED_PERCENT * count_cols["n_words"]
    )
    return unpack_struct(
        with_counts,
        "row",
        **count_cols,
        base_failed=(count_cols["n_words"] < MIN_WORDS) | is_repetitive,
    )


def calibrate_and_apply_cutoffs(
    signals: DataFrame,
    labels: DataFrame,
    *,
    stratum: str = "source",
    risk: float = 0.05,
    confidence: float = 0.95,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Run `calibrate` and `apply_cutoffs` on the output of `add_quality_signals`, computing it only once."""
    signals = materialise(signals)
    cutoffs = calibrate(
        signals, labels, stratum=stratum, risk=risk, confidence=confidence, rules=rules
    )
    return apply_cutoffs(signals, cutoffs, stratum=stratum, rules=rules)


def calibrate(
    signals: DataFrame,
    labels: DataFrame,
    *,
    stratum: str = "source",
    risk: float = 0.05,
    confidence: float = 0.95,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Return each stratum's ``cutoffs`` (one per rule, null if disabled) and the supporting held-out counts.

    With probability ``confidence``, simultaneously for all strata, the cutoffs reject at most a
    fraction ``risk`` of the good documents that pass the base rules. Strata with too few labels to
    certify this are pooled, and the guarantee applies to the pool. If the pool is also too small,
    it is omitted from the result.

    A document is good if any of its labels has ``quality`` 1 and bad if all have 0. Null labels and
    null IDs are ignored, duplicate rows count once, and ties are broken in favour of the loosest cutoffs.
    """
    if not (0 < risk < 1 and 0.5 <= confidence < 1):
        raise ValueError(
            "risk must lie between 0 and 1, and confidence between 0.5 and 1"
        )
    contingency_table = materialise(
        _build_contingency_table(signals, labels, stratum, rules)
    )
    grid_shape = [len(rule.cutoffs) + 1 for rule in rules]
    num_combinations = math.prod(grid_shape)
    good_counts = contingency_table.groupBy("stratum").agg(
        F.sum("good").alias("n_good")
    )
    alpha = (1 - confidence) / (max(good_counts.count(), 1) * num_combinations)

    has_enough_labels = col("n_good") * math.log1p(-risk) <= math.log(alpha)
    strata = (
        contingency_table.join(good_counts, "stratum")
        .groupBy(
            when(has_enough_labels, col("stratum")).otherwise(_POOL).alias("stratum"),
            "passed",
        )
        .agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
        .groupBy("stratum")
        # The collected list is bounded: a stratum has at most one cell per cutoff combination.
        .agg(
            F.sum("good").alias("n_good"),
            collect_list(struct("passed", "good", "bad")).alias("cells"),
        )
        .withColumn("allowed", binomial_critical_value(col("n_good"), risk, alpha))
    )
    grid_indices = [
        floor(col("number") / math.prod(grid_shape[:i])) % radix
        for i, radix in enumerate(grid_shape)
    ]
    candidates = (
        materialise(strata)
        .withColumn("number", explode(sequence(lit(0), lit(num_combinations - 1))))
        .withColumn("strictness", array(*grid_indices).cast("array<int>"))
        .withColumns(
            {
                "good_rejected": _count_rejected("good"),
                "bad_rejected": _count_rejected("bad"),
            }
        )
        .filter(col("good_rejected") <= col("allowed"))
    )
    strictness = [col("strictness")[i] for i in range(len(rules))]
    cutoffs = array(
        *(
            get(lit(list(rule.cutoffs)), level - 1)
            for rule, level in zip(rules, strictness)
        )
    )
    best_candidate = min_by(
        struct(
            cutoffs.alias("cutoffs"),
            "n_good",
            "allowed",
            "good_rejected",
            "bad_rejected",
        ),
        struct(
            col("good_rejected") - col("bad_rejected"),
            reduce(operator.add, strictness),
            "number",
        ),
    )
    return materialise(
        candidates.groupBy("stratum")
        .agg(best_candidate.alias("chosen"))
        .select("stratum", "chosen.*")
    )


def apply_cutoffs(
    signals: DataFrame,
    cutoffs: DataFrame,
    *,
    stratum: str = "source",
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Add ``kept`` and ``failed_rules``. Strata without cutoffs fall back to the pooled cutoffs, if any."""
    pooled_row = cutoffs.filter(col("stratum") == _POOL).select("cutoffs").first()
    fallback = lit(pooled_row[0] if pooled_row else None).cast("array<double>")
    rows = signals.select(
        struct("*").alias("row"),
        "doc_id",
        "base_failed",
        _stratum_name(stratum),
        array(*(expr(rule.signal) for rule in rules)).alias("values"),
    )
    rows = lookup(
        rows,
        cutoffs.select("stratum", "cutoffs"),
        "stratum",
        spread_by="doc_id",
        measure=False,
    )
    effective_cutoffs = coalesce("cutoffs", fallback)
    violations = (
        when(col("values")[i] > effective_cutoffs[i], rule.name)
        for i, rule in enumerate(rules)
    )
    failed_rules = array_compact(array(*violations))
    return unpack_struct(
        rows,
        "row",
        kept=~col("base_failed") & (size(failed_rules) == 0),
        failed_rules=failed_rules,
    )


def binomial_critical_value(trials: Column, rate: float, alpha: float) -> Column:
    """Return the largest ``k`` with ``P(Binomial(trials, rate) <= k) <= alpha``, or -1 if there is none.

    Requires ``alpha < 0.5``. The CDF is summed term by term in log space, so it is exact for any
    number of trials.
    """
    log_prob_zero = trials * math.log1p(-rate)
    max_k = ceil(trials * rate)

    def make_state(log_pmf: Column, log_cdf: Column, critical_value: Column) -> Column:
        return struct(
            log_pmf.alias("term"),
            log_cdf.alias("total"),
            critical_value.cast("long").alias("allowed"),
        )

    def add_term(acc: Column, k: Column) -> Column:
        log_pmf = (
            acc["term"] + log((trials - k) / (k + 1)) + math.log(rate / (1 - rate))
        )
        log_cdf = acc["total"] + log1p(exp(log_pmf - acc["total"]))
        return make_state(
            log_pmf,
            log_cdf,
            when(acc["total"] <= math.log(alpha), k).otherwise(acc["allowed"]),
        )

    def add_chunk(acc: Column, start: Column) -> Column:
        return aggregate(
            sequence(start, least(start + (_TERMS_PER_CHUNK - 1), max_k)), acc, add_term
        )

    chunk_starts = sequence(lit(0), max_k, lit(_TERMS_PER_CHUNK))
    return aggregate(
        chunk_starts, make_state(log_prob_zero, log_prob_zero, lit(-1)), add_chunk
    )["allowed"]


def _build_contingency_table(
    signals: DataFrame, labels: DataFrame, stratum: str, rules: Sequence[Rule]
) -> DataFrame:
    """Count ``good`` and ``bad`` documents by stratum and by the number of cutoffs ``passed`` for each rule."""
    doc_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("quality").alias("quality"))
    )
    pass_counts = (
        sum((expr(rule.signal) <= cutoff).cast("int") for cutoff in rule.cutoffs)
        for rule in rules
    )
    eligible = signals.filter(~col("base_failed"))
    documents = eligible.select(
        "doc_id", _stratum_name(stratum), array(*pass_counts).alias("passed")
    ).distinct()
    cells = documents.join(doc_labels, "doc_id").groupBy("stratum", "passed")
    return cells.agg(
        F.sum("quality").alias("good"), F.sum(1 - col("quality")).alias("bad")
    )


def _count_rejected(label: str) -> Column:
    """Count the documents with the given label in a row's ``cells`` that are rejected at its ``strictness``."""

    def add_cell(acc: Column, cell: Column) -> Column:
        failures = zip_with(
            "strictness", cell["passed"], lambda required, passed: required > passed
        )
        return acc + when(array_contains(failures, True), cell[label]).otherwise(0)

    return aggregate("cells", lit(0).cast("long"), add_cell)


def _stratum_name(column: str) -> Column:
    return coalesce(
        concat(lit("="), col(column).cast("string")), lit(_NULL_STRATUM)
    ).alias("stratum")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Candidate duplicates are found by hash, which is fast to sort. Only those are compared as text.
    """

    def hash_trigram(word: Column, start: Column) -> Column:
        return (
            shiftleft(F.hash(word, words[start + 1], words[start + 2]).cast("long"), 32)
            + start
        )

    def get_trigram(key: Column) -> Column:
        start = key.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            array_join(F.slice(words, start + 1, 3), " ").alias("text"),
            start.alias("start"),
        )

    keys = transform(F.slice(words, 1, greatest(size(words) - 2, lit(0))), hash_trigram)
    candidates = _filter_duplicates(keys, lambda key: shiftright(key, 32))
    starts = _filter_duplicates(
        transform(candidates, get_trigram), lambda trigram: trigram["text"]
    )["start"]
    return size(
        array_distinct(flatten(transform(starts, lambda i: array(i, i + 1, i + 2))))
    )


def _filter_duplicates(items: Column, key_fn: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Sorting the items must make equal keys adjacent."""

    def find_adjacent_duplicates(ordered: Column) -> Column:
        indices = when(
            size(ordered) > 1, sequence(lit(1), size(ordered) - 1)
        ).otherwise(array())
        dup_indices = F.filter(
            indices, lambda i: key_fn(ordered[i]) == key_fn(ordered[i - 1])
        )
        return transform(
            array_union(dup_indices, transform(dup_indices, lambda i: i - 1)),
            lambda i: ordered[i],
        )

    return let(sort_array(items), find_adjacent_duplicates)
