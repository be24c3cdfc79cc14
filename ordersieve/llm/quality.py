"""Document quality rules recorded in a ledger of failure bitmasks, using only Spark built-ins.

Scanning the text is the expensive step, so each rule is evaluated once and the ledger stores each
document's metrics plus one bit per failed rule. A policy is a mask over these bits. Changing the
policy or measuring a rule's impact then only requires scanning a few integers per document.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersieve.llm.columns import WORD_PATTERN, bind, text_of, with_struct_fields
from ordersieve.sources.workspace import materialize

WINDOW_WORDS = 5

# A text is smaller than 2 GB, so every word index fits in this mask.
_START_MASK = 2**30 - 1

# Patterns for symbol characters and for line prefixes and suffixes.
_SYMBOL_PATTERN = "[#*$%&|<>]"
_BULLET_START_PATTERN = r"^[-*•‣◦▪]\s"
_ELLIPSIS_END_PATTERN = r"(\.\.\.|…)$"
_SENTENCE_END_PATTERN = r"""[.!?"'”»。！？।؟]$"""


@dataclass(frozen=True)
class QualityRule:
    """A check on a document's metrics. Never reuse a `bit`: stored ledgers depend on its meaning."""

    bit: int
    name: str
    fails: Callable[[Column], Column]

    @property
    def mask(self) -> int:
        return 1 << self.bit


def _ratio_above(
    numerator: str, percent: int, denominator: str
) -> Callable[[Column], Column]:
    return lambda metrics: 100 * metrics[numerator] > percent * metrics[denominator]


def _ratio_below(
    numerator: str, percent: int, denominator: str
) -> Callable[[Column], Column]:
    return lambda metrics: 100 * metrics[numerator] < percent * metrics[denominator]


# Most thresholds follow Rae et al. (2021), appendix A, and Penedo et al. (2024), section 3.6.
RULES = (
    QualityRule(0, "too_few_words", lambda metrics: metrics["n_words"] < 10),
    QualityRule(1, "repeated_phrases", _ratio_above("n_repeat_words", 20, "n_words")),
    QualityRule(2, "many_symbols", _ratio_above("n_symbols", 10, "n_words")),
    QualityRule(
        3, "repeated_line_text", _ratio_above("dup_line_chars", 20, "line_chars")
    ),
    QualityRule(4, "tiny_words", _ratio_below("word_chars", 200, "n_words")),
    QualityRule(5, "giant_words", _ratio_above("word_chars", 1500, "n_words")),
    QualityRule(6, "shouting", _ratio_above("n_capitals", 50, "n_letters")),
    QualityRule(7, "few_letters", _ratio_below("n_letters", 35, "word_chars")),
    QualityRule(8, "broken_encoding", _ratio_above("n_broken_chars", 5, "word_chars")),
    QualityRule(9, "short", lambda metrics: metrics["n_words"] < 50),
    QualityRule(10, "repeated_lines", _ratio_above("n_dup_lines", 30, "n_lines")),
    QualityRule(11, "bullet_list", _ratio_above("n_bullet_lines", 90, "n_lines")),
    QualityRule(12, "trailing_off", _ratio_above("n_ellipsis_lines", 30, "n_lines")),
    QualityRule(
        13, "unfinished_lines", _ratio_below("n_finished_lines", 12, "n_lines")
    ),
)


@dataclass(frozen=True)
class QualityPolicy:
    """A published set of rules used to reject documents. Any change requires a new `version`."""

    version: str
    rules: Sequence[QualityRule]

    @property
    def mask(self) -> int:
        return _build_rule_mask(self.rules)

    def keeps(self, entry: Column | DataFrame) -> Column:
        """Return whether a ledger entry passes; fail the query if a required rule was not evaluated."""
        all_evaluated = entry["evaluated_bits"].bitwiseAND(self.mask) == self.mask
        return F.when(
            all_evaluated, entry["failure_bits"].bitwiseAND(self.mask) == 0
        ).otherwise(
            F.raise_error(F.lit(f"the ledger lacks rules of policy {self.version}"))
        )


BASE_POLICY = QualityPolicy("base-1", RULES[:2])
STANDARD_POLICY = QualityPolicy("standard-1", RULES[:9])
STRICT_POLICY = QualityPolicy("strict-1", RULES[:14])


def build_ledger_entry(text: Column, rules: Sequence[QualityRule] = RULES) -> Column:
    """Build a struct of the text's metrics (`measured`), `failure_bits` and `evaluated_bits`."""
    evaluated_bits = F.lit(_build_rule_mask(rules)).cast("long")

    def evaluate_rules(metrics: Column) -> Column:
        bits = [F.when(rule.fails(metrics), rule.mask).otherwise(0) for rule in rules]
        return F.struct(
            metrics.alias("measured"),
            reduce(lambda a, b: a.bitwiseOR(b), bits, F.lit(0).cast("long")).alias(
                "failure_bits"
            ),
            evaluated_bits.alias("evaluated_bits"),
        )

    return bind(bind(text, _compute_text_metrics), evaluate_rules)


def build_ledger(
    docs: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    text: str = "text",
    rules: Sequence[QualityRule] = RULES,
    path: str | None = None,
) -> DataFrame:
    """Materialize each row's `keys` and ledger entry at `path` or in the shared directory.

    Keys are copied unchanged, including nulls and duplicates. All metrics are zero for null or
    empty text, so it fails only the length rules.
    """
    entries = docs.select(
        *keys, F.inline(F.array(build_ledger_entry(text_of(text), rules)))
    )
    return materialize(entries, path)


def apply_policy(
    ledger: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add `kept`, `policy` (the version) and `rejected_by` (the names of the failed policy rules)."""
    failed_rules = [
        F.when(_has_any_bit("failure_bits", rule.mask), rule.name)
        for rule in policy.rules
    ]
    result = F.struct(
        policy.keeps(ledger).alias("kept"),
        F.lit(policy.version).alias("policy"),
        F.concat_ws(",", *failed_rules).alias("rejected_by"),
    )
    return with_struct_fields(ledger, result)


def filter_by_policy(
    docs: DataFrame, policy: QualityPolicy = STANDARD_POLICY, text: str = "text"
) -> DataFrame:
    """Return the rows that pass `policy`, unchanged. Rows with null or empty text are dropped.

    Rules are evaluated inline, because joining a stored ledger would shuffle the text column.
    """
    return docs.filter(
        bind(build_ledger_entry(text_of(text), policy.rules), policy.keeps)
    )


def compute_rule_ablations(
    ledger: DataFrame,
    policy: QualityPolicy = STANDARD_POLICY,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Measure the impact of each rule in `policy`, grouped by the ledger columns in `group_by`.

    `failed_docs` counts documents that fail the rule. `regained_docs` and `regained_words` count
    what removing the rule would recover. `implied_bits` is the mask of policy rules that all the
    failing documents fail, or null if no document fails. A rule that implies another is redundant.
    """
    counts_by_mask = ledger.groupBy(
        *group_by, F.col("failure_bits").bitwiseAND(policy.mask).alias("_bits")
    ).agg(F.count("*").alias("_docs"), F.sum("measured.n_words").alias("_words"))
    rule_structs = [
        F.struct(
            F.lit(rule.name).alias("rule"), F.lit(rule.mask).cast("long").alias("_mask")
        )
        for rule in policy.rules
    ]
    fails_rule = _has_any_bit("_bits", F.col("_mask"))
    is_only_failure = F.col("_bits") == F.col("_mask")
    return (
        counts_by_mask.select("*", F.inline(F.array(*rule_structs)))
        .groupBy(*group_by, "rule")
        .agg(
            F.sum(F.when(fails_rule, F.col("_docs")).otherwise(0)).alias("failed_docs"),
            F.sum(F.when(is_only_failure, F.col("_docs")).otherwise(0)).alias(
                "regained_docs"
            ),
            F.sum(F.when(is_only_failure, F.col("_words")).otherwise(0)).alias(
                "regained_words"
            ),
            F.bit_and(F.when(fails_rule, F.col("_bits"))).alias("implied_bits"),
        )
    )


def compare_policies(
    ledger: DataFrame,
    before: QualityPolicy,
    after: QualityPolicy,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Count documents and words by `kept_before` and `kept_after`, and OR their failure bits."""
    kept_flags = before.keeps(ledger).alias("kept_before"), after.keeps(ledger).alias(
        "kept_after"
    )
    return ledger.groupBy(*group_by, *kept_flags).agg(
        F.count("*").alias("n_docs"),
        F.sum("measured.n_words").alias("n_words"),
        F.bit_or("failure_bits").alias("failure_bits"),
    )


def _has_any_bit(bits_column: str, mask: Column | int) -> Column:
    return F.col(bits_column).bitwiseAND(mask) != 0


def _build_rule_mask(rules: Sequence[QualityRule]) -> int:
    bits = {rule.bit for rule in rules}
    if len(bits) < len(rules) or not bits <= set(range(63)):
        raise ValueError("each rule needs a bit of its own, from 0 to 62")
    return sum(rule.mask for rule in rules)


def _compute_text_metrics(text: Column) -> Column:
    """Compute all text metrics. Lengths are in code points, and lines without words are ignored."""

    def count_chars(char_class: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, f"{char_class}+", ""))

    def sum_lengths(strings: Column) -> Column:
        return F.length(F.concat_ws("", strings))

    def build_metrics(parsed: Column) -> Column:
        words, lines = parsed["words"], parsed["lines"]

        def count_matching_lines(pattern: str) -> Column:
            return F.size(
                F.filter(parsed["edges"], lambda line_ends: line_ends.rlike(pattern))
            )

        metrics = {
            "n_words": F.size(words),
            "word_chars": sum_lengths(words),
            "n_symbols": count_chars(_SYMBOL_PATTERN),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_words_in_repeated_windows(words),
            "n_letters": count_chars(r"[\p{L}\p{M}]"),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_broken_chars": F.length(text)
            - F.length(F.replace(text, F.lit("\ufffd"))),
            "n_lines": F.size(lines),
            "line_chars": sum_lengths(lines),
            "dup_line_chars": sum_lengths(lines) - sum_lengths(F.array_distinct(lines)),
            "n_bullet_lines": count_matching_lines(_BULLET_START_PATTERN),
            "n_ellipsis_lines": count_matching_lines(_ELLIPSIS_END_PATTERN),
            "n_finished_lines": count_matching_lines(_SENTENCE_END_PATTERN),
        }
        return F.struct(
            *[value.cast("long").alias(name) for name, value in metrics.items()]
        )

    def extract_line_ends(line: Column) -> Column:
        """Return the first and last three characters, so patterns need not scan the whole line."""
        trimmed = F.btrim(line, F.lit(" \t\r"))
        return F.concat(
            F.substring(trimmed, 1, 3), F.lit("_"), F.substring(trimmed, -3, 3)
        )

    def tokenize_and_measure(lines: Column) -> Column:
        words = F.array_remove(
            F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), ""
        )
        line_fields = lines.alias("lines"), F.transform(lines, extract_line_ends).alias(
            "edges"
        )
        return bind(F.struct(words.alias("words"), *line_fields), build_metrics)

    return bind(
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        tokenize_and_measure,
    )


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by repeated windows (n-grams), including their first occurrences.

    Each window's hash and start index are packed into one long for fast sorting. Only windows
    that share a hash are then compared as text.
    """

    def count_covered_words(starts: Column) -> Column:
        word_counts = F.transform(
            starts,
            lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(WINDOW_WORDS)),
        )
        return F.aggregate(word_counts, F.lit(0), lambda acc, x: acc + x)

    def combine_hashes(hashes: Column, next_hashes: Column) -> Column:
        return F.zip_with(
            hashes, next_hashes, lambda a, b: F.shiftleft(a, 1).bitwiseXOR(b)
        )

    def pack_windows(word_hashes: Column) -> Column:
        n_windows = F.size(words) - WINDOW_WORDS + 1
        shifted_hashes = (
            F.slice(word_hashes, k + 1, n_windows) for k in range(WINDOW_WORDS)
        )
        # Spark only uses a primitive sort if the array's elements are non-nullable.
        return F.transform(
            reduce(combine_hashes, shifted_hashes),
            lambda window_hash, start: F.coalesce(
                window_hash.bitwiseOR(start), F.lit(0)
            ),
        )

    def unpack_window(packed: Column) -> Column:
        start = packed.bitwiseAND(_START_MASK).cast("int")
        text = F.concat_ws(" ", F.slice(words, start + 1, WINDOW_WORDS))
        return F.struct(packed - start, text.alias("text"), start.alias("start"))

    word_hashes = F.transform(
        words, lambda word: F.xxhash64(word).bitwiseAND(~_START_MASK)
    )
    candidates = _find_duplicates(
        bind(word_hashes, pack_windows),
        lambda a, b: a.bitwiseXOR(b).bitwiseAND(~_START_MASK) == 0,
    )
    duplicates = _find_duplicates(
        F.transform(candidates, unpack_window), lambda a, b: a["text"] == b["text"]
    )
    count = bind(F.sort_array(duplicates["start"]), count_covered_words)
    return F.when(F.size(words) > WINDOW_WORDS, count).otherwise(0)


def _find_duplicates(
    values: Column, is_match: Callable[[Column, Column], Column]
) -> Column:
    """Sort `values` and return those that match an adjacent element according to `is_match`."""

    def filter_adjacent_matches(sorted_values: Column) -> Column:
        return bind(
            F.zip_with(
                sorted_values,
                F.slice(sorted_values, 2, F.size(sorted_values)),
                is_match,
            ),
            lambda matches_next: F.when(
                F.array_contains(matches_next, True),
                F.filter(
                    sorted_values,
                    lambda _, i: F.get(matches_next, i) | F.get(matches_next, i - 1),
                ),
            ).otherwise(F.array()),
        )

    return bind(F.sort_array(values), filter_adjacent_matches)
