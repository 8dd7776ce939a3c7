"""Text quality rules: threshold definitions compiled into one projection of built-in functions.

Each rule bounds the ratio of two text statistics. The statistics and rule results form a single
column expression, so evaluating a corpus takes one scan with no shuffle or Python UDF.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    btrim,
    coalesce,
    concat_ws,
    get,
    least,
    length,
    lit,
    lower,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from studylake.functions.columns import column
from studylake.llm.columns import (
    WORD_PATTERN,
    evaluate_once,
    columns_except,
    map_ngrams,
    text_or_empty,
    unique_column_name,
    split_words,
)

_REPEAT_NGRAM_SIZE = 5
_SYMBOL_PATTERN = "[#*$%&|<>]"
_BULLET_PATTERN = r"^\s*+[-*•‣◦]\s"
_PUNCTUATION = ".,;:!?\"'()"

# The most common function words in each language.
STOP_WORDS = {
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "en": "the of and to a in is that for it as with was on be by at this from are",
    "es": "de la que el en y a los del se las por un para con no una su al es",
    "fr": "de la le et les des en un du une que est pour qui dans par pas au sur avec",
}


@dataclass(frozen=True)
class QualityRule:
    """A rule requiring the ratio of ``count`` to ``per`` to lie within inclusive bounds.

    Both name fields of :func:`text_counts`; without ``per`` the bounds apply to the raw count.
    Texts with fewer than ``from_words`` words are too short to evaluate and pass, as do null counts.
    """

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None
    from_words: int = 0

    def is_broken(self, counts: Column) -> Column:
        def compare_to_bound(bound: float) -> Column:
            # Use integer arithmetic so a ratio exactly on a bound is never rounded across it.
            numerator, denominator = (
                Fraction(bound).limit_denominator(10**6).as_integer_ratio()
            )
            return (
                counts[self.count] * denominator
                - (counts[self.per] if self.per else 1) * numerator
            )

        too_low = (
            lit(False) if self.at_least is None else compare_to_bound(self.at_least) < 0
        )
        too_high = (
            lit(False) if self.at_most is None else compare_to_bound(self.at_most) > 0
        )
        return (counts["n_words"] >= self.from_words) & (too_low | too_high)


# Always applied: a text that fails any of these is unusable regardless of the other rules.
BASE_RULES = (
    QualityRule("length", "n_words", at_least=10),
    QualityRule("repeated_passages", "n_repeat_words", "n_words", at_most=0.2),
)

PROSE_RULES = (
    QualityRule("word_length", "word_chars", "n_words", at_least=2, at_most=15),
    QualityRule("symbols", "n_symbols", "n_words", at_most=0.1),
    QualityRule("capitals", "n_capitals", "word_chars", at_most=0.5),
    QualityRule("doubled_words", "n_doubled_words", "n_words", at_most=0.3),
    QualityRule("stop_words", "n_stop_words", "n_words", at_least=0.02, from_words=50),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", at_most=0.5),
    QualityRule(
        "bullet_lines", "n_bullet_lines", "n_lines", at_most=0.9, from_words=50
    ),
    QualityRule(
        "ellipsis_lines", "n_ellipsis_lines", "n_lines", at_most=0.5, from_words=50
    ),
)


def evaluate_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    text: str = "text",
    lang: str | None = "lang",
    stop_words: Mapping[str, str] = STOP_WORDS,
) -> DataFrame:
    """Add the :func:`text_counts` fields, ``broken_rules`` (names of failed rules), ``base_failed``
    (any of ``BASE_RULES`` failed) and ``kept`` (all rules passed).

    Each row is evaluated independently on its full text, so duplicate rows get the same result and
    empty input gives empty output. Null text is treated as empty and fails the length rule. The new
    columns overwrite any with the same names; all others pass through unchanged, including nulls.
    """
    result_col = unique_column_name(documents, "verdict")
    evaluated = documents.withColumn(
        result_col, _evaluate_rules(rules, text, lang, stop_words)
    )
    added_cols = evaluated.schema[result_col].dataType.names
    return evaluated.select(*columns_except(documents, added_cols), f"{result_col}.*")


def filter_by_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    text: str = "text",
    lang: str | None = "lang",
    stop_words: Mapping[str, str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, preserving the input schema."""
    return documents.filter(_evaluate_rules(rules, text, lang, stop_words)["kept"])


def _evaluate_rules(
    rules: Sequence[QualityRule],
    text: str,
    lang: str | None,
    stop_words: Mapping[str, str],
) -> Column:
    def apply_rules(counts: Column) -> Column:
        failures = [
            when(rule.is_broken(counts), rule.name) for rule in (*BASE_RULES, *rules)
        ]
        broken_rules = array_compact(array(*failures))
        return (
            counts.withField("broken_rules", broken_rules)
            .withField(
                "base_failed", coalesce(*failures[: len(BASE_RULES)]).isNotNull()
            )
            .withField("kept", size(broken_rules) == 0)
        )

    language = column(lang) if lang else lit(None)
    return evaluate_once(
        text_counts(text_or_empty(text), language.cast("string"), stop_words),
        apply_rules,
    )


def text_counts(
    text: Column, lang: Column, stop_words: Mapping[str, str] = STOP_WORDS
) -> Column:
    """Return a struct of the text statistics that rules can reference.

    - ``n_words``, ``word_chars``: words and their total length in code points.
    - ``n_symbols``, ``n_capitals``: symbols and uppercase letters.
    - ``n_doubled_words``: words equal to the previous word.
    - ``n_repeat_words``: words covered by a 5-gram that occurs more than once in the text.
    - ``n_stop_words``: stop words from any configured language; null if ``lang`` is unsupported.
    - ``n_lines``: lines containing a word. Of these, ``n_dup_lines`` duplicate an earlier line,
      ``n_bullet_lines`` start with a bullet and ``n_ellipsis_lines`` end with an ellipsis.
    """
    all_stop_words = sorted(
        {word for words in stop_words.values() for word in words.split()}
    )
    has_stop_words = lang.isNull() | lang.isin(*stop_words)

    def build_counts(words: Column, lines: Column) -> Column:
        matched_stop_words = F.filter(
            words,
            lambda word: lower(btrim(word, lit(_PUNCTUATION))).isin(all_stop_words),
        )
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_ngram_words(words),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_doubled_words": size(
                F.filter(words, lambda word, i: word == get(words, i - 1))
            ),
            "n_stop_words": when(has_stop_words, size(matched_stop_words)),
            "n_lines": size(lines),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(_BULLET_PATTERN))
            ),
            "n_ellipsis_lines": size(F.filter(lines, _ends_with_ellipsis)),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    nonblank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return evaluate_once(
        split_words(text),
        lambda words: evaluate_once(
            nonblank_lines, lambda lines: build_counts(words, lines)
        ),
    )


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = btrim(line, lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram. Sorting makes duplicates adjacent, so the cost
    is O(n log n) for n words. Most texts skip the sort because their n-gram hashes are unique.
    """

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_ngram = get(sorted_ngrams, i - 1)
            next_ngram = get(sorted_ngrams, i + 1)
            return (ngram["words"] == prev_ngram["words"]) | (
                ngram["words"] == next_ngram["words"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        width = lit(_REPEAT_NGRAM_SIZE)
        increments = transform(
            starts, lambda start, i: least(start - get(starts, i - 1), width)
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    hashes = map_ngrams(words, _REPEAT_NGRAM_SIZE, xxhash64)
    all_unique = evaluate_once(
        hashes, lambda values: size(array_distinct(values)) == size(values)
    )
    indexed_ngrams = transform(
        map_ngrams(words, _REPEAT_NGRAM_SIZE, lambda ngram: concat_ws(" ", ngram)),
        lambda ngram, start: struct(ngram.alias("words"), start.alias("start")),
    )
    starts = evaluate_once(sort_array(indexed_ngrams), find_duplicate_starts)
    return when(all_unique, 0).otherwise(evaluate_once(starts, count_covered_words))
