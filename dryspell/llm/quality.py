"""Quality filters that compare a document's character and common-word distributions with those of its language.

Only built-in SQL functions are used. The texts are scanned twice, once to find the common words and once to
compute the metrics, and are never shuffled.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    coalesce,
    col,
    explode,
    from_json,
    greatest,
    inline_outer,
    lit,
    log2,
    median,
    size,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from dryspell.llm.rows import materialize
from dryspell.operators.keyed import top_per_key

MAX_LANGUAGES = 1000

_WORD_PATTERN = r"r'[^\x20\x09-\x0D]+'"
_LOWERCASE_PATTERN = r"r'[\p{Ll}\p{Lo}\p{Lm}\p{M}]+'"
# Three more character classes are counted separately: spaces, lowercase or caseless letters, and everything else.
_CHAR_CLASS_PATTERNS = {
    "n_breaks": r"\x09-\x0D",
    "n_capitals": r"\p{Lu}\p{Lt}",
    "n_digits": r"\p{N}",
    "n_stops": r".,;:",
    "n_exclamations": r"!?",
    "n_symbols": r"#*$%&|<>",
}
_NUM_CHAR_CLASSES = len(_CHAR_CLASS_PATTERNS) + 3
_BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_REFERENCES_SCHEMA = "array<struct<lang string, class_shares array<double>, words array<string>, word_shares array<double>>>"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filters.

    A text fails the base rules if it has fewer than `min_words` words, or if more than `max_repeat_percent` of
    them are in repeated trigrams. Otherwise each Jensen-Shannon distance must stay within its limit, which is
    widened by the sampling noise expected for the text's length. A distance check is skipped for texts shorter
    than its guard length.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    common_words: int = 24
    max_class_distance: float = 0.16
    max_word_distance: float = 0.25
    class_guard_chars: int = 200
    word_guard_words: int = 100


@dataclass(frozen=True)
class LanguageReference:
    """Reference distributions for a language. `word_shares` has one entry per word, then one for all other words."""

    lang: str
    class_shares: list[float]
    words: list[str]
    word_shares: list[float]


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    references: Sequence[LanguageReference] | None = None,
) -> DataFrame:
    """Return each row's `doc_id`, base metrics, `base_failed`, `kept`, and distances to its `reference_lang`.

    If `references` is omitted, they are learned from all of `docs`. A document whose `lang` is null or has no
    reference is compared with the nearest one, with ties broken by name. If there are no references, distances are
    null and only the base rules apply. A null text is treated as empty and fails them. Duplicate rows are preserved.
    """
    if references is None:
        metrics_df = _compute_corpus_metrics(docs, rules)
        references = _build_references(metrics_df, rules)
    else:
        metrics_df = materialize(
            _compute_metrics(
                docs,
                [word for reference in references for word in reference.words],
                rules,
            )
        )

    all_refs = from_json(
        lit(json.dumps([asdict(reference) for reference in references])),
        _REFERENCES_SCHEMA,
    )
    lang_refs = F.filter(all_refs, lambda reference: reference.lang == col("lang"))
    nearest = array_min(
        transform(
            when(size(lang_refs) > 0, lang_refs).otherwise(all_refs),
            _reference_distances,
        )
    )
    outlier_conditions = [
        _exceeds_limit_sql(
            "class_distance",
            rules.max_class_distance,
            _NUM_CHAR_CLASSES - 1,
            "n_chars",
            rules.class_guard_chars,
        ),
        _exceeds_limit_sql(
            "word_distance",
            rules.max_word_distance,
            rules.common_words,
            "n_words",
            rules.word_guard_words,
        ),
    ]
    return metrics_df.select("*", inline_outer(array(nearest))).selectExpr(
        "doc_id",
        *_BASE_METRICS,
        "base_failed",
        f"NOT base_failed AND ({' OR '.join(outlier_conditions)}) IS NOT TRUE AS kept",
        "reference_lang",
        "class_distance",
        "word_distance",
    )


def learn_references(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> list[LanguageReference]:
    """Build a reference for each `lang` with at least one text that passes the base rules."""
    return _build_references(_compute_corpus_metrics(docs, rules), rules)


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the Jensen-Shannon distance, from 0 to 1, between two probability arrays that each sum to 1."""
    terms = zip_with(
        left,
        right,
        lambda p, q: when(
            (p > 0) & (q > 0), p * log2(p / (p + q)) + q * log2(q / (p + q))
        ).otherwise(0.0),
    )
    return sqrt(greatest(lit(0.0), 1 + _array_sum(terms) / 2))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _reference_distances(reference: Column) -> Column:
    common_counts = transform(
        reference.words,
        lambda word: coalesce(col("word_counts")[word], lit(0)).cast("double"),
    )
    counts = array_append(common_counts, col("n_words") - _array_sum(common_counts))
    word_shares = transform(counts, lambda count: count / greatest("n_words", lit(1)))
    class_distance = jensen_shannon_distance(
        col("class_shares"), reference.class_shares
    )
    word_distance = jensen_shannon_distance(word_shares, reference.word_shares)
    return struct(
        word_distance.alias("word_distance"),
        class_distance.alias("class_distance"),
        reference.lang.alias("reference_lang"),
    )


def _exceeds_limit_sql(
    distance_col: str,
    limit: float,
    degrees_of_freedom: int,
    length_col: str,
    min_length: int,
) -> str:
    """Build a SQL predicate that checks whether a distance exceeds its limit, allowing for sampling noise.

    A sample of size n diverges from its source distribution by about degrees_of_freedom / (8 n ln 2) bits.
    """
    noise = f"{degrees_of_freedom / (8 * math.log(2))}D / greatest({length_col}, 1)"
    return f"({length_col} >= {min_length} AND {distance_col} > sqrt({limit**2}D + {noise}))"


def _compute_corpus_metrics(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute metrics using the words with the highest document frequency in each language as the vocabulary."""
    labelled_df = docs.where("lang IS NOT NULL")
    doc_words_df = labelled_df.selectExpr(
        "lang",
        f"explode(array_distinct(regexp_extract_all(text, {_WORD_PATTERN}, 0))) AS word",
    )
    top_words_df = top_per_key(
        doc_words_df.groupBy("lang", "word").count(),
        ["lang"],
        ["count DESC", "word"],
        rules.common_words,
    )
    top_words_df = materialize(top_words_df)
    if top_words_df.where("_rank = 1").count() > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
    return materialize(
        _compute_metrics(docs, [row.word for row in top_words_df.collect()], rules)
    )


def _compute_metrics(
    docs: DataFrame, vocabulary: Sequence[str], rules: QualityRules
) -> DataFrame:
    """Compute per-document metrics in steps, so that shared subexpressions are evaluated only once per row."""
    pattern_count_exprs = {
        name: f"length(marks) - length(regexp_replace(marks, r'[{pattern}]+', ''))"
        for name, pattern in _CHAR_CLASS_PATTERNS.items()
    }
    class_counts = [
        "n_chars - n_solid",
        "n_solid - length(marks)",
        *pattern_count_exprs,
        f"length(marks) - {' - '.join(pattern_count_exprs)}",
    ]
    steps = [
        {
            "words": f"regexp_extract_all(text, {_WORD_PATTERN}, 0)",
            "lines": rf"filter(split(text, '\n'), line -> line RLIKE {_WORD_PATTERN})",
            "solid": "replace(text, ' ', '')",
            "n_chars": "length(text)",
        },
        {
            "n_words": "bigint(size(words))",
            "n_dup_lines": "size(lines) - size(array_distinct(lines))",
            "n_solid": "length(solid)",
            "marks": f"regexp_replace(solid, {_LOWERCASE_PATTERN}, '')",
            "common": F.filter(
                "words", lambda word: word.isin(sorted(set(vocabulary)))
            ),
        },
        pattern_count_exprs,
        *_build_repetition_steps(),
        {
            "word_chars": "n_solid - n_breaks",
            "class_shares": f"array({', '.join(f'({count}) / greatest(n_chars, 1)' for count in class_counts)})",
            "word_counts": """map_from_entries(transform(
                array_distinct(common), word -> (word, size(common) - size(array_remove(common, word)))))""",
            "base_failed": f"""n_words < {rules.min_words}
                OR 100L * n_repeat_words > {rules.max_repeat_percent} * n_words""",
        },
    ]
    df = docs.selectExpr("doc_id", "string(lang) AS lang", "coalesce(text, '') AS text")
    for step in steps:
        df = df.withColumns(
            {
                name: F.expr(expr) if isinstance(expr, str) else expr
                for name, expr in step.items()
            }
        )
    base_exprs = [f"bigint({name}) AS {name}" for name in _BASE_METRICS]
    return df.selectExpr(
        "doc_id",
        "lang",
        "xxhash64(text) AS text_hash",
        *base_exprs,
        "base_failed",
        "n_chars",
        "class_shares",
        "word_counts",
    )


def _build_repetition_steps() -> list[dict[str, str]]:
    """Build the steps that count the words in repeated trigrams.

    Candidates are found by sorting trigram hashes, with the position packed into the low 32 bits. Only the
    candidates are compared as strings.
    """
    trigram = "words[i], words[i + 1], words[i + 2]"
    trigram_starts = "slice(words, 1, greatest(size(words) - 2, 0))"
    hashed = f"transform({trigram_starts}, (word, i) -> shiftleft(xxhash64({trigram}), 32) + i)"
    candidates = f"transform({_adjacent_duplicates_sql('hashed', 'shiftright({}, 32)')}, item -> int(item & {2**32 - 1}))"
    repeated = _adjacent_duplicates_sql("spelled", "{}.triple")
    covered_positions = (
        f"flatten(transform({repeated}, item -> array(item.i, item.i + 1, item.i + 2)))"
    )
    return [
        {"hashed": f"sort_array({hashed})"},
        {
            "spelled": f"sort_array(transform({candidates}, i -> struct(concat_ws(' ', {trigram}) AS triple, i AS i)))"
        },
        {"n_repeat_words": f"size(array_distinct({covered_positions}))"},
    ]


def _adjacent_duplicates_sql(array_col: str, key_template: str) -> str:
    key, prev_key, next_key = (
        key_template.format(item)
        for item in ("item", f"get({array_col}, k - 1)", f"get({array_col}, k + 1)")
    )
    return f"filter({array_col}, (item, k) -> {key} = {prev_key} OR {key} = {next_key})"


def _build_references(
    metrics_df: DataFrame, rules: QualityRules
) -> list[LanguageReference]:
    """Build a reference for each language from its deduplicated texts.

    Character classes use the median share, which is robust to low-quality outliers. Shares are rounded first to
    bound the number of distinct values that each median aggregate holds.
    """
    valid_df = metrics_df.where("lang IS NOT NULL AND NOT base_failed AND n_words > 0")
    valid_df = materialize(valid_df.dropDuplicates(["lang", "text_hash"]))
    medians = [
        median(F.round(col("class_shares")[i], 4)) for i in range(_NUM_CHAR_CLASSES)
    ]
    lang_stats_df = valid_df.groupBy("lang").agg(array(*medians), F.sum("n_words"))
    word_counts_df = (
        valid_df.select("lang", explode("word_counts"))
        .groupBy("lang", "key")
        .agg(F.sum("value").alias("uses"))
    )

    counts_by_lang = {}
    for row in top_per_key(
        word_counts_df, ["lang"], ["uses DESC", "key"], rules.common_words
    ).collect():
        counts_by_lang.setdefault(row.lang, {})[row.key] = row.uses
    references = []
    for lang, class_shares, n_words in sorted(lang_stats_df.collect()):
        word_counts = dict(sorted(counts_by_lang.get(lang, {}).items()))
        word_shares = [
            count / n_words
            for count in (*word_counts.values(), n_words - sum(word_counts.values()))
        ]
        references.append(
            LanguageReference(
                lang,
                [share / (sum(class_shares) or 1) for share in class_shares],
                list(word_counts),
                word_shares,
            )
        )
    return references
