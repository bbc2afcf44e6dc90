"""Line-level quality filtering: remove low-quality lines, then reject documents that lose too much.

This preserves a good article surrounded by menus or cookie notices, while dropping pages that are
mostly navigation or noise. Each document is evaluated independently, so there is no shuffle.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm import arrays
from tillbook.llm.frames import apply_to_texts, restore_columns, stash_columns

# Phrases that indicate site boilerplate rather than page content.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "share this article",
    "skip to content",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

_SENTENCE_END_PATTERN = r"""[.!?…؟।]["')\]»”’]*(\s|$)|[。！？]"""
_NOISE_PATTERN = r"[!?#*$%&<>~^=@]{2,}"
_MENU_SEPARATOR_PATTERN = r"[|•·›]|\s[>»/]\s"
_SYMBOL_PATTERN = r"[#*$%&|<>]"

_LINE_RULES = ("navigation", "punctuation", "boilerplate")
_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    *(f"n_{rule}_lines" for rule in _LINE_RULES),
    "lost_chars",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules. A line is counted under the first rule it fails:

    - navigation: it has two or more menu separators and at most `menu_item_words` words per item.
    - punctuation: its ratio of symbol runs, such as `!!` or `###`, to words exceeds
      `max_noise_share`, or it has no sentence ending and fewer than `min_fragment_words` words.
    - boilerplate: it duplicates an earlier line, or contains a `boilerplate` phrase and has at most
      `notice_words` words.

    A document is rejected if it has fewer than `min_words` words, if more than
    `max_repeat_percent` of them are in repeated n-grams of `repeat_window` words, or if the failed
    lines contain more than `max_lost_share` of its word characters.
    """

    menu_item_words: int = 4
    max_noise_share: float = 0.3
    min_fragment_words: int = 5
    boilerplate: tuple[str, ...] = BOILERPLATE_PHRASES
    notice_words: int = 25
    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    max_lost_share: float = 0.5


DEFAULT_QUALITY_RULES = QualityRules()


def judge_quality(
    docs: DataFrame, rules: QualityRules = DEFAULT_QUALITY_RULES
) -> DataFrame:
    """Add `clean_text` with failed lines removed, quality metrics and a pass/fail result per row.

    Words are split on ASCII whitespace, and lines on line feeds. The metrics describe the original
    `text`: `n_words`, `word_chars`, `n_symbols`, `n_dup_lines`, `n_repeat_words`, the number of
    lines failing each rule, and their `lost_chars`. `base_failed` flags texts that are too short or
    repetitive, `reject_reason` names the first failed check, and `kept` is true if all checks pass.

    Lines without words never fail. Null text is treated as empty, so it is too short. Texts are
    never truncated. Each row is evaluated independently, regardless of its other columns or any
    duplicates. Other columns are preserved unless an output column has the same name. Empty input
    gives empty output.
    """
    fields = ", ".join(
        ["clean_text: string", *(f"{name}: bigint" for name in _COUNT_COLUMNS)]
    )
    metrics_df = apply_to_texts(
        stash_columns(docs, "text"), partial(_clean_texts, rules=rules), fields
    )
    too_short = F.col("n_words") < rules.min_words
    repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    reason = (
        F.when(too_short, "too short")
        .when(repetitive, "repetitive")
        .when(
            F.col("lost_chars") > rules.max_lost_share * F.col("word_chars"),
            "lost too much",
        )
    )
    status_columns = {
        "base_failed": too_short | repetitive,
        "reject_reason": reason,
        "kept": reason.isNull(),
    }
    return restore_columns(
        metrics_df.withColumns(status_columns),
        docs,
        "clean_text",
        *_COUNT_COLUMNS,
        *status_columns,
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = DEFAULT_QUALITY_RULES
) -> DataFrame:
    """Return the rows that pass `judge_quality`, with the same columns and cleaned `text`."""
    passed_df = judge_quality(stash_columns(docs, "text"), rules).filter("kept")
    return restore_columns(
        passed_df.withColumn("text", F.col("clean_text")), docs, "text"
    )


def _clean_texts(texts: list[bytes], rules: QualityRules) -> pa.StructArray:
    lines_by_text = pc.split_pattern(arrays.as_strings(texts), "\n")
    lines = lines_by_text.flatten()
    text_indices = lines_by_text.value_parent_indices().to_numpy()
    words = arrays.TokenizedTexts(texts)

    line_bytes = pc.binary_length(lines).to_numpy()
    word_offsets = np.searchsorted(
        words.starts, np.cumsum(np.append(0, line_bytes + 1))
    )
    n_words = np.diff(word_offsets)
    word_bytes = np.diff(
        np.cumsum(np.append(0, words.ends - words.starts))[word_offsets]
    )
    word_chars = pc.utf8_length(lines).to_numpy() - (line_bytes - word_bytes)

    is_duplicate = _is_duplicate_line(lines, text_indices) & (n_words > 0)
    failed_rule = np.select(
        _find_line_failures(lines, n_words, is_duplicate, rules), _LINE_RULES, ""
    )
    passed = failed_rule == ""

    def sum_per_text(line_values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, line_values, len(texts)).astype(np.int64)

    clean_lines = arrays.as_lists(
        lines.filter(passed), text_indices[passed], len(texts)
    )
    return arrays.as_structs(
        clean_text=pc.binary_join(clean_lines, "\n"),
        n_words=words.counts,
        word_chars=sum_per_text(word_chars),
        n_symbols=sum_per_text(_count(lines, _SYMBOL_PATTERN)),
        n_dup_lines=sum_per_text(is_duplicate),
        n_repeat_words=_count_repeated_words(words, rules.repeat_window),
        **{
            f"n_{rule}_lines": sum_per_text(failed_rule == rule) for rule in _LINE_RULES
        },
        lost_chars=sum_per_text(word_chars * ~passed),
    )


def _find_line_failures(
    lines: pa.Array, n_words: np.ndarray, is_duplicate: np.ndarray, rules: QualityRules
) -> list[np.ndarray]:
    """Return a boolean mask of failing lines for each rule in `_LINE_RULES`."""
    n_separators = _count(lines, _MENU_SEPARATOR_PATTERN)
    is_menu = (n_separators >= 2) & (
        n_words - n_separators <= rules.menu_item_words * (n_separators + 1)
    )
    is_noisy = _count(lines, _NOISE_PATTERN) > rules.max_noise_share * n_words
    is_short = (n_words > 0) & (n_words < rules.min_fragment_words)
    is_fragment = is_short & ~_match_lines(lines, is_short, _SENTENCE_END_PATTERN)
    boilerplate_pattern = "|".join(map(re.escape, rules.boilerplate))
    is_notice = _match_lines(
        lines,
        (n_words <= rules.notice_words) & bool(boilerplate_pattern),
        f"(?i){boilerplate_pattern}",
    )
    return [is_menu, is_noisy | is_fragment, is_notice | is_duplicate]


def _count(lines: pa.Array, pattern: str) -> np.ndarray:
    return pc.count_substring_regex(lines, pattern).to_numpy()


def _match_lines(lines: pa.Array, mask: np.ndarray, pattern: str) -> np.ndarray:
    is_match = np.zeros(len(lines), bool)
    is_match[mask] = pc.match_substring_regex(lines.filter(mask), pattern)
    return is_match


def _is_duplicate_line(lines: pa.Array, text_indices: np.ndarray) -> np.ndarray:
    line_codes = lines.dictionary_encode().indices.to_numpy()
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[
        np.unique(text_indices * len(lines) + line_codes, return_index=True)[1]
    ] = False
    return is_duplicate


def _count_repeated_words(words: arrays.TokenizedTexts, window: int) -> np.ndarray:
    """Count the words in each text covered by an n-gram that occurs more than once in that text."""
    starts = np.flatnonzero(words.has_room(window))
    keys = arrays.ngram_hashes(words.hashes(), window)[starts] + words.owners[
        starts
    ].view(np.uint64)
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    repeat_starts = starts[order[np.append(duplicate_indices, duplicate_indices + 1)]]
    return words.per_text(
        arrays.range_coverage_mask(
            repeat_starts, repeat_starts + window, len(words.starts)
        )
    )
