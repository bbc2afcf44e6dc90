"""Detect licence notices using a positional inverted index of their rarest words.

The first pass computes the document frequency of each word in the notices. Each notice is then
indexed by its words with the highest inverse document frequency (IDF), along with their offsets. In
the second pass, every indexed word in a text yields a candidate notice and start position. The
notice's other words are checked at their offsets from that position, and its key phrases must
appear nearby. Both passes are DataFrame expressions, and only the counts are shuffled.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm import frames
from tillbook.llm.license_notices import LICENSE_NAMES, NOTICES, LicenseNotice

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_TEMPLATES_TYPE = """array<struct<
    label: string, is_name: boolean, words: array<string>, weights: array<double>,
    required: array<string>, forbidden: array<string>>>"""


@dataclass(frozen=True)
class MatchingConfig:
    """Tolerances for fuzzy notice matching.

    A notice word matches if it is within `slack` words of its expected position. The matched words
    must account for at least `min_score` of the notice's total IDF.
    """

    slack: int = 3
    min_score: float = 0.7


DEFAULT_MATCHING_CONFIG = MatchingConfig()


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[LicenseNotice] = NOTICES,
    names: Mapping[str, str] = LICENSE_NAMES,
    matching: MatchingConfig = DEFAULT_MATCHING_CONFIG,
) -> DataFrame:
    """Annotate each row with the licence mentions and notices found in its full `text`.

    Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased and positions
    starting at 0. Adds `n_words`; the `mentions` of `names` and the matched `notices`, as arrays of
    (`start`, `label`, `score`); the sorted `labels` from both; and the best notice `score` from 0
    to 1, or 0 if no notice matches.

    Null and empty texts have no words. All rows, including duplicates, are returned and count
    toward the document frequencies. Other columns are preserved unless an output column has the
    same name. Empty input gives empty output.
    """
    lowercase_text = frames.lower_ascii(F.coalesce("text", F.lit("")))
    tokenized_df = frames.stash_columns(docs, "text").withColumn(
        "words", F.regexp_extract_all(lowercase_text, F.lit(_WORD_PATTERN), 0)
    )
    all_notices = [
        *(LicenseNotice(label, name, ()) for name, label in names.items()),
        *notices,
    ]
    idf = _compute_idf(
        tokenized_df, {word for notice in all_notices for word in _words(notice.text)}
    )
    templates = [
        _build_template(notice, idf, i < len(names))
        for i, notice in enumerate(all_notices)
    ]
    matches = _match_templates(templates, matching)

    def select_matches(is_name: bool) -> Column:
        valid_matches = F.filter(
            "matches", lambda match: match["holds"] & (match["is_name"] == is_name)
        )
        return F.sort_array(
            F.transform(
                valid_matches, lambda match: match.dropFields("holds", "is_name")
            )
        )

    labels = F.concat(F.col("mentions.label"), F.col("notices.label"))
    scanned_df = (
        tokenized_df.withColumns(
            {"n_words": F.size("words").cast("bigint"), "matches": matches}
        )
        .withColumns(
            {"mentions": select_matches(True), "notices": select_matches(False)}
        )
        .withColumn("labels", F.sort_array(F.array_distinct(labels)))
        .withColumn("score", F.coalesce(F.array_max("notices.score"), F.lit(0.0)))
    )
    return frames.restore_columns(
        scanned_df, docs, "n_words", "mentions", "notices", "labels", "score"
    )


def _words(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.encode().lower().decode())


def _compute_idf(tokenized_df: DataFrame, vocabulary: set[str]) -> dict[str, float]:
    """Compute each word's smoothed IDF over all documents, collecting one count per word."""
    # Words are never empty, so an empty-string sentinel counts the documents in the same pass.
    doc_words = F.array_append(
        F.array_intersect("words", _word_array_literal(vocabulary)), ""
    )
    doc_freqs = dict(
        tokenized_df.select(F.explode(doc_words).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    n_documents = doc_freqs.get("", 0)
    return {
        word: math.log((n_documents + 1) / (doc_freqs.get(word, 0) + 0.5))
        for word in vocabulary
    }


def _word_array_literal(words: Iterable[str]) -> Column:
    return frames.nested_literal(sorted(words), "array<string>")


def _build_template(
    notice: LicenseNotice, idf: Mapping[str, float], is_name: bool
) -> dict:
    words = _words(notice.text)
    total_idf = sum(idf[word] for word in words)
    return {
        "label": notice.label,
        "is_name": is_name,
        "words": words,
        "weights": [idf[word] / total_idf for word in words],
        "required": [f" {' '.join(_words(phrase))} " for phrase in notice.key_phrases],
        "forbidden": [f" {' '.join(_words(phrase))} " for phrase in notice.unless],
    }


def _build_inverted_index(
    templates: list[dict], min_score: float
) -> dict[str, list[int]]:
    """Index enough of each template's rarest words that any match must contain at least one.

    An alignment is encoded as one integer: `start * len(templates) + template_id`. A word's
    postings are the alignments it implies when it occurs at position 0 of a text.
    """
    postings = defaultdict(list)
    for template_id, template in enumerate(templates):
        mismatch_budget = 0 if template["is_name"] else 1 - min_score
        for offset, weight in sorted(
            enumerate(template["weights"]), key=lambda entry: -entry[1]
        ):
            if mismatch_budget >= 0:
                postings[template["words"][offset]].append(
                    template_id - offset * len(templates)
                )
            mismatch_budget -= weight
    return postings


def _match_templates(templates: list[dict], matching: MatchingConfig) -> Column:
    """Look up the text's words in the index and verify each distinct candidate alignment."""
    postings = _build_inverted_index(templates, matching.min_score)
    stride = len(templates)
    index = frames.nested_literal(postings, "map<string, array<bigint>>")

    def lookup_alignments(word: Column, position: Column) -> Column:
        shifted = F.transform(
            index[word], lambda posting: posting + position.cast("bigint") * stride
        )
        return F.when(word.isin(*postings), shifted)

    def decode_alignment(alignment: Column) -> Column:
        template = frames.nested_literal(templates, _TEMPLATES_TYPE)[
            F.pmod(alignment, stride)
        ]
        return template.withField("start", F.floor(alignment / stride).cast("int"))

    alignments = F.array_distinct(
        F.flatten(F.array_compact(F.transform("words", lookup_alignments)))
    )
    verified = F.transform(
        F.transform(alignments, decode_alignment), lambda t: _verify(t, matching)
    )
    return F.when(
        F.arrays_overlap("words", _word_array_literal(postings)), verified
    ).otherwise(F.array())


def _verify(template: Column, matching: MatchingConfig) -> Column:
    """Score a template against the text at its `start`, and set `holds` if it matches."""
    start = template["start"]
    length = F.size(template["words"])
    slack = matching.slack

    def slice_words(first: Column, last: Column) -> Column:
        # Inside a lambda, `slice` would copy the entire word array on every call.
        return F.transform(
            F.sequence(first, last), lambda position: F.get("words", position)
        )

    def score_word(word: Column, offset: Column) -> Column:
        window = slice_words(start + offset - slack, start + offset + slack)
        return F.when(
            F.array_contains(window, word), template["weights"][offset]
        ).otherwise(0.0)

    weights = F.transform(template["words"], score_word)
    score = F.round(
        F.aggregate(weights, F.lit(0.0), lambda total, weight: total + weight), 6
    )
    context_words = slice_words(start - slack, start + length + slack - 1)
    context = F.concat_ws(" ", F.lit(""), context_words, F.lit(""))
    is_notice = (
        F.forall(template["required"], lambda phrase: context.contains(phrase))
        & ~F.exists(template["forbidden"], lambda phrase: context.contains(phrase))
        & (score >= matching.min_score)
    )
    is_exact = slice_words(start, start + length - 1) == template["words"]
    return F.struct(
        F.greatest(start, F.lit(0)).cast("bigint").alias("start"),
        template["label"].alias("label"),
        score.alias("score"),
        template["is_name"].alias("is_name"),
        F.when(template["is_name"], is_exact).otherwise(is_notice).alias("holds"),
    )
