"""License scanning as an exact set-containment join between text blocks and notice templates, in pure Spark SQL.

Blocks overlap by half and are twice as long as the longest template, so every notice fits within one block. Tokens
are ordered by corpus frequency, rarest first. To match a template, a block must share a token with it among the first
few tokens of each (prefix filter), be large enough (length filter), and have enough tokens remaining after the shared
token (positional filter). Candidates are then verified, so there are no false negatives or false positives. The texts
are read once and never shuffled.
"""

from __future__ import annotations

import json
import math
import re
import string
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.llm.license_texts import PHRASES, TEMPLATES
from wattshed.sources.scratch import materialize

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
INDEX_SCHEMA = "array<struct<token: long, template: int, label: string, wanted: array<long>, needed: int>>"


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.9,
) -> DataFrame:
    """Return doc_id, n_words, ``mentions`` and ``notices`` for each input row, with both arrays sorted by position.

    ``mentions`` (word, label) lists phrase matches by zero-based word offset. ``notices`` (word, label, containment)
    lists the blocks, by starting offset, that contain at least ``threshold`` of a template's distinct words. Null and
    empty texts have no words and no matches. Rows with null or duplicate ids are scanned normally, other columns are
    ignored, and empty input returns no rows.
    """
    template_words = [(label, _split_words(text)) for label, text in templates]
    if (
        not phrases
        or not templates
        or not all(words for _, words in template_words)
        or not 0 < threshold <= 1
    ):
        raise ValueError(
            "the scan needs phrases, templates that have words, and a threshold above 0 and up to 1"
        )
    stride = max(len(words) for _, words in template_words)
    vocabulary = sorted({word for _, words in template_words for word in words})

    lowercase_text = F.translate(
        F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    scanned_docs = materialize(
        docs.select(
            "doc_id",
            F.array_remove(F.split(lowercase_text, SEPARATORS), "").alias("words"),
        ).select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            _find_mentions(phrases).alias("mentions"),
            _build_token_blocks(vocabulary, stride).alias("blocks"),
        )
    )
    blocks = scanned_docs.select("row", F.posexplode("blocks").alias("block", "tokens"))
    notice = F.struct(
        (F.col("block").cast("long") * stride).alias("word"), "label", "containment"
    )
    notices = (
        containment_join(blocks, template_words, threshold)
        .groupBy("row")
        .agg(F.sort_array(F.collect_set(notice)).alias("notices"))
    )
    return scanned_docs.join(notices, "row", "left").select(
        "doc_id",
        "n_words",
        "mentions",
        F.coalesce("notices", F.array()).alias("notices"),
    )


def containment_join(
    blocks: DataFrame, templates: Sequence[tuple[str, Sequence[str]]], threshold: float
) -> DataFrame:
    """Join each block of distinct ``tokens`` to the templates it contains, adding template, label and containment."""
    vocabulary = sorted({word for _, words in templates for word in words})
    occurrences = blocks.select(F.explode("tokens").alias("token")).filter(
        F.col("token").isin(vocabulary)
    )
    frequencies = dict(occurrences.groupBy("token").count().collect())
    # A token's rank is its negated position in this list, so rare tokens sort first and common ones are found quickly.
    words_by_frequency = sorted(vocabulary, key=lambda word: -frequencies.get(word, 0))
    ranks = {
        word: -position for position, word in enumerate(words_by_frequency, start=1)
    }

    entries = []
    for template_id, (label, words) in enumerate(templates):
        template_ranks = sorted({ranks[word] for word in words})
        required_overlap = math.ceil(Fraction(str(threshold)) * len(template_ranks))
        entry = {
            "template": template_id,
            "label": label,
            "wanted": template_ranks,
            "needed": required_overlap,
        }
        entries += [
            {"token": token, **entry}
            for token in template_ranks[: len(template_ranks) - required_overlap + 1]
        ]
    prefix_index = blocks.sparkSession.range(1, numPartitions=1).select(
        F.inline(_json_literal(entries, INDEX_SCHEMA))
    )
    min_overlap = min(entry["needed"] for entry in entries)

    token_order = _json_literal(words_by_frequency, "array<string>")
    block_ranks = F.sort_array(
        F.transform("tokens", lambda token: -F.array_position(token_order, token))
    )
    block_size = F.size("ranked")
    overlap = F.array_intersect("ranked", "wanted")
    length_filter = block_size >= F.col("needed")
    positional_filter = block_size - F.col("position") >= F.col("needed")
    is_first_shared_token = F.array_min(overlap) == F.col("token")
    return (
        blocks.filter(F.size("tokens") >= min_overlap)
        .withColumn("ranked", block_ranks)
        .select(
            "*",
            F.posexplode(F.slice("ranked", 1, block_size - min_overlap + 1)).alias(
                "position", "token"
            ),
        )
        .join(F.broadcast(prefix_index), "token")
        .filter(
            length_filter
            & positional_filter
            & is_first_shared_token
            & (F.size(overlap) >= F.col("needed"))
        )
        .select(
            *blocks.columns,
            "template",
            "label",
            (F.size(overlap) / F.size("wanted")).alias("containment"),
        )
    )


def _json_literal(values: list, schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(values)), schema)


def _split_words(text: str) -> list[str]:
    return [
        word for word in re.split(SEPARATORS, text.encode().lower().decode()) if word
    ]


def _find_mentions(phrases: Mapping[str, str]) -> Column:
    def match_phrase(words: list[str], label: str) -> Column:
        starts = F.filter(
            F.sequence(F.lit(0), F.size("words") - 1),
            lambda pos: F.slice("words", pos + 1, len(words)) == F.lit(words),
        )
        matches = F.transform(
            starts,
            lambda pos: F.struct(
                pos.cast("long").alias("word"), F.lit(label).alias("label")
            ),
        )
        return F.when(F.array_contains("words", words[0]), matches).otherwise(F.array())

    return F.sort_array(
        F.concat(
            *(
                match_phrase(_split_words(phrase), label)
                for phrase, label in phrases.items()
            )
        )
    )


def _build_token_blocks(vocabulary: Sequence[str], stride: int) -> Column:
    """Return each block's distinct words, dropping those not in any template since they cannot add to an overlap."""
    return F.transform(
        F.sequence(
            F.lit(1), F.greatest(F.size("words") - stride, F.lit(1)), F.lit(stride)
        ),
        lambda pos: F.array_distinct(
            F.filter(
                F.slice("words", pos, 2 * stride), lambda word: word.isin(vocabulary)
            )
        ),
    )
