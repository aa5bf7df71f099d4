"""Document quality rules, evaluated as a short-circuit cascade.

Evaluation stops at the first rule that rejects a document, so later rules only process documents that
have passed so far. Each rule is profiled on a sample, and the rules are ordered greedily by how many of
the remaining sample documents they reject per second. The order affects the cost and which rule is
reported for a rejection, but never whether a document is kept.
"""

from __future__ import annotations

import string
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from rosterlake.llm.tasks import Columns, filter_texts, map_texts, sanitize_text
from rosterlake.llm.word_lists import WordList
from rosterlake.llm.words import (
    HASH_STEP,
    RaggedArray,
    is_space,
    concat_ranges,
    hash_ngrams,
    hash_words,
)

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
SAMPLE_ROWS = 1000

# Common insults in English, French, German and Spanish.
INSULTS = (
    "clown cretin disgusting dumb fool idiot imbecile jerk loser moron pathetic scum stupid trash worthless "
    "abruti bouffon connard crétin débile imbécile minable ordure salaud stupide "
    "abschaum blödmann depp dumm dummkopf mistkerl schwachkopf trottel versager vollidiot "
    "basura cretino escoria estúpido idiota imbécil inútil payaso perdedor tonto"
).split()

_SAMPLE_FRACTION = 0.25
_SAMPLE_TEXT_BYTES = 1 << 15

Metric = Callable[["Batch"], np.ndarray]


class Batch:
    """A batch of texts with lazily computed, cached word hashes and metrics, e.g. ``batch[n_words]``."""

    def __init__(self, texts: pa.Array) -> None:
        self.texts = texts
        self._words: RaggedArray | None = None
        self._known: dict[Metric, np.ndarray] = {}

    def __getitem__(self, metric: Metric) -> np.ndarray:
        if metric not in self._known:
            self._known[metric] = metric(self)
        return self._known[metric]

    @property
    def words(self) -> RaggedArray:
        """The word hashes of each text."""
        if self._words is None:
            self._words = hash_words(self.texts)
        return self._words

    def where(self, mask: np.ndarray) -> Batch:
        """Filter the batch by a boolean mask, preserving cached word hashes and metrics."""
        filtered = Batch(self.texts.filter(mask))
        filtered._known = {
            metric: values[mask] for metric, values in self._known.items()
        }
        if self._words is not None:
            sizes = self._words.sizes
            filtered._words = RaggedArray.of(
                self._words.values[np.repeat(mask, sizes)], sizes[mask]
            )
        return filtered


def char_count_metric(characters: str) -> Metric:
    """Build a metric that counts occurrences of the given ASCII characters."""
    lookup_table = bytes(chr(byte) in characters for byte in range(256))

    def count_chars(batch: Batch) -> np.ndarray:
        text_bytes = RaggedArray.of_bytes(batch.texts)
        return text_bytes.count(
            np.frombuffer(text_bytes.values.tobytes().translate(lookup_table), bool)
        )

    return count_chars


n_symbols = char_count_metric(SYMBOLS)
n_capitals = char_count_metric(string.ascii_uppercase)
n_non_letters = char_count_metric(string.digits + string.punctuation)


def n_words(batch: Batch) -> np.ndarray:
    """Count the words in each text."""
    return batch.words.sizes


def word_chars(batch: Batch) -> np.ndarray:
    """Count the non-whitespace code points in each text."""
    text_bytes = RaggedArray.of_bytes(batch.texts)
    return pc.utf8_length(batch.texts).to_numpy() - text_bytes.count(
        is_space(text_bytes.values)
    )


def n_lines(batch: Batch) -> np.ndarray:
    """Count the non-blank lines in each text."""
    return batch[_line_counts][:, 0]


def n_dup_lines(batch: Batch) -> np.ndarray:
    """Count the non-blank lines that duplicate an earlier line of the same text."""
    return batch[n_lines] - batch[_line_counts][:, 1]


def n_repeat_words(batch: Batch) -> np.ndarray:
    """Count the words covered by repeated 8-grams in each text, including the first occurrence."""
    ngrams = hash_ngrams(batch.words, REPEAT_WINDOW)
    keys = ngrams.values + ngrams.owners().astype(np.uint64) * HASH_STEP
    order = np.argsort(keys)
    sorted_keys = keys[order]
    duplicate_indices = np.flatnonzero(sorted_keys[1:] == sorted_keys[:-1])
    is_repeated = np.zeros(len(keys), bool)
    is_repeated[order[duplicate_indices]] = is_repeated[
        order[duplicate_indices + 1]
    ] = True
    starts = concat_ranges(batch.words.offsets[:-1], ngrams.sizes)[is_repeated]
    covered_words = np.minimum(
        np.diff(starts, append=len(batch.words.values)), REPEAT_WINDOW
    )
    return RaggedArray.of(covered_words, ngrams.count(is_repeated)).sums()


def n_stutters(batch: Batch) -> np.ndarray:
    """Count the words that repeat the immediately preceding word."""
    return batch.words.count(~batch.words.changes())


def _line_counts(batch: Batch) -> np.ndarray:
    """Return the total and distinct counts of non-blank lines in each text."""
    split_texts = pc.split_pattern(batch.texts, "\n")
    lines = split_texts.flatten()
    line_codes = RaggedArray(
        lines.dictionary_encode().indices.to_numpy(), split_texts.offsets.to_numpy()
    )
    is_non_blank = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0
    non_blank_codes = RaggedArray.of(
        line_codes.values[is_non_blank], line_codes.count(is_non_blank)
    )
    return np.stack([non_blank_codes.sizes, non_blank_codes.distinct().sizes], axis=1)


@dataclass(frozen=True)
class Rule:
    """A named quality check that returns a boolean mask of the rejected texts in a batch."""

    name: str
    rejects: Callable[[Batch], np.ndarray]


def max_percentage_rule(
    name: str, numerator: Metric, max_percent: int, denominator: Metric
) -> Rule:
    """Build a rule that rejects texts where ``numerator`` exceeds ``max_percent`` percent of ``denominator``."""
    return Rule(
        name, lambda batch: 100 * batch[numerator] > max_percent * batch[denominator]
    )


def blocklist_rule(
    name: str, words: Sequence[str], per_thousand: int = 5, certain: Sequence[str] = ()
) -> Rule:
    """Build a rule that rejects texts with a high density of blocklisted words, at least two of them distinct.

    For the high-confidence subset ``certain``, a single repeated word is enough. Two occurrences may
    both be literal uses, so that case requires ten times the density.
    """
    blocklist = WordList(words)
    high_confidence_hashes = blocklist.find(pa.array(certain, pa.string())).values

    def should_reject(batch: Batch) -> np.ndarray:
        matches = blocklist.find(batch.texts)
        threshold = per_thousand * batch[n_words]
        hits = matches.count(np.isin(matches.values, high_confidence_hashes))
        is_repeated = (hits > 2) | ((hits == 2) & (1000 * hits >= 10 * threshold))
        return (is_repeated | (matches.count(matches.changes()) > 1)) & (
            1000 * matches.sizes >= threshold
        )

    return Rule(name, should_reject)


BASE_METRICS: Mapping[str, Metric] = {
    "n_words": n_words,
    "word_chars": word_chars,
    "n_symbols": n_symbols,
    "n_dup_lines": n_dup_lines,
    "n_repeat_words": n_repeat_words,
}

BASE_RULES = (
    Rule("few_words", lambda batch: batch[n_words] < 20),
    max_percentage_rule("repeated_passages", n_repeat_words, 30, n_words),
)


def build_prose_rules(extra_insults: Sequence[str] = ()) -> tuple[Rule, ...]:
    """Build the quality rules for prose, adding ``extra_insults`` to the blocklist."""
    return (
        max_percentage_rule("symbols", n_symbols, 25, n_words),
        max_percentage_rule("repeated_lines", n_dup_lines, 50, n_lines),
        max_percentage_rule("stutter", n_stutters, 30, n_words),
        max_percentage_rule("shouting", n_capitals, 35, word_chars),
        max_percentage_rule("few_letters", n_non_letters, 45, word_chars),
        max_percentage_rule("short_words", n_words, 50, word_chars),
        max_percentage_rule("long_words", word_chars, 1500, n_words),
        blocklist_rule("insults", [*INSULTS, *extra_insults], certain=INSULTS),
    )


PROSE_RULES = build_prose_rules()


@dataclass(frozen=True)
class CascadeStep:
    """A rule in a cascade, with its cost in seconds per document and the fraction of its input it rejects."""

    rule: Rule
    cost: float
    selectivity: float


def plan_cascade(
    docs_df: DataFrame,
    rules: Sequence[Rule],
    output_metrics: Sequence[Metric] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> list[CascadeStep]:
    """Order rules by rejection rate per unit cost. ``output_metrics`` are computed anyway and count as free.

    Samples at most ``sample_rows`` texts of up to 32 KB, scanning only as many partitions as needed.
    Rules that reject no additional sample texts come last, cheapest first.
    """
    sample_df = docs_df.select(sanitize_text()).sample(_SAMPLE_FRACTION, seed=0)
    rows = sample_df.where(octet_length("text") <= _SAMPLE_TEXT_BYTES).take(sample_rows)
    return order_rules(
        pa.array([row.text for row in rows], pa.string()), rules, output_metrics
    )


def order_rules(
    sample: pa.Array, rules: Sequence[Rule], output_metrics: Sequence[Metric] = ()
) -> list[CascadeStep]:
    """Order rules as in ``plan_cascade`` for a given sample. Costs exclude metrics cached by earlier rules."""
    batch = Batch(sample)
    for metric in output_metrics:
        batch[metric]
    remaining_rules, steps = list(rules), []
    while remaining_rules and len(batch.texts):
        candidates = [_profile_rule(rule, batch) for rule in remaining_rules]
        steps.append(
            max(candidates, key=lambda step: (step.selectivity / step.cost, -step.cost))
        )
        remaining_rules.remove(steps[-1].rule)
        batch = batch.where(~steps[-1].rule.rejects(batch))
    return steps + [CascadeStep(rule, 0.0, 0.0) for rule in remaining_rules]


def find_first_rejections(batch: Batch, rules: Sequence[Rule]) -> np.ndarray:
    """Return the index of the first rule that rejects each text, or ``len(rules)`` if none does."""
    first_rejections = np.full(len(batch.texts), len(rules))
    remaining_rows = np.arange(len(first_rejections))
    for rule_index, rule in enumerate(rules):
        if not len(remaining_rows):
            break
        rejected = rule.rejects(batch)
        if rejected.any():
            first_rejections[remaining_rows[rejected]] = rule_index
            remaining_rows = remaining_rows[~rejected]
            batch = batch.where(~rejected)
    return first_rejections


def assess_quality(
    docs_df: DataFrame,
    rules: Sequence[Rule] = PROSE_RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return ``doc_id``, the ``BASE_METRICS``, ``base_failed``, ``kept`` and ``rejected_by`` for each row.

    ``base_failed`` is true if any of the ``BASE_RULES`` rejects the text; they are always part of the
    cascade. Null text has no words and is rejected like empty text. Texts are never truncated. Rows are
    evaluated independently, so duplicate rows and null ids get no special handling. Empty input returns
    no rows.
    """
    metrics = list(BASE_METRICS.values())
    cascade = [
        step.rule
        for step in plan_cascade(docs_df, [*BASE_RULES, *rules], metrics, sample_rows)
    ]
    rule_names = pa.array([*(rule.name for rule in cascade), None])

    def evaluate_batch(texts: pa.Array) -> Columns:
        batch = Batch(texts)
        metric_values = [batch[metric] for metric in metrics]
        base_failed = np.logical_or.reduce([rule.rejects(batch) for rule in BASE_RULES])
        first_rejections = find_first_rejections(batch, cascade)
        return (
            *metric_values,
            base_failed,
            first_rejections == len(cascade),
            rule_names.take(first_rejections),
        )

    metrics_ddl = ", ".join(f"{name} long" for name in BASE_METRICS)
    return map_texts(
        docs_df,
        evaluate_batch,
        f"{metrics_ddl}, base_failed boolean, kept boolean, rejected_by string",
    )


def drop_low_quality(
    docs_df: DataFrame,
    rules: Sequence[Rule] = PROSE_RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return the rows that ``assess_quality`` marks as kept, preserving all input columns."""
    cascade = [
        step.rule
        for step in plan_cascade(docs_df, [*BASE_RULES, *rules], (), sample_rows)
    ]
    return filter_texts(
        docs_df,
        lambda texts: find_first_rejections(Batch(texts), cascade) == len(cascade),
    )


def _profile_rule(rule: Rule, batch: Batch) -> CascadeStep:
    batch_copy = batch.where(np.ones(len(batch.texts), bool))
    start_time = time.thread_time()
    rejected = rule.rejects(batch_copy)
    return CascadeStep(
        rule,
        max(time.thread_time() - start_time, 1e-9) / len(rejected),
        float(rejected.mean()),
    )
