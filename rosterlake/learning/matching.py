"""Fuzzy matching of employee ids that refer to the same person despite name and birth date typos.

A *spelling* is a (first name, last name, birth date) combination recorded for an id.

A *typo* (agreement level ``slip``) is a single-character insertion, deletion or substitution, or an
adjacent transposition. Candidate pairs may have a typo in both names, or a typo in one name and a wrong
day, month or year of birth. Strings one typo apart share a single-character deletion variant, so variant
hashes serve as blocking keys. Each spelling is paired only with its block's representative, which
connects the block without enumerating all pairs. A spelling has about a hundred variants, so to avoid
shuffling them, spellings are partitioned by the fields that must match and expanded within partitions.

Scoring follows Fellegi and Sunter ("A Theory for Record Linkage", 1969) and is unsupervised:
m-probabilities are estimated from records with the same id, and u-probabilities from unrelated ids.
Agreement on a frequent value, such as a default birth date, gets a low weight.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    dayofmonth,
    exp,
    explode,
    inline,
    levenshtein,
    lit,
    log,
    lower,
    lpad,
    max_by,
    min_by,
    monotonically_increasing_id,
    month,
    octet_length,
    overlay,
    pmod,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    translate,
    when,
    xxhash64,
    year,
)

from rosterlake.functions.columns import all_of
from rosterlake.functions.dates import parse_day_first_date
from rosterlake.functions.text import concat_matching_names
from rosterlake.operators.dedupe import latest_per_key
from rosterlake.operators.shaping import union_all
from rosterlake.operators.skew import find_hot_keys, salted_join
from rosterlake.session import materialize, materialize_with_count, run_concurrently

MATCH_FIELDS = ("first_name", "last_name", "date_of_birth")

# Pseudocounts per agreement level, used to smooth the m- and u-probabilities.
_MATCH_PRIOR_COUNTS = {"same": 17, "slip": 1, "close": 1, "different": 1}
_NON_MATCH_PRIOR_COUNTS = {"same": 1, "slip": 1, "close": 1, "different": 97}
_NON_MATCH_SAMPLING_ROUNDS = 3

# Number of spellings whose variants a single task sorts in memory.
_SPELLINGS_PER_TASK = 20_000

# (1-based position, length) of the day, month and year in a ddMMyyyy birth date.
_DATE_PARTS = ((1, 2), (3, 2), (5, 4))

_ACCENTED = [
    c for c in map(chr, range(0xC0, 0x250)) if len(unicodedata.normalize("NFD", c)) > 1
]
_UNACCENTED = [unicodedata.normalize("NFD", c)[0] for c in _ACCENTED]

AgreementCounts = Counter[tuple[str, str]]


def match_people(
    records: DataFrame, max_spellings: int = 10, min_mode_ratio: float = 0.1
) -> DataFrame:
    """Return candidate id pairs from raw employee records, with a match ``score`` from 0 to 1.

    Each pair appears once, smaller id first, with its best matching spellings and the mismatched fields
    in ``differ_in``. ``shared_id`` flags pairs in which an id is used by many people: it has more than
    ``max_spellings`` spellings, and the most frequent covers less than ``min_mode_ratio`` of its records.
    Shared ids are scored like any other, but are excluded when estimating the m-probabilities.
    """
    spellings = _aggregate_spellings(records, max_spellings, min_mode_ratio)
    people = spellings.where((col("spelling") == col("usual")) & ~col("shared"))
    population = max(people.count(), 2)
    candidates, match_counts, non_match_counts = run_concurrently(
        records.sparkSession,
        lambda: materialize(_candidates(spellings)),
        lambda: _count_agreements(_build_match_pairs(spellings)),
        lambda: _count_agreements(_sample_non_match_pairs(people, population)),
    )
    num_exact = candidates.where(
        "a.spelling = b.spelling and not a.shared and not b.shared"
    ).count()
    prior_log_odds = math.log((num_exact + 1) / math.comb(population, 2))

    weighted = _with_match_weights(
        candidates, spellings, population, match_counts, non_match_counts
    )
    mismatches = {
        name: col(f"a.spelling.{name}") != col(f"b.spelling.{name}")
        for name in MATCH_FIELDS
    }
    scored = weighted.select(
        col("a.employee_id"),
        col("b.employee_id").alias("other_employee_id"),
        (1 / (1 + exp(-(col("evidence") + prior_log_odds)))).alias("score"),
        concat_matching_names(mismatches).alias("differ_in"),
        (col("a.shared") | col("b.shared")).alias("shared_id"),
        concat_ws(" ", *[f"a.spelling.{name}" for name in MATCH_FIELDS]).alias(
            "spelling"
        ),
        concat_ws(" ", *[f"b.spelling.{name}" for name in MATCH_FIELDS]).alias(
            "other_spelling"
        ),
    )
    pair_keys = ["employee_id", "other_employee_id"]
    return latest_per_key(scored, pair_keys, ["score", "spelling", "other_spelling"])


def _normalize_name(col_name: str) -> Column:
    """Lowercase a name column and strip accents, spaces and punctuation."""
    is_ascii = octet_length(col_name) == F.length(col_name)
    translated = translate(col_name, "".join(_ACCENTED), "".join(_UNACCENTED))
    unaccented = when(is_ascii, col(col_name)).otherwise(translated)
    return regexp_replace(lower(unaccented), r"[^\p{L}\p{N}]+", "").alias(col_name)


def _aggregate_spellings(
    records: DataFrame, max_spellings: int, min_mode_ratio: float
) -> DataFrame:
    """Count ``records`` per id and complete spelling, adding the id's mode (``usual``) and ``shared`` flag."""
    parsed_dob = parse_day_first_date("date_of_birth")
    dob_digits = (
        dayofmonth(parsed_dob) * 1_000_000
        + month(parsed_dob) * 10_000
        + year(parsed_dob)
    )
    dob = coalesce(
        lpad(dob_digits, 8, "0"), regexp_replace("date_of_birth", "[^0-9]+", "")
    )
    spelling = struct(
        _normalize_name("first_name"),
        _normalize_name("last_name"),
        dob.alias("date_of_birth"),
    )
    # Pre-aggregate the raw values so the regexes run on far fewer rows.
    spelling_counts = materialize(
        records.where(col("employee_id").isNotNull())
        .groupBy("employee_id", *MATCH_FIELDS)
        .count()
        .groupBy("employee_id", spelling.alias("spelling"))
        .agg(F.sum("count").alias("records"))
    ).where(all_of(col("spelling")[name] != "" for name in MATCH_FIELDS))

    is_shared = (F.count("*") > max_spellings) & (
        F.max("records") < F.sum("records") * min_mode_ratio
    )
    id_stats = spelling_counts.groupBy("employee_id").agg(
        F.max(struct("records", "spelling"))["spelling"].alias("usual"),
        is_shared.alias("shared"),
    )
    return materialize(salted_join(spelling_counts, id_stats, ["employee_id"]))


def _candidates(spellings: DataFrame) -> DataFrame:
    """Generate candidate pairs (``a``, ``b``) of identical or similar spellings from different ids."""
    members = spellings.select(
        "spelling",
        "records",
        struct("employee_id", "spelling", "shared").alias("member"),
    )
    numbered = _select_representatives(members, ["spelling"]).withColumn(
        "number", monotonically_increasing_id()
    )
    representatives, count = materialize_with_count(numbered)
    num_partitions = max(
        math.ceil(count / _SPELLINGS_PER_TASK),
        members.sparkSession.sparkContext.defaultParallelism,
    )
    variants = materialize(_generate_deletion_variants(representatives, num_partitions))
    pairs = [
        _pair_with_representatives(members, representatives, ["spelling"]),
        _pair_with_representatives(
            variants, _select_representatives(variants, ["variant"]), ["variant"]
        ),
    ]
    return union_all(pairs).distinct()


def _select_representatives(members: DataFrame, keys: list[str]) -> DataFrame:
    """Select one member per key, preferring non-shared ids and then the highest record count."""
    return latest_per_key(members, keys, [~col("member.shared"), "records", "member"])


def _pair_with_representatives(
    members: DataFrame, representatives: DataFrame, keys: list[str]
) -> DataFrame:
    return (
        salted_join(
            members, representatives.select(*keys, col("member").alias("leader")), keys
        )
        .where("member.employee_id != leader.employee_id")
        .selectExpr("least(member, leader) as a", "greatest(member, leader) as b")
    )


def _generate_deletion_variants(members: DataFrame, num_partitions: int) -> DataFrame:
    """Hash each spelling with up to one deletion per field, keeping hashes shared by multiple ids."""

    def build_block_entry(text: Column, *fixed_cols: Column) -> Column:
        return struct(xxhash64(*fixed_cols).alias("fixed"), text.alias("text"))

    first_name, last_name, dob = (col("spelling")[name] for name in MATCH_FIELDS)
    masked_dates = [overlay(dob, lit("?"), pos, length) for pos, length in _DATE_PARTS]
    block_entries = [
        build_block_entry(dob, first_name, last_name),
        *[build_block_entry(first_name, date, last_name) for date in masked_dates],
        *[build_block_entry(last_name, first_name, date) for date in masked_dates],
    ]
    id_cols = ["number", "member.employee_id"]
    one_field = members.select(*id_cols, inline(array(*block_entries)))
    both_names = members.select(
        *id_cols,
        inline(array(build_block_entry(first_name, dob))),
        last_name.alias("next_text"),
    )
    shared_variants = _find_shared_variants(one_field, ["text"], num_partitions).union(
        _find_shared_variants(both_names, ["text", "next_text"], num_partitions)
    )
    return members.join(materialize(shared_variants), "number").select(
        "records", "member", "variant"
    )


def _find_shared_variants(
    df: DataFrame, text_cols: list[str], num_partitions: int
) -> DataFrame:
    """Return each ``number`` with the variants of ``text_cols`` shared by another id in its ``fixed`` block.

    Each column is expanded only for rows that match on the previous columns, avoiding a full cross product.
    Variants are shuffled only for hot ``fixed`` keys too large for one task, such as a default birth date.
    """
    hot_keys = find_hot_keys(df, ["fixed"])
    regular_df = (hot_keys.attach(df, "left_anti") if hot_keys else df).repartition(
        num_partitions, "fixed"
    )
    regular_df = _filter_shared_keys(regular_df, ["fixed"]).withColumn(
        "variant", col("fixed")
    )
    for text_col in text_cols:
        regular_df = _filter_shared_keys(
            _extend_deletion_variants(regular_df, text_col), ["fixed", "variant"]
        )
    if hot_keys is None:
        return regular_df.select("number", "variant")
    skewed_df = hot_keys.attach(df, "left_semi").withColumnRenamed("fixed", "variant")
    for text_col in text_cols:
        skewed_df = _filter_shared_hashes(
            _extend_deletion_variants(skewed_df, text_col), "variant"
        )
    return regular_df.select("number", "variant").union(
        skewed_df.select("number", "variant")
    )


def _extend_deletion_variants(df: DataFrame, text_col: str) -> DataFrame:
    """Combine each ``variant`` hash with ``text_col`` and with each of its single-character deletions."""
    exploded = df.withColumn("at", explode(sequence(lit(1), F.length(text_col) + 1)))
    variant = xxhash64("variant", overlay(text_col, lit(""), "at", 1))
    return exploded.withColumn("variant", variant).drop(text_col, "at")


def _filter_shared_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep rows whose keys are shared by multiple ids. Needs no shuffle if partitioned by one of the keys."""
    window = Window.partitionBy(*keys)
    has_multiple_ids = F.min("employee_id").over(window) < F.max("employee_id").over(
        window
    )
    return df.withColumn("several", has_multiple_ids).where("several").drop("several")


def _filter_shared_hashes(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose hash is shared by multiple ids, using an aggregation to handle hot keys."""
    has_multiple_ids = F.min("employee_id") < F.max("employee_id")
    shared_hashes = (
        df.groupBy(key)
        .agg(has_multiple_ids.alias("several"))
        .where("several")
        .select(key)
    )
    return df.join(materialize(shared_hashes), key, "left_semi")


def _agreement_level(left: Column, right: Column) -> Column:
    """Classify by edit distance. At distance 2, a transposition is a ``slip`` and the rest are ``close``."""
    distance = levenshtein(left, right, 2)
    is_anagram = sort_array(split(left, "")) == sort_array(split(right, ""))
    return (
        when(left == right, "same")
        .when(distance < 0, "different")
        .when((distance == 1) | is_anagram, "slip")
        .otherwise("close")
    )


def _compare_fields(left: Column, right: Column) -> Column:
    """Explode into one row per ``field``, with its ``value`` in ``left`` and ``agreement`` with ``right``."""

    def compare_field(name: str) -> Column:
        agreement = _agreement_level(left[name], right[name])
        return struct(
            lit(name).alias("field"),
            left[name].alias("value"),
            agreement.alias("agreement"),
        )

    return inline(array(*map(compare_field, MATCH_FIELDS)))


def _build_match_pairs(spellings: DataFrame) -> DataFrame:
    """Compare each record of a non-shared id with another record that has the id's most frequent spelling."""
    pair_count = col("records") - (col("spelling") == col("usual")).cast("int")
    return spellings.where(~col("shared")).select(
        _compare_fields(col("spelling"), col("usual")), pair_count.alias("pairs")
    )


def _sample_non_match_pairs(people: DataFrame, population: int) -> DataFrame:
    """Sample pairs of unrelated people by hashing ids into buckets and comparing one pair per bucket.

    Partial agreement is rare among non-matches, so sampling runs for several rounds to observe enough of it.
    """
    bucket = pmod(xxhash64("deal", "employee_id"), lit(population // 2))
    sort_key = F.hash("deal", "employee_id")
    replicated = people.withColumn(
        "deal", explode(sequence(lit(1), lit(_NON_MATCH_SAMPLING_ROUNDS)))
    )
    sampled_pairs = replicated.groupBy("deal", bucket).agg(
        min_by("spelling", sort_key).alias("one"),
        max_by("spelling", sort_key).alias("other"),
        F.count("*").alias("size"),
    )
    comparisons = _compare_fields(col("one"), col("other"))
    return sampled_pairs.where("size > 1").select(comparisons, lit(1).alias("pairs"))


def _count_agreements(comparisons: DataFrame) -> AgreementCounts:
    totals = comparisons.groupBy("field", "agreement").agg(F.sum("pairs")).collect()
    return Counter({(field, agreement): count for field, agreement, count in totals})


def _log_probability(observed: AgreementCounts, prior_counts: dict[str, int]) -> Column:
    """Return the log probability of a row's ``agreement`` for its ``field``, smoothed by ``prior_counts``."""
    log_probs = []
    for field in MATCH_FIELDS:
        counts = {
            agreement: observed[field, agreement] + prior
            for agreement, prior in prior_counts.items()
        }
        for agreement, count in counts.items():
            condition = (col("field") == field) & (col("agreement") == agreement)
            log_probs.append(when(condition, math.log(count / sum(counts.values()))))
    return coalesce(*log_probs)


def _with_match_weights(
    candidates: DataFrame,
    spellings: DataFrame,
    population: int,
    match_counts: AgreementCounts,
    non_match_counts: AgreementCounts,
) -> DataFrame:
    """Add ``evidence``, the log-likelihood ratio of match to non-match, summed over all fields."""
    value_frequencies = (
        spellings.where(~col("shared"))
        .select("employee_id", "spelling.*")
        .unpivot("employee_id", list(MATCH_FIELDS), "field", "value")
        .groupBy("field", "value")
        .agg(count_distinct("employee_id").alias("holders"))
    )
    log_m_prob = _log_probability(match_counts, _MATCH_PRIOR_COUNTS)
    log_u_prob = when(
        col("agreement") == "same", log(coalesce("holders", lit(1)) / population)
    ).otherwise(_log_probability(non_match_counts, _NON_MATCH_PRIOR_COUNTS))
    comparisons = candidates.select(
        "a", "b", _compare_fields(col("a.spelling"), col("b.spelling"))
    )
    return (
        salted_join(comparisons, value_frequencies, ["field", "value"], "left")
        .groupBy("a", "b")
        .agg(F.sum(log_m_prob - log_u_prob).alias("evidence"))
    )
