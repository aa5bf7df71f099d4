"""Detect the license of every file in a set of directory trees, using only built-in Spark functions.

Headers and license files are matched to templates by the cosine similarity of their sparse TF-IDF
vectors over unigrams and bigrams. A file without its own license inherits from the nearest ancestor
directory that contains a license file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_prepend,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    lit,
    ln,
    lower,
    max_by,
    posexplode,
    regexp_extract_all,
    sha2,
    size,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    try_element_at,
    unhex,
    when,
)

from rosterlake.functions.columns import any_of
from rosterlake.llm.license_templates import FALLBACK_LICENSE, TEMPLATES
from rosterlake.session import materialize

UNRECOGNISED = "NOASSERTION"
MAX_TEMPLATE_BYTES = 4 << 20

# Every lowercased notice contains one of these keywords, regardless of line wrapping.
_LICENSE_KEYWORDS = (
    "licens",
    "licenc",
    "copyright",
    "reserved",
    "domain",
    "permission",
    "redistribut",
)
_LICENSE_FILE = (
    r"(?i)^(?:(?:un)?licen[cs]e|copying)(?:-[\w.-]+|\.(?:txt|md|rst|lesser))?$"
)
# A line that is blank or contains only comment markers.
_PARAGRAPH_BREAK = r"\n[ \t\r#*/;!%-]*\n"


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.6,
) -> DataFrame:
    """Return ``doc_id``, ``path`` and the detected license for each (``doc_id``, ``path``, ``text``) row.

    ``license`` is the id of the best match among the (id, text) ``templates`` whose cosine similarity,
    ``score``, is at least ``threshold``. ``origin`` is ``header``, ``license_file`` or ``inherited``, and
    ``license_path`` is the file that declares the license. All four are null if no license applies.
    A license file that matches no template yields ``NOASSERTION`` for itself and the files that inherit
    from it, rather than falling back to an ancestor directory's license.

    A null or empty text has no license of its own, and a null path inherits none. Notices are detected
    at any position in texts of any length. Ties are broken alphabetically by license id, then path.
    Duplicate rows and null ids are preserved, and empty input returns no rows.
    """
    if (
        not templates
        or sum(len(text.encode()) for _, text in templates) > MAX_TEMPLATE_BYTES
    ):
        raise ValueError(
            f"Expected one or more templates of at most {MAX_TEMPLATE_BYTES} bytes in all"
        )
    parsed_df = materialize(_extract_license_passages(files))
    notices_df = parsed_df.where(col("notice_key").isNotNull()).dropDuplicates(
        ["notice_key"]
    )
    matches_df = materialize(
        _match_templates(
            notices_df, _build_postings(files.sparkSession, templates), threshold
        )
    )

    parsed_df = parsed_df.drop("passages")
    candidates_df = parsed_df.where(col("notice_key").isNotNull()).join(
        matches_df, "notice_key", "left"
    )
    scored_df = candidates_df.unionByName(
        parsed_df.where(col("notice_key").isNull()), allowMissingColumns=True
    )
    license_info = struct(
        (-coalesce("score", lit(0.0))).alias("rank"),
        coalesce("license", lit(UNRECOGNISED)).alias("license"),
        col("path").alias("license_path"),
        "score",
    )
    scored_df = scored_df.withColumn(
        "own", when(col("license").isNotNull() | col("governs"), license_info)
    )

    licensed_dirs_df = (
        scored_df.where("governs").groupBy("directory").agg(F.min("own").alias("claim"))
    )
    inherited_df = materialize(
        _resolve_directory_licenses(
            parsed_df.select("directory").distinct(), materialize(licensed_dirs_df)
        )
    )
    origin = (
        when(col("governs"), "license_file")
        .when(col("own").isNotNull(), "header")
        .when(col("claim").isNotNull(), "inherited")
    )
    effective_license = coalesce("own", "claim")
    return scored_df.join(inherited_df, "directory", "left").select(
        "doc_id",
        "path",
        effective_license["license"].alias("license"),
        origin.alias("origin"),
        effective_license["license_path"].alias("license_path"),
        effective_license["score"].alias("score"),
    )


def _has_license_keyword(text: Column) -> Column:
    return any_of(map(text.contains, _LICENSE_KEYWORDS))


def _extract_license_passages(files: DataFrame) -> DataFrame:
    """Return each file's directory, license-file flag and candidate license passages.

    Candidates are the sentences, lines and paragraphs containing a license keyword, plus the full text
    of a license file. Files with identical passages get the same SHA-256 key, so a shared header is
    scored only once.
    """
    segments = F.filter(
        split(col("path").cast("string"), "/"), lambda segment: ~segment.isin("", ".")
    )
    with_segments_df = files.select(
        "doc_id",
        "path",
        segments.alias("steps"),
        col("text").cast("string").alias("text"),
    )
    is_license_file = coalesce(
        try_element_at("steps", lit(-1)).rlike(_LICENSE_FILE), lit(False)
    )
    depth = greatest(array_size("steps") - 1, lit(0))
    with_directory_df = with_segments_df.select(
        "doc_id",
        "path",
        array_join(F.slice("steps", 1, depth), "/").alias("directory"),
        is_license_file.alias("governs"),
        lower("text").alias("text"),
    )

    text = col("text")
    lines = F.filter(split(text, "\n"), _has_license_keyword)
    sentences = flatten(transform(lines, lambda line: split(line, r"\. ")))
    candidates = concat(
        lines,
        F.filter(
            concat(sentences, split(text, _PARAGRAPH_BREAK)), _has_license_keyword
        ),
    )
    full_text = when(col("governs"), array(text)).otherwise(array())
    passages = when(
        _has_license_keyword(text) | col("governs"),
        array_distinct(concat(candidates, full_text)),
    )
    return with_directory_df.select(
        "doc_id", "path", "directory", "governs", passages.alias("passages")
    ).withColumn("notice_key", unhex(sha2(to_json("passages"), 256)))


def _compute_term_weights(passages_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the log-scaled frequency ``tf`` of each ``term`` (word, version number or bigram) per text."""
    words = col("words")
    bigrams = transform(
        words, lambda word, i: concat(word, lit(" "), get(words, i + 1))
    )
    tokens = regexp_extract_all(lower("text"), lit(r"\p{L}++|\d++(?:\.\d++)?"), 0)
    return (
        passages_df.select(*keys, tokens.alias("words"))
        .select(*keys, explode(concat(words, array_compact(bigrams))).alias("term"))
        .groupBy(*keys, "term")
        .agg((1 + ln(count("*"))).alias("tf"))
    )


def _build_postings(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build an inverted index of each term's ``idf`` across licenses and L2-normalized weight per template."""
    license_ids, texts = (lit(list(values)) for values in zip(*templates))
    templates_df = spark.range(1, numPartitions=1).select(
        posexplode(texts).alias("template", "text")
    )
    terms_df = _compute_term_weights(
        templates_df.withColumn("license", get(license_ids, "template")),
        ["template", "license"],
    )
    doc_freq = size(collect_set("license").over(Window.partitionBy("term")))
    weighted_df = terms_df.withColumn(
        "idf", 1 + ln((1 + len(dict(templates))) / (1 + doc_freq))
    )
    weight = col("tf") * col("idf")
    normalized_weight = weight / sqrt(
        F.sum(weight * weight).over(Window.partitionBy("template"))
    )
    return (
        weighted_df.withColumn("unit", normalized_weight)
        .groupBy("term", "idf")
        .agg(collect_list(struct("template", "license", "unit")).alias("postings"))
    )


def _match_templates(
    notices_df: DataFrame, postings: DataFrame, threshold: float
) -> DataFrame:
    """Return the best ``license`` and ``score`` for each ``notice_key`` with a passage meeting ``threshold``.

    Out-of-vocabulary terms, such as names and years, get the minimum IDF of 1. The postings are safe to
    broadcast because ``MAX_TEMPLATE_BYTES`` bounds their size.
    """
    passage_keys = ["notice_key", "passage"]
    passages_df = notices_df.select(
        "notice_key", posexplode("passages").alias("passage", "text")
    )
    terms_df = _compute_term_weights(passages_df, passage_keys).join(
        broadcast(postings), "term", "left"
    )
    weight = col("tf") * coalesce("idf", lit(1.0))
    # Add a null-license posting so the same aggregation also computes each passage's squared norm.
    self_posting = struct(
        lit(-1).alias("template"), expr("string(null) as license"), weight.alias("unit")
    )
    postings = array_append(coalesce("postings", array()), self_posting)
    dot_products_df = (
        terms_df.select(*passage_keys, weight.alias("weight"), inline(postings))
        .groupBy(*passage_keys, "template", "license")
        .agg(F.sum(col("weight") * col("unit")).alias("product"))
    )
    squared_norm = F.max(when(col("license").isNull(), col("product"))).over(
        Window.partitionBy(*passage_keys)
    )
    similarity = F.round(col("product") / sqrt(squared_norm), 6)
    scored_df = dot_products_df.withColumn("score", similarity).where(
        col("license").isNotNull()
    )
    sort_key = struct(
        col("license") == FALLBACK_LICENSE, -col("score"), "license", "score"
    )
    best_df = (
        scored_df.where(col("score") >= threshold)
        .groupBy("notice_key")
        .agg(F.min(sort_key).alias("best"))
    )
    return best_df.select("notice_key", "best.license", "best.score")


def _resolve_directory_licenses(
    directories_df: DataFrame, licensed_dirs_df: DataFrame
) -> DataFrame:
    """Return each ``directory`` with the license (``claim``) from the nearest license file in or above it."""
    segments = split("directory", "/")
    ancestor_paths = transform(
        segments, lambda _, i: array_join(F.slice(segments, 1, i + 1), "/")
    )
    ancestors_df = directories_df.select(
        "directory",
        posexplode(array_prepend(ancestor_paths, "")).alias("depth", "ancestor"),
    )
    matched_df = ancestors_df.join(
        licensed_dirs_df.withColumnRenamed("directory", "ancestor"), "ancestor"
    )
    return matched_df.groupBy("directory").agg(max_by("claim", "depth").alias("claim"))
