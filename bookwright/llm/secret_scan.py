"""Detect leaked credentials and distinguish them from similar-looking hashes, identifiers and placeholders.

A high-recall regex extracts candidates: passwords in URLs, assigned values, and long tokens that are not plain words.
A random forest trained on labelled findings then filters out false positives. Its features include the candidate's
length, character-class transitions, dictionary coverage, document path and surrounding words.

The forest is trained with Spark ML and compiled to SQL ``IF`` expressions, so a scan is a single pass of built-in
functions with no shuffle.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookwright.llm.batches import with_temp_column
from bookwright.llm.matches import find_matches, contains_any_word
from bookwright.llm.sampling import bounded_sample
from bookwright.sources.scratch import materialize, scratch_scope

MAX_EXAMPLES = 20_000
MIN_WORD_SHARE = 1e-5
MIN_SCORE = 0.5

_TOKEN = "[A-Za-z0-9+/_-]"
_URL_PASSWORD = r"(?<=:)(?<=://[^\s/:@]{0,128}:)[^\s/@]++(?=@)"
# The long lookbehind for aligned assignments is only evaluated after a tab or two spaces.
_ASSIGNMENT = (
    r"""(?<=[=:] ?["']?)|(?<=(?:  |\t ?|> )["']?)(?<=[=:]>?[ \t]{1,200}["']?)"""
)
_ASSIGNED_VALUE = rf"""(?:{_ASSIGNMENT})(?!//|[0-9]{{1,5}}/)[^\s"'=:,;]{{8,}}+"""
_LONG_TOKEN = rf"(?<!{_TOKEN})(?={_TOKEN}{{16}})(?![A-Z]?[a-z]++(?!{_TOKEN})){_TOKEN}++"
# The leading lookbehind is implied by every alternative, but rejects most positions with a single comparison.
CANDIDATE_PATTERN = (
    rf"(?<![a-z])(?:{_URL_PASSWORD}|{_ASSIGNED_VALUE}|{_LONG_TOKEN})={{0,2}}"
)

# Common placeholder words, added to the dictionary regardless of the corpus.
_PLACEHOLDER_WORDS = "api change changeme dummy example here insert key password placeholder secret test token xxx your"
_SECRET_CUES = "key apikey token secret password passwd pwd credential credentials auth authorization bearer"
_NON_SECRET_CUES = (
    "commit revision sha md hash checksum digest etag id uuid version name example"
)
_SAMPLE_PATHS = (
    "test tests spec fixture fixtures example examples sample doc docs vendor lock"
)
_SETTINGS_PATHS = "env config conf settings credentials secrets deploy"
# API key prefixes of well-known services.
_KEY_PREFIXES = "^(?:AKIA|ASIA|AIza|gh[pousr]_|glpat-|[rs]k_live_|xox[abps]-)"


@dataclass(frozen=True)
class SecretModel:
    """A dictionary, and a SQL expression over ``candidate.features`` for the fraction of trees predicting a secret."""

    dictionary: tuple[str, ...]
    votes_sql: str


@scratch_scope()
def common_words(documents: DataFrame, min_share: float = MIN_WORD_SHARE) -> list[str]:
    """Build a dictionary of the corpus's frequent words of 3 to 30 lowercase letters, in any script.

    Each word must occur at least twice and have a relative frequency of at least ``min_share``, which caps the
    dictionary size at 1 / ``min_share``.
    """
    words = F.regexp_extract_all("text", F.lit(r"(?<!\S)\p{Ll}{3,30}+(?!\S)"), 0)
    counts = materialize(
        documents.select(F.explode(words).alias("word")).groupBy("word").count()
    )
    min_count = max(2, min_share * (counts.agg(F.sum("count")).first()[0] or 0))
    return sorted(
        counts.filter(F.col("count") >= min_count).toArrow()["word"].to_pylist()
    )


@scratch_scope()
def fit_secret_model(
    findings: DataFrame,
    dictionary: Sequence[str] = (),
    max_examples: int = MAX_EXAMPLES,
    n_trees: int = 25,
    max_depth: int = 8,
) -> SecretModel:
    """Train on findings with ``value``, its ``before`` and ``after`` context, ``path`` and the ``is_secret`` label.

    Uses at most ``max_examples`` findings. Rows with a null value or label are dropped, and other nulls become empty
    strings. Findings are not deduplicated, so conflicting labels resolve to the majority. With no training data,
    false positives cannot be identified and every candidate scores 1.
    """
    words = tuple(
        sorted(
            {
                word.lower()
                for word in [*dictionary, *_PLACEHOLDER_WORDS.split()]
                if word
            }
        )
    )
    labelled = findings.select("value", "before", "after", "path", "is_secret").dropna(
        subset=["value", "is_secret"]
    )
    features = _extract_features(
        F.struct("value", "before", "after"), F.col("path"), words
    )
    sample = bounded_sample(labelled.fillna(""), max_examples)
    examples = materialize(
        sample.select(
            features.alias("features"), F.col("is_secret").cast("double").alias("label")
        )
    )
    if examples.isEmpty():
        return SecretModel(words, "1D")

    # Bootstrap samples are drawn per partition, so use a single sorted partition to make training deterministic.
    ordered = examples.coalesce(1).sortWithinPartitions("features", "label")
    estimator = RandomForestClassifier(numTrees=n_trees, maxDepth=max_depth, seed=0)
    return SecretModel(
        words,
        forest_sql(
            estimator.fit(ordered.withColumn("features", array_to_vector("features")))
        ),
    )


def forest_sql(forest: RandomForestClassificationModel) -> str:
    """Compile a forest to SQL over ``candidate.features`` that returns the fraction of trees predicting class 1."""
    lines = iter(re.findall(r"If \(.*\)|Predict: .*", forest.toDebugString))
    return f"({' + '.join(_tree_sql(lines) for _ in range(forest.getNumTrees))}) / {forest.getNumTrees}"


def scan_secrets(
    documents: DataFrame,
    model: SecretModel,
    path: str | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Scan documents for secrets, adding the ``n_candidates`` and ``secrets`` columns.

    ``secrets`` holds the ``kind``, ``start``, ``end`` and ``score`` of each candidate scoring at least ``min_score``.
    Spans are zero-based, end-exclusive code point offsets, compatible with `bookwright.llm.matches.redact`. ``path``
    names the column with each document's source path. Null and empty texts have no candidates, and null paths are
    treated as empty.
    """
    source_path = (
        F.coalesce(F.col(path).cast("string"), F.lit("")) if path else F.lit("")
    )

    def add_features(match: Column) -> Column:
        return match.withField(
            "features", _extract_features(match, source_path, model.dictionary)
        )

    with_matches, matches_col = with_temp_column(
        documents,
        F.transform(find_matches(F.col("text"), CANDIDATE_PATTERN), add_features),
    )
    span_sql = f"struct('secret' AS kind, candidate.start AS start, candidate.end AS end, {model.votes_sql} AS score)"
    secrets = F.filter(
        F.expr(f"transform({matches_col}, candidate -> {span_sql})"),
        lambda span: span["score"] >= min_score,
    )
    return with_matches.withColumns(
        {"n_candidates": F.size(matches_col).cast("bigint"), "secrets": secrets}
    ).drop(matches_col)


def _extract_features(match: Column, path: Column, dictionary: Sequence[str]) -> Column:
    value = match["value"]
    before = match["before"]
    after = match["after"]
    length = F.greatest(F.length(value), F.lit(1))

    def match_ratio(pattern: str, text: Column = value) -> Column:
        return (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))) / length

    features = [
        length,
        match_ratio("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        match_ratio("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        match_ratio("[A-Za-z0-9](?=[^A-Za-z0-9])"),
        match_ratio(r"(.)(?=\1)"),
        match_ratio("[0-9]"),
        match_ratio("[A-Z]"),
        match_ratio(_build_trie_regex(dictionary), F.lower(value)),
        value.rlike(_KEY_PREFIXES),
        contains_any_word(path, _SAMPLE_PATHS),
        contains_any_word(path, _SETTINGS_PATHS),
        before.rlike(r"""[=:]>?[ \t]*["']?\z"""),
        before.endswith(":") & after.startswith("@"),
        contains_any_word(before, _SECRET_CUES),
        contains_any_word(before, _NON_SECRET_CUES),
        contains_any_word(after, _NON_SECRET_CUES),
    ]
    return F.array(*(feature.cast("double") for feature in features))


def _build_trie_regex(words: Sequence[str]) -> str:
    """Build a longest-match regex from sorted words, as a trie so that match time does not scale with word count."""
    branches = [
        re.escape(first_char) + _build_trie_regex([word[1:] for word in group])
        for first_char, group in groupby(filter(None, words), key=lambda word: word[0])
    ]
    branches += [""] * ("" in words)
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches)})"


def _tree_sql(lines: Iterator[str]) -> str:
    """Compile the next tree in a forest's debug string, which lists nodes in preorder, to a SQL expression."""
    line = next(lines)
    if split := re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line):
        return f"IF(candidate.features[{split[1]}] <= {split[2]}D, {_tree_sql(lines)}, {_tree_sql(lines)})"
    return str(round(float(line.removeprefix("Predict: "))))
