"""Rule-based URL filtering that falls back to boosted trees on lexical features. Uses only built-in functions."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    length,
    lit,
    log2,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    struct,
    substring_index,
    when,
)

from threadmill.llm.boosting import fit_trees, probability
from threadmill.llm.columns import (
    let,
    lower_ascii,
    select_exact,
    hash_uniform,
    sanitize_text,
)
from threadmill.operators.joins import lookup_join
from threadmill.workspace import materialize

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LEXICAL_FEATURES = (
    "length",
    "host_length",
    "depth",
    "host_depth",
    "host_hyphens",
    "digit_ratio",
    "entropy",
    "parameters",
)
# URL components that are target-encoded by their block rate.
_AFFIXES = ("top_level", "domain", "extension", "first_folder")
FEATURES = (*_LEXICAL_FEATURES, *(f"{affix}_rate" for affix in _AFFIXES))
# Number of occurrences at which an affix's own block rate has the same weight as the overall rate.
_SMOOTHING = 10


class Rule(NamedTuple):
    """An ``allow`` or ``block`` rule for a lower-case host and its subdomains, limited to the ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"


def _parse_urls(urls: DataFrame) -> DataFrame:
    url = sanitize_text("url")
    host, path = (
        regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    return urls.withColumns({"url": url, "host": lower_ascii(host), "path": path})


def _best_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule. Block rules take precedence on ties."""
    if invalid_verdicts := {rule.verdict for rule in rules} - {"allow", "block"}:
        raise ValueError(f"A rule must allow or block, not {sorted(invalid_verdicts)}.")

    def match_rule(rule: Rule) -> Column:
        host_matches = (col("host") == rule.host) | col("host").endswith(
            f".{rule.host}"
        )
        decision = struct(
            lit(rule.host + rule.path).alias("name"), lit(rule.verdict).alias("verdict")
        )
        return when(host_matches & col("path").startswith(rule.path), decision)

    ranked_rules = sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
    )
    return coalesce(
        *map(match_rule, ranked_rules),
        lit(None).cast("struct<name: string, verdict: string>"),
    )


def _entropy(text: Column) -> Column:
    """Return the Shannon entropy of ``text`` in bits per character."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        frequency = 1 - length(replace(text, character)) / length(text)
        return acc - let(frequency, lambda p: p * log2(p))

    return aggregate(
        array_distinct(regexp_extract_all(text, lit("(?s)."), 0)),
        lit(0.0),
        add_entropy_term,
    )


def _extract_affixes() -> list[Column]:
    return [
        substring_index("host", ".", -1),
        substring_index("host", ".", -2),
        regexp_extract("path", r"\.([^./]*+)$", 1),
        regexp_extract("path", "^/([^/]*)/", 1),
    ]


def _compute_affix_rates(labelled: DataFrame, overall_rate: float) -> DataFrame:
    """Return the smoothed block ``rate`` of the labelled URLs per affix ``kind`` and ``affix``."""
    occurrences = labelled.select(
        "blocked", posexplode(array(*_extract_affixes())).alias("kind", "affix")
    )
    rate = (count_if("blocked") + _SMOOTHING * overall_rate) / (count("*") + _SMOOTHING)
    rates = occurrences.groupBy("kind", "affix").agg(
        rate.alias("rate"), count("*").alias("seen")
    )
    # Drop affixes seen only once to avoid target leakage: their rate would reveal the label.
    return rates.filter(col("seen") > 1).drop("seen")


def _with_features(urls: DataFrame, rates: DataFrame, overall_rate: float) -> DataFrame:
    query = regexp_extract("url", r"^[^?#]*+\?([^#]*)", 1)
    lexical_features = (
        length("url"),
        length("host"),
        regexp_count("path", lit("[^/]+")),
        regexp_count("host", lit("[^.]+")),
        regexp_count("host", lit("-")),
        regexp_count("url", lit("[0-9]")) / greatest(length("url"), lit(1)),
        _entropy(col("url")),
        regexp_count(query, lit("[^&;]+")),
    )

    def add_rate(df: DataFrame, affix_index: int) -> DataFrame:
        affix_rates = rates.filter(col("kind") == affix_index).select("affix", "rate")
        joined = lookup_join(
            df.withColumn("affix", _extract_affixes()[affix_index]),
            affix_rates,
            ["affix"],
            "left",
        )
        return (
            joined.drop("affix")
            .fillna({"rate": overall_rate})
            .withColumnRenamed("rate", f"{_AFFIXES[affix_index]}_rate")
        )

    return reduce(add_rate, range(len(_AFFIXES)), urls).withColumns(
        dict(zip(_LEXICAL_FEATURES, lexical_features))
    )


def build_weak_labels(
    pages: DataFrame, rules: Sequence[Rule], unwanted_terms: Sequence[str]
) -> DataFrame:
    """Return ``url`` and a weak ``blocked`` label, for use when no manual labels are available.

    The label is the matching rule's verdict or, if no rule matches, whether the host contains an unwanted term. Rules
    alone give biased examples: a list with only block rules under a suffix teaches the model to block the whole suffix.
    """
    has_unwanted_term = arrays_overlap(
        split("host", "[^a-z]+"), lit(list(unwanted_terms)).cast("array<string>")
    )
    blocked = coalesce(
        _best_matching_rule(rules)["verdict"] == "block", has_unwanted_term
    )
    return _parse_urls(select_exact(pages, "url")).select(
        "url", blocked.alias("blocked")
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    labelled: DataFrame,
    max_examples: int = 1_000_000,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the best matching ``rule``, ``verdict`` and ``block_score`` for each row.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lower-cased; the path then runs to
    ``?`` or ``#``. Both are empty if the URL is null or has no ``://``, and the model scores such URLs like any other.
    If no rule matches, ``rule`` is null and the URL is blocked when the model's score exceeds 0.5, so with no training
    examples all such URLs are allowed. ``page_id`` is passed through, so rows with null ids and duplicate rows each
    produce an output row.

    The model is trained on ``labelled`` (``url`` and boolean ``blocked``; null labels are ignored). Affix statistics
    use all examples. If there are more than ``max_examples``, the trees are fitted on a sample of that expected size,
    selected by URL hash.
    """
    urls = _parse_urls(select_exact(pages, "page_id", "url")).withColumn(
        "rule", _best_matching_rule(rules)
    )
    labelled = _parse_urls(
        select_exact(labelled, "url", "blocked").dropna(subset="blocked")
    )

    example_count, blocked_count = labelled.agg(count("*"), count_if("blocked")).first()
    overall_rate = blocked_count / max(example_count, 1)
    rates = materialize(_compute_affix_rates(labelled, overall_rate), "url-affix-rates")
    sample = labelled.filter(hash_uniform("url") * example_count <= max_examples)
    training = materialize(
        _with_features(sample, rates, overall_rate).select(*FEATURES, "blocked"),
        "url-examples",
    )
    trees = fit_trees(training, FEATURES, "blocked")

    scored = _with_features(urls, rates, overall_rate).withColumn(
        "block_score", probability(trees)
    )
    verdict = coalesce(
        "rule.verdict", when(col("block_score") > 0.5, "block").otherwise("allow")
    )
    rule = col("rule.name").alias("rule")
    return scored.select(
        "page_id", "host", "path", rule, verdict.alias("verdict"), "block_score"
    )
