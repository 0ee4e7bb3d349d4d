"""Allow or block URLs using explicit rules, falling back to boosted trees over lexical URL features.

Features, rules and trees are all column expressions, so classification is a single scan with no shuffle or Python UDF.
A blocklist too large for expressions can be passed as a DataFrame and is joined on host and path.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstream.llm.boosting import BoostingConfig, Forest
from retailstream.llm.frames import (
    left_join_as_struct,
    bounded_sample,
    let,
    row_key,
    stored,
    text_or_empty,
)
from retailstream.llm.web import url_host, url_path, url_query
from retailstream.operators.joins import join_dimension


@dataclass(frozen=True)
class UrlRule:
    """A rule that matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class SuffixStatistics:
    """The relative frequency and block rate of each common suffix in the training data, keyed by suffix type."""

    overall_rate: float
    known: Mapping[str, Mapping[str, tuple[float, float]]]

    def features(self, url: Column) -> Column:
        def lookup_stats(
            stats: Mapping[str, tuple[float, float]], suffix: Column
        ) -> Column:
            index = F.array_position(F.lit(list(stats)).cast("array<string>"), suffix)
            return F.lit([[0.0, self.overall_rate], *map(list, stats.values())])[index]

        return F.concat(
            *(
                lookup_stats(self.known[kind], suffix)
                for kind, suffix in _extract_suffixes(url).items()
            )
        )


@dataclass(frozen=True)
class UrlModel:
    suffixes: SuffixStatistics
    forest: Forest

    def block_probability(self, url: Column) -> Column:
        num_features = int(self.forest.feature.max(initial=0)) + 1
        features = F.concat(extract_lexical_features(url), self.suffixes.features(url))
        return let(
            features,
            lambda values: self.forest.probability_column(
                [values[i] for i in range(num_features)]
            ),
        )


def train_url_model(
    labelled: DataFrame,
    *,
    url: str = "url",
    label: str = "blocked",
    max_examples: int = 20_000,
    min_suffix_examples: int = 50,
    boosting: BoostingConfig = BoostingConfig(trees=30, depth=4, learning_rate=0.3),
) -> UrlModel:
    """Fit boosted trees on at most ``max_examples`` distinct labelled URLs, ignoring rows with a null URL or label.

    Statistics are kept only for suffixes with at least ``min_suffix_examples`` examples, which bounds their number and
    limits target leakage. With no training examples the model scores 0.5, which the default threshold allows.
    """
    labelled_urls = labelled.select(
        F.col(url).cast("string").alias("url"),
        F.col(label).cast("double").alias("blocked"),
    )
    sample = stored(bounded_sample(labelled_urls.dropna().distinct(), max_examples))
    suffix_stats = _compute_suffix_statistics(sample, min_suffix_examples)
    features = F.concat(
        extract_lexical_features(F.col("url")), suffix_stats.features(F.col("url"))
    )
    examples = sorted(sample.select(features.alias("features"), "blocked").collect())
    matrix = np.array([row.features for row in examples])
    labels = np.array([row.blocked for row in examples])
    return UrlModel(suffix_stats, boosting.fit(matrix, labels))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] | DataFrame = (),
    *,
    url: str = "url",
    max_score: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, the model's ``block_score`` and a ``verdict`` of allow or block.

    The longest matching rule takes precedence, with ties broken by rule order. If no rule matches, a URL is blocked
    when its score exceeds ``max_score``. A null URL is treated as empty. Like any URL without ``://``, it has an empty
    host and path and falls back to the model. Rows are classified independently, so duplicates get the same verdict.

    ``rules`` may be a DataFrame of any size with the fields of ``UrlRule``. Since it is unordered, block takes
    precedence among rules of equal length. Rules with a null verdict or host are ignored, and a null path means ``/``.
    """
    url_text = text_or_empty(url)
    host = F.col("host")
    path = F.col("path")
    scored = pages.withColumns(
        {
            "host": url_host(url_text),
            "path": url_path(url_text),
            "block_score": model.block_probability(url_text),
        }
    )
    model_verdict = F.when(F.col("block_score") > max_score, "block").otherwise("allow")
    if isinstance(rules, DataFrame):
        joined, match_column = left_join_as_struct(
            scored, row_key("host", "path"), stored(_match_longest_rules(scored, rules))
        )
        match = F.col(match_column)
        return joined.withColumns(
            {"rule": match.rule, "verdict": F.coalesce(match.verdict, model_verdict)}
        ).drop(match_column)
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    rule_names = [F.when(rule.fits(host, path), rule.name) for rule in sorted_rules]
    verdicts = [F.when(rule.fits(host, path), rule.verdict) for rule in sorted_rules]
    return scored.withColumns(
        {
            "rule": F.coalesce(*rule_names, F.lit(None).cast("string")),
            "verdict": F.coalesce(*verdicts, model_verdict),
        }
    )


def extract_lexical_features(url: Column) -> Column:
    """Return lengths, depths, digit ratios, entropies, and parameter and hyphen counts as an array of doubles."""
    host = url_host(url)
    path = url_path(url)
    query = url_query(url)

    def count_matches(part: Column, pattern: str) -> Column:
        return F.regexp_count(part, F.lit(pattern))

    return F.array(
        *(F.length(part) for part in (url, host, path, query)),
        count_matches(host, "[^.]+"),
        count_matches(path, "[^/]+"),
        *(
            count_matches(part, "[0-9]") / F.greatest(F.length(part), F.lit(1))
            for part in (url, host)
        ),
        *(let(part, _entropy) for part in (url, host)),
        count_matches(query, "[^?&]+"),
        count_matches(host, "-"),
    ).cast("array<double>")


def _match_longest_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the ``key``, longest matching ``rule`` and ``verdict`` for each host and path that matches a rule.

    To avoid joining a URL to every rule for its host, look up one path prefix per distinct rule path length.
    """
    rules = rules.dropna(subset=["verdict", "host"]).groupBy(
        "host", F.coalesce("path", F.lit("/")).alias("path")
    )
    rules = stored(rules.agg(F.max("verdict").alias("verdict")))
    path_lengths = rules.groupBy("host").agg(
        F.collect_set(F.length("path")).alias("lengths")
    )

    host_depth = F.size(F.split("host", r"\."))
    depths = F.sequence(
        F.lit(1),
        F.least(host_depth, F.lit(rules.agg(F.max(host_depth)).first()[0] or 1)),
    )
    domains = F.transform(
        depths,
        lambda depth: F.call_function(
            "substring_index", F.col("host"), F.lit("."), -depth
        ),
    )
    lookups = urls.select(
        row_key("host", "path").alias("key"), "path", domains.alias("domains")
    )
    lookups = join_dimension(
        lookups.select("key", "path", F.explode("domains").alias("host")),
        path_lengths,
        "host",
    )
    lookups = lookups.withColumn("length", F.explode("lengths")).withColumn(
        "path", F.left("path", "length")
    )

    rule_name = F.concat("host", "path")
    best = F.max(
        F.struct(F.length(rule_name), "verdict", rule_name.alias("rule"))
    ).alias("best")
    return (
        join_dimension(lookups, rules, ["host", "path"])
        .groupBy("key")
        .agg(best)
        .select("key", "best.rule", "best.verdict")
    )


def _entropy(text: Column) -> Column:
    def add_term(acc: Column, character: Column) -> Column:
        probability = 1 - F.length(F.replace(text, character)) / F.length(text)
        return acc - let(probability, lambda p: p * F.log2(p))

    return F.aggregate(
        F.array_remove(F.array_distinct(F.split(text, "")), ""), F.lit(0.0), add_term
    )


def _extract_suffixes(url: Column) -> dict[str, Column]:
    host_labels = F.split(url_host(url), r"\.")
    top_level, second_level = (
        F.try_element_at(host_labels, F.lit(index)) for index in (-1, -2)
    )
    return {
        "top_level": top_level,
        "domain": F.concat_ws(".", second_level, top_level),
        "extension": F.lower(F.regexp_extract(url_path(url), r"\.(\w{1,8})\z", 1)),
    }


def _compute_suffix_statistics(
    sample: DataFrame, min_examples: int
) -> SuffixStatistics:
    total, overall_rate = sample.agg(
        F.count("*"), F.coalesce(F.avg("blocked"), F.lit(0.5))
    ).first()
    suffixes = _extract_suffixes(F.col("url"))
    unpivoted = sample.withColumns(suffixes).unpivot(
        "blocked", list(suffixes), "kind", "suffix"
    )
    aggregated = unpivoted.groupBy("kind", "suffix").agg(
        F.count("*").alias("examples"), F.avg("blocked")
    )
    stats = {kind: {} for kind in suffixes}
    for kind, suffix, count, block_rate in aggregated.where(
        F.col("examples") >= min_examples
    ).collect():
        stats[kind][suffix] = (count / total, block_rate)
    return SuffixStatistics(overall_rate, stats)
