"""URL filtering by rules and empirical Bayes host reputation, using only built-in DataFrame functions.

Each host's bad-page rate has a beta prior centered on the rate of its registered domain. Domains are in turn
shrunk toward their suffix, and suffixes toward the global rate. The prior strength at each level is estimated
from the data. A host is blocked only if its posterior lower bound exceeds the threshold, so a single bad page
does not block a host, while a new host under a consistently bad domain starts out blocked.

Pages are pre-aggregated per host before any shuffle, and all later steps operate on hosts.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.frames import attach
from holdfast.sources.scratch import materialize, workspace

ALLOW, BLOCK = "allow", "block"

# Common multi-label public suffixes. Every top-level domain is also treated as a suffix.
SUFFIXES = (
    "ac.uk",
    "co.uk",
    "gov.uk",
    "org.uk",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.za",
    "blogspot.com",
    "github.io",
    "herokuapp.com",
    "netlify.app",
    "wordpress.com",
)
# Spam keywords, and symbol sequences typical of generated filler text.
_SPAM_PATTERN = r"casino|viagra|cheap.pills|free.bets|payday.loan|replica.watch|porn"
_NOISE_PATTERN = r"[!#$%*|]++[ <]"

_LEVELS = ("suffix", "domain", "site")
# Cap on the effective sample size a child contributes to its parent, regardless of its page count.
_MAX_EFFECTIVE_PAGES = 50
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 5.0, 200.0


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlFilter:
    """Blocks hosts whose bad-page rate exceeds ``tolerated_rate`` at the given ``confidence`` level.

    The longest matching rule overrides the reputation, with ties going to the first rule. URLs that are null or
    lack ``://`` get an empty host and path and share one reputation. Every row is classified, including
    duplicates, regardless of length or id. Other columns are ignored. Without labels, reputation blocks no host.
    """

    rules: Sequence[Rule] = ()
    tolerated_rate: float = 0.5
    confidence: float = 0.95
    suffixes: Sequence[str] = SUFFIXES

    def judge(
        self,
        pages: DataFrame,
        labels: DataFrame,
        id_column: str = "page_id",
        url_column: str = "url",
    ) -> DataFrame:
        """Return each page's id, ``host``, ``path``, ``rule``, ``verdict``, ``bad_rate`` and ``lower_bound``.

        ``labels`` has one row of ``url`` and ``is_bad`` per labelled page; null labels are ignored.
        """
        urls = pages.select(
            F.col(id_column).alias("id"), *_parse_url(F.col(url_column))
        ).withColumn("site", _normalize_host())
        labelled = labels.select(*_parse_url(F.col("url")), "is_bad").select(
            _normalize_host().alias("site"), "is_bad"
        )
        reputations = self._reputations(
            labelled.unionByName(urls.select("site"), allowMissingColumns=True)
        )
        reputation_verdict = F.when(
            F.col("lower_bound") > self.tolerated_rate, BLOCK
        ).otherwise(ALLOW)
        rule = self._best_rule()
        return attach(urls, reputations, "site").select(
            F.col("id").alias(id_column),
            "host",
            "path",
            rule["name"].alias("rule"),
            F.coalesce(rule["verdict"], reputation_verdict).alias("verdict"),
            "bad_rate",
            "lower_bound",
        )

    def _best_rule(self) -> Column:
        def match_rule(rule: Rule) -> Column:
            is_match = F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
                "path"
            ).startswith(rule.path)
            return F.when(
                is_match,
                F.struct(
                    F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
                ),
            )

        longest_first = sorted(self.rules, key=lambda rule: -len(rule.name))
        return F.coalesce(
            *map(match_rule, longest_first),
            F.lit(None).cast("struct<name:string, verdict:string>"),
        )

    def _reputations(self, observations: DataFrame) -> DataFrame:
        """Compute each site's posterior mean and lower bound from rows of ``site`` and ``is_bad``."""
        counts = observations.groupBy("site").agg(
            F.count("is_bad").alias("pages"), F.count_if("is_bad").alias("bad")
        )
        with workspace() as store:
            levels = [store(counts.withColumns(self._ancestors()), "sites")]
            for depth in (2, 1, 0):
                levels.insert(
                    0, store(_aggregate_children(levels[0], _LEVELS[:depth]), "pooled")
                )
            totals = levels[0].first()
            global_rate = ((totals.bad or 0) + 0.5) / (
                (totals.pages or 0) + _WEAKEST_PRIOR
            )

            children = levels[1].withColumns(
                {"prior": F.lit(global_rate), "siblings": F.lit(totals.children)}
            )
            for key, level in zip(_LEVELS, levels[2:]):
                parents = (
                    _with_beta_posterior(children)
                    .select(key, "bad_rate", "children")
                    .toDF(key, "prior", "siblings")
                )
                children = attach(level, store(parents, "priors"), key)
            rate = F.col("bad_rate")
            margin = NormalDist().inv_cdf(self.confidence) * F.sqrt(
                rate * (1 - rate) / (F.col("strength") + 1)
            )
            posteriors = _with_beta_posterior(children).withColumn(
                "lower_bound", F.greatest(rate - margin, F.lit(0.0))
            )
            return materialize(
                posteriors.select("site", "bad_rate", "lower_bound"), "reputations"
            )

    def _ancestors(self) -> dict[str, Column]:
        """Return a site's registered ``domain`` and ``suffix``. An IP address is its own domain, with no suffix."""
        site = F.col("site")
        suffix_pattern = "|".join([*map(re.escape, self.suffixes), "[^.]*+"])
        is_ip_address = site.rlike(r"^[0-9.]++$|^\[")
        registered_domain = F.regexp_extract(
            site, rf"(?:^|(?<![^.])[^.]*+\.)(?:{suffix_pattern})\z", 0
        )
        domain = F.when(is_ip_address, site).otherwise(registered_domain)
        suffix = F.when(is_ip_address, "").otherwise(
            F.regexp_extract(site, rf"(?<![^.])(?:{suffix_pattern})\z", 0)
        )
        return {
            "suffix": suffix,
            "domain": F.struct(suffix.alias("suffix"), domain.alias("name")),
        }


def label_pages_by_content(
    pages: DataFrame, url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Label crawled pages heuristically when reviewed labels are unavailable, returning ``url`` and ``is_bad``.

    A page is bad if it contains spam keywords, or if more than a fifth of its words end in a symbol sequence.
    Pages without content get a null label.
    """
    html = F.col(html_column)
    space_count = F.octet_length(html) - F.octet_length(F.replace(html, F.lit(" ")))
    is_bad = html.rlike(f"(?i){_SPAM_PATTERN}") | (
        F.regexp_count(html, F.lit(_NOISE_PATTERN)) * 5 > space_count + 5
    )
    return pages.select(
        F.col(url_column).alias("url"), F.when(html != "", is_bad).alias("is_bad")
    )


def _parse_url(url: Column) -> list[Column]:
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)([^?#]*)", n)
        for n in (1, 2)
    )
    return [
        F.translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        path.alias("path"),
    ]


def _normalize_host() -> Column:
    """Strip user info, port and trailing dot from the host so they cannot be used to evade its reputation."""
    return F.regexp_replace(
        F.substring_index("host", "@", -1), r"\.?(?::[0-9]*+)?\z", ""
    )


def _evidence_weight() -> Column:
    """Return the fraction of a group's pages that count as independent observations of its parent."""
    return _MAX_EFFECTIVE_PAGES / (
        _MAX_EFFECTIVE_PAGES - 1 + F.greatest("pages", F.lit(1))
    )


def _aggregate_children(children: DataFrame, keys: Sequence[str]) -> DataFrame:
    weighted_sums = [
        F.sum(F.col(name) * _evidence_weight()).alias(name) for name in ("pages", "bad")
    ]
    return children.groupBy(*keys).agg(
        *weighted_sums, F.count_if(F.col("pages") > 0).alias("children")
    )


def _with_beta_posterior(children: DataFrame) -> DataFrame:
    """Add the mean ``bad_rate`` and the ``strength`` of each group's beta posterior.

    Prior strength is estimated per level by the method of moments: the more overdispersed siblings are around
    their parent's rate, relative to binomial variance, the weaker the prior.
    """
    prior = F.col("prior")
    pages = F.col("pages") * _evidence_weight()
    bad = F.col("bad") * _evidence_weight()
    variance = pages * prior * (1 - prior)
    overdispersion = F.try_divide(
        F.sum((bad - pages * prior) ** 2 - variance), F.sum(variance * (pages - 1))
    )
    (correlation,) = children.filter(F.col("siblings") > 1).agg(overdispersion).first()
    prior_strength = _WEAKEST_PRIOR
    if correlation is not None:
        prior_strength = max(
            1 / max(correlation, 1 / (_STRONGEST_PRIOR + 1)) - 1, _WEAKEST_PRIOR
        )
    strength = F.col("pages") + prior_strength
    return children.withColumns(
        {
            "bad_rate": (F.col("bad") + prior_strength * prior) / strength,
            "strength": strength,
        }
    )
