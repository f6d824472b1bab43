"""Judge URLs by a list of pattern rules without trying every rule on every URL.

A rule's pattern is literal text with `*` for any characters. Each rule is
filed under the literal token (a run of letters and digits) that the fewest
URLs contain. A URL's own tokens fetch the rules filed under them, and only
those run their regular expression.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(r"[a-z0-9]+")
_ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@dataclass(frozen=True)
class UrlRule:
    """A pattern and what it decides.

    anchored: the pattern starts at a host's label, so `net/fr/` fits the
    host `net` and all below it, with a path that starts with `/fr/`.
    Otherwise the pattern may start anywhere in the host and path.
    """

    pattern: str
    verdict: str
    anchored: bool = True

    def regex(self) -> re.Pattern[str]:
        body = ".*".join(re.escape(part) for part in self.pattern.split("*"))
        return re.compile(rf"^(?:[^/]*\.)?{body}" if self.anchored else body, re.DOTALL)

    def tokens(self) -> set[str]:
        """Tokens that every URL that fits must contain whole."""
        found = set()
        for m in _TOKEN.finditer(self.pattern.lower()):
            before, after = self.pattern[: m.start()], self.pattern[m.end() :]
            if (before[-1:] != "*" if before else self.anchored) and after and after[0] != "*":
                found.add(m[0])
        return found


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of a URL; both empty without `://`."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    end = re.search(r"[/?#]|$", rest).start()
    host = rest[:end].translate(_ASCII_LOWER)
    return host, re.match(r"[^?#]*", rest[end:])[0]


def index_rules(rules: list[UrlRule], counts: dict[str, int]) -> dict[str, list[tuple[UrlRule, re.Pattern[str]]]]:
    """Rules by their rarest token; rules without a sure token are filed under '' and always run."""
    index = defaultdict(list)
    for rule in rules:
        index[min(rule.tokens(), key=lambda t: (counts.get(t, 0), t), default="")].append((rule, rule.regex()))
    return dict(index)


def judge(url: str | None, index: dict[str, list[tuple[UrlRule, re.Pattern[str]]]]) -> tuple[str, str, UrlRule | None]:
    """Host, path and the longest fitting rule; anchored rules go before others."""
    host, path = split_url(url)
    where = host + path
    best = None
    for token in {"", *_TOKEN.findall(where.translate(_ASCII_LOWER))}:
        for rule, regex in index.get(token, ()):
            if regex.search(where) and (best is None or _rank(rule) > _rank(best)):
                best = rule
    return host, path, best


def _rank(rule: UrlRule) -> tuple[bool, int, str]:
    return rule.anchored, len(rule.pattern), rule.pattern


def filter_urls(pages: DataFrame, rules: list[UrlRule], default: str = "allow") -> DataFrame:
    """Each page's host, path, deciding rule and verdict.

    Returns page_id, host, path, rule (the pattern of the longest anchored
    rule that fits, else null), verdict (that rule's; else that of the
    longest other pattern that fits; else the default) and pattern (whichever
    of them decided, else null). A null url, or one without `://`, has an
    empty host and path, which no rule fits. Repeated rows are judged alike,
    other columns are ignored, and an empty table gives no rows.
    """
    wanted = sorted(set().union(*(r.tokens() for r in rules))) if rules else []
    tokens = F.array_distinct(F.regexp_extract_all(F.lower("url"), F.lit("([a-z0-9]+)"), F.lit(1)))
    # At most one count for each token of the rules comes back.
    known = F.array_intersect(tokens, F.array(*[F.lit(t) for t in wanted]).cast("array<string>"))
    counts = {r["token"]: r["count"] for r in pages.select(F.explode(known).alias("token")).groupBy("token").count().collect()}

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = index_rules(rules, counts)
        for batch in batches:
            found = [judge(u, index) for u in batch.column("url").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("page_id"),
                    pa.array([host for host, _, _ in found], pa.string()),
                    pa.array([path for _, path, _ in found], pa.string()),
                    pa.array([r.pattern if r and r.anchored else None for *_, r in found], pa.string()),
                    pa.array([r.verdict if r else default for *_, r in found], pa.string()),
                    pa.array([r.pattern if r else None for *_, r in found], pa.string()),
                ],
                names=["page_id", "host", "path", "rule", "verdict", "pattern"],
            )

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url").mapInArrow(
        judged, f"page_id {kind}, host string, path string, rule string, verdict string, pattern string"
    )
