"""Allow and block rules for URLs, joined to them by a sorted sweep.

Hosts are compared from their last label on: `blog.example.org` becomes
`org.example.blog.`, and a rule for `example.org` covers the interval of keys that
begin with `org.example.`.  Intervals are nested or apart, so a sweep over sorted
keys needs only a stack of the rules that are open at the current key.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clubspark.llm.text import free_name
from clubspark.session import python_workers_can_import

#: Rules broadcast at once; more are swept block by block, and the longest match is carried along.
BLOCK_RULES = 500_000


class Rule(NamedTuple):
    """A verdict for the URLs of a host and its subdomains whose path begins with `path`."""

    host: str
    path: str
    verdict: str

    @property
    def key(self) -> str:
        return host_key(self.host)

    @property
    def rank(self) -> tuple[int, int]:
        """The longest rule wins; of equally long ones that with the longer host."""
        return len(self.host) + len(self.path), len(self.host)


RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)


def host_key(host: str) -> str:
    """The labels in reverse order, each followed by a dot."""
    return ".".join(reversed(host.split("."))) + "."


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for null and for text without `://`."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def sweep(keys: list[str], paths: list[str], rules: list[Rule], state: tuple[int, list[Rule]]) -> tuple[list, tuple]:
    """The best rule for each key and path, or None; keys and rules are sorted by key.

    `state` is the number of rules passed and the stack of open ones; it is
    returned for the keys that follow.
    """
    passed, stack = state
    best = []
    for key, path in zip(keys, paths):
        while passed < len(rules) and rules[passed].key <= key:
            while stack and not rules[passed].key.startswith(stack[-1].key):
                stack.pop()
            stack.append(rules[passed])
            passed += 1
        while stack and not key.startswith(stack[-1].key):
            stack.pop()
        best.append(max((r for r in stack if path.startswith(r.path)), key=lambda r: r.rank, default=None))
    return best, (passed, stack)


def apply_rules(urls: DataFrame, rules: list[Rule], default: str = "allow") -> DataFrame:
    """`urls` with host, path, rule (as host and path, or null) and verdict of column `url`.

    URLs that no rule fits get the default verdict.  Columns with those names are
    replaced.
    """
    spark = urls.sparkSession
    python_workers_can_import(spark)
    host, path = url_parts(F.col("url"))
    parts = urls.withColumns({"host": host, "path": path})
    key = free_name(parts, "host_key")
    labels = F.reverse(F.split("host", r"\."))
    best = free_name(parts, "best_rule")
    # Ordering by path and a hash too lets a host with very many URLs span several tasks.
    sorted_urls = (
        parts.withColumn(key, F.concat(F.array_join(labels, "."), F.lit(".")))
        .withColumn(best, F.lit(None).cast("array<string>"))
        .repartitionByRange(F.col(key), F.col("path"), F.xxhash64("url", F.monotonically_increasing_id()))
        .sortWithinPartitions(key)
    )
    ordered = sorted(rules, key=lambda r: r.key)
    for at in range(0, len(ordered), BLOCK_RULES):
        sent = spark.sparkContext.broadcast(ordered[at:at + BLOCK_RULES])

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            state = (0, [])
            for batch in batches:
                found, state = sweep(batch.column(key).to_pylist(), batch.column("path").to_pylist(), sent.value, state)
                before = [b and Rule(*b) for b in batch.column(best).to_pylist()]
                longest = [max(filter(None, pair), key=lambda r: r.rank, default=None) for pair in zip(found, before)]
                column = pa.array([r and list(r) for r in longest], pa.list_(pa.string()))
                yield batch.set_column(batch.schema.get_field_index(best), best, column)

        sorted_urls = sorted_urls.mapInArrow(run, sorted_urls.schema)
    rule = F.col(best)
    return sorted_urls.withColumns(
        {"rule": F.concat(rule[0], rule[1]), "verdict": F.coalesce(rule[2], F.lit(default))}
    ).drop(key, best)


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every page's URL."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    return apply_rules(pages, list(RULES)).select("page_id", "host", "path", "rule", "verdict")
