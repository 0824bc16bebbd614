"""URL filtering with allow and block rules, implemented as a sort-merge range join.

Reversing the labels of ``blog.example.com`` gives the sort key ``com.example.blog.``, so a host and its subdomains
form the interval from ``com.example.`` up to ``com.example/``. Any two such intervals are nested or disjoint,
so a single scan over URLs and rules in key order only needs a stack of open intervals.

Keys are range-partitioned, and each rule is replicated to every partition its interval overlaps. Rules are never
broadcast, so there is no limit on their number. Boundaries can fall within a host, which splits skewed hosts.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pagetide.llm.frames import iter_rows, with_arrow_columns
from pagetide.session import shuffle_partitions

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_SAMPLES_PER_RANGE = 40
_MAX_RANGES = 16_384
_MAX_BOUNDARY_CHARS = 255


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, spread_by: str = "page_id"
) -> DataFrame:
    """Parse the ``url`` column and add ``host``, ``path``, the best-matching ``rule`` and its ``verdict``.

    The host runs from the first ``://`` up to ``/``, ``?`` or ``#``, with ASCII letters lowercased. The path runs
    from there up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    A rule ``(host, path, verdict)`` matches its host and all subdomains if its path is a prefix of the URL's path.
    The longest match wins; ties go to the longer host and then to ``block``. If no rule matches, ``rule`` is null
    and the verdict is ``default``. A null rule path is treated as empty. Rules without a host, or with a verdict
    other than ``allow`` or ``block``, are ignored.

    Rows of skewed hosts are salted using the ``spread_by`` column. Every input row is returned, including duplicates.
    Existing columns are preserved unless they share a name with an output column.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"The default verdict is {ALLOW} or {BLOCK}.")
    url = F.make_valid_utf8(F.coalesce(F.col("url").cast("string"), F.lit("")))
    parsed = pages.drop("rule", "verdict").withColumns(
        {
            "host": _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)),
            "path": F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2),
        }
    )
    salt = F.xxhash64(spread_by, "path").alias("salt")
    probes = parsed.select(
        _reversed_host_key(F.col("host")), "path", salt, F.struct("*").alias("page")
    )
    valid_rules = rules.where(
        (F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK)
    )
    intervals = valid_rules.select(
        _reversed_host_key(_ascii_lower(F.col("host"))),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    )
    combined = probes.unionByName(intervals.distinct(), allowMissingColumns=True)

    cuts = _sample_range_boundaries(probes.select("key").union(intervals.select("key")))
    with_ranges = with_arrow_columns(
        combined,
        partial(_overlapping_ranges, cuts),
        "ranges ARRAY<INT>",
        F.col("key"),
        F.col("salt"),
    )
    sorted_rows = (
        with_ranges.withColumn("range", F.explode("ranges"))
        .repartitionById(len(cuts) + 1, "range")
        .select("key", "path", "verdict", "page")
        .sortWithinPartitions("key", F.col("verdict").asc_nulls_last())
    )
    schema = StructType(
        [sorted_rows.schema["page"], *StructType.fromDDL("rule STRING, verdict STRING")]
    )
    results = sorted_rows.mapInArrow(_match_sorted_urls, schema)
    return results.select(
        "page.*", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _reversed_host_key(host: Column) -> Column:
    return F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")
    ).alias("key")


def _sample_range_boundaries(keys: DataFrame) -> list[str]:
    """Estimate partition boundaries from the quantiles of a key sample.

    The target sample size depends only on the partition count. A hot key can appear as several boundaries.
    """
    num_ranges = min(shuffle_partitions(keys.sparkSession), _MAX_RANGES)
    sample = keys.sample(
        min(1.0, num_ranges * _SAMPLES_PER_RANGE / max(keys.count(), 1)), seed=0
    )
    sorted_keys = sorted(
        key
        for (key,) in sample.select(F.left("key", F.lit(_MAX_BOUNDARY_CHARS))).collect()
    )
    return sorted_keys[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]


def _overlapping_ranges(
    cuts: list[str], keys: pa.Array, salts: pa.Array
) -> list[list[list[int]]]:
    """Assign each rule (null salt) to all overlapping ranges, and each URL to one of its key's ranges by salt."""
    assignments = []
    for key, salt in zip(keys.to_pylist(), salts.to_pylist()):
        range_ids = range(
            bisect_left(cuts, key),
            bisect_right(cuts, key[:-1] + "/" if salt is None else key) + 1,
        )
        assignments.append(
            list(range_ids) if salt is None else [range_ids[salt % len(range_ids)]]
        )
    return [assignments]


@dataclass
class _HostRules:
    """Rules for a single host, indexed by path prefix."""

    key: str
    verdicts: dict[str, str] = field(default_factory=dict)
    path_lengths: set[int] = field(default_factory=set)

    def fitting(self, path: str) -> Iterator[tuple[int, int, str, str]]:
        """Yield ``(rule length, host length, rule, verdict)`` for each match. The lengths determine precedence."""
        for length in self.path_lengths:
            if length <= len(path) and (verdict := self.verdicts.get(path[:length])):
                host = ".".join(reversed(self.key[:-1].split(".")))
                yield len(host) + length, len(host), host + path[:length], verdict


def _match_sorted_urls(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match URLs to rules. Rows must be sorted by key and, within a key, as allow rules, block rules, then URLs."""
    stack: list[_HostRules] = []
    for batch in batches:
        rules, verdicts = [], []
        for key, path, verdict in iter_rows([batch.drop_columns("page")]):
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if verdict:
                if not stack or stack[-1].key != key:
                    stack.append(_HostRules(key))
                stack[-1].verdicts[path] = verdict
                stack[-1].path_lengths.add(len(path))
            else:
                *_, rule, verdict = max(
                    (match for host in stack for match in host.fitting(path)),
                    default=(None, None),
                )
                rules.append(rule)
                verdicts.append(verdict)
        pages = batch.select(["page"]).filter(batch["verdict"].is_null())
        yield pages.append_column("rule", pa.array(rules, pa.string())).append_column(
            "verdict", pa.array(verdicts, pa.string())
        )
