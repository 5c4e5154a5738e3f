"""URL allowlist and blocklist filtering using a trie of host labels and path segments.

An *entry* is a host plus a path prefix, such as ``example.net/en/``. It matches URLs with that path
prefix on the host or any of its subdomains. Either part may be omitted: ``net`` matches any path,
and ``/cgi-bin/`` any host. The longest matching entry takes precedence.
"""

import string
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    count_if,
    lit,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_replace,
    struct,
    substr,
    substring_index,
    translate,
    when,
    zeroifnull,
)

from tributary.functions.columns import floor_div
from tributary.llm.batches import iter_text_bytes
from tributary.operators.ordering import with_exclusive_prefix_sum
from tributary.operators.relational import union_all
from tributary.operators.skew import salted_join
from tributary.session import materialize

ALLOW, BLOCK = "allow", "block"
# Worker memory overhead per trie edge, excluding its text.
BYTES_PER_STEP = 200
# Fields are ordered by precedence, so taking the max selects the winning match.
MATCH_TYPE = "length int, host_labels int, rule string, verdict string"

_MATCH_ARROW_TYPE = pa.struct(
    {
        "length": pa.int32(),
        "host_labels": pa.int32(),
        "rule": pa.string(),
        "verdict": pa.string(),
    }
)
_ROOT = 0


class RuleTrie:
    """A trie of entries keyed by reversed host labels followed by complete path segments.

    ``steps`` maps a node and a label or segment to the child node. The part of a path after its
    last slash is the *stem*: ``entries`` maps a node and stem to an entry, and ``stem_lengths``
    holds the stem lengths to check at each node. Lookup time therefore depends on the length of
    the URL, not on the number of entries.
    """

    def __init__(self, steps: dict, entries: dict, stem_lengths: dict) -> None:
        self.steps = steps
        self.entries = entries
        self.stem_lengths = stem_lengths

    @classmethod
    def of(cls, rules: Iterable[tuple[str, str]]) -> "RuleTrie":
        trie = cls({}, {}, {})
        for entry, verdict in rules:
            host, slash, path = entry.partition("/")
            *segments, stem = (slash + path).split("/")
            node = _ROOT
            for step in (
                *_reversed_host_labels(host),
                *(segment + "/" for segment in segments),
            ):
                node = trie.steps.setdefault((node, step), len(trie.steps) + 1)
            trie.entries[node, stem] = entry, verdict
            trie.stem_lengths[node] = tuple(
                {len(stem), *trie.stem_lengths.get(node, ())}
            )
        return trie

    def matches(self, host: str, path: str) -> Iterator[tuple[int, int, str, str]]:
        """Yield every matching entry as a ``MATCH_TYPE`` tuple."""
        segments = path.split("/")
        for host_labels, host_node in enumerate(
            self._walk(_ROOT, _reversed_host_labels(host))
        ):
            path_nodes = self._walk(host_node, (segment + "/" for segment in segments))
            for segment, node in zip(segments, path_nodes, strict=False):
                for length in self.stem_lengths.get(node, ()):
                    if rule := self.entries.get((node, segment[:length])):
                        yield len(rule[0]), host_labels, *rule

    def _walk(self, node: int, steps: Iterable[str]) -> Iterator[int]:
        yield node
        for step in steps:
            if (node := self.steps.get((node, step))) is None:
                return
            yield node


def split_url(url: Column, canonical: bool = False) -> tuple[Column, Column]:
    """Split a URL into its ASCII-lowercased host and its path. Both are empty without a ``://``.

    With ``canonical``, strip any userinfo, port and trailing dot from the host, and default an
    empty path to ``/``.
    """
    url = coalesce(url, lit(""))
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    if canonical:
        path = when((path == "") & (host != ""), "/").otherwise(path)
        host = regexp_replace(substring_index(host, "@", -1), r"\.?(?::\d*)?\z", "")
    return host.alias("host"), path.alias("path")


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    canonical: bool = False,
    max_trie_bytes: int = 128 << 20,
) -> DataFrame:
    """Return each row as a ``page`` struct with its ``url``'s ``host``, ``path``, rule and verdict.

    ``rules`` has an ``entry`` and a ``verdict`` (allow or block). ``rule`` is the longest matching
    entry, or null if none matches, in which case the verdict is ``default``. Ties go to the entry
    with the longer host. An entry listed as both allow and block is blocked, and null or empty
    entries are ignored.

    Rules that fit in ``max_trie_bytes`` are broadcast as a single trie, so pages are not shuffled.
    Larger rule sets are split into several tries that are matched sequentially against the
    distinct URLs, with the same result.

    Every row, including duplicates, is classified by its full URL and keeps all its columns. A
    null URL matches no entry. Empty input gives empty output, and with no rules every row gets the
    default verdict.
    """
    entries = _normalize_rules(rules)
    num_steps = regexp_count("entry", lit("[./]")) + 2
    entry_bytes = octet_length("entry") + num_steps * BYTES_PER_STEP
    is_invalid = ~col("verdict").isin(ALLOW, BLOCK).eqNullSafe(True)
    total_bytes, invalid_count = entries.agg(
        zeroifnull(F.sum(entry_bytes)), count_if(is_invalid)
    ).first()
    if invalid_count or default not in (ALLOW, BLOCK):
        raise ValueError(f"Every verdict must be {ALLOW} or {BLOCK}")
    entries = entries.groupBy("entry").agg(F.max("verdict").alias("verdict"))

    parsed = pages.select(struct("*").alias("page"), *split_url(col("url"), canonical))
    if total_bytes <= max_trie_bytes:
        classified = parsed.withColumn("match", _longest_match(entries))
    else:
        with_offsets = with_exclusive_prefix_sum(
            entries, ["entry"], entry_bytes, "offset"
        )
        tries = materialize(
            with_offsets.withColumn("trie", floor_div(col("offset"), max_trie_bytes))
        )
        classified = salted_join(
            parsed, _match_tries_sequentially(parsed, tries), ["host", "path"]
        )
    verdict = coalesce("match.verdict", lit(default)).alias("verdict")
    return classified.select("page", "host", "path", "match.rule", verdict)


def drop_blocked(pages: DataFrame, rules: DataFrame, **options: object) -> DataFrame:
    """Filter out the rows that :func:`classify_urls` blocks, keeping the columns of ``pages``."""
    return (
        classify_urls(pages, rules, **options)
        .filter(col("verdict") == ALLOW)
        .select("page.*")
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Lowercase the host of each entry and drop null or empty entries."""
    host = substring_index("entry", "/", 1)
    lower_host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    entry = concat(lower_host, substr(col("entry"), F.length(host) + 1))
    return rules.filter(col("entry") != "").select(entry.alias("entry"), "verdict")


def _longest_match(entries: DataFrame) -> Column:
    """Return each row's longest matching entry. ``entries`` must be small enough to broadcast."""
    collected = entries.select("entry", "verdict").toArrow().to_pydict()
    trie = RuleTrie.of(zip(collected["entry"], collected["verdict"], strict=True))
    broadcast_trie = entries.sparkSession.sparkContext.broadcast(vars(trie))

    @arrow_udf(MATCH_TYPE)
    def find_longest_match(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        find_matches = RuleTrie(**broadcast_trie.value).matches
        best_matches = [
            max(
                find_matches(
                    host.decode(errors="replace"), path.decode(errors="replace")
                ),
                default=None,
            )
            for host, path in zip(
                iter_text_bytes(hosts), iter_text_bytes(paths), strict=True
            )
        ]
        return pa.array(best_matches, _MATCH_ARROW_TYPE)

    return find_longest_match("host", "path")


def _match_tries_sequentially(df: DataFrame, tries: DataFrame) -> DataFrame:
    """Return each distinct ``host`` and ``path`` with its best ``match`` across all tries."""
    urls = materialize(df.select("host", "path").distinct())
    match_dfs = [urls]
    for (trie_id,) in tries.select("trie").distinct().collect():
        match = _longest_match(tries.filter(col("trie") == trie_id))
        match_dfs.append(
            materialize(urls.withColumn("match", match).dropna(subset="match"))
        )
    return materialize(
        union_all(match_dfs).groupBy("host", "path").agg(F.max("match").alias("match"))
    )


def _reversed_host_labels(host: str) -> list[str]:
    return host.split(".")[::-1] if host else []
