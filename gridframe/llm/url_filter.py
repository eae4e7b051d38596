"""Filter pages by URL against allowlists and blocklists of any size.

Site rules and individually blocked URLs are combined into one table of keys. Each URL generates a few candidate keys,
and a blocked Bloom filter rejects nearly all of them map-side. Only pages with a Bloom filter hit are shuffled, into an
exact hash join that removes the false positives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    expr,
    length,
    lit,
    size,
    split,
    struct,
    substr,
    substring_index,
    when,
)

from gridframe.llm.bloom import BLOOM_FILTER_BYTES, BlockedBloomFilter
from gridframe.llm.frames import (
    salted_left_join,
    checkpoint_to_parquet,
    estimate_task_count,
    unpack_row_struct,
    pack_row_struct,
)
from gridframe.llm.urls import canonicalize_url, extract_host, lower_ascii, extract_path

ALLOW, BLOCK = "allow", "block"

_ENTRIES_PER_TASK = 500_000


def classify_urls(
    pages: DataFrame,
    rules: DataFrame | None = None,
    blocked: DataFrame | None = None,
    filter_bytes: int = BLOOM_FILTER_BYTES,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``listed`` to ``pages`` (``page_id``, ``url``).

    ``rules`` has a ``rule`` such as ``example.com/en/`` and its ``verdict``. A rule matches its host and all subdomains
    when its path is a prefix of the page's path. The longest match wins; ties prefer a blocking rule, then the
    lexicographically last one. If no rule matches, a page is blocked when it is ``listed``, meaning that its canonical
    URL equals that of a ``url`` in ``blocked``.

    A null URL, or one without ``://``, has an empty host and path and is allowed. URLs are never truncated. Entries
    without a host or a valid verdict are ignored. Duplicate pages and pages with a null id are preserved, and other
    columns pass through unless an added column has the same name. The result does not depend on ``filter_bytes``.
    """
    if rules is None and blocked is None:
        raise ValueError("Give rules, blocked URLs or both.")
    entries = checkpoint_to_parquet(_build_filter_entries(rules, blocked))
    num_entries, rule_shapes = entries.agg(count("*"), collect_set("shape")).first()
    bloom_filter = BlockedBloomFilter.of(entries, "key", num_entries, filter_bytes)

    url = col("row.url")
    probed_pages = (
        pack_row_struct(pages)
        .withColumns({"host": extract_host(url), "path": extract_path(url)})
        .withColumn(
            "keys",
            array_compact(
                array_append(_candidate_rule_keys(rule_shapes), canonicalize_url(url))
            ),
        )
        .withColumn("passes", bloom_filter.passes("keys"))
        .selectExpr(
            "row", "host", "path", "filter(keys, (key, i) -> passes[i]) AS hits"
        )
    )
    candidates = probed_pages.filter("size(hits) > 0")
    verified_hits = checkpoint_to_parquet(
        _verify_filter_hits(
            candidates,
            entries,
            estimate_task_count(pages.sparkSession, num_entries, _ENTRIES_PER_TASK),
        )
    )
    joined = salted_left_join(
        candidates, verified_hits, "hits", "pages", col("row.page_id")
    )
    return unpack_row_struct(
        joined.unionByName(
            probed_pages.filter("size(hits) = 0"), allowMissingColumns=True
        ),
        host=col("host"),
        path=col("path"),
        rule=col("best.key"),
        verdict=coalesce("best.verdict", when(col("listed"), BLOCK), lit(ALLOW)),
        listed=coalesce("listed", lit(False)),
    )


def _build_filter_entries(
    rules: DataFrame | None, blocked: DataFrame | None
) -> DataFrame:
    """Return one row per ``key``. Rules also have a ``verdict`` and a ``shape`` (host label count and path length)."""
    entry_dfs = []
    if rules is not None:
        host = lower_ascii(substring_index("rule", "/", 1))
        path = substr("rule", length(host) + 1)
        shape = struct(
            size(split(host, r"\.")).alias("labels"), length(path).alias("length")
        )
        valid_rules = rules.filter((host != "") & col("verdict").isin(ALLOW, BLOCK))
        grouped_rules = valid_rules.groupBy(
            concat(host, path).alias("key"), shape.alias("shape")
        )
        entry_dfs.append(grouped_rules.agg(F.max("verdict").alias("verdict")))
    if blocked is not None:
        blocked_keys = (
            blocked.select(canonicalize_url(col("url")).alias("key"))
            .dropna()
            .distinct()
        )
        null_rule_columns = (
            "cast(NULL AS struct<labels: int, length: int>) AS shape",
            "string(NULL) AS verdict",
        )
        entry_dfs.append(blocked_keys.selectExpr("key", *null_rule_columns))
    return entry_dfs[0].unionByName(entry_dfs[1]) if entry_dfs[1:] else entry_dfs[0]


def _candidate_rule_keys(shapes: list) -> Column:
    """Build the rule keys that could match a page. Their number depends on the distinct shapes, not the rule count."""
    shape_literals = ", ".join(
        f"struct({shape.labels}, {shape.length})" for shape in sorted(shapes)
    )
    key_expr = (
        "concat(substring_index(host, '.', -shape.labels), left(path, shape.length))"
    )
    keys_expr = f"transform(cast(array({shape_literals}) AS array<struct<labels: int, length: int>>), shape -> {key_expr})"
    return expr(f"array_distinct(filter({keys_expr}, key -> NOT startswith(key, '/')))")


def _verify_filter_hits(
    candidates: DataFrame, entries: DataFrame, num_partitions: int
) -> DataFrame:
    """Return the ``pages`` count, ``best`` matching rule and ``listed`` flag for each distinct ``hits`` array.

    Pages with identical hits share one lookup. A hot key that appears in many arrays, such as a domain-wide rule, is
    looked up once per salt to avoid skew. Each task builds its hash table from a bounded share of the entries.
    """
    distinct_hits = checkpoint_to_parquet(
        candidates.groupBy("hits").agg(count("*").alias("pages"))
    )
    exploded_hits = distinct_hits.selectExpr(
        "*", "explode(hits) AS key", f"pmod(xxhash64(hits), {num_partitions}) AS salt"
    )
    salted_keys = (
        exploded_hits.select("key", "salt")
        .distinct()
        .repartition(num_partitions, "key")
    )
    matches = salted_keys.join(
        entries.repartition(num_partitions, "key").hint("shuffle_hash"), "key"
    ).withColumn("found", lit(True))
    best_rule = F.max(
        when(
            col("verdict").isNotNull(),
            struct(length("key").alias("length"), "verdict", "key"),
        )
    )
    is_listed = F.max(col("found") & col("verdict").isNull())
    joined = exploded_hits.join(matches.hint("merge"), ["key", "salt"], "left")
    return joined.groupBy("hits", "pages").agg(
        best_rule.alias("best"), is_listed.alias("listed")
    )
