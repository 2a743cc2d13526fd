"""Extract the main text of web pages using DOM paths learned per host.

Scoring a single page is unreliable: its article may be shorter than an adjacent advert. However, a
host's pages share a few templates. Each page votes for the tag-and-class path of its best
container, Spark aggregates the votes per host, and a second pass extracts text at the host's top
paths. The same aggregation identifies insets: elements inside the article whose text repeats
across pages. Each inset text is then checked, and removed only if it also occurs in other articles.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    expr,
    inline,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    sha2,
    size,
    sort_array,
    struct,
    when,
)

from mailtrail.folders import release_materialized, materialize
from mailtrail.llm.columns import column, sanitize_text
from mailtrail.llm.containers import ScoredPage
from mailtrail.llm.workers import ship_library, with_computed_column
from mailtrail.operators.joins import lookup_join

_HOST_PATTERN = (
    r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:\s]+)"
)
_PAGE_BATCH_SIZE = 256
_VOTES_TYPE = pa.list_(
    pa.struct({"path": pa.string(), "digest": pa.int64(), "is_inset": pa.bool_()})
)
_CONTAINER_SCHEMA = pa.schema(
    dict(
        host=pa.string(),
        page=pa.string(),
        body=pa.int64(),
        path=pa.string(),
        digest=pa.int64(),
    )
)
# Maximum distinct-text ratio for an inset path, relative to that of the host's articles.
_MAX_INSET_DISTINCT_RATIO = 0.25


def extract_articles(
    pages_df: DataFrame,
    paths_df: DataFrame | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return `page_id`, `url`, the article `text`, `n_chars` and the `host_path` used for each row.

    Character references are decoded, whitespace within a block is collapsed, and blocks are
    separated by blank lines. `paths_df` is the output of `learn_host_paths`; it is computed from
    `pages_df` by default, but can come from an earlier crawl. Pages are shuffled only if that table
    is too large to broadcast (in which case skewed hosts are salted), or if the table of
    page-specific insets is. Repeated inset text is always detected from `pages_df`.

    A page with no host or no matching path falls back to its own container scores and has a null
    `host_path`. Null or empty HTML produces empty text. Duplicate rows are preserved, empty input
    produces empty output, and other columns are ignored.
    """
    ship_library(pages_df.sparkSession)
    paths_df = (
        learn_host_paths(pages_df, url_col=url_col, html_col=html_col)
        if paths_df is None
        else paths_df
    )
    html_df = pages_df.select(
        column(id_col).alias("page_id"),
        column(url_col).cast("string").alias("url"),
        _extract_host(url_col),
        sanitize_text(html_col).alias("html"),
    )
    paths_df = paths_df.select("host", "paths", "insets")
    joined_df = lookup_join(html_df, paths_df, ["host"], "left")
    if not (inset_hosts_df := paths_df.filter(size("insets") > 0)).isEmpty():
        page_specific_df = _find_page_specific_insets(
            lookup_join(html_df.select("host", "html"), inset_hosts_df, ["host"])
        )
        joined_df = lookup_join(
            joined_df.withColumn("page", _page_key()),
            page_specific_df,
            ["page"],
            "left",
        )
        repeated_insets = coalesce(array_except("insets", "own"), "insets")
        joined_df = joined_df.withColumn("insets", repeated_insets).drop("page", "own")
    output_cols = (
        lit(None).cast("string").alias(name) for name in ("text", "host_path")
    )
    articles_df = joined_df.mapInArrow(
        _extract_article_batches, html_df.select("page_id", "url", *output_cols).schema
    )
    n_chars = length("text").cast("long").alias("n_chars")
    return articles_df.select("page_id", "url", "text", n_chars, "host_path")


def learn_host_paths(
    pages_df: DataFrame,
    min_votes: int = 2,
    min_share: float = 0.2,
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return, per `host`, the `paths` with at least `min_votes` and `min_share` of its votes.

    Hosts with no qualifying path are omitted. Paths are sorted by descending vote count, then by
    name. `insets` meet the same thresholds, but are nested in the article and have near-constant
    text. Hosts are lowercased and stripped of `www.`. Votes are partially aggregated before the
    shuffle, so large hosts do not cause skew.
    """

    def compute_votes(sources: pa.Array) -> pa.Array:
        return pa.array(
            [ScoredPage(page).ballot() for page in sources.to_pylist()], _VOTES_TYPE
        )

    html_df = pages_df.select(
        _extract_host(url_col), sanitize_text(html_col).alias("html")
    ).dropna()
    votes_type = "array<struct<path: string, digest: long, is_inset: boolean>>"
    votes_df = with_computed_column(
        html_df, "ballot", votes_type, col("html"), compute_votes
    )
    keys = ["host", "is_inset", "path"]
    counts_df = (
        votes_df.select("host", inline("ballot"))
        .groupingSets([keys, keys[:-1]], *keys)
        .agg(
            expr("count(*) AS votes"),
            expr("approx_count_distinct(digest, 0.1) AS texts"),
        )
    )
    counts_df = materialize(counts_df.filter(col("votes") >= min_votes), "votes")

    distinct_ratio = col("texts") / col("votes")
    totals_df = counts_df.filter("path IS NULL AND NOT is_inset").select(
        "host", "votes", distinct_ratio
    )
    selected_df = (
        counts_df.dropna()
        .join(totals_df.toDF("host", "total", "usual_variety"), "host")
        .filter(col("votes") / col("total") >= min_share)
        .filter(
            ~col("is_inset")
            | (distinct_ratio <= col("usual_variety") * _MAX_INSET_DISTINCT_RATIO)
        )
    )

    def rank_paths(condition: Column) -> Column:
        entry = when(condition, struct(-col("votes"), "path"))
        return sort_array(collect_list(entry))["path"]

    agg_exprs = rank_paths(~col("is_inset")).alias("paths"), rank_paths(
        col("is_inset")
    ).alias("insets")
    paths_df = materialize(selected_df.groupBy("host").agg(*agg_exprs), "paths")
    release_materialized(counts_df)
    return paths_df


def _find_page_specific_insets(pages_df: DataFrame) -> DataFrame:
    """Return each `page` that has page-specific insets, with their paths in `own`.

    An inset is page-specific if its host, path and text occur with only one distinct article body.
    The check is exact and is partially aggregated before the shuffle.
    """

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _PAGE_BATCH_SIZE):
                pages = batch.slice(start, _PAGE_BATCH_SIZE).to_pylist()
                yield pa.RecordBatch.from_pylist(
                    [*chain(*map(_boxes, pages))], _CONTAINER_SCHEMA
                )

    schema = "host string, page string, body long, path string, digest long"
    insets_df = materialize(
        pages_df.withColumn("page", _page_key()).mapInArrow(compute_digests, schema),
        "boxes",
    )
    join_keys = ["host", "path", "digest"]
    texts_df = insets_df.groupBy(*join_keys).agg(
        (F.min("body") == F.max("body")).alias("is_own")
    )
    page_specific_df = lookup_join(
        insets_df, texts_df.filter("is_own").select(*join_keys), join_keys, "left_semi"
    )
    page_specific_df = materialize(
        page_specific_df.groupBy("page").agg(collect_set("path").alias("own")),
        "own-boxes",
    )
    release_materialized(insets_df)
    return page_specific_df


def _boxes(page: dict) -> list[dict]:
    body_digest, digests = ScoredPage(page["html"]).inset_digests(
        page["paths"] or (), page["insets"]
    )
    page_fields = {"host": page["host"], "page": page["page"], "body": body_digest}
    return [
        {**page_fields, "path": path, "digest": digest}
        for path, digest in digests.items()
    ]


def _page_key() -> Column:
    return sha2(concat_ws(" ", "host", "html"), 256)


def _extract_host(url_col: str) -> Column:
    return nullif(
        regexp_extract(lower(column(url_col)), _HOST_PATTERN, 1), lit("")
    ).alias("host")


def _extract_article_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _PAGE_BATCH_SIZE):
            pages = batch.slice(start, _PAGE_BATCH_SIZE)
            texts, matched_paths = zip(
                *map(
                    _extract_article,
                    pages.select(["html", "paths", "insets"]).to_pylist(),
                )
            )
            articles = pages.select(["page_id", "url"]).append_column(
                "text", pa.array(texts)
            )
            yield articles.append_column(
                "host_path", pa.array(matched_paths, pa.string())
            )


def _extract_article(page: dict) -> tuple[str, str | None]:
    return ScoredPage(page["html"]).article(page["paths"] or (), page["insets"] or ())
