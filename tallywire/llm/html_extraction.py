"""Extract the main text of web pages using per-host voting on the content container.

Each page scores its containers and votes for the tag-and-class path of the best one. Spark counts the
votes per host, and each page is then parsed again using its host's top paths. This selects the
right container even on pages where the comments score higher than the article.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywire.llm.frames import look_up
from tallywire.llm.html_page import Page
from tallywire.llm.text import apply_text_udf
from tallywire.session import materialize

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:]+)"
_VOTE_TYPE = pa.struct({"path": pa.string(), "path_hash": pa.int64()})


def find_top_content_paths(
    pages: DataFrame, *, per_host: int = 3, min_votes: int = 2
) -> DataFrame:
    """Return each host's top ``per_host`` paths by votes: ``host``, ``place``, ``path``, ``path_hash``, ``votes``.

    Pages with no host in their ``url`` or with no text do not vote. Ties are broken by ascending path.
    """
    page_votes = pages.select(_extract_host().alias("host"), "html").where(
        F.col("host").isNotNull()
    )
    page_votes = page_votes.select(
        "host",
        apply_text_udf(_vote_for_paths, "path string, path_hash long", "html").alias(
            "ballot"
        ),
    )
    vote_counts = page_votes.groupBy("host", "ballot.path", "ballot.path_hash").agg(
        F.count("*").alias("votes")
    )
    rank = F.row_number().over(
        Window.partitionBy("host").orderBy(F.desc("votes"), "path")
    )
    ranked = vote_counts.where(
        F.col("path").isNotNull() & (F.col("votes") >= min_votes)
    ).withColumn("place", rank)
    return ranked.where(F.col("place") <= per_host).select(
        "host", "place", "path", "path_hash", "votes"
    )


def extract_main_text(pages: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` extracted from ``html`` for each row of ``pages``.

    ``paths`` is the output of ``find_top_content_paths``, computed from ``pages`` by default. A page with
    no host, or with none of its host's paths, falls back to its own best container.

    Menus, page headers, footers, sidebars, notices, adverts, forms, scripts, styles, hidden elements
    and reader comments are excluded. Character references are decoded, whitespace within a block
    is collapsed to one space, and blocks are joined with newlines. ``<br>`` ends a block.

    Null, empty or boilerplate-only HTML yields an empty string. Pages are parsed in full regardless of
    length or depth. Duplicate rows each vote and each produce an output row, null ids and URLs are
    passed through, and other columns are ignored.
    """
    paths = find_top_content_paths(pages) if paths is None else paths
    ranked_hashes = F.sort_array(
        F.collect_list(F.struct("place", "path_hash"))
    ).path_hash
    grouped_by_host = paths.groupBy(F.xxhash64("host").alias("host_hash"))
    host_paths = materialize(
        grouped_by_host.agg(ranked_hashes.alias("paths"), F.sum("votes").alias("votes"))
    )
    join_key = F.coalesce(_extract_host(), F.concat_ws("/", F.lit(""), "page_id"))
    keyed_pages = pages.select(
        "page_id", "url", "html", F.xxhash64(join_key).alias("host_hash")
    )
    joined = look_up(
        keyed_pages,
        host_paths,
        ["host_hash"],
        weight="votes",
        spread=F.struct("page_id", "url"),
    )
    schema = pages.select("page_id", "url", F.col("html").alias("text")).schema
    return joined.select(
        "page_id", "url", F.make_valid_utf8("html").alias("html"), "paths"
    ).mapInArrow(_extract_text_batches, schema)


def _extract_host() -> Column:
    return F.nullif(F.lower(F.regexp_extract("url", _HOST_PATTERN, 1)), F.lit(""))


def _vote_for_paths(htmls: pa.Array) -> pa.Array:
    best_containers = (Page(html or "").best_container() for html in htmls.to_pylist())
    return pa.array(
        [
            (best.path, best.path_hash) if best.chars else (None, None)
            for best in best_containers
        ],
        _VOTE_TYPE,
    )


def _extract_text_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for html, paths in zip(batch["html"], batch["paths"].to_pylist()):
            page = Page(html.as_py() or "")
            texts.append(page.text_of(page.best_container(paths)))
        yield batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, batch["html"].type)
        )
