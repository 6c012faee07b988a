"""Extract the main text of web pages using per-host voting.

Pages on the same host share templates. Each page scores its own containers and votes for the generalised tag-class path
of the best one. Votes are aggregated per host, and every page is then parsed again using the winning content paths.
This corrects pages where local scoring picks the wrong container, such as a short article above a long discussion.
Paths within the article are also voted on per host: a path that mostly holds the same text across different articles
is template boilerplate and is excluded.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from garimpo.llm.page_outline import PageOutline
from garimpo.llm.texts import iter_text_blocks, sanitize_text
from garimpo.llm.url_filter import url_host
from garimpo.plans.joins import salted_join, estimate_hot_keys, skew_join
from garimpo.plans.scratch import materialize

# A text counts as part of a host's template if at least this many distinct articles have it under the same path.
MIN_TEMPLATE_ARTICLES = 3

_PARTS_TYPE = pa.list_(pa.struct({"path": pa.string(), "digest": pa.int64()}))
_PAGE_VOTE_TYPE = pa.struct(
    {
        "host": pa.string(),
        "page": pa.string(),
        "paths": pa.list_(pa.string()),
        "vote": pa.string(),
        "article": pa.int64(),
        "parts": _PARTS_TYPE,
    }
)


def _vote_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, "html"):
        page_votes = []
        for row in block.to_pylist():
            outline = PageOutline(row["html"])
            vote = next(
                (path for path, is_best in outline.ballot().items() if is_best), None
            )
            page_votes.append(
                (row["host"], row["page"], outline.paths(), vote, *outline.parts())
            )
        yield pa.RecordBatch.from_struct_array(pa.array(page_votes, _PAGE_VOTE_TYPE))


def _extract_text_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, "html"):
        texts = []
        for row in block.select(["html", "path", "left_out"]).to_pylist():
            excluded = {
                (part["path"], part["digest"]) for part in row["left_out"] or ()
            }
            texts.append(
                PageOutline(row["html"]).main_text(
                    [] if row["path"] is None else [row["path"]], excluded
                )
            )
        yield block.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )


def _with_host_and_page_key(pages: DataFrame) -> DataFrame:
    """Add ``host`` and a ``page`` hash key that distinguishes pages with duplicate or null ids."""
    host = url_host(F.col("url")).alias("host")
    html = sanitize_text("html").alias("html")
    with_host = pages.select(F.col("page_id").cast("long"), "url", host, html)
    page_id = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    return with_host.withColumn(
        "page", F.sha2(F.concat_ws("/", page_id, "host", "html"), 256)
    )


def compute_page_votes(pages: DataFrame) -> DataFrame:
    """Return the ``host``, container ``paths`` and ``vote`` of each ``page``. The vote is null if it has no prose.

    ``article`` is a digest of the text the page votes for, and ``parts`` holds the path and digest of each of its parts.
    """
    return (
        _with_host_and_page_key(pages)
        .select("host", "page", "html")
        .mapInArrow(_vote_batches, from_arrow_type(_PAGE_VOTE_TYPE))
    )


def _explode_paths(page_votes: DataFrame) -> DataFrame:
    return page_votes.select("host", "page", "vote", F.explode("paths").alias("path"))


def count_votes(page_votes: DataFrame) -> DataFrame:
    """Count ``votes`` and the ``pages`` containing the path per ``host`` and ``path``, dropping paths with no votes."""
    by_path = _explode_paths(page_votes.where("vote IS NOT NULL")).groupBy(
        "host", "path"
    )
    counts = by_path.agg(
        F.count("*").alias("pages"),
        F.count_if(F.col("path") == F.col("vote")).alias("votes"),
    )
    return counts.where("votes > 0")


def select_content_paths(
    vote_counts: DataFrame, min_votes: int, min_share: float
) -> DataFrame:
    """Return each ``host`` and ``path`` that meets the vote thresholds, with its vote ``share``.

    The share is relative to the pages that contain the path, so a path that holds the article in one template but only
    a minor element in others does not displace their content paths.
    """
    with_share = vote_counts.withColumn("share", F.col("votes") / (F.col("pages") + 1))
    valid = with_share.where(
        (F.col("host") != "")
        & (F.col("votes") >= min_votes)
        & (F.col("share") >= min_share)
    )
    return valid.select("host", "path", "share")


def find_path_overrides(page_votes: DataFrame, content_paths: DataFrame) -> DataFrame:
    """Return each ``page`` that should be extracted from a different ``path`` than the one it voted for.

    Among the content paths a page contains, the highest share wins, with ties broken lexicographically. Each page joins
    only on its own paths, so the cost per page does not depend on how many templates its host has.
    """
    candidates = skew_join(_explode_paths(page_votes), content_paths, ["host", "path"])
    best = candidates.groupBy("page", "vote").agg(
        F.min(F.struct(-F.col("share"), "path"))["path"].alias("path")
    )
    return best.where("path IS DISTINCT FROM vote").select("page", "path")


def find_boilerplate_parts(page_votes: DataFrame) -> DataFrame:
    """Return each ``page`` that has boilerplate, with the parts to exclude in ``left_out``.

    A part is boilerplate if its text recurs across articles, and most of the host's text under that path does too.
    """
    path_keys = ["host", "path"]
    text_keys = ["host", "path", "digest"]
    parts = page_votes.where("host != ''").select(
        "host", "page", "article", F.inline("parts")
    )
    text_counts = parts.groupBy(*text_keys).agg(
        F.count_distinct("article").alias("articles")
    )
    is_recurring = F.col("articles") >= MIN_TEMPLATE_ARTICLES
    net_votes = F.sum(F.when(is_recurring, 1).otherwise(-1) * F.col("articles")).alias(
        "in_favour"
    )
    template_paths = (
        text_counts.groupBy(*path_keys).agg(net_votes).where("in_favour > 0")
    )
    boilerplate = skew_join(
        parts,
        skew_join(
            text_counts.where(is_recurring), template_paths, path_keys, "left_semi"
        ),
        text_keys,
        "left_semi",
    )
    return boilerplate.groupBy("page").agg(
        F.collect_set(F.struct("path", "digest")).alias("left_out")
    )


def extract_main_text(
    pages: DataFrame, *, min_votes: int = 2, min_share: float = 0.3
) -> DataFrame:
    """Return ``page_id``, ``url``, the article ``text`` and its length ``n_chars`` for every page.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and comments are removed. Character references
    are decoded, whitespace within a block is collapsed to one space, and blocks are separated by a blank line.

    A page with no host, or with none of its host's content paths, falls back to its own best container; ties go to the
    first. Null or empty HTML yields empty text, and long pages are not truncated. Duplicate rows and rows with null ids
    each vote and get their own output row. Other columns are ignored, and empty input yields an empty result.

    Args:
        pages: DataFrame with ``page_id``, ``url`` and ``html`` columns.
        min_votes: Minimum number of votes for a content path.
        min_share: Minimum fraction of the pages containing a path that must vote for it.
    """
    page_votes = materialize(compute_page_votes(pages))
    content_paths = materialize(
        select_content_paths(count_votes(page_votes), min_votes, min_share)
    )
    # Materializing gives the corrections a known size, so Spark can broadcast them when they are small.
    corrections = materialize(
        find_path_overrides(page_votes, content_paths).join(
            find_boilerplate_parts(page_votes), "page", "full"
        )
    )
    joined = salted_join(
        _with_host_and_page_key(pages),
        corrections,
        ["page"],
        estimate_hot_keys(page_votes, "page"),
        "url",
        "left",
    )
    extracted = joined.drop("host", "page").mapInArrow(
        _extract_text_batches, "page_id long, url string, text string"
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))
