"""Extract the main text of web pages by voting across the pages of each host.

Single-page heuristics often fail on a short article with a long comment thread, but pages from the same host share a
few templates. Each page therefore votes for its highest-scoring container, the votes are aggregated by host and
normalised path, and a second pass extracts each page's text from the top-ranked paths.
"""

import re
import zlib
from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.llm.documents import unique_column_name
from starmill.llm.markup import ROOT_PATH, TextBlock, Page
from starmill.sources.scratch import materialize

# A block has full weight in its own container, and its weight decays by this factor per ancestor level.
_DECAY = 0.5
_ARTICLE_BONUS = 4.0
_HEADLINE_BONUS = 2.5

_HOST_PATTERN = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:\s]*)"
)
_NUMBER_PATTERN = re.compile(r"[0-9]+")
_VOTE_TYPE = pa.struct(
    [("path", pa.string()), ("score", pa.int64()), ("content", pa.int64())]
)
_EXTRACTION_TYPE = pa.struct([("path", pa.string()), ("text", pa.string())])


def extract_main_text(pages: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """Replace each row's `html` with its main `text`, `n_chars` and the `content_path` it was extracted from.

    `paths` defaults to `rank_content_paths(pages)`, but can come from an earlier crawl. Each page uses the first of
    its host's paths that it contains. If none match, or it has no `url`, it falls back to its own highest-scoring
    container. Menus, headers, footers, sidebars, notices, adverts, forms, scripts and comments are removed. Character
    references are decoded, whitespace within blocks is collapsed, and blocks are separated by a blank line.
    Null or empty HTML yields empty text.
    """

    @F.arrow_udf("path string, text string")
    def extract_udf(html_batch: pa.Array, paths_batch: pa.Array) -> pa.Array:
        pairs = zip(html_batch, paths_batch)
        return pa.array(
            (
                _extract_content(html.as_py() or "", ranked_paths.as_py() or ())
                for html, ranked_paths in pairs
            ),
            _EXTRACTION_TYPE,
        )

    temp_name = unique_column_name(pages, "found")
    host_paths = (rank_content_paths(pages) if paths is None else paths).select(
        F.struct("host", "paths").alias(temp_name)
    )
    temp_col = F.col(temp_name)
    extracted = pages.join(
        host_paths, extract_host("url") == temp_col.host, "left"
    ).withColumn(temp_name, extract_udf("html", temp_col.paths))
    columns = {
        "text": temp_col.text,
        "n_chars": F.length(temp_col.text).cast("long"),
        "content_path": temp_col.path,
    }
    return extracted.withColumns(columns).drop(temp_name, "html")


def rank_content_paths(
    pages: DataFrame, max_templates: int = 8, min_support: float = 0.2
) -> DataFrame:
    """Return the ranked `paths` per `host`, keeping those with at least `min_support` times the top path's votes.

    Votes are deduplicated by container text, so boilerplate repeated on every page counts only once.
    """

    @F.arrow_udf("path string, score long, content long")
    def vote_udf(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            (_vote_for_content_path(html.as_py()) for html in html_batch), _VOTE_TYPE
        )

    host_pages = pages.select(extract_host("url").alias("host"), "html").dropna()
    votes = (
        host_pages.select("host", vote_udf("html").alias("vote"))
        .select("host", "vote.*")
        .distinct()
    )
    vote_counts = votes.groupBy("host", "path").agg(
        F.count("score").alias("votes"), F.sum("score").alias("score")
    )
    rank_window = Window.partitionBy("host").orderBy(
        F.desc("votes"), F.desc("score"), "path"
    )
    ranked = vote_counts.filter(F.col("votes") > 0).withColumn(
        "rank", F.row_number().over(rank_window)
    )
    top_paths = ranked.filter(F.col("rank") <= max_templates).groupBy("host")
    top_paths = top_paths.agg(
        F.sort_array(F.collect_list(F.struct("rank", "votes", "path"))).alias("best")
    )
    supported = F.filter(
        "best",
        lambda candidate: candidate.votes >= min_support * F.col("best")[0].votes,
    )
    return materialize(top_paths.select("host", supported.path.alias("paths")))


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL without "www.", or null if there is none."""
    return F.nullif(F.regexp_extract(F.lower(url), _HOST_PATTERN, 1), F.lit(""))


def _vote_for_content_path(html: str) -> tuple[str, int, int] | None:
    page = Page(html)
    for path, score in _score_containers(page.blocks).most_common(1):
        return (
            _normalise_path(path),
            round(score),
            zlib.crc32(_text_at(page, path).encode()),
        )
    return None


def _extract_content(html: str, ranked_paths: Sequence[str]) -> tuple[str, str]:
    page = Page(html)
    scores = _score_containers(page.blocks)
    normalised = {path: _normalise_path(path) for path in sorted(page.paths)}
    matched_path = next(
        (path for path in ranked_paths if path in normalised.values()), None
    )
    # Layout columns such as "col-8" and "col-4" normalise to the same path, so break ties by this page's scores.
    path = max(
        (path for path in normalised if matched_path in (None, normalised[path])),
        key=scores.__getitem__,
    )
    return normalised[path], _text_at(page, path)


def _normalise_path(path: str) -> str:
    """Replace numbers in a path with "#", since they vary between pages (e.g. "post-1234")."""
    return _NUMBER_PATTERN.sub("#", path)


def _text_at(page: Page, path: str) -> str:
    return "\n\n".join(
        block.text for block in page.blocks if f"{block.path}>".startswith(f"{path}>")
    )


def _score_containers(blocks: Sequence[TextBlock]) -> Counter:
    """Score containers by depth-weighted non-link text length, with bonuses for an article tag or the headline."""
    scores, prose_paths = Counter(), set()
    for block in blocks:
        non_link_chars = max(len(block.text) - block.link_chars, 1)
        for distance, path in enumerate(_path_and_ancestors(block.path)):
            scores[path] += non_link_chars * _DECAY**distance
            if block.tag != "h1":
                prose_paths.add(path)
    headline_paths = (
        _path_and_ancestors(block.path) for block in blocks if block.tag == "h1"
    )
    for path in {
        next((path for path in paths if path in prose_paths), ROOT_PATH)
        for paths in headline_paths
    } - {ROOT_PATH}:
        scores[path] *= _HEADLINE_BONUS
    for path in scores:
        if path.rpartition(">")[2].partition(".")[0] == "article":
            scores[path] *= _ARTICLE_BONUS
    return scores


def _path_and_ancestors(path: str) -> list[str]:
    """Return a container's path followed by its ancestors, innermost first."""
    return [path.rsplit(">", distance)[0] for distance in range(path.count(">") + 1)]
