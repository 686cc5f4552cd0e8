"""Extract the main text of web pages using per-host consensus.

Sites usually put articles at a consistent DOM path, while scoring a single page can be unreliable,
e.g. for a short article next to a long teaser. Each page therefore votes for the path of its best
container, Spark aggregates the votes by host, and a second pass extracts the winning paths.
"""

from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    lower,
    regexp_extract,
    sort_array,
    struct,
)

from flightmill.llm.html_blocks import Block, Page, parse_page
from flightmill.llm.staging import stage_to_parquet
from flightmill.llm.texts import empty_if_null
from flightmill.operators.joins import lookup_join

# Fraction of a score propagated to the parent, favoring the innermost container around the text.
SCORE_DECAY = 0.7
ARTICLE_BONUS = 1.5


def extract_main_text(
    pages: DataFrame, min_votes: int = 2, min_share: float = 0.2
) -> DataFrame:
    """Extract the article text from each row of ``page_id``, ``url`` and ``html``.

    Returns ``page_id``, ``url``, the extracted ``text`` and a ``by_consensus`` flag. Menus,
    headers, footers, sidebars, notices, ads, forms, scripts and comments are removed, character
    references are decoded, and blocks are joined with a single space.

    A path needs at least ``min_votes`` and ``min_share`` of its host's votes to win, so a host can
    have several layouts. Each page uses the top-voted winning path at which it has text, with ties
    broken deterministically. It falls back to its own best container if there is no such path, or
    if its ``url`` is null or has no host. Null or empty HTML produces empty text, and pages are
    never truncated. Duplicate rows each vote and appear in the output. Other columns are ignored.
    """
    pages_with_host = pages.select(
        "page_id", "url", _url_host().alias("host"), empty_if_null("html").alias("html")
    )
    partial_votes = (
        pages_with_host.filter(col("host") != "")
        .select("host", "html")
        .mapInArrow(_count_path_votes, "host string, path long, votes long")
    )
    votes = stage_to_parquet(
        partial_votes.groupBy("host", "path").agg(F.sum("votes").alias("votes")),
        "votes",
    )
    host_totals = votes.groupBy("host").agg(F.sum("votes").alias("turnout"))
    ranked_paths = sort_array(collect_list(struct("votes", "path")), asc=False)
    winners = (
        lookup_join(votes.filter(col("votes") >= min_votes), host_totals, ["host"])
        .filter(col("votes") >= min_share * col("turnout"))
        .groupBy("host")
        .agg(ranked_paths["path"].alias("winners"))
    )
    output_template = pages_with_host.select(
        "page_id", "url", lit("").alias("text"), lit(False).alias("by_consensus")
    )
    return lookup_join(pages_with_host, winners, ["host"]).mapInArrow(
        _extract_batches, output_template.schema
    )


def main_text(page: Page, winners: Sequence[int] = ()) -> tuple[str, bool]:
    """Extract text from the first non-empty path in ``winners``, or else the page's best path."""
    paths = _hash_container_paths(page)
    for path in winners:
        if text := _extract_text_at_path(page, paths, path):
            return text, True
    return _extract_text_at_path(page, paths, _find_best_path(page, paths)), False


def _url_host() -> Column:
    pattern = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
    return lower(regexp_extract(empty_if_null("url"), pattern, 1))


def _hash_container_paths(page: Page) -> list[int]:
    """Hash the tags and classes on the path from the root to each container."""
    paths = [0]
    for container in page.containers[1:]:
        digest = xxhash.xxh3_64_intdigest(
            container.step.encode(), seed=paths[container.parent]
        )
        paths.append(digest >> 1)
    return paths


def _find_best_path(page: Page, paths: list[int]) -> int:
    """Return the path of the top-scoring container, or of an ancestor that only adds headings."""
    scores = _score_containers(page, paths)
    best_index = ancestor_index = scores.index(max(scores))
    best = page.containers[best_index]
    while ancestor_index and not best.in_article:
        ancestor_index = page.containers[ancestor_index].parent
        ancestor = page.containers[ancestor_index]
        extra_blocks = (
            page.blocks[ancestor.start : best.start]
            + page.blocks[best.stop : ancestor.stop]
        )
        if extra_blocks:
            return paths[
                (
                    ancestor_index
                    if all(block.is_heading for block in extra_blocks)
                    else best_index
                )
            ]
    return paths[best_index]


def _score_containers(page: Page, paths: list[int]) -> list[float]:
    """Score each container by its amount of non-link text, discounted by nesting depth."""
    scores = [0.0] * len(paths)
    path_counts = Counter(paths)
    for block in page.blocks:
        scores[block.container] += _score_block(block)
    section_paths = {
        path
        for path, element in zip(paths, page.containers)
        if element.stop - element.start > 1
    }
    contains_article = [False] * len(paths)
    for index in range(len(paths) - 1, 0, -1):
        container = page.containers[index]
        is_paragraph = (
            path_counts[paths[index]] > 1 and paths[index] not in section_paths
        )
        contains_article[container.parent] |= (
            contains_article[index] or container.in_article
        )
        # Roll article sections and containers used as paragraphs up into their parent's score.
        if is_paragraph or page.containers[container.parent].in_article:
            scores[container.parent] += scores[index]
            scores[index] = 0.0
        else:
            scores[container.parent] += SCORE_DECAY * scores[index]
            if container.in_article or (
                container.named_article and not contains_article[index]
            ):
                scores[index] *= ARTICLE_BONUS
    return scores


def _score_block(block: Block) -> int:
    return max(0, len(block.text) - 2 * block.linked_chars)


def _extract_text_at_path(page: Page, paths: list[int], target_path: int) -> str:
    """Join the text at ``target_path``. If the matches have no class or id, use the top scorer."""
    matches = [
        container
        for container, path in zip(page.containers, paths)
        if path == target_path
    ]
    block_groups = [
        page.blocks[container.start : container.stop] for container in matches
    ]
    if len(matches) > 1 and matches[0].step.isalpha():
        block_groups = [
            max(block_groups, key=lambda blocks: sum(map(_score_block, blocks)))
        ]
    return " ".join(block.text for blocks in block_groups for block in blocks)


def _count_path_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        votes: Counter[tuple[str, int]] = Counter()
        for host, html in zip(batch["host"].to_pylist(), batch["html"]):
            if (page := parse_page(html.as_py())).blocks:
                votes[host, _find_best_path(page, _hash_container_paths(page))] += 1
        if votes:
            hosts, paths = zip(*votes)
            yield pa.record_batch(
                {"host": hosts, "path": paths, "votes": list(votes.values())}
            )


def _extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        pages = (parse_page(html.as_py()) for html in batch["html"])
        winners = (paths or () for paths in batch["winners"].to_pylist())
        texts, consensus_flags = zip(*map(main_text, pages, winners))
        columns = {"page_id": batch["page_id"], "url": batch["url"]}
        yield pa.record_batch(
            {**columns, "text": texts, "by_consensus": consensus_flags}
        )
