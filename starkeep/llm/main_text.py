"""Main text extraction and boilerplate removal using a minimum cut.

Each text block is a node. Its source or sink capacity is the classifier's log odds that it is
content, plus a zone score derived from the markup. Edges connect consecutive blocks and DOM
siblings, which penalizes giving them different labels. Maximum flow then finds the minimum-cost
labelling of the whole page, so a one-word paragraph inside an article is kept and an isolated
sentence among menus is dropped.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import dropwhile, takewhile
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkeep.llm.html_blocks import HEADING_TAGS, Block, Element, Page
from starkeep.llm.linear import fit_logistic
from starkeep.llm.mincut import min_cut_source_mask
from starkeep.llm.page_zones import (
    ARTICLE,
    BOILERPLATE,
    UNMARKED,
    score_block_zones,
    is_article_body,
    is_headline,
)
from starkeep.llm.tasks import bounded_sample, map_rows

# Classifier features and their default weights, used as the prior during training.
PRIOR_WEIGHTS = {
    "bias": -4.7,
    "log_length": 0.5,
    "link_share": -7.5,
    "ends_sentence": 0.5,
    "is_prose_element": 0.5,
    "is_in_densest_part": 5.0,
    "continues_densest_part": 2.0,
    "reads_like_notice": -4.0,
}
# Penalties, in log odds, for giving related blocks different labels.
ADJACENT_COST, SIBLING_COST = 1.2, 0.8
# Maximum number of blocks before the article body to search for a headline.
_LEAD_BLOCKS = 4

_BOILERPLATE_NOTICE = re.compile(
    r"©|all rights reserved|uses? cookies|privacy policy|terms of (?:use|service)|"
    r"^(?:advertisement|sponsored|share this|read more|subscribe|sign (?:in|up)|log in)\b"
)


def train_classifier(
    pages: DataFrame,
    max_pages: int = 500,
    max_blocks: int = 20_000,
    prior_strength: float = 0.2,
) -> np.ndarray:
    """Fit the block classifier on a bounded sample of `pages` (`html`).

    Blocks marked up as article or boilerplate are the training examples, so no manual labels are
    needed, and the model generalizes to pages without such markup. `prior_strength` regularizes
    the weights towards `PRIOR_WEIGHTS`, which are returned unchanged if there are no examples.
    """

    def extract_examples(rows: Iterator[Any]) -> Iterator[tuple]:
        for row in rows:
            page = Page(row.html or "")
            zones = score_block_zones(page)
            for i, (zone, features) in enumerate(
                zip(zones, _extract_block_features(page, zones))
            ):
                if zone in (ARTICLE, BOILERPLATE):
                    yield row.ticket, i, features, zone == ARTICLE

    hashed_pages = pages.select(F.xxhash64("html").alias("ticket"), "html")
    schema = "ticket long, place int, features array<double>, is_content boolean"
    blocks = map_rows(
        bounded_sample(hashed_pages, F.col("ticket"), max_pages),
        extract_examples,
        schema,
    )
    rows = blocks.orderBy(F.xxhash64("ticket", "place")).take(max_blocks)
    prior = np.array(list(PRIOR_WEIGHTS.values()))
    features = np.array([row.features for row in rows]).reshape(-1, len(prior))
    labels = np.array([row.is_content for row in rows])
    return fit_logistic(features, labels, prior_strength * (len(rows) + 1), prior)


def extract_main_text(
    pages: DataFrame, weights: Sequence[float] | None = None
) -> DataFrame:
    """Replace the full-page `html` column of `pages` with the extracted main `text`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are
    separated by a blank line. Null, empty and boilerplate-only pages produce an empty string. Rows
    are processed independently, and an existing `text` column is replaced. If `weights` is omitted,
    the classifier is first trained on a sample of `pages`.
    """
    model_weights = np.array(train_classifier(pages) if weights is None else weights)
    extract_udf = F.udf(
        lambda html: extract_page_text(html or "", model_weights),
        "string",
        useArrow=True,
    )
    return pages.withColumn("text", extract_udf("html")).drop("html")


def extract_page_text(html: str, weights: np.ndarray) -> str:
    """Return the text of the page's blocks that the minimum cut labels as content."""
    page = Page(html)
    zones = score_block_zones(page)
    log_odds = _extract_block_features(page, zones) @ weights + zones
    # Use integer capacities to keep the flow computation exact.
    edges = ((a, b, round(100 * cost)) for a, b, cost in _smoothness_edges(page.blocks))
    content_mask = min_cut_source_mask(
        np.rint(100 * log_odds).astype(int).tolist(), edges
    )
    return "\n\n".join(
        block.text for block, is_content in zip(page.blocks, content_mask) if is_content
    )


def _smoothness_edges(blocks: Sequence[Block]) -> Iterator[tuple[int, int, float]]:
    """Yield edges to each block's predecessor (decaying with DOM distance) and previous sibling."""
    last_child: dict[Element | None, int] = {}
    for i, block in enumerate(blocks):
        box = block.element.box
        if i:
            distance = _dom_distance(blocks[i - 1].element.box, box)
            yield i - 1, i, ADJACENT_COST / max(distance - 1, 1) ** 2
        if box.parent in last_child:
            yield last_child[box.parent], i, SIBLING_COST
        last_child[box.parent] = i


def _dom_distance(a: Element, b: Element, max_distance: int = 8) -> int:
    distance = 0
    while a is not b and distance < max_distance:
        a, b = (a.parent, b) if a.depth >= b.depth else (a, b.parent)
        distance += 1
    return distance


def _extract_block_features(page: Page, zones: Sequence[float]) -> np.ndarray:
    """Build a feature matrix with one row per block and one column per `PRIOR_WEIGHTS` entry."""
    main_blocks, related_blocks = _find_main_container_blocks(page, zones)
    rows = [
        (
            1.0,
            math.log(min(len(block.text), 400)),
            block.link_share * (block not in main_blocks or not is_headline(block)),
            block.text[-1] in '.!?…。"”',
            block.element.box.tag in ("p", "pre", "blockquote", *HEADING_TAGS),
            block in main_blocks,
            block in related_blocks,
            len(block.text) < 250
            and bool(_BOILERPLATE_NOTICE.search(block.text.lower())),
        )
        for block in page.blocks
    ]
    return np.array(rows, float).reshape(-1, len(PRIOR_WEIGHTS))


def _find_main_container_blocks(
    page: Page, zones: Sequence[float]
) -> tuple[set[Block], set[Block]]:
    """Return the main container's blocks, including its headline, and possibly related blocks.

    Related blocks lie between the headline and the container, or directly inside a sibling element
    with the same tag and class as the container.
    """
    if not (container := _find_main_container(page, zones)):
        return set(), set()
    subtree = {container}
    for element in page.elements:
        if element.parent in subtree:
            subtree.add(element)

    def is_matching_sibling(element: Element | None) -> bool:
        same_parent_and_tag = (
            element
            and element.parent is container.parent
            and element.tag == container.tag
        )
        return bool(same_parent_and_tag) and element.attributes.get(
            "class"
        ) == container.attributes.get("class")

    main_blocks = {block for block in page.blocks if block.element in subtree}
    related_blocks = {
        block for block in page.blocks if is_matching_sibling(block.element.box.parent)
    }
    if not any(map(is_headline, main_blocks)):
        preceding_blocks = list(
            takewhile(lambda block: block not in main_blocks, page.blocks)
        )[-_LEAD_BLOCKS:]
        lead_blocks = list(
            dropwhile(lambda block: not is_headline(block), preceding_blocks)
        )
        main_blocks.update(lead_blocks[:1])
        related_blocks.update(lead_blocks)
    return main_blocks, related_blocks - main_blocks


def _find_main_container(page: Page, zones: Sequence[float]) -> Element | None:
    """Return the element with the highest text density, boosted by an h1 or article-body markup."""
    density: Counter[Element] = Counter()
    containers_with_h1 = set()
    for block, zone in zip(page.blocks, zones):
        container = block.element.box
        # Attribute a container's direct text to the container, and a paragraph's to its parent.
        if container.tag not in ("", "article", "body", "div", "main", "section", "td"):
            container = container.parent
        for weight in (1.0, 0.6, 0.3) if zone >= UNMARKED else ():
            density[container] += weight * block.plain_length
            if block.element.box.tag == "h1" and weight == 1.0:
                containers_with_h1.add(container)
            if not (container := container.parent):
                break

    def score_container(element: Element) -> float:
        return density[element] * (
            1 + 3 * (element in containers_with_h1) + 5 * is_article_body(element)
        )

    return max(density, key=score_container, default=None)
