"""Main-text extraction from web pages, using a minimum cut between content and boilerplate.

Each text block is a graph node whose source or sink capacity is its log-odds of being content. The
log-odds are the sum of a layout score and the score of a classifier over the block's own features.
The classifier is trained on blocks with unambiguous markup, so it generalizes to pages without
semantic markup. Edges connect consecutive blocks, with higher capacity the closer they are in the
DOM tree, as well as siblings with the same tag.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.llm.calibration import fit_logistic_regression
from tabflow.llm.frames import limit_arrow_batch_size
from tabflow.llm.html_blocks import HEADING_TAGS, Block, Element, parse_page
from tabflow.llm.html_layout import BESIDE_ARTICLE, IN_ARTICLE, layout_log_odds
from tabflow.llm.min_cut import min_cut_source_side

# Feature order: bias, length, link density, ends a sentence, is prose, is heading, is list item.
PRIOR_WEIGHTS = np.array([-2.0, 2.0, -4.0, 0.7, 0.8, 1.0, -0.3])
_PRIOR_STRENGTH = 20.0
# Clipping bound for the classifier score, and how far link density extends the lower bound.
_SHAPE_LIMIT, _MORE_FOR_LINKS = 2.0, 3.5

_ADJACENT_CAPACITY, _SIBLING_CAPACITY = 3.0, 0.5
_UNITS_PER_LOG_ODDS = 1_000

_PROSE_TAGS = {"p", "pre", "blockquote"}


def fit_block_classifier(
    pages: DataFrame,
    max_pages: int = 1_000,
    max_blocks: int = 50_000,
    html_column: str = "html",
) -> np.ndarray:
    """Train on up to ``max_blocks`` confidently labelled blocks from about ``max_pages`` pages.

    Pages and blocks are sampled by hash. Returns ``PRIOR_WEIGHTS`` if no block can be labelled.
    """

    @F.arrow_udf("array<array<double>>")
    def label_blocks(batch: pa.Array) -> pa.Array:
        rows = [_labelled_blocks(page.as_py()) for page in batch]
        return pa.array(rows, pa.list_(pa.list_(pa.float64())))

    stride = pages.count() // max_pages + 1
    hashed_pages = pages.select(
        F.col(html_column).alias("html"), F.xxhash64(html_column).alias("hash")
    )
    blocks = (
        hashed_pages.filter(
            F.col("html").isNotNull() & (F.pmod("hash", F.lit(stride)) == 0)
        )
        .distinct()
        .select("hash", F.posexplode(label_blocks("html")))
        .orderBy(F.xxhash64("hash", "pos"))
        .limit(max_blocks)
        .toArrow()["col"]
    )
    rows = (
        blocks.combine_chunks().flatten().to_numpy().reshape(-1, 1 + len(PRIOR_WEIGHTS))
    )
    return fit_logistic_regression(
        rows[:, 1:], rows[:, 0], PRIOR_WEIGHTS, _PRIOR_STRENGTH
    )


def extract_main_text(
    pages: DataFrame, weights: np.ndarray = PRIOR_WEIGHTS, html_column: str = "html"
) -> DataFrame:
    """Add a ``text`` column: the article without menus, headers, footers, ads, forms or comments.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a space in
    page order. Pages are parsed in full regardless of size or depth. Null or empty HTML, or a page
    without content, yields an empty string. The result depends only on the HTML, so null ids and
    duplicate rows need no special handling. An existing ``text`` column is overwritten. Does not
    trigger a shuffle.
    """

    @F.arrow_udf("string")
    def extract(batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(page.as_py() or "", weights) for page in batch],
            pa.string(),
        )

    limit_arrow_batch_size(pages)
    return pages.withColumn("text", extract(html_column))


def extract_page_text(html: str, weights: np.ndarray = PRIOR_WEIGHTS) -> str:
    """Return the text of the blocks in one page that the minimum cut classifies as content."""
    blocks, elements = parse_page(html)
    if not blocks:
        return ""
    min_scores = [
        -_SHAPE_LIMIT - _MORE_FOR_LINKS * block.link_share for block in blocks
    ]
    scores = (np.array([_block_features(block) for block in blocks]) @ weights).clip(
        min_scores, _SHAPE_LIMIT
    )
    terminal_capacities = np.rint(
        _UNITS_PER_LOG_ODDS * (scores + layout_log_odds(blocks, elements))
    )
    edges = [
        (u, v, round(_UNITS_PER_LOG_ODDS * weight))
        for u, v, weight in _smoothness_edges(blocks)
    ]
    content_mask = min_cut_source_side(terminal_capacities.astype(int).tolist(), edges)
    return " ".join(
        block.text for block, is_content in zip(blocks, content_mask) if is_content
    )


def _block_features(block: Block) -> list[float]:
    tag = block.element.tag
    flags = block.ends_sentence, tag in _PROSE_TAGS, tag in HEADING_TAGS, tag == "li"
    return [
        1.0,
        math.log1p(len(block.text) / 6) / 3,
        block.link_share,
        *map(float, flags),
    ]


def _labelled_blocks(html: str) -> list[list[float]]:
    blocks, elements = parse_page(html)
    return [
        [float(log_odds > 0), *_block_features(block)]
        for block, log_odds in zip(blocks, layout_log_odds(blocks, elements))
        if not BESIDE_ARTICLE < log_odds < IN_ARTICLE
    ]


def _smoothness_edges(blocks: list[Block]) -> Iterator[tuple[int, int, float]]:
    last_sibling_index: dict[tuple[Element | None, str], int] = {}
    for index, block in enumerate(blocks):
        sibling_key = block.element.parent, block.element.tag
        if index:
            yield index - 1, index, _ADJACENT_CAPACITY / (1 + block.steps**2 / 2)
        if sibling_key in last_sibling_index:
            yield last_sibling_index[sibling_key], index, _SIBLING_CAPACITY
        last_sibling_index[sibling_key] = index
