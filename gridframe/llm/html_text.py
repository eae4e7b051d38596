"""Main-text extraction from HTML using text-to-tag ratios (Weninger, Hsu and Han, 2010).

The standard library's parser splits a page into lines, one per block of text, and each line's ratio is its characters
per tag. The ratios are smoothed with a Gaussian kernel, which raises headings and short lines to the level of the
surrounding text, and then multiplied by the layout weights. Clustering finds the threshold between content and
boilerplate. Each run of consecutive content lines that overlaps the main content region is kept in full.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridframe.llm.frames import derive_columns
from gridframe.llm.html_layout import analyze_layout
from gridframe.llm.html_lines import parse_visible_lines

# A page is treated as empty if the highest ratio in its main container is below one character per five tags.
MIN_RATIO = 0.2
STEPS_PER_FLOW = 8


def extract_main_text(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Replace ``html`` with the page's main ``text`` and its length ``n_chars``, row by row and without a shuffle.

    Blocks are joined in document order by two newlines, with character references decoded and whitespace within a block
    collapsed to a single space. ``sigma`` is the smoothing bandwidth, as a fraction of a line's text container.
    Null, empty or textless pages produce empty text. Pages are never truncated, and malformed markup is parsed on a
    best-effort basis. Ties between regions go to the first. Duplicate rows are kept, and other columns pass through
    unless an output column has the same name.
    """

    def extract_batch(pages: pa.Array) -> list[list]:
        texts = [extract_page_text(html or "", sigma) for html in pages.to_pylist()]
        return [texts, list(map(len, texts))]

    return derive_columns(
        pages, ["html"], "text string, n_chars long", lambda: extract_batch
    )


def extract_page_text(html: str, sigma: float = 1.0) -> str:
    """Extract the main text of a single page."""
    if not (lines := parse_visible_lines(html)):
        return ""
    layout = analyze_layout(lines)
    char_counts, tag_counts = np.array(
        [(line.chars, line.tags) for line in lines], float
    ).T
    ratios = layout.weights * gaussian_weighted_means(
        char_counts / tag_counts, layout.weights * char_counts, layout.positions, sigma
    )
    if (max_main_ratio := ratios[layout.in_core].max()) < MIN_RATIO:
        return ""
    # Clip ratios: text denser than the main container is no more likely to be content and must not raise the threshold.
    scores = np.sqrt(np.minimum(ratios, max_main_ratio))
    is_content = scores >= cluster_threshold(scores)
    run_ids = np.cumsum(~is_content)
    is_main_text = is_content & np.isin(run_ids, run_ids[is_content & layout.in_home])
    return "\n\n".join(lines[i].text for i in np.flatnonzero(is_main_text))


def gaussian_weighted_means(
    values: np.ndarray, weights: np.ndarray, positions: np.ndarray, sigma: float
) -> np.ndarray:
    """Return the mean of ``values`` at each position, weighted by ``weights`` and a Gaussian kernel over distance."""
    bins = (positions * STEPS_PER_FLOW).astype(int)
    weighted_sums, weight_totals = (
        gaussian_smooth(np.bincount(bins, terms), sigma * STEPS_PER_FLOW)
        for terms in (weights * values, weights)
    )
    return weighted_sums[bins] / weight_totals[bins]


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Convolve ``values`` with a Gaussian kernel truncated at three sigma, using zero padding at the edges."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius : radius + len(values)]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the k-means (k=2) cluster boundary, with the lower centroid fixed at zero, the ratio of pure markup."""
    sorted_values = np.sort(values)[::-1]
    explained_sum_squares = np.cumsum(sorted_values) ** 2 / np.arange(
        1, len(sorted_values) + 1
    )
    return sorted_values[explained_sum_squares.argmax()]
