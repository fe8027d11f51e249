"""HTML main text extraction: classify a page's text blocks with a decision tree (after Kohlschütter et al., 2010).

The features are the word count and link density of a block and its two neighbours, plus structural hints from the
markup. The tree is trained on a small labelled table, by default the example pages bundled with this module.
"""

import re
from dataclasses import dataclass
from itertools import compress
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, length, xxhash64

from swipewatch.llm.html_blocks import FEATURES, extract_text_blocks
from swipewatch.session import register_pickle_by_value
from swipewatch.sources.tables import literal_table

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class Split:
    """An internal decision tree node. Leaves are bools indicating whether the block is main text."""

    feature: str
    threshold: float
    at_most: "Split | bool"
    above: "Split | bool"


def _predict_is_main(tree: Split | bool, features: list[float]) -> bool:
    while not isinstance(tree, bool):
        tree = (
            tree.above
            if features[FEATURES.index(tree.feature)] > tree.threshold
            else tree.at_most
        )
    return tree


def _grow_tree(
    features: np.ndarray, is_main: np.ndarray, max_depth: int
) -> Split | bool:
    """Split recursively to minimise Gini impurity. Ties go to the first feature, and tied leaves predict main text."""
    n_total, n_main = len(is_main), int(is_main.sum())
    best_split = None
    best_impurity = n_main * (n_total - n_main) / max(n_total, 1) - 1e-9
    for column in range(len(FEATURES) if max_depth else 0):
        values, inverse = np.unique(features[:, column], return_inverse=True)
        n_left = np.bincount(inverse).cumsum()[:-1]
        n_left_main = np.bincount(inverse, is_main).cumsum()[:-1]
        n_right = n_total - n_left
        n_right_main = n_main - n_left_main
        impurity = n_left_main * (1 - n_left_main / n_left) + n_right_main * (
            1 - n_right_main / n_right
        )
        if impurity.min(initial=np.inf) < best_impurity:
            index = impurity.argmin()
            best_split = (column, float(values[index : index + 2].mean()))
            best_impurity = impurity[index] - 1e-9
    if best_split is None:
        return 2 * n_main >= n_total
    column, threshold = best_split
    is_above = features[:, column] > threshold
    at_most, above = (
        _grow_tree(features[mask], is_main[mask], max_depth - 1)
        for mask in (~is_above, is_above)
    )
    return (
        at_most
        if at_most == above
        else Split(FEATURES[column], threshold, at_most, above)
    )


def load_example_pages(spark: SparkSession) -> DataFrame:
    """Load the labelled pages bundled with the library as ``html, main_text``."""
    pages = (
        Path(__file__)
        .with_name("labelled_pages.html")
        .read_text(encoding="utf-8")
        .split("<!--page-->")[1:]
    )
    main_sections = (
        "<hr>".join(re.findall(r"<!--main-->(.*?)<!--end-->", page, re.DOTALL))
        for page in pages
    )
    rows = [
        (page, "\n\n".join(extract_text_blocks(main)[0]))
        for page, main in zip(pages, main_sections, strict=True)
    ]
    return literal_table(spark, rows, "html string, main_text string")


def fit_block_tree(
    labelled_pages: DataFrame, max_pages: int = 1_000, max_depth: int = 8
) -> Split | bool:
    """Fit a decision tree on at most ``max_pages`` rows of ``html`` and ``main_text``, the blocks to extract.

    Rows with a null in either column are ignored. With no labelled blocks, the tree keeps every block.
    """
    pages = (
        labelled_pages.select("html", "main_text")
        .dropna()
        .orderBy(xxhash64("html", "main_text"))
        .limit(max_pages)
    )
    features = [np.empty((0, len(FEATURES)))]
    is_main = []
    for source, main_text in pages.collect():
        texts, page_features = extract_text_blocks(source)
        main_blocks = set(main_text.split("\n\n"))
        features.append(page_features)
        is_main += [text in main_blocks for text in texts]
    return _grow_tree(np.concatenate(features), np.array(is_main, bool), max_depth)


def with_main_text(pages: DataFrame, tree: Split | bool) -> DataFrame:
    """Add ``text``, the main blocks of ``html`` in order and separated by blank lines, and its length ``n_chars``.

    Character references are decoded and whitespace within a block collapses to one space. A null or empty page, or
    one with no main text, produces an empty string. Each row is parsed independently and in full, even if its markup
    is long or malformed. Duplicate rows and blocks are preserved, and empty input produces empty output.
    """

    def extract_page_text(source: str | None) -> str:
        texts, features = extract_text_blocks(source)
        return "\n\n".join(
            compress(texts, (_predict_is_main(tree, row) for row in features.tolist()))
        )

    @arrow_udf("string")
    def extract_main_text(sources: pa.Array) -> pa.Array:
        return pa.array(
            (extract_page_text(source.as_py()) for source in sources),
            pa.string(),
            size=len(sources),
        )

    return pages.withColumn("text", extract_main_text("html")).withColumn(
        "n_chars", length("text").cast("long")
    )
