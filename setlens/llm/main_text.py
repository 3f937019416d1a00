"""The main text of web pages, by gradient-boosted trees over the elements of the page tree.

For each block element the trees estimate whether it holds main text, from its
subtree's density, attribute words, depth and siblings. Decoding then picks the
most likely labels of the whole tree under one rule: nothing inside a rejected
element is kept. So an article keeps its short paragraphs, and a menu loses its
long ones.

The classifier is trained on labelled example layouts, a fixed number of pages
(``examples``). Its trees travel to the tasks as small arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from setlens.llm.batches import slices
from setlens.llm.boosting import BoostedTrees, fit
from setlens.llm.dom import Page
from setlens.llm.page_layouts import example_pages


@lru_cache(maxsize=2)
def train(examples: int = 1200) -> BoostedTrees:
    """Fits the trees to the elements of ``examples`` labelled pages."""
    pages = [Page(html) for html in example_pages(examples)]
    features = np.array([row for page in pages for row in page.features()], float)
    return fit(features, np.array([x.main for page in pages for x in page.elements], float))


def decode(parents: list[int], log_odds: np.ndarray) -> np.ndarray:
    """The most likely labels in which every kept element lies in kept elements only.

    ``parents`` come before their children. Keeping an element gains its log odds
    and whatever its children gain at best; rejecting it gains nothing.
    """
    gain = log_odds.astype(float).copy()
    for i in range(len(parents) - 1, 0, -1):
        if gain[i] > 0:
            gain[parents[i]] += gain[i]
    kept = gain > 0
    for i in range(1, len(parents)):
        kept[i] &= kept[parents[i]]
    return kept


def main_texts(pages: DataFrame, trees: BoostedTrees | None = None) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages`` (page_id, url, html).

    Blocks of the main text stand in page order, two line ends apart. Null and
    empty pages, and those without main text, have an empty text.
    """
    trees = trees or train()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html", 1 << 21):
                parsed = [Page(x or "") for x in part.column("html").to_pylist()]
                scores = trees.log_odds(np.array([row for page in parsed for row in page.features()]))
                texts, at = [], 0
                for page in parsed:
                    own = scores[at : at + len(page.elements)]
                    at += len(page.elements)
                    kept = decode([x.parent for x in page.elements], own)
                    texts.append("\n\n".join(text for element, text in page.blocks if kept[element]))
                sizes = pa.array([len(x) for x in texts], pa.int64())
                columns = [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), sizes]
                yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long"), "url", "html")
    return rows.mapInArrow(extract, "page_id long, url string, text string, n_chars long")
