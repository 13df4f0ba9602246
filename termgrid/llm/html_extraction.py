"""Extract the main text of web pages by classifying each text block with a decision tree.

The tree uses the word count and link density of a block and its two neighbours. It also uses a few context
features (:class:`.html_blocks.Features`), without which a user comment and an article paragraph would be
indistinguishable. Markup hints are not hard filters: the tree learns how much to rely on them from pages where they
are often missing or misleading. Extraction is a single pass over the pages, with no shuffle.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, xxhash64

from termgrid.llm.arrays import to_matrix
from termgrid.llm.decision_tree import Tree, classify, grow_tree
from termgrid.llm.frames import to_valid_utf8
from termgrid.llm.html_blocks import COUNT_FEATURES, Features, extract_text_blocks

BLOCK_SEPARATOR = "\n\n"

# The top levels of the tree may only split on count features, so context features can only refine those splits.
TOP_LEVEL_FEATURE_COUNTS = [len(COUNT_FEATURES)] * 2


def extract_labelled_blocks(pages: DataFrame) -> DataFrame:
    """Return ``features`` and ``is_main`` for each ``html`` block. A block is main if it is also in ``main_text``."""

    def label_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, labels = [], []
            for page in batch.to_pylist():
                main_blocks = set(page["main_text"].split(BLOCK_SEPARATOR))
                for text, block_features in extract_text_blocks(page["html"]):
                    features.append([float(value) for value in block_features])
                    labels.append(text in main_blocks)
            yield pa.record_batch(
                {
                    "features": pa.array(features, pa.list_(pa.float64())),
                    "is_main": pa.array(labels, pa.bool_()),
                }
            )

    sanitised_df = pages.select(
        *(to_valid_utf8(name).alias(name) for name in ("html", "main_text"))
    )
    return sanitised_df.mapInArrow(
        label_blocks, "features array<double>, is_main boolean"
    )


def train_block_classifier(
    pages: DataFrame, max_blocks: int = 100_000, depth: int = 14, leaf_cost: int = 3
) -> Tree:
    """Fit a decision tree to at most ``max_blocks`` blocks sampled from :func:`extract_labelled_blocks`."""
    table = (
        extract_labelled_blocks(pages)
        .orderBy(xxhash64("features", "is_main"))
        .limit(max_blocks)
        .toArrow()
    )
    features = to_matrix(table["features"], len(Features._fields))
    return grow_tree(
        features,
        table["is_main"].to_numpy(),
        depth,
        leaf_cost,
        TOP_LEVEL_FEATURE_COUNTS,
    )


def main_text(tree: Tree, column: str = "html") -> Column:
    """Return the blocks that the tree classifies as main text, in document order and joined by a blank line.

    The whole page is parsed, even if it is very long or malformed. A null page, or one without main text, yields
    an empty string. This is a column expression, so it preserves other columns, duplicate rows and empty tables.
    """

    @arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        texts = (
            BLOCK_SEPARATOR.join(
                text
                for text, features in extract_text_blocks(page.as_py())
                if classify(tree, features)
            )
            for page in pages
        )
        return pa.array(texts, pa.string())

    return extract(to_valid_utf8(column))
