"""Main text extraction from web pages, using a graphical model over their element trees.

A node is in state 1 if it is, or contains, a block of the main text. Parent and child states are
coupled, so long paragraphs raise the probability of their container and of their short siblings,
while a container that resembles a comment thread lowers it even for the long paragraphs inside.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import compress, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.core.ragged import Ragged
from ordermill.llm.core.tasks import Columns, iter_chunks, map_partitions, make_text_udf
from ordermill.llm.html.features import build_forest
from ordermill.llm.html.outline import TEXT_TAG, Outline, outline_of
from ordermill.llm.html.tree_model import Forest, TreeModel

_BATCH_PAGES = 16
_LABELLED_NODE_DTYPE = np.dtype(
    [
        ("parent", "i4"),
        ("depth", "i4"),
        ("n_features", "i4"),
        ("is_leaf", "i1"),
        ("state", "i1"),
    ]
)


def train_extractor(
    labelled_pages: DataFrame, max_pages: int = 4_000, epochs: int = 6
) -> TreeModel:
    """Train the extractor on ``html`` labelled with ``main_text``, one line per content block.

    Drops rows with a null in either column, then samples at most ``max_pages`` rows by hash.
    """

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, pages in iter_chunks(batches, "html"):
            main_texts = batch["main_text"].to_pylist()
            nodes, features = zip(
                *map(_serialise_labelled_tree, _parse_outlines(pages), main_texts)
            )
            yield {"lot": batch["lot"], "nodes": nodes, "features": features}

    pages = labelled_pages.select("html", "main_text").dropna()
    pages = pages.withColumn("lot", F.pmod(F.xxhash64("html"), max(pages.count(), 1)))
    schema = "lot long, nodes binary, features binary"
    trees = map_partitions(
        pages.where(F.col("lot") < max_pages), label_partition, schema
    )
    trees = (
        trees.orderBy("lot", "nodes", "features")
        .limit(max_pages)
        .toArrow()
        .combine_chunks()
    )
    return TreeModel.fit(
        list(map(_deserialise_labelled_forest, trees.to_batches(_BATCH_PAGES))), epochs
    )


def extract_main_text(pages: DataFrame, model: TreeModel) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of the full ``html`` for each input row.

    The text has one line per block with a content probability above 0.5, in document order, with
    character references decoded and whitespace collapsed. It is empty if ``html`` is null or has
    no such block. Malformed markup is repaired, ids and URLs may be null or duplicated, and an
    untrained model extracts nothing.
    """

    def extract_batch(html: Ragged) -> Columns:
        return {"text": predict_main_texts(_parse_outlines(html), model)}

    extract_udf = make_text_udf(pages.sparkSession, extract_batch, "text string")
    return pages.select("page_id", "url", extract_udf("html")["text"].alias("text"))


def predict_main_texts(outlines: Sequence[Outline], model: TreeModel) -> list[str]:
    """Return the predicted main text of each outline."""
    predictions = iter((model.marginals(build_forest(outlines)) > 0.5).tolist())
    content_nodes = (
        compress(outline.nodes, list(islice(predictions, len(outline.nodes))))
        for outline in outlines
    )
    return [
        "\n".join(node.text for node in nodes if node.tag == TEXT_TAG)
        for nodes in content_nodes
    ]


def _parse_outlines(pages: Ragged) -> list[Outline]:
    return [outline_of(page.tobytes().decode(errors="replace")) for page in pages]


def _serialise_labelled_tree(outline: Outline, main_text: str) -> tuple[bytes, bytes]:
    content_blocks = {" ".join(line.split()) for line in main_text.splitlines()}
    states = [
        node.tag == TEXT_TAG and node.text in content_blocks for node in outline.nodes
    ]
    for index in range(len(states) - 1, 0, -1):
        states[outline.nodes[index].parent] |= states[index]
    tree = build_forest([outline])
    fields = [tree.parents, tree.depths, tree.features.lengths, tree.is_leaf, states]
    return (
        np.rec.fromarrays(fields, _LABELLED_NODE_DTYPE).tobytes(),
        tree.features.values.tobytes(),
    )


def _deserialise_labelled_forest(trees: pa.RecordBatch) -> tuple[Forest, np.ndarray]:
    pages = Ragged.from_arrow(trees["nodes"], _LABELLED_NODE_DTYPE)
    nodes = pages.values
    buckets = Ragged.from_arrow(trees["features"], np.uint16).values
    parents = nodes["parent"] + np.repeat(pages.starts, pages.lengths)
    features = Ragged.of_lengths(buckets, nodes["n_features"])
    return Forest(parents, nodes["depth"], nodes["is_leaf"], features), nodes["state"]
