"""Extract the main text of web pages with a conditional random field (CRF) over their leaf blocks.

A block's own markup and text are strong signals, but a short paragraph looks like a menu entry without
the context of its neighbours. The CRF therefore labels all blocks of a page jointly.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, length, make_valid_utf8, struct

from lapsewatch.llm.crf import LinearChainCrf, fit_crf
from lapsewatch.llm.frames import sample_examples
from lapsewatch.llm.html_blocks import extract_leaf_blocks
from lapsewatch.llm.text import apply_text_udf


@dataclass(frozen=True)
class MainTextExtractor:
    """Extracts the main text from HTML using a trained CRF."""

    model: LinearChainCrf

    def extract(self, pages: DataFrame) -> DataFrame:
        """Add ``text``, the newline-separated main content blocks of the full ``html``, and its length ``n_chars``.

        Null or empty pages and pages without main content get an empty string. Ties favour keeping a block.
        All rows are preserved, including duplicates. Existing ``text`` and ``n_chars`` columns are overwritten.
        """

        def extract_batch(html_batch: pa.Array) -> pa.Array:
            return pa.array(map(self.main_text, html_batch.to_pylist()), pa.string())

        extracted = pages.withColumn(
            "text", apply_text_udf(extract_batch, "string", "html")
        )
        return extracted.withColumn("n_chars", length("text").cast("long"))

    def main_text(self, html: str) -> str:
        """Return the main text of a single page."""
        texts, features = extract_leaf_blocks(html, self.model.weights)
        return "\n".join(
            text for text, is_main in zip(texts, self.model.decode(features)) if is_main
        )


def fit_main_text_extractor(
    labelled_pages: DataFrame,
    max_pages: int = 1_500,
    max_blocks: int = 80,
    seed: int = 0,
) -> MainTextExtractor:
    """Train an extractor on at most ``max_pages`` rows of ``(page_id, html, main_text)``.

    A block is labelled as main content if it matches a line of ``main_text``. For pages with more than
    ``max_blocks`` blocks, training uses the first and last blocks, where the boilerplate is. Rows with a
    null id or label are ignored; if no rows remain, the extractor keeps every block.
    """

    @arrow_udf("array<struct<features: array<string>, is_main: boolean>>")
    def build_sequences(html_batch: pa.Array, main_texts: pa.Array) -> pa.Array:
        sequences = []
        for html, main_text in zip(
            html_batch.fill_null("").to_pylist(), main_texts.to_pylist()
        ):
            main_lines, blocks = set(main_text.split("\n")), zip(
                *extract_leaf_blocks(html, max_blocks=max_blocks)
            )
            sequences.append(
                [(features, text in main_lines) for text, features in blocks]
            )
        return pa.array(
            sequences,
            pa.list_(
                pa.struct({"features": pa.list_(pa.string()), "is_main": pa.bool_()})
            ),
        )

    pages = labelled_pages.select(
        col("page_id").alias("doc_id"), struct("html", "main_text").alias("text")
    )
    labelled_ids = labelled_pages.filter("main_text IS NOT NULL").selectExpr(
        "page_id AS doc_id", "true AS label"
    )
    sampled = sample_examples(pages, labelled_ids, max_pages, seed).filter(
        "text.main_text IS NOT NULL"
    )
    train_df = sampled.select(
        "doc_id",
        build_sequences(*map(make_valid_utf8, ("text.html", "text.main_text"))).alias(
            "chain"
        ),
    )
    examples = train_df.toArrow().sort_by("doc_id")["chain"].to_pylist()
    features, labels = (
        [[block[field] for block in sequence] for sequence in examples]
        for field in ("features", "is_main")
    )
    return MainTextExtractor(fit_crf(features, labels))


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Add a weak ``main_text`` label derived from semantic markup, for training without manual labels.

    The label contains the blocks inside ``<article>`` or ``<main>``, excluding those inside elements whose
    names indicate boilerplate. It is null for pages with no such blocks.
    """

    def label_page(html: str) -> str | None:
        blocks = zip(
            *extract_leaf_blocks(html, {"in=article", "in=main", "furniture=True"})
        )
        content_blocks = (
            (text, features)
            for text, features in blocks
            if "in=article" in features or "in=main" in features
        )
        return (
            "\n".join(
                text
                for text, features in content_blocks
                if "furniture=True" not in features
            )
            or None
        )

    def label_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(map(label_page, html_batch.to_pylist()), pa.string())

    return pages.withColumn("main_text", apply_text_udf(label_batch, "string", "html"))
