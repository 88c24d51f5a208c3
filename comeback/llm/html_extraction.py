"""Extract the main text of web pages with a conditional random field (CRF) over the DOM tree.

Each block element and text block is classified as content or boilerplate from its own features,
its parent and its children. Message passing gives each block's probability, and likely blocks are
kept. A short line inside an article is therefore kept, while a long one in a sidebar is dropped.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comeback.llm.frames import bounded_sample
from comeback.llm.page_features import PRIOR, Pages
from comeback.llm.page_layouts import generate_page
from comeback.llm.tree_crf import TreeCrf
from comeback.llm.workers import with_text_columns

MAX_TRAINING_PAGES = 256
MAX_TRAINING_PAGE_BYTES = 500_000
MIN_PROBABILITY = 0.5
LAYOUTS_PER_PAGE = 3

_PAGE_BATCH_SIZE = 256


def extract_main_text(
    pages: DataFrame, model: TreeCrf, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Add a ``text`` column with the content blocks of the full ``html``, one per line.

    Character references are decoded, whitespace within a block is collapsed, and ``br`` ends a
    block. Scripts, styles, controls and hidden elements are excluded. Null, empty or boilerplate-only
    pages yield an empty string, and malformed markup is parsed on a best-effort basis.
    ``min_probability`` is inclusive. Pages are processed independently, without a shuffle.
    """
    extract = partial(_extract, model, min_probability)
    return with_text_columns(pages, extract, "text string", "html")


def train_extractor(
    labelled: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    max_page_bytes: int = MAX_TRAINING_PAGE_BYTES,
) -> TreeCrf:
    """Fit a model to ``html`` and ``main_text``, sampling at most ``max_pages`` pages.

    A block is labelled as content if it equals a line of ``main_text`` or is a substring of at
    least five words; an element is if most of its text is. Pages sharing a template are largely
    redundant, so n of them get a total weight of sqrt(n); use ``augment_layouts`` if there are few
    templates. Rows with nulls are skipped. Returns the prior if there are no usable pages.
    """
    df = labelled.select(
        *(F.make_valid_utf8(c).alias(c) for c in ("html", "main_text"))
    )
    rows = sorted(
        sample_training_pages(df.dropna(), max_pages, max_page_bytes).collect()
    )
    return _fit(*zip(*rows)) if rows else PRIOR


def _fit(htmls: Sequence[str], main_texts: Sequence[str]) -> TreeCrf:
    pages = Pages(htmls)
    lines = [
        {" ".join(line.split()) for line in text.split("\n")} for text in main_texts
    ]
    full_texts = [" ".join(text.split()) for text in main_texts]
    is_content = [
        text in lines[page] or (text.count(" ") >= 4 and text in full_texts[page])
        for text, page in zip(pages.texts, pages.page, strict=True)
    ]
    labels = pages.below(pages.own_chars * is_content) > pages.chars / 2
    templates = pages.templates()
    template_counts = Counter(templates)
    sample_weights = np.array(
        [template_counts[template] ** -0.5 for template in templates]
    )[pages.page]
    return PRIOR.fit(pages.trees(), labels.astype(float), sample_weights)


def augment_layouts(
    labelled: DataFrame, num_layouts: int = LAYOUTS_PER_PAGE
) -> DataFrame:
    """Return ``html`` and ``main_text`` for each labelled page and its synthetic layouts."""
    df = labelled.select("html", "main_text")
    layouts_type = "array<struct<html string, main_text string>>"
    df = with_text_columns(
        df,
        partial(_generate_layouts, num_layouts),
        f"others {layouts_type}",
        "main_text",
    )
    return df.selectExpr("inline(array_append(others, struct(html, main_text)))")


def sample_training_pages(
    pages: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    max_page_bytes: int = MAX_TRAINING_PAGE_BYTES,
) -> DataFrame:
    """Sample at most ``max_pages`` pages by hash, excluding any over ``max_page_bytes``."""
    eligible_pages = pages.filter(F.octet_length("html") <= max_page_bytes)
    return bounded_sample(eligible_pages, F.xxhash64("html"), max_pages)


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Return pages with a single ``article`` or ``main`` element, adding its text as ``main_text``.

    The markup provides weak labels, so a model can be trained on an unannotated crawl.
    """
    return with_text_columns(
        pages, _extract_declared_content, "main_text string", "html"
    ).filter("main_text != ''")


def _extract(
    model: TreeCrf, min_probability: float, block: pa.Array
) -> list[list[str]]:
    texts: list[str] = []
    for start in range(0, len(block), _PAGE_BATCH_SIZE):
        pages = Pages(block[start : start + _PAGE_BATCH_SIZE].to_pylist())
        texts += pages.join_blocks(model.marginals(pages.trees()) >= min_probability)
    return [texts]


def _generate_layouts(count: int, block: pa.Array) -> list[pa.Array]:
    pages = [
        [generate_page(text, seed) for seed in range(count)]
        for text in block.to_pylist()
    ]
    return [
        pa.array(
            pages, pa.list_(pa.struct({"html": pa.string(), "main_text": pa.string()}))
        )
    ]


def _extract_declared_content(block: pa.Array) -> list[list[str]]:
    pages = Pages(block.to_pylist())
    return [pages.join_blocks(pages.declared_content())]
